import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rooftally.models import building_type, coordinates, price, regression, segments
from rooftally.plans.prediction import backtest_price_model
from rooftally.queries import models as queries
from rooftally.queries.inputs import TEST_SPLIT_DATE, load_apartments
from rooftally.schema import APARTMENT_BLOCK, VILLA
from rooftally.sources.scratch import materialize
from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal, sightings, collect_column, week


@pytest.fixture(scope="module")
def history(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/apartment_history.parquet")
    snapshot_dates = pd.to_datetime(pdf.snapshot_date)
    is_before_split = snapshot_dates < pd.Timestamp(TEST_SPLIT_DATE)
    return pdf.assign(
        week=snapshot_dates.dt.to_period("W-MON").dt.start_time,
        is_early=is_before_split,
        is_unseen=snapshot_dates.notna()
        & pdf.id.notna()
        & ~pdf.id.isin(pdf.id[is_before_split]),
    )


def test_price_coefficients_match_numpy(spark, data_dir, history):
    train_pdf = history.query(
        "total_price > 0 & usable_area > 0 & rooms <= 15 & construction_year < 2022"
    )
    terms = {
        "intercept": np.ones(len(train_pdf)),
        "log_area": np.log(train_pdf.usable_area),
        "rooms": train_pdf.rooms,
        "age": 2020 - train_pdf.construction_year,
        "is_lux": train_pdf.comfort.str.strip() == "lux",
        "has_parking": train_pdf.parking_spots > 0,
    }
    coefficients = np.linalg.lstsq(
        np.column_stack([*terms.values()]), np.log(train_pdf.total_price)
    )[0]
    expected = zip(terms, coefficients, itertools.repeat(len(train_pdf)))
    assert_rows_equal(queries.price_drivers(spark, data_dir), expected)


@pytest.mark.parametrize(
    "second_term, rows", [("a * 0.1 + 7", 9), ("0.1", 9), ("a * a", 2), ("a", 0)]
)
def test_rank_deficient_fit_returns_null_coefficients(spark, second_term, rows):
    df = create_small_df(spark, zip(range(rows)), "a double")
    fit_df = regression.fit_least_squares(
        df, F.exp("a"), {"a": F.col("a"), "b": F.expr(second_term)}
    )
    assert_rows_equal(fit_df, ((term, None, rows) for term in ("intercept", "a", "b")))


def test_price_index_matches_regression_on_all_pairs(spark, data_dir, history):
    log_prices = np.log(
        history[history.total_price > 0].groupby(["id", "week"]).total_price.min()
    )
    week_dummies = pd.get_dummies(
        log_prices.index.get_level_values("week"), dtype=float
    )
    week_dummies.index = log_prices.index
    design = week_dummies.groupby("id").diff().dropna()
    price_diffs = log_prices.groupby("id").diff().dropna()
    week_effects = [0, *np.linalg.lstsq(design.iloc[:, 1:], price_diffs)[0]]
    expected = zip(design.columns.date, 100 * np.exp(week_effects), (design == 1).sum())
    assert_rows_equal(queries.repeat_offer_price_index(spark, data_dir), expected)


def test_price_index_is_null_for_weeks_disconnected_from_base_week(spark):
    prices = [("a", 0, 100), ("a", 3, 110), ("b", 1, 50), ("b", 2, 60), ("c", 4, 0)]
    rows = [{"id": o, "snapshot_date": week(n), "total_price": p} for o, n, p in prices]
    expected = [
        (week(0), 100, 0),
        (week(1), None, 0),
        (week(2), None, 1),
        (week(3), 110, 1),
    ]
    assert_rows_equal(
        regression.compute_repeat_sales_index(sightings(spark, rows)), expected
    )


def test_price_model_beats_baseline_on_unseen_offers(spark, data_dir, history, output):
    result = backtest_price_model(
        load_apartments(spark, data_dir), TEST_SPLIT_DATE, output
    ).toPandas()
    valid_pdf = history.query("price > 0 & usable_area > 0")
    assert sorted(result.id) == sorted(valid_pdf.id[valid_pdf.is_unseen])

    price_per_sqm = (valid_pdf.price / valid_pdf.usable_area)[
        valid_pdf.is_early
    ].median()
    predictions = {
        "model": result.predicted_price,
        "baseline": result.usable_area * price_per_sqm,
    }
    errors = {
        name: (predicted / result.price - 1).abs().median()
        for name, predicted in predictions.items()
    }
    assert errors["model"] <= 0.75 * errors["baseline"]
    stored_errors_df = StoredTable(spark, f"{output}/backtest_errors").read()
    assert_rows_equal(
        stored_errors_df, ((name, len(result), error) for name, error in errors.items())
    )


def test_price_predictions_ignore_asking_price_and_tolerate_outliers(spark):
    train_rows = [{"usable_area": area, "price": 1000 * area} for area in range(30, 90)]
    model = price.fit_price_model(
        sightings(spark, [*train_rows, {"usable_area": 50, "price": 5e7}])
    )
    outlier = {
        "usable_area": 1e300,
        "rooms": -1,
        "latitude": 1e300,
        "height_regime": "9" * 400,
    }
    rows = [
        {"usable_area": 50},
        {"usable_area": 50, "price": 1, "total_price": 1},
        {},
        outlier,
    ]
    predicted = collect_column(
        price.predict_prices(model, sightings(spark, rows)), "predicted_price"
    )
    assert predicted[0] == predicted[1] == pytest.approx(50_000, rel=0.02)
    assert all(30_000 < value < 90_000 for value in predicted)


def test_rare_district_affects_price_among_thousands_of_features(spark):
    words = [
        "".join(letters)
        for letters in itertools.product("abcdefghijklmnopqr", repeat=3)
    ]
    common_offer = {
        "usable_area": 50,
        "price": 50_000,
        "website": "https://site/flats/town/usual/slug",
    }
    rare_offer = common_offer | {
        "price": 100_000,
        "website": "https://site/flats/town/rare/slug",
    }
    rows = [
        common_offer | {"id": str(n), "title": " ".join(words[n % 300 :: 300])}
        for n in range(3000)
    ]
    rows += [rare_offer | {"id": f"rare {n}"} for n in range(8)]
    model = price.fit_price_model(sightings(spark, rows))
    predictions_df = price.predict_prices(
        model, sightings(spark, [common_offer, rare_offer])
    ).orderBy("price")
    common_price, rare_price = collect_column(predictions_df, "predicted_price")
    assert len(words) > 5000 and rare_price > 1.1 * common_price


def test_imputed_prices_correlate_with_area(spark, data_dir, history):
    result = queries.predict_missing_prices(spark, data_dir).toPandas()
    assert (
        len(result) == history.price.isna().sum() and (result.predicted_price > 0).all()
    )
    price_with_vat = result.predicted_price * np.where(result.vat == "TVA", 1.19, 1)
    assert np.allclose(result.predicted_total_price, price_with_vat)

    inliers = result[result.usable_area.between(20, 200)]
    assert inliers.usable_area.rank().corr(inliers.predicted_price.rank()) >= 0.4
    price_per_sqm = (history.price / history.usable_area).median()
    assert (inliers.predicted_price / inliers.usable_area).between(
        price_per_sqm / 3, price_per_sqm * 3
    ).mean() >= 0.95


def test_classifies_both_building_types_on_unseen_offers(spark, data_dir, history):
    result = queries.predict_building_type(spark, data_dir).toPandas()
    is_labelled = history.building_type.str.strip().isin([APARTMENT_BLOCK, VILLA])
    assert len(result) == (~is_labelled | history.is_unseen).sum()
    assert (result.predicted_type == result.known_type).groupby(
        result.known_type
    ).mean().mean() >= 0.8
    probabilities = result.groupby("predicted_type").villa_probability
    assert 0 <= probabilities.max()[APARTMENT_BLOCK] <= probabilities.min()[VILLA] <= 1


def distance_km(predictions, latitude, longitude):
    lat_diff = predictions.predicted_latitude - latitude
    lon_diff = predictions.predicted_longitude - longitude
    return np.hypot(lat_diff * 111.2, lon_diff * 76.6)


def test_imputed_coordinates_are_near_district_centre(spark, data_dir, history):
    def extract_district(pdf):
        return pdf.website.str.lower().str.extract(r"^(?:[^/]*/){4}([^/]*/[^/]*)/")[0]

    result = queries.predict_missing_coordinates(spark, data_dir).toPandas()
    assert (
        result.predicted_latitude.count()
        == len(result)
        == history.latitude.isna().sum()
    )
    centres = (
        history[coordinates.COORDINATE_COLUMNS]
        .dropna()
        .groupby(extract_district(history))
        .median()
    )
    expected = centres.reindex(extract_district(result)).set_axis(result.index)
    assert (
        distance_km(result, expected.latitude, expected.longitude).dropna() <= 1
    ).mean() >= 0.8


def test_coordinate_model_beats_city_centre_baseline_on_holdout(spark, data_dir):
    df = load_apartments(spark, data_dir).dropna(
        subset=["id", *coordinates.COORDINATE_COLUMNS]
    )
    masked_latitude = F.when(F.crc32("id") % 5 > 0, F.col("latitude"))
    df = df.withColumns({"hidden": F.col("latitude"), "latitude": masked_latitude})
    result = coordinates.predict_coordinates(df).toPandas()
    baseline = result.assign(
        predicted_latitude=result.hidden.median(),
        predicted_longitude=result.longitude.median(),
    )
    model_error, baseline_error = (
        distance_km(pdf, pdf.hidden, pdf.longitude).median()
        for pdf in (result, baseline)
    )
    assert model_error < min(0.75, baseline_error / 3)


def test_coordinates_are_imputed_from_best_available_feature(spark):
    def make_row(offer_id, latitude=None, district=None, title=None):
        website = district and f"https://site.example/sale/town/{district}/flat"
        return {
            "id": offer_id,
            "latitude": latitude,
            "longitude": 23,
            "website": website,
            "title": title,
        }

    known_rows = [
        make_row("a", 46.001, "old"),
        make_row("default", 48),
        make_row("c", 47, title="Zona Lunca, nou"),
    ]
    known_rows += [make_row("b", 46, "old")] * 4
    rows_to_impute = [
        make_row("a", None, "old"),
        make_row("default", None, "OLD"),
        make_row(None, title="zona lunca"),
        make_row("z"),
    ]
    result = coordinates.predict_coordinates(
        sightings(spark, known_rows + rows_to_impute)
    )
    expected = [("a", 46.001), ("default", 46), (None, 47), ("z", 46)]
    assert_rows_equal(result.select("id", "predicted_latitude"), expected)


def test_segments_are_compact_and_converged(spark, data_dir):
    result = queries.offer_segments(spark, data_dir).toPandas()
    features = np.log(result[["usable_area", "price_per_sqm"]]).assign(
        year=result.construction_year
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(result.segment_no).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert result.id.is_unique and list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (distances.argmin(axis=1) + 1 == result.segment_no).mean() >= 0.95
    assert (
        distances[result.index, result.segment_no - 1].sum()
        <= 0.55 * (features**2).sum().sum()
    )


def test_models_handle_insufficient_training_data(spark):
    row = {
        "snapshot_date": week(0),
        "total_price": 1,
        "usable_area": 1,
        "construction_year": 2000,
    }
    df = sightings(spark, [row | {"id": "a"}, row | {"id": "b"}])
    assert price.fit_price_model(df) is None
    assert collect_column(segments.segment_offers(df), "segment_no") == [1, 1]
    assert collect_column(
        coordinates.predict_coordinates(df), "predicted_latitude"
    ) == [None, None]
    classified_df = building_type.predict_building_types(df, week(1))
    assert collect_column(classified_df, "predicted_type") == [
        APARTMENT_BLOCK,
        APARTMENT_BLOCK,
    ]
    assert regression.compute_repeat_sales_index(df.limit(0)).isEmpty()


def test_segments_recover_well_separated_clusters(spark):
    clusters = list(itertools.product([30, 300], [1000, 10_000], [1900, 2000]))[:6]
    rows = [
        {
            "id": f"{cluster_id} {i}",
            "snapshot_date": week(0),
            "usable_area": area + i / 10,
            "total_price": area * price_per_sqm,
            "construction_year": year,
        }
        for cluster_id, (area, price_per_sqm, year) in enumerate(clusters)
        for i in range(20)
    ]
    invalid_rows = [
        {},
        rows[0] | {"usable_area": 0},
        rows[0] | {"id": "future", "construction_year": 2918},
    ]
    result = segments.segment_offers(
        sightings(spark, rows * 2 + invalid_rows)
    ).collect()
    assert len(result) == len(rows)
    assert len({(row.id[0], row.segment_no) for row in result}) == 6
    assert {row.segment_no for row in result} == {1, 2, 3, 4, 5, 6}


def test_building_type_model_learns_minority_class_without_label_leakage(spark):
    old = {"construction_year": 1900}
    new = {"construction_year": 2015}
    train_period = {"snapshot_date": week(0)}
    test_period = {"snapshot_date": week(5)}
    rows = [
        train_period | old | {"id": str(n), "building_type": f"{VILLA} "}
        for n in range(3)
    ]
    rows += [
        train_period | new | {"id": str(n), "building_type": APARTMENT_BLOCK}
        for n in range(3, 60)
    ]
    rows += [
        test_period | old | {"id": "mislabelled", "building_type": APARTMENT_BLOCK},
        test_period | new | {"id": "3", "building_type": APARTMENT_BLOCK},
        new | {"id": "untyped", "building_type": "?", "floor": 1e300},
    ]
    # After a write with an Observation, the session can no longer be serialized into tasks with a model.
    result = building_type.predict_building_types(
        materialize(sightings(spark, rows)), week(5)
    )
    expected = [
        ("mislabelled", APARTMENT_BLOCK, VILLA),
        ("untyped", None, APARTMENT_BLOCK),
    ]
    assert_rows_equal(result.select("id", "known_type", "predicted_type"), expected)
