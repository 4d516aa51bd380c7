"""Impute missing coordinates from a row's address, its title and other rows of the same offer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
    place_name,
    parse_town_and_district,
)
from rooftally.functions.logic import holds, all_not_null
from rooftally.functions.text import extract_first_group
from rooftally.operators.estimates import MEDIAN_ACCURACY
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]
# Match neighbourhood names in titles, e.g. `zona Lunca Mica`, `Ultracentral`, `aproape de centru`.
TITLE_ZONE_PATTERN = r"\bzona\s+(\p{L}++(?: \p{L}++)*+)"
TITLE_CENTRE_PATTERN = r"(semicentral|centr)"
# An offer's own coordinates are trusted within this distance of its district's median coordinates.
MAX_TRUSTED_DISTANCE_M = 900


def predict_coordinates(history: DataFrame) -> DataFrame:
    """Return the rows with a null latitude, adding `predicted_latitude` and `predicted_longitude`.

    Each location key maps to the median coordinates of the geolocated rows that share it. The
    offer's own coordinates from other dates take priority, unless they conflict with the row's
    address, as a default map location would. The fallbacks, in order, are the address's district,
    the title's neighbourhood, the town and the whole market. A row without an address uses one from
    another row of the same offer.
    """
    missing_df = history.filter(F.isnull("latitude"))
    offer_locations = (
        skew_join(history, missing_df.select("id").distinct(), ["id"], "left_semi")
        .groupBy("id")
        .agg(
            _median_coordinates().alias("offer_pin"),
            F.min("website").alias("offer_website"),
        )
    )
    location_keys = _location_keys(F.coalesce("website", "offer_website"))
    missing_df = skew_join(missing_df, offer_locations, ["id"], "left").withColumns(
        location_keys
    )

    medians_df = materialize(
        history.withColumns(_location_keys(F.col("website")))
        .unpivot(COORDINATE_COLUMNS, list(location_keys), "clue", "value")
        .dropna()
        .groupBy("clue", "value")
        .agg(_median_coordinates().alias("pin"))
    )
    for key in location_keys:
        lookup_df = (
            medians_df.filter(F.col("clue") == key)
            .select("value", "pin")
            .toDF(key, f"{key}_pin")
        )
        missing_df = skew_join(missing_df, lookup_df, [key], "left", is_stored=True)

    is_too_far = _distance_metres("offer_pin", "district_pin") > MAX_TRUSTED_DISTANCE_M
    offer_coords = F.when(
        ~holds(is_too_far & F.isnotnull("website")), F.col("offer_pin")
    )
    coords = F.coalesce(offer_coords, *(f"{key}_pin" for key in location_keys))
    return missing_df.select(
        *history.columns,
        *(coords[axis].alias(f"predicted_{axis}") for axis in COORDINATE_COLUMNS),
    )


def _location_keys(url: Column) -> dict[str, Column]:
    title = F.lower("title")
    return {
        "district": place_name(url),
        "zone": F.coalesce(
            extract_first_group(title, TITLE_ZONE_PATTERN),
            extract_first_group(title, TITLE_CENTRE_PATTERN),
        ),
        "town": parse_town_and_district(url)["town"],
        "market": F.lit(""),
    }


def _median_coordinates() -> Column:
    """Return the approximate medians over rows with both coordinates, or null if there are none."""
    has_coordinates = all_not_null(*COORDINATE_COLUMNS)
    medians = (
        F.percentile_approx(
            F.when(has_coordinates, F.col(axis)), 0.5, MEDIAN_ACCURACY
        ).alias(axis)
        for axis in COORDINATE_COLUMNS
    )
    return F.when(F.bool_or(has_coordinates), F.struct(*medians))


def _distance_metres(left_col: str, right_col: str) -> Column:
    delta_lat, delta_lon = (
        F.col(left_col)[axis] - F.col(right_col)[axis] for axis in COORDINATE_COLUMNS
    )
    return F.hypot(
        delta_lat * METRES_PER_DEGREE_LATITUDE, delta_lon * METRES_PER_DEGREE_LONGITUDE
    )
