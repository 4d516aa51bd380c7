"""Tests for the column functions. The malformed values are synthetic."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from rooftally.functions import dates, files, listing, text
from rooftally.sources.tables import nan_as_null, create_small_df

DAY = dt.date(2020, 6, 9)
CASES = {
    text.plain_number: {
        " 3\t": 3,
        "-2.5": -2.5,
        "+1e+05": 100_000,
        "1,5": None,
        "2+1": None,
        "1d": None,
        "NaN": None,
        "Infinity": None,
        "0x10": None,
        "3\xa0": None,
        "": None,
        None: None,
    },
    text.first_digit_run: {
        "S+P+21E": 21,
        "2S+P+10E": 2,
        "64,5 mp": 64,
        "P": None,
        None: None,
    },
    text.trim_blanks: {"\r\n a b\t": "a b", "\xa0a ": "\xa0a", " ": ""},
    text.trim_white_space: {"\xa0\N{EM SPACE}a b\n": "a b", "\xa0": "", None: None},
    text.distinct_words: {"Preţ bun, PREŢ 2x": ["preţ", "bun", "x"], "12": []},
    dates.parse_date: {
        "2020-06-09": DAY,
        "2020/6/9": DAY,
        " 9.6.2020\n": DAY,
        "09-06-2020": DAY,
        "31-02-2020": None,
        "29/09/20": None,
        "2020-06-09 10:00": None,
        "0000-01-01": None,
        "2020-06": None,
        "9 iunie 2020": None,
    },
    files.file_date: {
        "a/Data_2020_06_09.csv": DAY,
        "Data_2020-06-09.csv": DAY,
        "Data_2020-02-31.csv": None,
        "2020-06-09/Data.csv": None,
        "Data_2020-06-09.csv.bak": None,
    },
    files.file_kind: {
        "Case/Data_Apartamente.csv": "apartment",
        "Case_Apartamente.csv": "apartment",
        "Apartamente/Data_Case.csv": "house",
        "Apartamente/apartamente.csv": None,
    },
    files.header_key: {
        "Built.Area..Ground.Cver.": "builtareagroundcver",
        "An Ţ_2": "anţ2",
    },
    files.field_text: {
        "NA": None,
        '"NA"': None,
        '""': None,
        " NA": " NA",
        '"a""b"': 'a"b',
    },
    listing.floor_number: {"Etaj 10 / 12": 10, "Parter / 4": None, "Etaj 3": 3},
    listing.house_price: {
        "EURRONUSD185.000 ": 185_000,
        "USD1.234.567": 1_234_000,
        "USD9.500": 9_500_000,
        "USD185,000": None,
        "185.000 EUR": None,
        None: None,
    },
    listing.vat_flag: {
        "+ TVA": "TVA",
        "TVA inclus": "TVA",
        "tva": "Fara TVA",
        None: "Fara TVA",
    },
    listing.link_id: {"/flat-X1A?x=2": "X1A", "/X1/X2": None, "/flat": None},
    listing.place_name: {
        "https://h/s/Town/Old/slug": "town/old",
        "https://h/s/town/slug": None,
    },
}


def evaluate(spark, function, values, data_type="string"):
    input_df = create_small_df(spark, zip(values), f"value {data_type}")
    return [row[0] for row in input_df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_values(spark, function):
    assert (
        dict(zip(CASES[function], evaluate(spark, function, CASES[function])))
        == CASES[function]
    )


def test_week_starts_on_tuesday(spark):
    days = [DAY + dt.timedelta(days=offset) for offset in (-1, 0, 6)]
    assert evaluate(spark, dates.week_start, days, "date") == [
        dt.date(2020, 6, 2),
        DAY,
        DAY,
    ]


def test_total_price_adds_vat_only_when_flagged(spark):
    def compute_total_price(vat):
        return listing.total_price(F.lit(100_000.0), vat)

    assert evaluate(spark, compute_total_price, ["TVA", "Fara TVA", None]) == [
        119_000,
        100_000,
        None,
    ]


def test_map_location_uses_first_match_for_each_field(spark):
    def parse_location(urls):
        return F.struct(*listing.parse_map_location(urls).values())

    url_lists = [
        ["/video", "/id/X1/lat/-33.9/lon/23,5", "/id/X2/lat/46.7/lon/23.6"],
        [],
    ]
    actual = evaluate(spark, parse_location, url_lists, "array<string>")
    assert actual == [("X1", 46.7, None), (None, None, None)]


def test_split_csv_record_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('a ,"\n\\ă', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(500)
    ] + [["x", '",' * 100_000]]

    def serialize_row(row):
        csv.writer(buffer := io.StringIO(), lineterminator="\n").writerow(row)
        return buffer.getvalue()[:-1]

    def parse_record(record):
        return F.transform(files.split_csv_record(record), files.unquote)

    assert evaluate(spark, parse_record, map(serialize_row, rows)) == rows


def test_seconds_between_ignores_daylight_saving(spark):
    bucharest_session = spark.newSession()
    bucharest_session.conf.set("spark.sql.session.timeZone", "Europe/Bucharest")
    start = F.expr("TIMESTAMP_NTZ '2020-10-25 06:00:00.5'")
    end = F.expr("TIMESTAMP_NTZ '2020-10-25 01:00:00'")
    assert (
        bucharest_session.range(1).select(dates.seconds_between(start, end)).first()[0]
        == -18_000.5
    )


def test_nan_is_converted_to_null(spark):
    df = create_small_df(
        spark, [("NaN", float("nan")), ("a", 1.0)], "id string, price double"
    )
    assert nan_as_null(df).collect() == [("NaN", None), ("a", 1.0)]
