from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chalkreel.operators import cleaning

FALLBACK_TIME = dt.datetime(2025, 11, 1)


@pytest.fixture(
    params=[
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
        },
    ]
)
def check(request, spark, settings):
    """Assert that an operator maps each input to its expected value, regardless of session time zone and ANSI mode."""

    def assert_cases(operator, cases, as_json=False):
        with settings(request.param):
            df = spark.createDataFrame(
                [(raw_value,) for raw_value in cases], "given string"
            )
            df = df.withColumn(
                "value", F.parse_json("given") if as_json else F.col("given")
            )
            assert dict(operator(df, "value").collect()) == cases

    return assert_cases


def test_strict_counts_parse_only_integer_strings(check):
    cases = {
        "12": 12,
        " -7 ": -7,
        "+5": 5,
        "3.7": 0,
        "1.2K": 0,
        "": 0,
        None: 0,
        "12\n": 0,
        "9" * 19: 0,
        "٣": 0,
    }
    check(lambda df, column: cleaning.normalize_counts(df, [column]), cases)


def test_lenient_counts_truncate_decimal_strings(check):
    cases = {
        "3.7": 3,
        "-3.7": -3,
        "4.": 4,
        ".9": 0,
        " 1.2e3 ": 1200,
        "1E-2": 0,
        "9007199254740993.5": 9007199254740993,
        "NaN": 0,
        "Infinity": 0,
        "1d": 0,
        "0x10": 0,
        "1,200": 0,
        "1e19": 0,
        "1e999": 0,
        None: 0,
    }
    check(
        lambda df, column: cleaning.normalize_counts(df, [column], lenient=True), cases
    )


def test_json_counts_distinguish_numbers_from_strings(check):
    cases = {
        "3.7": 3,
        "-3.7": -3,
        "1e3": 1000,
        '"3.7"': 0,
        '" 42 "': 42,
        "true": 0,
        "[1]": 0,
        "null": 0,
        "1e30": 0,
    }
    check(
        lambda df, column: cleaning.normalize_counts(df, [column]), cases, as_json=True
    )


def test_timestamps_are_normalized_to_utc(check):
    cases = {
        '"2024-01-01T10:00:00+02:00"': dt.datetime(2024, 1, 1, 8),
        '"2024-01-01T23:45:00-03:30"': dt.datetime(2024, 1, 2, 3, 15),
        '"2024-03-10T02:30:00.250Z"': dt.datetime(2024, 3, 10, 2, 30, 0, 250_000),
        '"2024-03-10T02:30:00,5"': dt.datetime(2024, 3, 10, 2, 30, 0, 500_000),
        '"2024-03-10T06:30+0500"': dt.datetime(2024, 3, 10, 1, 30),
        '"2024-01-01"': dt.datetime(2024, 1, 1),
        "1700000000000": dt.datetime(2023, 11, 14, 22, 13, 20),
        "-1500.5": dt.datetime(1969, 12, 31, 23, 59, 58, 499_500),
        **dict.fromkeys(
            [
                '"1700000000000"',
                '"2024"',
                '"2024-02-30"',
                '"01/02/2024"',
                '""',
                "1e18",
                "null",
            ],
            FALLBACK_TIME,
        ),
        '"2024-01-01T25:00:00Z"': FALLBACK_TIME,
        None: FALLBACK_TIME,
    }
    check(cleaning.normalize_timestamps, cases, as_json=True)


def test_dates_are_parsed_without_time_zone_conversion(check):
    cases = {
        "2024-01-05T23:30:00-05:00": dt.date(2024, 1, 5),
        "2024-1-5": dt.date(2024, 1, 5),
        "2024-01-05Tea\ntime": dt.date(2024, 1, 5),
        **dict.fromkeys(
            ["2024-01-05 10:00:00", "2024-02-30", "24-01-05", "0000-01-01", "", None],
            FALLBACK_TIME.date(),
        ),
    }
    check(cleaning.normalize_dates, cases)


def test_iso_durations(check):
    cases = {
        "PT1H2M3S": 3723,
        "P1DT1S": 86401,
        "P0D": 0,
        "P2W": 1_209_600,
        "PT59.9S": 59,
        "PT1,5M": 90,
        **dict.fromkeys(
            [
                "",
                "P",
                "PT",
                "P1DT",
                "P1M",
                "4 min",
                "pt4m",
                "PT4M\n",
                f"P{'9' * 30}D",
                None,
            ]
        ),
    }
    check(cleaning.normalize_iso_durations, cases)


def test_clock_durations(check):
    cases = {
        "90.9": 90,
        '"01:02:03.8"': 3723,
        '" 1 : 90 : 0.9 "': 9000,
        **dict.fromkeys(
            [
                '"90"',
                '"1:30"',
                '"1:xx:30"',
                '"1:2:3:4"',
                '"PT4M"',
                '""',
                '"9e18:0:0"',
                "1e30",
                None,
            ],
            0,
        ),
    }
    check(cleaning.normalize_clock_durations, cases, as_json=True)


@pytest.mark.parametrize(
    "value, seconds",
    [
        ("INTERVAL '1 01:02:03.9' DAY TO SECOND", 90123),
        ("INTERVAL 5 MINUTES", 300),
        ("TIME '01:02:03.9'", 3723),
        ("90.9D", 90),
    ],
)
def test_clock_durations_of_typed_columns(spark, value, seconds):
    assert (
        cleaning.normalize_clock_durations(
            spark.sql(f"SELECT {value} AS value"), "value"
        )
        .first()
        .value
        == seconds
    )


def test_unsupported_column_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="array<int>"):
        cleaning.normalize_counts(spark.sql("SELECT array(1) AS value"), ["value"])
