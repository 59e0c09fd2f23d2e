"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridcast.functions import numbers, text, weather
from tests.support import configured, make_df, values


def assert_function_outputs(spark, function, cases):
    inputs, expected = map(list, zip(*cases))
    input_df = make_df(spark, id=range(len(inputs)), value=inputs)
    results = values(input_df.withColumn("result", function(F.col("value"))), "result")
    assert list(zip(inputs, results)) == list(zip(inputs, expected))


UNPARSEABLE_VALUES = [
    None,
    "\\N",
    "",
    " ",
    "NaN",
    "None",
    "inf",
    "83.5d",
    "0,4",
    "1:",
    ":1",
    "1e999",
    "８３",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lap_seconds(spark, ansi):
    valid_cases = [
        ("1:26.572", 86.572),
        ("83.5", 83.5),
        ("+1.430", 1.43),
        (" 1 :\t2.5\r", 62.5),
    ]
    valid_cases += [(".5", 0.5), ("1e-05", 1e-5), ("1.5:10", 100.0), ("10:00", 600.0)]
    invalid_cases = [
        (value, None)
        for value in (*UNPARSEABLE_VALUES, "1:2:3", "1e308:0", "9" * 100_000 + "x")
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(spark, text.lap_seconds, valid_cases + invalid_cases)


def test_lenient_lap_seconds(spark):
    cases = [
        ("1:2:3", 62.0),
        ("1:2:junk\n:", 62.0),
        ("-1:10", -50.0),
        ("1.5:10", None),
        ("7", 7.0),
    ]
    assert_function_outputs(
        spark,
        text.lap_seconds_lenient,
        cases + [(value, None) for value in UNPARSEABLE_VALUES],
    )


def test_number_and_integer_parsing(spark):
    assert_function_outputs(
        spark,
        text.to_number,
        [(" 2.5 ", 2.5), ("1:2", None), ("2.5mm", None), ("1e999", None)],
    )
    cases = [
        ("+07", 7),
        (" 7", None),
        ("7.0", None),
        ("2147483648", None),
        ("7\n", None),
    ]
    assert_function_outputs(spark, lambda value: text.to_integer(value, "int"), cases)


def test_missing_markers(spark):
    cases = [
        (" \t", True),
        ("\\n", True),
        (" NONE ", True),
        ("nan", True),
        ("null", False),
    ]
    assert_function_outputs(spark, text.is_missing_marker, cases)


def test_split_list_keeps_empty_and_duplicate_items(spark):
    assert_function_outputs(
        spark, text.split_list, [(" a b ,,\ta b\r,", ["a b", "", "a b", ""])]
    )


def test_finite(spark):
    cases = [
        (-1.5, -1.5),
        (1e308, 1e308),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ]
    assert_function_outputs(spark, numbers.finite, [*cases, (math.nan, None)])


def test_array_statistics_skip_nulls_and_preserve_positions(spark):
    slope_cases = [([3, 2, 1], -1.0), ([1, None, 5], 2.0), ([4], 0.0), ([], 0.0)]
    assert_function_outputs(spark, numbers.array_slope, slope_cases)
    assert_function_outputs(
        spark, numbers.array_mean, [([1, None, 5], 3.0), ([None], None)]
    )


def test_row_variance(spark):
    cases = [([1.0, 2.0, 6.0], 7.0), ([1.0, None, 3.0], 2.0), ([None, 9.0, None], 0.0)]
    assert_function_outputs(
        spark, lambda row: numbers.row_variance([row[0], row[1], row[2]]), cases
    )


def test_bins_are_left_inclusive_and_last_bin_includes_max(spark):
    edges = F.lit([0.0, 1.0, 2.0, 3.0])
    cases = [(0.0, 0), (1.0, 1), (3.0, 2)]
    assert_function_outputs(
        spark, lambda value: numbers.bin_by_edges(value, edges, 3), cases
    )


def test_weather_window_is_clamped_to_day_regardless_of_time_zone(spark):
    def get_window_bounds(time):
        # DST starts on this date in Europe/Berlin, so clocks jump from 02:00 to 03:00.
        return F.array(
            *weather.weather_window(weather.session_start(F.lit("2024-03-31"), time))
        )

    def make_timestamps(*hours, minute):
        return [datetime(2024, 3, 31, hour, minute) for hour in hours]

    cases = [
        ("00:30:00", make_timestamps(0, 3, minute=30)),
        ("22:15:00", make_timestamps(21, 23, minute=15)),
    ]
    cases += [("02:30:00", make_timestamps(1, 5, minute=30))]
    cases += [
        (value, [None, None])
        for value in ("14:00", "14:00:00Z", "24:00:00", "\\N", None)
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_function_outputs(spark, get_window_bounds, cases)
