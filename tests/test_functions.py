"""Tests that column expressions match plain Python on typical values and edge cases."""

import math
from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from gridcast.functions import dates, metrics, numbers
from gridcast.sources.literals import create_literal_df


def evaluate_expression(spark, expression, values, type_name):
    df = create_literal_df(spark, [(value,) for value in values], f"x {type_name}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_parse_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid = [
        None,
        "",
        "1985",
        "1985-1-7",
        " 1985-01-07",
        "1985-01-07\n",
        "1985-01-07 10:00",
        "1985-02-30",
    ]
    parsed = evaluate_expression(
        spark, dates.parse_date, ["2000-02-29", *invalid], "string"
    )
    assert parsed == [date(2000, 2, 29)] + [None] * len(invalid)


def test_parse_date_with_custom_format(spark):
    parsed = evaluate_expression(
        spark,
        lambda x: dates.parse_date(x, "dd/MM/yyyy"),
        ["07/01/1985", "never"],
        "string",
    )
    assert parsed == [date(1985, 1, 7), None]


def test_age_in_year_ignores_birth_month_and_day(spark):
    birth_dates = [date(1985, 1, 1), date(1985, 12, 31), None]
    assert evaluate_expression(
        spark, lambda x: dates.age_in_year(F.lit(2009), x), birth_dates, "date"
    ) == [24, 24, None]


def test_seconds_between_ignores_daylight_saving(spark):
    start = dates.timestamp_literal(datetime(2025, 3, 9, 1, 30))
    end_times = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 3, 9, 3, 30),
        datetime(2025, 3, 9),
        None,
    ]
    seconds = evaluate_expression(
        spark, lambda end: dates.seconds_between(start, end), end_times, "timestamp_ntz"
    )
    assert seconds == [3600.000001, 7200.0, None, None]


def test_round_half_even_matches_numpy(spark):
    values = [step / 20_000 for step in range(-50, 2_000)]
    assert (
        evaluate_expression(spark, numbers.round_half_even, values, "double")
        == np.round(values, 4).tolist()
    )


def test_format_decimal_matches_python_at_and_near_rounding_ties(spark):
    ties = [step / 2_000 for step in range(-21, 2_100)]
    values = [
        math.nextafter(tie, towards) for tie in ties for towards in (-9, tie, 9)
    ] + [1e-9, 1234567.8915]
    formatted = evaluate_expression(
        spark, lambda x: numbers.format_decimal(x, 3), [*values, None], "double"
    )
    assert formatted == [f"{value:.3f}" for value in values] + [None]


def test_thousands_separators_match_python(spark):
    counts = [0, 999, 12_345, 2**53 + 1]
    assert evaluate_expression(
        spark, numbers.with_thousands_separators, counts, "bigint"
    ) == [f"{n:,}" for n in counts]


def test_is_finite_handles_nan_infinity_and_null(spark):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, numbers.is_finite, values, "double") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_predicted_class_threshold_is_exclusive(spark):
    assert evaluate_expression(
        spark, metrics.predicted_class, [0.5, math.nextafter(0.5, 1)], "double"
    ) == [0, 1]


def test_log_loss_is_finite_for_extreme_log_odds(spark):
    losses = evaluate_expression(
        spark,
        lambda x: metrics.log_loss_from_log_odds(F.lit(1), x),
        [-1e4, 0.0, 1e4],
        "double",
    )
    assert losses == [1e4, math.log(2), 0.0]
