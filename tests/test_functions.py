"""Tests for exact arithmetic, rounding, date parsing and timezone-naive timestamps."""

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quotemill.functions import exact, numbers, times
from quotemill.operators.columns import conform_to_schema
from tests.brute_force import cents, printed
from tests.helpers import collect_dicts


def evaluate(spark, expression, inputs, data_type="double"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def aggregate(spark, aggregation, groups):
    df = spark.createDataFrame(
        [(key, x) for key, group in enumerate(groups) for x in group],
        "key int, x double",
    )
    return [
        result
        for _, result in sorted(
            exact.aggregate_exactly(df, ["key"], aggregation).collect()
        )
    ]


def assert_exact(spark, groups):
    totals = [sum(map(printed, group)) for group in groups]
    assert aggregate(spark, exact.exact_sum("x"), groups) == list(map(cents, totals))
    assert aggregate(spark, exact.exact_mean("x"), groups) == [
        cents(t / len(g)) for t, g in zip(totals, groups)
    ]


def test_rounding_uses_decimal_representation_of_doubles(spark):
    inputs = [2.675, 2.665, 1.005, -1.015, 0.125, 7.35, 1e300, None]
    assert evaluate(spark, numbers.round_half_even("x"), inputs) == [
        2.68,
        2.66,
        1.0,
        -1.02,
        0.12,
        7.35,
        1e300,
        None,
    ]


def test_rounding_normalizes_negative_zero(spark):
    assert [
        math.copysign(1, x)
        for x in evaluate(spark, numbers.round_half_even("x"), [-0.0, -0.001])
    ] == [1, 1]


def test_mean_rounds_only_exact_ties_to_even(spark):
    just_above_tie = [0.010000000000000002, 0.0] + [0.005] * 998
    groups = [
        [0.01, 0.02],
        [0.02, 0.03],
        [-0.01, -0.02],
        just_above_tie,
        [None],
        [1e300, 3e300],
    ]
    assert aggregate(spark, exact.exact_mean("x"), groups) == [
        0.02,
        0.02,
        -0.02,
        0.01,
        None,
        2e300,
    ]


def test_sum_preserves_cents_beyond_double_precision(spark):
    groups = [[1e15, 0.01], [9e15, 9e15], [1e300], [None]]
    totals = aggregate(spark, exact.exact_sum("x", "decimal(18,2)"), groups)
    assert totals == [Decimal("1000000000000000.01"), None, None, None]


@given(
    st.lists(
        st.lists(st.integers(-(10**12), 10**12) | st.integers(-50, 50), min_size=1),
        min_size=20,
        max_size=40,
    )
)
def test_sums_and_means_match_rational_arithmetic(spark, thousandths):
    groups = [[value / 1000 for value in group] for group in thousandths]
    assert_exact(spark, groups)


def test_sums_and_means_are_exact_at_any_magnitude_and_in_any_order(spark):
    cancellation_cases = [
        [1e16, 0.01, -1e16],
        [1e300, 0.005, 5e-324, -1e300],
        [2e23, -1e23, -1e23, 0.015],
        [-0.005, -1e-30],
    ]
    assert_exact(
        spark,
        [
            list(permutation)
            for group in cancellation_cases
            for permutation in permutations(group)
        ]
        + [[9.9e10] * 10_000],
    )


@given(
    st.lists(st.lists(st.floats(-1e290, 1e290), min_size=1), min_size=20, max_size=40)
)
def test_sums_and_means_of_arbitrary_doubles_match_rational_arithmetic(spark, groups):
    assert_exact(
        spark, [[*group, 0.005, *[-value for value in group[1:]]] for group in groups]
    )


def test_clamp_preserves_null(spark):
    assert evaluate(
        spark, numbers.clamp(col("x"), 0.3, 0.95), [0.1, 0.5, 2.0, None]
    ) == [0.3, 0.5, 0.95, None]


def test_decimal_cast_rounds_half_up_and_nulls_unrepresentable_values(spark):
    df = spark.createDataFrame(
        [(x,) for x in [1.005, -2.665, 99999999.995, math.nan, math.inf]], "x double"
    )
    actual = [row.x for row in conform_to_schema(df, {"x": "decimal(10,2)"}).collect()]
    assert actual == [Decimal("1.01"), Decimal("-2.67"), None, None, None]


def test_parse_date_returns_null_for_invalid_or_malformed_input(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-6-1",
        "2025-06-01 ",
        "2025-06-01\n",
        "2025-06",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(
        spark, times.parse_date(col("x")), ["2024-02-29", *invalid_dates], "string"
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_parse_time_returns_null_for_invalid_or_malformed_input(spark):
    invalid_times = [
        "2025-06-23 24:00:00",
        "2025-06-23 09:30:60",
        "2025-06-23T09:30:00",
        "09:30:00",
        "2025-06-23 09:30:00.5",
    ]
    assert evaluate(spark, times.parse_time(col("x")), invalid_times, "string") == [
        None
    ] * len(invalid_times)


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    dst_gap_df = spark.range(1).select(
        times.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30, 15, 250)).alias("ts")
    )
    result_df = dst_gap_df.select(
        times.start_of_hour("ts"), times.start_of_minute("ts"), times.format_time("ts")
    )
    assert list(collect_dicts(result_df)[0].values()) == [
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:15",
    ]
