"""Tests for price histories, derived features and formula-based forecasts."""

import math
from datetime import date

import pytest
from quotemill.forecasting.issued import flag_flat_forecasts
from quotemill.operators import history
from quotemill.operators.bars import daily_closes
from tests.helpers import after_open, make_df, make_quote, make_quotes_df, values

TODAY = date(2025, 7, 4)


def make_price_history(spark, prices):
    return history.get_trailing_history(
        make_quotes_df(
            spark,
            [make_quote(seq, price=float(price)) for seq, price in enumerate(prices)],
        )
    )


def get_values_by_horizon(forecasts_df, column):
    return [value for _, value in values(forecasts_df, "horizon", column)]


def test_trailing_history_keeps_latest_points_by_timestamp(spark):
    assert values(make_price_history(spark, range(1, 206)), "point_no", "price") == [
        (n, n + 5.0) for n in range(1, 201)
    ]
    out_of_order_df = make_quotes_df(
        spark,
        [
            make_quote(1),
            make_quote(5),
            make_quote(8, ts=after_open(3)),
            make_quote(9, ts=after_open()),
        ],
    )
    assert values(
        history.get_trailing_history(out_of_order_df, 3), "point_no", "seq"
    ) == [(1, 1), (2, 8), (3, 5)]


def test_short_history_summary_includes_all_prices(spark):
    assert values(history.summarize_history(make_price_history(spark, [2, 2, 1]))) == [
        ("000001", 3, 2.0, 1.0, [2.0, 2.0, 1.0], 1)
    ]


def test_minmax_scale(spark):
    assert values(
        history.minmax_scale(make_price_history(spark, [3, 1, 5])),
        "point_no",
        "scaled_price",
    ) == [
        (1, 0.5),
        (2, 0),
        (3, 1),
    ]
    assert values(
        history.minmax_scale(make_price_history(spark, [4, 4])), "scaled_price"
    ) == [0, 0]


def test_training_sequences_require_full_window_and_target(spark):
    assert history.build_training_sequences(
        make_price_history(spark, range(1, 61)), 60
    ).isEmpty()
    samples_df = history.build_training_sequences(
        make_price_history(spark, range(1, 62)), 60
    )
    assert values(samples_df) == [("000001", 61, [n / 60 for n in range(60)], 1.0)]


@pytest.mark.parametrize(
    ("prices", "confidence"),
    [
        ([5], 0.5),
        ([1, 9] * 4 + [1], 0.5),
        ([5] * 10, 0.95),
        ([100, 102] * 5, 0.9),
        ([1, 9] * 5, 0.3),
        ([1e-300, 1e300] * 5, 0.3),
    ],
)
def test_confidence_decreases_with_volatility(spark, prices, confidence):
    assert values(
        history.compute_volatility_confidence(make_price_history(spark, prices)),
        "confidence",
    ) == [confidence]


def test_flag_flat_forecasts(spark):
    price_series = [
        [1.0, 1.0, math.nan, None],
        [0.0, -0.0],
        [1.0, 1.001],
        [math.inf],
        [],
    ]
    forecast_rows = [
        {"forecast_id": n, "predictions": [{"predicted_price": x} for x in prices]}
        for n, prices in enumerate(price_series)
    ]
    flagged_df = flag_flat_forecasts(
        make_df(
            spark,
            "issued_forecasts",
            [*forecast_rows, *forecast_rows, {"forecast_id": 5}],
        )
    )
    assert [row[2:] for row in values(flagged_df)] == [
        (2, 1, True),
        (2, 1, True),
        (2, 2, False),
    ] + [(0, 0, False)] * 3
