"""Market statistics per snapshot, exchange, day and hour. Each uses a single scan with map-side aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    try_sum,
    when,
    xxhash64,
)

from quotemill.functions.exact import (
    ExactFigure,
    aggregate_exactly,
    exact_mean,
    exact_sum,
)
from quotemill.functions.numbers import is_finite, round_half_even
from quotemill.functions.times import start_of_hour
from quotemill.operators.latest import get_latest_daily_quotes

# Exchange labels: Shenzhen for market sz, Shanghai for everything else.
SHENZHEN_LABEL = "深市"
SHANGHAI_LABEL = "沪市"

EXTREME_COLUMNS = (
    "top_growth_stock",
    "top_growth_value",
    "bottom_growth_stock",
    "bottom_growth_value",
)
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
SKETCH_SIZE_LOG2 = 14


def summarize_snapshots(
    clean_quotes: DataFrame, amount_type: str = "double"
) -> DataFrame:
    """Compute all statistics per cleaned snapshot, including the top gainer and loser and the ``last_update`` time."""
    return aggregate_exactly(
        clean_quotes,
        ["snapshot_id"],
        to_date(F.max("ts")).alias("stat_date"),
        *_summary_aggregates(amount_type),
        round_half_even("max(high_price)").alias("max_high"),
        round_half_even("min(low_price)").alias("min_low"),
        *_direction_counts(),
        *_growth_extreme_aggregates(),
        F.max("ts").alias("last_update"),
    )


def compute_snapshot_statistics(clean_quotes: DataFrame) -> DataFrame:
    """Compute the row count, means, totals, price extremes and up/down/flat counts per cleaned snapshot."""
    return summarize_snapshots(clean_quotes).drop(*EXTREME_COLUMNS, "last_update")


def compute_growth_extremes(clean_quotes: DataFrame) -> DataFrame:
    """Return the top gainer and loser per cleaned snapshot, breaking ties by lowest ``seq``."""
    return clean_quotes.groupBy("snapshot_id").agg(*_growth_extreme_aggregates())


def summarize_by_exchange(clean_quotes: DataFrame) -> DataFrame:
    """Aggregate cleaned quotes per snapshot and exchange."""
    exchange_label = when(col("market") == "sz", SHENZHEN_LABEL).otherwise(
        SHANGHAI_LABEL
    )
    return aggregate_exactly(
        clean_quotes,
        [
            "snapshot_id",
            col("market").alias("market_code"),
            exchange_label.alias("sector"),
        ],
        count("*").alias("stock_count"),
        exact_mean("price").alias("avg_price"),
        round_half_even("max(price)").alias("max_price"),
        round_half_even("min(price)").alias("min_price"),
        exact_mean("change_percent").alias("avg_change"),
        round_half_even("max(change_percent)").alias("max_change"),
        round_half_even("min(change_percent)").alias("min_change"),
        try_sum("volume").alias("total_volume"),
        exact_sum("amount").alias("total_amount"),
        exact_sum("coalesce(market_cap, 0D)").alias("total_market_cap"),
    )


def compute_market_overview(quotes: DataFrame) -> DataFrame:
    """Compute summary metrics per snapshot from deduplicated quotes, cleaned or not. Missing values are ignored."""
    return aggregate_exactly(
        quotes,
        ["snapshot_id"],
        count("*").alias("total_stocks"),
        *_direction_counts(),
        exact_sum("coalesce(market_cap, 0D)").alias("total_market_cap"),
        exact_sum("coalesce(amount, 0D)").alias("total_amount"),
        expr("try_sum(coalesce(volume, 0)) AS total_volume"),
        exact_mean("change_percent").alias("avg_change"),
        exact_mean("price").alias("avg_close_price"),
        F.max("ts").alias("last_update"),
    )


def compute_market_close_statistics(clean_quotes: DataFrame) -> DataFrame:
    """Compute daily statistics from each stock's last clean quote of the day, across all snapshots."""
    closing_quotes = get_latest_daily_quotes(
        clean_quotes, "stock_name", "price", "volume", "amount", "change_percent"
    )
    aggregates = [
        *_summary_aggregates("double"),
        *_direction_counts(),
        *_growth_extreme_aggregates(),
    ]
    return aggregate_exactly(
        closing_quotes, [col("trade_date").alias("stat_date")], *aggregates
    )


def compute_change_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate ``change_percent`` quantiles per day and exchange. Rank error is at most 0.01% of the group size."""
    estimates = percentile_approx(
        "change_percent", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        quotes.filter(is_finite("change_percent"))
        .dropDuplicates(["seq"])
        .groupBy(to_date("ts").alias("trade_date"), "market")
        .agg(
            count("*").alias("quote_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_feed_coverage(quotes: DataFrame) -> DataFrame:
    """Compute hourly row counts and approximate distinct counts of stocks and snapshots.

    Theta sketches are exact up to 16,384 values, have a standard error below 1% beyond that, and are order-independent.
    """
    return quotes.groupBy(start_of_hour("ts").alias("hour_start")).agg(
        count("*").alias("rows_delivered"),
        F.max("ts").alias("last_ts"),
        theta_sketch_estimate(
            theta_sketch_agg(xxhash64("stock_code"), SKETCH_SIZE_LOG2)
        ).alias("approx_stocks"),
        theta_sketch_estimate(theta_sketch_agg("snapshot_id", SKETCH_SIZE_LOG2)).alias(
            "approx_snapshots"
        ),
    )


def _summary_aggregates(amount_type: str) -> list[Column | ExactFigure]:
    return [
        count("*").alias("total_stocks"),
        exact_mean("price").alias("avg_close_price"),
        try_sum("volume").alias("total_volume"),
        exact_sum("amount", amount_type).alias("total_amount"),
        exact_mean("change_percent").alias("avg_change_percent"),
        round_half_even("max(price)").alias("max_price"),
        round_half_even("min(price)").alias("min_price"),
    ]


def _direction_counts() -> list[Column]:
    return [
        expr("count_if(change_percent > 0) AS up_count"),
        expr("count_if(change_percent < 0) AS down_count"),
        expr("count_if(change_percent = 0) AS flat_count"),
    ]


def _growth_extreme_aggregates() -> list[Column]:
    return [
        expr("min_by(stock_name, struct(-change_percent, seq)) AS top_growth_stock"),
        round_half_even("max(change_percent)").alias("top_growth_value"),
        expr("min_by(stock_name, struct(change_percent, seq)) AS bottom_growth_stock"),
        round_half_even("min(change_percent)").alias("bottom_growth_value"),
    ]
