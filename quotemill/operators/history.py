"""Retained price history per stock and the features derived from it.

:func:`get_trailing_history` limits the rows per stock before they are shuffled to a single task. Downstream
transformations reuse its partitioning and can safely collect a stock's prices into one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    count,
    desc,
    element_at,
    expr,
    lag,
    least,
    lit,
    nanvl,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_element_at,
    when,
)

from quotemill.functions.numbers import clamp
from quotemill.operators.groups import top_n_per_key
from quotemill.workspace import materialize

HISTORY_LENGTH = 200
RECENT_PRICES = 5

# Confidence is 1 - VOLATILITY_WEIGHT * volatility, clamped to CONFIDENCE_RANGE. Short histories get a neutral value.
VOLATILITY_WEIGHT = 5
CONFIDENCE_RANGE = (0.3, 0.95)
MIN_POINTS_FOR_CONFIDENCE = 10
NEUTRAL_CONFIDENCE = 0.5

POINT_COLUMNS = ("stock_code", "seq", "ts", "price")


def get_trailing_history(
    clean_quotes: DataFrame, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the latest ``length`` points per stock, numbered chronologically in ``point_no``."""
    latest = top_n_per_key(
        clean_quotes.select(*POINT_COLUMNS),
        ["stock_code"],
        [desc("ts"), desc("seq")],
        length,
        "age",
    )
    point_no = F.max("age").over(Window.partitionBy("stock_code")) - col("age") + 1
    return latest.select("stock_code", point_no.alias("point_no"), "seq", "ts", "price")


def merge_histories(
    history: DataFrame, updates: DataFrame, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Merge two :func:`get_trailing_history` results, deduplicating points and ordering late ones by event time.

    Only stocks in ``updates`` are re-sorted. Both inputs are bounded per stock, so one shuffle covers all steps.
    """
    updated_stocks = updates.filter(col("point_no") == 1).select("stock_code")
    points = (
        history.join(updated_stocks, "stock_code", "left_semi")
        .unionByName(updates)
        .select(*POINT_COLUMNS)
    )
    merged = get_trailing_history(points.repartition("stock_code").distinct(), length)
    return merged.unionByName(history.join(updated_stocks, "stock_code", "left_anti"))


def collect_price_series(history: DataFrame) -> DataFrame:
    """Return one row per stock with its chronological ``prices`` array, ``data_points`` count and ``last_ts``."""
    return history.groupBy("stock_code").agg(
        sort_array(collect_list(struct("point_no", "price")))["price"].alias("prices"),
        count("*").cast("int").alias("data_points"),
        F.max("ts").alias("last_ts"),
    )


def summarize_history(history: DataFrame) -> DataFrame:
    """Return each stock's point count, first and last price and last five prices, plus the total stock count."""
    recent_count = least("data_points", lit(RECENT_PRICES))
    summary = materialize(
        collect_price_series(history).select(
            "stock_code",
            "data_points",
            element_at("prices", 1).alias("first_price"),
            element_at("prices", -1).alias("last_price"),
            F.slice("prices", -recent_count, recent_count).alias("last_prices"),
        )
    )
    return summary.withColumn("total_stocks", summary.agg(count("*")).scalar())


def scale_price(price: Column) -> Column:
    """Min-max scale a price, mapping the row's ``scaler_min`` to 0 and ``scaler_max`` to 1."""
    return (price - col("scaler_min")) / _scaler_range()


def unscale_price(scaled_price: Column) -> Column:
    """Invert :func:`scale_price` to recover the original price."""
    return scaled_price * _scaler_range() + col("scaler_min")


def minmax_scale(history: DataFrame) -> DataFrame:
    """Min-max scale prices per stock and include the scaler bounds. A constant series scales to 0."""
    stock_window = Window.partitionBy("stock_code")
    return (
        history.select("stock_code", "point_no", "price")
        .withColumns(
            {
                "scaler_min": F.min("price").over(stock_window),
                "scaler_max": F.max("price").over(stock_window),
            }
        )
        .withColumn("scaled_price", scale_price(col("price")))
    )


def build_training_sequences(history: DataFrame, time_steps: int) -> DataFrame:
    """Build sliding-window samples with ``time_steps`` scaled prices as ``features`` and the next as ``target``."""
    points = sort_array(collect_list(struct("point_no", "scaled_price")))
    series = (
        minmax_scale(history)
        .groupBy("stock_code")
        .agg(points["scaled_price"].alias("scaled"))
    )
    index = col("index")
    return (
        series.select("*", posexplode("scaled").alias("index", "target"))
        .filter(index >= time_steps)
        .select(
            "stock_code",
            (index + 1).alias("point_no"),
            F.slice("scaled", index + 1 - time_steps, time_steps).alias("features"),
            "target",
        )
    )


def compute_volatility_confidence(history: DataFrame) -> DataFrame:
    """Compute each stock's ``volatility`` (population standard deviation of returns) and derived ``confidence``."""
    previous_price = lag("price").over(
        Window.partitionBy("stock_code").orderBy("point_no")
    )
    # Returns that overflow a double produce NaN; treat that as infinite volatility.
    volatility = nanvl("volatility", lit(float("inf")))
    confidence = bround(clamp(1 - VOLATILITY_WEIGHT * volatility, *CONFIDENCE_RANGE), 2)
    is_short_history = col("data_points") < MIN_POINTS_FOR_CONFIDENCE
    return (
        history.withColumn("gain", (col("price") - previous_price) / previous_price)
        .groupBy("stock_code")
        .agg(
            count("*").cast("int").alias("data_points"),
            stddev_pop("gain").alias("volatility"),
        )
        .withColumn(
            "confidence",
            when(is_short_history, NEUTRAL_CONFIDENCE).otherwise(confidence),
        )
    )


def compute_trend_factor(history: DataFrame) -> DataFrame:
    """Compute each stock's ``trend``: the mean of its last two price changes divided by its last price.

    Stocks with fewer than two points are excluded. The trend is null for stocks with exactly two.
    """
    last = element_at("prices", -1)
    third_last = try_element_at("prices", lit(-3))
    return (
        collect_price_series(history)
        .filter(col("data_points") >= 2)
        .select(
            "stock_code",
            "data_points",
            last.alias("last_price"),
            ((last - third_last) / 2 / last).alias("trend"),
        )
    )


def _scaler_range() -> Column:
    return expr("IF(scaler_max > scaler_min, scaler_max - scaler_min, 1D)")
