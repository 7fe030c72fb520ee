"""Daily bars: latest versions, lookups and up-day streaks.

Window functions run only after deduplicating to one bar per stock and date, so the number of dates bounds the size of
each window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    row_number,
    try_sum,
    when,
)

from quotemill.operators.groups import latest_per_key, top_n_per_key

BAR_KEY = ("stock_code", "trade_date")
DEFAULT_HISTORY_LIMIT = 100

# Maps quote price columns to daily bar columns.
QUOTE_TO_BAR_COLUMNS = {
    "open_price": "opening_price",
    "price": "closing_price",
    "high_price": "highest_price",
    "low_price": "lowest_price",
}

# Maps warehouse columns to history file columns.
BAR_TO_HISTORY_COLUMNS = {
    "opening_price": "open_price",
    "closing_price": "close_price",
    "highest_price": "high_price",
    "lowest_price": "low_price",
    "trading_volume": "volume",
    "trading_amount": "amount",
}


def get_latest_version(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently loaded row for each key of a warehouse table. Rows with a null key are dropped."""
    return latest_per_key(
        loads.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)), keys, ["dt"]
    )


def current_bars(bar_loads: DataFrame) -> DataFrame:
    """Return the latest warehouse bar per stock and date, including days when trading was halted."""
    return get_latest_version(bar_loads, BAR_KEY)


def valid_bars(bar_loads: DataFrame) -> DataFrame:
    """Return the warehouse bars with a positive close and volume, across all loads."""
    return bar_loads.filter("closing_price > 0 AND trading_volume > 0")


def daily_closes(bar_loads: DataFrame) -> DataFrame:
    """Return the ``closing_price`` per stock and date from the latest load in which that bar is valid."""
    return current_bars(
        valid_bars(bar_loads).select(*BAR_KEY, "closing_price", "dt")
    ).drop("dt")


def bars_on_date(
    bars: DataFrame, trade_date: date | Column, stock_code: str | None = None
) -> DataFrame:
    """Return the bars for ``trade_date``, optionally filtered to one stock."""
    return _filter_by_stocks(bars, None if stock_code is None else [stock_code]).filter(
        col("trade_date") == trade_date
    )


def bar_history(
    bars: DataFrame,
    stock_codes: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    limit: int = DEFAULT_HISTORY_LIMIT,
) -> DataFrame:
    """Return the bars of the given stocks (all by default), ranked newest first in ``recency``.

    If both ``start`` and ``end`` are set, return every bar in that inclusive range. Otherwise return the latest
    ``limit`` bars per stock; a single bound is ignored.
    """
    bars = _filter_by_stocks(bars, stock_codes)
    if start is None or end is None:
        return top_n_per_key(
            bars, ["stock_code"], [desc("trade_date")], limit, "recency"
        )
    newest_first = Window.partitionBy("stock_code").orderBy(desc("trade_date"))
    return bars.filter(col("trade_date").between(start, end)).withColumn(
        "recency", row_number().over(newest_first)
    )


def with_up_day_flags(closes: DataFrame) -> DataFrame:
    """Add ``prev_close`` (the stock's previous close, ignoring date gaps) and ``is_up`` (1 if the close increased)."""
    return closes.withColumn(
        "prev_close", lag("closing_price").over(stock_date_window())
    ).withColumn("is_up", expr("IF(closing_price > prev_close, 1, 0)"))


def with_up_streaks(closes: DataFrame) -> DataFrame:
    """Apply :func:`with_up_day_flags` and add ``up_days``, the number of consecutive up days ending on each date."""
    numbered = with_up_day_flags(closes).withColumn(
        "day_no", row_number().over(stock_date_window())
    )
    last_reset_day = F.max(when(col("is_up") == 0, col("day_no"))).over(
        stock_date_window()
    )
    return numbered.withColumn("up_days", col("day_no") - last_reset_day).drop("day_no")


def consecutive_up_days(closes: DataFrame) -> DataFrame:
    """Return each stock's longest up-day streak and whether it had any up day."""
    return (
        with_up_streaks(closes)
        .groupBy("stock_code")
        .agg(F.max("up_days").alias("max_up_days"), F.max("is_up").alias("had_up_day"))
    )


def summarise_csv_performance(csv_bars: DataFrame) -> DataFrame:
    """Aggregate each stock's date range, total volume, mean daily change and longest up-day streak.

    CSV bars have no change column, so the daily change is derived from consecutive closes.
    """
    traded_bars = csv_bars.filter("close_price > 0 AND volume > 0").withColumnRenamed(
        "close_price", "closing_price"
    )
    return (
        with_up_streaks(traded_bars)
        .groupBy("stock_code")
        .agg(
            count("*").alias("bar_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            try_sum("volume").alias("total_volume"),
            expr("avg((closing_price - prev_close) / prev_close * 100) AS avg_change"),
            F.max("up_days").alias("max_up_days"),
        )
    )


def reconcile(csv_bars: DataFrame, warehouse_bars: DataFrame) -> DataFrame:
    """Return the CSV bars that are absent from (``missing``) or differ from (``differs``) current warehouse bars."""
    csv_df = csv_bars.selectExpr(
        *BAR_KEY, "close_price AS csv_close", "volume AS csv_volume"
    )
    warehouse_df = warehouse_bars.selectExpr(
        *BAR_KEY,
        "closing_price AS warehouse_close",
        "trading_volume AS warehouse_volume",
        "true AS is_stored",
    )
    values_match = expr(
        "csv_close <=> double(warehouse_close) AND csv_volume <=> warehouse_volume"
    )
    return (
        csv_df.join(warehouse_df, list(BAR_KEY), "left")
        .withColumn(
            "finding",
            when(isnull("is_stored"), "missing").when(~values_match, "differs"),
        )
        .filter(isnotnull("finding"))
        .select(
            *BAR_KEY,
            "finding",
            "csv_close",
            "csv_volume",
            "warehouse_close",
            "warehouse_volume",
        )
    )


def stock_date_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by ascending trade date."""
    return Window.partitionBy("stock_code").orderBy("trade_date")


def _filter_by_stocks(bars: DataFrame, stock_codes: Sequence[str] | None) -> DataFrame:
    return (
        bars
        if stock_codes is None
        else bars.filter(col("stock_code").isin(list(stock_codes)))
    )
