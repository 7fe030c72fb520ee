"""Merge price feeds so that each serves as a fallback for the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from quotemill.operators.groups import latest_per_key
from quotemill.operators.watchlist import with_spellings

# Each feed's stock symbol column, in the priority order used to break timestamp ties.
FEED_SYMBOL_COLUMNS = {"main": "symbol", "backup": "secid", "ticks": "ticker"}


def latest_prices(
    main: DataFrame, backup: DataFrame, ticks: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return each watchlist stock's latest positive price across the parsed feeds, and how many feeds have a price.

    Each feed is aggregated to one row per stock before the shuffle, so duplicates do not affect the result.
    """
    candidates = (
        main.selectExpr("'main'", "symbol", "ts", "poll_id", "record_no", "price")
        .union(
            backup.selectExpr(
                "'backup'", "secid", "fetched_at", "fetch_id", "0", "price"
            )
        )
        .union(
            ticks.selectExpr(
                "'ticks'", "stock_code", "ts", "msg_partition", "msg_offset", "price"
            )
        )
        .toDF("feed", "spelling", "price_ts", "delivery", "position", "price")
        .filter(col("price") > 0)
    )
    latest_per_feed = latest_per_key(
        candidates, ["spelling", "feed"], ["price_ts", "delivery", "position"]
    )
    feed_symbols = [
        struct(
            lit(feed).alias("feed"),
            col(symbol_column).alias("spelling"),
            lit(-rank).alias("preference"),
        )
        for rank, (feed, symbol_column) in enumerate(FEED_SYMBOL_COLUMNS.items())
    ]
    price_struct = when(
        isnotnull("price"), struct("price_ts", "preference", "price", "feed")
    )
    return (
        with_spellings(watchlist)
        .select("stock_code", inline(array(*feed_symbols)))
        .join(latest_per_feed, ["spelling", "feed"], "left")
        .groupBy("stock_code")
        .agg(
            F.max(price_struct).alias("best"),
            count("price").cast("int").alias("feed_count"),
        )
        .select("stock_code", "best.price", "best.price_ts", "best.feed", "feed_count")
    )
