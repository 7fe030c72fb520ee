"""One-minute price bars from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, sha2, struct, unhex

from quotemill.functions.times import start_of_minute
from quotemill.schemas import Schema

MINUTE_KEY = ("stock_code", "minute_start")

# One row per tick message. Producer retries share the same ``digest``, the SHA-256 of the message bytes.
TICK_EVENT_SCHEMA: Schema = {
    "stock_code": "string",
    "minute_start": "timestamp_ntz",
    "ts": "timestamp_ntz",
    "price": "double",
    "volume": "bigint",
    "digest": "binary",
    "msg_partition": "int",
    "msg_offset": "bigint",
}


def select_tick_events(ticks: DataFrame) -> DataFrame:
    """Project priced ticks to the columns needed to build minute bars."""
    derived_columns = {
        "minute_start": start_of_minute("ts"),
        "digest": unhex(sha2("msg_value", 256)),
    }
    return ticks.withColumns(derived_columns).select(*TICK_EVENT_SCHEMA)


def build_minute_bars(tick_events: DataFrame) -> DataFrame:
    """Build one OHLCV bar per ticker and minute. Ticks are deduplicated, keeping the lowest (partition, offset)."""
    unique_ticks = tick_events.groupBy(
        *MINUTE_KEY, "ts", "price", "volume", "digest"
    ).agg(F.min(struct("msg_partition", "msg_offset")).alias("position"))
    sort_key = struct("ts", "position")
    return unique_ticks.groupBy(*MINUTE_KEY).agg(
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        count("*").alias("tick_count"),
        expr("try_sum(coalesce(volume, 0)) AS total_volume"),
    )
