"""Streaming jobs that publish ticks, consume them and aggregate them into minute bars.

The jobs operate on a topic log: rows of partition, offset, key and value. The log can be stored in a directory or
connected to a broker through :mod:`quotemill.streaming.kafka`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import timestamp_ntz_literal, epoch_minutes
from quotemill.operators.groups import join_lookup
from quotemill.operators.minute_bars import (
    MINUTE_KEY,
    TICK_EVENT_SCHEMA,
    build_minute_bars,
    select_tick_events,
)
from quotemill.schemas import QUOTES, TICK_MESSAGES, Schema, to_ddl
from quotemill.session import cached, run_concurrently
from quotemill.sinks.tables import AppendOnlyTable, TableSpec, VersionedTable
from quotemill.sources.ticks import (
    POSITION_COLUMNS,
    TICK_COLUMNS,
    decode_messages,
    encode_messages,
    get_valid_ticks,
)
from quotemill.streaming.batches import Run, for_each_batch
from quotemill.workspace import materialize

_TOPIC_SPEC = TableSpec(
    TICK_MESSAGES,
    keys=("msg_offset",),
    bookkeeping={"trade_date": "date"},
    partition_by="trade_date",
)

_CONSUMER_OUTPUT_SCHEMA: Schema = (
    TICK_MESSAGES
    | {name: QUOTES[name] for name in TICK_COLUMNS}
    | {"decoded": "boolean"}
)

# Spark uses Parquet statistics for data skipping on numeric columns but not on TIMESTAMP_NTZ, hence ``minute_no``.
_TICK_EVENTS_SPEC = TableSpec(
    columns=TICK_EVENT_SCHEMA,
    keys=("minute_no",),
    bookkeeping={"minute_no": "bigint", "hour": "string"},
    partition_by="hour",
)

_MINUTE_BARS_SPEC = TableSpec(
    columns={
        "stock_code": "string",
        "minute_start": "timestamp_ntz",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "tick_count": "bigint",
        "total_volume": "bigint",
    },
    keys=MINUTE_KEY,
    bookkeeping={"hour": "string"},
    partition_by="hour",
)


def open_topic_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open a file-backed topic log. The topic has one partition and uses each quote's ``seq`` as the offset."""
    return AppendOnlyTable(spark, path, _TOPIC_SPEC)


def publish_quotes(
    quotes: DataFrame, watchlist: DataFrame, topic: AppendOnlyTable
) -> None:
    """Append a message for each raw quote that is not already in the topic."""
    position_cols = {"msg_partition": lit(0), "msg_offset": col("seq")}
    time_cols = {"appended_at": timestamp_ntz_literal(), "trade_date": to_date("ts")}
    topic.append_missing(
        encode_messages(quotes.dropDuplicates(["seq"]), watchlist).withColumns(
            position_cols | time_cols
        )
    )


def start_publisher(
    quotes: DataFrame, watchlist: DataFrame, topic: AppendOnlyTable, run: Run
) -> StreamingQuery:
    """Publish a stream of quotes with exactly-once delivery, even when quotes are replayed."""
    name_lookup = materialize(watchlist)
    projected_quotes = quotes.select("seq", "symbol", *TICK_COLUMNS).drop("stock_name")
    return run.start(
        for_each_batch(
            projected_quotes, lambda batch: publish_quotes(batch, name_lookup, topic)
        )
    )


def start_consumer(messages: DataFrame, output_dir: str, run: Run) -> StreamingQuery:
    """Write decoded ticks to ``decoded=true`` and quarantine other messages, as raw bytes, in ``decoded=false``.

    A single file sink writes both partitions, so ticks, rejected messages and offsets are committed together.
    """
    raw_if_undecodable = {
        name: when(~col("decoded"), col(name)) for name in ("msg_key", "msg_value")
    }
    output_df = decode_messages(messages).withColumns(raw_if_undecodable)
    return run.start(
        output_df.writeStream.format("parquet")
        .partitionBy("decoded")
        .option("path", str(output_dir))
    )


def read_consumed_ticks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the typed ticks written by a consumer."""
    return (
        _read_consumer_output(spark, output_dir)
        .filter("decoded")
        .select(*POSITION_COLUMNS, *TICK_COLUMNS)
    )


def read_undecodable_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages quarantined by a consumer."""
    return (
        _read_consumer_output(spark, output_dir)
        .filter("NOT decoded")
        .select(*POSITION_COLUMNS, "appended_at", "msg_key", "msg_value")
    )


class MinuteBars:
    """Maintains one-minute ``bars`` and the tick event log (``sends``) used to recompute them."""

    def __init__(self, spark: SparkSession, path: str):
        self.sends = AppendOnlyTable(spark, f"{path}/sends", _TICK_EVENTS_SPEC)
        self.bars = VersionedTable(spark, f"{path}/bars", _MINUTE_BARS_SPEC)

    def update(self, messages: DataFrame) -> None:
        """Recompute the bars affected by the messages, however late. Replayed batches are not double-counted."""
        hour = format_string(
            "%sT%02d", to_date("minute_start").cast("string"), F.hour("minute_start")
        )
        time_cols = {"minute_no": epoch_minutes("minute_start"), "hour": hour}
        with cached(
            select_tick_events(get_valid_ticks(messages)).withColumns(time_cols)
        ) as events:
            # The collect is bounded at one row per minute. Its values prune the log's hourly partitions and enable
            # data skipping within each partition.
            hour_by_minute = dict(
                events.select("minute_no", "hour").distinct().collect()
            )
            stored_events = self.sends.read_stored(set(hour_by_minute.values()))
            stored_events = stored_events.filter(
                f"minute_no IN ({', '.join(map(str, hour_by_minute)) or 'NULL'})"
            )
            prior_events = join_lookup(
                stored_events,
                events.select(*MINUTE_KEY).distinct(),
                MINUTE_KEY,
                "left_semi",
            )
            bars = build_minute_bars(events.unionByName(prior_events)).withColumn(
                "hour", hour
            )
            run_concurrently(
                messages.sparkSession,
                lambda: self.bars.upsert(bars),
                lambda: self.sends.append(events),
            )


def start_minute_bars(
    messages: DataFrame, minute_bars: MinuteBars, run: Run
) -> StreamingQuery:
    """Start a query that updates minute bars from a stream of tick messages."""
    return run.start(for_each_batch(messages, minute_bars.update))


def _read_consumer_output(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(_CONSUMER_OUTPUT_SCHEMA)).parquet(str(output_dir))
