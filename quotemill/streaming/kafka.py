"""Kafka source and sink for the tick jobs. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.sources.ticks import encode_messages
from quotemill.streaming.batches import Run, for_each_batch
from quotemill.workspace import materialize

SEND_RETRIES = 3
# All messages for a hot ticker go to one topic partition; these limits spread its backlog across many tasks.
MESSAGES_PER_TASK = 1_000_000
MESSAGES_PER_BATCH = 1_000_000_000


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic log schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "CAST(timestamp AS TIMESTAMP_NTZ) AS appended_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def messages_to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert topic log messages to the schema expected by Spark's Kafka sink."""
    return messages.selectExpr("msg_key AS key", "msg_value AS value")


def stream_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from the checkpointed offsets, or from the earliest offsets if there are none."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": MESSAGES_PER_TASK,
        "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def start_publisher(
    quotes: DataFrame, watchlist: DataFrame, servers: str, topic: str, run: Run
) -> StreamingQuery:
    """Publish a stream of quotes to a Kafka topic with at-least-once delivery.

    A quote replayed in a later batch is resent with identical bytes and deduplicated by the minute bar job.
    Each batch is written by parallel tasks, so consumers should order a ticker's messages by timestamp.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.retries": SEND_RETRIES,
    }
    name_lookup = materialize(watchlist)

    def publish_batch(batch: DataFrame) -> None:
        messages = encode_messages(batch.dropDuplicates(["seq"]), name_lookup)
        messages_to_kafka_records(messages).write.format("kafka").options(
            **options
        ).save()

    return run.start(for_each_batch(quotes, publish_batch))
