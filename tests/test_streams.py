"""Tests that streaming results match a single batch run, regardless of micro-batching, replays and restarts."""

import os
import time
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from quotemill.operators.companies import current_industries
from quotemill.operators.history import get_trailing_history
from quotemill.plans.feeds_sql import ATTACH_STOCK_NAME
from quotemill.schemas import TICK_MESSAGES
from quotemill.sources.tables import read_table
from quotemill.streaming import kafka, ticks
from tests import brute_force
from tests.brute_force import cents, group_by, printed
from tests.helpers import (
    assert_same_rows,
    after_open,
    make_df,
    load,
    make_message,
    collect_dicts,
    run_duckdb,
    values,
)


def split_into_three_batches(rows, key):
    groups = [
        group for _, group in sorted(group_by(rows, lambda row: row[key]).items())
    ]
    boundaries = [len(groups) * index // 3 for index in range(4)]
    return [
        [row for group in groups[start:end] for row in group]
        for start, end in zip(boundaries, boundaries[1:])
    ]


def assert_matches_reference_sql(df, data_dir, sql):
    assert_same_rows(collect_dicts(df), run_duckdb(data_dir, sql).to_pylist())


def raise_storage_error(*_):
    raise OSError("storage went away")


def poll_order(row):
    return row["ts"], row["poll_id"]


def expected_statistics(poll_responses):
    """Return one tuple per day containing the expected stored statistics followed by the bar count."""
    daily_stats = []
    for day, rows in sorted(
        group_by(
            brute_force.parse_polls(poll_responses), lambda row: row["ts"].date()
        ).items()
    ):
        cleaned_snapshots = [
            brute_force.clean_snapshot(group)
            for _, group in sorted(group_by(rows, poll_order).items())
        ]
        last_snapshot = [group for group in cleaned_snapshots if group][-1]
        prices, changes, amounts = (
            [printed(row[name]) for row in last_snapshot]
            for name in ("price", "change_percent", "amount")
        )
        top_gainer, top_loser = (
            last_snapshot[changes.index(agg_func(changes))]["stock_name"]
            for agg_func in (max, min)
        )
        base_metrics = [
            len(last_snapshot),
            sum(prices) / len(last_snapshot),
            sum(row["volume"] for row in last_snapshot),
            sum(amounts),
        ]
        direction_counts = [
            sum(x > 0 for x in changes),
            sum(x < 0 for x in changes),
            changes.count(0),
        ]
        metrics = [
            *base_metrics,
            sum(changes) / len(last_snapshot),
            max(prices),
            min(prices),
            *direction_counts,
            top_gainer,
            max(changes),
            top_loser,
            min(changes),
        ]
        rounded_metrics = [
            value if isinstance(value, (int, str)) else Decimal(str(cents(value)))
            for value in metrics
        ]
        daily_stats.append(
            (day, *rounded_metrics, len({row["stock_code"] for row in rows}))
        )
    return daily_stats


def test_duplicate_tick_is_ordered_by_lowest_partition_and_offset(spark, tmp_path):
    minute_bars = ticks.MinuteBars(spark, str(tmp_path))
    minute_bars.update(
        make_df(
            spark,
            "tick_messages",
            [
                make_message(1, partition=1, price=1),
                make_message(2, partition=1, price=2),
            ],
        )
    )
    assert values(minute_bars.bars.read()) == [
        ("000001.SZ", after_open(), 1, 2, 1, 2, 2, 200)
    ]
    minute_bars.update(
        make_df(
            spark,
            "tick_messages",
            [make_message(9, price=2), make_message(10, price=0)],
        )
    )
    assert values(minute_bars.bars.read()) == [
        ("000001.SZ", after_open(), 2, 2, 1, 1, 2, 200)
    ]


def test_kafka_records_round_trip_through_messages(spark):
    record_sql = f"SELECT X'6B' AS key, X'76' AS value, 2 AS partition, 7L AS offset, TIMESTAMP '{after_open()}' AS timestamp"
    messages_df = kafka.kafka_records_to_messages(spark.sql(record_sql))
    assert (messages_df.dtypes, values(messages_df)) == (
        list(TICK_MESSAGES.items()),
        [(7, 2, after_open(), b"k", b"v")],
    )
    assert collect_dicts(kafka.messages_to_kafka_records(messages_df)) == [
        {"key": b"k", "value": b"v"}
    ]


def test_late_tick_update_reads_only_affected_hour_partitions(spark, tmp_path):
    def make_tick(offset, time_of_day):
        return make_message(offset, timestamp=f"2025-06-23 {time_of_day}")

    minute_bars = ticks.MinuteBars(spark, str(tmp_path))
    minute_bars.update(
        make_df(
            spark,
            "tick_messages",
            [
                make_tick(1, "09:30:00"),
                make_tick(2, "10:30:00"),
                make_tick(3, "11:30:00"),
            ],
        )
    )
    # Corrupt the 10:00 partition so the update fails if it is not pruned.
    for file in tmp_path.glob("sends/hour=*T10/*.parquet"):
        file.write_bytes(b"damaged")
    minute_bars.update(
        make_df(
            spark, "tick_messages", [make_tick(4, "09:30:10"), make_tick(5, "11:30:10")]
        )
    )
    assert values(minute_bars.bars.read(), "tick_count") == [1, 2, 2]
