"""Helpers for building test data and comparing results."""

import json
import math
import os
import time
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.schemas import QUOTES, TABLES, to_ddl
from quotemill.sources.delimited import NUMERIC_FIELD_INDEXES
from quotemill.sources.tables import table_path

MARKET_OPEN = datetime(2025, 6, 23, 9, 30)


def after_open(seconds=0, days=0):
    """Return a timestamp relative to market open on the first trading day."""
    return MARKET_OPEN + timedelta(days=days, seconds=seconds)


def make_quote(seq, code="000001", **overrides):
    """Build a quote that by default is valid, has its own snapshot and is timestamped ``seq`` seconds after open."""
    defaults = {
        "price": 10.0,
        "volume": 100,
        "amount": 1000.0,
        "change_percent": 0.0,
        "market": "sz",
    }
    id_fields = {
        "seq": seq,
        "snapshot_id": seq,
        "stock_code": code,
        "stock_name": f"name {code}",
        "symbol": f"sz{code}",
    }
    return (
        id_fields
        | defaults
        | {"ts": overrides.get("ts") or after_open(seq)}
        | overrides
    )


def make_vendor_record(
    code="000001", name="种业", num_fields=52, prefix="sz", **overrides
):
    """Build a synthetic record in the primary vendor's format. ``overrides`` sets the raw text of numeric fields."""
    numbers = {"price": "10", "volume": "1", "amount": "1"} | overrides
    fields = {1: name, 2: code} | {
        NUMERIC_FIELD_INDEXES[field]: str(text) for field, text in numbers.items()
    }
    return (
        f'v_{prefix}{code}="'
        + "~".join(fields.get(index, "") for index in range(num_fields))
        + '";\n'
    )


def make_poll(poll_id, *records, fetched_at=None):
    """Build a raw poll response from the primary vendor."""
    return {
        "poll_id": poll_id,
        "fetched_at": fetched_at or after_open(poll_id),
        "payload": "".join(records).encode("gbk"),
    }


def make_message(offset, value=None, partition=0, **overrides):
    """Build a tick topic message from raw ``value`` bytes, or from a default tick with ``overrides`` applied."""
    tick = {
        "stock_code": "000001.SZ",
        "timestamp": "2025-06-23 09:30:00",
        "price": 10.0,
        "volume": 100,
    } | overrides
    payload = json.dumps(tick).encode() if value is None else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "appended_at": after_open(offset),
        "msg_value": payload,
    }


def make_bar(day, close, code="000001", **overrides):
    """Build a warehouse bar ``day`` days after the first trading day, with its trade date as the load date."""
    trade_date = MARKET_OPEN.date() + timedelta(days=day)
    row = {
        "stock_code": code,
        "trade_date": trade_date,
        "trading_volume": 100,
        "dt": trade_date.isoformat(),
    }
    return (
        row
        | {"closing_price": None if close is None else Decimal(str(close))}
        | overrides
    )


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the named table's schema. Missing columns are null."""
    schema = TABLES[table_name]
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_quotes_df(spark, rows):
    return make_df(spark, "quotes", rows)


def append_parquet_file(directory, rows, schema=QUOTES):
    """Add a Parquet file to a directory, with a later modification time than any existing file."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    existing_mtimes = [file.stat().st_mtime for file in directory.glob("*.parquet")]
    staging_path = directory / "_landing"
    pq.write_table(make_arrow_table(schema, rows), staging_path)
    new_mtime = max([time.time(), *[mtime + 0.01 for mtime in existing_mtimes]])
    os.utime(staging_path, (new_mtime, new_mtime))
    staging_path.rename(directory / f"{len(existing_mtimes):05}.parquet")


def load(data_dir, name):
    """Read a stored table as a list of dictionaries, without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect columns as sorted tuples, or as sorted values if exactly one column is given."""
    rows = sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns or df.columns))
        ),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


def run_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected, tolerance=0.0):
    """Compare two lists of dictionaries as multisets. Doubles must be equal unless a tolerance is given."""
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted(rows, key=lambda row: _sort_key([row[name] for name in actual[0]]))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\nis not\n{expected_row}"


def _sort_key(row):
    """Build a column-by-column sort key with nulls first, skipping nested values and rounding doubles."""
    scalars = [value for value in row if not isinstance(value, (list, dict))]
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in scalars
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
