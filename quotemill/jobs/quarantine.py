"""Quarantine quotes rejected during cleaning so they can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.operators.cleaning import REQUIRED_COLUMNS, rejected_quotes
from quotemill.schemas import QUOTES
from quotemill.sinks.tables import AppendOnlyTable, TableSpec

QUARANTINED_QUOTES = TableSpec(
    columns={
        **{
            name: QUOTES[name]
            for name in ("seq", "snapshot_id", "stock_code", *REQUIRED_COLUMNS)
        },
        "reject_reason": "string",
        "lower_bound": "double",
        "upper_bound": "double",
    },
    keys=("seq",),
)


def quarantine_quotes(quotes: DataFrame, quarantine_dir: str) -> DataFrame:
    """Append rejected quotes and their reject reasons to the quarantine table and return it. Reruns are idempotent."""
    table = AppendOnlyTable(quotes.sparkSession, quarantine_dir, QUARANTINED_QUOTES)
    table.append_missing(rejected_quotes(quotes))
    return table.read()
