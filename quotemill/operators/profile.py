"""Lightweight profiling of stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct, to_json

from quotemill.session import run_concurrently

PREVIEW_ROWS = 5


def profile_table(
    name: str, table: DataFrame, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return one row with the table's row count, column names and a JSON array preview, even for an empty table."""
    json_rows = table.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    # ``take`` stops at the first file that has enough rows; a limit inside the plan would open them all.
    preview = [row_json for (row_json,) in json_rows.take(preview_rows)]
    return table.select(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        lit(",".join(table.columns)).alias("column_names"),
        lit(len(preview)).alias("preview_rows"),
        lit(f"[{','.join(preview)}]").alias("preview"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile one or more named tables concurrently and union the results."""
    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(profile_table, *item) for item in tables.items()]
        ),
    )
