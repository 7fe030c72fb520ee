"""Helpers for adding and casting columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from quotemill.schemas import Schema


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how downstream filters reference them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would re-parse a payload
    for every condition. Filters on generator output are not pushed down, so a single-row generator emits the columns.
    """
    return df.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` and cast them to its types.

    Casting a double to a decimal rounds its string representation half away from zero. Non-finite and overflowing
    values become null.
    """
    return df.selectExpr(
        *[
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ]
    )
