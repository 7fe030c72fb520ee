"""Upsert as a DataFrame transformation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
    preserved_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target``, returning one row per key.

    Values, including nulls, come from the row with the highest ``version_columns``, and ties keep the target row.
    Replayed and stale updates therefore have no effect, and update order does not matter. Without ``version_columns``,
    updates always take precedence. For existing keys, ``preserved_columns`` retain their target values.
    """
    columns = target.columns
    update_columns = [
        name
        for name in columns
        if name not in (*keys, *version_columns, *preserved_columns)
    ]
    precedence = (
        [*version_columns, "is_stored"] if version_columns else ["NOT is_stored"]
    )
    aggregates = [
        expr(f"max(struct({', '.join([*precedence, *update_columns])})) AS winner")
    ]
    if preserved_columns:
        aggregates.append(
            expr(
                f"max(struct({', '.join(['is_stored', *version_columns, *preserved_columns])})) AS original"
            )
        )
    combined = target.withColumn("is_stored", lit(True)).unionByName(
        updates.withColumn("is_stored", lit(False))
    )
    prefixes = dict.fromkeys(keys, "") | dict.fromkeys(preserved_columns, "original.")
    return (
        combined.groupBy(*keys)
        .agg(*aggregates)
        .selectExpr(*[prefixes.get(name, "winner.") + name for name in columns])
    )
