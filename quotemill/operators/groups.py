"""Per-key aggregation, ranking and join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from quotemill.workspace import materialize

# Maximum number of salt buckets per key.
NUM_SALT_BUCKETS = 4096
# Maximum number of keys to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Ties are broken by the greatest remaining columns, left to right, with nulls lowest. Partial aggregation means each
    task shuffles only one row per key.
    """
    columns = df.columns
    sort_columns = [
        *order_by,
        *[name for name in columns if name not in (*keys, *order_by)],
    ]
    latest_df = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(sort_columns)})) AS latest")
    )
    return latest_df.selectExpr(
        *[name if name in keys else f"latest.{name}" for name in columns]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the window group limit before the shuffle only up to a configured threshold. For larger ``n``, salted
    groups are limited first, so no single task receives all rows of a hot key.
    """

    def take_top_n(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, pmod(xxhash64(*df.columns), lit(NUM_SALT_BUCKETS)))
    return take_top_n(df, *keys)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregated lookup table with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits skewed partitions, but
    only when both sides come directly from a shuffle, and a lookup aggregated on the join keys needs no further one.
    Passing one key through a generator hides that partitioning, at the cost of one extra shuffle of the lookup.
    """
    return df.join(
        lookup.withColumn(join_keys[0], explode(array(join_keys[0]))),
        list(join_keys),
        how,
    )


def broadcast_if_small(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize a narrow DataFrame of keys and, if small, broadcast it to avoid shuffling a join's other side."""
    keys_df = materialize(keys_df)
    return broadcast(keys_df) if keys_df.count() <= max_rows else keys_df
