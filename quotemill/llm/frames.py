"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from quotemill.llm.arrays import SLICE_BYTES, iter_text_slices
from quotemill.operators.groups import join_lookup
from quotemill.session import temporary_settings
from quotemill.workspace import Folder, new_scratch_path

# Shuffle files are not needed once a table is written, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Scratch:
    """Stores intermediate tables in the shared folder, which truncates lineage and survives executor loss.

    When used as a context manager, it deletes its tables on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, new_scratch_path(spark, label))
        self._names: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame as Parquet and read it back."""
        self._names.append(str(len(self._names)))
        path = self._folder.new_subfolder(self._names[-1])
        with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        for name in self._names:
            self._folder.remove_own(name)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in the shared folder without cleanup, for tables that a returned DataFrame depends on."""
    return Scratch(df.sparkSession, label).store(df)


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash to use in place of long values as a join or grouping key."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value strictly between 0 and 1 that is stable across retries and reruns."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would recompute it on every use."""
    return transform(array(value), body)[0]


def collect_sum(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
):
    """Create a UDF that applies a vectorised kernel to size-bounded slices of each Arrow batch of texts."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return apply


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace an expensive column, wrapped in a generator so that downstream filters do not recompute it."""
    return df.withColumn(name, explode(array(value)))


def balanced_sample(df: DataFrame, label_col: str, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows in deterministic order, balanced across labels as their sizes allow."""
    randomised_df = df.withColumn("draw", deterministic_uniform(lit(seed), *df.columns))
    label_sizes = store(
        randomised_df.groupBy(label_col).agg(
            approx_count_distinct("draw").alias("size")
        ),
        "label-sizes",
    )
    # draw * size approximates a row's rank within its label, so most rows are filtered out before the shuffle.
    ranked_df = join_lookup(randomised_df, label_sizes, [label_col]).withColumn(
        "rank", col("draw") * col("size")
    )
    return (
        ranked_df.filter(col("rank") <= 2 * limit)
        .distinct()
        .orderBy("rank", label_col)
        .limit(limit)
        .select(df.columns)
    )
