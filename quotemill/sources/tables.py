"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import TABLES, Schema, to_ddl
from quotemill.workspace import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a Parquet file, a directory of files, or a directory of ``dt=`` partitions."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``TABLES``. Filtering on ``dt`` prunes warehouse partitions."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table declared in ``TABLES`` as a file stream."""
    return stream_files(
        spark, table_path(data_dir, name), TABLES[name], files_per_batch
    )


def stream_files(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first. A file is never split across micro-batches."""
    # By default, Spark ignores files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)


def create_empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return spark.sql(
        f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in schema.items())} LIMIT 0"
    )
