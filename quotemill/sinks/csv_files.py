"""CSV reader and writer configured for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import Schema, to_ddl

# Use standard CSV quoting, preserve whitespace, and keep microsecond timestamp precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Compressed and multiline CSV files are not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(
        **_CSV_OPTIONS, compression=compression, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, applying the schema by column position."""
    # The default nullValue also reads ``""`` as null. Use a unique sentinel so only unquoted empty fields become null.
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path)
    )
