"""Read and validate history CSV files (nine-column daily bars) line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from quotemill.functions.numbers import is_finite_sql
from quotemill.functions.times import parse_date
from quotemill.operators.bars import BAR_KEY
from quotemill.operators.columns import with_expensive_columns
from quotemill.operators.groups import broadcast_if_small, latest_per_key
from quotemill.schemas import Schema
from quotemill.workspace import materialize

# Expected CSV header, and the output name and type of each column, in the same order.
HEADER = (
    "stock_code",
    "stock_name",
    "date",
    "open",
    "close",
    "high",
    "low",
    "volume",
    "amount",
)
CSV_BAR_SCHEMA: Schema = {
    "stock_code": "string",
    "stock_name": "string",
    "trade_date": "date",
    "open_price": "double",
    "close_price": "double",
    "high_price": "double",
    "low_price": "double",
    "volume": "bigint",
    "amount": "double",
}

_BYTE_ORDER_MARK = "\ufeff"
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_LINES_PER_CHUNK = 1024


def load_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV directory in the ``history_files`` schema, with one row per line and a ``lines_before`` column.

    Files of any size are read in splits. Lines are numbered within each split, and only one row per split is
    shuffled to compute the line offsets. The ``file_id`` changes when the file's content changes.
    """
    raw_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    aliases = {
        "file_path": "file_name",
        "file_block_start": "split",
        "file_modification_time": "exported_at",
    }
    metadata_cols = [
        col(f"_metadata.{field}").alias(name) for field, name in aliases.items()
    ]
    lines = materialize(
        raw_df.select(
            *metadata_cols, monotonically_increasing_id().alias("id"), "value"
        )
    )

    window_spec = "PARTITION BY file_name ORDER BY split"
    split_stats = lines.groupBy("file_name", "split").agg(
        F.min("id").alias("first_id"),
        count("*").alias("size"),
        F.sum(F.hash("value")).alias("digest"),
    )
    split_offsets = split_stats.selectExpr(
        "file_name",
        "split",
        "xxhash64(file_name, sum(digest) OVER (PARTITION BY file_name)) AS file_id",
        f"sum(size) OVER ({window_spec}) - size - first_id AS shift",
    )
    return lines.join(broadcast_if_small(split_offsets), ["file_name", "split"]).select(
        "file_id",
        "file_name",
        col("exported_at").cast("timestamp_ntz"),
        concat(make_valid_utf8("value"), lit("\n")).alias("csv_text"),
        (col("id") + col("shift")).alias("lines_before"),
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into typed fields and a ``reject_reason`` (null for valid lines).

    Lines are split here because Spark's CSV reader has no line numbers and repairs stray quotes and missing fields.
    Validation costs far more than a shuffle, so large files are first repartitioned across many tasks.
    """
    file_cols = ("file_id", "file_name", "exported_at")
    text, line = col("csv_text"), col("line")
    line_offset = col("lines_before") if "lines_before" in files.columns else lit(0)
    text = when(
        (line_offset == 0) & text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    lines = (
        files.select("*", posexplode(split(text, r"\r?\n")).alias("index", "line"))
        .filter(~line.isin("", ",".join(HEADER)))
        .select(*file_cols, (line_offset + col("index") + 1).alias("line_no"), "line")
        .repartition("file_id", expr(f"line_no DIV {_LINES_PER_CHUNK}"))
    )
    lines = with_expensive_columns(lines, fields=_split_fields(line))
    typed_cols = {
        name: _cast_field(index, data_type)
        for index, (name, data_type) in enumerate(CSV_BAR_SCHEMA.items())
    }
    return with_expensive_columns(lines, **typed_cols).select(
        *file_cols, "line_no", "line", *CSV_BAR_SCHEMA, _reject_reason()
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the typed bar for each valid line, including duplicates."""
    return lines.filter(isnull("reject_reason")).select(
        "file_id", "line_no", *CSV_BAR_SCHEMA
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw text of each rejected line with its source file and reject reason."""
    return lines.filter(isnotnull("reject_reason")).select(
        "file_id", "file_name", "line_no", "line", "reject_reason"
    )


def get_latest_csv_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate bars by stock and date, keeping the last exported line when files overlap or contain corrections."""
    order_cols = ["exported_at", "file_id", "line_no"]
    valid_bars = lines.filter(isnull("reject_reason")).select(
        *CSV_BAR_SCHEMA, *order_cols
    )
    return latest_per_key(valid_bars, BAR_KEY, order_cols).drop(*order_cols)


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)
    unquoted = transform(
        raw_fields,
        lambda field: replace(
            regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"')
        ),
    )
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(raw_fields, ",") == line, unquoted
    )


def _cast_field(index: int, data_type: str) -> Column:
    text = nullif(get("fields", index), lit(""))
    return parse_date(text) if data_type == "date" else text.try_cast(data_type)


def _reject_reason() -> Column:
    """Return the first validation rule that a line fails.

    Spark's casts accept whitespace and literals such as ``1f``, so these are rejected explicitly.
    """
    error_conditions = []
    for data_type, invalid_char_pattern in (
        ("double", "[^0-9eE+.-]"),
        ("bigint", "[^0-9+-]"),
    ):
        field_exprs = {
            name: f"get(fields, {index})"
            for index, name in enumerate(CSV_BAR_SCHEMA)
            if CSV_BAR_SCHEMA[name] == data_type
        }
        error_conditions.append(
            f"concat({', '.join(field_exprs.values())}) RLIKE '{invalid_char_pattern}'"
        )
        for name, field_expr in field_exprs.items():
            error_conditions.append(
                f"({field_expr} != '' AND ({is_finite_sql(f'double({name})')}) IS NOT TRUE)"
            )
    return expr(
        f"""CASE WHEN size(fields) IS DISTINCT FROM {len(HEADER)} THEN 'bad_fields'
                 WHEN stock_code IS NULL THEN 'no_code'
                 WHEN trade_date IS NULL THEN 'bad_date'
                 WHEN {" OR ".join(error_conditions)} THEN 'bad_number' END AS reject_reason"""
    )
