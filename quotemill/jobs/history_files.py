"""Export daily bars to history CSV files and backfill a bar table from those files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import chain, count, filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, trunc, when

from quotemill.operators.bars import BAR_KEY, BAR_TO_HISTORY_COLUMNS, bar_history
from quotemill.operators.watchlist import attach_names
from quotemill.session import cached
from quotemill.sinks.csv_files import read_csv, write_csv
from quotemill.sinks.tables import AppendOnlyTable, TableSpec
from quotemill.sources.history_csv import (
    CSV_BAR_SCHEMA,
    HEADER,
    get_rejected_lines,
    get_latest_csv_bars,
    parse_lines,
)
from quotemill.workspace import Folder

EXPORTED_DAYS = 30

BAR_ARCHIVE = TableSpec(
    columns={
        **{
            name: data_type
            for name, data_type in CSV_BAR_SCHEMA.items()
            if name != "stock_name"
        },
        "origin": "string",
    },
    keys=BAR_KEY,
    bookkeeping={"trade_month": "date"},
    partition_by="trade_month",
)

QUARANTINED_LINES = TableSpec(
    columns={
        "file_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
        "reject_reason": "string",
    },
    keys=("file_id", "line_no"),
)


@dataclass(frozen=True)
class HistoryExport:
    """An export's output ``path`` and the ``bars`` read back from it."""

    path: str
    bars: DataFrame

    def bars_per_stock(self) -> DataFrame:
        return self.bars.groupBy("stock_code").agg(F.count("*").alias("bar_count"))

    def stock_count(self) -> int:
        return self.bars_per_stock().count()


def export_history(
    bars: DataFrame,
    watchlist: DataFrame,
    output_dir: str,
    days: int = EXPORTED_DAYS,
    export_date: date | None = None,
) -> HistoryExport:
    """Write each stock's latest ``days`` current bars to a new CSV directory named after the export date.

    Subsequent exports for the same date, such as retries, get a numeric suffix.
    """
    latest_bars = attach_names(bar_history(bars, limit=days), watchlist)
    export_df = latest_bars.withColumnsRenamed(
        BAR_TO_HISTORY_COLUMNS | {"display_name": "stock_name"}
    ).select(*CSV_BAR_SCHEMA)
    output_folder = Folder(bars.sparkSession, output_dir)
    base_name = f"history_{export_date or date.today():%Y%m%d}"
    candidate_names = chain(
        [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
    )
    path = output_folder.new_subfolder(
        next(filterfalse(output_folder.exists, candidate_names))
    )
    write_csv(export_df.sortWithinPartitions(*BAR_KEY).toDF(*HEADER), path)
    return HistoryExport(path, read_csv(bars.sparkSession, path, CSV_BAR_SCHEMA))


def bar_archive(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the daily bar archive that backfills write to. The ``origin`` column records each bar's source."""
    return AppendOnlyTable(spark, path, BAR_ARCHIVE)


def archive_bars(bars: DataFrame, archive: AppendOnlyTable, origin: str) -> None:
    """Append bars missing from the archive, one per stock and date. Existing bars are never updated."""
    metadata_cols = {"origin": lit(origin), "trade_month": trunc("trade_date", "month")}
    archive.append_missing(
        bars.withColumnsRenamed(BAR_TO_HISTORY_COLUMNS).withColumns(metadata_cols)
    )


def backfill_history(
    files: DataFrame, archive: AppendOnlyTable, quarantine_dir: str
) -> None:
    """Backfill missing days from the CSV files and quarantine invalid lines. Reruns are idempotent."""
    quarantine = AppendOnlyTable(files.sparkSession, quarantine_dir, QUARANTINED_LINES)
    with cached(
        parse_lines(files).withColumn(
            "line", when(isnotnull("reject_reason"), col("line"))
        )
    ) as lines:
        archive_bars(get_latest_csv_bars(lines), archive, "csv")
        quarantine.append_missing(get_rejected_lines(lines))
