"""Queries that read, validate, export and backfill history CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.history_files import (
    EXPORTED_DAYS,
    archive_bars,
    backfill_history,
    bar_archive,
    export_history,
)
from quotemill.operators.bars import summarise_csv_performance, current_bars, reconcile
from quotemill.sources.history_csv import (
    get_rejected_lines,
    get_latest_csv_bars,
    get_valid_lines,
    parse_lines,
)
from quotemill.sources.tables import read_table
from quotemill.workspace import new_scratch_path


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the history files into typed daily bars."""
    return get_valid_lines(_read_history_lines(spark, data_dir))


def rejected_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history lines that a backfill would quarantine, with their source file and rejection reason."""
    return get_rejected_lines(_read_history_lines(spark, data_dir))


def history_csv_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's mean daily change and longest streak of gains directly from the history files."""
    return summarise_csv_performance(
        get_latest_csv_bars(_read_history_lines(spark, data_dir))
    )


def history_csv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars in the history files that are missing or different in the warehouse."""
    return reconcile(
        get_latest_csv_bars(_read_history_lines(spark, data_dir)),
        _read_warehouse_bars(spark, data_dir),
    )


def history_export_job(
    spark: SparkSession, data_dir: str, days: int = EXPORTED_DAYS
) -> DataFrame:
    """Export each stock's latest daily bars as history CSV and read them back."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return export_history(
        _read_warehouse_bars(spark, data_dir),
        watchlist,
        new_scratch_path(spark, "exports"),
        days,
    ).bars


def history_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the warehouse bars, backfill missing days from the history files and return the archive contents."""
    output_dir = new_scratch_path(spark, "backfill")
    archive = bar_archive(spark, f"{output_dir}/bars")
    archive_bars(_read_warehouse_bars(spark, data_dir), archive, "warehouse")
    backfill_history(
        read_table(spark, data_dir, "history_files"),
        archive,
        f"{output_dir}/quarantine",
    )
    return archive.read()


def _read_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "history_files"))


def _read_warehouse_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(read_table(spark, data_dir, "stock_daily_quote"))
