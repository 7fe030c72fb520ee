"""Queries for quote cleaning and market statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.quarantine import quarantine_quotes
from quotemill.operators import changes, cleaning, statistics
from quotemill.operators.groups import latest_per_key
from quotemill.operators.latest import (
    filter_closing_snapshot_candidates,
    get_latest_snapshot,
    look_up_quotes,
)
from quotemill.operators.rankings import top_quotes
from quotemill.sources.tables import read_table
from quotemill.workspace import new_scratch_path


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete quotes with positive price and volume, excluding each snapshot's 3-sigma change outliers."""
    return cleaning.clean_quotes(read_table(spark, data_dir, "quotes"))


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine quotes that fail validation and return them with their rejection reason."""
    return quarantine_quotes(
        read_table(spark, data_dir, "quotes"), new_scratch_path(spark, "quarantine")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, rows rejected by each cleaning rule, and output rows per snapshot."""
    return cleaning.cleaning_audit(read_table(spark, data_dir, "quotes"))


def snapshot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, averages, totals, min/max prices and up/down/flat counts per cleaned snapshot."""
    return statistics.compute_snapshot_statistics(clean_quotes(spark, data_dir))


def growth_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top gainer and top loser in each cleaned snapshot."""
    return statistics.compute_growth_extremes(clean_quotes(spark, data_dir))


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's last cleaned snapshot, including the high and low that the serving table omits."""
    candidates_df = filter_closing_snapshot_candidates(
        read_table(spark, data_dir, "quotes")
    )
    summary_df = statistics.summarize_snapshots(cleaning.clean_quotes(candidates_df))
    return latest_per_key(
        summary_df, ["stat_date"], ["last_update", "snapshot_id"]
    ).drop("last_update", "snapshot_id")


def sector_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cleaned snapshot by exchange."""
    return statistics.summarize_by_exchange(clean_quotes(spark, data_dir))


def market_close_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market-wide statistics from each stock's last cleaned quote of the day."""
    return statistics.compute_market_close_statistics(clean_quotes(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard summary metrics per snapshot from deduplicated but uncleaned quotes."""
    return statistics.compute_market_overview(
        cleaning.deduplicate_quotes(read_table(spark, data_dir, "quotes"))
    )


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers in each snapshot."""
    return top_quotes(read_table(spark, data_dir, "quotes"), "change_percent")


def top_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by market cap in each snapshot."""
    return top_quotes(read_table(spark, data_dir, "quotes"), "market_cap")


def quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each watchlist stock in the latest snapshot, flagging whether a quote was found."""
    snapshot_df = get_latest_snapshot(read_table(spark, data_dir, "quotes"))
    return look_up_quotes(snapshot_df, read_table(spark, data_dir, "watchlist"))


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose price differs from the stock's previous quote in arrival order."""
    quotes_df = read_table(spark, data_dir, "quotes").select(
        "seq", "ts", "stock_code", "price"
    )
    return changes.changed_quotes(quotes_df, compared=["price"])


def change_percent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percent change quantiles per exchange to show market breadth and the tails cleaning removes."""
    return statistics.compute_change_quantiles(read_table(spark, data_dir, "quotes"))


def feed_coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct stocks and polls per hour to detect collector outages."""
    return statistics.estimate_feed_coverage(read_table(spark, data_dir, "quotes"))
