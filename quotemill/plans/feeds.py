"""Queries that parse the feeds and join them to the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from quotemill.operators import watchlist
from quotemill.operators.cleaning import deduplicate_quotes
from quotemill.operators.feeds import latest_prices
from quotemill.operators.profile import profile_tables
from quotemill.schemas import TABLES
from quotemill.sources import delimited, json_quotes
from quotemill.sources.tables import read_table, table_path
from quotemill.sources.ticks import get_valid_ticks


def parse_delimited_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the primary vendor's raw GBK payloads into typed quotes."""
    return delimited.parse_delimited_quotes(
        read_table(spark, data_dir, "quote_payloads")
    )


def payload_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll returned quotes, with skipped record counts by reason."""
    return delimited.audit_payloads(read_table(spark, data_dir, "quote_payloads"))


def parse_json_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the backup vendor's raw JSON payloads into prices for watchlist stocks."""
    payloads = read_table(spark, data_dir, "json_payloads")
    return json_quotes.parse_json_quotes(
        payloads, read_table(spark, data_dir, "watchlist")
    )


def watchlist_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist stock with the identifiers used by both vendors and the tick topic."""
    return watchlist.with_spellings(read_table(spark, data_dir, "watchlist"))


def resolve_feed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed identifier to a stock code and market, and flag whether it is on the watchlist."""
    identifiers = {
        "quotes": col("symbol"),
        "json_payloads": col("secid"),
        "tick_messages": make_valid_utf8(col("msg_key").cast("string")),
        "stock_daily_quote": col("stock_code"),
    }
    sources = {
        name: read_table(spark, data_dir, name).select(column)
        for name, column in identifiers.items()
    }
    return watchlist.resolve_identifiers(
        sources, read_table(spark, data_dir, "watchlist")
    )


def restrict_to_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated but otherwise uncleaned quotes for watchlist stocks."""
    quotes = read_table(spark, data_dir, "quotes")
    return deduplicate_quotes(
        watchlist.restrict_to_watchlist(
            quotes, read_table(spark, data_dir, "watchlist")
        )
    )


def attach_stock_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with the stock names used in forecasts and tick messages."""
    quotes = (
        read_table(spark, data_dir, "quotes")
        .select("seq", "ts", "stock_code")
        .distinct()
    )
    enriched = watchlist.attach_names(quotes, read_table(spark, data_dir, "watchlist"))
    return enriched.select(*quotes.columns, "display_name", "message_name")


def latest_price_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per watchlist stock across both vendors and the tick topic."""
    return latest_prices(
        delimited.parse_payloads(read_table(spark, data_dir, "quote_payloads")),
        json_quotes.extract_json_prices(read_table(spark, data_dir, "json_payloads")),
        get_valid_ticks(read_table(spark, data_dir, "tick_messages")),
        read_table(spark, data_dir, "watchlist"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column names and a five-row preview of every table as stored."""
    return profile_tables(
        {name: spark.read.parquet(table_path(data_dir, name)) for name in TABLES}
    )
