"""Latest quotes by stock, day and snapshot. Quotes are ordered by ``ts``, then ``seq``, never by arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, min_by, struct, to_date

from quotemill.operators.bars import BAR_KEY
from quotemill.operators.cleaning import nullify_non_finite, filter_valid_quotes
from quotemill.operators.groups import broadcast_if_small, join_lookup, latest_per_key

QUOTE_ORDER = ("ts", "seq")


def get_latest_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return ``stock_code``, ``ts``, ``seq`` and ``columns`` of each stock's latest quote. Replays have no effect."""
    return latest_per_key(
        quotes.select("stock_code", *QUOTE_ORDER, *columns), ["stock_code"], QUOTE_ORDER
    )


def get_latest_daily_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest quote per stock and ``trade_date``. See :func:`get_latest_quotes`."""
    dated_quotes = quotes.select(
        "stock_code", to_date("ts").alias("trade_date"), *QUOTE_ORDER, *columns
    )
    return latest_per_key(dated_quotes, BAR_KEY, QUOTE_ORDER)


def get_latest_quote_date(quotes: DataFrame) -> Column:
    """Return the date of the latest quote as a scalar subquery."""
    return quotes.agg(to_date(F.max("ts"))).scalar()


def get_latest_snapshot(df: DataFrame, time_column: str = "ts") -> DataFrame:
    """Return the rows of the latest snapshot by ``time_column``, breaking ties by highest ``snapshot_id``."""
    latest_snapshot_id = df.agg(
        F.max(struct(time_column, "snapshot_id"))["snapshot_id"]
    )
    return df.filter(col("snapshot_id") == latest_snapshot_id.scalar())


def filter_closing_snapshot_candidates(quotes: DataFrame) -> DataFrame:
    """Filter raw quotes to the snapshots that could be the last of their day after cleaning.

    A snapshot's timestamp is that of its latest clean quote. The sigma outlier filter never empties a snapshot, so
    that timestamp falls within the time range of its otherwise valid quotes. A snapshot that ends before another
    starts on the same day can therefore be pruned. Replays do not affect the ranges, so computing them shuffles one
    row per snapshot instead of every quote.
    """
    time_ranges = (
        filter_valid_quotes(quotes)
        .groupBy("snapshot_id")
        .agg(F.min("ts").alias("begins"), F.max("ts").alias("ends"))
        .withColumn("day", expr("IF(date(begins) = date(ends), date(ends), NULL)"))
    )
    latest_starts = time_ranges.groupBy("day").agg(F.max("begins").alias("last_begins"))
    candidates = join_lookup(time_ranges, latest_starts, ["day"], "left").filter(
        "day IS NULL OR ends >= last_begins"
    )
    candidate_ids = broadcast_if_small(candidates.select("snapshot_id"))
    return quotes.join(candidate_ids, "snapshot_id", "left_semi").select(
        *quotes.columns
    )


def look_up_quotes(snapshot: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the snapshot's first quote and a ``found`` flag for each ``stock_code`` in ``stocks``."""
    quote = struct("snapshot_id", "seq", "ts", "stock_name", "price", "change_percent")
    first_quotes = (
        nullify_non_finite(snapshot)
        .groupBy("stock_code")
        .agg(min_by(quote, "seq").alias("quote"))
    )
    return (
        stocks.select("stock_code")
        .join(first_quotes, "stock_code", "left")
        .select("stock_code", isnotnull("quote").alias("found"), "quote.*")
    )
