"""Industry reports. ``industries`` must have one row per stock with its current industry, which may be null."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, struct, try_sum

from quotemill.functions.exact import aggregate_exactly, exact_mean, exact_sum
from quotemill.functions.numbers import unrounded_mean
from quotemill.operators.bars import get_latest_version, valid_bars
from quotemill.operators.groups import join_lookup, top_n_per_key

TOP_RANKS = 3


def industry_daily_change(bar_loads: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute the unweighted mean change and total traded amount per industry and day from valid bars."""
    return (
        join_lookup(valid_bars(bar_loads), industries, ["stock_code"])
        .groupBy("industry", "trade_date")
        .agg(
            unrounded_mean("change_percent").cast("double").alias("avg_change_percent"),
            F.sum("trading_amount").alias("total_trading_amount"),
        )
    )


def compute_stock_performance(bar_loads: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute the mean daily change and total volume per stock from valid bars."""
    return _aggregate_stock_performance(bar_loads, industries).drop("exact_change")


def get_top_stocks_by_industry(
    bar_loads: DataFrame, industries: DataFrame, max_rank: int = TOP_RANKS
) -> DataFrame:
    """Return the top stocks per industry by mean change. Ties share a ``stock_rank`` and leave gaps, as in SQL RANK.

    Ranking runs on the distinct means and their counts, so large numbers of tied stocks do not cause partition skew.
    """
    stocks = _aggregate_stock_performance(bar_loads, industries).withColumn(
        "mean", struct("industry", "exact_change")
    )
    tie_counts = stocks.groupBy("industry", "exact_change", "mean").agg(
        count("*").alias("tied")
    )
    top_means = top_n_per_key(
        tie_counts, ["industry"], [desc_nulls_last("exact_change")], max_rank, "place"
    )
    rank = (
        F.sum("tied").over(Window.partitionBy("industry").orderBy("place"))
        - col("tied")
        + 1
    )
    ranked = top_means.select("mean", rank.alias("stock_rank")).filter(
        col("stock_rank") <= max_rank
    )
    top_stocks = join_lookup(
        stocks, ranked.withColumn("stock_rank", col("stock_rank").cast("int")), ["mean"]
    )
    return top_stocks.drop("mean", "exact_change")


def compute_index_gap(daily_change: DataFrame, index_loads: DataFrame) -> DataFrame:
    """Join :func:`industry_daily_change` output to the day's published index; ``gap`` is the difference."""
    published_index = get_latest_version(
        index_loads, ["industry_name", "trade_date"]
    ).selectExpr(
        "industry_name AS industry",
        "trade_date",
        "closing_index",
        "change_percent AS index_change_percent",
    )
    return (
        daily_change.filter("industry IS NOT NULL AND trade_date IS NOT NULL")
        .select("industry", "trade_date", "avg_change_percent")
        .join(published_index, ["industry", "trade_date"], "left")
        .withColumn("gap", col("avg_change_percent") - col("index_change_percent"))
    )


def aggregate_industry_fundamentals(
    report_loads: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute financial totals and unweighted means per industry and period. Restatements replace original reports."""
    return (
        join_lookup(
            get_latest_version(report_loads, ["stock_code", "report_period"]),
            industries,
            ["stock_code"],
        )
        .groupBy("industry", "report_period")
        .agg(
            count("*").alias("company_count"),
            F.sum("operating_revenue").alias("total_revenue"),
            F.sum("net_profit").alias("total_net_profit"),
            unrounded_mean("roe").cast("double").alias("avg_roe"),
            unrounded_mean("debt_ratio").cast("double").alias("avg_debt_ratio"),
        )
    )


def compute_live_industry_change(
    daily_quotes: DataFrame, industries: DataFrame
) -> DataFrame:
    """Aggregate live quotes per industry and day. Expects one quote per stock and ``trade_date``."""
    return aggregate_exactly(
        daily_quotes.join(industries, "stock_code"),
        ["industry", "trade_date"],
        count("*").alias("stock_count"),
        exact_mean("change_percent").alias("avg_change_percent"),
        exact_sum("amount").alias("total_amount"),
    )


def _aggregate_stock_performance(
    bar_loads: DataFrame, industries: DataFrame
) -> DataFrame:
    """Aggregate bars per stock before joining industries, so the join shuffles only one row per stock."""
    totals = (
        valid_bars(bar_loads)
        .groupBy("stock_code")
        .agg(
            unrounded_mean("change_percent").alias("exact_change"),
            try_sum("trading_volume").alias("total_volume"),
        )
    )
    return totals.join(industries, "stock_code").selectExpr(
        "stock_code",
        "industry",
        "double(exact_change) AS avg_change",
        "total_volume",
        "exact_change",
    )
