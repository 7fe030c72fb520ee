"""Stock ownership analysis based on the warehouse's shareholder filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct, try_sum

from quotemill.operators.bars import get_latest_version
from quotemill.operators.components import connected_components
from quotemill.operators.groups import join_lookup

# Minimum stake, in percent, to qualify as a major shareholder.
MAJOR_STAKE_PERCENT = 5

_HAS_FILING_KEY = "stock_code IS NOT NULL AND report_date IS NOT NULL"


def compute_shareholder_concentration(holder_loads: DataFrame) -> DataFrame:
    """Compute total reported holdings and the top holder per stock and report date, using each filing's latest load."""
    top_holder = F.max(struct("shareholding_ratio", "shareholder_name"))
    filings = (
        holder_loads.filter(_HAS_FILING_KEY)
        .distinct()
        .groupBy("stock_code", "report_date", "dt")
        .agg(
            count("*").alias("holder_count"),
            try_sum("shareholding_amount").alias("total_shares"),
            F.sum("shareholding_ratio").alias("total_ratio"),
            top_holder["shareholder_name"].alias("top_holder"),
            top_holder["shareholding_ratio"].alias("top_ratio"),
        )
    )
    return get_latest_version(filings, ["stock_code", "report_date"]).drop("dt")


def get_major_holders(
    holder_loads: DataFrame, min_stake_percent: float = MAJOR_STAKE_PERCENT
) -> DataFrame:
    """Return distinct (``stock_code``, ``shareholder_name``) pairs for major stakes in each stock's latest filing."""
    holdings = holder_loads.filter(_HAS_FILING_KEY).withColumn(
        "filing", struct("report_date", "dt")
    )
    latest_filings = holdings.groupBy("stock_code").agg(F.max("filing").alias("filing"))
    major_stakes = holdings.filter(
        isnotnull("shareholder_name") & (col("shareholding_ratio") >= min_stake_percent)
    )
    current_stakes = join_lookup(
        major_stakes, latest_filings, ["stock_code", "filing"], "left_semi"
    )
    return current_stakes.select("stock_code", "shareholder_name").distinct()


def find_ownership_groups(
    holder_loads: DataFrame, min_stake_percent: float = MAJOR_STAKE_PERCENT
) -> DataFrame:
    """Find connected components of stocks linked by common major holders, each labeled by its lowest stock code.

    Each of a holder's stocks is linked to the one with the lowest code, so n holdings need n edges, not all pairs.
    """
    major_stakes = get_major_holders(holder_loads, min_stake_percent)
    anchors = major_stakes.groupBy("shareholder_name").agg(
        F.min("stock_code").alias("anchor")
    )
    edges = join_lookup(major_stakes, anchors, ["shareholder_name"]).select(
        "stock_code", "anchor"
    )
    components = connected_components(edges).toDF("stock_code", "group_code")
    non_root_counts = components.groupBy("group_code").agg(
        count("*").alias("followers")
    )
    stocks = (
        holder_loads.filter(_HAS_FILING_KEY)
        .select("stock_code")
        .distinct()
        .join(components, "stock_code", "left")
        .withColumn("group_code", coalesce("group_code", "stock_code"))
    )
    return join_lookup(stocks, non_root_counts, ["group_code"], "left").selectExpr(
        "stock_code", "group_code", "coalesce(followers, 0) + 1 AS group_size"
    )
