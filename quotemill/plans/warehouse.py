"""Queries over the warehouse tables: daily bars, companies, financial reports and shareholders."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.jobs.warehouse import (
    BARS,
    COMPANIES,
    count_loads,
    load_daily_bars,
    publish_reports,
    set_up_warehouse,
)
from quotemill.operators import bars, companies, industries, ownership
from quotemill.schemas import WAREHOUSE_TABLES
from quotemill.sinks.warehouse import WarehouseTable
from quotemill.sources.tables import read_table
from quotemill.workspace import new_scratch_path


def register_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the five warehouse tables in a new database, and count rows per load date partition."""
    database = f"warehouse_{uuid.uuid4().hex}"
    source_dfs = {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    set_up_warehouse(spark, new_scratch_path(spark, "warehouse"), database, source_dfs)
    return count_loads(spark, database)


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each stock's last quote per day into a copy of the current daily bars and return the result."""
    target_path = new_scratch_path(spark, "warehouse")
    table = WarehouseTable(spark, target_path, BARS)
    table.add_loads(bars.current_bars(read_table(spark, data_dir, BARS)))
    load_daily_bars(read_table(spark, data_dir, "quotes"), target_path)
    return table.read()


def warehouse_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three warehouse reports and return their union, with a ``report`` column naming the source."""
    report_dfs = [
        df.withColumn("report", lit(name)).withColumnRenamed(
            "avg_change_percent", "avg_change"
        )
        for name, df in publish_reports(
            spark, data_dir, new_scratch_path(spark, "reports")
        ).items()
    ]
    key_columns = ["report", "industry", "trade_date", "stock_code"]
    metric_columns = [
        "avg_change",
        "total_trading_amount",
        "total_volume",
        "stock_rank",
        "max_up_days",
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    ).select(key_columns + metric_columns)


def current_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each company."""
    return companies.current_companies(read_table(spark, data_dir, COMPANIES))


def quotes_by_date(
    spark: SparkSession,
    data_dir: str,
    trade_date: date = date(2025, 6, 16),
    stock_code: str | None = None,
) -> DataFrame:
    """Return the current daily bars for a trade date, optionally filtered to one stock."""
    return bars.bars_on_date(
        _read_current_bars(spark, data_dir), trade_date, stock_code
    )


def history_range(
    spark: SparkSession,
    data_dir: str,
    stock_codes: Sequence[str] | None = None,
    start: date = date(2025, 3, 3),
    end: date = date(2025, 4, 30),
) -> DataFrame:
    """Return daily bars in a date range, numbered newest first and optionally filtered by stock code."""
    return bars.bar_history(
        _read_current_bars(spark, data_dir), stock_codes, start, end
    )


def recent_history(
    spark: SparkSession, data_dir: str, stock_codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest 100 daily bars per stock, optionally filtered by stock code.

    This is the fallback for requests without a complete date range.
    """
    return bars.bar_history(_read_current_bars(spark, data_dir), stock_codes)


def enrich_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid bars with the company's industry and other attributes."""
    return companies.enrich_with_company(
        read_table(spark, data_dir, BARS), read_table(spark, data_dir, COMPANIES)
    )


def industry_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average percent change and total traded amount per industry and day."""
    return industries.industry_daily_change(
        read_table(spark, data_dir, BARS), _read_industries(spark, data_dir)
    )


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's industry, average daily change and total volume."""
    return industries.compute_stock_performance(
        read_table(spark, data_dir, BARS), _read_industries(spark, data_dir)
    )


def top_three_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stocks per industry by average daily change, including ties."""
    return industries.get_top_stocks_by_industry(
        read_table(spark, data_dir, BARS), _read_industries(spark, data_dir)
    )


def up_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid closing price exceeds the previous close, for known companies only."""
    flagged_df = bars.with_up_day_flags(
        bars.daily_closes(read_table(spark, data_dir, BARS))
    )
    return companies.filter_by_known_companies(
        flagged_df, read_table(spark, data_dir, COMPANIES)
    )


def consecutive_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest streak of consecutive up days for each known company."""
    streaks_df = bars.consecutive_up_days(
        bars.daily_closes(read_table(spark, data_dir, BARS))
    )
    return companies.filter_by_known_companies(
        streaks_df, read_table(spark, data_dir, COMPANIES)
    )


def industry_index_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each industry's average daily change with the change in its published index."""
    return industries.compute_index_gap(
        industry_daily_change(spark, data_dir),
        read_table(spark, data_dir, "industry_index"),
    )


def industry_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, net profit, return on equity and debt ratio by industry and reporting period."""
    financials_df = read_table(spark, data_dir, "financial_indicators")
    return industries.aggregate_industry_fundamentals(
        financials_df, _read_industries(spark, data_dir)
    )


def shareholder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined stake of reported shareholders and the largest holder per stock and report date."""
    return ownership.compute_shareholder_concentration(
        read_table(spark, data_dir, "shareholder_structure")
    )


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stocks linked by common major shareholders."""
    return ownership.find_ownership_groups(
        read_table(spark, data_dir, "shareholder_structure")
    )


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.current_bars(read_table(spark, data_dir, BARS)).drop("dt")


def _read_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.current_industries(read_table(spark, data_dir, COMPANIES))
