"""Set up the warehouse, load the live feed into it, and publish its reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, count, date_sub, lit

from quotemill.operators.bars import (
    BAR_KEY,
    QUOTE_TO_BAR_COLUMNS,
    consecutive_up_days,
    daily_closes,
)
from quotemill.operators.columns import conform_to_schema
from quotemill.operators.companies import current_industries, filter_by_known_companies
from quotemill.operators.groups import join_lookup, latest_per_key
from quotemill.operators.industries import (
    industry_daily_change,
    get_top_stocks_by_industry,
)
from quotemill.operators.latest import QUOTE_ORDER, get_latest_daily_quotes
from quotemill.schemas import QUOTES, WAREHOUSE_TABLES
from quotemill.session import run_concurrently
from quotemill.sinks.tables import AppendOnlyTable, TableSpec, VersionedTable
from quotemill.sinks.warehouse import (
    WarehouseTable,
    create_database,
    get_load_dates,
    read_catalog_table,
)
from quotemill.sources.tables import read_table
from quotemill.workspace import materialize

BARS = "stock_daily_quote"
COMPANIES = "stock_company_info"

# Bars have no time of day, so each source quote's timestamp and sequence number are tracked in a separate log.
_SOURCE_QUOTE_COLUMNS = {name: QUOTES[name] for name in QUOTE_ORDER}
_SOURCE_LOG_LAYOUT = TableSpec(
    {"stock_code": "string", "dt": "string", **_SOURCE_QUOTE_COLUMNS},
    ("stock_code", "dt"),
    QUOTE_ORDER,
    partition_by="dt",
)


def set_up_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    database: str,
    loads: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the given loads as raw data, then register all five tables in ``database``. Reruns add only new rows."""

    def set_up_table(name: str) -> None:
        table = WarehouseTable(spark, warehouse_dir, name)
        if loads and name in loads:
            table.add_loads(loads[name])
        table.declare(database)

    create_database(spark, warehouse_dir, database)
    run_concurrently(spark, *[partial(set_up_table, name) for name in WAREHOUSE_TABLES])


def count_loads(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count of each ``dt`` partition of the registered tables."""
    table_dfs = [
        read_catalog_table(spark, database, name).select(lit(name), "dt")
        for name in WAREHOUSE_TABLES
    ]
    combined = reduce(DataFrame.union, table_dfs).toDF("table_name", "dt")
    return combined.groupBy("table_name", "dt").agg(count("*").alias("row_count"))


def build_closing_bars(quotes: DataFrame) -> DataFrame:
    """Convert each stock's last raw quote per day to a bar with that date as ``dt``, keeping ``ts`` and ``seq``."""
    column_mapping = QUOTE_TO_BAR_COLUMNS | {
        "volume": "trading_volume",
        "amount": "trading_amount",
    }
    closing_quotes = get_latest_daily_quotes(
        quotes, *column_mapping, "change_percent", "turnover_rate", "pe_ratio"
    )
    bars = closing_quotes.withColumnsRenamed(column_mapping).withColumn(
        "dt", col("trade_date")
    )
    return conform_to_schema(bars, WAREHOUSE_TABLES[BARS] | _SOURCE_QUOTE_COLUMNS)


def load_daily_bars(
    quotes: DataFrame, warehouse_dir: str, database: str | None = None
) -> None:
    """Upsert the quotes' closing bars into the warehouse, replacing all existing bars for the same stock and day.

    Quotes may arrive out of order across any number of runs: a bar loaded from a newer quote is preserved. Only
    partitions with inserted or deleted bars are rewritten, and new partitions are registered in ``database``, if given.
    The load is idempotent, and rerunning it completes a failed run.
    """
    table = WarehouseTable(quotes.sparkSession, warehouse_dir, BARS)
    table.finish_rewrites()
    closing_bars = materialize(build_closing_bars(quotes))
    latest_sources = _update_source_log(
        closing_bars, f"{warehouse_dir}/_sources/{BARS}"
    )
    latest_bars = closing_bars.join(
        latest_sources, list(_SOURCE_LOG_LAYOUT.columns), "left_semi"
    )
    existing = table.read()
    updates = materialize(latest_bars.select(*table.schema))
    update_keys = updates.select(*BAR_KEY)

    upsert_dates = get_load_dates(updates)
    replaced = materialize(
        join_lookup(
            existing.filter(_trade_date_filter(upsert_dates)),
            update_keys,
            BAR_KEY,
            "left_semi",
        )
    )
    delete_only_dates = get_load_dates(replaced) - upsert_dates
    retained = join_lookup(
        existing.filter(col("dt").isin(upsert_dates | delete_only_dates)),
        update_keys,
        BAR_KEY,
        "left_anti",
    )
    emptied_dates = delete_only_dates - get_load_dates(
        retained.filter(col("dt").isin(delete_only_dates))
    )
    table.rewrite_loads(retained.unionByName(updates), replaced, emptied_dates)
    if database:
        create_database(quotes.sparkSession, warehouse_dir, database)
        table.declare(database)


def publish_reports(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the three reports under ``output_dir``, each in its own Parquet directory, and read them back."""
    bar_loads = read_table(spark, warehouse_dir, BARS)
    company_loads = read_table(spark, warehouse_dir, COMPANIES)
    industries = current_industries(company_loads)
    streaks = filter_by_known_companies(
        consecutive_up_days(daily_closes(bar_loads)), company_loads
    )
    reports = {
        "industry_daily_change": industry_daily_change(bar_loads, industries),
        "top_three_stocks": get_top_stocks_by_industry(bar_loads, industries),
        "consecutive_up_days": streaks.select("stock_code", "max_up_days"),
    }

    def publish(name: str) -> DataFrame:
        reports[name].write.mode("overwrite").parquet(f"{output_dir}/{name}")
        return spark.read.schema(reports[name].schema).parquet(f"{output_dir}/{name}")

    return dict(
        zip(
            reports,
            run_concurrently(spark, *[partial(publish, name) for name in reports]),
        )
    )


def _update_source_log(closing_bars: DataFrame, path: str) -> DataFrame:
    """Append source quotes newer than those already logged, and return the latest entry per bar for the input dates.

    The latest entry takes precedence, so the log can be plain append-only Parquet and a rerun completes a partial write.
    """
    log = AppendOnlyTable(closing_bars.sparkSession, path, _SOURCE_LOG_LAYOUT)
    dates = get_load_dates(closing_bars)
    # Legacy warehouses store their entries in versioned directories, which are still read but never written.
    existing = log.read(dates).unionByName(
        VersionedTable(closing_bars.sparkSession, path, _SOURCE_LOG_LAYOUT).read(dates)
    )
    entries = existing.unionByName(closing_bars.select(*_SOURCE_LOG_LAYOUT.columns))
    latest_entries = materialize(
        latest_per_key(entries, _SOURCE_LOG_LAYOUT.keys, _SOURCE_LOG_LAYOUT.version)
    )
    log.append(latest_entries.subtract(existing))
    return latest_entries


def _trade_date_filter(trade_dates: Collection[str]) -> Column:
    """Build a predicate that checks whether ``trade_date`` is in ``trade_dates``.

    Predicates pushed down to Parquet use a calendar that skips ten days of October 1582. The exact match therefore
    compares strings, which Spark evaluates itself, and only a lower bound with a safety margin is pushed down.
    """
    dates = array(*[lit(day).cast("date") for day in trade_dates]).cast("array<date>")
    return (col("trade_date") >= date_sub(array_min(dates), 10)) & col(
        "trade_date"
    ).cast("string").isin(trade_dates)
