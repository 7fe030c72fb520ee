"""The five keyed serving tables that applications read, and the transforms that load quotes and forecasts into them.

Each row stores its source timestamp and sequence number, so late or replayed batches never overwrite newer data.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemill.forecasting.issued import flatten_predictions
from quotemill.functions.times import timestamp_ntz_literal
from quotemill.operators.bars import BAR_KEY, QUOTE_TO_BAR_COLUMNS
from quotemill.operators.columns import conform_to_schema
from quotemill.operators.latest import (
    get_latest_quotes,
    get_latest_daily_quotes,
    get_latest_quote_date,
)
from quotemill.operators.statistics import summarize_snapshots
from quotemill.schemas import WIDE_SEQ_TYPE, Schema
from quotemill.session import run_concurrently
from quotemill.sinks.tables import BUCKET_COLUMN, TableSpec, VersionedTable

UNKNOWN_MARKET = "unknown"

# The twelve persisted quote measures and their storage types.
STORED_MEASURES: Schema = {
    "price": "decimal(10,2)",
    "open_price": "decimal(10,2)",
    "high_price": "decimal(10,2)",
    "low_price": "decimal(10,2)",
    "prev_close": "decimal(10,2)",
    "price_change": "decimal(10,2)",
    "change_percent": "decimal(10,4)",
    "volume": "bigint",
    "amount": "decimal(18,2)",
    "turnover_rate": "decimal(10,4)",
    "market_cap": "decimal(18,2)",
    "pe_ratio": "decimal(10,4)",
}

_SOURCE_QUOTE_SCHEMA: Schema = {
    "source_ts": "timestamp_ntz",
    "source_seq": WIDE_SEQ_TYPE,
}
_SOURCE_COLUMN_RENAMES = {"ts": "source_ts", "seq": "source_seq"}

COMPANIES = TableSpec(
    columns={
        "stock_code": "string",
        "stock_name": "string",
        "market": "string",
        "industry": "string",
        "listing_date": "date",
    },
    keys=("stock_code",),
    version=tuple(_SOURCE_QUOTE_SCHEMA),
    keep=("industry", "listing_date", "created_at"),
    bookkeeping={
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        **_SOURCE_QUOTE_SCHEMA,
    },
    partition_by=BUCKET_COLUMN,
)

DAILY_QUOTES = TableSpec(
    columns={
        "stock_code": "string",
        "trade_date": "date",
        **{
            bar_name: STORED_MEASURES[name]
            for name, bar_name in QUOTE_TO_BAR_COLUMNS.items()
        },
        **{
            name: data_type
            for name, data_type in STORED_MEASURES.items()
            if name not in QUOTE_TO_BAR_COLUMNS
        },
    },
    keys=BAR_KEY,
    version=tuple(_SOURCE_QUOTE_SCHEMA),
    keep=("created_at",),
    bookkeeping={"created_at": "timestamp_ntz", **_SOURCE_QUOTE_SCHEMA},
    partition_by="trade_date",
)

REALTIME = TableSpec(
    columns={
        "stock_code": "string",
        "stock_name": "string",
        **STORED_MEASURES,
        "update_time": "timestamp_ntz",
    },
    keys=("stock_code",),
    version=("update_time", "source_seq"),
    bookkeeping={"source_seq": WIDE_SEQ_TYPE},
    partition_by=BUCKET_COLUMN,
)

PREDICTIONS = TableSpec(
    columns={
        "stock_code": "string",
        "predict_date": "date",
        "predicted_price": "decimal(10,2)",
        "confidence": "decimal(5,4)",
        "predictor_type": "string",
        "current_price": "decimal(10,2)",
    },
    keys=("stock_code", "predict_date"),
    version=("issued_at", "forecast_id", "position"),
    keep=("created_at",),
    bookkeeping={
        "stock_name": "string",
        "created_at": "timestamp_ntz",
        "issued_at": "timestamp_ntz",
        "forecast_id": "bigint",
        "position": "int",
    },
    partition_by="predict_date",
)

STATISTICS = TableSpec(
    columns={
        "stat_date": "date",
        "total_stocks": "int",
        "avg_close_price": "decimal(10,2)",
        "total_volume": "bigint",
        "total_amount": "decimal(18,2)",
        "avg_change_percent": "decimal(10,4)",
        "max_price": "decimal(10,2)",
        "min_price": "decimal(10,2)",
        "up_count": "int",
        "down_count": "int",
        "flat_count": "int",
        "top_growth_stock": "string",
        "top_growth_value": "decimal(10,4)",
        "bottom_growth_stock": "string",
        "bottom_growth_value": "decimal(10,4)",
    },
    keys=("stat_date",),
    version=("last_update", "snapshot_id"),
    keep=("created_at",),
    bookkeeping={
        "created_at": "timestamp_ntz",
        "last_update": "timestamp_ntz",
        "snapshot_id": "bigint",
    },
)

SERVING_TABLES = {
    "stock_company_info": COMPANIES,
    "stock_daily_quote": DAILY_QUOTES,
    "stock_realtime": REALTIME,
    "stock_prediction": PREDICTIONS,
    "daily_statistics": STATISTICS,
}


def build_company_rows(quotes: DataFrame) -> DataFrame:
    """Return the code, name and market from the latest quote for each stock."""
    latest_quotes = get_latest_quotes(quotes, "stock_name", "market")
    return latest_quotes.fillna({"market": UNKNOWN_MARKET}).withColumnsRenamed(
        _SOURCE_COLUMN_RENAMES
    )


def build_realtime_rows(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each stock, cast to the realtime table schema."""
    latest_quotes = get_latest_quotes(quotes, "stock_name", *STORED_MEASURES)
    return conform_to_schema(
        latest_quotes.withColumnsRenamed({"ts": "update_time", "seq": "source_seq"}),
        REALTIME.stored,
    )


class ServingStore:
    """Serving tables under a single directory. Statistics use cleaned quotes; all other quote inputs are raw."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.tables = {
            name: VersionedTable(spark, f"{path}/{name}", spec)
            for name, spec in SERVING_TABLES.items()
        }
        (
            self.companies,
            self.daily_quotes,
            self.realtime,
            self.predictions,
            self.statistics,
        ) = self.tables.values()

    def create_tables(self) -> None:
        """Create any missing tables, leaving existing data unchanged."""
        run_concurrently(self.spark, *[table.create for table in self.tables.values()])

    def save_companies(self, companies: DataFrame, now: datetime | None = None) -> None:
        """Upsert company names and markets, preserving the industry, listing date and ``created_at`` of existing rows.

        Missing columns default to null. Rows without a ``source_ts`` are insert-only, and any quote overrides them.
        """
        timestamped_df = companies.withColumns(
            {
                "created_at": timestamp_ntz_literal(now),
                "updated_at": timestamp_ntz_literal(now),
            }
        )
        missing_columns = {
            name: lit(None)
            for name in COMPANIES.stored
            if name not in timestamped_df.columns
        }
        self.companies.upsert(timestamped_df.withColumns(missing_columns))

    def save_daily_quotes(self, quotes: DataFrame) -> None:
        """Upsert the latest quote per stock and day as the daily bar. Volume and amount are already daily totals."""
        bars = get_latest_daily_quotes(quotes, *STORED_MEASURES).withColumnsRenamed(
            QUOTE_TO_BAR_COLUMNS | _SOURCE_COLUMN_RENAMES
        )
        self.daily_quotes.upsert(bars.withColumn("created_at", timestamp_ntz_literal()))

    def save_realtime(self, quotes: DataFrame) -> None:
        """Upsert the latest quote for each stock. Stocks not in ``quotes`` are left unchanged."""
        self.realtime.upsert(build_realtime_rows(quotes))

    def save_predictions(self, forecasts: DataFrame) -> None:
        """Upsert the most recently issued prediction for each stock and date."""
        self.predictions.upsert(
            flatten_predictions(forecasts).withColumn(
                "created_at", timestamp_ntz_literal()
            )
        )

    def save_statistics(self, cleaned_quotes: DataFrame) -> None:
        """Upsert the statistics of the latest cleaned snapshot for each date."""
        summaries = summarize_snapshots(
            cleaned_quotes, STATISTICS.columns["total_amount"]
        )
        self.statistics.upsert(
            summaries.withColumn("created_at", timestamp_ntz_literal())
        )

    def today(self) -> Column:
        """Return the date of the latest stored quote as a scalar subquery."""
        return get_latest_quote_date(
            self.realtime.read().withColumnRenamed("update_time", "ts")
        )

    def statistics_on(self, stat_date: date | Column) -> DataFrame:
        """Return the stored statistics for ``stat_date`` (at most one row)."""
        return self.statistics.read().filter(col("stat_date") == stat_date)
