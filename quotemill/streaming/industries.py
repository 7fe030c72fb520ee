"""Incrementally update the daily industry change report from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.bars import BAR_KEY
from quotemill.operators.cleaning import drop_nonpositive, nullify_non_finite
from quotemill.operators.industries import compute_live_industry_change
from quotemill.operators.latest import QUOTE_ORDER, get_latest_daily_quotes
from quotemill.schemas import QUOTES
from quotemill.session import cached
from quotemill.sinks.tables import TableSpec, VersionedTable
from quotemill.streaming.batches import Run, for_each_batch
from quotemill.workspace import materialize

_MEASURES = ("change_percent", "amount")

_DAILY_QUOTES_SPEC = TableSpec(
    columns={
        "trade_date": "date",
        **{name: QUOTES[name] for name in ("stock_code", *QUOTE_ORDER, *_MEASURES)},
    },
    keys=BAR_KEY,
    version=QUOTE_ORDER,
    partition_by="trade_date",
)

_REPORT_SPEC = TableSpec(
    columns={
        "industry": "string",
        "trade_date": "date",
        "stock_count": "bigint",
        "avg_change_percent": "double",
        "total_amount": "double",
    },
    partition_by="trade_date",
)


class LiveIndustryReport:
    """Maintains the ``report`` table and its input: the latest traded quote per stock and day.

    History is stored on disk rather than in a state store, so arbitrarily late quotes are included without a watermark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.day_quotes = VersionedTable(
            spark, f"{path}/day_quotes", _DAILY_QUOTES_SPEC
        )
        self.report = VersionedTable(spark, f"{path}/report", _REPORT_SPEC)

    def update(self, quotes: DataFrame, industries: DataFrame) -> None:
        """Upsert the latest daily quotes and recompute the report for the affected dates."""
        with cached(
            get_latest_daily_quotes(
                drop_nonpositive(nullify_non_finite(quotes)), *_MEASURES
            )
        ) as latest_quotes:
            affected_dates = self.day_quotes.partitions_of(latest_quotes)
            self.day_quotes.upsert(latest_quotes)
        if affected_dates:
            self.report.replace(
                compute_live_industry_change(
                    self.day_quotes.read(affected_dates), industries
                )
            )


def start_live_industries(
    quotes: DataFrame, industries: DataFrame, live_report: LiveIndustryReport, run: Run
) -> StreamingQuery:
    """Start a query that updates the report from a stream of raw quotes.

    ``industries``, the stock-to-industry lookup, is read once at startup.
    """
    industry_lookup = materialize(industries)
    traded_quotes = drop_nonpositive(
        quotes.select("stock_code", *QUOTE_ORDER, "price", "volume", *_MEASURES)
    )
    return run.start(
        for_each_batch(
            traded_quotes, lambda batch: live_report.update(batch, industry_lookup)
        )
    )
