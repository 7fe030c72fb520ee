"""Market-wide top-ten leaderboards across all polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.latest import QUOTE_ORDER, get_latest_quotes
from quotemill.operators.rankings import BOARD_SIZE, BOARD_VALUES, BOARDS, leader_boards
from quotemill.schemas import QUOTES
from quotemill.session import cached
from quotemill.sinks.tables import TableSpec, VersionedTable
from quotemill.streaming.batches import Run

_RANKING_COLUMNS = ("stock_code", *QUOTE_ORDER, "stock_name", *BOARD_VALUES)


def open_leaderboard_table(spark: SparkSession, path: str) -> VersionedTable:
    quote_schema = {
        name: QUOTES[name] for name in ("stock_code", "stock_name", "ts", *BOARD_VALUES)
    }
    metadata_schema = {"seq": QUOTES["seq"], "batch_id": "bigint"}
    return VersionedTable(
        spark,
        path,
        TableSpec(
            {"board": "string", "place": "int", **quote_schema},
            bookkeeping=metadata_schema,
        ),
    )


def start_market_leaders(
    quotes: DataFrame, table: VersionedTable, run: Run, top_n: int = BOARD_SIZE
) -> StreamingQuery:
    """Start a query that maintains the top gainer and market cap leaderboards.

    The latest quote per stock is a stateful aggregation that Spark stores and recovers. Each batch ranks its updated
    stocks against the current leaders. If a leader is updated, any stock could replace it, so candidates are read
    from the state store instead. The same fallback applies if the stored leaderboards are incomplete or were not
    written by the previous batch.
    """

    def get_unchanged_candidates(updated_quotes: DataFrame, batch_id: int) -> DataFrame:
        leaders = table.read_stored().filter(
            (col("batch_id") == batch_id) & (col("place") <= top_n)
        )
        unchanged_leaders = _exclude_updated_stocks(leaders, updated_quotes)
        if unchanged_leaders.count() == len(BOARDS) * top_n:
            return unchanged_leaders.distinct()
        return _exclude_updated_stocks(
            _read_quote_state(updated_quotes.sparkSession, run, batch_id),
            updated_quotes,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark fails to cache a batch that retains the aggregation's sort order, so shuffle to drop the ordering.
        with cached(batch.repartition("stock_code")) as updated_quotes:
            # Spark commits state only for partitions that are fully consumed.
            updated_quotes.count()
            candidates = (
                updated_quotes.unionByName(
                    get_unchanged_candidates(updated_quotes, batch_id - 1)
                )
                if batch_id
                else updated_quotes
            )
            table.replace(
                leader_boards(candidates, top_n).withColumn("batch_id", lit(batch_id))
            )

    latest_quotes = get_latest_quotes(quotes, "stock_name", *BOARD_VALUES)
    return run.start(
        latest_quotes.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def _read_quote_state(spark: SparkSession, run: Run, batch_id: int) -> DataFrame:
    """Read the latest quote per stock from the state store as of the end of ``batch_id``."""
    state = (
        spark.read.format("statestore")
        .option("batchId", batch_id)
        .load(str(run.checkpoint_dir))
    )
    return (
        state.select("key.*", "value.*")
        .toDF("stock_code", "latest")
        .select("stock_code", "latest.*")
    )


def _exclude_updated_stocks(quotes: DataFrame, updated_quotes: DataFrame) -> DataFrame:
    updated_codes = updated_quotes.select(col("stock_code").alias("touched"))
    return quotes.join(
        updated_codes, col("stock_code").eqNullSafe(col("touched")), "left_anti"
    ).select(*_RANKING_COLUMNS)
