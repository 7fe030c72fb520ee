"""Tests that query plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from quotemill import workspace
from quotemill.operators.cleaning import clean_quotes
from quotemill.operators.companies import enrich_with_company
from quotemill.operators.groups import broadcast_if_small
from quotemill.plans import feeds, warehouse
from quotemill.schemas import TABLES
from quotemill.session import temporary_settings
from quotemill.sinks import database
from quotemill.sources.json_quotes import parse_json_quotes
from tests.helpers import append_parquet_file

NUM_ROWS = 300_000
SMALL_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_physical_plan(df):
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def find_wide_quote_shuffles(df):
    """Return the subplan of each shuffle that includes most quote metrics, detected by type rather than name."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffle_plans = []
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        for node in nodes:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
            if (
                node.nodeName() == "Exchange"
                and node.schema().json().count("double") > 8
            ):
                shuffle_plans.append(node.toString())
    return shuffle_plans


def largest_task_share(df):
    """Return the fraction of rows in the largest partition. Hashing all columns prevents column pruning."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    row_counts = [partition.size for partition in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def skewed_quotes(spark, without_broadcasts):
    """Yield skewed quotes with cluster-like settings. One stock and one snapshot each have a third of the rows."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield spark.range(NUM_ROWS).selectExpr(
            "id * 1000 AS seq",
            "IF(id % 3 = 0, -1, id DIV 30) AS snapshot_id",
            "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-06-23 09:30:00') AS ts",
            "IF(id % 3 = 1, 'hot', string(id % 5000)) AS stock_code",
            "double(id + 1) AS price",
            "100L AS volume",
            "1D AS amount",
            "IF(id % 999 = 0, 90D, id % 7) AS change_percent",
        )


def test_cleaning_distributes_skewed_snapshot_across_tasks(skewed_quotes):
    assert largest_task_share(clean_quotes(skewed_quotes)) < 0.05


def test_company_join_distributes_hot_key_across_tasks(spark, skewed_quotes):
    bars_df = skewed_quotes.selectExpr(
        "stock_code", "price AS closing_price", "volume AS trading_volume"
    )
    companies_df = bars_df.selectExpr(
        "stock_code", "'seeds' AS industry", "'2025-01-01' AS dt"
    ).distinct()
    with temporary_settings(spark, SMALL_SKEW_THRESHOLDS):
        assert (
            largest_task_share(
                enrich_with_company(bars_df.repartition(16), companies_df)
            )
            < 0.06
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, without_broadcasts, limit, join):
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 10


def test_payloads_are_parsed_once_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(feeds.latest_price_all_feeds(spark, small_dir))
    assert (plan.count("regexp_extract_all("), plan.count("from_json(ArrayType")) == (
        1,
        2,
    )
    assert "Python" not in plan


def test_materialize_uses_shared_checkpoint_dir(spark):
    assert workspace.materialize(spark.range(3)).count() == 3
    assert workspace.get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert workspace.new_scratch_path(spark, "test").startswith(
        workspace.get_checkpoint_dir(spark)
    )


def test_folder_removes_only_subfolders_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = workspace.Folder(spark, tmp_path)
    with pytest.raises(FileExistsError):
        folder.new_subfolder("theirs")
    with pytest.raises(PermissionError):
        folder.remove_own("theirs")
    assert (tmp_path / "theirs").exists()


def test_cluster_does_not_fall_back_to_local_defaults(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=database.DATABASE_URL_SETTING):
        database.database_url(spark)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_SETTING):
        workspace.new_scratch_path(spark, "test")


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        append_parquet_file(folder / f"{name}.parquet", [], schema)
    return str(folder)
