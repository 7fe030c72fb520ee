"""Warehouse sink: plain Parquet tables partitioned by load date, readable by any engine."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, xxhash64

from quotemill.operators.groups import join_lookup
from quotemill.schemas import WAREHOUSE_TABLES, to_ddl
from quotemill.sinks.tables import AppendOnlyTable, TableSpec, append_files
from quotemill.sources.tables import create_empty_dataframe, table_path
from quotemill.workspace import Folder

# Spark writes empty strings to this partition and reads them back as null. Load dates are never actually null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WarehouseTable:
    """One of the five warehouse tables in ``warehouse_dir``."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, name: str):
        self.spark = spark
        self.name = name
        self.schema = WAREHOUSE_TABLES[name]
        self.folder = Folder(spark, table_path(warehouse_dir, name))
        self._receipts = Folder(spark, f"{warehouse_dir}/_receipts/{name}")
        self._rewrites = Folder(spark, f"{warehouse_dir}/_rewrites/{name}")
        self._replaced = AppendOnlyTable(
            spark, f"{warehouse_dir}/_replaced/{name}", TableSpec(self.schema)
        )

    def read(self) -> DataFrame:
        """Read all partitions, or return an empty DataFrame if nothing has been loaded yet."""
        if not self.folder.exists():
            return create_empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.folder.path)
            .fillna({"dt": ""})
        )

    def add_loads(self, df: DataFrame) -> None:
        """Idempotently append the new rows of each load, preserving duplicates within a single batch.

        A receipt records each load's row count and checksum, so unchanged loads are skipped without scanning the
        table. Other loads are compared with the existing data. Rows replaced by a rewrite are not reinserted.
        """
        self.finish_rewrites()
        receipts = map(self._receipts.read_text, self._receipts.matching("*.json"))
        known_fingerprints = {
            tuple(fingerprint)
            for receipt in receipts
            for fingerprint in json.loads(receipt)
        }
        new_fingerprints = (
            _fingerprint_loads(df.select(*self.schema)) - known_fingerprints
        )
        if not new_fingerprints:
            return
        incoming_dates = {dt for dt, *_ in new_fingerprints}
        existing_dates = set(self._loads())
        new_df = df.filter(col("dt").isin(incoming_dates - existing_dates)).select(
            *self.schema
        )
        if incoming_dates & existing_dates:
            incoming_df, existing_df, replaced_df = (
                source_df.filter(
                    col("dt").isin(incoming_dates & existing_dates)
                ).select(struct(*self.schema).alias("row"))
                for source_df in (df, self.read(), self._replaced.read())
            )
            missing_df = join_lookup(
                incoming_df.exceptAll(existing_df),
                replaced_df.distinct(),
                ["row"],
                "left_anti",
            )
            new_df = new_df.unionByName(missing_df.select("row.*"))
        append_files(self._writer(new_df), self.folder.path)
        self._receipts.write_text(
            f"{uuid.uuid4().hex}.json", json.dumps(sorted(new_fingerprints))
        )

    def rewrite_loads(
        self,
        df: DataFrame,
        replaced_df: DataFrame,
        truncate_dates: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate those in ``truncate_dates``.

        ``replaced_df`` contains the existing rows being replaced. Spark deletes a partition before moving the new
        one into place, so the new data is first staged outside the table.
        """
        self._require_partitioned()
        self._replaced.append(replaced_df)
        rewrite_id = uuid.uuid4().hex
        df.write.parquet(self._rewrites.new_subfolder(rewrite_id))
        self._rewrites.write_text(
            f"{rewrite_id}/_pending", json.dumps(sorted(truncate_dates))
        )
        self.finish_rewrites()
        self._rewrites.remove_own(rewrite_id)

    def finish_rewrites(self) -> None:
        """Apply all pending staged rewrites, including those interrupted by a failure."""
        for marker in self._rewrites.matching("*/_pending"):
            rewrite_id = marker.split("/")[0]
            staged_df = self.spark.read.schema(to_ddl(self.schema)).parquet(
                f"{self._rewrites.path}/{rewrite_id}"
            )
            self._overwrite(staged_df, json.loads(self._rewrites.read_text(marker)))
            self._rewrites.rename(marker, f"{rewrite_id}/_done")

    def declare(self, database: str) -> None:
        """Register the external table in the catalog if it does not exist, and recover its partitions."""
        table = f"{_quote_identifier(database)}.{self.name}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({to_ddl(self.schema)})
                USING parquet PARTITIONED BY (dt) LOCATION {_quote_literal(self.folder.absolute())}"""
        )
        if self.folder.exists():
            self.spark.catalog.recoverPartitions(table)

    def _loads(self) -> dict[str, str]:
        """Map each existing load date to its partition folder."""
        folders = self.folder.matching("dt=*")
        return {
            unquote(folder.removeprefix("dt=")).replace(_NULL_PARTITION, ""): folder
            for folder in folders
        }

    def _overwrite(self, df: DataFrame, truncate_dates: Collection[str]) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.folder.path)
        empty_writer = (
            create_empty_dataframe(self.spark, self.schema)
            .drop("dt")
            .write.mode("overwrite")
        )
        for dt, folder in self._loads().items():
            if dt in truncate_dates:
                empty_writer.parquet(f"{self.folder.path}/{folder}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._require_partitioned()
        return df.hint("rebalance", "dt").write.partitionBy("dt")

    def _require_partitioned(self) -> None:
        if self.folder.is_file() or self.folder.matching("*.parquet"):
            raise ValueError(
                f"{self.folder.path} holds data that is not partitioned by dt."
            )


def get_load_dates(df: DataFrame) -> set[str]:
    """Return the distinct load dates in ``df``. Only one value per load date is collected, regardless of row count."""
    return {dt for (dt,) in df.select("dt").distinct().collect()}


def create_database(spark: SparkSession, warehouse_dir: str, database: str) -> None:
    """Create the catalog database if missing. It has its own location, so dropping it does not delete table data."""
    location = _quote_literal(Folder(spark, f"{warehouse_dir}/_catalog").absolute())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a warehouse table through the catalog."""
    return spark.table(f"{_quote_identifier(database)}.{name}").fillna({"dt": ""})


def _fingerprint_loads(df: DataFrame) -> set[tuple[str, int, str]]:
    """Return each load's date, row count and order-independent checksum. Hash null flags too, as xxhash64 skips nulls."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    return set(
        map(
            tuple,
            df.groupBy("dt").agg(count("*"), F.sum(row_hash).cast("string")).collect(),
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
