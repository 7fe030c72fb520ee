"""Crash-safe Parquet tables for incremental jobs.

Plain Parquet has no ``MERGE``, and an in-place overwrite briefly leaves the table without data. Mutable tables thus
write each version to a new folder, and append-only tables only add files. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import secrets
import time
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quotemill.operators.columns import conform_to_schema
from quotemill.operators.upsert import upsert
from quotemill.schemas import Schema, to_ddl
from quotemill.session import cached
from quotemill.sources.tables import create_empty_dataframe
from quotemill.workspace import Folder

# Manifest mapping each partition to its folder. It is written last and serves as the version's commit marker.
INDEX_FILE = "_folders.json"
# How long a superseded version stays readable for in-flight queries.
RETENTION_SECONDS = 900
# Per-stock tables are hash-partitioned by stock code, so a batch rewrites only the affected buckets.
BUCKET_COLUMN = "stock_bucket"
NUM_BUCKETS = 16


@dataclass(frozen=True)
class TableSpec:
    """Schema, partitioning and upsert rules for a table; see :func:`quotemill.operators.upsert.upsert`.

    ``bookkeeping`` defines metadata columns that are stored but hidden from readers. ``partition_by`` must be a
    low-cardinality column derived from the keys: a time period such as the date, or :data:`BUCKET_COLUMN`.
    """

    columns: Schema
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    keep: Sequence[str] = ()
    bookkeeping: Schema = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def stored(self) -> Schema:
        return self.columns | self.bookkeeping


class _ParquetTable(ABC):
    """Base class for reading and writing a Parquet table described by a :class:`TableSpec`."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self.folder = Folder(spark, path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        return self.read_stored(partitions).select(*self.layout.columns)

    def read_stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the metadata columns."""
        folders = [
            folder
            for name, folder in self._folders().items()
            if partitions is None or name in partitions
        ]
        if not folders:
            return create_empty_dataframe(self.spark, self.layout.stored)
        reader = self.spark.read.schema(to_ddl(self.layout.stored)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *[f"{self.folder.path}/{folder}" for folder in folders]
        ).select(*self.layout.stored)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return {
            name
            for (name,) in df.select(self._partition().cast("string"))
            .distinct()
            .collect()
        }

    def stored_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions affected by ``df``."""
        return self.read_stored(
            self.partitions_of(df) if self.layout.partition_by else None
        )

    @abstractmethod
    def _folders(self) -> dict[str, str]:
        """Map each partition value to its current folder. An unpartitioned table uses the empty string as its key."""

    def _partition(self) -> Column:
        return (
            stock_bucket()
            if self.layout.partition_by == BUCKET_COLUMN
            else col(self.layout.partition_by)
        )

    def _folders_in(self, prefix: str) -> dict[str, str]:
        if not self.layout.partition_by:
            return {"": prefix}
        folders = self.folder.matching(f"{prefix}{self.layout.partition_by}=*")
        return {folder.rpartition("=")[2]: folder for folder in folders}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = conform_to_schema(df, self.layout.stored)
        partition_column = self.layout.partition_by
        if not partition_column:
            return df.write
        df = df.withColumn(partition_column, self._partition())
        # Rebalance to write one file per small partition and split large ones across tasks. Sort for data skipping.
        return (
            df.hint("rebalance", partition_column)
            .sortWithinPartitions(partition_column, *self.layout.keys)
            .write.partitionBy(partition_column)
        )


class VersionedTable(_ParquetTable):
    """A copy-on-write table. Each write goes to a new ``version=N`` folder that becomes visible once committed.

    Partitioned tables rewrite only the changed partitions. Superseded folders are deleted after the retention
    period, but only if this instance wrote them; :meth:`stale_folders` lists those left over from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        super().__init__(spark, path, spec)
        self.retention_seconds = retention_seconds
        self._unfinished: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    @classmethod
    def inspect(cls, spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
        """Return a table's current rows and stale folders without requiring its spec."""
        table = cls(spark, path, TableSpec({}))
        folders = [
            f"{table.folder.path}/{folder}" for folder in table._folders().values()
        ]
        if not folders:
            raise FileNotFoundError(f"{path} holds no rows of a versioned table.")
        return (
            spark.read.option("basePath", table.folder.path)
            .parquet(*folders)
            .drop(BUCKET_COLUMN),
            table.stale_folders(),
        )

    def create(self) -> None:
        """Create an empty table with the configured schema if it does not exist."""
        if not self._current_version():
            self._commit(create_empty_dataframe(self.spark, self.layout.stored).write)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the table with ``df``. If partitioned, overwrite only the partitions in ``df`` or ``partitions``."""
        self._commit(self._writer(df), partitions)

    def upsert(self, updates: DataFrame) -> None:
        """Insert or update by key, reading and rewriting only the affected partitions."""
        spec = self.layout
        updates = conform_to_schema(updates, spec.stored)
        keys = list(spec.keys)
        if not self._folders():
            self.replace(
                upsert(self.read_stored(), updates, keys, spec.version, spec.keep)
            )
            return
        with cached(updates):
            # Counting materializes the cache, so Spark can broadcast a small batch and avoid shuffling unaffected rows.
            if updates.count():
                existing_df = self.stored_beside(updates)
                affected_keys = updates.select(*keys).distinct()
                merged_df = upsert(
                    existing_df.join(affected_keys, keys, "left_semi"),
                    updates,
                    keys,
                    spec.version,
                    spec.keep,
                )
                self.replace(
                    merged_df.unionByName(
                        existing_df.join(affected_keys, keys, "left_anti")
                    )
                )

    def stale_folders(self) -> list[str]:
        """List older version and partition folders that are no longer referenced, including uncommitted ones."""
        current_version = self._current_version()
        partitions = self.folder.matching("version=*/*=*")
        referenced = _with_version_folders(self._folders().values())
        return [
            name
            for name in self._versions()
            + [
                folder
                for folder in partitions
                if _get_version_folder(folder) in referenced
            ]
            if current_version
            and _parse_version_number(name) < _parse_version_number(current_version)
            and name not in referenced
        ]

    def _versions(self) -> list[str]:
        return sorted(self.folder.matching("version=*"), key=_parse_version_number)

    def _current_version(self) -> str | None:
        return next(
            (
                name
                for name in reversed(self._versions())
                if self.folder.exists(f"{name}/{INDEX_FILE}")
            ),
            None,
        )

    def _folders(self) -> dict[str, str]:
        current_version = self._current_version()
        folders = (
            json.loads(self.folder.read_text(f"{current_version}/{INDEX_FILE}"))
            if current_version
            else {}
        )
        if self.layout.partition_by and "" in folders:
            raise ValueError(
                f"{self.folder.path} holds data that is not partitioned by {self.layout.partition_by}."
            )
        return folders

    def _commit(
        self, writer: DataFrameWriter, dropped_partitions: Collection[str] = ()
    ) -> None:
        version = f"version={max(map(_parse_version_number, self._versions()), default=0) + 1}"
        path = self.folder.new_subfolder(version)
        self._unfinished.add(version)
        writer.parquet(path)
        self._unfinished.remove(version)
        old_version = self._current_version()
        old_manifest = self._folders()
        retained = {
            name: folder
            for name, folder in old_manifest.items()
            if name not in dropped_partitions
        }
        new_manifest = retained | self._folders_in(f"{version}/")
        self.folder.write_text(f"{version}/{INDEX_FILE}", json.dumps(new_manifest))
        superseded = _with_version_folders(
            [old_version, *old_manifest.values()] if old_version else []
        ) - _with_version_folders(new_manifest.values())
        self._retire(superseded | self._unfinished)
        self._unfinished.clear()

    def _retire(self, folders: Collection[str]) -> None:
        """Queue superseded folders written by this instance for deletion, and delete those past the retention period."""
        now = time.monotonic()
        self._retired.extend((now, name) for name in folders if self.folder.owns(name))
        while self._retired and now - self._retired[0][0] >= self.retention_seconds:
            self.folder.remove_own(self._retired.popleft()[1])


class AppendOnlyTable(_ParquetTable):
    """A plain Parquet table whose rows are immutable once written."""

    def append(self, df: DataFrame) -> None:
        append_files(self._writer(df), self.folder.path)

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows with new keys, so reruns are idempotent even after a partial write."""
        if not self._folders():
            self.append(df)
            return
        keys = list(self.layout.keys)
        with cached(df):
            # When keys increase over time, this filter lets the scan skip older files using Parquet statistics.
            existing_df = self.stored_beside(df).filter(
                col(keys[0]) >= df.agg(F.min(keys[0])).scalar()
            )
            self.append(df.join(existing_df, keys, "left_anti"))

    def _folders(self) -> dict[str, str]:
        return self._folders_in("") if self.folder.exists() else {}


def stock_bucket() -> Column:
    return pmod(xxhash64("stock_code"), lit(NUM_BUCKETS))


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a folder.

    Hadoop stages every job under the same attempt ID and commits everything it finds there, including output from
    killed jobs. A random attempt ID isolates this write.
    """
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    ).mode("append").parquet(path)


def _get_version_folder(folder: str) -> str:
    return folder.split("/")[0]


def _with_version_folders(folders: Collection[str]) -> set[str]:
    return {*folders, *map(_get_version_folder, folders)}


def _parse_version_number(folder: str) -> int:
    return int(_get_version_folder(folder).removeprefix("version="))
