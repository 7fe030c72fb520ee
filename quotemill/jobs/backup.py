"""Back up the serving tables as compressed CSV and verify backups against the source tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from quotemill.session import run_concurrently
from quotemill.sinks.csv_files import read_csv, write_csv
from quotemill.sinks.serving import SERVING_TABLES, ServingStore
from quotemill.sources.tables import create_empty_dataframe
from quotemill.workspace import Folder

# The manifest lists the backed-up tables. It is written last, so it also marks the backup as complete.
MANIFEST_FILE = "_tables.txt"

_VERIFICATION_SCHEMA = {
    "table_name": "string",
    "backup_name": "string",
    "row_count": "bigint",
    "differing_rows": "bigint",
}


@dataclass(frozen=True)
class Backup:
    """A completed backup at ``path`` and the source table snapshots it was created from."""

    spark: SparkSession
    name: str
    path: str
    sources: dict[str, DataFrame]

    def read(self, table_name: str) -> DataFrame:
        return read_csv(
            self.spark, f"{self.path}/{table_name}", SERVING_TABLES[table_name].stored
        )

    def verify(self) -> DataFrame:
        """Return each table's backup row count and the number of source rows with no exact match in the backup."""

        def verify_table(table_name: str, source_df: DataFrame) -> DataFrame:
            combined_df = source_df.withColumn("copied", lit(0)).unionByName(
                self.read(table_name).withColumn("copied", lit(1))
            )
            copy_counts_df = combined_df.groupBy(*source_df.columns).agg(
                F.sum("copied").alias("copies")
            )
            summary_df = copy_counts_df.agg(
                F.sum("copies"), count_if(col("copies") == 0)
            )
            return summary_df.select(lit(table_name), lit(self.name), "*")

        results = [
            verify_table(table_name, source_df)
            for table_name, source_df in self.sources.items()
        ]
        return reduce(
            DataFrame.union,
            results,
            create_empty_dataframe(self.spark, _VERIFICATION_SCHEMA),
        )


def create_backup(
    store: ServingStore, backup_dir: str, as_of: datetime | None = None
) -> Backup:
    """Write each non-empty serving table as gzip CSV to a new timestamped directory. Existing backups are kept."""
    if not any(table.folder.exists() for table in store.tables.values()):
        raise FileNotFoundError("The store has no serving tables to back up.")
    backup_name = f"backup_{as_of or datetime.now():%Y%m%d_%H%M%S}"
    target = Folder(store.spark, f"{backup_dir}/{backup_name}")
    if target.exists():
        raise FileExistsError(f"A backup already exists at {target.path}.")

    def back_up_table(table_name: str) -> DataFrame | None:
        source_df = store.tables[table_name].read_stored()
        if source_df.isEmpty():
            return None
        # Gzip files are not splittable, so rebalance to keep file sizes independent of the table's partitioning.
        write_csv(source_df.hint("rebalance"), f"{target.path}/{table_name}", "gzip")
        return source_df

    source_dfs = run_concurrently(
        store.spark,
        *[partial(back_up_table, table_name) for table_name in store.tables],
    )
    sources = {
        table_name: df
        for table_name, df in zip(store.tables, source_dfs)
        if df is not None
    }
    target.write_text(MANIFEST_FILE, "\n".join(sources))
    return Backup(store.spark, backup_name, target.path, sources)
