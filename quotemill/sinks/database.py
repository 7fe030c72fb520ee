"""JDBC sink for the serving tables.

Executors write each batch to a staging table in parallel, and a single database transaction then merges it into the
target table. The statements use standard SQL and do not rely on vendor-specific upsert syntax.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, to_date

from quotemill.operators.columns import conform_to_schema
from quotemill.schemas import Schema, to_ddl
from quotemill.session import cached, is_local_mode
from quotemill.sinks.serving import SERVING_TABLES, ServingStore, build_realtime_rows
from quotemill.sinks.tables import VersionedTable

SETTINGS_PREFIX = "spark.quotemill.database."
DATABASE_URL_SETTING = f"{SETTINGS_PREFIX}url"
MAX_CONNECTIONS = 10
REALTIME_TABLE = "stock_realtime"

# Maximum string column lengths, in characters. The realtime table has its own limits.
REALTIME_MAX_LENGTHS = {"stock_code": 10, "stock_name": 50}
MAX_CODE_LENGTH = 100
MAX_TEXT_LENGTH = 1000

# Indexed hash of the primary key, used as the partition column for parallel JDBC reads.
KEY_HASH_COLUMN = "key_hash"


def database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to a new in-memory Derby database in local mode."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that every executor can reach."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:serving_{uuid.uuid4().hex};create=true"


def quarantine(store: ServingStore, table: str) -> VersionedTable:
    """Return the quarantine table for rows that exceed the database's column length limits."""
    return VersionedTable(
        store.spark, f"{store.path}/database_quarantine/{table}", SERVING_TABLES[table]
    )


class ServingDatabase:
    """Client for the database at ``url``. ``options`` are JDBC properties; ``connections`` caps parallel connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.connections = connections
        self._time_type = (
            "DATETIME(6)"
            if url.startswith(("jdbc:mysql", "jdbc:mariadb"))
            else "TIMESTAMP"
        )

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None
    ) -> ServingDatabase:
        """Read ``user``, ``password``, ``connections`` and the default ``url`` from ``spark.quotemill.database.*``."""
        credentials = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("user", "password")
        }
        options = {
            name: value for name, value in credentials.items() if value is not None
        }
        connections = int(
            spark.conf.get(f"{SETTINGS_PREFIX}connections", str(MAX_CONNECTIONS))
        )
        return cls(spark, url or database_url(spark), options, connections)

    def create_table(self, table: str) -> None:
        """Create a serving table with its primary key and key hash index if it does not exist."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(
                    connection.getCatalog(), connection.getSchema(), name, None
                )
            ) as result_set:
                exists = result_set.next()
        if not exists:
            self._transact(
                f"CREATE TABLE {table} ({_build_column_ddl(table, self._time_type)}, PRIMARY KEY ({_build_key_list(table)}))",
                f"CREATE INDEX {table}_ranges ON {table} ({KEY_HASH_COLUMN})",
            )

    def save_realtime(self, quotes: DataFrame) -> None:
        """Upsert the latest raw quote for each stock, skipping quotes whose code or name is too long."""
        self.upsert(
            REALTIME_TABLE,
            build_realtime_rows(quotes.filter(_fits_length_limits(REALTIME_TABLE))),
        )

    def mirror(self, store: ServingStore, since: date | None = None) -> int:
        """Sync all five tables from ``store``. ``since`` limits bars and predictions to that date and later.

        Rows that exceed a length limit are written untruncated to :func:`quarantine`. Returns the quarantined count.
        """
        quarantined_count = 0
        for name, table in store.tables.items():
            df = table.read_stored()
            partition_column = table.layout.partition_by
            if since and partition_column in table.layout.columns:
                df = df.filter(col(partition_column) >= since)
            quarantined_count += self._copy(store, name, df)
        return quarantined_count

    def follow(self, store: ServingStore, quotes: DataFrame) -> None:
        """Sync only the rows that saving ``quotes`` to the store may have changed; an incremental :meth:`mirror`."""
        day = to_date("ts")
        with cached(
            quotes.select(
                "stock_code", day.alias("trade_date"), day.alias("stat_date")
            ).distinct()
        ) as affected_keys:
            for name, table in store.tables.items():
                if table is not store.predictions:
                    df = table.stored_beside(affected_keys).join(
                        affected_keys, list(table.layout.keys), "left_semi"
                    )
                    self._copy(store, name, df)

    def upsert(self, table: str, df: DataFrame) -> None:
        """Atomically upsert ``df``, which must have one row per key. Only a newer version replaces an existing row."""
        batch_id = uuid.uuid4().hex[:16]
        staging = f"{table}_{batch_id}"
        # Spark binds null strings as CLOB, which Derby rejects, so use the random batch ID as a null sentinel.
        staged_df = _encode_for_jdbc(df, table).fillna(batch_id)
        self._transact(
            f"CREATE TABLE {staging} ({_build_column_ddl(table, 'VARCHAR(29)')})"
        )
        try:
            db_columns = self.spark.read.jdbc(
                self.url, staging, properties=self.options
            ).columns
            staged_df.toDF(*db_columns).repartition(self.connections).write.jdbc(
                self.url, staging, "append", self.options
            )
            self._transact(
                f"CREATE INDEX {staging}_key ON {staging} ({_build_key_list(table)})"
            )
            exprs = _build_decode_expressions(table, staging, batch_id, self._time_type)
            self._transact(
                _build_delete_outdated_sql(table, staging, exprs),
                _build_insert_missing_sql(table, staging, exprs),
            )
        finally:
            self._transact(f"DROP TABLE {staging}")

    def read(self, table: str) -> DataFrame:
        """Read a serving table over parallel JDBC connections."""
        columns = SERVING_TABLES[table].columns
        casts = {
            name: f"CAST({name} AS CHAR(29)) AS {name}"
            for name in _get_columns_of_type(columns, "timestamp_ntz")
        }
        query = f"(SELECT {KEY_HASH_COLUMN}, {', '.join(casts.get(name, name) for name in columns)} FROM {table}) AS shown"
        df = self.spark.read.jdbc(
            self.url,
            query,
            KEY_HASH_COLUMN,
            -(2**31),
            2**31,
            self.connections,
            None,
            self.options,
        )
        df = df.toDF(KEY_HASH_COLUMN, *columns)
        if "stock_code" in columns:
            df = df.withColumn("stock_code", regexp_replace("stock_code", r"~\z", ""))
        return conform_to_schema(df, columns)

    def _copy(self, store: ServingStore, table: str, df: DataFrame) -> int:
        self.create_table(table)
        oversized_df = df.filter(~_fits_length_limits(table))
        oversized_count = oversized_df.count()
        if oversized_count:
            quarantine(store, table).upsert(oversized_df)
        self.upsert(table, df.filter(_fits_length_limits(table)))
        return oversized_count

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _transact(self, *statements: str) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _get_table_schema(table: str) -> Schema:
    return {KEY_HASH_COLUMN: "int", **SERVING_TABLES[table].stored}


def _get_columns_of_type(columns: Schema, data_type: str) -> list[str]:
    return [name for name in columns if columns[name] == data_type]


def _build_column_ddl(table: str, timestamp_type: str) -> str:
    columns = _get_table_schema(table)
    # Double the length because some databases count characters outside the Basic Multilingual Plane as two.
    varchar_types = {
        name: f"VARCHAR({2 * length})"
        for name, length in _get_max_text_lengths(table).items()
    }
    types = (
        columns
        | varchar_types
        | dict.fromkeys(_get_columns_of_type(columns, "timestamp_ntz"), timestamp_type)
    )
    types |= {name: f"{types[name]} NOT NULL" for name in SERVING_TABLES[table].keys}
    return to_ddl(types)


def _get_max_text_lengths(table: str) -> dict[str, int]:
    if table == REALTIME_TABLE:
        return REALTIME_MAX_LENGTHS
    return {
        name: MAX_CODE_LENGTH if name == "stock_code" else MAX_TEXT_LENGTH
        for name in _get_columns_of_type(_get_table_schema(table), "string")
    }


def _fits_length_limits(table: str) -> Column:
    return expr(
        " AND ".join(
            f"coalesce(length({name}), 0) <= {limit}"
            for name, limit in _get_max_text_lengths(table).items()
        )
    )


def _encode_for_jdbc(df: DataFrame, table: str) -> DataFrame:
    """Add the key hash and encode values so that they survive a JDBC round trip.

    Timestamps are cast to strings because Spark would otherwise shift them by the JVM time zone. SQL ignores trailing
    spaces when comparing keys, so a tilde is appended to stock codes that end in a space or a tilde.
    """
    columns = _get_table_schema(table)
    encoded = {
        name: col(name).cast("string")
        for name in _get_columns_of_type(columns, "timestamp_ntz")
    }
    if "stock_code" in columns:
        encoded["stock_code"] = regexp_replace("stock_code", r"[ ~]\z", "$0~")
    return (
        df.withColumn(KEY_HASH_COLUMN, F.hash(*SERVING_TABLES[table].keys))
        .withColumns(encoded)
        .select(*columns)
    )


def _build_key_list(table: str) -> str:
    return ", ".join(SERVING_TABLES[table].keys)


def _build_join_condition(table: str, staging: str) -> str:
    return " AND ".join(
        f"{staging}.{name} = {table}.{name}" for name in SERVING_TABLES[table].keys
    )


def _build_decode_expressions(
    table: str, staging: str, null_sentinel: str, timestamp_type: str
) -> dict[str, str]:
    """Map each column to the SQL expression that decodes its staged value."""
    nullif_template = f"NULLIF({{}}, '{null_sentinel}')"
    templates = {
        "string": nullif_template,
        "timestamp_ntz": f"CAST({nullif_template} AS {timestamp_type})",
    }
    return {
        name: templates.get(data_type, "{}").format(f"{staging}.{name}")
        for name, data_type in _get_table_schema(table).items()
    }


def _build_delete_outdated_sql(
    table: str, staging: str, exprs: Mapping[str, str]
) -> str:
    """Build a DELETE for target rows that have a newer version in staging. Nulls sort first in the comparison."""
    is_newer = "1 = 0"
    for name in reversed(SERVING_TABLES[table].version):
        new, old = exprs[name], f"{table}.{name}"
        is_newer = f"{new} > {old} OR ({old} IS NULL AND {new} IS NOT NULL) OR ({new} = {old} AND ({is_newer}))"
    subquery = f"SELECT 1 FROM {staging} WHERE {_build_join_condition(table, staging)} AND ({is_newer})"
    return f"DELETE FROM {table} WHERE EXISTS ({subquery})"


def _build_insert_missing_sql(
    table: str, staging: str, exprs: Mapping[str, str]
) -> str:
    """Build an INSERT for staged rows whose key is not in the target. DISTINCT removes duplicates from task retries."""
    return f"""INSERT INTO {table} ({", ".join(exprs)}) SELECT DISTINCT {", ".join(exprs.values())} FROM {staging}
               WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {_build_join_condition(table, staging)})"""
