"""Command-line interface. Each command reads tables from ``--data`` and writes only to the specified locations."""

from __future__ import annotations

import argparse
import inspect
import signal
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.dashboard import Dashboard
from quotemill.forecasting.horizons import DEFAULT_DAYS, DEFAULT_SEED, nest_forecasts
from quotemill.jobs.backup import create_backup
from quotemill.jobs.forecasts import (
    model_table,
    run_default_forecast,
    run_learned_forecast,
)
from quotemill.jobs.history_files import (
    EXPORTED_DAYS,
    archive_bars,
    backfill_history,
    bar_archive,
    export_history,
)
from quotemill.jobs.warehouse import (
    BARS,
    count_loads,
    load_daily_bars,
    publish_reports,
    set_up_warehouse,
)
from quotemill.operators.bars import current_bars
from quotemill.operators.companies import current_industries
from quotemill.plans import (
    feeds,
    forecasts,
    history_files,
    market,
    series,
    serving,
    streams,
    warehouse,
)
from quotemill.schemas import TICK_MESSAGES, WAREHOUSE_TABLES
from quotemill.session import build_session
from quotemill.sinks.database import REALTIME_TABLE, ServingDatabase
from quotemill.sinks.serving import ServingStore
from quotemill.sinks.tables import VersionedTable
from quotemill.sources.history_csv import load_history_files
from quotemill.sources.tables import read_table, stream_files, stream_table
from quotemill.streaming import kafka, ticks
from quotemill.streaming.batches import (
    REFRESH_SECONDS,
    RETRAIN_SECONDS,
    Run,
    for_each_batch,
    run_to_end,
)
from quotemill.streaming.changes import ChangeFeed, start_change_feed
from quotemill.streaming.history import history_table, run_periodic_retraining
from quotemill.streaming.industries import LiveIndustryReport, start_live_industries
from quotemill.streaming.leaders import open_leaderboard_table, start_market_leaders
from quotemill.streaming.monitor import MonitorStore
from quotemill.streaming.service import MonitorService
from quotemill.workspace import materialize

MAX_DISPLAY_ROWS = 100


def _get_public_functions(*namespaces: object) -> dict[str, Callable]:
    return {
        name: member
        for namespace in namespaces
        for name, member in inspect.getmembers(namespace, inspect.isfunction)
        if not name.startswith("_")
        and inspect.getmodule(member) is inspect.getmodule(namespace)
    }


QUERIES = _get_public_functions(
    feeds, market, series, forecasts, warehouse, history_files, serving, streams
)
VIEWS = _get_public_functions(Dashboard)

OPTIONS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "view": {"choices": VIEWS, "metavar": "VIEW", "help": "one of: %(choices)s"},
    "path": {"help": "folder of a table that a job keeps in versions"},
    "--data": {
        "required": True,
        "help": "folder of input tables, each named NAME.parquet",
    },
    "--store": {"required": True, "help": "folder of the serving tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--database": {
        "default": "warehouse",
        "help": "catalog database (default: %(default)s)",
    },
    "--declared-in": {
        "metavar": "DATABASE",
        "help": "catalog database that should learn of new loads",
    },
    "--files": {"required": True, "help": "folder of history CSV files"},
    "--quarantine": {"required": True, "help": "folder for rejected lines"},
    "--url": {"required": True, "help": "JDBC address of the serving database"},
    "--mirror-to": {
        "metavar": "URL",
        "help": "JDBC address of a serving database that every batch also updates",
    },
    "--since": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "leave out earlier bars and predictions",
    },
    "--topic": {
        "required": True,
        "help": "folder that holds the topic, or with --kafka the topic's name",
    },
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream saves its position",
    },
    "--once": {"action": "store_true", "help": "process what has landed, then stop"},
    "--every": {"type": float, "metavar": "SECONDS", "help": "pause between batches"},
    "--retrain-every": {
        "type": float,
        "metavar": "SECONDS",
        "default": RETRAIN_SECONDS,
    },
    "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
    "--bars": {
        "type": int,
        "default": EXPORTED_DAYS,
        "help": "trading days per stock (default: %(default)s)",
    },
    "--days": {
        "type": int,
        "default": DEFAULT_DAYS,
        "help": "days to forecast, 1 to 10 (default: %(default)s)",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "the day before the first forecast (default: of the newest quote)",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--learned": {
        "action": "store_true",
        "help": "forecast with one LSTM per stock instead of by formula",
    },
    "--stock-code": {},
    "--term": {"help": "part of a company's name"},
    "--on": {"type": date.fromisoformat, "metavar": "DATE"},
    "--start": {"type": date.fromisoformat, "metavar": "DATE"},
    "--end": {"type": date.fromisoformat, "metavar": "DATE"},
}


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query on a directory of tables."""
    result = QUERIES[args.query](spark, args.data)
    return result.write.parquet(args.save) if args.save else result


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the monitor service: ingestion, change feed, storage and retraining."""
    payloads = _read_table_stream(spark, args, "quote_payloads")
    watchlist = read_table(spark, args.data, "watchlist")
    database = (
        ServingDatabase.from_settings(spark, args.mirror_to) if args.mirror_to else None
    )
    intervals = args.every or REFRESH_SECONDS, args.retrain_every
    service = MonitorService(
        payloads, watchlist, args.store, *intervals, database=database
    )
    if args.once:
        service.catch_up()
    else:
        with service:
            service.wait()


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a dashboard view of the monitor service's store."""
    view = getattr(
        Dashboard(
            MonitorStore(spark, args.store), read_table(spark, args.data, "watchlist")
        ),
        args.view,
    )
    parameters = inspect.signature(view).parameters
    view_kwargs = {
        name: getattr(args, name)
        for name in parameters
        if getattr(args, name) is not None
    }
    for name, parameter in parameters.items():
        if name not in view_kwargs and parameter.default is parameter.empty:
            raise SystemExit(f"{args.view} needs --{name.replace('_', '-')}")
    return view(**view_kwargs)


def table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current rows of a versioned table and list its stale version directories."""
    current_df, stale_versions = VersionedTable.inspect(spark, args.path)
    print(f"Stale: {' '.join(stale_versions) or 'none'}")
    return current_df


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate forecasts from raw quotes and write them to the prediction table."""
    inputs = read_table(spark, args.data, "quotes"), read_table(
        spark, args.data, "watchlist"
    )
    store = ServingStore(spark, args.store)
    forecast_args = (args.days, args.today, args.seed)
    if args.learned:
        # Use a separate path: the monitor service may keep models trained on its own price histories in this store.
        models = model_table(spark, f"{args.store}/batch_models")
        return nest_forecasts(
            run_learned_forecast(*inputs, store, models, *forecast_args)
        )
    return nest_forecasts(run_default_forecast(*inputs, store, *forecast_args))


def backup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Back up the serving tables as compressed CSV and verify the backup."""
    new_backup = create_backup(ServingStore(spark, args.store), args.output)
    verification_df = materialize(new_backup.verify())
    mismatched_tables = [
        row.table_name for row in verification_df.filter("differing_rows > 0").collect()
    ]
    if mismatched_tables:
        raise SystemExit(
            f"The backup at {new_backup.path} differs from {', '.join(mismatched_tables)}."
        )
    print(f"Backed up to {new_backup.path}")
    return verification_df


def warehouse_setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the five warehouse tables partitioned by load date and register them in the catalog."""
    source_tables = {
        name: read_table(spark, args.data, name) for name in WAREHOUSE_TABLES
    }
    set_up_warehouse(spark, args.warehouse, args.database, source_tables)
    return count_loads(spark, args.database)


def warehouse_load(spark: SparkSession, args: Namespace) -> None:
    """Load each day's last quotes into the warehouse's bar table."""
    load_daily_bars(
        read_table(spark, args.data, "quotes"), args.warehouse, args.declared_in
    )


def warehouse_reports(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the three published warehouse reports."""
    publish_reports(spark, args.warehouse, args.output)


def history_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export each stock's latest daily bars as history CSV."""
    bars = current_bars(read_table(spark, args.data, BARS))
    export = export_history(
        bars, read_table(spark, args.data, "watchlist"), args.output, args.bars
    )
    print(f"Exported {export.stock_count()} stocks to {export.path}")
    return export.bars_per_stock()


def history_backfill(spark: SparkSession, args: Namespace) -> None:
    """Archive the warehouse's bars, then backfill missing days from history CSV files."""
    archive = bar_archive(spark, args.output)
    archive_bars(
        current_bars(read_table(spark, args.warehouse, BARS)), archive, "warehouse"
    )
    backfill_history(load_history_files(spark, args.files), archive, args.quarantine)


def publish_ticks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish quotes to the tick topic."""
    quotes = _read_table_stream(spark, args, "quotes")
    watchlist = read_table(spark, args.data, "watchlist")
    if args.kafka:
        return kafka.start_publisher(
            quotes, watchlist, args.kafka, args.topic, _build_run_config(args)
        )
    return ticks.start_publisher(
        quotes,
        watchlist,
        ticks.open_topic_table(spark, args.topic),
        _build_run_config(args),
    )


def consume_ticks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Decode the tick topic and quarantine malformed messages."""
    return ticks.start_consumer(
        _read_message_stream(spark, args), args.output, _build_run_config(args)
    )


def minute_bars(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Aggregate the tick topic into one-minute bars."""
    return ticks.start_minute_bars(
        _read_message_stream(spark, args),
        ticks.MinuteBars(spark, args.output),
        _build_run_config(args),
    )


def push_changes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append each quote that differs from the stock's previous quote to the change feed."""
    return start_change_feed(
        _read_table_stream(spark, args, "quotes"),
        ChangeFeed(spark, args.output),
        _build_run_config(args),
    )


def leaders(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the market-wide top-ten leaderboards up to date."""
    return start_market_leaders(
        _read_table_stream(spark, args, "quotes"),
        open_leaderboard_table(spark, args.output),
        _build_run_config(args),
    )


def live_industries(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update the industry daily change report from the live feed."""
    industries = current_industries(read_table(spark, args.data, "stock_company_info"))
    report = LiveIndustryReport(spark, args.output)
    return start_live_industries(
        _read_table_stream(spark, args, "quotes"),
        industries,
        report,
        _build_run_config(args),
    )


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Maintain price histories from the quote feed and retrain their models periodically."""
    history = history_table(spark, f"{args.output}/history")
    models = model_table(spark, f"{args.output}/models")
    run_periodic_retraining(
        _read_table_stream(spark, args, "quotes"),
        history,
        models,
        _build_run_config(args),
        seed=args.seed,
    )


def sync_database(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the latest-quote table in a relational database up to date."""
    database = ServingDatabase.from_settings(spark, args.url)
    database.create_table(REALTIME_TABLE)
    return _build_run_config(args).start(
        for_each_batch(
            _read_table_stream(spark, args, "quotes"), database.save_realtime
        )
    )


def mirror_database(spark: SparkSession, args: Namespace) -> None:
    """Sync all five serving tables from the store to a relational database."""
    rejected_count = ServingDatabase.from_settings(spark, args.url).mirror(
        ServingStore(spark, args.store), args.since
    )
    if rejected_count:
        raise SystemExit(
            f"{rejected_count} rows do not fit the database; they are in {args.store}/database_quarantine."
        )


_TRIGGER_OPTIONS = ("--once", "--every", "--files-per-batch")
_STREAM_OPTIONS = ("--checkpoint", *_TRIGGER_OPTIONS)
_FORECAST_OPTIONS = ("--days", "--today", "--seed", "--learned")

COMMANDS = {
    query: ("query", "--data", "--save"),
    monitor: ("--data", "--store", *_TRIGGER_OPTIONS, "--retrain-every", "--mirror-to"),
    show: (
        "view",
        "--data",
        "--store",
        "--stock-code",
        "--term",
        "--on",
        "--start",
        "--end",
        *_FORECAST_OPTIONS,
    ),
    table: ("path",),
    forecast: ("--data", "--store", *_FORECAST_OPTIONS),
    backup: ("--store", "--output"),
    warehouse_setup: ("--data", "--warehouse", "--database"),
    warehouse_load: ("--data", "--warehouse", "--declared-in"),
    warehouse_reports: ("--warehouse", "--output"),
    history_export: ("--data", "--output", "--bars"),
    history_backfill: ("--files", "--warehouse", "--output", "--quarantine"),
    publish_ticks: ("--data", "--topic", "--kafka", *_STREAM_OPTIONS),
    consume_ticks: ("--topic", "--kafka", "--output", *_STREAM_OPTIONS),
    minute_bars: ("--topic", "--kafka", "--output", *_STREAM_OPTIONS),
    push_changes: ("--data", "--output", *_STREAM_OPTIONS),
    leaders: ("--data", "--output", *_STREAM_OPTIONS),
    live_industries: ("--data", "--output", *_STREAM_OPTIONS),
    retrain: ("--data", "--output", "--seed", *_STREAM_OPTIONS),
    sync_database: ("--data", "--url", *_STREAM_OPTIONS),
    mirror_database: ("--store", "--url", "--since"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Show a DataFrame result, or wait until a streaming query terminates or is interrupted."""
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Market-quote analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    spark = spark or build_session()
    runs_until_stopped = "once" in args and not args.once
    with _stop_streams_on_signal(spark) if runs_until_stopped else nullcontext():
        result = args.command(spark, args)
        if isinstance(result, DataFrame):
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        elif isinstance(result, StreamingQuery):
            run_to_end(result)


@contextmanager
def _stop_streams_on_signal(spark: SparkSession) -> Iterator[None]:
    """Stop active streams gracefully on the first SIGINT or SIGTERM. A second signal goes to the original handler."""

    def stop_streams() -> None:
        for stream in spark.streams.active:
            stream.stop()

    def restore_handlers() -> None:
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)

    def on_signal(*_: object) -> None:
        restore_handlers()
        # Use a separate thread: the interrupted thread is in the middle of a JVM call and cannot make another.
        Thread(target=stop_streams).start()

    original_handlers = {
        signum: signal.signal(signum, on_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        restore_handlers()


def _read_table_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_table(spark, args.data, table_name, args.files_per_batch)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return kafka.stream_topic(spark, args.kafka, args.topic)
    return stream_files(spark, args.topic, TICK_MESSAGES, args.files_per_batch)


def _build_run_config(args: Namespace) -> Run:
    return Run(args.checkpoint, args.once, args.every)
