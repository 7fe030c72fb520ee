"""End-to-end tests for the CLI commands."""

import signal
import threading

import pytest

from quotemill.cli import main
from quotemill.jobs.backup import Backup
from quotemill.schemas import TABLES
from quotemill.sinks.database import REALTIME_TABLE, ServingDatabase, database_url
from quotemill.sinks.serving import ServingStore
from tests.helpers import wait_until, append_parquet_file, load, values


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Provide a CLI runner that replaces DATA with small_dir and TMP with tmp_path, and returns stdout."""

    def run_command(command):
        main(
            [
                arg.replace("DATA", small_dir).replace("TMP", str(tmp_path))
                for arg in command.split()
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_query_prints_or_saves_results(spark, run, small_dir, tmp_path):
    assert "004100.SZ" in run("query watchlist_dimension --data DATA")
    run("query watchlist_dimension --data DATA --save TMP/saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == len(
        load(small_dir, "watchlist")
    )


def test_monitor_forecast_show_and_backup_commands(spark, run, tmp_path):
    run("monitor --data DATA --store TMP/store --once")
    assert "2030-01-03" in run(
        "forecast --data DATA --store TMP/store --days 2 --today 2030-01-01"
    )
    predictions_df = ServingStore(spark, str(tmp_path / "store")).predictions.read()
    assert predictions_df.select("predict_date").distinct().count() == 2
    assert "004100" in run(
        "show bar_history --stock-code 004100 --data DATA --store TMP/store"
    )
    with pytest.raises(SystemExit, match="needs --term"):
        run("show search --data DATA --store TMP/store")
    assert "Stale: version=1\n" in run("table TMP/store/stock_daily_quote")
    assert "Backed up to" in run("backup --store TMP/store --output TMP/backups")
    assert len(list(tmp_path.glob("backups/backup_*/*/"))) == 5


def test_backup_exits_when_verification_fails(run, monkeypatch):
    run("forecast --data DATA --store TMP/store")
    monkeypatch.setattr(
        Backup, "read", lambda backup, table: backup.sources[table].limit(1)
    )
    with pytest.raises(SystemExit, match="differs from stock_prediction"):
        run("backup --store TMP/store --output TMP/backups")


def test_learned_forecast_stores_models_separately_from_monitor(run, tmp_path):
    assert "lstm" in run("forecast --learned --data DATA --store TMP/store")
    assert sorted(directory.name for directory in (tmp_path / "store").iterdir()) == [
        "batch_models",
        "stock_prediction",
    ]


def test_backfill_quarantines_new_malformed_lines_from_overwritten_file(
    spark, run, tmp_path
):
    (tmp_path / "files").mkdir()
    # Deliberately malformed lines that the backfill should reject.
    for text in ("broken", "broken anew", "broken anew"):
        (tmp_path / "files" / "history.csv").write_text(text)
        run(
            "history-backfill --files TMP/files --warehouse DATA --output TMP/archive --quarantine TMP/quarantine"
        )
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "line") == [
        "broken",
        "broken anew",
    ]


def test_warehouse_commands(spark, run, tmp_path):
    run("warehouse-setup --data DATA --warehouse TMP/warehouse --database from_command")
    run("warehouse-load --data DATA --warehouse TMP/warehouse")
    run("warehouse-reports --warehouse TMP/warehouse --output TMP/reports")
    report_df = spark.read.parquet(str(tmp_path / "reports" / "industry_daily_change"))
    assert not report_df.filter("trade_date = '2025-07-04'").isEmpty()


def test_exported_history_backfills_empty_warehouse(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "stock_daily_quote.parquet", [], TABLES["stock_daily_quote"]
    )
    stdout = run("history-export --data DATA --output TMP/exports --bars 1")
    run(
        "history-backfill --files TMP/exports --warehouse TMP --output TMP/archive --quarantine TMP/quarantine"
    )
    assert (
        f"Exported {spark.read.parquet(str(tmp_path / 'archive')).count()} stocks"
        in stdout
    )


def test_tick_commands(spark, run, small_dir, tmp_path):
    run("publish-ticks --data DATA --topic TMP/topic --checkpoint TMP/publisher --once")
    run(
        "consume-ticks --topic TMP/topic --output TMP/ticks --checkpoint TMP/consumer --once"
    )
    run(
        "minute-bars --topic TMP/topic --output TMP/minutes --checkpoint TMP/condenser --once"
    )
    assert spark.read.parquet(str(tmp_path / "ticks")).count() == len(
        {row["seq"] for row in load(small_dir, "quotes")}
    )
    assert list(tmp_path.glob("minutes/bars/**/*.parquet"))


@pytest.mark.parametrize(
    "command", ["push-changes", "leaders", "live-industries", "retrain"]
)
def test_quote_stream_commands(run, tmp_path, command):
    run(f"{command} --data DATA --output TMP/output --checkpoint TMP/checkpoint --once")
    assert list(tmp_path.glob("output/**/*.parquet"))


def test_sigint_stops_active_stream_gracefully(spark, run, tmp_path):
    def interrupt_after_first_batch():
        try:
            wait_until((tmp_path / "checkpoint" / "commits" / "0").exists)
        finally:
            signal.pthread_kill(threading.main_thread().ident, signal.SIGINT)

    original_handler = signal.getsignal(signal.SIGINT)
    threading.Thread(target=interrupt_after_first_batch).start()
    run("push-changes --data DATA --output TMP/output --checkpoint TMP/checkpoint")
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGINT) is original_handler


def test_database_commands(spark, run, small_dir):
    url = database_url(spark)
    run(f"sync-database --data DATA --url {url} --checkpoint TMP/checkpoint --once")
    stock_codes = {row["stock_code"] for row in load(small_dir, "quotes")}
    assert ServingDatabase(spark, url).read(REALTIME_TABLE).count() == len(stock_codes)
    run("forecast --data DATA --store TMP/store --today 2030-01-01")
    run(f"mirror-database --store TMP/store --url {url} --since 2030-01-06")
    assert (
        ServingDatabase(spark, url)
        .read("stock_prediction")
        .select("predict_date")
        .distinct()
        .count()
        == 1
    )
