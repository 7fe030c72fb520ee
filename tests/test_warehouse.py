"""Tests for bar, company, industry and shareholder operators and warehouse maintenance jobs."""

import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.jobs.history_files import (
    archive_bars,
    backfill_history,
    bar_archive,
    export_history,
)
from quotemill.jobs.warehouse import (
    BARS,
    COMPANIES,
    count_loads,
    load_daily_bars,
    publish_reports,
    set_up_warehouse,
)
from quotemill.operators import bars, companies, industries, ownership
from quotemill.operators.components import connected_components
from quotemill.sinks.tables import TableSpec, VersionedTable
from quotemill.sinks.warehouse import WarehouseTable
from quotemill.sources.history_csv import (
    HEADER,
    get_valid_lines,
    load_history_files,
    parse_lines,
)
from quotemill.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    after_open,
    make_bar,
    make_df,
    make_quote,
    make_quotes_df,
    values,
)


def day(offset):
    return after_open(days=offset).date()


def make_company(code, industry, dt="2025-01-01", **overrides):
    return {"stock_code": code, "industry": industry, "dt": dt} | overrides


def make_holding(code, shareholder, ratio, report=0, dt="2025-01-01"):
    decimal_ratio = None if ratio is None else Decimal(ratio)
    return {
        "stock_code": code,
        "report_date": day(report),
        "shareholder_name": shareholder,
        "shareholding_ratio": decimal_ratio,
        "dt": dt,
    }


def test_current_companies_selects_entire_row_from_latest_load(spark):
    company_rows = [
        make_company("A", "seeds", company_name="old"),
        make_company("A", None, "2025-02-01", company_name="z"),
        make_company("A", "feed", "2025-02-01"),
        make_company("B", "fish"),
        make_company(None, "fish"),
    ]
    current_df = companies.current_companies(
        make_df(spark, COMPANIES, company_rows * 2)
    )
    assert values(current_df, "stock_code", "industry", "company_name") == [
        ("A", "feed", None),
        ("B", "fish", None),
    ]


def test_company_join_does_not_fan_out_on_duplicate_keys(spark):
    companies_df = make_df(
        spark,
        COMPANIES,
        [make_company("000001", "seeds"), make_company("000001", "feed", "2025-02-01")],
    )
    bars_df = make_df(
        spark,
        BARS,
        [
            make_bar(0, 1),
            make_bar(0, 1),
            make_bar(1, 0),
            make_bar(2, 1, trading_volume=None),
            make_bar(0, 1, "unknown"),
        ],
    )
    assert (
        values(
            companies.enrich_with_company(bars_df, companies_df),
            "trade_date",
            "industry",
        )
        == [(day(0), "feed")] * 2
    )


@pytest.mark.parametrize(
    ("closes", "longest"),
    [
        ([10, 11, 12, 12, 13, 14, 15, 9], 3),
        ([5, 6, 6, 7, 8, 4], 2),
        ([1, 2, 0, None, 3], 2),
        ([3, 2, 2], 0),
        ([7], 0),
    ],
)
def test_consecutive_up_days_ignores_date_gaps_and_invalid_bars(spark, closes, longest):
    bars_df = make_df(
        spark,
        BARS,
        [make_bar(3 * index, close) for index, close in enumerate(closes)] * 2,
    )
    assert values(bars.consecutive_up_days(bars.daily_closes(bars_df))) == [
        ("000001", longest, min(longest, 1))
    ]


def test_invalid_correction_replaces_current_bar_but_not_daily_close(spark):
    bars_df = make_df(
        spark,
        BARS,
        [
            make_bar(0, 5),
            make_bar(0, 6),
            make_bar(0, 0, dt="2026-01-01"),
            make_bar(0, 9, trade_date=None),
        ],
    )
    assert values(bars.current_bars(bars_df), "closing_price") == [0]
    assert values(bars.daily_closes(bars_df), "closing_price") == [6]


def test_bar_history_date_filter_requires_both_bounds(spark):
    bars_df = make_df(
        spark, BARS, [make_bar(index, 1, code) for index in range(120) for code in "AB"]
    )
    assert values(bars.bar_history(bars_df, ["A"], start=day(110)), "trade_date") == [
        day(n) for n in range(20, 120)
    ]
    assert bars.bar_history(bars_df, None, day(0), day(119)).count() == 240
    assert values(
        bars.bar_history(bars_df, ["B"], day(3), day(4)), "trade_date", "recency"
    ) == [
        (day(3), 2),
        (day(4), 1),
    ]
    assert values(bars.bars_on_date(bars_df, day(3), "B"), "stock_code") == ["B"]


def test_equal_means_share_rank_despite_floating_point_error(spark):
    changes_by_stock = {
        "A": ["5"],
        "B": ["4"],
        "C": ["0.1", "0.2", "0.3"],
        "D": ["0.2"],
        "E": ["0.1"],
        "F": [None],
        "G": [None],
    }
    bar_rows = [
        make_bar(0, 1, code, change_percent=x and Decimal(x))
        for code, changes in changes_by_stock.items()
        for x in changes
    ]
    companies_df = make_df(
        spark,
        COMPANIES,
        [
            make_company(code, "seeds" if code < "F" else None)
            for code in changes_by_stock
        ],
    )
    top_stocks_df = industries.get_top_stocks_by_industry(
        make_df(spark, BARS, bar_rows), companies.current_industries(companies_df)
    )
    assert dict(values(top_stocks_df, "stock_code", "stock_rank")) == {
        "A": 1,
        "B": 2,
        "C": 3,
        "D": 3,
        "F": 1,
        "G": 1,
    }


def test_amended_shareholder_filing_replaces_original(spark):
    amended_rows = [
        make_holding("A", name, ratio, dt="2025-02-01")
        for name, ratio in [("x", 7), ("y", 7), ("z", None), ("x", 7)]
    ]
    holdings_df = make_df(
        spark, "shareholder_structure", [make_holding("A", "old", 90), *amended_rows]
    )
    assert values(ownership.compute_shareholder_concentration(holdings_df)) == [
        ("A", day(0), 3, None, 14, "y", 7)
    ]


def test_ownership_groups_use_only_current_major_shareholders(spark):
    linked_rows = [
        make_holding("A", "x", 5),
        make_holding("B", "x", 6),
        make_holding("B", "y", 6),
        make_holding("C", "y", 9),
    ]
    unlinked_rows = [
        make_holding("D", "x", "4.9999"),
        make_holding("E", "X", 9),
        make_holding("F", None, 9),
        make_holding("G", None, 9),
    ]
    divested_rows = [
        make_holding("H", "x", 9, dt="2026-01-01"),
        make_holding("H", "w", 1, report=90),
    ]
    groups_df = ownership.find_ownership_groups(
        make_df(
            spark,
            "shareholder_structure",
            (linked_rows + unlinked_rows + divested_rows) * 2,
        )
    )
    assert values(groups_df) == [(code, "A", 3) for code in "ABC"] + [
        (code, code, 1) for code in "DEFGH"
    ]


def assert_components(spark, edges):
    actual = dict(
        values(connected_components(spark.createDataFrame(edges, "a int, b int")))
    )
    assert actual == {
        node: root
        for node, root in brute_force.find_component_roots(edges).items()
        if node != root
    }


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(st.integers(0, 80), st.integers(0, 80)), min_size=30, max_size=70
    )
)
def test_connected_components_matches_brute_force(spark, edges):
    assert_components(spark, edges)


def test_connected_components_handles_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    chain_edges = [
        edge for nodes in (range(300), shuffled_nodes) for edge in zip(nodes, nodes[1:])
    ]
    assert_components(spark, chain_edges + [(9999, node) for node in range(2000, 2300)])


def test_connected_components_converges_on_chain_requiring_many_iterations(spark):
    components_df = connected_components(spark.range(30_000).selectExpr("id", "id + 1"))
    assert values(components_df.groupBy("root").count()) == [(0, 30_000)]


def test_setup_rerun_preserves_existing_partitions_and_discovers_new_ones(
    spark, tmp_path
):
    location = str(tmp_path / "the team's warehouse")
    initial_loads = {
        BARS: make_df(
            spark,
            BARS,
            [
                make_bar(0, 1),
                make_bar(0, 1),
                make_bar(1, 1, dt="007"),
                make_bar(1, 1, dt="a/b:c"),
            ],
        )
    }
    for _ in range(2):
        set_up_warehouse(spark, location, "loads", initial_loads)
    WarehouseTable(spark, location, COMPANIES).add_loads(
        make_df(spark, COMPANIES, [make_company("A", None)])
    )
    set_up_warehouse(spark, location, "loads")
    expected = [
        (COMPANIES, "2025-01-01", 1),
        (BARS, "007", 1),
        (BARS, "2025-06-23", 2),
        (BARS, "a/b:c", 1),
    ]
    assert values(count_loads(spark, "loads")) == expected
    assert {
        table.tableType
        for table in spark.catalog.listTables("loads")
        if not table.isTemporary
    } == {"EXTERNAL"}


def test_upsert_removes_superseded_bars_without_rewriting_other_partitions(
    spark, tmp_path
):
    bar_rows = [
        make_bar(-5, 1),
        make_bar(0, 2, dt="2025-07-01"),
        make_bar(0, 3, "B"),
        make_bar(1, 4, dt="2025-07-02"),
        make_bar(9, 5, dt="2025-07-02"),
    ]
    bar_rows += [make_bar(0, 6, dt=""), make_bar(0, 6, dt="a/b")]
    WarehouseTable(spark, str(tmp_path), BARS).add_loads(make_df(spark, BARS, bar_rows))
    unaffected_files = sorted(tmp_path.glob("*/dt=2025-06-18/*"))
    quotes_df = make_quotes_df(
        spark,
        [
            make_quote(1, price=7.0),
            make_quote(2, price=8.005),
            make_quote(3, price=None, ts=after_open(days=1)),
        ],
    )
    for _ in range(2):
        load_daily_bars(quotes_df, str(tmp_path))
        assert values(
            read_table(spark, str(tmp_path), BARS), "dt", "closing_price"
        ) == [
            ("2025-06-18", 1),
            ("2025-06-23", 3),
            ("2025-06-23", Decimal("8.01")),
            ("2025-06-24", None),
            ("2025-07-02", 5),
        ]
    assert sorted(tmp_path.glob("*/dt=2025-06-18/*")) == unaffected_files


def test_rerun_recovers_partition_lost_in_failed_overwrite(
    spark, tmp_path, monkeypatch
):
    def delete_files_and_fail(*_):
        for file in tmp_path.glob("*/dt=*/*.parquet"):
            file.unlink()
        raise OSError("storage went away")

    table = WarehouseTable(spark, str(tmp_path), BARS)
    quotes_df = make_quotes_df(spark, [make_quote(1)])
    table.add_loads(make_df(spark, BARS, [make_bar(0, 1), make_bar(0, 2, "B")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(WarehouseTable, "_overwrite", delete_files_and_fail)
        load_daily_bars(quotes_df, str(tmp_path))
    load_daily_bars(quotes_df, str(tmp_path))
    assert values(table.read(), "stock_code", "closing_price") == [
        ("000001", 10),
        ("B", 2),
    ]


def test_catalog_reflects_incremental_and_full_loads(spark, tmp_path):
    set_up_warehouse(spark, str(tmp_path), "daily")
    load_daily_bars(make_quotes_df(spark, [make_quote(1)]), str(tmp_path), "daily")
    assert values(count_loads(spark, "daily"), "row_count") == [1]
    set_up_warehouse(
        spark,
        str(tmp_path),
        "daily",
        {BARS: make_df(spark, BARS, [make_bar(0, 2, "B")])},
    )
    assert values(count_loads(spark, "daily"), "row_count") == [2]


def test_setup_rerun_does_not_reinsert_superseded_bars(spark, tmp_path):
    initial_loads = {
        BARS: make_df(spark, BARS, [make_bar(0, 12), make_bar(0, 13, dt="2025-07-01")])
    }
    set_up_warehouse(spark, str(tmp_path), "again", initial_loads)
    load_daily_bars(
        make_quotes_df(spark, [make_quote(1)]), str(tmp_path), "not_declared_before"
    )
    set_up_warehouse(spark, str(tmp_path), "again", initial_loads)
    for database in ("again", "not_declared_before"):
        assert values(spark.table(f"{database}.{BARS}"), "closing_price") == [10]


def test_redelivered_load_appends_only_new_rows(spark, tmp_path):
    table = WarehouseTable(spark, str(tmp_path), BARS)
    initial_bar = make_bar(0, 1)
    new_bar = make_bar(0, 2, "B")
    corrected_bar = make_bar(0, 3, "B")
    deliveries = [
        ([initial_bar], [1]),
        ([initial_bar, initial_bar, new_bar], [1, 1, 2]),
        ([initial_bar, initial_bar, corrected_bar], [1, 1, 2, 3]),
    ]
    for batch, expected in deliveries:
        for rows in (batch, batch[::-1]):
            table.add_loads(make_df(spark, BARS, rows))
        assert values(table.read(), "closing_price") == expected


def test_late_arriving_older_quote_does_not_overwrite_close(spark, tmp_path):
    load_daily_bars(
        make_quotes_df(spark, [make_quote(1, price=11.0, ts=after_open(9000))]),
        str(tmp_path),
    )
    load_daily_bars(
        make_quotes_df(
            spark,
            [
                make_quote(2, price=7.0, ts=after_open()),
                make_quote(3, "B", ts=after_open()),
            ],
        ),
        str(tmp_path),
    )
    assert values(
        read_table(spark, str(tmp_path), BARS), "stock_code", "closing_price"
    ) == [("000001", 11), ("B", 10)]


def test_source_quote_table_is_plain_parquet_and_appends_only_newer_quotes(
    spark, tmp_path
):
    for seq in (2, 2, 1, 3):
        load_daily_bars(
            make_quotes_df(
                spark, [make_quote(seq, price=float(seq), ts=after_open(seq))]
            ),
            str(tmp_path),
        )
    sources_dir = tmp_path / "_sources" / BARS
    assert [path.name for path in sources_dir.iterdir() if path.is_dir()] == [
        f"dt={day(0)}"
    ]
    assert values(spark.read.parquet(str(sources_dir)), "seq") == [2, 3]
    assert values(read_table(spark, str(tmp_path), BARS), "closing_price") == [3]


def test_close_tracked_in_versioned_source_table_is_preserved(spark, tmp_path):
    schema = {
        "stock_code": "string",
        "dt": "string",
        "ts": "timestamp_ntz",
        "seq": "bigint",
    }
    sources_table = VersionedTable(
        spark, tmp_path / "_sources" / BARS, TableSpec(schema, partition_by="dt")
    )
    sources_table.replace(
        make_quotes_df(spark, [make_quote(1, ts=after_open(9000))]).selectExpr(
            "*", "date(ts) AS dt"
        )
    )
    WarehouseTable(spark, str(tmp_path), BARS).add_loads(
        make_df(spark, BARS, [make_bar(0, 11)])
    )
    load_daily_bars(
        make_quotes_df(spark, [make_quote(2, price=7.0, ts=after_open())]),
        str(tmp_path),
    )
    assert values(read_table(spark, str(tmp_path), BARS), "closing_price") == [11]


def test_upsert_replaces_bar_dated_in_gregorian_cutover_gap(spark, tmp_path):
    table = WarehouseTable(spark, str(tmp_path), BARS)
    table.add_loads(
        make_df(spark, BARS, [make_bar(0, 1, trade_date=date(1582, 10, 10))])
    )
    load_daily_bars(
        make_quotes_df(spark, [make_quote(1, ts=after_open().replace(1582, 10, 10))]),
        str(tmp_path),
    )
    assert values(table.read(), "dt", "closing_price") == [("1582-10-10", 10)]


def test_load_rejects_unpartitioned_table(spark, tmp_path):
    make_df(spark, BARS, [make_bar(0, 1)]).write.parquet(
        str(tmp_path / f"{BARS}.parquet")
    )
    with pytest.raises(ValueError, match="not partitioned"):
        load_daily_bars(make_quotes_df(spark, [make_quote(1)]), str(tmp_path))


def test_reports_include_loaded_bars_and_are_overwritten_on_rerun(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "reports")
    WarehouseTable(spark, warehouse_dir, COMPANIES).add_loads(
        make_df(spark, COMPANIES, [make_company("000001", "seeds")])
    )
    for offset in range(2):
        load_daily_bars(
            make_quotes_df(
                spark,
                [make_quote(offset, price=10.0 + offset, ts=after_open(days=offset))],
            ),
            warehouse_dir,
        )
        reports = publish_reports(spark, warehouse_dir, output_dir)
        assert values(reports["consecutive_up_days"]) == [("000001", offset)]
        assert reports["industry_daily_change"].count() == offset + 1
    assert spark.read.parquet(f"{output_dir}/top_three_stocks").count() == 1


def test_export_round_trips_as_valid_history_csv(spark, tmp_path):
    stock_name = ' 农,"A"\\ '
    bars_df = make_df(
        spark,
        BARS,
        [
            make_bar(n, None if n == 4 else n, trading_amount=Decimal(10**10))
            for n in range(5)
        ]
        + [make_bar(0, 0, "B")],
    )
    watchlist_df = make_df(
        spark, "watchlist", [{"stock_code": "000001", "stock_name": stock_name}]
    )
    export = export_history(bars_df, watchlist_df, str(tmp_path), 2, date(2025, 7, 5))
    expected = [
        ("000001", stock_name, day(3), 3.0),
        ("000001", stock_name, day(4), None),
        ("B", "B", day(0), 0.0),
    ]
    assert export.path.endswith("history_20250705")
    assert (
        values(export.bars, "stock_code", "stock_name", "trade_date", "close_price")
        == expected
    )
    assert (export.stock_count(), values(export.bars_per_stock())) == (
        2,
        [("000001", 2), ("B", 1)],
    )
    assert {file.read_text().splitlines()[0] for file in tmp_path.glob("*/*.csv")} == {
        ",".join(HEADER)
    }
    parsed_df = get_valid_lines(parse_lines(load_history_files(spark, export.path)))
    assert values(parsed_df, *export.bars.columns) == values(export.bars)
    assert (
        export_history(bars_df, watchlist_df, str(tmp_path), 1, date(2025, 7, 5)).path
        == f"{export.path}_2"
    )


def test_backfill_inserts_only_missing_days_and_is_idempotent(spark, tmp_path):
    def make_history_file(file_id, export_offset, *lines):
        return {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "exported_at": after_open(export_offset),
            "csv_text": "\n".join(lines),
        }

    def make_csv_line(offset, close):
        return f"000001,n,{day(offset)},,{close},,,,"

    files = [
        make_history_file(
            1,
            9,
            make_csv_line(0, 7),
            make_csv_line(40, 1),
            make_csv_line(40, 2),
            "broken",
        ),
        make_history_file(2, 0, make_csv_line(40, 3), make_csv_line(1, 4)),
    ]
    archive = bar_archive(spark, str(tmp_path / "bars"))
    archive_bars(make_df(spark, BARS, [make_bar(0, None)]), archive, "warehouse")
    for _ in range(2):
        backfill_history(
            make_df(spark, "history_files", files),
            archive,
            str(tmp_path / "quarantine"),
        )
        archived_rows = values(archive.read(), "trade_date", "close_price", "origin")
        assert archived_rows == [
            (day(0), None, "warehouse"),
            (day(1), 4.0, "csv"),
            (day(40), 2.0, "csv"),
        ]
        assert values(spark.read.parquet(str(tmp_path / "quarantine"))) == [
            (1, "1.csv", 4, "broken", "bad_fields")
        ]
