"""Tests for reports against hand-computed results on small tables. Each input row exercises one rule."""

import math
from datetime import timedelta
from decimal import Decimal

import pytest

from quotemill.plans import history_files, market, warehouse
from quotemill.schemas import TABLES
from tests.helpers import after_open, make_bar, append_parquet_file, make_quote, values


def day(offset):
    return after_open().date() + timedelta(days=offset)


def traded(offset, code, change_percent, amount=None, close=10, **overrides):
    decimal_fields = {"change_percent": change_percent, "trading_amount": amount}
    return make_bar(
        offset,
        close,
        code,
        **{name: value and Decimal(value) for name, value in decimal_fields.items()},
        **overrides,
    )


def make_company(code, industry, dt="2025-02-01"):
    return {"stock_code": code, "industry": industry, "dt": dt}


COMPANIES = [
    make_company("A", "wheat", "2025-01-01"),
    make_company("A", "seeds"),
    make_company("B", "feed"),
    make_company("B", "seeds"),
    make_company("B", None),
    make_company("C", "seeds", "2025-01-01"),
    make_company("C", None),
    make_company(None, "seeds"),
]

BARS = [
    traded(0, "A", "1", "0.10"),
    traded(0, "A", "1", "0.10"),
    traded(0, "B", "2.0002", trading_volume=2**33),
    traded(0, "B", None, "5"),
    traded(1, "A", "50", "9", close=0),
    traded(1, "A", "50", "9", trading_volume=0),
    traded(2, "B", None),
    traded(3, "B", "4"),
    traded(0, "A", "7", "1", trade_date=None),
    traded(0, "C", None, "3"),
    traded(0, "unlisted", "50", "9"),
    traded(0, None, "50", "9"),
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, **tables):
        for name, rows in tables.items():
            append_parquet_file(tmp_path / f"{name}.parquet", rows, TABLES[name])
        return values(query(spark, str(tmp_path)))

    return run_report


def test_industry_daily_change(report):
    assert report(
        warehouse.industry_daily_change,
        stock_daily_quote=BARS,
        stock_company_info=COMPANIES,
    ) == [
        (None, day(0), None, 3),
        ("seeds", None, 7.0, 1),
        ("seeds", day(0), 1.3334, Decimal("5.20")),
        ("seeds", day(2), None, None),
        ("seeds", day(3), 4.0, None),
    ]


def test_stock_performance(report):
    assert report(
        warehouse.stock_performance,
        stock_daily_quote=BARS,
        stock_company_info=COMPANIES,
    ) == [
        ("A", "seeds", 3.0, 300),
        ("B", "seeds", 3.0001, 2**33 + 300),
        ("C", None, None, 100),
    ]


def test_industry_index_gap(report):
    def make_index_row(
        offset, close, change_percent, industry="seeds", dt="2025-07-02"
    ):
        metrics = {
            "closing_index": close and Decimal(close),
            "change_percent": Decimal(change_percent),
        }
        return {
            "industry_name": industry,
            "trade_date": day(offset),
            "dt": dt,
        } | metrics

    index_rows = [
        make_index_row(0, 999, 9, dt="2025-07-01"),
        make_index_row(0, 100, 1),
        make_index_row(0, 99, 8),
        make_index_row(0, None, 7),
    ]
    index_rows += [
        make_index_row(2, 102, 2),
        make_index_row(3, 103, 3, "Seeds"),
        make_index_row(4, 104, 4),
        make_index_row(0, 5, 5, None),
    ]
    tables = {
        "stock_daily_quote": BARS,
        "stock_company_info": COMPANIES,
        "industry_index": index_rows,
    }
    assert report(warehouse.industry_index_gap, **tables) == [
        ("seeds", day(0), 1.3334, 100, 1, pytest.approx(0.3334)),
        ("seeds", day(2), None, 102, 2, None),
        ("seeds", day(3), 4.0, None, None, None),
    ]


def test_industry_fundamentals(report):
    def make_filing(
        code, revenue, profit=None, roe=None, period="2024Q1", dt="2025-02-01"
    ):
        metrics = {
            "operating_revenue": revenue,
            "net_profit": profit,
            "roe": roe,
            "debt_ratio": roe and 10 * roe,
        }
        decimal_fields = {
            name: value and Decimal(value) for name, value in metrics.items()
        }
        return {"stock_code": code, "report_period": period, "dt": dt} | decimal_fields

    filings = [
        make_filing("A", 900, 90, 9, dt="2025-01-01"),
        make_filing("A", 10, -3, 1),
        make_filing("A", 10, -3, 1),
    ]
    filings += [
        make_filing("B", 20, None, 2),
        make_filing("B", 19, 5, 8),
        make_filing("B", None, 6, 9),
    ]
    filings += [make_filing("B", None, period="2024")]
    filings += [
        make_filing("C", 7, 1),
        make_filing("unlisted", 1),
        make_filing(None, 1),
        make_filing("A", 1, period=None),
    ]
    assert report(
        warehouse.industry_fundamentals,
        financial_indicators=filings,
        stock_company_info=COMPANIES,
    ) == [
        (None, "2024Q1", 1, 7, 1, None, None),
        ("seeds", "2024", 1, None, None, None, None),
        ("seeds", "2024Q1", 2, 30, -3, 1.5, 15.0),
    ]


def test_market_close_statistics(report):
    quotes = [
        make_quote(
            1, "A", ts=after_open(50), price=10.01, amount=0.1, change_percent=2.0
        ),
        make_quote(
            1, "A", ts=after_open(50), price=10.01, amount=0.1, change_percent=2.0
        ),
        make_quote(2, "A", ts=after_open(10), price=99.0),
        make_quote(3, "A", ts=after_open(60), volume=0),
        make_quote(4, "B", ts=after_open(50), price=77.0),
        make_quote(
            5, "B", ts=after_open(50), price=20.0, amount=0.2, change_percent=2.0
        ),
        make_quote(6, "C", price=5.0, amount=0.005, change_percent=-1.5),
        make_quote(7, "D", price=5.01, amount=0.0),
        *[
            make_quote(
                10 + n,
                "A",
                ts=after_open(days=1),
                snapshot_id=10,
                change_percent=9.0 * (n == 10),
            )
            for n in range(11)
        ],
    ]
    assert report(market.market_close_statistics, quotes=quotes) == [
        (
            day(0),
            4,
            10.0,
            400,
            0.3,
            0.62,
            20.0,
            5.0,
            2,
            1,
            1,
            "name A",
            2.0,
            "name C",
            -1.5,
        ),
        (
            day(1),
            1,
            10.0,
            100,
            1000.0,
            0.0,
            10.0,
            10.0,
            0,
            0,
            1,
            "name A",
            0.0,
            "name A",
            0.0,
        ),
    ]


def make_csv_file(file_id, export_offset, *bars):
    lines = [
        f"{code},name,{day(offset)},,{close},,,{volume},"
        for code, offset, close, volume in bars
    ]
    return {
        "file_id": file_id,
        "file_name": "history.csv",
        "exported_at": after_open(export_offset),
        "csv_text": "\n".join(lines),
    }


def test_history_csv_performance(report):
    files = [
        make_csv_file(
            3,
            0,
            ("A", 0, 99, 1),
            ("A", 2, 50, 1),
            ("A", 9, 30, 4),
            ("B", 0, 5, 7),
            ("C", 0, 0, 1),
        ),
        make_csv_file(
            1, 5, ("A", 0, 88, 1), ("A", 2, 50, 0), ("A", 10, 30, 8), ("A", 11, 45, 16)
        ),
        make_csv_file(2, 5, ("A", 0, 77, 1), ("A", 0, 10, 1), ("A", 1, 20, 2)),
    ]
    assert report(history_files.history_csv_performance, history_files=files) == [
        ("A", 5, day(0), day(11), 31, 50.0, 2),
        ("B", 1, day(0), day(0), 7, None, 0),
    ]


def test_history_csv_reconciliation(report):
    csv_bars = [("A", 0, 9, 100), ("A", 0, 10.1, 100), ("A", 1, 10.001, 100)]
    csv_bars += [("A", 2, "", ""), ("A", 3, 10, ""), ("A", 4, "", "")]
    warehouse_bars = [
        make_bar(0, 11, dt="2025-01-01"),
        make_bar(0, 10.1),
        make_bar(0, 10),
        make_bar(1, 10),
        make_bar(2, None, trading_volume=None),
    ]
    warehouse_bars = [
        row | {"stock_code": "A"}
        for row in [*warehouse_bars, make_bar(3, 10), make_bar(5, 10)]
    ]
    tables = {
        "history_files": [make_csv_file(1, 0, *csv_bars)],
        "stock_daily_quote": warehouse_bars,
    }
    assert report(history_files.history_csv_reconciliation, **tables) == [
        ("A", day(1), "differs", 10.001, 100, 10, 100),
        ("A", day(3), "differs", 10.0, None, 10, 100),
        ("A", day(4), "missing", None, None, None, None),
    ]
