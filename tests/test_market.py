"""Tests for market statistics, quote lookups, feed coverage and table profiling."""

import json
import math
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import strategies as st

from quotemill.operators import latest, statistics
from quotemill.operators.cleaning import clean_quotes, deduplicate_quotes
from quotemill.operators.groups import latest_per_key
from quotemill.operators.profile import profile_tables
from quotemill.plans import feeds, market
from quotemill.schemas import TABLES
from quotemill.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    after_open,
    make_df,
    load,
    make_quote,
    make_quotes_df,
    collect_dicts,
    values,
)


def test_snapshot_summary_matches_hand_computed_values(spark):
    rows = [
        make_quote(
            1,
            "A",
            snapshot_id=7,
            price=10.01,
            change_percent=1.004,
            high_price=11.0,
            amount=0.1,
        ),
        make_quote(
            2,
            "B",
            snapshot_id=7,
            price=10.02,
            change_percent=1.004,
            low_price=9.005,
            amount=0.2,
        ),
        make_quote(
            3, "C", snapshot_id=7, price=10.03, change_percent=0.0, amount=0.005
        ),
        make_quote(
            4,
            "A",
            snapshot_id=7,
            price=10.04,
            change_percent=-0.001,
            amount=0.0,
            ts=after_open(days=1),
        ),
    ]
    summary_metrics = (4, 10.02, 400, 0.3, 0.5, 10.04, 10.01, 11.0, 9.0)
    extremes = ("name A", 1.0, "name A", 0.0)
    expected = (
        7,
        after_open(days=1).date(),
        *summary_metrics,
        2,
        1,
        1,
        *extremes,
        after_open(days=1),
    )
    assert values(statistics.summarize_snapshots(make_quotes_df(spark, rows))) == [
        expected
    ]


def test_growth_extremes_break_ties_by_earliest_quote(spark):
    rows = [
        make_quote(2, "B", snapshot_id=1),
        make_quote(1, "Z", snapshot_id=1, change_percent=-0.0),
        make_quote(3, "A", snapshot_id=1),
    ]
    assert values(statistics.compute_growth_extremes(make_quotes_df(spark, rows))) == [
        (1, "name Z", 0.0, "name Z", 0.0)
    ]


def test_exchange_summary_groups_null_market_separately(spark):
    rows = [
        make_quote(seq, snapshot_id=1, market=market_code)
        for seq, market_code in enumerate(["sz", "SZ", None])
    ]
    sectors_df = statistics.summarize_by_exchange(make_quotes_df(spark, rows))
    assert values(sectors_df, "market_code", "sector", "total_market_cap") == [
        (None, "沪市", 0),
        ("SZ", "沪市", 0),
        ("sz", "深市", 0),
    ]


def test_market_overview_handles_missing_values_and_overflow(spark):
    invalid_quote = make_quote(
        1, price=math.nan, volume=None, amount=math.inf, change_percent=None
    )
    overflow_quotes = [
        make_quote(seq, snapshot_id=2, volume=2**63 - 1, amount=1e300) for seq in (2, 3)
    ]
    assert values(
        statistics.compute_market_overview(
            deduplicate_quotes(
                make_quotes_df(spark, [invalid_quote, invalid_quote, *overflow_quotes])
            )
        )
    ) == [
        (1, 1, 0, 0, 0, 0.0, 0.0, 0, None, None, after_open(1)),
        (2, 2, 0, 0, 2, 0.0, 2e300, None, 0.0, 10.0, after_open(3)),
    ]


def test_lookup_uses_first_matching_quote_in_latest_snapshot(spark):
    rows = [
        make_quote(1, "A", ts=after_open(9)),
        make_quote(2, "B", ts=after_open(5)),
        make_quote(3, "B", snapshot_id=2, ts=after_open(9)),
        make_quote(4, "A", ts=after_open()),
    ]
    watchlist_df = make_df(
        spark, "watchlist", [{"stock_code": "A"}, {"stock_code": "B"}]
    )
    result_df = latest.look_up_quotes(
        latest.get_latest_snapshot(make_quotes_df(spark, rows)), watchlist_df
    )
    assert values(result_df, "stock_code", "found", "seq") == [
        ("A", False, None),
        ("B", True, 2),
    ]


def test_candidate_filter_preserves_closing_snapshots_despite_outliers(spark):
    def make_snapshot_with_trailing_outlier(snapshot_id, start_ts, end_ts):
        rows = [
            make_quote(100 * snapshot_id + n, snapshot_id=snapshot_id, ts=start_ts)
            for n in range(12)
        ]
        return [*rows[1:], rows[0] | {"ts": end_ts, "change_percent": 50.0}]

    first_day = [
        make_quote(1, ts=after_open(1)),
        *make_snapshot_with_trailing_outlier(2, after_open(2), after_open(9)),
        make_quote(3, ts=after_open(5)),
        make_quote(7, volume=0),
    ]
    second_day = [
        make_quote(4, ts=after_open(days=1)),
        *make_snapshot_with_trailing_outlier(
            5, after_open(5, days=1), after_open(days=2)
        ),
    ]
    quotes_df = make_quotes_df(
        spark, [*first_day, *second_day, make_quote(6, ts=after_open(9, days=2))]
    )
    candidates_df = latest.filter_closing_snapshot_candidates(quotes_df)
    assert set(values(candidates_df, "snapshot_id")) == {2, 3, 4, 5, 6}
    for df in (quotes_df, candidates_df):
        summaries_df = statistics.summarize_snapshots(clean_quotes(df))
        assert values(
            latest_per_key(summaries_df, ["stat_date"], ["last_update"]), "snapshot_id"
        ) == [3, 5, 6]


ARRIVALS = st.tuples(
    st.sampled_from("AAAB"), st.integers(-3, 3), st.sampled_from([1.0, 1.0, 2.0, None])
)


def test_quantiles_exclude_only_duplicates_and_null_or_non_finite_values(spark):
    rows = [
        make_quote(seq, change_percent=float(seq), market=None, price=-1.0)
        for seq in range(1, 101)
    ]
    edge_case_rows = [
        make_quote(200 + seq, change_percent=change)
        for seq, change in enumerate([None, math.nan, math.inf, -3.0])
    ]
    assert values(
        statistics.compute_change_quantiles(
            make_quotes_df(spark, rows + rows[:1] * 500 + edge_case_rows)
        )
    ) == [
        (after_open().date(), None, 100, 1.0, 25.0, 50.0, 75.0, 99.0),
        (after_open().date(), "sz", 1, -3.0, -3.0, -3.0, -3.0, -3.0),
    ]


def test_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    quotes_by_seq = {
        row["seq"]: row
        for row in load(data_dir, "quotes")
        if brute_force.is_finite(row["change_percent"])
    }
    groups = brute_force.group_by(
        quotes_by_seq.values(), lambda row: (row["ts"].date(), row["market"])
    )
    estimates = collect_dicts(market.change_percent_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        changes = sorted(
            quote["change_percent"]
            for quote in groups[row["trade_date"], row["market"]]
        )
        assert row["quote_count"] == len(changes)
        for name, probability in statistics.QUANTILES.items():
            min_rank = bisect_left(changes, row[name]) + 1
            max_rank = bisect_right(changes, row[name])
            tolerance = len(changes) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(changes)
                <= max_rank + tolerance
            )


def test_hourly_coverage_is_exact_at_low_cardinality(spark, data_dir):
    quotes_by_hour = brute_force.group_by(
        load(data_dir, "quotes"), lambda row: row["ts"].replace(minute=0, second=0)
    )
    expected = [
        (
            hour,
            len(rows),
            max(row["ts"] for row in rows),
            *[
                len({row[name] for row in rows})
                for name in ("stock_code", "snapshot_id")
            ],
        )
        for hour, rows in sorted(quotes_by_hour.items())
    ]
    assert values(market.feed_coverage_estimate(spark, data_dir)) == expected


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    quotes_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2025-06-23 09:30:00' AS ts",
        "string(id) AS stock_code",
        "id DIV 2 AS snapshot_id",
    )
    (estimates,) = values(
        statistics.estimate_feed_coverage(quotes_df),
        "approx_stocks",
        "approx_snapshots",
    )
    assert estimates == pytest.approx((200_000, 100_000), rel=0.03)
    duplicated_df = quotes_df.union(quotes_df).repartition(5)
    assert values(
        statistics.estimate_feed_coverage(duplicated_df),
        "approx_stocks",
        "approx_snapshots",
    ) == [estimates]


def test_profiles_include_row_count_and_preview_for_every_table(spark, small_dir):
    profiles = collect_dicts(feeds.table_profile(spark, small_dir))
    assert sorted(row["table_name"] for row in profiles) == sorted(TABLES)
    for row in profiles:
        table_rows = load(small_dir, row["table_name"])
        assert (row["row_count"], row["column_names"]) == (
            len(table_rows),
            ",".join(table_rows[0]),
        )
        assert [list(preview_row) for preview_row in json.loads(row["preview"])] == [
            list(table_rows[0])
        ] * min(5, len(table_rows))
        assert row["preview_rows"] == min(5, len(table_rows))


def test_profile_handles_empty_table(spark):
    profile_df = profile_tables({"watchlist": make_df(spark, "watchlist", [])})
    assert values(profile_df) == [
        ("watchlist", 0, "stock_code,market,stock_name", 0, "[]")
    ]
