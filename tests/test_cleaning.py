"""Tests for the quote cleaning rules, their precedence, and exact three-sigma outlier bounds."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.operators.cleaning import clean_quotes, cleaning_audit, rejected_quotes
from tests import brute_force
from tests.helpers import after_open, make_quote, make_quotes_df, values


def make_snapshot(changes, step=1):
    return [
        make_quote(index * step, snapshot_id=1, ts=after_open(), change_percent=change)
        for index, change in enumerate(changes)
    ]


@pytest.mark.parametrize(
    ("changes", "dropped"),
    [
        pytest.param([0.0] * 9 + [10.0], [], id="ten rows cannot hold an outlier"),
        pytest.param([0.0] * 10 + [10.0], [10.0], id="eleven can"),
        pytest.param([0.1] * 10, [], id="no spread"),
        pytest.param([1 / 3] * 30, [], id="no spread in endless digits"),
        pytest.param([0.1] * 17 + [0.4, -0.2], [], id="exactly on both bounds"),
        pytest.param(
            [0.1] * 17 + [0.400001, -0.2], [0.400001], id="a millionth beyond"
        ),
        pytest.param(
            [0.0] * 17 + [1 / 3, -1 / 3], [], id="on the bounds in endless digits"
        ),
        pytest.param([0.0] * 20 + [5.0, 1000.0], [1000.0], id="applied once"),
        pytest.param([0.5, -0.5] * 10 + [1e308], [1e308], id="too large to square"),
        pytest.param(
            [0.0] * 17 + [0.1 + 0.2, -0.3], [0.1 + 0.2], id="the last digit beyond"
        ),
        pytest.param(
            [0.0] * 10 + [1e150, 1e200], [1e200], id="huge values of different sizes"
        ),
        pytest.param([0.0] * 10 + [-5e-324], [-5e-324], id="the smallest spread"),
        pytest.param(
            [1.7e308] * 10 + [-1.7e308], [-1.7e308], id="a bound beyond all doubles"
        ),
    ],
)
def test_three_sigma_rule(spark, changes, dropped):
    quotes_df = make_quotes_df(spark, make_snapshot(changes))
    assert values(clean_quotes(quotes_df), "change_percent") == sorted(
        x for x in changes if x not in dropped
    )
    assert values(rejected_quotes(quotes_df), "change_percent") == dropped


def test_duplicate_and_invalid_rows_do_not_affect_outlier_bounds(spark):
    rows = make_snapshot([0.0] * 9 + [10.0])
    invalid_rows = [
        make_quote(50, snapshot_id=1, volume=0),
        make_quote(51, snapshot_id=1, price=math.nan),
    ]
    assert (
        clean_quotes(make_quotes_df(spark, rows + rows[:9] + invalid_rows)).count()
        == 10
    )


def test_snapshot_uses_same_outlier_bounds_across_partitions(spark, without_broadcasts):
    quotes_df = make_quotes_df(
        spark, make_snapshot([0.0, 1.0] * 50 + [30.0], step=10**9)
    )
    assert clean_quotes(quotes_df).count() == 100
    assert values(cleaning_audit(quotes_df)) == [(1, 101, 0, 0, 0, 1, 100)]


def test_audit_counts_row_under_first_failed_rule(spark):
    invalid_fields = [
        {"amount": None, "price": 0.0},
        {"change_percent": math.inf},
        {"price": -1.0, "volume": 0},
        {"volume": -100},
        {"amount": 0.0, "pe_ratio": math.nan},
    ]
    quotes_df = make_quotes_df(
        spark,
        [
            make_quote(seq, snapshot_id=1, **overrides)
            for seq, overrides in enumerate(invalid_fields)
        ]
        + [make_quote(9, price=None)],
    )
    assert values(cleaning_audit(quotes_df)) == [
        (1, 5, 2, 1, 1, 0, 1),
        (9, 1, 1, 0, 0, 0, 0),
    ]
    assert values(clean_quotes(quotes_df), "seq", "pe_ratio") == [(4, None)]


def test_bounds_are_populated_only_for_outliers(spark):
    rows = [
        *make_snapshot([0.0] * 15 + [16.0]),
        make_quote(99, snapshot_id=1, volume=0, change_percent=50.0),
    ]
    outlier_row, zero_volume_row = values(
        rejected_quotes(make_quotes_df(spark, rows)),
        "seq",
        "lower_bound",
        "upper_bound",
    )
    assert outlier_row == pytest.approx((15, -11.0, 13.0))
    assert zero_volume_row == (99, None, None)


def test_bounds_scale_correctly_for_extreme_outlier(spark):
    rejected_df = rejected_quotes(
        make_quotes_df(spark, make_snapshot([0.0] * 15 + [1.6e150]))
    )
    (bounds,) = values(rejected_df, "lower_bound", "upper_bound")
    assert bounds == (-1.1e150, 1.3e150)


CHANGES = st.sampled_from(
    [0.1] * 12 + [0.4, -0.2, 0.11, 9.99, -60.0, 0.1 + 0.2, None, math.nan]
)


@given(st.lists(st.lists(CHANGES, min_size=10, max_size=40), min_size=10, max_size=20))
def test_cleaning_matches_brute_force_and_accounts_for_every_row(spark, snapshots):
    groups = [
        [
            make_quote(
                100 * snapshot_id + index,
                snapshot_id=snapshot_id,
                change_percent=change,
            )
            for index, change in enumerate(changes)
        ]
        for snapshot_id, changes in enumerate(snapshots)
    ]
    rows = [row for group in groups for row in group]
    quotes_df = make_quotes_df(spark, rows + rows[::3])
    valid_seqs = values(clean_quotes(quotes_df), "seq")
    assert valid_seqs == [
        row["seq"] for group in groups for row in brute_force.clean_snapshot(group)
    ]
    assert sorted(valid_seqs + values(rejected_quotes(quotes_df), "seq")) == [
        row["seq"] for row in rows
    ]
