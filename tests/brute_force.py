"""Brute-force reference implementations that use exact fractions to verify the Spark jobs."""

import math
import re
from collections import defaultdict
from fractions import Fraction

from quotemill.schemas import QUOTE_MEASURES
from quotemill.sources.delimited import NUMERIC_FIELD_INDEXES, RECORD_PATTERN

DECIMAL_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def printed(value):
    return Fraction(repr(value))


def cents(value):
    """Round to two decimal places. Python uses half-even rounding for fractions."""
    return float(round(value, 2))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def classify_records(poll):
    """Yield ``(outcome, quote)`` for each record in a vendor response. The quote is None for rejected records."""
    payload = (poll["payload"] or b"").decode("gbk", "replace")
    for record_no, match in enumerate(
        re.finditer(RECORD_PATTERN, payload, re.ASCII), 1
    ):
        fields = dict(enumerate(match[2].split("~")))
        raw_numbers = {
            name: fields.get(index) or "0"
            for name, index in NUMERIC_FIELD_INDEXES.items()
        }
        numbers = {
            name: Fraction(text)
            for name, text in raw_numbers.items()
            if DECIMAL_PATTERN.fullmatch(text)
        }
        if len(fields) < 40:
            yield "short", None
        elif (
            len(numbers) < len(raw_numbers)
            or not -(2**63) <= math.trunc(numbers["volume"] * 100) < 2**63
        ):
            yield "bad_number", None
        elif numbers["price"] <= 0:
            yield "bad_price", None
        else:
            metadata = {
                "poll_id": poll["poll_id"],
                "record_no": record_no,
                "ts": poll["fetched_at"],
            }
            stock = {
                "stock_code": fields[2],
                "stock_name": fields[1],
                "symbol": match[1],
            }
            scaled = {
                "volume": math.trunc(numbers["volume"] * 100),
                "amount": cents(numbers["amount"] * 10000),
            }
            market = {"market": "sz" if match[1][:2] == "sz" else "sh"}
            yield "quote", metadata | stock | market | {
                name: cents(value) for name, value in numbers.items()
            } | scaled


def deduplicate_polls(polls):
    return list({poll["poll_id"]: poll for poll in polls}.values())


def parse_polls(polls):
    return [
        quote
        for poll in deduplicate_polls(polls)
        for _, quote in classify_records(poll)
        if quote
    ]


def is_finite(value):
    return value is not None and math.isfinite(value)


def clean_snapshot(quotes):
    """Drop invalid quotes and three-sigma outliers from a deduplicated snapshot."""
    required = ("price", "volume", "amount", "change_percent")
    valid_rows = [
        row
        for row in quotes
        if all(is_finite(row[name]) for name in required)
        and min(row["price"], row["volume"]) > 0
    ]
    if len(valid_rows) <= 3:
        return valid_rows
    changes = [printed(row["change_percent"]) for row in valid_rows]
    mean = sum(changes) / len(changes)
    variance = sum((change - mean) ** 2 for change in changes) / (len(changes) - 1)
    return [
        row
        for row, change in zip(valid_rows, changes)
        if (change - mean) ** 2 <= 9 * variance
    ]


def get_changed_seqs(quotes):
    """Return the sequence numbers of the quotes sent to a subscriber, skipping stale and unchanged quotes."""
    latest_ts = {}
    last_measures = {}
    changed_seqs = []
    for seq, row in sorted({row["seq"]: row for row in quotes}.items()):
        code = row["stock_code"]
        if row["ts"] < latest_ts.get(code, row["ts"]):
            continue
        latest_ts[code] = row["ts"]
        measures = [
            row.get(name) if is_finite(row.get(name)) else None
            for name in QUOTE_MEASURES
        ]
        if measures != last_measures.get(code):
            last_measures[code] = measures
            changed_seqs.append(seq)
    return changed_seqs


def find_component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
