"""Parser for the primary vendor's responses: GBK text with records of the form ``v_<symbol>="field~field~..."``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    decode,
    expr,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rint,
    split,
    split_part,
)

from quotemill.functions.numbers import is_finite_sql, round_half_even
from quotemill.functions.symbols import market_of_symbol
from quotemill.operators.columns import with_expensive_columns
from quotemill.schemas import QUOTE_MEASURES, QUOTES, WIDE_SEQ_TYPE, Schema
from quotemill.session import temporary_settings

# Vendor format: the record pattern, the index of each field, and the units of volume and amount.
RECORD_PATTERN = r'v_(\w+)="([^"]+)"'
MIN_FIELDS = 40
TEXT_FIELD_INDEXES = {"stock_name": 1, "stock_code": 2}
NUMERIC_FIELD_INDEXES = {
    "price": 3,
    "prev_close": 4,
    "open_price": 5,
    "volume": 6,
    "price_change": 31,
    "change_percent": 32,
    "high_price": 33,
    "low_price": 34,
    "amount": 37,
    "turnover_rate": 38,
    "pe_ratio": 39,
    "amplitude": 46,
    "circulation_cap": 47,
    "market_cap": 48,
}
SHARES_PER_LOT = 100
YUAN_PER_AMOUNT_UNIT = 10_000

POLL_QUOTE_SCHEMA: Schema = {
    "poll_id": "bigint",
    "record_no": "int",
    **{
        name: data_type
        for name, data_type in QUOTES.items()
        if name not in ("seq", "snapshot_id")
    },
}

SKIP_REASONS = ("short", "bad_number", "bad_price")

# Spark reads these settings when it resolves ``decode``. They enable GBK and replace malformed bytes with U+FFFD.
_LENIENT_DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def parse_delimited_quotes(payloads: DataFrame) -> DataFrame:
    """Deduplicate polls and return one typed quote per valid record, keyed by ``poll_id`` and ``record_no``."""
    return parse_payloads(payloads.dropDuplicates(["poll_id"]))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads into quotes without deduplicating. Requires no shuffle and supports streaming DataFrames."""
    measures = {name: round_half_even(name) for name in QUOTE_MEASURES}
    measures["volume"] = col("shares")
    # Amounts are in units of 10,000 yuan, so six decimal places give cent precision.
    measures["amount"] = (
        rint(round_half_even("amount", 6) * (YUAN_PER_AMOUNT_UNIT * 100)) / 100
    )
    return (
        _parse_records(payloads)
        .filter(col("outcome") == "quote")
        .withColumns(
            {name: get("slots", index) for name, index in TEXT_FIELD_INDEXES.items()}
        )
        .withColumns(
            {
                "ts": col("fetched_at"),
                "market": market_of_symbol(col("symbol")),
                **measures,
            }
        )
        .select(*POLL_QUOTE_SCHEMA)
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Return each poll's record count, skipped record counts by reason, and whether it produced any valid quotes."""
    outcome = col("outcome")
    return (
        _parse_records(payloads.dropDuplicates(["poll_id"]))
        .groupBy("poll_id", "fetched_at")
        .agg(
            count("record_no").alias("record_count"),
            *[
                count_if(outcome == reason).alias(f"{reason}_records")
                for reason in SKIP_REASONS
            ],
            count_if(outcome == "quote").alias("quote_count"),
        )
        .withColumn("succeeded", col("quote_count") > 0)
    )


def polls_to_quotes(parsed_df: DataFrame) -> DataFrame:
    """Convert parsed records to the quote schema. Each poll is a snapshot, and ``seq`` orders by poll, then record."""
    seq = expr(
        f"CAST(CAST(poll_id AS DECIMAL(19, 0)) * 10000000000 + record_no AS {WIDE_SEQ_TYPE})"
    )
    return parsed_df.withColumns({"seq": seq, "snapshot_id": col("poll_id")}).select(
        *QUOTES
    )


def _parse_records(payloads: DataFrame) -> DataFrame:
    """Explode payloads into unrounded records with an ``outcome``. A payload with no records yields a placeholder row."""
    with temporary_settings(payloads.sparkSession, _LENIENT_DECODING_SETTINGS):
        decoded_df = payloads.select(
            "poll_id", "fetched_at", decode("payload", "GBK").alias("text")
        )
    matches = regexp_extract_all("text", lit(RECORD_PATTERN), 0)
    records = decoded_df.select(
        "poll_id", "fetched_at", posexplode_outer(matches).alias("position", "record")
    )
    records = with_expensive_columns(
        records, slots=split(split_part("record", lit('"'), lit(2)), "~")
    )
    records = with_expensive_columns(
        records,
        **{name: _parse_number(index) for name, index in NUMERIC_FIELD_INDEXES.items()},
    )
    records = with_expensive_columns(records, shares=_parse_volume_shares())
    return with_expensive_columns(records, outcome=_classify_record()).withColumns(
        {
            "record_no": col("position") + 1,
            "symbol": expr("substring(substring_index(record, '=', 1), 3)"),
        }
    )


def _parse_number(index: int) -> Column:
    """Parse the field at ``index`` as a double: 0 if it is empty or missing, null if it is malformed."""
    return expr(
        f"IF(get(slots, {index}) != '', try_cast(get(slots, {index}) AS DOUBLE), 0D)"
    )


def _parse_volume_shares() -> Column:
    """Convert lots to whole shares, or null on BIGINT overflow. Uses decimals, as 0.29 * 100 is 28.99... in doubles."""
    lots = f"try_cast(get(slots, {NUMERIC_FIELD_INDEXES['volume']}) AS DECIMAL(34, 17))"
    return expr(
        f"""CASE WHEN abs(volume) < 1e-3 THEN 0L
                 WHEN abs(volume) < 1e17 THEN try_cast({lots} * {SHARES_PER_LOT} AS BIGINT) END"""
    )


def _classify_record() -> Column:
    """Return the first validation rule that a record fails, or ``quote`` if it is valid."""
    all_finite = " AND ".join(map(is_finite_sql, NUMERIC_FIELD_INDEXES))
    # Spark's cast also accepts non-decimal literals such as 1f and 0x1p3, so validate the characters too.
    numeric_text = f"concat_ws('', {', '.join(f'get(slots, {index})' for index in NUMERIC_FIELD_INDEXES.values())})"
    numbers_valid = f"{all_finite} AND shares IS NOT NULL AND NOT {numeric_text} RLIKE '[^0-9eE+. -]'"
    return expr(f"""CASE WHEN position IS NULL THEN NULL
                 WHEN size(slots) < {MIN_FIELDS} THEN 'short'
                 WHEN ({numbers_valid}) IS NOT TRUE THEN 'bad_number'
                 WHEN price <= 0 THEN 'bad_price'
                 ELSE 'quote' END""")
