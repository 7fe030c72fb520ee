"""Encode and decode tick messages: UTF-8 JSON objects keyed by ticker."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, to_json, try_validate_utf8

from quotemill.functions.numbers import finite_or_null
from quotemill.functions.strict_json import parse_json_object, json_string
from quotemill.functions.symbols import market_of_symbol, to_ticker
from quotemill.functions.times import format_time, parse_time
from quotemill.operators.columns import with_expensive_columns
from quotemill.operators.watchlist import attach_names
from quotemill.schemas import Schema, to_ddl

# Message payload schema. ``change`` is a percentage.
MESSAGE_FIELDS: Schema = {
    "stock_code": "string",
    "stock_name": "string",
    "timestamp": "string",
    "price": "double",
    "change": "double",
    "volume": "bigint",
    "amount": "double",
    "market_cap": "double",
}

POSITION_COLUMNS = ("msg_partition", "msg_offset")
TICK_COLUMNS = (
    "stock_code",
    "stock_name",
    "ts",
    "price",
    "change_percent",
    "volume",
    "amount",
    "market_cap",
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the tick columns and a ``decoded`` flag that is true if the message value is one complete JSON object.

    A missing or wrongly typed field becomes null without affecting the others. Supports streaming DataFrames.
    """
    text_df = with_expensive_columns(
        messages, text=try_validate_utf8(col("msg_value").cast("string"))
    )
    parsed_df = with_expensive_columns(
        text_df, tick=parse_json_object(col("text"), to_ddl(MESSAGE_FIELDS))
    )
    get_string_field = partial(json_string, col("text"), col("tick"))
    return with_expensive_columns(
        parsed_df, time_text=get_string_field("timestamp")
    ).select(
        *messages.columns,
        isnotnull("tick").alias("decoded"),
        get_string_field("stock_code").alias("stock_code"),
        get_string_field("stock_name").alias("stock_name"),
        parse_time(col("time_text")).alias("ts"),
        finite_or_null("tick.price").alias("price"),
        finite_or_null("tick.change").alias("change_percent"),
        "tick.volume",
        finite_or_null("tick.amount").alias("amount"),
        finite_or_null("tick.market_cap").alias("market_cap"),
    )


def get_valid_ticks(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with a ticker, a timestamp and a positive price."""
    return decode_messages(messages).filter(
        "price > 0 AND stock_code IS NOT NULL AND ts IS NOT NULL"
    )


def encode_messages(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Serialize each quote to ``msg_key`` and ``msg_value``, keeping its ``seq`` and ``ts``.

    Missing numeric values are written as JSON nulls.
    """
    ticker = to_ticker(col("stock_code"), market_of_symbol(col("symbol")))
    tick = struct(
        ticker.alias("stock_code"),
        col("message_name").alias("stock_name"),
        format_time("ts").alias("timestamp"),
        finite_or_null("price").alias("price"),
        finite_or_null("change_percent").alias("change"),
        "volume",
        finite_or_null("amount").alias("amount"),
        finite_or_null("market_cap").alias("market_cap"),
    )
    return attach_names(quotes, watchlist).select(
        "seq",
        "ts",
        ticker.cast("binary").alias("msg_key"),
        to_json(tick, {"ignoreNullFields": "false"}).cast("binary").alias("msg_value"),
    )
