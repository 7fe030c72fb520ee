"""Input table schemas. These are always explicit because schema inference would read stock code 004100 as 4100."""

from __future__ import annotations

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


# Units: prices and amounts in yuan, volumes in shares, rates in percent, and both market caps in 100 million yuan.
QUOTE_MEASURES: Schema = {
    "price": "double",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "prev_close": "double",
    "price_change": "double",
    "change_percent": "double",
    "amplitude": "double",
    "volume": "bigint",
    "amount": "double",
    "turnover_rate": "double",
    "pe_ratio": "double",
    "market_cap": "double",
    "circulation_cap": "double",
}

# ``seq`` is the arrival sequence number, used as the quote's identifier and as the tiebreaker in all orderings.
QUOTES: Schema = {
    "seq": "bigint",
    "snapshot_id": "bigint",
    "ts": "timestamp_ntz",
    "stock_code": "string",
    "stock_name": "string",
    "market": "string",
    "symbol": "string",
    **QUOTE_MEASURES,
}

# Stored sequence numbers must fit a 64-bit poll ID followed by a ten-digit record number.
WIDE_SEQ_TYPE = "decimal(29,0)"

QUOTE_PAYLOADS: Schema = {
    "poll_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "payload": "binary",
}

JSON_PAYLOADS: Schema = {
    "fetch_id": "bigint",
    "secid": "string",
    "fetched_at": "timestamp_ntz",
    "payload": "string",
}

TICK_MESSAGES: Schema = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "appended_at": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

HISTORY_FILES: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "exported_at": "timestamp_ntz",
    "csv_text": "string",
}

ISSUED_FORECASTS: Schema = {
    "forecast_id": "bigint",
    "issued_at": "timestamp_ntz",
    "stock_code": "string",
    "stock_name": "string",
    "current_price": "double",
    "predictor_type": "string",
    "predictions": "array<struct<predict_date:string,predicted_price:double,confidence:double>>",
}

WATCHLIST: Schema = {"stock_code": "string", "market": "string", "stock_name": "string"}

# Warehouse tables have no primary keys and are partitioned by load date (``dt``).
WAREHOUSE_TABLES: dict[str, Schema] = {
    "stock_company_info": {
        "stock_code": "string",
        "company_name": "string",
        "industry": "string",
        "sub_industry": "string",
        "listing_date": "date",
        "registered_address": "string",
        "actual_controller": "string",
        "dt": "string",
    },
    "stock_daily_quote": {
        "stock_code": "string",
        "trade_date": "date",
        "opening_price": "decimal(10,2)",
        "closing_price": "decimal(10,2)",
        "highest_price": "decimal(10,2)",
        "lowest_price": "decimal(10,2)",
        "trading_volume": "bigint",
        "trading_amount": "decimal(18,2)",
        "change_percent": "decimal(10,4)",
        "turnover_rate": "decimal(10,4)",
        "pe_ratio": "decimal(10,2)",
        "dt": "string",
    },
    "financial_indicators": {
        "stock_code": "string",
        "report_period": "string",
        "operating_revenue": "decimal(10,2)",
        "net_profit": "decimal(10,2)",
        "eps": "decimal(10,4)",
        "bps": "decimal(10,4)",
        "roe": "decimal(10,4)",
        "debt_ratio": "decimal(10,4)",
        "dt": "string",
    },
    "industry_index": {
        "industry_code": "string",
        "industry_name": "string",
        "trade_date": "date",
        "closing_index": "decimal(10,2)",
        "change_percent": "decimal(10,4)",
        "trading_volume": "bigint",
        "trading_amount": "decimal(10,2)",
        "dt": "string",
    },
    "shareholder_structure": {
        "stock_code": "string",
        "report_date": "date",
        "shareholder_rank": "int",
        "shareholder_name": "string",
        "shareholding_amount": "bigint",
        "shareholding_ratio": "decimal(10,4)",
        "shareholding_nature": "string",
        "dt": "string",
    },
}

TABLES: dict[str, Schema] = {
    "quotes": QUOTES,
    "quote_payloads": QUOTE_PAYLOADS,
    "json_payloads": JSON_PAYLOADS,
    "tick_messages": TICK_MESSAGES,
    "history_files": HISTORY_FILES,
    "issued_forecasts": ISSUED_FORECASTS,
    "watchlist": WATCHLIST,
    **WAREHOUSE_TABLES,
}
