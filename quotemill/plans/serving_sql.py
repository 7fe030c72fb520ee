"""DuckDB SQL equivalents of the queries in :mod:`quotemill.plans.serving`."""

from __future__ import annotations

from quotemill.plans.market_sql import DAILY_STATISTICS
from quotemill.plans.shared_sql import (
    COMPANIES_CTE,
    qualify_latest_per,
    parse_iso_date,
    stored,
)

_PRICE = "DECIMAL(10, 2)"
_RATIO = "DECIMAL(10, 4)"
_TOTAL = "DECIMAL(18, 2)"


def _cast_columns(data_type: str, *columns: str) -> str:
    return ", ".join(f"{stored(column, data_type)} AS {column}" for column in columns)


_OTHER_MEASURES = f"""{_cast_columns(_PRICE, "prev_close", "price_change")}, {_cast_columns(_RATIO, "change_percent")}, volume,
    {_cast_columns(_TOTAL, "amount")}, {_cast_columns(_RATIO, "turnover_rate")}, {_cast_columns(_TOTAL, "market_cap")},
    {_cast_columns(_RATIO, "pe_ratio")}"""

_REALTIME_COLUMNS = f"""stock_code, stock_name, {_cast_columns(_PRICE, "price", "open_price", "high_price", "low_price")},
    {_OTHER_MEASURES}, ts AS update_time"""

INIT_SERVING_TABLES = """
SELECT 'stock_company_info' AS table_name, 'stock_code' AS key_columns, count(*) AS row_count FROM watchlist
UNION ALL SELECT 'stock_daily_quote', 'stock_code,trade_date', 0
UNION ALL SELECT 'stock_realtime', 'stock_code', 0
UNION ALL SELECT 'stock_prediction', 'stock_code,predict_date', 0
UNION ALL SELECT 'daily_statistics', 'stat_date', 0"""

UPSERT_COMPANIES = f"""
WITH {COMPANIES_CTE},
quoted AS (SELECT stock_code, stock_name, coalesce(market, 'unknown') AS market FROM quotes {qualify_latest_per("stock_code")})
SELECT stock_code, coalesce(stock_name, company_name) AS stock_name, market, industry, listing_date
FROM companies FULL JOIN quoted USING (stock_code)"""

UPSERT_DAILY_QUOTES = f"""
SELECT stock_code, ts::DATE AS trade_date,
       {stored("open_price", _PRICE)} AS opening_price, {stored("price", _PRICE)} AS closing_price,
       {stored("high_price", _PRICE)} AS highest_price, {stored("low_price", _PRICE)} AS lowest_price, {_OTHER_MEASURES}
FROM quotes {qualify_latest_per("stock_code", "ts::DATE")}"""

UPSERT_REALTIME = (
    f"SELECT {_REALTIME_COLUMNS} FROM quotes {qualify_latest_per('stock_code')}"
)

UPSERT_PREDICTIONS = f"""
WITH steps AS (
    SELECT *, unnest(predictions) AS step, generate_subscripts(predictions, 1) AS place FROM issued_forecasts)
SELECT stock_code, {parse_iso_date("step.predict_date")} AS predict_date,
       {stored("step.predicted_price", _PRICE)} AS predicted_price,
       {stored("step.confidence", "DECIMAL(5, 4)")} AS confidence,
       coalesce(predictor_type, 'simple') AS predictor_type, {_cast_columns(_PRICE, "current_price")}
FROM steps WHERE predict_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code, predict_date
                           ORDER BY issued_at DESC, forecast_id DESC, place DESC) = 1"""

UPSERT_STATISTICS = f"""
SELECT stat_date, total_stocks::INT AS total_stocks, {_cast_columns(_PRICE, "avg_close_price")}, total_volume,
       {_cast_columns(_TOTAL, "total_amount")}, {_cast_columns(_RATIO, "avg_change_percent")},
       {_cast_columns(_PRICE, "max_price", "min_price")},
       up_count::INT AS up_count, down_count::INT AS down_count, flat_count::INT AS flat_count,
       top_growth_stock, {_cast_columns(_RATIO, "top_growth_value")},
       bottom_growth_stock, {_cast_columns(_RATIO, "bottom_growth_value")}
FROM ({DAILY_STATISTICS})"""

STATISTICS_BY_DATE = f"{UPSERT_STATISTICS} WHERE stat_date = DATE '2025-07-01'"

STOCK_LIST = f"SELECT stock_code, stock_name, market FROM ({UPSERT_COMPANIES}) ORDER BY stock_code"

SEARCH_BY_COMPANY = f"""
WITH searches AS (SELECT *, unnest(['种业', 'st', 'a_ro']) AS search_term FROM watchlist)
SELECT search_term, latest.* FROM searches JOIN ({UPSERT_REALTIME}) AS latest USING (stock_code)
WHERE searches.stock_name ILIKE '%' || search_term || '%'"""

SERVING_DATABASE_SYNC = f"""
SELECT {_REALTIME_COLUMNS} FROM quotes WHERE length(stock_code) <= 10 AND length(stock_name) <= 50
{qualify_latest_per("stock_code")}"""

BACKUP_JOB = f"""
WITH sizes AS (
    SELECT 'stock_company_info' AS table_name, count(*) AS row_count FROM ({UPSERT_COMPANIES})
    UNION ALL SELECT 'stock_daily_quote', count(*) FROM ({UPSERT_DAILY_QUOTES})
    UNION ALL SELECT 'stock_realtime', count(*) FROM ({UPSERT_REALTIME})
    UNION ALL SELECT 'stock_prediction', count(*) FROM ({UPSERT_PREDICTIONS})
    UNION ALL SELECT 'daily_statistics', count(*) FROM ({UPSERT_STATISTICS}))
SELECT table_name, 'backup_20250705_020000' AS backup_name, row_count, 0::BIGINT AS differing_rows
FROM sizes WHERE row_count > 0"""
