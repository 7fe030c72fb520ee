"""DuckDB reference queries for :mod:`quotemill.plans.feeds`, excluding GBK payloads, which DuckDB cannot decode."""

from __future__ import annotations

from quotemill.plans.shared_sql import FEED_CTE

WATCHLIST_DIMENSION = """
SELECT stock_code, market, stock_name, market || stock_code AS symbol,
       CASE WHEN market = 'sz' THEN '0.' ELSE '1.' END || stock_code AS secid,
       stock_code || '.' || upper(market) AS ticker
FROM watchlist"""

PARSE_JSON_QUOTES = f"""
WITH answers AS (
    SELECT DISTINCT fetch_id, fetched_at, secid, TRY_CAST(payload AS JSON) -> '$.data.f43' AS field FROM json_payloads),
numbers AS (
    SELECT *, CASE WHEN json_type(field) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN field::DOUBLE END AS cents
    FROM answers)
SELECT fetch_id, fetched_at, stock_code, stock_name, round_even(cents, 0) / 100 AS price
FROM numbers JOIN ({WATCHLIST_DIMENSION}) USING (secid) WHERE cents > 0"""

RESOLVE_FEED_SYMBOLS = r"""
WITH seen AS (
    SELECT 'quotes' AS source_table, symbol AS identifier FROM quotes
    UNION ALL SELECT 'json_payloads', secid FROM json_payloads
    UNION ALL SELECT 'tick_messages', decode(msg_key) FROM tick_messages
    UNION ALL SELECT 'stock_daily_quote', stock_code FROM stock_daily_quote),
resolved AS (
    SELECT *, CASE WHEN regexp_full_match(identifier, 'sz\d{6}|0\.\d{6}|\d{6}\.SZ') THEN 'sz'
                   WHEN regexp_full_match(identifier, '[a-z]{2}\d{6}|1\.\d{6}|\d{6}\.SH') THEN 'sh' END AS market,
           CASE WHEN market IS NOT NULL OR regexp_full_match(identifier, '\d{6}')
                THEN regexp_extract(identifier, '\d{6}') END AS stock_code
    FROM (SELECT *, count(*) AS row_count FROM seen WHERE identifier IS NOT NULL GROUP BY ALL))
SELECT source_table, identifier, stock_code, market,
       coalesce(stock_code IN (SELECT stock_code FROM watchlist), false) AS on_watchlist, row_count
FROM resolved"""

RESTRICT_TO_WATCHLIST = f"WITH {FEED_CTE} SELECT * FROM feed WHERE symbol IN (SELECT market || stock_code FROM watchlist)"

ATTACH_STOCK_NAME = f"""
WITH {FEED_CTE}
SELECT seq, ts, stock_code, coalesce(watchlist.stock_name, stock_code) AS display_name,
       coalesce(watchlist.stock_name, '未知') AS message_name
FROM feed LEFT JOIN watchlist USING (stock_code)"""
