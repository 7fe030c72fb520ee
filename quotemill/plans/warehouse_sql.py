"""DuckDB SQL equivalents of the queries in :mod:`quotemill.plans.warehouse`."""

from __future__ import annotations

from quotemill.plans.shared_sql import (
    BARS_CTE,
    CLOSES_CTE,
    COMPANIES_CTE,
    select_current_rows,
    qualify_latest_per,
    stored,
)
from quotemill.schemas import WAREHOUSE_TABLES

REGISTER_WAREHOUSE_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, dt, count(*) AS row_count FROM {name} GROUP BY dt"
    for name in WAREHOUSE_TABLES
)

WAREHOUSE_DAILY_LOAD = f"""
WITH {BARS_CTE},
fresh AS (
    SELECT stock_code, ts::DATE AS trade_date,
           {stored("open_price", "DECIMAL(10, 2)")}, {stored("price", "DECIMAL(10, 2)")},
           {stored("high_price", "DECIMAL(10, 2)")}, {stored("low_price", "DECIMAL(10, 2)")},
           volume, {stored("amount", "DECIMAL(18, 2)")}, {stored("change_percent", "DECIMAL(10, 4)")},
           {stored("turnover_rate", "DECIMAL(10, 4)")}, {stored("pe_ratio", "DECIMAL(10, 2)")}, ts::DATE::VARCHAR
    FROM quotes {qualify_latest_per("stock_code", "ts::DATE")})
SELECT * FROM bars ANTI JOIN fresh USING (stock_code, trade_date) UNION ALL SELECT * FROM fresh"""

CURRENT_COMPANIES = f"WITH {COMPANIES_CTE} SELECT * FROM companies"

QUOTES_BY_DATE = f"WITH {BARS_CTE} SELECT * EXCLUDE (dt) FROM bars WHERE trade_date = DATE '2025-06-16'"

_RECENCY = "(row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC))::INT AS recency"

HISTORY_RANGE = f"""
WITH {BARS_CTE} SELECT * EXCLUDE (dt), {_RECENCY} FROM bars
WHERE trade_date BETWEEN DATE '2025-03-03' AND DATE '2025-04-30'"""

RECENT_HISTORY = f"WITH {BARS_CTE} SELECT * EXCLUDE (dt), {_RECENCY} FROM bars QUALIFY recency <= 100"

ENRICH_WITH_COMPANY = f"""
WITH {COMPANIES_CTE}
SELECT stock_daily_quote.*, companies.* EXCLUDE (stock_code, dt)
FROM stock_daily_quote JOIN companies USING (stock_code) WHERE closing_price > 0 AND trading_volume > 0"""

INDUSTRY_DAILY_CHANGE = f"""
SELECT industry, trade_date, avg(change_percent::DOUBLE) AS avg_change_percent,
       sum(trading_amount)::DECIMAL(28, 2) AS total_trading_amount
FROM ({ENRICH_WITH_COMPANY}) GROUP BY industry, trade_date"""

STOCK_PERFORMANCE = f"""
SELECT stock_code, industry, (sum(change_percent) * 10000)::DOUBLE / count(change_percent) / 10000 AS avg_change,
       sum(trading_volume)::BIGINT AS total_volume
FROM ({ENRICH_WITH_COMPANY}) GROUP BY stock_code, industry"""

TOP_THREE_BY_INDUSTRY = f"""
SELECT *, (rank() OVER (PARTITION BY industry ORDER BY avg_change DESC NULLS LAST))::INT AS stock_rank
FROM ({STOCK_PERFORMANCE}) QUALIFY stock_rank <= 3"""

UP_DAY_FLAGS = f"""
WITH {CLOSES_CTE}
SELECT *, lag(closing_price) OVER (PARTITION BY stock_code ORDER BY trade_date) AS prev_close,
       CASE WHEN closing_price > prev_close THEN 1 ELSE 0 END AS is_up
FROM closes WHERE stock_code IN (SELECT stock_code FROM stock_company_info)"""

CONSECUTIVE_UP_DAYS = f"""
WITH numbered AS (
    SELECT *, sum(1 - is_up) OVER (PARTITION BY stock_code ORDER BY trade_date) AS run FROM ({UP_DAY_FLAGS})),
runs AS (SELECT stock_code, sum(is_up) AS rises FROM numbered GROUP BY stock_code, run)
SELECT stock_code, max(rises)::INT AS max_up_days, (max(rises) > 0)::INT AS had_up_day FROM runs GROUP BY stock_code"""

WAREHOUSE_REPORTS_JOB = f"""
SELECT report, industry, trade_date, stock_code, avg_change, total_trading_amount, total_volume, stock_rank, max_up_days
FROM (SELECT 'industry_daily_change' AS report, *, avg_change_percent AS avg_change FROM ({INDUSTRY_DAILY_CHANGE})
      UNION ALL BY NAME SELECT 'top_three_stocks' AS report, * FROM ({TOP_THREE_BY_INDUSTRY})
      UNION ALL BY NAME SELECT 'consecutive_up_days' AS report, * FROM ({CONSECUTIVE_UP_DAYS}))"""

INDUSTRY_INDEX_GAP = f"""
WITH published AS ({select_current_rows("industry_index", "industry_name", "trade_date")})
SELECT industry, own.trade_date, avg_change_percent, closing_index, change_percent AS index_change_percent,
       avg_change_percent - change_percent AS gap
FROM ({INDUSTRY_DAILY_CHANGE}) AS own
LEFT JOIN published ON industry_name = industry AND published.trade_date = own.trade_date
WHERE industry IS NOT NULL AND own.trade_date IS NOT NULL"""

INDUSTRY_FUNDAMENTALS = f"""
WITH {COMPANIES_CTE}, reports AS ({select_current_rows("financial_indicators", "stock_code", "report_period")})
SELECT industry, report_period, count(*) AS company_count, sum(operating_revenue)::DECIMAL(20, 2) AS total_revenue,
       sum(net_profit)::DECIMAL(20, 2) AS total_net_profit,
       avg(roe::DOUBLE) AS avg_roe, avg(debt_ratio::DOUBLE) AS avg_debt_ratio
FROM reports JOIN companies USING (stock_code) GROUP BY industry, report_period"""

SHAREHOLDER_CONCENTRATION = """
WITH filings AS (
    SELECT DISTINCT * FROM shareholder_structure WHERE stock_code IS NOT NULL AND report_date IS NOT NULL
    QUALIFY dt = max(dt) OVER (PARTITION BY stock_code, report_date))
SELECT stock_code, report_date, count(*) AS holder_count, sum(shareholding_amount)::BIGINT AS total_shares,
       sum(shareholding_ratio)::DECIMAL(20, 4) AS total_ratio,
       first(shareholder_name ORDER BY shareholding_ratio DESC NULLS LAST, shareholder_name DESC NULLS LAST)
           AS top_holder,
       max(shareholding_ratio) AS top_ratio
FROM filings GROUP BY stock_code, report_date"""

OWNERSHIP_GROUPS = """
WITH RECURSIVE holders AS (
    FROM shareholder_structure WHERE stock_code IS NOT NULL AND report_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY stock_code ORDER BY report_date DESC, dt DESC) = 1),
major AS (SELECT DISTINCT stock_code, shareholder_name FROM holders WHERE shareholding_ratio >= 5),
reach AS (
    SELECT DISTINCT stock_code, stock_code AS reached FROM holders
    UNION
    SELECT reach.stock_code, other.stock_code FROM reach
    JOIN major AS own ON own.stock_code = reached JOIN major AS other USING (shareholder_name))
SELECT stock_code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code"""
