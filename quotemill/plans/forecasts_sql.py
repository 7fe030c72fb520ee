"""DuckDB reference queries for :mod:`quotemill.plans.forecasts` with seed 42, excluding trained-model forecasts."""

from __future__ import annotations

from quotemill.plans.series_sql import TREND_FACTOR
from quotemill.plans.shared_sql import (
    CLOSES_CTE,
    FEED_CTE,
    round_cents_half_even,
    to_millionths,
    qualify_latest_per,
    parse_iso_date,
    stored,
)

_LATEST_QUOTE_DATE = "(SELECT max(ts)::DATE FROM quotes)"


def _deterministic_uniform(low: float, high: float, salt: str, *keys: str) -> str:
    digest = f"md5(concat_ws('|', '42', '{salt}', {', '.join(keys)}))"
    return f"({low}::DOUBLE + ({high}::DOUBLE - {low}::DOUBLE) * (('0x' || {digest}[:13])::BIGINT / pow(16, 13)))"


def _forecast_base_ctes(days: int) -> str:
    return f"""{FEED_CTE},
latest AS (FROM feed WHERE price > 0 {qualify_latest_per("stock_code")}),
starts AS (
    SELECT stock_code, stock_name, price AS current_price, coalesce(change_percent, 0) AS current_change_percent,
           unnest(range(1, {days + 1}))::INT AS horizon
    FROM latest)"""


TREND_FORECAST = f"""
WITH steps AS (
    SELECT stock_code, last_price, coalesce(trend, {_deterministic_uniform(-0.01, 0.01, "trend", "stock_code")}) AS trend,
           unnest(range(1, 6))::INT AS horizon
    FROM ({TREND_FACTOR})),
paths AS (
    SELECT *, product(1 + trend + {_deterministic_uniform(-0.01, 0.01, "step", "stock_code", "horizon")})
                  OVER (PARTITION BY stock_code ORDER BY horizon) AS growth,
           0.5 + 10 * trend + {_deterministic_uniform(-0.1, 0.1, "trend confidence", "stock_code", "horizon")} AS certainty
    FROM steps)
SELECT stock_code, horizon, {_LATEST_QUOTE_DATE} + horizon AS predict_date, last_price AS current_price,
       round(greatest(last_price * growth, 0.01), 2) AS predicted_price,
       round(least(greatest(certainty, 0.3), 0.7), 2) AS confidence
FROM paths"""

COMPOUND_FORECAST = f"""
WITH {_forecast_base_ctes(5)}
SELECT stock_code, horizon, {_LATEST_QUOTE_DATE} + horizon AS predict_date, stock_name, current_price, 'simple' AS predictor_type,
       round(current_price * pow(1 + coalesce(nullif(current_change_percent, 0) / 100, 0.005), horizon)
             * (1 + {_deterministic_uniform(-0.01, 0.01, "compound", "stock_code", "horizon")}), 2) AS predicted_price,
       {_deterministic_uniform(0.3, 0.5, "compound confidence", "stock_code", "horizon")} AS confidence
FROM starts"""

# ``growth`` is a fixed-point integer scaled by 10^15.
FACTOR_FORECAST = f"""
WITH {_forecast_base_ctes(10)},
scaled AS (
    SELECT *, (1000000000 + 3 * {to_millionths("current_change_percent")}) * (1000 + 5 * (horizon - 1))
              * [985, 1005, 1015, 1025, 1035, 1045, 1055, 1065, 1075, 1085][horizon] AS growth
    FROM starts)
SELECT stock_code, horizon, {_LATEST_QUOTE_DATE} + horizon AS predict_date, stock_name, current_price, current_change_percent,
       {round_cents_half_even(f"{to_millionths('current_price')} * growth", f"{10**19}::HUGEINT")} AS predicted_price,
       least(0.5 + 0.08 * (horizon - 1), 0.95)::DOUBLE AS confidence,
       CASE WHEN growth > {10**15} THEN 'up' WHEN growth < {10**15} THEN 'down' ELSE 'flat' END AS trend,
       'trend_based' AS predictor_type
FROM scaled"""

FORECAST_ON_DATE = f"""
WITH offered AS (FROM ({FACTOR_FORECAST}) WHERE horizon <= 5),
stocks AS (
    SELECT stock_code, stock_name, string_agg(predict_date::VARCHAR, ',' ORDER BY predict_date) AS dates
    FROM offered GROUP BY ALL),
requests AS (SELECT *, {_LATEST_QUOTE_DATE} + unnest([3, 7]) AS predict_date FROM stocks)
SELECT stock_code, predict_date AS query_date, stock_name, horizon IS NOT NULL AS found,
       predicted_price, confidence, trend, CASE WHEN horizon IS NULL THEN dates END AS available_dates
FROM requests LEFT JOIN offered USING (stock_code, stock_name, predict_date)"""

_DEFAULT_FORECAST = f"""
WITH trends AS ({TREND_FORECAST})
SELECT trends.*, coalesce(stock_name, stock_code) AS stock_name, 'simple' AS predictor_type
FROM trends LEFT JOIN watchlist USING (stock_code)
UNION ALL BY NAME SELECT * FROM ({COMPOUND_FORECAST}) WHERE NOT EXISTS (FROM trends)"""

GENERATE_PREDICTIONS = f"""
SELECT stock_code, stock_name, current_price, predictor_type,
       list(struct_pack(predict_date := predict_date::VARCHAR, predicted_price, confidence) ORDER BY predict_date)
           AS predictions
FROM ({_DEFAULT_FORECAST}) GROUP BY ALL"""

FORECAST_JOB = f"""
SELECT stock_code, predict_date, stock_name, {stored("current_price", "DECIMAL(10, 2)")} AS current_price,
       predictor_type, {stored("predicted_price", "DECIMAL(10, 2)")} AS predicted_price,
       {stored("confidence", "DECIMAL(5, 4)")} AS confidence
FROM ({_DEFAULT_FORECAST})"""

FLAT_FORECAST_CHECK = """
WITH lists AS (
    SELECT DISTINCT forecast_id, stock_code,
           coalesce([step.predicted_price FOR step IN predictions IF isfinite(step.predicted_price)], []) AS prices
    FROM issued_forecasts)
SELECT forecast_id, stock_code, len(prices)::INT AS price_count, list_unique(prices)::INT AS distinct_prices,
       list_unique(prices) = 1 AS is_flat
FROM lists"""

FORECAST_ACCURACY = f"""
WITH {CLOSES_CTE},
steps AS (SELECT *, unnest(predictions) AS step FROM (SELECT DISTINCT * FROM issued_forecasts)),
dated AS (SELECT *, {parse_iso_date("step.predict_date")} AS trade_date FROM steps WHERE isfinite(step.predicted_price))
SELECT coalesce(predictor_type, 'simple') AS predictor_type, (trade_date - issued_at::DATE)::INT AS horizon,
       count(*) AS prediction_count, count(closing_price) AS scored_count,
       avg(abs(step.predicted_price - closing_price)) AS mae,
       avg(abs(step.predicted_price - closing_price) / closing_price) * 100 AS mape
FROM dated LEFT JOIN closes USING (stock_code, trade_date) WHERE trade_date IS NOT NULL GROUP BY ALL"""

FORMULA_BACKTEST = f"""
WITH {CLOSES_CTE},
days AS (
    SELECT stock_code, row_number() OVER dates AS day_no, closing_price::DOUBLE AS p,
           lag(p) OVER dates AS p1, lag(p, 2) OVER dates AS p2
    FROM closes WINDOW dates AS (PARTITION BY stock_code ORDER BY trade_date)),
trials AS (
    SELECT origin.*, origin.p / origin.p1 - 1 AS b, (later.day_no - origin.day_no)::INT AS h, later.p AS actual,
           unnest(['naive', 'trend', 'compound', 'factor']) AS formula
    FROM days AS origin JOIN days AS later
      ON later.stock_code = origin.stock_code AND later.day_no - origin.day_no BETWEEN 1 AND 5
    WHERE origin.p2 IS NOT NULL)
SELECT stock_code, formula, h AS horizon, count(*) AS prediction_count,
       100 * avg(abs(CASE formula
                     WHEN 'naive' THEN p
                     WHEN 'trend' THEN greatest(p * pow(1 + (p - p2) / (2 * p), h), 0.01)
                     WHEN 'compound' THEN p * pow(1 + coalesce(nullif(b, 0), 0.005), h)
                     ELSE p * (1 + 0.3 * b) * (1 + 0.005 * (h - 1)) * [0.985, 1.005, 1.015, 1.025, 1.035][h]
                     END - actual) / actual) AS mape
FROM trials GROUP BY ALL"""
