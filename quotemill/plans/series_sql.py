"""DuckDB SQL equivalents of the queries in :mod:`quotemill.plans.series`."""

from __future__ import annotations

from quotemill.plans.shared_sql import HISTORY_CTE

TRAILING_HISTORY = f"WITH {HISTORY_CTE} SELECT * FROM history"

HISTORY_SUMMARY = f"""
WITH {HISTORY_CTE}
SELECT stock_code, data_points, prices[1] AS first_price, prices[-1] AS last_price,
       prices[greatest(data_points - 4, 1):] AS last_prices, count(*) OVER () AS total_stocks
FROM series"""

MINMAX_SCALE = f"""
WITH {HISTORY_CTE}
SELECT stock_code, point_no, price, min(price) OVER stock AS scaler_min, max(price) OVER stock AS scaler_max,
       coalesce((price - scaler_min) / nullif(scaler_max - scaler_min, 0), 0) AS scaled_price
FROM history WINDOW stock AS (PARTITION BY stock_code)"""

TRAINING_SEQUENCES = f"""
SELECT stock_code, point_no,
       list(scaled_price) OVER (PARTITION BY stock_code ORDER BY point_no ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
           AS features,
       scaled_price AS target
FROM ({MINMAX_SCALE}) QUALIFY len(features) = 60"""

VOLATILITY_CONFIDENCE = f"""
WITH {HISTORY_CTE},
moves AS (SELECT *, lag(price) OVER (PARTITION BY stock_code ORDER BY point_no) AS previous FROM history)
SELECT stock_code, count(*)::INT AS data_points, stddev_pop((price - previous) / previous) AS volatility,
       CASE WHEN data_points < 10 THEN 0.5
            ELSE round_even(100 * least(greatest(1 - 5 * volatility, 0.3), 0.95), 0) / 100 END AS confidence
FROM moves GROUP BY stock_code"""

TREND_FACTOR = f"""
WITH {HISTORY_CTE}
SELECT stock_code, data_points, prices[-1] AS last_price, (prices[-1] - prices[-3]) / 2 / prices[-1] AS trend
FROM series WHERE data_points >= 2"""
