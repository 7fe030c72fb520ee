"""DuckDB SQL equivalents of the queries in :mod:`quotemill.plans.market`."""

from __future__ import annotations

from quotemill.plans.shared_sql import (
    CLEAN_CTE,
    DIRECTION_COUNTS,
    GROWTH_EXTREME_AGGREGATES,
    FEED_CTE,
    SUMMARY_AGGREGATES,
    qualify_latest_per,
    rounded,
    rounded_mean,
    rounded_sum,
)

CLEAN_QUOTES = f"WITH {CLEAN_CTE} SELECT * FROM clean"

REJECTED_QUOTES = f"""
WITH {CLEAN_CTE},
bands AS (
    SELECT snapshot_id, 'outlier' AS reject_reason, avg(change_percent) AS mean, stddev_samp(change_percent) AS spread
    FROM checked WHERE fault IS NULL GROUP BY snapshot_id)
SELECT seq, snapshot_id, stock_code, price, volume, amount, change_percent, reject_reason,
       mean - 3 * spread AS lower_bound, mean + 3 * spread AS upper_bound
FROM labelled LEFT JOIN bands USING (snapshot_id, reject_reason)
WHERE reject_reason IS NOT NULL"""

CLEANING_AUDIT = f"""
WITH {CLEAN_CTE}
SELECT snapshot_id, count(*) AS rows_in,
       count(*) FILTER (reject_reason = 'missing') AS removed_missing,
       count(*) FILTER (reject_reason = 'bad_price') AS removed_bad_price,
       count(*) FILTER (reject_reason = 'bad_volume') AS removed_bad_volume,
       count(*) FILTER (reject_reason = 'outlier') AS removed_outlier,
       count(*) FILTER (reject_reason IS NULL) AS rows_out
FROM labelled GROUP BY snapshot_id"""

_SNAPSHOT_AGGREGATES = f"""max(ts)::DATE AS stat_date, {SUMMARY_AGGREGATES},
    {rounded("max(high_price)")} AS max_high, {rounded("min(low_price)")} AS min_low, {DIRECTION_COUNTS}"""

SNAPSHOT_STATISTICS = f"WITH {CLEAN_CTE} SELECT snapshot_id, {_SNAPSHOT_AGGREGATES} FROM clean GROUP BY snapshot_id"

GROWTH_EXTREMES = f"WITH {CLEAN_CTE} SELECT snapshot_id, {GROWTH_EXTREME_AGGREGATES} FROM clean GROUP BY snapshot_id"

DAILY_STATISTICS = f"""
WITH {CLEAN_CTE}
SELECT {_SNAPSHOT_AGGREGATES}, {GROWTH_EXTREME_AGGREGATES} FROM clean GROUP BY snapshot_id
QUALIFY row_number() OVER (PARTITION BY max(ts)::DATE ORDER BY max(ts) DESC, snapshot_id DESC) = 1"""

SECTOR_ANALYSIS = f"""
WITH {CLEAN_CTE}
SELECT snapshot_id, market AS market_code, CASE WHEN market = 'sz' THEN '深市' ELSE '沪市' END AS sector,
       count(*) AS stock_count, {rounded_mean("price")} AS avg_price,
       {rounded("max(price)")} AS max_price, {rounded("min(price)")} AS min_price,
       {rounded_mean("change_percent")} AS avg_change,
       {rounded("max(change_percent)")} AS max_change, {rounded("min(change_percent)")} AS min_change,
       sum(volume)::BIGINT AS total_volume, {rounded_sum("amount")} AS total_amount,
       coalesce({rounded_sum("market_cap")}, 0) AS total_market_cap
FROM clean GROUP BY snapshot_id, market"""

MARKET_CLOSE_STATISTICS = f"""
WITH {CLEAN_CTE}
SELECT ts::DATE AS stat_date, {SUMMARY_AGGREGATES}, {DIRECTION_COUNTS}, {GROWTH_EXTREME_AGGREGATES}
FROM (FROM clean {qualify_latest_per("stock_code", "ts::DATE")}) GROUP BY stat_date"""

MARKET_OVERVIEW = f"""
WITH {FEED_CTE}
SELECT snapshot_id, count(*) AS total_stocks, {DIRECTION_COUNTS},
       coalesce({rounded_sum("market_cap")}, 0) AS total_market_cap,
       coalesce({rounded_sum("amount")}, 0) AS total_amount, coalesce(sum(volume), 0)::BIGINT AS total_volume,
       {rounded_mean("change_percent")} AS avg_change, {rounded_mean("price")} AS avg_close_price,
       max(ts) AS last_update
FROM feed GROUP BY snapshot_id"""


def _build_top_ten_query(measure: str) -> str:
    return f"""
WITH {FEED_CTE}
SELECT snapshot_id,
       (row_number() OVER (PARTITION BY snapshot_id ORDER BY {measure} DESC NULLS LAST, seq))::INT AS place,
       seq, stock_code, stock_name, price, change_percent, market_cap,
       max(ts) OVER (PARTITION BY snapshot_id) AS last_update
FROM feed QUALIFY place <= 10 AND {measure} IS NOT NULL"""


TOP_GROWTH = _build_top_ten_query("change_percent")

TOP_MARKET_CAP = _build_top_ten_query("market_cap")

QUOTE_LOOKUP = f"""
WITH {FEED_CTE},
hits AS (
    FROM feed WHERE snapshot_id = (SELECT snapshot_id FROM feed ORDER BY ts DESC, snapshot_id DESC LIMIT 1)
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY seq) = 1)
SELECT stock_code, seq IS NOT NULL AS found, snapshot_id, seq, ts, hits.stock_name, price, change_percent
FROM watchlist LEFT JOIN hits USING (stock_code)"""

PRICE_MOVES = f"""
WITH {FEED_CTE},
timely AS (FROM feed QUALIFY ts = max(ts) OVER (PARTITION BY stock_code ORDER BY seq))
SELECT seq, ts, stock_code, price FROM timely WINDOW arrivals AS (PARTITION BY stock_code ORDER BY seq)
QUALIFY row_number() OVER arrivals = 1 OR price IS DISTINCT FROM lag(price) OVER arrivals"""
