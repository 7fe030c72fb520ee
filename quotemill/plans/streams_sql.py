"""DuckDB SQL that reproduces the final output of the streaming queries in :mod:`quotemill.plans.streams`."""

from __future__ import annotations

from quotemill.plans.series_sql import TRAILING_HISTORY
from quotemill.plans.shared_sql import (
    COMPANIES_CTE,
    FEED_CTE,
    MEASURE_COLUMNS,
    qualify_latest_per,
    rounded_mean,
    rounded_sum,
)

CHANGED_QUOTES_STREAM = f"""
WITH {FEED_CTE},
timely AS (FROM feed QUALIFY ts = max(ts) OVER (PARTITION BY stock_code ORDER BY seq))
SELECT * FROM timely WINDOW arrivals AS (PARTITION BY stock_code ORDER BY seq)
QUALIFY struct_pack({MEASURE_COLUMNS}) IS DISTINCT FROM lag(struct_pack({MEASURE_COLUMNS})) OVER arrivals"""

ROLLING_HISTORY_STREAM = TRAILING_HISTORY

MARKET_LEADERS_STREAM = f"""
WITH {FEED_CTE},
latest AS (FROM feed {qualify_latest_per("stock_code")}),
entries AS (
    SELECT *, 'growth' AS board, change_percent AS score FROM latest
    UNION ALL SELECT *, 'market_cap', market_cap FROM latest)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY score DESC, seq))::INT AS place,
       stock_code, stock_name, ts, price, change_percent, market_cap
FROM entries WHERE score IS NOT NULL QUALIFY place <= 10"""

LIVE_INDUSTRY_STREAM = f"""
WITH {FEED_CTE}, {COMPANIES_CTE},
latest AS (FROM feed WHERE price > 0 AND volume > 0 {qualify_latest_per("stock_code", "ts::DATE")})
SELECT industry, ts::DATE AS trade_date, count(*) AS stock_count,
       {rounded_mean("change_percent")} AS avg_change_percent, {rounded_sum("amount")} AS total_amount
FROM latest JOIN companies USING (stock_code) GROUP BY industry, ts::DATE"""


def _extract_json_field(field: str, data_type: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    return f"CASE WHEN json_type(body, '$.{field}') IN ({allowed_types}) THEN TRY_CAST(body ->> '$.{field}' AS {data_type}) END"


def _extract_json_string(field: str) -> str:
    return _extract_json_field(field, "VARCHAR", "VARCHAR")


def _extract_json_number(field: str) -> str:
    return _extract_json_field(field, "DOUBLE", "UBIGINT", "BIGINT", "DOUBLE")


_TICKS_CTE = rf"""
bodies AS (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body FROM tick_messages),
ticks AS (
    SELECT msg_partition, msg_offset, {_extract_json_string("stock_code")} AS stock_code, {_extract_json_string("stock_name")} AS stock_name,
           CASE WHEN regexp_full_match({_extract_json_string("timestamp")}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN TRY_CAST({_extract_json_string("timestamp")} AS TIMESTAMP) END AS ts,
           {_extract_json_number("price")} AS price, {_extract_json_number("change")} AS change_percent,
           {_extract_json_field("volume", "BIGINT", "UBIGINT", "BIGINT")} AS volume,
           {_extract_json_number("amount")} AS amount, {_extract_json_number("market_cap")} AS market_cap, msg_value
    FROM bodies WHERE json_type(body) = 'OBJECT')"""

TICK_CONSUME_JOB = f"WITH {_TICKS_CTE} SELECT * EXCLUDE (msg_value) FROM ticks"

TICK_MINUTE_BARS_STREAM = f"""
WITH {_TICKS_CTE},
once AS (
    FROM ticks WHERE stock_code IS NOT NULL AND ts IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY msg_partition, msg_offset) = 1)
SELECT stock_code, date_trunc('minute', ts) AS minute_start,
       first(price ORDER BY ts, msg_partition, msg_offset) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, msg_partition, msg_offset) AS close_price,
       count(*) AS tick_count, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM once GROUP BY ALL"""
