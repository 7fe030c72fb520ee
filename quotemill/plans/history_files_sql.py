"""DuckDB reference queries for :mod:`quotemill.plans.history_files`."""

from __future__ import annotations

from quotemill.plans.shared_sql import BARS_CTE, finite_or_null, parse_iso_date

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_LINE_PATTERN = ",".join([_FIELD_PATTERN] * 9)
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _parse_number(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{_DECIMAL_PATTERN}') THEN {finite_or_null(f'TRY_CAST({field} AS DOUBLE)')} END"


def _unquote_field(index: int) -> str:
    raw_field = f"regexp_extract(line, '^{_LINE_PATTERN}$', {index})"
    return f"""nullif(replace(regexp_replace({raw_field}, '^"|"$', '', 'g'), '""', '"'), '')"""


_UNQUOTED_FIELDS = ", ".join(
    f"{_unquote_field(index)} AS f{index}" for index in range(1, 10)
)

_LINES_CTE = rf"""
split AS (
    SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS parts
    FROM history_files),
numbered AS (
    SELECT file_id, file_name, exported_at, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM split),
texts AS (
    SELECT *, {_UNQUOTED_FIELDS} FROM numbered
    WHERE line NOT IN ('', 'stock_code,stock_name,date,open,close,high,low,volume,amount')),
typed AS (
    SELECT *, f1 AS stock_code, f2 AS stock_name, {parse_iso_date("f3")} AS trade_date,
           {_parse_number("f4")} AS open_price, {_parse_number("f5")} AS close_price,
           {_parse_number("f6")} AS high_price, {_parse_number("f7")} AS low_price,
           CASE WHEN regexp_full_match(f8, '[+-]?\d+') THEN TRY_CAST(f8 AS BIGINT) END AS volume,
           {_parse_number("f9")} AS amount
    FROM texts),
lines AS (
    SELECT *, CASE WHEN NOT regexp_full_match(line, '{_LINE_PATTERN}') THEN 'bad_fields'
                   WHEN stock_code IS NULL THEN 'no_code'
                   WHEN trade_date IS NULL THEN 'bad_date'
                   WHEN list_count([f4, f5, f6, f7, f8, f9])
                        > list_count([open_price, close_price, high_price, low_price, volume, amount])
                   THEN 'bad_number' END AS reject_reason
    FROM typed),
csv_bars AS (
    FROM lines WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, trade_date
                               ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1)"""

_CSV_VALUE_COLUMNS = "open_price, close_price, high_price, low_price, volume, amount"

_WAREHOUSE_VALUE_COLUMNS = """opening_price::DOUBLE AS open_price, closing_price::DOUBLE AS close_price,
    highest_price::DOUBLE AS high_price, lowest_price::DOUBLE AS low_price,
    trading_volume AS volume, trading_amount::DOUBLE AS amount"""

READ_HISTORY_CSV = f"""
WITH {_LINES_CTE}
SELECT file_id, line_no, stock_code, stock_name, trade_date, {_CSV_VALUE_COLUMNS} FROM lines WHERE reject_reason IS NULL"""

REJECTED_HISTORY_LINES = f"""
WITH {_LINES_CTE} SELECT file_id, file_name, line_no, line, reject_reason FROM lines WHERE reject_reason IS NOT NULL"""

HISTORY_CSV_PERFORMANCE = f"""
WITH {_LINES_CTE},
changes AS (
    SELECT *, lag(close_price) OVER (PARTITION BY stock_code ORDER BY trade_date) AS previous,
           (close_price - previous) / previous * 100 AS change
    FROM csv_bars WHERE close_price > 0 AND volume > 0),
runs AS (
    SELECT *, count(*) FILTER (change <= 0) OVER (PARTITION BY stock_code ORDER BY trade_date) AS run FROM changes),
rises AS (SELECT *, count(*) FILTER (change > 0) OVER (PARTITION BY stock_code, run) AS up_days FROM runs)
SELECT stock_code, count(*) AS bar_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(volume)::BIGINT AS total_volume, avg(change) AS avg_change, max(up_days)::INT AS max_up_days
FROM rises GROUP BY stock_code"""

HISTORY_CSV_RECONCILIATION = f"""
WITH {_LINES_CTE}, {BARS_CTE}
SELECT stock_code, trade_date, CASE WHEN dt IS NULL THEN 'missing' ELSE 'differs' END AS finding,
       close_price AS csv_close, volume AS csv_volume,
       closing_price AS warehouse_close, trading_volume AS warehouse_volume
FROM csv_bars LEFT JOIN bars USING (stock_code, trade_date)
WHERE dt IS NULL OR close_price IS DISTINCT FROM closing_price::DOUBLE OR volume IS DISTINCT FROM trading_volume"""

HISTORY_EXPORT_JOB = f"""
WITH {BARS_CTE}
SELECT stock_code, coalesce(stock_name, stock_code) AS stock_name, trade_date, {_WAREHOUSE_VALUE_COLUMNS}
FROM bars LEFT JOIN watchlist USING (stock_code)
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) <= 30"""

HISTORY_BACKFILL_JOB = f"""
WITH {_LINES_CTE}, {BARS_CTE}
SELECT stock_code, trade_date, {_WAREHOUSE_VALUE_COLUMNS}, 'warehouse' AS origin FROM bars
UNION ALL
SELECT stock_code, trade_date, {_CSV_VALUE_COLUMNS}, 'csv' FROM csv_bars ANTI JOIN bars USING (stock_code, trade_date)"""
