"""Shared SQL expressions and CTEs used to build the DuckDB queries."""

from __future__ import annotations

from quotemill.schemas import QUOTE_MEASURES, WAREHOUSE_TABLES

MEASURE_COLUMNS = ", ".join(QUOTE_MEASURES)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def stored(expr: str, data_type: str) -> str:
    """Build SQL that casts a double to a decimal type via its string form, rounding half away from zero."""
    return f"TRY_CAST(({expr})::VARCHAR AS {data_type})"


def to_millionths(expr: str) -> str:
    """Build SQL that converts a double to integer millionths via its string form."""
    return f"({stored(expr, 'DECIMAL(30, 6)')} * 1000000)::HUGEINT"


def round_cents_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that rounds the exact quotient of two integers half-even to whole cents and converts it to yuan."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"2 * abs(({numerator}) % ({denominator}))"
    rounds_away_from_zero = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 != 0)"
    return f"({quotient} + CASE WHEN {rounds_away_from_zero} THEN sign({numerator}) ELSE 0 END)::DOUBLE / 100"


def rounded(expr: str) -> str:
    return round_cents_half_even(to_millionths(expr), "10000")


def rounded_sum(expr: str) -> str:
    return round_cents_half_even(f"sum({to_millionths(expr)})", "10000")


def rounded_mean(expr: str) -> str:
    return round_cents_half_even(
        f"sum({to_millionths(expr)})", f"nullif(count({expr}), 0) * 10000"
    )


def parse_iso_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def select_current_rows(table: str, *keys: str, first: str = "dt") -> str:
    """Build a query that deduplicates a warehouse table by key, keeping the row from the latest load.

    Ties are broken by ``first``, then by the remaining columns in schema order, all descending.
    """
    order_by = ", ".join(
        f"{column} DESC NULLS LAST"
        for column in ("dt", first, *WAREHOUSE_TABLES[table])
    )
    return f"""SELECT * FROM {table} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
               QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order_by}) = 1"""


def qualify_latest_per(*keys: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY ts DESC, seq DESC) = 1"


_FINITE_MEASURES = ", ".join(
    f"{finite_or_null(column)} AS {column}"
    for column, data_type in QUOTE_MEASURES.items()
    if data_type == "double"
)

FEED_CTE = f"feed AS (SELECT DISTINCT * REPLACE ({_FINITE_MEASURES}) FROM quotes)"

CLEAN_CTE = f"""{FEED_CTE},
checked AS (
    SELECT *, CASE WHEN price IS NULL OR volume IS NULL OR amount IS NULL OR change_percent IS NULL THEN 'missing'
                   WHEN price <= 0 THEN 'bad_price'
                   WHEN volume <= 0 THEN 'bad_volume' END AS fault,
           CASE WHEN fault IS NULL THEN {to_millionths("change_percent")} END AS x
    FROM feed),
moments AS (
    SELECT *, count(x) OVER poll AS n, sum(x) OVER poll AS s, sum(x * x) OVER poll AS q
    FROM checked WINDOW poll AS (PARTITION BY snapshot_id)),
labelled AS (
    SELECT *, coalesce(fault, CASE WHEN n > 3 AND (n - 1) * (n * x - s) * (n * x - s) > 9 * n * (n * q - s * s)
                                   THEN 'outlier' END) AS reject_reason
    FROM moments),
clean AS (SELECT * EXCLUDE (fault, x, n, s, q, reject_reason) FROM labelled WHERE reject_reason IS NULL)"""

HISTORY_CTE = f"""{CLEAN_CTE},
history AS (
    SELECT stock_code, (row_number() OVER (PARTITION BY stock_code ORDER BY ts, seq))::INT AS point_no, seq, ts, price
    FROM (FROM clean QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY ts DESC, seq DESC) <= 200)),
series AS (
    SELECT stock_code, count(*)::INT AS data_points, list(price ORDER BY point_no) AS prices
    FROM history GROUP BY stock_code)"""

COMPANIES_CTE = f"companies AS ({select_current_rows('stock_company_info', 'stock_code', first='industry')})"

BARS_CTE = (
    f"bars AS ({select_current_rows('stock_daily_quote', 'stock_code', 'trade_date')})"
)

CLOSES_CTE = """closes AS (
    SELECT stock_code, trade_date, closing_price FROM stock_daily_quote
    WHERE closing_price > 0 AND trading_volume > 0 AND stock_code IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY dt DESC, closing_price DESC) = 1)"""

SUMMARY_AGGREGATES = f"""count(*) AS total_stocks, {rounded_mean("price")} AS avg_close_price,
    sum(volume)::BIGINT AS total_volume, {rounded_sum("amount")} AS total_amount,
    {rounded_mean("change_percent")} AS avg_change_percent,
    {rounded("max(price)")} AS max_price, {rounded("min(price)")} AS min_price"""

DIRECTION_COUNTS = """count(*) FILTER (change_percent > 0) AS up_count,
    count(*) FILTER (change_percent < 0) AS down_count, count(*) FILTER (change_percent = 0) AS flat_count"""

GROWTH_EXTREME_AGGREGATES = f"""first(stock_name ORDER BY change_percent DESC, seq) AS top_growth_stock,
    {rounded("max(change_percent)")} AS top_growth_value,
    first(stock_name ORDER BY change_percent, seq) AS bottom_growth_stock,
    {rounded("min(change_percent)")} AS bottom_growth_value"""
