"""Exact arithmetic on doubles of any magnitude, each interpreted as its shortest decimal representation.

Spark sums integer significands separately for each decimal exponent, which cannot overflow and is independent of row
order. A group has at most a few hundred such partial sums, and only these are combined as Python fractions.
Nearly all market data takes the fast path, where values below 10^11 with up to four decimal places share one exponent.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    expr,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAST_PATH_SCALE = 4


@dataclass(frozen=True)
class ExactFigure:
    """Specification of an exact sum or mean for :func:`aggregate_exactly`."""

    value: str
    is_mean: bool
    result_type: str = "double"
    name: str = "result"

    def alias(self, name: str) -> "ExactFigure":
        return replace(self, name=name)


def exact_sum(value: str, result_type: str = "double") -> ExactFigure:
    """Define an exact sum of finite doubles, rounded half-even to two places; null if it overflows ``result_type``."""
    return ExactFigure(value, False, result_type)


def exact_mean(value: str) -> ExactFigure:
    """Define an exact mean of finite doubles, rounded half-even to two places."""
    return ExactFigure(value, True)


def aggregate_exactly(
    df: DataFrame, keys: Sequence[Column | str], *aggs: Column | ExactFigure
) -> DataFrame:
    """Aggregate like ``df.groupBy(*keys).agg(*aggs)``, with support for exact sums and means.

    Every row contributes to slot -1, which holds the native Spark aggregates and the fast-path totals. A row with
    values outside the fast path is also exploded into one slot per summed expression, where they are summed by exponent.
    """
    native_aggs = [agg for agg in aggs if not isinstance(agg, ExactFigure)]
    values = list(
        dict.fromkeys(agg.value for agg in aggs if isinstance(agg, ExactFigure))
    )
    all_fast_path = " AND ".join(
        f"({_fits_fast_path(value)}) IS NOT FALSE" for value in values
    )
    slot_cases = " ".join(
        f"WHEN {slot} THEN {value}" for slot, value in enumerate(values)
    )
    exploded_df = df.selectExpr(
        "*",
        f"explode(IF({all_fast_path}, array(-1), sequence(-1, {len(values) - 1}))) AS slot",
    )
    exploded_df = _with_scientific_notation(
        exploded_df.selectExpr("*", f"CASE slot {slot_cases} END AS slot_value"),
        "slot_value",
    )

    sum_exprs = [
        f"sum(CAST({_fast_path_digits(value)} AS DECIMAL(25, 0))) AS total_{slot}"
        for slot, value in enumerate(values)
    ]
    count_exprs = [
        f"count({value}) AS count_{slot}" for slot, value in enumerate(values)
    ]
    partial_sums_df = exploded_df.groupBy(
        *keys, "slot", expr(f"{_parse_exponent('printed')} AS exponent")
    ).agg(
        struct(*native_aggs, *map(expr, sum_exprs + count_exprs)).alias("usual"),
        expr(f"sum(CAST({_parse_digits('printed')} AS DECIMAL(28, 0))) AS digits"),
    )
    key_cols = partial_sums_df.columns[: len(keys)]
    grouped_df = partial_sums_df.groupBy(*key_cols).agg(
        expr("first(usual) FILTER (WHERE slot = -1) AS usual"),
        expr(
            "collect_list(struct(slot, exponent, digits)) FILTER (WHERE digits IS NOT NULL) AS unusual"
        ),
    )
    native_results = (
        col("usual")[name].alias(name)
        for name in partial_sums_df.schema["usual"].dataType.names
    )
    return grouped_df.select(
        *key_cols,
        *[
            (
                _finalize_aggregate(agg, values.index(agg.value))
                if isinstance(agg, ExactFigure)
                else next(native_results)
            )
            for agg in aggs
        ],
    )


def with_decimal_digits(df: DataFrame, value: str) -> DataFrame:
    """Decompose a finite double into integer columns ``digits`` (significand, below 10^17) and base-10 ``exponent``."""
    formatted_df = _with_scientific_notation(df, value)
    digits_sql = (
        f"coalesce({_fast_path_digits(value)}, {_parse_digits('printed')}) AS digits"
    )
    return formatted_df.selectExpr(
        *df.columns,
        digits_sql,
        f"coalesce({_parse_exponent('printed')}, -{FAST_PATH_SCALE}) AS exponent",
    )


def apply_fraction_udf(
    func: Callable, result_type: str, kwargs_struct: Column
) -> Column:
    """Call ``func`` in an Arrow UDF, passing the fields of a struct as keyword arguments.

    Used for arithmetic that exceeds Spark's decimal precision. Null structs are skipped and return null.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [func(**row[0]) if row else None for row in batch.to_pylist()], arrow_type
        )

    # Encode skipped rows as empty lists, not nulls: Spark's Arrow writer rescans the preceding run of null lists per row.
    return apply_to_batch(array_compact(array(kwargs_struct)))


def to_decimal_fraction(value: float) -> Fraction:
    return Fraction(repr(value))


def format_two_decimals(number: Fraction) -> str:
    """Round half-even to two decimal places and return a string that Spark can cast to a double or a decimal."""
    cents = round(number * 100)
    return f"{'-' if cents < 0 else ''}{abs(cents) // 100}.{abs(cents) % 100:02}"


def _fits_fast_path(value: str) -> str:
    return f"abs({value}) < 1e11 AND rint(({value}) * 1e{FAST_PATH_SCALE}) / 1e{FAST_PATH_SCALE} = ({value})"


def _fast_path_digits(value: str) -> str:
    return f"bigint(IF({_fits_fast_path(value)}, rint(({value}) * 1e{FAST_PATH_SCALE}), NULL))"


def _with_scientific_notation(df: DataFrame, value: str) -> DataFrame:
    """Add a ``printed`` column with values outside the fast path formatted in scientific notation.

    Uses the fewest significant digits (15 to 17) that round-trip. A cast to string may produce more.
    """
    format_15, format_16, format_17 = (
        f"format_string('%.{decimal_places}e', {value})"
        for decimal_places in (14, 15, 16)
    )
    formatted_sql = f"""CASE WHEN ({_fits_fast_path(value)}) IS NOT FALSE THEN NULL
                       WHEN double({format_15}) = {value} THEN {format_15}
                       WHEN double({format_16}) = {value} THEN {format_16} ELSE {format_17} END"""
    return df.selectExpr("*", f"{formatted_sql} AS printed")


def _parse_digits(formatted_col: str) -> str:
    return f"bigint(replace(substring_index({formatted_col}, 'e', 1), '.', ''))"


def _parse_exponent(formatted_col: str) -> str:
    return f"int(substring_index({formatted_col}, 'e', -1)) - (instr({formatted_col}, 'e') - instr({formatted_col}, '.') - 1)"


def _finalize_aggregate(agg: ExactFigure, slot: int) -> Column:
    """Build the rounded result, using integer division for fast-path totals that fit a long and fractions otherwise."""
    fast_path_sum = f"usual.total_{slot}"
    divisor = f"nullif(usual.count_{slot}, 0)" if agg.is_mean else "1L"
    long_sum = f"try_cast({fast_path_sum} AS BIGINT)"
    cent_divisor = f"({divisor} * {10 ** (FAST_PATH_SCALE - 2)})"
    cents = f"({long_sum} DIV {cent_divisor})"
    remainder = f"abs({long_sum} % {cent_divisor})"
    rounds_away_from_zero = f"2 * {remainder} > {cent_divisor} OR (2 * {remainder} = {cent_divisor} AND {cents} % 2 != 0)"
    fast_path_result = expr(
        f"({cents} + IF({rounds_away_from_zero}, IF({long_sum} < 0, -1, 1), 0)) * 0.01"
    )

    needs_fractions = expr(
        f"array_contains(unusual.slot, {slot}) OR ({long_sum} IS NULL AND {fast_path_sum} IS NOT NULL)"
    )
    kwargs_struct = expr(
        f"struct({fast_path_sum} AS usual, unusual AS parts, {slot} AS slot, {divisor} AS divisor)"
    )
    fraction_result = apply_fraction_udf(
        _combine_partial_sums, "string", when(needs_fractions, kwargs_struct)
    )
    result = when(needs_fractions, fraction_result.try_cast(agg.result_type))
    return result.otherwise(fast_path_result.try_cast(agg.result_type)).alias(agg.name)


def _combine_partial_sums(usual, parts: list[dict], slot: int, divisor: int) -> str:
    slow_path_sum = sum(
        int(part["digits"]) * Fraction(10) ** part["exponent"]
        for part in parts
        if part["slot"] == slot
    )
    return format_two_decimals(
        (Fraction(int(usual or 0), 10**FAST_PATH_SCALE) + slow_path_sum) / divisor
    )
