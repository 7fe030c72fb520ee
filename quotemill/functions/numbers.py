"""Monetary arithmetic that is independent of row order.

A double is interpreted as its printed decimal representation, so 0.1 + 0.2 is 0.3 and 2.675 is an exact rounding tie.
String arguments can be a column name or any SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide, when


def is_finite_sql(value: str) -> str:
    """Return the :func:`is_finite` predicate as a SQL string, for use inside a larger expression."""
    return f"abs({value}) < double('Infinity')"


def is_finite(value: str) -> Column:
    """Return true for finite values, and false or null for NaN, infinity and null."""
    return expr(is_finite_sql(value))


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF({is_finite_sql(value)}, {value}, NULL)")


def round_half_even(value: str, scale: int = 2) -> Column:
    """Round a double half-even based on its decimal representation.

    Most quotes are already rounded and skip the expensive decimal conversion.
    """
    is_rounded = f"rint(({value}) * 1e{scale}) / 1e{scale} = ({value})"
    return expr(f"IF({is_rounded}, ({value}) + 0D, bround({value}, {scale}))")


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def unrounded_mean(value: str) -> Column:
    """Compute the mean of a decimal column at Spark's maximum precision; ``avg`` adds only four decimal places."""
    return try_divide(F.sum(value), count(value))
