"""Per-group outlier bands (mean +/- k sample standard deviations), computed exactly for doubles of any magnitude."""

import math
import sys
from decimal import Context
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from quotemill.functions.exact import (
    to_decimal_fraction,
    with_decimal_digits,
    apply_fraction_udf,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Split significands into high and low halves before squaring, so every product fits a long and every sum a decimal.
SPLIT_BASE = 10**9
MOMENT_TERMS = {
    "total": "digits",
    "highs": "high * high",
    "mixed": "high * low",
    "lows": "low * low",
}


def compute_outlier_bands(
    df: DataFrame, key_col: str, value_col: str, sigmas: int
) -> DataFrame:
    """Return one row per group that has a finite value more than ``sigmas`` sample standard deviations from its mean.

    A value is within the band if and only if it is between ``least_inside`` and ``greatest_inside``, inclusive.
    ``lower_bound`` and ``upper_bound`` are the exact bounds rounded to the nearest double.
    """
    digits_df = with_decimal_digits(df.select(key_col, value_col), value_col)
    split_df = digits_df.selectExpr(
        "*", f"digits DIV {SPLIT_BASE} AS high", f"digits % {SPLIT_BASE} AS low"
    )
    sums_sql = ", ".join(
        f"sum(CAST({product} AS DECIMAL(28, 0))) AS {name}"
        for name, product in MOMENT_TERMS.items()
    )
    partial_sums_df = split_df.groupBy(key_col, "exponent").agg(
        count("*").alias("n"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
        expr(f"struct(exponent, {sums_sql}) AS part"),
    )
    moments_df = partial_sums_df.groupBy(key_col).agg(
        expr(
            "struct(sum(n) AS n, min(least) AS least, max(greatest) AS greatest, collect_list(part) AS parts) AS m"
        )
    )
    # Skip groups that cannot have outliers: no value is over (n - 1) / sqrt(n) standard deviations from the mean.
    candidates_df = moments_df.filter(f"m.n > {sigmas**2 + 1} AND m.least < m.greatest")
    band_schema = "least_inside double, greatest_inside double, lower_bound double, upper_bound double"
    band_array = apply_fraction_udf(
        partial(_compute_band, sigmas), f"array<struct<{band_schema}>>", col("m")
    )
    return candidates_df.select(key_col, inline(band_array))


def _compute_band(
    sigmas: int, n: int, least: float, greatest: float, parts: list[dict]
) -> list[tuple]:
    """Return the group's band as a single-element list, or an empty list if the group has no outliers.

    With sum S and sum of squares Q, x is within k standard deviations iff (n - 1)(nx - S)^2 <= k^2 n (nQ - S^2).
    """
    decimal_places = -min(0, *(part["exponent"] for part in parts))
    total = sum_squares = 0
    for part in parts:
        scale = 10 ** (part["exponent"] + decimal_places)
        total += int(part["total"]) * scale
        sum_squares += (
            (int(part["highs"]) * SPLIT_BASE + 2 * int(part["mixed"])) * SPLIT_BASE
            + int(part["lows"])
        ) * scale**2
    threshold = sigmas**2 * n * (n * sum_squares - total**2)

    def is_within_band(value: float) -> bool:
        numerator, denominator = to_decimal_fraction(value).as_integer_ratio()
        return (n - 1) * (
            n * numerator * 10**decimal_places - total * denominator
        ) ** 2 <= threshold * denominator**2

    if is_within_band(least) and is_within_band(greatest):
        return []

    def compute_bound(extremum: float, sign: int) -> tuple[float, float]:
        """Return the outermost double within the band, capped at ``extremum``, and the rounded bound on that side."""
        context = Context(prec=40 + max(threshold, total**2).bit_length() // 3)
        scaled_bound = context.fma(
            sign, context.sqrt(context.divide(threshold, n - 1)), total
        )
        rounded_bound = float(context.divide(scaled_bound, n * 10**decimal_places))
        if is_within_band(extremum):
            return extremum, rounded_bound
        cutoff = math.nextafter(rounded_bound, extremum)
        while not is_within_band(cutoff):
            cutoff = math.nextafter(cutoff, -sign * math.inf)
        return cutoff, rounded_bound

    (least_inside, lower_bound), (greatest_inside, upper_bound) = compute_bound(
        least, -1
    ), compute_bound(greatest, 1)
    return [(least_inside, greatest_inside, lower_bound, upper_bound)]
