"""Quote cleaning: drop missing values, then non-positive prices and volumes, then three-sigma outliers.

Outliers are detected per snapshot without collecting a whole snapshot in one task. Detection reads three columns and
returns the small set of outlier sequence numbers, so full rows are shuffled only once, by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from quotemill.functions.bands import compute_outlier_bands
from quotemill.functions.numbers import finite_or_null
from quotemill.operators.groups import join_lookup

# Cleaning parameters: the columns that must be non-null, and the outlier threshold in standard deviations.
REQUIRED_COLUMNS = ("price", "volume", "amount", "change_percent")
OUTLIER_SIGMAS = 3

REJECT_REASONS = ("missing", "bad_price", "bad_volume", "outlier")


def nullify_non_finite(quotes: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return quotes.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in quotes.dtypes
            if data_type == "double"
        }
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate replayed quotes by ``seq`` and nullify non-finite values. All reports read the raw feed this way."""
    return nullify_non_finite(quotes.dropDuplicates(["seq"]))


def drop_missing(quotes: DataFrame) -> DataFrame:
    """Nullify non-finite values, then drop quotes with a null in any required column."""
    return nullify_non_finite(quotes).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def drop_nonpositive(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive price and volume. A zero amount is allowed."""
    return quotes.filter("price > 0 AND volume > 0")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes that pass all row-level validation rules, without deduplicating."""
    return drop_missing(drop_nonpositive(quotes))


def drop_outliers(quotes: DataFrame) -> DataFrame:
    """Keep quotes within three sample standard deviations of their snapshot's mean change.

    The input must already be validated and deduplicated.
    """
    return quotes.join(_find_outliers(quotes), "seq", "left_anti").select(
        *quotes.columns
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Return the deduplicated quotes that pass all rules. Non-finite values become null; others are unchanged."""
    valid_df = filter_valid_quotes(quotes)
    return (
        valid_df.dropDuplicates(["seq"])
        .join(_find_outliers(valid_df), "seq", "left_anti")
        .select(*quotes.columns)
    )


def with_reject_reason(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes and add ``reject_reason`` (the first failed rule) and, for outliers, the band's bounds."""
    reason = (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)), "missing"
        )
        .when(col("price") <= 0, "bad_price")
        .when(col("volume") <= 0, "bad_volume")
        .when(isnotnull("lower_bound"), "outlier")
    )
    with_bounds = deduplicate_quotes(quotes).join(
        _find_outliers(filter_valid_quotes(quotes)), "seq", "left"
    )
    return with_bounds.select(
        *quotes.columns, reason.alias("reject_reason"), "lower_bound", "upper_bound"
    )


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes rejected by cleaning, with the validated columns and the rejection reason."""
    return (
        with_reject_reason(quotes)
        .filter(isnotnull("reject_reason"))
        .select(
            "seq",
            "snapshot_id",
            "stock_code",
            *REQUIRED_COLUMNS,
            "reject_reason",
            "lower_bound",
            "upper_bound",
        )
    )


def cleaning_audit(quotes: DataFrame) -> DataFrame:
    """Count each snapshot's deduplicated input rows, rows removed by each rule, and output rows."""
    reason = col("reject_reason")
    return (
        with_reject_reason(quotes)
        .groupBy("snapshot_id")
        .agg(
            count("*").alias("rows_in"),
            *[
                count_if(reason == name).alias(f"removed_{name}")
                for name in REJECT_REASONS
            ],
            count_if(reason.isNull()).alias("rows_out"),
        )
    )


def _find_outliers(valid_df: DataFrame) -> DataFrame:
    """Return ``seq`` and the lower and upper bounds for each quote strictly outside its snapshot's band."""
    # Filter null keys up front. The joins would infer this filter on only one branch of the plan, which would prevent
    # reuse of the scan and shuffle of `changes`.
    keyed = valid_df.filter("seq IS NOT NULL AND snapshot_id IS NOT NULL")
    changes = keyed.select("seq", "snapshot_id", "change_percent").distinct()
    with_bounds = join_lookup(
        changes,
        compute_outlier_bands(changes, "snapshot_id", "change_percent", OUTLIER_SIGMAS),
        ["snapshot_id"],
    )
    outliers = with_bounds.filter(
        "change_percent NOT BETWEEN least_inside AND greatest_inside"
    )
    return outliers.select("seq", "lower_bound", "upper_bound")
