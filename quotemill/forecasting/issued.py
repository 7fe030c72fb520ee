"""Transformations for issued forecasts, stored as one row per forecast with an array of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr, isnotnull, posexplode, size

from quotemill.functions.numbers import is_finite_sql
from quotemill.functions.times import parse_date

DEFAULT_PREDICTOR = "simple"


def flatten_predictions(forecasts: DataFrame) -> DataFrame:
    """Explode to one row per prediction with a valid date, keeping its array ``position`` and the forecast columns."""
    return (
        forecasts.select("*", posexplode("predictions").alias("position", "step"))
        .select("*", "step.predicted_price", "step.confidence")
        .withColumn("predict_date", parse_date(col("step.predict_date")))
        .filter(isnotnull("predict_date"))
        .fillna({"predictor_type": DEFAULT_PREDICTOR})
        .drop("predictions", "step")
    )


def flag_flat_forecasts(forecasts: DataFrame) -> DataFrame:
    """Count each forecast's total and distinct finite prices, and flag it as flat if they are all equal."""
    # Adding zero normalizes -0.0 to 0.0.
    finite_prices_sql = f"transform(filter(predictions.predicted_price, p -> {is_finite_sql('p')}), p -> p + 0D)"
    return (
        forecasts.withColumn("prices", expr(f"coalesce({finite_prices_sql}, array())"))
        .select(
            "forecast_id",
            "stock_code",
            size("prices").alias("price_count"),
            size(array_distinct("prices")).alias("distinct_prices"),
        )
        .distinct()
        .withColumn("is_flat", col("distinct_prices") == 1)
    )
