"""Parse the backup vendor's responses: one JSON object per stock and request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint

from quotemill.functions.numbers import is_finite
from quotemill.functions.strict_json import parse_json_object
from quotemill.operators.columns import with_expensive_columns
from quotemill.operators.watchlist import with_spellings

# The vendor's field under ``data`` that holds the price in cents.
PRICE_FIELD = "f43"


def extract_json_prices(payloads: DataFrame) -> DataFrame:
    """Extract the ``secid`` and price from each response with a positive price, including duplicates."""
    response = parse_json_object(col("payload"), f"data struct<{PRICE_FIELD} double>")
    return (
        with_expensive_columns(payloads, cents=response["data"][PRICE_FIELD])
        .filter(is_finite("cents") & (col("cents") > 0))
        .select("fetch_id", "fetched_at", "secid", (rint("cents") / 100).alias("price"))
    )


def parse_json_quotes(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one price per valid fetch of a watchlist stock.

    The stock code and name come from the watchlist, not from the response.
    """
    return (
        extract_json_prices(payloads)
        .dropDuplicates(["fetch_id"])
        .join(with_spellings(watchlist), "secid")
        .select("fetch_id", "fetched_at", "stock_code", "stock_name", "price")
    )
