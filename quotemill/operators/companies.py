"""The company dimension: current versions, enrichment and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, isnotnull, when

from quotemill.operators.bars import valid_bars
from quotemill.operators.groups import join_lookup, latest_per_key


def current_companies(company_loads: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each company, breaking ties by the greatest ``industry``."""
    return latest_per_key(
        company_loads.filter(isnotnull("stock_code")),
        ["stock_code"],
        ["dt", "industry"],
    )


def current_industries(company_loads: DataFrame) -> DataFrame:
    """Return ``stock_code`` and ``industry`` from :func:`current_companies` without reading the other columns."""
    return current_companies(company_loads.select("stock_code", "industry", "dt")).drop(
        "dt"
    )


def filter_by_known_companies(df: DataFrame, company_loads: DataFrame) -> DataFrame:
    """Keep rows whose ``stock_code`` appears in any load of the company table."""
    return df.join(
        company_loads.select("stock_code").distinct(), "stock_code", "left_semi"
    )


def enrich_with_company(bar_loads: DataFrame, company_loads: DataFrame) -> DataFrame:
    """Join valid bars to their company's current attributes, dropping bars of unknown companies."""
    return join_lookup(
        valid_bars(bar_loads),
        current_companies(company_loads).drop("dt"),
        ["stock_code"],
    )


def search_by_company(
    latest_quotes: DataFrame, companies: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """For each ``search_term``, return the latest quotes of the stocks from :func:`find_matching_companies`."""
    matches = find_matching_companies(companies, terms)
    return matches.join(latest_quotes, "stock_code").select(
        "search_term", *latest_quotes.columns
    )


def find_matching_companies(companies: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return a (``stock_code``, ``search_term``) row for each term found in a stock's name.

    Matching is case-insensitive and supports SQL LIKE wildcards: ``_`` for one character and ``%`` for any number.
    """
    if isinstance(terms, str):
        terms = [terms]
    if not terms or not all(terms):
        raise ValueError("A search term must not be empty.")
    patterns = {term: "%" + term.replace("\\", "\\\\") + "%" for term in terms}
    matched_terms = array(
        *[
            when(col("stock_name").ilike(pattern), term)
            for term, pattern in patterns.items()
        ]
    )
    return companies.select(
        "stock_code", explode(array_compact(matched_terms)).alias("search_term")
    )


def stock_list(companies: DataFrame) -> DataFrame:
    """Return the stock code, name and market from the serving company table, sorted by code."""
    return companies.select("stock_code", "stock_name", "market").orderBy("stock_code")
