"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "node",
    "root",
    "group",
    "count",
    "size",
    "key",
    "score",
    "owner",
    "weight",
    "rank",
    "a.b",
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra passthrough columns, each set to its own name."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect ``df`` and assert that the passthrough columns added by :func:`make_df` are unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            generate_random_words(rng, num_edits),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(ASCII_LOWERCASE_TABLE))


def shingles(tokens: Sequence, size: int) -> set[tuple]:
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def is_similar(left: set, right: set, threshold: str) -> bool:
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        threshold
    )


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Find connected components by comparing all pairs, labeling each node with the smallest node in its component."""
    labels = {node: node for node in nodes}
    for src, dst in combinations(nodes, 2):
        if labels[src] != labels[dst] and has_edge(src, dst):
            min_label, max_label = sorted([labels[src], labels[dst]])
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def is_luhn_valid(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
