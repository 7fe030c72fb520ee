"""Near-duplicate vector detection by collision counting over sorted projections (Huang et al., "Query-aware
locality-sensitive hashing for approximate nearest neighbor search", 2015).

Vectors are projected onto many random directions, and each projection is sorted. Two vectors collide in a projection if
one lies in a window centred on the other. Pairs with enough collisions are verified in double precision; the minimum
collision count is derived from the target recall.

Each window holds a fixed fraction of all vectors, so collision counting alone takes quadratic time. Vectors are
therefore first partitioned by random hyperplanes into cells (LSH buckets) of a few hundred, using as many independent
hash tables as the recall requires. An oversized cell is split into blocks, and each pair of blocks forms a tile. A task
returns each vector's link count and a spanning forest, never the full list of pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from quotemill.llm.arrays import list_array
from quotemill.llm.frames import Scratch, digest, store, temp_column_name
from quotemill.llm.union_find import find_components, find_roots, with_roots
from quotemill.operators.groups import join_lookup

PROJECTIONS = 32
# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_DEVIATIONS = 1.5
CELL_VECTORS = 512
BLOCK_VECTORS = 1500
# Each hash table shuffles all vectors once. Limiting the number of tables per pass bounds disk usage.
TABLES_PER_PASS = 4


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters: ``tables`` hash tables, each with ``planes`` hyperplanes that define its cells.

    Within a cell, pairs that collide at least ``collisions`` times are verified.
    """

    threshold: float
    planes: int
    tables: int
    half_width: float
    collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        cell_vectors: int,
        seed: int,
    ) -> "SearchPlan":
        """Build a plan that achieves ``recall`` for pairs at the threshold.

        The false-negative budget is split evenly between cell assignment and collision counting.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                f"Threshold and recall must lie between 0 and 1, not {threshold} and {recall}."
            )
        miss_rate = (1 - recall) / 2
        planes = max(1, math.ceil(math.log2(max(n_vectors, 1) / cell_vectors)))
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** planes
        p_hit = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = [
            math.comb(PROJECTIONS, n) * p_hit**n * (1 - p_hit) ** (PROJECTIONS - n)
            for n in range(PROJECTIONS)
        ]
        collisions = int(np.searchsorted(np.cumsum(pmf), miss_rate, side="right"))
        tables = math.ceil(math.log(miss_rate) / math.log1p(-p_same_cell))
        return cls(
            threshold,
            planes,
            tables,
            WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold),
            collisions,
            seed,
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in every hash table."""
        normals = np.random.RandomState([self.seed, 0]).standard_normal(
            (vectors.shape[1], self.tables * self.planes)
        )
        return (vectors @ normals > 0).reshape(-1, self.tables, self.planes) @ (
            1 << np.arange(self.planes)
        )

    def count_collisions(self, queries: np.ndarray, indexed: np.ndarray) -> np.ndarray:
        """For every pair, count the projections in which the indexed vector lies in the query's window."""
        directions = np.random.RandomState([self.seed, 1]).standard_normal(
            (PROJECTIONS, queries.shape[1])
        )
        counts = np.zeros((len(queries), len(indexed)), np.uint8)
        rank_type = np.min_scalar_type(2 * len(indexed))
        for centres, points in zip(
            directions @ queries.T / _row_norms(queries),
            directions @ indexed.T / _row_norms(indexed),
        ):
            order = np.argsort(points)
            low = np.searchsorted(points[order], centres - self.half_width).astype(
                rank_type
            )
            high = np.searchsorted(
                points[order], centres + self.half_width, side="right"
            ).astype(rank_type)
            # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
            counts += (
                np.argsort(order).astype(rank_type) - low[:, None]
                < (high - low)[:, None]
            ).view(np.uint8)
        return counts


def link_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.998,
    seed: int = 0,
    output: str = "duplicates",
    cell_vectors: int = CELL_VECTORS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Identical vectors are always linked, pairs at the threshold are linked with probability ``recall``, and pairs below
    it are never linked. The ``output`` struct contains ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum ``vec_id`` in the connected component) and ``kept`` (whether that is the row's id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different lengths. Duplicate rows link to each other. A null id is used as ``component_id`` only if the component
    has no non-null id.
    """
    valid_df = embeddings.select("vec_id", "embedding").filter(
        _is_valid_vector(col("embedding"))
    )
    distinct_df = valid_df.groupBy("embedding").agg(
        count("*").alias("rows"), F.min("vec_id").alias("least_id")
    )
    with Scratch(embeddings.sparkSession, "embedding-dedup") as scratch:
        vectors = scratch.store(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )
        plan = SearchPlan.calibrated(
            vectors.count(), threshold, recall, cell_vectors, seed
        )
        hashed_df = vectors.select(
            "node",
            "rows",
            "embedding",
            _make_cell_assigner(plan)("embedding").alias("cells"),
        )
        table_batches = batched(range(plan.tables), TABLES_PER_PASS)
        matches = reduce(
            DataFrame.union,
            [
                scratch.store(
                    _search_hash_tables(hashed_df, plan, tables, block_vectors)
                )
                for tables in table_batches
            ],
        )
        roots = find_components(matches.select("node", "root"), scratch)
        results = store(
            _summarise_links_per_vector(vectors, matches, roots), "embedding-links"
        )

    join_key = temp_column_name()
    result_col = temp_column_name()
    joined_df = embeddings.withColumn(join_key, _vector_key()).join(
        results.toDF(join_key, result_col), join_key, "left"
    )
    component_id = coalesce(f"{result_col}.component_id", "vec_id")
    n_links = coalesce(f"{result_col}.n_links", lit(0))
    is_canonical = component_id.eqNullSafe(col("vec_id"))
    report = struct(
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )
    return joined_df.withColumn(output, report).drop(join_key, result_col)


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _vector_key() -> Column:
    # Hashing skips null elements, so include the length to distinguish vectors that differ only by extra nulls.
    return digest(array_size("embedding"), "embedding")


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so its norm cannot overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix, axis=1)


def _make_cell_assigner(plan: SearchPlan):
    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        cell_ids = np.empty((len(vectors), plan.tables), np.int64)
        for length in np.unique(lengths):
            cell_ids[lengths == length] = plan.cells(
                _to_scaled_matrix(vectors.filter(lengths == length))
            )
        return list_array(cell_ids.ravel(), np.arange(len(vectors) + 1) * plan.tables)

    return assign_cells


def _search_hash_tables(
    hashed_df: DataFrame, plan: SearchPlan, tables: Sequence[int], block_vectors: int
) -> DataFrame:
    """Return ``node``, ``n_links`` and ``root`` for each linked vector in each tile of the given hash tables."""
    length = size("embedding").alias("length")
    cells = [
        struct(lit(table).alias("table"), length, col("cells")[table].alias("sides"))
        for table in tables
    ]
    cell_members = hashed_df.withColumn("cell", explode(array(*cells)))
    oversized_cells = (
        cell_members.groupBy("cell")
        .agg(ceil(count("*") / block_vectors).alias("blocks"))
        .filter("blocks > 1")
    )
    sized_df = join_lookup(cell_members, oversized_cells, ["cell"], "left").withColumn(
        "blocks", coalesce("blocks", lit(1))
    )
    block = pmod(xxhash64("node"), "blocks")
    replicated_df = sized_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiles = replicated_df.withColumns(
        {"block": block, "low": least(block, "other"), "high": greatest(block, "other")}
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, plan)

    grouped = tiles.drop("blocks", "other").groupBy("cell", "low", "high")
    return grouped.applyInArrow(search_tile, "node long, n_links long, root long")


def _search_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Find links between the tile's two blocks, or within its single block."""
    # Sorting makes each root the minimum node of its component, so the links of a large cluster are distributed by
    # their non-root endpoints.
    tile = tile.sort_by("node")
    nodes, row_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "rows", "block")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    queries = np.flatnonzero(block_ids == low)
    indexed = np.flatnonzero(block_ids == high)
    candidates = (
        plan.count_collisions(vectors[queries], vectors[indexed]) >= plan.collisions
    )
    if low == high:
        candidates = np.tril(candidates, -1)

    query_mask = candidates.any(axis=1)
    indexed_mask = candidates.any(axis=0)
    queries = queries[query_mask]
    indexed = indexed[indexed_mask]
    candidates = candidates[query_mask][:, indexed_mask]
    # Count each pair only in the first hash table in which it shares a cell.
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for earlier_cells in cells.T[: tile["cell"][0]["table"].as_py()]:
        candidates &= earlier_cells[queries, None] != earlier_cells[indexed]
    cosines = (
        vectors[queries]
        @ vectors[indexed].T
        / np.outer(_row_norms(vectors[queries]), _row_norms(vectors[indexed]))
    )
    src, dst = np.nonzero(candidates & (cosines >= plan.threshold))
    src, dst = queries[src], indexed[dst]

    n_links = (
        np.bincount(src, row_counts[dst], len(tile))
        + np.bincount(dst, row_counts[src], len(tile))
    ).astype(np.int64)
    roots = nodes[find_roots(len(tile), src, dst)]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _summarise_links_per_vector(
    vectors: DataFrame, matches: DataFrame, roots: DataFrame
) -> DataFrame:
    labelled_df = with_roots(
        vectors.withColumn("key", _vector_key()).drop("embedding"), roots
    )
    component_ids = labelled_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = (col("rows") - 1 + coalesce("n_links", lit(0))).alias("n_links")
    joined_df = join_lookup(
        labelled_df.join(degrees, "node", "left"), component_ids, ["root"]
    )
    return joined_df.select(
        "key", struct(n_links, "component_id").alias("result")
    ).filter("result.n_links > 0")
