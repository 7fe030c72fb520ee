"""Connected components by distributed union-find.

Each task runs a local union-find on its partition and replaces the edges with one edge from each node to the minimum
node of its local component. Between passes, pointer jumping redirects each edge to its target's parent. The edge count
never grows, and each pass shortens every path by a constant factor. Edges are partitioned by their larger endpoint, so
a giant component stays distributed across all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from quotemill.llm.arrays import iter_chunks
from quotemill.llm.frames import Scratch
from quotemill.operators.groups import join_lookup


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the minimum node of its connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def find_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node) of its component, given undirected edges in two long columns.

    Root nodes have no row in the result.
    """
    pairs = links.toDF("one", "other").filter("one != other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        forest = scratch.store(
            partitioned.mapInArrow(_merge_links, "node long, root long")
        )
        roots = forest.groupBy("node").agg(F.min("root").alias("root"))
        if _has_converged(forest):
            return scratch.store(roots)
        with_grandparents = join_lookup(
            forest, roots.selectExpr("node AS root", "root AS onward"), ["root"], "left"
        )
        edges = with_grandparents.select(
            "node", coalesce("onward", "root").alias("root")
        )


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` from the output of :func:`find_components`, defaulting to the node itself."""
    return join_lookup(df, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in iter_chunks(batches):
        endpoints = np.stack([column.to_numpy() for column in edges.columns])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    node_roots = forest.selectExpr("explode(array(node, root)) AS node", "root")
    return (
        node_roots.groupBy("node")
        .agg(expr("min(root) != max(root) AS torn"))
        .filter("torn")
        .count()
        == 0
    )
