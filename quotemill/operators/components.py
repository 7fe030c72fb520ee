"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and the number of iterations grows with the logarithm of a component's size, not
with its diameter. Minimum neighbours are computed by aggregation, so no task holds all edges of a high-degree node.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from quotemill.operators.groups import join_lookup
from quotemill.workspace import Folder, new_scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node) of its component, given undirected edges in two columns.

    Root nodes, including nodes with only self-loops, have no row in the result.
    """
    spark = links.sparkSession
    scratch = Folder(spark, new_scratch_path(spark, "components"))
    pairs = links.toDF("one", "other").filter("one != other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    ).distinct()
    for iteration in count():
        # Truncate lineage through Parquet. A checkpoint would keep Spark's size estimate, which the joins multiply in
        # every iteration until query planning stalls.
        path = scratch.new_subfolder(str(iteration))
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        if iteration:
            scratch.remove_own(str(iteration - 1))
        if _is_forest_of_stars(edges):
            return edges.withColumnRenamed("neighbour", "root")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("centre")).agg(
        F.min("neighbour").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. Edges always point to the smaller node."""
    joined = join_lookup(
        edges.withColumnRenamed("neighbour", "centre"),
        _min_neighbours(edges),
        ["centre"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(least, centre) AS neighbour").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges.withColumnRenamed("node", "centre"), _min_neighbours(edges), ["centre"]
    )
    return joined.selectExpr(
        "IF(neighbour = least, centre, neighbour) AS node", "least AS neighbour"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), bool_or("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").isEmpty()
