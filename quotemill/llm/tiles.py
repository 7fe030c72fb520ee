"""Cluster similar texts by comparing them in tiles of bounded size.

A similarity search assigns each text to cells (candidate buckets) so that similar texts share at least one. Cells with
the same minimum node form a group, which holds each text once even if it appears in several of those cells. Small
groups are packed into shared tiles. A large group is split into blocks and processed in two passes. First, each block
is compared with the group's first block, which connects a large cluster of near-duplicates in linear time. Then the
texts outside the largest component are compared with every block. Every pair within a cell is therefore either checked
or already connected, and each tile returns a spanning forest instead of all matching pairs.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.numbers import clamp
from quotemill.llm.arrays import list_sums, lengths_to_offsets
from quotemill.llm.frames import Scratch
from quotemill.llm.union_find import find_components, find_roots, with_roots
from quotemill.operators.groups import join_lookup

BLOCK_ROWS = 1024


class TileSets(NamedTuple):
    """A tile's sets as sorted lists of hashes. Elements unique to one set only need to be counted in ``sizes``."""

    sizes: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


# Maps a tile's rows to their sets and a square mask of the candidate pairs to verify.
CandidateFilter = Callable[[pa.Table], tuple[TileSets, np.ndarray]]


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold's decimal value to a fraction so that comparisons can use integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def find_similar_components(
    texts: DataFrame,
    cells: DataFrame,
    prefilter: CandidateFilter,
    threshold: Fraction,
    block_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Run :func:`find_components` on the pairs that share a cell, pass ``prefilter`` and meet the Jaccard threshold.

    ``texts`` has ``node``, ``text`` and any columns ``prefilter`` reads; ``cells`` has ``cell`` and ``node``. A block
    holds up to roughly ``block_bytes`` of text and :data:`BLOCK_ROWS` rows. Each task processes two blocks at a time.
    """

    def find_links(assignments: DataFrame) -> DataFrame:
        return _group_by_tile(assignments, texts).applyInArrow(
            lambda tile: _find_spanning_links(_Tile(tile, prefilter, threshold)),
            "node long, root long",
        )

    members, num_shared_tiles, max_blocks = _group_members(
        texts, cells, block_bytes, scratch
    )
    roots = find_components(
        find_links(_assign_tiles(members, num_shared_tiles, _first_block_tile_ids)),
        scratch,
    )
    if max_blocks <= 2:
        return roots
    labelled = scratch.store(
        with_roots(members.filter("blocks > 2").drop("blocks"), roots)
    )
    return find_components(
        find_links(_assign_non_core_tiles(labelled, block_bytes)).unionByName(roots),
        scratch,
    )


def find_similar_pairs(
    texts: DataFrame,
    cells: DataFrame,
    prefilter: CandidateFilter,
    threshold: Fraction,
    block_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``node``, ``other`` and ``similarity`` for all pairs that match as in :func:`find_similar_components`."""
    members, num_shared_tiles, _ = _group_members(texts, cells, block_bytes, scratch)
    pairs = _group_by_tile(
        _assign_tiles(members, num_shared_tiles, _all_block_tile_ids), texts
    ).applyInArrow(
        lambda tile: _find_all_links(_Tile(tile, prefilter, threshold)),
        "node long, other long, similarity double",
    )
    return pairs.distinct()


def _group_members(
    texts: DataFrame, cells: DataFrame, block_bytes: int, scratch: Scratch
) -> tuple[DataFrame, int, int]:
    """Return the group members, the total block count and the maximum block count of any group.

    Each member row has ``group``, ``node``, ``load`` (its clamped size in bytes) and the group's number of ``blocks``.
    """
    cell_groups = (
        cells.groupBy("cell")
        .agg(F.min("node").alias("group"), F.max("node").alias("last"))
        .filter("group < last")
    )
    group_nodes = (
        join_lookup(cells, cell_groups, ["cell"]).select("group", "node").distinct()
    )
    load = clamp(octet_length("text"), math.ceil(block_bytes / BLOCK_ROWS), block_bytes)
    members = scratch.store(
        group_nodes.join(texts.select("node", load.alias("load")), "node")
    )
    groups = members.groupBy("group").agg((F.sum("load") / block_bytes).alias("blocks"))
    total_blocks, max_blocks = (
        math.ceil(n or 1) for n in groups.agg(F.sum("blocks"), F.max("blocks")).first()
    )
    return (
        join_lookup(members, groups.withColumn("blocks", ceil("blocks")), ["group"]),
        total_blocks,
        max_blocks,
    )


def _hash_bucket(column: str, num_buckets: Column) -> Column:
    return pmod(xxhash64(column), num_buckets)


def _first_block_tile_ids(block: Column, blocks: Column) -> Column:
    return when(block == 0, sequence(lit(1), blocks - 1)).otherwise(array(block))


def _all_block_tile_ids(block: Column, blocks: Column) -> Column:
    """Return the tile ids that pair ``block`` with each of the first ``blocks`` blocks. Ids ignore pair order."""
    others = sequence(lit(0), blocks - 1)
    return transform(
        others,
        lambda other: shiftleft(greatest(block, other), 32) + least(block, other),
    )


def _assign_tiles(
    members: DataFrame,
    num_shared_tiles: int,
    tile_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Assign single-block groups to shared tiles, and the block pairs of larger groups to dedicated tiles."""
    is_small = col("blocks") == 1
    dedicated_tiles = tile_fn(_hash_bucket("node", col("blocks")), col("blocks"))
    tiles = when(
        is_small, array(_hash_bucket("group", lit(num_shared_tiles)))
    ).otherwise(dedicated_tiles)
    group = when(~is_small, col("group")).alias("group")
    return members.select(
        group, tiles.alias("tiles"), "node", col("node").alias("root")
    )


def _assign_non_core_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block of members outside their group's core (largest component) with every block of the group."""
    components = members.groupBy("group", "root").agg(F.sum("load").alias("load"))
    summary = components.groupBy("group").agg(
        expr("max(struct(load, root)) AS core"), F.sum("load").alias("whole")
    )
    is_non_core = col("root") != col("core.root")
    n_non_core, n_core = (
        ceil(expr(load) / block_bytes) for load in ("whole - core.load", "core.load")
    )
    block = when(is_non_core, _hash_bucket("node", n_non_core)).otherwise(
        n_non_core + _hash_bucket("node", n_core)
    )
    tiles = _all_block_tile_ids(
        block, when(is_non_core, n_non_core + n_core).otherwise(n_non_core)
    )
    disconnected_groups = join_lookup(
        members, summary.filter("whole > core.load"), ["group"]
    )
    return disconnected_groups.select("group", tiles.alias("tiles"), "node", "root")


def _group_by_tile(assignments: DataFrame, texts: DataFrame) -> GroupedData:
    return (
        assignments.join(texts, "node")
        .withColumn("tile", explode("tiles"))
        .drop("tiles")
        .groupBy("group", "tile")
    )


class _Tile:
    """A tile's texts, deduplicated and sorted by ``node``, with their candidate pairs and exact Jaccard checks."""

    def __init__(self, rows: pa.Table, prefilter: CandidateFilter, threshold: Fraction):
        self.rows = rows.take(np.unique(rows["node"].to_numpy(), return_index=True)[1])
        (self.sizes, hashes, offsets), candidates = prefilter(self.rows)
        self.candidates = np.tril(candidates, -1)
        self._lists = np.split(hashes, offsets[1:-1])
        self._lengths = np.diff(offsets)
        self._threshold = threshold

    def overlap(self, probe: int, other: int) -> int:
        return np.count_nonzero(self._held_by(probe, self._lists[other]))

    def overlaps(self, probe: int, others: np.ndarray) -> np.ndarray:
        in_probe = self._held_by(
            probe, np.concatenate([self._lists[other] for other in others])
        )
        return list_sums(in_probe, lengths_to_offsets(self._lengths[others]))

    def are_similar(
        self, probes: np.ndarray | int, others: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self.sizes[probes] + self.sizes[others] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _held_by(self, probe: int, elements: np.ndarray) -> np.ndarray:
        probe_hashes = self._lists[probe]
        return (
            probe_hashes.take(probe_hashes.searchsorted(elements), mode="clip")
            == elements
        )


def _find_spanning_links(tile: _Tile) -> pa.Table:
    """Return a spanning forest over the tile's ``root`` labels that connects all of its similar texts."""
    labels, component = np.unique(tile.rows["root"].to_numpy(), return_inverse=True)
    candidates = tile.candidates & (component[:, None] != component)

    # One match is enough to merge two components. Most texts match their first candidate, leaving few pairs to verify.
    probes = np.flatnonzero(candidates.any(axis=1))
    first_candidates = candidates.argmax(axis=1)[probes]
    matched = tile.are_similar(
        probes,
        first_candidates,
        np.fromiter(map(tile.overlap, probes, first_candidates), np.int64),
    )
    roots = find_roots(
        len(labels), component[probes[matched]], component[first_candidates[matched]]
    )
    candidates[probes, first_candidates] = False
    candidates &= roots[component, None] != roots[component]

    for probe in np.flatnonzero(candidates.any(axis=1)):
        pending = np.flatnonzero(candidates[probe])
        batch_size = 4
        while len(
            pending := pending[roots[component[pending]] != roots[component[probe]]]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            similar = batch[tile.are_similar(probe, batch, tile.overlaps(probe, batch))]
            min_root, *other_roots = sorted(
                {roots[component[probe]], *roots[component[similar]]}
            )
            for root in other_roots:
                roots[roots == root] = min_root
    return pa.table({"node": labels, "root": labels[roots]}).filter(
        labels != labels[roots]
    )


def _find_all_links(tile: _Tile) -> pa.Table:
    probes, others = np.nonzero(tile.candidates)
    overlaps = np.fromiter(map(tile.overlap, probes, others), np.int64)
    nodes = tile.rows["node"].to_numpy()
    similarity = overlaps / (tile.sizes[probes] + tile.sizes[others] - overlaps)
    links = pa.table(
        {"node": nodes[others], "other": nodes[probes], "similarity": similarity}
    )
    return links.filter(tile.are_similar(probes, others, overlaps))
