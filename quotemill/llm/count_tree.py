"""An R-tree over the count vectors of sets (based on Zhang et al., "An efficient framework for exact set similarity
search using tree structure indexes", 2017).

Elements are hashed into groups, and each set is represented as a point whose coordinates are its per-group counts. In
any group, the overlap of two sets is at most the smaller count, so the sum of the element-wise minima is an upper bound
on their total overlap. The upper corner of a node's bounding box gives the same bound for every set in its subtree.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 16
FAN_OUT = 4


class Node(NamedTuple):
    """An R-tree node. The lower corner is not stored because pruning needs only the minimum set size in its place."""

    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: list["Node"]


def bulk_load(points: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> Node:
    """Build the tree top-down, splitting each bounding box along its widest dimension."""
    member_points = points[members]
    upper_corner = member_points.max(axis=0)
    children = []
    if len(members) > LEAF_SIZE:
        split_values = member_points[
            :, np.argmax(upper_corner - member_points.min(axis=0))
        ]
        children = [
            bulk_load(points, sizes, part)
            for part in np.array_split(members[np.argsort(split_values)], FAN_OUT)
        ]
    return Node(members, upper_corner, sizes[members].min(), children)


def find_candidate_pairs(
    points: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a strictly lower-triangular mask of the set pairs whose Jaccard upper bound meets the threshold."""
    is_candidate = np.zeros((len(points), len(points)), bool)

    def can_meet_threshold(bound: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return bound * threshold.denominator >= (size_sum - bound) * threshold.numerator

    all_indices = np.arange(len(points))
    stack = [(bulk_load(points, sizes, all_indices), all_indices)]
    while stack:
        node, queries = stack.pop()
        bound = np.minimum(points[queries], node.upper_corner).sum(
            axis=1, dtype=np.int64
        )
        queries = queries[can_meet_threshold(bound, sizes[queries] + node.least_size)]
        if not node.children:
            bounds = np.minimum(points[queries, None], points[node.members]).sum(
                axis=2, dtype=np.int64
            )
            is_candidate[np.ix_(queries, node.members)] = can_meet_threshold(
                bounds, sizes[queries, None] + sizes[node.members]
            )
        elif len(queries):
            stack += [(child, queries) for child in node.children]
    return np.tril(is_candidate, -1)
