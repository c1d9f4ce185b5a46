"""Self-join of binary tries over 64-bit keys, advancing a whole frontier of node pairs in each vectorized step."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Frontiers larger than this are split in half and traversed sequentially to bound memory usage.
FRONTIER_PAIRS = 1 << 16


class Tries(NamedTuple):
    """Nodes of path-compressed tries. Keys under a node differ only within its `open_bits` mask, which is 0 for a leaf.

    `first` is the index of the node's smallest key. A node's children are `left` and `left + 1`.
    """

    first: np.ndarray
    open_bits: np.ndarray
    left: np.ndarray


def _bisect_right_ranges(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Binary search many sorted ranges at once. Requires `keys[low] <= limits < keys[high]` for every range."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        above_limit = keys[middle] > limits
        low = np.where(above_limit, low, middle)
        high = np.where(above_limit, middle, high)
    return high


def build_tries(keys: np.ndarray, bounds: np.ndarray) -> Tries:
    """Build one trie per range of keys. Requires at least one range, with sorted, distinct keys in each."""
    low = bounds[:-1]
    high = bounds[1:] - 1
    levels = []
    n_nodes = 0
    while len(low):
        open_bits = keys[low] ^ keys[high]
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> shift
        is_internal = open_bits > 0
        n_nodes = n_nodes + len(low)
        levels.append((low, open_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1)))
        low, high = low[is_internal], high[is_internal]
        right = _bisect_right_ranges(
            keys, low, high, keys[low] | open_bits[is_internal] >> 1
        )
        low = np.column_stack([low, right]).ravel()
        high = np.column_stack([right - 1, high]).ravel()
    return Tries(*map(np.concatenate, zip(*levels)))


def find_hamming_pairs(
    keys: np.ndarray, tries: Tries, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all keys in the same trie that are within Hamming distance `budget`.

    Any two keys diverge at exactly one internal node, so traversal starts from every pair of siblings. The shallower
    node of a pair is expanded into both children, and any newly fixed bits where the two paths differ add to the
    pair's distance. A pair that exceeds `budget` is pruned along with its descendants.
    """
    first, open_bits, left = tries
    paths = keys[first]
    left_children = left[open_bits > 0]
    frontiers = [(left_children, left_children + 1)]
    while frontiers:
        nodes_a, nodes_b = frontiers.pop()
        if len(nodes_a) > FRONTIER_PAIRS:
            frontiers += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
            continue
        pair_open_bits = open_bits[nodes_a] | open_bits[nodes_b]
        within_budget = (
            np.bitwise_count((paths[nodes_a] ^ paths[nodes_b]) & ~pair_open_bits)
            <= budget
        )
        if (is_leaf_match := within_budget & (pair_open_bits == 0)).any():
            yield first[nodes_a[is_leaf_match]], first[nodes_b[is_leaf_match]]
        nodes_a = nodes_a[within_budget & ~is_leaf_match]
        nodes_b = nodes_b[within_budget & ~is_leaf_match]
        if len(nodes_a):
            swap = open_bits[nodes_b] > open_bits[nodes_a]
            children = left[np.where(swap, nodes_b, nodes_a)]
            deeper_nodes = np.where(swap, nodes_a, nodes_b)
            frontiers.append(
                (np.concatenate([children, children + 1]), np.tile(deeper_nodes, 2))
            )


def find_component_roots(
    size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each index to the smallest in its connected component (union-find). Each batch is merged, then discarded."""
    roots = np.arange(size)
    for src, dst in pairs:
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    return roots
