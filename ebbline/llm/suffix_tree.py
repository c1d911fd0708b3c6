"""Constant-time longest common extension (LCE) queries using a suffix tree and its Euler tour.

The longest common prefix of two suffixes has a length equal to the string depth of their leaves'
lowest common ancestor (LCA). The tree is built online (Ukkonen, "On-line Construction of Suffix
Trees", 1995). The LCA is found with a range minimum query over the depths in the Euler tour (Bender
and Farach-Colton, "The LCA Problem Revisited", 2000).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_ROOT = 0


class SuffixTree(NamedTuple):
    """The ``parents`` and string ``depths`` of internal nodes, and each suffix leaf's parent."""

    parents: list[int]
    depths: list[int]
    above_suffix: list[int]


def build_suffix_tree(symbols: Sequence[int]) -> SuffixTree:
    """Build a suffix tree in linear time. The sequence must end with a unique sentinel symbol.

    An edge points to an internal node or to the leaf of suffix ``s``, encoded as ``~s``. Its label
    is read from any suffix in its subtree. ``suffix_start`` is the start of the longest suffix that
    has no leaf yet.
    """
    edges: list[dict[int, int]] = [{}]
    parents = [_ROOT]
    depths = [0]
    label_starts = [0]
    suffix_links = [_ROOT]
    leaf_parents = []
    node, suffix_start = _ROOT, 0
    for position, symbol in enumerate(symbols):
        unlinked_node = None
        while suffix_start <= position:
            match_length = position - suffix_start
            depth = depths[node]
            if match_length == depth:
                if unlinked_node:
                    suffix_links[unlinked_node], unlinked_node = node, None
                if symbol in edges[node]:
                    break
                edges[node][symbol] = ~suffix_start
                leaf_parents.append(node)
            else:
                edge_symbol = symbols[suffix_start + depth]
                child = edges[node][edge_symbol]
                if child > 0 and depths[child] <= match_length:
                    node = child
                    continue
                expected = symbols[
                    (label_starts[child] if child > 0 else ~child) + match_length
                ]
                if expected == symbol:
                    break
                split_node = edges[node][edge_symbol] = len(edges)
                edges.append({expected: child, symbol: ~suffix_start})
                parents.append(node)
                depths.append(match_length)
                label_starts.append(suffix_start)
                suffix_links.append(_ROOT)
                leaf_parents.append(split_node)
                if child > 0:
                    parents[child] = split_node
                else:
                    leaf_parents[~child] = split_node
                if unlinked_node:
                    suffix_links[unlinked_node] = split_node
                unlinked_node = split_node
            node = suffix_links[node]
            suffix_start = suffix_start + 1
    return SuffixTree(parents, depths, leaf_parents)


class CommonExtensions:
    """An index for querying the longest common prefix length of two distinct suffixes."""

    def __init__(self, symbols: Sequence[int]):
        tree = build_suffix_tree(symbols)
        tour = np.array(_euler_tour(tree.parents))
        tour_indices = np.empty(len(tree.parents), np.int64)
        tour_indices[tour] = np.arange(len(tour))
        self._visits = tour_indices[
            np.fromiter(tree.above_suffix, np.int64, len(symbols))
        ]
        # Sparse table: entry [k, i] is the minimum depth over the 2**k visits starting at i.
        self._minima = np.zeros((len(tour).bit_length(), len(tour)), np.int32)
        self._minima[0] = np.array(tree.depths)[tour]
        for level, prev_row in enumerate(self._minima[:-1]):
            half = 1 << level
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._minima[level + 1, :-half]
            )

    def of_pair(self, left_start: int, right_start: int) -> int:
        """Return the longest common prefix length of the suffixes at two start positions."""
        low, high = sorted(
            (self._visits.item(left_start), self._visits.item(right_start))
        )
        level = (high - low + 1).bit_length() - 1
        return min(
            self._minima.item(level, low),
            self._minima.item(level, high + 1 - (1 << level)),
        )

    def of_pairs(self, left_starts: np.ndarray, right_starts: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair; a vectorized ``of_pair``."""
        visits = self._visits[left_starts], self._visits[right_starts]
        low = np.minimum(*visits)
        high = np.maximum(*visits)
        level = np.frexp(high - low + 1.0)[1].astype(np.int64) - 1
        row_offset = level * self._minima.shape[1]
        minima = self._minima.ravel()
        return np.minimum(
            minima[row_offset + low], minima[row_offset + high + 1 - (1 << level)]
        )


def _euler_tour(parents: Sequence[int]) -> list[int]:
    """Traverse the tree depth-first, listing each node on entry and after each of its children."""
    children: list[list[int]] = [[] for _ in parents]
    for child in range(1, len(parents)):
        children[parents[child]].append(child)
    tour, node = [_ROOT], _ROOT
    for _ in range(2 * (len(parents) - 1)):
        node = children[node].pop() if children[node] else parents[node]
        tour.append(node)
    return tour
