"""Signature trees over token sets, with dual-tree traversal for Jaccard similarity joins."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
BITS_PER_TOKEN = 8

# Maximum number of bitmap words compared in one traversal step.
WORDS_PER_STEP = 1 << 18


class Nodes(NamedTuple):
    """One level of a tree. Each node summarizes all the sets in its subtree.

    ``bitmap`` is the OR of their token bitmaps, and their sizes range from ``smallest`` to
    ``largest``. ``hidden`` is the maximum number of tokens any one set loses to bit collisions.
    """

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Nodes":
        """Build the parent level by merging groups of `FAN_OUT` nodes."""
        starts = np.arange(0, len(self.bitmap), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Nodes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """A tree over non-empty arrays of distinct 64-bit token hashes.

    A set's size may exceed its array length, because tokens unique to it can be omitted. Leaf ``k``
    is the set at ``order[k]``; leaves are sorted by minimum token, then by size. Two trees can be
    compared if their bitmaps have the same number of 64-bit ``words``.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, words: int | None = None
    ):
        self.sets, self.sizes = sets, sizes
        self.words = words or int(sizes.mean()) * BITS_PER_TOKEN // 64 + 4
        self.order = np.lexsort((sizes, [tokens.min() for tokens in sets]))
        lengths = np.array([len(tokens) for tokens in sets])
        word_idx, bit_idx = np.divmod(
            np.concatenate(sets) % np.uint64(64 * self.words), np.uint64(64)
        )
        flat_idx = np.repeat(
            np.arange(len(sets)) * self.words, lengths
        ) + word_idx.view(np.int64)
        bitmap = np.zeros((len(sets), self.words), np.uint64)
        np.bitwise_or.at(bitmap.ravel(), flat_idx, np.uint64(1) << bit_idx)
        leaves = (bitmap, sizes, sizes, lengths - _count_set_bits(bitmap))
        self.levels = [Nodes(*(values[self.order] for values in leaves))]
        while len(self.levels[-1].bitmap) > 1:
            self.levels.append(self.levels[-1].parents())


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, percent: int
) -> np.ndarray:
    """Return whether the overlap of two sets is at least ``percent`` percent of their union."""
    return 100 * overlap >= percent * (size_sum - overlap)


def find_candidate_pairs(
    left: SignatureTree, right: SignatureTree, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate pairs, including all whose Jaccard similarity reaches ``percent``.

    Both trees are traversed together. A node pair is pruned when the upper bound on overlap from
    its bitmaps and sizes misses the threshold even for its smallest sets. A self-join yields each
    pair of different sets once.
    """
    root = np.zeros(1, np.int64)
    stack = [(len(left.levels) - 1, len(right.levels) - 1, root, root)]
    batch_size = max(1, WORDS_PER_STEP // left.words)
    while stack:
        left_level, right_level, i, j = stack.pop()
        a = left.levels[left_level]
        b = right.levels[right_level]
        bitmap_bound = _count_set_bits(a.bitmap[i] & b.bitmap[j]) + np.minimum(
            a.hidden[i], b.hidden[j]
        )
        max_overlap = np.minimum(bitmap_bound, np.minimum(a.largest[i], b.largest[j]))
        is_candidate = meets_jaccard_threshold(
            max_overlap, a.smallest[i] + b.smallest[j], percent
        )
        if left is right:
            is_candidate &= (i <= j) if left_level else (i < j)
        i, j = i[is_candidate], j[is_candidate]
        if not left_level and not right_level:
            yield left.order[i], right.order[j]
            continue
        if left_level:
            left_level -= 1
            i, j = _expand_children(i, j, left.levels[left_level])
        if right_level:
            right_level -= 1
            j, i = _expand_children(j, i, right.levels[right_level])
        for start in range(0, len(i), batch_size):
            batch = slice(start, start + batch_size)
            stack.append((left_level, right_level, i[batch], j[batch]))


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: Nodes
) -> tuple[np.ndarray, np.ndarray]:
    children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    in_bounds = children < len(child_level.bitmap)
    return children[in_bounds], np.repeat(paired_nodes, FAN_OUT)[in_bounds]


def _count_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
