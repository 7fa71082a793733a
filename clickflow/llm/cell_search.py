"""Exact similarity search within the probed cells of a multi-index shard."""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from clickflow.llm import arrays
from clickflow.llm.frames import Batches
from clickflow.llm.multi_index import normalize_rows

# The result for one vector in one block: its link count and one node it is connected to.
SEARCH_RESULT_SCHEMA = "node bigint, n_links bigint, other bigint"

# Number of pairwise similarities computed at once.
BLOCK_PAIRS = 1 << 20


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of valid, same-dimension vectors to L2-normalized matrix rows."""
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


class _SearchSide:
    def __init__(self, batch: pa.RecordBatch):
        self.unit = to_unit_vectors(batch["vector"])
        self.node = batch["node"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.cell = batch["cell"].to_numpy()
        self.probes = batch["probes"].flatten().to_numpy()
        self.probe_bounds = arrays.lengths_to_offsets(
            batch["probes"].value_lengths().to_numpy()
        )
        self.prober = arrays.parent_indices(self.probe_bounds)

    def probing(self, members: slice, cells: np.ndarray) -> np.ndarray:
        """Return a (cells, members) mask that is true where the member probes the cell."""
        span = slice(self.probe_bounds[members.start], self.probe_bounds[members.stop])
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        row = np.searchsorted(unique_cells, self.probes[span]).clip(
            max=len(unique_cells) - 1
        )
        is_match = unique_cells[row] == self.probes[span]
        mask = np.zeros((len(unique_cells), members.stop - members.start), bool)
        mask[row[is_match], self.prober[span][is_match] - members.start] = True
        return mask[inverse]


def search_shard(
    threshold: float, residents: pa.RecordBatch, visitors: Batches
) -> Batches:
    """Yield the similarity search results for one shard.

    ``residents`` holds the vectors indexed in the shard (the build side). They are also the first
    batch of queries, followed by ``visitors``, the queries from other shards (the probe side).
    """
    residents = residents.sort_by("cell")
    build = _SearchSide(residents)
    for batch in chain([residents], visitors):
        queries = _SearchSide(batch)
        probe_idx = np.flatnonzero(np.isin(queries.probes, build.cell))
        probe_idx = probe_idx[np.argsort(queries.probes[probe_idx])]
        results = []
        for start, stop in pairwise(
            arrays.find_run_offsets(queries.probes[probe_idx]).tolist()
        ):
            cell = queries.probes[probe_idx[start]]
            members = slice(*np.searchsorted(build.cell, [cell, cell + 1]).tolist())
            step = max(1, BLOCK_PAIRS // (members.stop - members.start))
            for block_start in range(start, stop, step):
                rows = queries.prober[
                    probe_idx[block_start : min(block_start + step, stop)]
                ]
                results += _count_cell_links(queries, rows, build, members, threshold)
        if results:
            columns = [np.concatenate(parts) for parts in zip(*results)]
            yield pa.record_batch(columns, ["node", "n_links", "other"])


def _count_cell_links(
    queries: _SearchSide,
    rows: np.ndarray,
    build: _SearchSide,
    members: slice,
    threshold: float,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count the links between query ``rows`` and a cell's members, without listing the pairs.

    A query counts all its links. A member counts only those that its own probes will not find, so
    a pair is counted once per endpoint whether one or both of them probe the other's cell.
    """
    linked = queries.unit[rows] @ build.unit[members].T >= threshold
    linked &= queries.node[rows, None] != build.node[members]
    has_link = linked.any(axis=1)
    if not has_link.any():
        return []
    rows, linked = rows[has_link], linked[has_link]
    n_member_links = queries.copies[rows] @ (
        linked & ~build.probing(members, queries.cell[rows])
    )

    unset = np.iinfo(np.int64).max
    member_labels = build.node[members]
    previous = None
    while not np.array_equal(member_labels, previous):
        query_labels = np.where(linked, member_labels, unset).min(axis=1)
        previous = member_labels
        member_labels = np.where(linked.T, query_labels, unset).min(axis=1)
    is_matched = member_labels != unset
    return [
        (queries.node[rows], linked @ build.copies[members], query_labels),
        (
            build.node[members][is_matched],
            n_member_links[is_matched],
            member_labels[is_matched],
        ),
    ]
