"""Reduce each text's shingle set to its shared shingles, and prune sets that cannot match.

A shingle unique to one text is in no intersection, so the shared shingles and the set size are
enough to compute exact Jaccard similarities. Most texts share too few shingles to reach the
threshold with any other text and are pruned here.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickflow.llm import arrays
from clickflow.llm.exchange import (
    MESSAGE_SCHEMA,
    BucketLayout,
    RecordFormat,
    plan_buckets,
    select_records,
)
from clickflow.llm.frames import Batches, split_batches_by_bytes, map_batches, total
from clickflow.llm.words import BYTES_PER_WORD, Words, compute_window_hashes

# One shingle of a text: ``name`` is its hash and ``level`` is its log-scaled document frequency.
# When ``level`` is `SIZE`, ``name`` holds the size of the text's shingle set instead.
SHINGLE_FORMAT = RecordFormat(node="<i8", level="u1", name="<u8")
SIZE, UNCOUNTED, COMMON = 0, 1, 255
LEVELS_PER_DOUBLING = 6
NO_NODE = -1

# A shingle in at least this many texts of one batch is marked `COMMON` and skips the global count.
HOT_SHINGLE_THRESHOLD = 8

SET_SCHEMA = "node bigint, size bigint, rank bigint, n_shared bigint, prefix array<bigint>, shared binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    n_words = np.diff(words.bounds)
    text_idx, _, shingle_hashes = compute_window_hashes(
        word_hashes, words.bounds, width
    )
    distinct_idx = np.sort(
        arrays.count_occurrences(arrays.combine_hashes(text_idx, shingle_hashes))[1]
    )
    short_idx = np.flatnonzero((n_words > 0) & (n_words < width))
    short_hashes = arrays.mix64(n_words[short_idx])
    for offset in range(width - 1):
        word_idx = words.bounds[short_idx] + np.minimum(offset, n_words[short_idx] - 1)
        short_hashes = arrays.combine_hashes(short_hashes, word_hashes[word_idx])
    return np.append(text_idx[distinct_idx], short_idx), np.append(
        shingle_hashes[distinct_idx], short_hashes
    )


def build_reduced_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Build the reduced shingle set for each ``node`` of the materialized, deduplicated texts.

    ``size`` is the size of the full set. ``shared`` holds the hashes of its ``n_shared`` shared
    shingles, rarest first. ``prefix`` holds enough leading hashes that matching sets always have
    overlapping prefixes (prefix filtering). Both are empty for a set that cannot reach the
    threshold. ``rank`` increases with the document frequency of the set's shingles.
    """
    buckets = plan_buckets(
        texts.sparkSession, total(texts, "n_bytes") // BYTES_PER_WORD
    )
    partition_fn = partial(_partition_shingles, width, buckets)
    shingles_df = map_batches(
        texts.select("node", "text"), partition_fn, MESSAGE_SCHEMA
    )
    shared_df = SHINGLE_FORMAT.deliver(
        shingles_df, buckets, partial(_filter_shared_shingles, buckets), MESSAGE_SCHEMA
    )
    return SHINGLE_FORMAT.deliver(
        shared_df, buckets, partial(_assemble_sets, percent), SET_SCHEMA
    )


def _partition_shingles(width: int, buckets: BucketLayout, batches: Batches) -> Batches:
    """Partition shingles by hash, but hot shingles by text to avoid skew.

    No bucket then has to count more than a few records of the same shingle per batch.
    """
    for batch in split_batches_by_bytes(batches, "text"):
        nodes = batch["node"].to_numpy()
        node_keys = arrays.mix64(nodes)
        text_idx, hashes = compute_shingle_sets(batch["text"], width)
        counts, distinct_idx = arrays.count_occurrences(hashes)
        is_hot = counts >= HOT_SHINGLE_THRESHOLD
        shingles = {
            "node": nodes[text_idx],
            "level": np.where(is_hot, COMMON, UNCOUNTED),
            "name": hashes,
        }
        yield from SHINGLE_FORMAT.pack(
            shingles, np.where(is_hot, node_keys[text_idx], hashes), buckets
        )
        hot_hashes = hashes[distinct_idx[is_hot[distinct_idx]]]
        yield from SHINGLE_FORMAT.pack(
            {"node": NO_NODE, "level": COMMON, "name": hot_hashes}, hot_hashes, buckets
        )
        sizes = np.bincount(text_idx, minlength=len(nodes))
        yield from SHINGLE_FORMAT.pack(
            {"node": nodes, "level": SIZE, "name": sizes}, node_keys, buckets
        )


def _filter_shared_shingles(buckets: BucketLayout, messages: Batches) -> Batches:
    records = SHINGLE_FORMAT.unpack(messages)
    is_uncounted = records["level"] == UNCOUNTED
    hashes = records["name"][is_uncounted]
    level = (
        np.log2(arrays.count_occurrences(hashes)[0], dtype=np.float32)
        * LEVELS_PER_DOUBLING
        + UNCOUNTED
    )
    hot_hashes = pa.array(records["name"][records["node"] == NO_NODE])
    level[pc.is_in(hashes, value_set=hot_hashes).to_numpy(False)] = COMMON
    records["level"][is_uncounted] = level
    shared = select_records(
        records, (records["level"] != UNCOUNTED) & (records["node"] != NO_NODE)
    )
    yield from SHINGLE_FORMAT.pack(shared, arrays.mix64(shared["node"]), buckets)


def _assemble_sets(percent: int, messages: Batches) -> Batches:
    records = SHINGLE_FORMAT.unpack(messages)
    if not len(records["node"]):
        return
    records = select_records(
        records, np.lexsort((records["name"], records["level"], records["node"]))
    )
    node, level, hashes = records.values()
    offsets = arrays.find_run_offsets(node)
    starts = offsets[:-1]
    n_shared = np.diff(offsets) - 1
    size = hashes[starts].astype(np.int64)
    min_overlap = np.maximum(-(-size * percent // 100), 1)
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
    n_shared[n_prefix == 0] = 0
    scaled_mean_level = (
        np.add.reduceat(level, starts, dtype=np.int64) << 14
    ) // np.maximum(size, 1)
    prefix = hashes[arrays.concat_ranges(starts + 1, n_prefix)].view(np.int64)
    shared = hashes[arrays.concat_ranges(starts + 1, n_shared)]
    yield pa.record_batch(
        {
            "node": node[starts],
            "size": size,
            "rank": scaled_mean_level << 40
            | (arrays.mix64(node[starts]) >> 24).astype(np.int64),
            "n_shared": n_shared,
            "prefix": arrays.to_list_array(prefix, arrays.lengths_to_offsets(n_prefix)),
            "shared": arrays.to_binary_array(
                shared, arrays.lengths_to_offsets(n_shared)
            ),
        }
    )
