"""Remove passages that occur more than once in a corpus, using prefix doubling.

Short windows are counted at every position. A window of twice the length can only repeat if both
halves do, so only repeated windows are extended, and the longer window's hash is derived from the
hashes of its halves (Karp, Miller and Rosenberg, 1972). The text is therefore hashed only once, and
each level is smaller than the previous one, until no candidates remain.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import arrays
from clickflow.llm.exchange import (
    MESSAGE_SCHEMA,
    BucketLayout,
    RecordFormat,
    Records,
    plan_buckets,
    select_records,
)
from clickflow.llm.frames import (
    Batches,
    join_lookup,
    split_batches_by_bytes,
    text_digest,
    deduplicate_texts,
    map_batches,
    checkpoint_and_clean_up,
    text_or_empty,
    total,
    with_udf_fields,
)
from clickflow.llm.words import BYTES_PER_WORD, Words, compute_window_hashes
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import generate_unique_name

# One window of a text. ``name`` is its hash; ``settled`` marks a repeat already found map-side.
WINDOW_FORMAT = RecordFormat(node="<i8", start="<u4", settled="u1", name="<u8")
NO_NODE = -1

REPEAT_SCHEMA = "node bigint, spans array<bigint>, length bigint"

MAX_FIRST_LEVEL_LENGTH = 12


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including those within one text, and words are not normalized. Adds
    ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and
    ``repeat_length``: the largest ``window * 2**k`` at which the text has a repeat, or 0 if it has
    none. Windows are compared by 64-bit hash.

    Each row is a separate document regardless of its other columns, so duplicate rows count as
    repeats of each other. Null and empty texts have no words, texts shorter than the window keep
    all their words, and long texts are not truncated. All rows and columns are preserved; columns
    with an output name are overwritten. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    with deduplicate_texts(docs, text_col) as texts:
        repeats = texts.select("node", "digest", "copies").join(
            _find_repeated_spans(texts, window), "node", "left"
        )
        repeats_col = generate_unique_name("repeats")
        affected_df = repeats.filter((F.col("copies") > 1) | F.isnotnull("spans"))
        repeats_struct = F.struct("copies", "spans", "length").alias(repeats_col)
        lookup_df = checkpoint_and_clean_up(
            affected_df.select("digest", repeats_struct)
        )
    # Don't broadcast: a fixed share of any corpus has repeats, so the lookup table grows with it.
    joined_df = join_lookup(
        docs, text_digest(text_or_empty(text_col)), lookup_df, may_broadcast=False
    )
    schema = "n_words bigint, n_removed bigint, kept_text string, repeat_length bigint"
    remove_fn = partial(_remove_spans, window)
    return with_udf_fields(
        joined_df, remove_fn, schema, text_or_empty(text_col), F.col(repeats_col)
    ).drop(repeats_col)


def iter_level_lengths(window: int) -> Iterator[int]:
    """Yield roughly doubling lengths that include ``window``, e.g. 9, 18, 35, 70, ... for 35."""
    lengths = [window]
    while lengths[-1] > MAX_FIRST_LEVEL_LENGTH:
        lengths.append((lengths[-1] + 1) // 2)
    yield from reversed(lengths)
    yield from (window << doublings for doublings in itertools.count(1))


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return word ``spans`` (start, stop, ...) and max ``length`` per ``node`` with a repeat."""
    spark = texts.sparkSession
    buckets = plan_buckets(spark, total(texts, "n_bytes") // BYTES_PER_WORD)
    emit_fn = partial(_emit_initial_windows, next(iter_level_lengths(window)), buckets)
    candidates = map_batches(texts.select("node", "text"), emit_fn, MESSAGE_SCHEMA)
    level_dfs = []
    for length, next_length in itertools.pairwise(iter_level_lengths(window)):
        filter_fn = partial(_filter_repeated_windows, buckets)
        # Checkpoint the repeated windows to free the larger shuffle before the next one is written.
        repeated = checkpoint_and_clean_up(
            WINDOW_FORMAT.deliver(candidates, buckets, filter_fn, MESSAGE_SCHEMA)
        )
        n_repeated = total(repeated, "n_records")
        if not n_repeated:
            break
        apply_by_text = partial(WINDOW_FORMAT.deliver, repeated, buckets)
        if length >= window:
            spans_fn = partial(_compute_covered_spans, length, length == window)
            level_dfs.append(apply_by_text(spans_fn, REPEAT_SCHEMA))
        buckets = plan_buckets(spark, n_repeated)
        candidates = apply_by_text(
            partial(_extend_windows, next_length - length, buckets), MESSAGE_SCHEMA
        )
    spans_df = reduce(
        DataFrame.union, level_dfs, create_small_dataframe(spark, [], REPEAT_SCHEMA)
    )
    return (
        spans_df.groupBy("node")
        .agg(F.max("spans"), F.max("length"))
        .toDF(*spans_df.columns)
    )


def _emit_initial_windows(
    length: int, buckets: BucketLayout, batches: Batches
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text"):
        words = Words.of(batch["text"])
        text_idx, word_idx, hashes = compute_window_hashes(
            words.hashes(), words.bounds, length
        )
        node = batch["node"].to_numpy()[text_idx]
        start = word_idx - words.bounds[text_idx]
        yield from _partition_windows(
            {"node": node, "start": start, "name": hashes}, buckets
        )


def _partition_windows(candidates: Records, buckets: BucketLayout) -> Batches:
    """Partition windows by hash, sending at most one record per hash to its bucket in each call.

    Windows that repeat locally need no global count. They are partitioned by text instead, and a
    single `NO_NODE` marker record is sent to the hash's bucket to flag it as repeated.
    """
    hashes = candidates["name"]
    counts, distinct_idx = arrays.count_occurrences(hashes)
    is_local_repeat = counts > 1
    partition_keys = np.where(is_local_repeat, arrays.mix64(candidates["node"]), hashes)
    yield from WINDOW_FORMAT.pack(
        candidates | {"settled": is_local_repeat}, partition_keys, buckets
    )
    repeated_hashes = hashes[distinct_idx[is_local_repeat[distinct_idx]]]
    markers = {"node": NO_NODE, "start": 0, "settled": 0, "name": repeated_hashes}
    yield from WINDOW_FORMAT.pack(markers, repeated_hashes, buckets)


def _filter_repeated_windows(buckets: BucketLayout, messages: Batches) -> Batches:
    candidates = WINDOW_FORMAT.unpack(messages)
    counts, _ = arrays.count_occurrences(candidates["name"])
    is_repeated = (counts > 1) | (candidates["settled"] == 1)
    repeated = select_records(candidates, is_repeated & (candidates["node"] != NO_NODE))
    yield from WINDOW_FORMAT.pack(
        repeated | {"settled": 0}, arrays.mix64(repeated["node"]), buckets
    )


def _unpack_sorted_windows(
    messages: Batches,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    records = WINDOW_FORMAT.unpack(messages)
    order = np.lexsort((records["start"], records["node"]))
    return (
        records["node"][order],
        records["start"][order].astype(np.int64),
        records["name"][order],
    )


def _extend_windows(step: int, buckets: BucketLayout, messages: Batches) -> Batches:
    """Merge each window with the one ``step`` words later, if both and all between them repeat."""
    node, start, hashes = _unpack_sorted_windows(messages)
    left_idx = np.flatnonzero(
        (node[:-step] == node[step:]) & (start[:-step] + step == start[step:])
    )
    combined_hashes = arrays.combine_hashes(hashes[left_idx], hashes[left_idx + step])
    candidates = {
        "node": node[left_idx],
        "start": start[left_idx],
        "name": combined_hashes,
    }
    yield from _partition_windows(candidates, buckets)


def _compute_covered_spans(length: int, with_spans: bool, messages: Batches) -> Batches:
    node, start, _ = _unpack_sorted_windows(messages)
    if not len(node):
        return
    group_ids = np.cumsum(np.diff(start, prepend=0) > length)
    run_offsets = arrays.find_run_offsets(node, group_ids)
    endpoints = np.column_stack(
        [start[run_offsets[:-1]], start[run_offsets[1:] - 1] + length]
    ).ravel()
    text_offsets = arrays.find_run_offsets(node[run_offsets[:-1]])
    spans = arrays.to_list_array(endpoints, 2 * text_offsets)
    yield pa.record_batch(
        {
            "node": node[run_offsets[text_offsets[:-1]]],
            "spans": spans if with_spans else pa.nulls(len(spans), spans.type),
            "length": np.full(len(spans), length),
        }
    )


def _remove_spans(
    window: int, texts: pa.Array, repeats: pa.StructArray
) -> pa.StructArray:
    words = Words.of(texts)
    n_words = np.diff(words.bounds)
    copies, spans, length = repeats.flatten()
    is_duplicate = (copies.fill_null(1).to_numpy() > 1) & (n_words >= window)

    endpoint_text_idx = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0)
    )
    endpoints = words.bounds[endpoint_text_idx] + spans.flatten().to_numpy()
    is_removed = np.repeat(is_duplicate, n_words)
    is_removed[
        arrays.concat_ranges(endpoints[::2], endpoints[1::2] - endpoints[::2])
    ] = True

    kept_idx = np.flatnonzero(~is_removed)
    kept_offsets = np.searchsorted(kept_idx, words.bounds)
    byte_offsets = np.append(
        np.column_stack([words.starts, words.stops]), len(words.data)
    )
    kept_words = arrays.to_binary_array(words.data, byte_offsets).take(2 * kept_idx)
    max_repeat_length = window << np.log2(np.maximum(n_words // window, 1)).astype(
        np.int64
    )
    return arrays.to_struct_array(
        n_words=n_words,
        n_removed=n_words - np.diff(kept_offsets),
        kept_text=pc.binary_join(
            arrays.to_list_array(kept_words, kept_offsets), b" "
        ).view(pa.string()),
        repeat_length=np.where(
            is_duplicate, max_repeat_length, length.fill_null(0).to_numpy()
        ),
    )
