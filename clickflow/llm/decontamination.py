"""Detect benchmark contamination in a corpus, even where numbers, names or units were changed.

Items and documents are normalized to a template form with typed placeholders, then hash-joined on
sliding token windows. Windows that match at the same offset form an alignment. It is accepted if it
covers enough of the item and fills the slots consistently: for example, every "Tom" in the item
must map to the same name in the document. The verbatim form is joined as well, because a change of
case prevents names from being detected.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm import arrays
from clickflow.llm.frames import (
    Batches,
    join_lookup,
    split_batches_by_bytes,
    column,
    text_digest,
    map_batches,
    checkpoint_and_clean_up,
    text_or_empty,
)
from clickflow.llm.templates import build_forms
from clickflow.llm.window_join import WINDOW_SCHEMA, join_windows
from clickflow.llm.words import compute_sliding_hashes
from clickflow.workspace import generate_unique_name

# A Bloom filter of the benchmark's windows (at most 16 MiB) prunes the corpus before the shuffle.
FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 27
FILTER_SHIFTS = (0, 32)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for accepting an alignment as a match.

    Its windows of ``window`` tokens must cover ``enough_tokens`` tokens of the item, or the
    fraction ``enough_share`` of it. At least `min_plain` covered tokens must be non-placeholders,
    so that unrelated lists of numbers do not match. Items shorter than one window never match.
    Consistency is 1 if slot values map one-to-one between the item and the document, and decreases
    with each value that maps to more than one.
    """

    window: int = 6
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_consistency: float = 0.9

    @property
    def min_plain(self) -> int:
        """The minimum number of non-placeholder tokens in an alignment: half a window."""
        return (self.window + 1) // 2

    def is_enough(self, covered: Column, n_tokens: Column) -> Column:
        """Check whether ``covered`` out of an item's ``n_tokens`` meets a coverage threshold."""
        return (covered >= self.enough_tokens) | (
            covered / n_tokens >= self.enough_share
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, the count of distinct matching items, and the best match.

    The best match is described by ``item_id``, ``item_share`` (the fraction of the item covered)
    and ``match_kind``, "verbatim" or "template". For a clean row these are null and ``n_items`` is
    0. Ties are broken by preferring a verbatim match, then the smallest item id.

    Null and empty texts never match, on either side, and long texts are not truncated. Items are
    deduplicated by text, keeping the smallest id. An empty benchmark leaves all rows clean. All
    input rows, including duplicates, and columns are preserved, except that columns with the same
    names as the added ones are overwritten.
    """
    matches = _find_contaminated_texts(
        docs, benchmark, rule, text_col, item_id_col, item_text_col
    )
    flagged = join_lookup(docs, text_digest(text_or_empty(text_col)), matches)
    return flagged.withColumns(
        {"contaminated": F.isnotnull("n_items"), "n_items": F.zeroifnull("n_items")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    matches = _find_contaminated_texts(
        docs, benchmark, rule, text_col, item_id_col, item_text_col
    )
    match_col = generate_unique_name("leak")
    lookup = matches.select("digest", F.col("n_items").alias(match_col))
    return (
        join_lookup(docs, text_digest(text_or_empty(text_col)), lookup)
        .filter(F.isnull(match_col))
        .drop(match_col)
    )


def _find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    text_col: str,
    item_id_col: str,
    item_text_col: str,
) -> DataFrame:
    """Return a checkpointed DataFrame with one row per contaminated text ``digest``."""
    item_windows = _build_benchmark_windows(
        benchmark, rule.window, item_id_col, item_text_col
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_windows))
    texts = docs.select(
        text_digest(text_or_empty(text_col)), text_or_empty(text_col)
    ).toDF("digest", "text")
    doc_windows = map_batches(
        texts, partial(_generate_windows, rule.window, bloom), WINDOW_SCHEMA
    )
    # Exact duplicates have identical windows, so deduplicate to align them only once.
    candidates = checkpoint_and_clean_up(doc_windows.distinct())
    matches = join_windows(
        candidates, item_windows, rule.window, rule.is_enough, rule.min_plain
    )
    accepted = _alignments(matches).filter(
        rule.is_enough(F.col("covered"), F.col("n_tokens"))
        & (F.col("n_plain") >= rule.min_plain)
        & (F.col("consistency") >= rule.min_consistency)
    )
    sort_key = F.struct(
        (-F.col("share")).alias("gap"), (~F.col("verbatim")).alias("changed"), "id"
    )
    summary = accepted.groupBy("digest").agg(F.count_distinct("item"), F.min(sort_key))
    return checkpoint_and_clean_up(
        summary.toDF("digest", "n_items", "best").select(
            "digest",
            "n_items",
            F.col("best.id").alias("item_id"),
            (-F.col("best.gap")).alias("item_share"),
            F.when(F.col("best.changed"), "template")
            .otherwise("verbatim")
            .alias("match_kind"),
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, id_col: str, text_col: str
) -> DataFrame:
    """Build and checkpoint the windows of each distinct item, tagged with its smallest ``id``."""
    items = (
        benchmark.groupBy(text_or_empty(text_col))
        .agg(F.min(column(id_col)))
        .toDF("text", "id")
    )
    items = items.withColumn("digest", text_digest(F.col("text")))
    windows = map_batches(
        items.drop("id"), partial(_generate_windows, window, None), WINDOW_SCHEMA
    )
    return checkpoint_and_clean_up(windows.join(items.drop("text"), "digest"))


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    target_words = windows.count() * FILTER_BITS_PER_WINDOW // 64
    n_bits = min(64 << target_words.bit_length(), MAX_FILTER_BITS)
    bits = [
        F.shiftright("hash", shift).bitwiseAND(n_bits - 1) for shift in FILTER_SHIFTS
    ]
    nonzero_words = (
        windows.select(F.explode(F.array(*bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS ones"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["ones"].to_numpy()
    return bitset


def _generate_windows(
    window: int, bloom: Broadcast | None, batches: Batches
) -> Batches:
    """Yield the verbatim and template windows of each text, filtered by ``bloom`` if given."""
    for batch in split_batches_by_bytes(batches, "text"):
        for verbatim, form in zip((True, False), build_forms(batch["text"])):
            hashes = (
                compute_sliding_hashes(form.symbols, window).view(np.int64) + verbatim
            )
            pos = (
                np.arange(len(hashes))
                if bloom is None
                else _probe_bloom_filter(hashes, bloom.value)
            )
            text_idx = np.searchsorted(form.bounds, pos, "right") - 1
            slots = form.slots.view(np.int64)[pos[:, None] + np.arange(window)]
            is_valid = pos + window <= form.bounds[text_idx + 1]
            # A match needs a non-placeholder token, so avoid shuffling purely numeric tables.
            is_valid &= np.isin(text_idx, text_idx[is_valid & ~slots.all(axis=1)])
            pos = pos[is_valid]
            text_idx = text_idx[is_valid]
            slots = slots[is_valid]
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(text_idx),
                    "verbatim": np.full(len(pos), verbatim),
                    "n_tokens": np.diff(form.bounds)[text_idx],
                    "start": pos - form.bounds[text_idx],
                    "hash": hashes[pos],
                    "slots": arrays.to_list_array(
                        slots.ravel(), np.arange(len(pos) + 1) * window
                    ),
                }
            )


def _probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    indices = np.arange(len(hashes))
    for shift in FILTER_SHIFTS:
        bit = (hashes >> shift) & (64 * len(bitset) - 1)
        hits = np.flatnonzero((bitset[bit >> 6] >> (bit & 63)) & 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _alignments(matches: DataFrame) -> DataFrame:
    """Compute the ``covered`` token count, item ``share`` and ``consistency`` of each alignment.

    ``n_plain`` is the number of covered tokens that are not placeholders.
    """
    tokens = matches.select(
        "digest",
        "verbatim",
        F.col("entry.digest").alias("item"),
        "entry.id",
        "entry.n_tokens",
        (F.col("start") - F.col("entry.start")).alias("offset"),
        F.inline(
            F.transform(
                "entry.slots",
                lambda value, k: F.struct(
                    (F.col("entry.start") + k).alias("position"),
                    value.alias("asked"),
                    F.col("slots")[k].alias("given"),
                ),
            )
        ),
    ).distinct()

    def count_distinct(*cols: str) -> Column:
        return F.size(F.collect_set(F.when(F.col("asked") != 0, F.struct(*cols))))

    consistency = F.try_divide(
        F.least(count_distinct("asked"), count_distinct("given")),
        count_distinct("asked", "given"),
    )
    return tokens.groupBy("digest", "verbatim", "item", "id", "n_tokens", "offset").agg(
        F.count("*").alias("covered"),
        F.count_if(F.col("asked") == 0).alias("n_plain"),
        (F.count("*") / F.col("n_tokens")).alias("share"),
        F.coalesce(consistency, F.lit(1.0)).alias("consistency"),
    )
