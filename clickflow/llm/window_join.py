"""Hash-join document windows to benchmark item windows, avoiding join explosion on boilerplate.

A phrase such as "which of the following is the" can occur in thousands of items and millions of
documents, and a naive join would emit every pair. The same applies to windows that are mostly
placeholders. Each item therefore defers its placeholder-only windows, then its most frequent ones,
then those with the most placeholders, as long as the deferred windows alone cannot meet the match
thresholds. The remaining windows are anchors, and every qualifying alignment must contain one.
Only anchors are joined on hash; deferred windows are then looked up at the positions implied by
those alignments. No qualifying alignment loses a window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import join_lookup, explode_range, checkpoint_and_clean_up

# One window from the verbatim or template form of the text identified by the digest.
WINDOW_SCHEMA = (
    "digest binary, verbatim boolean, n_tokens bigint, start bigint, hash bigint, "
    "slots array<bigint>"
)

# Anchors with the same hash are salted into buckets of about this size.
ANCHORS_PER_PART = 256

CoveragePredicate = Callable[[Column, Column], Column]


def join_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    window_size: int,
    meets_coverage: CoveragePredicate,
    min_plain_words: int,
) -> DataFrame:
    """Join ``doc_windows`` to matching ``item_windows`` rows, returned in the ``entry`` struct.

    Both inputs must be materialized and deduplicated. An alignment qualifies if it satisfies
    ``meets_coverage(covered, n_tokens)`` for its item and has at least ``min_plain_words``
    non-placeholder words (must be 1 or more). Matches from alignments that cannot meet both
    conditions may be omitted.
    """
    entries = item_windows.withColumn(
        "entry", F.struct(*item_windows.drop("hash", "verbatim").columns)
    )
    n_plain = F.size(F.filter("slots", lambda value: value == 0)).alias("n_plain")
    entries = entries.select(_form_key(), "hash", "start", "n_tokens", n_plain, "entry")
    entries = join_lookup(
        entries,
        F.col("form"),
        _find_boilerplate_tokens(entries, window_size, meets_coverage, min_plain_words),
    )
    non_boilerplate_tokens = F.array_except(_entry_tokens(), "stock")
    is_anchor = (F.col("n_plain") > 0) & (
        F.isnull("stock") | (F.size(non_boilerplate_tokens) > 0)
    )
    anchor_matches = _join_anchors(doc_windows, entries.filter(is_anchor))
    expected_windows = _locate_expected_windows(
        anchor_matches, entries.filter(~is_anchor)
    )
    return anchor_matches.unionByName(
        doc_windows.join(expected_windows, ["digest", "start", "hash"])
    )


def _form_key() -> Column:
    """Build a join key identifying an entry's item and form (verbatim or template)."""
    return F.xxhash64("entry.digest", "verbatim").alias("form")


def _entry_tokens() -> Column:
    """Return the ``position`` and ``plain`` (non-placeholder) flag of each token in an entry."""
    return F.transform(
        "entry.slots",
        lambda value, i: F.struct(
            (F.col("entry.start") + i).alias("position"), (value == 0).alias("plain")
        ),
    )


def _find_boilerplate_tokens(
    entries: DataFrame,
    window_size: int,
    meets_coverage: CoveragePredicate,
    min_plain_words: int,
) -> DataFrame:
    """Return the boilerplate tokens (``stock``) to defer for each ``form`` with common windows.

    Placeholder-only windows are always deferred. Their tokens are counted rather than listed to
    keep the array small; double-counting a token only results in more anchors.
    """

    def merge_if_below_threshold(acc: Column, tokens: Column) -> Column:
        merged = F.array_union(acc, tokens)
        has_coverage = meets_coverage(
            F.size(merged) + F.col("n_bare"), F.col("n_tokens")
        )
        has_enough_words = (
            F.size(F.filter(merged, lambda token: token["plain"])) >= min_plain_words
        )
        return F.when(has_coverage & has_enough_words, acc).otherwise(merged)

    shared_hashes = checkpoint_and_clean_up(
        entries.groupBy("hash").count().filter("count > 1")
    )
    is_placeholder_only = F.col("n_plain") == 0
    n_slots = window_size - F.col("n_plain")
    sortable_window = F.when(
        ~is_placeholder_only, F.struct(F.zeroifnull("count"), n_slots, "tokens")
    )
    windows_by_frequency = F.sort_array(F.collect_list(sortable_window), asc=False)[
        "tokens"
    ]
    placeholder_positions = F.array_distinct(
        F.flatten(F.collect_list(F.when(is_placeholder_only, F.col("tokens.position"))))
    )
    empty_tokens = F.array().cast("array<struct<position: bigint, plain: boolean>>")
    return checkpoint_and_clean_up(
        join_lookup(entries, F.col("hash"), shared_hashes)
        .filter(F.isnotnull("count") | (2 * n_slots > window_size))
        .withColumn("tokens", _entry_tokens())
        .groupBy("form", "n_tokens")
        .agg(
            windows_by_frequency.alias("windows"),
            F.size(placeholder_positions).alias("n_bare"),
        )
        .select(
            "form",
            F.aggregate("windows", empty_tokens, merge_if_below_threshold).alias(
                "stock"
            ),
        )
    )


def _join_anchors(doc_windows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join on a salted hash so hot keys on either side cannot overload a single task or array."""
    n_buckets = F.ceil(F.count("*") / ANCHORS_PER_PART).alias("n_parts")
    bucket_counts = checkpoint_and_clean_up(anchors.groupBy("hash").agg(n_buckets))
    salted_key = F.xxhash64("hash", "part")
    anchor_index = checkpoint_and_clean_up(
        join_lookup(anchors, F.col("hash"), bucket_counts)
        .withColumn("part", F.pmod(F.xxhash64("form", "start"), "n_parts"))
        .groupBy(salted_key.alias("key"))
        .agg(F.collect_list("entry").alias("entries"))
    )
    probes = join_lookup(doc_windows, F.col("hash"), bucket_counts).withColumn(
        "part", explode_range("n_parts")
    )
    return join_lookup(probes, salted_key, anchor_index).select(
        *doc_windows.columns, F.explode("entries").alias("entry")
    )


def _locate_expected_windows(
    anchor_matches: DataFrame, deferred_entries: DataFrame
) -> DataFrame:
    """Compute each deferred ``entry``'s expected document position for each anchored alignment."""
    windows = F.collect_list(F.struct("hash", "entry")).alias("windows")
    windows_by_form = checkpoint_and_clean_up(
        deferred_entries.groupBy("form").agg(windows)
    )
    offset = (F.col("start") - F.col("entry.start")).alias("offset")
    start = (F.col("offset") + F.col("entry.start")).alias("start")
    alignments = anchor_matches.select("digest", _form_key(), offset).distinct()
    return (
        join_lookup(alignments, F.col("form"), windows_by_form)
        .select("digest", "offset", F.inline("windows"))
        .select("digest", start, "hash", "entry")
    )
