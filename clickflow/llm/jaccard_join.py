"""Exact Jaccard similarity self-join on word shingles, using size-bounded signature trees.

Each set that could have a match is assigned to one tree, along with other sets that resemble the
same central set (the hub). Each tree is first joined with itself and with its hub, which connects
most of a near-duplicate cluster in time linear in the cluster size. A set then probes another tree
only if the prefix and size filters allow a match that could still change the result.
"""

from enum import Enum, auto
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import byte_view
from clickflow.llm.components import connected_components
from clickflow.llm.frames import (
    Batches,
    join_lookup,
    split_batches_by_bytes,
    column,
    text_digest,
    deduplicate_texts,
    explode_range,
    map_build_probe_groups,
    checkpoint_and_clean_up,
    text_or_empty,
)
from clickflow.llm.shingle_sets import build_reduced_sets
from clickflow.llm.signature_tree import (
    SignatureTree,
    find_candidate_pairs,
    meets_jaccard_threshold,
)
from clickflow.workspace import ScratchTable, generate_unique_name

# Target number of shingles and maximum number of sets per tree.
TREE_SHINGLES = 200_000
TREE_SETS = 200

# Target number of sets per task when salting the join on a prefix shingle.
HOLDERS_PER_TASK = 2_000

SHINGLE_BYTES = 8


class _SearchMode(Enum):
    """Which edges a tree search returns.

    ALL_LINKS returns every edge. CONNECT returns only edges between labels that are not yet
    connected. CONNECT_VISITORS also skips the build-side self-join, assuming it has already run.
    """

    ALL_LINKS = auto()
    CONNECT = auto()
    CONNECT_VISITORS = auto()


def jaccard_components(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Each text becomes a set of shingles of ``shingle_words`` words, with ASCII letters lowercased.
    Two rows match if their Jaccard similarity is at least ``percent`` percent. No match is missed;
    shingles are compared by their 64-bit hashes.

    A text shorter than one shingle counts as a single shingle, and long texts are not truncated.
    Null or blank texts have an empty set and match nothing. Duplicate rows match like any other
    copies. Null ids are ignored, so a component with only null ids has a null ``component_id``. All
    rows and columns are preserved, except that existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    group_col = generate_unique_name("group")
    groups = _group_similar_texts(docs, percent, shingle_words, id_col, text_col)
    lookup = groups.select("digest", F.struct("size", "smallest_id").alias(group_col))
    size = F.col(group_col)["size"]
    smallest_id = F.col(group_col)["smallest_id"]
    component_id = F.when(size > 0, smallest_id).otherwise(column(id_col))
    joined = join_lookup(docs, text_digest(text_or_empty(text_col)), lookup)
    return joined.withColumns({"n_shingles": size, "component_id": component_id}).drop(
        group_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_components` component, unchanged.

    Exactly one row is kept per component, even if several share that id or all ids are null. Rows
    without words match nothing, so they are all kept.
    """
    groups = _group_similar_texts(docs, percent, shingle_words, id_col, text_col)
    duplicates = groups.filter(
        (F.col("size") > 0) & ((F.col("copies") > 1) | ~F.col("leads"))
    )
    is_canonical_col, min_id_col, digest_col = (
        generate_unique_name(name) for name in ("leads", "smallest", "digest")
    )
    lookup = duplicates.select("digest", "leads", "smallest_id").toDF(
        "digest", is_canonical_col, min_id_col
    )
    joined = join_lookup(
        docs.withColumn(digest_col, text_digest(text_or_empty(text_col))),
        F.col(digest_col),
        lookup,
    )
    canonical_rows = joined.filter(
        F.col(is_canonical_col) & column(id_col).eqNullSafe(F.col(min_id_col))
    )
    deduplicated = joined.filter(F.isnull(is_canonical_col)).union(
        canonical_rows.dropDuplicates([digest_col])
    )
    return deduplicated.drop(is_canonical_col, min_id_col, digest_col)


def find_similar_pairs(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``left_id``, ``right_id`` and ``similarity``.

    Each text is identified by the smallest id among its rows, so exact duplicates add no pairs.
    Matching follows the same rules as `jaccard_components`, which is much cheaper when large
    near-duplicate clusters produce many pairs.
    """
    _validate_settings(percent, shingle_words)
    with (
        deduplicate_texts(
            docs, text_col, F.min(column(id_col)).alias("first_id")
        ) as texts,
        ScratchTable(build_reduced_sets(texts, shingle_words, percent), "sets") as sets,
    ):
        members = _assign_trees(sets)[0].withColumn("label", F.col("node"))
        probes = _plan_tree_probes(sets, members, percent)
        edges = checkpoint_and_clean_up(
            _search_trees(sets, members, probes, percent, _SearchMode.ALL_LINKS)
        )
        endpoints = F.least("one", "other").alias("one"), F.greatest(
            "one", "other"
        ).alias("other")
        pairs = checkpoint_and_clean_up(
            edges.select(*endpoints, "similarity").distinct()
        )
        for endpoint_col in ("one", "other"):
            pairs = join_lookup(
                pairs,
                F.col(endpoint_col),
                texts.select("node", F.col("first_id").alias(endpoint_col)),
            )
        ids = F.array_sort(F.array("one", "other"))
        return checkpoint_and_clean_up(
            pairs.select(
                ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
            )
        )


def _validate_settings(percent: int, shingle_words: int) -> None:
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "The percentage must be from 1 to 100, and a shingle needs a word."
        )


def _group_similar_texts(
    docs: DataFrame, percent: int, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Cluster similar texts and return one row per text ``digest``.

    Each row has the text's row count (``copies``), its shingle count (``size``), its component's
    ``smallest_id`` and whether it is the component's canonical text (``leads``).
    """
    _validate_settings(percent, shingle_words)
    with (
        deduplicate_texts(
            docs, text_col, F.min(column(id_col)).alias("first_id")
        ) as texts,
        ScratchTable(build_reduced_sets(texts, shingle_words, percent), "sets") as sets,
    ):
        assignments, hub_probes = _assign_trees(sets)
        members = assignments.withColumn("label", F.col("node"))
        members = _merge_labels(
            members,
            _search_trees(sets, members, hub_probes, percent, _SearchMode.CONNECT),
        )
        probes = _plan_tree_probes(sets, members, percent)
        build_side = members.join(probes.select("home").distinct(), "home", "left_semi")
        members = _merge_labels(
            members,
            _search_trees(
                sets, build_side, probes, percent, _SearchMode.CONNECT_VISITORS
            ),
        )

        text_stats = texts.select("node", "digest", "copies", "first_id")
        text_stats = text_stats.join(sets.select("node", "size"), "node")
        text_stats = checkpoint_and_clean_up(
            text_stats.join(members.select("node", "label"), "node", "left")
        )
        canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "node")).alias(
            "first"
        )
        canonical_texts = checkpoint_and_clean_up(
            text_stats.filter(F.isnotnull("label")).groupBy("label").agg(canonical)
        )
    return join_lookup(text_stats, F.coalesce("label", "node"), canonical_texts).select(
        "digest",
        "copies",
        "size",
        F.coalesce("first.first_id", "first_id").alias("smallest_id"),
        (F.coalesce("first.node", "node") == F.col("node")).alias("leads"),
    )


def _assign_trees(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``home`` tree of each matchable ``node``, and each hub's probes of its trees."""
    weight = F.greatest("size", F.lit(TREE_SHINGLES // TREE_SETS)).alias("weight")
    postings = sets.select("node", "rank", weight, F.explode("prefix").alias("shingle"))
    shingle_hubs = checkpoint_and_clean_up(
        postings.groupBy("shingle").agg(F.max("rank").alias("hub"))
    )
    node_hubs = checkpoint_and_clean_up(
        join_lookup(postings, F.col("shingle"), shingle_hubs)
        .groupBy("node", "weight")
        .agg(F.max("hub").alias("hub"))
    )
    n_trees = F.ceil(F.sum("weight") / TREE_SHINGLES).alias("n_trees")
    hubs = checkpoint_and_clean_up(node_hubs.groupBy("hub").agg(n_trees))
    tree_id = F.xxhash64("hub", F.pmod(F.xxhash64("node"), "n_trees")).alias("home")
    assignments = checkpoint_and_clean_up(
        join_lookup(node_hubs, F.col("hub"), hubs).select("node", tree_id)
    )
    hub_probes = (
        hubs.join(sets.select("node", F.col("rank").alias("hub")), "hub")
        .withColumn("tree", explode_range("n_trees"))
        .select(
            "node",
            F.xxhash64("hub", "tree").alias("home"),
            F.col("node").alias("label"),
        )
    )
    return assignments, hub_probes


def _plan_tree_probes(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return the trees each set must probe so that no edge between different labels is missed.

    Two matching sets have their rarest common shingle in both prefixes, and their overlap is at
    most the number of shingles from that position on in either set. This bounds the size of a match
    by ``reach``. Among the sets sharing a shingle, those with the ``leading`` (top-ranked) label do
    not need to probe, because all the others probe their trees.
    """
    n_remaining = F.col("n_shared") - F.col("position")
    max_match_size = F.floor(n_remaining * (100 + percent) / percent) - F.col("size")
    postings = (
        sets.select("node", "size", "rank", "n_shared", "prefix")
        .join(members, "node")
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .select(
            "shingle",
            "node",
            "size",
            "rank",
            "home",
            "label",
            max_match_size.alias("reach"),
        )
    )
    multi_label_shingles = (
        postings.groupBy("shingle")
        .agg(
            (F.min("label") < F.max("label")).alias("disputed"),
            F.max_by("label", "rank").alias("leading"),
            F.ceil(F.count("*") / HOLDERS_PER_TASK).alias("n_parts"),
        )
        .filter("disputed")
    )
    postings = checkpoint_and_clean_up(
        join_lookup(
            postings, F.col("shingle"), checkpoint_and_clean_up(multi_label_shingles)
        ).filter("disputed")
    )
    tree_stats = postings.groupBy(
        "shingle", "n_parts", F.col("home").alias("tree")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest_reach"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    probe_postings = postings.filter(F.col("label") != F.col("leading"))
    return checkpoint_and_clean_up(
        probe_postings.withColumn("part", F.pmod(F.xxhash64("node"), "n_parts"))
        .join(
            tree_stats.withColumn("part", explode_range("n_parts")), ["shingle", "part"]
        )
        .filter("tree != home AND NOT label <=> only_label")
        .filter("smallest <= reach AND size <= widest_reach")
        .select("node", F.col("tree").alias("home"), "label")
        .distinct()
    )


def _merge_labels(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``members`` so that labels connected by ``edges`` are merged into one."""
    components = connected_components(edges.select("one", "other"))
    label = F.coalesce("component", "label").alias("label")
    return checkpoint_and_clean_up(
        join_lookup(members, F.col("label"), components).select("node", "home", label)
    )


def _search_trees(
    sets: DataFrame,
    members: DataFrame,
    probes: DataFrame,
    percent: int,
    goal: _SearchMode,
) -> DataFrame:
    """Search each tree and return the matches as edges between labels ``one`` and ``other``."""
    tagged_nodes = members.withColumn("resident", F.lit(True)).unionByName(
        probes.withColumn("resident", F.lit(False))
    )
    candidate_sets = sets.filter(F.col("n_shared") > 0).select("node", "size", "shared")
    schema = "one bigint, other bigint, similarity double"
    return map_build_probe_groups(
        tagged_nodes.join(candidate_sets, "node"),
        partial(_find_tree_links, percent, goal),
        schema,
    )


def _find_tree_links(
    percent: int, goal: _SearchMode, residents: pa.RecordBatch, visitors: Batches
) -> Batches:
    """Join the build-side tree (``residents``) with itself and probe-side trees (``visitors``)."""
    build_tree = _build_tree(residents)
    probes = (
        (batch, _build_tree(batch, build_tree.words))
        for batch in split_batches_by_bytes(visitors, "shared")
    )
    self_probes = (
        [] if goal is _SearchMode.CONNECT_VISITORS else [(residents, build_tree)]
    )
    build_labels = residents["label"].to_numpy()
    for batch, probe_tree in chain(self_probes, probes):
        # Both sides are views of one array, so merging labels updates them together.
        labels = np.append(build_labels, batch["label"])
        build_labels = labels[: len(residents)]
        probe_labels = labels[len(residents) :]
        edges = []
        for i, j in find_candidate_pairs(build_tree, probe_tree, percent):
            labels_differ = build_labels[i] != probe_labels[j]
            for a, b in zip(i[labels_differ].tolist(), j[labels_differ].tolist()):
                build_label = build_labels[a]
                probe_label = probe_labels[b]
                if build_label == probe_label:
                    continue
                overlap = len(
                    np.intersect1d(
                        build_tree.sets[a], probe_tree.sets[b], assume_unique=True
                    )
                )
                size_sum = build_tree.sizes[a] + probe_tree.sizes[b]
                if meets_jaccard_threshold(overlap, size_sum, percent):
                    edges.append(
                        (build_label, probe_label, overlap / (size_sum - overlap))
                    )
                    if goal is not _SearchMode.ALL_LINKS:
                        labels[labels == probe_label] = build_label
        if edges:
            yield pa.record_batch(
                list(map(list, zip(*edges))), ["one", "other", "similarity"]
            )


def _build_tree(
    batch: pa.RecordBatch, signature_words: int | None = None
) -> SignatureTree:
    data, offsets = byte_view(batch["shared"])
    sets = np.split(data.view("<u8"), offsets[1:-1] // SHINGLE_BYTES)
    return SignatureTree(sets, batch["size"].to_numpy(), signature_words)
