"""Find near-duplicate embeddings using an inverted multi-index.

Index cells are partitioned into shards of bounded size, and a large cell spans several shards. A
vector is replicated once to each shard containing cells it probes, where it is compared exactly
with those cells' vectors. Tasks emit only counts and a spanning set of links, never all pairs. The
shards are searched in multiple passes so that the replicas are not all on disk at once.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm import arrays
from clickflow.llm.cell_search import (
    BLOCK_PAIRS,
    SEARCH_RESULT_SCHEMA,
    search_shard,
    to_unit_vectors,
)
from clickflow.llm.components import connected_components
from clickflow.llm.frames import (
    Batches,
    join_lookup,
    column,
    sample_by_hash,
    map_batches,
    map_build_probe_groups,
    checkpoint_and_clean_up,
    total,
)
from clickflow.llm.multi_index import MultiIndex
from clickflow.operators.rows import union_all
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import generate_unique_name

# Number of vector elements in one shard, or in one block of brute-force queries.
SHARD_VALUES = 1 << 19
ROWS_PER_BATCH = 2048

# Approximate number of replicas of each vector shuffled in one pass.
COPIES_PER_PASS = 2


def flag_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.98,
    sample_rows: int = 20_000,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Flag near-duplicates by linking rows whose cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id
    in the connected component) and ``kept`` (whether that is the row's own id). Every link is
    verified in double precision. The index is fitted on at most ``sample_rows`` distinct vectors
    and contains all rows. Enough cells are probed to reach ``target_recall`` for pairs right at the
    threshold, with higher recall for closer pairs; `compute_link_recall` measures actual recall.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Identical vectors, including duplicate rows, are
    always linked. Null ids are ignored, and rows that tie for the smallest id are all kept. All
    input rows and columns are preserved, except that columns with the same names as the added ones
    are overwritten. Empty input gives empty output.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "The threshold and the target recall must be above 0 and at most 1."
        )
    spark = vectors.sparkSession
    key = _vector_fingerprint(column(vector_col))
    distinct_df = checkpoint_and_clean_up(
        vectors.select(key, column(vector_col), column(id_col))
        .toDF("key", "vector", "id")
        .filter(F.isnotnull("key"))
        .groupBy("key")
        .agg(F.first("vector"), F.count("*"), F.min("id"))
        .toDF("key", "vector", "copies", "first_id")
        .withColumn("node", F.monotonically_increasing_id())
    )
    results = [create_small_dataframe(spark, [], SEARCH_RESULT_SCHEMA)]
    dim_counts = distinct_df.groupBy(F.size("vector")).count().filter("count > 1")
    for dim, count in dim_counts.collect():
        same_dim = distinct_df.filter(F.size("vector") == dim)
        sampled = sample_by_hash(
            same_dim, F.xxhash64(F.lit(seed), "key"), sample_rows
        ).toArrow()
        train_vectors = to_unit_vectors(sampled["vector"].combine_chunks())
        index = MultiIndex.fit(train_vectors, count, threshold, target_recall, seed)
        results.append(_find_similar_vectors(same_dim, index))

    links_col = generate_unique_name("links")
    summary = _summarize_links(distinct_df, union_all(*results))
    joined = join_lookup(
        vectors, key, summary.select("key", F.struct("n", "id").alias(links_col))
    )
    component_id = F.coalesce(F.col(links_col)["id"], column(id_col))
    return joined.withColumns(
        {
            "n_links": F.zeroifnull(F.col(links_col)["n"]),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(column(id_col)),
        }
    ).drop(links_col)


def compute_link_recall(
    result: DataFrame,
    is_query: Column,
    threshold: float = 0.95,
    vector_col: str = "embedding",
) -> float:
    """Compute the recall of a `flag_embedding_duplicates` result over the query rows' links.

    The ground truth comes from a brute-force comparison of the queries, in blocks of bounded size,
    with all rows. There are no false positives, so comparing link counts is sufficient. Returns 1
    if the queries have no true links.
    """
    vector = column(vector_col)
    rows = result.filter(F.isnotnull(_vector_fingerprint(vector))).select(
        vector, "n_links", is_query
    )
    rows = rows.toDF("vector", "n_links", "is_query")
    rows = checkpoint_and_clean_up(
        rows.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    )
    queries, true_links = rows.filter("is_query"), 0
    for dim, count in queries.groupBy(F.size("vector")).count().collect():
        same_dim = rows.filter(F.size("vector") == dim)
        n_blocks = math.ceil(count * dim / SHARD_VALUES)
        for block in range(n_blocks):
            block_df = same_dim.filter(
                F.col("is_query") & (F.pmod("draw", F.lit(n_blocks)) == block)
            )
            if query_vecs := block_df.toArrow()["vector"].combine_chunks():
                compare = partial(
                    _count_similar, to_unit_vectors(query_vecs), threshold
                )
                true_links += total(
                    map_batches(same_dim, compare, "n bigint"), "n"
                ) - len(query_vecs)
    return total(queries, "n_links") / true_links if true_links else 1.0


def _vector_fingerprint(vector: Column) -> Column:
    """Return a 128-bit fingerprint of a finite, non-zero vector, or null for any other vector."""
    finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector)), 16, "0") for salt in (1, 2)
    ]
    return F.when(
        finite & F.exists(vector, lambda value: value != 0), F.unhex(F.concat(*hashes))
    )


def _find_similar_vectors(distinct_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Run the similarity search over distinct vectors of the same dimension."""
    spark = distinct_df.sparkSession
    rows = distinct_df.select("node", "copies", "vector")
    schema = f"{rows.schema.toDDL()}, cell int, probes array<int>"
    indexed = checkpoint_and_clean_up(map_batches(rows, partial(_place, index), schema))

    # Safe to collect: there is at most one row per index cell, regardless of the number of vectors.
    cells = (
        indexed.groupBy("cell")
        .agg(F.count("*"), F.sum("copies"), F.min("node"))
        .toArrow()
    )
    cell, n_vectors, n_rows, min_node = (values.to_numpy() for values in cells.columns)
    sizes = np.bincount(
        cell, n_vectors, index.n_grid_cells + len(index.centres)
    ).astype(np.int64)
    shard_rows = max(1, SHARD_VALUES // index.centres.shape[1])
    layout = spark.sparkContext.broadcast(arrays.lengths_to_offsets(sizes))
    n_replicas = total(
        map_batches(
            indexed, partial(_count_shard_assignments, layout, shard_rows), "n long"
        ),
        "n",
    )
    n_waves = math.ceil(n_replicas / (COPIES_PER_PASS * sizes.sum()))
    results = []
    compare = partial(search_shard, index.threshold)
    for wave in range(n_waves):
        route = partial(_route_to_shards, layout, shard_rows, wave, n_waves)
        routed = map_batches(indexed, route, f"{schema}, home bigint, resident boolean")
        results.append(
            checkpoint_and_clean_up(
                map_build_probe_groups(routed, compare, SEARCH_RESULT_SCHEMA)
            )
        )

    ball_cells = np.column_stack([cell, n_rows, min_node])[
        cell >= index.n_grid_cells
    ].tolist()
    ball_cells = create_small_dataframe(
        spark, ball_cells, "cell int, n_rows bigint, other bigint"
    )
    members = indexed.join(F.broadcast(ball_cells), "cell")
    return union_all(
        *results, members.select("node", F.col("n_rows") - F.col("copies"), "other")
    )


def _summarize_links(distinct_df: DataFrame, results: DataFrame) -> DataFrame:
    """Return the link count ``n`` and the component's smallest ``id`` for each linked ``key``."""
    counts = results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = checkpoint_and_clean_up(
        distinct_df.join(counts, "node", "left")
        .join(connected_components(results.select("node", "other")), "node", "left")
        .select(
            "key",
            "first_id",
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n"),
        )
        .filter("n > 0")
    )
    min_ids = checkpoint_and_clean_up(
        linked.groupBy("component").agg(F.min("first_id").alias("id"))
    )
    return join_lookup(linked, F.col("component"), min_ids)


def _split_batches(batches: Batches, rows: int = ROWS_PER_BATCH) -> Batches:
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def _place(index: MultiIndex, batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        cell, probes, offsets = index.place(to_unit_vectors(batch["vector"]))
        batch = batch.append_column("cell", pa.array(cell))
        yield batch.append_column("probes", arrays.to_list_array(probes, offsets))


def _assign_shards(
    layout: np.ndarray, shard_rows: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Pair each row with its primary shard and every shard it probes, flagging the primary."""
    starts, sizes = layout[:-1], np.diff(layout)
    cell = batch["cell"].to_numpy()
    node = batch["node"].to_numpy()
    primary = (
        starts[cell] + arrays.mix64(node).view(np.int64) % sizes[cell]
    ) // shard_rows
    probes = batch["probes"].flatten().to_numpy()
    first = starts[probes] // shard_rows
    last = (starts[probes] + sizes[probes] - 1) // shard_rows
    n_shards = np.where(sizes[probes] > 0, last - first + 1, 0)
    probe_rows = np.repeat(np.arange(len(batch)), batch["probes"].value_lengths())
    pairs = arrays.concat_ranges(first, n_shards) * len(batch) + np.repeat(
        probe_rows, n_shards
    )
    shard, row = np.divmod(
        np.union1d(pairs, primary * len(batch) + np.arange(len(batch))), len(batch)
    )
    return row, shard, shard == primary[row]


def _count_shard_assignments(
    layout: Broadcast, shard_rows: int, batches: Batches
) -> Batches:
    for batch in _split_batches(batches):
        yield pa.record_batch(
            {"n": [len(_assign_shards(layout.value, shard_rows, batch)[0])]}
        )


def _route_to_shards(
    layout: Broadcast, shard_rows: int, wave: int, n_waves: int, batches: Batches
) -> Batches:
    """Replicate each vector to those of its assigned shards that are searched in pass ``wave``."""
    for batch in _split_batches(batches):
        row, shard, is_primary = _assign_shards(layout.value, shard_rows, batch)
        selected = np.flatnonzero(shard % n_waves == wave)
        for idx in np.split(
            selected, range(ROWS_PER_BATCH, len(selected), ROWS_PER_BATCH)
        ):
            replicas = batch.take(row[idx]).append_column(
                "home", pa.array(shard[idx] // n_waves)
            )
            yield replicas.append_column("resident", pa.array(is_primary[idx]))


def _count_similar(queries: np.ndarray, threshold: float, batches: Batches) -> Batches:
    for batch in _split_batches(batches, max(1, BLOCK_PAIRS // len(queries))):
        is_similar = to_unit_vectors(batch["vector"]) @ queries.T >= threshold
        yield pa.record_batch({"n": [np.count_nonzero(is_similar)]})
