import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import embedding_dedup
from clickflow.llm.arrays import parent_indices
from clickflow.llm.embedding_dedup import flag_embedding_duplicates, compute_link_recall
from clickflow.llm.multi_index import MultiIndex, iter_nearest_cells, normalize_rows
from clickflow.sources.frames import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sort_rows,
    get_component_min_ids,
    add_conflicting_columns,
)
from tests.support import large_scale_plans


def table(spark, rows, element_type="float"):
    return create_small_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def rotate_vectors(unit_vectors, cosines, rng):
    """Return random vectors with the given cosine similarities to ``unit_vectors``."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def generate_clustered_vectors(n_base, dims):
    """Generate pairs above and below the threshold, plus two adjacent clusters with outliers."""
    rng = np.random.default_rng(6)
    base = normalize_rows(rng.normal(size=(n_base, dims)))
    neighbors = rotate_vectors(base[:300], rng.uniform(0.94, 0.97, 300), rng)
    clusters = np.repeat([base[0], neighbors[0]], 150, axis=0)
    clusters = rotate_vectors(clusters, 1 - rng.exponential(0.02, 300), rng)
    return np.vstack([base, neighbors, clusters, base[:5], base[:5] * 2]).astype(
        np.float32
    )


def brute_force_similarity(vectors):
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    np.fill_diagonal(is_similar, False)
    return is_similar


def test_recall_is_high_and_reported_correctly_with_no_false_positives(spark):
    vectors = generate_clustered_vectors(3000, 64)
    result = flag_embedding_duplicates(table(spark, enumerate(vectors.tolist())))
    actual_counts = np.array(
        [row.n_links for row in result.orderBy("vec_id").collect()]
    )
    expected_counts = brute_force_similarity(vectors).sum(axis=1)
    assert (actual_counts <= expected_counts).all()
    assert actual_counts[expected_counts == 1].mean() > 0.95
    recall = compute_link_recall(result, F.col("vec_id") % 50 == 0)
    assert (
        recall == pytest.approx(actual_counts[::50].sum() / expected_counts[::50].sum())
        and recall > 0.95
    )


def test_counts_are_exact_across_small_shards_when_every_cell_is_probed(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SHARD_VALUES", 16 * 40)
    monkeypatch.setattr("clickflow.llm.multi_index._gap_needed", lambda *_: math.inf)
    vectors = generate_clustered_vectors(300, 16)
    with large_scale_plans(spark):
        result = flag_embedding_duplicates(
            table(spark, enumerate(vectors.tolist()))
        ).collect()
    is_similar = brute_force_similarity(vectors)
    ids = range(len(vectors))
    component_ids = get_component_min_ids(ids, np.argwhere(is_similar).tolist())
    expected = [
        (k, int(is_similar[k].sum()), component_ids[k], component_ids[k] == k)
        for k in ids
    ]
    assert (
        sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in result)
        == expected
    )


def test_handles_edge_cases_with_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
    ]
    rows += [
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
        (23, [1.0]),
        (24, [3.0]),
        (25, [-1.0]),
    ]
    result = flag_embedding_duplicates(
        add_conflicting_columns(table(spark, rows, "double"), "kept")
    ).collect()
    expected = [(k, 0, k, True) for k in [*range(12), 22, 25]] + [(20, 3, 20, True)] * 2
    expected += [
        (None, 3, 20, False),
        (21, 3, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    actual = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in result]
    assert sort_rows(actual) == sort_rows(expected)
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert flag_embedding_duplicates(table(spark, [])).collect() == []


def test_traversal_yields_cells_in_distance_order():
    rng = np.random.default_rng(7)
    codebooks = rng.normal(size=(5, 3)), rng.normal(size=(7, 2))
    queries = rng.normal(size=(9, 5))
    centroids = np.array(
        [[*first, *second] for first in codebooks[0] for second in codebooks[1]]
    )
    squared_distances = ((queries[:, None] - centroids) ** 2).sum(axis=2)
    cells, gaps = map(np.column_stack, zip(*iter_nearest_cells(codebooks, queries)))
    assert (cells == squared_distances.argsort()).all()
    assert gaps == pytest.approx(
        np.sort(squared_distances) - squared_distances.min(axis=1, keepdims=True)
    )


@pytest.mark.parametrize("target", [0.8, 0.98])
def test_held_out_pairs_at_threshold_reach_target_recall_with_few_probes(target):
    rng = np.random.default_rng(8)
    train_vectors, queries = np.split(normalize_rows(rng.normal(size=(8000, 64))), 2)
    index = MultiIndex.fit(train_vectors, 500_000, 0.95, target, 0)
    assignments = [
        index.place(vectors)
        for vectors in (queries, rotate_vectors(queries, np.full(4000, 0.95), rng))
    ]
    is_recalled = np.zeros(4000, bool)
    for (_, probes, offsets), (neighbor_cells, _, _) in zip(
        assignments, assignments[::-1]
    ):
        is_recalled[
            parent_indices(offsets)[probes == neighbor_cells[parent_indices(offsets)]]
        ] = True
    assert is_recalled.mean() == pytest.approx(target, abs=(1 - target) / 2)
    assert len(probes) / 4000 < index.n_grid_cells / 100
