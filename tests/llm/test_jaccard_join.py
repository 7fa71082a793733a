import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm import jaccard_join
from clickflow.llm.arrays import mix64
from clickflow.llm.components import connected_components
from clickflow.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from clickflow.llm.signature_tree import SignatureTree, find_candidate_pairs
from clickflow.sources.frames import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    relayed_buckets,
    get_component_min_ids,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, large_scale_plans


def shingles(text, shingle_size=5):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[k : k + shingle_size])
        for k in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def all_links(sets, threshold_pct):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_groups(rows, threshold_pct=75, shingle_size=5):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    return sort_rows(
        zip(
            ids,
            map(len, shingle_sets),
            get_component_min_ids(ids, all_links(shingle_sets, threshold_pct)),
        )
    )


def make_word_sequence(prefix, start, stop):
    return " ".join(f"{prefix}{k}" for k in range(start, stop))


def generate_near_duplicate_rows():
    rng = Random(3)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 15_000)
    common_prefix = generate_text(rng, 40)
    texts = [
        *[replace_random_words(rng, base_text, rng.randrange(9)) for _ in range(120)],
        *[
            f"{common_prefix} {generate_text(rng, rng.randrange(1, 30))}"
            for _ in range(60)
        ],
        *[make_word_sequence("chain", 10 * k, 10 * k + 100) for k in range(12)],
        # Sharing 75 of 100 shingles meets the Jaccard threshold; 74 of 100 does not.
        *[
            make_word_sequence("p", 0, 104),
            make_word_sequence("p", 0, 79),
            make_word_sequence("q", 0, 104),
            make_word_sequence("q", 0, 78),
        ],
        *[long_text, replace_random_words(rng, long_text, 100)],
        *[
            "Two Words",
            "two\twords",
            "two words words",
            "Élan",
            "élan",
            "x " * 5,
            "x " * 500,
        ],
        *[None, None, "", " \n"],
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (900, base_text),
        (900, base_text),
        (None, base_text),
        (None, "no id at all"),
    ]


def test_components_match_brute_force_on_edge_cases_with_conflicting_columns(spark):
    rows = generate_near_duplicate_rows()
    result = jaccard_components(
        add_conflicting_columns(create_documents_df(spark, rows), "component_id")
    ).collect()
    assert sort_rows(
        (r.doc_id, r.n_shingles, r.component_id) for r in result
    ) == brute_force_groups(rows)
    assert_conflicting_columns_preserved(result)


def test_components_match_brute_force_with_multi_stage_shuffle(spark):
    rows = generate_near_duplicate_rows()
    with relayed_buckets(spark):
        result = (
            jaccard_components(create_documents_df(spark, rows)).drop("text").collect()
        )
    assert sort_rows(result) == brute_force_groups(rows)


def generate_overlapping_rows():
    rng = Random(4)
    token_sets = [rng.sample("abcdefghijklmnop", rng.randint(3, 9)) for _ in range(160)]
    return list(enumerate(map(" ".join, token_sets)))


def test_components_match_brute_force_across_small_trees_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", 3)
    monkeypatch.setattr(jaccard_join, "HOLDERS_PER_TASK", 10)
    with large_scale_plans(spark):
        result = (
            jaccard_components(
                create_documents_df(spark, generate_overlapping_rows()), 70, 1
            )
            .drop("text")
            .collect()
        )
    assert sort_rows(result) == brute_force_groups(generate_overlapping_rows(), 70, 1)
    assert 10 < len({row.component_id for row in result}) < 150


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", 7)
    rows = generate_overlapping_rows()
    shingle_sets = [shingles(text, 1) for _, text in rows]
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in all_links(shingle_sets, 60)
    ]
    pairs_df = find_similar_pairs(
        create_documents_df(spark, [*rows, (500, rows[0][1])]), 60, 1
    )
    assert_same_rows([tuple(row) for row in pairs_df.collect()], expected)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c = (make_word_sequence(prefix, 0, 60) for prefix in "abc")
    rows = [(5, a), (2, a + " z"), (2, a + " z"), (None, a), (7, b), (7, b + " z")]
    rows += [(None, c), (None, c), (8, None), (9, None), (10, ""), (11, "alone")]
    docs = add_conflicting_columns(create_documents_df(spark, rows), "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        10,
        11,
        2,
        7,
        8,
        9,
        None,
    ]


def test_keeps_one_row_per_duplicate_group_without_broadcast_joins(spark):
    a, b = (make_word_sequence(prefix, 0, 60) for prefix in "ab")
    rows = [
        (5, a),
        (2, a + " z"),
        *[(k, b) for k in range(10, 20)],
        (8, None),
        (9, "alone"),
    ]
    with large_scale_plans(spark):
        result = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, result)) == [
        (2, a + " z"),
        (8, None),
        (9, "alone"),
        (10, b),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_components(create_documents_df(spark, []), 0)


def test_connected_components_on_long_path_and_star_graphs(spark):
    path_nodes = Random(5).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, k) for k in range(300, 400)],
        (500, 500),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    expected = {k: 0 for k in range(1, 200)} | {k: 300 for k in [*range(301, 400), 999]}
    assert dict(map(tuple, components_df.collect())) == expected


def build_signature_tree(token_sets, n_bitmap_words=None):
    token_hashes = [mix64(np.array(sorted(token_set))) for token_set in token_sets]
    return SignatureTree(
        token_hashes,
        np.array([len(token_set) for token_set in token_sets]),
        n_bitmap_words,
    )


def collect_candidate_pairs(left_tree, right_tree, threshold_pct):
    return [
        pair
        for i, j in find_candidate_pairs(left_tree, right_tree, threshold_pct)
        for pair in zip(i, j)
    ]


TOKEN_SETS = st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=25)


@settings(max_examples=150)
@given(TOKEN_SETS, TOKEN_SETS, st.integers(1, 100))
def test_traversal_has_no_false_negatives_despite_bitmap_collisions(
    left_sets, right_sets, threshold_pct
):
    left_tree = build_signature_tree(left_sets, 1)
    right_sets = right_sets + left_sets[:2]
    self_join_pairs = [
        tuple(sorted(pair))
        for pair in collect_candidate_pairs(left_tree, left_tree, threshold_pct)
    ]
    assert len(self_join_pairs) == len(set(self_join_pairs)) and set(
        self_join_pairs
    ) >= set(all_links(left_sets, threshold_pct))
    cross_tree_pairs = set(
        collect_candidate_pairs(
            left_tree, build_signature_tree(right_sets, 1), threshold_pct
        )
    )
    for (i, a), (j, b) in product(enumerate(left_sets), enumerate(right_sets)):
        assert (i, j) in cross_tree_pairs or 100 * len(a & b) < threshold_pct * len(
            a | b
        )


def test_traversal_prunes_dissimilar_sets():
    tree = build_signature_tree(
        [set(range(100 * k, 100 * k + 130)) for k in range(100)]
    )
    assert collect_candidate_pairs(tree, tree, 75) == []
