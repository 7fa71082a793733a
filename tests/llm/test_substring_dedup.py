from collections import Counter
from itertools import islice, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm.arrays import mix64
from clickflow.llm.exchange import BucketLayout, RecordFormat, plan_buckets
from clickflow.llm.substring_dedup import iter_level_lengths, remove_repeated_windows
from clickflow.llm.words import Words
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    relayed_buckets,
    add_conflicting_columns,
    words_of,
)
from tests.support import large_scale_plans

COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text", "repeat_length"]


def brute_force_dedup(rows, window_size):
    tokenized_docs = [words_of(text) for _, text in rows]

    def find_repeat_starts(length):
        ngram_hashes = [
            [hash(tuple(w[k : k + length])) for k in range(len(w) - length + 1)]
            for w in tokenized_docs
        ]
        counts = Counter(h for doc_hashes in ngram_hashes for h in doc_hashes)
        return [
            [k for k, h in enumerate(doc_hashes) if counts[h] > 1]
            for doc_hashes in ngram_hashes
        ]

    repeat_lengths, length = [0] * len(rows), window_size
    while any(starts_by_doc := find_repeat_starts(length)):
        repeat_lengths = [
            length if starts else prev_length
            for starts, prev_length in zip(starts_by_doc, repeat_lengths)
        ]
        length *= 2
    result = []
    for (doc_id, _), words, starts, repeat_length in zip(
        rows, tokenized_docs, find_repeat_starts(window_size), repeat_lengths
    ):
        removed_indices = {k + offset for k in starts for offset in range(window_size)}
        kept_text = " ".join(
            word for k, word in enumerate(words) if k not in removed_indices
        )
        result.append(
            (doc_id, len(words), len(removed_indices), kept_text, repeat_length)
        )
    return sort_rows(result)


def generate_duplicate_substring_rows():
    rng = Random(1)
    window_text, short_text, long_text, duplicate_text = (
        generate_text(rng, n) for n in (35, 34, 160, 80)
    )
    first_half = generate_text(rng, 20)
    second_half = generate_text(rng, 20)
    texts = [
        *[f"{generate_text(rng, 30)} a{k} {window_text} b{k}" for k in range(2)],
        *[f"c{k} {short_text} d{k} {generate_text(rng, 30)}" for k in range(2)],
        window_text.upper(),
        window_text.replace(" ", " \t\x0b\x0c\r\n"),
        window_text.replace(" ", "\xa0", 1),
        f"{generate_text(rng, 20_000)} {long_text}",
        replace_random_words(rng, long_text, 1),
        "x " * 35,
        "y " * 36,
        # Both halves repeat and are adjacent in storage, but belong to different documents.
        first_half,
        second_half,
        f"{first_half} {second_half}",
        *["too short"] * 2,
        *[None, None, "", " \n "],
        "é" * 5000,
    ]
    return [
        *enumerate(texts),
        (90, duplicate_text),
        (90, duplicate_text),
        (None, duplicate_text),
        (0, generate_text(rng, 50)),
    ]


def test_matches_brute_force_on_edge_cases_with_conflicting_columns(spark):
    rows = generate_duplicate_substring_rows()
    result = remove_repeated_windows(
        add_conflicting_columns(create_documents_df(spark, rows), "n_words")
    ).collect()
    assert sort_rows(
        [row[name] for name in COLUMNS] for row in result
    ) == brute_force_dedup(rows, 35)
    assert_conflicting_columns_preserved(result)


def test_matches_brute_force_on_skewed_data_without_broadcasts(spark):
    rng = Random(2)
    rows = [(k, " ".join(rng.choices("abc", k=rng.randrange(30)))) for k in range(400)]
    rows += [(400 + k, f"u{k} {'a hot passage of text ' * 3} v{k}") for k in range(200)]
    with large_scale_plans(spark):
        result = (
            remove_repeated_windows(create_documents_df(spark, rows), 13)
            .select(COLUMNS)
            .collect()
        )
    assert sort_rows(result) == brute_force_dedup(rows, 13)


def test_matches_brute_force_with_relayed_shuffle(spark):
    rows = generate_duplicate_substring_rows()
    with relayed_buckets(spark):
        result = (
            remove_repeated_windows(create_documents_df(spark, rows))
            .select(COLUMNS)
            .collect()
        )
    assert sort_rows(result) == brute_force_dedup(rows, 35)


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_windows(create_documents_df(spark, []), 0)


def test_level_lengths_double_and_include_window_size():
    assert list(islice(iter_level_lengths(35), 5)) == [9, 18, 35, 70, 140]
    assert list(islice(iter_level_lengths(1), 3)) == [1, 2, 4]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "é", "\0", " ", "\n", "b" * 23])).map("".join)
    )
)
def test_word_splitting_and_hashing(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    decoded = [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.stops)
    ]
    assert [decoded[a:b] for a, b in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(decoded, words.hashes())))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 255))),
    st.integers(1, 9),
)
def test_record_packing_round_trip(records, n_buckets):
    record_format = RecordFormat(node="<i8", level="u1")
    node, level = np.array(records, np.int64).reshape(-1, 2).T
    packed = record_format.pack(
        {"node": node, "level": level}, mix64(level), BucketLayout(n_buckets)
    )
    unpacked = record_format.unpack(packed)
    assert sorted(zip(unpacked["node"].tolist(), unpacked["level"].tolist())) == sorted(
        records
    )


@pytest.mark.parametrize("corpus_words", [10**8, 10**10, 10**13])
def test_packed_record_size_is_bounded_regardless_of_corpus_size(spark, corpus_words):
    hashes = mix64(np.arange(300_000))
    records = {"node": np.arange(len(hashes)) // 500, "name": hashes}
    record_format = RecordFormat(node="<i8", name="<u8")
    [batch] = record_format.pack(records, hashes, plan_buckets(spark, corpus_words))
    assert batch.nbytes < 13 * len(hashes)
