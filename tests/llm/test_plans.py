"""End-to-end tests of the corpus plans against SQL or pure Python reference implementations."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from clickflow.llm import plans, plans_sql
from tests.llm.support import encode_with_reference_tokenizer
from tests.llm.test_secret_scan import find_baseline_spans
from tests.support import assert_matches_sql, collect_sorted_rows, query_sorted_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(query_sorted_rows("SELECT doc_id, text FROM documents", sample_dir))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.repeated_passage_removal, plans_sql.WORDS_OUTSIDE_REPEATS),
        (plans.near_duplicate_groups, plans_sql.SHINGLE_COMPONENTS),
        (plans.warc_round_trip, plans_sql.ARCHIVED_RECORDS),
    ],
    ids=["repeats", "components", "records"],
)
def test_plans_match_reference_sql(spark, sample_dir, plan, sql):
    assert_matches_sql(plan(spark, sample_dir), sql, sample_dir)


def test_token_files_match_reference_token_ids_in_order(spark, sample_dir, texts):
    token_ids = encode_with_reference_tokenizer("word_bpe_49k.json", 2, texts.values())
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(zip(texts, offsets, map(len, token_ids), map(checksum, token_ids)))
    assert (
        collect_sorted_rows(plans.token_file_round_trip(spark, sample_dir)) == expected
    )


def test_packed_pieces_cover_all_tokens_with_minimum_sequence_count(
    spark, sample_dir, texts
):
    token_ids_by_doc = dict(
        zip(
            texts,
            encode_with_reference_tokenizer("byte_bpe_50k.json", 1, texts.values()),
        )
    )
    pieces = plans.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        expected = checksum(token_ids[piece.start : piece.start + piece.length]), len(
            token_ids
        )
        assert (piece.ids_crc32, piece.doc_tokens) == expected
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert max(piece.sequence_id for piece in pieces) == (n_tokens - 1) // 2048


def test_secret_digests_match_baseline_rules(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_baseline_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert (
        collect_sorted_rows(plans.secret_spans(spark, sample_dir).drop("spans"))
        == expected
    )


@pytest.mark.parametrize(
    "plan, ids",
    [
        (plans.benchmark_contamination, "SELECT doc_id FROM documents"),
        (plans.quality_scores, "SELECT doc_id FROM documents"),
        (plans.embedding_groups, "SELECT vec_id FROM embeddings"),
    ],
    ids=["contamination", "quality", "embeddings"],
)
def test_plans_return_one_row_per_input_row(spark, sample_dir, plan, ids):
    rows = sorted(plan(spark, sample_dir).collect())
    assert [row[:1] for row in rows] == query_sorted_rows(ids, sample_dir)
    if plan is plans.quality_scores:
        assert all(
            row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
        )
