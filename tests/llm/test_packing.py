from itertools import groupby, product
from random import Random

import numpy as np
import pytest

from clickflow.llm.hilbert import hilbert_keys
from clickflow.llm.packing import assemble_sequences, pack_along_curve
from clickflow.llm.plans import get_training_tokenizer
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import large_scale_plans


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("dims, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dims, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_once_without_gaps_on_edge_cases(spark):
    rng = Random(18)
    rows = [(k, generate_text(rng, rng.randint(1, 80))) for k in range(60)]
    rows += [(100 + k, "one of many copies") for k in range(40)]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(rng, 5000)),
        rows[0],
        (None, "no id"),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "ids")
    with large_scale_plans(spark):
        packed_df = pack_along_curve(docs_df, get_training_tokenizer(), 128)
        pieces = packed_df.orderBy("sequence_id", "offset").collect()

    token_stream, reconstructed = [], []
    for piece in pieces:
        assert divmod(len(token_stream), 128) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(unpack_token_ids(piece)) <= 128 - piece.offset
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpack_token_ids(piece))
        token_stream += unpack_token_ids(piece)
    doc_ids, texts = zip(*rows)
    expected = encode_with_reference_tokenizer("byte_bpe_50k.json", 1, texts)
    assert sort_rows(reconstructed) == sort_rows(
        zip(doc_ids, map(len, expected), expected)
    )
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )

    sequences = assemble_sequences(packed_df, 7, 128).orderBy("sequence_id").collect()
    assert [i for row in sequences for i in unpack_token_ids(row)] == token_stream + [
        7
    ] * (-len(token_stream) % 128)


def test_packing_clusters_by_topic_regardless_of_input_order_and_partitioning(spark):
    rng = Random(19)
    topics = [
        "cat dog horse cow sheep",
        "red green blue pink grey",
        "one two three four five",
    ]
    rows = [(k, " ".join(rng.choices(topics[k % 3].split(), k=80))) for k in range(150)]

    def get_packing_order(docs_df):
        first_pieces_df = pack_along_curve(docs_df, get_training_tokenizer()).filter(
            "start = 0"
        )
        return [
            row.doc_id
            for row in first_pieces_df.orderBy("sequence_id", "offset").collect()
        ]

    order = get_packing_order(create_documents_df(spark, rows))
    assert len(list(groupby(doc_id % 3 for doc_id in order))) < 15
    assert order == get_packing_order(
        create_documents_df(spark, rows[::-1]).repartition(5)
    )


def test_empty_input(spark):
    assert (
        pack_along_curve(
            create_documents_df(spark, []), get_training_tokenizer()
        ).collect()
        == []
    )
