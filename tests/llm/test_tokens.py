from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm import pieces, task_files
from clickflow.llm.bit_packing import ShardReader, ShardWriter, pack_bits, unpack_bits
from clickflow.llm.token_files import read_token_files, write_token_files
from clickflow.llm.tokenizing import DocumentTokenizer
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import large_scale_plans, session_settings

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", VOCABULARY])
def test_cached_tokenization_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 3000)
    rng = Random(16)
    parts = [
        *" \n\t\r\xa0\u2003\x1c\x85,.'sa1é\u0301Σİ漢😀\0",
        "  ",
        " the",
        "'ll",
        "<|endoftext|>",
    ]
    tokenizer = DocumentTokenizer.load(name, end_id=2)
    for _ in range(8):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
        texts += ["\n\n", "a\n\n<|endoftext|>"]
        ids, bounds = tokenizer.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, bounds[1:-1])
        ] == encode_with_reference_tokenizer(name, 2, texts)


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_little_endian_bitstream(width):
    ids = np.append(
        np.random.default_rng(width).integers(1 << width, size=130), (1 << width) - 1
    )
    packed = pack_bits(ids, width)
    assert len(packed) == 192 * width // 8
    assert int.from_bytes(packed, "little") == sum(
        int(v) << k * width for k, v in enumerate(ids)
    )
    assert unpack_bits(packed, width)[: len(ids)].tolist() == ids.tolist()
    with pytest.raises(ValueError):
        pack_bits(ids + 1, width)


def test_random_access_reads_only_required_blocks_and_detects_corruption():
    ids = np.arange(1000, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 10, block_ids=64)
    writer.add(pa.array([7, None]), ids[:300], np.array([0, 100, 300]))
    writer.add(pa.array([9]), ids[300:], np.array([0, 700]))
    writer.finish()
    # The first block is deliberately corrupted.
    data = b"\xff" + sink.getvalue().to_pybytes()[1:]
    shard = ShardReader(pa.BufferReader(data))
    assert shard.doc_ids.to_pylist() == [7, None, 9]
    assert shard.document(1).tolist() == list(range(100, 300))
    assert shard.ids(959, 1000).tolist() == list(range(959, 1000))
    with pytest.raises(ValueError, match="damaged"):
        shard.document(0)
    with pytest.raises(IndexError):
        shard.ids(999, 1001)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(data[:-1]))


def test_round_trip_is_sorted_by_doc_id_across_shards(spark, tmp_path):
    rng = Random(17)
    output_dir = str(tmp_path / "with space")
    shuffled_ids = rng.sample(range(-50, 650, 7), 100)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 90))) for doc_id in shuffled_ids]
    rows += [(1, None), (2, ""), (3, generate_text(rng, 30_000))]
    rows += [(4, "b"), (4, "b"), (4, "c"), (None, "z")]
    tokenizer = DocumentTokenizer.load(VOCABULARY, end_id=2)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    with large_scale_plans(spark), session_settings(spark, small_batch_conf):
        write_token_files(
            add_conflicting_columns(create_documents_df(spark, rows)),
            output_dir,
            tokenizer,
            shard_ids=300,
        )
    # Partial output from a failed task attempt must be ignored.
    (tmp_path / "with space/shards/00000000-000000-0.tok").write_bytes(b"half a file")
    result = read_token_files(spark, output_dir).orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    assert [row.doc_id for row in result] == [*sorted(doc_ids[:-1]), None]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    assert sort_rows(actual) == sort_rows(
        zip(doc_ids, encode_with_reference_tokenizer(VOCABULARY, 2, texts))
    )
    assert [row.n_tokens for row in result] == [len(ids) for _, ids in actual]
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result[:-1]]),
    ]
    manifest = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert len(manifest) > 8
    assert (
        ShardReader(
            task_files.open_file(f"{output_dir}/shards/{manifest[0].file}")
        ).width
        == 16
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    tokenizer = DocumentTokenizer.load(VOCABULARY, end_id=2)
    write_token_files(create_documents_df(spark, []), output_dir, tokenizer)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), output_dir, tokenizer)
