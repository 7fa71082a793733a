"""Pack documents into training sequences, ordered along a space-filling curve."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import to_binary_array, to_struct_array
from clickflow.llm.frames import column, text_or_empty, with_udf_fields
from clickflow.llm.hilbert import KEY_BITS, compute_document_keys
from clickflow.llm.tokenizing import DocumentTokenizer
from clickflow.operators.ordering import with_running_totals
from clickflow.workspace import ScratchTable

ID_BYTES = 4


def pack_along_curve(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_length: int = 2048,
    dims: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into pieces that fill sequences, keeping similar documents adjacent.

    Each document is tokenized once, and its hashed token counts are projected to ``dims``
    dimensions. Documents are range-sorted by the Hilbert key of that point, and the concatenated
    token stream is split every ``sequence_length`` tokens, so only the last sequence needs padding.
    The sort shuffles only keys and lengths; token ids are shuffled once, to join their positions.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset``
    (token offset in the sequence) and ``curve_key``.

    A null or empty text encodes to just the end-of-document token, and a long text can span any
    number of sequences. Ties are broken by id, nulls first, which spreads a large group of
    duplicates across sort tasks. Duplicate rows are all packed. Other columns are ignored, and
    empty input produces empty output.
    """
    if sequence_length < 1 or not 1 <= dims <= KEY_BITS:
        raise ValueError(
            f"Sequences need a positive length, and the curve 1 to {KEY_BITS} axes."
        )
    rows = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    schema = "ids binary, doc_tokens bigint, curve_key bigint"
    encoded = with_udf_fields(
        rows, partial(_encode, tokenizer, dims, seed), schema, F.col("text")
    )
    numbered = encoded.withColumns(
        {"tie": F.crc32("ids"), "row": F.monotonically_increasing_id()}
    )
    materialized = ScratchTable(numbered.drop("text"), "tokens").rows

    order_cols = ["curve_key", "doc_id", "tie", "row"]
    end_offsets = with_running_totals(
        materialized.drop("ids"), [], order_cols, {"end": F.col("doc_tokens")}
    )
    return _split_at_sequence_boundaries(
        materialized.join(end_offsets.select("row", "end").hint("merge"), "row"),
        sequence_length,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id``, returning ``n_tokens`` and padded ``ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.rpad(concatenated, sequence_length * ID_BYTES, padding).alias("ids"),
    )


def _encode(
    tokenizer: DocumentTokenizer, dims: int, seed: int, texts: pa.Array
) -> pa.StructArray:
    ids, offsets = tokenizer.encode(texts)
    keys = compute_document_keys(ids, offsets, dims, seed)
    return to_struct_array(
        ids=to_binary_array(ids, offsets), doc_tokens=np.diff(offsets), curve_key=keys
    )


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    """Split each document into one piece per sequence it spans, given its global ``end`` offset."""
    doc_end = F.col("end")
    size = F.lit(sequence_length)
    doc_start = doc_end - F.col("doc_tokens")
    sequence_ids = F.sequence(
        F.call_function("div", doc_start, size),
        F.call_function("div", doc_end - 1, size),
    )
    sequence_start = F.col("sequence_id") * size
    piece_start = F.greatest(doc_start, sequence_start)
    offset_in_doc = piece_start - doc_start
    length = F.least(doc_end, sequence_start + size) - piece_start
    ids = F.col("ids").substr(
        (offset_in_doc * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return docs.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "curve_key",
    )
