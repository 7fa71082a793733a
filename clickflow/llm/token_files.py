"""Write a corpus as bit-packed token shards in document order, and read it back.

The output folder contains ``shards/``, in the `clickflow.llm.bit_packing` format, and a Parquet
``manifest`` table with each shard's sequence number and global token offset.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import task_files
from clickflow.llm.arrays import to_binary_array, find_run_offsets
from clickflow.llm.bit_packing import ShardReader, ShardWriter
from clickflow.llm.frames import (
    Batches,
    split_batches_by_bytes,
    column,
    map_batches,
    checkpoint_and_clean_up,
    text_or_empty,
)
from clickflow.llm.tokenizing import DocumentTokenizer
from clickflow.operators.ordering import with_running_totals
from clickflow.sources.files import qualify_path

TOKENS_PER_SHARD = 1 << 26
TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_ids: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each row and write the tokens to a new ``folder``, ordered by integer document id.

    The texts are range-partitioned by document id in a single shuffle. Each task then streams its
    partition into shards of about ``shard_ids`` tokens, packed at the minimum bit width for the
    vocabulary.

    A null or empty text produces only the end-of-document token, and a document is never split
    across shards. Rows are not deduplicated. Ties on document id are broken by a hash of the text,
    and null ids sort last. Other columns are ignored. Empty input produces an empty manifest.
    """
    folder = task_files.resolve_new_folder(docs.sparkSession, folder)
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("tie")]
    sorted_docs = (
        docs.select(
            column(id_col).cast("bigint").alias("doc_id"),
            text_or_empty(text_col).alias("text"),
        )
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards, folder, tokenizer, tokenizer.id_bits, shard_ids
    )
    shards = checkpoint_and_clean_up(
        map_batches(
            sorted_docs, write_partition, "file string, n_docs bigint, n_ids bigint"
        )
    )
    shard_offsets = with_running_totals(
        shards, [], ["file"], {"count": F.lit(1), "end": F.col("n_ids")}
    )
    shard_offsets.select(
        (F.col("count") - 1).cast("int").alias("shard"),
        *shards.columns,
        (F.col("end") - F.col("n_ids")).alias("start"),
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token shards into one row per document, using one task per shard.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
    ``ids``, a binary column of little-endian uint32 values.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    return map_batches(
        manifest.repartitionById(max(1, manifest.count()), "shard"),
        partial(_read_shards, qualify_path(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_shards(
    folder: str,
    tokenizer: DocumentTokenizer,
    width: int,
    shard_ids: int,
    batches: Batches,
) -> Batches:
    batches = split_batches_by_bytes(batches, "text")
    for first_batch, file_name in zip(
        batches, task_files.generate_attempt_file_names(".tok")
    ):
        with task_files.create(f"{folder}/shards/{file_name}") as file:
            writer = ShardWriter(file, width)
            for batch in itertools.chain([first_batch], batches):
                # Copy the document ids so the buffer they share with the texts can be freed.
                writer.add(
                    pa.concat_arrays([batch["doc_id"]]),
                    *tokenizer.encode(batch["text"]),
                )
                if writer.n_ids >= shard_ids:
                    break
            writer.finish()
        yield pa.record_batch(
            {"file": [file_name], "n_docs": [writer.n_docs], "n_ids": [writer.n_ids]}
        )


def _read_shards(folder: str, manifest: Batches) -> Batches:
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in manifest):
        with task_files.open_file(f"{folder}/shards/{entry['file']}") as file:
            reader = ShardReader(file)
            for start, stop in itertools.pairwise(
                find_run_offsets(reader.bounds[:-1] // TOKENS_PER_READ)
            ):
                bounds = reader.bounds[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            reader.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }
                )
