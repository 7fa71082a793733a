"""Shuffle billions of small records, such as one per word, as compressed columnar messages.

A Spark row per record would take several times the size of its data. Instead, each task packs all
of its records for a bucket into a single message, at about ten bytes per record.

The bucket count grows with the corpus, so messages would eventually hold only one record each.
Large bucket counts therefore use a two-stage shuffle, where each stage has the square root of the
total fan-out: a task sends one message per bucket group, and a relay task in that group merges the
messages and repartitions their records by bucket.
"""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.arrays import find_run_offsets
from clickflow.llm.frames import Batches, map_batches, get_shuffle_partitions

Records = dict[str, np.ndarray]

MESSAGE_SCHEMA = "bucket int, n_records bigint, payload binary"

# A task holds an entire bucket in memory, at about 60 bytes per record.
MOST_BUCKET_RECORDS = 2_000_000

# The shuffle is all-to-all, and a message needs this many records to justify the packing overhead.
MESSAGE_RECORDS = 1_000

# Above this bucket count, messages are routed through relay tasks.
MOST_DIRECT_BUCKETS = 4_096


class BucketLayout(NamedTuple):
    """A layout of ``groups`` groups of ``group_size`` adjacent buckets. Size 1 needs no relay."""

    groups: int
    group_size: int = 1

    @property
    def total(self) -> int:
        """The total number of buckets."""
        return self.groups * self.group_size


def plan_buckets(spark: SparkSession, n_records: int) -> BucketLayout:
    """Choose a layout with enough buckets for each one to fit in a task's memory.

    Uses as many of the shuffle partitions as it can while keeping messages large enough to pack.
    """
    parallelism = min(
        get_shuffle_partitions(spark), math.isqrt(n_records // MESSAGE_RECORDS)
    )
    n_buckets = max(1, parallelism, math.ceil(n_records / MOST_BUCKET_RECORDS))
    group_size = math.isqrt(n_buckets) if n_buckets > MOST_DIRECT_BUCKETS else 1
    return BucketLayout(math.ceil(n_buckets / group_size), group_size)


def select_records(records: Records, indexer: np.ndarray) -> Records:
    """Return the records selected by a boolean mask or an index array."""
    return {name: values[indexer] for name, values in records.items()}


class RecordFormat:
    """Wire format for named integer columns. The first is delta-encoded, so it should be sorted."""

    def __init__(self, **dtypes: str):
        self._dtypes = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self._first = next(iter(dtypes))

    def pack(
        self, records: Mapping, hashes: np.ndarray, layout: BucketLayout
    ) -> Batches:
        """Hash-partition records into buckets and encode them as messages. Scalars are repeated."""
        bucket = (hashes >> 32) * np.uint64(layout.total) >> 32
        bucket = bucket.astype(np.min_scalar_type(layout.total))
        if layout.group_size == 1:
            return self._messages(records, bucket)
        offset = bucket % layout.group_size
        return self._relayed()._messages(
            {**records, "in_group": offset}, bucket - offset
        )

    def deliver(
        self,
        messages_df: DataFrame,
        layout: BucketLayout,
        func: Callable[[Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed messages into one partition per bucket and apply ``func`` to each."""
        if layout.group_size > 1:
            # Choose the relay by source partition ID, so a retried task routes records identically.
            relay_id = F.col("bucket") + F.spark_partition_id() % layout.group_size
            routed_df = messages_df.select("bucket", "payload", relay_id.alias("relay"))
            routed_df = routed_df.repartitionById(layout.total, "relay")
            messages_df = map_batches(routed_df, self._relay, MESSAGE_SCHEMA)
        partitioned_df = messages_df.select("bucket", "payload").repartitionById(
            layout.total, "bucket"
        )
        return map_batches(partitioned_df, func, schema)

    def unpack(self, messages: Batches) -> Records:
        """Decode ``messages`` and concatenate their records."""
        decompressor = zstandard.ZstdDecompressor()
        record_bytes = sum(dtype.itemsize for dtype in self._dtypes.values())
        chunks = {name: [np.zeros(0, dtype)] for name, dtype in self._dtypes.items()}
        for batch in messages:
            for payload in batch["payload"]:
                decompressed = decompressor.decompress(payload.as_buffer())
                byte_planes = np.frombuffer(decompressed, np.uint8).reshape(
                    record_bytes, -1
                )
                for name, dtype in self._dtypes.items():
                    values = byte_planes[: dtype.itemsize].T.ravel().view(dtype)
                    chunks[name].append(
                        values.cumsum() if name == self._first else values.copy()
                    )
                    byte_planes = byte_planes[dtype.itemsize :]
        return {name: np.concatenate(chunks.pop(name)) for name in self._dtypes}

    def _relayed(self) -> "RecordFormat":
        """Return the relay format, which adds each record's bucket offset within its group."""
        return RecordFormat(**self._dtypes, in_group="<u2")

    def _relay(self, messages: Batches) -> Batches:
        """Merge a group's messages, addressed to its first bucket, into one message per bucket."""
        if batches := list(messages):
            records = self._relayed().unpack(iter(batches))
            first_bucket = batches[0]["bucket"][0].as_py()
            yield from self._messages(
                records, records["in_group"].astype(np.int32) + first_bucket
            )

    def _messages(self, records: Mapping, bucket: np.ndarray) -> Batches:
        if not len(bucket):
            return
        order = np.argsort(bucket, kind="stable")
        offsets = find_run_offsets(bucket[order])
        byte_planes = []
        for name, dtype in self._dtypes.items():
            values = np.broadcast_to(records[name], len(order)).astype(
                dtype, copy=False
            )[order]
            if name == self._first:
                base_values = values[offsets[:-1]]
                values[1:] -= values[:-1].copy()
                values[offsets[:-1]] = base_values
            # Byte shuffle: group bytes by significance so that unused high bytes compress well.
            byte_planes.append(values.view(np.uint8).reshape(-1, dtype.itemsize).T)
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            compressor.compress(
                b"".join(plane[:, start:stop].tobytes() for plane in byte_planes)
            )
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "bucket": bucket[order[offsets[:-1]]].astype(np.int32),
                "n_records": np.diff(offsets),
                "payload": payloads,
            }
        )
