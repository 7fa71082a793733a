"""Archive pages as WARC records in seekable Zstandard bundles, for full scans or lookups by id.

An archive folder contains ``bundles/`` and a Parquet ``index`` table that maps each ``record_id``
to its ``bundle``, its ``frame``, and its ``offset`` and ``length`` in the decompressed frame.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickflow.llm import task_files
from clickflow.llm.frames import (
    Batches,
    join_lookup,
    split_batches_by_bytes,
    column,
    map_batches,
    checkpoint_and_clean_up,
    get_shuffle_partitions,
    text_or_empty,
)
from clickflow.llm.seekable_zstd import FrameReader, FrameWriter
from clickflow.llm.warc_records import Record, format_record, parse_record
from clickflow.sources.files import qualify_path

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame bigint, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, refers_to_record string, payload binary"
)

# Number of consecutive frames read by the same task.
FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleLayout:
    """Uncompressed frame size (the cost of one random read), file size and compression level."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    layout: BundleLayout = BundleLayout(),
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row to a new ``folder``, timestamped ``date`` (default: now).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest integer
    id becomes the response record and the rest become revisit records. Only digests are aggregated
    to find duplicates.

    A null page is written as an empty payload, and an oversized page enlarges its frame. Null ids
    sort last; rows that tie for the smallest id are all responses. Rows with the same id and
    payload are written separately but share a record id. A null or empty URL reads back as null,
    and spaces and control characters in URLs are percent-encoded. Other columns are ignored. Empty
    input produces an empty index and no bundles.
    """
    folder = task_files.resolve_new_folder(pages.sparkSession, folder)
    hashed_pages = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        F.make_valid_utf8(text_or_empty(url_col)).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.unhex("digest").alias("digest"))
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    records = join_lookup(
        hashed_pages, F.unhex("digest"), checkpoint_and_clean_up(originals)
    ).select(*hashed_pages.columns, refers_to.alias("refers_to"))
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, folder, layout, timestamp, _ddl_to_arrow_schema(INDEX_SCHEMA)
    )
    map_batches(records, write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index of record locations."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, with the columns of `Record`. Large bundles are split across tasks."""
    frames = read_warc_index(spark, folder).select("bundle", "frame").distinct()
    return _read(
        frames.withColumn("offsets", F.lit(None).cast("array<bigint>")), folder
    )


def fetch_records(
    record_ids: DataFrame, folder: str, id_col: str = "record_id"
) -> DataFrame:
    """Fetch the records listed in ``record_ids``, decompressing only the frames that contain them.

    Null and unknown ids are ignored, and repeated ids are deduplicated.
    """
    distinct_ids = record_ids.select(column(id_col).alias("record_id")).distinct()
    locations = read_warc_index(record_ids.sparkSession, folder).join(
        distinct_ids, "record_id", "left_semi"
    )
    frames = locations.groupBy("bundle", "frame").agg(
        F.collect_list("offset").alias("offsets")
    )
    return _read(frames, folder)


def _read(frames: DataFrame, folder: str) -> DataFrame:
    spark = frames.sparkSession
    frame_group = F.floor(F.col("frame") / FRAMES_PER_READ)
    partitioned_frames = frames.repartition(
        get_shuffle_partitions(spark), "bundle", frame_group
    )
    read_partition = partial(
        _read_frames, qualify_path(spark, folder), _ddl_to_arrow_schema(RECORD_SCHEMA)
    )
    return map_batches(
        partitioned_frames.sortWithinPartitions("bundle", "frame"),
        read_partition,
        RECORD_SCHEMA,
    )


def _write_bundles(
    folder: str, layout: BundleLayout, date: str, schema: pa.Schema, batches: Batches
) -> Batches:
    batches = split_batches_by_bytes(
        batches, "payload", layout.frame_bytes * FRAMES_PER_READ
    )
    for first_batch, file_name in zip(
        batches, task_files.generate_attempt_file_names(".warc.zst")
    ):
        with task_files.create(f"{folder}/bundles/{file_name}") as file:
            writer = FrameWriter(file, layout.frame_bytes, layout.level)
            for batch in itertools.chain([first_batch], batches):
                index_rows = []
                for page in batch.to_pylist():
                    record_id, record = format_record(**page, date=date)
                    frame, offset = writer.add(record)
                    index_rows.append(
                        (
                            record_id,
                            page["page_id"],
                            file_name,
                            frame,
                            offset,
                            len(record),
                        )
                    )
                yield _to_record_batch(index_rows, schema)
                if writer.written_bytes >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_frames(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    requests = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, bundle_requests in itertools.groupby(requests, itemgetter("bundle")):
        with task_files.open_file(f"{folder}/bundles/{file_name}") as file:
            reader = FrameReader(file)
            for request in bundle_requests:
                records = _parse_frame_records(
                    reader.frame(request["frame"]), request["offsets"]
                )
                yield _to_record_batch(list(records), schema)


def _parse_frame_records(frame: bytes, offsets: list[int] | None) -> Iterator[Record]:
    """Yield the records at ``offsets`` in a frame, or all records if ``offsets`` is None."""
    if offsets is not None:
        yield from (parse_record(frame, offset)[0] for offset in offsets)
        return
    offset = 0
    while offset < len(frame):
        record, offset = parse_record(frame, offset)
        yield record


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(values) for values in zip(*rows)], schema=schema)
