"""File stream sources and exactly-once streaming writes to catalog tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from clickflow.sources import files
from clickflow.sources.catalog import (
    get_current_definition,
    database_folder,
    get_database_name,
)

# By default, Spark skips files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


class LostProgressError(RuntimeError):
    """Raised when a table's original stream checkpoint is gone, so batch IDs cannot be compared."""


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for new files of any age, limited to ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def update_table(
    stream: DataFrame,
    table: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates a table by calling ``apply_batch`` on each micro-batch.

    The last batch may be replayed after a restart, so ``apply_batch`` must be idempotent.
    """
    _get_last_batch_id(stream.sparkSession, table, table)
    checkpoint_location = progress_folder(stream.sparkSession, table)
    writer = stream.writeStream.queryName(table).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.outputMode(output_mode).foreachBatch(apply_batch)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def make_idempotent_batch_handler(
    table: str, change: Callable[..., None], stream_of: str | None = None
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that calls ``change(batch, notes)``, skipping committed batches.

    ``change`` must commit ``notes`` atomically with its rows. They hold the batch ID and the ID of
    the streaming query started for the table ``stream_of``, which defaults to ``table``.
    """
    return partial(_apply_batch_if_new, table, change, stream_of or table)


def progress_folder(spark: SparkSession, table: str) -> str:
    """Return the checkpoint location of a table's streaming query, under its database folder."""
    database_location = database_folder(spark, get_database_name(spark, table))
    return f"{database_location}/_streams/{table.rpartition('.')[2]}"


def _apply_batch_if_new(
    table: str,
    change: Callable[..., None],
    stream_of: str,
    batch: DataFrame,
    batch_id: int,
) -> None:
    spark = batch.sparkSession
    if _get_last_batch_id(spark, table, stream_of) < batch_id:
        change(batch, {"stream": _read_stream_id(spark, stream_of), "batch": batch_id})


def _get_last_batch_id(spark: SparkSession, table: str, stream_of: str) -> int:
    """Return the table's last committed batch ID, or -1. Raise if another query committed it."""
    notes = get_current_definition(spark, table).notes
    if "stream" in notes and notes["stream"] != _read_stream_id(spark, stream_of):
        folder = progress_folder(spark, stream_of)
        raise LostProgressError(
            f"{table} was fed by another stream than that saved in {folder}."
        )
    return notes.get("batch", -1)


def _read_stream_id(spark: SparkSession, table: str) -> str | None:
    path = f"{progress_folder(spark, table)}/metadata"
    return files.read_json(spark, path)["id"] if files.exists(spark, path) else None
