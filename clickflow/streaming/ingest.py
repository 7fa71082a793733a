"""Streaming ingestion of click files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickflow import layout
from clickflow.jobs.load import add_row_ids, source_file_columns, typed_clicks
from clickflow.sources.catalog import ensure_table
from clickflow.sources.delimited import source_folder, split_tsv, drop_blank_lines
from clickflow.sources.frames import create_small_dataframe
from clickflow.sources.segments import append_rows
from clickflow.streaming.sinks import (
    create_file_stream_reader,
    make_idempotent_batch_handler,
    update_table,
)
from clickflow.workspace import materialize

RAW_TABLE = "ads_click_stream"
TYPED_TABLE = "ads_click_stream_silver"
RAW_COLUMNS = (
    f"split string, file_id bigint, {', '.join(f'{name} string' for name in layout.COLUMNS)},"
    " file_name string, row_no bigint, row_id bigint"
)


def ingest_click_stream(
    spark: SparkSession,
    folder: str,
    database: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the rows of new files under ``folder`` to a raw table and a typed table.

    Rows include their ``split`` and get the same IDs as in a batch load. Each table records its
    last committed batch, so both receive every line exactly once even if the query fails between
    the two writes.
    """
    raw_table = f"{database}.{RAW_TABLE}"
    typed_table = f"{database}.{TYPED_TABLE}"
    empty_df = create_small_dataframe(spark, [], RAW_COLUMNS)
    ensure_table(spark, raw_table, empty_df.schema, segmented=True)
    ensure_table(spark, typed_table, typed_clicks(empty_df).schema, segmented=True)

    def append_raw(df: DataFrame, notes: dict) -> None:
        append_rows(df, raw_table, notes)

    def append_typed(df: DataFrame, notes: dict) -> None:
        append_rows(typed_clicks(df), typed_table, notes)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        raw_df = materialize(add_row_ids(batch))
        make_idempotent_batch_handler(raw_table, append_raw)(raw_df, batch_id)
        make_idempotent_batch_handler(typed_table, append_typed, stream_of=raw_table)(
            raw_df, batch_id
        )

    lines_df = create_file_stream_reader(spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    metadata_columns = [source_folder().alias("split"), *source_file_columns()]
    parsed_df = split_tsv(
        drop_blank_lines(lines_df), layout.RAW_SCHEMA, metadata_columns
    )
    return update_table(parsed_df, raw_table, load_batch, every=every)
