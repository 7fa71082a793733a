"""Incrementally update first-occurrence features from training rows that may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow import layout
from clickflow.features.tables import ensure_feature_table
from clickflow.jobs.feature_store import (
    FEATURES,
    TAGS,
    extract_first_seen_features,
    merge_features,
)
from clickflow.jobs.load import ordered_row_id
from clickflow.sources.catalog import read_table
from clickflow.streaming.sinks import update_table
from clickflow.workspace import materialize

FIRST_ROW_ID = "first_row_id"


def maintain_features(
    rows: DataFrame,
    database: str,
    key: str = layout.FEATURE_KEY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert features from each micro-batch of typed rows into both feature tables.

    Each table stores the source row ID of its values, and only a row with a lower ID replaces
    them. The tables therefore hold all of the stream's state, and the result is unaffected by
    out-of-order or replayed batches.
    """
    spark = rows.sparkSession
    rows = rows.select(
        ordered_row_id(rows), key, layout.FIRST_SEEN_CATEGORY, *layout.SUMMED_COUNTS
    )

    def extract_features(log_df: DataFrame) -> DataFrame:
        features_df = extract_first_seen_features(log_df, key, carry=[layout.ROW_ID])
        return features_df.withColumnRenamed(layout.ROW_ID, FIRST_ROW_ID)

    for feature in FEATURES:
        table = feature.table_in(database)
        schema = extract_features(rows).select(key, FIRST_ROW_ID, feature.column).schema
        ensure_feature_table(spark, table, schema, [key], feature.description, TAGS)
        if FIRST_ROW_ID not in read_table(spark, table).columns:
            raise ValueError(
                f"{table} was published in one go and cannot be kept up by a stream."
            )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        merge_features(
            materialize(extract_features(batch)),
            database,
            [key, FIRST_ROW_ID],
            _resolve_by_lowest_row_id,
        )

    return update_table(rows, FEATURES[0].table_in(database), upsert_batch, every=every)


def _resolve_by_lowest_row_id(old: Column, new: Column) -> Column:
    return F.when(new[FIRST_ROW_ID] < old[FIRST_ROW_ID], new).otherwise(old)
