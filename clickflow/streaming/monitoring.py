"""Streaming monitoring tables for data quality, model quality and drift."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow import layout
from clickflow.functions.numeric import row_log_loss
from clickflow.jobs.evaluate import filter_valid_scores
from clickflow.operators.profile import null_profile
from clickflow.operators.vocabulary import VOCABULARY_KEY, Vocabulary
from clickflow.sources.catalog import ensure_table, save_table
from clickflow.sources.segments import ConflictResolver, merge_rows
from clickflow.streaming.sinks import make_idempotent_batch_handler, update_table

DAILY_SUM_COLUMNS = ("n_rows", "n_clicks", "n_right", "total_loss")


def maintain_running_totals(
    stream: DataFrame,
    table: str,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    merge_totals: ConflictResolver,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain cumulative totals per key, using the target table as the state.

    ``aggregate_batch`` reduces a batch to one row per key, and ``merge_totals`` adds that row to
    the existing one. Each batch is counted exactly once, and only affected segments are rewritten.
    """

    def upsert_batch(batch: DataFrame, notes: dict) -> None:
        merge_rows(aggregate_batch(batch), table, keys, merge_totals, notes)

    ensure_table(
        stream.sparkSession, table, aggregate_batch(stream).schema, segmented=True
    )
    return update_table(
        stream, table, make_idempotent_batch_handler(table, upsert_batch), every=every
    )


def track_null_profile(
    rows: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Track the null ratio of each column of a typed log, flagging those that are ``too_sparse``.

    The counters are kept in a single row of streaming state. The table is overwritten with their
    totals after each batch, so a replayed batch is not double-counted.
    """
    too_sparse = F.col("null_ratio") > layout.MAX_NULL_RATIO
    profile_df = null_profile(rows, layout.COLUMNS).filter(F.col("n_rows") > 0)
    profile_df = profile_df.withColumn("too_sparse", too_sparse)
    ensure_table(rows.sparkSession, table, profile_df.schema)

    def overwrite_profile(totals_df: DataFrame, batch_id: int) -> None:
        save_table(totals_df, table, mode="replace")

    return update_table(profile_df, table, overwrite_profile, "complete", every)


def track_daily_metrics(
    scores_df: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Track accuracy and log loss of logged predictions by run and ``scored_at`` date.

    No watermark is used, so late rows always count toward their event date. Alongside the two
    means, the table stores their underlying sums, ``n_right`` and ``total_loss``.
    """
    keys, label = ["run_id", "day"], F.col("label")
    valid_df = filter_valid_scores(scores_df).filter(F.isnotnull("scored_at"))
    row_metrics_df = valid_df.select(
        "run_id",
        F.to_date("scored_at").alias("day"),
        F.lit(1).alias("n_rows"),
        (label == layout.CLICK).cast("int").alias("n_clicks"),
        (label == F.col("prediction")).cast("int").alias("n_right"),
        row_log_loss(label, F.col("probability")).alias("total_loss"),
    )

    def build_metric_columns(sum_fn: Callable[[str], Column]) -> list[Column]:
        return [
            *[sum_fn(name).alias(name) for name in DAILY_SUM_COLUMNS],
            (sum_fn("n_right") / sum_fn("n_rows")).alias("accuracy"),
            (sum_fn("total_loss") / sum_fn("n_rows")).alias("log_loss"),
        ]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(*build_metric_columns(F.sum))

    def merge_totals(old: Column, new: Column) -> Column:
        return F.struct(*build_metric_columns(lambda name: old[name] + new[name]))

    return maintain_running_totals(
        row_metrics_df, table, aggregate_batch, keys, merge_totals, every
    )


def track_unseen_categories(
    impressions_df: DataFrame,
    vocabulary: Vocabulary,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track values missing from the training vocabulary, with their counts and first row IDs."""

    def count_unseen_values(batch: DataFrame) -> DataFrame:
        return vocabulary.unseen_values(batch, layout.ROW_ID).filter(
            F.isnotnull("value")
        )

    def merge_totals(old: Column, new: Column) -> Column:
        first_row_id = F.least(old.first_row_id, new.first_row_id).alias("first_row_id")
        return F.struct((old.n_rows + new.n_rows).alias("n_rows"), first_row_id)

    categories_df = impressions_df.select(layout.ROW_ID, *vocabulary.columns)
    return maintain_running_totals(
        categories_df, table, count_unseen_values, VOCABULARY_KEY, merge_totals, every
    )
