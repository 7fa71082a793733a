"""Score click logs with registered models and maintain a predictions table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.features.lookups import FeatureLookup
from clickflow.jobs.load import typed_clicks
from clickflow.jobs.prepare import filter_complete_rows, pruned
from clickflow.models.registry import PRODUCTION, ForestInputs, Registry
from clickflow.models.scoring import score_stage, score_version
from clickflow.sources.catalog import read_table, save_table

MODEL_NAME = "click_model"


def forest_inputs(lookups: Sequence[FeatureLookup]) -> ForestInputs:
    """Return the input specification for click forests stored in the registry as tree nodes."""
    return ForestInputs(layout.NUMERIC_INPUTS, layout.CATEGORICAL_INPUTS, lookups)


def score_log(
    registry: Registry,
    log_df: DataFrame,
    name: str = MODEL_NAME,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score the complete rows of a typed log with the model version in ``stage``."""
    return score_stage(
        registry, name, stage, filter_complete_rows(log_df), result_type="string"
    )


def score_delivery(
    registry: Registry, raw_df: DataFrame, version: int, name: str = MODEL_NAME
) -> DataFrame:
    """Cast and score a raw batch with a pinned version. Unscorable rows get null predictions."""
    model_version = registry.find(name, version=version)
    return score_version(
        registry, model_version, pruned(typed_clicks(raw_df)), result_type="string"
    )


def refresh_predictions(
    registry: Registry,
    log_df: DataFrame,
    table: str,
    name: str = MODEL_NAME,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score a log, upsert the predictions into ``table`` by ``row_id``, and return the table.

    Rescored rows retain their prior values in ``previous_version`` and
    ``previous_prediction``. Existing rows that are absent from the log are unchanged.
    """
    spark, key = log_df.sparkSession, layout.ROW_ID
    scores_df = score_log(registry, log_df, name, stage).select(
        key, "version", "prediction"
    )
    if spark.catalog.tableExists(table):
        merged_df = _merge_scores(read_table(spark, table), scores_df)
    else:
        merged_df = scores_df.withColumns(
            {
                "previous_version": F.lit(None).cast("int"),
                "previous_prediction": F.lit(None).cast("string"),
            }
        )
    save_table(merged_df, table, mode="replace")
    return read_table(spark, table)


def _merge_scores(existing_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    updates_df = scores_df.select(
        layout.ROW_ID, F.struct("version", "prediction").alias("fresh")
    )
    update_exprs = {
        "version": F.col("fresh.version"),
        "prediction": F.col("fresh.prediction"),
        "previous_version": F.col("version"),
        "previous_prediction": F.col("prediction"),
    }
    return existing_df.join(updates_df, layout.ROW_ID, "full").select(
        layout.ROW_ID,
        *[
            F.when(F.isnotnull("fresh"), value).otherwise(F.col(name)).alias(name)
            for name, value in update_exprs.items()
        ],
    )
