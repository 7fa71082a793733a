"""Scoring with registered forest models and managing their stage transitions."""

from pyspark.sql import DataFrame, SparkSession

from clickflow import layout
from clickflow.jobs import evaluate, score
from clickflow.jobs.prepare import filter_valid_labels
from clickflow.models.forests.importance import compute_feature_importance
from clickflow.models.forests.stored import score_forests
from clickflow.models.registry import PRODUCTION, resolve_current_stages
from clickflow.plans.inputs import PlanInputs

PINNED_VERSION = 3


def predict_stored_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest click model's votes, probability and class for each usable test row."""
    inputs = PlanInputs(spark, data_dir)
    nodes = inputs.registry.nodes_of(inputs.registry.find(score.MODEL_NAME))
    scored_df = score_forests(
        inputs.usable_test, nodes, layout.NUMERIC_INPUTS, layout.CATEGORICAL_INPUTS
    )
    return scored_df.select(
        layout.ROW_ID, "n_trees", "votes", "probability", "prediction"
    )


def score_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the complete test rows with the click model's Production version."""
    inputs = PlanInputs(spark, data_dir)
    return score.score_log(inputs.registry, inputs.test).select(
        layout.ROW_ID, *layout.LOOKUP_FEATURES, "version", "probability", "prediction"
    )


def score_raw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw click data and score every row with a pinned version of the click model."""
    inputs = PlanInputs(spark, data_dir)
    scored_df = score.score_delivery(
        inputs.registry, inputs.table("ads_raw"), PINNED_VERSION
    )
    return scored_df.select(
        layout.ROW_ID, layout.FIRST_SEEN_SUM, "probability", "prediction"
    )


def model_stage_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's stage after applying all stage transition requests."""
    inputs = PlanInputs(spark, data_dir)
    stages_df = resolve_current_stages(
        inputs.table("model_versions"), inputs.table("stage_requests")
    )
    return stages_df.select("model_name", "version", "version_id", "stage")


def promote_best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's best version by recorded log loss and return all old and new stages."""
    inputs = PlanInputs(spark, data_dir)
    store = inputs.copy_registry(models=False)
    return evaluate.promote_best_versions(store, inputs.table("run_scores"))


def rescore_after_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Production version's predictions, then promote the latest version and rescore."""
    inputs = PlanInputs(spark, data_dir)
    store = inputs.copy_registry()
    forest_inputs = score.forest_inputs(inputs.lookups)
    table_name = f"{inputs.database}.predictions"
    score.refresh_predictions(store.read(forest_inputs), inputs.test, table_name)
    if latest_version := store.read().find(score.MODEL_NAME):
        store.promote(latest_version)
    return score.refresh_predictions(store.read(forest_inputs), inputs.test, table_name)


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, AUC and log loss for every registered version on the usable test rows."""
    inputs = PlanInputs(spark, data_dir)
    return evaluate.compare_versions(
        inputs.registry, filter_valid_labels(inputs.usable_test)
    )


def forest_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their effect on the Production forest's predictions for the test rows."""
    inputs = PlanInputs(spark, data_dir)
    nodes = inputs.registry.nodes_of(
        inputs.registry.find(score.MODEL_NAME, stage=PRODUCTION)
    )
    return compute_feature_importance(
        inputs.usable_test, nodes, layout.NUMERIC_INPUTS, layout.CATEGORICAL_INPUTS
    )
