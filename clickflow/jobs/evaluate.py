"""Evaluate runs on their logged predictions and model versions on a test set.

``scores_df`` is a log of ``run_id``, ``label``, ``probability`` and ``prediction``. It is
aggregated to one row per run before any join, since it may be heavily skewed towards one run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.functions.numeric import to_fixed_point
from clickflow.models.forests.stored import score_forests
from clickflow.models.registry import PRODUCTION, ModelVersion, Registry, RegistryStore
from clickflow.models.scoring import predict
from clickflow.operators.keys import upsert
from clickflow.operators.metrics import (
    binary_metrics,
    holdout_metric_columns,
    is_valid,
    log_loss,
)
from clickflow.operators.rows import union_all
from clickflow.sources.catalog import read_table, save_table
from clickflow.workspace import materialize

LABEL = "label"
BY_RUN = ("run_id",)


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the logged predictions that are valid for evaluation, without deduplicating."""
    return scores_df.filter(is_valid(scores_df, LABEL))


def rank_runs(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Rank scored runs by log loss within each experiment."""
    window = Window.partitionBy("experiment").orderBy(
        to_fixed_point(F.col("log_loss")), "run_id"
    )
    losses_df = log_loss(filter_valid_scores(scores_df), LABEL, by=BY_RUN)
    return (
        runs_df.select("run_id", "experiment")
        .join(losses_df, "run_id")
        .withColumn("loss_rank", F.row_number().over(window))
    )


def build_evaluation_report(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's name, parameters, tags and five test metrics (null for unscored runs)."""
    metrics_df = binary_metrics(filter_valid_scores(scores_df), LABEL, by=BY_RUN)
    n_rows = F.zeroifnull("n_rows").alias("n_rows")
    metric_names = [
        "test_accuracy",
        "test_f1",
        "test_auc",
        "test_precision",
        "test_recall",
    ]
    return runs_df.join(
        metrics_df.select("*", *holdout_metric_columns()), "run_id", "left"
    ).select("run_id", "run_name", "params", "tags", n_rows, *metric_names)


def record_evaluation(
    scores_df: DataFrame, runs_df: DataFrame, table: str
) -> DataFrame:
    """Upsert the `build_evaluation_report` output into ``table`` by run ID and return the table."""
    spark = scores_df.sparkSession
    report_df = build_evaluation_report(scores_df, runs_df)
    if spark.catalog.tableExists(table):
        report_df = upsert(read_table(spark, table), report_df, BY_RUN)
    save_table(report_df, table, mode="replace")
    return read_table(spark, table)


def compare_versions(registry: Registry, test_df: DataFrame) -> DataFrame:
    """Compute accuracy, AUC and log loss for every registered model version.

    ``test_df`` must contain labels and all model inputs. Forests stored as nodes share a single
    scan of it; each packaged model requires a separate scan.
    """
    inputs = registry.forest_inputs
    nodes_df = registry.nodes.join(registry.versions, "version_id", "left_semi")
    scored_dfs = [score_forests(test_df, nodes_df, inputs.numeric, inputs.categorical)]
    for model_version in _get_packaged_versions(registry):
        predictions_df = predict(registry.package_of(model_version).model, test_df)
        scored_dfs.append(
            predictions_df.withColumn("version_id", F.lit(model_version.version_id))
        )

    score = to_fixed_point(F.col("probability")).alias("score")
    columns = ["version_id", layout.LABEL, "probability", "prediction", score]
    predictions_df = union_all(*(df.select(*columns) for df in scored_dfs))
    metrics_df = binary_metrics(
        predictions_df, layout.LABEL, by=["version_id"], score="score"
    )
    n_rows = F.zeroifnull("n_rows").alias("n_rows")
    return registry.versions.join(metrics_df, "version_id", "left").select(
        "model_name", "version", n_rows, "accuracy", "auc", "log_loss"
    )


def promote_best_versions(store: RegistryStore, scores_df: DataFrame) -> DataFrame:
    """Promote each model's version with the lowest logged log loss to Production.

    Ties go to the higher version, and models without scores are skipped. Returns every
    version with its log loss and its stage before and after promotion.
    """
    losses_df = log_loss(filter_valid_scores(scores_df), LABEL, by=BY_RUN)
    before_df = materialize(store.read().stages().join(losses_df, "run_id", "left"))
    rank_key = F.struct(-to_fixed_point(F.col("log_loss")), "version", "version_id")
    best_versions_df = (
        before_df.filter(F.isnotnull("log_loss"))
        .groupBy("model_name")
        .agg(F.max_by(F.struct("version_id", "stage"), rank_key).alias("winner"))
        .select("winner.*")
    )
    store.move(best_versions_df.filter(F.col("stage") != PRODUCTION), PRODUCTION)
    after_df = (
        store.read().stages().select("version_id", F.col("stage").alias("stage_after"))
    )
    return before_df.join(after_df, "version_id").select(
        "model_name",
        "version",
        "log_loss",
        F.col("stage").alias("stage_before"),
        "stage_after",
    )


def _get_packaged_versions(registry: Registry) -> list[ModelVersion]:
    if "package" not in registry.versions.columns:
        return []
    packaged_df = registry.versions.filter(F.isnotnull("package"))
    return [
        ModelVersion(row.version_id, row.version, row.package)
        for row in packaged_df.collect()
    ]
