"""Evaluation metrics for each run's logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from clickflow.jobs import evaluate
from clickflow.jobs.evaluate import BY_RUN, LABEL
from clickflow.operators import calibration, metrics, roc
from clickflow.plans.inputs import PlanInputs


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and its count of invalid predictions."""
    return metrics.confusion_counts(
        PlanInputs(spark, data_dir).table("run_scores"), LABEL, BY_RUN
    )


def weighted_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and class-weighted F1, precision and recall."""
    return metrics.compute_class_metrics(
        _load_valid_scores(spark, data_dir), LABEL, BY_RUN
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return roc.roc_auc(
        _load_valid_scores(spark, data_dir), LABEL, "probability", BY_RUN
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve, for choosing a decision threshold."""
    return roc.roc_curve(
        _load_valid_scores(spark, data_dir), LABEL, "probability", BY_RUN
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within 0.005 from a histogram of its scores."""
    estimates = roc.roc_auc_estimate(
        _load_valid_scores(spark, data_dir), LABEL, "probability", BY_RUN
    )
    return estimates.withColumnRenamed("auc", "auc_estimate")


def log_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss and rank the runs by it within each experiment."""
    inputs = PlanInputs(spark, data_dir)
    return evaluate.rank_runs(inputs.table("run_scores"), inputs.table("training_runs"))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a table of each run's name, parameters, tags and five metrics."""
    inputs = PlanInputs(spark, data_dir)
    scores = inputs.table("run_scores")
    runs = inputs.table("training_runs")
    return evaluate.record_evaluation(scores, runs, f"{inputs.database}.run_metrics")


def calibrate_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's probabilities to observed click rates, preserving score order."""
    return calibration.calibrate(
        PlanInputs(spark, data_dir).table("run_scores"), LABEL, by=BY_RUN
    )


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.filter_valid_scores(PlanInputs(spark, data_dir).table("run_scores"))
