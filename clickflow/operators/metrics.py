"""Evaluation metrics for binary classification.

Scored rows have a label, a ``prediction`` of 0 or 1 and a click ``probability``. Every metric can
be computed per group, so multiple runs or models can be evaluated in one pass. Invalid rows, such
as those a model left unscored, are excluded from all metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numeric import row_log_loss
from clickflow.operators.roc import roc_auc

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# The five metrics logged for a holdout set, keyed by their logged name.
HOLDOUT_METRICS = {
    "test_accuracy": "accuracy",
    "test_f1": "weighted_f1",
    "test_precision": "weighted_precision",
    "test_recall": "weighted_recall",
    "test_auc": "auc",
}


def is_valid(scored: DataFrame, label: str, probability: str = "probability") -> Column:
    """Return a predicate that matches rows valid for evaluation.

    Label and prediction must be 0 or 1, and probability must be in [0, 1], so not null or NaN.
    Prediction and probability are only checked if ``scored`` has those columns.
    """
    valid = F.col(label).isin(0, 1)
    if "prediction" in scored.columns:
        valid &= F.col("prediction").try_cast("double").isin(0, 1)
    if probability in scored.columns:
        valid &= F.col(probability).between(0, 1)
    return valid


def confusion_counts(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` over valid rows, and the rest as ``n_invalid``."""
    counts = [count.alias(name) for name, count in _confusion_aggregates(label).items()]
    return _nullify_invalid_labels(scored, label).groupBy(*by).agg(*counts)


def compute_class_metrics(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and the weighted F1, precision and recall."""
    return confusion_counts(scored, label, by).select(*by, *_class_metric_columns())


def accuracy(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of rows whose prediction equals their label."""
    return compute_class_metrics(scored, label, by).select(*by, "accuracy")


def weighted_f1(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute support-weighted F1 over both classes, rather than positive-class F1."""
    return compute_class_metrics(scored, label, by).select(*by, "weighted_f1")


def weighted_precision(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute support-weighted precision. A class that is never predicted contributes 0."""
    return compute_class_metrics(scored, label, by).select(*by, "weighted_precision")


def weighted_recall(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute support-weighted recall, which always equals accuracy."""
    return compute_class_metrics(scored, label, by).select(*by, "weighted_recall")


def log_loss(
    scored: DataFrame,
    label: str,
    probability: str = "probability",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and ``log_loss``, the mean of ``-ln(probability of the true class)``."""
    valid = is_valid(scored, label, probability)
    loss = F.when(valid, row_log_loss(F.col(label), F.col(probability)))
    return scored.groupBy(*by).agg(
        F.count_if(valid).alias("n_rows"), F.avg(loss).alias("log_loss")
    )


def binary_metrics(
    scored: DataFrame, label: str, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute confusion counts, class metrics, ``auc`` and ``log_loss`` in one pass.

    Class metrics match `compute_class_metrics`, ``auc`` ranks by ``score``, and ``n_invalid``
    counts the excluded rows. Predictions are computed once, so they need not be materialized first.
    """
    loss = F.sum(row_log_loss(F.col(label), F.col("probability")))
    aggregates = {**_confusion_aggregates(label), "loss": loss}
    totals_df = roc_auc(
        _nullify_invalid_labels(scored, label), label, score, by, aggregates
    )
    mean_loss = F.try_divide(F.col("loss"), sum(map(F.col, CONFUSION_COLUMNS))).alias(
        "log_loss"
    )
    return totals_df.select(
        *by, *CONFUSION_COLUMNS, *_class_metric_columns(), "auc", mean_loss, "n_invalid"
    )


def holdout_metric_columns() -> list[Column]:
    """Return the `binary_metrics` columns for a holdout set, aliased to their logged names."""
    return [F.col(metric).alias(name) for name, metric in HOLDOUT_METRICS.items()]


def _nullify_invalid_labels(scored: DataFrame, label: str) -> DataFrame:
    return scored.withColumn(label, F.when(is_valid(scored, label), F.col(label)))


def _confusion_aggregates(label: str) -> dict[str, Column]:
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    prediction = F.col("prediction").try_cast("double")
    counts = {
        name: F.count_if((F.col(label) == actual) & (prediction == predicted))
        for name, (actual, predicted) in cells.items()
    }
    return counts | {"n_invalid": F.count_if(F.isnull(label))}


def _class_metric_columns() -> list[Column]:
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    n_rows = tp + fp + fn + tn

    def weighted_avg(pos_metric: Column, neg_metric: Column) -> Column:
        total = (tp + fn) * F.zeroifnull(pos_metric) + (tn + fp) * F.zeroifnull(
            neg_metric
        )
        return F.try_divide(total, n_rows)

    accuracy_expr = F.try_divide(tp + tn, n_rows)
    f1 = weighted_avg(
        F.try_divide(2 * tp, 2 * tp + fp + fn), F.try_divide(2 * tn, 2 * tn + fp + fn)
    )
    precision = weighted_avg(F.try_divide(tp, tp + fp), F.try_divide(tn, tn + fn))
    return [
        n_rows.alias("n_rows"),
        accuracy_expr.alias("accuracy"),
        f1.alias("weighted_f1"),
        precision.alias("weighted_precision"),
        accuracy_expr.alias("weighted_recall"),
    ]
