"""Hyperparameter tuning with cross-validation."""

import itertools
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.draws import DEFAULT_SEED, draw
from clickflow.models.learners import Learner
from clickflow.models.trained import TrainedModel
from clickflow.models.training import TrainingData
from clickflow.operators.metrics import binary_metrics
from clickflow.operators.rows import union_all
from clickflow.workspace import run_in_parallel

# Metrics that a search can optimize. A sign of -1 means lower is better.
METRIC_SIGNS = {
    "auc": 1,
    "accuracy": 1,
    "weighted_f1": 1,
    "weighted_precision": 1,
    "weighted_recall": 1,
    "log_loss": -1,
}


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its validation metrics. Trials are numbered from 1."""

    number: int
    learner: Learner
    metrics: Mapping[str, float | None]


@dataclass(frozen=True)
class SearchResult:
    """All trials of a search, along with the best trial and its model."""

    trials: tuple[Trial, ...]
    best: Trial
    model: TrainedModel


def select_best_trial(trials: Sequence[Trial], metric: str) -> Trial:
    """Return the best trial by ``metric``. Ties go to the earliest; undefined metrics rank last."""

    def score_trial(trial: Trial) -> float:
        value = trial.metrics[metric]
        return -math.inf if value is None else METRIC_SIGNS[metric] * value

    return max(trials, key=score_trial)


def require_metric(metric: str) -> None:
    """Fail fast with ``ValueError`` if ``metric`` is not supported for tuning."""
    if metric not in METRIC_SIGNS:
        raise ValueError(
            f"metric must be one of {', '.join(METRIC_SIGNS)}, not {metric!r}."
        )


def cross_validate(
    data: TrainingData,
    learners: Sequence[Learner],
    metric: str = "auc",
    folds: int = 2,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> SearchResult:
    """Evaluate each learner with k-fold cross-validation, then refit the best on all rows.

    All learners use the same folds, assigned by row id, and each trial's metrics are averaged
    across folds. The vocabulary is fitted only once: it does not use labels, and the model learns
    no more about a category absent from a training fold than about an unseen one.
    """
    require_metric(metric)
    fold = draw(F.col(data.id_col), "fold", seed) % folds

    def fit_and_score_fold(
        number: int, learner: Learner, holdout_fold: int
    ) -> DataFrame:
        _, scored_df = data.fit_part(learner, fold != holdout_fold, 1 - 1 / folds)
        tagged_df = scored_df.withColumns(
            {"trial": F.lit(number), "fold": F.lit(holdout_fold)}
        )
        return tagged_df.select(
            "trial", "fold", data.label, "probability", "prediction"
        )

    candidates = list(enumerate(learners, start=1))
    tasks = [
        partial(fit_and_score_fold, *trial, k)
        for trial in candidates
        for k in range(folds)
    ]
    predictions_df = union_all(*run_in_parallel(data.spark, tasks, parallelism))
    avg_metrics_df = (
        binary_metrics(predictions_df, data.label, by=["trial", "fold"])
        .groupBy("trial")
        .agg(F.struct(*[F.avg(name).alias(name) for name in METRIC_SIGNS]))
    )
    trial_metrics = {
        number: metrics.asDict() for number, metrics in avg_metrics_df.collect()
    }
    trials = tuple(
        Trial(number, learner, trial_metrics[number]) for number, learner in candidates
    )
    best = select_best_trial(trials, metric)
    return SearchResult(trials, best, data.fit(best.learner))


def build_param_grid(base: Learner, grid: Mapping[str, Sequence[Any]]) -> list[Learner]:
    """Return a copy of ``base`` for each hyperparameter combination in ``grid``."""
    combinations = itertools.product(*grid.values())
    return [replace(base, **dict(zip(grid, values))) for values in combinations]


def grid_search(
    data: TrainingData,
    base: Learner,
    grid: Mapping[str, Sequence[Any]],
    metric: str = "auc",
    folds: int = 2,
    parallelism: int = 4,
) -> SearchResult:
    """Run `cross_validate` on every hyperparameter combination in ``grid``."""
    return cross_validate(
        data, build_param_grid(base, grid), metric, folds, parallelism=parallelism
    )


def random_search(
    data: TrainingData,
    base: Learner,
    space: Mapping[str, Sequence[Any]],
    n: int,
    metric: str = "auc",
    folds: int = 2,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> SearchResult:
    """Cross-validate up to ``n`` distinct combinations sampled from ``space`` using ``seed``."""
    learners = build_param_grid(base, space)
    sampled_learners = random.Random(seed).sample(learners, min(n, len(learners)))
    return cross_validate(data, sampled_learners, metric, folds, seed, parallelism)
