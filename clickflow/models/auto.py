"""Automatic classifier selection and hyperparameter tuning within a time budget."""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from clickflow.functions.draws import DEFAULT_SEED, hash_fraction
from clickflow.models.learners import BoostedTrees, Forest, Learner, Logistic
from clickflow.models.trained import TrainedModel
from clickflow.models.training import TrainingData
from clickflow.models.tuning import (
    METRIC_SIGNS,
    SearchResult,
    Trial,
    select_best_trial,
    require_metric,
)
from clickflow.operators.metrics import binary_metrics
from clickflow.workspace import run_in_parallel

# The first configuration of each family is always evaluated; the rest only for the best family.
CANDIDATE_LEARNERS = (
    BoostedTrees(),
    BoostedTrees(num_trees=20, step_size=0.2),
    BoostedTrees(num_trees=20, max_depth=4, step_size=0.1),
    Forest(),
    Forest(max_depth=8),
    Forest(num_trees=50, max_depth=8),
    Logistic(),
    Logistic(penalty=0.003),
    Logistic(penalty=0.001),
)


def auto_classify(
    data: TrainingData,
    metric: str = "log_loss",
    timeout_minutes: float = 15,
    candidates: Sequence[Learner] = CANDIDATE_LEARNERS,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    parallelism: int = 3,
) -> SearchResult:
    """Compare classifier families on a single validation set, then tune the best family.

    Every family is evaluated once regardless of the time budget. Additional trials start only
    before the deadline, and running trials always finish. Ties are broken alphabetically by family.
    The best trial's model is returned without refitting, so the recorded metrics apply to it. They
    include ``n_rows``, the size of the validation set.
    """
    require_metric(metric)
    deadline = time.monotonic() + 60 * timeout_minutes
    is_validation = (
        hash_fraction(F.col(data.id_col), "validation", seed) < validation_fraction
    )
    trials: list[Trial] = []
    models: dict[Learner, TrainedModel] = {}

    def fit_and_evaluate(
        learner: Learner, enforce_deadline: bool
    ) -> dict[str, float | None] | None:
        if enforce_deadline and time.monotonic() >= deadline:
            return None
        models[learner], predictions = data.fit_part(
            learner, ~is_validation, 1 - validation_fraction
        )
        metrics_df = binary_metrics(predictions, data.label)
        return metrics_df.select("n_rows", *METRIC_SIGNS).collect()[0].asDict()

    def run_trials_and_select_best(
        learners: Sequence[Learner], enforce_deadline: bool
    ) -> Trial:
        tasks = [
            partial(fit_and_evaluate, learner, enforce_deadline) for learner in learners
        ]
        for learner, metrics in zip(
            learners, run_in_parallel(data.spark, tasks, parallelism)
        ):
            if metrics is not None:
                trials.append(Trial(len(trials) + 1, learner, metrics))
        return select_best_trial(
            sorted(trials, key=lambda trial: trial.learner.family), metric
        )

    learners_by_family: dict[str, list[Learner]] = {}
    for learner in candidates:
        learners_by_family.setdefault(learner.family, []).append(learner)
    best_baseline = run_trials_and_select_best(
        [learners[0] for learners in learners_by_family.values()],
        enforce_deadline=False,
    )
    best_trial = run_trials_and_select_best(
        learners_by_family[best_baseline.learner.family][1:], enforce_deadline=True
    )
    return SearchResult(tuple(trials), best_trial, models[best_trial.learner])
