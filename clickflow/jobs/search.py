"""Tune forest hyperparameters and compare classifier families on a class-capped sample."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickflow.features.lookups import FeatureLookup
from clickflow.jobs.prepare import capped_sample
from clickflow.jobs.train import build_run_record, save_model, training_data
from clickflow.models.auto import auto_classify
from clickflow.models.learners import Forest, parameters
from clickflow.models.registry import ModelVersion, RegistryStore
from clickflow.models.runs import TrainingRun, record_runs
from clickflow.models.training import TrainingData
from clickflow.models.tuning import (
    SearchResult,
    select_best_trial,
    grid_search,
    random_search,
)
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import materialize

# Hyperparameter settings for grid search and random search.
GRID_FOREST = Forest(max_bins=10_000)
FOREST_GRID = {"num_trees": (5, 3)}
FOREST_SPACE = {"num_trees": (3, 5, 10, 20), "max_depth": (3, 5, 7)}
RANDOM_SEARCH_TRIALS = 4

SEARCH_MINUTES = 15


def prepare_search_data(df: DataFrame) -> TrainingData:
    """Sample usable rows for hyperparameter search. The sample is small, so it is materialized."""
    return training_data(materialize(capped_sample(df)))


def search_forest_grid(data: TrainingData) -> SearchResult:
    """Grid-search the tree count by two-fold cross-validated AUC, and refit the best model."""
    return grid_search(data, GRID_FOREST, FOREST_GRID)


def search_forest_randomly(
    data: TrainingData, n_trials: int = RANDOM_SEARCH_TRIALS
) -> SearchResult:
    """Randomly search tree count and depth by two-fold cross-validated AUC, and refit the best."""
    return random_search(data, Forest(), FOREST_SPACE, n_trials)


def search_families(
    data: TrainingData, minutes: float = SEARCH_MINUTES
) -> SearchResult:
    """Find the classifier with the lowest validation log loss."""
    return auto_classify(data, "log_loss", minutes)


def save_search_results(
    search: SearchResult,
    data: TrainingData,
    lookups: Sequence[FeatureLookup],
    database: str,
    experiment: str,
) -> TrainingRun:
    """Save the best model, record every trial as a run, and return the best trial's run."""
    model_path = save_model(search.model, data, lookups, database)
    runs = []
    for trial in search.trials:
        package_path = model_path if trial is search.best else None
        runs.append(
            build_run_record(
                experiment, trial.learner, data, trial.metrics, package_path
            )
        )
    record_runs(data.spark, database, runs)
    return next(run for run in runs if run.package)


def search_and_promote(
    df: DataFrame,
    lookups: Sequence[FeatureLookup],
    store: RegistryStore,
    model_name: str,
    minutes: float = SEARCH_MINUTES,
) -> ModelVersion:
    """Search classifier families on usable rows, register the best and promote it to Production."""
    data = prepare_search_data(df)
    best_run = save_search_results(
        search_families(data, minutes), data, lookups, store.database, model_name
    )
    version = store.register(model_name, best_run.package, best_run.run_id)
    store.promote(version)
    return version


def summarize_forest_trials(search: SearchResult, data: TrainingData) -> DataFrame:
    """Return one summary row per cross-validated forest."""
    rows = [
        (
            trial.number,
            trial.learner.num_trees,
            trial.learner.max_depth,
            data.n_rows,
            trial.metrics["auc"],
            trial is search.best,
        )
        for trial in search.trials
    ]
    schema = "trial int, num_trees int, max_depth int, n_rows bigint, mean_auc double, is_best boolean"
    return create_small_dataframe(data.spark, rows, schema)


def get_best_trial_per_family(search: SearchResult, data: TrainingData) -> DataFrame:
    """Return the trial with the lowest validation log loss for each classifier family."""
    rows = []
    for family in sorted({trial.learner.family for trial in search.trials}):
        family_trials = [
            trial for trial in search.trials if trial.learner.family == family
        ]
        best_trial = select_best_trial(family_trials, "log_loss")
        params = json.dumps(parameters(best_trial.learner))
        n_validation = best_trial.metrics["n_rows"]
        loss = best_trial.metrics["log_loss"]
        rows.append(
            (family, data.n_rows, n_validation, params, loss, best_trial is search.best)
        )
    schema = (
        "family string, n_rows bigint, n_validation bigint, params string, log_loss double,"
        " is_best boolean"
    )
    return create_small_dataframe(data.spark, rows, schema)
