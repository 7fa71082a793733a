"""Train click models, save them with their feature lookups and record the runs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from clickflow import layout
from clickflow.features.lookups import FeatureLookup, TrainingSet
from clickflow.jobs.prepare import LARGE_CAP, capped_sample, filter_valid_labels
from clickflow.models.learners import Forest, Learner, parameters
from clickflow.models.package import ModelPackage, load_package, save_package
from clickflow.models.runs import TrainingRun, record_runs
from clickflow.models.scoring import predict
from clickflow.models.trained import TrainedModel
from clickflow.models.training import TrainingData, fit_pipeline
from clickflow.operators.profile import null_attrition
from clickflow.operators.roc import roc_auc
from clickflow.sources.catalog import database_folder
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import ScratchTable, run_in_parallel, generate_unique_name

# The max_bins setting for large forests, and the values compared by `compare_bin_limits`.
LARGE_FOREST = Forest(max_bins=30_000)
BIN_LIMITS = (30_000, 12_000, 10_000)

_COLUMN_ROLES = (layout.NUMERIC_INPUTS, layout.CATEGORICAL_INPUTS, layout.LABEL)


def training_data(df: DataFrame, partitions: int | None = None) -> TrainingData:
    """Build reusable training data from the usable rows that have a valid label."""
    return TrainingData(
        filter_valid_labels(df), *_COLUMN_ROLES, layout.ROW_ID, partitions
    )


def fit_click_model(df: DataFrame, learner: Learner) -> TrainedModel:
    """Fit a single model on the usable rows that have a valid label."""
    return fit_pipeline(filter_valid_labels(df), *_COLUMN_ROLES, learner, layout.ROW_ID)


def save_model(
    model: TrainedModel,
    data: TrainingData,
    lookups: Sequence[FeatureLookup],
    database: str,
) -> str:
    """Save a model and its lookups under the database location, and return the model path."""
    model_path = f"{database_folder(data.spark, database)}/_models/{generate_unique_name('model')}"
    save_package(ModelPackage(model, lookups), model_path, data.rows)
    return model_path


def build_run_record(
    experiment: str,
    learner: Learner,
    data: TrainingData,
    metrics: Mapping[str, float | None],
    model_path: str | None = None,
) -> TrainingRun:
    """Build the run record for a single fit on ``data``."""
    tags = {
        "usecase": "classification",
        "n_clicks": str(data.class_sizes[layout.CLICK]),
        "n_others": str(data.class_sizes[layout.NO_CLICK]),
    }
    params = parameters(learner)
    return TrainingRun(
        experiment, repr(learner), params, metrics, tags, model_path, data.started_at
    )


def compare_bin_limits(
    train_set: TrainingSet,
    database: str,
    bin_limits: Sequence[int] = BIN_LIMITS,
    cap: int = LARGE_CAP,
) -> DataFrame:
    """Fit, save and record one forest per ``max_bins`` value on the same class-capped sample.

    Each output row reports the row count at each preparation step, plus the reloaded model's tree
    count and training AUC. The sample is materialized once, so the work after sampling is bounded
    by ``cap`` regardless of the log size.
    """
    spark = train_set.rows.sparkSession
    sample_table, ((n_initial, n_usable),) = run_in_parallel(
        spark,
        [
            lambda: ScratchTable(
                capped_sample(train_set.usable_rows(), cap, cap), "sample"
            ),
            null_attrition(train_set.rows).collect,
        ],
    )

    def run_trial(data: TrainingData, max_bins: int) -> tuple[TrainingRun, tuple]:
        learner = Forest(max_bins=max_bins)
        model_path = save_model(data.fit(learner), data, train_set.lookups, database)
        model = load_package(spark, model_path).model
        auc = (
            roc_auc(predict(model, data.rows), layout.LABEL, "probability")
            .collect()[0]
            .auc
        )
        run = build_run_record(
            "bin_limits", learner, data, {"train_auc": auc}, model_path
        )
        return run, (
            max_bins,
            n_initial,
            n_usable,
            data.n_rows,
            model.classifier.getNumTrees,
            auc,
        )

    with sample_table as sample_df:
        data = training_data(sample_df)
        trials = [partial(run_trial, data, limit) for limit in bin_limits]
        runs, rows = zip(*run_in_parallel(spark, trials))
    record_runs(spark, database, runs)
    schema = (
        "max_bins int, n_initial bigint, n_usable bigint, n_train bigint, n_trees int,"
        " train_auc double"
    )
    return create_small_dataframe(spark, rows, schema)
