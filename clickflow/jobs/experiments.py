"""Named training runs with test prediction logging and model selection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.features.lookups import FeatureLookup
from clickflow.jobs import prepare
from clickflow.jobs.evaluate import LABEL, record_evaluation
from clickflow.jobs.train import (
    LARGE_FOREST,
    build_run_record,
    save_model,
    training_data,
)
from clickflow.models.learners import Learner
from clickflow.models.registry import RegistryStore
from clickflow.models.runs import (
    TrainingRun,
    log_predictions,
    new_id,
    read_runs,
    read_scores,
    record_runs,
)
from clickflow.models.scoring import predict
from clickflow.operators.metrics import (
    CONFUSION_COLUMNS,
    HOLDOUT_METRICS,
    binary_metrics,
    holdout_metric_columns,
)
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import run_in_parallel

METRICS_TABLE = "run_metrics"


@dataclass(frozen=True)
class RunPlan:
    """Training run configuration. ``clicks`` and ``others`` cap the click and non-click rows.

    A ``balanced`` run samples both classes equally, limited by the caps and the minority class size.
    """

    name: str
    learner: Learner = LARGE_FOREST
    clicks: int = prepare.LARGE_CAP
    others: int = prepare.LARGEST_NO_CLICK_CAP
    balanced: bool = False
    tags: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def sample(self, df: DataFrame) -> DataFrame:
        """Sample this run's training data from the usable rows in ``df``."""
        if self.balanced:
            return prepare.balanced_sample(df, min(self.clicks, self.others))
        return prepare.capped_sample(df, self.clicks, self.others)


@dataclass(frozen=True)
class RunResult:
    """A recorded run, its training row count, and a single-row report of counts and metrics."""

    run: TrainingRun
    n_train: int
    report: DataFrame


def train_and_evaluate(
    config: RunPlan,
    train_df: DataFrame,
    test_df: DataFrame,
    lookups: Sequence[FeatureLookup],
    database: str,
    experiment: str,
) -> RunResult:
    """Fit and save a model, log its predictions on labelled test rows, and record the run.

    Metrics are computed from the logged predictions so they are consistent with later reports.
    """
    spark, run_id = train_df.sparkSession, new_id()
    data = training_data(config.sample(train_df), config.partitions)
    model = data.fit(config.learner)

    def evaluate_model() -> DataFrame:
        scored_df = predict(model, prepare.filter_valid_labels(test_df))
        logged_df = log_predictions(
            scored_df, layout.ROW_ID, layout.LABEL, database, run_id
        )
        report_df = binary_metrics(logged_df, LABEL).select(
            F.lit(data.class_sizes[layout.CLICK]).cast("bigint").alias("n_clicks"),
            F.lit(data.class_sizes[layout.NO_CLICK]).cast("bigint").alias("n_others"),
            F.col("n_rows").alias("n_test"),
            *CONFUSION_COLUMNS,
            *holdout_metric_columns(),
            "log_loss",
        )
        return create_small_dataframe(spark, report_df.collect(), report_df.schema)

    save = partial(save_model, model, data, lookups, database)
    model_dir, report_df = run_in_parallel(spark, [save, evaluate_model])
    metrics = report_df.select(*HOLDOUT_METRICS, "log_loss").first().asDict()
    run = build_run_record(experiment, config.learner, data, metrics, model_dir)
    sampling_params = {
        "clicks": config.clicks,
        "others": config.others,
        "balanced": config.balanced,
    }
    params = {**run.params, **sampling_params}
    tags = {**run.tags, **config.tags}
    run = replace(run, run_id=run_id, name=config.name, params=params, tags=tags)
    record_runs(spark, database, [run])
    return RunResult(run, data.n_rows, report_df.drop("log_loss"))


def compare_and_promote(
    configs: Sequence[RunPlan],
    train_df: DataFrame,
    test_df: DataFrame,
    lookups: Sequence[FeatureLookup],
    store: RegistryStore,
    model_name: str,
) -> DataFrame:
    """Train and register one version per config, and promote the one with the lowest test log loss.

    Ties go to the later config. `METRICS_TABLE` is updated with metrics for these and all earlier
    runs. Returns these runs' logged predictions with training size, version, metrics and stage.
    """
    spark, database = store.spark, store.database
    results = [
        train_and_evaluate(config, train_df, test_df, lookups, database, model_name)
        for config in configs
    ]
    runs = [result.run for result in results]
    scores_df = read_scores(spark, database)
    record_evaluation(
        scores_df, read_runs(spark, database), f"{database}.{METRICS_TABLE}"
    )

    versions = {
        run.run_id: store.register(model_name, run.package, run.run_id) for run in runs
    }
    if evaluated_runs := [
        run for run in reversed(runs) if run.metrics["log_loss"] is not None
    ]:
        store.promote(
            versions[
                min(evaluated_runs, key=lambda run: run.metrics["log_loss"]).run_id
            ]
        )

    new_versions_df = store.read().stages().filter(F.col("run_id").isin(list(versions)))
    stages = {row.run_id: (row.version, row.stage) for row in new_versions_df.collect()}
    run_summaries = [
        (
            run.run_id,
            run.name,
            result.n_train,
            run.metrics["test_auc"],
            run.metrics["log_loss"],
        )
        + stages[run.run_id]
        for run, result in zip(runs, results)
    ]
    schema = (
        "run_id bigint, run_name string, n_train bigint, test_auc double, log_loss double,"
        " version int, stage string"
    )
    return scores_df.join(
        F.broadcast(create_small_dataframe(spark, run_summaries, schema)), "run_id"
    ).select(
        "run_name",
        F.col("impression_id").alias(layout.ROW_ID),
        *(LABEL, "n_train", "version", "probability", "prediction"),
        *("test_auc", "log_loss", "stage"),
    )
