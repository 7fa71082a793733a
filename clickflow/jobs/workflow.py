"""End-to-end pipeline: load, build features, train, register and score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.features.lookups import FeatureLookup
from clickflow.jobs.feature_store import build_feature_store
from clickflow.jobs.load import load_click_files
from clickflow.jobs.prepare import usable_rows
from clickflow.jobs.score import MODEL_NAME, score_log
from clickflow.jobs.train import build_run_record, save_model, training_data
from clickflow.models.learners import Forest, Learner
from clickflow.models.registry import PRODUCTION, RegistryStore
from clickflow.models.runs import read_runs, record_runs
from clickflow.sources.catalog import open_database, read_table, save_table

EXPERIMENT = "files_to_scores"
SCORES_TABLE = "ads_click_scores"


def files_to_scores(
    spark: SparkSession,
    folder: str,
    database: str,
    catalog: str | None = None,
    location: str | None = None,
    learner: Learner = Forest(),
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Run the pipeline on the click files under ``folder`` and return the scored test table.

    Each stage persists its output in the database and is skipped if that output exists, so
    rerunning an interrupted pipeline resumes where it stopped.
    """
    database = open_database(spark, database, catalog, location)
    scores_table = f"{database}.{SCORES_TABLE}"
    if not spark.catalog.tableExists(scores_table):
        logs = load_click_files(spark, folder, database, resume=True)
        lookups = build_feature_store(spark, logs["train"], database, resume=True)
        run_id, model_path = _get_or_train_package(
            logs["train"], lookups, database, learner
        )
        store = RegistryStore(spark, database)
        version = store.read().find(model_name, run_id=run_id)
        if version is None:
            store.promote(store.register(model_name, model_path, run_id))
        elif version != store.read().find(model_name, stage=PRODUCTION):
            store.promote(version)
        save_table(score_log(store.read(), logs["test"], model_name), scores_table)
    return read_table(spark, scores_table)


def _get_or_train_package(
    train: DataFrame, lookups: Sequence[FeatureLookup], database: str, learner: Learner
) -> tuple[int, str]:
    """Return the pipeline's run ID and model path, training a model if no run is recorded."""
    spark = train.sparkSession
    run = read_runs(spark, database).filter(F.col("experiment") == EXPERIMENT).first()
    if run is None:
        data = training_data(usable_rows(train, lookups))
        model_path = save_model(data.fit(learner), data, lookups, database)
        run = build_run_record(EXPERIMENT, learner, data, {}, model_path)
        record_runs(spark, database, [run])
    return run.run_id, run.package
