"""Experiment tracking: the parameters, metrics, predictions and model location of each run."""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.sources.catalog import ensure_table, read_table, save_table
from clickflow.sources.frames import create_small_dataframe

RUNS_TABLE = "training_runs"
RUNS_SCHEMA = (
    "run_id bigint, experiment string, run_name string, params string, tags string,"
    " started_at timestamp_ntz, metrics map<string, double>, package string"
)
SCORES_TABLE = "run_scores"
SCORES_SCHEMA = (
    "impression_id bigint, run_id bigint, label int, probability double, prediction double,"
    " scored_at timestamp_ntz"
)


def new_id() -> int:
    """Generate a random positive 64-bit ID, so that concurrent jobs need no coordination."""
    return uuid.uuid4().int % 2**62


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the ``timestamp_ntz`` columns."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class TrainingRun:
    """A training run for one set of hyperparameters. ``package`` is its model folder, if saved."""

    experiment: str
    name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    tags: Mapping[str, str] = field(default_factory=dict)
    package: str | None = None
    started_at: datetime = field(default_factory=utc_now)
    run_id: int = field(default_factory=new_id)


def record_runs(
    spark: SparkSession, database: str, runs: Iterable[TrainingRun]
) -> None:
    """Atomically append runs to the database's runs table."""
    rows = [
        (
            run.run_id,
            run.experiment,
            run.name,
            json.dumps(run.params),
            json.dumps(run.tags),
            run.started_at,
            dict(run.metrics),
            run.package,
        )
        for run in runs
    ]
    runs_df = create_small_dataframe(spark, rows, RUNS_SCHEMA).coalesce(1)
    save_table(runs_df, f"{database}.{RUNS_TABLE}", mode="append")


def read_runs(spark: SparkSession, database: str) -> DataFrame:
    """Read the runs table, creating an empty one if it does not exist."""
    ensure_table(spark, f"{database}.{RUNS_TABLE}", RUNS_SCHEMA)
    return read_table(spark, f"{database}.{RUNS_TABLE}")


def log_predictions(
    scored: DataFrame, id_col: str, label: str, database: str, run_id: int
) -> DataFrame:
    """Append a run's predictions to the scores table and return the stored rows."""
    predictions = scored.select(
        F.col(id_col).alias("impression_id"),
        F.lit(run_id).alias("run_id"),
        F.col(label).alias("label"),
        "probability",
        "prediction",
        F.lit(utc_now().isoformat()).cast("timestamp_ntz").alias("scored_at"),
    )
    table = f"{database}.{SCORES_TABLE}"
    save_table(predictions.to(StructType.fromDDL(SCORES_SCHEMA)), table, mode="append")
    return read_table(scored.sparkSession, table).filter(F.col("run_id") == run_id)


def read_scores(spark: SparkSession, database: str) -> DataFrame:
    """Read the scores table, creating an empty one if it does not exist."""
    ensure_table(spark, f"{database}.{SCORES_TABLE}", SCORES_SCHEMA)
    return read_table(spark, f"{database}.{SCORES_TABLE}")
