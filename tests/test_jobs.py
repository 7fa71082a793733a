"""Tests for the output and resume behavior of jobs that ingest files or modify persisted state."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickflow import cli, layout
from clickflow.jobs import evaluate, fares, feature_store, load, score, search, workflow
from clickflow.models.learners import Forest
from clickflow.models.package import read_input_example
from clickflow.models.registry import RegistryStore
from clickflow.models.runs import read_runs
from clickflow.plans.inputs import PlanInputs
from clickflow.sources.catalog import TableExistsError, read_table, save_table
from clickflow.workspace import generate_unique_name
from tests.awkward import TAXI_HEADER
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    large_scale_plans,
    collect_sorted_rows,
    session_settings,
)


def make_click_line(**overrides: object) -> str:
    values = dict.fromkeys(layout.COLUMNS, "1") | overrides
    return "\t".join(map(str, values.values())) + "\n"


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def stop(*args, **kwargs):
    raise InterruptedError("stopped")


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create synthetic landing files with a few malformed lines. A high ``_c1`` means a click."""
    landing_dir = tmp_path / "landing"
    lines = [
        make_click_line(_c0=int(n % 10 > 6), _c1=n % 10, _c17=f"k{n % 3}")
        for n in range(200)
    ]
    write(landing_dir / "clicks/train/1.tsv", "".join(["0\t1.5\n", "\t\t\n", *lines]))
    write(
        landing_dir / "clicks/test/2.tsv",
        "".join([*lines[:30], make_click_line(_c17="unknown")]),
    )
    write(
        landing_dir / "taxi/train/1.csv.gz",
        f'{TAXI_HEADER}\n1,2,3,"a, b",5,6,7,8,9\n\n2\n',
    )
    (landing_dir / "taxi/test").mkdir()
    return landing_dir


def test_resumed_load_writes_only_unfinished_tables(
    spark, landing, tmp_path, monkeypatch
):
    load_args = (
        spark,
        str(landing),
        generate_unique_name("load"),
        "spark_catalog",
        str(tmp_path / "db"),
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            load,
            "typed_clicks",
            lambda raw_df: raw_df.select(F.raise_error("stopped").cast("int")),
        )
        with pytest.raises(Exception, match="stopped"):
            load.load_datasets(*load_args)
    completed_table_files = {
        table.name: read_table(spark, f"{load_args[2]}.{table.name}").inputFiles()
        for table in spark.catalog.listTables(load_args[2])
    }
    assert set(completed_table_files) == {
        "ads_click_train",
        "ads_click_test",
        "taxi_train",
        "taxi_test",
    }

    tables = load.load_datasets(*load_args)
    assert {
        name: tables[name].inputFiles() for name in completed_table_files
    } == completed_table_files
    assert collect_sorted_rows(load.summarize_tables(tables)) == [
        ("ads_click_test", 31, 40, 0),
        ("ads_click_test_silver", 31, 40, 0),
        ("ads_click_train", 201, 40, 38),
        ("ads_click_train_silver", 201, 40, 39),
        ("taxi_test", 0, 9, 0),
        ("taxi_train", 2, 9, 8),
    ]


@pytest.mark.parametrize(
    "loader, folder, table",
    [
        (load.load_click_files, "clicks", "ads_click_test_silver"),
        (load.load_taxi_files, "taxi", "taxi_test"),
    ],
)
def test_initial_load_writes_nothing_if_a_target_table_exists(
    spark, database, landing, loader, folder, table
):
    save_table(spark.range(1), f"{database}.{table}")
    with pytest.raises(TableExistsError):
        loader(spark, str(landing / folder), database)
    assert [table_info.name for table_info in spark.catalog.listTables(database)] == [
        table
    ]


def test_large_gzip_input_is_written_by_multiple_tasks(
    spark, database, tmp_path, monkeypatch
):
    trips = "".join(f"{n},1.5\n" for n in range(2000))
    for split in layout.SPLITS:
        write(tmp_path / f"{split}/1.csv.gz", f"{TAXI_HEADER}\n{trips}")
    monkeypatch.setattr(load, "LARGE_GZIP_BYTES", 100)
    with large_scale_plans(spark):
        train_df = load.load_taxi_files(spark, str(tmp_path), database)["train"]
    assert len(train_df.inputFiles()) > 1
    assert sorted(int(row.trip_key) for row in train_df.collect()) == list(range(2000))


def test_load_preserves_file_and_line_order(spark, database, tmp_path):
    for file_id, n_lines in [(9, 300), (10, 900)]:
        lines = [
            make_click_line(_c17=n // 100, _c19=f"{file_id}:{n}")
            for n in range(n_lines)
        ]
        write(tmp_path / f"train/{file_id}.tsv", "".join(lines))
    (tmp_path / "test").mkdir()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        typed_df = load.load_click_files(spark, str(tmp_path), database)["train"]
    expected = [
        (str(key), f"{9 if key < 3 else 10}:{100 * key}", 2) for key in range(9)
    ]
    assert (
        collect_sorted_rows(feature_store.extract_first_seen_features(typed_df))
        == expected
    )


def test_interrupted_workflow_resumes_without_rerunning_completed_stages(
    spark, database, landing, monkeypatch
):
    def run_workflow():
        return workflow.files_to_scores(
            spark, str(landing / "clicks"), database, learner=Forest()
        )

    unrelated_version = RegistryStore(spark, database).register(
        score.MODEL_NAME, "another/model"
    )
    for target, step in [(workflow, "training_data"), (RegistryStore, "register")]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, step, stop)
            run_workflow()
    for target, completed_step in [
        (load, "save_table"),
        (feature_store, "materialize"),
        (workflow, "training_data"),
    ]:
        monkeypatch.setattr(
            target, completed_step, lambda *args: pytest.fail("A stage was redone.")
        )
    for target, step in [(RegistryStore, "promote"), (workflow, "score_log")]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, step, stop)
            run_workflow()

    scores = run_workflow().collect()
    assert len(scores) == run_workflow().count() == 31
    assert [row._c17 for row in scores if row.prediction is None] == ["unknown"]
    assert brute_force_auc([(row._c0, row.probability) for row in scores]) == 1
    registry = RegistryStore(spark, database).read()
    stages = collect_sorted_rows(registry.stages().select("version", "stage"))
    assert stages == [(unrelated_version.version, "None"), (2, "Production")]
    assert read_runs(spark, database).count() == registry.requests.count() == 1


def test_search_logs_trials_and_replaces_production_version(spark, awkward_dir):
    inputs = PlanInputs(spark, awkward_dir, publish=True)
    store = inputs.copy_registry()
    previous_version = store.read().find(score.MODEL_NAME, stage="Production")
    best_version = search.search_and_promote(
        inputs.usable_train, inputs.lookups, store, score.MODEL_NAME, minutes=0
    )
    stages = {row.version_id: row.stage for row in store.read().stages().collect()}
    assert (stages[previous_version.version_id], stages[best_version.version_id]) == (
        "Archived",
        "Production",
    )
    assert best_version.version == 11

    runs = read_runs(spark, inputs.database).collect()
    assert len({json.loads(run.params)["family"] for run in runs}) == len(runs) == 3
    assert (
        min(runs, key=lambda run: run.metrics["log_loss"]).package
        == best_version.package
    )
    example_df = read_input_example(spark, best_version.package)
    assert example_df.columns == [*layout.NUMERIC_INPUTS, *layout.CATEGORICAL_INPUTS]
    assert example_df.count() == 10

    store.promote(previous_version)
    rollback_scores_df = score.score_log(
        store.read(score.forest_inputs(inputs.lookups)), inputs.test
    )
    assert (
        collect_sorted_rows(rollback_scores_df)
        == collect_sorted_rows(score.score_log(inputs.registry, inputs.test))
        != []
    )


def test_fare_model_trains_on_valid_trips_and_scores_trips_with_coordinates(
    spark, database, tmp_path
):
    def make_trip_line(n: int, fare: str | None = None, lon: str = "10.0") -> str:
        return f"{n},{fare or 3 + n % 50 / 2},2024-01-01T10:00:00,z,{lon},50,10,50.{n % 50:03},1\n"

    # Synthetic trips, including some invalid records.
    invalid_lines = [
        make_trip_line(1, "-5"),
        make_trip_line(1, "1e3"),
        make_trip_line(1, lon="0"),
        make_trip_line(1, lon=" 10"),
        "7\n",
    ]
    for split, n_valid in {"train": 600, "test": 50}.items():
        lines = [
            TAXI_HEADER + "\n",
            *map(make_trip_line, range(n_valid)),
            *invalid_lines,
        ]
        write(tmp_path / f"{split}/1.csv.gz", "".join(lines))
    rows = fares.predict_fares(spark, str(tmp_path), database).collect()
    assert [(row.fare, row.predicted_fare is None) for row in rows[50:]] == [
        (-5.0, False),
        (None, False),
        (3.5, True),
        (3.5, True),
        (None, True),
    ]
    rmse = (sum((row.fare - row.predicted_fare) ** 2 for row in rows[:50]) / 50) ** 0.5
    assert (
        all((row.n_train, row.rmse) == (600, pytest.approx(rmse)) for row in rows)
        and rmse < 1
    )


def test_promotion_and_evaluation_are_idempotent(spark, awkward_dir):
    inputs = PlanInputs(spark, awkward_dir)
    store = inputs.copy_registry()
    scores_df = inputs.table("run_scores")
    runs_df = inputs.table("training_runs")
    first_result = evaluate.promote_best_versions(store, scores_df).collect()
    n_requests = store.read().requests.count()
    second_result = evaluate.promote_best_versions(store, scores_df).collect()
    assert any(row.stage_before != row.stage_after for row in first_result)
    assert all(row.stage_before == row.stage_after for row in second_result)
    assert store.read().requests.count() == n_requests

    table_name = f"{inputs.database}.run_metrics"
    report = collect_sorted_rows(
        evaluate.record_evaluation(scores_df, runs_df, table_name)
    )
    assert_same_rows(
        collect_sorted_rows(
            evaluate.record_evaluation(
                scores_df, runs_df.filter("run_id < 3"), table_name
            )
        ),
        report,
    )


def test_partial_rescoring_preserves_other_predictions(spark, awkward_dir):
    inputs = PlanInputs(spark, awkward_dir)
    table_name = f"{inputs.database}.predictions"
    initial_rows = collect_sorted_rows(
        score.refresh_predictions(inputs.registry, inputs.test, table_name)
    )
    cutoff_id = initial_rows[len(initial_rows) // 2][0]
    subset_df = inputs.test.filter(F.col("row_id") < cutoff_id)
    expected = [
        (*row[:3], *row[1:3]) if row[0] < cutoff_id else row for row in initial_rows
    ]
    assert (
        collect_sorted_rows(
            score.refresh_predictions(inputs.registry, subset_df, table_name)
        )
        == expected
    )
    with pytest.raises(ValueError, match="lacks the columns _c3"):
        score.score_log(inputs.registry, inputs.test.drop("_c3"))


@pytest.fixture
def command(spark, database, capsys):
    """Provide a function that runs a CLI command on the test database and returns its stdout."""

    def run_cli(*cli_args: str) -> str:
        cli.main(["--database", database, *cli_args])
        return capsys.readouterr().out

    return run_cli


def test_cli_runs_pipeline_end_to_end(spark, database, landing, command):
    assert "ads_click_train_silver" in command("load", "--landing", str(landing))
    assert "ads_features_numerical" in command("features")
    assert "test_auc" in command("train", "--balanced", "--partitions", "2")
    command(
        "train",
        "--run-name",
        "tiny",
        "--tag",
        "by=me",
        "--max-clicks",
        "3",
        "--bins",
        "3",
    )
    runs = {run.run_name: run for run in read_runs(spark, database).collect()}
    assert (
        json.loads(runs["tiny"].tags).items() >= {"by": "me", "n_clicks": "3"}.items()
    )
    assert "tiny" in command("report")
    with pytest.raises(SystemExit, match="No version"):
        command("score")
    command("choose")
    production_version = (
        RegistryStore(spark, database).read().find(score.MODEL_NAME, stage="Production")
    )
    assert production_version.package == runs["forest"].package
    assert "Archived" in command("promote")
    assert "click_model" in command("compare")
    assert "inserted" in command("features", "--source", "ads_click_test", "--refresh")
    command("score", "--output", "scores")
    assert (
        read_table(spark, f"{database}.scores").filter("prediction IS NOT NULL").count()
        == 31
    )


def test_cli_runs_plans_and_streaming_jobs(spark, awkward_dir, tmp_path, command):
    assert "n_invalid" in command(
        "plan", "--name", "confusion_counts", "--data-dir", awkward_dir
    )
    stream_input_dir = str(tmp_path / "arrivals")
    PlanInputs(spark, awkward_dir).train.write.parquet(stream_input_dir)
    assert "too_sparse" in command(
        "follow", "--job", "null_profile", "--arrivals", stream_input_dir
    )
    assert "_c89" in command(
        "follow", "--job", "features", "--arrivals", stream_input_dir
    )
