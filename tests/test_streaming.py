"""Streams end with the batch result, across restarts, late files and a batch given twice."""

import os
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickflow import layout, settings
from clickflow.jobs.evaluate import filter_valid_scores
from clickflow.jobs.feature_store import (
    extract_first_seen_features,
    get_published_lookups,
    read_feature_store,
)
from clickflow.jobs.load import load_click_files
from clickflow.jobs.prepare import pruned, usable_rows
from clickflow.jobs.train import save_model, training_data
from clickflow.models.learners import Forest, Logistic
from clickflow.models.registry import RegistryStore
from clickflow.models.scoring import score_batch, score_stage
from clickflow.operators.metrics import binary_metrics
from clickflow.operators.profile import null_profile
from clickflow.plans.inputs import PlanInputs
from clickflow.sources.catalog import read_table
from clickflow.streaming import features, monitoring, scoring, sinks
from clickflow.streaming.ingest import RAW_TABLE, TYPED_TABLE, ingest_click_stream
from clickflow.streaming.scoring import score_stream
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


@pytest.fixture
def inputs(spark, awkward_dir) -> PlanInputs:
    return PlanInputs(spark, awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Feeds a table to a stream in three deliveries, restarting it for each.

    A stream that updates a table is also stopped once, between applying a batch and noting it.
    """
    stops, update_table = [1], sinks.update_table

    def stopping_once(stream, table, apply_batch, *args, **kwargs):
        def apply_then_stop(batch, batch_id):
            apply_batch(batch, batch_id)
            if batch_id in stops:
                raise InterruptedError(f"stopped after batch {stops.pop()}")

        return update_table(stream, table, apply_then_stop, *args, **kwargs)

    for module in (features, monitoring, scoring):
        monkeypatch.setattr(module, "update_table", stopping_once)

    def run(table, start) -> bool:
        folder = str(tmp_path / "arrivals")
        for part in range(3):
            delivery = table.filter(F.pmod(F.xxhash64(table.columns[0]), 3) == part)
            delivery.write.mode("append").parquet(folder)
            try:
                start(
                    sinks.create_file_stream_reader(spark)
                    .schema(table.schema)
                    .parquet(folder)
                )
            except StreamingQueryException as stopped:
                assert "stopped after batch 1" in str(stopped)
        return not stops

    return run


def test_files_are_loaded_once_however_late_they_are(spark, database, tmp_path):
    def land(name: str, text: str, modified: int) -> None:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (modified, modified))

    # Made-up lines, one with a corrupted number.
    land("train/1.tsv", "1\t 7 \n1\t 7 \n\t\n", 1_700_000_000)
    land("train/2.tsv", "0\t1.5\n", 1_700_000_001)
    ingest_click_stream(spark, str(tmp_path), database, files_per_batch=1)
    land("test/1.tsv", "0\t3\n", 1_000_000_000)
    for _ in range(2):
        ingest_click_stream(spark, str(tmp_path), database)

    raw, typed = (
        read_table(spark, f"{database}.{name}") for name in (RAW_TABLE, TYPED_TABLE)
    )
    assert collect_sorted_rows(raw.select("_c1")) == [
        (" 7 ",),
        (" 7 ",),
        ("1.5",),
        ("3",),
    ]
    assert collect_sorted_rows(
        typed.select("split", "file_id", "_c0", "_c1", "_c39")
    ) == [
        ("test", 1, 0, 3, None),
        ("train", 1, 1, 7, None),
        ("train", 1, 1, 7, None),
        ("train", 2, 0, None, None),
    ]


def test_a_running_ingest_picks_up_new_files(spark, database, tmp_path):
    (tmp_path / "train").mkdir()
    query = ingest_click_stream(
        spark, str(tmp_path), database, every="100 milliseconds"
    )
    try:
        upload = tmp_path / "train" / "_1.tsv"
        upload.write_text("1\n0\n")
        upload.rename(upload.with_name("1.tsv"))
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_table(spark, f"{database}.{TYPED_TABLE}").count() == 2


def test_streamed_rows_get_the_ids_of_a_batch_load_and_can_be_trained_on(
    spark, database, tmp_path
):
    (tmp_path / "in/test").mkdir(parents=True)
    (tmp_path / "in/train").mkdir()
    for file_id in (10, 9):
        fields = [
            [n % 2, *[f"{file_id}{n}"] * 16, n % 7, *"x" * 22] for n in range(200)
        ]
        lines = ["\t".join(map(str, values)) for values in fields]
        (tmp_path / f"in/train/{file_id}.tsv").write_text("\n".join(lines))
    loaded = load_click_files(spark, str(tmp_path / "in"), database)["train"]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        ingest_click_stream(spark, str(tmp_path / "in"), database, files_per_batch=1)
    streamed = read_table(spark, f"{database}.{TYPED_TABLE}").filter("split = 'train'")
    assert collect_sorted_rows(streamed.select(loaded.columns)) == collect_sorted_rows(
        loaded
    )
    in_order = [int(f"{file_id}{n}") for file_id in (9, 10) for n in range(200)]
    assert [row._c1 for row in loaded.orderBy(layout.ROW_ID).collect()] == in_order

    streamed.write.parquet(str(tmp_path / "rows"))
    arriving = (
        sinks.create_file_stream_reader(spark)
        .schema(streamed.schema)
        .parquet(str(tmp_path / "rows"))
    )
    features.maintain_features(arriving, database)
    stored = read_feature_store(spark, database).drop(features.FIRST_ROW_ID)
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        extract_first_seen_features(loaded)
    )
    assert (
        training_data(usable_rows(streamed, get_published_lookups(database))).n_rows
        == 400
    )
    with pytest.raises(ValueError, match="row_id"):
        extract_first_seen_features(streamed.select("file_id", *layout.COLUMNS))


def test_lost_progress_is_noticed(spark, inputs, tmp_path, monkeypatch):
    scores = inputs.table("run_scores")
    table = f"{inputs.database}.daily"
    scores.write.parquet(str(tmp_path / "arrivals"))
    stream = (
        sinks.create_file_stream_reader(spark)
        .schema(scores.schema)
        .parquet(str(tmp_path / "arrivals"))
    )
    monitoring.track_daily_metrics(stream, table)
    monkeypatch.setattr(sinks, "progress_folder", lambda *_: str(tmp_path / "fresh"))
    with pytest.raises(sinks.LostProgressError):
        monitoring.track_daily_metrics(stream, table)


def test_features_end_as_the_first_occurrences(spark, inputs, deliver):
    assert deliver(
        inputs.train, lambda rows: features.maintain_features(rows, inputs.database)
    )
    expected = extract_first_seen_features(inputs.train, carry=[layout.ROW_ID])
    assert collect_sorted_rows(
        read_feature_store(spark, inputs.database)
    ) == collect_sorted_rows(expected)


def test_the_null_profile_counts_every_row_once(spark, inputs, deliver):
    table = f"{inputs.database}.profile"
    assert deliver(
        inputs.train, lambda rows: monitoring.track_null_profile(rows, table)
    )
    profile = read_table(spark, table)
    assert collect_sorted_rows(profile.drop("too_sparse")) == collect_sorted_rows(
        null_profile(inputs.train, layout.COLUMNS)
    )
    sparse = {row.column_name for row in profile.filter("too_sparse").collect()}
    assert sparse == set(layout.SPARSE_COLUMNS)


def test_daily_measures_count_every_row_on_its_own_day(spark, inputs, deliver):
    scores = inputs.table("run_scores")
    table = f"{inputs.database}.daily"
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert deliver(scores, lambda rows: monitoring.track_daily_metrics(rows, table))
    dated = (
        filter_valid_scores(scores)
        .withColumn("day", F.to_date("scored_at"))
        .filter("day IS NOT NULL")
    )
    expected = binary_metrics(dated, "label", ["run_id", "day"]).selectExpr(
        "run_id", "day", "n_rows", "tp + fn", "accuracy", "log_loss"
    )
    stored = read_table(spark, table).drop("n_right", "total_loss")
    assert_same_rows(collect_sorted_rows(stored), collect_sorted_rows(expected))


def test_unseen_categories_are_counted_once(spark, inputs, deliver):
    table = f"{inputs.database}.unseen"
    vocabulary = inputs.vocabulary
    assert deliver(
        inputs.test,
        lambda rows: monitoring.track_unseen_categories(rows, vocabulary, table),
    )
    expected = vocabulary.unseen_values(inputs.test, layout.ROW_ID).filter(
        "value IS NOT NULL"
    )
    assert (
        collect_sorted_rows(read_table(spark, table))
        == collect_sorted_rows(expected)
        != []
    )


@pytest.mark.parametrize("broadcast_bytes", [0, settings.BROADCAST_BYTES.default])
def test_each_impression_is_scored_once(spark, inputs, deliver, broadcast_bytes):
    table = f"{inputs.database}.scores"
    limits = [settings.BROADCAST_BYTES.key, settings.FOREST_BYTES.key]
    with session_settings(spark, dict.fromkeys(limits, broadcast_bytes)):
        assert deliver(
            inputs.test, lambda rows: score_stream(rows, inputs.registry, table)
        )

    # What a stopped write leaves behind, which no batch has committed.
    written = Path(urlparse(read_table(spark, table).inputFiles()[0]).path).parent
    shutil.copytree(
        written, written.parents[1] / "edition_999999999_0_stopped" / written.name
    )

    scores = read_table(spark, table)
    expected = score_stage(
        inputs.registry, "click_model", "Production", pruned(inputs.test), "string"
    )
    assert_same_rows(
        collect_sorted_rows(scores),
        collect_sorted_rows(expected.select(scores.columns)),
    )
    assert scores.count() == inputs.test.count()


@pytest.mark.parametrize(
    "learner", [Forest(num_trees=2), Logistic()], ids=["forest", "logistic"]
)
def test_a_stream_waits_for_a_model_and_uses_a_trained_one(
    spark, awkward_dir, tmp_path, learner
):
    inputs = PlanInputs(spark, awkward_dir, publish=True)
    store = RegistryStore(spark, inputs.database)
    table = f"{inputs.database}.scores"
    inputs.test.write.parquet(str(tmp_path / "arrivals"))
    stream = (
        sinks.create_file_stream_reader(spark)
        .schema(inputs.test.schema)
        .parquet(str(tmp_path / "arrivals"))
    )
    assert score_stream(stream, store.read(), table) is None

    data = training_data(inputs.usable_train, partitions=2)
    folder = save_model(data.fit(learner), data, inputs.lookups, inputs.database)
    store.promote(store.register("click_model", folder))
    score_stream(stream, store.read(), table)
    scores = read_table(spark, table).drop("version")
    expected = score_batch(folder, pruned(inputs.test), "string").select(scores.columns)
    assert collect_sorted_rows(scores) == collect_sorted_rows(expected)
