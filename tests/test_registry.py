"""Tests for model registry versions, stage transitions and run tracking."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickflow.models.registry import (
    STAGES,
    TABLE_SCHEMAS,
    ForestInputs,
    MissingModelError,
    RegistryStore,
    resolve_current_stages,
)
from clickflow.models.runs import TrainingRun, read_runs, record_runs
from clickflow.models.scoring import score_stage
from clickflow.sources.frames import create_small_dataframe
from tests.support import collect_sorted_rows

MODEL_BY_VERSION = {1: "a", 2: "a", 3: "a", 4: "A", 5: "A"}
REQUESTS = st.lists(
    st.tuples(
        st.integers(1, 6), st.sampled_from([*STAGES, "Production"]), st.integers(0, 3)
    ),
    min_size=4,
    max_size=15,
)
START = datetime(2024, 1, 1)


def create_single_leaf_tree(spark, click_share):
    return create_small_dataframe(
        spark, [(0, 1, click_share)], "tree_no int, node_no int, click_share double"
    )


@given(REQUESTS)
def test_current_stages_match_request_log_replay(spark, requests):
    request_log = [
        (n, version, stage, START + timedelta(day))
        for n, (version, stage, day) in enumerate(requests)
    ]
    expected = dict.fromkeys(MODEL_BY_VERSION, "None")
    for _, version, stage, _ in sorted(
        request_log, key=lambda request: (request[3], request[0])
    ):
        if version not in MODEL_BY_VERSION:
            continue
        for other in expected:
            if (
                stage == expected[other] == "Production"
                and MODEL_BY_VERSION[other] == MODEL_BY_VERSION[version]
            ):
                expected[other] = "Archived"
        expected[version] = stage

    versions_df = create_small_dataframe(
        spark, MODEL_BY_VERSION.items(), "version_id bigint, model_name string"
    )
    requests_df = create_small_dataframe(
        spark, request_log[::-1] + request_log[:2], TABLE_SCHEMAS["stage_requests"]
    )
    assert {
        version_id: stage
        for version_id, _, stage in resolve_current_stages(
            versions_df, requests_df
        ).collect()
    } == expected


def test_promotion_archives_previous_version_and_switches_scoring_model(
    spark, database
):
    store = RegistryStore(spark, database)
    input_df = spark.range(1)

    def get_production_scores():
        scored_df = score_stage(
            store.read(ForestInputs(["id"])), "m", "Production", input_df, "string"
        )
        return collect_sorted_rows(
            scored_df.select("version", "probability", "prediction")
        )

    v1, v2 = (
        store.register("m", create_single_leaf_tree(spark, share))
        for share in (0.5, 0.9)
    )
    assert get_production_scores() == []
    future_requests = [(7, v1.version_id, "Production", datetime(2999, 1, 1))]
    store.add(
        stage_requests=create_small_dataframe(
            spark, future_requests, TABLE_SCHEMAS["stage_requests"]
        )
    )
    assert get_production_scores() == [(1, 0.5, "0")]
    store.promote(v2)
    assert get_production_scores() == [(2, 0.9, "1")]
    stages_df = store.read().stages().select("version", "stage")
    assert collect_sorted_rows(stages_df) == [(1, "Archived"), (2, "Production")]
    with pytest.raises(ValueError, match="stage"):
        store.promote(v1, "production")


def test_scoring_version_without_model_raises(spark, database):
    store = RegistryStore(spark, database)
    store.promote(store.register("m", create_single_leaf_tree(spark, 0.5).limit(0)))
    with pytest.raises(MissingModelError):
        score_stage(store.read(ForestInputs(["id"])), "m", "Production", spark.range(1))


def test_record_runs_appends_to_run_log(spark, database):
    assert read_runs(spark, database).isEmpty()
    for number in (1, 2):
        record_runs(
            spark,
            database,
            [TrainingRun("e", "r", {"n": number}, {"auc": None, "rows": number})],
        )
    metrics_by_params = {
        row.params: row.metrics for row in read_runs(spark, database).collect()
    }
    assert metrics_by_params == {
        f'{{"n": {n}}}': {"auc": None, "rows": float(n)} for n in (1, 2)
    }
