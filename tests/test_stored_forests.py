"""Test that the three forest scoring modes agree with each other and with hand-computed results."""

from unittest import mock

import pytest

from clickflow import settings
from clickflow.models.forests import in_scan
from clickflow.models.forests.stored import NODES_SCHEMA, score_forests
from clickflow.plans import scoring, scoring_sql
from clickflow.sources.frames import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

NAN = float("nan")
SCORING_MODES = {
    "expression": {},
    "batches": {settings.FOREST_BYTES.key: 0},
    "passes": {settings.FOREST_BYTES.key: 0, settings.BROADCAST_BYTES.key: 0},
}


def make_stump(version, tree, feature, threshold, left_values, left_probability):
    return [
        (version, tree, 1, feature, threshold, left_values, 0.5),
        (version, tree, 2, None, None, None, left_probability),
        (version, tree, 3, None, None, None, 0.0),
    ]


NODES = [
    *make_stump(1, 0, "n", 2.0, ["ignored"], 1.0),
    *make_stump(1, 1, "code", None, ["7", None], 0.5),
    *make_stump(2, 0, "n", None, None, 1.0),
    *make_stump(2, 1, "n", NAN, None, 0.5),
    *make_stump(2, 2, "code", 9.0, None, 1.0),
    *make_stump(2, 3, "text", None, ["", "it's ${é}\\"], 0.25),
]
ROWS = [(1, 2, 7, ""), (2, 3, None, "it's ${é}\\"), (3, None, 7, ""), (4, 2, 70, None)]


@pytest.mark.parametrize("way", SCORING_MODES)
def test_scores_edge_case_nodes_and_rows(spark, way):
    input_df = create_small_dataframe(
        spark, ROWS, "id int, n int, code int, text string"
    )
    nodes_df = create_small_dataframe(spark, NODES, NODES_SCHEMA)
    with session_settings(spark, SCORING_MODES[way]):
        scored_df = score_forests(input_df, nodes_df, ["n"], ["code", "text"])
    assert ("ArrowEvalPython" in get_physical_plan(scored_df)) == (way == "batches")
    assert collect_sorted_rows(scored_df.drop("n", "code", "text")) == [
        (1, 1, 2, 1.5, 0.75, 1.0),
        (1, 2, 4, 0.75, 0.1875, 0.0),
        (2, 1, 2, 0.0, 0.0, 0.0),
        (2, 2, 4, 0.75, 0.1875, 0.0),
        (3, 1, 2, None, None, None),
        (3, 2, 4, None, None, None),
        (4, 1, 2, 1.0, 0.5, 0.0),
        (4, 2, 4, 0.5, 0.125, 0.0),
    ]


@pytest.mark.parametrize("pass_bytes, n_passes", [(0, 6), (1400, 2), (10**6, 1)])
def test_multi_pass_scoring_matches_expression_scoring_without_shuffle(
    spark, pass_bytes, n_passes
):
    input_df = create_small_dataframe(
        spark, ROWS * 2, "id int, n int, code int, text string"
    )
    scoring_args = (
        input_df,
        create_small_dataframe(spark, NODES[::-1], NODES_SCHEMA),
        ["n"],
        ["code", "text"],
    )
    with mock.patch.object(
        in_scan, "materialize", wraps=in_scan.materialize
    ) as materialize_spy:
        scored_df = in_scan.votes_in_passes(*scoring_args, pass_bytes)
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        in_scan.votes_by_expression(*scoring_args)
    )
    assert materialize_spy.call_count == n_passes
    assert not any(
        "Exchange" in get_physical_plan(*call.args)
        for call in materialize_spy.call_args_list
    )


@pytest.mark.parametrize("way", SCORING_MODES)
def test_edge_case_forest_metrics_match_reference_sql(spark, awkward_dir, way):
    with session_settings(spark, SCORING_MODES[way]):
        metrics_df = scoring.evaluate_model_versions(spark, awkward_dir)
    assert_matches_sql(metrics_df, scoring_sql.VERSION_METRICS, awkward_dir)


def test_rejects_tree_that_splits_on_unknown_feature(spark):
    nodes_df = create_small_dataframe(
        spark, make_stump(1, 0, "other", 1.0, None, 1.0), NODES_SCHEMA
    )
    with pytest.raises(ValueError, match="other"):
        score_forests(spark.range(1), nodes_df, ["id"], [])
