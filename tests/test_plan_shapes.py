"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from clickflow.plans import encoding, features, preparation, profiling, scoring
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        features.lookup_features,
        preparation.prepare_training_sets,
        preparation.balanced_class_sample_approx,
        encoding.assemble_features,
        scoring.score_production_model,
    ],
)
def test_row_wise_plans_avoid_shuffles_python_udfs_and_cross_joins(
    spark, awkward_dir, plan
):
    physical_plan = get_physical_plan(plan(spark, awkward_dir))
    assert not re.search(
        r"\) Exchange|EvalPython|CartesianProduct|NestedLoopJoin", physical_plan
    )


def test_scoring_input_pushes_down_null_filters_and_prunes_columns(spark, awkward_dir):
    physical_plan = get_physical_plan(
        preparation.prepare_scoring_input(spark, awkward_dir)
    )
    assert "IsNotNull(_c39)" in re.search(r"PushedFilters: .*", physical_plan).group()
    assert "_c14" not in re.search(r"ReadSchema: .*", physical_plan).group()


def test_lookup_coverage_reads_only_key_and_feature_columns(spark, awkward_dir):
    read_schemas = "".join(
        re.findall(
            r"ReadSchema: .*",
            get_physical_plan(profiling.lookup_coverage(spark, awkward_dir)),
        )
    )
    assert set(re.findall(r"_c\d+", read_schemas)) == {"_c8", "_c9", "_c17", "_c19"}
