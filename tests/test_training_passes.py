"""Test how many times the jobs that fit multiple forests scan their input."""

import pytest
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.features.lookups import TrainingSet
from clickflow.jobs.timings import time_training
from clickflow.jobs.train import compare_bin_limits
from clickflow.models.learners import Forest
from tests.support import collect_sorted_rows

N_ROWS = 200


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def rows(spark, reads):
    """Return rows whose features all equal the label. Evaluating a row increments ``reads``."""
    count_read_udf = F.udf(
        lambda _: reads.add(1) or True, "boolean"
    ).asNondeterministic()
    columns = (layout.LABEL, *layout.NUMERIC_INPUTS, *layout.CATEGORICAL_INPUTS)
    column_exprs = [f"INT(id % 2) AS {column}" for column in columns]
    ids_df = spark.range(0, N_ROWS, 1, 2).filter(count_read_udf("id"))
    return ids_df.selectExpr(f"id AS {layout.ROW_ID}", *column_exprs)


def test_time_training_scans_input_once_for_all_runs(rows, reads):
    timings_df = time_training(
        rows, partition_counts=(1, 2), learner=Forest(num_trees=1)
    )
    expected_runs = [(0.25, 1, 50), (0.25, 2, 50), (1.0, 1, N_ROWS), (1.0, 2, N_ROWS)]
    assert [row[:3] for row in collect_sorted_rows(timings_df)] == expected_runs
    assert reads.value == N_ROWS


def test_compare_bin_limits_does_not_resample(rows, reads, database):
    report_df = compare_bin_limits(
        TrainingSet(rows, (), layout.LABEL), database, (16, 32), cap=50
    )
    assert collect_sorted_rows(report_df) == [
        (bins, N_ROWS, N_ROWS, 100, 20, 1.0) for bins in (16, 32)
    ]
    # One scan counts the usable rows, one finds the cutoffs for the caps, and two draw the sample.
    assert reads.value <= 4 * N_ROWS
