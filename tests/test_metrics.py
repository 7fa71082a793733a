"""Tests that metrics match Spark's evaluators and brute-force reference implementations."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clickflow.operators import metrics
from clickflow.operators.calibration import calibrate
from clickflow.operators.ordering import SLICE_COL, with_row_numbers, with_slice_ids
from clickflow.operators.profile import row_count
from clickflow.operators.roc import roc_auc, roc_auc_estimate, roc_curve
from clickflow.sources.frames import create_small_dataframe
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    large_scale_plans,
    collect_sorted_rows,
)

LABEL_SCORE_PAIRS = [
    (1, 0.9),
    (1, 0.6),
    (0, 0.6),
    (0, 0.7),
    (1, 0.3),
    (0, 0.2),
    (0, 0.1),
]
SCORES = st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1)


def create_predictions_df(spark, pairs):
    rows = [(label, score, float(score > 0.5)) for label, score in pairs]
    return create_small_dataframe(
        spark, rows, "label int, probability double, prediction double"
    )


@pytest.mark.parametrize(
    "pairs",
    [LABEL_SCORE_PAIRS, [(1, 0.0), (0, 0.2), (0, 0.4)]],
    ids=["mixed", "no_click"],
)
@pytest.mark.parametrize(
    "measure, spark_name",
    [
        (metrics.accuracy, "accuracy"),
        (metrics.weighted_f1, "f1"),
        (metrics.weighted_precision, "weightedPrecision"),
        (metrics.weighted_recall, "weightedRecall"),
        (metrics.log_loss, "logLoss"),
    ],
)
def test_metrics_match_spark_evaluator(spark, pairs, measure, spark_name):
    df = create_predictions_df(spark, pairs)
    probability_vector = array_to_vector(
        F.array(1 - F.col("probability"), "probability")
    )
    evaluator = MulticlassClassificationEvaluator(metricName=spark_name)
    expected = evaluator.evaluate(df.withColumn("probability", probability_vector))
    assert measure(df, "label").first()[-1] == pytest.approx(expected)


def test_binary_metrics_returns_all_metrics(spark):
    df = create_predictions_df(spark, LABEL_SCORE_PAIRS)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(df)
    expected = (2, 2, 1, 2, 7, 0.571429, 0.571429, 0.595238, 0.571429, auc, 0.609847)
    assert collect_sorted_rows(metrics.binary_metrics(df, "label")) == [
        pytest.approx((*expected, 0), abs=1e-6)
    ]
    assert collect_sorted_rows(metrics.binary_metrics(df.limit(0), "label")) == [
        (0,) * 5 + (None,) * 6 + (0,)
    ]


@given(st.lists(st.tuples(st.integers(0, 1), SCORES), min_size=1, max_size=40))
def test_auc_and_roc_curve_match_brute_force(spark, pairs):
    def count_at_or_above(threshold, label):
        return sum(y == label and score >= threshold for y, score in pairs)

    n_positives = count_at_or_above(0, 1)
    n_negatives = count_at_or_above(0, 0)
    expected_points = [
        (t, count_at_or_above(t, 1), count_at_or_above(t, 0))
        for t in {score for _, score in pairs}
    ]
    with large_scale_plans(spark):
        auc_rows = collect_sorted_rows(
            roc_auc(create_predictions_df(spark, pairs), "label", "probability")
        )
        roc_points = collect_sorted_rows(
            roc_curve(create_predictions_df(spark, pairs), "label", "probability").drop(
                "tpr", "fpr"
            )
        )
    assert_same_rows(auc_rows, [(n_positives, n_negatives, brute_force_auc(pairs))])
    assert sorted(roc_points) == sorted(expected_points)


def test_auc_estimate_is_within_tolerance_across_score_distributions(spark):
    rng = random.Random(1)
    score_transforms = {
        "spread": lambda x: x,
        "crowded": lambda x: 0.3 + x * 1e-9,
        "tiny": lambda x: x * 1e-200,
        "tied": lambda x: round(x, 1),
        None: lambda x: 0.7 + x * 1e-6,
    }
    pairs = [
        (y, (rng.random() + 0.4 * y) / 1.4) for y in rng.choices([0, 0, 1], k=1500)
    ]
    rows = [
        (name, y, transform(x))
        for name, transform in score_transforms.items()
        for y, x in pairs
    ]
    df = create_small_dataframe(
        spark, [*rows, ("one_class", 0, 0.1)], "run string, label int, p double"
    )
    estimated_aucs = {
        row.run: row.auc
        for row in roc_auc_estimate(df, "label", "p", ["run"]).collect()
    }
    assert estimated_aucs.pop("one_class") is None
    exact_aucs = {
        name: brute_force_auc([(y, transform(x)) for y, x in pairs])
        for name, transform in score_transforms.items()
    }
    assert estimated_aucs == pytest.approx(exact_aucs, abs=0.005)


def test_skewed_group_is_ranked_across_multiple_slices(spark):
    df = spark.range(9000).selectExpr("IF(id % 10 = 0, NULL, 'hot') AS key", "id")
    with large_scale_plans(spark):
        slice_sizes = collect_sorted_rows(
            row_count(with_slice_ids(df, ["key"], ["id"]), ["key", SLICE_COL])
        )
        ranked_rows = collect_sorted_rows(
            with_row_numbers(df, ["key"], [F.desc("id")], "rank")
        )
    assert max(n_rows for *_, n_rows in slice_sizes) < 2000
    assert [rank for *_, rank in ranked_rows] == [
        *range(900, 0, -1),
        *range(8100, 0, -1),
    ]


def test_invalid_rows_are_counted_and_excluded_from_metrics(spark):
    valid_df = create_predictions_df(spark, LABEL_SCORE_PAIRS)
    invalid_rows = [(1, None, None)] * 2 + [
        (0, float("nan"), 1.0),
        (2, 0.9, 1.0),
        (None, 0.1, 0.0),
    ]
    mixed_df = valid_df.union(
        create_small_dataframe(spark, invalid_rows, valid_df.schema)
    )
    for metric_fn in (
        lambda df: metrics.binary_metrics(df, "label").drop("n_invalid"),
        lambda df: metrics.compute_class_metrics(df, "label"),
        lambda df: metrics.log_loss(df, "label"),
        lambda df: roc_auc(df, "label", "probability"),
        lambda df: roc_auc_estimate(df, "label", "probability", []),
        lambda df: roc_curve(df, "label", "probability"),
    ):
        assert_same_rows(
            collect_sorted_rows(metric_fn(mixed_df)),
            collect_sorted_rows(metric_fn(valid_df)),
        )
    assert metrics.binary_metrics(mixed_df, "label").first().n_invalid == len(
        invalid_rows
    )


def test_calibration_matches_isotonic_min_max_formula_across_slices(spark):
    rng = random.Random(3)
    run_probabilities = [
        (run, rng.randrange(40) / 39) for run in [1] * 600 + [2] * 60 + [None] * 30
    ]
    rows = [
        (run, int(rng.random() < (1 - p if run == 2 else p)), p)
        for run, p in run_probabilities
    ]
    rows += [(3, 0, 0.2), (3, 0, 0.7), (4, 1, 0.5), (4, 0, 0.5)]
    expected = []
    for run in {row[0] for row in rows}:
        distinct_scores = sorted({p for row_run, _, p in rows if row_run == run})
        labels = [
            [label for row_run, label, q in rows if (row_run, q) == (run, p)]
            for p in distinct_scores
        ]
        for k, p in enumerate(distinct_scores):
            end_indices = range(k + 1, len(distinct_scores) + 1)
            pooled_labels = [
                [sum(labels[i:j], []) for j in end_indices] for i in range(k + 1)
            ]
            calibrated_score = max(
                min(sum(pool) / len(pool) for pool in pools) for pools in pooled_labels
            )
            expected.append((run, p, len(labels[k]), sum(labels[k]), calibrated_score))
    rows += [(1, 2, 0.5), (5, 1, None)]
    df = create_small_dataframe(spark, rows, "run int, label int, probability double")
    with large_scale_plans(spark):
        assert_same_rows(
            collect_sorted_rows(calibrate(df, "label", by=["run"])), expected
        )
    assert collect_sorted_rows(calibrate(df.filter("run = 4"), "label")) == [
        (0.5, 2, 1, 0.5)
    ]
