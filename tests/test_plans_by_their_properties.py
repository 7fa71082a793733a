"""Test the properties of plans with no SQL equivalent: sampling, estimation and model training."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.jobs import retrain
from clickflow.jobs.experiments import METRICS_TABLE
from clickflow.models.package import load_package
from clickflow.models.registry import RegistryStore
from clickflow.models.runs import read_runs
from clickflow.operators.metrics import HOLDOUT_METRICS
from clickflow.plans import (
    evaluation,
    evaluation_sql,
    inputs,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    training,
)
from clickflow.plans.inputs_sql import (
    IS_COMPLETE,
    NUMERIC_INPUTS,
    PREPARED_CTES,
    render_per_column,
)
from clickflow.sources.catalog import read_table
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    collect_sorted_rows,
    query_sorted_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def plan_database(database, monkeypatch) -> str:
    """Redirect plan writes to the test database and return its name."""
    monkeypatch.setattr(inputs, "scratch_database", lambda *args: database)
    return database


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write train and test logs of 150,000 usable rows with a 10% click rate.

    ``_c14`` has 11,000 distinct values and ``_c15`` has 9,000.
    """
    output_dir = tmp_path_factory.mktemp("large")
    row_id = F.col("id")
    exprs = dict.fromkeys(layout.COLUMNS, F.lit(1))
    exprs |= {"_c0": row_id % 10 == 0, "_c14": row_id % 11_000, "_c15": row_id % 9_000}
    dtypes = {
        name: "int" if name in layout.INTEGER_COLUMNS else "string" for name in exprs
    }
    log_df = spark.range(150_000).select(
        row_id, *[exprs[name].cast(dtypes[name]) for name in exprs]
    )
    for name in ("ads_train", "ads_test"):
        log_df.toDF(layout.ROW_ID, *exprs).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def get_recorded_max_bins(spark, database: str) -> list[int]:
    """Return the sorted ``max_bins`` of recorded runs, asserting each matches its saved model."""
    runs = read_runs(spark, database).collect()
    max_bins = [
        load_package(spark, run.package).model.classifier.getMaxBins() for run in runs
    ]
    assert max_bins == [json.loads(run.params)["max_bins"] for run in runs]
    assert all(json.loads(run.tags)["usecase"] == "classification" for run in runs)
    return sorted(max_bins)


def mean_log_loss(pairs) -> float:
    return sum(
        -math.log(max(p if label else 1 - p, 1e-15)) for label, p in pairs
    ) / len(pairs)


def query_prepared_rows(query: str, data_dir: str) -> list[tuple]:
    return query_sorted_rows(f"WITH {PREPARED_CTES} {query}", data_dir)


def class_sizes(data_dir: str, split: str = "train") -> dict[int, int]:
    query = f"SELECT _c0, count(*) FROM usable WHERE split = '{split}' AND _c0 IN (0, 1) GROUP BY 1"
    return dict(query_prepared_rows(query, data_dir))


def assert_good_scores(rows) -> None:
    assert all(row.probability is None or 0 <= row.probability <= 1 for row in rows)
    assert brute_force_auc([(row._c0, row.probability) for row in rows]) > 0.75


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    exact_rows = query_sorted_rows(profiling_sql.CARDINALITY_PROFILE, data_dir)
    approx_df = profiling.cardinality_profile_approx(spark, data_dir)
    assert collect_sorted_rows(approx_df.drop("too_many_values")) == [
        (name, n_values, pytest.approx(n_distinct, rel=0.05, abs=2))
        for name, n_values, n_distinct in exact_rows
    ]


def test_row_and_cardinality_limits_apply_to_large_logs(spark, large_dir):
    sample_df = preparation.cap_per_class(spark, large_dir)
    assert collect_sorted_rows(sample_df.groupBy("_c0").count()) == [
        (0, 50_000),
        (1, 15_000),
    ]
    holdout_df = preparation.holdout_subset(spark, large_dir)
    assert collect_sorted_rows(holdout_df.agg(F.count("*"), F.max("row_id"))) == [
        (140_000, 139_999)
    ]
    approx_df = profiling.cardinality_profile_approx(spark, large_dir)
    assert collect_sorted_rows(
        approx_df.filter("too_many_values").select("column_name")
    ) == [("_c14",)]


def test_approx_auc_is_within_tolerance(spark, data_dir):
    assert collect_sorted_rows(evaluation.roc_auc_approx(spark, data_dir)) == [
        (*counts, auc and pytest.approx(auc, abs=0.005))
        for *counts, auc in query_sorted_rows(evaluation_sql.ROC_AUC, data_dir)
    ]


def test_samples_are_drawn_from_labelled_usable_rows(spark, data_dir):
    labelled_rows = query_sorted_rows(preparation_sql.LABELLED_TRAINING_ROWS, data_dir)
    assert (
        collect_sorted_rows(preparation.cap_per_class(spark, data_dir)) == labelled_rows
    )
    sampled_rows = collect_sorted_rows(
        preparation.balanced_class_sample_approx(spark, data_dir)
    )
    sizes = Counter(row[1] for row in sampled_rows)
    n_clicks = class_sizes(data_dir)[1]
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        labelled_rows
    )
    assert sizes[1] == n_clicks and abs(sizes[0] - n_clicks) <= 5 * math.sqrt(n_clicks)


def test_rebalancing_preserves_rows_and_balances_partitions(spark, data_dir):
    rebalanced_rows = collect_sorted_rows(
        preparation.rebalance_training_rows(spark, data_dir)
    )
    usable_rows = query_prepared_rows(
        "SELECT row_id, _c17 FROM usable WHERE split = 'train'", data_dir
    )
    sizes = Counter(row[2] for row in rebalanced_rows)
    mean = len(usable_rows) / 128
    assert [row[:2] for row in rebalanced_rows] == usable_rows
    assert all(n_rows == sizes[partition] for *_, partition, n_rows in rebalanced_rows)
    assert all(
        abs(sizes[partition] - mean) <= 5 + 5 * math.sqrt(mean)
        for partition in range(128)
    )


def test_partition_balance_reports_row_count_per_step(spark, sample_dir):
    steps = {
        row.step: row
        for row in preparation.partition_balance(spark, sample_dir).collect()
    }
    _, (_, n_rows, _, n_usable, _) = query_sorted_rows(
        profiling_sql.NULL_ATTRITION, sample_dir
    )
    n_labelled = sum(class_sizes(sample_dir).values())
    assert {step: row.n_rows for step, row in steps.items()} == {
        "looked_up": n_rows,
        "usable": n_usable,
        "sampled": n_labelled,
        "rebalanced": n_labelled,
    }
    assert steps["rebalanced"].n_partitions == 128


@pytest.mark.parametrize(
    "plan",
    [
        training.forest_fit_predict,
        training.boosted_trees_fit_predict,
        training.logistic_fit_predict,
        training.exported_forest_scoring,
        training.portable_model_scoring,
    ],
)
def test_fitted_models_score_all_usable_test_rows_and_reach_min_auc(
    spark, sample_dir, plan
):
    rows = sorted(plan(spark, sample_dir).collect())
    usable_rows = query_prepared_rows(
        "SELECT row_id, _c0 FROM usable WHERE split = 'test'", sample_dir
    )
    assert [row[:2] for row in rows] == usable_rows
    assert_good_scores(rows)
    if "votes" in rows[0]:
        assert all(math.isclose(row.votes / 20, row.probability) for row in rows)
    if "probability_trained" in rows[0]:
        assert all(
            math.isclose(row.probability_trained, row.probability) for row in rows
        )
    if "probability_before" in rows[0]:
        assert all(row.probability_before == row.probability for row in rows)


@pytest.mark.parametrize(
    "plan",
    [
        preparation.cap_per_class,
        preparation.balanced_class_sample_approx,
        preparation.rebalance_training_rows,
        preparation.partition_balance,
        evaluation.roc_auc_approx,
        evaluation.calibrate_run_scores,
        scoring.forest_input_importance,
        training.logistic_fit_predict,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_approx_cardinality_is_zero_for_empty_log(spark, empty_dir):
    approx_df = profiling.cardinality_profile_approx(spark, empty_dir)
    assert collect_sorted_rows(approx_df.drop("column_name")) == [(0, 0, False)] * 28


@pytest.mark.parametrize(
    "plan", [training.forest_large_training, training.forest_balanced_training]
)
def test_forest_runs_report_class_sizes_and_holdout_metrics(
    spark, sample_dir, plan_database, plan
):
    (run,) = plan(spark, sample_dir).collect()
    train_sizes = class_sizes(sample_dir)
    test_sizes = class_sizes(sample_dir, "test")
    n_negatives = (
        train_sizes[1] if plan is training.forest_balanced_training else train_sizes[0]
    )
    assert (run.n_clicks, run.n_others) == (train_sizes[1], n_negatives)
    assert (run.tp + run.fn, run.fp + run.tn, run.n_test) == (
        test_sizes[1],
        test_sizes[0],
        test_sizes[0] + test_sizes[1],
    )
    assert run.test_accuracy == run.test_recall == (run.tp + run.tn) / run.n_test
    assert run.test_auc > 0.75
    assert get_recorded_max_bins(spark, plan_database) == [30_000]
    recorded_metrics = read_runs(spark, plan_database).first().metrics
    assert all(recorded_metrics[name] == run[name] for name in HOLDOUT_METRICS)


def test_bin_experiment_handles_edge_case_rows(spark, awkward_dir, plan_database):
    results = collect_sorted_rows(training.forest_bin_experiment(spark, awkward_dir))
    _, (_, n_rows, _, n_usable, _) = query_sorted_rows(
        profiling_sql.NULL_ATTRITION, awkward_dir
    )
    counts = (n_rows, n_usable, sum(class_sizes(awkward_dir).values()), 20)
    assert [row[:-1] for row in results] == [
        (bins, *counts) for bins in (10_000, 12_000, 30_000)
    ]
    assert all(row[-1] > 0.75 for row in results)
    assert get_recorded_max_bins(spark, plan_database) == [10_000, 12_000, 30_000]


@pytest.mark.parametrize(
    "plan, n_settings",
    [(training.forest_grid_search, 2), (training.forest_random_search, 4)],
)
def test_forest_searches_flag_best_trial(spark, sample_dir, plan, n_settings):
    trials = plan(spark, sample_dir).collect()
    assert (
        len({(row.num_trees, row.asDict().get("max_depth")) for row in trials})
        == n_settings
    )
    assert {row.n_rows for row in trials} == {sum(class_sizes(sample_dir).values())}
    assert [row for row in trials if row.is_best] == [
        max(trials, key=lambda row: row.mean_auc)
    ]
    assert all(row.mean_auc > 0.7 for row in trials)


def test_best_model_family_beats_click_rate_baseline(spark, sample_dir):
    best_per_family = training.auto_classify_trials(spark, sample_dir).collect()
    assert [json.loads(row.params)["family"] for row in best_per_family] == [
        "boosted_trees",
        "forest",
        "logistic",
    ]
    (best_trial,) = (row for row in best_per_family if row.is_best)
    rate = class_sizes(sample_dir)[1] / best_trial.n_rows
    assert best_trial.log_loss == min(row.log_loss for row in best_per_family)
    assert best_trial.log_loss < -rate * math.log(rate) - (1 - rate) * math.log(
        1 - rate
    )


def test_promoted_model_scores_complete_test_rows(spark, sample_dir):
    rows = sorted(training.auto_train_promote_score(spark, sample_dir).collect())
    expected_sql = f"""
        SELECT row_id, _c89 IS NULL,
               (SELECT max(version) + 1 FROM model_versions WHERE model_name = 'click_model')
        FROM looked_up WHERE split = 'test' AND {IS_COMPLETE}"""
    actual = [(row.row_id, row.prediction is None, row.version) for row in rows]
    assert actual == query_prepared_rows(expected_sql, sample_dir)
    assert_good_scores(rows)


def test_reloaded_package_matches_original_scores_on_edge_cases(spark, awkward_dir):
    rows = sorted(training.packaged_model_scoring(spark, awkward_dir).collect())
    has_null_numeric = render_per_column(NUMERIC_INPUTS, "# IS NULL", " OR ")
    expected_sql = (
        f"SELECT row_id, _c89, {has_null_numeric} FROM looked_up WHERE split = 'test'"
    )
    actual = [(row.row_id, row._c89, row.prediction is None) for row in rows]
    assert actual == query_prepared_rows(expected_sql, awkward_dir)
    assert all(row.probability == row.probability_before for row in rows)


def test_timings_cover_several_sizes_and_partition_counts(spark, awkward_dir):
    timings = training.training_scale_timings(spark, awkward_dir).collect()
    assert len({(row.n_rows, row.n_partitions) for row in timings}) == 4
    assert max(row.n_rows for row in timings) == sum(class_sizes(awkward_dir).values())
    assert all(min(row) > 0 for row in timings)


def test_train_compare_promote_appends_both_runs_and_promotes_lower_log_loss(
    spark, sample_dir, plan_database
):
    rows = training.train_compare_promote(spark, sample_dir).collect()
    sizes = class_sizes(sample_dir)
    query = "SELECT row_id, _c0 FROM usable WHERE split = 'test' AND _c0 IN (0, 1)"
    test_rows = query_prepared_rows(query, sample_dir)
    loss_by_stage = {}
    for name, n_train in {
        "balanced": 2 * sizes[1],
        "large": sizes[0] + sizes[1],
    }.items():
        run_rows = sorted(row for row in rows if row.run_name == name)
        pairs = [(row.label, row.probability) for row in run_rows]
        assert [row[1:3] for row in run_rows] == test_rows and run_rows[
            0
        ].n_train == n_train
        assert (
            run_rows[0].test_auc == pytest.approx(brute_force_auc(pairs))
            and run_rows[0].test_auc > 0.75
        )
        assert run_rows[0].log_loss == pytest.approx(mean_log_loss(pairs))
        loss_by_stage[run_rows[0].stage] = run_rows[0].log_loss
    assert loss_by_stage["Production"] < loss_by_stage["None"]
    metrics_df = read_table(spark, f"{plan_database}.{METRICS_TABLE}")
    assert [(metrics_df.count() - 2,)] == query_sorted_rows(
        "SELECT count(*) FROM training_runs", sample_dir
    )
    new_runs_df = metrics_df.filter("tags LIKE '%n_clicks%'").select(
        "run_name", "n_rows"
    )
    assert collect_sorted_rows(new_runs_df) == [
        ("balanced", len(test_rows)),
        ("large", len(test_rows)),
    ]


def test_retraining_ingests_delivery_idempotently_and_promotes_only_if_better(
    spark, sample_dir, plan_database
):
    rows = training.retrain_on_delivery(spark, sample_dir).collect()
    assert_good_scores(rows)
    assert rows[0].n_train > sum(class_sizes(sample_dir).values())
    production_df = scoring.score_production_model(spark, sample_dir)
    previous_scores = {row.row_id: row.probability for row in production_df.collect()}
    assert all(
        previous_scores[row.row_id] in (None, row.previous_probability) for row in rows
    )
    assert any(previous_scores[row.row_id] is None for row in rows)
    new_loss, old_loss = (
        mean_log_loss([(row._c0, row[k]) for row in rows]) for k in (-3, -2)
    )
    production_version = (
        RegistryStore(spark, plan_database)
        .read()
        .find("click_model", stage="Production")
    )
    assert (
        rows[0].promoted
        == (new_loss < old_loss)
        == (production_version.version == rows[0].version)
    )

    plan_inputs = inputs.PlanInputs(spark, sample_dir)
    retrain.add_delivery(plan_inputs.table("ads_raw").repartition(3), plan_database)
    log_df = read_table(spark, f"{plan_database}.{retrain.LOG_TABLE}")
    assert (
        log_df.count()
        == plan_inputs.train.count() + plan_inputs.table("ads_raw").count()
    )


def test_feature_importance_matches_reference_tree_traversal(spark, data_dir):
    plan_inputs = inputs.PlanInputs(spark, data_dir)
    production_version = plan_inputs.registry.find("click_model", stage="Production")
    nodes = plan_inputs.registry.nodes_of(production_version).collect()
    rows = plan_inputs.usable_test.collect()
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes}
    roots = [node for node in nodes if node.node_no == 1]
    importances = Counter()
    for row in rows:
        contributions = Counter()
        for node in roots:
            while node.feature:
                if node.feature in layout.NUMERIC_INPUTS:
                    goes_left = (
                        node.threshold is not None
                        and row[node.feature] <= node.threshold
                    )
                else:
                    goes_left = str(row[node.feature]) in (node.left_values or ())
                child = nodes_by_key[node.tree_no, 2 * node.node_no + (not goes_left)]
                contributions[node.feature] += child.click_share - node.click_share
                node = child
        for name, contribution in contributions.items():
            importances[name] += abs(contribution) / len(roots) / len(rows)
    feature_names = [*layout.NUMERIC_INPUTS, *layout.CATEGORICAL_INPUTS]
    expected = [
        (
            name,
            sum(node.feature == name for node in nodes),
            float(importances[name]),
            rank,
        )
        for rank, name in enumerate(
            sorted(feature_names, key=lambda name: -round(importances[name], 9)), 1
        )
    ]
    assert_same_rows(
        collect_sorted_rows(scoring.forest_input_importance(spark, data_dir)), expected
    )
