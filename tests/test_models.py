"""Tests for model encoding, fitting, tuning, persistence and scoring on small synthetic data."""

import json
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from clickflow.features.lookups import FeatureLookup
from clickflow.features.tables import create_feature_table, merge_feature_table
from clickflow.models import training
from clickflow.models.auto import auto_classify
from clickflow.models.encoding import (
    FeatureEncoder,
    assemble_features,
    get_categorical_slots,
)
from clickflow.models.forests.export import export_forest_nodes
from clickflow.models.forests.stored import StoredForest
from clickflow.models.learners import BoostedTrees, Forest, Logistic, train_forest
from clickflow.models.package import ModelPackage, read_input_example, save_package
from clickflow.models.portable import fit_portable_forest, score_portable
from clickflow.models.scoring import predict, score_batch
from clickflow.models.trained import TrainedModel
from clickflow.models.training import NoTrainingRowsError, TrainingData, fit_pipeline
from clickflow.models.tuning import Trial, select_best_trial, grid_search, random_search
from clickflow.operators.partitioning import partition_profile
from clickflow.operators.vocabulary import index_categories
from clickflow.sources.frames import create_small_dataframe
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    large_scale_plans,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

SCHEMA = "id bigint, y int, amount int, noise int, site string, code int"
COLUMN_ROLES = (["amount", "noise"], ["site", "code"], "y")
SITES = ["", " ", "a", "A", "café", "it's", *map(str, range(30))]

# Covers unseen categories, null categories and a null numeric feature.
EDGE_CASE_ROWS = [
    (-1, 0, 3, 1, "unseen", 99),
    (-2, 1, 3, 1, None, None),
    (-3, 0, None, 1, "a", 1),
]


def generate_training_rows(n_rows, seed):
    """Generate rows whose click rate rises with ``amount`` and is higher on odd-indexed sites."""
    rng = np.random.default_rng(seed)
    sites = np.minimum(rng.geometric(0.15, n_rows) - 1, len(SITES) - 1)
    amounts = rng.integers(-5, 60, n_rows)
    clicks = rng.random(n_rows) < 1 / (1 + np.exp(4.5 - amounts / 12 - 3 * (sites % 2)))
    noise = rng.choice([0, 7, -1, 2**31 - 1], n_rows)
    codes = rng.integers(8, 12, n_rows)
    return [
        (
            i,
            int(clicks[i]),
            int(amounts[i]),
            int(noise[i]),
            SITES[sites[i]],
            int(codes[i]),
        )
        for i in range(n_rows)
    ]


@pytest.fixture(scope="module")
def train(spark):
    return create_small_dataframe(spark, generate_training_rows(1500, seed=1), SCHEMA)


@pytest.fixture(scope="module")
def held_out(spark):
    return create_small_dataframe(
        spark, generate_training_rows(400, seed=2) + EDGE_CASE_ROWS, SCHEMA
    )


@pytest.fixture(scope="module")
def data(train):
    return TrainingData(train, *COLUMN_ROLES, id_col="id")


@pytest.fixture(scope="module")
def forest(data):
    return data.fit(Forest())


def probabilities(scored_df):
    return collect_sorted_rows(scored_df.select("id", "probability"))


def test_categories_are_indexed_by_frequency_then_lexicographically(spark):
    train_df = create_small_dataframe(
        spark, [(9,), (10,), (3,), (3,), (None,)], "c int"
    )
    test_df = create_small_dataframe(spark, [(9,), (10,), (77,), (None,)], "c int")
    expected = [(None, 3.0), (9, 2.0), (10, 1.0), (77, 3.0)]
    assert (
        collect_sorted_rows(index_categories(train_df, ["c"]).transform(test_df))
        == expected
    )
    with large_scale_plans(spark):
        assert (
            collect_sorted_rows(index_categories(train_df, ["c"]).transform(test_df))
            == expected
        )


def test_indexing_matches_string_indexer_and_reuses_broadcast(data, train, held_out):
    params = {"inputCols": ["site", "code"], "outputCols": ["site_index", "code_index"]}
    expected_df = (
        StringIndexer(**params, handleInvalid="keep").fit(train).transform(held_out)
    )
    indexed_df = data.vocabulary.transform(held_out)
    assert collect_sorted_rows(indexed_df) == collect_sorted_rows(expected_df)
    assert "ReusedExchange" in get_physical_plan(indexed_df)


def test_encoding_marks_categorical_slots_and_rejects_null_numerics(data, held_out):
    encoded_df = FeatureEncoder(data.numeric, data.vocabulary).transform(held_out)
    assert get_categorical_slots(encoded_df) == {
        2: data.vocabulary.sizes["site"] + 1,
        3: 5,
    }
    with pytest.raises(Exception, match="null"):
        assemble_features(held_out, ["amount"], []).collect()


@pytest.mark.parametrize(
    "learner", [Forest(), BoostedTrees(), Logistic(), Forest(max_bins=16)], ids=repr
)
def test_learners_reach_min_auc_and_handle_edge_case_rows(data, held_out, learner):
    rows_by_id = {row.id: row for row in predict(data.fit(learner), held_out).collect()}
    assert (
        brute_force_auc([(row.y, row.probability) for row in rows_by_id.values()]) > 0.8
    )
    assert rows_by_id[-1].probability == rows_by_id[-2].probability
    assert [
        row_id for row_id, row in rows_by_id.items() if row.probability is None
    ] == [-3]
    assert rows_by_id.pop(-3).prediction is None
    assert all(row.prediction == (row.probability > 0.5) for row in rows_by_id.values())


def test_logistic_regression_matches_newtons_method(data, train, held_out):
    train_rows = train.collect()
    test_rows = held_out.filter("amount IS NOT NULL").sort("id").collect()
    categories = sorted(
        {(name, str(row[name])) for row in train_rows for name in COLUMN_ROLES[1]}
    )

    def build_design_matrix(rows):
        numeric = np.array(
            [[row[name] for name in COLUMN_ROLES[0]] for row in rows], dtype=float
        )
        one_hot = [
            [str(row[name]) == value for name, value in categories] for row in rows
        ]
        return np.column_stack(
            [np.ones(len(rows)), np.sign(numeric) * np.log1p(abs(numeric)), one_hot]
        )

    x = build_design_matrix(train_rows)
    y = np.array([row.y for row in train_rows])
    penalty = np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    model = data.fit(Logistic(penalty=0.01))
    actual = [p for _, p in probabilities(predict(model, held_out)) if p is not None]
    assert actual == pytest.approx(
        1 / (1 + np.exp(-build_design_matrix(test_rows) @ weights)), rel=1e-3
    )
    assert model.classifier.summary.totalIterations < 50


def test_forest_is_independent_of_row_order_and_partitioning(train, held_out, forest):
    refitted = fit_pipeline(
        train.sort(F.desc("site")).repartition(3), *COLUMN_ROLES, Forest(), id_col="id"
    )
    assert probabilities(predict(refitted, held_out)) == probabilities(
        predict(forest, held_out)
    )


def test_model_fits_without_ids_or_categories_and_supports_spark_evaluators(train):
    model = fit_pipeline(train.drop("id"), ["amount"], [], "y", Forest(num_trees=3))
    assert (
        BinaryClassificationEvaluator(labelCol="y").evaluate(model.transform(train))
        > 0.7
    )


def test_partition_count_scales_with_sample_and_cluster_size(train, monkeypatch):
    sizes = [(100_000, 8000), (154_000_000, 8000), (154_000_000, 48), (1000, 4)]
    assert [training.choose_partition_count(*size) for size in sizes] == [
        8,
        3080,
        96,
        4,
    ]
    monkeypatch.setattr(training, "MIN_PARTITIONS", 1)
    _, encoded_df = TrainingData(train, *COLUMN_ROLES, id_col="id").encode(Forest())
    assert (encoded_df.rdd.getNumPartitions(), encoded_df.count()) == (1, 1500)
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 400)
    assert TrainingData(train, *COLUMN_ROLES, id_col="id", partitions=1).partitions == 4


def test_boosting_adds_partitions_to_limit_partition_size(spark):
    df = spark.range(600_000).selectExpr("id", "INT(id % 2) AS y", "id % 7 AS amount")
    data = TrainingData(df, ["amount"], [], "y", id_col="id", partitions=2)
    sizes = [
        row.n_rows
        for row in partition_profile(data.encode(BoostedTrees())[1]).collect()
    ]
    assert (len(sizes), sum(sizes)) == (4, 600_000) and max(sizes) <= 250_000
    assert data.encode(Forest())[1].rdd.getNumPartitions() == 2


def test_training_rows_are_shuffled_and_materialized_once(train, monkeypatch):
    plans = []
    monkeypatch.setattr(
        training, "materialize", lambda df: plans.append(get_physical_plan(df)) or df
    )
    data = TrainingData(train, *COLUMN_ROLES, id_col="id")
    for learner in (Forest(), Forest(num_trees=3), Forest(max_bins=30_000)):
        data.encode(learner)
    assert [plan.count(") Exchange") for plan in plans] == [1]


@pytest.fixture(scope="module")
def rare_signal(spark):
    """Return training data in which only the 600 rarest of 700 sites predict the label."""
    df = spark.range(5600).selectExpr(
        "id",
        "STRING(IF(id < 3600, id % 600, 600 + id DIV 20)) AS site",
        "INT(IF(id < 3600, pmod(hash(id % 600), 2), id % 2)) AS y",
    )
    return TrainingData(df, [], ["site"], "y", id_col="id", partitions=2)


@pytest.mark.parametrize(
    "learner",
    [Forest(), Forest(max_bins=200), BoostedTrees(), BoostedTrees(max_bins=200)],
    ids=repr,
)
def test_trees_learn_from_rare_categories_regardless_of_max_bins(
    spark, rare_signal, learner
):
    model = rare_signal.fit(learner)
    assert model.classifier.getMaxBins() == (learner.max_bins or 701)
    sites_df = (
        rare_signal.rows.select("site").distinct().union(spark.sql("SELECT 'unseen'"))
    )
    assert (
        len(
            {tuple(row.features) for row in model.encoder.transform(sites_df).collect()}
        )
        == 701
    )
    scored_rows = predict(model, rare_signal.rows.filter("id < 600")).collect()
    assert brute_force_auc([(row.y, row.probability) for row in scored_rows]) > 0.97


def test_training_rejects_empty_input_and_non_binary_labels_but_allows_one_class(
    train, held_out
):
    with pytest.raises(NoTrainingRowsError):
        TrainingData(train.limit(0), *COLUMN_ROLES)
    with pytest.raises(ValueError, match="0 or 1"):
        TrainingData(train.withColumn("y", F.lit(2)), *COLUMN_ROLES)
    model = fit_pipeline(train.filter("y = 0"), *COLUMN_ROLES, Forest(num_trees=2))
    assert {p for _, p in probabilities(predict(model, held_out))} == {0.0, None}


@pytest.mark.parametrize(
    "learner", [Forest(num_trees=3), BoostedTrees(num_trees=2)], ids=repr
)
def test_trees_fit_with_fewer_rows_than_categories(train, learner):
    small_df = train.filter("id < 30").withColumn("site", F.col("id").cast("string"))
    search = grid_search(
        TrainingData(small_df, *COLUMN_ROLES, id_col="id"), learner, {"max_depth": [2]}
    )
    assert (
        predict(search.model, small_df).filter("probability BETWEEN 0 AND 1").count()
        == 30
    )


def test_padding_small_sample_adds_no_weight(spark, train, tmp_path):
    small_df = train.filter("id < 30").withColumn("site", F.col("id").cast("string"))
    _, encoded_df = TrainingData(small_df, *COLUMN_ROLES, id_col="id").encode(Forest())
    train_forest(encoded_df, "y", numTrees=1, maxDepth=0, bootstrap=False).save(
        f"{tmp_path}/m"
    )
    [(_, root)] = spark.read.parquet(f"{tmp_path}/m/data").collect()
    assert root.impurityStats == [
        small_df.filter(F.col("y") == label).count() for label in (0, 1)
    ]


def test_portable_model_uses_only_builtin_spark_stages(
    data, forest, held_out, tmp_path
):
    fit_portable_forest(data).save(str(tmp_path / "model"))
    stages = [
        json.loads(path.read_text())["class"]
        for path in tmp_path.rglob("metadata/part-*")
    ]
    assert len(stages) == 5 and all(
        name.startswith("org.apache.spark.ml.") for name in stages
    )
    input_df = held_out.filter("amount IS NOT NULL")
    scored_df = score_portable(PipelineModel.load(str(tmp_path / "model")), input_df)
    assert probabilities(scored_df) == probabilities(predict(forest, input_df))
    assert collect_sorted_rows(
        scored_df.filter("id <= 0").select("id", "n_unseen")
    ) == [(-2, 2), (-1, 2), (0, 0)]


def test_portable_model_embeds_full_vocabulary_or_raises_before_fitting(spark, data):
    config_key = "spark.clickflow.portableBytes"
    vocabulary = data.vocabulary
    with session_settings(spark, {config_key: vocabulary.n_bytes - 1}):
        with mock.patch.object(data, "fit") as mock_fit, pytest.raises(
            ValueError, match=config_key
        ):
            fit_portable_forest(data)
    mock_fit.assert_not_called()

    with session_settings(spark, {config_key: vocabulary.n_bytes}):
        *indexers, _, _ = fit_portable_forest(data).stages
    labels = [
        (indexer.getInputCol(), *label)
        for indexer in indexers
        for label in enumerate(indexer.labels)
    ]
    entries_df = vocabulary.entries.select("column_name", "category_index", "value")
    assert sorted(labels) == collect_sorted_rows(entries_df)


def test_boosted_trees_do_not_overfit_rare_categories_and_match_after_reload(
    spark, train, held_out, tmp_path
):
    train, held_out = (
        df.withColumn("code", F.hash("id", "amount")) for df in (train, held_out)
    )
    model = fit_pipeline(train, *COLUMN_ROLES, BoostedTrees(), id_col="id")
    model.save(spark, f"{tmp_path}/m")
    with large_scale_plans(spark):
        scored_df = predict(TrainedModel.load(spark, f"{tmp_path}/m"), held_out)
    assert (
        brute_force_auc([(row.y, row.probability) for row in scored_df.collect()]) > 0.8
    )
    assert probabilities(scored_df) == probabilities(predict(model, held_out))


def test_target_encoding_does_not_leak_holdout_labels(train):
    def get_holdout_features(df):
        data = TrainingData(df, *COLUMN_ROLES, id_col="id")
        _, encoded_df = data.encode(BoostedTrees(), F.col("id") >= 500)
        return {row.id: row.features for row in encoded_df.filter("id < 500").collect()}

    base_df, flipped_df = (
        train.withColumn("y", F.expr(f"IF(id < 500, (id + {k}) % 2, y)"))
        for k in (0, 1)
    )
    assert get_holdout_features(base_df) == get_holdout_features(flipped_df)


def test_predict_rejects_missing_or_mistyped_input_columns(forest, held_out):
    with pytest.raises(ValueError, match="lacks the columns noise, site"):
        predict(forest, held_out.drop("site", "noise"))
    with pytest.raises(TypeError, match="amount"):
        predict(forest, held_out.withColumn("amount", F.lit("7")))


def test_grid_search_refits_with_best_params(data):
    search = grid_search(data, Forest(num_trees=3), {"max_depth": [0, 5]})
    shallow_trial, deep_trial = search.trials
    assert shallow_trial.metrics["auc"] == 0.5 and deep_trial.metrics["auc"] > 0.75
    assert search.best is deep_trial and search.model.classifier.getMaxDepth() == 5


def test_random_search_is_deterministic_and_never_evaluates_on_training_rows(train):
    random_label = F.pmod(F.xxhash64("id"), 2).cast("int")
    noise_data = TrainingData(
        train.withColumn("y", random_label), *COLUMN_ROLES, id_col="id", partitions=2
    )
    search_space = {"num_trees": [2, 3], "max_depth": [9, 10]}
    searches = [
        random_search(noise_data, Forest(), search_space, n=2) for _ in range(2)
    ]
    first, second = ([trial.learner for trial in search.trials] for search in searches)
    assert first == second and len(set(first)) == 2
    assert all(trial.metrics["auc"] < 0.56 for trial in searches[0].trials)


def test_select_best_trial_prefers_earliest_on_ties_and_skips_null_metrics():
    values = [None, 0.7, 0.7, 0.2, 0.2]
    trials = [
        Trial(n, Forest(), {"auc": v, "log_loss": v}) for n, v in enumerate(values)
    ]
    assert (
        select_best_trial(trials, "auc").number,
        select_best_trial(trials, "log_loss").number,
    ) == (1, 3)


def test_auto_classify_tries_every_family_and_tunes_only_the_best_until_timeout(data):
    candidates = [Forest(1, max_depth=0), Forest(), Logistic(0.1), Logistic(0.001)]
    timed_out_search = auto_classify(data, timeout_minutes=0, candidates=candidates)
    assert [trial.learner for trial in timed_out_search.trials] == [
        candidates[0],
        candidates[2],
    ]
    search = auto_classify(data, candidates=candidates)
    assert [trial.learner for trial in search.trials] == [
        candidates[0],
        *candidates[2:],
    ]
    assert search.best.metrics["log_loss"] == min(
        t.metrics["log_loss"] for t in search.trials
    )
    assert len({trial.metrics["n_rows"] for trial in search.trials}) == 1
    with pytest.raises(ValueError, match="metric"):
        auto_classify(data, metric="luck")


def test_saved_package_looks_up_latest_features_without_catalog(
    spark, database, tmp_path, data, forest, held_out
):
    table = f"{database}.amounts"
    package_dir = str(tmp_path / "package")
    create_feature_table(
        held_out.select("id", "amount").filter("id <> 0"), table, ["id"]
    )
    save_package(
        ModelPackage(forest, [FeatureLookup(table, "id")]), package_dir, data.rows
    )
    example_df = read_input_example(spark, package_dir)
    assert (example_df.columns, example_df.count()) == (
        COLUMN_ROLES[0] + COLUMN_ROLES[1],
        10,
    )

    input_df = held_out.drop("y", "amount")
    scored_df = score_batch(package_dir, input_df, result_type="string")
    assert {row.id for row in scored_df.filter("prediction IS NULL").collect()} == {
        -3,
        0,
    }
    assert collect_sorted_rows(scored_df.select("prediction").distinct()) == [
        (None,),
        ("0",),
        ("1",),
    ]

    merge_feature_table(held_out.select("id", "amount").filter("id = 0"), table)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER DATABASE {database} SET LOCATION '{tmp_path}/nothing'")
    spark.sql(f"DROP DATABASE {database}")
    assert probabilities(score_batch(package_dir, input_df)) == probabilities(
        predict(forest, held_out)
    )


def test_save_package_rejects_unpublished_lookups(tmp_path, data, forest):
    with pytest.raises(ValueError, match="published"):
        save_package(
            ModelPackage(forest, [FeatureLookup(data.rows, "id")]),
            str(tmp_path),
            data.rows,
        )


@pytest.mark.parametrize(
    "learner", [Forest(), Forest(max_bins=8)], ids=["whole", "in_slots"]
)
def test_exported_forest_matches_original_predictions(
    spark, tmp_path, data, held_out, learner
):
    model = data.fit(learner)
    package_dir = str(tmp_path / "package")
    save_package(ModelPackage(model), package_dir, data.rows)
    nodes_df = export_forest_nodes(spark, package_dir).withColumn(
        "version_id", F.lit(1)
    )
    stored_forest = StoredForest(nodes_df, model.numeric, model.categorical)
    assert_same_rows(
        collect_sorted_rows(predict(stored_forest, held_out)),
        collect_sorted_rows(predict(model, held_out)),
    )
