"""Fitting, tuning and comparing click models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.jobs import prepare, search, train
from clickflow.jobs.experiments import RunPlan, compare_and_promote, train_and_evaluate
from clickflow.jobs.retrain import retrain, start_training_log
from clickflow.jobs.score import MODEL_NAME, forest_inputs, score_log
from clickflow.jobs.timings import time_training
from clickflow.models.forests.export import export_forest_nodes
from clickflow.models.learners import BoostedTrees, Forest, Logistic
from clickflow.models.portable import fit_portable_forest, score_portable
from clickflow.models.scoring import predict, score_batch, score_version
from clickflow.models.training import NoTrainingRowsError
from clickflow.plans.inputs import PlanInputs
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import new_scratch_path

ID_AND_LABEL_COLUMNS = (layout.ROW_ID, layout.LABEL)


def forest_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all training rows and score the usable test rows, including votes."""
    inputs = PlanInputs(spark, data_dir)
    scored_df = predict(
        train.fit_click_model(inputs.usable_train, Forest()), inputs.usable_test
    )
    return scored_df.select(
        *ID_AND_LABEL_COLUMNS,
        F.col("rawPrediction").alias("votes"),
        "probability",
        "prediction",
    )


def boosted_trees_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return the probability and class of each usable test row."""
    inputs = PlanInputs(spark, data_dir)
    scored_df = predict(
        train.fit_click_model(inputs.usable_train, BoostedTrees()), inputs.usable_test
    )
    return scored_df.select(*ID_AND_LABEL_COLUMNS, "probability", "prediction")


def logistic_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression and return the probability for each usable test row.

    The result is empty if the training data lacks either class, since the loss then has no minimum.
    """
    inputs = PlanInputs(spark, data_dir)
    empty_df = create_small_dataframe(
        spark, [], "row_id bigint, _c0 int, probability double"
    )
    try:
        data = train.training_data(inputs.usable_train)
    except NoTrainingRowsError:
        return empty_df
    if not all(data.class_sizes.values()):
        return empty_df
    return predict(data.fit(Logistic(penalty=0.01)), inputs.usable_test).select(
        *ID_AND_LABEL_COLUMNS, "probability"
    )


def forest_large_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest on up to 14M clicks and 140M non-clicks; return holdout metrics."""
    return _build_evaluation_report(
        PlanInputs(spark, data_dir, publish=True), RunPlan("large_forest")
    )


def forest_balanced_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest on a class-balanced sample; return holdout metrics."""
    run_config = RunPlan("balanced_forest", balanced=True)
    return _build_evaluation_report(
        PlanInputs(spark, data_dir, publish=True), run_config
    )


def forest_bin_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save forests with three bin limits; report training AUC and rows lost to nulls."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    training_set = prepare.build_click_training_set(inputs.train, inputs.lookups)
    return train.compare_bin_limits(training_set, inputs.database)


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated AUC of a five-tree and a three-tree forest."""
    data = search.prepare_search_data(PlanInputs(spark, data_dir).usable_train)
    return search.summarize_forest_trials(search.search_forest_grid(data), data).drop(
        "trial", "max_depth"
    )


def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated AUC of four forests with random tree counts and depths."""
    data = search.prepare_search_data(PlanInputs(spark, data_dir).usable_train)
    return search.summarize_forest_trials(search.search_forest_randomly(data), data)


def auto_classify_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best validation log loss and its hyperparameters for each classifier family."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    data = search.prepare_search_data(inputs.usable_train)
    search_results = search.search_families(data)
    search.save_search_results(
        search_results, data, inputs.lookups, inputs.database, "family_search"
    )
    return search.get_best_trial_per_family(search_results, data)


def auto_train_promote_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model search, promote the best model to Production and score the test log with it."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    store = inputs.copy_registry()
    search.search_and_promote(inputs.usable_train, inputs.lookups, store, MODEL_NAME)
    return score_log(store.read(), inputs.test).select(
        *ID_AND_LABEL_COLUMNS, "version", "probability", "prediction"
    )


def packaged_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the label and score every test row with a forest before saving and after reloading."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    data = train.training_data(inputs.usable_train)
    model = data.fit(Forest())
    model_path = train.save_model(model, data, inputs.lookups, inputs.database)

    test_df = prepare.pruned(inputs.test).drop(layout.LABEL)
    reloaded_scores_df = score_batch(model_path, test_df, result_type="string")
    reloaded_scores_df = reloaded_scores_df.withColumn(
        "reloaded", F.struct("probability", "prediction")
    )
    comparison_df = predict(model, reloaded_scores_df.drop("probability", "prediction"))
    probability_before = F.col("probability").alias("probability_before")
    return comparison_df.select(
        layout.ROW_ID, layout.FIRST_SEEN_SUM, probability_before, "reloaded.*"
    )


def exported_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the usable test rows with a new forest and with its nodes exported to the registry."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    data = train.training_data(inputs.usable_train)
    model = data.fit(Forest())
    model_path = train.save_model(model, data, inputs.lookups, inputs.database)
    store = inputs.copy_registry()
    version = store.register(MODEL_NAME, export_forest_nodes(spark, model_path))

    original_scores_df = predict(model, inputs.usable_test).drop(
        "rawPrediction", "prediction"
    )
    original_scores_df = original_scores_df.withColumnRenamed(
        "probability", "probability_trained"
    )
    comparison_df = score_version(
        store.read(forest_inputs(lookups=[])), version, original_scores_df
    )
    return comparison_df.select(
        *ID_AND_LABEL_COLUMNS,
        "version",
        "probability_trained",
        "probability",
        "prediction",
    )


def training_scale_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time indexing, vectorization and training in seconds, by sample size and partition count."""
    return time_training(PlanInputs(spark, data_dir).usable_train)


def train_compare_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a balanced and a large forest; report logged test predictions and the promoted model."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    inputs.copy_run_log()
    run_configs = [
        RunPlan(
            "balanced",
            Forest(max_bins=12_000),
            balanced=True,
            tags={"sample": "balanced"},
        ),
        RunPlan("large", tags={"sample": "capped"}),
    ]
    splits = inputs.usable_train, inputs.usable_test
    return compare_and_promote(
        run_configs, *splits, inputs.lookups, inputs.copy_registry(), MODEL_NAME
    )


def retrain_on_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the Production model and one retrained with the new raw data."""
    inputs = PlanInputs(spark, data_dir)
    start_training_log(inputs.train, inputs.database)
    return retrain(
        inputs.table("ads_raw"), MODEL_NAME, inputs.test, inputs.copy_registry()
    )


def portable_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score usable test rows with a standard Spark ML pipeline before saving and after reloading."""
    inputs = PlanInputs(spark, data_dir)
    pipeline = fit_portable_forest(train.training_data(inputs.usable_train))
    model_path = new_scratch_path(spark, "pipeline")
    pipeline.save(model_path)
    original_scores_df = score_portable(pipeline, inputs.usable_test).drop(
        "n_unseen", "prediction"
    )
    original_scores_df = original_scores_df.withColumnRenamed(
        "probability", "probability_before"
    )
    return score_portable(PipelineModel.load(model_path), original_scores_df).select(
        *ID_AND_LABEL_COLUMNS,
        "n_unseen",
        "probability_before",
        "probability",
        "prediction",
    )


def _build_evaluation_report(inputs: PlanInputs, run_config: RunPlan) -> DataFrame:
    holdout_df = prepare.select_holdout(prepare.filter_valid_labels(inputs.usable_test))
    return train_and_evaluate(
        run_config,
        inputs.usable_train,
        holdout_df,
        inputs.lookups,
        inputs.database,
        run_config.name,
    ).report
