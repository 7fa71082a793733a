"""Model input preparation: column pruning, feature lookups, sampling and repartitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.features.lookups import training_set
from clickflow.jobs import prepare
from clickflow.models.package import EXAMPLE_ROWS
from clickflow.operators.columns import select_features
from clickflow.operators.partitioning import (
    partition_profile,
    rebalance,
    with_partition_sizes,
)
from clickflow.operators.rows import union_with_tag
from clickflow.operators.sampling import take_rows, thin_classes
from clickflow.plans.inputs import PlanInputs
from clickflow.sources.catalog import publish_tables

TRAINING_PARTITIONS = 128


def prune_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune both logs using the training log's column profile, drop incomplete rows and save them.

    The saved schema depends on the data, so each row is returned as column names and values.
    """
    inputs = PlanInputs(spark, data_dir)
    drop_plan = prepare.plan_drops(inputs.train)
    tables = {
        f"ads_{split}_pruned": drop_plan.apply(df) for split, df in inputs.logs.items()
    }
    published_tables = publish_tables(tables, inputs.database)
    return union_with_tag(dict(zip(inputs.logs, published_tables.values()))).select(
        "split",
        layout.ROW_ID,
        F.lit(",".join(drop_plan.kept)).alias("kept_columns"),
        F.array(*[F.col(name).cast("string") for name in drop_plan.kept]).alias(
            "kept_values"
        ),
    )


def prepare_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete test rows with the 21 columns required for batch scoring."""
    return prepare.filter_complete_rows(PlanInputs(spark, data_dir).test)


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both logs to the two published feature tables and return the usable rows."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    pruned_df = prepare.pruned(inputs.stacked_logs)
    return training_set(pruned_df, inputs.lookups, layout.LABEL).usable_rows()


def cap_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50,000 usable rows per class for model search, keeping smaller classes in full."""
    return prepare.capped_sample(PlanInputs(spark, data_dir).usable_train)


def balanced_class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample equal numbers of clicks and non-clicks, reproducibly in any engine with MD5."""
    return prepare.balanced_sample(
        PlanInputs(spark, data_dir).usable_train, portable=True
    )


def balanced_class_sample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the majority class to roughly the minority class size with a random filter."""
    train_df = PlanInputs(spark, data_dir).usable_train
    return thin_classes(train_df, layout.LABEL, layout.CLASSES, layout.ROW_ID)


def holdout_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout set: the first 140,000 usable test rows in file order."""
    return prepare.select_holdout(PlanInputs(spark, data_dir).usable_test)


def rebalance_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance usable training rows into 128 partitions and add the partition ID and size."""
    train_df = PlanInputs(spark, data_dir).usable_train.select(
        layout.ROW_ID, layout.FEATURE_KEY
    )
    return with_partition_sizes(rebalance(train_df, TRAINING_PARTITIONS, layout.ROW_ID))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and skew of non-empty training partitions after each preparation step."""
    inputs = PlanInputs(spark, data_dir)
    sample_df = prepare.capped_sample(
        inputs.usable_train, prepare.LARGE_CAP, prepare.LARGE_CAP
    )
    steps = {
        "looked_up": prepare.build_click_training_set(
            inputs.train, inputs.lookups
        ).rows,
        "usable": inputs.usable_train,
        "sampled": sample_df,
        "rebalanced": rebalance(sample_df, TRAINING_PARTITIONS, layout.ROW_ID),
    }
    partitions_df = union_with_tag(
        {step: partition_profile(df) for step, df in steps.items()}, tag="step"
    )
    return partitions_df.groupBy("step").agg(
        F.count("*").alias("n_partitions"),
        F.sum("n_rows").alias("n_rows"),
        F.min("n_rows").alias("fewest_rows"),
        F.max("n_rows").alias("most_rows"),
    )


def model_input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an example model input: the 21 features of the first ten usable training rows."""
    example_df = take_rows(
        PlanInputs(spark, data_dir).usable_train, EXAMPLE_ROWS, [layout.ROW_ID]
    )
    return select_features(example_df, layout.NUMERIC_INPUTS, layout.CATEGORICAL_INPUTS)
