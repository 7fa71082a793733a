"""Click log profiling: class distribution, nulls, cardinality and the resulting data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.jobs import attrition
from clickflow.jobs.feature_store import extract_first_seen_features
from clickflow.jobs.prepare import build_click_training_set, plan_drops
from clickflow.operators import cardinality, profile
from clickflow.operators.rows import union_with_tag
from clickflow.plans.inputs import PlanInputs


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and proportion of each label in each log."""
    logs = PlanInputs(spark, data_dir).logs
    return union_with_tag(
        {
            split: profile.compute_class_distribution(df, layout.LABEL)
            for split, df in logs.items()
        }
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and ratio of every column in each log."""
    logs = PlanInputs(spark, data_dir).logs
    return union_with_tag(
        {split: profile.null_profile(df, layout.COLUMNS) for split, df in logs.items()}
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each categorical column in the training log."""
    return cardinality.cardinality_profile(
        PlanInputs(spark, data_dir).train, layout.CATEGORY_COLUMNS
    )


def cardinality_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical training column's cardinality and flag those over the limit."""
    train_df = PlanInputs(spark, data_dir).train
    estimates_df = cardinality.cardinality_profile(
        train_df, layout.CATEGORY_COLUMNS, exact=False
    )
    return estimates_df.select(
        "column_name",
        "n_values",
        F.col("n_distinct").alias("n_distinct_estimate"),
        (F.col("n_distinct") > layout.MAX_CATEGORIES).alias("too_many_values"),
    )


def column_drop_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether to drop each column and why, based on the training log's profile."""
    return plan_drops(PlanInputs(spark, data_dir).train).to_frame(spark)


def null_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows left in each log when nulls are dropped, before and after feature lookups."""
    inputs = PlanInputs(spark, data_dir)
    return attrition.summarize_row_attrition(
        inputs.stacked_logs, extract_first_seen_features(inputs.train)
    )


def null_loss_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows lost to each column's nulls, and how many dropping it would recover."""
    inputs = PlanInputs(spark, data_dir)
    train_df = build_click_training_set(inputs.train, inputs.lookups).rows
    return profile.count_null_losses(
        train_df, [*layout.KEPT_COLUMNS, *layout.LOOKUP_FEATURES]
    )


def usable_rows_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable rows and distinct keys per class in the training and test logs."""
    inputs = PlanInputs(spark, data_dir)
    return attrition.summarize_usable_by_class(
        inputs.stacked_logs, extract_first_seen_features(inputs.train)
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's rows and keys by feature lookup outcome, including failure reasons."""
    inputs = PlanInputs(spark, data_dir)
    return attrition.summarize_lookup_outcomes(
        inputs.stacked_logs, extract_first_seen_features(inputs.train)
    )
