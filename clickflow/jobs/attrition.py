"""Reports on how many rows are dropped by null filtering and feature lookups, and why.

``logs_df`` contains one or more typed logs identified by ``split``; ``features_df`` has one row
per key. Rows are pre-aggregated by key before joining features to keep joins small and avoid skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.functions.missing import all_present
from clickflow.jobs.prepare import filter_complete_rows
from clickflow.operators.profile import null_attrition, row_count
from clickflow.operators.rows import drop_nulls
from clickflow.sources.frames import create_small_dataframe

KEY = layout.FEATURE_KEY


def summarize_row_attrition(logs_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return total, complete and usable row counts and the fraction dropped for each split."""
    key_counts_df = null_attrition(logs_df, layout.KEPT_COLUMNS, by=["split", KEY])
    n_usable = F.when(
        all_present(features_df, layout.LOOKUP_FEATURES), F.col("n_complete")
    )
    counts_df = key_counts_df.join(features_df, KEY, "left").withColumn(
        "n_usable", n_usable
    )
    splits_df = create_small_dataframe(
        logs_df.sparkSession, [(s,) for s in layout.SPLITS], "split string"
    )
    totals_df = (
        counts_df.unionByName(splits_df, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            *[
                F.zeroifnull(F.sum(c)).alias(c)
                for c in ("n_rows", "n_complete", "n_usable")
            ]
        )
    )
    n_dropped = F.col("n_rows") - F.col("n_usable")
    return totals_df.withColumn("lost_share", F.try_divide(n_dropped, F.col("n_rows")))


def summarize_usable_by_class(logs_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return the row count, distinct key count and feature sum of usable rows by split and label."""
    complete_df = filter_complete_rows(logs_df).withColumnRenamed(layout.LABEL, "label")
    key_counts_df = row_count(complete_df, ["split", "label", KEY]).join(
        drop_nulls(features_df), KEY
    )
    return key_counts_df.groupBy("split", "label").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.sum(F.col("n_rows") * F.col(layout.FIRST_SEEN_SUM)).alias(
            f"sum{layout.FIRST_SEEN_SUM}"
        ),
    )


def summarize_lookup_outcomes(logs_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Count rows and keys by split and lookup outcome (success or failure reason)."""
    lookup_df = features_df.withColumn(
        "has_both", all_present(features_df, layout.LOOKUP_FEATURES)
    )
    outcome = (
        F.when(F.isnull(KEY), "null_key")
        .when(F.isnull("has_both"), "unknown_key")
        .when(F.col("has_both"), "found")
        .otherwise("null_feature")
    )
    return (
        row_count(logs_df, ["split", KEY])
        .join(lookup_df, KEY, "left")
        .groupBy("split", outcome.alias("outcome"))
        .agg(F.sum("n_rows").alias("n_rows"), F.count(KEY).alias("n_keys"))
    )
