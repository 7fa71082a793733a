"""Repartition DataFrames and inspect partition sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.profile import row_count
from clickflow.workspace import materialize


def rebalance(
    df: DataFrame, n: int | None = None, id_col: str | None = None
) -> DataFrame:
    """Repartition rows evenly into ``n`` partitions, by default one per cluster core.

    With a unique ``id_col``, rows are hash-partitioned by id. This is deterministic across runs and
    avoids the sort that Spark needs to make round-robin partitioning safe to retry.
    """
    n = n or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, id_col) if id_col else df.repartition(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Return ``partition_no`` and ``n_rows`` for each non-empty partition."""
    return row_count(
        df.select(F.spark_partition_id().alias("partition_no")), ["partition_no"]
    )


def with_partition_sizes(df: DataFrame) -> DataFrame:
    """Add ``partition_no`` and its row count, ``partition_rows``, without shuffling the rows.

    The input is materialized first so that rows are counted and returned in the same partitions.
    Only one count per partition is broadcast.
    """
    materialized_df = materialize(df)
    sizes_df = partition_profile(materialized_df).toDF("partition_no", "partition_rows")
    tagged_df = materialized_df.withColumn("partition_no", F.spark_partition_id())
    return tagged_df.join(F.broadcast(sizes_df), "partition_no", "left").select(
        *df.columns, *sizes_df.columns
    )
