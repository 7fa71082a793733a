"""Many-to-one joins of a large, skewed log against lookup tables with one row per key."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from clickflow import settings
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import run_in_parallel

# Per-row and per-field memory in a hash table, excluding variable-length content.
ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 8

# Expected number of sampled rows for a key that exactly fills one task, when estimating skew.
SAMPLES_PER_TASK = 200

# Salt at most this many skewed keys, or one per shuffle partition if that is more. Any remaining
# key has fewer rows than an average partition, so salting it would not help.
SPLIT_KEYS = 10_000


def measured_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as the broadcast side of a join.

    The size is computed from the rows, since compressed file size is a poor predictor.
    """
    return df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression for each row's contribution to `measured_bytes`."""
    return sum(
        map(_estimate_field_bytes, df.schema), F.lit(ROW_OVERHEAD_BYTES).cast("bigint")
    )


def lookup_join(
    df: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    keys_df: DataFrame | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Left join ``df`` to lookup ``tables`` that have at most one row per join key.

    The row count is preserved: null or unmatched keys get nulls. Tables whose estimated size fits
    the broadcast threshold are joined without shuffling ``df``. Larger tables share one shuffle of
    ``df``, in which each skewed key, including null, is salted across as many tasks as it needs.

    Pass ``keys_df`` to detect skew from a cheaper source of the same join keys as ``df``.
    ``broadcast_bytes`` overrides the session's broadcast threshold.
    """
    spark, keys = df.sparkSession, list(keys)
    threshold = (
        settings.BROADCAST_BYTES.of(spark)
        if broadcast_bytes is None
        else broadcast_bytes
    )
    sizes = run_in_parallel(spark, [partial(measured_bytes, table) for table in tables])
    large_tables = [table for table, size in zip(tables, sizes) if size > threshold]
    joined_df = (
        _shuffle_join(df, large_tables, keys, keys_df or df) if large_tables else df
    )
    for table, size in zip(tables, sizes):
        if size <= threshold:
            joined_df = joined_df.join(F.broadcast(table), keys, "left")
    lookup_cols = [
        name for table in tables for name in table.columns if name not in keys
    ]
    return joined_df.select(*df.columns, *lookup_cols)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return FIELD_BYTES + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return F.lit(FIELD_BYTES)
    # Each element of a nested value takes at least one character in its string representation.
    as_string = F.col(field.name).cast("string")
    return FIELD_BYTES * (1 + F.zeroifnull(F.octet_length(as_string)).cast("bigint"))


def _shuffle_join(
    df: DataFrame, tables: Sequence[DataFrame], keys: list[str], keys_df: DataFrame
) -> DataFrame:
    skewed_keys_df = _find_skewed_keys(keys_df, keys)

    def join_on_key_hash(left_df: DataFrame, skew_df: DataFrame) -> DataFrame:
        return left_df.join(
            F.broadcast(skew_df), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        )

    # Derive the salt from row content so a retried task sends each row to the same partition.
    # Otherwise identical rows are only spread out if one of the columns is an id.
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.when(
        F.isnotnull("_parts"), F.pmod(F.xxhash64(*hash_cols), "_parts")
    ).otherwise(0)

    # Replicate lookup rows by joining to the salt values. Exploding the table itself produces a
    # plan that Spark cannot run when a caller selects only some fields of one of its structs.
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    salts_df = skewed_keys_df.select("_key_hash", salt_values.alias("_part"))

    joined_df = join_on_key_hash(df, skewed_keys_df).select(
        *df.columns, salt.alias("_part")
    )
    for table in tables:
        replicated_df = join_on_key_hash(table, salts_df).select(
            *table.columns, F.zeroifnull("_part").alias("_part")
        )
        joined_df = joined_df.join(
            replicated_df.hint("merge"), [*keys, "_part"], "left"
        )
    return joined_df.drop("_part")


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``_key_hash`` and salt count (``_parts``) for keys with too many rows for one task.

    Frequencies are estimated from a sample. They affect only partitioning, never the join result.
    """
    spark = df.sparkSession
    rows_per_task = settings.GROUP_ROWS.of(spark)
    fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = (
        df.select(F.xxhash64(*keys).alias("_key_hash"))
        .sample(fraction=fraction, seed=0)
        .groupBy("_key_hash")
        .agg((F.count("*") / (fraction * rows_per_task)).alias("tasks"))
        .filter(F.col("tasks") > 1)
        .orderBy(F.desc("tasks"))
        .take(max(SPLIT_KEYS, partitions))
    )
    salt_counts = [(key_hash, math.ceil(tasks)) for key_hash, tasks in skewed_keys]
    return create_small_dataframe(spark, salt_counts, "_key_hash bigint, _parts bigint")
