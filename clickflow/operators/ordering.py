"""Running totals and ranks within groups that are too large for one task.

A window partitioned only by the group key sorts each group in a single task. To avoid that, rows
are first range-partitioned into slices of similar size. Windows run within each slice, and the
totals of the preceding slices are added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.joins import lookup_join
from clickflow.workspace import materialize

SLICE_COL = "_slice"


def with_slice_ids(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows and add a slice id that is non-decreasing in ``order`` within a group.

    Slice boundaries are resampled on each evaluation, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        SLICE_COL, F.spark_partition_id()
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition, which later windows and aggregations by slice preserve.

    Hash partitioning would give some tasks several slices and leave about a third of them empty.
    """
    partitions = int(sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced_df.repartitionById(partitions, SLICE_COL)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``sums``.

    Each running total ``name`` comes with a ``name_total`` column holding the group total.
    ``order`` must be unique within a group, and the summed values must not be null.
    """
    sliced_df = materialize(with_slice_ids(df, by, order))
    # Use a struct as a null-safe join key so groups with null keys still match their offsets.
    join_key = F.struct(*by, SLICE_COL).alias("_place")

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = sliced_df.groupBy(*by, SLICE_COL).agg(
        *[F.sum(sums[name]).alias(name) for name in sums]
    )
    offsets_df = totals_df.select(
        join_key,
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in sums
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
    )

    slice_window = Window.partitionBy(SLICE_COL, *by).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums_df = repartition_by_slice(sliced_df).select(
        "*",
        join_key,
        *[
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ],
    )
    return lookup_join(
        local_sums_df, [materialize(offsets_df)], ["_place"], sliced_df.select(join_key)
    ).select(
        *df.columns,
        *[(F.col(f"_before_{name}") + F.col(name)).alias(name) for name in sums],
        *[f"{name}_total" for name in sums],
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order``."""
    return with_running_totals(df, by, order, {name: F.lit(1)}).drop(f"{name}_total")
