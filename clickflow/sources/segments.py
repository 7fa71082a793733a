"""Incremental appends and upserts whose cost scales with the size of the change.

Create a segmented table with `ensure_table`. Inserts go to its last segment while that is small,
and otherwise to new segments; updated rows stay in their segment. Only affected segments are
rewritten. ``notes`` are committed atomically with the data, so callers can track what was applied.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import settings
from clickflow.sources.catalog import (
    SEGMENT_COL,
    TableDefinition,
    get_current_definition,
    read_table,
    save_table,
    write_segments,
)
from clickflow.workspace import materialize

# Maps a matched key's existing and incoming values to its merged values. All three are structs.
ConflictResolver = Callable[[Column, Column], Column]


def take_new(old: Column, new: Column) -> Column:
    """Resolve a key conflict by using the incoming values."""
    return new


def keep_old(old: Column, new: Column) -> Column:
    """Resolve a key conflict by keeping the existing values."""
    return old


def append_rows(df: DataFrame, name: str, notes: dict) -> None:
    """Atomically append rows to a segmented table, dropping columns that are not in its schema."""
    spark = df.sparkSession
    definition = get_current_definition(spark, name)
    new_df = df.to(read_table(spark, name).schema)
    segment_id, n_existing = _get_active_segment(
        definition, settings.GROUP_ROWS.of(spark)
    )
    n_new = new_df.count()
    existing_df = spark.read.table(name).filter(F.col(SEGMENT_COL) == segment_id)
    combined_df = new_df.withColumn(SEGMENT_COL, F.lit(segment_id)).union(
        existing_df.coalesce(1)
    )
    write_segments(
        combined_df, name, {segment_id: n_existing + n_new} if n_new else {}, notes
    )


def merge_rows(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    resolver: ConflictResolver,
    notes: dict | None = None,
) -> None:
    """Upsert rows by ``keys``, merging matches with ``resolver``. Keys must be unique in ``df``.

    No rows are written if nothing changes. Otherwise, an unsegmented table is rewritten in full.
    """
    spark = df.sparkSession
    definition = get_current_definition(spark, name)
    columns = read_table(spark, name).columns
    target_df = spark.read.table(name)
    if definition.segments is None:
        target_df = target_df.withColumn(SEGMENT_COL, F.lit(0))
    upserts_df = materialize(
        _compute_upserts(df, target_df, keys, resolver).select(target_df.columns)
    )
    upsert_counts = dict(upserts_df.groupBy(SEGMENT_COL).count().collect())
    if not upsert_counts and notes is None:
        return

    n_new = upsert_counts.pop(None, 0)
    unchanged_df = target_df.alias("old").join(
        upserts_df.alias("new"), _build_join_condition(keys), "left_anti"
    )
    if definition.segments is None:
        save_table(unchanged_df.union(upserts_df).select(columns), name, mode="replace")
        return

    sizes = {
        segment_id: definition.segments[segment_id][1] for segment_id in upsert_counts
    }
    rows_per_segment = settings.GROUP_ROWS.of(spark)
    active_segment_id, n_existing = _get_active_segment(definition, rows_per_segment)
    n_segments = math.ceil(n_new / rows_per_segment)
    for segment_id in range(active_segment_id, active_segment_id + n_segments):
        sizes[segment_id] = n_new // n_segments + n_existing * (
            segment_id == active_segment_id
        )
    insert_segment_id = active_segment_id + F.pmod(
        F.hash(*keys), F.lit(max(n_segments, 1))
    )
    assigned_df = upserts_df.withColumn(
        SEGMENT_COL, F.coalesce(SEGMENT_COL, insert_segment_id)
    )
    output_df = (
        unchanged_df.filter(F.col(SEGMENT_COL).isin(list(sizes)))
        .union(assigned_df)
        .repartition(SEGMENT_COL)
    )
    write_segments(output_df, name, sizes, notes or definition.notes)


def _get_active_segment(
    definition: TableDefinition, rows_per_segment: int
) -> tuple[int, int]:
    """Return the ID and current row count of the segment that receives inserts."""
    sizes = [n_rows for _, n_rows in definition.segments]
    return (
        (len(sizes) - 1, sizes[-1])
        if sizes and 2 * sizes[-1] < rows_per_segment
        else (len(sizes), 0)
    )


def _build_join_condition(keys: Sequence[str]) -> Column:
    return reduce(
        and_, (F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys)
    )


def _compute_upserts(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str], resolver: ConflictResolver
) -> DataFrame:
    """Return the rows to insert or update with their segment ID, which is null for inserts."""
    values = F.struct(
        *[name for name in target_df.columns if name not in (*keys, SEGMENT_COL)]
    )
    old_df = target_df.select(*keys, SEGMENT_COL, values.alias("before")).alias("old")
    new_df = df.select(*keys, values.alias("offered")).alias("new")
    old_values = F.col("before")
    new_values = F.col("offered")
    merged_values = F.when(F.isnull(old_values), new_values).otherwise(
        resolver(old_values, new_values)
    )
    return (
        new_df.join(old_df, _build_join_condition(keys), "left")
        .withColumn("after", merged_values)
        .filter(~F.col("after").eqNullSafe(old_values))
        .select(*[f"new.{key}" for key in keys], "after.*", SEGMENT_COL)
    )
