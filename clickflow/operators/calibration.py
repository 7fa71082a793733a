"""Isotonic calibration: map predicted probabilities to observed rates, preserving their order.

A model trained on a sample with a per-class row cap overestimates click probability, even though
it ranks rows well.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.metrics import is_valid
from clickflow.operators.ordering import SLICE_COL, repartition_by_slice, with_slice_ids
from clickflow.workspace import materialize, add_package_to_worker_path


def calibrate(
    scored: DataFrame,
    label: str,
    probability: str = "probability",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows``, ``n_clicks`` and ``calibrated`` per group and distinct probability.

    ``calibrated`` is the non-decreasing function of the probability that minimizes squared error
    against the labels of the valid rows. Adjacent violators can be pooled in any order, so they are
    pooled first within range slices, then across each group's remaining pools. Few pools remain,
    since their rates are distinct fractions that increase within a slice.
    """
    counts_df = (
        scored.filter(is_valid(scored, label, probability))
        .groupBy(*by, probability)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label) == 1).alias("n_clicks"),
        )
    )
    points_df = materialize(with_slice_ids(counts_df, by, [probability]))

    def sort_and_pool(bins: pa.Table) -> pa.Table:
        return _pool_adjacent_violators(bins.sort_by(probability))

    add_package_to_worker_path(scored.sparkSession)
    pools_df = (
        repartition_by_slice(points_df)
        .groupBy(SLICE_COL, *by)
        .applyInArrow(sort_and_pool, points_df.schema)
    )
    pools_df = pools_df.groupBy(*by).applyInArrow(sort_and_pool, points_df.schema)
    rate = (F.col("n_clicks") / F.col("n_rows")).alias("calibrated")

    # A slice may start inside a pool, so look up the pooled rate at the start of each slice.
    slice_starts_df = points_df.groupBy(*by, SLICE_COL).agg(
        F.min(probability).alias(probability)
    )
    boundaries_df = _forward_fill_calibrated(
        pools_df.select(*by, SLICE_COL, probability, rate),
        slice_starts_df,
        by,
        probability,
    )
    calibrated_df = _forward_fill_calibrated(
        boundaries_df, points_df, [SLICE_COL, *by], probability
    )
    return calibrated_df.filter(F.isnotnull("n_rows")).select(
        *counts_df.columns, "calibrated"
    )


def _forward_fill_calibrated(
    boundaries_df: DataFrame, df: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Union both inputs, filling ``calibrated`` from the last boundary at or before each row."""
    running_window = Window.partitionBy(*by).orderBy(order)
    combined_df = boundaries_df.unionByName(df, allowMissingColumns=True)
    return combined_df.withColumn(
        "calibrated", F.max("calibrated").over(running_window)
    )


def _pool_adjacent_violators(bins: pa.Table) -> pa.Table:
    """Merge adjacent sorted bins until their click rates are strictly increasing.

    Each pool sums the counts of its bins and takes all other columns from its first bin.
    """
    pools: list[tuple[int, int, int]] = []
    counts = zip(
        bins["n_rows"].to_numpy().tolist(), bins["n_clicks"].to_numpy().tolist()
    )
    for start_index, (n_rows, n_clicks) in enumerate(counts):
        while pools and pools[-1][2] * n_rows >= n_clicks * pools[-1][1]:
            start_index, prev_rows, prev_clicks = pools.pop()
            n_rows = n_rows + prev_rows
            n_clicks = n_clicks + prev_clicks
        pools.append((start_index, n_rows, n_clicks))
    start_indices, n_rows, n_clicks = map(list, zip(*pools))
    columns = dict(zip(bins.column_names, bins.take(start_indices).columns))
    return pa.table(columns | {"n_rows": n_rows, "n_clicks": n_clicks}, bins.schema)
