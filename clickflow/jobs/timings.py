"""Benchmark forest training steps at several data sizes to guide cluster sizing."""

import math
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import TypeVar

from pyspark.sql import DataFrame

from clickflow import layout
from clickflow.jobs.prepare import capped_sample, filter_valid_labels
from clickflow.jobs.train import LARGE_FOREST, training_data
from clickflow.models.learners import Learner
from clickflow.models.training import choose_partition_count
from clickflow.operators.profile import row_count
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import ScratchTable

T = TypeVar("T")

TIMINGS_SCHEMA = (
    "sample_share double, n_partitions int, n_rows bigint, index_seconds double,"
    " vectorize_seconds double, train_seconds double, rows_per_second double"
)


def time_training(
    df: DataFrame,
    fractions: Sequence[float] = (0.25, 1.0),
    partition_counts: Sequence[int] | None = None,
    learner: Learner = LARGE_FOREST,
) -> DataFrame:
    """Time training on usable rows for each sample fraction and partition count, sequentially.

    Sampling is stratified by label. Partition counts default to the recommended count for the full
    dataset and twice that. ``index_seconds`` covers fitting the vocabulary, ``vectorize_seconds``
    covers encoding and materializing the sample, and ``rows_per_second`` spans all steps.
    The input is prepared once and each sample is drawn once, outside the timed steps.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    timings = []
    with ScratchTable(filter_valid_labels(df), "labelled") as labeled_df:
        class_sizes = dict(row_count(labeled_df, [layout.LABEL]).collect())
        base_partitions = max(
            1, choose_partition_count(sum(class_sizes.values()), cores)
        )
        partition_counts = partition_counts or (base_partitions, 2 * base_partitions)
        for fraction in fractions:
            caps = [
                math.ceil(fraction * class_sizes.get(label, 0))
                for label in layout.CLASSES
            ]
            sample_df = capped_sample(labeled_df, *caps)
            with (
                ScratchTable(sample_df, "sample")
                if fraction < 1
                else nullcontext(sample_df)
            ) as train_df:
                timings += [
                    (fraction, *_benchmark_run(train_df, n, learner))
                    for n in partition_counts
                ]
    return create_small_dataframe(df.sparkSession, timings, TIMINGS_SCHEMA)


def _benchmark_run(train_df: DataFrame, n_partitions: int, learner: Learner) -> tuple:
    data, index_seconds = _timed(lambda: training_data(train_df, n_partitions))
    _, vectorize_seconds = _timed(lambda: data.encode(learner))
    _, train_seconds = _timed(lambda: data.fit(learner))
    throughput = data.n_rows / (index_seconds + vectorize_seconds + train_seconds)
    return (
        data.partitions,
        data.n_rows,
        index_seconds,
        vectorize_seconds,
        train_seconds,
        throughput,
    )


def _timed(step: Callable[[], T]) -> tuple[T, float]:
    start = time.perf_counter()
    result = step()
    return result, time.perf_counter() - start
