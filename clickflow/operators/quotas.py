"""Exact top-N per group, without sorting a whole group or moving it to a single partition.

``limit(n)`` sends all ``n`` rows through one task, and a ranking window does the same with a whole
group. Instead, a histogram of an integer sort key identifies the cutoff bucket, where a group
reaches its quota. Rows below that bucket are selected by a filter, with no shuffle; only the
cutoff bucket is ranked.

Buckets are log-scaled. This bounds their number, and for uniformly random sort keys it keeps the
cutoff bucket at about 1/500 of the quota, regardless of table size.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import settings
from clickflow.functions.numeric import signed_log
from clickflow.workspace import materialize

# Buckets per natural-log unit of the sort key. 64-bit keys span at most 45,000 buckets per group.
HISTOGRAM_RESOLUTION = 512

# Below this fraction of rows, materializing the candidates is cheaper than rescanning the table.
SMALL_FRACTION = 0.25


@dataclass(frozen=True, order=True)
class _Bucket:
    low: int
    high: int
    n_rows: int


@dataclass(frozen=True)
class _Cutoff:
    """The bucket where a quota is reached, and the number of rows to take from it."""

    band: _Bucket
    wanted: int


def take_first_per_group(
    df: DataFrame,
    group: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
    quota_fn: Callable[[Mapping[Hashable, int]], Mapping[Hashable, int]],
) -> DataFrame:
    """Return each group's first rows by ``sort_key``, then ``tiebreakers``, up to its quota.

    ``quota_fn`` takes the size of every group in ``df`` and returns each group's row limit.
    ``group`` must have low cardinality (e.g. a class label), and ``sort_key`` must be a non-null
    integer.
    """
    sort_key = sort_key.cast("bigint")
    buckets = _count_buckets(df, group, sort_key, origin=F.lit(0))
    sizes = {key: sum(bucket.n_rows for bucket in buckets[key]) for key in buckets}
    quotas = quota_fn(sizes)
    cutoffs = {
        key: _find_cutoff(buckets[key], quotas[key])
        for key in sizes
        if quotas[key] < sizes[key]
    }
    if not cutoffs:
        return df
    cutoffs = _refine_cutoffs(df, group, sort_key, cutoffs)

    low = _lookup_by_group(
        group, {key: cutoff.band.low for key, cutoff in cutoffs.items()}
    )
    high = _lookup_by_group(
        group, {key: cutoff.band.high for key, cutoff in cutoffs.items()}
    )
    within_quota = F.isnull(low)
    if sum(min(quotas[key], sizes[key]) for key in sizes) < SMALL_FRACTION * sum(
        sizes.values()
    ):
        df = materialize(df.filter(within_quota | (sort_key <= high)).hint("rebalance"))

    rank = F.row_number().over(
        Window.partitionBy(group).orderBy(sort_key, *tiebreakers)
    )
    ranked = df.filter(_in_cutoff_bucket(group, sort_key, cutoffs)).withColumn(
        "_rank", rank
    )
    remaining = _lookup_by_group(
        group, {key: cutoff.wanted for key, cutoff in cutoffs.items()}
    )
    cutoff_rows = ranked.filter(F.col("_rank") <= remaining).drop("_rank")
    return df.filter(within_quota | (sort_key < low)).union(cutoff_rows)


def _count_buckets(
    df: DataFrame, group: Column, sort_key: Column, origin: Column
) -> dict[Hashable, list[_Bucket]]:
    bucket_id = F.floor(signed_log(sort_key - origin) * HISTOGRAM_RESOLUTION)
    counts = (
        df.select(
            group.alias("key"), bucket_id.alias("band"), sort_key.alias("position")
        )
        .groupBy("key", "band")
        .agg(F.min("position"), F.max("position"), F.count("*"))
    )
    buckets = defaultdict(list)
    for key, _, low, high, n_rows in counts.collect():
        if low is None:
            raise ValueError("Rows cannot be ordered by a column that holds nulls.")
        buckets[key].append(_Bucket(low, high, n_rows))
    return buckets


def _find_cutoff(buckets: list[_Bucket], quota: int) -> _Cutoff:
    for bucket in sorted(buckets):
        if quota <= bucket.n_rows:
            return _Cutoff(bucket, quota)
        quota -= bucket.n_rows
    raise RuntimeError("The input changed while it was being counted.")


def _refine_cutoffs(
    df: DataFrame, group: Column, sort_key: Column, cutoffs: dict[Hashable, _Cutoff]
) -> dict[Hashable, _Cutoff]:
    """Split oversized cutoff buckets, hundreds of ways per pass, until one task can rank them."""
    max_task_rows = settings.GROUP_ROWS.of(df.sparkSession)
    while oversized := {
        key: cutoff
        for key, cutoff in cutoffs.items()
        if cutoff.band.n_rows > max_task_rows and cutoff.band.low < cutoff.band.high
    }:
        origin = _lookup_by_group(
            group, {key: cutoff.band.low for key, cutoff in oversized.items()}
        )
        cutoff_rows = df.filter(_in_cutoff_bucket(group, sort_key, oversized))
        buckets = _count_buckets(cutoff_rows, group, sort_key, origin)
        cutoffs = cutoffs | {
            key: _find_cutoff(buckets[key], cutoff.wanted)
            for key, cutoff in oversized.items()
        }
    return cutoffs


def _in_cutoff_bucket(
    group: Column, sort_key: Column, cutoffs: Mapping[Hashable, _Cutoff]
) -> Column:
    conditions = [
        (group == key) & sort_key.between(cutoff.band.low, cutoff.band.high)
        for key, cutoff in cutoffs.items()
    ]
    return reduce(or_, conditions)


def _lookup_by_group(group: Column, values: Mapping[Hashable, int]) -> Column:
    return F.coalesce(*[F.when(group == key, value) for key, value in values.items()])
