"""Test that sampling is exact, deterministic and never shuffles a class into a single partition."""

import hashlib
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.operators.partitioning import (
    partition_profile,
    rebalance,
    with_partition_sizes,
)
from clickflow.operators.sampling import (
    balance_classes,
    cap_per_class,
    take_rows,
    thin_classes,
)
from clickflow.sources.frames import create_small_dataframe
from tests.support import large_scale_plans, get_physical_plan, collect_sorted_rows

ANY_LONG = st.integers(-(2**63), 2**63 - 1)


def create_imbalanced_df(spark, n_rows=20_000, partitions=4):
    label_expr = "CASE WHEN id % 10 = 0 THEN 1 WHEN id % 100 = 1 THEN NULL WHEN id = 2 THEN 2 ELSE 0 END"
    return spark.range(0, n_rows, 1, partitions).selectExpr("id", f"{label_expr} AS y")


def class_sizes(df):
    return Counter(row.y for row in df.collect())


@given(
    st.dictionaries(ANY_LONG, st.sampled_from([0, 0, 1, 2, None]), max_size=40),
    st.integers(0, 12),
)
def test_portable_sample_takes_first_rows_per_class_in_md5_order(spark, labels, cap):
    sorted_ids = sorted(
        labels, key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest()
    )
    expected = [
        (row_id, y)
        for y in (0, 1)
        for row_id in [row_id for row_id in sorted_ids if labels[row_id] == y][:cap]
    ]
    df = create_small_dataframe(spark, labels.items(), "id bigint, y int")
    sample_df = cap_per_class(df, "y", {0: cap, 1: cap}, "id", portable=True)
    assert collect_sorted_rows(sample_df) == sorted(expected)


def test_sample_depends_on_seed_but_not_on_partitioning_or_plan_thresholds(spark):
    caps = {1: 5000, 0: 5000}
    sample_df = cap_per_class(create_imbalanced_df(spark), "y", caps, "id")
    assert class_sizes(sample_df) == {1: 2000, 0: 5000}
    assert "SinglePartition" not in get_physical_plan(sample_df)
    with large_scale_plans(spark):
        resampled_df = cap_per_class(
            create_imbalanced_df(spark, partitions=7), "y", caps, "id"
        )
        assert collect_sorted_rows(resampled_df) == collect_sorted_rows(sample_df)
    assert collect_sorted_rows(
        cap_per_class(create_imbalanced_df(spark), "y", caps, "id", seed=1)
    ) != collect_sorted_rows(sample_df)


def test_sample_size_is_exact_for_duplicate_rows_without_id(spark):
    sample_df = cap_per_class(
        create_imbalanced_df(spark).select("y"), "y", {1: 5, 0: 700}
    )
    assert sample_df.columns == ["y"] and class_sizes(sample_df) == {1: 5, 0: 700}


def test_balance_classes_downsamples_to_minority_size_or_cap(spark):
    df = create_imbalanced_df(spark)
    assert class_sizes(balance_classes(df, "y", [0, 1], 10**9, "id")) == {
        0: 2000,
        1: 2000,
    }
    assert class_sizes(balance_classes(df, "y", [0, 1], 30, "id")) == {0: 30, 1: 30}
    assert balance_classes(df, "y", [0, 3], 30, "id").isEmpty()


def test_downsampling_keeps_minority_class_and_samples_majority_uniformly(spark):
    sampled_rows = collect_sorted_rows(
        thin_classes(create_imbalanced_df(spark), "y", [0, 1], "id")
    )
    majority_ids = [row_id for row_id, y in sampled_rows if y == 0]
    assert len(sampled_rows) - len(majority_ids) == 2000
    assert abs(len(majority_ids) - 2000) <= 5 * math.sqrt(2000)
    assert abs(sum(row_id < 10_000 for row_id in majority_ids) - 1000) <= 5 * math.sqrt(
        1000
    )
    assert (
        collect_sorted_rows(
            thin_classes(create_imbalanced_df(spark, partitions=7), "y", [0, 1], "id")
        )
        == sampled_rows
    )
    assert thin_classes(create_imbalanced_df(spark), "y", [0, 3], "id").isEmpty()


@given(
    st.lists(st.integers(-(2**63), 2**63 - 200), min_size=1, max_size=4),
    st.integers(101, 400),
)
def test_take_rows_returns_first_rows_for_sparse_ids(spark, starts, n_rows):
    ids = sorted({start + offset for start in starts for offset in range(150)})
    df = create_small_dataframe(
        spark, [(row_id,) for row_id in reversed(ids)], "id bigint"
    )
    with large_scale_plans(spark):
        assert collect_sorted_rows(take_rows(df, n_rows, ["id"])) == [
            (row_id,) for row_id in ids[:n_rows]
        ]


def test_take_rows_handles_ties_string_keys_and_no_ordering(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS parity", "STRING(id) AS text")
    even_first_df = take_rows(df, 200, ["parity", "id"])
    assert [row[0] for row in collect_sorted_rows(even_first_df)] == list(
        range(0, 400, 2)
    )
    assert {row.text for row in take_rows(df, 200, ["text"]).collect()} == set(
        sorted(map(str, range(1000)))[:200]
    )
    assert take_rows(df, 7).count() == 7
    with pytest.raises(ValueError, match="nulls"):
        take_rows(df.withColumn("id", F.nullif("id", F.lit(3))), 200, ["id"])


@pytest.mark.parametrize("id_col", ["id", None])
def test_rebalancing_preserves_rows_and_balances_partitions(spark, id_col):
    rebalanced_df = rebalance(create_imbalanced_df(spark, partitions=1), 16, id_col)
    sizes = dict(collect_sorted_rows(partition_profile(rebalanced_df)))
    assert sorted(sizes) == list(range(16))
    assert all(abs(size - 1250) <= 5 * math.sqrt(1250) for size in sizes.values())
    assert collect_sorted_rows(rebalanced_df) == collect_sorted_rows(
        create_imbalanced_df(spark)
    )


def test_reported_partition_ids_and_sizes_match_actual_partitions(spark):
    rebalanced_df = with_partition_sizes(
        rebalance(create_imbalanced_df(spark, 500), 128, "id")
    )
    rows = rebalanced_df.withColumn("actual", F.spark_partition_id()).collect()
    sizes = Counter(row.actual for row in rows)
    assert len(rows) == 500
    assert all(
        (row.partition_no, row.partition_rows) == (row.actual, sizes[row.actual])
        for row in rows
    )
