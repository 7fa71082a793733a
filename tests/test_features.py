"""Tests for feature tables and feature lookups."""

from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickflow import settings
from clickflow.features.lookups import FeatureLookup, lookup_features, training_set
from clickflow.features.tables import (
    FeatureTable,
    InvalidKeysError,
    create_feature_table,
    describe_feature_table,
    merge_feature_table,
)
from clickflow.operators.joins import lookup_join, measured_bytes
from clickflow.operators.partitioning import partition_profile
from clickflow.sources.catalog import TableExistsError, read_table, save_table
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import materialize
from tests.support import (
    assert_same_rows,
    large_scale_plans,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

KEY_VALUE_SCHEMA = "key string, value int"
KEYS = st.sampled_from(["a", "A", "", " ", "é"])


@pytest.mark.parametrize(
    "rows, violation",
    [
        ([("a", 1), ("a", 1)], ("repeated_key", "a", 2)),
        ([(None, 1), ("", 2)], ("null_key", None, 1)),
    ],
)
def test_invalid_keys_are_reported_and_table_is_not_created(
    spark, database, rows, violation
):
    with pytest.raises(InvalidKeysError) as exc_info:
        create_feature_table(
            create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA),
            f"{database}.f",
            ["key"],
        )
    assert collect_sorted_rows(exc_info.value.violations) == [violation]
    assert not spark.catalog.tableExists(f"{database}.f")


def test_merge_upserts_rows_and_preserves_table_metadata(spark, database):
    table_name = f"{database}.f"
    initial_df = create_small_dataframe(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    create_feature_table(initial_df, table_name, ["key"], "About", {"usecase": "test"})
    with pytest.raises(TableExistsError):
        create_feature_table(initial_df, table_name, ["key"])
    for _ in range(2):
        merge_feature_table(
            create_small_dataframe(spark, [("b", None), ("c", 3)], KEY_VALUE_SCHEMA),
            table_name,
        )
    with pytest.raises(InvalidKeysError):
        merge_feature_table(
            create_small_dataframe(spark, [("d", 1), ("d", 2)], KEY_VALUE_SCHEMA),
            table_name,
        )
    assert collect_sorted_rows(read_table(spark, table_name)) == [
        ("a", 1),
        ("b", None),
        ("c", 3),
    ]
    assert describe_feature_table(spark, table_name) == FeatureTable(
        table_name, ("key",), "About", {"usecase": "test"}
    )


def test_lookup_joins_on_composite_key_with_different_column_names(spark, database):
    table_name = f"{database}.f"
    features_df = create_small_dataframe(
        spark, [("a", 1, 10, 11), ("a", 2, 20, 21)], "k string, n int, x int, y int"
    )
    create_feature_table(features_df, table_name, ["k", "n"])
    input_df = create_small_dataframe(
        spark, [(2, "a"), (3, "a"), (None, "a")], "slot int, site string"
    )
    joined_df = lookup_features(input_df, table_name, ["site", "slot"], features=["y"])
    assert joined_df.columns == ["slot", "site", "y"]
    assert collect_sorted_rows(joined_df) == [
        (None, "a", None),
        (2, "a", 21),
        (3, "a", None),
    ]


def test_invalid_lookups_are_rejected(spark, database):
    df = create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    save_table(df, f"{database}.plain")
    with pytest.raises(ValueError, match="already has the features value"):
        lookup_features(df.toDF("key", "VALUE"), df, "key")
    with pytest.raises(ValueError, match="lacks the columns key"):
        lookup_features(spark.range(1), df, "key")
    with pytest.raises(ValueError, match="not a feature table"):
        lookup_features(df.select("key"), f"{database}.plain", "key")


def test_training_set_stores_lookups_and_label(spark):
    lookup = FeatureLookup(
        create_small_dataframe(spark, [("a", 1), ("b", None)], KEY_VALUE_SCHEMA), "key"
    )
    input_df = create_small_dataframe(
        spark, [(1, "a"), (0, "b"), (0, "z"), (None, "a")], "y int, key string"
    )
    dataset = training_set(input_df, [lookup], "y")
    assert (dataset.lookups, dataset.label, dataset.rows.count()) == ((lookup,), "y", 4)
    assert collect_sorted_rows(dataset.usable_rows()) == [(1, "a", 1)]


@given(
    st.lists(st.none() | KEYS, max_size=40),
    st.dictionaries(KEYS, st.none() | st.integers(0, 9)),
)
def test_shuffle_join_matches_dict_lookup(spark, keys, values):
    input_df = create_small_dataframe(spark, enumerate(keys), "id int, key string")
    with large_scale_plans(spark):
        joined_rows = collect_sorted_rows(
            lookup_join(
                input_df,
                [create_small_dataframe(spark, values.items(), KEY_VALUE_SCHEMA)],
                ["key"],
            )
        )
    assert_same_rows(
        joined_rows, [(row_id, key, values.get(key)) for row_id, key in enumerate(keys)]
    )


@pytest.mark.parametrize("n_keys", [2, 12], ids=["frequent keys", "rare keys"])
def test_subset_of_struct_fields_can_be_selected_after_shuffle_join(spark, n_keys):
    input_df = spark.range(12).selectExpr("id", f"id % {n_keys} AS key")
    struct_expr = "named_struct('a', id, 'b', id + 10, 'c', id + 20) AS facts"
    lookup_df = materialize(spark.range(12).selectExpr("id AS key", struct_expr))
    with large_scale_plans(spark):
        joined_rows = collect_sorted_rows(
            lookup_join(input_df, [lookup_df], ["key"]).select(
                "id", "facts.b", "facts.c"
            )
        )
    assert joined_rows == [
        (row_id, row_id % n_keys + 10, row_id % n_keys + 20) for row_id in range(12)
    ]


def test_hot_key_and_null_keys_do_not_skew_partitions(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    input_df = spark.range(0, 90_000, 1, 4).selectExpr("id", key_expr)
    lookup_dfs = [
        spark.range(90_000).selectExpr("id AS key", f"id AS {name}") for name in "ab"
    ]
    skew_conf = {settings.GROUP_ROWS.key: 200, "spark.sql.shuffle.partitions": 30}
    with large_scale_plans(spark), session_settings(spark, skew_conf):
        joined_df = lookup_join(input_df, lookup_dfs, ["key"])
        partition_sizes = [
            n_rows for _, n_rows in partition_profile(joined_df).collect()
        ]
        assert get_physical_plan(joined_df).count("hashpartitioning") == 3
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2 * 3000


def test_split_key_count_scales_with_shuffle_partitions(spark):
    input_df = spark.range(0, 90_000, 1, 4).selectExpr("id", "id % 6 AS key")
    lookup_df = spark.range(6).selectExpr("id AS key", "id AS value")
    skew_conf = {settings.GROUP_ROWS.key: 200, "spark.sql.shuffle.partitions": 30}
    with (
        large_scale_plans(spark),
        session_settings(spark, skew_conf),
        mock.patch("clickflow.operators.joins.SPLIT_KEYS", 1),
    ):
        profile_df = partition_profile(lookup_join(input_df, [lookup_df], ["key"]))
        partition_sizes = [n_rows for _, n_rows in profile_df.collect()]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2 * 3000


def test_broadcast_threshold_uses_uncompressed_size(spark, tmp_path):
    spark.range(1000).selectExpr(
        "id AS key", "array(repeat('x', 3000)) AS v"
    ).write.parquet(str(tmp_path / "t"))
    lookup_df = spark.read.parquet(str(tmp_path / "t"))
    input_df = spark.range(10).toDF("key")
    assert measured_bytes(lookup_df) > 3_000_000
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(input_df, [lookup_df], ["key"])
    )
    with session_settings(spark, {settings.BROADCAST_BYTES.key: 1_000_000}):
        assert "SortMergeJoin" in get_physical_plan(
            lookup_join(input_df, [lookup_df], ["key"])
        )
