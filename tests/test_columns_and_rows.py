"""Tests for type casting, column pruning, row filtering and profiling."""

import random
import re

import pytest

from clickflow.operators.cardinality import cardinality_profile, screen_categories
from clickflow.operators.casting import cast_leading, verify_types
from clickflow.operators.columns import (
    drop_high_cardinality,
    drop_sparse,
    prune_columns,
    select_features,
)
from clickflow.operators.keys import first_per_key, sum_of_firsts
from clickflow.operators.profile import null_attrition, null_profile, row_count
from clickflow.operators.rows import drop_nulls, filter_label, union_all
from clickflow.sources.frames import create_small_dataframe
from tests.support import collect_sorted_rows, session_settings

NAN = float("nan")


@pytest.mark.parametrize("ansi", [True, False])
def test_cast_accepts_only_in_range_integers(spark, ansi):
    valid_casts = {
        "7": 7,
        " 7 ": 7,
        "-1": -1,
        "+12": 12,
        "007": 7,
        "\t-0\n": 0,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "1.5",
        "3.0",
        "1e3",
        "0x10",
        "1_000",
        "abc",
        "",
        "-",
        "2147483648",
        "１２",
        None,
    ]
    expected = valid_casts | dict.fromkeys(invalid_inputs)
    raw_df = create_small_dataframe(
        spark, [("x", text, text) for text in expected], "id string, a string, b string"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        typed_df = cast_leading(raw_df, 1, skip=["id"])
        assert typed_df.dtypes == [("id", "string"), ("a", "int"), ("b", "string")]
        assert {row.b: row.a for row in typed_df.collect()} == expected
        assert collect_sorted_rows(
            cast_leading(typed_df, 1, skip=["id"])
        ) == collect_sorted_rows(typed_df)


def test_cast_matches_reference_parser_on_random_text(spark):
    # Synthetic malformed numbers: signs, padding, non-ASCII digits and fragments of other notations.
    tokens = [*"07+- \t\x00\x1f\x7f\x85\xa0.e_L٣７", "2147483647", "2147483648"]
    rng = random.Random(3)
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(20_000)}

    def parse_int32(text: str) -> int | None:
        match = re.fullmatch(r"[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*", text)
        return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None

    raw_df = create_small_dataframe(
        spark, [(text, text) for text in texts], "number string, text string"
    )
    actual = {row.text: row.number for row in cast_leading(raw_df, 1).collect()}
    assert actual == {text: parse_int32(text) for text in texts}


def test_verify_types_reports_mismatched_and_missing_columns(spark):
    with pytest.raises(TypeError, match="id is bigint, not int; b is absent"):
        verify_types(spark.range(1), {"id": "int", "b": "string"})


def test_prune_columns_and_select_features(spark):
    df = create_small_dataframe(spark, [], "y int, a int, b string, c int, d string")
    assert prune_columns(df, ["a", "a"], ["unknown", "d"]).columns == ["y", "b", "c"]
    assert select_features(df, ["c", "a"], ["d", "b"], exclude=["d"]).columns == [
        "c",
        "a",
        "b",
    ]
    assert select_features(df, ["a"], [], label="y").columns == ["y", "a"]


def test_drop_sparse_keeps_columns_with_exactly_thirty_percent_nulls(spark):
    df = spark.range(10).selectExpr(
        "IF(id < 3, NULL, 1) AS three",
        "IF(id < 4, NULL, 1) AS four",
        "INT(NULL) AS label",
    )
    assert drop_sparse(df, keep=["label"]).columns == ["three", "label"]


@pytest.mark.parametrize("limit", [3, 10_000])
def test_cardinality_limit_is_exact(spark, limit):
    df = spark.range(0, 5 * limit, 1, 4).selectExpr(
        f"IF(id = 0, NULL, id % {limit}) AS at_limit",
        f"STRING(id % {limit + 1}) AS one_more",
        "id AS far_beyond",
        "id AS key",
    )
    assert drop_high_cardinality(df, df.columns, limit, keep=["key"]).columns == [
        "at_limit",
        "key",
    ]
    assert screen_categories(df, ["at_limit"], limit)["at_limit"].null_ratio == 1 / (
        5 * limit
    )


def test_approx_cardinality_is_within_five_percent_and_counts_empty_strings(spark):
    df = spark.range(0, 300_000, 1, 6).selectExpr(
        "STRING(id) AS many",
        "INT(id % 9000) AS some",
        "'' AS empty",
        "STRING(NULL) AS none",
    )
    counts_by_column = {
        name: counts
        for name, *counts in cardinality_profile(df, df.columns, exact=False).collect()
    }
    assert counts_by_column == {
        "many": [300_000, pytest.approx(300_000, rel=0.05)],
        "some": [300_000, pytest.approx(9000, rel=0.05)],
        "empty": [300_000, 1],
        "none": [0, 0],
    }


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = create_small_dataframe(
        spark, [(NAN, "a"), (1.0, ""), (None, "b")], "`a.b` double, `c d` string"
    )
    assert collect_sorted_rows(drop_nulls(df)) == [(1.0, "")]
    assert drop_nulls(df, ["c d"]).count() == 3
    assert collect_sorted_rows(null_attrition(df)) == [(3, 1)]
    assert collect_sorted_rows(null_profile(df, df.columns)) == [
        ("a.b", 3, 2, 2 / 3),
        ("c d", 3, 0, 0.0),
    ]


def test_filter_label_union_all_and_row_count(spark):
    df = create_small_dataframe(spark, [(1,), (1,), (0,), (None,)], "y int")
    union_df = union_all(df, df.toDF("other_name"))
    assert collect_sorted_rows(filter_label(union_df, "y", 1)) == [(1,)] * 4
    assert collect_sorted_rows(row_count(union_df)) == [(8,)]
    assert collect_sorted_rows(row_count(union_df, ["y"])) == [
        (None, 2),
        (0, 2),
        (1, 4),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_first_per_key_uses_a_single_row_and_preserves_nulls(spark, partitions):
    rows = [("a", 2, 5, 5), ("a", 1, None, 7), ("b", 4, 1, 1), ("b", 3, 2**31 - 1, 1)]
    df = create_small_dataframe(
        spark, rows, "key string, at int, x int, y int"
    ).repartition(partitions)
    assert collect_sorted_rows(first_per_key(df, ["key"], ["x", "y"], ["at"])) == [
        ("a", None, 7),
        ("b", 2**31 - 1, 1),
    ]
    assert collect_sorted_rows(sum_of_firsts(df, ["key"], ["x", "y"], "s", ["at"])) == [
        ("a", None),
        ("b", 2**31),
    ]
    assert set(
        collect_sorted_rows(first_per_key(df, ["key"], ["at", "x", "y"]))
    ) <= set(rows)
