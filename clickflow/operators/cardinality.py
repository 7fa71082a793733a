"""Exact and approximate distinct counts for many columns at once."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.missing import null_if_missing
from clickflow.functions.sql_text import quoted, string_literal
from clickflow.operators.profile import aggregate_per_column
from clickflow.sources.frames import create_small_dataframe

# 2**14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
SKETCH_LOG_SIZE = 14

# Per-task sketches are merged into this many groups before the final merge.
SKETCH_MERGE_GROUPS = 512


@dataclass(frozen=True)
class ScreeningResult:
    """Per-column result of `screen_categories`. ``null_ratio`` is 0 for an empty table."""

    null_ratio: float = 0.0
    many_valued: bool = False


def value_counts(df: DataFrame, cols: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return ``column_name``, ``value`` (as a string) and ``n_rows`` per value, including null.

    Extra ``aggregates`` use the same grouping and can read input columns from the ``row`` struct.
    """
    string_exprs = [f"STRING({quoted(name)})" for name in cols]
    counts_df = (
        df.select(
            F.struct("*").alias("row"), _explode_with_position(string_exprs, "value")
        )
        .groupBy("place", "value")
        .agg(F.count("*").alias("n_rows"), *aggregates)
    )
    return counts_df.select(_column_name_at_position(cols), *counts_df.columns[1:])


def cardinality_profile(
    df: DataFrame, cols: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return each column's non-null count (``n_values``) and distinct count (``n_distinct``).

    The exact count shuffles each task's distinct values. The estimate shuffles a few kilobytes per
    task and column, and is within 5% of the exact count.
    """
    return (
        _count_distinct_exact(df, cols) if exact else _count_distinct_approx(df, cols)
    )


def screen_categories(
    df: DataFrame, cols: Sequence[str], max_distinct: int
) -> dict[str, ScreeningResult]:
    """Return each column's null ratio and whether its exact cardinality exceeds ``max_distinct``.

    Columns far above the limit are the most expensive to count. A first pass identifies them from a
    lower bound without shuffling their values, so only the remaining columns need an exact count.
    """
    results = dict.fromkeys(cols, ScreeningResult())
    if cols:
        for name, null_ratio, lower_bound in _compute_distinct_lower_bounds(
            df, cols, max_distinct
        ).collect():
            results[name] = ScreeningResult(null_ratio, lower_bound > max_distinct)
    if remaining_cols := [name for name in cols if not results[name].many_valued]:
        for name, _, n_distinct in _count_distinct_exact(df, remaining_cols).collect():
            results[name] = replace(
                results[name], many_valued=n_distinct > max_distinct
            )
    return results


def _count_distinct_exact(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    counts_df = value_counts(df, cols).filter(F.isnotnull("value"))
    zero_counts_df = create_small_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in cols],
        counts_df.schema.toNullable(),
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(F.sum("n_rows").alias("n_values"), F.count("value").alias("n_distinct"))
    )


def _count_distinct_approx(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # Hash the values first because HLL sketches skip empty strings and support few types.
    hashes_df = df.selectExpr(
        *[f"{_hash_sql(df, name)} AS {quoted(name)}" for name in cols],
        f"spark_partition_id() % {SKETCH_MERGE_GROUPS} AS _group",
    )
    sketch_aggs = [
        F.expr(
            f"struct(count({c}) AS n, hll_sketch_agg({c}, {SKETCH_LOG_SIZE}) AS sketch) AS {c}"
        )
        for c in map(quoted, cols)
    ]
    return aggregate_per_column(
        hashes_df.groupBy("_group").agg(*sketch_aggs),
        cols,
        n_values="zeroifnull(sum({0}.n))",
        n_distinct="hll_sketch_estimate(hll_union_agg({0}.sketch))",
    )


def _compute_distinct_lower_bounds(
    df: DataFrame, cols: Sequence[str], max_distinct: int
) -> DataFrame:
    """Return each column's null ratio and a lower bound on its distinct count.

    Each value is hashed to one bit of a bitmap, so the number of set bits is a lower bound. With
    eight bits per value, it underestimates by about 6% at a cardinality near ``max_distinct``.
    """
    n_words = max_distinct // 8 + 1
    bitmap_words_df = (
        df.select(
            _explode_with_position([_hash_sql(df, name) for name in cols], "hash")
        )
        .groupBy("place", F.expr(f"coalesce(pmod(hash >> 6, {n_words}), -1) AS word"))
        .agg(
            F.expr("bit_or(1L << INT(hash & 63)) AS bits"), F.count("*").alias("n_rows")
        )
    )
    return bitmap_words_df.groupBy(_column_name_at_position(cols)).agg(
        F.expr("sum(IF(word < 0, n_rows, 0)) / sum(n_rows) AS null_ratio"),
        F.expr("zeroifnull(sum(bit_count(bits))) AS at_least"),
    )


def _hash_sql(df: DataFrame, name: str) -> str:
    return f"IF({null_if_missing(df, name)} IS NULL, NULL, xxhash64({quoted(name)}))"


def _explode_with_position(expressions: Iterable[str], name: str) -> Column:
    """Explode the expressions into rows of position (``place``) and value (``name``).

    Grouping by an integer position is faster than grouping by column name.
    """
    return F.expr(f"posexplode(array({', '.join(expressions)})) AS (place, {name})")


def _column_name_at_position(cols: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(map(string_literal, cols))})[place] AS column_name"
    )
