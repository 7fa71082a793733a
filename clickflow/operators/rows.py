"""Row filters and unions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.missing import all_present


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any column of ``subset`` (default: all columns)."""
    return df.filter(all_present(df, df.columns if subset is None else subset))


def filter_label(df: DataFrame, label: str, *values: int) -> DataFrame:
    """Keep rows whose label is in ``values``. Null labels never match."""
    return df.filter(F.col(label).isin(*values))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates."""
    return reduce(lambda left, right: left.union(right), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag: str = "split") -> DataFrame:
    """Union DataFrames that share a schema, adding each one's name as a leading ``tag`` column."""
    return union_all(
        *(df.select(F.lit(name).alias(tag), "*") for name, df in dfs.items())
    )
