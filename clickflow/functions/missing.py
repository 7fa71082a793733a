"""Missing value checks. Nulls and floating-point NaNs count as missing; string values never do."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clickflow.functions.sql_text import quoted


def null_if_missing(df: DataFrame, column: str) -> str:
    """Return a SQL expression for a column of ``df`` that normalizes missing values to null."""
    is_float = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return f"nanvl({quoted(column)}, NULL)" if is_float else quoted(column)


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a predicate that is true when none of ``columns`` has a missing value.

    Uses one predicate per column so Spark can push them down to Parquet scans and through outer
    joins. ``DataFrame.dropna`` supports neither optimization.
    """
    predicates = [f"{null_if_missing(df, column)} IS NOT NULL" for column in columns]
    return F.expr(" AND ".join(predicates) or "TRUE")
