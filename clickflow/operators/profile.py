"""Row count and null profiling. Each profile takes one pass and shuffles only partial counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.missing import all_present, null_if_missing
from clickflow.functions.sql_text import string_literal


def aggregate_per_column(
    df: DataFrame, cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column, with its ``column_name`` and each of ``aggregates``.

    Each aggregate is a SQL template in which ``{0}`` is the column, with missing values as null.
    """

    def build_struct_sql(name: str) -> str:
        column = null_if_missing(df, name)
        fields = [
            f"{sql.format(column)} AS {alias}" for alias, sql in aggregates.items()
        ]
        return f"struct({string_literal(name)} AS column_name, {', '.join(fields)})"

    aggregated = df.selectExpr(
        f"array({', '.join(map(build_struct_sql, cols))}) AS entries"
    )
    return aggregated.select(F.inline("entries"))


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``n_rows``, overall or per group."""
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"))


def compute_class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return ``label``, ``n_rows`` and ``share`` of all rows per label value, including null."""
    counts = row_count(df.select(F.col(label).alias("label")), ["label"])
    return counts.withColumn("share", F.col("n_rows") / row_count(df).scalar())


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``null_ratio`` per column. Supports streaming input."""
    counts = aggregate_per_column(
        df, cols, n_rows="count(*)", n_null="count(*) - count({0})"
    )
    return counts.withColumn("null_ratio", F.try_divide("n_null", "n_rows"))


def null_attrition(
    df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count all rows (``n_rows``) and rows with no missing values (``n_complete``)."""
    is_complete = all_present(df, df.columns if cols is None else cols)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.count_if(is_complete).alias("n_complete")
    )


def count_null_losses(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count rows where each column is missing (``n_null``) or the only one missing (``n_only``).

    ``n_only`` is the number of complete rows gained by excluding the column.
    """
    n_missing = " + ".join(f"INT({null_if_missing(df, name)} IS NULL)" for name in cols)
    incomplete = df.filter(~all_present(df, cols)).withColumn(
        "_n_missing", F.expr(n_missing)
    )
    return aggregate_per_column(
        incomplete,
        cols,
        n_null="count(*) - count({0})",
        n_only="count(IF({0} IS NULL AND _n_missing = 1, 1, NULL))",
    )
