"""Cast raw string columns to their target types and count failed casts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.sql_text import quoted
from clickflow.operators.profile import aggregate_per_column


def cast_columns(df: DataFrame, cols: Sequence[str], dtype: str = "int") -> DataFrame:
    """Cast the given columns to ``dtype``. Values that cannot be cast become null.

    A valid integer string is an optional sign and ASCII digits within range, ignoring surrounding
    spaces and control characters. A plain cast would fail on ``1.5``, or give 1 without ANSI mode.
    """
    return df.withColumns(
        {name: F.expr(f"try_cast({quoted(name)} AS {dtype})") for name in cols}
    )


def cast_leading(
    df: DataFrame, n: int = 14, dtype: str = "int", skip: Sequence[str] = ()
) -> DataFrame:
    """Cast the first ``n`` columns, not counting the metadata columns in ``skip``."""
    return cast_columns(
        df, [name for name in df.columns if name not in skip][:n], dtype
    )


def verify_types(df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Return ``df`` if its columns have the expected types; otherwise raise ``TypeError``."""
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, not {data_type}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if mismatches:
        raise TypeError("; ".join(mismatches))
    return df


def count_cast_losses(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count nulls and successful and failed integer casts for each string column."""
    cast_pairs_df = df.selectExpr(
        *[
            f"struct({c} AS text, try_cast({c} AS INT) AS number) AS {c}"
            for c in map(quoted, cols)
        ]
    )
    return aggregate_per_column(
        cast_pairs_df,
        cols,
        n_missing="count(*) - count({0}.text)",
        n_converted="count({0}.number)",
        n_lost="count({0}.text) - count({0}.number)",
        min_value="min({0}.number)",
        max_value="max({0}.number)",
    )
