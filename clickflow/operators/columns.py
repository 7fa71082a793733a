"""Feature selection and column pruning."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.cardinality import screen_categories
from clickflow.operators.profile import null_profile


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    missing_cols = [name for name in dict.fromkeys(names) if name not in df.columns]
    if missing_cols:
        raise ValueError(f"The input lacks the columns {', '.join(missing_cols)}.")


def prune_columns(df: DataFrame, *groups: Iterable[str]) -> DataFrame:
    """Drop the columns in each group. Duplicate and unknown names are ignored."""
    return df.drop(*(name for group in groups for name in group))


def select_features(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    exclude: Collection[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Select the label, if given, then the features in the order listed, omitting ``exclude``."""
    feature_cols = [name for name in (*numeric, *categorical) if name not in exclude]
    return df.select(feature_cols if label is None else [label, *feature_cols])


def sparse_columns(
    df: DataFrame, cols: Sequence[str], max_null_ratio: float
) -> list[str]:
    """Return the columns whose missing-value ratio is strictly greater than ``max_null_ratio``."""
    if not cols:
        return []
    sparse_df = null_profile(df, cols).filter(F.col("null_ratio") > max_null_ratio)
    return [row.column_name for row in sparse_df.collect()]


def drop_sparse(
    df: DataFrame, max_null_ratio: float = 0.3, keep: Collection[str] = ()
) -> DataFrame:
    """Drop columns whose null ratio exceeds ``max_null_ratio``, except those in ``keep``."""
    candidates = [name for name in df.columns if name not in keep]
    return prune_columns(df, sparse_columns(df, candidates, max_null_ratio))


def drop_high_cardinality(
    df: DataFrame,
    cols: Sequence[str],
    max_distinct: int = 10_000,
    keep: Collection[str] = (),
) -> DataFrame:
    """Drop any of ``cols`` whose cardinality exceeds ``max_distinct``, except those in ``keep``."""
    candidates = [name for name in cols if name in df.columns and name not in keep]
    results = screen_categories(df, candidates, max_distinct)
    return prune_columns(df, [name for name in candidates if results[name].many_valued])
