"""Sampling for training and holdout sets.

Samples depend only on the row ids and the seed, not on file layout or partitioning.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickflow.functions.draws import (
    DEFAULT_SEED,
    draw,
    hash_fraction,
    leading_bits,
    portable_digest,
)
from clickflow.operators.ordering import with_row_numbers
from clickflow.operators.profile import row_count
from clickflow.operators.quotas import take_first_per_group
from clickflow.operators.rows import filter_label
from clickflow.workspace import materialize

# Largest limit that uses Spark's built-in top-k, which sends k rows per partition to one task.
SMALL_LIMIT = 100


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id, materializing the result so that a retry cannot change the ids."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def take_rows(
    df: DataFrame, n: int, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return up to ``n`` rows: the first by the non-null ``order_by`` columns, or any if unset."""
    if n <= SMALL_LIMIT:
        return (df.orderBy(*order_by) if order_by else df).limit(n)
    if not order_by:
        return take_rows(with_row_ids(df, "_row"), n, ["_row"]).drop("_row")
    sort_col, *tiebreakers = order_by
    if isinstance(df.schema[sort_col].dataType, IntegralType):
        return take_first_per_group(
            df, F.lit("all"), F.col(sort_col), tiebreakers, lambda sizes: {"all": n}
        )
    return (
        with_row_numbers(df, [], order_by, "_rank")
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )


def cap_per_class(
    df: DataFrame,
    label: str,
    caps: Mapping[int, int],
    id_col: str | None = None,
    seed: int = DEFAULT_SEED,
    portable: bool = False,
) -> DataFrame:
    """Randomly sample exactly ``caps[c]`` rows of each class ``c``, or all rows if it has fewer.

    Other classes are dropped. ``id_col`` names a unique column; if omitted, row ids are generated
    and the sample depends on the physical layout of the data. With ``portable``, each class is
    ordered by the MD5 of ``<seed>:<id>``, so the sample can be reproduced outside Spark.
    """
    return _sample_by_class(
        df, label, list(caps), lambda sizes: caps, id_col, seed, portable
    )


def balance_classes(
    df: DataFrame,
    label: str,
    classes: Sequence[int],
    cap: int,
    id_col: str | None = None,
    seed: int = DEFAULT_SEED,
    portable: bool = False,
) -> DataFrame:
    """Downsample each class to the size of the minority class, up to ``cap`` rows.

    See `cap_per_class` for the other arguments.
    """

    def compute_quotas(sizes: Mapping[int, int]) -> dict[int, int]:
        return dict.fromkeys(
            classes, min(cap, *(sizes.get(value, 0) for value in classes))
        )

    return _sample_by_class(df, label, classes, compute_quotas, id_col, seed, portable)


def thin_classes(
    df: DataFrame,
    label: str,
    classes: Sequence[int],
    id_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep the minority class and downsample the others to approximately its size.

    After one counting pass, this is a filter that keeps each row of a class with equal probability.
    """
    labelled = filter_label(df, label, *classes)
    sizes = dict(row_count(labelled, [label]).collect())
    if len(sizes) < len(set(classes)):
        return labelled.limit(0)
    minority_size = min(sizes.values())
    sample_fraction = F.coalesce(
        *[
            F.when(F.col(label) == value, minority_size / size)
            for value, size in sizes.items()
        ]
    )
    return labelled.filter(hash_fraction(F.col(id_col), "thin", seed) < sample_fraction)


def _sample_by_class(
    df: DataFrame,
    label: str,
    classes: Sequence[int],
    quota_fn: Callable[[Mapping[int, int]], Mapping[int, int]],
    id_col: str | None,
    seed: int,
    portable: bool,
) -> DataFrame:
    labelled = filter_label(df, label, *classes)
    if id_col is None:
        id_col = "_row_id"
        labelled = with_row_ids(labelled, id_col)
    if portable:
        digest = portable_digest(F.col(id_col), seed)
        sort_key = leading_bits(digest)
        tiebreakers = [digest, id_col]
    else:
        sort_key = draw(F.col(id_col), "sample", seed)
        tiebreakers = [id_col]
    return take_first_per_group(
        labelled, F.col(label), sort_key, tiebreakers, quota_fn
    ).select(*df.columns)
