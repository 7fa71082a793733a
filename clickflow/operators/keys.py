"""Deduplication by key, key validation and upserts."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickflow.functions.missing import all_present
from clickflow.operators.profile import row_count


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, taking all ``cols`` from each key's first row, including nulls.

    The first row is the lowest by ``order_by``, or an arbitrary row if no order is given. Rows are
    partially aggregated before the shuffle, so a skewed key costs no more than a rare one.
    """
    row = F.struct(*cols)
    first_row = F.min_by(row, F.struct(*order_by)) if order_by else F.first(row)
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def sum_of_firsts(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    alias: str,
    order_by: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the row-wise sum of ``cols`` for each key's first row, not a sum across its rows.

    Integers are widened to 64 bits, and the sum is null if any term is null. ``carry`` lists
    additional columns to take from the same row in the same pass.
    """

    def widen_if_integral(name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        return F.col(name).cast("bigint") if is_integral else F.col(name)

    deduped_df = first_per_key(df, keys, list(dict.fromkeys([*carry, *cols])), order_by)
    return deduped_df.select(
        *keys, *carry, reduce(add, map(widen_if_integral, cols)).alias(alias)
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``problem``, the key columns and ``n_rows`` for each null or duplicate key."""
    counts_df = row_count(df, keys)
    violation = F.when(~all_present(counts_df, keys), "null_key").when(
        F.col("n_rows") > 1, "repeated_key"
    )
    return counts_df.select(violation.alias("problem"), "*").filter(
        F.isnotnull("problem")
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` upserted by key, replacing matched rows in full.

    Keys must be unique and non-null on both sides. Each side is read once.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    old_df = target_df.select(*keys, F.struct(*value_cols).alias("_old"))
    new_df = updates_df.select(*keys, F.struct(*value_cols).alias("_new"))
    merged_df = old_df.join(new_df, list(keys), "full").withColumn(
        "_row", F.coalesce("_new", "_old")
    )
    return merged_df.select(*keys, "_row.*").select(*target_df.columns)


def classify_upsert_actions(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `upsert` ``action`` for each key: ``inserted``, ``updated`` or ``kept``."""
    old_df = target_df.select(*keys, F.lit(True).alias("_old"))
    new_df = updates_df.select(*keys, F.lit(True).alias("_new"))
    action = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.isnull("_new"), "kept")
        .otherwise("updated")
    )
    return old_df.join(new_df, list(keys), "full").select(*keys, action.alias("action"))
