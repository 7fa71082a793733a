"""DataFrame helpers for corpus operators: run Python on Arrow batches and join the results back."""

from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import settings
from clickflow.functions.sql_text import quoted
from clickflow.llm.arrays import BATCH_BYTES, find_run_offsets, iter_text_slices
from clickflow.operators.joins import lookup_join
from clickflow.workspace import (
    ScratchTable,
    materialize,
    releasing_shuffles,
    add_package_to_worker_path,
    generate_unique_name,
)

Batches = Iterator[pa.RecordBatch]

# An operator holds several broadcasts at once, so the size limit is divided by this factor.
BROADCAST_PARTS = 8


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text`` for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def explode_range(count_col: str) -> Column:
    """Generate one row per integer in ``[0, count)``, where the count comes from ``count_col``.

    The count must be positive or null. A null count produces no rows.
    """
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total(df: DataFrame, name: str) -> int:
    """Return the sum of a column, or 0 if ``df`` is empty."""
    return df.agg(F.sum(name)).first()[0] or 0


def sample_by_hash(df: DataFrame, row_hash: Column, n: int) -> DataFrame:
    """Return up to ``n`` rows with the lowest 64-bit ``row_hash``, in ascending hash order.

    A pre-filter keeps about twice that many rows, so the sort cost does not grow with the table.
    """
    fraction = min(1.0, (2 * n + 100) / max(1, df.count()))
    return (
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63).orderBy(row_hash).limit(n)
    )


def checkpoint_and_clean_up(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and release the shuffle files used to compute it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df.select("*"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches_by_bytes(
    batches: Batches, text_col: str, max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches to limit the number of text bytes in each."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[text_col], max_bytes):
            yield batch[row_slice]


def text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], schema: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that limits batch size by the text bytes of its first input."""

    def apply(*inputs):
        slices = iter_text_slices(inputs[0])
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in inputs)) for row_slice in slices]
        )

    add_package_to_worker_path(spark)
    # Mark the UDF nondeterministic so Spark does not duplicate the call in filters on its result.
    return F.arrow_udf(apply, schema).asNondeterministic()


def with_udf_fields(
    df: DataFrame, func: Callable[..., pa.StructArray], schema: str, *inputs: Column
) -> DataFrame:
    """Add the struct fields returned by a `text_udf` as columns, replacing same-named columns."""
    result_col = generate_unique_name("result")
    result_df = df.withColumn(
        result_col, text_udf(df.sparkSession, func, schema)(*inputs)
    )
    field_names = result_df.schema[result_col].dataType.names
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)


def map_build_probe_groups(
    df: DataFrame, func: Callable[[pa.RecordBatch, Batches], Batches], schema: str
) -> DataFrame:
    """Group by the integer column ``home`` and call ``func(build_batch, probe_batches)`` per group.

    Rows where ``resident`` is true form the build side, which is passed as a single batch and must
    be bounded in size. The other rows form the probe side, which is streamed and can be any size.
    Groups with no build rows are skipped.
    """

    def iter_runs(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            group_keys = batch["home"].to_numpy()
            is_build = batch["resident"].to_numpy(False)
            for start, stop in pairwise(find_run_offsets(group_keys, is_build)):
                yield group_keys[start], is_build[start], batch[start:stop]

    def process_partition(batches: Batches) -> Batches:
        for _, group_runs in groupby(iter_runs(batches), itemgetter(0)):
            build_batches, buffered_probe_batches = [], []
            for _, is_build, batch in group_runs:
                (build_batches if is_build else buffered_probe_batches).append(batch)
                if not is_build:
                    break
            if build_batches:
                probe_batches = chain(
                    buffered_probe_batches, map(itemgetter(2), group_runs)
                )
                yield from func(pa.concat_batches(build_batches), probe_batches)

    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        n_partitions, F.pmod("home", F.lit(n_partitions)).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("home", F.desc("resident")),
        process_partition,
        schema,
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, may_broadcast: bool = True
) -> DataFrame:
    """Left join a materialized ``lookup_df`` to ``df``, matching its first column to ``join_key``.

    Lookup keys must be unique. The remaining lookup columns are added, with nulls for unmatched
    rows. The lookup table may be broadcast if its measured size is small enough; otherwise, skewed
    keys are split across tasks. Added columns replace same-named columns of ``df``, and no other
    name collisions are possible.
    """
    lookup_cols = lookup_df.columns[1:]
    passthrough_cols = df.drop(*lookup_cols).columns
    temp_cols = [f"_{i}" for i in range(len(passthrough_cols))]
    keyed_df = df.select(join_key, *map(column, passthrough_cols)).toDF(
        "_key", *temp_cols
    )
    broadcast_budget = settings.BROADCAST_BYTES.of(df.sparkSession)
    threshold = broadcast_budget // BROADCAST_PARTS if may_broadcast else 0
    joined_df = lookup_join(
        keyed_df,
        [lookup_df.toDF("_key", *lookup_cols)],
        ["_key"],
        broadcast_bytes=threshold,
    )
    return joined_df.drop("_key").toDF(*passthrough_cols, *lookup_cols)


def deduplicate_texts(
    docs_df: DataFrame, text_col: str, *aggregates: Column
) -> ScratchTable:
    """Write the distinct texts to a scratch table, so exact duplicates are processed only once.

    Each row has the ``text``, the ``aggregates`` over its source rows, its occurrence count
    (``copies``), its ``digest``, its size (``n_bytes``) and a unique ID (``node``).
    """
    group_col = generate_unique_name("text")
    grouped_df = docs_df.groupBy(text_or_empty(text_col).alias(group_col)).agg(
        F.count("*").alias("copies"), *aggregates
    )
    texts_df = grouped_df.withColumnRenamed(group_col, "text").select(
        "*",
        F.monotonically_increasing_id().alias("node"),
        text_digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
    )
    return ScratchTable(texts_df, "texts")
