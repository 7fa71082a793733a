"""Line numbering and data quality checks for landed text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import is_blank, split_tab_fields
from clickflow.operators.joins import lookup_join
from clickflow.workspace import materialize

PARALLELISM_SETTING = "spark.sql.files.minPartitionNum"


def file_block() -> Column:
    """Return a struct with the file path and byte range of the row's input split."""
    fields = ("file_path", "file_block_start", "file_block_length")
    return F.struct(*[f"_metadata.{field}" for field in fields])


def number_lines(
    df: DataFrame, name: str = "row_no", block: Column | None = None
) -> DataFrame:
    """Add 1-based line numbers to a file scan, following the line order within each file.

    A large file is read in blocks by many tasks, each of which numbers its rows consecutively. A
    lightweight first pass counts the rows per block to offset those numbers, without shuffling or
    materializing the rows. Pass ``block`` if `file_block` was captured earlier.

    Both passes must use the same file splits, so the session's read partition count is pinned if it
    still depends on cluster size. Changing the split size between passes raises an error.
    """
    spark = df.sparkSession
    if spark.conf.get(PARALLELISM_SETTING, None) is None:
        spark.conf.set(PARALLELISM_SETTING, spark.sparkContext.defaultParallelism)
    indexed_df = df.select(
        "*",
        (file_block() if block is None else block).alias("_block"),
        F.monotonically_increasing_id().alias("_serial"),
    )
    blocks_df = indexed_df.groupBy("_block").agg(
        F.count("*").alias("_n"), F.max("_serial").alias("_last")
    )
    file_window = Window.partitionBy("_block.file_path").orderBy(
        "_block.file_block_start"
    )
    offsets_df = materialize(
        blocks_df.withColumn("_up_to_here", F.sum("_n").over(file_window))
    )
    offset_from_end = F.col("_last") - F.col("_serial")
    is_in_block = offset_from_end.between(0, F.col("_n") - 1)
    line_no = F.when(is_in_block, F.col("_up_to_here") - offset_from_end).otherwise(
        F.raise_error(
            "The files are no longer split as they were when their lines were counted."
        )
    )
    return lookup_join(indexed_df, [offsets_df], ["_block"]).select(
        *df.columns, line_no.alias(name)
    )


def audit_lines(
    df: DataFrame,
    line_col: str,
    by: Sequence[str],
    width: int,
    n_integers: int,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Validate tab-separated lines against a schema of ``width`` fields with leading integers.

    For each group, return the aggregates in ``also``; ``n_lines``, broken down into ``n_blank``,
    ``n_short``, ``n_whole`` and ``n_long``; and ``n_bad_numbers``, the number of lines where any of
    the first ``n_integers`` fields is neither empty nor an integer.
    """
    fields = F.when(
        ~is_blank(F.col(line_col)), split_tab_fields(F.col(line_col), width)
    )
    n_fields = F.array_size("_fields")
    has_invalid_int = F.exists(
        F.slice("_fields", 1, n_integers),
        lambda field: (field != "") & field.try_cast("int").isNull(),
    )
    return (
        df.withColumn("_fields", fields)
        .withColumns({"_n_fields": n_fields, "_bad_number": has_invalid_int})
        .groupBy(*by)
        .agg(
            *also,
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("_n_fields")).alias("n_blank"),
            F.count_if(F.col("_n_fields") < width).alias("n_short"),
            F.count_if(F.col("_n_fields") == width).alias("n_whole"),
            F.count_if(F.col("_n_fields") > width).alias("n_long"),
            F.count_if("_bad_number").alias("n_bad_numbers"),
        )
    )
