"""Load files from the landing folder into raw and typed tables.

Expected landing folder layout::

    clicks/train/<file_id>.tsv       clicks/test/<file_id>.tsv
    taxi/train/<file_id>.csv.gz      taxi/test/<file_id>.csv.gz
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.operators.casting import cast_leading, verify_types
from clickflow.operators.columns import require_columns
from clickflow.operators.lines import audit_lines, file_block, number_lines
from clickflow.operators.profile import null_profile
from clickflow.operators.rows import union_with_tag
from clickflow.sources.catalog import (
    open_database,
    read_table,
    require_tables_absent,
    save_table,
)
from clickflow.sources.delimited import (
    read_csv,
    read_tsv,
    source_file_id,
    source_folder,
)
from clickflow.sources.landing import file_manifest, get_max_file_size
from clickflow.workspace import run_in_parallel

log = logging.getLogger(__name__)

CLICK_FOLDER, TAXI_FOLDER = "clicks", "taxi"

# Gzip is not splittable, so one task reads each file. Above this size, rebalance the rows to
# parallelize the write.
LARGE_GZIP_BYTES = 32 * 1024 * 1024

# Fallback schema for a taxi table when there is no input file to supply a header.
EMPTY_TAXI_SCHEMA = (
    "trip_key string, fare_amount string, pickup_time string, pickup_zone string,"
    " pickup_lon string, pickup_lat string, dropoff_lon string, dropoff_lat string,"
    " passenger_count string"
)

# The click log has no ID or timestamp, so these columns are added on load. The first three sort
# rows by file and then by line; see `add_row_ids` for the last.
FILE_ORDER = ("file_id", "file_name", "row_no")
METADATA_COLUMNS = (*FILE_ORDER, layout.ROW_ID)

# The low bits of a row ID hold the row number within the file; the high bits hold the file ID.
ROW_NO_BITS = 32


def raw_table(split: str) -> str:
    """Return the name of the raw (untyped) click table for a split."""
    return f"ads_click_{split}"


def typed_table(split: str) -> str:
    """Return the name of the typed click table for a split."""
    return f"ads_click_{split}_silver"


def taxi_table(split: str) -> str:
    """Return the name of the taxi trip table for a split."""
    return f"taxi_{split}"


def file_id_columns() -> list[Column]:
    """Return ``split`` and ``file_id`` columns identifying each row's source file."""
    return [source_folder().alias("split"), source_file_id().alias("file_id")]


def source_file_columns() -> list[Column]:
    """Return the source file metadata columns required by `add_row_ids`."""
    name = F.col("_metadata.file_name").cast("string")
    return [
        source_file_id().alias("file_id"),
        name.alias("file_name"),
        file_block().alias("block"),
    ]


def add_row_ids(rows: DataFrame) -> DataFrame:
    """Add ``row_no`` and ``row_id`` to a file scan that includes `source_file_columns`.

    IDs depend only on the file name and row position, so batch and streaming loads agree at any
    input split size. File names must be unique within a train/test split. For numeric file names
    below 2**31, IDs increase in file order. Rows from other files get a negative, unordered hash.
    """
    numbered_df = number_lines(rows, block=F.col("block")).drop("block")
    file_id = F.col("file_id")
    row_no = F.col("row_no")
    in_range = file_id.between(0, 2 ** (63 - ROW_NO_BITS) - 1) & (
        row_no < 2**ROW_NO_BITS
    )
    hashed_id = F.xxhash64("file_name", row_no).bitwiseOR(-(2**63))
    row_id = F.when(in_range, F.shiftleft(file_id, ROW_NO_BITS) + row_no).otherwise(
        hashed_id
    )
    return numbered_df.withColumn(layout.ROW_ID, row_id)


def get_row_order_columns(log_df: DataFrame) -> list[str]:
    """Return the columns that sort a log in file order, raising if they are missing."""
    order_columns = (
        FILE_ORDER if set(FILE_ORDER) <= set(log_df.columns) else [layout.ROW_ID]
    )
    require_columns(log_df, order_columns)
    return list(order_columns)


def ordered_row_id(log_df: DataFrame) -> Column:
    """Return ``row_id`` for use as the only sort key; it raises on the loader's hashed IDs."""
    row_id = F.col(layout.ROW_ID)
    if get_row_order_columns(log_df) == [layout.ROW_ID]:
        return row_id
    error = F.raise_error(
        "Row ids are in file order only for files that are named by number."
    )
    return F.when(row_id >= 0, row_id).otherwise(error).alias(layout.ROW_ID)


def typed_clicks(raw: DataFrame) -> DataFrame:
    """Cast the leading columns of a raw click table to integers; invalid values become null."""
    extra_columns = [name for name in raw.columns if name not in layout.COLUMNS]
    typed_df = cast_leading(raw, len(layout.INTEGER_COLUMNS), skip=extra_columns)
    types = dict.fromkeys(layout.COLUMNS, "string") | dict.fromkeys(
        layout.INTEGER_COLUMNS, "int"
    )
    return verify_types(typed_df, types)


def create_typed_click_table(raw: DataFrame, name: str) -> DataFrame:
    """Cast a raw click table, save it as a new table, and read it back."""
    save_table(typed_clicks(raw), name)
    return read_table(raw.sparkSession, name)


def read_click_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the untyped rows of both splits, adding ``split``, ``file_id`` and ``row_no``."""
    rows = number_lines(
        read_tsv(spark, folder, layout.RAW_SCHEMA, keep=file_id_columns())
    )
    return rows.select("split", "file_id", "row_no", *layout.COLUMNS)


def audit_click_lines(lines: DataFrame) -> DataFrame:
    """Count the lines per file that are blank, have the wrong field count or have type errors.

    ``lines`` must have the columns ``split``, ``file_id``, ``landed_at`` and ``line``.
    """
    landed_at = F.max("landed_at").alias("landed_at")
    n_fields = len(layout.COLUMNS)
    n_integers = len(layout.INTEGER_COLUMNS)
    return audit_lines(
        lines, "line", ["split", "file_id"], n_fields, n_integers, also=[landed_at]
    )


def load_click_files(
    spark: SparkSession, folder: str, database: str, resume: bool = False
) -> dict[str, DataFrame]:
    """Write a raw table and a derived typed table per split. Return the typed tables by split.

    Fails before writing if any table exists. With ``resume``, creates only the missing tables.
    """
    if not resume:
        _require_all_absent(spark, database, raw_table, typed_table)

    def read(path: str) -> DataFrame:
        _require_distinct_names(spark, path)
        return add_row_ids(
            read_tsv(spark, path, layout.RAW_SCHEMA, source_file_columns())
        )

    def load(split: str) -> DataFrame:
        raw = _create_table_if_absent(
            spark, f"{database}.{raw_table(split)}", partial(read, f"{folder}/{split}")
        )
        return _create_table_if_absent(
            spark, f"{database}.{typed_table(split)}", partial(typed_clicks, raw)
        )

    return _load_splits(spark, load)


def load_taxi_files(
    spark: SparkSession, folder: str, database: str, resume: bool = False
) -> dict[str, DataFrame]:
    """Write a table of untyped trips per split. See `load_click_files` for ``resume``."""
    if not resume:
        _require_all_absent(spark, database, taxi_table)

    def read(path: str) -> DataFrame:
        max_file_size = get_max_file_size(spark, path)
        trips = read_csv(spark, path, None if max_file_size else EMPTY_TAXI_SCHEMA)
        return trips.hint("rebalance") if max_file_size > LARGE_GZIP_BYTES else trips

    def load(split: str) -> DataFrame:
        return _create_table_if_absent(
            spark, f"{database}.{taxi_table(split)}", partial(read, f"{folder}/{split}")
        )

    return _load_splits(spark, load)


def load_datasets(
    spark: SparkSession,
    landing: str,
    database: str,
    catalog: str | None = None,
    location: str | None = None,
) -> dict[str, DataFrame]:
    """Load a landing folder's click and taxi files into six tables, and return them by name.

    Existing tables are skipped, so rerunning an interrupted load creates only the missing ones.
    """
    manifest = file_manifest(spark, landing).filter(
        F.col("folder").isin(CLICK_FOLDER, TAXI_FOLDER)
    )
    totals = manifest.groupBy("folder").agg(F.count("*"), F.sum("n_bytes"))
    for folder, n_files, n_bytes in totals.collect():
        log.info(
            "%s/%s holds %d files of %d bytes in all.",
            landing,
            folder,
            n_files,
            n_bytes,
        )

    database = open_database(spark, database, catalog, location)
    run_in_parallel(
        spark,
        [
            partial(
                load_click_files,
                spark,
                f"{landing}/{CLICK_FOLDER}",
                database,
                resume=True,
            ),
            partial(
                load_taxi_files,
                spark,
                f"{landing}/{TAXI_FOLDER}",
                database,
                resume=True,
            ),
        ],
    )
    names = _table_names(raw_table, typed_table, taxi_table)
    return {name: read_table(spark, f"{database}.{name}") for name in names}


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``n_rows``, ``n_columns`` and ``n_null_cells`` for each table.

    Metadata columns are excluded from the counts.
    """

    def summarize(df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name not in METADATA_COLUMNS]
        return null_profile(df, columns).agg(
            F.max("n_rows").alias("n_rows"),
            F.lit(len(columns)).alias("n_columns"),
            F.sum("n_null").alias("n_null_cells"),
        )

    return union_with_tag(
        {name: summarize(df) for name, df in tables.items()}, tag="table_name"
    )


def _table_names(*tables: Callable[[str], str]) -> list[str]:
    return [name_fn(split) for name_fn in tables for split in layout.SPLITS]


def _require_all_absent(
    spark: SparkSession, database: str, *tables: Callable[[str], str]
) -> None:
    require_tables_absent(
        spark, *[f"{database}.{name}" for name in _table_names(*tables)]
    )


def _require_distinct_names(spark: SparkSession, path: str) -> None:
    file_name = F.substring_index("path", "/", -1)
    file_id = F.substring_index(file_name, ".", 1).try_cast("bigint").cast("string")
    name_counts = (
        file_manifest(spark, path).groupBy(F.coalesce(file_id, file_name)).count()
    )
    if duplicate := name_counts.filter("count > 1").first():
        raise ValueError(
            f"Several files under {path} are named {duplicate[0]}; they have no order."
        )


def _create_table_if_absent(
    spark: SparkSession, name: str, rows: Callable[[], DataFrame]
) -> DataFrame:
    if spark.catalog.tableExists(name):
        log.info("%s is already finished.", name)
    else:
        save_table(rows(), name)
    return read_table(spark, name)


def _load_splits(
    spark: SparkSession, load: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    tables = run_in_parallel(spark, [partial(load, split) for split in layout.SPLITS])
    return dict(zip(layout.SPLITS, tables))
