"""Catalog tables that are created and replaced atomically.

Every write goes to a new snapshot folder, ``<database>/<table>/<snapshot>``, before the catalog is
updated. Wherever a job fails, a table is therefore either absent or complete, and never a mix of
old and new data. Nothing is ever deleted, so readers of earlier snapshots are unaffected.

Each committed snapshot also stores the table definition. A session with an in-memory catalog uses
it to discover tables written by earlier sessions. A table should have only one writer at a time.

A segmented table is partitioned by a hidden column, and each of its snapshots contains only the
partitions that changed; see `clickflow.sources.segments`.
"""

import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow.sources import files
from clickflow.workspace import run_in_parallel, new_scratch_path, generate_unique_name

DEFINITION_FILE = "_table.json"
SAVE_MODES = ("error", "ignore", "append", "replace")
SEGMENT_COL = "clickflow_segment"


class TableExistsError(RuntimeError):
    """Raised when a table to be created already exists."""


@dataclass(frozen=True)
class TableDefinition:
    """Table metadata stored with each snapshot.

    For a segmented table, ``segments`` lists the snapshot name and row count of each segment, and
    ``notes`` holds metadata that is committed atomically with the data.
    """

    columns: str
    format: str
    comment: str
    properties: dict[str, str]
    segments: list[tuple[str, int]] | None = None
    notes: dict = field(default_factory=dict)


def open_database(
    spark: SparkSession,
    name: str,
    catalog: str | None = None,
    location: str | None = None,
) -> str:
    """Create a database if it does not exist, and return its qualified name.

    When the database is created, any committed tables already in its folder are registered.
    """
    database = f"{catalog}.{name}" if catalog else name
    if not spark.catalog.databaseExists(database):
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        if location:
            statement += " LOCATION :location"
        spark.sql(statement, {"database": database, "location": location})
        _register_committed_tables(spark, database)
    return database


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty database in the shared folder and return its name."""
    return open_database(
        spark, generate_unique_name(purpose), location=new_scratch_path(spark, purpose)
    )


def database_folder(spark: SparkSession, database: str) -> str:
    """Return the storage location of a database."""
    return unquote(spark.catalog.getDatabase(database).locationUri).rstrip("/")


def get_database_name(spark: SparkSession, table: str) -> str:
    """Return the database part of a table name, or the current database if it is unqualified."""
    return table.rpartition(".")[0] or spark.catalog.currentDatabase()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, so that writes from streams and other sessions are visible."""
    spark.catalog.refreshTable(name)
    df = spark.read.table(name)
    return df.drop(SEGMENT_COL) if SEGMENT_COL in df.columns else df


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties stored with a table."""
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
    )


def list_superseded_snapshots(spark: SparkSession, name: str) -> list[str]:
    """List older, unreferenced snapshot folders, which can be deleted once they have no readers."""
    table_folder, _, current_snapshot = _current_snapshot_folder(
        spark, name
    ).rpartition("/")
    referenced = dict(
        _read_definition(spark, f"{table_folder}/{current_snapshot}").segments or ()
    )
    older = [
        snapshot
        for snapshot in _list_snapshots(spark, table_folder)
        if snapshot < current_snapshot
    ]
    return [
        f"{table_folder}/{snapshot}" for snapshot in older if snapshot not in referenced
    ]


def require_tables_absent(spark: SparkSession, *names: str) -> None:
    """Raise `TableExistsError` if any of the tables exists."""
    existing_tables = [name for name in names if spark.catalog.tableExists(name)]
    if existing_tables:
        raise TableExistsError(f"Already in the catalog: {', '.join(existing_tables)}.")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    comment: str = "",
    properties: Mapping[str, str] | None = None,
    segmented: bool = False,
) -> None:
    """Create an empty Parquet table unless the table exists."""
    if not spark.catalog.tableExists(name):
        schema_ddl = schema if isinstance(schema, str) else _to_nullable_ddl(schema)
        segments = [] if segmented else None
        definition = TableDefinition(
            schema_ddl, "parquet", comment, dict(properties or {}), segments
        )
        folder = _initial_snapshot_folder(spark, name)
        files.write_json(spark, f"{folder}/{DEFINITION_FILE}", asdict(definition))
        _register_table(spark, name, folder, definition)


def save_table(
    df: DataFrame,
    name: str,
    mode: str = "error",
    format: str = "parquet",
    comment: str = "",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` as a catalog table.

    ``mode`` controls what happens if the table exists: ``error`` raises, ``ignore`` skips the
    write, ``append`` adds the rows and ``replace`` overwrites the data. The last two require a
    matching schema and preserve the table's format, comment and properties. ``df`` may read from
    the table it replaces.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}.")
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        definition = TableDefinition(
            _to_nullable_ddl(df.schema), format, comment, dict(properties or {})
        )
        folder = _initial_snapshot_folder(spark, name)
        _write_snapshot(df, folder, definition)
        _register_table(spark, name, folder, definition)
    elif mode == "error":
        raise TableExistsError(f"Already in the catalog: {name}.")
    elif mode == "append":
        _conform_to_table_schema(df, name).write.insertInto(name)
    elif mode == "replace":
        _replace_table(_conform_to_table_schema(df, name), name)


def publish_tables(
    tables: Mapping[str, DataFrame],
    database: str,
    catalog: str | None = None,
    location: str | None = None,
    mode: str = "error",
) -> dict[str, DataFrame]:
    """Write tables to a database in parallel and return DataFrames that read the saved tables.

    In ``error`` mode nothing is written if any of them exists.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    database = open_database(spark, database, catalog, location)
    full_names = {table: f"{database}.{table}" for table in tables}
    if mode == "error":
        require_tables_absent(spark, *full_names.values())
    run_in_parallel(
        spark,
        [
            partial(save_table, tables[table], full_names[table], mode)
            for table in tables
        ],
    )
    return {table: read_table(spark, name) for table, name in full_names.items()}


def get_current_definition(spark: SparkSession, name: str) -> TableDefinition:
    """Return the latest committed snapshot's definition, updating the catalog if it is stale."""
    current_folder = _current_snapshot_folder(spark, name)
    latest_snapshot = _find_latest_committed_snapshot(
        spark, current_folder.rpartition("/")[0]
    )
    if latest_snapshot is None:
        raise ValueError(
            f"{name} was not written by this library, so it has no editions."
        )
    folder, definition = latest_snapshot
    if folder != current_folder:
        _point_to(spark, name, folder, definition)
    return definition


def write_segments(
    df: DataFrame, name: str, sizes: Mapping[int, int], notes: dict
) -> None:
    """Replace or add the segments in ``sizes``, partitioned by `SEGMENT_COL`, and commit ``notes``."""
    spark = df.sparkSession
    table_folder, _, current_snapshot = _current_snapshot_folder(
        spark, name
    ).rpartition("/")
    definition = _read_definition(spark, f"{table_folder}/{current_snapshot}")
    folder = _next_snapshot_folder(table_folder, current_snapshot)
    if sizes:
        df.write.partitionBy(SEGMENT_COL).format(definition.format).save(folder)
    segments = dict(enumerate(definition.segments))
    segments |= {
        segment_id: (folder.rpartition("/")[2], sizes[segment_id])
        for segment_id in sorted(sizes)
    }
    definition = replace(definition, segments=list(segments.values()), notes=notes)
    files.write_json(spark, f"{folder}/{DEFINITION_FILE}", asdict(definition))
    _point_to(spark, name, folder, definition)


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _conform_to_table_schema(df: DataFrame, name: str) -> DataFrame:
    target_df = df.sparkSession.read.table(name)
    if SEGMENT_COL in target_df.columns:
        raise ValueError(
            f"{name} is segmented: change it with append_rows or merge_rows."
        )
    if sorted(df.dtypes) != sorted(target_df.dtypes):
        raise ValueError(f"{name} has the columns {target_df.dtypes}, not {df.dtypes}.")
    return df.to(target_df.schema)


def _get_table_folder(spark: SparkSession, name: str) -> str:
    return f"{database_folder(spark, get_database_name(spark, name))}/{name.rpartition('.')[2].lower()}"


def _list_snapshots(spark: SparkSession, table_folder: str) -> list[str]:
    return [
        name
        for name in files.list_subfolders(spark, table_folder)
        if name.startswith("edition_")
    ]


def _next_snapshot_folder(table_folder: str, previous_snapshot: str | None) -> str:
    """Return a new path that sorts after ``previous_snapshot`` and any later failed writes."""
    version = int(previous_snapshot.split("_")[1]) + 1 if previous_snapshot else 1
    return f"{table_folder}/" + generate_unique_name(
        f"edition_{version:09d}_{time.time_ns()}"
    )


def _initial_snapshot_folder(spark: SparkSession, name: str) -> str:
    folder = _get_table_folder(spark, name)
    return _next_snapshot_folder(
        folder, max(_list_snapshots(spark, folder), default=None)
    )


def _current_snapshot_folder(spark: SparkSession, name: str) -> str:
    table_info = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    return {key: value for key, value, _ in table_info}["Location"]


def _read_definition(spark: SparkSession, folder: str) -> TableDefinition | None:
    path = f"{folder}/{DEFINITION_FILE}"
    return (
        TableDefinition(**files.read_json(spark, path))
        if files.exists(spark, path)
        else None
    )


def _write_snapshot(df: DataFrame, folder: str, definition: TableDefinition) -> None:
    df.write.format(definition.format).save(folder)
    files.write_json(df.sparkSession, f"{folder}/{DEFINITION_FILE}", asdict(definition))


def _register_table(
    spark: SparkSession, name: str, folder: str, definition: TableDefinition
) -> None:
    sql_args = {"name": name, "folder": folder, "comment": definition.comment}
    statement = f"CREATE TABLE IDENTIFIER(:name) ({definition.columns}) USING {definition.format}"
    if definition.segments is not None:
        statement += f" PARTITIONED BY ({SEGMENT_COL} int)"
    statement += " LOCATION :folder COMMENT :comment"
    property_clauses = []
    for index, (key, value) in enumerate(definition.properties.items()):
        sql_args |= {f"key{index}": key, f"value{index}": value}
        property_clauses.append(f":key{index} = :value{index}")
    if property_clauses:
        statement += f" TBLPROPERTIES ({', '.join(property_clauses)})"
    spark.sql(statement, sql_args)
    _register_segment_partitions(
        spark, name, folder, dict(enumerate(definition.segments or ()))
    )


def _register_segment_partitions(
    spark: SparkSession, name: str, folder: str, segments: Mapping[int, tuple[str, int]]
) -> None:
    table_folder = folder.rpartition("/")[0]
    for segment_id, (snapshot, _) in segments.items():
        sql_args = {
            "name": name,
            "to": f"{table_folder}/{snapshot}/{SEGMENT_COL}={segment_id}",
        }
        partition_spec = f"PARTITION ({SEGMENT_COL} = {segment_id})"
        for clause in (f"ADD IF NOT EXISTS {partition_spec}", f"{partition_spec} SET"):
            spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause} LOCATION :to", sql_args)


def _point_to(
    spark: SparkSession, name: str, folder: str, definition: TableDefinition
) -> None:
    """Point the catalog table at a snapshot.

    The table location is set after the partition locations, so an interrupted update can be
    detected and retried.
    """
    segments = enumerate(definition.segments or ())
    _register_segment_partitions(
        spark,
        name,
        folder,
        {i: segment for i, segment in segments if folder.endswith(segment[0])},
    )
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :to", {"name": name, "to": folder}
    )
    spark.catalog.refreshTable(name)


def _replace_table(df: DataFrame, name: str) -> None:
    spark = df.sparkSession
    current_folder = _current_snapshot_folder(spark, name)
    definition = _read_definition(spark, current_folder)
    if definition is None:
        raise ValueError(
            f"{name} was not written by save_table, so it cannot be replaced by it."
        )
    table_folder, _, current_snapshot = current_folder.rpartition("/")
    folder = _next_snapshot_folder(table_folder, current_snapshot)
    _write_snapshot(df, folder, definition)
    _point_to(spark, name, folder, definition)


def _find_latest_committed_snapshot(
    spark: SparkSession, table_folder: str
) -> tuple[str, TableDefinition] | None:
    for snapshot in reversed(_list_snapshots(spark, table_folder)):
        if definition := _read_definition(spark, f"{table_folder}/{snapshot}"):
            return f"{table_folder}/{snapshot}", definition
    return None


def _register_committed_tables(spark: SparkSession, database: str) -> None:
    root = database_folder(spark, database)
    for table in files.list_subfolders(spark, root):
        if latest_snapshot := _find_latest_committed_snapshot(spark, f"{root}/{table}"):
            _register_table(spark, f"{database}.{table}", *latest_snapshot)
