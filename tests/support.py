"""Helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickflow import settings

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
}


def write_tables(
    tables: dict[str, list[tuple]], reference_dir: str, output_dir: Path
) -> str:
    """Write rows as Parquet tables, using the schemas of matching tables in ``reference_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def query_sorted_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return the sorted rows."""
    with connect(data_dir) as connection:
        return sorted(connection.execute(sql).fetchall(), key=_sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        columns = [(name, str(data_type)) for name, data_type, *_ in result.description]
        assert [
            (name, DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes
        ] == columns
        assert_same_rows(collect_sorted_rows(df), result.fetchall())


def brute_force_auc(pairs: Sequence[tuple[int, float]]) -> float | None:
    """Compute the AUC of (label, score) pairs by comparing every positive with every negative."""
    positives = [score for label, score in pairs if label == 1 and score is not None]
    negatives = [score for label, score in pairs if label == 0 and score is not None]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def large_scale_plans(spark: SparkSession) -> AbstractContextManager[None]:
    """Force large-scale code paths on small inputs: no broadcasts, split keys, many partitions."""
    return session_settings(
        spark,
        {
            settings.BROADCAST_BYTES.key: 0,
            settings.FOREST_BYTES.key: 0,
            settings.GROUP_ROWS.key: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    )


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0,) if v is None else (1, round(v, 9) if isinstance(v, float) else v)
        for v in row
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
