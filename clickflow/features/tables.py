"""Feature tables: catalog tables with one row per primary key, a description and tags."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow.operators.keys import find_key_violations
from clickflow.sources.catalog import (
    ensure_table,
    require_tables_absent,
    save_table,
    get_table_properties,
)
from clickflow.sources.segments import ConflictResolver, merge_rows, take_new

KEYS_PROPERTY = "clickflow.primary_keys"
TAG_PREFIX = "clickflow.tag."


class InvalidKeysError(ValueError):
    """Raised when input rows have null or duplicate primary keys, all listed in ``violations``."""

    def __init__(self, name: str, violations: DataFrame):
        super().__init__(
            f"{name} was not written: some primary keys are null or repeated."
        )
        self.violations = violations


@dataclass(frozen=True)
class FeatureTable:
    """Catalog metadata for a feature table."""

    name: str
    primary_keys: tuple[str, ...]
    description: str
    tags: Mapping[str, str]


def create_feature_table(
    df: DataFrame,
    name: str,
    primary_keys: Sequence[str],
    description: str = "",
    tags: Mapping[str, str] | None = None,
    check_keys: bool = True,
) -> None:
    """Create a feature table from ``df``, failing before the write on null or duplicate keys.

    ``df`` is evaluated twice, to validate and to write, so materialize it if it is expensive.
    ``check_keys`` can be disabled if the rows are already grouped by non-null keys.
    """
    require_tables_absent(df.sparkSession, name)
    if check_keys:
        _require_valid_keys(df, name, primary_keys)
    save_table(
        df,
        name,
        comment=description,
        properties=_build_table_properties(primary_keys, tags),
    )


def ensure_feature_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    primary_keys: Sequence[str],
    description: str = "",
    tags: Mapping[str, str] | None = None,
) -> None:
    """Create an empty feature table if absent, segmented so frequent merges avoid full rewrites."""
    ensure_table(
        spark,
        name,
        schema,
        description,
        _build_table_properties(primary_keys, tags),
        segmented=True,
    )


def merge_feature_table(
    df: DataFrame,
    name: str,
    resolve: ConflictResolver = take_new,
    check_keys: bool = True,
) -> None:
    """Upsert ``df`` into a feature table by primary key.

    ``resolve`` selects the feature values for matched keys and defaults to the incoming values.
    See `create_feature_table` for ``check_keys``.
    """
    keys = describe_feature_table(df.sparkSession, name).primary_keys
    if check_keys:
        _require_valid_keys(df, name, keys)
    merge_rows(df, name, keys, resolve)


def describe_feature_table(spark: SparkSession, name: str) -> FeatureTable:
    """Return the primary keys, description and tags of a feature table."""
    properties = get_table_properties(spark, name)
    if KEYS_PROPERTY not in properties:
        raise ValueError(f"{name} is not a feature table: it has no primary key.")
    tags = {
        key.removeprefix(TAG_PREFIX): value
        for key, value in properties.items()
        if key.startswith(TAG_PREFIX)
    }
    description = spark.catalog.getTable(name).description or ""
    return FeatureTable(
        name, tuple(json.loads(properties[KEYS_PROPERTY])), description, tags
    )


def _build_table_properties(
    primary_keys: Sequence[str], tags: Mapping[str, str] | None
) -> dict[str, str]:
    properties = {TAG_PREFIX + tag: value for tag, value in (tags or {}).items()}
    return properties | {KEYS_PROPERTY: json.dumps(list(primary_keys))}


def _require_valid_keys(df: DataFrame, name: str, keys: Sequence[str]) -> None:
    violations = find_key_violations(df, keys)
    if not violations.isEmpty():
        raise InvalidKeysError(name, violations)
