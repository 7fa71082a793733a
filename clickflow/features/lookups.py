"""Key-based feature lookups shared by training and scoring."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.features.tables import describe_feature_table
from clickflow.operators.columns import require_columns
from clickflow.operators.joins import lookup_join
from clickflow.operators.rows import drop_nulls
from clickflow.sources.catalog import read_table


@dataclass(frozen=True)
class FeatureLookup:
    """Specification of the features to join from one table.

    ``table`` is a feature table name or a materialized DataFrame with one row per key. ``key``
    names the input columns to join to its primary key. ``features`` selects from its non-key
    columns and defaults to all of them. ``found`` names an optional boolean column that flags
    matched rows, since null features alone do not imply an unmatched key.
    """

    table: str | DataFrame
    key: str | Sequence[str]
    features: Sequence[str] | None = None
    found: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The input's join key columns."""
        return (self.key,) if isinstance(self.key, str) else tuple(self.key)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the selected features' current values, renaming the keys to match the input."""
        if isinstance(self.table, str):
            df = read_table(spark, self.table)
            primary_keys = describe_feature_table(spark, self.table).primary_keys
        else:
            df, primary_keys = self.table, self.keys
        if len(primary_keys) != len(self.keys):
            raise ValueError(
                f"{self.table} is keyed by {primary_keys}, not by {self.keys}."
            )
        features = self.features or [
            name for name in df.columns if name not in primary_keys
        ]
        if self.found:
            df, features = df.withColumn(self.found, F.lit(True)), [
                self.found,
                *features,
            ]
        return df.select(*primary_keys, *features).toDF(*self.keys, *features)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``rows`` with joined features, and the ``lookups`` that supplied them.

    The lookups are saved with the model so that scoring retrieves the same features automatically.
    """

    rows: DataFrame
    lookups: tuple[FeatureLookup, ...]
    label: str

    def usable_rows(self) -> DataFrame:
        """Return rows with no missing values in the input columns or joined features."""
        return drop_nulls(self.rows)


def apply_lookups(df: DataFrame, lookups: Sequence[FeatureLookup]) -> DataFrame:
    """Left join the features of every lookup. Rows with a null or unmatched key get nulls.

    Feature names that collide with another column are rejected as ambiguous.
    Lookups with the same join key share a single join against the input.
    """
    require_columns(df, [key for lookup in lookups for key in lookup.keys])
    name_counts = Counter(name.lower() for name in df.columns)
    tables_by_keys = defaultdict(list)
    for lookup in lookups:
        lookup_df = lookup.read(df.sparkSession)
        name_counts.update(
            name.lower() for name in lookup_df.columns[len(lookup.keys) :]
        )
        tables_by_keys[lookup.keys].append(lookup_df)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"The input already has the features {', '.join(duplicates)}.")
    for keys, tables in tables_by_keys.items():
        df = lookup_join(df, tables, keys)
    return df.withColumns(
        {lookup.found: F.isnotnull(lookup.found) for lookup in lookups if lookup.found}
    )


def lookup_features(
    df: DataFrame,
    table: str | DataFrame,
    key: str | Sequence[str],
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Join features from a single table; see `FeatureLookup` and `apply_lookups`."""
    return apply_lookups(df, [FeatureLookup(table, key, features)])


def training_set(
    df: DataFrame, lookups: Sequence[FeatureLookup], label: str
) -> TrainingSet:
    """Join features to labelled rows and return a `TrainingSet` that records the lookups."""
    require_columns(df, [label])
    return TrainingSet(apply_lookups(df, lookups), tuple(lookups), label)
