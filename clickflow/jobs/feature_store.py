"""Compute the click log's two first-seen features and publish them as feature tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.features.lookups import FeatureLookup
from clickflow.features.tables import (
    create_feature_table,
    describe_feature_table,
    merge_feature_table,
)
from clickflow.jobs.load import get_row_order_columns
from clickflow.operators.keys import sum_of_firsts, classify_upsert_actions
from clickflow.operators.profile import null_profile
from clickflow.operators.rows import drop_nulls, union_with_tag
from clickflow.sources.catalog import open_database, read_table, require_tables_absent
from clickflow.sources.segments import ConflictResolver, keep_old, take_new
from clickflow.workspace import run_in_parallel, materialize


@dataclass(frozen=True)
class PublishedFeature:
    """A feature column with the name and description of its feature table."""

    column: str
    table: str
    description: str

    def table_in(self, database: str) -> str:
        """Return the table name qualified with ``database``."""
        return f"{database}.{self.table}"


FEATURES = (
    PublishedFeature(
        layout.FIRST_SEEN_CATEGORY,
        "ads_features_categorical",
        "The _c19 of each key's earliest row",
    ),
    PublishedFeature(
        layout.FIRST_SEEN_SUM,
        "ads_features_numerical",
        "_c8 plus _c9 of each key's earliest row",
    ),
)
TAGS = {"usecase": "classification"}


def extract_first_seen_features(
    log_df: DataFrame, key: str = layout.FEATURE_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute both features from the earliest row per non-null key, even if that row has nulls.

    ``carry`` lists additional columns to select from that row.
    """
    return sum_of_firsts(
        drop_nulls(log_df, [key]),
        [key],
        layout.SUMMED_COUNTS,
        layout.FIRST_SEEN_SUM,
        get_row_order_columns(log_df),
        carry=[*carry, layout.FIRST_SEEN_CATEGORY],
    )


def get_published_lookups(
    database: str, key: str = layout.FEATURE_KEY
) -> list[FeatureLookup]:
    """Return one lookup per published feature table."""
    return [
        FeatureLookup(spec.table_in(database), key, [spec.column]) for spec in FEATURES
    ]


def build_ad_hoc_lookups(log_df: DataFrame) -> list[FeatureLookup]:
    """Build a first-seen feature lookup for a one-off job without writing to the catalog."""
    return [
        FeatureLookup(
            materialize(extract_first_seen_features(log_df)), layout.FEATURE_KEY
        )
    ]


def build_feature_store(
    spark: SparkSession,
    source: str | DataFrame,
    database: str,
    key: str = layout.FEATURE_KEY,
    location: str | None = None,
    resume: bool = False,
) -> list[FeatureLookup]:
    """Publish both feature tables from one pass over a typed log, and return their lookups.

    Fails before writing if either table exists. With ``resume``, creates only the missing tables.
    """
    database = open_database(spark, database, location=location)
    if not resume:
        require_tables_absent(spark, *[spec.table_in(database) for spec in FEATURES])
    missing = [
        spec
        for spec in FEATURES
        if not spark.catalog.tableExists(spec.table_in(database))
    ]
    if missing:
        log_df = read_table(spark, source) if isinstance(source, str) else source
        features = materialize(extract_first_seen_features(log_df, key))

        def publish(feature: PublishedFeature) -> None:
            df = features.select(key, feature.column)
            table_name = feature.table_in(database)
            create_feature_table(
                df, table_name, [key], feature.description, TAGS, check_keys=False
            )

        run_in_parallel(spark, [partial(publish, feature) for feature in missing])
    return get_published_lookups(database, key)


def refresh_feature_store(
    delivery: DataFrame, database: str, key: str = layout.FEATURE_KEY
) -> DataFrame:
    """Upsert a typed batch's features into both tables, overwriting old values even with nulls.

    Returns each key with its ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    spark = delivery.sparkSession
    updates_df = materialize(extract_first_seen_features(delivery, key))
    existing_df = read_table(spark, FEATURES[0].table_in(database))
    actions_df = materialize(classify_upsert_actions(existing_df, updates_df, [key]))
    merge_features(updates_df, database, [key], take_new)
    return actions_df


def extend_feature_store(
    delivery: DataFrame, database: str, key: str = layout.FEATURE_KEY
) -> None:
    """Insert a typed batch's new keys into both tables, leaving existing keys unchanged."""
    merge_features(
        materialize(extract_first_seen_features(delivery, key)),
        database,
        [key],
        keep_old,
    )


def merge_features(
    features: DataFrame,
    database: str,
    shared: Sequence[str],
    resolver: ConflictResolver,
) -> None:
    """Merge the materialized output of `extract_first_seen_features` into both tables.

    ``shared`` lists the columns common to both tables.
    """

    def merge(feature: PublishedFeature) -> None:
        updates_df = features.select(*shared, feature.column)
        merge_feature_table(
            updates_df, feature.table_in(database), resolver, check_keys=False
        )

    run_in_parallel(
        features.sparkSession, [partial(merge, feature) for feature in FEATURES]
    )


def read_feature_store(
    spark: SparkSession, database: str, key: str = layout.FEATURE_KEY
) -> DataFrame:
    """Return the full outer join of both feature tables on ``key``."""
    left, right = (read_table(spark, spec.table_in(database)) for spec in FEATURES)
    return left.join(right.select(key, FEATURES[1].column), key, "full")


def describe_feature_store(spark: SparkSession, database: str) -> DataFrame:
    """Return each feature table's primary keys, description, use case, row count and null count."""

    def describe(feature: PublishedFeature) -> DataFrame:
        table = describe_feature_table(spark, feature.table_in(database))
        return null_profile(read_table(spark, table.name), [feature.column]).select(
            F.lit(list(table.primary_keys)).alias("primary_keys"),
            F.col("column_name").alias("feature"),
            F.lit(table.description).alias("description"),
            F.lit(table.tags.get("usecase")).cast("string").alias("usecase"),
            "n_rows",
            "n_null",
        )

    return union_with_tag(
        {feature.table: describe(feature) for feature in FEATURES}, tag="table_name"
    )
