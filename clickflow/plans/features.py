"""Plans that publish, validate, upsert and query feature tables."""

from pyspark.sql import DataFrame, SparkSession

from clickflow import layout
from clickflow.features.lookups import FeatureLookup, apply_lookups
from clickflow.features.tables import InvalidKeysError, create_feature_table
from clickflow.jobs import feature_store
from clickflow.jobs.load import typed_clicks
from clickflow.jobs.prepare import pruned
from clickflow.operators.keys import find_key_violations
from clickflow.plans.inputs import PlanInputs
from clickflow.workspace import materialize


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two feature tables from the training log and return them joined by key."""
    inputs = PlanInputs(spark, data_dir)
    feature_store.build_feature_store(spark, inputs.train, inputs.database)
    return feature_store.read_feature_store(spark, inputs.database)


def feature_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog metadata and completeness statistics for each published feature table."""
    inputs = PlanInputs(spark, data_dir)
    feature_store.build_feature_store(spark, inputs.train, inputs.database)
    return feature_store.describe_feature_store(spark, inputs.database)


def feature_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that prevent publishing the training log as a feature table."""
    inputs = PlanInputs(spark, data_dir)
    keys = [layout.FEATURE_KEY]
    try:
        create_feature_table(inputs.train, f"{inputs.database}.offered_features", keys)
    except InvalidKeysError as error:
        return error.violations
    return find_key_violations(inputs.train, keys)


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw batch into the feature tables and return them with each key's action."""
    inputs = PlanInputs(spark, data_dir)
    feature_store.build_feature_store(spark, inputs.train, inputs.database)
    batch_df = typed_clicks(inputs.table("ads_raw"))
    actions = feature_store.refresh_feature_store(batch_df, inputs.database)
    merged = feature_store.read_feature_store(spark, inputs.database)
    return merged.join(actions, layout.FEATURE_KEY)


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both feature tables onto the column-pruned training and test logs."""
    inputs = PlanInputs(spark, data_dir, publish=True)
    return apply_lookups(pruned(inputs.stacked_logs), inputs.lookups)


def lookup_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join visitor features onto every test row, from a table that grows with the log."""
    inputs = PlanInputs(spark, data_dir)
    key = layout.VISITOR_KEY
    table = f"{inputs.database}.ads_features_by_visitor"
    features = materialize(feature_store.extract_first_seen_features(inputs.train, key))
    description = "_c19, and _c8 plus _c9, of each visitor's earliest row"
    create_feature_table(features, table, [key], description, feature_store.TAGS)
    lookup = FeatureLookup(table, key, found="found")
    return apply_lookups(inputs.test.select(layout.ROW_ID, key), [lookup])
