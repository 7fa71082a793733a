"""Ingest a new batch, retrain, and replace the Production model only if log loss improves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.functions.numeric import row_log_loss
from clickflow.jobs.feature_store import (
    build_feature_store,
    extend_feature_store,
    get_published_lookups,
)
from clickflow.jobs.load import typed_clicks
from clickflow.jobs.prepare import filter_valid_labels, usable_rows
from clickflow.jobs.score import forest_inputs
from clickflow.jobs.train import build_run_record, save_model, training_data
from clickflow.models.learners import Forest, Learner
from clickflow.models.registry import PRODUCTION, RegistryStore
from clickflow.models.runs import record_runs
from clickflow.models.scoring import predict
from clickflow.sources.catalog import get_current_definition, ensure_table, read_table
from clickflow.sources.segments import append_rows
from clickflow.workspace import materialize

LOG_TABLE = "ads_training_log"
DELIVERY = "delivery"


def start_training_log(initial_df: DataFrame, database: str) -> None:
    """Initialize the training log table from a typed log and publish its features."""
    _append_once(initial_df, f"{database}.{LOG_TABLE}")
    build_feature_store(initial_df.sparkSession, initial_df, database, resume=True)


def add_delivery(raw_df: DataFrame, database: str) -> None:
    """Append a raw batch to the training log and insert its new keys into both feature tables.

    Batches are deduplicated by content, so this operation is idempotent.
    """
    batch_df = typed_clicks(raw_df)
    _append_once(batch_df, f"{database}.{LOG_TABLE}")
    extend_feature_store(batch_df, database)


def retrain(
    raw_df: DataFrame,
    model_name: str,
    test_df: DataFrame,
    store: RegistryStore,
    learner: Learner = Forest(),
) -> DataFrame:
    """Append a batch, fit on the full training log, and register a new model version.

    The model is promoted if there is no Production version, or if it has a lower log loss on the
    usable rows of ``test_df``. The previous version's model is retained for rollback. Returns the
    evaluation rows with both probabilities, the training size, the new version and whether it was
    promoted.
    """
    spark, database = store.spark, store.database
    add_delivery(raw_df, database)
    lookups = get_published_lookups(database)
    log_df = read_table(spark, f"{database}.{LOG_TABLE}")
    # Row IDs are not necessarily unique across batches.
    log_df = log_df.withColumn(layout.ROW_ID, F.xxhash64(DELIVERY, layout.ROW_ID))
    data = training_data(usable_rows(log_df, lookups))
    model = data.fit(learner)

    registry = store.read(forest_inputs(lookups))
    production_version = registry.find(model_name, stage=PRODUCTION)
    eval_df = filter_valid_labels(usable_rows(test_df, lookups))
    if production_version:
        baseline_df = predict(registry.package_of(production_version).model, eval_df)
    else:
        baseline_df = eval_df.withColumn("probability", F.lit(None).cast("double"))
    baseline_df = baseline_df.select(
        *eval_df.columns, F.col("probability").alias("previous_probability")
    )
    base_columns = [layout.ROW_ID, layout.LABEL, layout.FIRST_SEEN_SUM]
    prob_columns = ["probability", "previous_probability"]
    comparison_df = materialize(
        predict(model, baseline_df).select(*base_columns, *prob_columns)
    )
    loss_exprs = [
        F.avg(row_log_loss(F.col(layout.LABEL), F.col(name))) for name in prob_columns
    ]
    loss, previous_loss = comparison_df.agg(*loss_exprs).first()

    metrics = {"log_loss": loss, "previous_log_loss": previous_loss}
    model_path = save_model(model, data, lookups, database)
    run = build_run_record(model_name, learner, data, metrics, model_path)
    record_runs(spark, database, [run])
    version = store.register(model_name, model_path, run.run_id)
    should_promote = production_version is None or (
        loss is not None and loss < previous_loss
    )
    if should_promote:
        store.promote(version)
    return comparison_df.select(
        *base_columns,
        F.lit(data.n_rows).cast("bigint").alias("n_train"),
        F.lit(version.version).alias("version"),
        *prob_columns,
        F.lit(should_promote).alias("promoted"),
    )


def _append_once(typed_df: DataFrame, table: str) -> None:
    """Append a batch unless its order-independent fingerprint is already in the table metadata."""
    batch_df = typed_df.select(layout.ROW_ID, *layout.COLUMNS)
    row_hash = F.xxhash64(F.to_json(F.struct(*batch_df.columns))).cast("decimal(28)")
    fingerprint = "{}:{}".format(*batch_df.agg(F.count("*"), F.sum(row_hash)).first())
    schema = batch_df.withColumn(DELIVERY, F.lit(0)).schema
    ensure_table(batch_df.sparkSession, table, schema, segmented=True)
    fingerprints = get_current_definition(batch_df.sparkSession, table).notes.get(
        "deliveries", []
    )
    if fingerprint not in fingerprints:
        tagged_df = batch_df.withColumn(DELIVERY, F.lit(len(fingerprints)))
        append_rows(tagged_df, table, {"deliveries": [*fingerprints, fingerprint]})
