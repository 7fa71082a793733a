"""Score impressions as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.jobs.prepare import pruned
from clickflow.jobs.score import MODEL_NAME
from clickflow.models.registry import PRODUCTION, Registry
from clickflow.models.scoring import score_batch
from clickflow.sources.catalog import ensure_table
from clickflow.sources.segments import append_rows
from clickflow.streaming.sinks import make_idempotent_batch_handler, update_table

SCORES_SCHEMA = "row_id bigint, version int, probability double, prediction string"


def score_stream(
    impressions_df: DataFrame,
    registry: Registry,
    table: str,
    name: str = MODEL_NAME,
    stage: str = PRODUCTION,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append one prediction per typed impression to a table, null if a numeric input is missing.

    Each micro-batch is scored as a static DataFrame with the latest features, so forests and
    feature tables of any size are supported. The model version is the one in ``stage`` at startup.
    If there is none, no query starts and None is returned, so the impressions remain unprocessed
    instead of being skipped.
    """
    ensure_table(impressions_df.sparkSession, table, SCORES_SCHEMA, segmented=True)
    model_version = registry.find(name, stage=stage)
    if model_version is None:
        return None
    package = registry.package_of(model_version)

    def append_scores(batch: DataFrame, notes: dict) -> None:
        scored_df = score_batch(package, batch, result_type="string")
        append_rows(
            scored_df.withColumn("version", F.lit(model_version.version)), table, notes
        )

    return update_table(
        pruned(impressions_df),
        table,
        make_idempotent_batch_handler(table, append_scores),
        every=every,
    )
