"""Scoring rows with stored forests."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import settings
from clickflow.functions.missing import all_present
from clickflow.functions.numeric import predicted_class
from clickflow.models.forests.in_scan import (
    votes_by_expression,
    votes_in_batches,
    votes_in_passes,
)
from clickflow.operators.joins import measured_bytes

NODES_SCHEMA = (
    "version_id bigint, tree_no int, node_no int, feature string, threshold double,"
    " left_values array<string>, click_share double"
)

# Minimum size budget for the trees in each scoring pass, regardless of the broadcast threshold.
MIN_PASS_BYTES = 1024 * 1024


@dataclass(frozen=True)
class StoredForest:
    """The tree nodes and input features of one model version."""

    nodes: DataFrame
    numeric: Sequence[str]
    categorical: Sequence[str]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``rawPrediction`` (the vote total), ``probability`` and ``prediction``."""
        scored = score_forests(df, self.nodes, self.numeric, self.categorical)
        raw_prediction = F.col("votes").alias("rawPrediction")
        return scored.select(*df.columns, raw_prediction, "probability", "prediction")


def score_forests(
    df: DataFrame, nodes: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Score every row with every version in ``nodes``.

    Adds ``version_id``, ``n_trees``, ``votes`` (summed over the trees), ``probability`` (the mean
    vote) and ``prediction``. The last three are null if any numeric feature is missing.

    The strategy depends on the size of ``nodes``. A typical forest is compiled to a column
    expression. Many forests at once are scored on Arrow batches, which is six times faster. Forests
    too large to broadcast are applied in multiple passes. No strategy shuffles the rows. Score
    streams one micro-batch at a time, as `score_stream` does.
    """
    spark = df.sparkSession
    size_bytes = measured_bytes(nodes)
    broadcast_limit = settings.BROADCAST_BYTES.of(spark)
    if size_bytes <= settings.FOREST_BYTES.of(spark):
        compute_votes = votes_by_expression
    elif size_bytes <= broadcast_limit:
        compute_votes = votes_in_batches
    else:
        compute_votes = partial(
            votes_in_passes, pass_bytes=max(broadcast_limit, MIN_PASS_BYTES)
        )
    return (
        compute_votes(df, nodes, numeric, categorical)
        .withColumn("votes", F.when(all_present(df, numeric), F.col("votes")))
        .withColumn("probability", F.col("votes") / F.col("n_trees"))
        .withColumn("prediction", predicted_class(F.col("probability")))
    )
