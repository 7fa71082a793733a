"""Prepare training data once and reuse it to fit multiple models."""

import math
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.draws import DEFAULT_SEED, draw
from clickflow.models.encoding import FEATURES_COL, FeatureEncoder, get_vector_size
from clickflow.models.learners import BoostedTrees, Learner
from clickflow.models.runs import utc_now
from clickflow.models.trained import TrainedModel, classify
from clickflow.operators.partitioning import rebalance
from clickflow.operators.sampling import with_row_ids
from clickflow.operators.vocabulary import index_categories
from clickflow.workspace import materialize

# Each training task computes and sends its own statistics, so a small sample should not use every
# core of a large cluster. A task also holds its whole partition in memory, which caps the size.
MIN_PARTITIONS = 8
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 2_000_000

# Boosting caches several working copies of a partition, about 600 bytes per row in total. Its
# statistics are small, so extra tasks add little overhead.
MAX_BOOSTING_ROWS = 250_000

# Target encoding uses out-of-fold click rates, smoothed with pseudo-rows at the global rate.
RATE_FOLDS = 5
RATE_PRIOR_ROWS = 10

# Tells the classifiers that there are two classes, even if a sample contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class NoTrainingRowsError(ValueError):
    """Raised when no training rows remain after preprocessing and sampling."""


class TrainingData:
    """Training rows with 0/1 labels and no missing values.

    The vocabulary and class counts are computed in a single scan. Training reads its input many
    times, so the rows are encoded, repartitioned once based on the row count, and materialized to
    storage that survives executor loss. Learners with the same encoding share the result.

    ``partitions`` overrides `choose_partition_count`, unless a partition would then exceed
    `MAX_PARTITION_ROWS`. Boosting splits partitions further to stay within `MAX_BOOSTING_ROWS`.
    """

    def __init__(
        self,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        label: str,
        id_col: str | None = None,
        partitions: int | None = None,
    ):
        self.spark = df.sparkSession
        self.started_at = utc_now()
        self.numeric, self.label = tuple(numeric), label
        self.id_col = id_col or "_row_id"
        selected_df = df.select(*filter(None, [id_col]), label, *numeric, *categorical)
        self.rows = selected_df if id_col else with_row_ids(selected_df, self.id_col)

        # Treat the label as another categorical column to count classes in the same pass.
        label_expr = F.coalesce(F.col(label).cast("double"), F.lit(-1.0))
        vocab = index_categories(
            self.rows.withColumn(label, label_expr), [*categorical, label]
        )
        labels_df = vocab.entries.filter(F.col("column_name") == label)
        if vocab.sizes[label] == 0:
            raise NoTrainingRowsError("There are no rows to train on.")
        counts = (
            {}
            if vocab.sizes[label] > 2
            else {r.value: r.n_rows for r in labels_df.collect()}
        )
        if not counts or counts.keys() - {"0.0", "1.0"}:
            raise ValueError(f"{label} must be 0 or 1 in every training row.")
        self.vocabulary = vocab.without(label)
        self.class_sizes: dict[int, int] = {
            0: counts.get("0.0", 0),
            1: counts.get("1.0", 0),
        }
        self.n_rows = sum(counts.values())

        cores = self.spark.sparkContext.defaultParallelism
        target_partitions = partitions or choose_partition_count(self.n_rows, cores)
        self.partitions = max(
            target_partitions, math.ceil(self.n_rows / MAX_PARTITION_ROWS)
        )
        self._encoded: dict[tuple, tuple[FeatureEncoder, DataFrame]] = {}
        self._locks: dict[tuple, Lock] = {}

    def encode(
        self, learner: Learner, train_filter: Column | None = None
    ) -> tuple[FeatureEncoder, DataFrame]:
        """Return the learner's encoder and the materialized id, label and ``features`` of all rows.

        Target encoding only uses labels from rows matching ``train_filter`` (all rows by default).
        """
        target_encode = isinstance(learner, BoostedTrees)
        encoder = (
            None if target_encode else learner.encoder(self.numeric, self.vocabulary)
        )
        cache_key = (
            (str(train_filter),) if target_encode else (encoder.linear, encoder.slots)
        )
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._encoded:
                if target_encode:
                    encoder, df = self._by_rates(
                        F.lit(True) if train_filter is None else train_filter
                    )
                else:
                    df = encoder.transform(self.rows)
                partitioned_df = self._spread(
                    df, self._partitions_for(learner), encoder.linear
                )
                self._encoded[cache_key] = encoder, materialize(partitioned_df)
        return self._encoded[cache_key]

    def fit(self, learner: Learner) -> TrainedModel:
        """Fit a model on all the rows."""
        encoder, encoded_df = self.encode(learner)
        return TrainedModel(encoder, learner.fit(encoded_df, self.label, self.n_rows))

    def fit_part(
        self, learner: Learner, train_filter: Column, train_fraction: float
    ) -> tuple[TrainedModel, DataFrame]:
        """Fit on the rows matching ``train_filter`` and score the held-out rows.

        ``train_filter`` must sample rows by id with probability ``train_fraction``.
        """
        encoder, encoded_df = self.encode(learner, train_filter)
        expected_rows = self.n_rows * train_fraction
        min_rows = max(0, int(expected_rows - 10 * math.sqrt(expected_rows)))
        classifier = learner.fit(encoded_df.filter(train_filter), self.label, min_rows)
        return TrainedModel(encoder, classifier), classify(
            classifier, encoded_df.filter(~train_filter)
        )

    def _by_rates(self, train_filter: Column) -> tuple[FeatureEncoder, DataFrame]:
        fold = F.when(
            train_filter, draw(F.col(self.id_col), "rates", DEFAULT_SEED) % RATE_FOLDS
        )
        prior = self.class_sizes[1] / self.n_rows
        vocab_with_rates = self.vocabulary.with_rates(
            self.rows, self.label, fold, RATE_FOLDS, prior, RATE_PRIOR_ROWS
        )
        encoder = FeatureEncoder(self.numeric, vocab_with_rates, prior=prior)
        return encoder, encoder.transform_out_of_fold(self.rows, fold)

    def _partitions_for(self, learner: Learner) -> int:
        if not isinstance(learner, BoostedTrees):
            return self.partitions
        return self.partitions * math.ceil(
            self.n_rows / (self.partitions * MAX_BOOSTING_ROWS)
        )

    def _spread(self, rows: DataFrame, partitions: int, linear: bool) -> DataFrame:
        encoded_df = rows.select(self.id_col, self.label, FEATURES_COL)
        if linear:
            # Keep only the vector size to avoid sending thousands of one-hot names with every task.
            size_metadata = {"ml_attr": {"num_attrs": get_vector_size(encoded_df)}}
            encoded_df = encoded_df.withMetadata(FEATURES_COL, size_metadata)
        # Tree models sample rows by position within a partition, so sort for reproducibility.
        sorted_df = rebalance(encoded_df, partitions, self.id_col).sortWithinPartitions(
            self.id_col
        )
        return sorted_df.withMetadata(self.label, _BINARY_LABEL_METADATA)


def choose_partition_count(n_rows: int, cores: int) -> int:
    """Return the number of partitions to train on.

    Uses one per core, fewer for small datasets, or a multiple of the core count for large ones.
    """
    task_waves = math.ceil(n_rows / (cores * MAX_PARTITION_ROWS))
    return min(task_waves * cores, max(MIN_PARTITIONS, n_rows // MIN_PARTITION_ROWS))


def fit_pipeline(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    classifier: Learner,
    id_col: str | None = None,
) -> TrainedModel:
    """Fit category indexing, feature assembly and a classifier as a single model.

    With a unique ``id_col``, the model does not depend on input partitioning or row order.
    """
    return TrainingData(df, numeric, categorical, label, id_col).fit(classifier)
