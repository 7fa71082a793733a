"""Hyperparameters, feature encoding and training for each classifier family."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.draws import DEFAULT_SEED
from clickflow.models.encoding import (
    FEATURES_COL,
    FeatureEncoder,
    get_categorical_slots,
    get_vector_size,
)
from clickflow.operators.vocabulary import Vocabulary

# Bounds on the bin count derived from the vocabulary when `max_bins` is unset. Spark's split search
# is quadratic in a slot's cardinality, so higher-cardinality columns use several vector slots.
MIN_DERIVED_BINS = 32
MAX_DERIVED_BINS = 4096

# See `_add_preconditioning_rows`.
PRECONDITIONING_MAGNITUDE = 1e7
PRECONDITIONING_VARIANCE_PER_PENALTY = 10


def train_forest(
    df: DataFrame,
    label: str,
    max_bins: int | None = None,
    seed: int = DEFAULT_SEED,
    min_rows: int = 0,
    **params: Any,
) -> RandomForestClassificationModel:
    """Fit a random forest on ``features``, passing ``params`` to ``RandomForestClassifier``.

    ``min_rows`` is a known lower bound on the row count of ``df``; see `_fit_trees`.
    """
    estimator = RandomForestClassifier(labelCol=label, seed=seed, **params)
    return _fit_trees(estimator, df, max_bins, min_rows)


def train_boosted_trees(
    df: DataFrame,
    label: str,
    max_bins: int | None = None,
    seed: int = DEFAULT_SEED,
    min_rows: int = 0,
    **params: Any,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees with log loss, passing ``params`` to ``GBTClassifier``."""
    return _fit_trees(
        GBTClassifier(labelCol=label, seed=seed, **params), df, max_bins, min_rows
    )


def train_logistic(
    df: DataFrame, label: str, penalty: float
) -> LogisticRegressionModel:
    """Minimize the mean log loss plus ``penalty / 2`` times the sum of the squared weights.

    The features are not standardized and the intercept is not penalized.
    """
    estimator = LogisticRegression(
        labelCol=label,
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=500,
        tol=1e-7,
    )
    return estimator.fit(
        _add_preconditioning_rows(
            df, label, PRECONDITIONING_VARIANCE_PER_PENALTY * penalty
        )
    )


def _add_preconditioning_rows(df: DataFrame, label: str, variance: float) -> DataFrame:
    """Precondition the solver with two synthetic rows that increase every feature's variance.

    Spark's solver divides each feature by its standard deviation even with standardization
    disabled. For the indicator of a rare category this makes the penalty extremely steep, and
    convergence takes over a thousand passes. Two extra rows, with all features at plus and minus
    ``M`` and a weight of order ``1 / M**2``, add ``variance`` to each feature but shift the
    gradient by only ``variance / M``. The same minimum is then reached in about twenty passes.
    """
    weight = variance * df.count() / (2 * PRECONDITIONING_MAGNITUDE**2)
    value = (2 * F.col("id") - 1) * PRECONDITIONING_MAGNITUDE
    synthetic_rows = df.sparkSession.range(0, 2, numPartitions=1).select(
        F.lit(0),
        array_to_vector(F.array_repeat(value, get_vector_size(df))),
        F.lit(weight),
    )
    return df.select(label, FEATURES_COL, F.lit(1.0).alias("weight")).union(
        synthetic_rows
    )


def _fit_trees(
    estimator: RandomForestClassifier | GBTClassifier,
    df: DataFrame,
    max_bins: int | None,
    min_rows: int,
) -> RandomForestClassificationModel | GBTClassificationModel:
    """Fit a tree ensemble, padding with zero-weight rows if ``df`` may be too small.

    Spark rejects training data with fewer rows than a categorical slot has categories.
    """
    max_cardinality = max(get_categorical_slots(df).values(), default=0)
    estimator.setMaxBins(max_bins or max(MIN_DERIVED_BINS, max_cardinality))
    if min_rows >= max_cardinality:
        return estimator.fit(df)
    weight = (
        F.col(estimator.getWeightCol())
        if estimator.isSet(estimator.weightCol)
        else F.lit(1.0)
    )
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), get_vector_size(df)))
    padding = df.sparkSession.range(min_rows, max_cardinality, numPartitions=1)
    padded = df.select(
        estimator.getLabelCol(), FEATURES_COL, weight.alias("_weight")
    ).union(padding.select(F.lit(0), zeros, F.lit(0.0)))
    return estimator.setWeightCol("_weight").fit(padded)


@dataclass(frozen=True)
class Forest:
    """A random forest. Categories remain distinct regardless of ``max_bins``."""

    family: ClassVar[str] = "forest"

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int | None = None
    seed: int = DEFAULT_SEED

    def encoder(self, numeric: Sequence[str], vocabulary: Vocabulary) -> FeatureEncoder:
        """Return the feature encoder for this learner."""
        return FeatureEncoder(
            numeric, vocabulary, max_bins=self.max_bins or MAX_DERIVED_BINS
        )

    def fit(
        self, df: DataFrame, label: str, min_rows: int
    ) -> RandomForestClassificationModel:
        """Fit on encoded data known to have at least ``min_rows`` rows."""
        params = {"numTrees": self.num_trees, "maxDepth": self.max_depth}
        return train_forest(df, label, self.max_bins, self.seed, min_rows, **params)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees, kept shallow because each tree level costs one pass over the data.

    With categorical splits, boosting overfits rare categories. Every category is therefore
    target-encoded as its click rate, which `TrainingData` computes without the row being encoded.
    ``max_bins`` is the number of candidate thresholds for a rate or numeric feature.
    """

    family: ClassVar[str] = "boosted_trees"

    num_trees: int = 10
    max_depth: int = 3
    step_size: float = 0.3
    max_bins: int = 128
    seed: int = DEFAULT_SEED

    def fit(self, df: DataFrame, label: str, min_rows: int) -> GBTClassificationModel:
        """Fit on encoded data known to have at least ``min_rows`` rows."""
        params = {
            "maxIter": self.num_trees,
            "maxDepth": self.max_depth,
            "stepSize": self.step_size,
        }
        return train_boosted_trees(
            df, label, self.max_bins, self.seed, min_rows, **params
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with L2 regularization."""

    family: ClassVar[str] = "logistic"

    penalty: float = 0.01

    def encoder(self, numeric: Sequence[str], vocabulary: Vocabulary) -> FeatureEncoder:
        """Return the feature encoder for this learner."""
        return FeatureEncoder(numeric, vocabulary, linear=True)

    def fit(self, df: DataFrame, label: str, min_rows: int) -> LogisticRegressionModel:
        """Fit on encoded data. ``min_rows`` is ignored, as no padding is needed."""
        return train_logistic(df, label, self.penalty)


Learner = Forest | BoostedTrees | Logistic


def parameters(learner: Learner) -> dict[str, Any]:
    """Return a learner's family and hyperparameters for logging with a run."""
    return {"family": learner.family, **asdict(learner)}
