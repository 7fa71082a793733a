"""Numeric expressions shared by sampling, feature encoding and evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities to [epsilon, 1 - epsilon] to keep logarithms finite.
PROBABILITY_EPSILON = 1e-15

DECISION_THRESHOLD = 0.5


def signed_log(value: Column) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, a monotonic transform that compresses both tails."""
    value = value.cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def clip_probability(probability: Column) -> Column:
    """Clip a probability to ``[epsilon, 1 - epsilon]``, preserving nulls."""
    low = PROBABILITY_EPSILON
    high = 1 - PROBABILITY_EPSILON
    return (
        F.when(probability < low, low)
        .when(probability > high, high)
        .otherwise(probability)
    )


def log_odds(probability: Column) -> Column:
    """Compute the logit, clipping the probability so the result is finite."""
    clipped = clip_probability(probability)
    return F.log(clipped / (1 - clipped))


def row_log_loss(label: Column, probability: Column) -> Column:
    """Return ``-ln`` of the clipped true-class probability, or null if the label is not 0 or 1."""
    true_class_prob = F.when(label == 1, probability).when(label == 0, 1 - probability)
    return -F.log(clip_probability(true_class_prob))


def predicted_class(probability: Column) -> Column:
    """Return 1.0 if the probability exceeds the decision threshold, else 0.0, preserving nulls."""
    return (probability > DECISION_THRESHOLD).cast("double")


def to_fixed_point(value: Column) -> Column:
    """Scale by 1e9 and round, so comparisons ignore floating-point error from summation order."""
    return F.floor(value * 1e9 + 0.5)
