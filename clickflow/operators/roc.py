"""ROC curves and AUC, computed over rows that have a score and a label of 0 or 1.

Rows are first aggregated by distinct score, so ties add no ranking cost. The counts are then ranked
in range slices, so even a heavily skewed group is distributed across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.missing import all_present
from clickflow.functions.numeric import log_odds
from clickflow.operators.joins import lookup_join
from clickflow.operators.ordering import (
    SLICE_COL,
    with_running_totals,
    repartition_by_slice,
    with_slice_ids,
)
from clickflow.workspace import materialize

# Buckets per unit of log odds. Typical scores fill about 1,000, and always fewer than 18,000.
ESTIMATE_STEPS = 256


def roc_auc(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n_clicks``, ``n_others`` and the exact ``auc`` per group.

    The AUC is the fraction of (click, non-click) pairs in which the click scores higher, with ties
    counted as 0.5. It is null if a class is absent. ``extra_aggs`` maps output names to additional
    counts or sums to compute in the same pass.
    """
    extra_aggs = extra_aggs or {}
    counts = _count_classes(scored, label, score, [*by, score], extra_aggs)
    sliced = repartition_by_slice(with_slice_ids(counts, by, [score])).withColumn(
        "wins", _pair_count() / 2
    )
    slice_totals = _merge_ranges(sliced, [*by, SLICE_COL], score, list(extra_aggs))
    group_totals = _merge_ranges(slice_totals, by, SLICE_COL, list(extra_aggs))
    auc = _pair_fraction("wins").alias("auc")
    return group_totals.select(*by, "n_clicks", "n_others", auc, *extra_aggs)


def roc_auc_estimate(
    scored: DataFrame,
    label: str,
    probability: str,
    by: Sequence[str],
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate `roc_auc` from a histogram built in one pass with minimal shuffle.

    Probabilities are counted in fixed buckets. Only pairs with different scores in the same bucket
    can be miscounted, each by 0.5, so the counts also bound the error. Groups whose error bound
    exceeds ``tolerance`` fall back to the exact AUC.
    """
    scored = scored.filter(_has_label_and_score(scored, label, probability))
    bucket_id = F.floor(log_odds(F.col(probability)) * ESTIMATE_STEPS)
    extra_aggs = {"mixed": F.min(probability) < F.max(probability)}
    bucketed = scored.withColumn("_step", bucket_id)
    buckets = _count_classes(bucketed, label, probability, [*by, "_step"], extra_aggs)
    half_pairs = _pair_count() / 2
    buckets = buckets.withColumns(
        {"wins": half_pairs, "doubt": F.when(F.col("mixed"), half_pairs).otherwise(0)}
    )
    group_totals = materialize(_merge_ranges(buckets, by, "_step", ["doubt"]))

    exceeds_tolerance = F.zeroifnull(_pair_fraction("doubt")) > tolerance
    auc = _pair_fraction("wins").alias("auc")
    estimates = group_totals.filter(~exceeds_tolerance).select(
        *by, "n_clicks", "n_others", auc
    )
    group_key = F.struct(F.lit(0).alias("_all"), *by).alias("_group")
    fallback_groups = group_totals.filter(exceeds_tolerance).select(
        group_key, F.lit(True).alias("_doubted")
    )
    if fallback_groups.isEmpty():
        return estimates
    flagged = lookup_join(
        scored.select(*by, label, probability, group_key), [fallback_groups], ["_group"]
    )
    return estimates.union(roc_auc(flagged.filter("_doubted"), label, probability, by))


def roc_curve(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``threshold``, ``tp``, ``fp``, ``tpr`` and ``fpr`` for each distinct score.

    ``tp`` and ``fp`` count the clicks and non-clicks that score at or above the threshold. A rate
    is null if its class is absent.
    """
    valid_df = scored.filter(_has_label_and_score(scored, label, score))
    counts = _count_classes(valid_df, label, score, [*by, score], {})
    sums = {"tp": F.col("n_clicks"), "fp": F.col("n_others")}
    return with_running_totals(counts, by, [F.desc(score)], sums).select(
        *by,
        F.col(score).alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def _has_label_and_score(scored: DataFrame, label: str, score: str) -> Column:
    return F.col(label).isin(0, 1) & all_present(scored, [score])


def _count_classes(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    has_score = all_present(scored, [score])
    return scored.groupBy(*by).agg(
        F.count_if(has_score & (F.col(label) == 1)).alias("n_clicks"),
        F.count_if(has_score & (F.col(label) == 0)).alias("n_others"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def _pair_count() -> Column:
    # Count pairs as doubles: a few billion rows of each class would overflow a 64-bit integer.
    return F.col("n_clicks").cast("double") * F.col("n_others")


def _pair_fraction(count_col: str) -> Column:
    return F.try_divide(F.col(count_col), _pair_count())


def _merge_ranges(
    ranges: DataFrame, by: Sequence[str], order_col: str, extra_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the score ranges of each group into one row.

    ``wins`` counts the concordant pairs within a range, with ties as 0.5. Merging adds the pairs
    between a range's clicks and the non-clicks of all lower ranges.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.zeroifnull(F.sum("n_others").over(preceding)).cast("double")
    sum_cols = ["n_clicks", "n_others", "wins", *extra_cols]
    return (
        ranges.withColumn("wins", F.col("wins") + F.col("n_clicks") * negatives_below)
        .groupBy(*by)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols])
    )
