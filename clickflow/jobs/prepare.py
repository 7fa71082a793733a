"""Prepare typed click logs for model training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickflow import layout
from clickflow.features.lookups import FeatureLookup, TrainingSet, training_set
from clickflow.operators.cardinality import screen_categories
from clickflow.operators.columns import prune_columns, require_columns, sparse_columns
from clickflow.operators.rows import drop_nulls, filter_label
from clickflow.operators.sampling import balance_classes, cap_per_class, take_rows
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import run_in_parallel

# Sample size limits: rows per class for model search, rows per class for large forests,
# non-clicks for the largest forest, and holdout rows.
SEARCH_CAP = 50_000
LARGE_CAP = 14_000_000
LARGEST_NO_CLICK_CAP = 140_000_000
HOLDOUT_CAP = 140_000


def pruned(log_df: DataFrame) -> DataFrame:
    """Drop sparse and high-cardinality columns, and the column supplied by a feature lookup."""
    require_columns(
        log_df, [name for name in layout.KEPT_COLUMNS if name != layout.LABEL]
    )
    return prune_columns(
        log_df,
        layout.SPARSE_COLUMNS,
        layout.HIGH_CARDINALITY_COLUMNS,
        [layout.FIRST_SEEN_CATEGORY],
    )


def filter_complete_rows(log_df: DataFrame) -> DataFrame:
    """Apply `pruned`, then drop rows with nulls. Nulls in pruned columns are ignored."""
    return drop_nulls(
        pruned(log_df), [name for name in layout.KEPT_COLUMNS if name in log_df.columns]
    )


def build_click_training_set(
    log_df: DataFrame, lookups: Sequence[FeatureLookup]
) -> TrainingSet:
    """Prune a log's columns and join its lookup features, keeping every row."""
    pruned_df = pruned(log_df).select(layout.ROW_ID, *layout.KEPT_COLUMNS)
    return training_set(pruned_df, lookups, layout.LABEL)


def usable_rows(log_df: DataFrame, lookups: Sequence[FeatureLookup]) -> DataFrame:
    """Return the rows that have no nulls after pruning and have both lookup features."""
    return build_click_training_set(log_df, lookups).usable_rows()


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Keep rows labeled click or non-click; logs also contain a few other label values."""
    return filter_label(df, layout.LABEL, *layout.CLASSES)


def capped_sample(
    df: DataFrame, click_cap: int = SEARCH_CAP, no_click_cap: int = SEARCH_CAP
) -> DataFrame:
    """Return a reproducible random sample with separate caps on clicks and non-clicks."""
    caps = {layout.CLICK: click_cap, layout.NO_CLICK: no_click_cap}
    return cap_per_class(df, layout.LABEL, caps, layout.ROW_ID)


def largest_sample(df: DataFrame) -> DataFrame:
    """Sample rows for the largest forest, with a non-click cap ten times the click cap."""
    return capped_sample(df, LARGE_CAP, LARGEST_NO_CLICK_CAP)


def balanced_sample(
    df: DataFrame, cap: int = LARGE_CAP, portable: bool = False
) -> DataFrame:
    """Return a reproducible random sample with equal numbers of clicks and non-clicks."""
    return balance_classes(
        df, layout.LABEL, layout.CLASSES, cap, layout.ROW_ID, portable=portable
    )


def select_holdout(df: DataFrame, n: int = HOLDOUT_CAP) -> DataFrame:
    """Select the ``n`` rows with the lowest IDs so all models are evaluated on the same rows."""
    return take_rows(df, n, order_by=[layout.ROW_ID])


@dataclass(frozen=True)
class DropPlan:
    """The sparse and high-cardinality columns identified by profiling a training log."""

    sparse: frozenset[str]
    many_valued: frozenset[str]

    @property
    def kept(self) -> list[str]:
        """The columns to keep, always including the label and key but never the lookup feature."""
        excluded = (self.sparse | self.many_valued) - {layout.LABEL, layout.FEATURE_KEY}
        return [
            name
            for name in layout.COLUMNS
            if name not in excluded | {layout.FIRST_SEEN_CATEGORY}
        ]

    def apply(self, log_df: DataFrame) -> DataFrame:
        """Drop the excluded columns, then drop rows with nulls in the retained columns."""
        return drop_nulls(
            prune_columns(log_df, set(layout.COLUMNS) - set(self.kept)), self.kept
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its profiling results and whether it is retained."""
        rows = [
            (
                c,
                layout.get_column_role(c),
                c in self.sparse,
                c in self.many_valued,
                c in self.kept,
            )
            for c in layout.COLUMNS
        ]
        schema = (
            "column_name string, role string, too_sparse boolean, too_many_values boolean,"
            " kept boolean"
        )
        return create_small_dataframe(spark, rows, schema)


def plan_drops(
    train_df: DataFrame,
    max_null_ratio: float = layout.MAX_NULL_RATIO,
    max_categories: int = layout.MAX_CATEGORIES,
) -> DropPlan:
    """Profile the training log to build a single drop plan for use on every log."""
    sparse, profiles = run_in_parallel(
        train_df.sparkSession,
        [
            partial(
                sparse_columns,
                train_df,
                [layout.LABEL, *layout.COUNT_COLUMNS],
                max_null_ratio,
            ),
            partial(
                screen_categories, train_df, layout.CATEGORY_COLUMNS, max_categories
            ),
        ],
    )
    sparse += [
        name
        for name, profile in profiles.items()
        if profile.null_ratio > max_null_ratio
    ]
    high_cardinality = [
        name for name, profile in profiles.items() if profile.many_valued
    ]
    return DropPlan(frozenset(sparse), frozenset(high_cardinality))
