"""Compare every plan that has a SQL equivalent against DuckDB, row by row."""

import pytest

from clickflow.plans import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from tests.support import (
    assert_matches_sql,
    large_scale_plans,
    collect_sorted_rows,
    write_tables,
)

PLANS = [
    (loading.click_file_audit, loading_sql.CLICK_FILE_AUDIT),
    (loading.type_click_table, loading_sql.TYPED_CLICK_TABLE),
    (loading.cast_loss_report, loading_sql.CAST_LOSS_REPORT),
    (profiling.class_counts, profiling_sql.CLASS_COUNTS),
    (profiling.null_profile, profiling_sql.NULL_PROFILE),
    (profiling.cardinality_profile, profiling_sql.CARDINALITY_PROFILE),
    (profiling.column_drop_plan, profiling_sql.COLUMN_DROP_PLAN),
    (profiling.null_attrition, profiling_sql.NULL_ATTRITION),
    (profiling.null_loss_by_column, profiling_sql.NULL_LOSS_BY_COLUMN),
    (profiling.usable_rows_by_class, profiling_sql.USABLE_ROWS_BY_CLASS),
    (profiling.lookup_coverage, profiling_sql.LOOKUP_COVERAGE),
    (features.build_feature_store, features_sql.FEATURE_STORE),
    (features.feature_table_catalog, features_sql.FEATURE_TABLE_CATALOG),
    (features.feature_key_check, features_sql.KEY_VIOLATIONS),
    (features.feature_table_upsert, features_sql.MERGED_FEATURES),
    (features.lookup_features, features_sql.ROWS_WITH_FEATURES),
    (features.lookup_by_visitor, features_sql.VISITOR_FEATURES),
    (preparation.prune_by_profile, preparation_sql.PRUNED_BY_PROFILE),
    (preparation.prepare_scoring_input, preparation_sql.SCORING_INPUT),
    (preparation.prepare_training_sets, preparation_sql.TRAINING_SETS),
    (preparation.balanced_class_sample, preparation_sql.BALANCED_SAMPLE),
    (preparation.holdout_subset, preparation_sql.HOLDOUT),
    (preparation.model_input_example, preparation_sql.INPUT_EXAMPLE),
    (encoding.category_vocabulary, encoding_sql.CATEGORY_VOCABULARY),
    (encoding.index_categories, encoding_sql.CATEGORY_INDICES),
    (encoding.assemble_features, encoding_sql.FEATURE_VECTORS),
    (encoding.unseen_category_report, encoding_sql.UNSEEN_CATEGORY_REPORT),
    (scoring.predict_stored_forest, scoring_sql.NEWEST_FOREST_VOTES),
    (scoring.score_production_model, scoring_sql.PRODUCTION_SCORES),
    (scoring.score_raw_delivery, scoring_sql.DELIVERY_SCORES),
    (scoring.model_stage_state, scoring_sql.MODEL_STAGES),
    (scoring.promote_best_version, scoring_sql.BEST_VERSION_PROMOTIONS),
    (scoring.rescore_after_promotion, scoring_sql.RESCORED_PREDICTIONS),
    (scoring.evaluate_model_versions, scoring_sql.VERSION_METRICS),
    (evaluation.confusion_counts, evaluation_sql.CONFUSION_COUNTS),
    (evaluation.weighted_class_metrics, evaluation_sql.WEIGHTED_CLASS_METRICS),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    (evaluation.log_loss_ranking, evaluation_sql.LOG_LOSS_RANKING),
    (evaluation.evaluation_report, evaluation_sql.EVALUATION_REPORT),
]

parametrize_plans = pytest.mark.parametrize(
    "plan, sql", PLANS, ids=[plan.__name__ for plan, _ in PLANS]
)


@parametrize_plans
def test_matches_sql_on_sample_tables(spark, sample_dir, plan, sql):
    assert_matches_sql(plan(spark, sample_dir), sql, sample_dir)


@parametrize_plans
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, awkward_dir, plan, sql
):
    with large_scale_plans(spark):
        assert_matches_sql(plan(spark, awkward_dir), sql, awkward_dir)


@parametrize_plans
def test_matches_sql_on_empty_tables(spark, empty_dir, plan, sql):
    assert_matches_sql(plan(spark, empty_dir), sql, empty_dir)


def test_nan_is_invalid_when_other_probabilities_in_file_are_in_range(
    spark, sample_dir, tmp_path
):
    scores = [
        (1, 1, 1, probability, 1.0, None) for probability in (0.2, float("nan"), 0.9)
    ]
    data_dir = write_tables({"run_scores": scores}, sample_dir, tmp_path)
    counts_df = evaluation.confusion_counts(spark, data_dir)
    assert collect_sorted_rows(counts_df) == [(1, 2, 0, 0, 0, 1)]
    assert_matches_sql(counts_df, evaluation_sql.CONFUSION_COUNTS, data_dir)
