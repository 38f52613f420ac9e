"""Check every analysis that can be expressed in plain SQL against its reference query."""

import pytest

from cardsieve.queries import (
    backtest,
    backtest_sql,
    features,
    features_sql,
    inputs,
    inputs_sql,
    insights,
    insights_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL_BY_QUERY = {
    inputs.clean_transactions: inputs_sql.ATTEMPTS,
    inputs.clean_users: inputs_sql.PROFILES,
    inputs.enriched_transactions: inputs_sql.ENRICHED_ATTEMPTS,
    inputs.transaction_history: inputs_sql.ORDERED_HISTORIES,
    inputs.first_session_attempts: inputs_sql.FIRST_SESSION_ATTEMPTS,
    inputs.recent_attempts: inputs_sql.RECENT_ATTEMPTS,
    inputs.velocity_per_attempt: inputs_sql.TRAILING_COUNTS,
    inputs.holder_name_variants: inputs_sql.HOLDER_NAME_VARIANTS,
    inputs.decline_classes: inputs_sql.DECLINE_CLASSES,
    inputs.country_spelling_gaps: inputs_sql.COUNTRY_SPELLING_MISMATCHES,
    inputs.input_quality_report: inputs_sql.COLUMN_DEFECTS,
    inputs.user_key_check: inputs_sql.USER_KEY_PROBLEMS,
    features.user_feature_table: features_sql.FEATURE_TABLE,
    features.labelled_feature_table: features_sql.LABELLED_FEATURES,
    features.build_user_features: features_sql.FEATURES_LONG,
    features.monthly_feature_snapshots: features_sql.SNAPSHOT_FEATURES_LONG,
    features.outcome_features: features_sql.OUTCOME_FEATURES,
    features.amount_features: features_sql.AMOUNT_FEATURES,
    features.card_holder_features: features_sql.CARD_HOLDER_FEATURES,
    features.country_match_features: features_sql.COUNTRY_MATCH_FEATURES,
    features.timing_features: features_sql.TIMING_FEATURES,
    features.pressure_features: features_sql.PRESSURE_FEATURES,
    features.change_features: features_sql.CHANGE_FEATURES,
    features.top_category_features: features_sql.TOP_CATEGORY_FEATURES,
    features.first_session_features: features_sql.FIRST_SESSION_FEATURES,
    features.recent_activity_features: features_sql.RECENT_ACTIVITY_FEATURES,
    features.peak_failure_features: features_sql.PEAK_FAILURE_FEATURES,
    features.peak_card_features: features_sql.PEAK_CARD_FEATURES,
    features.profile_features: features_sql.PROFILE_FEATURES,
    features.burst_pressure_leaders: features_sql.TOP_BURST_PRESSURE_USERS,
    training.training_vocabulary: training_sql.VOCABULARY,
    training.training_matrix: training_sql.TRAINING_MATRIX,
    training.training_input_bins: training_sql.INPUT_BINS,
    training.fraud_screening_rules: training_sql.SCREENING_RULES,
    training.training_vectors: training_sql.TRAINING_VECTORS,
    training.refit_saved_model: training_sql.REFITTED_NODES,
    backtest.backtest_scores: backtest_sql.SCORES,
    backtest.f1_curve: backtest_sql.F1_CURVE,
    backtest.best_threshold: backtest_sql.BEST_THRESHOLD,
    backtest.confusion_cohorts: backtest_sql.COHORT_SIZES,
    backtest.ranked_cohorts: backtest_sql.RANKED_COHORTS,
    backtest.cohort_feature_profile: backtest_sql.COHORT_PROFILES,
    backtest.segment_error_rates: backtest_sql.SEGMENT_ERROR_RATES,
    backtest.ranking_quality: backtest_sql.RANKING_QUALITY,
    backtest.score_calibration: backtest_sql.CALIBRATION,
    backtest.logloss_by_round: backtest_sql.STAGED_LOG_LOSS,
    backtest.false_alarm_audit: backtest_sql.FALSE_ALARM_TRAIL,
    backtest.misclassified_users: backtest_sql.MISCLASSIFIED_FEATURES_LONG,
    backtest.export_feature_importance: backtest_sql.GAIN_IMPORTANCE,
    scoring.score_and_export: scoring_sql.SCORES_WITH_BATCHES,
    scoring.aligned_scoring_matrix: scoring_sql.ALIGNED_MATRIX,
    scoring.unseen_categories: scoring_sql.UNSEEN_CATEGORIES,
    scoring.fold_model_agreement: scoring_sql.FOLD_AGREEMENT,
    scoring.model_input_usage: scoring_sql.INPUT_USAGE,
    scoring.exported_model_scores: scoring_sql.SINGLE_PRECISION_SCORES,
    scoring.flagged_user_features: scoring_sql.FLAGGED_FEATURES,
    scoring.flagged_user_reasons: scoring_sql.FLAG_REASONS,
    scoring.merge_new_transactions: scoring_sql.MERGED_TRANSACTIONS,
    scoring.refresh_user_features: scoring_sql.REFRESHED_CELLS,
    scoring.rescore_changed_users: scoring_sql.FLAG_TRANSITIONS,
    insights.daily_decline_report: insights_sql.DAILY_DECLINES,
    insights.fraud_rate_by_category: insights_sql.FRAUD_RATE_BY_CATEGORY,
    insights.feature_label_separation: insights_sql.LABEL_SEPARATION,
    insights.feature_correlations: insights_sql.FEATURE_CORRELATIONS,
    insights.feature_drift: insights_sql.FEATURE_DRIFT,
    insights.shared_cards: insights_sql.SHARED_CARDS,
    insights.card_sharing_rings: insights_sql.CARD_RINGS,
    insights.hops_from_known_fraud: insights_sql.HOPS_FROM_FRAUD,
}


@pytest.mark.parametrize("analysis", REFERENCE_SQL_BY_QUERY)
def test_analysis_matches_reference_sql(spark, small_data, analysis):
    assert_same_rows(
        analysis(spark, small_data),
        run_sql(REFERENCE_SQL_BY_QUERY[analysis], small_data),
    )
