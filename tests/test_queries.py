"""Compare each deterministic query with its reference SQL on data containing nulls, duplicates and extreme values."""

import pytest

from rekindle.queries import (
    challengers,
    challengers_sql,
    features,
    features_sql,
    fitting,
    fitting_sql,
    history,
    history_sql,
    jobs,
    jobs_sql,
    loads,
    loads_sql,
    monitoring,
    monitoring_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    jobs.raw_extract_job: jobs_sql.RAW_TABLE_SIZES,
    jobs.feature_build_job: jobs_sql.FEATURE_TABLE,
    jobs.train_job: jobs_sql.TRAINING_SCORES,
    jobs.train_from_stored_features: jobs_sql.RETRAINED_SCORES,
    jobs.infer_job: jobs_sql.MONTHLY_SCORES,
    jobs.band_profile_job: jobs_sql.BAND_PROFILE,
    jobs.priority_worklist: jobs_sql.PRIORITY_WORKLIST,
    jobs.worklist_change_feed: jobs_sql.LIST_CHANGES,
    jobs.master_merge: jobs_sql.MERGED_MASTER,
    jobs.master_backfill: jobs_sql.BACKFILLED_MASTER,
    jobs.delivery_export: jobs_sql.DELIVERED_ROWS,
    jobs.model_version_store: jobs_sql.MODEL_PARAMETERS,
    jobs.monthly_run_restart: jobs_sql.OUTPUT_SIZES,
    jobs.stream_frozen_scoring: jobs_sql.STREAMED_SCORES,
    loads.snapshot_census: loads_sql.SNAPSHOT_MEMBER_COUNTS,
    loads.resolve_snapshots: loads_sql.RESOLVED_SNAPSHOTS,
    loads.snapshot_rejections: loads_sql.REJECTED_SNAPSHOTS,
    loads.source_quality_audit: loads_sql.LOAD_FAULTS,
    loads.repeated_member_rows: loads_sql.DUPLICATE_MEMBERS,
    loads.population_source_coverage: loads_sql.SOURCE_COVERAGE,
    loads.source_month_load: loads_sql.LOADED_MONTHS,
    features.inactive_population: features_sql.INACTIVE_POPULATION,
    features.normalize_member_ids: features_sql.CLEAN_MEMBER_IDS,
    features.product_counts: features_sql.PRODUCT_COUNTS,
    features.billing_reconcile: features_sql.BILLING_TOTALS,
    features.plan_summary: features_sql.PLAN_SUMMARY,
    features.ticket_counts: features_sql.TICKET_COUNTS,
    features.exit_intent_counts: features_sql.EXIT_INTENT_COUNTS,
    features.months_inactive: features_sql.MONTHS_INACTIVE,
    features.profile_features: features_sql.PROFILE_FEATURES,
    features.demographic_features: features_sql.DEMOGRAPHIC_FEATURES,
    features.protection_ratio: features_sql.PROTECTION_RATIOS,
    features.billing_averages: features_sql.BILLING_AVERAGES,
    features.rolling_billing_averages: features_sql.ROLLING_BILLING_AVERAGES,
    features.months_since_upgrade: features_sql.MONTHS_SINCE_UPGRADE,
    features.reactivation_history: features_sql.REACTIVATION_HISTORY,
    features.clv_labels: features_sql.CLV_LABELS,
    fitting.fit_scaler_bounds: fitting_sql.SCALER_BOUNDS,
    fitting.scaled_features: fitting_sql.SCALED_FEATURES,
    fitting.engagement_scores: fitting_sql.ENGAGEMENT_SCORES,
    fitting.fit_band_cuts: fitting_sql.BAND_CUTS,
    fitting.fit_priority_cuts: fitting_sql.PRIORITY_CUTS,
    fitting.score_histogram: fitting_sql.SCORE_HISTOGRAM,
    fitting.band_profile_wide: fitting_sql.WIDE_BAND_PROFILE,
    fitting.winsorize_demographics: fitting_sql.WINSORIZED_FINANCES,
    fitting.frozen_demographic_scaling: fitting_sql.FROZEN_SCALED_FINANCES,
    fitting.zero_inflated_arrears_scaling: fitting_sql.SCALED_ARREARS,
    monitoring.score_history: monitoring_sql.SCORE_HISTORY,
    monitoring.band_migration: monitoring_sql.BAND_MIGRATION,
    monitoring.missed_first_scores: monitoring_sql.MISSED_FIRST_SCORES,
    monitoring.score_change_breakdown: monitoring_sql.SCORE_CHANGES,
    monitoring.contact_gains: monitoring_sql.CONTACT_GAINS,
    monitoring.version_comparison: monitoring_sql.VERSION_COMPARISON,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.score_contributions: monitoring_sql.SCORE_CONTRIBUTIONS,
    monitoring.weight_sensitivity: monitoring_sql.WEIGHT_SENSITIVITY,
    monitoring.feature_correlations: monitoring_sql.FEATURE_CORRELATIONS,
    monitoring.feature_direction_check: monitoring_sql.FEATURE_CONCORDANCES,
    monitoring.band_reactivation_backtest: monitoring_sql.RETURNS_BY_TIER,
    history.population_flows: history_sql.POPULATION_FLOWS,
    history.inactivity_spells: history_sql.INACTIVITY_SPELLS,
    history.reactivation_list_reconcile: history_sql.RECONCILED_RETURNS,
    history.inactive_cohort_returns: history_sql.COHORT_RETURNS,
    history.inactive_population_forecast: history_sql.STATE_FORECAST,
    history.product_group_changes: history_sql.PRODUCT_GROUP_CHANGES,
    history.late_billing_restatement: history_sql.BILLING_RESTATEMENTS,
    history.arrears_roll_forward: history_sql.ARREARS_ROLL_FORWARD,
    history.ticket_group_volumes: history_sql.TICKET_VOLUMES,
    challengers.natural_band_cuts: challengers_sql.NATURAL_BAND_CUTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, rough_dir, shared_features, query):
    assert_matches_sql(query(spark, rough_dir), SQL_BY_QUERY[query], rough_dir)
