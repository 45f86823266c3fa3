"""Tests that compare every job expressible in SQL with its reference query."""

import pytest

from shelfcast.plans import (
    feature_sets,
    feature_sets_sql,
    forecasts,
    forecasts_sql,
    lookups,
    lookups_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from tests.helpers import assert_matches_sql, get_selected_param_values, side_by_side

SQL_BY_JOB = {
    quality.feed_profile: quality_sql.FEED_PROFILE,
    quality.feed_validation: quality_sql.REJECTED_ROWS,
    quality.feed_latest_reports: quality_sql.LATEST_REPORTS,
    quality.feed_reconciliation: quality_sql.RECONCILIATION,
    quality.csv_rejected_lines: quality_sql.REJECTED_LINES,
    quality.constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.table_row_counts: quality_sql.ROW_COUNTS,
    quality.sales_calendar_gaps: quality_sql.CALENDAR_GAPS,
    quality.context_preview: quality_sql.CONTEXT_PREVIEW,
    lookups.current_stock: lookups_sql.CURRENT_STOCK,
    lookups.sales_history: lookups_sql.SALES_HISTORY,
    lookups.supplier_leadtime: lookups_sql.SUPPLIER_LEADTIME,
    lookups.demand_trend: lookups_sql.DEMAND_TREND,
    lookups.seasonality_profile: lookups_sql.SEASONALITY_PROFILE,
    lookups.risk_ranking: lookups_sql.RISK_RANKING,
    lookups.risk_by_category: lookups_sql.RISK_BY_CATEGORY,
    lookups.answer_tool_requests: lookups_sql.REQUEST_ANSWERS,
    lookups.product_overview: lookups_sql.PRODUCT_OVERVIEW,
    reports.sales_leaderboard: reports_sql.LEADERBOARD,
    reports.low_stock_report: reports_sql.LOW_STOCK,
    reports.moving_average_7: reports_sql.MOVING_AVERAGE,
    reports.monthly_demand: reports_sql.MONTHLY_DEMAND,
    reports.monthly_growth: reports_sql.MONTHLY_GROWTH,
    reports.monthly_change_drivers: reports_sql.MONTHLY_CHANGE,
    reports.daily_risk_history: reports_sql.RISK_HISTORY,
    reports.feed_to_risk_ranking: reports_sql.FEED_RISK_RANKING,
    feature_sets.sales_enriched: feature_sets_sql.ENRICHED_SALES,
    feature_sets.lag_rolling_features: feature_sets_sql.LAG_FEATURES,
    feature_sets.feature_matrix_build: feature_sets_sql.FEATURE_MATRIX,
    feature_sets.feature_matrix_append: feature_sets_sql.EXTENDED_MATRIX,
    feature_sets.features_per_product: feature_sets_sql.PRODUCT_MATRICES,
    feature_sets.feed_to_feature_matrix: feature_sets_sql.FEED_FEATURE_MATRIX,
    feature_sets.feature_drop_report: feature_sets_sql.DROP_REPORT,
    feature_sets.chronological_split: feature_sets_sql.CHRONOLOGICAL_SPLIT,
    feature_sets.encoder_export: feature_sets_sql.ENCODERS,
    feature_sets.encoder_apply: feature_sets_sql.ENCODED_FEED,
    forecasts.next_day_features: forecasts_sql.NEXT_DAY_FEATURES,
    forecasts.saved_model_scores: forecasts_sql.SCORES,
    forecasts.lead_time_forecast: forecasts_sql.LEAD_TIME_FORECAST,
    forecasts.model_error_by_trees: forecasts_sql.ERROR_BY_TREES,
    forecasts.feature_attribution: forecasts_sql.ATTRIBUTIONS,
    forecasts.top_factors: forecasts_sql.TOP_FACTORS,
    forecasts.global_importance: forecasts_sql.IMPORTANCE,
}


@pytest.fixture(scope="module")
def results(request, scenario):
    with side_by_side(get_selected_param_values(request, "job"), *scenario) as futures:
        yield futures


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(scenario, results, job):
    _, data_dir = scenario
    assert_matches_sql(results[job].result(), SQL_BY_JOB[job], data_dir)
