import pytest

from ampere.operators import clean_sql, report_sql
from ampere.plans import jobs
from tests.compare import assert_same

CASES = [
    ("meter_scan", clean_sql.METER_SCAN_SQL),
    ("duck_curve_profile", clean_sql.DUCK_CURVE_PROFILE_SQL),
    ("meter_threshold", clean_sql.METER_THRESHOLD_SQL),
    ("data_coverage", clean_sql.DATA_COVERAGE_SQL),
    ("iqr_outlier_cap", clean_sql.IQR_OUTLIER_CAP_SQL),
    ("history_window", clean_sql.HISTORY_WINDOW_SQL),
    ("time_split", clean_sql.TIME_SPLIT_SQL),
    ("rate_group_fanout", clean_sql.RATE_GROUP_FANOUT_SQL),
    ("meter_floor_filter", clean_sql.METER_FLOOR_FILTER_SQL),
    ("net_load_crossings", clean_sql.NET_LOAD_CROSSINGS_SQL),
    ("limited_fill", clean_sql.LIMITED_FILL_SQL),
    ("forecast_actual_join", report_sql.FORECAST_ACTUAL_JOIN_SQL),
    ("segment_rollup_forecast", report_sql.SEGMENT_ROLLUP_FORECAST_SQL),
    ("time_period_label", report_sql.TIME_PERIOD_LABEL_SQL),
    ("hourly_forecast_metrics", report_sql.HOURLY_FORECAST_METRICS_SQL),
    ("daily_forecast_summary", report_sql.DAILY_FORECAST_SUMMARY_SQL),
    ("time_period_performance", report_sql.TIME_PERIOD_PERFORMANCE_SQL),
    ("segment_summary", report_sql.SEGMENT_SUMMARY_SQL),
    ("daily_model_performance", report_sql.DAILY_MODEL_PERFORMANCE_SQL),
    ("transition_region_errors", report_sql.TRANSITION_REGION_ERRORS_SQL),
    ("forecast_health", report_sql.FORECAST_HEALTH_SQL),
    ("portfolio_kpis", report_sql.PORTFOLIO_KPIS_SQL),
    ("rmse_drift", report_sql.RMSE_DRIFT_SQL),
    ("monthly_performance_trends", report_sql.MONTHLY_PERFORMANCE_TRENDS_SQL),
    ("performance_alerts", report_sql.PERFORMANCE_ALERTS_SQL),
    ("solar_period_summary", report_sql.SOLAR_PERIOD_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def test_hourly_series_matches_reference_sql(spark, sf001):
    df = jobs.hourly_series(spark, sf001).select(*jobs.HOURLY_COLUMNS)
    assert_same(df, clean_sql.HOURLY_SERIES_BUILD_SQL, sf001)
