"""Reference SQL (DuckDB dialect) for the forecast reports, over views named like the input tables.

They state the same results as the DataFrame jobs in an independent form and
are used by the tests to check them.
"""

from ampere.operators.clean_sql import HOURLY_SERIES_CTE

FORECAST_ACTUAL_CTE = HOURLY_SERIES_CTE + """,
published AS (
  SELECT service_area, load_profile, load_segment, forecast_datetime, run_id,
    round(predicted_lossadjustedload, 4) AS predicted_lossadjustedload, model_version, created_at
  FROM load_forecasts
  QUALIFY row_number() OVER (PARTITION BY service_area, load_profile, load_segment, forecast_datetime, run_id
                             ORDER BY created_at DESC) = 1
),
latest_run AS (
  SELECT * FROM published WHERE predicted_lossadjustedload IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service_area, load_profile, load_segment, forecast_datetime
                             ORDER BY created_at DESC, run_id DESC) = 1
),
paired AS (
  SELECT f.service_area, f.load_profile, f.load_segment, f.forecast_datetime, f.run_id, f.model_version,
    f.predicted_lossadjustedload, h.lossadjustedload AS actual_lossadjustedload
  FROM latest_run f
  JOIN hourly h ON h.service_area = f.service_area AND h.loadprofile = f.load_profile
    AND h.segment = f.load_segment AND h.datetime = f.forecast_datetime AND h.is_filled = 0
)"""

FORECAST_ACTUAL_JOIN_SQL = "WITH " + FORECAST_ACTUAL_CTE + """
SELECT * FROM paired"""

SEGMENT_ROLLUP_FORECAST_SQL = "WITH " + FORECAST_ACTUAL_CTE + """,
hour_sums AS (
  SELECT load_profile, load_segment, forecast_datetime,
    sum(predicted_lossadjustedload) AS p, sum(actual_lossadjustedload) AS y, count(*) AS n,
    grouping(load_profile, load_segment, forecast_datetime) AS gid
  FROM paired
  GROUP BY GROUPING SETS ((load_profile, load_segment, forecast_datetime), (forecast_datetime))
),
scored AS (
  SELECT CASE WHEN gid > 0 THEN 'portfolio' ELSE 'segment' END AS level,
    CASE WHEN gid > 0 THEN 'ALL' ELSE load_profile END AS load_profile,
    CASE WHEN gid > 0 THEN 'ALL' ELSE load_segment END AS load_segment,
    p, y, n, y - p AS e
  FROM hour_sums
)
SELECT level, load_profile, load_segment, CAST(count(*) AS INTEGER) AS n_hours,
  CAST(sum(n) AS BIGINT) AS n_series_hours, sum(y) / 1000 AS actual_mwh, sum(p) / 1000 AS predicted_mwh,
  avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
  CASE WHEN sum(abs(y)) > 0 THEN 100 * sum(abs(e)) / sum(abs(y)) END AS wape_pct, avg(-e) AS bias
FROM scored
GROUP BY level, load_profile, load_segment"""

# Reporting periods of the day, [first hour, end hour): solar series try the solar periods first.
_PERIOD_CASE = """CASE
    WHEN load_segment = 'SOLAR' AND hour(forecast_datetime) >= 7 AND hour(forecast_datetime) < 10 THEN 'Solar Ramp Up'
    WHEN load_segment = 'SOLAR' AND hour(forecast_datetime) >= 11 AND hour(forecast_datetime) < 14 THEN 'Solar Peak'
    WHEN load_segment = 'SOLAR' AND hour(forecast_datetime) >= 15 AND hour(forecast_datetime) < 18 THEN 'Duck Curve'
    WHEN load_segment = 'SOLAR' AND hour(forecast_datetime) >= 19 AND hour(forecast_datetime) < 21
      THEN 'Solar Evening Peak'
    WHEN hour(forecast_datetime) >= 6 AND hour(forecast_datetime) < 9 THEN 'Morning Peak'
    WHEN hour(forecast_datetime) >= 10 AND hour(forecast_datetime) < 15 THEN 'Midday'
    WHEN hour(forecast_datetime) >= 16 AND hour(forecast_datetime) < 21 THEN 'Evening Peak'
    ELSE 'Off Peak' END"""


def _tier_case(metric: str) -> str:
    """Performance tier bounds: 15/25/35 for solar series, 10/20/30 for the others."""
    return f"""CASE WHEN {metric} IS NULL THEN NULL
    WHEN {metric} <= CASE WHEN load_segment = 'SOLAR' THEN 15 ELSE 10 END THEN 'Excellent'
    WHEN {metric} <= CASE WHEN load_segment = 'SOLAR' THEN 25 ELSE 20 END THEN 'Good'
    WHEN {metric} <= CASE WHEN load_segment = 'SOLAR' THEN 35 ELSE 30 END THEN 'Acceptable'
    ELSE 'Needs Improvement' END"""


TIME_PERIOD_LABEL_SQL = "WITH " + FORECAST_ACTUAL_CTE + """
SELECT service_area, load_profile, load_segment, forecast_datetime, """ + _PERIOD_CASE + """ AS time_period
FROM paired"""

HOURLY_METRICS_CTE = FORECAST_ACTUAL_CTE + """,
errors AS (
  SELECT *, abs(actual_lossadjustedload - predicted_lossadjustedload) AS absolute_error,
    100 * abs(actual_lossadjustedload - predicted_lossadjustedload) / greatest(abs(actual_lossadjustedload), 1)
      AS percentage_error
  FROM paired
),
capped AS (
  SELECT *, CASE WHEN load_segment = 'SOLAR' THEN least(percentage_error, 50) ELSE percentage_error END
    AS primary_metric
  FROM errors
),
hourly_metrics AS (
  SELECT service_area, load_profile, load_segment, forecast_datetime, actual_lossadjustedload,
    predicted_lossadjustedload, absolute_error, percentage_error, primary_metric,
    CASE WHEN isodow(forecast_datetime) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    """ + _PERIOD_CASE + """ AS time_period,
    """ + _tier_case("primary_metric") + """ AS performance_tier,
    CAST(abs(actual_lossadjustedload) < 20000 AS INTEGER) AS is_transition_region,
    CASE load_profile WHEN 'RES' THEN 'Residential' WHEN 'MEDCI' THEN 'Medium Commercial'
      WHEN 'SMLCOM' THEN 'Small Commercial' ELSE 'Other' END AS customer_type
  FROM capped
)"""

HOURLY_FORECAST_METRICS_SQL = "WITH " + HOURLY_METRICS_CTE + """
SELECT * FROM hourly_metrics"""

DAILY_FORECAST_SUMMARY_SQL = "WITH " + HOURLY_METRICS_CTE + """,
daily AS (
  SELECT service_area, load_profile, load_segment, CAST(forecast_datetime AS DATE) AS forecast_date,
    sum(actual_lossadjustedload) / 1000 AS total_actual_mwh,
    sum(abs(actual_lossadjustedload)) / 1000 AS volume_mwh,
    CASE WHEN load_segment = 'SOLAR'
      THEN 100 * sum(absolute_error) / nullif(sum(abs(actual_lossadjustedload)), 0)
      ELSE avg(percentage_error) END AS daily_primary_metric,
    100 * avg(CASE WHEN performance_tier IN ('Excellent', 'Good') THEN 1.0 ELSE 0.0 END) AS success_rate_pct,
    count(*) AS n
  FROM hourly_metrics
  GROUP BY service_area, load_profile, load_segment, CAST(forecast_datetime AS DATE)
)
SELECT service_area, load_profile, load_segment, forecast_date, total_actual_mwh, volume_mwh, daily_primary_metric,
  """ + _tier_case("daily_primary_metric") + """ AS daily_performance_tier, success_rate_pct, n
FROM daily"""

_RECOMMENDATION_CASE = """CASE current_performance_tier WHEN 'Excellent' THEN 'Deploy'
    WHEN 'Good' THEN 'Deploy with Monitoring' WHEN 'Acceptable' THEN 'Limited Deployment'
    WHEN 'Needs Improvement' THEN 'Do Not Deploy' END"""

TIME_PERIOD_PERFORMANCE_SQL = "WITH " + HOURLY_METRICS_CTE + """,
periods AS (
  SELECT service_area, load_profile, load_segment, time_period,
    100 * sum(absolute_error) / nullif(sum(abs(actual_lossadjustedload)), 0) AS wape,
    avg(percentage_error) AS mape,
    100 * avg(CASE WHEN performance_tier IN ('Excellent', 'Good') THEN 1.0 ELSE 0.0 END) AS success_rate_pct,
    count(*) AS sample_size,
    sum(abs(actual_lossadjustedload)) AS volume
  FROM hourly_metrics
  GROUP BY service_area, load_profile, load_segment, time_period
),
scored AS (
  SELECT *, CASE WHEN load_segment = 'SOLAR' THEN wape ELSE mape END AS period_primary_metric,
    volume / nullif(sum(volume) OVER (PARTITION BY service_area, load_profile, load_segment), 0)
      AS business_priority_weight
  FROM periods
)
SELECT service_area, load_profile, load_segment, time_period, period_primary_metric, wape, success_rate_pct,
  sample_size, volume / 1000 AS total_volume_mwh, business_priority_weight,
  """ + _tier_case("period_primary_metric") + """ AS period_performance_tier,
  CAST(time_period IN ('Duck Curve', 'Evening Peak') AS INTEGER) AS is_critical_period
FROM scored"""

SEGMENT_SUMMARY_CTE = HOURLY_METRICS_CTE + """,
series AS (
  SELECT service_area, load_profile, load_segment,
    CASE WHEN load_segment = 'SOLAR'
      THEN 100 * sum(absolute_error) / nullif(sum(abs(actual_lossadjustedload)), 0)
      ELSE avg(percentage_error) END AS current_primary_metric,
    100 * avg(CASE WHEN performance_tier IN ('Excellent', 'Good') THEN 1.0 ELSE 0.0 END) AS success_rate_pct,
    sum(abs(actual_lossadjustedload)) / 1000 AS total_volume_mwh, count(*) AS sample_size
  FROM hourly_metrics
  GROUP BY service_area, load_profile, load_segment
),
tiered AS (
  SELECT *, """ + _tier_case("current_primary_metric") + """ AS current_performance_tier FROM series
),
summary AS (
  SELECT service_area, load_profile, load_segment, current_primary_metric, current_performance_tier,
    """ + _RECOMMENDATION_CASE + """ AS deployment_recommendation,
    success_rate_pct, total_volume_mwh, sample_size,
    CASE WHEN load_segment = 'SOLAR' THEN 'High' ELSE 'Medium' END AS business_priority,
    CASE WHEN current_primary_metric < 20 THEN 'High' ELSE 'Medium' END AS roi_assessment
  FROM tiered
)"""

SEGMENT_SUMMARY_SQL = "WITH " + SEGMENT_SUMMARY_CTE + """
SELECT * FROM summary"""

DAILY_PERFORMANCE_CTE = FORECAST_ACTUAL_CTE + """,
errors AS (
  SELECT *, actual_lossadjustedload AS y, predicted_lossadjustedload AS p,
    actual_lossadjustedload - predicted_lossadjustedload AS e
  FROM paired
),
daily AS (
  SELECT service_area, load_profile, load_segment, CAST(forecast_datetime AS DATE) AS date, model_version,
    count(*) AS n, avg(y) AS mean_actual, avg(p) AS mean_pred, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    100 * avg(abs(e) / abs(y)) FILTER (WHERE y <> 0) AS mape, avg(p - y) AS bias,
    CASE WHEN var_pop(y) <> 0 THEN 1 - avg(e * e) / var_pop(y) END AS r2
  FROM errors
  GROUP BY service_area, load_profile, load_segment, CAST(forecast_datetime AS DATE), model_version
)"""

DAILY_MODEL_PERFORMANCE_SQL = "WITH " + DAILY_PERFORMANCE_CTE + """
SELECT * FROM daily"""

TRANSITION_REGION_ERRORS_SQL = "WITH " + HOURLY_METRICS_CTE + """
SELECT CAST(hour(forecast_datetime) AS INTEGER) AS hour, load_profile, customer_type, is_transition_region,
  avg(absolute_error) AS mean_absolute_error, avg(primary_metric) AS mean_primary_metric, count(*) AS n
FROM hourly_metrics
WHERE load_segment = 'SOLAR'
GROUP BY ALL"""

FORECAST_HEALTH_SQL = "WITH " + FORECAST_ACTUAL_CTE + """,
latest_any AS (
  SELECT * FROM published
  QUALIFY row_number() OVER (PARTITION BY service_area, load_profile, load_segment, forecast_datetime
                             ORDER BY created_at DESC, run_id DESC) = 1
),
stats AS (
  SELECT service_area, load_profile, load_segment, count(*) AS n, min(predicted_lossadjustedload) AS min_pred,
    max(predicted_lossadjustedload) AS max_pred, avg(predicted_lossadjustedload) AS mean_pred
  FROM latest_any WHERE CAST(forecast_datetime AS DATE) = DATE '2025-07-01'
  GROUP BY ALL
),
series AS (
  SELECT DISTINCT service_area, loadprofile AS load_profile, segment AS load_segment
  FROM hourly WHERE loadprofile IN ('RES', 'MEDCI', 'SMLCOM')
)
SELECT s.service_area, s.load_profile, s.load_segment, coalesce(t.n, 0) AS n, t.min_pred, t.max_pred, t.mean_pred,
  CAST(coalesce(t.n, 0) = 24 AS INTEGER) AS ok
FROM series s LEFT JOIN stats t USING (service_area, load_profile, load_segment)"""

PORTFOLIO_KPIS_SQL = "WITH " + SEGMENT_SUMMARY_CTE + """,
kpis AS (
  SELECT CASE WHEN grouping(g) = 1 THEN 'ALL' ELSE g END AS group_name,
    avg(current_primary_metric) AS mean_metric, avg(success_rate_pct) AS mean_success_rate_pct,
    sum(total_volume_mwh) AS total_volume_mwh, count(*) AS n_series,
    avg(CASE WHEN current_performance_tier IN ('Excellent', 'Good') THEN 1.0 ELSE 0.0 END) AS share_good
  FROM (SELECT *, CASE WHEN load_segment = 'SOLAR' THEN 'SOLAR' ELSE 'NONSOLAR' END AS g FROM summary)
  GROUP BY ROLLUP (g)
)
SELECT *, CASE WHEN share_good >= 0.8 THEN 'Strong' WHEN share_good >= 0.6 THEN 'Mixed' ELSE 'Weak' END AS verdict
FROM kpis"""

RMSE_DRIFT_SQL = "WITH " + DAILY_PERFORMANCE_CTE + """,
recent AS (
  SELECT * FROM daily WHERE date > (SELECT max(date) FROM daily) - 30
),
drift AS (
  SELECT service_area, load_profile, load_segment, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS std_rmse,
    min(rmse) AS min_rmse, max(rmse) AS max_rmse, count(DISTINCT date) AS days
  FROM recent GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY mean_rmse DESC NULLS LAST, service_area, load_profile, load_segment)
  AS INTEGER) AS rank
FROM drift"""

MONTHLY_PERFORMANCE_TRENDS_SQL = "WITH " + HOURLY_METRICS_CTE + """,
months AS (
  SELECT service_area, load_profile, load_segment, strftime(forecast_datetime, '%Y-%m') AS year_month,
    CASE WHEN load_segment = 'SOLAR'
      THEN 100 * sum(absolute_error) / nullif(sum(abs(actual_lossadjustedload)), 0)
      ELSE avg(percentage_error) END AS monthly_primary_metric
  FROM hourly_metrics
  GROUP BY service_area, load_profile, load_segment, strftime(forecast_datetime, '%Y-%m')
),
changes AS (
  SELECT *,
    100 * (monthly_primary_metric - lag(monthly_primary_metric) OVER w)
      / lag(monthly_primary_metric) OVER w AS metric_change_pct,
    lag(year_month) OVER w AS previous_month,
    100 * (monthly_primary_metric - first_value(monthly_primary_metric) OVER w)
      / first_value(monthly_primary_metric) OVER w AS overall_change_pct,
    row_number() OVER w AS position
  FROM months
  WINDOW w AS (PARTITION BY service_area, load_profile, load_segment ORDER BY year_month)
)
SELECT service_area, load_profile, load_segment, year_month, monthly_primary_metric,
  """ + _tier_case("monthly_primary_metric") + """ AS monthly_performance_tier,
  metric_change_pct,
  CASE WHEN previous_month IS NULL THEN 'New' WHEN metric_change_pct < -5 THEN 'Improving'
       WHEN metric_change_pct > 5 THEN 'Declining' ELSE 'Stable' END AS metric_trend_direction,
  CASE WHEN position = 1 THEN 'New' WHEN overall_change_pct < -5 THEN 'Improving'
       WHEN overall_change_pct > 5 THEN 'Declining' ELSE 'Stable' END AS overall_trend_classification
FROM changes"""

PERFORMANCE_ALERTS_SQL = "WITH " + DAILY_PERFORMANCE_CTE + """,
recent AS (
  SELECT * FROM daily WHERE date > (SELECT max(date) FROM daily) - 7
),
means AS (
  SELECT service_area, load_profile, load_segment, avg(rmse) AS rmse, avg(mape) AS mape FROM recent GROUP BY ALL
)
SELECT service_area, load_profile, load_segment, 'rmse' AS metric, rmse AS value, 5000.0 AS threshold
FROM means WHERE rmse > 5000
UNION ALL
SELECT service_area, load_profile, load_segment, 'mape' AS metric, mape AS value, 15.0 AS threshold
FROM means WHERE mape > 15"""

SOLAR_PERIOD_SUMMARY_SQL = """
WITH periods AS (""" + TIME_PERIOD_PERFORMANCE_SQL + """
),
solar AS (SELECT * FROM periods WHERE load_segment = 'SOLAR'),
tier_counts AS (
  SELECT time_period, period_performance_tier AS tier, count(*) AS c
  FROM solar WHERE period_performance_tier IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT time_period, tier FROM tier_counts
  QUALIFY row_number() OVER (PARTITION BY time_period ORDER BY c DESC, tier) = 1
)
SELECT s.time_period, avg(s.wape) AS mean_wape, avg(s.success_rate_pct) AS mean_success_rate_pct,
  sum(s.total_volume_mwh) AS total_volume_mwh, any_value(t.tier) AS top_tier
FROM solar s LEFT JOIN top t USING (time_period)
GROUP BY s.time_period"""
