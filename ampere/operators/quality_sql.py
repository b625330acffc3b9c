"""Reference SQL (DuckDB dialect) for the data-quality checks, over views named like the input tables.

They state the same results as the DataFrame jobs in an independent form and
are used by the tests to check them.
"""

from ampere.operators.clean_sql import HOURLY_SERIES_CTE, TYPED_READINGS_CTE

_OBSERVED_DAYS_CTE = HOURLY_SERIES_CTE + """,
obs AS (
  SELECT service_area, loadprofile, segment, CAST(datetime AS DATE) AS date, lossadjustedload
  FROM hourly WHERE is_filled = 0
),
data_end AS (SELECT max(date) AS last_date FROM obs)"""

INCOMPLETE_DAYS_SQL = "WITH " + _OBSERVED_DAYS_CTE + """
SELECT service_area, loadprofile, segment, date, count(*) AS n_hours
FROM obs CROSS JOIN data_end
WHERE date > last_date - 7
GROUP BY service_area, loadprofile, segment, date
HAVING count(*) < 24"""

SPIKE_DAYS_SQL = "WITH " + _OBSERVED_DAYS_CTE + """,
per_day AS (
  SELECT service_area, loadprofile, segment, date, avg(lossadjustedload) AS mean,
    stddev_samp(lossadjustedload) AS std, max(lossadjustedload) AS max
  FROM obs CROSS JOIN data_end
  WHERE date > last_date - 30
  GROUP BY service_area, loadprofile, segment, date
)
SELECT * FROM per_day WHERE max > mean + 3 * std"""

FINAL_REVISION_DELTA_SQL = "WITH " + HOURLY_SERIES_CTE + """,
pairs AS (
  SELECT f.service_area, f.loadprofile, f.lossadjustedload - i.lossadjustedload AS delta,
    i.lossadjustedload AS initial
  FROM latest f
  JOIN latest i USING (tradedate, hour, service_area, loadprofile, rategroup)
  WHERE f.submission = 'Final' AND i.submission = 'Initial'
)
SELECT service_area, loadprofile, count(*) AS n, avg(delta) AS mean_delta, avg(abs(delta)) AS mean_abs_delta,
  count(*) FILTER (WHERE abs(delta) > 0.01 * abs(initial)) / count(*) AS share_over_1pct
FROM pairs
GROUP BY service_area, loadprofile"""

SUBMISSION_ARRIVAL_LAG_SQL = "WITH " + TYPED_READINGS_CTE + """,
lags AS (
  SELECT service_area, submission,
    (epoch_us(CAST(created AS TIMESTAMP)) - epoch_us(datetime)) / 86400e6 AS lag_days
  FROM typed
)
SELECT service_area, submission, count(*) AS n, min(lag_days) AS min_lag,
  quantile_cont(lag_days, 0.5) AS median_lag, quantile_cont(lag_days, 0.95) AS p95_lag, max(lag_days) AS max_lag,
  count(*) FILTER (WHERE lag_days > CASE submission WHEN 'Initial' THEN 16 WHEN 'Final' THEN 50 END) AS late
FROM lags
GROUP BY service_area, submission"""

FORECAST_ROW_COUNTS_SQL = """
WITH per_run AS (
  SELECT service_area, load_profile, load_segment, make_date(year, month, day) AS forecast_date, run_id,
    count(DISTINCT forecast_datetime) AS hours, max(created_at) AS created
  FROM load_forecasts
  GROUP BY ALL
),
latest_run AS (
  SELECT * FROM per_run
  QUALIFY row_number() OVER (PARTITION BY service_area, load_profile, load_segment, forecast_date
                             ORDER BY created DESC, run_id DESC) = 1
),
raw AS (
  SELECT service_area, load_profile, load_segment, make_date(year, month, day) AS forecast_date,
    count(*) AS raw_rows, count(DISTINCT run_id) AS runs
  FROM load_forecasts GROUP BY ALL
),
distinct_rows AS (
  SELECT service_area, load_profile, load_segment, make_date(year, month, day) AS forecast_date, count(*) AS n
  FROM (SELECT DISTINCT * FROM load_forecasts) GROUP BY ALL
)
SELECT r.service_area, r.load_profile, r.load_segment, r.forecast_date, r.raw_rows, l.hours AS distinct_hours,
  r.runs, r.raw_rows - d.n AS duplicate_rows, 24 - l.hours AS missing_hours
FROM raw r
JOIN latest_run l USING (service_area, load_profile, load_segment, forecast_date)
JOIN distinct_rows d USING (service_area, load_profile, load_segment, forecast_date)"""

QUALITY_SCORES_SQL = "WITH " + TYPED_READINGS_CTE + """,
distinct_rows AS (
  SELECT service_area, count(*) AS n FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY service_area
)
SELECT t.service_area, count(*) AS rows,
  avg(CASE WHEN t.lossadjustedload IS NOT NULL THEN 1.0 ELSE 0.0 END) AS completeness,
  any_value(d.n) / count(*) AS uniqueness,
  count(*) FILTER (WHERE abs(t.lossadjustedload) <= 1e7) / nullif(count(t.lossadjustedload), 0) AS validity
FROM typed_all t JOIN distinct_rows d USING (service_area)
GROUP BY t.service_area"""
