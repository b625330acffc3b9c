"""Reference SQL (DuckDB dialect) for the cleaning jobs, over views named like the input tables.

These state the same results as the DataFrame jobs in an independent form and
are used by the tests to check them.
"""

TYPED_READINGS_CTE = """
typed_all AS (
  SELECT reading_id, tradedate,
    CASE WHEN regexp_matches(tradetime, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') THEN CAST(substr(tradetime, 1, 2) AS INTEGER)
         WHEN regexp_matches(tradetime, '^(0?[0-9]|1[0-9]|2[0-3])$') THEN CAST(tradetime AS INTEGER) END AS hour,
    service_area, loadprofile, rategroup,
    CASE WHEN rategroup IS NULL THEN NULL
         WHEN starts_with(rategroup, 'NEM') OR starts_with(rategroup, 'SBP') THEN 'SOLAR' ELSE 'NONSOLAR' END AS segment,
    CASE WHEN isnan(lossadjustedload) THEN NULL ELSE lossadjustedload END AS lossadjustedload,
    CASE WHEN isnan(baseload) THEN NULL ELSE baseload END AS baseload,
    CASE WHEN isnan(loadlal) THEN NULL ELSE loadlal END AS loadlal,
    CASE WHEN isnan(loadbl) THEN NULL ELSE loadbl END AS loadbl,
    CASE WHEN isnan(genlal) THEN NULL ELSE genlal END AS genlal,
    CASE WHEN isnan(genbl) THEN NULL ELSE genbl END AS genbl,
    CASE WHEN isnan(TRY_CAST(metercount AS DOUBLE)) THEN NULL ELSE TRY_CAST(metercount AS DOUBLE) END AS metercount,
    CASE WHEN isnan(TRY_CAST(loadmetercount AS DOUBLE)) THEN NULL ELSE TRY_CAST(loadmetercount AS DOUBLE) END AS loadmetercount,
    CASE WHEN isnan(TRY_CAST(genmetercount AS DOUBLE)) THEN NULL ELSE TRY_CAST(genmetercount AS DOUBLE) END AS genmetercount,
    submission, created
  FROM meter_readings
),
typed AS (
  SELECT DISTINCT ON (reading_id) *, CAST(tradedate AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS datetime
  FROM typed_all
  WHERE tradedate IS NOT NULL AND hour IS NOT NULL AND service_area IS NOT NULL AND loadprofile IS NOT NULL
    AND submission IN ('Initial', 'Final')
)"""

HOURLY_SERIES_CTE = TYPED_READINGS_CTE + """,
latest AS (
  SELECT * FROM typed WHERE rategroup IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tradedate, hour, service_area, loadprofile, rategroup, submission
                             ORDER BY created DESC, reading_id DESC) = 1
),
per_hour AS (
  SELECT service_area, loadprofile, segment, tradedate, hour, submission, min(datetime) AS datetime,
    sum(lossadjustedload) AS lossadjustedload, sum(baseload) AS baseload, sum(loadlal) AS loadlal,
    sum(loadbl) AS loadbl, sum(genlal) AS genlal, sum(genbl) AS genbl, sum(metercount) AS metercount,
    sum(loadmetercount) AS loadmetercount, sum(genmetercount) AS genmetercount
  FROM latest GROUP BY ALL
),
cutoff AS (
  SELECT service_area, loadprofile, segment,
    max(CASE WHEN submission = 'Final' AND tradedate <= DATE '2025-06-30' THEN tradedate END) AS cutoff_date
  FROM per_hour GROUP BY ALL
),
stitched AS (
  SELECT p.* FROM per_hour p JOIN cutoff c USING (service_area, loadprofile, segment)
  WHERE p.tradedate <= DATE '2025-06-30' AND p.tradedate >= DATE '2025-06-30' - INTERVAL 1095 DAY
    AND ((p.submission = 'Final' AND p.tradedate <= c.cutoff_date)
      OR (p.submission = 'Initial' AND (c.cutoff_date IS NULL OR p.tradedate > c.cutoff_date)))
),
observed AS (
  SELECT service_area, loadprofile, segment, datetime,
    coalesce(sum(lossadjustedload), 0) AS lossadjustedload, coalesce(sum(baseload), 0) AS baseload,
    coalesce(sum(loadlal), 0) AS loadlal, coalesce(sum(loadbl), 0) AS loadbl,
    coalesce(sum(genlal), 0) AS genlal, coalesce(sum(genbl), 0) AS genbl,
    coalesce(sum(metercount), 0) AS metercount, coalesce(sum(loadmetercount), 0) AS loadmetercount,
    coalesce(sum(genmetercount), 0) AS genmetercount, min(submission) AS submission
  FROM stitched GROUP BY service_area, loadprofile, segment, datetime
),
bounds AS (
  SELECT service_area, loadprofile, segment, min(datetime) AS t_first, max(datetime) AS t_last
  FROM observed GROUP BY service_area, loadprofile, segment
),
spine AS (
  SELECT service_area, loadprofile, segment, unnest(generate_series(t_first, t_last, INTERVAL 1 HOUR)) AS datetime
  FROM bounds
),
joined AS (
  SELECT s.service_area, s.loadprofile, s.segment, s.datetime, o.submission,
    CASE WHEN o.datetime IS NULL THEN 1 ELSE 0 END AS is_filled,
    o.lossadjustedload, o.baseload, o.loadlal, o.loadbl, o.genlal, o.genbl, o.metercount, o.loadmetercount, o.genmetercount,
    o.datetime AS obs_t
  FROM spine s LEFT JOIN observed o USING (service_area, loadprofile, segment, datetime)
),
bracket AS (
  SELECT *,
    last_value(obs_t IGNORE NULLS) OVER w_prev AS t0,
    first_value(obs_t IGNORE NULLS) OVER w_next AS t1,
    last_value(lossadjustedload IGNORE NULLS) OVER w_prev AS a_lossadjustedload, first_value(lossadjustedload IGNORE NULLS) OVER w_next AS b_lossadjustedload,
    last_value(baseload IGNORE NULLS) OVER w_prev AS a_baseload, first_value(baseload IGNORE NULLS) OVER w_next AS b_baseload,
    last_value(loadlal IGNORE NULLS) OVER w_prev AS a_loadlal, first_value(loadlal IGNORE NULLS) OVER w_next AS b_loadlal,
    last_value(loadbl IGNORE NULLS) OVER w_prev AS a_loadbl, first_value(loadbl IGNORE NULLS) OVER w_next AS b_loadbl,
    last_value(genlal IGNORE NULLS) OVER w_prev AS a_genlal, first_value(genlal IGNORE NULLS) OVER w_next AS b_genlal,
    last_value(genbl IGNORE NULLS) OVER w_prev AS a_genbl, first_value(genbl IGNORE NULLS) OVER w_next AS b_genbl,
    last_value(metercount IGNORE NULLS) OVER w_prev AS a_metercount, first_value(metercount IGNORE NULLS) OVER w_next AS b_metercount,
    last_value(loadmetercount IGNORE NULLS) OVER w_prev AS a_loadmetercount, first_value(loadmetercount IGNORE NULLS) OVER w_next AS b_loadmetercount,
    last_value(genmetercount IGNORE NULLS) OVER w_prev AS a_genmetercount, first_value(genmetercount IGNORE NULLS) OVER w_next AS b_genmetercount
  FROM joined
  WINDOW w_prev AS (PARTITION BY service_area, loadprofile, segment ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY service_area, loadprofile, segment ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
hourly AS (
  SELECT service_area, loadprofile, segment, datetime,
    CASE WHEN is_filled = 0 THEN lossadjustedload ELSE a_lossadjustedload + (b_lossadjustedload - a_lossadjustedload) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS lossadjustedload,
    CASE WHEN is_filled = 0 THEN baseload ELSE a_baseload + (b_baseload - a_baseload) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS baseload,
    CASE WHEN is_filled = 0 THEN loadlal ELSE a_loadlal + (b_loadlal - a_loadlal) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS loadlal,
    CASE WHEN is_filled = 0 THEN loadbl ELSE a_loadbl + (b_loadbl - a_loadbl) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS loadbl,
    CASE WHEN is_filled = 0 THEN genlal ELSE a_genlal + (b_genlal - a_genlal) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS genlal,
    CASE WHEN is_filled = 0 THEN genbl ELSE a_genbl + (b_genbl - a_genbl) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS genbl,
    CASE WHEN is_filled = 0 THEN metercount ELSE a_metercount + (b_metercount - a_metercount) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS metercount,
    CASE WHEN is_filled = 0 THEN loadmetercount ELSE a_loadmetercount + (b_loadmetercount - a_loadmetercount) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS loadmetercount,
    CASE WHEN is_filled = 0 THEN genmetercount ELSE a_genmetercount + (b_genmetercount - a_genmetercount) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS genmetercount,
    submission, is_filled
  FROM bracket
)"""

HOURLY_SERIES_BUILD_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, datetime, lossadjustedload, baseload, loadlal, loadbl, genlal, genbl,
  metercount, loadmetercount, genmetercount, submission, is_filled
FROM hourly"""

DUCK_CURVE_PROFILE_SQL = "WITH " + HOURLY_SERIES_CTE + """,
by_hour AS (
  SELECT service_area, loadprofile, segment, hour(datetime) AS h, avg(lossadjustedload) AS v FROM hourly GROUP BY ALL
),
mp AS (SELECT * FROM by_hour WHERE h BETWEEN 6 AND 9
       QUALIFY row_number() OVER (PARTITION BY service_area, loadprofile, segment ORDER BY v DESC, h) = 1),
tr AS (SELECT * FROM by_hour WHERE h BETWEEN 9 AND 16
       QUALIFY row_number() OVER (PARTITION BY service_area, loadprofile, segment ORDER BY v, h) = 1),
ep AS (SELECT * FROM by_hour WHERE h BETWEEN 17 AND 21
       QUALIFY row_number() OVER (PARTITION BY service_area, loadprofile, segment ORDER BY v DESC, h) = 1),
series AS (SELECT DISTINCT service_area, loadprofile, segment FROM by_hour)
SELECT s.service_area, s.loadprofile, s.segment,
  mp.v AS morning_peak, CAST(mp.h AS INTEGER) AS morning_peak_hour,
  tr.v AS trough, CAST(tr.h AS INTEGER) AS trough_hour,
  ep.v AS evening_peak, CAST(ep.h AS INTEGER) AS evening_peak_hour,
  CASE WHEN abs(tr.v) > 1e-10 THEN ep.v / tr.v END AS duck_ratio,
  ep.v - tr.v AS ramp
FROM series s
LEFT JOIN mp USING (service_area, loadprofile, segment)
LEFT JOIN tr USING (service_area, loadprofile, segment)
LEFT JOIN ep USING (service_area, loadprofile, segment)"""

METER_THRESHOLD_CTE = """,
rows AS (SELECT * FROM typed WHERE rategroup IS NOT NULL),
daily AS (
  SELECT service_area, loadprofile, segment, tradedate, avg(metercount) AS daily_mean FROM rows GROUP BY ALL
),
changes AS (
  SELECT *, daily_mean - lag(daily_mean) OVER (PARTITION BY service_area, loadprofile, segment ORDER BY tradedate) AS change
  FROM daily
),
lim AS (
  SELECT *, avg(change) OVER (PARTITION BY service_area, loadprofile, segment)
          + stddev_samp(change) OVER (PARTITION BY service_area, loadprofile, segment) AS lim
  FROM changes
),
jump AS (
  SELECT service_area, loadprofile, segment, tradedate AS jump_date, daily_mean FROM lim WHERE change > lim
  QUALIFY row_number() OVER (PARTITION BY service_area, loadprofile, segment ORDER BY change DESC, tradedate) = 1
),
pct AS (
  SELECT service_area, loadprofile, segment, quantile_cont(metercount, 0.25) AS p25, quantile_cont(metercount, 0.5) AS p50
  FROM rows GROUP BY ALL
)"""

METER_THRESHOLD_SQL = "WITH " + TYPED_READINGS_CTE + METER_THRESHOLD_CTE + """
SELECT p.service_area, p.loadprofile, p.segment, p.p25, p.p50, j.jump_date,
  round_even(coalesce(j.daily_mean, p.p25), -2) AS threshold
FROM pct p LEFT JOIN jump j USING (service_area, loadprofile, segment)"""

DATA_COVERAGE_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, min(CAST(datetime AS DATE)) AS first_date, max(CAST(datetime AS DATE)) AS last_date,
  count(*) AS n_hours, count(DISTINCT CAST(datetime AS DATE)) AS n_days,
  100.0 * count(DISTINCT CAST(datetime AS DATE)) / (max(CAST(datetime AS DATE)) - min(CAST(datetime AS DATE)) + 1) AS coverage_pct
FROM hourly WHERE is_filled = 0 GROUP BY ALL"""

IQR_OUTLIER_CAP_SQL = "WITH " + HOURLY_SERIES_CTE + """,
q AS (
  SELECT service_area, loadprofile, segment, quantile_cont(lossadjustedload, 0.25) AS q1, quantile_cont(lossadjustedload, 0.75) AS q3
  FROM hourly GROUP BY ALL
),
o AS (
  SELECT h.service_area, h.loadprofile, h.segment,
    count(*) FILTER (WHERE h.lossadjustedload < q1 - 1.5 * (q3 - q1) OR h.lossadjustedload > q3 + 1.5 * (q3 - q1)) AS outliers_15
  FROM hourly h JOIN q USING (service_area, loadprofile, segment) GROUP BY ALL
)
SELECT h.service_area, h.loadprofile, h.segment, h.datetime, h.lossadjustedload, q.q1, q.q3, o.outliers_15,
  least(greatest(h.lossadjustedload, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) AS capped
FROM hourly h JOIN q USING (service_area, loadprofile, segment) JOIN o USING (service_area, loadprofile, segment)"""

HISTORY_WINDOW_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, datetime, lossadjustedload FROM hourly
WHERE datetime >= TIMESTAMP '2025-06-30 23:00:00' - INTERVAL 1095 DAY AND datetime <= TIMESTAMP '2025-06-30 23:00:00'"""

TIME_SPLIT_SQL = "WITH " + HOURLY_SERIES_CTE + """,
e AS (SELECT *, max(datetime) OVER (PARTITION BY service_area, loadprofile, segment) AS end_t FROM hourly),
s AS (
  SELECT *, CASE
    WHEN datetime >= end_t - INTERVAL 30 DAY AND datetime <= end_t THEN 'test'
    WHEN datetime >= end_t - INTERVAL 90 DAY AND datetime < end_t - INTERVAL 30 DAY THEN 'validation'
    WHEN datetime >= end_t - INTERVAL 1095 DAY AND datetime < end_t - INTERVAL 90 DAY THEN 'train' END AS split
  FROM e
)
SELECT service_area, loadprofile, segment, datetime, lossadjustedload, split FROM s
WHERE split IS NOT NULL AND lossadjustedload IS NOT NULL"""

RATE_GROUP_FANOUT_SQL = "WITH " + TYPED_READINGS_CTE + """,
mapping(group_name, rategroup) AS (VALUES ('solar', 'NEM1'), ('solar', 'NEM2'), ('solar', 'SBP1'), ('solar', 'SBP2'),
  ('time_of_use', 'TOU-A'), ('time_of_use', 'TOU-B'), ('time_of_use', 'AL-TOU'))
SELECT m.group_name, t.reading_id, t.datetime, t.service_area, t.loadprofile, t.rategroup, t.submission, t.lossadjustedload
FROM typed t JOIN mapping m ON t.rategroup = m.rategroup
UNION ALL
SELECT 'all', reading_id, datetime, service_area, loadprofile, rategroup, submission, lossadjustedload FROM typed"""

METER_SCAN_SQL = "WITH " + TYPED_READINGS_CTE + """
SELECT reading_id, datetime, tradedate, hour, service_area, loadprofile, rategroup, segment, lossadjustedload, baseload,
  loadlal, loadbl, genlal, genbl, metercount, loadmetercount, genmetercount, submission, created
FROM typed WHERE loadprofile = 'RES' AND submission = 'Final' AND tradedate BETWEEN DATE '2024-07-01' AND DATE '2025-02-28'"""

METER_FLOOR_FILTER_SQL = "WITH " + TYPED_READINGS_CTE + METER_THRESHOLD_CTE + """,
thr AS (
  SELECT p.service_area, p.loadprofile, p.segment, round_even(coalesce(j.daily_mean, p.p25), -2) AS threshold
  FROM pct p LEFT JOIN jump j USING (service_area, loadprofile, segment)
),
floors AS (
  SELECT t.*, coalesce(CAST(a.meter_floor AS DOUBLE), thr.threshold, 1000.0) AS floor
  FROM typed t
  LEFT JOIN service_areas a ON a.area_code = t.service_area
  LEFT JOIN thr ON thr.service_area = t.service_area AND thr.loadprofile = t.loadprofile AND thr.segment = t.segment
)
SELECT reading_id, datetime, service_area, loadprofile, rategroup, metercount, submission, created, floor
FROM floors WHERE loadprofile <> 'RES' OR metercount >= floor"""

NET_LOAD_CROSSINGS_SQL = "WITH " + HOURLY_SERIES_CTE + """,
staged AS (
  SELECT service_area, loadprofile, segment, datetime, lossadjustedload AS y, is_filled,
    lag(datetime) OVER w AS t1, lag(lossadjustedload) OVER w AS y1, lag(is_filled) OVER w AS f1,
    lag(datetime, 2) OVER w AS t2, lag(lossadjustedload, 2) OVER w AS y2,
    lead(datetime) OVER w AS tn, lead(lossadjustedload) OVER w AS yn
  FROM hourly
  WINDOW w AS (PARTITION BY service_area, loadprofile, segment ORDER BY datetime)
)
SELECT service_area, loadprofile, segment, CAST(datetime AS DATE) AS tradedate,
  CAST(hour(datetime) AS INTEGER) AS hour,
  CASE WHEN y < 0 THEN 'to_export' ELSE 'to_import' END AS direction,
  y1 AS load_before, y AS load_after, y - y1 AS ramp_rate,
  CASE WHEN t2 = datetime - INTERVAL 2 HOUR AND tn = datetime + INTERVAL 1 HOUR THEN (yn - y2) / 3 END AS ramp_3h,
  CAST(greatest(is_filled, f1) AS INTEGER) AS is_filled
FROM staged
WHERE t1 = datetime - INTERVAL 1 HOUR AND ((y < 0) <> (y1 < 0))"""

LIMITED_FILL_SQL = "WITH " + HOURLY_SERIES_CTE + """,
masked AS (
  SELECT service_area, loadprofile, segment, datetime,
    CASE WHEN is_filled = 1 THEN NULL ELSE lossadjustedload END AS y
  FROM hourly
),
carried AS (
  SELECT *, coalesce(y, last_value(y IGNORE NULLS) OVER (PARTITION BY service_area, loadprofile, segment
                                                          ORDER BY datetime ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS c
  FROM masked
),
known AS (
  SELECT *,
    last_value(CASE WHEN c IS NOT NULL THEN datetime END IGNORE NULLS) OVER w_prev AS t0,
    last_value(c IGNORE NULLS) OVER w_prev AS a,
    first_value(CASE WHEN c IS NOT NULL THEN datetime END IGNORE NULLS) OVER w_next AS t1,
    first_value(c IGNORE NULLS) OVER w_next AS b
  FROM carried
  WINDOW w_prev AS (PARTITION BY service_area, loadprofile, segment ORDER BY datetime
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY service_area, loadprofile, segment ORDER BY datetime
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT service_area, loadprofile, segment, datetime,
  CASE WHEN c IS NOT NULL THEN c WHEN a IS NULL THEN b WHEN b IS NULL THEN a
       ELSE a + (b - a) * (epoch(datetime - t0) / epoch(t1 - t0)) END AS lossadjustedload
FROM known"""
