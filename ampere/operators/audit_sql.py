"""Reference SQL (DuckDB dialect) for the audit jobs, over views named like the input tables."""

from ampere.operators.clean_sql import HOURLY_SERIES_CTE, TYPED_READINGS_CTE

# A reading is best from its arrival on unless a better one had arrived by then.
READING_HISTORY_SQL = "WITH " + TYPED_READINGS_CTE + """,
best AS (
  SELECT * FROM typed t WHERE NOT EXISTS (
    SELECT 1 FROM typed o
    WHERE o.tradedate = t.tradedate AND o.hour = t.hour AND o.service_area = t.service_area AND o.loadprofile = t.loadprofile
      AND o.rategroup IS NOT DISTINCT FROM t.rategroup AND o.created <= t.created
      AND (o.submission = 'Final' AND t.submission = 'Initial'
        OR o.submission = t.submission AND o.created = t.created AND o.reading_id > t.reading_id))
)
SELECT tradedate, hour, service_area, loadprofile, rategroup, CAST(row_number() OVER slot AS INTEGER) AS version,
  created AS valid_from, lead(created) OVER slot AS valid_to, submission, reading_id,
  lossadjustedload, baseload, loadlal, loadbl, genlal, genbl, metercount, loadmetercount, genmetercount
FROM best
WINDOW slot AS (PARTITION BY tradedate, hour, service_area, loadprofile, rategroup ORDER BY created)"""

MISSING_FINALS_SQL = "WITH " + HOURLY_SERIES_CTE + """,
lost AS (
  SELECT i.* FROM latest i JOIN cutoff c USING (service_area, loadprofile, segment)
  WHERE i.submission = 'Initial' AND i.tradedate <= c.cutoff_date AND i.tradedate >= DATE '2025-06-30' - INTERVAL 1095 DAY
    AND NOT EXISTS (
      SELECT 1 FROM latest f
      WHERE f.submission = 'Final' AND f.tradedate = i.tradedate AND f.hour = i.hour AND f.service_area = i.service_area
        AND f.loadprofile = i.loadprofile AND f.rategroup = i.rategroup)
)
SELECT l.service_area, l.loadprofile, l.segment, l.tradedate, count(*) AS lost_readings,
  CAST(count(DISTINCT l.hour) AS INTEGER) AS lost_hours,
  CAST(count(DISTINCT CASE WHEN p.hour IS NULL THEN l.hour END) AS INTEGER) AS empty_hours,
  sum(coalesce(l.lossadjustedload, 0)) AS lost_load,
  CAST(DATE '2025-07-14' - l.tradedate - 48 AS INTEGER) AS overdue_days
FROM lost l LEFT JOIN (SELECT * FROM per_hour WHERE submission = 'Final') p
  USING (service_area, loadprofile, segment, tradedate, hour)
GROUP BY ALL"""

COINCIDENT_PEAKS_SQL = "WITH " + HOURLY_SERIES_CTE + """,
own AS (
  SELECT a.timezone, CAST(date_trunc('month', h.datetime) AS DATE) AS month, h.*
  FROM hourly h JOIN service_areas a ON a.area_code = h.service_area
),
peak AS (
  SELECT timezone, month, datetime, sum(lossadjustedload) AS total_load FROM own GROUP BY timezone, month, datetime HAVING min(is_filled) = 0
  QUALIFY row_number() OVER (PARTITION BY timezone, month ORDER BY sum(lossadjustedload) DESC, datetime) = 1
),
tops AS (SELECT service_area, loadprofile, segment, month, max(lossadjustedload) AS own_peak FROM own GROUP BY ALL)
SELECT o.timezone, o.month, o.service_area, o.loadprofile, o.segment, p.datetime AS peak_datetime, p.total_load,
  o.lossadjustedload AS coincident_load, CASE WHEN p.total_load > 0 THEN o.lossadjustedload / p.total_load END AS share,
  t.own_peak, CASE WHEN t.own_peak > 0 THEN o.lossadjustedload / t.own_peak END AS coincidence_factor
FROM own o JOIN peak p USING (timezone, month, datetime) JOIN tops t USING (service_area, loadprofile, segment, month)"""
