"""Reference SQL (DuckDB dialect) for the drift and retraining jobs, over views named like the input tables."""

from ampere import MEASURES
from ampere.operators.evaluate_sql import SCORED_CTE, SET
from ampere.operators.report_sql import FORECAST_ACTUAL_CTE
from ampere.sources.weather_sql import WEATHER_JOIN_CTE

_WEATHER = ["temperature_2m", "apparent_temperature", "relativehumidity_2m", "cloudcover", "direct_radiation",
            "diffuse_radiation", "shortwave_radiation", "windspeed_10m", "is_day"]
_LOADS = ", ".join(f"h.{m}" for m in MEASURES)
_KEY = "service_area, loadprofile, segment"

FEATURE_DRIFT_SQL = "WITH " + WEATHER_JOIN_CTE + f""",
wide AS (
  SELECT {", ".join(f"h.{k}" for k in ("service_area", "loadprofile", "segment"))}, h.is_filled, {_LOADS}, {", ".join(f"w.{v}" for v in _WEATHER)},
    date_diff('second', h.datetime, max(h.datetime) OVER (PARTITION BY h.service_area, h.loadprofile, h.segment)) / 86400.0 AS age
  FROM hourly h JOIN filled_weather w USING ({_KEY}, datetime)
),
long AS (
  UNPIVOT (SELECT {_KEY}, CASE WHEN age <= 30 THEN 'test' ELSE 'train' END AS split,
             {", ".join(f"coalesce({c}, 'NaN'::DOUBLE) AS {c}" for c in [*MEASURES, *_WEATHER])}
           FROM wide WHERE is_filled = 0 AND (age <= 30 OR age > 90) AND age <= 1095)
  ON {", ".join([*MEASURES, *_WEATHER])} INTO NAME feature VALUE v
),
totals AS (
  SELECT {_KEY}, feature, count(*) FILTER (WHERE split = 'train' AND NOT isnan(v)) AS n_train,
    count(*) FILTER (WHERE split = 'test' AND NOT isnan(v)) AS n_recent,
    min(v) FILTER (WHERE split = 'train' AND NOT isnan(v)) AS lo, max(v) FILTER (WHERE split = 'train' AND NOT isnan(v)) AS hi
  FROM long GROUP BY ALL
),
steps AS (
  SELECT {_KEY}, feature, v, n_train, n_recent,
    count(*) FILTER (WHERE split = 'train') OVER w AS a, count(*) FILTER (WHERE split = 'test') OVER w AS b,
    split = 'test' AS recent, v < lo OR v > hi AS outside
  FROM long JOIN totals USING ({_KEY}, feature) WHERE NOT isnan(v)
  WINDOW w AS (PARTITION BY {_KEY}, feature ORDER BY v RANGE UNBOUNDED PRECEDING)
)
SELECT {_KEY}, feature, n_train, n_recent, max(abs(a / nullif(n_train, 0) - b / nullif(n_recent, 0))) AS ks,
  avg(CASE WHEN n_train = 0 THEN NULL WHEN recent THEN outside::INTEGER END) AS share_outside
FROM totals LEFT JOIN steps USING ({_KEY}, feature, n_train, n_recent) GROUP BY ALL"""

RETRAINING_REVIEW_SQL = "WITH " + FORECAST_ACTUAL_CTE + "," + SCORED_CTE.replace("scored AS", "held_rows AS") + f""",
live AS (
  SELECT {SET}, count(*) AS live_hours, sqrt(avg((actual_lossadjustedload - predicted_lossadjustedload) ** 2)) AS live_rmse
  FROM (SELECT *, max(forecast_datetime) OVER (PARTITION BY service_area, load_profile, load_segment) AS newest FROM paired)
  WHERE forecast_datetime > newest - INTERVAL 3 MONTH GROUP BY ALL
),
held AS (
  SELECT {SET}, count(*) AS holdout_hours, sqrt(avg((y - p) ** 2)) AS holdout_rmse, max(datetime) AS last_hour
  FROM held_rows GROUP BY ALL
),
sets AS (SELECT * FROM live FULL JOIN held USING ({SET}))
SELECT {SET}, coalesce(live_hours, 0) AS live_hours, coalesce(holdout_hours, 0) AS holdout_hours, live_rmse, holdout_rmse,
  live_rmse / nullif(holdout_rmse, 0) AS degradation,
  (SELECT count(DISTINCT CAST(h.datetime AS DATE)) FROM hourly h
   WHERE h.service_area = s.service_area AND h.loadprofile = s.load_profile AND h.segment = s.load_segment AND h.is_filled = 0
     AND h.datetime > coalesce(s.last_hour, TIMESTAMP '1900-01-01')) AS new_days,
  live_rmse / nullif(holdout_rmse, 0) >= 1.5 AS retrain
FROM sets s"""
