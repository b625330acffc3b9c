"""Reference SQL (DuckDB dialect) for the hourly weather table, over a view named like the payload table.

It states the payload expansion in an independent form and is used by the
tests to check it.
"""

from ampere.operators.clean_sql import HOURLY_SERIES_CTE

# Hourly variables of a payload: always present, then optional.
_VARIABLES = [
    "temperature_2m", "apparent_temperature", "relativehumidity_2m", "cloudcover", "direct_radiation",
    "diffuse_radiation", "shortwave_radiation", "windspeed_10m", "is_day", "precipitation", "cloudcover_low",
    "windgusts_10m",
]

HOURLY_WEATHER_CTE = """
sized AS (
  SELECT *, greatest(""" + ", ".join(f"coalesce(len({v}), 0)" for v in _VARIABLES) + """) AS n
  FROM weather_payloads
),
elements AS (
  SELECT *, unnest(range(0, n)) AS i FROM sized
),
hours AS (
  SELECT site_id, kind, fetched_at, start_utc,
    start_utc + i * interval_seconds * INTERVAL 1 SECOND AS utc,
    timezone(timezone, CAST(start_utc + i * interval_seconds * INTERVAL 1 SECOND AS TIMESTAMPTZ)) AS datetime,
    """ + ",\n    ".join(f"{v}[i + 1] AS {v}" for v in _VARIABLES) + """
  FROM elements
),
latest_fetch AS (
  SELECT * FROM hours
  QUALIFY row_number() OVER (PARTITION BY site_id, kind, datetime, utc ORDER BY fetched_at DESC, start_utc) = 1
),
hourly_weather AS (
  SELECT site_id, kind, datetime, fetched_at, """ + ", ".join(_VARIABLES) + """
  FROM latest_fetch
  QUALIFY row_number() OVER (PARTITION BY site_id, kind, datetime ORDER BY utc) = 1
)"""

WEATHER_INGEST_SQL = "WITH " + HOURLY_WEATHER_CTE + """
SELECT * FROM hourly_weather"""

# The variables every payload carries, used by the weather features.
_CORE = _VARIABLES[:9]

WEATHER_SPLICE_SQL = "WITH " + HOURLY_WEATHER_CTE + """
SELECT site_id, datetime, kind AS source, """ + ", ".join(_CORE) + """
FROM hourly_weather
WHERE (kind = 'archive' AND datetime < TIMESTAMP '2025-07-01')
   OR (kind = 'forecast' AND datetime >= TIMESTAMP '2025-07-01')"""

WEATHER_FILL_SQL = "WITH " + HOURLY_WEATHER_CTE + """
SELECT site_id, datetime,
  """ + ",\n  ".join(
    f"coalesce({v}, last_value({v} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY datetime"
    f" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({v} IGNORE NULLS) OVER (PARTITION BY site_id"
    f" ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {v}" for v in _CORE) + """
FROM hourly_weather
WHERE kind = 'archive'"""

DAILY_TEMPERATURE_RANGE_SQL = "WITH " + HOURLY_WEATHER_CTE + """,
archive AS (SELECT * FROM hourly_weather WHERE kind = 'archive'),
days AS (
  SELECT site_id, CAST(datetime AS DATE) AS date, min(temperature_2m) AS daily_min_temp,
    max(temperature_2m) AS daily_max_temp
  FROM archive GROUP BY ALL
)
SELECT a.site_id, a.datetime, d.daily_min_temp, d.daily_max_temp, d.daily_max_temp - d.daily_min_temp AS daily_temp_range
FROM archive a JOIN days d ON d.site_id = a.site_id AND d.date = CAST(a.datetime AS DATE)"""

WEATHER_DAY_COMPLETE_SQL = "WITH " + HOURLY_WEATHER_CTE + """,
spine AS (
  SELECT site_id, TIMESTAMP '2025-07-01' + h * INTERVAL 1 HOUR AS datetime
  FROM (SELECT DISTINCT site_id FROM hourly_weather), range(0, 24) t(h)
)
SELECT s.site_id, s.datetime, """ + ", ".join(f"f.{v}" for v in _CORE) + """
FROM spine s
LEFT JOIN hourly_weather f ON f.site_id = s.site_id AND f.datetime = s.datetime AND f.kind = 'forecast'"""


def _fill(v: str, keys: str) -> str:
    return (f"coalesce({v}, last_value({v} IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY datetime"
            f" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({v} IGNORE NULLS) OVER (PARTITION BY"
            f" {keys} ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {v}")


# Series hours joined to their site's observed weather, then filled per series.
WEATHER_JOIN_CTE = HOURLY_SERIES_CTE + ", " + HOURLY_WEATHER_CTE + """,
series_weather AS (
  SELECT h.service_area, h.loadprofile, h.segment, h.datetime, s.site_id, h.lossadjustedload,
    """ + ", ".join(f"w.{v}" for v in _CORE) + """
  FROM hourly h
  LEFT JOIN service_areas s ON s.area_code = h.service_area
  LEFT JOIN hourly_weather w ON w.site_id = s.site_id AND w.datetime = h.datetime AND w.kind = 'archive'
),
filled_weather AS (
  SELECT service_area, loadprofile, segment, datetime, site_id, lossadjustedload,
    """ + ",\n    ".join(_fill(v, "service_area, loadprofile, segment") for v in _CORE) + """
  FROM series_weather
)"""

WEATHER_JOIN_SQL = "WITH " + WEATHER_JOIN_CTE + """
SELECT * FROM filled_weather"""


WEATHER_FORECAST_ACCURACY_SQL = "WITH " + HOURLY_WEATHER_CTE + """,
forecast AS (
  SELECT * FROM hours WHERE kind = 'forecast'
  QUALIFY row_number() OVER (PARTITION BY site_id, fetched_at, start_utc, datetime ORDER BY utc) = 1
),
pairs AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT f.site_id, '{v}' AS variable, f.datetime, f.fetched_at, f.{v} - o.{v} AS d FROM forecast f "
    "JOIN hourly_weather o ON o.site_id = f.site_id AND o.datetime = f.datetime AND o.kind = 'archive'" for v in _CORE) + """
)
SELECT site_id, variable, CAST(date_diff('day', CAST(fetched_at AS DATE), CAST(datetime AS DATE)) AS INTEGER) AS lead_days,
  count(*) AS n, avg(d) AS bias, avg(abs(d)) AS mae, sqrt(avg(d * d)) AS rmse
FROM pairs WHERE d IS NOT NULL AND NOT isnan(d) GROUP BY ALL"""

WEATHER_AVERAGE_FALLBACK_SQL = "WITH " + HOURLY_WEATHER_CTE + """,
means AS (
  SELECT site_id, datetime, """ + ", ".join(_CORE) + """,
    """ + ",\n    ".join(
    f"avg({v}) OVER (PARTITION BY site_id, month(datetime), hour(datetime)) AS m_{v}" for v in _CORE) + """
  FROM hourly_weather WHERE kind = 'archive'
)
SELECT site_id, datetime, """ + ", ".join(f"coalesce({v}, m_{v}) AS {v}" for v in _CORE) + """,
  CAST(""" + " + ".join(f"CAST({v} IS NULL AND m_{v} IS NOT NULL AS INTEGER)" for v in _CORE) + """ AS INTEGER)
    AS used_fallback
FROM means"""

WEATHER_DERIVED_CTE = HOURLY_WEATHER_CTE + """,
derived AS (
  SELECT site_id, datetime, temperature_2m, relativehumidity_2m, windspeed_10m,
    apparent_temperature - temperature_2m AS temperature_difference,
    CASE WHEN temperature_2m IS NOT NULL THEN greatest(18.3 - temperature_2m, 0.0) END AS heating_degree_hours,
    CASE WHEN temperature_2m IS NOT NULL THEN greatest(temperature_2m - 23.9, 0.0) END AS cooling_degree_hours,
    CASE WHEN direct_radiation IS NULL OR shortwave_radiation IS NULL THEN NULL
         WHEN shortwave_radiation > 0 THEN direct_radiation / shortwave_radiation ELSE 0.0 END
      AS direct_radiation_ratio,
    CASE WHEN direct_radiation IS NULL OR diffuse_radiation IS NULL THEN NULL
         WHEN diffuse_radiation > 0 THEN direct_radiation / diffuse_radiation ELSE 0.0 END AS radiation_ratio,
    CASE WHEN hour(datetime) BETWEEN 6 AND 9 THEN temperature_2m ELSE 0.0 END AS morning_temp,
    CASE WHEN hour(datetime) BETWEEN 17 AND 22 THEN temperature_2m ELSE 0.0 END AS evening_temp,
    CASE WHEN hour(datetime) BETWEEN 9 AND 16 THEN cloudcover / 100 ELSE 0.0 END AS solar_window_cloudcover
  FROM hourly_weather WHERE kind = 'archive'
)"""

WEATHER_DERIVED_SQL = "WITH " + WEATHER_DERIVED_CTE + """
SELECT site_id, datetime, temperature_difference, heating_degree_hours, cooling_degree_hours, direct_radiation_ratio,
  radiation_ratio, morning_temp, evening_temp, solar_window_cloudcover
FROM derived"""

WEATHER_INTERACTIONS_SQL = "WITH " + WEATHER_DERIVED_CTE + """
SELECT site_id, datetime,
  coalesce(windspeed_10m * heating_degree_hours / 10, 0.0) AS wind_heating_effect,
  coalesce(windspeed_10m * cooling_degree_hours / 10, 0.0) AS wind_cooling_effect,
  coalesce(relativehumidity_2m * cooling_degree_hours / 100, 0.0) AS humidity_cooling_impact,
  coalesce(relativehumidity_2m * CASE WHEN evening_temp IS NOT NULL THEN greatest(evening_temp - 23.9, 0.0) END / 100,
           0.0) AS evening_humidity_discomfort,
  coalesce(CASE WHEN hour(datetime) BETWEEN 9 AND 16
                THEN CASE WHEN temperature_2m IS NOT NULL THEN greatest(temperature_2m - 25, 0.0) END / 100
                ELSE 0.0 END, 0.0) AS solar_temp_impact
FROM derived"""

RADIATION_FEATURES_SQL = "WITH " + HOURLY_WEATHER_CTE + """,
staged AS (
  SELECT site_id, datetime, is_day, coalesce(shortwave_radiation, direct_radiation + diffuse_radiation) AS total,
    CASE WHEN diffuse_radiation > 0 THEN direct_radiation / diffuse_radiation ELSE 0.0 END AS ratio
  FROM hourly_weather WHERE kind = 'archive'
),
site_p99 AS (SELECT site_id, quantile_cont(ratio, 0.99) AS p99 FROM staged GROUP BY site_id),
day_max AS (
  SELECT site_id, CAST(datetime AS DATE) AS date, max(total) AS daymax FROM staged GROUP BY ALL
)
SELECT s.site_id, s.datetime, coalesce(s.total, 0.0) AS total_radiation,
  coalesce(CASE WHEN d.daymax > 0 THEN s.total / d.daymax ELSE 0.0 END, 0.0) AS solar_potential,
  coalesce(s.is_day, 0.0) AS solar_daylight,
  coalesce(CASE WHEN s.ratio < 0 THEN 0.0 WHEN s.ratio > p.p99 THEN p.p99 ELSE s.ratio END, 0.0)
    AS direct_diffuse_ratio
FROM staged s
JOIN day_max d ON d.site_id = s.site_id AND d.date = CAST(s.datetime AS DATE)
LEFT JOIN site_p99 p ON p.site_id = s.site_id"""
