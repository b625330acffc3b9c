"""Reference SQL (DuckDB dialect) for the calendar features, over views named like the input tables.

Used by the tests to check the calendar operators against their definitions.
"""

from ampere.operators.clean_sql import HOURLY_SERIES_CTE

CYCLICAL_ENCODING_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, datetime,
  sin(2 * pi() * hour(datetime) / 24) AS hour_sin, cos(2 * pi() * hour(datetime) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(datetime) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(datetime) - 1) / 7) AS dow_cos,
  sin(2 * pi() * month(datetime) / 12) AS month_sin, cos(2 * pi() * month(datetime) / 12) AS month_cos,
  sin(2 * pi() * dayofyear(datetime) / 365.25) AS day_of_year_sin,
  cos(2 * pi() * dayofyear(datetime) / 365.25) AS day_of_year_cos
FROM hourly"""

CALENDAR_FEATURES_SQL = "WITH " + HOURLY_SERIES_CTE + """,
parts AS (
  SELECT service_area, loadprofile, segment, datetime, CAST(hour(datetime) AS INTEGER) AS h,
    CAST(isodow(datetime) - 1 AS INTEGER) AS dow
  FROM hourly
)
SELECT service_area, loadprofile, segment, datetime, h AS hour, dow,
  CAST(month(datetime) AS INTEGER) AS month, CAST(year(datetime) AS INTEGER) AS year,
  CAST(dayofyear(datetime) AS INTEGER) AS day_of_year, 24 * dow + h AS hour_of_week,
  CAST(dow >= 5 AS INTEGER) AS is_weekend,
  CAST(dow < 5 AND h >= 8 AND h < 18 AS INTEGER) AS is_business_hour,
  CAST(h >= 6 AND h < 11 AS INTEGER) AS is_morning,
  CAST(h >= 11 AND h < 18 AS INTEGER) AS is_afternoon,
  CAST(h >= 18 AND h < 22 AS INTEGER) AS is_evening,
  CAST(h >= 22 OR h < 6 AS INTEGER) AS is_night,
  CAST(day(datetime) = 1 AS INTEGER) AS is_month_start,
  CAST(day(datetime) = day(last_day(datetime)) AS INTEGER) AS is_month_end,
  CAST(dow = 0 AS INTEGER) AS is_monday, CAST(dow = 4 AS INTEGER) AS is_friday,
  CAST(dow = 5 AS INTEGER) AS is_saturday, CAST(dow = 6 AS INTEGER) AS is_sunday
FROM parts"""

# Load-shape periods of the day: flag name and inclusive first and last hour.
_LOAD_PERIODS = [
    ("is_morning_peak", 6, 9), ("is_solar_period", 9, 16), ("is_solar_window", 9, 16), ("is_evening_ramp", 14, 18),
    ("is_solar_evening_ramp", 16, 20), ("is_evening_peak", 17, 21), ("is_solar_peak", 11, 14),
    ("is_morning_rise", 6, 8), ("is_morning_transition_period", 7, 10), ("is_evening_transition_period", 16, 19),
]

LOAD_PERIOD_FLAGS_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, datetime,
  """ + ",\n  ".join(f"CAST(hour(datetime) BETWEEN {a} AND {b} AS INTEGER) AS {name}" for name, a, b in _LOAD_PERIODS) + """
FROM hourly"""

# Windows of the day: name, first hour, end hour (exclusive); the night window wraps past midnight.
_DAY_WINDOWS = [
    ("early_morning", "is_early_morning", 5, 8), ("morning_ramp", "is_morning_ramp", 8, 11),
    ("midday", "is_midday", 11, 15), ("afternoon_decline", "is_afternoon_decline", 15, 17),
    ("evening_ramp", "is_evening_ramp_refined", 17, 20),
]

PERIOD_POSITION_SQL = "WITH " + HOURLY_SERIES_CTE + """,
hours AS (SELECT service_area, loadprofile, segment, datetime, hour(datetime) AS h FROM hourly)
SELECT service_area, loadprofile, segment, datetime,
  """ + ",\n  ".join(f"CAST(h >= {a} AND h < {b} AS INTEGER) AS {flag}" for _, flag, a, b in _DAY_WINDOWS) + """,
  CAST(h >= 20 OR h < 5 AS INTEGER) AS is_night_period,
  """ + ",\n  ".join(
    f"CASE WHEN h >= {a} AND h < {b} THEN (h - {a}) / {b - a} ELSE 0.0 END AS {name}_position"
    for name, _, a, b in _DAY_WINDOWS) + """,
  CASE WHEN h >= 20 OR h < 5 THEN ((h - 20 + 24) % 24) / 9 ELSE 0.0 END AS night_period_position,
  h / 24 AS hour_of_day_position,
  CASE WHEN h >= 8 AND h < 11 THEN CAST(h - 8 AS DOUBLE) ELSE 0.0 END AS morning_ramp_hour,
  CASE WHEN h >= 17 AND h < 20 THEN CAST(h - 17 AS DOUBLE) ELSE 0.0 END AS evening_ramp_hour
FROM hours"""

HOLIDAY_FLAGS_SQL = "WITH " + HOURLY_SERIES_CTE + """,
days AS (SELECT DISTINCT holiday_date FROM holiday_dates)
SELECT service_area, loadprofile, segment, datetime,
  CAST(CAST(datetime AS DATE) IN (SELECT holiday_date FROM days) AS INTEGER) AS is_holiday,
  CAST(CAST(datetime AS DATE) + INTERVAL 1 DAY IN (SELECT CAST(holiday_date AS TIMESTAMP) FROM days) AS INTEGER)
    AS is_day_before_holiday,
  CAST(CAST(datetime AS DATE) - INTERVAL 1 DAY IN (SELECT CAST(holiday_date AS TIMESTAMP) FROM days) AS INTEGER)
    AS is_day_after_holiday
FROM hourly"""
