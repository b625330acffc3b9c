"""Reference SQL (DuckDB dialect) for the delayed-history features, over views named like the input tables.

Each states a feature from its definition over the dense hourly series
(exact-offset self-joins and row frames) and is used by the tests to check
the window-based DataFrame operators.
"""

from ampere.operators.clean_sql import HOURLY_SERIES_CTE

_LAG_MEASURES = ["lossadjustedload", "genlal", "loadlal", "metercount", "loadmetercount", "genmetercount"]
_LAG_DAYS = [14, 21, 28, 35]


def _offset_join(alias: str, hours: int) -> str:
    return (f"LEFT JOIN hourly {alias} ON {alias}.service_area = h.service_area AND {alias}.loadprofile = h.loadprofile"
            f" AND {alias}.segment = h.segment AND {alias}.datetime = h.datetime - INTERVAL {hours} HOUR")


MEASURE_LAGS_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT h.service_area, h.loadprofile, h.segment, h.datetime,
  """ + ",\n  ".join(f"d{d}.{m} AS {m}_lag_{d}d" for m in _LAG_MEASURES for d in _LAG_DAYS) + """
FROM hourly h
""" + "\n".join(_offset_join(f"d{d}", 24 * d) for d in _LAG_DAYS)

SAME_WEEKDAY_LAGS_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT h.service_area, h.loadprofile, h.segment, h.datetime,
  """ + ",\n  ".join(f"w{w}.lossadjustedload AS load_same_dow_hour_{w}w" for w in (2, 3, 4, 5)) + """
FROM hourly h
""" + "\n".join(_offset_join(f"w{w}", 168 * w) for w in (2, 3, 4, 5))

WEEKLY_GROWTH_SQL = "WITH " + HOURLY_SERIES_CTE + """,
lags AS (
  SELECT h.service_area, h.loadprofile, h.segment, h.datetime,
    a.lossadjustedload AS l336, b.lossadjustedload AS l504, c.lossadjustedload AS l672
  FROM hourly h
  """ + "\n  ".join(_offset_join(x, n) for x, n in (("a", 336), ("b", 504), ("c", 672))) + """
)
SELECT service_area, loadprofile, segment, datetime,
  greatest(-1.0, least(1.0, CASE WHEN l336 IS NULL OR l504 IS NULL OR l504 = 0 THEN 0.0 ELSE l336 / l504 - 1 END))
    AS load_growth_w2w,
  greatest(-1.0, least(1.0, CASE WHEN l504 IS NULL OR l672 IS NULL OR l672 = 0 THEN 0.0 ELSE l504 / l672 - 1 END))
    AS load_growth_prev_w2w
FROM lags"""

DELAYED_MOVING_AVERAGE_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, datetime,
  avg(lossadjustedload) OVER (PARTITION BY service_area, loadprofile, segment ORDER BY datetime
                              ROWS BETWEEN 503 PRECEDING AND 336 PRECEDING) AS load_ma_7d,
  avg(lossadjustedload) OVER (PARTITION BY service_area, loadprofile, segment ORDER BY datetime
                              ROWS BETWEEN 671 PRECEDING AND 504 PRECEDING) AS load_ma_7d_lag_3w
FROM hourly"""

_DELAYS = [336, 360, 504, 672]

DELAYED_LAGS_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT h.service_area, h.loadprofile, h.segment, h.datetime,
  """ + ",\n  ".join(
    [f"l{n}.lossadjustedload AS lossadjustedload_lag_{n}h" for n in _DELAYS]
    + [f"CAST(l{n}.lossadjustedload < 0 AS DOUBLE) AS is_net_export_lag_{n}h" for n in _DELAYS]
    + [f"CAST(l{n}.lossadjustedload >= 0 AS DOUBLE) AS is_net_import_lag_{n}h" for n in _DELAYS]
    + [f"CASE WHEN l{n}.datetime IS NOT NULL THEN coalesce(l{n}.loadlal / nullif(l{n}.loadmetercount, 0), 0) END"
       f" AS load_per_meter_lag_{n}h" for n in (336, 504)]
    + [f"CASE WHEN l{n}.datetime IS NOT NULL THEN coalesce(l{n}.genlal / nullif(l{n}.genmetercount, 0), 0) END"
       f" AS gen_per_meter_lag_{n}h" for n in (336, 504)]
) + """
FROM hourly h
""" + "\n".join(_offset_join(f"l{n}", n) for n in _DELAYS)

PER_METER_LOAD_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, datetime,
  coalesce(loadlal / nullif(loadmetercount, 0), 0) AS load_per_meter,
  coalesce(genlal / nullif(genmetercount, 0), 0) AS gen_per_meter,
  coalesce(lossadjustedload / nullif(metercount, 0), 0) AS net_load_per_meter,
  least(abs(coalesce(genlal / nullif(loadlal, 0), 0)), 10.0) AS hourly_gen_ratio
FROM hourly"""

EXPORT_STATE_SQL = "WITH " + HOURLY_SERIES_CTE + """,
ratio AS (
  SELECT *, coalesce(-genlal / nullif(loadlal, 0), 0) AS r FROM hourly
)
SELECT service_area, loadprofile, segment, datetime,
  CAST(lossadjustedload < 0 AS INTEGER) AS is_net_export,
  CAST(lossadjustedload >= 0 AS INTEGER) AS is_net_import,
  CASE WHEN r <= 0 THEN 0 WHEN r <= 0.25 THEN 1 WHEN r <= 0.75 THEN 2 ELSE 3 END AS export_level,
  least(abs(lossadjustedload), 100000.0) AS abs_net_load
FROM ratio"""

DAILY_GEN_LOAD_RATIO_SQL = "WITH " + HOURLY_SERIES_CTE + """,
daily AS (
  SELECT service_area, loadprofile, segment, CAST(datetime AS DATE) AS date,
    least(greatest(coalesce(abs(sum(genlal)) / nullif(sum(loadlal), 0), 0), 0), 5) AS ratio
  FROM hourly
  GROUP BY service_area, loadprofile, segment, CAST(datetime AS DATE)
)
SELECT h.service_area, h.loadprofile, h.segment, h.datetime, d.ratio AS daily_gen_load_ratio
FROM hourly h
LEFT JOIN daily d ON d.service_area = h.service_area AND d.loadprofile = h.loadprofile AND d.segment = h.segment
  AND d.date = CAST(h.datetime AS DATE) - 14"""

EXPORT_PROBABILITY_SQL = "WITH " + HOURLY_SERIES_CTE + """,
flags AS (
  SELECT service_area, loadprofile, segment, datetime, CASE WHEN lossadjustedload < 0 THEN 1.0 ELSE 0.0 END AS x
  FROM hourly
),
by_hour AS (
  SELECT *, avg(x) OVER (PARTITION BY service_area, loadprofile, segment, hour(datetime) ORDER BY datetime
                         RANGE BETWEEN INTERVAL 43 DAY PRECEDING AND INTERVAL 14 DAY PRECEDING) AS p_hour
  FROM flags
)
SELECT b.service_area, b.loadprofile, b.segment, b.datetime,
  coalesce(b.p_hour, 0.5) AS historical_export_probability_by_hour,
  coalesce((coalesce(w2.x, 0) + coalesce(w3.x, 0) + coalesce(w4.x, 0) + coalesce(w5.x, 0))
    / nullif(CAST(w2.x IS NOT NULL AS INTEGER) + CAST(w3.x IS NOT NULL AS INTEGER)
             + CAST(w4.x IS NOT NULL AS INTEGER) + CAST(w5.x IS NOT NULL AS INTEGER), 0), 0.5)
    AS historical_export_probability_by_hour_dow
FROM by_hour b
""" + "\n".join(
    f"LEFT JOIN flags w{w} ON w{w}.service_area = b.service_area AND w{w}.loadprofile = b.loadprofile"
    f" AND w{w}.segment = b.segment AND w{w}.datetime = b.datetime - INTERVAL {7 * w} DAY" for w in (2, 3, 4, 5))

TRANSITION_FREQUENCY_SQL = "WITH " + HOURLY_SERIES_CTE + """,
flags AS (
  SELECT service_area, loadprofile, segment, datetime, hour(datetime) AS h,
    CASE WHEN lossadjustedload < 0 THEN 1 ELSE 0 END AS x
  FROM hourly
),
changes AS (
  SELECT *, coalesce(abs(x - lag(x) OVER (PARTITION BY service_area, loadprofile, segment, h ORDER BY datetime)), 0)
    AS change
  FROM flags
),
hour_change AS (
  SELECT service_area, loadprofile, segment, h, avg(change) AS f FROM changes GROUP BY ALL
),
marked AS (
  SELECT *, CAST(f > avg(f) OVER (PARTITION BY service_area, loadprofile, segment) AS INTEGER) AS hi FROM hour_change
)
SELECT c.service_area, c.loadprofile, c.segment, c.datetime, m.f AS historical_transition_frequency_by_hour,
  m.hi AS high_transition_probability_hour
FROM changes c JOIN marked m USING (service_area, loadprofile, segment, h)"""

SOLAR_GENERATION_RATIOS_SQL = "WITH " + HOURLY_SERIES_CTE + """,
lagged AS (
  SELECT h.service_area, h.loadprofile, h.segment, h.datetime, l.genlal AS g, l.loadlal AS lo
  FROM hourly h
  """ + _offset_join("l", 336) + """
),
ratios AS (
  SELECT *, coalesce(abs(g) / nullif(lo, 0), 0) AS glr, coalesce(lo / nullif(g, 0), 0) AS cgr,
    abs(coalesce(g / nullif(lo, 0), 0)) AS generation_ratio
  FROM lagged
),
caps AS (
  SELECT service_area, loadprofile, segment, quantile_cont(glr, 0.99) AS glr99, quantile_cont(cgr, 0.99) AS cgr99,
    count(*) AS n
  FROM ratios GROUP BY ALL
),
capped AS (
  SELECT r.*, least(r.glr, c.glr99) AS gen_load_ratio, least(r.cgr, c.cgr99) AS cons_to_gen_ratio, c.n
  FROM ratios r JOIN caps c USING (service_area, loadprofile, segment)
),
p75 AS (
  SELECT service_area, loadprofile, segment, quantile_cont(gen_load_ratio, 0.75) AS p75 FROM capped GROUP BY ALL
)
SELECT service_area, loadprofile, segment, datetime, gen_load_ratio,
  CAST(n > 3 AND gen_load_ratio > p75 AS INTEGER) AS is_high_gen_period, cons_to_gen_ratio, generation_ratio
FROM capped JOIN p75 USING (service_area, loadprofile, segment)"""

_COUNTS = ["metercount", "loadmetercount", "genmetercount"]

METER_COUNT_FEATURES_SQL = "WITH " + HOURLY_SERIES_CTE + """,
levels AS (
  SELECT service_area, loadprofile, segment, datetime,
    coalesce(genmetercount / nullif(loadmetercount, 0), 0) AS gen_meter_ratio,
    """ + ",\n    ".join(
    f"{c}, avg({c}) OVER (PARTITION BY service_area, loadprofile, segment, isodow(datetime), hour(datetime))"
    f" AS dow_{c}, avg({c}) OVER (PARTITION BY service_area, loadprofile, segment ORDER BY datetime"
    f" ROWS BETWEEN 503 PRECEDING AND 336 PRECEDING) AS {c}_ma7d" for c in _COUNTS) + """
  FROM hourly
)
SELECT service_area, loadprofile, segment, datetime, gen_meter_ratio,
  """ + ",\n  ".join(
    f"dow_{c}, {c}_ma7d, coalesce({c} / nullif({c}_ma7d, 0), 1.0) AS {c}_ratio_to_ma" for c in _COUNTS) + """
FROM levels"""

RECENCY_WEIGHTS_SQL = "WITH " + HOURLY_SERIES_CTE + """
SELECT service_area, loadprofile, segment, datetime,
  exp(0.01 * ((row_number() OVER (PARTITION BY service_area, loadprofile, segment ORDER BY datetime) - 1)
              - (count(*) OVER (PARTITION BY service_area, loadprofile, segment) - 1))) AS weight
FROM hourly"""
