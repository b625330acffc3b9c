"""Reference SQL (DuckDB dialect) for the forecast-evaluation jobs, over the ``backtest_scores`` view."""

SET = "service_area, load_profile, load_segment, model_version"

SCORED_CTE = f"""
scored AS (
  SELECT DISTINCT ON ({SET}, datetime) {SET}, datetime, lossadjustedload AS y, prediction AS p, hour(datetime) AS h,
    isodow(datetime) - 1 AS dow
  FROM backtest_scores WHERE lossadjustedload IS NOT NULL AND prediction IS NOT NULL
)"""


def metric_sql(names=("rmse", "mae", "r2", "mape", "smape", "wape")) -> str:
    parts = {
        "rmse": "sqrt(avg((y - p) * (y - p))) AS rmse",
        "mae": "avg(abs(y - p)) AS mae",
        "r2": "CASE WHEN var_pop(y) <> 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2",
        "mape": "100 * avg(abs((y - p) / CASE WHEN y = 0 THEN 1e-10 ELSE y END)) AS mape",
        "smape": "100 * avg(2 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) AS smape",
        "wape": "100 * sum(abs(y - p)) / (sum(abs(y)) + 1e-8) AS wape",
        "nrmse": "CASE WHEN max(y) - min(y) > 0 THEN sqrt(avg((y - p) * (y - p))) / (max(y) - min(y)) END AS nrmse",
        "cv_rmse": "CASE WHEN avg(y) > 0 THEN 100 * sqrt(avg((y - p) * (y - p))) / avg(y) END AS cv_rmse",
    }
    return ", ".join(parts[n] for n in names)


ERROR_METRICS_SQL = f"""WITH {SCORED_CTE}
SELECT {SET}, count(*) AS n, {metric_sql(("rmse", "mae", "r2", "mape", "smape", "wape", "nrmse", "cv_rmse"))}
FROM scored GROUP BY ALL"""

SCALED_ERROR_SQL = f"""WITH {SCORED_CTE},
d AS (
  SELECT *, abs(y - lag(y, 24) OVER (PARTITION BY {SET} ORDER BY datetime)) AS naive,
    abs(y - avg(y) OVER (PARTITION BY {SET})) AS dev
  FROM scored
),
a AS (
  SELECT {SET}, avg(abs(y - p)) AS mae,
    CASE WHEN count(*) > 24 THEN avg(naive) ELSE avg(dev) END + 1e-8 AS scale
  FROM d GROUP BY ALL
)
SELECT {SET}, mae, scale, mae / scale AS mase FROM a"""

TRANSITION_WEIGHTED_ERROR_SQL = f"""WITH {SCORED_CTE},
a AS (
  SELECT {SET}, sqrt(avg((y - p) * (y - p))) AS rmse,
    coalesce(sqrt(avg(CASE WHEN abs(y) < 20000 THEN (y - p) * (y - p) END)), 0) AS rmse_low,
    count(*) FILTER (WHERE abs(y) < 20000) AS n_low
  FROM scored GROUP BY ALL
)
SELECT {SET}, rmse, rmse_low, n_low, 0.6 * rmse + 0.4 * rmse_low AS twe FROM a"""

PERIOD_BANDS_VALUES = """
bands(seg, period, s, e) AS (VALUES
  ('RES_SOLAR', 'morning_high', 6, 9), ('RES_SOLAR', 'solar_ramp_down', 9, 12), ('RES_SOLAR', 'midday_low', 10, 14),
  ('RES_SOLAR', 'duck_curve_critical', 14, 18), ('RES_SOLAR', 'evening_peak', 17, 21), ('RES_SOLAR', 'night_baseload', 21, 6),
  ('RES_NONSOLAR', 'morning_consumption', 6, 10), ('RES_NONSOLAR', 'midday_steady', 10, 14),
  ('RES_NONSOLAR', 'afternoon_build', 14, 17), ('RES_NONSOLAR', 'evening_super_peak', 17, 21),
  ('RES_NONSOLAR', 'night_baseload', 21, 6),
  ('MEDCI_SOLAR', 'business_morning', 7, 10), ('MEDCI_SOLAR', 'business_solar_peak', 10, 14),
  ('MEDCI_SOLAR', 'business_afternoon', 14, 17), ('MEDCI_SOLAR', 'business_evening', 17, 19), ('MEDCI_SOLAR', 'off_hours', 19, 7),
  ('MEDCI_NONSOLAR', 'business_hours', 8, 18), ('MEDCI_NONSOLAR', 'morning_transition', 6, 8),
  ('MEDCI_NONSOLAR', 'evening_transition', 18, 20), ('MEDCI_NONSOLAR', 'off_hours', 20, 6), ('MEDCI_NONSOLAR', 'weekend', NULL, NULL),
  ('SMLCOM_SOLAR', 'business_morning', 8, 11), ('SMLCOM_SOLAR', 'business_solar_peak', 11, 15),
  ('SMLCOM_SOLAR', 'business_afternoon', 15, 17), ('SMLCOM_SOLAR', 'business_end', 17, 18), ('SMLCOM_SOLAR', 'off_hours', 18, 8),
  ('SMLCOM_NONSOLAR', 'business_hours', 8, 17), ('SMLCOM_NONSOLAR', 'morning_transition', 7, 8),
  ('SMLCOM_NONSOLAR', 'evening_transition', 17, 19), ('SMLCOM_NONSOLAR', 'off_hours', 19, 7), ('SMLCOM_NONSOLAR', 'weekend', NULL, NULL)
)"""

PERIOD_MEMBERS_CTE = f""",
{PERIOD_BANDS_VALUES},
members AS (
  SELECT s.*, 'overall' AS period FROM scored s
  UNION ALL
  SELECT s.*, b.period FROM scored s JOIN bands b ON b.seg = s.load_profile || '_' || s.load_segment
  WHERE (b.s IS NULL AND s.dow >= 5) OR (b.s < b.e AND s.h >= b.s AND s.h < b.e) OR (b.s > b.e AND (s.h >= b.s OR s.h < b.e))
)"""

METRICS_BY_PERIOD_SQL = f"""WITH {SCORED_CTE}{PERIOD_MEMBERS_CTE}
SELECT {SET}, period, count(*) AS n, {metric_sql()}, avg(y) AS mean_y FROM members GROUP BY ALL"""

MODEL_VERSION_CHOICE_SQL = f"""WITH {SCORED_CTE}{PERIOD_MEMBERS_CTE},
weights(segs, period, w) AS (VALUES
  ('RES_SOLAR', 'duck_curve_critical', 0.35), ('RES_SOLAR', 'evening_peak', 0.25), ('RES_SOLAR', 'midday_low', 0.15),
  ('RES_SOLAR', 'solar_ramp_down', 0.1), ('RES_SOLAR', 'morning_high', 0.1), ('RES_SOLAR', 'night_baseload', 0.05),
  ('RES_NONSOLAR', 'evening_super_peak', 0.6), ('RES_NONSOLAR', 'afternoon_build', 0.2),
  ('RES_NONSOLAR', 'morning_consumption', 0.1), ('RES_NONSOLAR', 'midday_steady', 0.05), ('RES_NONSOLAR', 'night_baseload', 0.05),
  ('MEDCI_SOLAR SMLCOM_SOLAR', 'business_solar_peak', 0.3), ('MEDCI_SOLAR SMLCOM_SOLAR', 'business_afternoon', 0.3),
  ('MEDCI_SOLAR SMLCOM_SOLAR', 'business_morning', 0.2), ('MEDCI_SOLAR SMLCOM_SOLAR', 'business_evening', 0.15),
  ('MEDCI_SOLAR SMLCOM_SOLAR', 'business_end', 0.15), ('MEDCI_SOLAR SMLCOM_SOLAR', 'off_hours', 0.05),
  ('MEDCI_NONSOLAR SMLCOM_NONSOLAR', 'business_hours', 0.6), ('MEDCI_NONSOLAR SMLCOM_NONSOLAR', 'morning_transition', 0.15),
  ('MEDCI_NONSOLAR SMLCOM_NONSOLAR', 'evening_transition', 0.15), ('MEDCI_NONSOLAR SMLCOM_NONSOLAR', 'off_hours', 0.1)
),
periods AS (
  SELECT {SET}, load_profile || '_' || load_segment AS seg, period, 100 * sum(abs(y - p)) / (sum(abs(y)) + 1e-8) AS wape
  FROM members GROUP BY ALL
),
weighted AS (
  SELECT p.*, CASE WHEN seg IN (SELECT seg FROM bands) THEN w.w WHEN p.period = 'overall' THEN 1 END AS w
  FROM periods p LEFT JOIN weights w ON w.period = p.period AND list_contains(string_split(w.segs, ' '), p.seg)
),
scores AS (SELECT {SET}, sum(w * wape) / sum(w) AS score, CAST(count(w) AS INTEGER) AS bands FROM weighted GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_area, load_profile, load_segment ORDER BY score, model_version DESC) AS INTEGER) AS rank
  FROM scores
)
SELECT *, rank = 1 AS chosen FROM ranked"""

METRICS_BY_DAY_TYPE_SQL = f"""WITH {SCORED_CTE}
SELECT {SET}, CASE WHEN dow >= 5 THEN 'weekend' ELSE 'weekday' END AS day_type, count(*) AS n, {metric_sql()}
FROM scored GROUP BY ALL"""

METRICS_BY_LOAD_LEVEL_SQL = f"""WITH {SCORED_CTE},
edges AS (
  SELECT {SET}, quantile_cont(y, 0.2) AS e1, quantile_cont(y, 0.4) AS e2, quantile_cont(y, 0.6) AS e3, quantile_cont(y, 0.8) AS e4
  FROM scored GROUP BY ALL
),
members AS (
  SELECT s.*, CAST(1 + (e1 < y)::INT + (e2 < y)::INT + (e3 < y)::INT + (e4 < y)::INT AS VARCHAR) AS bin
  FROM scored s JOIN edges USING (service_area, load_profile, load_segment, model_version)
  UNION ALL
  SELECT s.*, 'transition' FROM scored s WHERE abs(y) < 20000
)
SELECT {SET}, bin, count(*) AS n, {metric_sql()}, avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y
FROM members GROUP BY ALL"""

TIME_WEIGHTED_METRICS_SQL = f"""WITH {SCORED_CTE},
lab AS (
  SELECT *, load_profile IN ('MEDCI', 'SMLCOM') AS com, dow < 5 AS wd,
    h >= 8 AND h < 18 AS bh, (h >= 7 AND h < 9) OR (h >= 17 AND h < 21) AS peak, h >= 22 OR h < 6 AS night
  FROM scored
),
members AS (
  SELECT *, 'business_critical' AS slice, CASE WHEN com THEN 0.7 ELSE 0.4 END AS w FROM lab WHERE (com AND bh AND wd) OR (NOT com AND peak)
  UNION ALL
  SELECT *, 'off_hours', 0.2 FROM lab WHERE (com AND NOT bh AND wd) OR (NOT com AND night)
  UNION ALL
  SELECT *, 'weekend', CASE WHEN com THEN 0.1 ELSE 0.4 END FROM lab WHERE (com AND NOT wd) OR (NOT com AND NOT peak AND NOT night)
),
per AS (
  SELECT {SET}, slice, any_value(w) AS w, count(*) AS n, {metric_sql(("rmse", "mape"))} FROM members GROUP BY ALL
)
SELECT {SET}, slice, n, rmse, mape FROM per
UNION ALL
SELECT {SET}, 'weighted', sum(n), sum(w * rmse) / sum(w), sum(w * mape) / sum(w) FROM per GROUP BY ALL"""

COMMERCIAL_METRICS_SQL = f"""WITH {SCORED_CTE},
com AS (SELECT *, dow < 5 AND h >= 8 AND h < 18 AS business FROM scored WHERE load_profile IN ('MEDCI', 'SMLCOM')),
p20 AS (SELECT {SET}, quantile_cont(y, 0.2) AS p20 FROM com WHERE NOT business GROUP BY ALL),
members AS (
  SELECT *, 'business' AS slice FROM com WHERE business
  UNION ALL SELECT *, 'core' FROM com WHERE dow < 5 AND h >= 10 AND h < 16
  UNION ALL SELECT *, 'morning_ramp' FROM com WHERE dow < 5 AND h >= 7 AND h < 9
  UNION ALL SELECT *, 'evening_ramp' FROM com WHERE dow < 5 AND h >= 17 AND h < 19
  UNION ALL SELECT c.*, 'low_off_hours' FROM com c JOIN p20 USING (service_area, load_profile, load_segment, model_version)
    WHERE NOT c.business AND c.y < p20.p20
)
SELECT {SET}, slice, count(*) AS n, {metric_sql()}, avg(y) AS mean_y, max(y) AS peak, max(abs(y - p)) AS max_abs_error
FROM members GROUP BY ALL"""

RAMP_ERRORS_SQL = f"""WITH {SCORED_CTE},
r AS (
  SELECT *, CASE
    WHEN load_profile IN ('MEDCI', 'SMLCOM') AND dow < 5 AND h BETWEEN 7 AND 10 THEN 'morning'
    WHEN load_profile IN ('MEDCI', 'SMLCOM') AND dow < 5 AND h BETWEEN 16 AND 19 THEN 'evening'
    WHEN load_profile NOT IN ('MEDCI', 'SMLCOM') AND h BETWEEN 14 AND 20 THEN 'afternoon_evening' END AS ramp
  FROM scored
),
ph AS (
  SELECT {SET}, ramp, h, CASE WHEN ramp = 'afternoon_evening' THEN abs(avg(y) - avg(p)) ELSE avg(abs(y - p)) END AS err
  FROM r WHERE ramp IS NOT NULL GROUP BY {SET}, ramp, h
)
SELECT {SET}, ramp, avg(err) AS mean_error, max(err) AS max_error, stddev_pop(err) AS std_error FROM ph GROUP BY ALL"""

SOLAR_METRICS_SQL = f"""WITH {SCORED_CTE},
members AS (
  SELECT *, 'duck_curve' AS slice FROM scored WHERE load_segment = 'SOLAR' AND h >= 15 AND h < 18
  UNION ALL SELECT *, 'solar_peak' FROM scored WHERE load_segment = 'SOLAR' AND h >= 11 AND h < 14
  UNION ALL SELECT *, 'afternoon_ramp' FROM scored WHERE load_segment = 'SOLAR' AND h >= 14 AND h < 18
)
SELECT {SET}, slice, count(*) AS n, {metric_sql()} FROM members GROUP BY ALL"""

DUCK_CURVE_HOURLY_METRICS_SQL = f"""WITH {SCORED_CTE}
SELECT {SET}, CAST(h AS INTEGER) AS hour, count(*) AS n, {metric_sql()} FROM scored WHERE h BETWEEN 14 AND 18 GROUP BY ALL"""

EVENING_PEAK_ACCURACY_SQL = f"""WITH {SCORED_CTE},
band AS (SELECT * FROM scored WHERE h >= 17 AND h < 21),
m AS (SELECT {SET}, count(*) AS n, {metric_sql()} FROM band GROUP BY ALL),
ay AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY {SET} ORDER BY y DESC, datetime) = 1),
ap AS (SELECT * FROM band QUALIFY row_number() OVER (PARTITION BY {SET} ORDER BY p DESC, datetime) = 1)
SELECT m.*, 100 * abs(ay.y - ay.p) / (ay.y + 1e-8) AS peak_error_pct, CAST(abs(ay.h - ap.h) AS INTEGER) AS timing_error_hours
FROM m JOIN ay USING (service_area, load_profile, load_segment, model_version)
JOIN ap USING (service_area, load_profile, load_segment, model_version)"""

MIDDAY_STABILITY_SQL = f"""WITH {SCORED_CTE}
SELECT {SET}, count(*) AS n, {metric_sql()}, stddev_samp(y) AS std_actual, stddev_samp(p) AS std_pred,
  abs(stddev_samp(y) - stddev_samp(p)) AS std_gap
FROM scored WHERE h >= 10 AND h < 14 GROUP BY ALL"""

WEIGHTED_SCORE_SQL = f"""WITH {SCORED_CTE}{PERIOD_MEMBERS_CTE},
o AS (SELECT {SET}, sqrt(avg((y - p) * (y - p))) AS rmse FROM members WHERE period = 'overall' GROUP BY ALL)
SELECT {SET}, rmse AS score, CAST(CASE WHEN rmse IS NULL THEN 0 ELSE 1 END AS INTEGER) AS n_metrics FROM o"""

HOURLY_ERROR_PROFILE_SQL = f"""WITH {SCORED_CTE},
members AS (
  SELECT *, 'hour' AS kind, CAST(h AS VARCHAR) AS label FROM scored
  UNION ALL SELECT *, 'hour_day_type', CAST(h AS VARCHAR) || '_' || CASE WHEN dow < 5 THEN 'weekday' ELSE 'weekend' END FROM scored
  UNION ALL SELECT *, 'slice', CASE WHEN dow < 5 AND h >= 8 AND h < 18 THEN 'business' WHEN dow < 5 THEN 'off_hours' ELSE 'weekend' END
  FROM scored
)
SELECT {SET}, kind, label, count(*) AS n, avg(y) AS mean_actual, avg(p) AS mean_pred, avg(abs(y - p)) AS mean_abs_error
FROM members GROUP BY ALL"""

ERROR_HEATMAP_SQL = f"""WITH {SCORED_CTE},
pe AS (SELECT *, 100 * (y - p) / CASE WHEN y = 0 THEN 1e-10 ELSE y END AS pe FROM scored)
SELECT {SET}, CAST(dow AS INTEGER) AS dow, """ + ", ".join(
    f"avg(pe) FILTER (WHERE h = {i}) AS h{i:02d}" for i in range(24)
) + " FROM pe GROUP BY ALL"

RECENT_RESIDUALS_SQL = f"""WITH {SCORED_CTE},
l AS (SELECT *, max(datetime) OVER (PARTITION BY {SET}) AS last_t FROM scored)
SELECT {SET}, datetime, y AS actual, p AS predicted, y - p AS residual FROM l WHERE datetime > last_t - INTERVAL 7 DAY"""

ENSEMBLE_BLEND_SQL = f"""WITH {SCORED_CTE},
w(model_version, w) AS (VALUES ('xgb-2025.03.2', 0.4), ('xgb-2025.05.1', 0.6))
SELECT service_area, load_profile, load_segment, datetime, max(y) AS lossadjustedload,
  sum(w.w * p) / sum(w.w) AS prediction, CAST(count(*) AS INTEGER) AS n_models
FROM scored JOIN w USING (model_version) GROUP BY ALL"""

PERFORMANCE_TIER_SQL = f"""WITH {SCORED_CTE},
m AS (SELECT {SET}, 100 * avg(abs((y - p) / CASE WHEN y = 0 THEN 1e-10 ELSE y END)) AS metric FROM scored GROUP BY ALL),
t AS (
  SELECT *, CASE WHEN metric IS NULL THEN NULL
    WHEN metric <= CASE WHEN load_segment = 'SOLAR' THEN 15 ELSE 10 END THEN 'Excellent'
    WHEN metric <= CASE WHEN load_segment = 'SOLAR' THEN 25 ELSE 20 END THEN 'Good'
    WHEN metric <= CASE WHEN load_segment = 'SOLAR' THEN 35 ELSE 30 END THEN 'Acceptable'
    ELSE 'Needs Improvement' END AS tier
  FROM m
)
SELECT *, CASE tier WHEN 'Excellent' THEN 'Deploy' WHEN 'Good' THEN 'Deploy with Monitoring'
  WHEN 'Acceptable' THEN 'Limited Deployment' WHEN 'Needs Improvement' THEN 'Do Not Deploy' END AS recommendation
FROM t"""
