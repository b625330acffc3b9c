"""Forecast evaluation over any table of scored hours ``(set keys, datetime, y, p)``.

A scored set is one series under one model version. Each metric family is
one aggregation: slice memberships are exploded from fixed rule tables (no
join), so a row is read once however many slices it falls in. Scored sets
hold one row per hour, so per-set percentiles are bounded by the set's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere import FORECAST_KEYS, SET_KEYS
from ampere.functions import rules
from ampere.functions.expr import in_band, weekday
from ampere.functions.metrics import CORE, metric_aggs, rmse

ALL_METRICS = (*CORE, "nrmse", "cv_rmse")


def scored_sets(scores: DataFrame, actual: str = "lossadjustedload", pred: str = "prediction",
                keys=SET_KEYS) -> DataFrame:
    """Scored hours with ``y``, ``p`` and ``h``; repeated rows count once, rows missing y or p are dropped."""
    dedup = scores.dropDuplicates([*keys, "datetime"])
    return dedup.where(F.col(actual).isNotNull() & F.col(pred).isNotNull()).select(
        *keys, "datetime", F.col(actual).alias("y"), F.col(pred).alias("p"), F.hour("datetime").alias("h")
    )


def error_metrics(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    return scored.groupBy(*keys).agg(*metric_aggs(names=ALL_METRICS))


def scaled_error(scored: DataFrame, keys=SET_KEYS, seasonality: int = 24) -> DataFrame:
    """MASE: MAE over the mean absolute ``seasonality``-row difference (+1e-8), or the mean absolute deviation."""
    w = Window.partitionBy(*keys).orderBy("datetime")
    staged = scored.withColumn("_d", F.abs(F.col("y") - F.lag("y", seasonality).over(w)))
    staged = staged.withColumn("_mean_y", F.avg("y").over(Window.partitionBy(*keys)))
    agg = staged.groupBy(*keys).agg(
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("_d").alias("_naive"),
        F.avg(F.abs(F.col("y") - F.col("_mean_y"))).alias("_mad"),
    )
    scale = F.when(F.col("_n") > seasonality, F.col("_naive")).otherwise(F.col("_mad")) + 1e-8
    return agg.select(*keys, "mae", scale.alias("scale")).withColumn("mase", F.col("mae") / F.col("scale"))


def transition_weighted_error(scored: DataFrame, threshold: float = rules.TRANSITION_THRESHOLD, keys=SET_KEYS) -> DataFrame:
    low = F.abs(F.col("y")) < threshold
    e = F.col("y") - F.col("p")
    agg = scored.groupBy(*keys).agg(
        rmse(F.col("y"), F.col("p")).alias("rmse"),
        F.sqrt(F.avg(F.when(low, e * e))).alias("_low"),
        F.count_if(low).alias("n_low"),
    )
    agg = agg.withColumn("rmse_low", F.coalesce(F.col("_low"), F.lit(0.0)))
    return agg.select(*keys, "rmse", "rmse_low", "n_low", (0.6 * F.col("rmse") + 0.4 * F.col("rmse_low")).alias("twe"))


def _explode_slices(scored: DataFrame, labels: list[tuple[str | F.Column, F.Column]], col: str = "slice") -> DataFrame:
    """One row per scored hour and slice it belongs to."""
    arr = F.array(*[F.when(cond, F.lit(name) if isinstance(name, str) else name) for name, cond in labels])
    return scored.withColumn(col, F.explode(F.filter(arr, lambda x: x.isNotNull())))


def period_memberships(bands: dict = rules.PERIOD_BANDS) -> list[tuple[str, F.Column]]:
    seg = F.concat_ws("_", F.col("load_profile"), F.col("load_segment"))
    h = F.col("h")
    out = [("overall", F.lit(True))]
    for segment, entries in bands.items():
        for name, start, end, _ in entries:
            cond = weekday("datetime") >= 5 if start is None else in_band(h, start, end)
            out.append((name, (seg == segment) & cond))
    return out


def metrics_by_period(scored: DataFrame, bands: dict = rules.PERIOD_BANDS, keys=SET_KEYS) -> DataFrame:
    exploded = _explode_slices(scored, period_memberships(bands), "period")
    return exploded.groupBy(*keys, "period").agg(*metric_aggs(), F.avg("y").alias("mean_y"))


def metrics_by_day_type(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    day_type = F.when(weekday("datetime") >= 5, "weekend").otherwise("weekday")
    return scored.withColumn("day_type", day_type).groupBy(*keys, "day_type").agg(*metric_aggs())


def metrics_by_load_level(scored: DataFrame, n_bins: int = 5, threshold: float = rules.TRANSITION_THRESHOLD,
                          keys=SET_KEYS) -> DataFrame:
    """Quantile bins of y (right-closed, equal values share a bin) plus an overlapping near-zero bin."""
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = scored.groupBy(*keys).agg(F.percentile("y", probs).alias("_edges"))
    j = scored.join(edges, list(keys))
    bin_no = (F.size(F.filter("_edges", lambda e: e < F.col("y"))) + 1).cast("string")
    exploded = _explode_slices(
        j, [(bin_no, F.lit(True)), ("transition", F.abs(F.col("y")) < threshold)], "bin"
    )
    return exploded.groupBy(*keys, "bin").agg(
        *metric_aggs(), F.avg("y").alias("mean_y"), F.min("y").alias("min_y"), F.max("y").alias("max_y")
    )


def time_weighted_slices() -> tuple[list[tuple[str, F.Column]], F.Column]:
    """Slice memberships and weights: commercial by business hours, residential by peak and night."""
    h = F.col("h")
    wd = weekday("datetime") < 5
    commercial = F.col("load_profile").isin(*rules.COMMERCIAL_PROFILES)
    business = (h >= 8) & (h < 18)
    peak = ((h >= 7) & (h < 9)) | ((h >= 17) & (h < 21))
    night = (h >= 22) | (h < 6)
    labels = [
        ("business_critical", F.when(commercial, business & wd).otherwise(peak)),
        ("off_hours", F.when(commercial, ~business & wd).otherwise(night)),
        ("weekend", F.when(commercial, ~wd).otherwise(~peak & ~night)),
    ]
    weight = (
        F.when(commercial & (F.col("slice") == "business_critical"), 0.7)
        .when(commercial & (F.col("slice") == "off_hours"), 0.2)
        .when(commercial, 0.1)
        .when(F.col("slice") == "off_hours", 0.2)
        .otherwise(0.4)
    )
    return labels, weight


def time_weighted_metrics(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    labels, weight = time_weighted_slices()
    exploded = _explode_slices(scored, labels, "slice")
    per = exploded.groupBy(*keys, "slice").agg(*metric_aggs(names=("rmse", "mape"))).withColumn("_w", weight)
    weighted = per.groupBy(*keys).agg(
        F.lit("weighted").alias("slice"),
        F.sum("n").alias("n"),
        (F.sum(F.col("_w") * F.col("rmse")) / F.sum("_w")).alias("rmse"),
        (F.sum(F.col("_w") * F.col("mape")) / F.sum("_w")).alias("mape"),
    )
    return per.drop("_w").unionByName(weighted)


def commercial_metrics(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    """Business, core, ramp and low-load off-hour accuracy of commercial sets."""
    com = scored.where(F.col("load_profile").isin(*rules.COMMERCIAL_PROFILES))
    h = F.col("h")
    wd = weekday("datetime") < 5
    business = wd & (h >= 8) & (h < 18)
    p20 = com.where(~business).groupBy(*keys).agg(F.percentile("y", 0.2).alias("_p20"))
    j = com.join(p20, list(keys), "left")
    labels = [
        ("business", business),
        ("core", wd & (h >= 10) & (h < 16)),
        ("morning_ramp", wd & (h >= 7) & (h < 9)),
        ("evening_ramp", wd & (h >= 17) & (h < 19)),
        ("low_off_hours", ~business & (F.col("y") < F.col("_p20"))),
    ]
    exploded = _explode_slices(j, labels, "slice")
    return exploded.groupBy(*keys, "slice").agg(
        *metric_aggs(), F.avg("y").alias("mean_y"), F.max("y").alias("peak"),
        F.max(F.abs(F.col("y") - F.col("p"))).alias("max_abs_error"),
    )


def ramp_errors(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    """Per-hour errors through the ramps, summarised by mean, max and population std."""
    h = F.col("h")
    commercial = F.col("load_profile").isin(*rules.COMMERCIAL_PROFILES)
    wd = weekday("datetime") < 5
    ramp = (
        F.when(commercial & wd & h.between(7, 10), "morning")
        .when(commercial & wd & h.between(16, 19), "evening")
        .when(~commercial & h.between(14, 20), "afternoon_evening")
    )
    staged = scored.withColumn("ramp", ramp).where(F.col("ramp").isNotNull())
    per_hour = staged.groupBy(*keys, "ramp", "h").agg(
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("_mae"),
        F.abs(F.avg("y") - F.avg("p")).alias("_gap"),
    )
    err = F.when(F.col("ramp") == "afternoon_evening", F.col("_gap")).otherwise(F.col("_mae"))
    return per_hour.withColumn("_err", err).groupBy(*keys, "ramp").agg(
        F.avg("_err").alias("mean_error"), F.max("_err").alias("max_error"), F.stddev_pop("_err").alias("std_error")
    )


def solar_metrics(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    h = F.col("h")
    labels = [
        ("duck_curve", (h >= 15) & (h < 18)),
        ("solar_peak", (h >= 11) & (h < 14)),
        ("afternoon_ramp", (h >= 14) & (h < 18)),
    ]
    solar = scored.where(F.col("load_segment") == "SOLAR")
    return _explode_slices(solar, labels, "slice").groupBy(*keys, "slice").agg(*metric_aggs())


def duck_curve_hourly_metrics(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    out = scored.where(F.col("h").between(14, 18)).groupBy(*keys, F.col("h").cast("int").alias("hour"))
    return out.agg(*metric_aggs())


def evening_peak_accuracy(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    """Accuracy in [17,21), the error at the highest actual, and the hour gap between actual and predicted peaks."""
    band = scored.where((F.col("h") >= 17) & (F.col("h") < 21))
    order_time = F.unix_micros(F.col("datetime").cast("timestamp"))
    agg = band.groupBy(*keys).agg(
        *metric_aggs(),
        F.max_by(F.struct("y", "p", "h"), F.struct(F.col("y"), -order_time)).alias("_ay"),
        F.max_by(F.col("h"), F.struct(F.col("p"), -order_time)).alias("_ph"),
    )
    return agg.select(
        *keys, "n", *CORE,
        (100 * F.abs(F.col("_ay.y") - F.col("_ay.p")) / (F.col("_ay.y") + 1e-8)).alias("peak_error_pct"),
        F.abs(F.col("_ay.h") - F.col("_ph")).cast("int").alias("timing_error_hours"),
    )


def midday_stability(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    band = scored.where((F.col("h") >= 10) & (F.col("h") < 14))
    agg = band.groupBy(*keys).agg(
        *metric_aggs(), F.stddev_samp("y").alias("std_actual"), F.stddev_samp("p").alias("std_pred")
    )
    return agg.withColumn("std_gap", F.abs(F.col("std_actual") - F.col("std_pred")))


DEFAULT_SCORE_WEIGHTS = {("overall", "rmse"): 1.0}


def weighted_score(by_period: DataFrame, weights: dict = DEFAULT_SCORE_WEIGHTS, keys=SET_KEYS) -> DataFrame:
    """Weighted mean of (period, metric) values, r2 taken as 1 - value; lower is better; no match gives null."""
    spark = by_period.sparkSession
    metric_cols = [c for c in CORE if c in by_period.columns]
    long = by_period.unpivot([*keys, "period"], metric_cols, "metric", "value")
    wt = spark.createDataFrame([(p, m, float(w)) for (p, m), w in weights.items()], "period string, metric string, w double")
    j = long.join(F.broadcast(wt), ["period", "metric"]).where(F.col("value").isNotNull())
    v = F.when(F.col("metric").startswith("r2"), 1 - F.col("value")).otherwise(F.col("value"))
    scored = j.groupBy(*keys).agg(
        (F.sum(F.col("w") * v) / F.sum("w")).alias("score"), F.count(F.lit(1)).cast("int").alias("n_metrics")
    )
    sets = by_period.select(*keys).distinct()
    return sets.join(scored, list(keys), "left").withColumn("n_metrics", F.coalesce("n_metrics", F.lit(0)))


def model_version_choice(by_period: DataFrame) -> DataFrame:
    """The version with the lowest WAPE, weighted over the segment's own business periods, per series.

    Versions may cover different weeks, which a relative error allows for. Segments without periods of their own use
    their overall error. Equal scores go to the greater version name.
    """
    seg = F.concat_ws("_", F.col("load_profile"), F.col("load_segment"))
    weight = F.when(~seg.isin(*rules.PERIOD_BANDS) & (F.col("period") == "overall"), 1.0)
    for segment in rules.PERIOD_BANDS:
        for period, w in rules.period_weights(segment).items():
            weight = weight.when((seg == segment) & (F.col("period") == period), w)
    present = by_period.withColumn("_w", F.when(F.col("wape").isNotNull(), weight))
    scores = present.groupBy(*SET_KEYS).agg(
        F.try_divide(F.sum(F.col("_w") * F.col("wape")), F.sum("_w")).alias("score"), F.count("_w").cast("int").alias("bands"))
    best = Window.partitionBy(*FORECAST_KEYS).orderBy(F.col("score").asc_nulls_last(), F.col("model_version").desc())
    return scores.withColumn("rank", F.row_number().over(best)).withColumn("chosen", F.col("rank") == 1)


def hourly_error_profile(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    """Mean actual, predicted and absolute error by hour, by hour and day type, and by business slice."""
    wd = weekday("datetime") < 5
    h = F.col("h")
    day_type = F.when(wd, "weekday").otherwise("weekend")
    business = F.when(wd & (h >= 8) & (h < 18), "business").when(wd, "off_hours").otherwise("weekend")
    kinds = F.array(
        F.struct(F.lit("hour").alias("kind"), h.cast("string").alias("label")),
        F.struct(F.lit("hour_day_type").alias("kind"), F.concat_ws("_", h.cast("string"), day_type).alias("label")),
        F.struct(F.lit("slice").alias("kind"), business.alias("label")),
    )
    exploded = scored.withColumn("_k", F.explode(kinds)).select("*", "_k.kind", "_k.label")
    return exploded.groupBy(*keys, "kind", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_actual"), F.avg("p").alias("mean_pred"),
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mean_abs_error"),
    )


def _safe_y():
    return F.when(F.col("y") == 0, F.lit(1e-10)).otherwise(F.col("y"))


def error_histogram(scored: DataFrame, bins: int = 50, keys=SET_KEYS) -> DataFrame:
    """Absolute percentage errors (capped at 100) and residuals in ``bins`` equal-width bins per set."""
    ape = 100 * F.abs(F.col("y") - F.col("p")) / F.abs(_safe_y())
    staged = scored.withColumns({"_ape": ape, "_e": F.col("y") - F.col("p")})
    ranges = staged.groupBy(*keys).agg(
        F.min("_e").alias("_lo"), F.max("_e").alias("_hi"), F.avg("_ape").alias("mean_ape_uncapped")
    )
    j = staged.join(ranges, list(keys))
    width = 100.0 / bins
    ape_bin = F.least(F.floor(F.least(F.col("_ape"), F.lit(100.0)) / width) + 1, F.lit(bins)).cast("int")
    span = F.col("_hi") - F.col("_lo")
    res_bin = F.when(span <= 0, 1).otherwise(
        F.least(F.floor((F.col("_e") - F.col("_lo")) / span * bins) + 1, F.lit(bins))
    ).cast("int")
    kinds = F.array(
        F.struct(F.lit("ape").alias("kind"), ape_bin.alias("bin")),
        F.struct(F.lit("residual").alias("kind"), res_bin.alias("bin")),
    )
    exploded = j.withColumn("_k", F.explode(kinds)).select("*", "_k.kind", "_k.bin")
    counts = exploded.groupBy(*keys, "kind", "bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.first("mean_ape_uncapped").alias("mean_ape_uncapped"),
    )
    res_w = (F.col("_hi") - F.col("_lo")) / bins
    lower = F.when(F.col("kind") == "ape", (F.col("bin") - 1) * width).when(
        F.col("_hi") > F.col("_lo"), F.col("_lo") + (F.col("bin") - 1) * res_w).otherwise(F.col("_lo"))
    upper = F.when(F.col("kind") == "ape", F.col("bin") * width).when(
        F.col("_hi") > F.col("_lo"), F.col("_lo") + F.col("bin") * res_w).otherwise(F.col("_hi"))
    return counts.select(*keys, "kind", "bin", lower.cast("double").alias("lower"), upper.cast("double").alias("upper"),
                         "count", "mean_ape_uncapped")


def error_heatmap(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    """Mean signed percentage error by weekday (rows) and hour (columns h00..h23)."""
    pe = 100 * (F.col("y") - F.col("p")) / _safe_y()
    staged = scored.withColumns({"_pe": pe, "dow": weekday("datetime").cast("int")})
    pivoted = staged.groupBy(*keys, "dow").pivot("h", list(range(24))).agg(F.avg("_pe"))
    return pivoted.select(*keys, "dow", *[F.col(str(i)).alias(f"h{i:02d}") for i in range(24)])


def recent_residuals(scored: DataFrame, n_days: int = 7, keys=SET_KEYS) -> DataFrame:
    last = scored.groupBy(*keys).agg(F.max("datetime").alias("_last"))
    j = scored.join(last, list(keys))
    j = j.where(F.col("datetime") > F.timestamp_add("DAY", F.lit(-n_days), F.col("_last")))
    return j.select(*keys, "datetime", F.col("y").alias("actual"), F.col("p").alias("predicted"),
                    (F.col("y") - F.col("p")).alias("residual"))


DEFAULT_BLEND_WEIGHTS = {"xgb-2025.03.2": 0.4, "xgb-2025.05.1": 0.6}


def ensemble_blend(scored: DataFrame, weights: dict = DEFAULT_BLEND_WEIGHTS,
                   keys=("service_area", "load_profile", "load_segment")) -> DataFrame:
    """Weighted mean of the model versions' predictions per series hour."""
    spark = scored.sparkSession
    wt = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "model_version string, w double")
    j = scored.join(F.broadcast(wt), ["model_version"])
    return j.groupBy(*keys, "datetime").agg(
        F.max("y").alias("lossadjustedload"),
        (F.sum(F.col("w") * F.col("p")) / F.sum("w")).alias("prediction"),
        F.count(F.lit(1)).cast("int").alias("n_models"),
    )


def performance_tier(metric: F.Column, is_solar: F.Column) -> F.Column:
    s, o = rules.TIER_BOUNDS["solar"], rules.TIER_BOUNDS["other"]
    b1 = F.when(is_solar, s[0]).otherwise(o[0])
    b2 = F.when(is_solar, s[1]).otherwise(o[1])
    b3 = F.when(is_solar, s[2]).otherwise(o[2])
    return (
        F.when(metric.isNull(), F.lit(None).cast("string"))
        .when(metric <= b1, "Excellent")
        .when(metric <= b2, "Good")
        .when(metric <= b3, "Acceptable")
        .otherwise("Needs Improvement")
    )


def recommendation(tier: F.Column) -> F.Column:
    out = F.lit(None).cast("string")
    expr = None
    for name, rec in rules.TIER_RECOMMENDATIONS.items():
        expr = F.when(tier == name, rec) if expr is None else expr.when(tier == name, rec)
    return expr.otherwise(out)


def _long(frame: DataFrame, section: str, slice_col: str | None, metrics: list[str], keys=SET_KEYS) -> DataFrame:
    sl = F.col(slice_col).cast("string") if slice_col else F.lit("all")
    staged = frame.select(*keys, F.lit(section).alias("section"), sl.alias("slice"),
                          *[F.col(m).cast("double").alias(m) for m in metrics])
    return staged.unpivot([*keys, "section", "slice"], metrics, "metric", "value")


def evaluation_report(scored: DataFrame, keys=SET_KEYS) -> DataFrame:
    """Profile, overall, period, day-type, load-level and time-weighted metrics for every set, plus solar
    metrics for solar sets, commercial and ramp metrics for commercial sets, and ramp, evening-peak and
    midday metrics for residential non-solar sets; one row per (set, section, slice, metric)."""
    core = ["n", *CORE]
    profile = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("std"),
        F.min("y").alias("min"), F.max("y").alias("max"),
    )
    parts = [
        _long(profile, "profile", None, ["n", "mean", "std", "min", "max"], keys),
        _long(error_metrics(scored, keys), "overall", None, ["n", *ALL_METRICS], keys),
        _long(metrics_by_period(scored, keys=keys), "period", "period", [*core, "mean_y"], keys),
        _long(metrics_by_day_type(scored, keys), "day_type", "day_type", core, keys),
        _long(metrics_by_load_level(scored, keys=keys), "load_level", "bin", [*core, "mean_y", "min_y", "max_y"], keys),
        _long(time_weighted_metrics(scored, keys), "time_weighted", "slice", ["n", "rmse", "mape"], keys),
        _long(solar_metrics(scored, keys), "solar", "slice", core, keys),
        _long(duck_curve_hourly_metrics(scored, keys).where(F.col("load_segment") == "SOLAR"), "duck_curve_hour", "hour", core, keys),
        _long(commercial_metrics(scored, keys), "commercial", "slice", [*core, "mean_y", "peak", "max_abs_error"], keys),
        _long(ramp_errors(scored, keys), "ramp", "ramp", ["mean_error", "max_error", "std_error"], keys),
    ]
    res_non_solar = scored.where(~F.col("load_profile").isin(*rules.COMMERCIAL_PROFILES) & (F.col("load_segment") != "SOLAR"))
    parts.append(_long(evening_peak_accuracy(res_non_solar, keys), "evening_peak", None,
                       [*core, "peak_error_pct", "timing_error_hours"], keys))
    parts.append(_long(midday_stability(res_non_solar, keys), "midday", None, [*core, "std_actual", "std_pred", "std_gap"], keys))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
