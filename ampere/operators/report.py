"""Reporting views over published forecasts paired with actuals.

The hourly view is the base; daily, period, monthly and series summaries are
one ``groupBy`` each, and the portfolio views aggregate the series summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere import FORECAST_KEYS
from ampere.functions import rules
from ampere.functions.expr import flag, in_band, weekday
from ampere.operators.evaluate import performance_tier, recommendation
from ampere.operators.ordering import with_global_position
from ampere.sources.forecasts import latest_run_per_hour


def forecast_actual_join(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Latest run per forecast hour inner-joined to the observed actual of that series hour."""
    latest = latest_run_per_hour(forecasts)
    actual = hourly.where(F.col("is_filled") == 0).select(
        F.col("service_area"), F.col("loadprofile").alias("load_profile"), F.col("segment").alias("load_segment"),
        F.col("datetime").alias("forecast_datetime"), F.col("lossadjustedload").alias("actual_lossadjustedload"),
    )
    j = latest.join(actual, ["service_area", "load_profile", "load_segment", "forecast_datetime"])
    return j.select(
        *FORECAST_KEYS, "forecast_datetime", "run_id", "model_version", "predicted_lossadjustedload",
        "actual_lossadjustedload",
    )


def time_period_label(h: F.Column, is_solar: F.Column) -> F.Column:
    """Reporting period of an hour; solar series try the solar periods first."""
    expr = None
    for name, start, end in rules.SOLAR_TIME_PERIODS:
        cond = is_solar & in_band(h, start, end)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    for name, start, end in rules.COMMON_TIME_PERIODS:
        expr = expr.when(in_band(h, start, end), name)
    return expr.otherwise("Off Peak")


def customer_type(profile: F.Column) -> F.Column:
    expr = None
    for code, label in rules.CUSTOMER_TYPES.items():
        expr = F.when(profile == code, label) if expr is None else expr.when(profile == code, label)
    return expr.otherwise("Other")


def hourly_forecast_metrics(paired: DataFrame) -> DataFrame:
    y, p = F.col("actual_lossadjustedload"), F.col("predicted_lossadjustedload")
    is_solar = F.col("load_segment") == "SOLAR"
    h = F.hour("forecast_datetime")
    pct = 100 * F.abs(y - p) / F.greatest(F.abs(y), F.lit(1.0))
    out = paired.withColumns(
        {
            "absolute_error": F.abs(y - p),
            "percentage_error": pct,
            "primary_metric": F.when(is_solar, F.least(pct, F.lit(50.0))).otherwise(pct),
            "day_type": F.when(weekday("forecast_datetime") >= 5, "Weekend").otherwise("Weekday"),
            "time_period": time_period_label(h, is_solar),
            "is_transition_region": flag(F.abs(y) < rules.TRANSITION_THRESHOLD),
            "customer_type": customer_type(F.col("load_profile")),
        }
    )
    out = out.withColumn("performance_tier", performance_tier(F.col("primary_metric"), is_solar))
    return out.select(
        *FORECAST_KEYS, "forecast_datetime", "actual_lossadjustedload", "predicted_lossadjustedload",
        "absolute_error", "percentage_error", "primary_metric", "day_type", "time_period", "performance_tier",
        "is_transition_region", "customer_type",
    )


def _summary_aggs() -> list[F.Column]:
    y = F.col("actual_lossadjustedload")
    good = F.col("performance_tier").isin("Excellent", "Good")
    return [
        F.sum(F.abs(y - F.col("predicted_lossadjustedload"))).alias("_abs_e"),
        F.sum(F.abs(y)).alias("_abs_y"),
        F.avg("percentage_error").alias("_mape"),
        (100.0 * F.avg(good.cast("double"))).alias("success_rate_pct"),
        F.count(F.lit(1)).alias("n"),
    ]


def _primary(is_solar: F.Column) -> F.Column:
    wape = 100 * F.try_divide(F.col("_abs_e"), F.col("_abs_y"))
    return F.when(is_solar, wape).otherwise(F.col("_mape"))


def daily_forecast_summary(hourly_view: DataFrame) -> DataFrame:
    is_solar = F.col("load_segment") == "SOLAR"
    agg = hourly_view.groupBy(*FORECAST_KEYS, F.to_date("forecast_datetime").alias("forecast_date")).agg(
        (F.sum("actual_lossadjustedload") / 1000).alias("total_actual_mwh"),
        (F.sum(F.abs("actual_lossadjustedload")) / 1000).alias("volume_mwh"),
        *_summary_aggs(),
    )
    agg = agg.withColumn("daily_primary_metric", _primary(is_solar))
    agg = agg.withColumn("daily_performance_tier", performance_tier(F.col("daily_primary_metric"), is_solar))
    return agg.select(
        *FORECAST_KEYS, "forecast_date", "total_actual_mwh", "volume_mwh", "daily_primary_metric",
        "daily_performance_tier", "success_rate_pct", "n",
    )


def time_period_performance(hourly_view: DataFrame) -> DataFrame:
    is_solar = F.col("load_segment") == "SOLAR"
    agg = hourly_view.groupBy(*FORECAST_KEYS, "time_period").agg(*_summary_aggs())
    agg = agg.withColumns(
        {
            "period_primary_metric": _primary(is_solar),
            "wape": 100 * F.try_divide(F.col("_abs_e"), F.col("_abs_y")),
            "total_volume_mwh": F.col("_abs_y") / 1000,
            "business_priority_weight": F.try_divide(
                F.col("_abs_y"), F.sum("_abs_y").over(Window.partitionBy(*FORECAST_KEYS))
            ),
            "is_critical_period": flag(F.col("time_period").isin(*rules.CRITICAL_PERIODS)),
        }
    )
    agg = agg.withColumn("period_performance_tier", performance_tier(F.col("period_primary_metric"), is_solar))
    return agg.select(
        *FORECAST_KEYS, "time_period", "period_primary_metric", "wape", "success_rate_pct",
        F.col("n").alias("sample_size"), "total_volume_mwh", "business_priority_weight", "period_performance_tier",
        "is_critical_period",
    )


def _direction(change: F.Column) -> F.Column:
    return F.when(change < -5, "Improving").when(change > 5, "Declining").otherwise("Stable")


def monthly_performance_trends(hourly_view: DataFrame) -> DataFrame:
    is_solar = F.col("load_segment") == "SOLAR"
    agg = hourly_view.groupBy(*FORECAST_KEYS, F.date_format("forecast_datetime", "yyyy-MM").alias("year_month")).agg(
        *_summary_aggs()
    )
    agg = agg.withColumn("monthly_primary_metric", _primary(is_solar))
    w = Window.partitionBy(*FORECAST_KEYS).orderBy("year_month")
    prev = F.lag("monthly_primary_metric").over(w)
    first = F.first("monthly_primary_metric").over(w.rowsBetween(Window.unboundedPreceding, 0))
    is_first = F.row_number().over(w) == 1
    agg = agg.withColumns(
        {
            "metric_change_pct": 100 * F.try_divide(F.col("monthly_primary_metric") - prev, prev),
            "_vs_first": 100 * F.try_divide(F.col("monthly_primary_metric") - first, first),
            "_is_first": is_first,
        }
    )
    agg = agg.withColumns(
        {
            "monthly_performance_tier": performance_tier(F.col("monthly_primary_metric"), is_solar),
            "metric_trend_direction": F.when(F.col("_is_first"), "New").otherwise(_direction(F.col("metric_change_pct"))),
            "overall_trend_classification": F.when(F.col("_is_first"), "New").otherwise(_direction(F.col("_vs_first"))),
        }
    )
    return agg.select(
        *FORECAST_KEYS, "year_month", "monthly_primary_metric", "monthly_performance_tier", "metric_change_pct",
        "metric_trend_direction", "overall_trend_classification",
    )


def segment_summary(hourly_view: DataFrame) -> DataFrame:
    is_solar = F.col("load_segment") == "SOLAR"
    agg = hourly_view.groupBy(*FORECAST_KEYS).agg(*_summary_aggs())
    agg = agg.withColumn("current_primary_metric", _primary(is_solar))
    agg = agg.withColumn("current_performance_tier", performance_tier(F.col("current_primary_metric"), is_solar))
    return agg.select(
        *FORECAST_KEYS, "current_primary_metric", "current_performance_tier",
        recommendation(F.col("current_performance_tier")).alias("deployment_recommendation"),
        "success_rate_pct", (F.col("_abs_y") / 1000).alias("total_volume_mwh"), F.col("n").alias("sample_size"),
        F.when(is_solar, "High").otherwise("Medium").alias("business_priority"),
        F.when(F.col("current_primary_metric") < 20, "High").otherwise("Medium").alias("roi_assessment"),
    )


def transition_region_errors(hourly_view: DataFrame) -> DataFrame:
    solar = hourly_view.where(F.col("load_segment") == "SOLAR")
    return solar.groupBy(
        F.hour("forecast_datetime").cast("int").alias("hour"), "load_profile", "customer_type", "is_transition_region"
    ).agg(
        F.avg("absolute_error").alias("mean_absolute_error"), F.avg("primary_metric").alias("mean_primary_metric"),
        F.count(F.lit(1)).alias("n"),
    )


def portfolio_kpis(summary: DataFrame) -> DataFrame:
    good = F.col("current_performance_tier").isin("Excellent", "Good").cast("double")
    staged = summary.withColumn("_g", F.when(F.col("load_segment") == "SOLAR", "SOLAR").otherwise("NONSOLAR"))
    agg = staged.rollup("_g").agg(
        F.avg("current_primary_metric").alias("mean_metric"),
        F.avg("success_rate_pct").alias("mean_success_rate_pct"),
        F.sum("total_volume_mwh").alias("total_volume_mwh"),
        F.count(F.lit(1)).alias("n_series"),
        F.avg(good).alias("share_good"),
        F.grouping("_g").alias("_total"),
    )
    verdict = F.when(F.col("share_good") >= 0.8, "Strong").when(F.col("share_good") >= 0.6, "Mixed").otherwise("Weak")
    return agg.select(
        F.when(F.col("_total") == 1, "ALL").otherwise(F.col("_g")).alias("group_name"),
        "mean_metric", "mean_success_rate_pct", "total_volume_mwh", "n_series", "share_good", verdict.alias("verdict"),
    )


def portfolio_breakdowns(summary: DataFrame) -> DataFrame:
    ctype = customer_type(F.col("load_profile"))
    labels = F.array(
        F.struct(F.lit("tier").alias("kind"), F.col("current_performance_tier").alias("label"), F.lit(None).cast("double").alias("m")),
        F.struct(F.lit("tier_segment").alias("kind"), F.concat_ws("|", "current_performance_tier", "load_segment").alias("label"),
                 F.lit(None).cast("double").alias("m")),
        F.struct(F.lit("recommendation").alias("kind"), F.col("deployment_recommendation").alias("label"),
                 F.lit(None).cast("double").alias("m")),
        F.struct(F.lit("roi").alias("kind"), F.col("roi_assessment").alias("label"), F.lit(None).cast("double").alias("m")),
        F.struct(F.lit("metric_by_type").alias("kind"), F.concat_ws("|", ctype, F.col("load_segment")).alias("label"),
                 F.col("current_primary_metric").alias("m")),
    )
    exploded = summary.select(F.explode(labels).alias("x")).select("x.*")
    agg = exploded.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("_c"), F.avg("m").alias("_m"))
    return agg.select(
        "kind", "label", F.when(F.col("kind") == "metric_by_type", F.col("_m")).otherwise(F.col("_c").cast("double")).alias("value")
    )


def monthly_portfolio_trend(monthly: DataFrame) -> DataFrame:
    seg = F.when(F.col("load_segment") == "SOLAR", "solar").otherwise("nonsolar")
    by_kind = monthly.withColumn(
        "_k", F.explode(F.array(F.struct(F.lit("all").alias("kind"), F.lit("all").alias("label")),
                                F.struct(seg.alias("kind"), seg.alias("label"))))
    ).select("*", "_k.kind", "_k.label")
    trend = by_kind.groupBy("kind", "label", "year_month").agg(
        F.avg("monthly_primary_metric").alias("mean_metric"), F.count(F.lit(1)).alias("n_series")
    )
    latest = monthly.groupBy(*FORECAST_KEYS).agg(
        F.max_by(F.struct("year_month", "monthly_primary_metric"), F.col("year_month")).alias("_l")
    ).select(
        F.lit("latest").alias("kind"), F.concat_ws("|", *FORECAST_KEYS).alias("label"),
        F.col("_l.year_month").alias("year_month"), F.col("_l.monthly_primary_metric").alias("mean_metric"),
        F.lit(1).cast("long").alias("n_series"),
    )
    return trend.unionByName(latest)


def solar_period_summary(periods: DataFrame) -> DataFrame:
    solar = periods.where(F.col("load_segment") == "SOLAR")
    return solar.groupBy("time_period").agg(
        F.avg("wape").alias("mean_wape"), F.avg("success_rate_pct").alias("mean_success_rate_pct"),
        F.sum("total_volume_mwh").alias("total_volume_mwh"),
        F.mode("period_performance_tier", deterministic=True).alias("top_tier"),
    )


def ordered_report_slices(daily: DataFrame, start: str, end: str) -> DataFrame:
    rows = daily.where(F.col("forecast_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    rows = rows.select(*FORECAST_KEYS, "forecast_date", "daily_primary_metric")
    order = [F.col("forecast_date").desc(), *[F.col(k).asc() for k in FORECAST_KEYS]]
    return with_global_position(rows, order).withColumn("position", F.col("position").cast("int"))


def recent_forecasts(published: DataFrame, now: str, days: int = 90) -> DataFrame:
    now_c = F.lit(now).cast("timestamp_ntz")
    rows = published.where(F.col("created_at") >= F.timestamp_add("DAY", F.lit(-days), now_c)).select(
        *FORECAST_KEYS, "forecast_datetime", "run_id", "predicted_lossadjustedload", "created_at",
        F.hour("forecast_datetime").cast("int").alias("hour"),
        (F.dayofweek("forecast_datetime") - 1).cast("int").alias("dow"),
    )
    order = [F.col("created_at").desc(), *[F.col(k).asc() for k in (*FORECAST_KEYS, "forecast_datetime", "run_id")]]
    return with_global_position(rows, order).drop("created_at")


def dashboard_export(hourly_view: DataFrame, out_dir: str, recent_days: int = 30, recent_months: int = 12) -> DataFrame:
    """Five CSV extracts with headers; returns the decision matrix.

    The hourly view is checkpointed once and feeds all five extracts. Each extract is written
    sorted by series (and its day, period or month), as ordered part files from many tasks.
    """
    hourly_view = hourly_view.checkpoint()
    summary = segment_summary(hourly_view)
    daily = daily_forecast_summary(hourly_view)
    last_day = daily.agg(F.max("forecast_date")).scalar()
    recent = daily.where(F.col("forecast_date") > F.date_sub(last_day, recent_days))
    periods = time_period_performance(hourly_view)
    monthly = monthly_performance_trends(hourly_view)
    last_month = monthly.agg(F.max("year_month")).scalar()
    first_month = F.date_format(F.add_months(F.to_date(F.concat(last_month, F.lit("-01"))), -(recent_months - 1)), "yyyy-MM")
    months = monthly.where(F.col("year_month") >= first_month)
    matrix = summary.select(*FORECAST_KEYS, "current_primary_metric", "current_performance_tier",
                            "deployment_recommendation")
    for name, frame in (("summary", summary), ("last_30_days", recent), ("periods", periods),
                        ("last_12_months", months), ("decision_matrix", matrix)):
        order = [c for c in (*FORECAST_KEYS, "forecast_date", "time_period", "year_month") if c in frame.columns]
        frame.orderBy(*order).write.mode("overwrite").option("header", True).csv(f"{out_dir}/{name}")
    return matrix


def segment_rollup_forecast(paired: DataFrame) -> DataFrame:
    """Accuracy of forecasts summed over areas: per (profile, segment) and for the whole portfolio.

    Paired forecast and actual hours are first summed per hour at both levels
    in one grouping-sets aggregation (partial sums are taken before the
    shuffle, so the portfolio's single group per hour never gathers raw rows).
    Each level is then scored over its hours: error ``e = actual - predicted``,
    ``mae``, ``rmse``, ``wape_pct = 100 * sum|e| / sum|actual|`` (null when the
    actuals sum to zero) and ``bias = mean(predicted - actual)``, which is
    positive when the summed forecast runs high. Energy is reported in MWh of
    the summed kW loads. The portfolio level is labelled ``ALL``/``ALL``.
    """
    per_hour = paired.groupingSets(
        [["load_profile", "load_segment", "forecast_datetime"], ["forecast_datetime"]],
        "load_profile", "load_segment", "forecast_datetime",
    ).agg(
        F.sum("predicted_lossadjustedload").alias("_p"),
        F.sum("actual_lossadjustedload").alias("_y"),
        F.count(F.lit(1)).alias("_n"),
        F.grouping_id().alias("_gid"),
    )
    portfolio = F.col("_gid") > 0
    e = F.col("_y") - F.col("_p")
    scored = per_hour.select(
        F.when(portfolio, "portfolio").otherwise("segment").alias("level"),
        F.when(portfolio, "ALL").otherwise(F.col("load_profile")).alias("load_profile"),
        F.when(portfolio, "ALL").otherwise(F.col("load_segment")).alias("load_segment"),
        "_p", "_y", "_n", e.alias("_e"),
    )
    agg = scored.groupBy("level", "load_profile", "load_segment").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("_n").alias("n_series_hours"),
        (F.sum("_y") / 1000).alias("actual_mwh"),
        (F.sum("_p") / 1000).alias("predicted_mwh"),
        F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.sum(F.abs("_e")).alias("_abs_e"),
        F.sum(F.abs("_y")).alias("_abs_y"),
        F.avg(-F.col("_e")).alias("bias"),
    )
    return agg.select(
        "level", "load_profile", "load_segment", F.col("n_hours").cast("int").alias("n_hours"),
        F.col("n_series_hours").cast("long").alias("n_series_hours"), "actual_mwh", "predicted_mwh", "mae", "rmse",
        F.when(F.col("_abs_y") > 0, 100 * F.col("_abs_e") / F.col("_abs_y")).alias("wape_pct"), "bias",
    )
