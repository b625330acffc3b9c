"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads whole tables, composes operators from ``ampere.operators`` and
returns a DataFrame. Jobs that publish tables write them under the session's
shared checkpoint folder (or an explicit ``out_dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampere import MEASURES, SERIES_KEYS, TARGET
from ampere import FORECAST_KEYS, SET_KEYS
from ampere.operators import (attribution, audit, calendar, clean, drift, evaluate, features, history, point_in_time, quality, report,
                              sampling, selection, solar, weather)
from ampere.operators.dealing import by_series
from ampere.plans import forecast, refresh, training
from ampere.session import run_dir
from ampere.sources import forecasts as forecast_store
from ampere.sources import meter
from ampere.sources import weather as weather_store
from ampere.sources.tables import read_table
from ampere.streaming import upsert

AS_OF = clean.DEFAULT_AS_OF
HOURLY_COLUMNS = [*SERIES_KEYS, "datetime", *MEASURES, "submission", "is_filled"]


# ---------------------------------------------------------------- shared inputs

def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return meter.valid_readings(read_table(spark, data_dir, "meter_readings"))


def hourly_series(spark: SparkSession, data_dir: str, as_of=AS_OF, measures=MEASURES) -> DataFrame:
    """The dense, gap-filled hourly series of every (area, profile, segment), carrying ``measures``."""
    raw = read_table(spark, data_dir, "meter_readings")
    hourly, _ = clean.build_hourly_series(meter.valid_rows(raw), as_of, measures=measures)
    return hourly


def target_series(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The hourly series with the target as its only measure, for jobs that read nothing else."""
    return hourly_series(spark, data_dir, as_of, measures=[TARGET])


# ---------------------------------------------------------------- ingest and series

def meter_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and validate raw submissions; write the typed table by tradedate, the quarantine and the counts."""
    target = run_dir(spark, "meter_ingest", out_dir)
    typed, _ = meter.ingest_readings(spark, read_table(spark, data_dir, "meter_readings"), target)
    return typed


def meter_scan(spark: SparkSession, data_dir: str, profile: str | None = "RES", submission: str | None = "Final",
               segment: str | None = None, date_from: str | None = "2024-07-01", date_to: str | None = "2025-02-28") -> DataFrame:
    """Typed submissions of one profile, submission and range of days, read from those days' folders alone."""
    return meter.scan_submissions(meter_ingest(spark, data_dir), profile, submission, segment, date_from, date_to)


def hourly_series_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Stitch Final and Initial rows per series and write the dense hourly series and the cutoffs."""
    target = run_dir(spark, "hourly_series_build", out_dir)
    hourly, cutoff = clean.build_hourly_series(meter.valid_rows(read_table(spark, data_dir, "meter_readings")), as_of)
    cutoff.write.mode("overwrite").parquet(f"{target}/cutoff")
    hourly.select(*HOURLY_COLUMNS).write.mode("overwrite").partitionBy("loadprofile", "segment").parquet(
        f"{target}/hourly"
    )
    return spark.read.parquet(f"{target}/hourly").select(*HOURLY_COLUMNS)


def hourly_series_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          previous=dt.date(2025, 7, 7), as_of=AS_OF) -> DataFrame:
    """Store the hourly series as known at ``previous``, bring it up to ``as_of`` and list the hours that changed."""
    target = run_dir(spark, "hourly_series_refresh", out_dir)
    typed = meter.valid_rows(read_table(spark, data_dir, "meter_readings"))
    refresh.store_series(typed, previous, target)
    return refresh.refresh_series(typed, as_of, target)


def duck_curve_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.duck_curve_profile(target_series(spark, data_dir))


def meter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.meter_threshold(typed_readings(spark, data_dir))


def meter_floor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_readings(spark, data_dir)
    kept = clean.meter_floor_filter(typed, read_table(spark, data_dir, "service_areas"), clean.meter_threshold(typed))
    return kept.select(
        "reading_id", "datetime", "service_area", "loadprofile", "rategroup", "metercount", "submission", "created",
        "floor",
    )


def iqr_outlier_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    out = clean.iqr_outlier_cap(target_series(spark, data_dir))
    return out.select(*SERIES_KEYS, "datetime", TARGET, "q1", "q3", F.col("outliers_15").cast("long"), "capped")


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.data_coverage(target_series(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label series hours as train, validation or test; write the labels and their audit per series."""
    target = run_dir(spark, "time_split")
    split = clean.time_split(target_series(spark, data_dir))
    split.select(*SERIES_KEYS, "datetime", TARGET, "split").write.parquet(f"{target}/split")
    split = spark.read.parquet(f"{target}/split")
    clean.split_audit(split).write.parquet(f"{target}/audit")
    return split


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    split = clean.time_split(hourly_series(spark, data_dir))
    return clean.dataset_profile(split, typed_readings(spark, data_dir))


def rate_group_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.rate_group_fanout(typed_readings(spark, data_dir), clean.DEFAULT_RATE_GROUPS)


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    end = "2025-06-30 23:00:00"
    out = clean.history_window(target_series(spark, data_dir), end)
    return out.select(*SERIES_KEYS, "datetime", TARGET)


def limited_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = target_series(spark, data_dir).withColumn(
        TARGET, F.when(F.col("is_filled") == 1, F.lit(None).cast("double")).otherwise(F.col(TARGET))
    )
    return clean.limited_fill(hourly.select(*SERIES_KEYS, "datetime", TARGET))


# ---------------------------------------------------------------- hourly features

def _features(spark, data_dir, fn, cols, series=hourly_series) -> DataFrame:
    return fn(series(spark, data_dir)).select(*SERIES_KEYS, "datetime", *cols)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, calendar.calendar_features, list(calendar.calendar_columns()), target_series)


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, calendar.cyclical_encoding, list(calendar.cyclical_columns()), target_series)


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = calendar.holiday_flags(target_series(spark, data_dir), read_table(spark, data_dir, "holiday_dates"))
    return out.select(*SERIES_KEYS, "datetime", "is_holiday", "is_day_before_holiday", "is_day_after_holiday")


def load_period_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, calendar.load_period_flags, list(calendar.LOAD_PERIODS), target_series)


def period_position(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [w[1] for w in calendar.DAY_WINDOWS] + [f"{w[0]}_position" for w in calendar.DAY_WINDOWS] + [
        "hour_of_day_position", "morning_ramp_hour", "evening_ramp_hour"]
    return _features(spark, data_dir, calendar.period_position, cols, target_series)


def per_meter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, history.per_meter_load, list(history.per_meter_columns()))


def export_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, history.export_state, ["is_net_export", "is_net_import", "export_level", "abs_net_load"])


DELAYED_LAG_COLUMNS = (
    [f"lossadjustedload_lag_{n}h" for n in (336, 360, 504, 672)]
    + [f"is_net_export_lag_{n}h" for n in (336, 360, 504, 672)]
    + [f"is_net_import_lag_{n}h" for n in (336, 360, 504, 672)]
    + [f"load_per_meter_lag_{n}h" for n in (336, 504)]
    + [f"gen_per_meter_lag_{n}h" for n in (336, 504)]
)


def delayed_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, history.delayed_lags, DELAYED_LAG_COLUMNS)


def same_weekday_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f"load_same_dow_hour_{w}w" for w in (2, 3, 4, 5)]
    return _features(spark, data_dir, history.same_weekday_lags, cols, target_series)


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, history.weekly_growth, ["load_growth_w2w", "load_growth_prev_w2w"], target_series)


def delayed_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, history.delayed_moving_average, ["load_ma_7d", "load_ma_7d_lag_3w"], target_series)


def measure_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f"{c}_lag_{d}d" for c in history.MEASURE_LAG_COLUMNS for d in (14, 21, 28, 35)]
    return _features(spark, data_dir, history.measure_lags, cols)


def net_load_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and day, the hours where net load changes sign and the ramp around each crossing."""
    return history.net_load_crossings(target_series(spark, data_dir))


def daily_gen_load_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, history.daily_gen_load_ratio, ["daily_gen_load_ratio"])


def daily_duck_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, history.daily_duck_ratio, ["duck_curve_ratio"], target_series)


def solar_generation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(
        spark, data_dir, history.solar_generation_ratios,
        ["gen_load_ratio", "is_high_gen_period", "cons_to_gen_ratio", "generation_ratio"],
    )


def meter_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["gen_meter_ratio"]
    for c in ("metercount", "loadmetercount", "genmetercount"):
        cols += [f"dow_{c}", f"{c}_ma7d", f"{c}_ratio_to_ma"]
    return _features(spark, data_dir, history.meter_count_features, cols)


def export_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(
        spark, data_dir, history.export_probability,
        ["historical_export_probability_by_hour", "historical_export_probability_by_hour_dow"],
    )


def transition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(
        spark, data_dir, history.transition_frequency,
        ["historical_transition_frequency_by_hour", "high_transition_probability_hour"],
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load features of every series hour, each from the readings that had arrived by the day before."""
    typed = meter.valid_rows(read_table(spark, data_dir, "meter_readings"))
    return point_in_time.point_in_time_features(target_series(spark, data_dir), typed)


def reading_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every value each reading has had, with the time in which it was the best known one, by trade date."""
    target = run_dir(spark, "reading_history", out_dir)
    found = audit.reading_history(meter.valid_rows(read_table(spark, data_dir, "meter_readings")))
    found.write.mode("overwrite").partitionBy("tradedate").parquet(f"{target}/history")
    return spark.read.schema(found.schema).parquet(f"{target}/history").select(*found.columns)


def missing_finals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Readings that the hourly series loses because their Final never came, to be requested again."""
    return audit.missing_finals(meter.valid_rows(read_table(spark, data_dir, "meter_readings")), as_of)


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's portfolio peak hour and every series' part in it, which decides who pays for capacity."""
    return audit.coincident_peaks(target_series(spark, data_dir), read_table(spark, data_dir, "service_areas"))


# ---------------------------------------------------------------- forecast evaluation

def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest scores as scored sets: one row per set and hour with actual y and prediction p."""
    return evaluate.scored_sets(read_table(spark, data_dir, "backtest_scores"))


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.error_metrics(scored(spark, data_dir))


def scaled_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.scaled_error(scored(spark, data_dir))


def transition_weighted_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.transition_weighted_error(scored(spark, data_dir))


def metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.metrics_by_period(scored(spark, data_dir))


def metrics_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.metrics_by_day_type(scored(spark, data_dir))


def metrics_by_load_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.metrics_by_load_level(scored(spark, data_dir))


def time_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.time_weighted_metrics(scored(spark, data_dir))


def commercial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.commercial_metrics(scored(spark, data_dir))


def ramp_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.ramp_errors(scored(spark, data_dir))


def solar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.solar_metrics(scored(spark, data_dir))


def duck_curve_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.duck_curve_hourly_metrics(scored(spark, data_dir))


def evening_peak_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.evening_peak_accuracy(scored(spark, data_dir))


def midday_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.midday_stability(scored(spark, data_dir))


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.weighted_score(evaluate.metrics_by_period(scored(spark, data_dir)))


def model_version_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best model version of each series by its segment's business periods."""
    return evaluate.model_version_choice(evaluate.metrics_by_period(scored(spark, data_dir)))


def hourly_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.hourly_error_profile(scored(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.error_histogram(scored(spark, data_dir))


def error_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.error_heatmap(scored(spark, data_dir))


def recent_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.recent_residuals(scored(spark, data_dir))


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.ensemble_blend(scored(spark, data_dir))


def performance_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    m = evaluate.error_metrics(scored(spark, data_dir))
    tier = evaluate.performance_tier(F.col("mape"), F.col("load_segment") == "SOLAR")
    return m.select(*SET_KEYS, F.col("mape").alias("metric"), tier.alias("tier")).withColumn(
        "recommendation", evaluate.recommendation(F.col("tier"))
    )


# ---------------------------------------------------------------- published forecasts and reports

def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean forecast rows (one per hour, run and series) derived from the raw forecast table."""
    return forecast_store.clean_forecasts(read_table(spark, data_dir, "load_forecasts"))


def forecast_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean forecast table partitioned by profile, segment and day, run_id last."""
    target = run_dir(spark, "forecast_publish", out_dir)
    return forecast_store.write_forecasts(spark, forecasts(spark, data_dir), f"{target}/forecasts")


def forecast_actual_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.forecast_actual_join(forecasts(spark, data_dir), target_series(spark, data_dir))


def retraining_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which series' models to train again, from live and holdout accuracy and the days since."""
    return drift.retraining_review(forecast_actual_join(spark, data_dir), scored(spark, data_dir), target_series(spark, data_dir))


def segment_rollup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy of the series summed per (profile, segment) and over the whole portfolio."""
    return report.segment_rollup_forecast(forecast_actual_join(spark, data_dir))


def hourly_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.hourly_forecast_metrics(forecast_actual_join(spark, data_dir))


def time_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    paired = forecast_actual_join(spark, data_dir)
    label = report.time_period_label(F.hour("forecast_datetime"), F.col("load_segment") == "SOLAR")
    return paired.select(*FORECAST_KEYS, "forecast_datetime", label.alias("time_period"))


def daily_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_forecast_summary(hourly_forecast_metrics(spark, data_dir))


def time_period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.time_period_performance(hourly_forecast_metrics(spark, data_dir))


def monthly_performance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_performance_trends(hourly_forecast_metrics(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.segment_summary(hourly_forecast_metrics(spark, data_dir))


def transition_region_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.transition_region_errors(hourly_forecast_metrics(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.portfolio_kpis(segment_summary(spark, data_dir))


def portfolio_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.portfolio_breakdowns(segment_summary(spark, data_dir))


def monthly_portfolio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_portfolio_trend(monthly_performance_trends(spark, data_dir))


def solar_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.solar_period_summary(time_period_performance(spark, data_dir))


def ordered_report_slices(spark: SparkSession, data_dir: str, start: str = "2025-05-01", end: str = "2025-06-30") -> DataFrame:
    return report.ordered_report_slices(daily_forecast_summary(spark, data_dir), start, end)


def recent_forecasts(spark: SparkSession, data_dir: str, now: str = "2025-07-15 00:00:00") -> DataFrame:
    return report.recent_forecasts(forecasts(spark, data_dir), now)


# ---------------------------------------------------------------- data quality and monitoring

def forecast_health(spark: SparkSession, data_dir: str, day: str = "2025-07-01") -> DataFrame:
    series = target_series(spark, data_dir).where(F.col("loadprofile").isin("RES", "MEDCI", "SMLCOM")).select(
        "service_area", F.col("loadprofile").alias("load_profile"), F.col("segment").alias("load_segment")
    ).distinct()
    return quality.forecast_health(forecasts(spark, data_dir), series, day)


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incomplete_days(target_series(spark, data_dir))


def spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spike_days(target_series(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_scores(meter.type_readings(read_table(spark, data_dir, "meter_readings")))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validation_report(typed_readings(spark, data_dir))


def daily_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_model_performance(forecast_actual_join(spark, data_dir))


def rmse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rmse_drift(daily_model_performance(spark, data_dir))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.performance_alerts(daily_model_performance(spark, data_dir))


def forecast_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.forecast_row_counts(read_table(spark, data_dir, "load_forecasts"))


def submission_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.submission_arrival_lag(typed_readings(spark, data_dir))


def final_revision_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = meter.valid_rows(read_table(spark, data_dir, "meter_readings")).where(F.col("rategroup").isNotNull())
    # Only the target is compared; selecting it before the latest-row pick keeps the scan and shuffle narrow.
    typed = typed.select(*meter.NATURAL_KEY, "created", "reading_id", TARGET)
    return quality.final_revision_delta(clean.latest_per_natural_key(typed))


# ---------------------------------------------------------------- weather and sun

def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded weather payloads: one row per site, kind and local hour."""
    return weather_store.expand_payloads(read_table(spark, data_dir, "weather_payloads"))


def weather_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expand stored payloads and write the hourly weather table partitioned by site."""
    target = run_dir(spark, "weather_ingest", out_dir)
    return weather_store.write_hourly_weather(spark, hourly_weather(spark, data_dir), f"{target}/hourly_weather")


def weather_splice(spark: SparkSession, data_dir: str, today: str = "2025-07-01") -> DataFrame:
    return weather.weather_splice(hourly_weather(spark, data_dir), today)


def weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_fill(hourly_weather(spark, data_dir))


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    out = weather.weather_join(
        target_series(spark, data_dir), read_table(spark, data_dir, "service_areas"), hourly_weather(spark, data_dir)
    )
    return out.select(*SERIES_KEYS, "datetime", "site_id", TARGET, *weather_store.WEATHER_VARIABLES)


def weather_day_complete(spark: SparkSession, data_dir: str, day: str = "2025-07-01") -> DataFrame:
    return weather.weather_day_complete(hourly_weather(spark, data_dir), day)


def _archive(spark, data_dir):
    return weather.archive(hourly_weather(spark, data_dir))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    out = weather.daily_temperature_range(_archive(spark, data_dir))
    return out.select("site_id", "datetime", "daily_min_temp", "daily_max_temp", "daily_temp_range")


def radiation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = weather.radiation_features(_archive(spark, data_dir))
    return out.select("site_id", "datetime", "total_radiation", "solar_potential", "solar_daylight", "direct_diffuse_ratio")


DERIVED_WEATHER = [
    "temperature_difference", "heating_degree_hours", "cooling_degree_hours", "direct_radiation_ratio",
    "radiation_ratio", "morning_temp", "evening_temp", "solar_window_cloudcover",
]
WEATHER_INTERACTIONS = [
    "wind_heating_effect", "wind_cooling_effect", "humidity_cooling_impact", "evening_humidity_discomfort",
    "solar_temp_impact",
]


def weather_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_derived(_archive(spark, data_dir)).select("site_id", "datetime", *DERIVED_WEATHER)


def weather_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = weather.weather_interactions(weather.weather_derived(_archive(spark, data_dir)))
    return out.select("site_id", "datetime", *WEATHER_INTERACTIONS)


def weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecast weather is off, per site, variable and days of lead."""
    return weather.weather_forecast_accuracy(read_table(spark, data_dir, "weather_payloads"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and weather features whose last 30 days differ from the training days, per series."""
    hourly_weather = weather_store.expand_payloads(read_table(spark, data_dir, "weather_payloads"))
    rows = weather.weather_join(clean.time_split(hourly_series(spark, data_dir)), read_table(spark, data_dir, "service_areas"), hourly_weather)
    return drift.feature_drift(rows.where(F.col("is_filled") == 0), [*MEASURES, *weather_store.WEATHER_VARIABLES])


def weather_average_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    out = weather.weather_average_fallback(_archive(spark, data_dir).select("site_id", "datetime", *weather_store.WEATHER_VARIABLES))
    return out.select("site_id", "datetime", *weather_store.WEATHER_VARIABLES, "used_fallback")


def solar_position_table(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2025-06-30") -> DataFrame:
    hours = solar.site_hours(solar.sites(read_table(spark, data_dir, "service_areas")), start, end)
    out = solar.solar_position(hours)
    return out.select("site_id", "datetime", "solar_zenith", "solar_azimuth", "solar_elevation", "solar_daylight")


def clear_sky_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = solar.clear_sky(solar_position_table(spark, data_dir))
    return out.select("site_id", "datetime", "clear_sky_radiation", "clear_sky_potential")


# ---------------------------------------------------------------- feature table and models

def training_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the split, forecast-safe feature table and write it with run statistics."""
    target = run_dir(spark, "training_feature_table", out_dir)
    table = training.build_feature_table(spark, data_dir, target)
    return training.write_feature_table(spark, table, target)


def train_load_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """Fit one boosted-tree model per segment group and return its predictions on the held-out hours."""
    target = run_dir(spark, "train_load_model", out_dir)
    table = training_feature_table(spark, data_dir, f"{target}/table")
    return training.train_load_models(spark, table, target, params)


def select_and_train(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """Train each group's load model on its forty most important features and score the held-out hours."""
    target = run_dir(spark, "select_and_train", out_dir)
    table = training_feature_table(spark, data_dir, f"{target}/table")
    hourly = spark.read.parquet(f"{target}/table/hourly")
    table = training.with_known_patterns(table, hourly, training.floored_readings(spark, data_dir))
    return training.select_and_train(table, target, params=params)


def _train_split(spark, data_dir, out_dir=None):
    target = run_dir(spark, "feature_selection", out_dir)
    table = training_feature_table(spark, data_dir, target)
    return table.where(F.col("split") == "train"), target


def correlation_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_split(spark, data_dir)
    return selection.correlation_selection(train, training.feature_columns(train))


def mutual_information_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_split(spark, data_dir)
    return selection.mutual_information_selection(train, training.feature_columns(train))


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe model per group: 100 trees, depth 4, rate 0.1."""
    train, _ = _train_split(spark, data_dir)
    feature_map = training.usable_features(train, training.feature_columns(train))
    models = training.fit_groups(train, feature_map, {"maxIter": 100, "maxDepth": 4, "stepSize": 0.1})
    return selection.importance_selection(models, feature_map, spark)


def consensus_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_split(spark, data_dir)
    cols = training.feature_columns(train)
    corr = selection.correlation_selection(train, cols)
    corr = corr.withColumn("rank", F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("feature")))
    mi = selection.mutual_information_selection(train, cols)
    feature_map = training.usable_features(train, cols)
    models = training.fit_groups(train, feature_map, {"maxIter": 100, "maxDepth": 4, "stepSize": 0.1})
    imp = selection.importance_selection(models, feature_map, spark)
    return selection.consensus_selection([corr, mi, imp])


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: the top 40 numeric columns of the hourly series by |Pearson r| with the target."""
    hourly = hourly_series(spark, data_dir)
    cols = [c for c, t in hourly.dtypes if c not in (*SERIES_KEYS, "datetime", TARGET) and t in ("double", "int", "bigint")]
    corr = selection.pairwise_correlations(hourly, [*cols, TARGET], SERIES_KEYS)
    scores = corr.where(F.col("b") == TARGET).where(F.col("a") != TARGET).select(
        *SERIES_KEYS, F.col("a").alias("feature"), F.abs("r").alias("score"))
    return selection.top_by_score(scores, "score", 40, group_keys=SERIES_KEYS)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.expanding_folds(target_series(spark, data_dir))


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.recency_weights(target_series(spark, data_dir)).select(*SERIES_KEYS, "datetime", "weight")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_sample(hourly_series(spark, data_dir))


def forecast_safe_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """All load features of the hourly series, projected onto those known 14 days ahead."""
    df = by_series(training.load_features(hourly_series(spark, data_dir)), typed_readings(spark, data_dir))
    df = history.export_state(history.per_meter_load(df))
    df = history.transition_frequency(history.meter_count_features(df))
    return features.forecast_safe_projection(df)


def align_model_features(spark: SparkSession, data_dir: str, forecast_date: str = "2025-07-15") -> DataFrame:
    """The forecast day's rows with delayed lags, aligned to the default model feature list."""
    hourly = hourly_series(spark, data_dir)
    spine = forecast.forecast_spine(hourly, forecast_date)
    rows = by_series(forecast.with_history(hourly, spine, forecast_date), typed_readings(spark, data_dir))
    rows = history.delayed_lags(rows).where(F.col("_is_spine"))
    rows = calendar.calendar_features(history.same_weekday_lags(rows))
    return features.align_model_features(rows, features.DEFAULT_MODEL_FEATURES)


def day_ahead_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       forecast_date: str | None = None, params: dict | None = None) -> DataFrame:
    target = run_dir(spark, "day_ahead_forecast", out_dir)
    out = forecast.day_ahead_forecast(spark, data_dir, target, forecast_date, params=params)
    return out.select("service_area", "load_profile", "load_segment", "forecast_datetime", "run_id",
                      "predicted_lossadjustedload", "model_version", "created_at", "year", "month", "day")


def meter_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge meter readings arriving as files into the current keyed submissions table (latest restatement wins)."""
    target = run_dir(spark, "meter_stream_upsert", out_dir)
    schema = read_table(spark, data_dir, "meter_readings").schema
    return upsert.run_upsert(spark, f"{data_dir.rstrip('/')}/meter_readings*.parquet", target, schema)


def forecast_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      dates: tuple[str, ...] = ("2025-06-01", "2025-06-15", "2025-07-01"),
                      params: dict | None = None) -> DataFrame:
    """Re-run the day-ahead forecast for past dates, each from the history as it stood the day before."""
    target = run_dir(spark, "forecast_backfill", out_dir)
    return forecast.forecast_backfill(spark, data_dir, target, list(dates), f"{target}/model", params)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluation family of every scored set, as one long table of (section, slice, metric, value)."""
    return evaluate.evaluation_report(scored(spark, data_dir))


def dashboard_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary, last-30-days, period, last-12-months and decision-matrix extracts as CSV."""
    target = run_dir(spark, "dashboard_export", out_dir)
    hourly_view = hourly_forecast_metrics(spark, data_dir)
    return report.dashboard_export(hourly_view, target)


def cross_validate(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Per group and expanding fold (7-day gap): validation accuracy of the load model."""
    table, _ = _feature_table(spark, data_dir)
    return training.cross_validate(table, params)


def _feature_table(spark, data_dir, name="model_search"):
    target = run_dir(spark, name)
    return training_feature_table(spark, data_dir, target), target


def hyperparameter_trials(spark: SparkSession, data_dir: str, n_trials: int = 50, space: dict | None = None) -> DataFrame:
    table, _ = _feature_table(spark, data_dir)
    return training.hyperparameter_trials(table.where(F.col("split") != "test"), n_trials, space)


def tune_and_train(spark: SparkSession, data_dir: str, n_trials: int = 50, space: dict | None = None) -> DataFrame:
    table, target = _feature_table(spark, data_dir)
    return training.tune_and_train(table, target, n_trials, space)


def shapley_selection(spark: SparkSession, data_dir: str, top_n: int = 40, params: dict | None = None) -> DataFrame:
    """Rank features by the mean absolute Shapley value that each group's load model gives them on sampled training rows."""
    target = run_dir(spark, "shapley_selection")
    table = training_feature_table(spark, data_dir, f"{target}/table")
    training.train_load_models(spark, table, target, params)
    models, feature_map = training.load_models(spark, target)
    train = table.where(F.col("split") == "train")
    parts = []
    for (profile, segment), model in models.items():
        rows = train.where((F.col("loadprofile") == profile) & (F.col("segment") == segment))
        vals = attribution.shapley_values(rows, model.stages[-1], feature_map[(profile, segment)], [*SERIES_KEYS, "datetime"])
        parts.append(vals.withColumns({"loadprofile": F.lit(profile), "segment": F.lit(segment)}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return selection.top_by_score(out.select("loadprofile", "segment", "feature", "mean_abs_shap"), "mean_abs_shap", top_n)
