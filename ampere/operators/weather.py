"""Hourly weather features per site, and their join onto the hourly load series.

Features are computed per site before they meet the series, so a site's
weather is derived once however many series use it. Site windows hold one
row per hour, bounded by the covered time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere import SERIES_KEYS
from ampere.functions.expr import add_hours, clip, nan_to_null
from ampere.sources.weather import WEATHER_VARIABLES, expand_payloads, payload_hours

HDD_BASE = 18.3
CDD_BASE = 23.9
HEAT_IMPACT_BASE = 25.0


def archive(hourly_weather: DataFrame) -> DataFrame:
    return hourly_weather.where(F.col("kind") == "archive")


def weather_splice(hourly_weather: DataFrame, today: str) -> DataFrame:
    """Observed weather for hours before ``today``, forecast weather from ``today`` on."""
    start = F.lit(today).cast("date").cast("timestamp_ntz")
    keep = ((F.col("kind") == "archive") & (F.col("datetime") < start)) | (
        (F.col("kind") == "forecast") & (F.col("datetime") >= start)
    )
    return hourly_weather.where(keep).select("site_id", "datetime", F.col("kind").alias("source"), *WEATHER_VARIABLES)


def fill_forward_backward(df: DataFrame, cols: list[str], keys: list[str], time: str = "datetime") -> DataFrame:
    """Per key in time order: a null takes the latest earlier value, else the earliest later one."""
    fwd = Window.partitionBy(*keys).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumns({f"_f_{c}": F.last(c, ignorenulls=True).over(fwd) for c in cols})
    staged = staged.withColumns({f"_b_{c}": F.last(c, ignorenulls=True).over(bwd) for c in cols})
    return staged.withColumns({c: F.coalesce(F.col(c), F.col(f"_f_{c}"), F.col(f"_b_{c}")) for c in cols}).drop(
        *[f"_f_{c}" for c in cols], *[f"_b_{c}" for c in cols]
    )


def weather_fill(hourly_weather: DataFrame) -> DataFrame:
    arch = archive(hourly_weather).select("site_id", "datetime", *WEATHER_VARIABLES)
    return fill_forward_backward(arch, WEATHER_VARIABLES, ["site_id"])


def site_of_area(areas: DataFrame) -> DataFrame:
    return areas.select(F.col("area_code").alias("service_area"), F.col("site_id").cast("long").alias("site_id"))


def weather_join(hourly: DataFrame, areas: DataFrame, hourly_weather: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Left-join each series hour to its site's observed weather, then fill per series (previous, else next)."""
    arch = archive(hourly_weather).select("site_id", "datetime", *WEATHER_VARIABLES)
    with_site = hourly.join(site_of_area(areas), ["service_area"], "left")
    j = with_site.join(arch, ["site_id", "datetime"], "left")
    return fill_forward_backward(j, WEATHER_VARIABLES, list(keys))


def weather_forecast_accuracy(payloads: DataFrame) -> DataFrame:
    """Bias and error of forecast weather against observed weather, per site, variable and days of lead.

    Every forecast counts, also where later ones cover the same hour. A pair with a null or NaN on either side is left
    out for its variable.
    """
    observed = archive(expand_payloads(payloads.where(F.col("kind") == "archive"))).select(
        "site_id", "datetime", F.struct(*WEATHER_VARIABLES).alias("o"))
    elements = payload_hours(payloads.where(F.col("kind") == "forecast"))
    forecast = elements.groupBy("site_id", "fetched_at", "start_utc", "datetime").agg(
        F.min_by(F.struct(*WEATHER_VARIABLES), "_utc").alias("f"))
    pairs = forecast.join(observed, ["site_id", "datetime"]).withColumn(
        "lead_days", F.datediff(F.to_date("datetime"), F.to_date("fetched_at")))
    off = {v: nan_to_null(F.col(f"f.{v}") - F.col(f"o.{v}")) for v in WEATHER_VARIABLES}
    sums = pairs.groupBy("site_id", "lead_days").agg(*[
        F.struct(F.lit(v).alias("variable"), F.count(d).alias("n"), F.avg(d).alias("bias"), F.avg(F.abs(d)).alias("mae"),
                 F.sqrt(F.avg(d * d)).alias("rmse")).alias(v) for v, d in off.items()])
    return sums.select("site_id", "lead_days", F.explode(F.array(*WEATHER_VARIABLES)).alias("r")).where("r.n > 0").select(
        F.col("site_id").cast("long"), "r.variable", "lead_days", "r.n", "r.bias", "r.mae", "r.rmse")


def weather_day_complete(hourly_weather: DataFrame, day: str) -> DataFrame:
    """Forecast weather cut to ``day`` and padded to its 24 wall-clock hours for every site with a payload."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    sites = hourly_weather.select("site_id").distinct()
    spine = sites.select("site_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")).select(
        "site_id", add_hours(start, F.col("_h")).alias("datetime")
    )
    fc = hourly_weather.where(F.col("kind") == "forecast").select("site_id", "datetime", *WEATHER_VARIABLES)
    return spine.join(fc, ["site_id", "datetime"], "left")


def daily_temperature_range(weather: DataFrame) -> DataFrame:
    w = Window.partitionBy("site_id", F.to_date("datetime"))
    out = weather.withColumns(
        {"daily_min_temp": F.min("temperature_2m").over(w), "daily_max_temp": F.max("temperature_2m").over(w)}
    )
    return out.withColumn("daily_temp_range", F.col("daily_max_temp") - F.col("daily_min_temp"))


def radiation_features(weather: DataFrame) -> DataFrame:
    """Total radiation, share of the site-day maximum, daylight, and a direct/diffuse ratio capped at the site p99."""
    total = F.coalesce(F.col("shortwave_radiation"), F.col("direct_radiation") + F.col("diffuse_radiation"))
    staged = weather.withColumns(
        {
            "total_radiation": total,
            # 0 unless diffuse radiation is positive (a missing diffuse value counts as 0 too, also in the
            # site's 99th percentile); a missing direct value over positive diffuse stays null.
            "_ratio": F.when(F.col("diffuse_radiation") > 0,
                             F.try_divide(F.col("direct_radiation"), F.col("diffuse_radiation")))
            .otherwise(F.lit(0.0)),
        }
    )
    staged = staged.withColumn("_daymax", F.max("total_radiation").over(Window.partitionBy("site_id", F.to_date("datetime"))))
    p99 = staged.groupBy("site_id").agg(F.percentile("_ratio", 0.99).alias("_p99"))
    j = staged.join(p99, ["site_id"], "left")
    potential = F.when(F.col("_daymax") > 0, F.try_divide(F.col("total_radiation"), F.col("_daymax"))).otherwise(0.0)
    out = j.withColumns(
        {
            "total_radiation": F.coalesce(F.col("total_radiation"), F.lit(0.0)),
            "solar_potential": F.coalesce(potential, F.lit(0.0)),
            "solar_daylight": F.coalesce(F.col("is_day"), F.lit(0.0)),
            "direct_diffuse_ratio": F.coalesce(clip("_ratio", 0.0, F.col("_p99")), F.lit(0.0)),
        }
    )
    return out.drop("_ratio", "_daymax", "_p99")


def _ratio_or_zero(a: str, b: str) -> F.Column:
    a, b = F.col(a), F.col(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(b > 0, F.try_divide(a, b)).otherwise(0.0)


def _positive_part(x: F.Column) -> F.Column:
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x, F.lit(0.0)))


def weather_derived(weather: DataFrame) -> DataFrame:
    t = F.col("temperature_2m")
    h = F.hour("datetime")
    return weather.withColumns(
        {
            "temperature_difference": F.col("apparent_temperature") - t,
            "heating_degree_hours": _positive_part(F.lit(HDD_BASE) - t),
            "cooling_degree_hours": _positive_part(t - F.lit(CDD_BASE)),
            "direct_radiation_ratio": _ratio_or_zero("direct_radiation", "shortwave_radiation"),
            "radiation_ratio": _ratio_or_zero("direct_radiation", "diffuse_radiation"),
            "morning_temp": F.when(h.between(6, 9), t).otherwise(0.0),
            "evening_temp": F.when(h.between(17, 22), t).otherwise(0.0),
            "solar_window_cloudcover": F.when(h.between(9, 16), F.col("cloudcover") / 100.0).otherwise(0.0),
        }
    )


def weather_interactions(derived: DataFrame) -> DataFrame:
    w, rh, t = F.col("windspeed_10m"), F.col("relativehumidity_2m"), F.col("temperature_2m")
    hd, cd = F.col("heating_degree_hours"), F.col("cooling_degree_hours")
    h = F.hour("datetime")
    cols = {
        "wind_heating_effect": w * hd / 10.0,
        "wind_cooling_effect": w * cd / 10.0,
        "humidity_cooling_impact": rh * cd / 100.0,
        "evening_humidity_discomfort": rh * _positive_part(F.col("evening_temp") - F.lit(CDD_BASE)) / 100.0,
        "solar_temp_impact": F.when(h.between(9, 16), _positive_part(t - F.lit(HEAT_IMPACT_BASE)) / 100.0).otherwise(0.0),
    }
    return derived.withColumns({k: F.coalesce(v, F.lit(0.0)) for k, v in cols.items()})


def weather_average_fallback(weather: DataFrame, cols=WEATHER_VARIABLES) -> DataFrame:
    """Fill nulls with the site's mean for that calendar month and hour; count the values filled per row."""
    w = Window.partitionBy("site_id", F.month("datetime"), F.hour("datetime"))
    staged = weather.withColumns({f"_m_{c}": F.avg(c).over(w) for c in cols})
    used = sum((F.col(c).isNull() & F.col(f"_m_{c}").isNotNull()).cast("int") for c in cols)
    staged = staged.withColumn("used_fallback", used.cast("int"))
    return staged.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in cols}).drop(*[f"_m_{c}" for c in cols])
