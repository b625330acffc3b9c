"""Delayed history features of hourly series: lags, moving averages, ratios and export patterns.

All windows partition by the series key. A series holds one row per hour, so
a partition is bounded by the series' time span (about 26,000 rows for three
years) however many raw readings fed it. Look-ups by hour offset use range
frames on a whole-hour index, so they are exact even where hours are absent.
Joins between an hourly table and its own daily aggregates are on keys that
start with the series key, so they reuse the series partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere import COUNT_MEASURES, SERIES_KEYS, TARGET
from ampere.functions.expr import add_hours, clip, div0, flag, hour_index, weekday

DELAY_HOURS = 336


def _hw(keys):
    return Window.partitionBy(*keys).orderBy(hour_index("datetime"))


def hours_back(c: str | F.Column, n: int, keys=SERIES_KEYS) -> F.Column:
    """Value of ``c`` exactly ``n`` hours earlier in the same series, null if that hour is absent."""
    c = F.col(c) if isinstance(c, str) else c
    return F.first(c).over(_hw(keys).rangeBetween(-n, -n))


def mean_hours_back(c: str, lo: int, hi: int, keys=SERIES_KEYS) -> F.Column:
    """Mean of ``c`` over the hours ``hi`` down to ``lo`` before this one (nulls ignored)."""
    return F.avg(F.col(c)).over(_hw(keys).rangeBetween(-hi, -lo))


def per_meter_columns() -> dict[str, F.Column]:
    return {
        "load_per_meter": div0("loadlal", "loadmetercount"),
        "gen_per_meter": div0("genlal", "genmetercount"),
        "net_load_per_meter": div0(TARGET, "metercount"),
        "hourly_gen_ratio": F.least(F.abs(div0("genlal", "loadlal")), F.lit(10.0)),
    }


def per_meter_load(df: DataFrame) -> DataFrame:
    return df.withColumns(per_meter_columns())


def export_state(df: DataFrame) -> DataFrame:
    y = F.col(TARGET)
    r = div0(-F.col("genlal"), F.col("loadlal"))
    return df.withColumns(
        {
            "is_net_export": flag(y < 0),
            "is_net_import": flag(y >= 0),
            "export_level": F.when(r <= 0, 0).when(r <= 0.25, 1).when(r <= 0.75, 2).otherwise(3).cast("int"),
            "abs_net_load": F.least(F.abs(y), F.lit(100000.0)),
        }
    )


def delayed_lags(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Target, export and import flags at 336/360/504/672 hours; per-meter loads at 336/504 hours."""
    y = F.col(TARGET)
    base = df.withColumns(
        {
            "_exp": flag(y < 0).cast("double"),
            "_imp": flag(y >= 0).cast("double"),
            "_lpm": div0("loadlal", "loadmetercount"),
            "_gpm": div0("genlal", "genmetercount"),
        }
    )
    cols = {}
    for n in (336, 360, 504, 672):
        cols[f"lossadjustedload_lag_{n}h"] = hours_back(TARGET, n, keys)
    for n in (336, 360, 504, 672):
        cols[f"is_net_export_lag_{n}h"] = hours_back("_exp", n, keys)
    for n in (336, 360, 504, 672):
        cols[f"is_net_import_lag_{n}h"] = hours_back("_imp", n, keys)
    for n in (336, 504):
        cols[f"load_per_meter_lag_{n}h"] = hours_back("_lpm", n, keys)
    for n in (336, 504):
        cols[f"gen_per_meter_lag_{n}h"] = hours_back("_gpm", n, keys)
    return base.withColumns(cols).drop("_exp", "_imp", "_lpm", "_gpm")


def same_weekday_lags(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return df.withColumns({f"load_same_dow_hour_{w}w": hours_back(TARGET, 168 * w, keys) for w in (2, 3, 4, 5)})


def weekly_growth(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    l336, l504, l672 = (hours_back(TARGET, n, keys) for n in (336, 504, 672))
    staged = df.withColumns({"_l336": l336, "_l504": l504, "_l672": l672})

    def growth(a, b):
        g = F.try_divide(F.col(a), F.col(b)) - 1
        return F.greatest(F.least(F.coalesce(g, F.lit(0.0)), F.lit(1.0)), F.lit(-1.0))

    return staged.withColumns(
        {"load_growth_w2w": growth("_l336", "_l504"), "load_growth_prev_w2w": growth("_l504", "_l672")}
    ).drop("_l336", "_l504", "_l672")


def delayed_moving_average(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return df.withColumns(
        {
            "load_ma_7d": mean_hours_back(TARGET, 336, 503, keys),
            "load_ma_7d_lag_3w": mean_hours_back(TARGET, 504, 671, keys),
        }
    )


MEASURE_LAG_COLUMNS = [TARGET, "genlal", "loadlal", *COUNT_MEASURES]


def measure_lags(df: DataFrame, days=(14, 21, 28, 35), keys=SERIES_KEYS) -> DataFrame:
    return df.withColumns(
        {f"{c}_lag_{d}d": hours_back(c, 24 * d, keys) for c in MEASURE_LAG_COLUMNS for d in days}
    )


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("_date", F.to_date("datetime"))


def daily_gen_load_ratio(df: DataFrame, delay_days: int = 14, keys=SERIES_KEYS) -> DataFrame:
    """Each hour gets ``clip(div0(abs(sum genlal), sum loadlal), 0, 5)`` of the date ``delay_days`` earlier."""
    staged = _with_date(df)
    daily = staged.groupBy(*keys, "_date").agg(
        clip(div0(F.abs(F.sum("genlal")), F.sum("loadlal")), 0.0, 5.0).alias("daily_gen_load_ratio")
    )
    shifted = daily.withColumn("_date", F.date_add("_date", delay_days))
    return staged.join(shifted, [*keys, "_date"], "left").drop("_date")


def daily_duck_ratio(df: DataFrame, delay_days: int = 14, keys=SERIES_KEYS) -> DataFrame:
    """Evening-peak (17..21) over midday-minimum (11..15) of the target ``delay_days`` earlier.

    Only complete days (24 rows) give a ratio; a minimum that is not positive
    gives 1. Other dates take the previous date's value, else the next one's.
    """
    staged = _with_date(df)
    h = F.hour("datetime")
    daily = staged.groupBy(*keys, "_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(h.between(17, 21), F.col(TARGET))).alias("_eve"),
        F.min(F.when(h.between(11, 15), F.col(TARGET))).alias("_mid"),
    )
    ratio = F.when(F.col("_mid") > 0, F.try_divide(F.col("_eve"), F.col("_mid"))).otherwise(F.lit(1.0))
    src = daily.where(F.col("_n") == 24).select(
        *keys, F.date_add("_date", delay_days).alias("_date"), ratio.alias("_r")
    )
    dates = daily.select(*keys, "_date").join(src, [*keys, "_date"], "left")
    fwd = Window.partitionBy(*keys).orderBy(F.col("_date").asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col("_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    dates = dates.withColumn("_f", F.last("_r", ignorenulls=True).over(fwd)).withColumn(
        "_b", F.last("_r", ignorenulls=True).over(bwd)
    )
    dates = dates.select(*keys, "_date", F.coalesce("_r", "_f", "_b").alias("duck_curve_ratio"))
    return staged.join(dates, [*keys, "_date"], "left").drop("_date")


def solar_generation_ratios(df: DataFrame, keys=SERIES_KEYS, delay_hours: int = DELAY_HOURS,
                            caps_from: F.Column | None = None) -> DataFrame:
    """Generation-to-consumption ratios on values ``delay_hours`` earlier, capped at series percentiles.

    With ``caps_from``, only rows that meet it decide the percentiles.
    """
    counted = F.lit(True) if caps_from is None else caps_from
    staged = df.withColumns({"_g": hours_back("genlal", delay_hours, keys), "_l": hours_back("loadlal", delay_hours, keys)})
    staged = staged.withColumns(
        {
            "_glr": div0(F.abs(F.col("_g")), F.col("_l")),
            "_cgr": div0(F.col("_l"), F.col("_g")),
            "generation_ratio": F.abs(div0(F.col("_g"), F.col("_l"))),
        }
    )
    caps = staged.groupBy(*keys).agg(
        F.percentile(F.when(counted, F.col("_glr")), 0.99).alias("_glr99"),
        F.percentile(F.when(counted, F.col("_cgr")), 0.99).alias("_cgr99"),
        F.count(F.lit(1)).alias("_n"),
    )
    j = staged.join(caps, list(keys), "left").withColumns(
        {
            "gen_load_ratio": F.least(F.col("_glr"), F.col("_glr99")),
            "cons_to_gen_ratio": F.least(F.col("_cgr"), F.col("_cgr99")),
        }
    )
    p75 = j.groupBy(*keys).agg(F.percentile(F.when(counted, F.col("gen_load_ratio")), 0.75).alias("_p75"))
    j = j.join(p75, list(keys), "left")
    j = j.withColumn("is_high_gen_period", flag((F.col("_n") > 3) & (F.col("gen_load_ratio") > F.col("_p75"))))
    return j.drop("_g", "_l", "_glr", "_cgr", "_glr99", "_cgr99", "_n", "_p75")


def meter_count_features(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Meter-count level by weekday and hour, delayed weekly mean (336..503 hours back) and ratio to it."""
    dow_hour = Window.partitionBy(*keys, weekday("datetime"), F.hour("datetime"))
    cols = {"gen_meter_ratio": div0("genmetercount", "loadmetercount")}
    for c in COUNT_MEASURES:
        cols[f"dow_{c}"] = F.avg(c).over(dow_hour)
        cols[f"{c}_ma7d"] = mean_hours_back(c, 336, 503, keys)
    staged = df.withColumns(cols)
    return staged.withColumns(
        {f"{c}_ratio_to_ma": F.coalesce(F.try_divide(F.col(c), F.col(f"{c}_ma7d")), F.lit(1.0)) for c in COUNT_MEASURES}
    )


def export_probability(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Share of net-export hours at this hour over days t-43..t-14, and at this weekday-hour 2..5 weeks back.

    Each defaults to 0.5 with no value in its frame.
    """
    day = F.datediff(F.to_date("datetime"), F.lit("1970-01-01").cast("date"))
    staged = df.withColumns({"_x": flag(F.col(TARGET) < 0).cast("double"), "_day": day, "_h": F.hour("datetime")})
    by_hour = Window.partitionBy(*keys, "_h").orderBy("_day").rangeBetween(-43, -14)
    staged = staged.withColumn("_wk", F.floor(F.col("_day") / 7)).withColumn("_dow", weekday("datetime"))
    by_dow = Window.partitionBy(*keys, "_h", "_dow").orderBy("_wk").rangeBetween(-5, -2)
    out = staged.withColumns(
        {
            "historical_export_probability_by_hour": F.coalesce(F.avg("_x").over(by_hour), F.lit(0.5)),
            "historical_export_probability_by_hour_dow": F.coalesce(F.avg("_x").over(by_dow), F.lit(0.5)),
        }
    )
    return out.drop("_x", "_day", "_h", "_wk", "_dow")


def transition_frequency(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Mean day-to-day flip of the export flag per hour of day, and whether it exceeds the series' hourly mean."""
    staged = df.withColumns({"_x": flag(F.col(TARGET) < 0), "_h": F.hour("datetime")})
    w = Window.partitionBy(*keys, "_h").orderBy("datetime")
    staged = staged.withColumn("_chg", F.coalesce(F.abs(F.col("_x") - F.lag("_x").over(w)), F.lit(0)).cast("double"))
    per_hour = staged.groupBy(*keys, "_h").agg(F.avg("_chg").alias("historical_transition_frequency_by_hour"))
    per_hour = per_hour.withColumn(
        "high_transition_probability_hour",
        flag(
            F.col("historical_transition_frequency_by_hour")
            > F.avg("historical_transition_frequency_by_hour").over(Window.partitionBy(*keys))
        ),
    )
    return staged.join(per_hour, [*keys, "_h"], "left").drop("_x", "_h", "_chg")


def net_load_crossings(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Every hour at which a series' net load changes sign from the hour before.

    Export means net load below zero. A crossing is an hour whose export state
    differs from that of the immediately preceding hour of the same series;
    the first hour of a series has none. Each crossing carries its direction
    (``to_export`` or ``to_import``), the loads on both sides, the one-hour
    ramp across it and the mean hourly ramp over the three hours around it
    (from two hours before to one hour after; null at a series edge or gap).
    These are the hours where solar output pushes the duck curve through zero.
    """
    w = Window.partitionBy(*keys).orderBy("datetime")
    y = F.col(TARGET)
    staged = df.select(
        *keys, "datetime", y.alias("_y"), F.col("is_filled").alias("_filled"),
        F.lag("datetime").over(w).alias("_t1"), F.lag(y).over(w).alias("_y1"),
        F.lag("is_filled").over(w).alias("_f1"),
        F.lag("datetime", 2).over(w).alias("_t2"), F.lag(y, 2).over(w).alias("_y2"),
        F.lead("datetime").over(w).alias("_tn"), F.lead(y).over(w).alias("_yn"),
    )
    one_hour_before = add_hours("datetime", F.lit(-1))
    crossing = (F.col("_t1") == one_hour_before) & ((F.col("_y") < 0) != (F.col("_y1") < 0))
    around = (F.col("_t2") == add_hours("datetime", F.lit(-2))) & (F.col("_tn") == add_hours("datetime", F.lit(1)))
    return staged.where(crossing).select(
        *keys,
        F.to_date("datetime").alias("tradedate"),
        F.hour("datetime").cast("int").alias("hour"),
        F.when(F.col("_y") < 0, "to_export").otherwise("to_import").alias("direction"),
        F.col("_y1").alias("load_before"),
        F.col("_y").alias("load_after"),
        (F.col("_y") - F.col("_y1")).alias("ramp_rate"),
        F.when(around, (F.col("_yn") - F.col("_y2")) / 3).alias("ramp_3h"),
        F.greatest(F.col("_filled"), F.col("_f1")).cast("int").alias("is_filled"),
    )
