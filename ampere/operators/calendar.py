"""Calendar, time-of-day and holiday features: column expressions over any table with a ``datetime``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampere.functions.expr import flag, in_band, weekday


def calendar_columns(ts: str = "datetime") -> dict[str, F.Column]:
    t = F.col(ts)
    h = F.hour(t)
    dow = weekday(t)
    return {
        "hour": h.cast("int"),
        "dow": dow.cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "day_of_year": F.dayofyear(t).cast("int"),
        "hour_of_week": (dow * 24 + h).cast("int"),
        "is_weekend": flag(dow >= 5),
        "is_business_hour": flag((dow < 5) & (h >= 8) & (h < 18)),
        "is_morning": flag((h >= 6) & (h < 11)),
        "is_afternoon": flag((h >= 11) & (h < 18)),
        "is_evening": flag((h >= 18) & (h < 22)),
        "is_night": flag((h >= 22) | (h < 6)),
        "is_month_start": flag(F.dayofmonth(t) == 1),
        "is_month_end": flag(F.to_date(t) == F.last_day(t)),
        "is_monday": flag(dow == 0),
        "is_friday": flag(dow == 4),
        "is_saturday": flag(dow == 5),
        "is_sunday": flag(dow == 6),
    }


def calendar_features(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.withColumns(calendar_columns(ts))


# Periods used for the sine/cosine encodings.
CYCLES = {"hour": 24.0, "dow": 7.0, "month": 12.0, "day_of_year": 365.25}


def cyclical_columns(ts: str = "datetime") -> dict[str, F.Column]:
    t = F.col(ts)
    parts = {"hour": F.hour(t), "dow": weekday(t), "month": F.month(t), "day_of_year": F.dayofyear(t)}
    out = {}
    for name, period in CYCLES.items():
        angle = F.lit(2 * math.pi) * parts[name] / F.lit(period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def cyclical_encoding(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.withColumns(cyclical_columns(ts))


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Per date: whether it is a holiday, the day before one, or the day after one (observed days included)."""
    days = holidays.select(F.col("holiday_date").cast("date").alias("d")).distinct()
    marks = days.select(
        F.explode(
            F.array(
                F.struct(F.col("d").alias("date"), F.lit(1).alias("h"), F.lit(0).alias("b"), F.lit(0).alias("a")),
                F.struct(F.date_sub("d", 1).alias("date"), F.lit(0).alias("h"), F.lit(1).alias("b"), F.lit(0).alias("a")),
                F.struct(F.date_add("d", 1).alias("date"), F.lit(0).alias("h"), F.lit(0).alias("b"), F.lit(1).alias("a")),
            )
        ).alias("m")
    ).select("m.*")
    return marks.groupBy("date").agg(
        F.max("h").alias("is_holiday"), F.max("b").alias("is_day_before_holiday"), F.max("a").alias("is_day_after_holiday")
    )


def holiday_flags(df: DataFrame, holidays: DataFrame, ts: str = "datetime") -> DataFrame:
    """Flag hours on, just before and just after the days of a holiday table."""
    cal = holiday_calendar(holidays)
    j = df.withColumn("_date", F.to_date(ts)).join(cal, F.col("_date") == cal["date"], "left").drop("date", "_date")
    return j.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in ("is_holiday", "is_day_before_holiday", "is_day_after_holiday")}
    )


# Load-shape periods of the day, inclusive hour ranges.
LOAD_PERIODS = {
    "is_morning_peak": (6, 9),
    "is_solar_period": (9, 16),
    "is_solar_window": (9, 16),
    "is_evening_ramp": (14, 18),
    "is_solar_evening_ramp": (16, 20),
    "is_evening_peak": (17, 21),
    "is_solar_peak": (11, 14),
    "is_morning_rise": (6, 8),
    "is_morning_transition_period": (7, 10),
    "is_evening_transition_period": (16, 19),
}


def load_period_flags(df: DataFrame, ts: str = "datetime") -> DataFrame:
    h = F.hour(F.col(ts))
    return df.withColumns({name: flag(h.between(lo, hi)) for name, (lo, hi) in LOAD_PERIODS.items()})


# Windows of the day as [start, end) hours; night wraps past midnight.
DAY_WINDOWS = [
    ("early_morning", "is_early_morning", 5, 8),
    ("morning_ramp", "is_morning_ramp", 8, 11),
    ("midday", "is_midday", 11, 15),
    ("afternoon_decline", "is_afternoon_decline", 15, 17),
    ("evening_ramp", "is_evening_ramp_refined", 17, 20),
    ("night_period", "is_night_period", 20, 5),
]


def period_position(df: DataFrame, ts: str = "datetime") -> DataFrame:
    h = F.hour(F.col(ts))
    out = {}
    for _, flag_name, start, end in DAY_WINDOWS:
        out[flag_name] = flag(in_band(h, start, end))
    for name, _, start, end in DAY_WINDOWS:
        span = (end - start) % 24
        inside = in_band(h, start, end)
        out[f"{name}_position"] = F.when(inside, F.pmod(h - start, F.lit(24)) / F.lit(float(span))).otherwise(0.0)
    out["hour_of_day_position"] = h / F.lit(24.0)
    out["morning_ramp_hour"] = F.when(in_band(h, 8, 11), (h - 8).cast("double")).otherwise(0.0)
    out["evening_ramp_hour"] = F.when(in_band(h, 17, 20), (h - 17).cast("double")).otherwise(0.0)
    return df.withColumns(out)
