"""Follow readings through their submissions: what was known when, which Finals are missing, who drives the peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere import MEASURES, SERIES_KEYS, TARGET
from ampere.functions.expr import hour_index
from ampere.operators.clean import DEFAULT_AS_OF, DELAY_DAYS, HISTORY_DAYS

SLOT = ["tradedate", "hour", "service_area", "loadprofile", "rategroup"]
FINAL_DAYS = 48  # usual age of a trade day when its Final readings arrive


def reading_history(typed: DataFrame) -> DataFrame:
    """Every reading that was the best known one of its slot for some time, with that time.

    A slot is an hour of a rate group. Final readings go before Initial ones, then the latest arrival, then the larger
    ``reading_id``. ``valid_to`` is null while nothing has replaced a reading. Re-delivered copies change nothing.
    Rows are shuffled once, by ranges of trade date, so each task also writes few days.
    """
    final = F.col("submission") == "Final"
    rows = typed.select(*SLOT, "created", "submission", "reading_id", *MEASURES)
    rows = rows.repartitionByRange("tradedate", "service_area", "loadprofile", "hour")
    best = rows.groupBy(*SLOT, "created").agg(
        F.max_by(F.struct("submission", "reading_id", *MEASURES), F.struct(final, "reading_id")).alias("r"))
    best = best.select(*SLOT, "created", "r.*").withColumn("settled", F.min(F.when(final, F.col("created"))).over(Window.partitionBy(*SLOT)))
    best = best.where(final | F.col("settled").isNull() | (F.col("created") < F.col("settled")))
    order = Window.partitionBy(*SLOT).orderBy("created")
    return best.select(
        *SLOT, F.row_number().over(order).alias("version"), F.col("created").alias("valid_from"),
        F.lead("created").over(order).alias("valid_to"), "submission", "reading_id", *MEASURES)


def missing_finals(typed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Initial readings that the hourly series leaves out because their Final never came, per series and trade date.

    Up to a series' last Final day the series is built from Final readings alone. ``empty_hours`` counts the hours that
    have no Final reading of the series at all, so the gap fill invents them. ``overdue_days`` is negative while the Final may still
    come in time. Series without any Final lose nothing.
    """
    initial, final = F.col("submission") == "Initial", F.col("submission") == "Final"
    rows = typed.where(F.col("rategroup").isNotNull()).select(*SLOT, "segment", "submission", "created", "reading_id", TARGET)
    slots = rows.repartition("service_area", "loadprofile", "tradedate", "hour").groupBy(*SLOT, "segment").agg(
        F.max(final).alias("settled"),
        F.max_by(F.struct(TARGET), F.when(initial, F.struct("created", "reading_id"))).alias("initial"))
    lost = ~F.col("settled")
    hours = slots.groupBy(*SERIES_KEYS, "tradedate", "hour").agg(
        F.count_if(lost).alias("lost"), F.max("settled").alias("settled"),
        F.sum(F.when(lost, F.coalesce(f"initial.{TARGET}", F.lit(0.0)))).alias("load"))
    days = hours.groupBy(*SERIES_KEYS, "tradedate").agg(
        F.sum("lost").alias("lost_readings"), F.count_if(F.col("lost") > 0).cast("int").alias("lost_hours"),
        F.count_if(~F.col("settled")).cast("int").alias("empty_hours"), F.sum("load").alias("lost_load"), F.max("settled").alias("settled"))
    today = F.lit(str(as_of)).cast("date")
    last = F.date_sub(today, DELAY_DAYS)
    days = days.where(F.col("tradedate").between(F.date_sub(last, HISTORY_DAYS), last))
    cutoff = F.max(F.when(F.col("settled"), F.col("tradedate"))).over(Window.partitionBy(*SERIES_KEYS))
    return days.withColumn("cutoff", cutoff).where((F.col("tradedate") <= F.col("cutoff")) & (F.col("lost_readings") > 0)).select(
        *SERIES_KEYS, "tradedate", "lost_readings", "lost_hours", "empty_hours", "lost_load",
        (F.datediff(today, "tradedate") - FINAL_DAYS).alias("overdue_days"))


def coincident_peaks(hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Each month's peak hour of a portfolio, and what every series draws in it.

    The areas of one time zone form a portfolio, since only their local hours coincide. Hours in which no series was
    observed cannot be the peak; the earliest of equal hours counts. Series of areas that are not listed are left out.
    """
    rows = hourly.join(areas.select(F.col("area_code").alias("service_area"), "timezone"), "service_area").select(
        "timezone", F.trunc(F.to_date("datetime"), "month").alias("month"), *SERIES_KEYS, "datetime", TARGET, "is_filled")
    totals = rows.groupBy("timezone", "month", "datetime").agg(F.sum(TARGET).alias("total_load"), F.min("is_filled").alias("filled"))
    peaks = totals.where("filled = 0").groupBy("timezone", "month").agg(
        F.max_by(F.struct(F.col("datetime").alias("peak_datetime"), "total_load"), F.struct("total_load", -hour_index("datetime"))).alias("peak"))
    at_peak = F.when(F.col("datetime") == F.col("peak.peak_datetime"), F.col(TARGET))
    found = rows.join(peaks, ["timezone", "month"]).groupBy("timezone", "month", *SERIES_KEYS).agg(
        F.first("peak").alias("peak"), F.max(at_peak).alias("coincident_load"), F.max(TARGET).alias("own_peak"))
    ratio = lambda whole: F.when(F.col(whole) > 0, F.col("coincident_load") / F.col(whole))
    return found.where("coincident_load is not null").select("timezone", "month", *SERIES_KEYS, "peak.*", "coincident_load", "own_peak").select(
        "timezone", "month", *SERIES_KEYS, "peak_datetime", "total_load", "coincident_load", ratio("total_load").alias("share"),
        "own_peak", ratio("own_peak").alias("coincidence_factor"))
