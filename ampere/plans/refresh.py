"""Keep a stored hourly series up to date without building it anew.

The stored table holds the dense series partitioned by day, each series' Final cutoff and a log of runs. A refresh works
out which days of which series can differ: those that readings arrived for, those that pass from Initial to Final
because the cutoff moved, and those that enter or leave the history. Only their readings are read and summed again. An
observed hour also decides the filled hours beside it, so gaps that touch such a day are interpolated anew from the
observed hours around them. Days in which no hour changed are not written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampere import MEASURES, SERIES_KEYS, TARGET
from ampere.functions.expr import add_hours, hour_index
from ampere.operators import clean
from ampere.session import run_dir

TOLERANCE = 0.0005  # measures that differ by no more are equal: sums depend on the order of their parts
CELL = [*SERIES_KEYS, "day"]
HOUR = [*SERIES_KEYS, "datetime"]
VALUES = [*MEASURES, "submission", "is_filled"]


def arrived_before(typed: DataFrame, day: dt.date) -> DataFrame:
    """Typed readings that arrived before 00:00 of ``day``."""
    return typed.where(F.col("created") < F.lit(str(day)).cast("timestamp_ntz"))


def stored_series(spark: SparkSession, path: str) -> DataFrame:
    """The stored series with its partition column ``day``; days that have become empty hold a row without an hour."""
    return spark.read.parquet(f"{path}/hourly").where(F.col("datetime").isNotNull())


def _write_days(rows: DataFrame, path: str) -> None:
    rows.select(*CELL, "datetime", *VALUES).repartition("day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{path}/hourly")


def _log_run(spark: SparkSession, as_of: dt.date, path: str) -> None:
    """A run counts once it is logged: one that stopped earlier is done again from the same start."""
    spark.createDataFrame([(as_of,)], "as_of date").coalesce(1).write.mode("append").parquet(f"{path}/runs")


def store_series(typed: DataFrame, as_of: dt.date, path: str) -> None:
    """Build the hourly series from the readings that arrived before ``as_of`` and store it with its cutoffs."""
    hourly, cutoff = clean.build_hourly_series(arrived_before(typed, as_of), as_of)
    cutoff.write.mode("overwrite").parquet(f"{path}/cutoff/as_of={as_of}")
    _write_days(hourly.withColumn("day", F.to_date("datetime")), path)
    _log_run(typed.sparkSession, as_of, path)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _day_list(df: DataFrame) -> list[dt.date]:
    """Distinct days, for pruning partitions: at most the days of the history."""
    return [r[0] for r in df.select("day").distinct().collect()]


def _days_between(first: Column, last: Column) -> Column:
    """Days from first to last as an array, empty if last comes before first."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def new_cutoffs(recent: DataFrame, before: DataFrame, upper: Column) -> DataFrame:
    """Old and new Final cutoff of every series. A cutoff never goes back, so recent readings decide whether it moves."""
    finals = F.when((F.col("submission") == "Final") & (F.col("day") <= upper), F.col("day"))
    moved = recent.groupBy(*SERIES_KEYS).agg(F.max(finals).alias("_final"))
    old = before.withColumnRenamed("cutoff_date", "old_cutoff")
    return old.join(moved, SERIES_KEYS, "full").select(
        *SERIES_KEYS, "old_cutoff", F.greatest("old_cutoff", "_final").alias("cutoff_date"))


def gaps_of(series: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Runs of hours without an observation: (series, lo, hi), the hours just outside each.

    The time before a series begins and after it ends counts as a gap too: new readings there fill it.
    """
    one_run = hour_index("datetime") - F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("datetime"))
    inner = series.where("is_filled = 1").select(*HOUR, one_run.alias("_run")).groupBy(*SERIES_KEYS, "_run").agg(
        add_hours(F.min("datetime"), -1).alias("lo"), add_hours(F.max("datetime"), 1).alias("hi")).drop("_run")
    ends = series.groupBy(*SERIES_KEYS).agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    before = ends.select(*SERIES_KEYS, add_hours(first_day.cast("timestamp_ntz"), -1).alias("lo"), F.col("first").alias("hi"))
    after = ends.select(*SERIES_KEYS, F.col("last").alias("lo"), add_hours(last_day.cast("timestamp_ntz"), 24).alias("hi"))
    return inner.union(before).union(after).where("lo < hi")


def refresh_series(typed: DataFrame, as_of: dt.date, path: str) -> DataFrame:
    """Bring the stored series to what was known before ``as_of`` and return the hours that changed.

    One row per series and hour: ``change`` is added, removed or revised, with the old and new target and ``is_filled``
    (the old one for removed hours). A run for the day of the last one changes nothing.
    """
    spark = typed.sparkSession
    previous = spark.read.parquet(f"{path}/runs").agg(F.max("as_of")).first()[0]
    if as_of < previous:
        raise ValueError(f"the stored series is newer than {as_of}: {previous}")
    work = run_dir(spark, "series_refresh")
    delay, history = dt.timedelta(days=clean.DELAY_DAYS), dt.timedelta(days=clean.HISTORY_DAYS)
    old_upper, upper = previous - delay, as_of - delay
    first, last = F.lit(upper - history), F.lit(upper)

    known = arrived_before(typed, as_of).where(F.col("rategroup").isNotNull())
    new = (F.col("created") >= F.lit(str(previous)).cast("timestamp_ntz")) | (F.col("tradedate") > F.lit(old_upper))
    recent = known.where(new).select(*SERIES_KEYS, F.col("tradedate").alias("day"), "submission").distinct()
    before = spark.read.parquet(f"{path}/cutoff/as_of={previous}")
    cutoffs = _written(new_cutoffs(recent, before, last), f"{work}/cutoff")

    moved = _days_between(F.greatest(F.date_add("old_cutoff", 1), first), F.col("cutoff_date"))
    dropped = _days_between(F.lit(old_upper - history), F.date_sub(first, 1))
    touched = _written(
        recent.where(F.col("day").between(first, last)).select(*CELL)
        .union(cutoffs.select(*SERIES_KEYS, F.explode(moved))).union(cutoffs.select(*SERIES_KEYS, F.explode(dropped)))
        .distinct(), f"{work}/touched")

    series = stored_series(spark, path)
    near = [F.col(f"g.{k}") == F.col(f"t.{k}") for k in SERIES_KEYS] + [
        F.col("t.day").between(F.to_date("g.lo"), F.to_date("g.hi"))]
    gaps = _written(gaps_of(series, first, last).alias("g").join(touched.alias("t"), near, "left_semi"), f"{work}/gaps")

    # Days whose observed hours the new fills need: touched days, days of their gaps, and one day around them.
    wide = touched.union(gaps.select(*SERIES_KEYS, F.explode(_days_between(F.to_date("lo"), F.to_date("hi")))))
    wide = wide.select(*SERIES_KEYS, F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("day")).distinct()
    # Days in a row form an island, and no fill reaches from one island to another.
    island = F.date_sub("day", F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("day")))
    wide = _written(wide.withColumn("island", island), f"{work}/context")
    around = series.where(F.col("day").isin(_day_list(wide)))

    readings = known.where(F.col("tradedate").isin(_day_list(touched))).join(
        touched.withColumnRenamed("day", "tradedate"), [*SERIES_KEYS, "tradedate"], "left_semi")
    sums = clean.latest_per_natural_key(readings).groupBy(*SERIES_KEYS, "tradedate", "hour", "submission").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.first("datetime").alias("datetime"))
    observed = clean.hourly_rollup(clean.stitch_submissions(sums.join(cutoffs.drop("old_cutoff"), SERIES_KEYS), as_of))
    kept = around.where("is_filled = 0").join(touched, CELL, "left_anti").select(*observed.columns)
    observed = observed.union(kept).withColumn("day", F.to_date("datetime")).join(wide, CELL)
    filled = clean.gap_fill_interpolate(observed, [*SERIES_KEYS, "island"]).withColumn("day", F.to_date("datetime"))

    def replaced(rows: DataFrame) -> DataFrame:
        """Rows that the refresh decides anew: all hours of touched days and the fills of their gaps."""
        inside = [F.col(f"r.{k}") == F.col(f"g.{k}") for k in SERIES_KEYS] + [
            F.col("r.datetime") > F.col("g.lo"), F.col("r.datetime") < F.col("g.hi")]
        beside = rows.where("is_filled = 1").join(touched, CELL, "left_anti").alias("r").join(gaps.alias("g"), inside, "left_semi")
        return rows.join(touched, CELL, "left_semi").select(*HOUR, *VALUES).union(beside.select(*HOUR, *VALUES))

    old = replaced(around).select(*HOUR, F.struct(*VALUES).alias("old"))
    found = old.join(replaced(filled).select(*HOUR, F.struct(*VALUES).alias("new")), HOUR, "full")
    differs = [F.abs(F.col(f"old.{m}") - F.col(f"new.{m}")) > TOLERANCE for m in MEASURES]
    differs += [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("submission", "is_filled")]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        reduce(Column.__or__, differs), "revised")
    changes = _written(found.withColumns({"change": change, "day": F.to_date("datetime")}).where("change is not null"),
                       f"{work}/changes")

    days = _day_list(changes)
    if days:
        same = series.where(F.col("day").isin(days)).join(changes, HOUR, "left_anti").select(*CELL, "datetime", *VALUES)
        rows = same.union(changes.where("new is not null").select(*CELL, "datetime", "new.*"))
        emptied = changes.select("day").distinct().join(rows, "day", "left_anti")
        none = {k: F.lit(None).cast(t) for k, t in rows.dtypes if k != "day"}
        rows = rows.unionByName(emptied.withColumns(none))
        _write_days(_written(rows, f"{work}/days"), path)
    if as_of > previous:
        cutoffs.drop("old_cutoff").write.mode("overwrite").parquet(f"{path}/cutoff/as_of={as_of}")
        _log_run(spark, as_of, path)
    return changes.select(
        *HOUR, "change", F.col(f"old.{TARGET}").alias(f"old_{TARGET}"), F.col(f"new.{TARGET}").alias(f"new_{TARGET}"),
        F.coalesce("new.is_filled", "old.is_filled").alias("is_filled"))
