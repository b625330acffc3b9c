"""Reconciliation and cleaning of meter submissions into dense hourly series.

The flow is: latest restatement per natural key -> per-series Final cutoff ->
stitch Final and Initial rows at the cutoff -> hourly sum -> gap fill with
linear interpolation. Raw data is shuffled once (by a prefix of the natural
key, which also serves the hourly sum); the hourly table is shuffled once by
series for every window that follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere import MEASURES, SERIES_KEYS, TARGET
from ampere.functions.expr import add_days, add_hours, flag, hour_index
from ampere.operators.dealing import by_series
from ampere.operators.quantiles import grouped_percentiles
from ampere.sources.meter import NATURAL_KEY

DELAY_DAYS = 14
HISTORY_DAYS = 1095
DEFAULT_AS_OF = dt.date(2025, 7, 14)


def _date(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    return F.lit(str(value)).cast("date")


def latest_per_natural_key(typed: DataFrame) -> DataFrame:
    """Keep one row per natural key: the latest ``created``, ties to the larger ``reading_id``.

    Re-delivered copies share every value, so this also removes them. The
    shuffle is on (area, profile, tradedate, hour, submission), a prefix of the
    natural key that the hourly sum downstream can reuse, and which spreads a
    hot area over its hours.
    """
    spread = typed.repartition("service_area", "loadprofile", "tradedate", "hour", "submission")
    cols = [c for c in typed.columns if c not in NATURAL_KEY]
    picked = spread.groupBy(*NATURAL_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("created", "reading_id")).alias("_row")
    )
    return picked.select(*NATURAL_KEY, "_row.*")


def final_cutoff(per_hour: DataFrame, as_of, delay_days: int = DELAY_DAYS, keys=SERIES_KEYS) -> DataFrame:
    """Per series: the latest trade date with a Final row, at most ``as_of - delay_days``."""
    limit = F.date_sub(_date(as_of), delay_days)
    return per_hour.groupBy(*keys).agg(
        F.max(F.when((F.col("submission") == "Final") & (F.col("tradedate") <= limit), F.col("tradedate"))).alias(
            "cutoff_date"
        )
    )


def with_final_cutoff(per_hour: DataFrame, as_of, delay_days: int = DELAY_DAYS, keys=SERIES_KEYS) -> DataFrame:
    """Attach each series' cutoff to its series-hour rows.

    ``per_hour`` holds at most two rows (Initial, Final) per series and hour,
    so a series partition is bounded by its time span. Computing the cutoff as
    a window also leaves the rows hash-partitioned by series, which the hourly
    sum and the gap fill that follow reuse without another shuffle.
    """
    limit = F.date_sub(_date(as_of), delay_days)
    final_date = F.when((F.col("submission") == "Final") & (F.col("tradedate") <= limit), F.col("tradedate"))
    return per_hour.withColumn("cutoff_date", F.max(final_date).over(Window.partitionBy(*keys)))


def stitch_submissions(
    per_hour: DataFrame, as_of, delay_days: int = DELAY_DAYS, history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Final rows up to the cutoff, Initial rows after it up to ``as_of - D``; Initial only without a Final.

    This is a UNION ALL split at one date: a day missing from Final is not
    filled from Initial. ``per_hour`` must carry ``cutoff_date``.
    """
    upper = F.date_sub(_date(as_of), delay_days)
    lower = F.date_sub(upper, history_days)
    keep_final = (F.col("submission") == "Final") & (F.col("tradedate") <= F.col("cutoff_date"))
    keep_initial = (F.col("submission") == "Initial") & (
        F.col("cutoff_date").isNull() | (F.col("tradedate") > F.col("cutoff_date"))
    )
    keep = (keep_final | keep_initial) & (F.col("tradedate") <= upper) & (F.col("tradedate") >= lower)
    return per_hour.where(keep).drop("cutoff_date")


def hourly_rollup(rows: DataFrame, keys=SERIES_KEYS, measures=MEASURES) -> DataFrame:
    """Sum the measures per series and hour; a group whose values are all null sums to 0."""
    return rows.groupBy(*keys, "datetime").agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures],
        F.min("submission").alias("submission"),
    )


def gap_fill_interpolate(hourly: DataFrame, keys=SERIES_KEYS, measures=MEASURES) -> DataFrame:
    """Add every missing hour between a series' first and last hour, interpolating each measure in time.

    Each observed hour looks ahead to the next observed hour of its series and
    emits itself plus the hours in between, so the spine and the interpolation
    come from one window with no join. ``is_filled`` is 1 on added hours.
    """
    w = Window.partitionBy(*keys).orderBy("datetime")
    nxt = F.lead(F.struct(F.col("datetime"), *[F.col(m) for m in measures])).over(w)
    step = hourly.withColumn("_next", nxt).withColumn(
        "_gap", F.coalesce(hour_index("_next.datetime") - hour_index("datetime"), F.lit(1))
    )
    step = step.withColumn("_k", F.explode(F.sequence(F.lit(0), F.greatest(F.col("_gap") - 1, F.lit(0)))))
    frac = F.col("_k") / F.col("_gap")
    out = {
        "datetime": add_hours("datetime", F.col("_k")),
        "submission": F.when(F.col("_k") == 0, F.col("submission")),
        "is_filled": flag(F.col("_k") > 0),
    }
    for m in measures:
        out[m] = F.when(F.col("_k") == 0, F.col(m)).otherwise(
            F.col(m) + (F.col(f"_next.{m}") - F.col(m)) * frac
        )
    return step.withColumns(out).select(*keys, "datetime", *measures, "submission", "is_filled")


def build_hourly_series(
    typed: DataFrame, as_of=DEFAULT_AS_OF, delay_days: int = DELAY_DAYS, measures=MEASURES,
) -> tuple[DataFrame, DataFrame]:
    """Typed valid submissions to (dense hourly series, per-series cutoff).

    Re-delivered copies need not be removed first: they share a natural key
    and collapse in ``latest_per_natural_key``. Raw rows are shuffled once;
    the series-hour rows are shuffled once more, by series. Only ``measures``
    are carried: the latest-row pick keeps whole rows, which column pruning
    cannot see through, so a job that needs only the target names it here and
    its scan and both shuffles stay that narrow. The choice of row does not
    depend on the measures, so every measure's values are the same either way.
    """
    measures = list(measures)
    carried = [c for c in typed.columns if c not in MEASURES or c in measures]
    latest = latest_per_natural_key(typed.select(*carried).where(F.col("rategroup").isNotNull()))
    # Pre-aggregate rate groups to series-hours; this reuses the shuffle above.
    per_hour = latest.groupBy(*SERIES_KEYS, "tradedate", "hour", "submission").agg(
        *[F.sum(m).alias(m) for m in measures],
        F.first("datetime").alias("datetime"),
    )
    with_cutoff = with_final_cutoff(by_series(per_hour, typed), as_of, delay_days)
    cutoff = with_cutoff.groupBy(*SERIES_KEYS).agg(F.max("cutoff_date").alias("cutoff_date"))
    stitched = stitch_submissions(with_cutoff, as_of, delay_days)
    hourly = hourly_rollup(stitched, measures=measures)
    return gap_fill_interpolate(hourly, measures=measures), cutoff


def time_interpolate(df: DataFrame, cols: list[str], keys=SERIES_KEYS, time: str = "datetime") -> DataFrame:
    """Fill nulls linearly in time between known values; leading and trailing nulls take the nearest value.

    The previous known value comes from a running frame in ascending order and
    the next one from a running frame in descending order, so the cost stays
    linear in the series length.
    """
    t = hour_index(time).cast("double")
    asc = Window.partitionBy(*keys).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn("_t", t)
    for c in cols:
        staged = staged.withColumns(
            {
                f"_pv_{c}": F.last(F.col(c), ignorenulls=True).over(asc),
                f"_pt_{c}": F.last(F.when(F.col(c).isNotNull(), F.col("_t")), ignorenulls=True).over(asc),
            }
        )
    for c in cols:
        staged = staged.withColumns(
            {
                f"_nv_{c}": F.last(F.col(c), ignorenulls=True).over(desc),
                f"_nt_{c}": F.last(F.when(F.col(c).isNotNull(), F.col("_t")), ignorenulls=True).over(desc),
            }
        )
    filled = {}
    for c in cols:
        pv, pt, nv, nt = (F.col(f"_{x}_{c}") for x in ("pv", "pt", "nv", "nt"))
        interp = pv + (nv - pv) * F.try_divide(F.col("_t") - pt, nt - pt)
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pv.isNull(), nv)
            .when(nv.isNull(), pv)
            .when(nt == pt, pv)
            .otherwise(interp)
        )
    helper = [x for x in staged.columns if x.startswith("_")]
    return staged.withColumns(filled).drop(*helper)


def limited_fill(df: DataFrame, col: str = TARGET, limit: int = 2, keys=SERIES_KEYS) -> DataFrame:
    """Carry the last known value forward at most ``limit`` rows, then interpolate the rest in time."""
    w = Window.partitionBy(*keys).orderBy("datetime").rowsBetween(-limit, 0)
    carried = df.withColumn(col, F.coalesce(F.col(col), F.last(F.col(col), ignorenulls=True).over(w)))
    return time_interpolate(carried, [col], keys)


def iqr_outlier_cap(hourly: DataFrame, col: str = TARGET, keys=SERIES_KEYS, count_k: float = 1.5, clip_k: float = 3.0) -> DataFrame:
    """Count values outside Q1/Q3 +- 1.5 IQR per series and clip each value at +- 3 IQR.

    The quartiles come from an exact per-series aggregate over the hourly grid
    (bounded by the series' time span) and are joined back.
    """
    stats = hourly.groupBy(*keys).agg(
        F.percentile(col, 0.25).alias("q1"), F.percentile(col, 0.75).alias("q3")
    )
    j = hourly.join(stats, list(keys), "left")
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col(col) < F.col("q1") - count_k * iqr) | (F.col(col) > F.col("q3") + count_k * iqr)
    counts = j.groupBy(*keys).agg(F.count_if(outside).alias("outliers_15"))
    j = j.join(counts, list(keys), "left")
    lo = F.col("q1") - clip_k * iqr
    hi = F.col("q3") + clip_k * iqr
    capped = F.when(F.col(col) < lo, lo).when(F.col(col) > hi, hi).otherwise(F.col(col))
    return j.withColumn("capped", capped)


def duck_curve_profile(hourly: DataFrame, col: str = TARGET, keys=SERIES_KEYS) -> DataFrame:
    """Morning peak (6..9), solar trough (9..16) and evening peak (17..21) of mean load by hour, earliest on ties."""
    by_hour = hourly.groupBy(*keys, F.hour("datetime").alias("h")).agg(F.avg(col).alias("v"))
    h, v = F.col("h"), F.col("v")

    def peak(lo, hi):
        return F.max_by(F.struct(v, h), F.when(h.between(lo, hi), F.struct(v, -h)))

    def trough(lo, hi):
        return F.min_by(F.struct(v, h), F.when(h.between(lo, hi), F.struct(v, h)))

    prof = by_hour.groupBy(*keys).agg(
        peak(6, 9).alias("mp"), trough(9, 16).alias("tr"), peak(17, 21).alias("ep")
    )
    trough_v = F.col("tr.v")
    return prof.select(
        *keys,
        F.col("mp.v").alias("morning_peak"),
        F.col("mp.h").cast("int").alias("morning_peak_hour"),
        trough_v.alias("trough"),
        F.col("tr.h").cast("int").alias("trough_hour"),
        F.col("ep.v").alias("evening_peak"),
        F.col("ep.h").cast("int").alias("evening_peak_hour"),
        F.when(F.abs(trough_v) > 1e-10, F.try_divide(F.col("ep.v"), trough_v)).alias("duck_ratio"),
        (F.col("ep.v") - trough_v).alias("ramp"),
    )


def meter_threshold(typed: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Recommend a meter floor per series from day-to-day jumps of the daily mean meter count.

    The threshold is the daily mean on the day of the largest jump above
    mean + sample std of all changes (earliest on ties), else the row-level
    25th percentile, rounded half-to-even to 100. Percentiles are exact and
    computed without gathering a series' raw rows in one task.
    """
    rows = typed.where(F.col("rategroup").isNotNull())
    daily = rows.groupBy(*keys, "tradedate").agg(F.avg("metercount").alias("daily_mean"))
    w = Window.partitionBy(*keys).orderBy("tradedate")
    daily = daily.withColumn("change", F.col("daily_mean") - F.lag("daily_mean").over(w))
    wk = Window.partitionBy(*keys)
    daily = daily.withColumn("_lim", F.avg("change").over(wk) + F.stddev_samp("change").over(wk))
    jumps = daily.where(F.col("change") > F.col("_lim")).groupBy(*keys).agg(
        F.max_by(F.struct("tradedate", "daily_mean"), F.struct(F.col("change"), F.datediff(F.lit("2100-01-01"), F.col("tradedate")))).alias("j")
    )
    pct = grouped_percentiles(rows, list(keys), "metercount", {"p25": 0.25, "p50": 0.5})
    series = daily.select(*keys).distinct()
    out = series.join(pct, list(keys), "left").join(jumps, list(keys), "left")
    return out.select(
        *keys,
        F.col("p25"),
        F.col("p50"),
        F.col("j.tradedate").alias("jump_date"),
        F.bround(F.coalesce(F.col("j.daily_mean"), F.col("p25")), -2).alias("threshold"),
    )


def meter_floor_filter(typed: DataFrame, areas: DataFrame, thresholds: DataFrame, default_floor: float = 1000.0,
                       profile: str = "RES") -> DataFrame:
    """Drop raw ``profile`` rows whose meter count is below the area floor; other profiles pass untouched.

    The floor is the area's configured ``meter_floor``, else the series'
    recommended threshold, else ``default_floor``.
    """
    floors = areas.select(F.col("area_code").alias("service_area"), F.col("meter_floor").cast("double").alias("_cfg"))
    j = typed.join(floors, ["service_area"], "left").join(
        thresholds.select(*SERIES_KEYS, F.col("threshold").alias("_thr")), SERIES_KEYS, "left"
    )
    j = j.withColumn("floor", F.coalesce(F.col("_cfg"), F.col("_thr"), F.lit(default_floor)))
    keep = (F.col("loadprofile") != profile) | (F.col("metercount") >= F.col("floor"))
    return j.where(keep).drop("_cfg", "_thr")


def data_coverage(hourly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Date range, observed hours, distinct days and day coverage of each series' observed hours."""
    obs = hourly.where(F.col("is_filled") == 0).withColumn("_d", F.to_date("datetime"))
    agg = obs.groupBy(*keys).agg(
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.count(F.lit(1)).alias("n_hours"),
        F.count_distinct("_d").alias("n_days"),
    )
    return agg.withColumn(
        "coverage_pct", 100.0 * F.col("n_days") / (F.datediff("last_date", "first_date") + 1)
    )


def time_split(hourly: DataFrame, end=None, test_days: int = 30, validation_days: int = 60,
               history_days: int = HISTORY_DAYS, keys=SERIES_KEYS, col: str = TARGET) -> DataFrame:
    """Label hours test (last 30 days), validation (60 days before) or train (rest of the history)."""
    if end is None:
        end_c = F.max("datetime").over(Window.partitionBy(*keys))
    else:
        end_c = F.lit(str(end)).cast("timestamp_ntz")
    df = hourly.withColumn("_end", end_c)
    t = F.col("datetime")
    test_lo = add_days("_end", -test_days)
    val_lo = add_days("_end", -(test_days + validation_days))
    train_lo = add_days("_end", -history_days)
    split = (
        F.when((t >= test_lo) & (t <= F.col("_end")), "test")
        .when((t >= val_lo) & (t < test_lo), "validation")
        .when((t >= train_lo) & (t < val_lo), "train")
    )
    return df.withColumn("split", split).where(F.col("split").isNotNull() & F.col(col).isNotNull()).drop("_end")


def split_audit(split: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series: rows and time range per split, and whether splits are non-empty, ordered and cover all rows."""
    agg = split.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "validation", "test")],
        *[F.max(F.when(F.col("split") == s, F.col("datetime"))).alias(f"max_{s}") for s in ("train", "validation")],
        *[F.min(F.when(F.col("split") == s, F.col("datetime"))).alias(f"min_{s}") for s in ("validation", "test")],
    )
    ok = (
        (F.col("n_train") > 0) & (F.col("n_validation") > 0) & (F.col("n_test") > 0)
        & (F.col("max_train") < F.col("min_validation")) & (F.col("max_validation") < F.col("min_test"))
        & (F.col("n_train") + F.col("n_validation") + F.col("n_test") == F.col("n"))
    )
    return agg.withColumn("passed", flag(F.coalesce(ok, F.lit(False))))


def history_window(hourly: DataFrame, end, days: int = HISTORY_DAYS) -> DataFrame:
    """Keep ``end - days <= datetime <= end``."""
    end_c = F.lit(str(end)).cast("timestamp_ntz")
    return hourly.where((F.col("datetime") >= add_days(end_c, -days)) & (F.col("datetime") <= end_c))


def dataset_profile(split: DataFrame, typed: DataFrame, keys=SERIES_KEYS, col: str = TARGET) -> DataFrame:
    """Per series and split: rows, time range, target statistics and null targets among the raw rows of those dates."""
    prof = split.groupBy(*keys, "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("datetime").alias("first"),
        F.max("datetime").alias("last"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    dates = split.select(*keys, "split", F.to_date("datetime").alias("tradedate")).distinct()
    raw_nulls = typed.where(F.col(col).isNull() & F.col("segment").isNotNull()).groupBy(*keys, "tradedate").agg(
        F.count(F.lit(1)).alias("_nulls")
    )
    per_split = dates.join(raw_nulls, [*keys, "tradedate"]).groupBy(*keys, "split").agg(
        F.sum("_nulls").alias("raw_nulls")
    )
    return prof.join(per_split, [*keys, "split"], "left").withColumn(
        "raw_nulls", F.coalesce(F.col("raw_nulls"), F.lit(0)).cast("long")
    )


def rate_group_fanout(typed: DataFrame, groups: dict[str, list[str]]) -> DataFrame:
    """One row per reading and named group containing its rate group exactly, plus every reading under 'all'.

    The mapping is a small fixed table, broadcast to the readings.
    """
    spark = typed.sparkSession
    pairs = [(g, code) for g, codes in groups.items() for code in codes]
    mapping = spark.createDataFrame(pairs, "group_name string, rategroup string").distinct()
    named = typed.join(F.broadcast(mapping), ["rategroup"])
    everything = typed.withColumn("group_name", F.lit("all"))
    cols = ["group_name", "reading_id", "datetime", "service_area", "loadprofile", "rategroup", "submission", TARGET]
    return named.select(*cols).unionByName(everything.select(*cols))


DEFAULT_RATE_GROUPS = {
    # Named tariff lists used to split processing per group.
    "solar": ["NEM1", "NEM2", "SBP1", "SBP2"],
    "time_of_use": ["TOU-A", "TOU-B", "AL-TOU"],
}
