"""Signs that models are out of date: features that have moved, live accuracy that has dropped, data not yet learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere import FORECAST_KEYS, SERIES_KEYS, SET_KEYS
from ampere.functions.metrics import rmse

LIVE_MONTHS = 3
RETRAIN_AT = 1.5  # times the holdout error


def feature_drift(split: DataFrame, columns: list[str], keys=SERIES_KEYS, train: str = "train", recent: str = "test") -> DataFrame:
    """How far the recent values of each column lie from the training values, per series.

    ``ks`` is the largest difference between the two cumulative shares over all values, ``share_outside`` the share of
    recent values beyond the training range. Equal values are counted first, so the running sums go over distinct values,
    at most one per hour of a series.
    """
    rows = split.where(F.col("split").isin(train, recent))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    found = F.col("value").isNotNull()
    counts = rows.select(*keys, "split", F.explode(pairs).alias("_p")).select(*keys, "split", "_p.*").groupBy(
        *keys, "feature", "value").agg(
        F.count_if(found & (F.col("split") == train)).alias("_train"), F.count_if(found & (F.col("split") == recent)).alias("_recent"))
    each = Window.partitionBy(*keys, "feature")
    below = each.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.withColumns({
        "n_train": F.sum("_train").over(each), "n_recent": F.sum("_recent").over(each),
        "_train_below": F.sum("_train").over(below), "_recent_below": F.sum("_recent").over(below)})
    apart = F.abs(F.try_divide("_train_below", "n_train") - F.try_divide("_recent_below", "n_recent"))
    beyond = (F.col("_train_below") == 0) | ((F.col("_train_below") == F.col("n_train")) & (F.col("_train") == 0))
    outside = F.try_divide(F.sum(F.when(beyond, F.col("_recent")).otherwise(0)), F.col("n_recent"))
    return sums.groupBy(*keys, "feature", "n_train", "n_recent").agg(F.max(apart).alias("ks"), outside.alias("_outside")).select(
        *keys, "feature", "n_train", "n_recent", "ks", F.when(F.col("n_train") > 0, F.col("_outside")).alias("share_outside"))


def retraining_review(paired: DataFrame, scored: DataFrame, hourly: DataFrame, live_months: int = LIVE_MONTHS,
                      retrain_at: float = RETRAIN_AT) -> DataFrame:
    """Whether each series' model version should be trained again: recent live error against its holdout error.

    ``paired`` has published forecasts with actual loads, ``scored`` the holdout hours, ``hourly`` the hourly series.
    ``new_days`` counts days with observed hours after the version's last holdout hour.
    """
    newest = F.max("forecast_datetime").over(Window.partitionBy(*FORECAST_KEYS))
    live = paired.withColumn("_from", F.timestamp_add("MONTH", F.lit(-live_months), newest)).where(
        F.col("forecast_datetime") > F.col("_from")).groupBy(*SET_KEYS).agg(
        F.count(F.lit(1)).alias("live_hours"),
        rmse(F.col("actual_lossadjustedload"), F.col("predicted_lossadjustedload")).alias("live_rmse"))
    held = scored.groupBy(*SET_KEYS).agg(
        F.count(F.lit(1)).alias("holdout_hours"), rmse(F.col("y"), F.col("p")).alias("holdout_rmse"), F.max("datetime").alias("_last"))
    sets = live.join(held, SET_KEYS, "full")
    days = hourly.where(F.col("is_filled") == 0).groupBy(
        F.col("service_area"), F.col("loadprofile").alias("load_profile"), F.col("segment").alias("load_segment"),
        F.to_date("datetime")).agg(F.max("datetime").alias("_hour"))
    new = sets.select(*SET_KEYS, "_last").join(days, FORECAST_KEYS).where(
        F.col("_last").isNull() | (F.col("_hour") > F.col("_last"))).groupBy(*SET_KEYS).agg(F.count(F.lit(1)).alias("new_days"))
    degradation = F.try_divide("live_rmse", "holdout_rmse")
    return sets.join(new, SET_KEYS, "left").withColumn("degradation", degradation).select(
        *SET_KEYS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("live_hours", "holdout_hours")], "live_rmse",
        "holdout_rmse", "degradation", F.coalesce("new_days", F.lit(0)).cast("long").alias("new_days"),
        (F.col("degradation") >= retrain_at).alias("retrain"))
