"""Stored weather-service payloads expanded into an hourly weather table by site and local hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hourly variables carried by every payload, then the optional ones.
WEATHER_VARIABLES = [
    "temperature_2m", "apparent_temperature", "relativehumidity_2m", "cloudcover", "direct_radiation",
    "diffuse_radiation", "shortwave_radiation", "windspeed_10m", "is_day",
]
OPTIONAL_VARIABLES = ["precipitation", "cloudcover_low", "windgusts_10m"]
ALL_VARIABLES = WEATHER_VARIABLES + OPTIONAL_VARIABLES
HOURLY_WEATHER_COLUMNS = ["site_id", "kind", "datetime", "fetched_at", *ALL_VARIABLES]


def payload_hours(payloads: DataFrame) -> DataFrame:
    """One row per payload and element, with its UTC hour ``_utc`` and local hour ``datetime``; empty payloads have none.

    Element ``i`` of each array belongs to ``start_utc + i * interval``; the
    instant is converted to naive local time with the payload's IANA zone. A
    missing optional array yields nulls.
    """
    present = [v for v in ALL_VARIABLES if v in payloads.columns]
    size = F.greatest(*[F.coalesce(F.size(F.col(v)), F.lit(0)) for v in present])
    idx = payloads.where(size > 0).withColumn("_i", F.explode(F.sequence(F.lit(0), F.greatest(size, F.lit(1)) - 1)))
    utc = F.timestamp_add("SECOND", F.col("_i") * F.col("interval_seconds"), F.col("start_utc").cast("timestamp_ntz"))
    rows = idx.select(
        "site_id", "kind", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "start_utc",
        utc.alias("_utc"),
        F.convert_timezone(F.lit("UTC"), F.col("timezone"), utc).alias("datetime"),
        *[F.try_element_at(F.col(v), F.col("_i") + 1).cast("double").alias(v) for v in present],
        *[F.lit(None).cast("double").alias(v) for v in ALL_VARIABLES if v not in present],
    )
    return rows


def expand_payloads(payloads: DataFrame) -> DataFrame:
    """One row per site, kind and local hour.

    For each UTC hour the latest fetch wins, then the earliest start. Where two UTC hours share a local
    hour, as when clocks go back, the earlier one wins.
    """
    rows = payload_hours(payloads)
    rank = F.struct("fetched_at", -F.unix_micros(F.col("start_utc").cast("timestamp")))
    by_utc = rows.groupBy("site_id", "kind", "datetime", "_utc").agg(
        F.max_by(F.struct("fetched_at", *ALL_VARIABLES), rank).alias("_r")
    )
    picked = by_utc.groupBy("site_id", "kind", "datetime").agg(F.min_by("_r", "_utc").alias("_r"))
    return picked.select("site_id", "kind", "datetime", "_r.*").select(*HOURLY_WEATHER_COLUMNS)


def write_hourly_weather(spark: SparkSession, hourly: DataFrame, path: str) -> DataFrame:
    """Write the hourly weather table partitioned by site, replacing only the sites written."""
    (
        hourly.repartition("site_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("site_id").parquet(path)
    )
    back = spark.read.parquet(path)
    return back.withColumn("site_id", F.col("site_id").cast("long")).select(*HOURLY_WEATHER_COLUMNS)
