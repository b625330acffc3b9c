"""Published day-ahead forecasts: the clean forecast table and its partitioned sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

FORECAST_KEY = ["service_area", "load_profile", "load_segment", "forecast_datetime", "run_id"]
FORECAST_COLUMNS = [
    "service_area", "load_profile", "load_segment", "forecast_datetime", "run_id", "predicted_lossadjustedload",
    "model_version", "run_user", "created_at", "year", "month", "day",
]
FORECAST_SCHEMA = StructType(
    [
        StructField("service_area", StringType()),
        StructField("load_profile", StringType()),
        StructField("load_segment", StringType()),
        StructField("forecast_datetime", TimestampNTZType()),
        StructField("run_id", StringType()),
        StructField("predicted_lossadjustedload", DoubleType()),
        StructField("model_version", StringType()),
        StructField("run_user", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)
PARTITION_COLUMNS = ["load_profile", "load_segment", "year", "month", "day", "run_id"]


def clean_forecasts(raw: DataFrame, places: int = 4) -> DataFrame:
    """One row per (series, hour, run): retried inserts collapse, the latest ``created_at`` wins, values rounded half-up."""
    others = [c for c in raw.columns if c not in FORECAST_KEY]
    picked = raw.groupBy(*FORECAST_KEY).agg(
        F.max_by(F.struct(*others), F.col("created_at")).alias("_r")
    ).select(*FORECAST_KEY, "_r.*")
    t = F.col("forecast_datetime")
    return picked.select(
        "service_area", "load_profile", "load_segment", "forecast_datetime", "run_id",
        F.round(F.col("predicted_lossadjustedload"), places).alias("predicted_lossadjustedload"),
        "model_version", "run_user", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"), F.dayofmonth(t).cast("int").alias("day"),
    )


def write_forecasts(spark: SparkSession, forecasts: DataFrame, path: str) -> DataFrame:
    """Write partitioned by profile, segment and day with ``run_id`` last, replacing only the partitions written.

    Re-running a run rewrites exactly its own partitions, so a retry never
    adds duplicate rows.
    """
    (
        forecasts.select(*FORECAST_COLUMNS)
        .repartition(*PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return read_forecasts(spark, path)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECAST_SCHEMA).parquet(path).select(*FORECAST_COLUMNS)


def latest_run_per_hour(forecasts: DataFrame, require_value: bool = True) -> DataFrame:
    """Per series hour, the run with the latest ``created_at`` (ties to the larger run_id)."""
    df = forecasts.where(F.col("predicted_lossadjustedload").isNotNull()) if require_value else forecasts
    keys = ["service_area", "load_profile", "load_segment", "forecast_datetime"]
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct("created_at", "run_id")).alias("_r")
    ).select(*keys, "_r.*")
