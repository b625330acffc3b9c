"""Meter submissions: typing, validation, quarantine and the typed submissions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ampere import COUNT_MEASURES, MEASURES
from ampere.functions.expr import nan_to_null, segment_of

LOAD_MEASURES = [m for m in MEASURES if m not in COUNT_MEASURES]
SUBMISSIONS = ("Initial", "Final")
NATURAL_KEY = ["tradedate", "hour", "service_area", "loadprofile", "rategroup", "submission"]

TYPED_COLUMNS = [
    "reading_id", "datetime", "tradedate", "hour", "service_area", "loadprofile", "rategroup", "segment",
    *MEASURES, "submission", "created",
]

# Hour of day as 'HH:MM:SS' (two-digit hour 00..23) or a bare integer 0..23.
_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_BARE = r"^(0?[0-9]|1[0-9]|2[0-3])$"


def parse_hour(tradetime) -> F.Column:
    t = F.col(tradetime) if isinstance(tradetime, str) else tradetime
    return (
        F.when(t.rlike(_CLOCK), F.substring(t, 1, 2).cast("int"))
        .when(t.rlike(_BARE), t.cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_count(c: str) -> F.Column:
    """Counts arrive as text: '12' and '12.0' give 12, unreadable text gives null."""
    return nan_to_null(F.expr(f"try_cast(`{c}` AS DOUBLE)"))


def type_readings(raw: DataFrame) -> DataFrame:
    """Type raw submissions and attach a ``reject_reason`` (null on valid rows)."""
    hour = parse_hour("tradetime")
    typed = raw.select(
        F.col("reading_id").cast("long").alias("reading_id"),
        F.col("tradedate").cast("date").alias("tradedate"),
        hour.alias("hour"),
        F.col("tradetime"),
        F.col("service_area"),
        F.col("loadprofile"),
        F.col("rategroup"),
        *[nan_to_null(F.col(m).cast("double")).alias(m) for m in LOAD_MEASURES],
        *[parse_count(m).alias(m) for m in COUNT_MEASURES],
        F.col("submission"),
        F.col("created").cast("timestamp_ntz").alias("created"),
    )
    reason = (
        F.when(F.col("tradedate").isNull(), "missing tradedate")
        .when(F.col("hour").isNull(), "invalid tradetime")
        .when(F.col("service_area").isNull(), "missing service_area")
        .when(F.col("loadprofile").isNull(), "missing loadprofile")
        .when(~F.coalesce(F.col("submission").isin(*SUBMISSIONS), F.lit(False)), "invalid submission")
    )
    return typed.withColumns(
        {
            "datetime": F.timestamp_add("HOUR", F.col("hour"), F.col("tradedate").cast("timestamp_ntz")),
            "segment": segment_of("rategroup"),
            "reject_reason": reason,
        }
    )


def valid_readings(raw: DataFrame) -> DataFrame:
    """Typed valid submissions, one row per delivered reading (re-deliveries share a reading_id)."""
    typed = type_readings(raw)
    return typed.where(F.col("reject_reason").isNull()).dropDuplicates(["reading_id"]).select(*TYPED_COLUMNS)


def valid_rows(raw: DataFrame) -> DataFrame:
    """Typed valid submissions with re-delivered copies still present (for steps that collapse them anyway)."""
    return type_readings(raw).where(F.col("reject_reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_readings(raw: DataFrame) -> DataFrame:
    typed = type_readings(raw)
    return typed.where(F.col("reject_reason").isNotNull()).select(
        "reading_id", "tradedate", "tradetime", "service_area", "loadprofile", "rategroup", "submission",
        "created", "reject_reason",
    )


def scan_submissions(typed: DataFrame, profile: str | None = None, submission: str | None = None, segment: str | None = None,
                     date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Typed submissions of one profile, submission, segment and range of days; None doesn't restrict.

    The stored table is partitioned by trade date, so only the folders of the requested days are read. Matching is exact;
    a null segment matches no given one. Adjoining ranges together give the whole range.
    """
    for column, value in (("loadprofile", profile), ("submission", submission), ("segment", segment)):
        typed = typed if value is None else typed.where(F.col(column) == value)
    typed = typed if date_from is None else typed.where(F.col("tradedate") >= F.lit(str(date_from)).cast("date"))
    return typed if date_to is None else typed.where(F.col("tradedate") <= F.lit(str(date_to)).cast("date"))


def ingest_readings(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Write the typed submissions table (partitioned by tradedate) and the quarantine table.

    Returns the typed table as read back from storage and the counts of rows
    read, written and quarantined. Both writes use dynamic partition overwrite,
    so re-running a day replaces only that day's partitions.
    """
    seen = Observation("meter_ingest_read")
    kept = Observation("meter_ingest_written")
    rejected = Observation("meter_ingest_quarantined")
    # One range exchange on (tradedate, reading_id) both removes re-delivered copies (copies share
    # both values) and hands each task a contiguous run of days, so a task writes few date folders
    # and a large day is split over several tasks by the sampled range bounds.
    good = (
        type_readings(raw)
        .where(F.col("reject_reason").isNull())
        .repartitionByRange("tradedate", "reading_id")
        .dropDuplicates(["tradedate", "reading_id"])
        .select(*TYPED_COLUMNS)
        .observe(kept, F.count(F.lit(1)).alias("rows"))
    )
    (
        good.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tradedate")
        .parquet(f"{out_dir}/typed")
    )
    # Rows read are counted here: the range exchange above samples its input in an extra pass.
    raw_seen = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
    bad = quarantined_readings(raw_seen).observe(rejected, F.count(F.lit(1)).alias("rows"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = {
        "rows_read": int(seen.get.get("rows", 0)),
        "rows_written": int(kept.get.get("rows", 0)),
        "rows_quarantined": int(rejected.get.get("rows", 0)),
    }
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{out_dir}/counts")
    typed = spark.read.parquet(f"{out_dir}/typed").select(*TYPED_COLUMNS)
    return typed, counts
