"""History of readings, missing Finals and coincident peaks, against SQL and small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ampere import MEASURES
from ampere.operators import audit, audit_sql
from ampere.plans import jobs
from tests.compare import assert_same

CASES = {"reading_history": audit_sql.READING_HISTORY_SQL, "missing_finals": audit_sql.MISSING_FINALS_SQL,
         "coincident_peaks": audit_sql.COINCIDENT_PEAKS_SQL}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir)


def readings(spark, rows):
    """Typed readings of one hour from (reading_id, submission, day of arrival in 2025, load)."""
    table = spark.createDataFrame([(i, s, dt.datetime(2025, 1, d), v) for i, s, d, v in rows],
                                  "reading_id long, submission string, created timestamp_ntz, load double")
    return table.select(
        F.lit(dt.date(2025, 1, 1)).alias("tradedate"), F.lit(7).alias("hour"), F.lit("A").alias("service_area"), F.lit("RES").alias("loadprofile"),
        F.lit("E1").alias("rategroup"), F.lit("NONSOLAR").alias("segment"), "reading_id", "submission", "created",
        *[F.col("load").alias(m) for m in MEASURES])


def test_spans_of_one_reading_meet(spark):
    rows = [(1, "Initial", 2, 5.0), (1, "Initial", 2, 5.0), (2, "Initial", 4, 6.0), (3, "Final", 9, 7.0), (4, "Initial", 11, 8.0),
            (5, "Final", 12, 7.0), (6, "Final", 12, 9.0)]
    found = audit.reading_history(readings(spark, rows)).orderBy("version").collect()
    day = lambda t: t and t.day
    assert [(r["version"], r["reading_id"], day(r["valid_from"]), day(r["valid_to"])) for r in found] == [
        (1, 1, 2, 4), (2, 2, 4, 9), (3, 3, 9, 12), (4, 6, 12, None)]


def test_lost_readings_need_a_later_final_of_the_series(spark):
    lone = readings(spark, [(1, "Initial", 2, 5.0), (2, "Initial", 3, 6.0)])
    assert audit.missing_finals(lone).count() == 0
    later = readings(spark, [(3, "Final", 9, 7.0)]).withColumn("tradedate", F.lit(dt.date(2025, 1, 2)))
    found = audit.missing_finals(lone.union(later)).collect()
    assert [(r["lost_readings"], r["lost_hours"], r["empty_hours"], r["lost_load"], r["overdue_days"]) for r in found] == [(1, 1, 1, 6.0, 146)]
