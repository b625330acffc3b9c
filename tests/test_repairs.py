"""Hand-built cases: weather payload edges, multi-part stream sources, and search space."""

import datetime as dt

from pyspark.sql import functions as F

from ampere.plans import jobs, training
from ampere.sources.weather import expand_payloads

PAYLOAD = ("site_id long, kind string, fetched_at timestamp_ntz, start_utc timestamp_ntz, interval_seconds int, "
           "timezone string, temperature_2m array<double>, cloudcover array<double>")


def payload(fetched, start, values, zone="America/Los_Angeles"):
    return (1, "archive", fetched, start, 3600, zone, values, values)


def test_empty_payload_replaces_nothing(spark):
    start = dt.datetime(2024, 6, 1, 12)
    rows = [payload(dt.datetime(2024, 6, 2), start, [20.0]), payload(dt.datetime(2024, 6, 3), start, [])]
    got = expand_payloads(spark.createDataFrame(rows, PAYLOAD)).select("temperature_2m").collect()
    assert [r[0] for r in got] == [20.0]


def test_earlier_utc_hour_wins_when_clocks_go_back(spark):
    # 08:00 and 09:00 UTC are both 01:00 in Los Angeles on 3 November 2024.
    rows = [payload(dt.datetime(2024, 11, 4), dt.datetime(2024, 11, 3, 8), [1.0]),
            payload(dt.datetime(2024, 11, 5), dt.datetime(2024, 11, 3, 9), [2.0])]
    got = expand_payloads(spark.createDataFrame(rows, PAYLOAD)).collect()
    assert [(r["datetime"], r["temperature_2m"]) for r in got] == [(dt.datetime(2024, 11, 3, 1), 1.0)]


def test_stream_reads_tables_of_part_files(spark, odd, tmp_path):
    readings = spark.read.parquet(f"{odd}/meter_readings.parquet").limit(400).checkpoint()
    readings.repartition(3).write.parquet(f"{tmp_path}/parts/meter_readings.parquet")
    readings.coalesce(1).write.parquet(f"{tmp_path}/whole/meter_readings.parquet")
    parts = jobs.meter_stream_upsert(spark, f"{tmp_path}/parts")
    whole = jobs.meter_stream_upsert(spark, f"{tmp_path}/whole")
    assert parts.count() == whole.count() > 0
    assert parts.exceptAll(whole).isEmpty()


def test_search_covers_the_whole_space(monkeypatch, spark):
    seen = []
    monkeypatch.setattr(jobs, "_feature_table", lambda *_: (spark.range(0).withColumn("split", F.lit("train")), ""))
    monkeypatch.setattr(training, "hyperparameter_trials", lambda table, n, space=None: seen.append(space))
    jobs.hyperparameter_trials(spark, "")
    assert seen == [None] and training.SEARCH_SPACE["maxIter"][:2] == (50, 500)


def test_searches_try_fifty_candidates(monkeypatch, spark):
    seen = []
    monkeypatch.setattr(jobs, "_feature_table", lambda *_: (spark.range(0).withColumn("split", F.lit("train")), ""))
    monkeypatch.setattr(training, "hyperparameter_trials", lambda table, n, space: seen.append(n))
    monkeypatch.setattr(training, "tune_and_train", lambda table, target, n, space: seen.append(n))
    jobs.hyperparameter_trials(spark, "")
    jobs.tune_and_train(spark, "")
    assert seen == [50, 50]
