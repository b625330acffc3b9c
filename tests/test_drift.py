"""Drift and forecast-weather accuracy on small made-up rows; day folders read by a scan."""

import datetime as dt
import random

import pytest

from ampere.operators.drift import feature_drift
from ampere.operators.weather import weather_forecast_accuracy
from ampere.plans import jobs
from ampere.sources.weather import WEATHER_VARIABLES


def brute_force(train, recent):
    train, recent = [v for v in train if v is not None], [v for v in recent if v is not None]
    if not train or not recent:
        return len(train), len(recent), None, None
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    return (len(train), len(recent), max(abs(share(train, v) - share(recent, v)) for v in train + recent),
            sum(not min(train) <= v <= max(train) for v in recent) / len(recent))


def test_drift_equals_brute_force_with_ties(spark):
    rng = random.Random(3)
    draw = lambda n, lo, hi: [rng.choice([None, *map(float, range(lo, hi))]) for _ in range(n)]
    cases = {"a": (draw(60, 0, 9), draw(40, 3, 12)), "b": ([1.0] * 9, [1.0] * 5), "c": ([None] * 3, [2.0]), "d": ([1.0, 2.0], [None]),
             "e": ([1.0, 2.0], [3.0, 4.0, 0.5])}
    rows = [(s, "RES", "SOLAR", split, v, 1) for s, both in cases.items() for split, values in zip(("train", "test"), both) for v in values]
    rows.append(("a", "RES", "SOLAR", "validation", 99.0, 1))
    frame = spark.createDataFrame(rows, "service_area string, loadprofile string, segment string, split string, load double, count int")
    found = {(r["service_area"], r["feature"]): tuple(r)[4:] for r in feature_drift(frame, ["load", "count"]).collect()}
    assert len(found) == 2 * len(cases)
    for s, both in cases.items():
        assert found[s, "load"] == pytest.approx(brute_force(*both)), s
        assert found[s, "count"][2:] == (0.0, 0.0)


def test_overlapping_weather_forecasts_all_count(spark):
    start = dt.datetime(2025, 1, 10)
    def payload(kind, fetched, *temperatures):
        return (5, kind, fetched, start, 3600, "UTC", 1.0, 2.0, *[list(temperatures)] * len(WEATHER_VARIABLES))
    rows = [payload("archive", start + dt.timedelta(days=9), 10.0, 20.0, None, 5.0),
            payload("forecast", start - dt.timedelta(days=1), 11.0, 18.0, 3.0, float("nan")),
            payload("forecast", start - dt.timedelta(hours=30), 13.0),
            payload("forecast", start, 10.0, 20.0)]
    schema = ("site_id long, kind string, fetched_at timestamp_ntz, start_utc timestamp_ntz, interval_seconds int, timezone string, "
              "latitude double, longitude double, " + ", ".join(f"{v} array<double>" for v in WEATHER_VARIABLES))
    found = weather_forecast_accuracy(spark.createDataFrame(rows, schema)).where("variable = 'temperature_2m'").collect()
    assert {r["lead_days"]: tuple(r)[3:] for r in found} == {
        0: (2, 0.0, 0.0, 0.0), 1: (2, -0.5, 1.5, pytest.approx(2.5**0.5)), 2: (1, 3.0, 3.0, 3.0)}


def test_a_scan_reads_only_the_requested_days(spark, data_root):
    found = jobs.meter_scan(spark, f"{data_root}/odd", "RES", "Final", None, "2025-02-03", "2025-02-04")
    days = {p.split("tradedate=")[1][:10] for p in found.select("_metadata.file_path").distinct().toPandas()["file_path"]}
    plan = found._jdf.queryExecution().toString()
    assert days <= {"2025-02-03", "2025-02-04"} and "PartitionFilters: [isnotnull(tradedate" in plan
