"""Hand-checked cases on small inputs built here (all rows below are made up for the tests)."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ampere import MEASURES, SERIES_KEYS
from ampere.operators import calendar, clean, evaluate, history, ordering, quantiles, report
from ampere.sources import meter
from ampere.sources import weather as weather_store

RAW_SCHEMA = (
    "reading_id bigint, tradedate date, tradetime string, service_area string, loadprofile string, "
    "rategroup string, lossadjustedload double, baseload double, loadlal double, loadbl double, genlal double, "
    "genbl double, metercount string, loadmetercount string, genmetercount string, submission string, "
    "created timestamp_ntz"
)


def raw_row(rid, day, time, y, sub="Final", rg="NEM1", count="10", created=None, area="A1", profile="RES"):
    created = created or dt.datetime.combine(day, dt.time()) + dt.timedelta(days=20 if sub == "Final" else 10)
    return (rid, day, time, area, profile, rg, y, y, y, y, 0.0, 0.0, count, count, count, sub, created)


def test_typing_counts_hours_and_segments(spark):
    d = dt.date(2025, 1, 1)
    rows = [
        raw_row(1, d, "07:00:00", 1.0, count="12"),
        raw_row(2, d, "7", 1.0, count="12.0"),
        raw_row(3, d, "24:00:00", 1.0),
        raw_row(4, d, "14h", 1.0, count="x"),
        raw_row(5, d, "3", float("nan"), count="n/a", rg="SBP"),
        raw_row(6, d, "3", 1.0, rg="XNEM"),
        raw_row(7, d, "3", 1.0, rg=None),
        raw_row(8, d, "3", 1.0, sub="final"),
    ]
    typed = meter.type_readings(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("reading_id").collect()
    assert [r.metercount for r in typed[:2]] == [12.0, 12.0]
    assert [r.hour for r in typed[:4]] == [7, 7, None, None]
    assert typed[2].reject_reason == "invalid tradetime"
    assert typed[4].lossadjustedload is None and typed[4].metercount is None and typed[4].segment == "SOLAR"
    assert typed[5].segment == "NONSOLAR" and typed[6].segment is None
    assert typed[7].reject_reason == "invalid submission"


def test_stitching_keeps_final_holes(spark):
    base = dt.date(2025, 1, 1)
    days = [base + dt.timedelta(days=i) for i in range(4)]
    rows = [raw_row(10 + i, days[i], "0", 100.0 + i, "Final") for i in (0, 2)]
    rows += [raw_row(20 + i, days[i], "0", 200.0 + i, "Initial") for i in range(4)]
    typed = meter.valid_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    hourly, cutoff = clean.build_hourly_series(typed, as_of=base + dt.timedelta(days=20), delay_days=14)
    got = {r.datetime: (r.lossadjustedload, r.submission, r.is_filled) for r in hourly.collect()}
    at = [dt.datetime.combine(day, dt.time()) for day in days]
    assert cutoff.first().cutoff_date == days[2]
    assert got[at[0]] == (100.0, "Final", 0)
    assert got[at[2]] == (102.0, "Final", 0)
    assert got[at[3]] == (203.0, "Initial", 0)
    assert got[at[1]][1] is None and got[at[1]][2] == 1
    assert got[at[1]][0] == pytest.approx(101.0)
    assert hourly.count() == 3 * 24 + 1


def test_restatement_latest_created_wins_and_all_null_hour_sums_to_zero(spark):
    d = dt.date(2025, 1, 1)
    rows = [
        raw_row(1, d, "0", 5.0, created=dt.datetime(2025, 2, 1)),
        raw_row(2, d, "0", 7.0, created=dt.datetime(2025, 2, 3)),
        raw_row(2, d, "0", 7.0, created=dt.datetime(2025, 2, 3)),
        raw_row(3, d, "1", None, rg="NEM2"),
    ]
    typed = meter.valid_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    hourly, _ = clean.build_hourly_series(typed, as_of=dt.date(2025, 3, 1), delay_days=14)
    got = {r.datetime.hour: r.lossadjustedload for r in hourly.collect()}
    assert got == {0: 7.0, 1: 0.0}


def test_time_interpolate(spark):
    t0 = dt.datetime(2025, 1, 1)
    vals = [None, 10.0, None, None, 40.0, None]
    df = spark.createDataFrame(
        [("A", "RES", "SOLAR", t0 + dt.timedelta(hours=i), v) for i, v in enumerate(vals)],
        "service_area string, loadprofile string, segment string, datetime timestamp_ntz, lossadjustedload double",
    )
    out = [r.lossadjustedload for r in clean.time_interpolate(df, ["lossadjustedload"]).orderBy("datetime").collect()]
    assert out == pytest.approx([10, 10, 20, 30, 40, 40])
    limited = [r.lossadjustedload for r in clean.limited_fill(df).orderBy("datetime").collect()]
    assert limited == pytest.approx([10, 10, 10, 10, 40, 40])


def _series(spark, values, start=dt.datetime(2025, 1, 6)):
    return spark.createDataFrame(
        [("A", "RES", "SOLAR", start + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)],
        "service_area string, loadprofile string, segment string, datetime timestamp_ntz, lossadjustedload double",
    )


def test_iqr_cap(spark):
    out = clean.iqr_outlier_cap(_series(spark, [1, 2, 3, 4, 100])).orderBy("datetime").collect()
    assert (out[0].q1, out[0].q3) == (2.0, 4.0)
    assert out[-1].capped == 10.0 and out[0].outliers_15 == 1


def test_export_levels_and_night_position(spark):
    df = spark.createDataFrame(
        [(-0.0, 1.0, 1.0), (-0.25, 1.0, 1.0), (-0.75, 1.0, 1.0), (-0.76, 1.0, 1.0), (-1.0, 0.0, -1.0)],
        "genlal double, loadlal double, lossadjustedload double",
    )
    assert [r.export_level for r in history.export_state(df).collect()] == [0, 1, 2, 3, 0]
    hours = spark.createDataFrame([(dt.datetime(2025, 1, 1, h),) for h in (20, 0, 5, 6)], "datetime timestamp_ntz")
    pos = [r.night_period_position for r in calendar.period_position(hours).collect()]
    assert pos == pytest.approx([0.0, 4 / 9, 0.0, 0.0])


def test_hour_offsets_are_exact_with_missing_hours(spark):
    values = list(range(400))
    df = _series(spark, values).where(F.col("lossadjustedload") != 50.0)
    out = {r.datetime: r.lossadjustedload_lag_336h for r in history.delayed_lags(
        df.withColumns({m: F.lit(1.0) for m in MEASURES if m != "lossadjustedload"})).collect()}
    start = dt.datetime(2025, 1, 6)
    assert out[start + dt.timedelta(hours=340)] == 4.0
    assert out[start + dt.timedelta(hours=386)] is None
    assert out[start + dt.timedelta(hours=335)] is None


def test_period_labels_and_tiers(spark):
    df = spark.createDataFrame([(h,) for h in (10, 14, 18, 21)], "h int")
    labels = [r.p for r in df.select(report.time_period_label(F.col("h"), F.lit(True)).alias("p")).collect()]
    assert labels == ["Midday", "Midday", "Evening Peak", "Off Peak"]
    tiers = spark.range(1).select(
        evaluate.performance_tier(F.lit(15.0), F.lit(True)).alias("s"),
        evaluate.performance_tier(F.lit(15.0), F.lit(False)).alias("o"),
    ).first()
    assert (tiers.s, tiers.o) == ("Excellent", "Good")


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "service_area string, load_profile string, load_segment string, "
                                      "model_version string, datetime timestamp_ntz, lossadjustedload double, "
                                      "prediction double")
    out = evaluate.error_metrics(evaluate.scored_sets(empty))
    assert out.count() == 0 and "rmse" in out.columns


@pytest.mark.parametrize("small_group", [1, 10 ** 9])
def test_grouped_percentiles_match_exact(spark, small_group):
    rng = random.Random(7)
    rows = [("a" if i % 3 else "b", float(rng.randint(0, 50))) for i in range(3000)] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p95": 0.95}
    got = {r.k: r for r in quantiles.grouped_percentiles(df, ["k"], "v", probs, small_group=small_group).collect()}
    want = {r.k: r for r in df.groupBy("k").agg(*[F.percentile("v", p).alias(n) for n, p in probs.items()]).collect()}
    assert set(got) == set(want)
    for k in want:
        for n in probs:
            assert got[k][n] == pytest.approx(want[k][n])


@pytest.mark.parametrize("small_group", [1, 10 ** 9])
def test_grouped_percentiles_with_one_value_in_a_third_of_rows(spark, small_group):
    rng = random.Random(11)
    rows = [("hot", 0.0 if i % 3 == 0 else rng.uniform(-5, 5)) for i in range(6000)]
    rows += [("hot", None), ("cold", 1.0), ("cold", 3.0), ("cold", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"p10": 0.1, "p33": 1 / 3, "p34": 0.34, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.k: r for r in quantiles.grouped_percentiles(df, ["k"], "v", probs, small_group=small_group).collect()}
    want = {r.k: r for r in df.groupBy("k").agg(*[F.percentile("v", p).alias(n) for n, p in probs.items()]).collect()}
    assert set(got) == set(want) == {"hot", "cold"}
    for k in want:
        for n in probs:
            assert got[k][n] == pytest.approx(want[k][n])


def test_grouped_percentiles_on_many_small_tied_groups(spark):
    rng = random.Random(5)
    rows = []
    for g in range(60):
        spread = rng.choice([1, 3, 20, 1000])
        rows += [(f"g{g}", float(rng.randint(0, spread))) for _ in range(rng.randint(1, 80))]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"p0": 0.0, "p01": 0.01, "p30": 0.3, "p37": 0.37, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r.k: r for r in quantiles.grouped_percentiles(df, ["k"], "v", probs, small_group=1).collect()}
    want = {r.k: r for r in df.groupBy("k").agg(*[F.percentile("v", p).alias(n) for n, p in probs.items()]).collect()}
    assert set(got) == set(want)
    for k in want:
        for n in probs:
            assert got[k][n] == pytest.approx(want[k][n]), (k, n)


def test_global_position(spark):
    df = spark.range(500).select((F.col("id") * 7919 % 500).alias("v")).repartition(7)
    out = ordering.with_global_position(df, [F.col("v").desc()]).collect()
    assert sorted((r.position, r.v) for r in out) == [(i + 1, 499 - i) for i in range(500)]


def test_weather_expansion_keeps_24_local_hours_on_dst_days(spark):
    rows = []
    for day in (dt.datetime(2024, 3, 10, 8), dt.datetime(2024, 11, 3, 7)):
        n = 26
        vals = [float(i) for i in range(n)]
        rows.append((1, "archive", dt.datetime(2024, 12, 1), day, 3600, "America/Los_Angeles", 34.0, -118.0,
                     *[vals] * 9))
    cols = ", ".join(f"{v} array<double>" for v in weather_store.WEATHER_VARIABLES)
    payloads = spark.createDataFrame(rows, "site_id bigint, kind string, fetched_at timestamp_ntz, start_utc timestamp_ntz, "
                                           f"interval_seconds int, timezone string, latitude double, longitude double, {cols}")
    hourly = weather_store.expand_payloads(payloads)
    per_day = {r.d: r.n for r in hourly.groupBy(F.to_date("datetime").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_day[dt.date(2024, 3, 10)] == 23
    assert per_day[dt.date(2024, 11, 3)] == 24
    repeated = hourly.where(F.col("datetime") == dt.datetime(2024, 11, 3, 1)).first()
    assert repeated.temperature_2m == 1.0


def test_hourly_pipeline_series_are_independent(spark):
    d = dt.date(2025, 1, 1)
    one = [raw_row(i, d + dt.timedelta(days=i // 24), str(i % 24), float(i)) for i in range(0, 96, 3)]
    two = [raw_row(1000 + i, d, str(i % 24), float(-i), area="B2") for i in range(24)]
    both = meter.valid_rows(spark.createDataFrame(one + two, RAW_SCHEMA))
    alone = meter.valid_rows(spark.createDataFrame(one, RAW_SCHEMA))
    a, _ = clean.build_hourly_series(both, as_of=dt.date(2025, 3, 1))
    b, _ = clean.build_hourly_series(alone, as_of=dt.date(2025, 3, 1))
    key = [*SERIES_KEYS, "datetime"]
    left = sorted(tuple(r) for r in a.where(F.col("service_area") == "A1").orderBy(*key).collect())
    right = sorted(tuple(r) for r in b.orderBy(*key).collect())
    assert left == right


def test_ingest_writes_each_reading_once_and_quarantines_the_rest(spark, tmp_path):
    d = dt.date(2025, 1, 1)
    rows = [
        raw_row(1, d, "07:00:00", 1.0),
        raw_row(1, d, "07:00:00", 1.0),
        raw_row(2, d + dt.timedelta(days=1), "7", 2.0),
        raw_row(3, d, "?", 3.0),
        raw_row(4, d, "", 4.0),
        raw_row(5, d, "3", 5.0, sub="Revised"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    typed, counts = meter.ingest_readings(spark, raw, str(tmp_path / "ingest"))
    assert counts == {"rows_read": 6, "rows_written": 2, "rows_quarantined": 3}
    got = sorted((r.reading_id, r.tradedate, r.hour) for r in typed.collect())
    assert got == [(1, d, 7), (2, d + dt.timedelta(days=1), 7)]
    quarantine = spark.read.parquet(str(tmp_path / "ingest" / "quarantine"))
    assert sorted(r.reading_id for r in quarantine.collect()) == [3, 4, 5]


def test_ingest_matches_distinct_valid_readings_on_odd_tables(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/meter_readings.parquet")
    typed, counts = meter.ingest_readings(spark, raw, str(tmp_path / "odd_ingest"))
    expected = meter.type_readings(raw).where(F.col("reject_reason").isNull()).select("reading_id").distinct().count()
    assert typed.count() == expected == counts["rows_written"]
    assert typed.groupBy("reading_id").count().where(F.col("count") > 1).count() == 0
    assert counts["rows_read"] == raw.count()


def test_dashboard_export_writes_five_extracts_that_read_back(spark, data_root, tmp_path):
    from ampere.plans import jobs

    out = str(tmp_path / "dashboard")
    matrix = jobs.dashboard_export(spark, f"{data_root}/sf0.001", out)
    view = jobs.hourly_forecast_metrics(spark, f"{data_root}/sf0.001")
    series = view.select("service_area", "load_profile", "load_segment").distinct().count()
    read = {name: spark.read.option("header", True).csv(f"{out}/{name}")
            for name in ("summary", "last_30_days", "periods", "last_12_months", "decision_matrix")}
    assert read["summary"].count() == read["decision_matrix"].count() == matrix.count() == series
    assert read["periods"].count() == view.select("service_area", "load_profile", "load_segment",
                                                  "time_period").distinct().count()
    assert read["last_30_days"].count() > 0 and read["last_12_months"].count() > 0
    assert read["decision_matrix"].columns == matrix.columns


def test_net_load_crossings_needs_consecutive_hours(spark):
    t0 = dt.datetime(2025, 3, 1, 5)
    loads = {0: 5.0, 1: -1.0, 2: -2.0, 3: 0.0, 4: 3.0, 6: -4.0, 7: None, 8: 2.0}
    rows = [("A1", "RES", "SOLAR", t0 + dt.timedelta(hours=h), y, 0) for h, y in loads.items()]
    rows.append(("A2", "RES", "SOLAR", t0, -1.0, 1))
    df = spark.createDataFrame(rows, "service_area string, loadprofile string, segment string, "
                                     "datetime timestamp_ntz, lossadjustedload double, is_filled int")
    got = sorted((r.service_area, r.hour, r.direction, r.ramp_rate, r.ramp_3h)
                 for r in history.net_load_crossings(df).collect())
    # 5->-1 at hour 6 and -2->0 at hour 8 (zero is import); the jump over the missing hour 10
    # and the comparisons with the null at hour 12 are not crossings.
    assert got == [("A1", 6, "to_export", -6.0, None), ("A1", 8, "to_import", 2.0, (3.0 - -1.0) / 3)]
