"""The refreshed hourly series must equal one built anew. Changed readings are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ampere import MEASURES
from ampere.operators import clean
from ampere.plans import refresh
from ampere.sources import meter
from ampere.sources.tables import read_table
from tests.test_units import RAW_SCHEMA, raw_row

KEYS = refresh.HOUR


def rows_of(df):
    values = [F.round(m, 3).alias(m) for m in MEASURES]
    return {tuple(r[:4]): tuple(r[4:]) for r in df.select(*KEYS, *values, "submission", "is_filled").collect()}


def close(a, b):
    return a.keys() == b.keys() and all(
        x == y or isinstance(x, float) and abs(x - y) < 0.002 for k in a for x, y in zip(a[k], b[k]))


def check(typed, dates, path):
    """Refresh from date to date; compare the stored table and the reported changes with full builds."""
    spark = typed.sparkSession
    refresh.store_series(typed, dates[0], path)
    before = rows_of(refresh.stored_series(spark, path))
    reports = []
    for day in dates[1:]:
        found = refresh.refresh_series(typed, day, path).collect()
        hourly, cutoff = clean.build_hourly_series(refresh.arrived_before(typed, day), day)
        after = rows_of(hourly)
        assert close(rows_of(refresh.stored_series(spark, path)), after)
        assert sorted(map(str, spark.read.parquet(f"{path}/cutoff/as_of={day}").collect())) == sorted(map(str, cutoff.collect()))
        changes = {tuple(r[:4]): r["change"] for r in found}
        assert len(changes) == len(found)
        want = {k: "added" for k in after.keys() - before.keys()} | {k: "removed" for k in before.keys() - after.keys()}
        want |= {k: "revised" for k in after.keys() & before.keys() if not close({0: after[k]}, {0: before[k]})}
        assert changes == want
        before = after
        reports.append(found)
    return reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_a_full_build(spark, data_root, tmp_path, folder):
    typed = meter.valid_rows(read_table(spark, f"{data_root}/{folder}", "meter_readings"))
    days = sorted(r[0] for r in typed.select(F.to_date("created")).distinct().collect())
    first, second = days[len(days) // 3], days[len(days) // 3 + 7]
    reports = check(typed, [first, second, second], str(tmp_path / "series"))
    assert reports[0] and reports[1] == []


def test_late_readings_change_only_their_gaps(spark, tmp_path):
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(days=k)
    at = lambda k: dt.datetime.combine(day(k), dt.time())
    rows = [raw_row(h, day(d), str(h % 24), float(h), "Initial", created=at(d + 10))
            for d in (0, 3, 4, 20) for h in (d * 24 + 1, d * 24 + 22)]
    rows += [
        raw_row(1001, day(2), "5", 9.0, "Initial", created=at(40)),  # inside a gap of several days
        raw_row(1002, day(30), "5", 50.0, "Initial", created=at(45)),  # beyond the end of the series
        raw_row(1003, day(4), "1", 1.0, "Final", created=at(50)),  # the cutoff moves: earlier days had no Final
        raw_row(1004, day(4), "1", 2.0, "Final", created=at(60)),  # a restatement
        raw_row(1005, day(0), "3", 7.0, "Final", created=at(61)),  # before the series' new beginning
        raw_row(1006, day(9), "3", 7.0, "Initial", rg=None, created=at(61)),
    ]
    typed = meter.valid_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    path = str(tmp_path / "series")
    reports = check(typed, [day(k) for k in (38, 46, 51, 62)], path)
    assert {r["change"] for r in reports[0]} == {"added", "revised"} and {r["change"] for r in reports[1]} == {"removed", "revised"}
    with pytest.raises(ValueError):
        refresh.refresh_series(typed, day(50), path)


def test_days_without_changes_are_not_rewritten(spark, tmp_path):
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(days=k)
    rows = [raw_row(d, day(d), "1", 1.0, "Initial", created=dt.datetime(2025, 1, 20)) for d in range(5)]
    rows.append(raw_row(9, day(4), "2", 1.0, "Initial", created=dt.datetime(2025, 2, 20)))
    typed = meter.valid_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    path = tmp_path / "series"
    refresh.store_series(typed, dt.date(2025, 2, 1), str(path))
    files = lambda: {p.parent.name: p.name for p in path.glob("hourly/day=*/*.parquet")}
    before = files()
    assert refresh.refresh_series(typed, dt.date(2025, 3, 1), str(path)).count() == 1
    assert {d for d, name in files().items() if before[d] != name} == {"day=2025-01-05"}
