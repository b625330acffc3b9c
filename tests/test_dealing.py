"""Tasks hold a few series or readings each, however small the tables are on disk. All readings are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ampere.operators import clean
from ampere.operators.dealing import by_series
from ampere.sources import meter
from tests.test_units import RAW_SCHEMA, raw_row


@pytest.fixture(scope="module")
def raw(spark):
    rows = [raw_row(k, dt.date(2025, 1, 1), "7", 1.0, area=f"A{k}") for k in range(40)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_tasks_of_the_hourly_series_grow_with_the_number_of_series(raw):
    hourly, _ = clean.build_hourly_series(meter.valid_rows(raw))
    assert hourly.rdd.getNumPartitions() == 20


def test_series_stay_whole(raw):
    typed = meter.valid_rows(raw)
    dealt = by_series(typed.union(typed), typed).withColumn("task", F.spark_partition_id())
    assert dealt.count() == 80
    assert dealt.groupBy("service_area").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
