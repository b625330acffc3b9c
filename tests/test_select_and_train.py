"""Selection and training on a small made-up table: what is held out must not matter to either."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from ampere.plans import training

QUICK = {"maxIter": 5, "maxDepth": 3, "stepSize": 0.3, "subsamplingRate": 1.0}


def table(spark, hours=300):
    rng, rows = random.Random(1), []
    for area, profile in (("A1", "RES"), ("A2", "RES"), ("A3", "MEDCI")):
        for k in range(hours):
            a, b, noise = rng.random(), rng.random(), rng.random()
            load = 100 * a + (20 * b if profile == "RES" else 0) + noise
            rows.append((area, profile, "SOLAR", dt.datetime(2025, 1, 1) + dt.timedelta(hours=k), "train", load, a,
                         None if k % 50 == 3 else b, noise / 9, 1.0, rng.uniform(0, 120)))
    return spark.createDataFrame(rows, "service_area string, loadprofile string, segment string, datetime timestamp_ntz, split string, "
                                       "lossadjustedload double, a double, b double, noise double, same double, lossadjustedload_lag_336h double")


def kept(spark, path):
    return {r["loadprofile"]: json.loads(r["features"]) for r in spark.read.parquet(f"{path}/model_index").collect()}


def test_held_out_hours_affect_neither_ranking_nor_fit(spark, tmp_path):
    rows = table(spark)
    paths = [str(tmp_path / k) for k in ("first", "spoiled", "again")]
    run = lambda frame, path, **kw: training.select_and_train(frame, path, 2, params=QUICK, probe=QUICK, **kw)
    found = run(rows, paths[0]).collect()
    assert kept(spark, paths[0])["RES"] == ["a", "b"] and kept(spark, paths[0])["MEDCI"][0] == "a"
    assert len(found) == 3 * 60 - 2 - ("b" in kept(spark, paths[0])["MEDCI"])  # hours without b can't be scored by models that use it

    last = F.col("datetime") >= F.lit("2025-01-11").cast("timestamp_ntz")  # the last 60 of 300 hours
    spoiled = rows.withColumn("lossadjustedload", F.when(last, F.col("noise") * 1e6).otherwise(F.col("lossadjustedload")))
    same = {(r["service_area"], r["datetime"]): r["prediction"] for r in run(spoiled, paths[1]).collect()}
    assert same == {(r["service_area"], r["datetime"]): r["prediction"] for r in found}

    ranking = spark.read.parquet(f"{paths[0]}/ranking")
    assert sorted(map(str, run(rows, paths[2], ranking=ranking).collect())) == sorted(map(str, found))
    assert kept(spark, paths[2]) == kept(spark, paths[0])
    metrics = spark.read.parquet(f"{paths[0]}/holdout_metrics").collect()
    assert len(metrics) == 2 and all(m["rmse"] < m["naive_rmse"] for m in metrics)
