"""Rules that keep model accuracy honest, on small made-up rows; a short day-ahead run and backfill on stored tables."""

import tempfile

from pyspark.sql import functions as F

from ampere import TARGET
from ampere.plans import training

KEYS = "service_area string, loadprofile string, segment string"


def test_only_training_targets_are_clipped(spark):
    rows = [("A", "RES", "SOLAR", float(k % 5), "train") for k in range(40)]
    rows += [("A", "RES", "SOLAR", 900.0, "train"), ("A", "RES", "SOLAR", 900.0, "test")]
    table = spark.createDataFrame(rows, f"{KEYS}, {TARGET} double, split string")
    top = {r["split"]: r["top"] for r in training.cap_target_on_train(table).groupBy("split").agg(F.max(TARGET).alias("top")).collect()}
    assert top["test"] == 900 and top["train"] < 20


def test_areas_of_a_group_share_fold_boundaries(spark):
    hours = spark.sql("select explode(sequence(timestamp_ntz'2024-01-01', timestamp_ntz'2025-06-01', interval 1 day)) datetime")
    areas = spark.createDataFrame([("A", "RES", "SOLAR", "2024-01-01"), ("B", "RES", "SOLAR", "2024-04-01")], f"{KEYS}, since string")
    table = hours.join(areas, hours["datetime"] >= F.col("since").cast("timestamp_ntz")).drop("since")
    folds = training.fold_filters(table)
    assert len(folds) > 1
    for in_train, in_valid in folds.values():
        trained = table.where(in_train).agg(F.max("datetime")).first()[0]
        checked = table.where(in_valid).agg(F.min("datetime")).first()[0]
        assert (checked - trained).days >= 7


def test_features_are_computed_once_for_all_folds(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(day):
        seen.add(1)
        return float(day)

    days = spark.sql("select explode(sequence(timestamp_ntz'2024-01-01', timestamp_ntz'2025-06-01', interval 1 day)) datetime")
    table = days.select(
        F.lit("A").alias("service_area"), F.lit("RES").alias("loadprofile"), F.lit("SOLAR").alias("segment"), "datetime",
        F.udf(counted, "double").asNondeterministic()(F.dayofmonth("datetime")).alias("day"), (F.dayofmonth("datetime") * 2.0).alias(TARGET))
    scores = training.cross_validate(table, {"maxIter": 2, "maxDepth": 3, "stepSize": 0.9}).collect()
    assert len(scores) == 3 and all(r["r2"] > 0.8 for r in scores)
    assert seen.value <= 3 * days.count()  # to choose the features, to count complete rows and to store them


def test_search_scores_every_trial_and_refits_the_best(spark, tmp_path):
    days = spark.sql("select explode(sequence(timestamp_ntz'2024-01-01', timestamp_ntz'2025-06-01', interval 1 day)) datetime")
    table = days.select(
        F.lit("A").alias("service_area"), F.lit("RES").alias("loadprofile"), F.lit("SOLAR").alias("segment"), "datetime",
        F.dayofmonth("datetime").alias("day"), (F.dayofmonth("datetime") * 2.0).alias(TARGET),
        F.when(F.col("datetime") < F.lit("2025-05-01").cast("timestamp_ntz"), "train").otherwise("test").alias("split")).checkpoint()
    space = {"maxIter": (2, 4, False), "maxDepth": (3, 4, False), "stepSize": (0.5, 0.9, True)}
    best = training.tune_and_train(table, str(tmp_path), 2, space).collect()
    trials = spark.read.parquet(f"{tmp_path}/trials").collect()
    assert sorted(r["trial"] for r in trials) == [0, 1] and all(r["n_folds"] == 3 for r in trials)
    assert len(best) == 1 and best[0]["cv_score"] == min(r["score"] for r in trials)
    assert best[0]["test_n"] == 32 and best[0]["test_rmse"] < 10
