"""The training feature table and the boosted-tree load models built on it.

The feature table is one lazy plan over all series: submissions are cleaned
into dense hourly series (written once to cut the lineage), load features are
windows partitioned by series, weather features are computed per site and
joined on (site, hour), and the result is written partitioned by split.

Models are fitted per segment group (load profile x segment), pooled over the
areas in it. Each fit is a distributed MLlib job; the few groups are fitted
concurrently from a thread pool rather than one after another.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ampere import SERIES_KEYS, TARGET
from ampere.functions.expr import clip
from ampere.functions.metrics import metric_aggs
from ampere.operators import calendar, clean, features, history, point_in_time, sampling, selection, solar, weather
from ampere.operators.dealing import by_series
from ampere.sources import meter
from ampere.sources import weather as weather_store
from ampere.sources.tables import read_table

GROUP_KEYS = ["loadprofile", "segment"]
NON_FEATURES = {*SERIES_KEYS, "datetime", TARGET, "split", "site_id", "latitude", "longitude", "timezone", "year", "date", "is_filled"}

DEFAULT_GBT = {"maxIter": 200, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8, "seed": 42}


def load_features(hourly: DataFrame, delay_days: int = 14) -> DataFrame:
    """Calendar, period and delayed history features of the dense hourly series."""
    df = hourly.withColumns({**calendar.calendar_columns(), **calendar.cyclical_columns()})
    df = calendar.load_period_flags(df)
    df = calendar.period_position(df)
    df = history.delayed_lags(df)
    df = history.same_weekday_lags(df)
    df = history.weekly_growth(df)
    df = history.delayed_moving_average(df)
    df = history.measure_lags(df)
    df = history.export_probability(df)
    df = history.daily_gen_load_ratio(df, delay_days).withColumnRenamed(
        "daily_gen_load_ratio", f"daily_gen_load_ratio_lag_{delay_days}d")
    df = history.daily_duck_ratio(df, delay_days).withColumnRenamed(
        "duck_curve_ratio", f"duck_curve_ratio_lag_{delay_days}d")
    return df


def site_weather_features(site_weather: DataFrame) -> DataFrame:
    """Weather per site and hour (filled) with derived, interaction, radiation and daily-range features."""
    rows = site_weather.select("site_id", "datetime", *weather_store.WEATHER_VARIABLES)
    arch = weather.fill_forward_backward(rows, weather_store.WEATHER_VARIABLES, ["site_id"])
    arch = weather.weather_derived(arch)
    arch = weather.weather_interactions(arch)
    arch = weather.radiation_features(arch)
    return weather.daily_temperature_range(arch)


def attach_weather(df: DataFrame, areas: DataFrame, site_features: DataFrame) -> DataFrame:
    """Join per-site weather features on (site, hour) and add the sun's position for the area."""
    area_cols = areas.select(
        F.col("area_code").alias("service_area"), F.col("site_id").cast("long").alias("site_id"),
        "latitude", "longitude", "timezone",
    )
    j = df.join(area_cols, ["service_area"], "left").join(site_features, ["site_id", "datetime"], "left")
    return solar.clear_sky(solar.solar_position(j))


def cap_target_on_train(split: DataFrame, k: float = 3.0) -> DataFrame:
    """Clip the training rows' target at Q1/Q3 -+ k IQR of their series; other rows keep the true load."""
    q = split.where(F.col("split") == "train").groupBy(*SERIES_KEYS).agg(
        F.percentile(TARGET, 0.25).alias("_q1"), F.percentile(TARGET, 0.75).alias("_q3")
    )
    j = split.join(q, SERIES_KEYS, "left")
    iqr = F.col("_q3") - F.col("_q1")
    capped = F.when(F.col("_q1").isNull() | (F.col("split") != "train"), F.col(TARGET)).otherwise(
        clip(TARGET, F.col("_q1") - k * iqr, F.col("_q3") + k * iqr))
    return j.withColumn(TARGET, capped).drop("_q1", "_q3")


def known_before(table: DataFrame, arrival: str, instant: str | None) -> DataFrame:
    """Rows whose ``arrival`` time lies before ``instant``; all rows when it is None."""
    return table if instant is None else table.where(F.col(arrival) < F.lit(instant).cast("timestamp_ntz"))


def floored_readings(spark: SparkSession, data_dir: str, before: str | None = None) -> DataFrame:
    """Typed readings at or above the meter floor, only those that arrived before ``before`` if it is given."""
    raw = known_before(read_table(spark, data_dir, "meter_readings"), "created", before)
    thresholds = clean.meter_threshold(meter.valid_readings(raw))
    return clean.meter_floor_filter(meter.valid_rows(raw), read_table(spark, data_dir, "service_areas"), thresholds).drop("floor")


def floored_series(spark: SparkSession, data_dir: str, as_of=clean.DEFAULT_AS_OF,
                   before: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Hourly series and cutoffs that models learn from and are served with: the meter floor is applied first."""
    return clean.build_hourly_series(floored_readings(spark, data_dir, before), as_of)


def build_feature_table(spark: SparkSession, data_dir: str, work_dir: str, as_of=clean.DEFAULT_AS_OF,
                        with_weather: bool = True, before: str | None = None) -> DataFrame:
    """Submissions, weather and holidays to the split, forecast-safe feature table (not yet written).

    With ``before``, readings and weather that arrived later are left out.
    """
    areas = read_table(spark, data_dir, "service_areas")
    hourly, cutoff = floored_series(spark, data_dir, as_of, before)
    hourly.write.mode("overwrite").parquet(f"{work_dir}/hourly")
    cutoff.write.mode("overwrite").parquet(f"{work_dir}/cutoff")
    hourly = spark.read.parquet(f"{work_dir}/hourly")
    hourly = by_series(hourly, hourly)
    split_rows = clean.time_split(hourly)
    clean.split_audit(split_rows).write.mode("overwrite").parquet(f"{work_dir}/split_audit")
    feats = load_features(hourly)
    safe = features.forecast_safe_projection(feats.drop(TARGET), keep=("datetime",))
    table = cap_target_on_train(split_rows.select(*SERIES_KEYS, "datetime", TARGET, "split")).join(
        safe, [*SERIES_KEYS, "datetime"])
    table = calendar.holiday_flags(table, read_table(spark, data_dir, "holiday_dates"))
    if with_weather:
        payloads = known_before(read_table(spark, data_dir, "weather_payloads"), "fetched_at", before)
        hourly_weather = weather_store.expand_payloads(payloads)
        site_feats = site_weather_features(by_series(weather.archive(hourly_weather), payloads, ["site_id"]))
        table = attach_weather(table, areas, site_feats)
    return table


def write_feature_table(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """Write the table partitioned by split, plus run statistics per split as JSON."""
    table.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/features")
    written = spark.read.parquet(f"{out_dir}/features")
    stats = written.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first"), F.max("datetime").alias("last"),
        F.avg(TARGET).alias("target_mean"), F.stddev_samp(TARGET).alias("target_std"),
        F.count_distinct(*SERIES_KEYS).alias("series"),
    )
    stats.coalesce(1).write.mode("overwrite").json(f"{out_dir}/stats")
    return written


def feature_columns(table: DataFrame) -> list[str]:
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    return [n for n, t in table.dtypes if n not in NON_FEATURES and t in numeric]


# The newest load known when a day is forecast is 15 days old.
SERVED_LAG_HOURS = 360
# Columns that hold the same values as another lag or period flag of the table.
REPEATED_COLUMNS = {"lossadjustedload_lag_504h", "lossadjustedload_lag_672h", "load_same_dow_hour_3w",
                    "load_same_dow_hour_4w", "load_same_dow_hour_5w", "is_solar_window"}


def model_features(table: DataFrame) -> list[str]:
    """Feature columns that models learn from: known when a day is forecast, and each only once."""
    def served(name):
        lag = features.lag_hours_of(name)
        return name != "load_growth_w2w" and (lag is None or lag >= SERVED_LAG_HOURS)

    return [c for c in feature_columns(table) if served(c) and c not in REPEATED_COLUMNS]


def usable_features(table: DataFrame, candidates: list[str], max_null_share: float = 0.5) -> dict[tuple, list[str]]:
    """Per segment group, the candidate features that are mostly filled and not constant (a small table)."""
    aggs = []
    for c in candidates:
        aggs += [F.avg(F.col(c).isNull().cast("double")).alias(f"n__{c}"),
                 (F.max(c) > F.min(c)).alias(f"v__{c}")]
    rows = table.groupBy(*GROUP_KEYS).agg(*aggs).collect()
    out = {}
    for r in rows:
        d = r.asDict()
        out[(d["loadprofile"], d["segment"])] = [
            c for c in candidates if d[f"n__{c}"] is not None and d[f"n__{c}"] <= max_null_share and d[f"v__{c}"]
        ]
    return out


def holdout_split(rows: DataFrame, share: float = 0.2, cap: int = 1000) -> DataFrame:
    """Mark the last ``share`` of each series' hours (at most ``cap``) as holdout."""
    w = Window.partitionBy(*SERIES_KEYS)
    rank = F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy(F.col("datetime").desc()))
    size = F.least(F.floor(F.count(F.lit(1)).over(w) * share), F.lit(cap))
    return rows.withColumn("_holdout", rank <= size)


def assembler(feature_names: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=feature_names, outputCol="features", handleInvalid="skip")


def boosted_trees(params: dict | None = None) -> GBTRegressor:
    p = {**DEFAULT_GBT, **(params or {})}
    return GBTRegressor(featuresCol="features", labelCol=TARGET, predictionCol="prediction", lossType="squared", **p)


FIT_ROWS = 50_000  # rows of a partition while trees are fitted: every tree level runs one task per partition


def complete_rows(table: DataFrame, feature_map: dict[tuple, list[str]]) -> DataFrame:
    """Rows with a target and every feature that their group's model uses."""
    whole = F.lit(False)
    for (profile, segment), cols in feature_map.items():
        gaps = F.array(F.lit(False), *[F.col(c).isNull() for c in cols])
        whole = whole | ((F.col("loadprofile") == profile) & (F.col("segment") == segment) & ~F.array_contains(gaps, True))
    return table.where(F.col(TARGET).isNotNull() & whole)


def fit_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Complete rows for one fit, in as few partitions as their number needs."""
    rows = rows.dropna(subset=[*cols, TARGET])
    return rows.coalesce(max(1, math.ceil(rows.count() / FIT_ROWS)))


def feature_vectors(table: DataFrame, feature_map: dict[tuple, list[str]], threads: int = 16) -> dict[tuple, DataFrame]:
    """Per segment group its complete rows with the features as one vector, stored once for all fits on them.

    Every tree level sends the whole plan of its input to each task, so trees are fitted on stored rows.
    """
    def store(group):
        profile, segment = group
        cols = feature_map[group]
        rows = fit_rows(table.where((F.col("loadprofile") == profile) & (F.col("segment") == segment)), cols)
        hour = [c for c in table.columns if c == "datetime"]
        return group, assembler(cols).transform(rows).select(*GROUP_KEYS, *hour, TARGET, "features").checkpoint()

    groups = [g for g, cols in feature_map.items() if cols]
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(groups)))) as pool:
        return dict(pool.map(store, groups))


def fit_groups(table: DataFrame, feature_map: dict[tuple, list[str]], params: dict | None = None,
               train_filter: F.Column | None = None, threads: int = 16) -> dict[tuple, PipelineModel]:
    """Fit one model per segment group, several groups at a time."""
    vectors = feature_vectors(table if train_filter is None else table.where(train_filter), feature_map, threads)

    def fit(group):
        return group, PipelineModel([assembler(feature_map[group]), boosted_trees(params).fit(vectors[group])])

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(vectors)))) as pool:
        return dict(pool.map(fit, vectors))


def score_groups(table: DataFrame, models: dict[tuple, PipelineModel], keep: list[str]) -> DataFrame:
    """Score each group's rows with its model and union the results."""
    parts = []
    for (profile, segment), model in models.items():
        rows = table.where((F.col("loadprofile") == profile) & (F.col("segment") == segment))
        parts.append(model.transform(rows).select(*keep, "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_load_models(spark: SparkSession, table: DataFrame, out_dir: str, params: dict | None = None) -> DataFrame:
    """Fit per-group models on all but each series' last hours and score those held-out hours.

    Saves each model with its ordered feature list, and a holdout metrics table.
    """
    feature_map = usable_features(table, model_features(table))
    return fit_and_hold_out(holdout_split(complete_rows(table, feature_map)).checkpoint(), feature_map, out_dir, params)


def fit_and_hold_out(staged: DataFrame, feature_map: dict[tuple, list[str]], out_dir: str, params: dict | None = None) -> DataFrame:
    """Fit and save each group's model on the rows not marked ``_holdout``, then score and measure the marked ones."""
    spark = staged.sparkSession
    models = fit_groups(staged, feature_map, params, train_filter=~F.col("_holdout"))
    rows = []
    for (profile, segment), model in models.items():
        path = f"{out_dir}/models/{profile}_{segment}"
        model.write().overwrite().save(path)
        rows.append((profile, segment, path, json.dumps(feature_map[(profile, segment)])))
    spark.createDataFrame(rows, "loadprofile string, segment string, model_path string, features string").write.mode(
        "overwrite").parquet(f"{out_dir}/model_index")
    held = staged.where(F.col("_holdout"))
    scored = score_groups(held, models, [*SERIES_KEYS, "datetime", TARGET, "lossadjustedload_lag_336h"])
    scored.write.mode("overwrite").parquet(f"{out_dir}/holdout")
    scored = spark.read.parquet(f"{out_dir}/holdout")
    model_m = scored.groupBy(*GROUP_KEYS).agg(*metric_aggs(TARGET, "prediction"))
    naive_m = scored.where(F.col("lossadjustedload_lag_336h").isNotNull()).groupBy(*GROUP_KEYS).agg(
        F.sqrt(F.avg((F.col(TARGET) - F.col("lossadjustedload_lag_336h")) ** 2)).alias("naive_rmse"))
    model_m.join(naive_m, GROUP_KEYS, "left").write.mode("overwrite").parquet(f"{out_dir}/holdout_metrics")
    return scored.select(*SERIES_KEYS, "datetime", TARGET, "prediction")


def load_models(spark: SparkSession, out_dir: str) -> tuple[dict[tuple, PipelineModel], dict[tuple, list[str]]]:
    index = spark.read.parquet(f"{out_dir}/model_index").collect()
    models = {(r.loadprofile, r.segment): PipelineModel.load(r.model_path) for r in index}
    feats = {(r.loadprofile, r.segment): json.loads(r.features) for r in index}
    return models, feats


# ---------------------------------------------------------------- training on selected features

PROBE = {"maxIter": 100, "maxDepth": 4, "stepSize": 0.1}
KNOWN_PATTERNS = [f for f in point_in_time.FEATURES if f.startswith(("dow_", "historical_"))]
SOLAR_RATIOS = ["gen_load_ratio", "is_high_gen_period", "cons_to_gen_ratio", "generation_ratio"]


def with_known_patterns(table: DataFrame, hourly: DataFrame, typed: DataFrame) -> DataFrame:
    """Add meter-count, export, transition and solar patterns to the feature table, each from data 15 days old or older.

    The patterns are those known the day before each hour. Held-out hours have no part in the caps of the solar ratios.
    """
    hour = [*SERIES_KEYS, "datetime"]
    known = point_in_time.point_in_time_features(hourly, typed).select(*hour, *KNOWN_PATTERNS)
    solar_rows = history.solar_generation_ratios(
        holdout_split(hourly), delay_hours=SERVED_LAG_HOURS, caps_from=~F.col("_holdout")).select(*hour, *SOLAR_RATIOS)
    return table.drop(*KNOWN_PATTERNS, *SOLAR_RATIOS).join(known, hour, "left").join(solar_rows, hour, "left")


def select_and_train(table: DataFrame, out_dir: str, top_n: int = 40, ranking: DataFrame | None = None,
                     params: dict | None = None, probe: dict | None = None) -> DataFrame:
    """Rank each group's features on the rows that are not held out, and train its model on the best ``top_n`` alone.

    Saves the ranking with its scores, the models with their ordered features and the holdout metrics under ``out_dir``.
    A saved ``ranking`` given as input is used as it is. Returns the held-out hours with their predictions.
    """
    spark = table.sparkSession
    staged = holdout_split(table.where(F.col(TARGET).isNotNull())).checkpoint()
    if ranking is None:
        learned = staged.where(~F.col("_holdout"))
        candidates = usable_features(learned, model_features(table))
        models = fit_groups(learned, candidates, probe or PROBE)
        ranking = selection.importance_selection(models, candidates, spark, top_n)
    ranking.write.mode("overwrite").parquet(f"{out_dir}/ranking")
    kept: dict[tuple, list[str]] = {}
    for r in spark.read.parquet(f"{out_dir}/ranking").where(F.col("rank") <= top_n).orderBy("rank").collect():
        kept.setdefault((r["loadprofile"], r["segment"]), []).append(r["feature"])
    return fit_and_hold_out(complete_rows(staged, kept), kept, out_dir, params)


# ---------------------------------------------------------------- folds, cross-validation and search

def fold_filters(table: DataFrame, gap_days: int = 7, **fold_kw) -> dict[tuple, tuple[F.Column, F.Column]]:
    """Conditions for the training and the validation rows of every (loadprofile, segment, fold).

    All series of a group share the fold's boundaries, as one model learns from all of them. Only the
    boundaries, a few per group, reach the driver; the rows stay where they are.
    """
    bounds = table.groupBy(*GROUP_KEYS).agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    hour = F.col("datetime")
    filters = {}
    for r in sampling.fold_table(bounds, keys=GROUP_KEYS, **fold_kw).collect():
        mine = (F.col("loadprofile") == r.loadprofile) & (F.col("segment") == r.segment)
        train_end, gap_end, valid_end = (
            F.lit(str(t)).cast("timestamp_ntz") for t in (r.train_end, r.train_end + dt.timedelta(days=gap_days), r.valid_end))
        filters[(r.loadprofile, r.segment, r.fold)] = (mine & (hour <= train_end), mine & (hour > gap_end) & (hour <= valid_end))
    return filters


def cross_validate(table: DataFrame, params: dict | None = None, gap_days: int = 7, threads: int = 16) -> DataFrame:
    """Fit the load model per group on each expanding fold and score the fold's validation rows.

    One row per group and fold with RMSE, MAE, MAPE and R2. Training rows end
    at least ``gap_days`` before the first validation row of their group.
    """
    rows = table.dropna(subset=[TARGET])
    vectors = feature_vectors(rows, usable_features(table, model_features(table)), threads)
    return score_folds(vectors, fold_filters(rows, gap_days), params, threads)


def score_folds(vectors: dict[tuple, DataFrame], filters: dict[tuple, tuple[F.Column, F.Column]],
                params: dict | None = None, threads: int = 16) -> DataFrame:
    """Accuracy of a model per group and fold, several fits at a time; folds without training rows are left out."""
    def run(job):
        rows, (in_train, in_valid) = vectors[job[:2]], filters[job]
        train = rows.where(in_train)
        if train.isEmpty():
            return None
        scored = boosted_trees(params).fit(train).transform(rows.where(in_valid))
        return scored.select(*GROUP_KEYS, F.lit(job[2]).alias("fold"), TARGET, "prediction")

    jobs = [job for job in filters if job[:2] in vectors]
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
        scored = [s for s in pool.map(run, jobs) if s is not None]
    if not scored:
        return SparkSession.active().createDataFrame([], "loadprofile string, segment string, fold int, rmse double, mae double, "
                                                     "mape double, r2 double")
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    return allp.groupBy(*GROUP_KEYS, "fold").agg(
        *metric_aggs(TARGET, "prediction", names=("rmse", "mae", "mape", "r2"), with_n=False))


# Search space of the boosted-tree parameters: (low, high, log scale).
SEARCH_SPACE = {
    "maxIter": (50, 500, False),
    "maxDepth": (3, 10, False),
    "stepSize": (0.01, 0.2, True),
    "subsamplingRate": (0.5, 1.0, False),
}


def candidate_params(n_trials: int, seed: int = 42, space: dict | None = None) -> list[dict]:
    """A seeded list of parameter candidates drawn from the search space."""
    import random

    rng = random.Random(seed)
    space = space or SEARCH_SPACE
    out = []
    for _ in range(n_trials):
        p = {}
        for name, (lo, hi, log) in space.items():
            if isinstance(lo, int) and isinstance(hi, int):
                p[name] = rng.randint(lo, hi)
            elif log:
                p[name] = math.exp(rng.uniform(math.log(lo), math.log(hi)))
            else:
                p[name] = rng.uniform(lo, hi)
        p["seed"] = seed
        out.append(p)
    return out


def hyperparameter_trials(table: DataFrame, n_trials: int = 4, space: dict | None = None, seed: int = 42) -> DataFrame:
    """Fold-averaged accuracy of each seeded candidate per group; lower ``score`` (mean RMSE) is better.

    All trials share the same stored features and fold boundaries.
    """
    spark = table.sparkSession
    rows = table.dropna(subset=[TARGET])
    vectors, filters = feature_vectors(rows, usable_features(table, model_features(table))), fold_filters(rows)
    results = []
    for trial, params in enumerate(candidate_params(n_trials, seed, space)):
        cv = score_folds(vectors, filters, params)
        agg = cv.groupBy(*GROUP_KEYS).agg(
            F.avg("rmse").alias("score"), F.avg("mape").alias("mean_mape"), F.stddev_pop("rmse").alias("std_rmse"),
            F.stddev_pop("mape").alias("std_mape"), F.count(F.lit(1)).alias("n_folds"),
        )
        results.append(agg.withColumns({"trial": F.lit(trial), "params": F.lit(json.dumps(params))}))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out if results else spark.createDataFrame([], "loadprofile string, segment string")


def tune_and_train(table: DataFrame, out_dir: str, n_trials: int = 4, space: dict | None = None) -> DataFrame:
    """Pick each group's best trial, refit it on train plus validation and report test accuracy."""
    spark = table.sparkSession
    trials = hyperparameter_trials(table.where(F.col("split") != "test"), n_trials, space)
    trials.write.mode("overwrite").parquet(f"{out_dir}/trials")
    best = spark.read.parquet(f"{out_dir}/trials").groupBy(*GROUP_KEYS).agg(
        F.min_by(F.struct("trial", "params", "score"), "score").alias("b")).collect()
    feature_map = usable_features(table, model_features(table))
    vectors = feature_vectors(table.where(F.col("split") != "test"), feature_map)

    def refit(r):
        group = (r.loadprofile, r.segment)
        cols = feature_map[group]
        mine = table.where((F.col("loadprofile") == group[0]) & (F.col("segment") == group[1]))
        model = PipelineModel([assembler(cols), boosted_trees(json.loads(r.b.params)).fit(vectors[group])])
        model.write().overwrite().save(f"{out_dir}/models/{group[0]}_{group[1]}")
        scored = model.transform(mine.where(F.col("split") == "test").dropna(subset=[TARGET]))
        m = scored.agg(*metric_aggs(TARGET, "prediction", names=("rmse", "mae", "mape", "r2"))).first()
        return (*group, int(r.b.trial), r.b.params, float(r.b.score), int(m.n), m.rmse, m.mae, m.mape, m.r2)

    best = [r for r in best if feature_map.get((r.loadprofile, r.segment))]
    with ThreadPoolExecutor(max_workers=max(1, min(16, len(best)))) as pool:
        rows = list(pool.map(refit, best))
    schema = ("loadprofile string, segment string, best_trial int, params string, cv_score double, test_n bigint, "
              "test_rmse double, test_mae double, test_mape double, test_r2 double")
    return spark.createDataFrame(rows, schema)
