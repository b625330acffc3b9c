import pytest

from ampere.operators import evaluate_sql
from ampere.plans import jobs
from tests.compare import assert_same

CASES = [
    "error_metrics", "scaled_error", "transition_weighted_error", "metrics_by_period", "metrics_by_day_type",
    "metrics_by_load_level", "time_weighted_metrics", "commercial_metrics", "ramp_errors", "solar_metrics",
    "duck_curve_hourly_metrics", "evening_peak_accuracy", "midday_stability", "weighted_score",
    "hourly_error_profile", "error_heatmap", "recent_residuals", "ensemble_blend", "model_version_choice", "performance_tier",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql = getattr(evaluate_sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def test_metric_vector(spark):
    # Five hand-checked points: known RMSE, MAE, R2, MAPE, sMAPE, WAPE.
    from pyspark.sql import functions as F
    from ampere.functions.metrics import metric_aggs
    df = spark.createDataFrame(
        [(100.0, 110.0), (200.0, 190.0), (300.0, 320.0), (10.0, 15.0), (500.0, 480.0)], "y double, p double"
    )
    row = df.agg(*metric_aggs()).first()
    assert row.n == 5
    assert abs(row.rmse - 14.317821) < 1e-6
    assert abs(row.mae - 13.0) < 1e-9
    assert abs(row.r2 - 0.992866) < 1e-6
    assert abs(row.mape - 15.133333) < 1e-6
    assert abs(row.smape - 13.037052) < 1e-6
    assert abs(row.wape - 5.855856) < 1e-6
    assert df.where(F.lit(False)).agg(*metric_aggs()).first().n == 0
