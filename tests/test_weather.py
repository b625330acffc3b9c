import pytest

from ampere.plans import jobs
from ampere.sources import weather_sql
from tests.compare import assert_same

CASES = [
    ("weather_forecast_accuracy", weather_sql.WEATHER_FORECAST_ACCURACY_SQL),
    ("weather_ingest", weather_sql.WEATHER_INGEST_SQL),
    ("weather_splice", weather_sql.WEATHER_SPLICE_SQL),
    ("weather_fill", weather_sql.WEATHER_FILL_SQL),
    ("daily_temperature_range", weather_sql.DAILY_TEMPERATURE_RANGE_SQL),
    ("weather_day_complete", weather_sql.WEATHER_DAY_COMPLETE_SQL),
    ("weather_join", weather_sql.WEATHER_JOIN_SQL),
    ("weather_average_fallback", weather_sql.WEATHER_AVERAGE_FALLBACK_SQL),
    ("weather_derived", weather_sql.WEATHER_DERIVED_SQL),
    ("weather_interactions", weather_sql.WEATHER_INTERACTIONS_SQL),
    ("radiation_features", weather_sql.RADIATION_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), sql, data_dir)
