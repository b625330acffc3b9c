import pytest

from ampere.operators import calendar_sql, history_sql, sampling_sql
from ampere.plans import jobs
from tests.compare import assert_same

CASES = [
    ("measure_lags", history_sql.MEASURE_LAGS_SQL),
    ("same_weekday_lags", history_sql.SAME_WEEKDAY_LAGS_SQL),
    ("weekly_growth", history_sql.WEEKLY_GROWTH_SQL),
    ("delayed_moving_average", history_sql.DELAYED_MOVING_AVERAGE_SQL),
    ("delayed_lags", history_sql.DELAYED_LAGS_SQL),
    ("per_meter_load", history_sql.PER_METER_LOAD_SQL),
    ("export_state", history_sql.EXPORT_STATE_SQL),
    ("cyclical_encoding", calendar_sql.CYCLICAL_ENCODING_SQL),
    ("calendar_features", calendar_sql.CALENDAR_FEATURES_SQL),
    ("load_period_flags", calendar_sql.LOAD_PERIOD_FLAGS_SQL),
    ("period_position", calendar_sql.PERIOD_POSITION_SQL),
    ("holiday_flags", calendar_sql.HOLIDAY_FLAGS_SQL),
    ("daily_gen_load_ratio", history_sql.DAILY_GEN_LOAD_RATIO_SQL),
    ("export_probability", history_sql.EXPORT_PROBABILITY_SQL),
    ("transition_frequency", history_sql.TRANSITION_FREQUENCY_SQL),
    ("solar_generation_ratios", history_sql.SOLAR_GENERATION_RATIOS_SQL),
    ("meter_count_features", history_sql.METER_COUNT_FEATURES_SQL),
    ("recency_weights", history_sql.RECENCY_WEIGHTS_SQL),
    ("expanding_folds", sampling_sql.EXPANDING_FOLDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), sql, data_dir)
