import datetime as dt

import pytest

from ampere.operators import drift_sql, quality_sql
from ampere.plans import jobs
from tests.compare import assert_same

CASES = [
    ("feature_drift", drift_sql.FEATURE_DRIFT_SQL),
    ("retraining_review", drift_sql.RETRAINING_REVIEW_SQL),
    ("incomplete_days", quality_sql.INCOMPLETE_DAYS_SQL),
    ("spike_days", quality_sql.SPIKE_DAYS_SQL),
    ("final_revision_delta", quality_sql.FINAL_REVISION_DELTA_SQL),
    ("submission_arrival_lag", quality_sql.SUBMISSION_ARRIVAL_LAG_SQL),
    ("forecast_row_counts", quality_sql.FORECAST_ROW_COUNTS_SQL),
    ("quality_scores", quality_sql.QUALITY_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), sql, data_dir)
