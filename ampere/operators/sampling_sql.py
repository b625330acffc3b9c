"""Reference SQL (DuckDB dialect) for the time folds, over views named like the input tables.

Used by the tests to check the fold boundaries and counts against their definition.
"""

from ampere.operators.clean_sql import HOURLY_SERIES_CTE

# Five folds at most; six initial months, three validation months, a three-month step and no gap.
EXPANDING_FOLDS_SQL = "WITH " + HOURLY_SERIES_CTE + """,
spans AS (
  SELECT service_area, loadprofile, segment, min(datetime) AS first_t,
    (year(max(datetime)) - year(min(datetime))) * 12 + month(max(datetime)) - month(min(datetime)) AS months
  FROM hourly GROUP BY ALL
),
folds AS (
  SELECT service_area, loadprofile, segment, first_t,
    unnest(range(0, CAST(least(5, greatest(1, floor((months - 6 - 3) / 3) + 1)) AS BIGINT))) AS fold
  FROM spans
),
edges AS (
  SELECT service_area, loadprofile, segment, fold,
    CAST(date_trunc('month', first_t) + to_months(CAST(6 + 3 * fold AS INTEGER)) + to_days(27) AS TIMESTAMP)
      AS train_end,
    CAST(date_trunc('month', first_t) + to_months(CAST(9 + 3 * fold AS INTEGER)) + to_days(27) AS TIMESTAMP)
      AS valid_end
  FROM folds
),
counts AS (
  SELECT e.service_area, e.loadprofile, e.segment, CAST(e.fold AS INTEGER) AS fold, e.train_end, e.valid_end,
    count(*) FILTER (WHERE h.datetime <= e.train_end) AS n_train,
    count(*) FILTER (WHERE h.datetime > e.train_end AND h.datetime <= e.valid_end) AS n_valid
  FROM edges e JOIN hourly h USING (service_area, loadprofile, segment)
  GROUP BY ALL
)
SELECT * FROM counts WHERE n_train > 0 AND n_valid > 0"""
