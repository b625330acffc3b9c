"""Tasks that hold a few whole series each, however many series there are.

Adaptive execution joins small shuffle partitions up to a size on disk. Sorted series compress well, so such a task can
need many times that size in memory once windows run over it. A number of partitions that is given stays as it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ampere import SERIES_KEYS

SERIES_PER_TASK = 2
READINGS_PER_TASK = 100_000


def by_series(rows: DataFrame, source: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """``rows`` dealt by ``keys``, two series to a task on average. The series are counted in ``source``, a table that is cheap to read."""
    series = source.select(*keys).distinct().count()
    return rows.repartition(max(1, math.ceil(series / SERIES_PER_TASK)), *keys)
