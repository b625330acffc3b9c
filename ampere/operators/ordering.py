"""Positions in a global sort order without moving all rows into one task.

``F.row_number().over(Window.orderBy(...))`` gathers the whole table in a single
partition. Instead the table is range-partitioned by the sort keys and
materialised with ``checkpoint()`` (in the session's shared checkpoint
folder, so the partition layout is fixed and survives executor loss). Each
row's position is its partition's offset (from the small per-partition count
table) plus its index inside the partition, read from
``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order: list[F.Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``; order columns must break all ties."""
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_off")
    j = sorted_df.join(F.broadcast(offsets), "_pid")
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return j.withColumn(name, (F.col("_off") + index + 1).cast("long")).drop("_pid", "_mid", "_off")
