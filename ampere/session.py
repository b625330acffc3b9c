"""Session helpers: the recommended configuration and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """A session with adaptive execution, UTC session time and dynamic partition overwrite."""
    builder = SparkSession.builder.master(master).appName("ampere")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.driver.memory"] = "8g"
    conf.update({k: str(v) for k, v in extra.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints under it, so that every
    executor sees them and a lost executor loses nothing.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder with "
            "spark.sparkContext.setCheckpointDir(...) or pass an output path"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh output folder for one run of the job ``name``."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/ampere/{name}/{uuid.uuid4().hex}"
