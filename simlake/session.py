"""Spark session defaults and job-wide settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Default wall-clock "now" of the export, review and retention jobs.
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)

# Session setting naming the folder where jobs publish the tables they write.
WAREHOUSE_CONF = "simlake.warehouse.dir"


def build_session(master: str = "local[*]", app: str = "simlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured for these jobs: AQE with skew handling, UTC wall time, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.filterPushdown", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def warehouse_base(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables.

    ``simlake.warehouse.dir`` wins; otherwise a ``simlake`` folder inside the shared
    ``spark.checkpoint.dir``.  A session with neither cannot run writing jobs.
    """
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder before running a writing job")
    return base.rstrip("/") + "/simlake"
