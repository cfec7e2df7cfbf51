"""Intermediate tables in the shared folder, so that a lost executor costs no finished work."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from simlake.session import checkpoint_dir


def work_folder(spark: SparkSession) -> str:
    """A new folder below the shared ``spark.checkpoint.dir``.

    A session on a local master may leave the setting unset and then works below the
    machine's temporary folder; on a cluster that is an error, since executors share no disk.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="simlake-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back."""
    path = work_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
