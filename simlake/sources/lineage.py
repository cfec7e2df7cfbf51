"""Cutting long lineage with reliable checkpoints in the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from simlake.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable, eager checkpoint of ``df`` in the session's checkpoint folder.

    The rows are persisted first so that writing the checkpoint reads them back instead of
    computing them a second time; the persisted copy is released once the checkpoint exists.
    Without a checkpoint folder this is an error: what follows relies on rows that keep their
    place, and a second evaluation may deal them out differently.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = checkpoint_dir(df.sparkSession)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        context.setCheckpointDir(folder)
    held = df.persist()
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out
