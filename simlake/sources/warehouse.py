"""Publishing written tables so that readers see a job's output together or not at all.

A warehouse is a folder with two parts:

* ``tables/<table>/<batch_id>-<token>/`` holds one version of a table as Parquet.  A version
  is written once and never overwritten, so no path is replaced while it is read.
* ``_commits/`` is a small Parquet table with one row per (batch, table).  A batch becomes
  visible when its commit rows are appended in a single write; until then its versions are
  ignored.  Readers take, per table, the version of the latest committed batch.

This is a single-writer job convention: one job at a time publishes into a warehouse.  A job
names its batch deterministically (job, logical time, parameters), so a rerun or a restart
after a commit finds the batch committed and returns its recorded result instead of writing
it again, and a restart before the commit writes fresh versions beside the abandoned ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simlake.session import warehouse_base

COMMITS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("mode", T.StringType()),
])


def batch_name(job: str, now: dt.datetime | None = None, **params: object) -> str:
    """Deterministic batch id for a job run at logical time ``now`` with ``params``."""
    text = json.dumps({k: repr(v) for k, v in sorted(params.items())}, sort_keys=True)
    digest = hashlib.sha1(text.encode()).hexdigest()[:10]
    stamp = now.strftime("%Y%m%dT%H%M%S") if now is not None else "none"
    return f"{job}-{stamp}-{digest}"


def content_mark(df: DataFrame, columns: list[str]) -> str:
    """A name for the rows of ``df`` by these columns: their count and the sum of their hashes."""
    count, total = df.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return f"{count}-{total}"


class Warehouse:
    """Versioned Parquet tables with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Warehouse:
        """A new, empty warehouse for one job under the session's warehouse folder."""
        return cls(spark, f"{warehouse_base(spark)}/{job}/{uuid.uuid4().hex[:12]}")

    # reading -----------------------------------------------------------------------------
    def _commits(self) -> list:
        """The commit log (metadata only: one row per committed batch and table), read once
        per warehouse object and refreshed by this process's commits."""
        if self._log is None:
            try:
                df = self.spark.read.schema(COMMITS).parquet(f"{self.root}/_commits")
                self._log = df.collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._log = []
        return self._log

    def refresh(self) -> None:
        """Forget the cached commit log (after another process committed)."""
        self._log = None

    def latest(self) -> dict[str, str]:
        """Path of the newest committed full version of every table."""
        return {name: paths[0] for name, paths in self.layers().items()}

    def layers(self) -> dict[str, list[str]]:
        """Per table: its newest full version followed by the appends committed after it."""
        out: dict[str, list[str]] = {}
        for row in sorted(self._commits(), key=lambda r: r.seq):
            if row.mode == "append" and row.table_name in out:
                out[row.table_name].append(row.path)
            else:
                out[row.table_name] = [row.path]
        return out

    def batch(self, batch_id: str) -> dict[str, str] | None:
        """Tables of a committed batch, or None when it was never committed."""
        rows = [r for r in self._commits() if r.batch_id == batch_id]
        return {r.table_name: r.path for r in rows} or None

    def batches(self, prefix: str) -> list[dict[str, str]]:
        """Tables of every committed batch whose name starts with ``prefix``, oldest first."""
        found: dict[str, dict[str, str]] = {}
        for row in sorted(self._commits(), key=lambda r: r.seq):
            if row.batch_id.startswith(prefix):
                found.setdefault(row.batch_id, {})[row.table_name] = row.path
        return list(found.values())

    def read(self, table: str, schema: T.StructType) -> DataFrame | None:
        """The committed table (full version plus later appends), or None if never committed."""
        paths = self.layers().get(table)
        if paths is None:
            return None
        # Each layer is read on its own so partitioned layers keep their directory columns.
        parts = [self.spark.read.schema(schema).parquet(p) for p in paths]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part, allowMissingColumns=True)
        return out

    def read_path(self, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*([path] if isinstance(path, str) else path))

    # writing -----------------------------------------------------------------------------
    def begin(self, batch_id: str, job: str) -> Batch:
        return Batch(self, batch_id, job)

    def compact_layers(self, table: str, schema: T.StructType, batch_id: str,
                       partition_by: list[str] | None = None) -> dict[str, str] | None:
        """Rewrite a table's full version and its appended layers into one new full version,
        so readers union one path again.  Returns the commit, or None for an unknown table."""
        done = self.batch(batch_id)
        if done is not None:
            return done
        df = self.read(table, schema)
        if df is None:
            return None
        batch = self.begin(batch_id, f"compact_{table}")
        batch.stage(table, df, compact=True, partition_by=partition_by)
        return batch.commit()


class Batch:
    """Tables written by one job run, made visible together by :meth:`commit`."""

    def __init__(self, warehouse: Warehouse, batch_id: str, job: str):
        self.warehouse = warehouse
        self.batch_id = batch_id
        self.job = job
        self.token = uuid.uuid4().hex[:8]
        self.paths: dict[str, str] = {}
        self.modes: dict[str, str] = {}

    def stage(self, table: str, df: DataFrame, **options) -> DataFrame:
        """:meth:`write` one table version and read it back."""
        return self.warehouse.spark.read.schema(df.schema).parquet(self.write(table, df, **options))

    def write(self, table: str, df: DataFrame, files: int | None = None,
              partition_by: list[str] | None = None, sort_by: list[str] | None = None,
              compact: bool = False, publish: bool = True, append: bool = False) -> str:
        """Write one table version (invisible to readers until commit) and return its path.

        ``compact`` rebalances the rows into partitions of the adaptive advisory size, so
        the version is written as few, large files.  With ``partition_by`` the rows of a directory
        go to one task (several if they are many): otherwise every task would write a file into
        every directory, and files would grow with the square of the input.  ``publish=False`` keeps a scratch table
        of the job out of the commit.  ``append=True`` adds the rows to the table instead of
        replacing it, so a growing table is never rewritten.
        """
        path = f"{self.warehouse.root}/tables/{table}/{self.batch_id}-{self.token}"
        out = df.hint("rebalance", *map(F.col, partition_by or [])) if compact else df
        if files is not None:
            out = out.repartition(files) if files > 1 else out.coalesce(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if publish:
            self.publish(table, path, append)
        return path

    def publish(self, table: str, path: str, append: bool = False) -> None:
        """Make what this batch wrote to ``path`` a version of ``table`` with the commit, or a layer of it."""
        self.paths[table] = path
        self.modes[table] = "append" if append else "replace"

    def stage_all(self, tables: Mapping[str, DataFrame], **options) -> dict[str, DataFrame]:
        """Stage independent tables concurrently: each write is its own Spark job, and the
        scheduler runs them side by side on the cluster's free task slots."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self.stage, name, df, **options) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def commit(self, extra: Mapping[str, str] | None = None) -> dict[str, str]:
        """Append this batch's commit rows in one write; returns the committed paths."""
        paths = dict(self.paths)
        paths.update(extra or {})
        spark = self.warehouse.spark
        self.warehouse.refresh()
        seq = max([r.seq for r in self.warehouse._commits()], default=0) + 1
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
        rows = [(seq, self.batch_id, self.job, now, name, path, self.modes.get(name, "replace"))
                for name, path in sorted(paths.items())]
        spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.warehouse.root}/_commits")
        self.warehouse.refresh()
        return paths
