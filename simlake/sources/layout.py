"""Physical layout of stored tables: clustered writes, compaction and size reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.sources.warehouse import Batch

SMALL_FILE_BYTES = 8 * 1024 * 1024


def clustered(bodies: DataFrame, run_range_width: int = 100, partitions: int | None = None) -> DataFrame:
    """Body states laid out for lookups by run, step and name.

    Rows are range-partitioned on (run_id, step, name) so one very large run is spread over
    several tasks instead of one, then sorted inside each task; ``run_range`` (the run id
    rounded down to a multiple of ``run_range_width``) becomes the directory partition, so a
    filter on run_id prunes whole directories and the sort gives tight Parquet statistics for
    step and name inside each file.
    """
    keys = [F.col("run_id"), F.col("step"), F.col("name")]
    ranged = bodies.repartitionByRange(partitions, *keys) if partitions else bodies.repartitionByRange(*keys)
    # A write into directories sorts by them; only a sort that starts with them survives it.
    start = (F.floor(F.col("run_id") / run_range_width) * run_range_width).cast("long")
    return ranged.withColumn("run_range", start).sortWithinPartitions("run_range", *keys)


def write_clustered(batch: Batch, table: str, bodies: DataFrame, run_range_width: int = 100,
                    partitions: int | None = None) -> DataFrame:
    """Stage ``bodies`` clustered (see :func:`clustered`); returns the table as read back,
    without the directory column."""
    out = batch.stage(table, clustered(bodies, run_range_width, partitions), partition_by=["run_range"])
    return out.drop("run_range")


def file_stats(df: DataFrame) -> DataFrame:
    """(rows, files, bytes, small_file_bytes) of the files a scan reads, from file metadata."""
    per_file = df.select(F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.file_size").alias("size")).groupBy("path").agg(
        F.count("*").alias("rows"), F.max("size").alias("size"))
    return per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count("*").cast("long").alias("file_count"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("size_bytes"),
        F.coalesce(F.sum(F.when(F.col("size") < SMALL_FILE_BYTES, F.col("size"))), F.lit(0))
         .cast("long").alias("small_file_bytes"))


def table_sizes(tables: dict[str, DataFrame], groups: dict[str, str] | None = None) -> DataFrame:
    """Rows, files, bytes and bytes in small files (under 8 MB) of every table, largest
    first, from the file metadata of one scan per table.  Files without rows are not seen
    by a scan and are not counted.  ``groups`` maps table names to a group (such as a schema)
    to report per group instead."""
    parts = [file_stats(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if groups is not None:
        # Roll tables up to their group (for example raw store versus catalog).
        mapping = F.create_map(*[F.lit(x) for kv in groups.items() for x in kv])
        out = (out.withColumn("table_name", F.coalesce(mapping[F.col("table_name")], F.col("table_name")))
               .groupBy("table_name").agg(*[F.sum(c).cast("long").alias(c) for c in
                                            ("row_count", "file_count", "size_bytes", "small_file_bytes")]))
    return out.orderBy(F.col("size_bytes").desc(), F.col("table_name"))


def compact(batch: Batch, table: str, df: DataFrame, target_file_bytes: int = 128 * 1024 * 1024,
            max_files: int | None = None) -> DataFrame:
    """Rewrite ``df`` into a new version of ``table`` with about ``target_file_bytes`` per
    file (at most ``max_files``), keeping every row and value as stored.

    The file count comes from the input's byte size; ``coalesce`` merges neighbouring input
    partitions without a shuffle.  The source is only read; readers switch to the new version
    when the batch commits.
    """
    stats = file_stats(df).first()
    files = max(1, math.ceil((stats["size_bytes"] or 0) / target_file_bytes))
    if max_files is not None:
        files = min(files, max_files)
    return batch.stage(table, df.coalesce(files))


# Reference SQL (DuckDB): a clustered copy holds one row per body id, a compacted copy every row.
WRITE_CLUSTERED_SQL = """
SELECT DISTINCT * FROM body_states
"""

COMPACT_TABLE_SQL = """
SELECT * FROM body_states
"""

# Row counts are fixed; file counts and bytes depend on the layout.
TABLE_SIZES_ROWS_SQL = """
SELECT 'sim_runs' AS table_name, (SELECT count(*) FROM sim_runs) AS row_count
UNION ALL SELECT 'sim_steps', (SELECT count(*) FROM sim_steps)
UNION ALL SELECT 'body_states', (SELECT count(*) FROM body_states)
UNION ALL SELECT 'export_ledger', (SELECT count(*) FROM export_ledger)
UNION ALL SELECT 'catalog_entries', (SELECT count(*) FROM catalog_entries)
UNION ALL SELECT 'review_inbox', (SELECT count(*) FROM review_inbox)
UNION ALL SELECT 'purge_log', (SELECT count(*) FROM purge_log)
"""
