"""Retention of the review catalog: expiry, preview, purge and its audit log.

A run expires when it was imported strictly before ``now − days`` (time of day kept); import
time alone decides.  Only the catalog is purged: the raw store and the ledger stay.  The
preview and the purge count the same sets, so a preview's totals equal the purge's counts.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.plans import model
from simlake.plans.catalog import Catalog, is_committed, open_catalog, without_runs
from simlake.policy import DEFAULT, Policy
from simlake.session import DEFAULT_NOW
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse, batch_name


def _zero():
    return F.lit(0).cast("long")


PROTECTED = ("UNDER_REVIEW", "OF_INTEREST")


def cutoff_of(now: dt.datetime, days: int) -> dt.datetime:
    return now - dt.timedelta(days=days)


def expired_runs(catalog: Catalog, now: dt.datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Catalog runs imported strictly before the cutoff, with the cutoff."""
    cutoff = cutoff_of(now, days)
    return (catalog.runs.filter(F.col("imported_at") < model.now_lit(cutoff))
            .select("run_id", "imported_at", model.now_lit(cutoff).alias("cutoff")))


def purge_preview(catalog: Catalog, now: dt.datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Each expired run with its age, status and review and body counts; oldest first."""
    expired = expired_runs(catalog, now, days).select("run_id")
    reviews = catalog.reviews.join(expired, "run_id", "left_semi").groupBy("run_id").agg(
        F.count_distinct("review_id").alias("review_count"))
    bodies = catalog.final_bodies.join(expired, "run_id", "left_semi").groupBy("run_id").agg(
        F.count("*").alias("body_count"))
    return (catalog.runs.join(expired, "run_id", "left_semi")
            .join(reviews, "run_id", "left").join(bodies, "run_id", "left")
            .select("run_id", "imported_at", model.days_between(F.col("imported_at"), now).alias("age_days"),
                    "status", F.coalesce("review_count", _zero()).alias("review_count"),
                    F.coalesce("body_count", _zero()).alias("body_count"))
            .orderBy("imported_at", "run_id"))


def removal_counts(catalog: Catalog, removed: DataFrame) -> DataFrame:
    """One row: runs, final steps, final bodies and distinct reviews belonging to ``removed``.

    The four tables' keys are tagged, semi-joined to the removed ids once and counted by tag,
    then turned into a single row; no count needs its own job.
    """
    ids = removed.select("run_id").distinct()
    tagged = (catalog.runs.select("run_id", F.col("run_id").alias("k"), F.lit("runs").alias("t"))
              .unionByName(catalog.final_steps.select("run_id", F.col("run_id").alias("k"),
                                                      F.lit("steps").alias("t")))
              .unionByName(catalog.final_bodies.select("run_id", F.col("body_id").alias("k"),
                                                       F.lit("bodies").alias("t")))
              .unionByName(catalog.reviews.select("run_id", F.col("review_id").alias("k"),
                                                  F.lit("reviews").alias("t"))))
    counts = tagged.join(ids, "run_id", "left_semi").groupBy("t").agg(F.count_distinct("k").alias("n"))
    row = counts.groupBy().pivot("t", ["runs", "steps", "bodies", "reviews"]).agg(F.first("n"))
    return row.select(*(F.coalesce(F.col(c), _zero()).alias(c) for c in ["runs", "steps", "bodies", "reviews"]))


def purge_preview_totals(catalog: Catalog, now: dt.datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """One row, also when nothing expired: runs, bodies, reviews and the cutoff."""
    counts = removal_counts(catalog, expired_runs(catalog, now, days))
    return counts.select("runs", "bodies", "reviews",
                         model.now_lit(cutoff_of(now, days)).alias("cutoff"))


def purge_history(store: Store, limit: int | None = None) -> DataFrame:
    """The newest purge-log rows; a null, zero or negative limit means 30."""
    n = 30 if limit is None or limit <= 0 else int(limit)
    return (store.purge_log.orderBy(F.col("purged_at").desc(), F.col("log_id").desc()).limit(n)
            .select("log_id", "purged_at", "runs_removed", "bodies_removed", "reviews_removed", "cutoff",
                    "elapsed_s", "notes"))


def purge_digest(store: Store, now: dt.datetime = DEFAULT_NOW, k: int = 10) -> DataFrame:
    """The last ten purges with the age of each cutoff in days."""
    return (store.purge_log.orderBy(F.col("purged_at").desc(), F.col("log_id").desc()).limit(k)
            .select("log_id", "purged_at", "runs_removed", "bodies_removed", "reviews_removed", "cutoff",
                    model.days_between(F.col("cutoff"), now).alias("cutoff_age_days")))


# The purge job ---------------------------------------------------------------------------
def purge(spark: SparkSession, store: Store, warehouse: Warehouse, now: dt.datetime = DEFAULT_NOW,
          days: int = 7, protect: tuple[str, ...] = (), policy: Policy = DEFAULT) -> dict[str, str]:
    """Remove expired (and unprotected) runs from the catalog, append a purge-log row and
    publish the rewritten catalog and log together.  Returns the committed table paths,
    including ``purge_summary`` (one row) and the appended ``purge_log`` version.

    Rerunning with the same ``now``, ``days`` and ``protect`` returns the recorded batch.
    """
    job = "purge_unprotected" if protect else "purge_expired"
    batch_id = batch_name(job, now, days=days, protect=tuple(sorted(protect)))
    done = warehouse.batch(batch_id)
    if done is not None:
        return done
    started = time.monotonic()
    store = store.with_warehouse(warehouse)
    batch = warehouse.begin(batch_id, job)
    catalog = open_catalog(store, policy)
    if not is_committed(store):
        # Read the body table once for a seeded catalog: stage its final bodies first.
        bodies = batch.stage("_catalog_bodies", catalog.final_bodies, publish=False)
        catalog = open_catalog(store, policy, bodies=bodies)
    expired = expired_runs(catalog, now, days).select("run_id")
    if protect:
        expired = expired.join(catalog.runs.filter(F.col("status").isin(list(protect))).select("run_id"),
                               "run_id", "left_anti")
    removed = batch.stage("purge_removed", expired)
    batch.stage("purged_runs", catalog.runs.join(removed, "run_id", "left_semi").select(
        "run_id", "imported_at", model.now_lit(now).alias("purged_at")), append=True)
    counts = removal_counts(catalog, removed).first()
    kept = without_runs(catalog, removed)
    batch.stage_all({name: df.select(*schemas.columns(schemas.CATALOG[name]))
                     for name, df in kept.tables().items()}, compact=True)
    elapsed = int(time.monotonic() - started)
    cutoff = cutoff_of(now, days)
    last_id = store.purge_log.agg(F.max("log_id")).first()[0] or 0
    if counts["runs"] == 0:
        note = "Nothing to remove"
    else:
        note = f"Cleanup finished: {counts['runs']} runs removed"
    row = (last_id + 1, now, counts["runs"], counts["bodies"], counts["reviews"], cutoff, elapsed, note,
           counts["steps"] if protect else None, days if protect else None)
    log_row = spark.createDataFrame([row], schemas.PURGE_LOG)
    batch.stage("purge_log", store.purge_log.unionByName(log_row), compact=True)
    summary = spark.createDataFrame(
        [(counts["runs"], counts["steps"], counts["bodies"], counts["reviews"], cutoff, elapsed, days)],
        "runs_removed long, final_steps_removed long, bodies_removed long, reviews_removed long, "
        "cutoff timestamp_ntz, elapsed_s long, retention_days int")
    batch.stage("purge_summary", summary)
    batch.stage("purge_log_entry", log_row)
    return batch.commit()


EXPIRED_RUNS_SQL = """
SELECT DISTINCT run_id, imported_at, TIMESTAMP '2026-12-25 00:00:00' AS cutoff
FROM catalog_entries WHERE imported_at < TIMESTAMP '2026-12-25 00:00:00'
"""

_ACCEPTED = """acc AS (SELECT DISTINCT * FROM review_inbox
                WHERE score BETWEEN 1 AND 5 AND run_id IN (SELECT run_id FROM catalog_entries))"""
_FINAL = """fb AS (SELECT DISTINCT b.* FROM body_states b
               JOIN (SELECT run_id, max(step) AS step FROM sim_steps GROUP BY run_id) l USING (run_id, step))"""
_STATUS = """st AS (SELECT run_id, CASE WHEN arg_max(score, review_id) >= 4 THEN 'OF_INTEREST'
                                   WHEN arg_max(score, review_id) >= 2 THEN 'UNDER_REVIEW'
                                   ELSE 'NO_INTEREST' END AS status
               FROM acc GROUP BY run_id)"""
_EXPIRED = """ex AS (SELECT DISTINCT run_id, imported_at FROM catalog_entries
               WHERE imported_at < TIMESTAMP '2026-12-25 00:00:00')"""

PURGE_PREVIEW_SQL = f"""
WITH {_ACCEPTED}, {_FINAL}, {_STATUS}, {_EXPIRED}
SELECT ex.run_id, ex.imported_at,
       CAST(date_diff('day', ex.imported_at::DATE, DATE '2027-01-01') AS INTEGER) AS age_days,
       coalesce(st.status, 'PENDING') AS status,
       (SELECT count(DISTINCT review_id) FROM acc WHERE acc.run_id = ex.run_id) AS review_count,
       (SELECT count(DISTINCT body_id) FROM fb WHERE fb.run_id = ex.run_id) AS body_count
FROM ex LEFT JOIN st USING (run_id)
ORDER BY ex.imported_at, ex.run_id
"""

PURGE_PREVIEW_TOTALS_SQL = f"""
WITH {_ACCEPTED}, {_FINAL}, {_EXPIRED}
SELECT (SELECT count(*) FROM ex) AS runs,
       (SELECT count(DISTINCT body_id) FROM fb WHERE run_id IN (SELECT run_id FROM ex)) AS bodies,
       (SELECT count(DISTINCT review_id) FROM acc WHERE run_id IN (SELECT run_id FROM ex)) AS reviews,
       TIMESTAMP '2026-12-25 00:00:00' AS cutoff
"""

PURGE_HISTORY_SQL = """
SELECT log_id, purged_at, runs_removed, bodies_removed, reviews_removed, cutoff, elapsed_s, notes
FROM purge_log ORDER BY purged_at DESC, log_id DESC LIMIT 30
"""

PURGE_DIGEST_SQL = """
SELECT log_id, purged_at, runs_removed, bodies_removed, reviews_removed, cutoff,
       CAST(date_diff('day', cutoff::DATE, DATE '2027-01-01') AS INTEGER) AS cutoff_age_days
FROM purge_log ORDER BY purged_at DESC, log_id DESC LIMIT 10
"""

PURGE_UNPROTECTED_SQL = f"""
WITH {_ACCEPTED}, {_FINAL}, {_STATUS}, {_EXPIRED},
gone AS (SELECT ex.run_id FROM ex LEFT JOIN st USING (run_id)
         WHERE coalesce(st.status, 'PENDING') NOT IN ('UNDER_REVIEW', 'OF_INTEREST'))
SELECT (SELECT count(*) FROM gone) AS runs_removed,
       (SELECT count(DISTINCT run_id) FROM sim_steps WHERE run_id IN (SELECT run_id FROM gone)) AS steps_removed,
       (SELECT count(DISTINCT body_id) FROM fb WHERE run_id IN (SELECT run_id FROM gone)) AS bodies_removed,
       (SELECT count(DISTINCT review_id) FROM acc WHERE run_id IN (SELECT run_id FROM gone)) AS reviews_removed,
       7 AS retention_days, TIMESTAMP '2026-12-25 00:00:00' AS cutoff
"""

# The fixed columns of results that also carry generated ids, timings or messages.
PURGE_EXPIRED_COUNTS_SQL = f"""
WITH {_ACCEPTED}, {_FINAL}, {_EXPIRED}
SELECT (SELECT count(*) FROM ex) AS runs_removed,
       (SELECT count(DISTINCT run_id) FROM sim_steps WHERE run_id IN (SELECT run_id FROM ex)) AS final_steps_removed,
       (SELECT count(DISTINCT body_id) FROM fb WHERE run_id IN (SELECT run_id FROM ex)) AS bodies_removed,
       (SELECT count(DISTINCT review_id) FROM acc WHERE run_id IN (SELECT run_id FROM ex)) AS reviews_removed,
       TIMESTAMP '2026-12-25 00:00:00' AS cutoff
"""

PURGE_LOG_ENTRY_COUNTS_SQL = f"""
WITH {_ACCEPTED}, {_FINAL}, {_EXPIRED}
SELECT TIMESTAMP '2027-01-01 00:00:00' AS purged_at,
       (SELECT count(*) FROM ex) AS runs_removed,
       (SELECT count(DISTINCT body_id) FROM fb WHERE run_id IN (SELECT run_id FROM ex)) AS bodies_removed,
       (SELECT count(DISTINCT review_id) FROM acc WHERE run_id IN (SELECT run_id FROM ex)) AS reviews_removed,
       TIMESTAMP '2026-12-25 00:00:00' AS cutoff
"""
