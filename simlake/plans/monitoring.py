"""Monitoring reports over the export ledger and the review catalog.

Shares and means are exact decimals rounded half up.  Dashboards are metric/value rows built
from single-row global aggregates, each partially aggregated on every partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.plans import model
from simlake.plans.catalog import Catalog
from simlake.policy import OF_INTEREST, PENDING, SUCCESS
from simlake.session import DEFAULT_NOW
from simlake.sources.store import Store


def _zero():
    return F.lit(0).cast("long")



def export_status(store: Store) -> DataFrame:
    """Ledger rows of runs with a header, with the run's start text; by run."""
    runs = store.runs.select("run_id", "started_at")
    return (store.ledger.join(runs, "run_id", "inner")
            .select("run_id", "started_at", "status", "attempts", "last_attempt_at", "message")
            .orderBy("run_id"))


def pending_exports(store: Store, include_unregistered: bool = True) -> DataFrame:
    """Runs whose ledger status is PENDING, or that have no ledger row; by start text, run."""
    ledger = store.ledger.select("run_id", "status", "attempts")
    runs = store.runs.join(ledger, "run_id", "left")
    keep = F.col("status") == PENDING
    if include_unregistered:
        keep = keep | F.col("status").isNull()
    return (runs.filter(keep)
            .select("run_id", "started_at", "initial_bodies", "status", "attempts")
            .orderBy("started_at", "run_id"))


def failed_exports(store: Store, order: str = "attempts", limit: int | None = None) -> DataFrame:
    """Failed exports, most attempted then most recent first (or most recent first)."""
    runs = store.runs.select("run_id", "started_at")
    failed = store.ledger.filter(F.col("status") == "FAILED").join(runs, "run_id", "inner")
    if order == "attempts":
        keys = [F.col("attempts").desc_nulls_last(), F.col("last_attempt_at").desc_nulls_last()]
    elif order == "time":
        keys = [F.col("last_attempt_at").desc_nulls_last()]
    else:
        raise ValueError("order must be 'attempts' or 'time'")
    out = failed.orderBy(*keys, F.col("run_id").asc())
    if limit is not None:
        out = out.limit(int(limit))
    return out.select("run_id", "started_at", "attempts", "message", "last_attempt_at")


def export_status_shares(store: Store) -> DataFrame:
    """Per ledger status: rows, share of all rows in percent and mean attempts."""
    per = store.ledger.groupBy("status").agg(
        F.count("*").alias("row_count"), F.sum("attempts").alias("_attempts"),
        F.count("attempts").alias("_n"))
    # One row per status: the total runs over a handful of rows.
    total = F.sum("row_count").over(Window.partitionBy())
    return per.select(
        "status", "row_count",
        model.mean_half_up(F.col("row_count") * F.lit(100), total, 2, precision=5).alias("percentage"),
        model.mean_half_up(F.col("_attempts"), F.col("_n"), 4).alias("mean_attempts"))


def export_success_rate(store: Store) -> DataFrame:
    """Share of SUCCESS rows as text such as '83.33%'; null for an empty ledger."""
    agg = store.ledger.agg(F.count_if(F.col("status") == SUCCESS).alias("ok"), F.count("*").alias("n"))
    rate = model.mean_half_up(F.col("ok") * F.lit(100), F.col("n"), 2, precision=5)
    return agg.select(F.when(F.col("n") > 0, F.concat(rate.cast("string"), F.lit("%"))).alias("success_rate"))


def _metric(name: str, df: DataFrame, value) -> DataFrame:
    return df.agg(value.alias("value")).select(F.lit(name).alias("metric"),
                                               F.coalesce(F.col("value").cast("long"), _zero()).alias("value"))


def system_dashboard(store: Store, catalog: Catalog) -> DataFrame:
    """Runs, successful exports, catalog runs and runs of interest."""
    parts = [
        _metric("runs", store.sim_runs, F.count_distinct("run_id")),
        _metric("exports_succeeded", store.ledger, F.count_if(F.col("status") == SUCCESS)),
        _metric("catalog_runs", catalog.runs, F.count_distinct("run_id")),
        _metric("runs_of_interest", catalog.runs, F.count_if(F.col("status") == OF_INTEREST)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_dashboard(catalog: Catalog, now: dt.datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Catalog runs, pending, of interest, older than ``days``, final bodies and reviews."""
    cutoff = model.now_lit(now) - F.make_dt_interval(F.lit(days))
    runs = catalog.runs.agg(
        F.count("*").alias("catalog_runs"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
        F.count_if(F.col("status") == OF_INTEREST).alias("of_interest"),
        F.count_if(F.col("imported_at") < cutoff).alias(f"older_than_{days}_days"))
    metrics = runs.unpivot([], ["catalog_runs", "pending", "of_interest", f"older_than_{days}_days"],
                           "metric", "value")
    return (metrics
            .unionByName(_metric("final_bodies", catalog.final_bodies, F.count("*")))
            .unionByName(_metric("reviews", catalog.reviews, F.count("*"))))


def catalog_by_status(catalog: Catalog) -> DataFrame:
    """Per status: runs, mean final body count and first and last import."""
    return catalog.runs.groupBy("status").agg(
        F.count("*").alias("run_count"),
        model.mean_half_up(F.sum(F.coalesce("final_body_count", _zero())), F.count("*"), 2)
        .alias("mean_final_bodies"),
        F.min("imported_at").alias("first_import"),
        F.max("imported_at").alias("last_import"))


def top_runs_by_bodies(catalog: Catalog, k: int = 10) -> DataFrame:
    """The k catalog runs with the most final bodies, ties by run id."""
    return (catalog.runs.orderBy(F.col("final_body_count").desc(), F.col("run_id").asc()).limit(k)
            .select("run_id", "final_body_count", "planned_steps", "status", "imported_at"))


def oldest_runs(store: Store, catalog: Catalog, now: dt.datetime = DEFAULT_NOW, k: int = 10) -> DataFrame:
    """The k oldest catalog imports with their age in days."""
    oldest = catalog.runs.orderBy(F.col("imported_at").asc(), F.col("run_id").asc()).limit(k)
    text = store.runs.select("run_id", F.col("started_at").alias("started_text"))
    return (oldest.join(text, "run_id", "left")
            .select("run_id", F.col("started_text").alias("started_at"), "imported_at",
                    model.days_between(F.col("imported_at"), now).alias("age_days"),
                    "final_body_count", "status")
            .orderBy("imported_at", "run_id"))


# Reference SQL (DuckDB) over the delivered tables, for the default parameters. ------------
_CATALOG = """
ce AS (SELECT DISTINCT run_id, imported_at FROM catalog_entries),
r AS (SELECT DISTINCT * FROM sim_runs),
acc AS (SELECT DISTINCT * FROM review_inbox
        WHERE score BETWEEN 1 AND 5 AND run_id IN (SELECT run_id FROM ce)),
dec AS (SELECT run_id, arg_max(score, review_id) AS sc FROM acc GROUP BY run_id),
st AS (SELECT ce.run_id, CASE WHEN dec.sc >= 4 THEN 'OF_INTEREST' WHEN dec.sc >= 2 THEN 'UNDER_REVIEW'
                              WHEN dec.sc = 1 THEN 'NO_INTEREST' ELSE 'PENDING' END AS status
       FROM ce LEFT JOIN dec USING (run_id)),
l AS (SELECT run_id, max(step) AS step FROM sim_steps GROUP BY run_id),
fb AS (SELECT DISTINCT b.* FROM body_states b JOIN l USING (run_id, step)),
bc AS (SELECT run_id, count(DISTINCT body_id) AS n FROM fb GROUP BY run_id)"""

EXPORT_STATUS_SQL = """
SELECT e.run_id, r.started_at, e.status, e.attempts, e.last_attempt_at, e.message
FROM export_ledger e JOIN (SELECT DISTINCT run_id, started_at FROM sim_runs) r USING (run_id)
ORDER BY e.run_id
"""

PENDING_EXPORTS_SQL = """
SELECT r.run_id, r.started_at, r.initial_bodies, e.status, e.attempts
FROM (SELECT DISTINCT * FROM sim_runs) r LEFT JOIN export_ledger e USING (run_id)
WHERE e.status = 'PENDING' OR e.run_id IS NULL
ORDER BY r.started_at NULLS FIRST, r.run_id
"""

FAILED_EXPORTS_SQL = """
SELECT e.run_id, r.started_at, e.attempts, e.message, e.last_attempt_at
FROM export_ledger e JOIN (SELECT DISTINCT run_id, started_at FROM sim_runs) r USING (run_id)
WHERE e.status = 'FAILED'
ORDER BY e.attempts DESC NULLS LAST, e.last_attempt_at DESC NULLS LAST, e.run_id
"""

EXPORT_STATUS_SHARES_SQL = """
SELECT status, count(*) AS row_count,
       CAST(CAST((count(*) * 20000 + (SELECT count(*) FROM export_ledger)) //
                 (2 * (SELECT count(*) FROM export_ledger)) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS percentage,
       CAST(CAST((20000 * sum(attempts) + count(attempts)) // (2 * count(attempts)) AS DECIMAL(18,0)) / 10000
            AS DECIMAL(14,4)) AS mean_attempts
FROM export_ledger GROUP BY status
"""

EXPORT_SUCCESS_RATE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN
         CAST(CAST(CAST((count(*) FILTER (WHERE status = 'SUCCESS') * 20000 + count(*)) // (2 * count(*))
                   AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS VARCHAR) || '%' END AS success_rate
FROM export_ledger
"""

SYSTEM_DASHBOARD_SQL = f"""
WITH {_CATALOG}
SELECT 'runs' AS metric, (SELECT count(DISTINCT run_id) FROM sim_runs) AS value
UNION ALL SELECT 'exports_succeeded', (SELECT count(*) FROM export_ledger WHERE status = 'SUCCESS')
UNION ALL SELECT 'catalog_runs', (SELECT count(*) FROM ce)
UNION ALL SELECT 'runs_of_interest', (SELECT count(*) FROM st WHERE status = 'OF_INTEREST')
"""

CATALOG_DASHBOARD_SQL = f"""
WITH {_CATALOG}
SELECT 'catalog_runs' AS metric, (SELECT count(*) FROM ce) AS value
UNION ALL SELECT 'pending', (SELECT count(*) FROM st WHERE status = 'PENDING')
UNION ALL SELECT 'of_interest', (SELECT count(*) FROM st WHERE status = 'OF_INTEREST')
UNION ALL SELECT 'older_than_7_days', (SELECT count(*) FROM ce WHERE imported_at < TIMESTAMP '2026-12-25 00:00:00')
UNION ALL SELECT 'final_bodies', (SELECT count(DISTINCT body_id) FROM fb WHERE run_id IN (SELECT run_id FROM ce))
UNION ALL SELECT 'reviews', (SELECT count(*) FROM acc)
"""

CATALOG_BY_STATUS_SQL = f"""
WITH {_CATALOG}
SELECT st.status, count(*) AS run_count,
       CAST(CAST((200 * sum(coalesce(bc.n, 0)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) / 100
            AS DECIMAL(14,2)) AS mean_final_bodies,
       min(ce.imported_at) AS first_import, max(ce.imported_at) AS last_import
FROM ce JOIN st USING (run_id) LEFT JOIN bc USING (run_id)
GROUP BY st.status
"""

TOP_RUNS_BY_BODIES_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, coalesce(bc.n, 0) AS final_body_count, r.planned_steps, st.status, ce.imported_at
FROM ce JOIN st USING (run_id) LEFT JOIN bc USING (run_id) LEFT JOIN r USING (run_id)
ORDER BY final_body_count DESC, ce.run_id LIMIT 10
"""

OLDEST_RUNS_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, r.started_at, ce.imported_at,
       CAST(date_diff('day', ce.imported_at::DATE, DATE '2027-01-01') AS INTEGER) AS age_days,
       coalesce(bc.n, 0) AS final_body_count, st.status
FROM ce JOIN st USING (run_id) LEFT JOIN bc USING (run_id) LEFT JOIN r USING (run_id)
ORDER BY ce.imported_at, ce.run_id LIMIT 10
"""
