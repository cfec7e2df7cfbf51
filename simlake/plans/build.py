"""From delivered files to a reviewed catalog: ingest, export, reviews and a report, each stage
reading what the one before committed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.plans import export, reviews
from simlake.plans.catalog import Catalog, is_committed, open_catalog
from simlake.plans.ingest import ingest
from simlake.session import DEFAULT_NOW
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse


def start_empty(store: Store, warehouse: Warehouse) -> None:
    """Give a warehouse without a catalog an empty one, and an empty ledger."""
    if is_committed(store.with_warehouse(warehouse)):
        return
    batch = warehouse.begin("empty_catalog", "build_catalog")
    batch.stage_all({name: store.spark.createDataFrame([], schema) for name, schema in (
        *schemas.CATALOG.items(), ("export_ledger", schemas.EXPORT_LEDGER))})
    batch.commit()


def build_catalog(store: Store, warehouse: Warehouse, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Ingest what is delivered under ``store``, export the accepted runs, apply the reviews and
    return :func:`catalog_report` of the stored catalog.

    A step is accepted only with its run, and a body only with its step; rejected rows are
    quarantined with the rules they break.  All stores start empty.  Run again after a later
    delivery, the job adds its runs; without one it adds nothing.  A stopped job goes on after its
    last finished stage when it is run again.
    """
    start_empty(store, warehouse)
    for table in ("sim_runs", "sim_steps", "body_states"):
        ingest(store.spark, store, warehouse, table, only_stored_parents=True)
    export.export(store.spark, store, warehouse, now=now, job="build_catalog")
    reviews.add_reviews(store, warehouse, now)
    return catalog_report(open_catalog(store.with_warehouse(warehouse)))


def catalog_report(catalog: Catalog) -> DataFrame:
    """Per catalog run: last step, final bodies and their kinetic energy, reviews and status."""
    energy = catalog.final_bodies.groupBy("run_id").agg(F.sum("kinetic_energy").alias("kinetic_energy"))
    counts = catalog.reviews.groupBy("run_id").agg(F.count("*").alias("review_count"))
    return (catalog.runs.join(catalog.final_steps.select("run_id", F.col("step").alias("last_step")), "run_id", "left")
            .join(energy, "run_id", "left").join(counts, "run_id", "left")
            .select("run_id", "last_step", "final_body_count", "kinetic_energy",
                    F.coalesce("review_count", F.lit(0).cast("long")).alias("review_count"), "status"))


BUILD_CATALOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM sim_runs WHERE initial_bodies > 0 AND planned_steps > 0 AND duration_s > 0
           AND (regexp_matches(trim(started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
                AND try_strptime(replace(trim(started_at, ' \t\n\r'), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                OR regexp_matches(trim(started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}$')
                AND try_strptime(trim(started_at, ' \t\n\r'), '%Y-%m-%d') IS NOT NULL)),
l AS (SELECT run_id, max(step) AS step FROM sim_steps WHERE step >= 0 AND run_id IN (SELECT run_id FROM r) GROUP BY run_id),
b AS (SELECT DISTINCT b.* FROM body_states b JOIN l USING (run_id, step)
      WHERE length(name) BETWEEN 1 AND 100 AND mass > 0 AND density > 0
        AND isfinite(pos_x) AND isfinite(pos_y) AND isfinite(vel_x) AND isfinite(vel_y)),
e AS (SELECT run_id, any_value(step) AS last_step, count(*) AS final_body_count,
             sum(0.5 * mass * (vel_x**2 + vel_y**2)) AS kinetic_energy
      FROM b GROUP BY run_id HAVING count(*) >= 3),
v AS (SELECT run_id, count(*) AS n, arg_max(score, review_id) AS score
      FROM (SELECT DISTINCT * FROM review_inbox WHERE score BETWEEN 1 AND 5) GROUP BY run_id)
SELECT e.*, coalesce(v.n, 0) AS review_count,
       CASE WHEN score >= 4 THEN 'OF_INTEREST' WHEN score >= 2 THEN 'UNDER_REVIEW' WHEN score = 1 THEN 'NO_INTEREST'
            ELSE 'PENDING' END AS status
FROM e JOIN r USING (run_id) LEFT JOIN v USING (run_id)
WHERE r.initial_bodies >= 200 AND r.planned_steps BETWEEN 100000 AND 500000
"""
