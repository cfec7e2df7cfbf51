"""The catalog against its ledger and over time: repair after interrupted exports, and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.operators.mutate import replace_by_key
from simlake.plans import export, model
from simlake.policy import DEFAULT, FAILED, SUCCESS
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse, batch_name, content_mark

UNKNOWN_RUN, EXPORTED, UNRECORDED, PURGED, SKIPPED, LOST = (
    "UNKNOWN_RUN", "EXPORTED", "UNRECORDED", "PURGED", "SKIPPED", "LOST")


def ledger_findings(store: Store) -> DataFrame:
    """One row per run that is in the catalog or that the ledger calls a success.

    ``finding`` is the first that fits:

    * UNKNOWN_RUN: the run has no header.
    * EXPORTED: catalog and ledger agree.
    * UNRECORDED: in the catalog, but the ledger doesn't say so; it becomes a success.
    * PURGED: removed from the catalog by a purge.
    * SKIPPED: too few final bodies, which counts as a success without an export.
    * LOST: none of these; it becomes a failure, so that the next retry exports it.
    """
    ledger = store.ledger.select("run_id", F.col("status").alias("status_before"))
    listed = store.entries.select("run_id", F.lit(True).alias("_listed"))
    known = store.runs.select("run_id", F.lit(True).alias("_known"))
    purged = store.purged_runs.select("run_id").distinct().withColumn("_purged", F.lit(True))
    rows = ledger.join(listed, "run_id", "full").where(F.col("_listed") | (F.col("status_before") == SUCCESS))
    counts = model.final_counts(store.steps, store.body_states, rows.select("run_id"))
    rows = (rows.join(known, "run_id", "left").join(purged, "run_id", "left")
            .join(counts.select("run_id", "final_body_count"), "run_id", "left"))
    finding = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_RUN))
                .when(F.col("_listed") & (F.col("status_before") == SUCCESS), F.lit(EXPORTED))
                .when(F.col("_listed"), F.lit(UNRECORDED))
                .when(F.col("_purged"), F.lit(PURGED))
                .when(F.coalesce("final_body_count", F.lit(0)) < DEFAULT.min_final_bodies, F.lit(SKIPPED))
                .otherwise(F.lit(LOST)))
    after = (F.when(F.col("finding") == UNRECORDED, F.lit(SUCCESS)).when(F.col("finding") == LOST, F.lit(FAILED))
              .otherwise(F.col("status_before")))
    return rows.withColumn("finding", finding).select("run_id", "finding", "status_before", after.alias("status_after"))


def repair_ledger(store: Store, warehouse: Warehouse) -> dict[str, str]:
    """Write the ledger corrected by :func:`ledger_findings`, and the findings as ``ledger_repairs``.

    Attempts and times are kept, a new ledger row has 0 attempts, and the rows of all other runs
    stay as they are.  Repairing a repaired ledger changes nothing.
    """
    store = store.with_warehouse(warehouse)
    batch_id = batch_name("repair_ledger", ledger=content_mark(store.ledger, ["run_id", "status"]),
                          entries=content_mark(store.entries, ["run_id"]))
    done = warehouse.batch(batch_id)
    if done is not None:
        return done
    batch = warehouse.begin(batch_id, "repair_ledger")
    findings = batch.stage("ledger_repairs", ledger_findings(store), compact=True)
    ledger = store.ledger.select(*export.LEDGER_COLS)
    changed = findings.where(~F.col("status_before").eqNullSafe(F.col("status_after"))).select("run_id", "status_after")
    rows = changed.join(ledger.drop("status"), "run_id", "left").select(
        *[F.col("status_after").alias("status") if c == "status" else F.coalesce(c, F.lit(0).cast("long")).alias(c)
          if c == "attempts" else F.col(c) for c in export.LEDGER_COLS])
    batch.stage("export_ledger", replace_by_key(ledger, rows, ["run_id"]), compact=True)
    return batch.commit()


def catalog_growth(store: Store) -> DataFrame:
    """Per calendar day from the first to the last import or removal: runs imported into and purged
    from the catalog, its size at the end of the day, and the purges that ran.

    Days are counted before they are put in order, so the running total passes over one row a day.
    """
    removals = store.purged_runs
    imports = store.catalog_entries.select("imported_at").unionByName(removals.select("imported_at"))
    changes = imports.select(F.to_date("imported_at").alias("day"), F.lit(1).alias("come"), F.lit(0).alias("gone")).unionByName(
        removals.select(F.to_date("purged_at").alias("day"), F.lit(0).alias("come"), F.lit(1).alias("gone")))
    per_day = changes.groupBy("day").agg(F.sum("come").alias("imported"), F.sum("gone").alias("purged"))
    purges = store.purge_log.groupBy(F.to_date("purged_at").alias("day")).agg(F.count("*").alias("purge_count"))
    days = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    return (days.join(per_day, "day", "left").join(purges, "day", "left")
            .select("day", F.coalesce("imported", zero).alias("imported"), F.coalesce("purged", zero).alias("purged"),
                    F.coalesce("purge_count", zero).alias("purge_count"))
            .withColumn("catalog_size", F.sum(F.col("imported") - F.col("purged")).over(so_far))
            .select("day", "imported", "purged", "catalog_size", "purge_count"))


REPAIR_LEDGER_SQL = """
WITH i AS (SELECT run_id FROM catalog_entries UNION SELECT run_id FROM export_ledger WHERE status = 'SUCCESS'),
l AS (SELECT run_id, max(step) AS step FROM sim_steps GROUP BY run_id),
n AS (SELECT run_id, count(DISTINCT body_id) AS n FROM body_states JOIN l USING (run_id, step) GROUP BY run_id),
f AS (SELECT i.run_id, e.status AS status_before,
             CASE WHEN i.run_id NOT IN (SELECT run_id FROM sim_runs) THEN 'UNKNOWN_RUN'
                  WHEN i.run_id IN (SELECT run_id FROM catalog_entries)
                  THEN CASE WHEN e.status = 'SUCCESS' THEN 'EXPORTED' ELSE 'UNRECORDED' END
                  WHEN i.run_id IN (SELECT run_id FROM purged_runs) THEN 'PURGED'
                  WHEN coalesce(n.n, 0) < 3 THEN 'SKIPPED' ELSE 'LOST' END AS finding
      FROM i LEFT JOIN export_ledger e USING (run_id) LEFT JOIN n USING (run_id))
SELECT run_id, finding, status_before,
       CASE finding WHEN 'UNRECORDED' THEN 'SUCCESS' WHEN 'LOST' THEN 'FAILED' ELSE status_before END AS status_after
FROM f
"""

CATALOG_GROWTH_SQL = """
WITH c AS (SELECT imported_at::DATE AS day, 1 AS come, 0 AS gone FROM catalog_entries
           UNION ALL SELECT imported_at::DATE, 1, 0 FROM purged_runs
           UNION ALL SELECT purged_at::DATE, 0, 1 FROM purged_runs),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM c),
g AS (SELECT d.day, coalesce(sum(come), 0)::BIGINT AS imported, coalesce(sum(gone), 0)::BIGINT AS purged
      FROM d LEFT JOIN c USING (day) GROUP BY d.day)
SELECT day, imported, purged, sum(imported - purged) OVER (ORDER BY day)::BIGINT AS catalog_size,
       (SELECT count(*) FROM purge_log p WHERE p.purged_at::DATE = g.day) AS purge_count
FROM g
"""
