"""Maintenance jobs over the stored tables: SQL views, row changes, publishing, upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.operators.mutate import delete_where, replace_by_key, update_where, upsert
from simlake.plans import export, model, retention, reviews, trajectories
from simlake.plans.catalog import Catalog
from simlake.policy import FAILED, SUCCESS
from simlake.session import DEFAULT_NOW
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse, batch_name, content_mark

# Names under which the stored tables and the five standing views are exposed to SQL.
VIEW_NAMES = ("sim_runs", "sim_steps", "body_states", "export_ledger", "catalog_entries", "review_inbox",
              "purge_log", "catalog_runs", "final_steps", "final_bodies", "export_history", "reviews",
              "bodies_enriched", "run_statistics", "catalog_summary", "runs_of_interest", "pending_reviews")


def register_views(store: Store, catalog: Catalog, now: dt.datetime = DEFAULT_NOW) -> dict[str, DataFrame]:
    """Register the raw tables, the catalog tables and the five standing views as temp views."""
    frames = {name: store.table(name) for name in schemas.DELIVERED}
    frames.update(catalog.tables())
    frames.update({
        "bodies_enriched": trajectories.bodies_enriched(store),
        "run_statistics": trajectories.run_statistics(store),
        "catalog_summary": reviews.catalog_summary(catalog),
        "runs_of_interest": reviews.runs_of_interest(catalog),
        "pending_reviews": reviews.pending_reviews(catalog, now),
    })
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames


def view_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """(view_name, row_count) of registered views, counted through SQL in one job."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))


def reconcile_ledger(store: Store) -> DataFrame:
    """Upsert the ledger from the catalog: every cataloged run is a success.

    New keys get a SUCCESS row with one attempt at the import time; an existing row becomes
    SUCCESS, keeps its attempts (at least 1) and its first export time, or takes the import
    time when it had none.
    """
    source = store.entries.select(
        "run_id", F.col("imported_at").alias("last_attempt_at"), F.lit(SUCCESS).alias("status"),
        F.lit(1).cast("long").alias("attempts"), F.lit(None).cast("string").alias("message"),
        F.col("imported_at").alias("first_export_at"), F.lit(None).cast("long").alias("final_body_count"))
    return upsert(store.ledger.select(*export.LEDGER_COLS), source, ["run_id"], on_update={
        "status": lambda old, new: new,
        "attempts": lambda old, new: F.greatest(old, new),
        "first_export_at": lambda old, new: F.coalesce(old, new),
    })


def mark_retry_cap(store: Store, max_attempts: int = 5) -> DataFrame:
    """Update the ledger: FAILED rows at the attempt cap get a note saying retries stopped."""
    cond = (F.col("status") == FAILED) & (F.col("attempts") >= max_attempts)
    return update_where(store.ledger, cond, {
        "message": F.concat(F.lit(f"retry cap of {max_attempts} attempts reached; last error: "),
                            F.coalesce(F.col("message"), F.lit("unknown")))})


def prune_inbox(store: Store, now: dt.datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Delete submissions with a score outside 1-5 (an unknown score is kept) and those of
    runs whose catalog entry has expired."""
    cutoff = retention.cutoff_of(now, days)
    expired = store.entries.filter(F.col("imported_at") < model.now_lit(cutoff))
    return delete_where(store.inbox, ~F.col("score").between(1, 5), using=expired, keys=["run_id"])


def reimport_entries(store: Store, now: dt.datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Replace the catalog entries of expired runs by fresh entries imported at ``now``."""
    cutoff = retention.cutoff_of(now, days)
    fresh = (store.entries.filter(F.col("imported_at") < model.now_lit(cutoff))
             .select("run_id", model.now_lit(now).alias("imported_at"),
                     F.concat(F.lit("reimport-"), F.lit(now.strftime("%Y%m%d%H%M%S"))).alias("batch_id")))
    return replace_by_key(store.catalog_entries, fresh, ["run_id"])


def publish_together(warehouse: Warehouse, tables: dict[str, DataFrame], job: str,
                     now: dt.datetime | None = None) -> dict[str, str]:
    """Stage every table, then make them visible in one commit."""
    marks = {name: content_mark(df, df.columns) for name, df in sorted(tables.items())}
    batch_id = batch_name(job, now, tables=marks)
    done = warehouse.batch(batch_id)
    if done is not None:
        return done
    batch = warehouse.begin(batch_id, job)
    for name, df in tables.items():
        batch.stage(name, df, compact=True)
    return batch.commit()


def compact_layered(warehouse: Warehouse, now: dt.datetime) -> list[str]:
    """Compact every table that has more than one layer, keeping its run-range directories;
    returns their names."""
    done = []
    for name, paths in warehouse.layers().items():
        if len(paths) > 1:
            schema = warehouse.read_path(paths[0]).schema
            partition_by = ["run_range"] if "run_range" in schema.names else None
            warehouse.compact_layers(name, schema, batch_name(f"compact_{name}", now), partition_by)
            done.append(name)
    return done


def upkeep(spark: SparkSession, store: Store, warehouse: Warehouse, now: dt.datetime = DEFAULT_NOW,
           days: int = 7) -> DataFrame:
    """The timed duties at ``now``: the hourly retry of failed exports and, at midnight, the
    purge of catalog runs older than ``days`` and the compaction of tables that collected
    appended layers.  Returns one log row per duty that ran."""
    logs = []
    export.retry_failed(spark, store, warehouse, now)
    retried = export.retries(warehouse, "retry_failed", now)
    outcomes = warehouse.read_path(retried)
    logs.append(outcomes.agg(
        F.lit("retry_failed").alias("duty"), model.now_lit(now).alias("ran_at"),
        F.count("*").alias("runs"), F.count_if(F.col("outcome") == export.EXPORTED).alias("changed"),
        F.lit(",".join(retried)).alias("output")))
    if now.time() == dt.time(0, 0):
        purged = retention.purge(spark, store, warehouse, now, days)
        summary = warehouse.read_path(purged["purge_summary"])
        logs.append(summary.select(
            F.lit("purge_expired").alias("duty"), model.now_lit(now).alias("ran_at"),
            F.col("runs_removed").alias("runs"), F.col("bodies_removed").alias("changed"),
            F.lit(purged["purge_log"]).alias("output")))
        compacted = compact_layered(warehouse, now)
        if compacted:
            logs.append(warehouse.spark.createDataFrame(
                [("compact_layers", len(compacted), len(compacted), ",".join(sorted(compacted)))],
                "duty string, runs long, changed long, output string")
                .select("duty", model.now_lit(now).alias("ran_at"), "runs", "changed", "output"))
    out = logs[0]
    for part in logs[1:]:
        out = out.unionByName(part)
    return out
