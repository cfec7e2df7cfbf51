"""Runnable jobs: each takes a Spark session and the folder of the delivered tables.

Read-only jobs return a lazy DataFrame.  With ``warehouse=`` they read what earlier jobs published
there (ingested rows, the ledger, the catalog) before the delivered tables.  Writing jobs publish
their tables into a warehouse (``warehouse=`` or, by default, a new one under the session's
warehouse folder, see :func:`simlake.session.warehouse_base`) and return the recorded result table.
Further keyword arguments are those of the library function that a job calls, such as ``now``,
``run_ids``, ``step``, ``days`` or ``limit``.

Run one from the command line::

    python -m simlake.jobs final_state_energy /data/store --out /data/reports/final_state
    python -m simlake.jobs export_runs /data/store --warehouse /shared/simlake --now 2027-01-02T06:00
    python -m simlake.jobs catalog_summary /data/store --warehouse /shared/simlake
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.operators import integrity
from simlake.plans import (analysis, build, clusters, export, forecast, gravity, ingest, judgement, maintenance, model,
                           monitoring, reconcile, retention, reviews, trajectories, whole_runs)
from simlake.plans.catalog import Catalog, open_catalog
from simlake.policy import GUIDE
from simlake.session import DEFAULT_NOW, build_session
from simlake.sources import layout, schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse, batch_name, content_mark
from simlake.streaming import arrival, assembly
from simlake.streaming import bodies as body_stream


def _store(spark: SparkSession, root: str, warehouse: str | None = None) -> Store:
    return Store(spark, root, Warehouse(spark, warehouse) if warehouse else None)


def _catalog(spark: SparkSession, root: str, warehouse: str | None = None) -> Catalog:
    return open_catalog(_store(spark, root, warehouse))


def _warehouse(spark: SparkSession, job: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, job)


# Trajectory queries ---------------------------------------------------------------------
def step_body_counts(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Each recorded step of runs with a header: the run's start text and its number of distinct bodies."""
    return trajectories.step_body_counts(_store(spark, root, warehouse), **params)


def bodies_at_step(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Every body of every run at step 0, with distance from the origin and speed."""
    return trajectories.bodies_at_step(_store(spark, root, warehouse), **params)


def run_history(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Every body state recorded at a known step, by run, step and name."""
    return trajectories.run_history(_store(spark, root, warehouse), **params)


def step_counts(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Number of distinct recorded steps of every run (0 without steps)."""
    return trajectories.step_counts(_store(spark, root, warehouse), **params)


def final_body_counts(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Last recorded step of every run that has one, and its number of distinct bodies."""
    return trajectories.final_body_counts(_store(spark, root, warehouse), **params)


def final_state(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Bodies of every run at its last recorded step, with distance and speed."""
    return trajectories.final_state(_store(spark, root, warehouse), **params)


def run_overview(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Run headers with step count and first and last recorded step."""
    return trajectories.run_overview(_store(spark, root, warehouse), **params)


def body_trajectory(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Position and distance of the body named 'Star-a' (ignoring case, accents, trailing spaces) at every step."""
    return trajectories.body_trajectory(_store(spark, root, warehouse), **params)


def bodies_enriched(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Every body state at a known step of a run with a header, with the run's start text, distance and speed."""
    return trajectories.bodies_enriched(_store(spark, root, warehouse), **params)


def run_statistics(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Run headers with distinct step count and last step."""
    return trajectories.run_statistics(_store(spark, root, warehouse), **params)


def run_census(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per run: step count and final body count, both 0 without steps."""
    return trajectories.run_census(_store(spark, root, warehouse), **params)


def final_state_energy(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Final state of every run with at least three survivors, with kinetic energy and angular momentum."""
    return trajectories.final_state_energy(_store(spark, root, warehouse), **params)


def final_energy_totals(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per run with at least three survivors: count, mass, kinetic energy and angular momentum totals."""
    return trajectories.final_energy_totals(_store(spark, root, warehouse), **params)


# Reviews --------------------------------------------------------------------------------
def review_status(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Status of every catalog run, set by its latest accepted review."""
    return reviews.review_status(_store(spark, root, warehouse), **params)


def review_status_guide(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Status of every catalog run under the two-band rules that also accept reviews without score."""
    return reviews.review_status(_store(spark, root, warehouse), GUIDE, **params)


def catalog_run_stats(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per catalog run: header, last step, final bodies, mean and total mass, mean score, reviews."""
    return reviews.catalog_run_stats(_catalog(spark, root, warehouse), **params)


def catalog_run_stats_fan_out(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per catalog run: the counts and mass a join of bodies with reviews before counting gives."""
    return reviews.catalog_run_stats_fan_out(_catalog(spark, root, warehouse), **params)


def catalog_summary(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """All catalog runs: header, status, last step, duration, body count, mean score, reviews."""
    return reviews.catalog_summary(_catalog(spark, root, warehouse), **params)


def score_stats(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per catalog run: number of accepted reviews and mean, best and worst score."""
    return reviews.score_stats(_catalog(spark, root, warehouse), **params)


def runs_of_interest(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Runs of interest with a mean score of at least 3, best mean first."""
    return reviews.runs_of_interest(_catalog(spark, root, warehouse), **params)


def pending_reviews(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Catalog runs with a final step and no accepted review, with days waiting, oldest first."""
    return reviews.pending_reviews(_catalog(spark, root, warehouse), **params)


def review_counts(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per catalog run: final body count, status and distinct accepted reviews."""
    return reviews.review_counts(_catalog(spark, root, warehouse), **params)


def list_catalog(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Catalog runs by id with import time, batch and status."""
    return reviews.list_catalog(_catalog(spark, root, warehouse), **params)


def conform_reviews(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Submissions in the review schema with defaults filled and not-null and length rules checked."""
    return reviews.conform_reviews(_store(spark, root, warehouse), **params)


def assign_ids(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Consecutive catalog ids for accepted reviews, in submission order."""
    return reviews.assign_ids(_store(spark, root, warehouse), **params)


# Monitoring -----------------------------------------------------------------------------
def export_status(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Ledger rows of runs with a header, with the run's start text."""
    return monitoring.export_status(_store(spark, root, warehouse), **params)


def pending_exports(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Runs whose ledger status is PENDING or that have no ledger row."""
    return monitoring.pending_exports(_store(spark, root, warehouse), **params)


def failed_exports(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Failed exports, most attempted and then most recent first."""
    return monitoring.failed_exports(_store(spark, root, warehouse), **params)


def export_status_shares(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per ledger status: rows, share in percent and mean attempts."""
    return monitoring.export_status_shares(_store(spark, root, warehouse), **params)


def export_success_rate(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Share of successful ledger rows as text, such as '83.33%'."""
    return monitoring.export_success_rate(_store(spark, root, warehouse), **params)


def system_dashboard(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Runs, successful exports, catalog runs and runs of interest as metric rows."""
    store = _store(spark, root, warehouse)
    return monitoring.system_dashboard(store, open_catalog(store), **params)


def catalog_dashboard(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Catalog runs, pending, of interest, older than 7 days, bodies and reviews as metric rows."""
    return monitoring.catalog_dashboard(_catalog(spark, root, warehouse), **params)


def catalog_by_status(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per review status: runs, mean final bodies, first and last import."""
    return monitoring.catalog_by_status(_catalog(spark, root, warehouse), **params)


def top_runs_by_bodies(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """The ten catalog runs with the most final bodies."""
    return monitoring.top_runs_by_bodies(_catalog(spark, root, warehouse), **params)


def oldest_runs(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """The ten oldest catalog imports with their age in days."""
    store = _store(spark, root, warehouse)
    return monitoring.oldest_runs(store, open_catalog(store), **params)


# Retention ------------------------------------------------------------------------------
def expired_runs(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Catalog runs imported before the 7-day retention cutoff."""
    return retention.expired_runs(_catalog(spark, root, warehouse), **params)


def purge_preview(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """What a purge would remove, per expired run, oldest first."""
    return retention.purge_preview(_catalog(spark, root, warehouse), **params)


def purge_preview_totals(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Totals of a purge preview in one row."""
    return retention.purge_preview_totals(_catalog(spark, root, warehouse), **params)


def purge_history(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """The 30 most recent purges."""
    return retention.purge_history(_store(spark, root, warehouse), **params)


def purge_digest(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """The last ten purges with the age of each cutoff in days."""
    return retention.purge_digest(_store(spark, root, warehouse), **params)


def purge_expired(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Purge expired runs from the catalog, log it and report what was removed."""
    wh = _warehouse(spark, "purge_expired", warehouse)
    paths = retention.purge(spark, _store(spark, root), wh, **params)
    return wh.read_path(paths["purge_summary"]).drop("retention_days")


def purge_log_entry(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Purge expired runs and return the audit row appended to the purge log."""
    wh = _warehouse(spark, "purge_log_entry", warehouse)
    paths = retention.purge(spark, _store(spark, root), wh, **params)
    return wh.read_path(paths["purge_log_entry"]).drop("steps_removed", "retention_days")


def purge_unprotected(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Purge expired runs except those under review or of interest, logging the retention days."""
    wh = _warehouse(spark, "purge_unprotected", warehouse)
    paths = retention.purge(spark, _store(spark, root), wh, **{"protect": retention.PROTECTED} | params)
    return wh.read_path(paths["purge_summary"]).select(
        "runs_removed", F.col("final_steps_removed").alias("steps_removed"), "bodies_removed",
        "reviews_removed", "retention_days", "cutoff")


# Export ---------------------------------------------------------------------------------
def _exported(spark: SparkSession, root: str, job: str, warehouse: str | None, **params):
    wh = _warehouse(spark, job, warehouse)
    paths = export.export(spark, _store(spark, root), wh, **params)
    outcomes = wh.read_path(paths["export_outcomes"])
    return wh, paths, outcomes


def export_runs(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Export every run by the decision table and return each run's outcome and ledger state."""
    _, _, outcomes = _exported(spark, root, "export_runs", warehouse, **params)
    return outcomes.select("run_id", "outcome", "final_step", "final_body_count", "status", "attempts")


def export_runs_guide(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Export every run under the alternative rules and return outcomes and ledger state."""
    _, _, outcomes = _exported(spark, root, "export_runs_guide", warehouse, policy=GUIDE, **params)
    return outcomes.select("run_id", "outcome", "final_step", "final_body_count", "status", "attempts",
                           "first_export_at")


def _exported_ids(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == export.EXPORTED).select("run_id")


def export_headers(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Export every run and return the catalog headers written for exported runs."""
    wh, paths, outcomes = _exported(spark, root, "export_headers", warehouse, **params)
    runs = wh.read_path(paths["catalog_runs"])
    return runs.join(_exported_ids(outcomes), "run_id", "left_semi").select(
        "run_id", "started_at", "imported_at", "initial_bodies", "final_body_count", "planned_steps",
        "duration_s", "status")


def export_final_steps(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Export every run and return the final steps written for exported runs."""
    wh, paths, outcomes = _exported(spark, root, "export_final_steps", warehouse, **params)
    return wh.read_path(paths["final_steps"]).join(_exported_ids(outcomes), "run_id", "left_semi")


def export_final_bodies(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Export every run and return the final bodies written, with energy and momentum."""
    wh, paths, outcomes = _exported(spark, root, "export_final_bodies", warehouse, **params)
    return (wh.read_path(paths["final_bodies"]).join(_exported_ids(outcomes), "run_id", "left_semi")
            .select(*schemas.columns(schemas.FINAL_BODIES)))


def export_history_rows(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Export every run and return the history rows this export appended."""
    wh, paths, outcomes = _exported(spark, root, "export_history_rows", warehouse, **params)
    history = wh.read_path(paths["export_history"])
    return (history.join(_exported_ids(outcomes), "run_id", "left_semi")
            .filter(F.col("attempted_at") == model.now_lit(params.get("now", DEFAULT_NOW))))


def ledger_transitions(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Export every run and return the whole ledger afterwards."""
    wh, paths, _ = _exported(spark, root, "ledger_transitions", warehouse, **params)
    return wh.read_path(paths["export_ledger"]).select(
        "run_id", "status", "attempts", "last_attempt_at", "final_body_count", "message")


def export_decisions(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """What an export would do with every run and why, without writing."""
    return export.decisions(_store(spark, root, warehouse), **params).select(
        "run_id", "outcome", "final_step", "final_body_count", "message")


def last_steps(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Last recorded step of every run in the step table."""
    return export.last_steps(_store(spark, root, warehouse), **params)


def export_failures(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Runs an export would reject, with the catalog rules they break."""
    return export.export_failures(_store(spark, root, warehouse), **params)


def _retry_result(wh: Warehouse, paths: list[str]) -> DataFrame:
    return wh.read_path(paths).select(
        "run_id", F.col("prev_last_attempt_at").alias("previous_attempt_at"), "outcome",
        F.coalesce("status", "prev_status").alias("status"),
        F.coalesce("attempts", "prev_attempts").alias("attempts"))


def retry_failed(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Re-export every FAILED run and return its outcome and ledger state."""
    wh = _warehouse(spark, "retry_failed", warehouse)
    export.retry_failed(spark, _store(spark, root), wh, **params)
    return _retry_result(wh, export.retries(wh, "retry_failed", params.get("now", DEFAULT_NOW)))


def retry_with_backoff(spark: SparkSession, root: str, warehouse: str | None = None,
                       now: dt.datetime = DEFAULT_NOW, max_attempts: int = 5, wait_minutes: int = 60) -> DataFrame:
    """Re-export FAILED runs under the attempt cap and after the wait."""
    wh = _warehouse(spark, "retry_with_backoff", warehouse)
    export.retry_with_backoff(spark, _store(spark, root), wh, now, max_attempts, wait_minutes)
    return _retry_result(wh, export.retries(wh, "retry_with_backoff", now, max_attempts=max_attempts,
                                            wait_minutes=wait_minutes))


def export_predecessors(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Register new runs and export the run each one closes."""
    wh = _warehouse(spark, "export_predecessors", warehouse)
    paths = export.export_predecessors(spark, _store(spark, root), wh, **params)
    outcomes = wh.read_path(paths["export_outcomes"])
    closers = wh.read_path(paths["closers"])
    return outcomes.join(closers, "run_id").select("run_id", "closed_by", "outcome", "status", "attempts")


def register_pending(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Give every run without a ledger row a PENDING row and return the ledger."""
    wh = _warehouse(spark, "register_pending", warehouse)
    store = _store(spark, root).with_warehouse(wh)
    batch_id = batch_name("register_pending", runs=content_mark(store.runs, ["run_id"]))
    done = wh.batch(batch_id)
    if done is None:
        batch = wh.begin(batch_id, "register_pending")
        batch.stage("export_ledger", export.register_pending(store), compact=True)
        done = batch.commit()
    return wh.read_path(done["export_ledger"]).select(
        "run_id", "status", "attempts", "last_attempt_at", "message")


# Reviews that write -----------------------------------------------------------------------
def add_reviews(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Judge every submission, append accepted reviews, set statuses and confirm each one."""
    wh = _warehouse(spark, "add_reviews", warehouse)
    paths = reviews.add_reviews(_store(spark, root), wh, **params)
    return (wh.read_path(paths["review_confirmations"])
            .select("review_id", "run_id", "accepted", "reason", "status_after", "message")
            .orderBy("review_id"))


# Ingest and integrity -------------------------------------------------------------------
def _ingested(spark: SparkSession, root: str, table: str, job: str, warehouse: str | None, policy=None):
    wh = _warehouse(spark, job, warehouse)
    kwargs = {} if policy is None else {"policy": policy}
    paths = ingest.ingest(spark, _store(spark, root), wh, table, **kwargs)
    report = wh.read_path(paths[f"{table}_report"])
    return report.select(*ingest.BODY_REPORT) if table == "body_states" else report


def ingest_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validate run headers, store the accepted ones and return the validation report."""
    return _ingested(spark, root, "sim_runs", "ingest_runs", warehouse)


def ingest_steps(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validate recorded steps, store the accepted ones and return the report."""
    return _ingested(spark, root, "sim_steps", "ingest_steps", warehouse)


def ingest_bodies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validate body states, store the accepted ones and return the report."""
    return _ingested(spark, root, "body_states", "ingest_bodies", warehouse)


def ingest_bodies_guide(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validate body states with unique names per run and step, store accepted ones and report."""
    return _ingested(spark, root, "body_states", "ingest_bodies_guide", warehouse, GUIDE)


def list_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every run header as stored, by run."""
    return _store(spark, root, warehouse).runs.orderBy("run_id")


def check_run_rules(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store and catalog check rules each run header breaks."""
    return integrity.check_run_rules(_store(spark, root, warehouse).sim_runs)


def duplicate_keys(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Keys delivered more than once, with copies and distinct versions."""
    store = _store(spark, root, warehouse)
    return integrity.duplicate_keys({
        "sim_runs": (store.sim_runs, ["run_id"]),
        "sim_steps": (store.sim_steps, ["run_id", "step"]),
        "body_states": (store.body_states, ["body_id"]),
        "review_inbox": (store.review_inbox, ["review_id"]),
    })


def orphan_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows of every foreign-key relation whose parent is missing."""
    return integrity.store_orphans(_store(spark, root, warehouse))


def _publish_rewrite(spark: SparkSession, root: str, job: str, warehouse: str | None, build, change: object):
    """Publish what ``build`` makes of the raw tables; ``change`` names the change in the batch."""
    wh = _warehouse(spark, job, warehouse)
    batch_id = batch_name(job, change=change)
    done = wh.batch(batch_id)
    if done is None:
        tables, report = build(_store(spark, root).with_warehouse(wh))
        batch = wh.begin(batch_id, job)
        report_df = batch.stage(f"{job}_report", report)
        report_df.count()
        for name, df in tables.items():
            stored, df, partition_by = ingest.as_stored(wh, name, df)
            batch.stage(stored, df, compact=True, partition_by=partition_by)
        done = batch.commit()
    return wh.read_path(done[f"{job}_report"])


def cascade_delete(spark: SparkSession, root: str, warehouse: str | None = None,
                   run_ids: model.RunIds = None) -> DataFrame:
    """Delete runs (by default those with no initial bodies) from the raw tables and report the
    rows removed and left."""
    bad = model.requested_ids(spark, run_ids, _store(spark, root).runs.filter(F.col("initial_bodies") <= 0))
    return _publish_rewrite(spark, root, "cascade_delete", warehouse,
                            lambda store: integrity.cascade_delete(store, bad), content_mark(bad, ["run_id"]))


def cascade_rekey(spark: SparkSession, root: str, warehouse: str | None = None,
                  mapping: dict[int, int] | None = None) -> DataFrame:
    """Give runs new ids in every raw table (by default run 1000 becomes 999); report the rows changed."""
    mapping = {1000: 999} if mapping is None else mapping
    return _publish_rewrite(spark, root, "cascade_rekey", warehouse,
                            lambda store: integrity.cascade_rekey(store, mapping), sorted(mapping.items()))


# Layout ---------------------------------------------------------------------------------
def write_clustered(spark: SparkSession, root: str, warehouse: str | None = None,
                    run_range_width: int = 100) -> DataFrame:
    """Write the body store clustered by run range, run, step and name; return it read back."""
    wh = _warehouse(spark, "write_clustered", warehouse)
    batch = wh.begin(batch_name("write_clustered", run_range_width=run_range_width), "write_clustered")
    out = layout.write_clustered(batch, "body_states", _store(spark, root).bodies, run_range_width)
    batch.commit()
    return out


def compact_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the body table into few large files; return it read back."""
    wh = _warehouse(spark, "compact_table", warehouse)
    batch = wh.begin(batch_name("compact_table"), "compact_table")
    out = layout.compact(batch, "body_states", _store(spark, root).body_states)
    batch.commit()
    return out


def table_sizes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows, files and bytes of every stored table, largest first."""
    store = _store(spark, root, warehouse)
    return layout.table_sizes({name: store.table(name) for name in schemas.DELIVERED})


def register_views(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Expose tables and the standing views to SQL and count their rows."""
    store = _store(spark, root, warehouse)
    maintenance.register_views(store, open_catalog(store))
    return maintenance.view_counts(spark)


# Row changes and publishing ---------------------------------------------------------------
def upsert_by_key(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Reconcile the ledger with the catalog: every cataloged run becomes a success."""
    return maintenance.reconcile_ledger(_store(spark, root, warehouse), **params)


def update_where(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Note on FAILED ledger rows at the attempt cap that retries have stopped."""
    return maintenance.mark_retry_cap(_store(spark, root, warehouse), **params)


def delete_where(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Drop submissions with an out-of-range score and those of expired catalog runs."""
    return maintenance.prune_inbox(_store(spark, root, warehouse), **params)


def replace_by_key(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Replace catalog entries of expired runs by fresh entries imported now."""
    return maintenance.reimport_entries(_store(spark, root, warehouse), **params)


def publish_batch(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish a rewritten catalog entry table and ledger together; report their rows."""
    wh = _warehouse(spark, "publish_batch", warehouse)
    store = _store(spark, root)
    paths = maintenance.publish_together(wh, {"catalog_entries": maintenance.reimport_entries(store),
                                              "export_ledger": maintenance.reconcile_ledger(store)},
                                         "publish_batch", DEFAULT_NOW)
    entries = wh.read_path(paths["catalog_entries"]).agg(F.count("*").alias("row_count"))
    ledger = wh.read_path(paths["export_ledger"]).agg(F.count("*").alias("row_count"))
    return (entries.select(F.lit("catalog_entries").alias("table_name"), "row_count")
            .unionByName(ledger.select(F.lit("export_ledger").alias("table_name"), "row_count")))


def scheduled_upkeep(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Run the hourly retry and, at midnight, the 7-day purge; return the duty log."""
    wh = _warehouse(spark, "scheduled_upkeep", warehouse)
    return maintenance.upkeep(spark, _store(spark, root), wh, **params)


# Streaming ------------------------------------------------------------------------------
def ingest_bodies_stream(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Ingest body-state files as a stream until all are processed; return the report."""
    wh = _warehouse(spark, "ingest_bodies_stream", warehouse)
    return body_stream.ingest_bodies_stream(spark, _store(spark, root), wh, f"{root.rstrip('/')}/body_states.parquet")


def export_on_arrival(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stream run headers, register each and export the run it closes; return the ledger."""
    wh = _warehouse(spark, "export_on_arrival", warehouse)
    store = _store(spark, root)
    arrival.export_on_arrival(spark, store, wh, f"{root.rstrip('/')}/sim_runs.parquet")
    return arrival.arrival_ledger(wh, store)


# Analyses along a run --------------------------------------------------------------------
def energy_drift(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per run: energy and momentum totals at its first and last step and their relative change."""
    return analysis.energy_drift(_store(spark, root, warehouse), **params)


def merger_history(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per recorded step: bodies, the previous step's bodies and how many were lost."""
    return analysis.merger_history(_store(spark, root, warehouse), **params)


def reviewer_activity(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per reviewer handle: submissions, accepted, rejected and mean accepted score."""
    return analysis.reviewer_activity(_store(spark, root, warehouse), **params)


def body_lifetimes(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per run and body name: first and last recorded step it appears at, and how many steps."""
    return analysis.body_lifetimes(_store(spark, root, warehouse), **params)


def run_timeline(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Per run: parsed start, header arrival and its delay, last export attempt and catalog import."""
    return analysis.run_timeline(_store(spark, root, warehouse), **params)


# Pairs of bodies and orbits ----------------------------------------------------------------
def close_encounters(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Pairs of bodies of one step at most 5 million km apart, and whether they are bound."""
    return gravity.close_encounters(_store(spark, root, warehouse), **params)


def energy_balance(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Kinetic, potential and total energy of every run at every recorded step."""
    return gravity.energy_balance(_store(spark, root, warehouse), **params)


def final_orbits(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Orbit of every final body around the heaviest one of its run."""
    return gravity.final_orbits(_store(spark, root, warehouse), **params)


def body_groups(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Groups of bodies of one step that hang together by links of at most 10 million km."""
    return clusters.body_groups(_store(spark, root, warehouse), **params)


def merger_tree(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every vanished body with the one that probably absorbed it and the one that survives in the end."""
    return clusters.merger_tree(_store(spark, root, warehouse))


def survivor_forecast(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bodies that each unfinished run will have left at its planned end; finished runs show how good that is."""
    return forecast.survivor_forecast(_store(spark, root, warehouse))


# Reviews in context --------------------------------------------------------------------------
def calibrated_scores(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per reviewed catalog run: its mean score, and a score with strict and lenient reviewers evened out."""
    return judgement.calibrated_scores(_store(spark, root, warehouse))


def similar_runs(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """For each catalog run without a review, the five reviewed runs that ended most like it."""
    return judgement.similar_runs(_store(spark, root, warehouse), **params)


def catalog_periods(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The periods that each run spent in the catalog under one review status, removed runs included."""
    return judgement.catalog_periods(_store(spark, root, warehouse))


# Whole runs and the catalog over time -------------------------------------------------------
def ingest_whole_runs(spark: SparkSession, root: str, warehouse: str | None = None, strict: bool = False) -> DataFrame:
    """Take in each delivered run with all its steps and bodies, or nothing of it; return the verdicts."""
    wh = _warehouse(spark, "ingest_whole_runs", warehouse)
    return wh.read_path(whole_runs.ingest_whole_runs(_store(spark, root), wh, strict)["run_verdicts"])


def assemble_runs(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Take in headers, steps and bodies as streams, in any order; return what each run has stored and waiting."""
    return assembly.assemble_runs(spark, root, _warehouse(spark, "assemble_runs", warehouse), **params)


def archive_runs(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Move runs received over 14 days ago and exported since to the archive; return them."""
    wh = _warehouse(spark, "archive_runs", warehouse)
    return wh.read_path(whole_runs.archive_runs(_store(spark, root), wh, **params))


def build_catalog(spark: SparkSession, root: str, warehouse: str | None = None, **params) -> DataFrame:
    """Ingest the delivered tables, export, apply the reviews and report from the stored catalog."""
    return build.build_catalog(_store(spark, root), _warehouse(spark, "build_catalog", warehouse), **params)


def repair_ledger(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Correct the export ledger by the catalog and return what was found for each run."""
    wh = _warehouse(spark, "repair_ledger", warehouse)
    return wh.read_path(reconcile.repair_ledger(_store(spark, root), wh)["ledger_repairs"])


def catalog_growth(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per day: runs imported into and purged from the catalog, its size and the purges that ran."""
    return reconcile.catalog_growth(_store(spark, root, warehouse))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m simlake.jobs")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the delivered tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--warehouse", help="shared folder whose tables jobs read and publish; the same for later calls")
    parser.add_argument("--now", type=dt.datetime.fromisoformat, help="time at which the job acts, such as 2027-01-02T06:00")
    parser.add_argument("--runs", type=lambda text: [int(part) for part in text.split(",")],
                        help="run ids the job is limited to, separated by commas")
    args = parser.parse_args(argv)
    job = globals().get(args.job)
    if job is None or args.job.startswith("_") or args.job == "main":
        parser.error(f"unknown job {args.job}")
    given = {"warehouse": args.warehouse, "now": args.now, "run_ids": args.runs}
    spark = build_session(args.master)
    df = job(spark, args.root, **{name: value for name, value in given.items() if value is not None})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
