"""Exporting runs from the raw store to the review catalog.

Every requested run gets one outcome; the first matching row of the decision table wins:

==================  ===========================  ==========================================
outcome             condition                    ledger afterwards (default rules)
==================  ===========================  ==========================================
NOT_FOUND           no run header                unchanged
NO_STEPS            no recorded step             PENDING, attempts kept
TOO_FEW_BODIES      fewer than 3 final bodies    SUCCESS (skipped), attempts kept
ALREADY_EXPORTED    ledger says SUCCESS          unchanged
REJECTED            a catalog rule fails         FAILED, attempts + 1
EXPORTED            otherwise                    SUCCESS, attempts + 1, catalog written
==================  ===========================  ==========================================

Under the alternative rules (:data:`simlake.policy.GUIDE`) empty and small runs fail, a run
already exported is exported again and replaces its catalog copy, every attempt counts and
the first export time is kept.

The job is set-based: the final bodies of all requested runs are read once (a join of the
body table with the last steps on (run_id, step)), written to the batch folder, and both
the decisions and the catalog's final bodies read that copy.  Outcomes, catalog tables and
the ledger are published together by one commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.functions.rules import broken
from simlake.functions.text import code_points, parse_started_at
from simlake.operators.mutate import replace_by_key, upsert
from simlake.operators.ordering import greatest_marked_below
from simlake.operators.ranking import consecutive_rank
from simlake.plans import model
from simlake.plans.catalog import Catalog, is_committed, open_catalog
from simlake.plans.model import RunIds
from simlake.policy import DEFAULT, FAILED, PENDING, SUCCESS, Policy
from simlake.session import DEFAULT_NOW
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Batch, Warehouse, batch_name, content_mark

NOT_FOUND, NO_STEPS, TOO_FEW_BODIES = "NOT_FOUND", "NO_STEPS", "TOO_FEW_BODIES"
ALREADY_EXPORTED, REJECTED, EXPORTED = "ALREADY_EXPORTED", "REJECTED", "EXPORTED"

LEDGER_COLS = schemas.columns(schemas.EXPORT_LEDGER)


def last_steps(store: Store) -> DataFrame:
    """Last recorded step of every run that has steps, with or without a header."""
    return model.last_steps(store.steps)


def candidate_bodies(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Final bodies of the requested runs with kinetic energy and angular momentum."""
    bodies = store.body_states if isinstance(run_ids, DataFrame) else store.bodies_of(run_ids)
    return model.with_energy(model.final_bodies(store.steps, bodies, run_ids))


def run_facts(store: Store, bodies: DataFrame, requested: DataFrame,
              ledger: DataFrame | None = None) -> DataFrame:
    """Per requested run: header, last step, final body count, broken catalog rules, ledger."""
    ledger = store.ledger if ledger is None else ledger
    header = store.runs.select(
        "run_id", F.lit(True).alias("has_header"), F.col("started_at").alias("started_text"),
        parse_started_at("started_at").alias("started_at"), "initial_bodies", "planned_steps",
        "duration_s")
    last = model.last_steps(model.restrict(store.steps, requested))
    finite = (physics.finite("pos_x") & physics.finite("pos_y")
              & physics.finite("vel_x") & physics.finite("vel_y"))
    per_run = bodies.groupBy("run_id").agg(
        F.count("*").alias("_n"),
        F.bool_or(F.col("mass") <= 0).alias("_bad_mass"),
        F.bool_or(~F.coalesce(F.col("density") > 0, F.lit(False))).alias("_bad_density"),
        F.bool_or(~F.coalesce(finite, F.lit(False))).alias("_bad_values"),
        F.bool_or(code_points("name") > 100).alias("_bad_name"))
    ledger = ledger.select(*[F.col(c).alias(f"prev_{c}") if c != "run_id" else F.col(c)
                             for c in LEDGER_COLS])
    facts = (requested.join(header, "run_id", "left").join(last, "run_id", "left")
             .join(per_run, "run_id", "left").join(ledger, "run_id", "left"))
    rules = broken([
        ("started_at", F.col("started_at").isNotNull()),
        ("initial_bodies", F.col("initial_bodies") >= 200),
        ("planned_steps", F.col("planned_steps").between(100_000, 500_000)),
        ("duration", F.col("duration_s") > 0),
        ("body_mass", ~F.coalesce("_bad_mass", F.lit(False))),
        ("body_density", ~F.coalesce("_bad_density", F.lit(False))),
        ("body_values", ~F.coalesce("_bad_values", F.lit(False))),
        ("body_name", ~F.coalesce("_bad_name", F.lit(False))),
    ])
    return facts.select(
        "run_id", F.coalesce("has_header", F.lit(False)).alias("has_header"), "started_text", "started_at",
        "initial_bodies", "planned_steps", "duration_s",
        F.col("last_step").alias("final_step"),
        F.when(F.col("last_step").isNotNull(), F.coalesce("_n", F.lit(0).cast("long")))
         .alias("final_body_count"),
        rules.alias("broken"),
        *[F.col(f"prev_{c}") for c in LEDGER_COLS if c != "run_id"],
        F.col("prev_status").isNotNull().alias("has_ledger"))


def decide(facts: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Add ``outcome`` and ``message`` by the decision table (first match wins)."""
    n = F.col("final_body_count")
    outcome = (F.when(~F.col("has_header"), F.lit(NOT_FOUND))
                .when(F.col("final_step").isNull(), F.lit(NO_STEPS))
                .when(n < policy.min_final_bodies, F.lit(TOO_FEW_BODIES)))
    if not policy.reexport_replaces:
        outcome = outcome.when(F.col("prev_status") == SUCCESS, F.lit(ALREADY_EXPORTED))
    outcome = outcome.when(F.size("broken") > 0, F.lit(REJECTED)).otherwise(F.lit(EXPORTED))
    message = (F.when(F.col("outcome") == NOT_FOUND, F.lit("run not found"))
                .when(F.col("outcome") == NO_STEPS, F.lit("run has no recorded steps"))
                .when(F.col("outcome") == TOO_FEW_BODIES,
                      F.format_string("run has %d bodies at its last step; fewer than %d, not exported",
                                      n, F.lit(policy.min_final_bodies)))
                .when(F.col("outcome") == ALREADY_EXPORTED, F.lit("run already exported"))
                .when(F.col("outcome") == REJECTED,
                      F.concat(F.lit("catalog rules failed: "), F.array_join("broken", ", "))))
    return facts.withColumn("outcome", outcome).withColumn("message", message)


def ledger_after(decided: DataFrame, now: dt.datetime, policy: Policy = DEFAULT) -> DataFrame:
    """Add the ledger row each decision leaves (``status``, ``attempts``, ...; null when the
    ledger keeps no row, e.g. NOT_FOUND without a previous row)."""
    o = F.col("outcome")
    now_c = model.now_lit(now)
    attempts0 = F.coalesce("prev_attempts", F.lit(0).cast("long"))
    unchanged = o.isin(NOT_FOUND, ALREADY_EXPORTED)
    if policy.no_steps_fails:
        fails = o.isin(NO_STEPS, TOO_FEW_BODIES, REJECTED)
        status = F.when(unchanged, F.col("prev_status")).when(fails, F.lit(FAILED)).otherwise(F.lit(SUCCESS))
        attempts = F.when(unchanged, F.col("prev_attempts")).otherwise(attempts0 + 1)
        time = F.when(unchanged, F.col("prev_last_attempt_at")).otherwise(now_c)
    else:
        status = (F.when(unchanged, F.col("prev_status"))
                   .when(o == NO_STEPS, F.lit(PENDING))
                   .when(o == REJECTED, F.lit(FAILED))
                   .otherwise(F.lit(SUCCESS)))
        attempts = (F.when(unchanged, F.col("prev_attempts"))
                     .when(o.isin(REJECTED, EXPORTED), attempts0 + 1)
                     .otherwise(attempts0))
        time = (F.when(unchanged, F.col("prev_last_attempt_at"))
                 .when((o == NO_STEPS) & ~F.col("has_ledger"), F.lit(None).cast("timestamp_ntz"))
                 .otherwise(now_c))
    count = (F.when(unchanged, F.col("prev_final_body_count"))
              .when(o.isin(TOO_FEW_BODIES, EXPORTED), F.col("final_body_count"))
              .otherwise(F.col("prev_final_body_count")))
    message = F.when(unchanged, F.col("prev_message")).otherwise(F.col("message"))
    first = F.col("prev_first_export_at")
    if policy.keeps_first_export:
        first = F.when(o == EXPORTED, F.coalesce(first, now_c)).otherwise(first)
    keeps_row = ~(unchanged & ~F.col("has_ledger"))
    return decided.withColumns({
        "status": F.when(keeps_row, status),
        "attempts": F.when(keeps_row, attempts),
        "last_attempt_at": F.when(keeps_row, time),
        "ledger_message": F.when(keeps_row, message),
        "ledger_final_body_count": F.when(keeps_row, count),
        "first_export_at": F.when(keeps_row, first),
    })


def decisions(store: Store, run_ids: RunIds = None, now: dt.datetime = DEFAULT_NOW,
              policy: Policy = DEFAULT, bodies: DataFrame | None = None,
              ledger: DataFrame | None = None) -> DataFrame:
    """Outcome, message and ledger-after of every requested run, without writing anything."""
    requested = model.requested_ids(store.spark, run_ids, store.runs)
    if bodies is None:
        bodies = candidate_bodies(store, run_ids)
    return ledger_after(decide(run_facts(store, bodies, requested, ledger), policy), now, policy)


def new_ledger(ledger: DataFrame, decided: DataFrame) -> DataFrame:
    """The whole ledger after the decisions: decided rows replace their previous row."""
    rows = decided.filter(F.col("status").isNotNull()).select(
        "run_id", "last_attempt_at", "status", "attempts", F.col("ledger_message").alias("message"),
        "first_export_at", F.col("ledger_final_body_count").alias("final_body_count"))
    return replace_by_key(ledger.select(*LEDGER_COLS), rows.select(*LEDGER_COLS), ["run_id"])


def catalog_after(catalog: Catalog, decided: DataFrame, bodies: DataFrame, now: dt.datetime,
                  batch_id: str, policy: Policy = DEFAULT) -> Catalog:
    """The catalog after writing every EXPORTED run's header, final step and final bodies; the
    history stays as it is."""
    exported = decided.filter(F.col("outcome") == EXPORTED)
    now_c = model.now_lit(now)
    headers = exported.select(
        "run_id", "started_at", now_c.alias("imported_at"), "initial_bodies", "final_body_count",
        "planned_steps", "duration_s", F.lit(PENDING).alias("status"), F.lit(batch_id).alias("batch_id"))
    if policy.reexport_replaces:
        runs = replace_by_key(catalog.runs, headers, ["run_id"])
    else:
        runs = upsert(catalog.runs, headers, ["run_id"], on_update={
            "imported_at": lambda old, new: new,
            "final_body_count": lambda old, new: new,
            "batch_id": lambda old, new: new,
        })
    steps = upsert(catalog.final_steps,
                   exported.select("run_id", F.col("final_step").alias("step"), "duration_s"),
                   ["run_id"], on_update={"step": lambda old, new: new, "duration_s": lambda old, new: new})
    new_bodies = bodies.join(exported.select("run_id"), "run_id", "left_semi").select(
        *schemas.columns(schemas.FINAL_BODIES))
    final_bodies = (catalog.final_bodies.join(exported.select("run_id"), "run_id", "left_anti")
                    .unionByName(new_bodies))
    return Catalog(runs, steps, final_bodies, catalog.history, catalog.reviews)


def stage_catalog(batch: Batch, store: Store, catalog: Catalog, decided: DataFrame, bodies: DataFrame,
                  ledger: DataFrame, now: dt.datetime, history_order: list[Column | str],
                  policy: Policy = DEFAULT) -> None:
    """Stage the catalog and the ledger as they are after an export with these decisions.

    On a committed catalog the reviews are left alone, and the history gets its new rows as a layer.
    """
    after = catalog_after(catalog, decided, bodies, now, batch.batch_id, policy)
    tables = {name: df.select(*schemas.columns(schemas.CATALOG[name])) for name, df in after.tables().items()}
    tables["export_ledger"] = new_ledger(ledger, decided)
    added = new_history_rows(catalog, decided.filter(F.col("outcome") == EXPORTED), now, history_order)
    if is_committed(store):
        del tables["reviews"], tables["export_history"]
        batch.stage("export_history", added, append=True)
    else:
        tables["export_history"] = tables["export_history"].unionByName(added)
    batch.stage_all(tables, compact=True)


def new_history_rows(catalog: Catalog, exported: DataFrame, now: dt.datetime,
                     history_order: list[Column | str]) -> DataFrame:
    """One SUCCESS history row per exported run, with ids after the greatest existing one in
    ``history_order``."""
    start = catalog.history.agg(F.max("export_id")).first()[0] or 0
    rows = exported.select("run_id", "final_body_count", "prev_last_attempt_at")
    ranked = consecutive_rank(rows, history_order, "export_id", start)
    return ranked.select(
        "export_id", "run_id", model.now_lit(now).alias("attempted_at"), F.lit(SUCCESS).alias("status"),
        F.lit(None).cast("string").alias("message"), F.col("final_body_count").alias("bodies_exported"))


OUTCOME_COLS = ["run_id", "outcome", "final_step", "final_body_count", "message", "broken",
                "started_at", "initial_bodies", "planned_steps", "duration_s",
                "status", "attempts", "last_attempt_at", "first_export_at", "prev_status",
                "prev_attempts", "prev_last_attempt_at", "ledger_message", "ledger_final_body_count"]


def ids_name(run_ids: RunIds) -> object:
    """What names these runs in a batch: the ids themselves, or a mark of a table's content."""
    if isinstance(run_ids, DataFrame):
        return content_mark(run_ids.distinct(), run_ids.columns[:1])
    return None if run_ids is None else tuple(sorted(int(r) for r in run_ids))


def export(spark: SparkSession, store: Store, warehouse: Warehouse, run_ids: RunIds = None,
           now: dt.datetime = DEFAULT_NOW, policy: Policy = DEFAULT, job: str = "export_runs",
           history_order: list[Column | str] | None = None, batch_id: str | None = None,
           ledger: DataFrame | None = None, extra: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Export the requested runs and publish outcomes, catalog and ledger together.

    Returns the committed paths (``export_outcomes`` holds one row per requested run).  A
    rerun with the same job, ``now`` and parameters returns the recorded batch.  ``ledger``
    replaces the stored ledger as the starting state (e.g. after registering new runs), and
    ``extra`` tables are published in the same commit.
    """
    store = store.with_warehouse(warehouse)
    if batch_id is None:
        # Named by the runs and steps there are, so that the same call exports later deliveries.
        found = None if run_ids is not None else [content_mark(x, x.columns) for x in (store.runs, store.steps)]
        batch_id = batch_name(job, now, run_ids=ids_name(run_ids), policy=policy.name, found=found)
    done = warehouse.batch(batch_id)
    if done is not None:
        return done
    batch = warehouse.begin(batch_id, job)
    if ledger is not None:
        ledger = batch.stage("_start_ledger", ledger, publish=False)
    else:
        ledger = store.ledger
    if isinstance(run_ids, DataFrame):
        run_ids = batch.stage("_requested", run_ids, publish=False)
    bodies = batch.stage("_candidate_bodies", candidate_bodies(store, run_ids), publish=False)
    # Exporting every run stages every final body, so a seeded catalog reuses that copy.
    catalog = open_catalog(store, policy, bodies=bodies if run_ids is None else None)
    decided = batch.stage("export_outcomes",
                          decisions(store, run_ids, now, policy, bodies, ledger).select(*OUTCOME_COLS),
                          compact=True)
    for name, df in (extra or {}).items():
        batch.stage(name, df)
    order = history_order or ["run_id"]
    stage_catalog(batch, store, catalog, decided, bodies, ledger, now, order, policy)
    return batch.commit()


# Views of one export, computed without writing ------------------------------------------
def export_failures(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Runs an export would reject, with the catalog rules each one breaks."""
    decided = decide(run_facts(store, candidate_bodies(store, run_ids),
                               model.requested_ids(store.spark, run_ids, store.runs)))
    return decided.filter(F.col("outcome") == REJECTED).select("run_id", "broken")


def register_pending(store: Store, new_runs: RunIds = None) -> DataFrame:
    """The ledger with a PENDING row (0 attempts) for every run that has none."""
    runs = model.restrict(store.runs, new_runs).select("run_id")
    ledger = store.ledger.select(*LEDGER_COLS)
    missing = runs.join(ledger.select("run_id"), "run_id", "left_anti").select(
        "run_id", F.lit(None).cast("timestamp_ntz").alias("last_attempt_at"), F.lit(PENDING).alias("status"),
        F.lit(0).cast("long").alias("attempts"), F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("timestamp_ntz").alias("first_export_at"),
        F.lit(None).cast("long").alias("final_body_count"))
    return ledger.unionByName(missing)


def previous_ids(ids: DataFrame, column: str = "run_id", width_bits: int = 16) -> DataFrame:
    """For each distinct id, the greatest id below it (null for the least), by the bucketed
    lookup of :func:`simlake.operators.ordering.greatest_marked_below`."""
    distinct = ids.select(F.col(column).cast("long").alias(column)).distinct()
    return greatest_marked_below(distinct, column, width_bits=width_bits).withColumnRenamed(
        "below", "previous_id")


def predecessors(store: Store, new_runs: RunIds = None) -> DataFrame:
    """(run_id = the closed predecessor, closed_by = the new run) for every new run that has a
    lower run id in the store."""
    prev = previous_ids(store.runs.select("run_id"))
    closers = model.restrict(prev, new_runs).filter(F.col("previous_id").isNotNull())
    return closers.select(F.col("previous_id").alias("run_id"), F.col("run_id").alias("closed_by"))


# Reference SQL (DuckDB) over the delivered tables, for the default parameters. ------------
_FACTS = """
r AS (SELECT DISTINCT * FROM sim_runs),
l AS (SELECT run_id, max(step) AS step FROM sim_steps GROUP BY run_id),
fb AS (SELECT DISTINCT b.* FROM body_states b JOIN l USING (run_id, step)),
agg AS (SELECT run_id, count(*) AS n,
               bool_or(mass <= 0) AS bad_mass,
               bool_or(NOT coalesce(density > 0, false)) AS bad_density,
               bool_or(NOT (isfinite(pos_x) AND isfinite(pos_y) AND isfinite(vel_x) AND isfinite(vel_y)))
                 AS bad_values,
               bool_or(length(name) > 100) AS bad_name
        FROM fb GROUP BY run_id),
p AS (SELECT r.run_id,
             CASE WHEN regexp_matches(trim(r.started_at, ' \t\n\r'),
                                      '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
                  THEN try_strptime(replace(trim(r.started_at, ' \t\n\r'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_matches(trim(r.started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}$')
                  THEN try_strptime(trim(r.started_at, ' \t\n\r'), '%Y-%m-%d') END AS started,
             r.initial_bodies, r.planned_steps, r.duration_s
      FROM r),
facts AS (
  SELECT p.run_id, l.step AS final_step, CASE WHEN l.step IS NOT NULL THEN coalesce(agg.n, 0) END AS n,
         list_filter([CASE WHEN p.started IS NULL THEN 'started_at' END,
                      CASE WHEN NOT coalesce(p.initial_bodies >= 200, false) THEN 'initial_bodies' END,
                      CASE WHEN NOT coalesce(p.planned_steps BETWEEN 100000 AND 500000, false)
                           THEN 'planned_steps' END,
                      CASE WHEN NOT coalesce(p.duration_s > 0, false) THEN 'duration' END,
                      CASE WHEN agg.bad_mass THEN 'body_mass' END,
                      CASE WHEN agg.bad_density THEN 'body_density' END,
                      CASE WHEN agg.bad_values THEN 'body_values' END,
                      CASE WHEN agg.bad_name THEN 'body_name' END], lambda x: x IS NOT NULL) AS broken,
         e.status AS prev_status, e.attempts AS prev_attempts
  FROM p LEFT JOIN l USING (run_id) LEFT JOIN agg USING (run_id) LEFT JOIN export_ledger e USING (run_id)),
dec AS (
  SELECT *, CASE WHEN final_step IS NULL THEN 'NO_STEPS' WHEN n < 3 THEN 'TOO_FEW_BODIES'
                 WHEN prev_status = 'SUCCESS' THEN 'ALREADY_EXPORTED'
                 WHEN len(broken) > 0 THEN 'REJECTED' ELSE 'EXPORTED' END AS outcome
  FROM facts)"""

EXPORT_FAILURES_SQL = f"""
WITH {_FACTS}
SELECT run_id, broken FROM dec WHERE outcome = 'REJECTED'
"""

LAST_STEPS_SQL = """
SELECT run_id, max(step) AS last_step FROM sim_steps GROUP BY run_id
"""

EXPORT_DECISION_OUTCOMES_SQL = f"""
WITH {_FACTS}
SELECT run_id, outcome, final_step, n AS final_body_count FROM dec
"""

EXPORT_RUNS_SQL = f"""
WITH {_FACTS}
SELECT run_id, outcome, final_step, n AS final_body_count,
       CASE outcome WHEN 'NO_STEPS' THEN 'PENDING' WHEN 'TOO_FEW_BODIES' THEN 'SUCCESS'
                    WHEN 'ALREADY_EXPORTED' THEN prev_status WHEN 'REJECTED' THEN 'FAILED'
                    ELSE 'SUCCESS' END AS status,
       CASE WHEN outcome IN ('REJECTED', 'EXPORTED') THEN coalesce(prev_attempts, 0) + 1
            ELSE coalesce(prev_attempts, 0) END AS attempts
FROM dec
"""

REGISTER_PENDING_SQL = """
SELECT run_id, status, attempts, last_attempt_at, message FROM export_ledger
UNION ALL
SELECT DISTINCT run_id, 'PENDING', 0, NULL::TIMESTAMP, NULL::VARCHAR FROM sim_runs
WHERE run_id NOT IN (SELECT run_id FROM export_ledger)
"""


# Retries and predecessor closing ----------------------------------------------------------
def retries(warehouse: Warehouse, job: str, now: dt.datetime, **params: object) -> list[str]:
    """Paths of the outcomes of all retries that ``job`` committed at ``now``."""
    return [tables["export_outcomes"] for tables in warehouse.batches(batch_name(job, now, **params) + "-")]


def _retry(spark: SparkSession, store: Store, warehouse: Warehouse, due: DataFrame, job: str, now: dt.datetime,
           **params: object) -> dict[str, str]:
    """Export the runs of ``due`` that no committed retry of this job at ``now`` has tried yet; without
    any, return the last such retry."""
    name = batch_name(job, now, **params)
    done = warehouse.batches(name + "-")
    if done:
        tried = warehouse.read_path(retries(warehouse, job, now, **params)).select("run_id")
        due = due.join(tried, "run_id", "left_anti")
        if due.isEmpty():
            return done[-1]
    order = [F.col("prev_last_attempt_at").asc_nulls_first(), F.col("run_id")]
    return export(spark, store, warehouse, due, now, DEFAULT, job=job, history_order=order,
                  batch_id=f"{name}-{len(done):04d}")


def retry_failed(spark: SparkSession, store: Store, warehouse: Warehouse,
                 now: dt.datetime = DEFAULT_NOW) -> dict[str, str]:
    """Re-export every FAILED run with no cap on attempts; history ids follow the previous
    attempt time, oldest (and never attempted) first."""
    ledger = store.with_warehouse(warehouse).ledger
    failed = ledger.filter(F.col("status") == FAILED).select("run_id")
    return _retry(spark, store, warehouse, failed, "retry_failed", now)


def backoff_eligible(ledger: DataFrame, now: dt.datetime, max_attempts: int = 5,
                     wait_minutes: int = 60) -> DataFrame:
    """FAILED runs with fewer than ``max_attempts`` attempts whose last attempt is at least
    ``wait_minutes`` whole minutes before ``now``; a missing attempt time never qualifies."""
    minutes = F.timestamp_diff("MINUTE", F.col("last_attempt_at"), model.now_lit(now))
    return ledger.filter((F.col("status") == FAILED) & (F.col("attempts") < max_attempts)
                         & F.coalesce(minutes >= wait_minutes, F.lit(False))).select("run_id")


def retry_with_backoff(spark: SparkSession, store: Store, warehouse: Warehouse,
                       now: dt.datetime = DEFAULT_NOW, max_attempts: int = 5,
                       wait_minutes: int = 60) -> dict[str, str]:
    """Retry failed exports only under the attempt cap and after the wait."""
    ledger = store.with_warehouse(warehouse).ledger
    eligible = backoff_eligible(ledger, now, max_attempts, wait_minutes)
    return _retry(spark, store, warehouse, eligible, "retry_with_backoff", now,
                  max_attempts=max_attempts, wait_minutes=wait_minutes)


def export_predecessors(spark: SparkSession, store: Store, warehouse: Warehouse,
                        now: dt.datetime = DEFAULT_NOW, new_runs: RunIds = None) -> dict[str, str]:
    """Register new runs as PENDING, then export the run each new run closes (the next lower
    run id) unless the ledger already says SUCCESS.  ``closers`` in the result maps each
    closed run to the new run that closed it."""
    store = store.with_warehouse(warehouse)
    ledger = register_pending(store, new_runs)
    closers = predecessors(store, new_runs)
    open_runs = closers.join(ledger.filter(F.col("status") == SUCCESS).select("run_id"), "run_id", "left_anti")
    ids_param = ids_name(new_runs)
    return export(spark, store, warehouse, open_runs.select("run_id"), now, DEFAULT,
                  job="export_predecessors", ledger=ledger, extra={"closers": open_runs},
                  batch_id=batch_name("export_predecessors", now, new_runs=ids_param))

_EXPORTED = f"""
{_FACTS},
ex AS (SELECT run_id, final_step, n FROM dec WHERE outcome = 'EXPORTED')"""

EXPORT_FINAL_STEPS_SQL = f"""
WITH {_EXPORTED}
SELECT ex.run_id, ex.final_step AS step, r.duration_s FROM ex JOIN r USING (run_id)
"""

EXPORT_HEADERS_SQL = f"""
WITH {_EXPORTED},
acc AS (SELECT DISTINCT * FROM review_inbox WHERE score BETWEEN 1 AND 5),
dec2 AS (SELECT run_id, arg_max(score, review_id) AS sc FROM acc GROUP BY run_id)
SELECT ex.run_id, p.started AS started_at, TIMESTAMP '2027-01-01 00:00:00' AS imported_at, p.initial_bodies,
       ex.n AS final_body_count, p.planned_steps, p.duration_s,
       CASE WHEN ex.run_id NOT IN (SELECT run_id FROM catalog_entries) THEN 'PENDING'
            WHEN dec2.sc >= 4 THEN 'OF_INTEREST' WHEN dec2.sc >= 2 THEN 'UNDER_REVIEW'
            WHEN dec2.sc = 1 THEN 'NO_INTEREST' ELSE 'PENDING' END AS status
FROM ex JOIN p USING (run_id) LEFT JOIN dec2 USING (run_id)
"""

EXPORT_FINAL_BODIES_SQL = f"""
WITH {_EXPORTED}
SELECT body_id, run_id, name, mass, pos_x, pos_y, vel_x, vel_y, density,
       0.5 * mass * (vel_x*vel_x + vel_y*vel_y) AS kinetic_energy,
       mass * (pos_x*vel_y - pos_y*vel_x) AS angular_momentum
FROM fb WHERE run_id IN (SELECT run_id FROM ex)
"""

_RETRIED = """
SELECT e.run_id, e.last_attempt_at AS previous_attempt_at,
       CASE WHEN r.run_id IS NULL THEN 'NOT_FOUND' WHEN f.final_step IS NULL THEN 'NO_STEPS'
            WHEN f.n < 3 THEN 'TOO_FEW_BODIES' WHEN len(f.broken) > 0 THEN 'REJECTED'
            ELSE 'EXPORTED' END AS outcome,
       CASE WHEN r.run_id IS NULL THEN e.status WHEN f.final_step IS NULL THEN 'PENDING'
            WHEN f.n < 3 THEN 'SUCCESS' WHEN len(f.broken) > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CASE WHEN r.run_id IS NOT NULL AND f.final_step IS NOT NULL AND f.n >= 3 THEN e.attempts + 1
            ELSE e.attempts END AS attempts
FROM export_ledger e LEFT JOIN (SELECT DISTINCT run_id FROM sim_runs) r USING (run_id)
     LEFT JOIN facts f USING (run_id)
WHERE e.status = 'FAILED'"""

RETRY_FAILED_SQL = f"""
WITH {_FACTS}
{_RETRIED}
"""

RETRY_WITH_BACKOFF_SQL = f"""
WITH {_FACTS}
{_RETRIED}
  AND e.attempts < 5 AND e.last_attempt_at IS NOT NULL
  AND date_diff('minute', e.last_attempt_at, TIMESTAMP '2027-01-01 00:00:00') >= 60
"""

EXPORT_RUNS_GUIDE_SQL = f"""
WITH {_FACTS}
SELECT f.run_id,
       CASE WHEN f.final_step IS NULL THEN 'NO_STEPS' WHEN f.n < 3 THEN 'TOO_FEW_BODIES'
            WHEN len(f.broken) > 0 THEN 'REJECTED' ELSE 'EXPORTED' END AS outcome,
       f.final_step, f.n AS final_body_count,
       CASE WHEN f.final_step IS NOT NULL AND f.n >= 3 AND len(f.broken) = 0 THEN 'SUCCESS' ELSE 'FAILED' END
         AS status,
       coalesce(f.prev_attempts, 0) + 1 AS attempts,
       CASE WHEN e.first_export_at IS NOT NULL THEN e.first_export_at
            WHEN f.final_step IS NOT NULL AND f.n >= 3 AND len(f.broken) = 0
            THEN TIMESTAMP '2027-01-01 00:00:00' END AS first_export_at
FROM facts f LEFT JOIN export_ledger e USING (run_id)
"""

EXPORT_PREDECESSORS_SQL = f"""
WITH {_FACTS},
ids AS (SELECT DISTINCT run_id FROM sim_runs),
pred AS (SELECT run_id AS closed_by, lag(run_id) OVER (ORDER BY run_id) AS run_id FROM ids),
led AS (SELECT run_id, status FROM export_ledger
        UNION ALL SELECT run_id, 'PENDING' FROM ids WHERE run_id NOT IN (SELECT run_id FROM export_ledger)),
open AS (SELECT pred.run_id, pred.closed_by FROM pred JOIN led USING (run_id) WHERE led.status <> 'SUCCESS')
SELECT o.run_id, o.closed_by, d.outcome,
       CASE d.outcome WHEN 'NO_STEPS' THEN 'PENDING' WHEN 'REJECTED' THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CASE WHEN d.outcome IN ('REJECTED', 'EXPORTED') THEN coalesce(d.prev_attempts, 0) + 1
            ELSE coalesce(d.prev_attempts, 0) END AS attempts
FROM open o JOIN dec d USING (run_id)
"""

# The fixed columns of results that also carry free text, generated ids or timings.
LEDGER_TRANSITION_STATES_SQL = f"""
WITH {_FACTS}
SELECT d.run_id,
       CASE d.outcome WHEN 'NO_STEPS' THEN 'PENDING' WHEN 'TOO_FEW_BODIES' THEN 'SUCCESS'
                      WHEN 'ALREADY_EXPORTED' THEN d.prev_status WHEN 'REJECTED' THEN 'FAILED'
                      ELSE 'SUCCESS' END AS status,
       CASE WHEN d.outcome IN ('REJECTED', 'EXPORTED') THEN coalesce(d.prev_attempts, 0) + 1
            ELSE coalesce(d.prev_attempts, 0) END AS attempts,
       CASE WHEN d.outcome = 'ALREADY_EXPORTED' THEN e.last_attempt_at
            WHEN d.outcome = 'NO_STEPS' AND e.run_id IS NULL THEN NULL
            ELSE TIMESTAMP '2027-01-01 00:00:00' END AS last_attempt_at,
       CASE WHEN d.outcome IN ('TOO_FEW_BODIES', 'EXPORTED') THEN d.n END AS final_body_count
FROM dec d LEFT JOIN export_ledger e USING (run_id)
UNION ALL
SELECT run_id, status, attempts, last_attempt_at, NULL FROM export_ledger
WHERE run_id NOT IN (SELECT run_id FROM sim_runs)
"""

EXPORT_HISTORY_ENTRIES_SQL = f"""
WITH {_EXPORTED}
SELECT run_id, TIMESTAMP '2027-01-01 00:00:00' AS attempted_at, 'SUCCESS' AS status, NULL::VARCHAR AS message,
       n AS bodies_exported
FROM ex
"""
