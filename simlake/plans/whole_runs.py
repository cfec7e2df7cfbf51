"""Jobs on whole runs: a run's header, steps and bodies are taken in or archived together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.functions.text import code_points, parse_started_at
from simlake.plans import model
from simlake.plans.ingest import RUN_RANGE_WIDTH, append_new, as_stored, refuse_broken, run_range
from simlake.policy import SUCCESS
from simlake.session import DEFAULT_NOW
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse, batch_name, content_mark

RAW = {"sim_runs": schemas.SIM_RUNS, "sim_steps": schemas.SIM_STEPS, "body_states": schemas.BODY_STATES}


def _any_broken(good: Column, name: str) -> Column:
    return F.bool_or(~F.coalesce(good, F.lit(False))).alias(name)


def run_verdicts(runs: DataFrame, steps: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per run id of the three tables: ``accepted``, the rules that any of its rows breaks
    (``broken``) and its numbers of distinct steps and bodies.

    Every table is reduced to one row per run or step before it meets another, so a run of any
    size passes in small parts.
    """
    header = runs.groupBy("run_id").agg(
        F.lit(True).alias("_header"),
        _any_broken(parse_started_at("started_at").isNotNull(), "started_at"),
        _any_broken(F.col("initial_bodies") > 0, "initial_bodies"),
        _any_broken(F.col("planned_steps") > 0, "planned_steps"),
        _any_broken(F.col("duration_s") > 0, "duration"))
    recorded = steps.distinct()
    per_run = recorded.groupBy("run_id").agg(
        F.count("*").alias("step_count"), _any_broken(F.col("step") >= 0, "step_nonnegative"))
    finite = reduce(lambda a, b: a & b, (physics.finite(c) for c in ("pos_x", "pos_y", "vel_x", "vel_y")))
    per_step = bodies.groupBy("run_id", "step").agg(
        F.count_distinct("body_id").alias("_bodies"),
        _any_broken(code_points("name").between(1, 100), "name_length"),
        _any_broken(F.col("mass") > 0, "mass_positive"),
        _any_broken(F.col("density") > 0, "density_positive"),
        _any_broken(finite, "finite_values"))
    held = per_step.join(recorded.withColumn("_step", F.lit(True)), ["run_id", "step"], "left").groupBy("run_id").agg(
        F.sum("_bodies").alias("body_count"), _any_broken(F.col("_step"), "step_known"),
        *[F.bool_or(c).alias(c) for c in ("name_length", "mass_positive", "density_positive", "finite_values")])
    rows = header.join(per_run, "run_id", "full").join(held, "run_id", "full")
    rules = ["started_at", "initial_bodies", "planned_steps", "duration", "step_nonnegative", "step_known",
             "name_length", "mass_positive", "density_positive", "finite_values"]
    named = F.array(F.when(F.col("_header").isNull(), F.lit("run_known")), *[F.when(F.col(r), F.lit(r)) for r in rules])
    zero = F.lit(0).cast("long")
    return (rows.withColumn("broken", F.filter(named, lambda x: x.isNotNull()))
            .select("run_id", (F.size("broken") == 0).alias("accepted"), "broken",
                    F.coalesce("step_count", zero).alias("step_count"),
                    F.coalesce("body_count", zero).alias("body_count")))


def ingest_whole_runs(store: Store, warehouse: Warehouse, strict: bool = False) -> dict[str, str]:
    """Take in each delivered run with all its steps and bodies, or nothing of it.

    The rows of accepted runs are appended to the stores, all rows of the others to
    ``rejected_<table>`` with the rules that their run breaks, in one commit together with
    ``run_verdicts``.  With ``strict`` any broken rule makes the job fail with
    :class:`simlake.plans.ingest.BrokenRules`, which names the rules, and nothing is stored.  Rows
    that are stored or rejected already are not added again.
    """
    delivered = {name: store.table(name) for name in RAW}
    batch_id = batch_name("ingest_whole_runs", root=store.root,
                          rows=[content_mark(df, df.columns) for df in delivered.values()])
    done = warehouse.batch(batch_id)
    if done is not None:
        return done
    batch = warehouse.begin(batch_id, "ingest_whole_runs")
    verdicts = batch.stage("run_verdicts", run_verdicts(*delivered.values()), compact=True)
    if strict:
        refuse_broken(verdicts, "broken")
    accepted = verdicts.where("accepted").select("run_id")
    refused = verdicts.where("not accepted").select("run_id", "broken")
    for name, df in delivered.items():
        rows = df.dropDuplicates(schemas.KEYS[name])
        good = rows.join(accepted, "run_id", "left_semi")
        if name == "sim_runs":
            good = good.withColumn("started_at", parse_started_at("started_at"))
        append_new(batch, name, good)
        bad = rows.join(refused, "run_id")
        held = warehouse.read(f"rejected_{name}", bad.schema)
        if held is not None:
            bad = bad.join(held.select(*schemas.KEYS[name]), schemas.KEYS[name], "left_anti")
        batch.stage(f"rejected_{name}", bad, compact=True, append=True)
    return batch.commit()


# Archive ---------------------------------------------------------------------------------
def archived_counts(store: Store, due: DataFrame) -> DataFrame:
    """Per run of ``due`` (run_id, received_at): its numbers of distinct steps and bodies."""
    steps = store.steps.join(due, "run_id", "left_semi").groupBy("run_id").agg(F.count("*").alias("step_count"))
    bodies = store.body_states.join(due, "run_id", "left_semi").groupBy("run_id").agg(
        F.count_distinct("body_id").alias("body_count"))
    zero = F.lit(0).cast("long")
    return due.join(steps, "run_id", "left").join(bodies, "run_id", "left").select(
        "run_id", "received_at", F.coalesce("step_count", zero).alias("step_count"),
        F.coalesce("body_count", zero).alias("body_count"))


def archive_runs(store: Store, warehouse: Warehouse, now: dt.datetime = DEFAULT_NOW, days: int = 14) -> list[str]:
    """Move runs received over ``days`` days before ``now`` and exported since to the archive.

    Header, steps and bodies move together; archive and remaining raw tables are published by one
    commit, so a stopped job changes nothing.  The archive lies in run-range directories, see
    :func:`archived`.  A rerun archives nothing twice.  Returns the paths of the reports of this
    ``now`` and ``days``: one row per archived run.
    """
    store = store.with_warehouse(warehouse)
    name = batch_name("archive_runs", now, days=days)
    exported = store.ledger.where(F.col("status") == SUCCESS).select("run_id")
    due = store.runs.where(F.col("received_at") < model.now_lit(now - dt.timedelta(days=days))).join(
        exported, "run_id", "left_semi").select("run_id", "received_at")
    earlier = warehouse.batches(name + "-")
    if not earlier or not due.isEmpty():
        batch = warehouse.begin(f"{name}-{len(earlier):04d}", "archive_runs")
        due = batch.stage("_due", due, publish=False)
        batch.stage("archive_report", archived_counts(store, due))
        for table, schema in RAW.items():
            rows = store.table(table)
            moved = rows.join(due, "run_id", "left_semi").dropDuplicates(schemas.KEYS[table])
            moved = moved.withColumn("run_range", run_range(RUN_RANGE_WIDTH))
            held = archived(warehouse, table)
            if held is not None:
                moved = moved.join(held.select(*schemas.KEYS[table]), schemas.KEYS[table], "left_anti")
            batch.stage(f"archive_{table}", moved, append=True, compact=True, partition_by=["run_range"])
            stored, rest, partition_by = as_stored(warehouse, table, rows.join(due, "run_id", "left_anti"))
            batch.stage(stored, rest, compact=True, partition_by=partition_by)
        batch.commit()
    return [tables["archive_report"] for tables in warehouse.batches(name + "-")]


def archived(warehouse: Warehouse, table: str, run_ids: list[int] | None = None) -> DataFrame | None:
    """The archived rows of a raw table; with ``run_ids`` only the directories of these runs are read."""
    rows = warehouse.read(f"archive_{table}", schemas._struct(*((f.name, f.dataType) for f in RAW[table]),
                                                              ("run_range", schemas.L)))
    if rows is None or run_ids is None:
        return None if rows is None else rows.drop("run_range")
    ranges = sorted({run // RUN_RANGE_WIDTH * RUN_RANGE_WIDTH for run in run_ids})
    return rows.where(F.col("run_range").isin(ranges) & F.col("run_id").isin(list(run_ids))).drop("run_range")


PARSED_START = """CASE WHEN regexp_matches(trim(started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
     THEN try_strptime(replace(trim(started_at, ' \t\n\r'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
     WHEN regexp_matches(trim(started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}$')
     THEN try_strptime(trim(started_at, ' \t\n\r'), '%Y-%m-%d') END"""

INGEST_WHOLE_RUNS_SQL = f"""
WITH ids AS (SELECT run_id FROM sim_runs UNION SELECT run_id FROM sim_steps UNION SELECT run_id FROM body_states),
r AS (SELECT run_id, bool_or({PARSED_START} IS NULL) AS r1, bool_or(NOT coalesce(initial_bodies > 0, false)) AS r2,
             bool_or(NOT coalesce(planned_steps > 0, false)) AS r3, bool_or(NOT coalesce(duration_s > 0, false)) AS r4
      FROM sim_runs GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT step) AS n, bool_or(NOT coalesce(step >= 0, false)) AS s1 FROM sim_steps GROUP BY run_id),
b AS (SELECT run_id, count(DISTINCT body_id) AS n, bool_or((run_id, step) NOT IN (SELECT (run_id, step) FROM sim_steps)) AS b1,
             bool_or(NOT coalesce(length(name) BETWEEN 1 AND 100, false)) AS b2, bool_or(NOT coalesce(mass > 0, false)) AS b3,
             bool_or(NOT coalesce(density > 0, false)) AS b4,
             bool_or(NOT coalesce(isfinite(pos_x) AND isfinite(pos_y) AND isfinite(vel_x) AND isfinite(vel_y), false)) AS b5
      FROM body_states GROUP BY run_id),
k AS (SELECT ids.run_id, coalesce(s.n, 0) AS step_count, coalesce(b.n, 0) AS body_count,
             list_filter([CASE WHEN r.run_id IS NULL THEN 'run_known' END, CASE WHEN r1 THEN 'started_at' END,
                          CASE WHEN r2 THEN 'initial_bodies' END, CASE WHEN r3 THEN 'planned_steps' END,
                          CASE WHEN r4 THEN 'duration' END, CASE WHEN s1 THEN 'step_nonnegative' END,
                          CASE WHEN b1 THEN 'step_known' END, CASE WHEN b2 THEN 'name_length' END,
                          CASE WHEN b3 THEN 'mass_positive' END, CASE WHEN b4 THEN 'density_positive' END,
                          CASE WHEN b5 THEN 'finite_values' END], lambda x: x IS NOT NULL) AS broken
      FROM ids LEFT JOIN r USING (run_id) LEFT JOIN s USING (run_id) LEFT JOIN b USING (run_id))
SELECT run_id, len(broken) = 0 AS accepted, broken, step_count, body_count FROM k
"""

ARCHIVE_RUNS_SQL = """
SELECT r.run_id, r.received_at, (SELECT count(DISTINCT step) FROM sim_steps s WHERE s.run_id = r.run_id) AS step_count,
       (SELECT count(DISTINCT body_id) FROM body_states b WHERE b.run_id = r.run_id) AS body_count
FROM (SELECT DISTINCT run_id, received_at FROM sim_runs) r JOIN export_ledger e USING (run_id)
WHERE e.status = 'SUCCESS' AND r.received_at < TIMESTAMP '2026-12-18 00:00:00'
"""
