"""Analyses along a run: energy and momentum drift, merger history, reviewer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.functions.text import parse_started_at, same_name, trim_space
from simlake.plans import model
from simlake.operators.ordering import greatest_marked_below
from simlake.policy import DEFAULT, Policy
from simlake.sources.store import Store

def energy_drift(store: Store) -> DataFrame:
    """Per run with a recorded step: totals of kinetic energy and angular momentum over its
    distinct bodies at its first and at its last recorded step, and their relative change.

    Bodies are joined once with the two (run_id, step) keys of every run, so the body table
    is read in one pass and no key holds more than one step's bodies.
    """
    ends = store.steps.groupBy("run_id").agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"))
    keys = (ends.select("run_id", F.col("first_step").alias("step"), F.lit("first").alias("end"))
            .unionByName(ends.select("run_id", F.col("last_step").alias("step"), F.lit("last").alias("end"))))
    bodies = store.body_states.join(keys, ["run_id", "step"]).dropDuplicates(["body_id", "end"])
    totals = bodies.groupBy("run_id").agg(
        F.count_if(F.col("end") == "first").alias("first_bodies"),
        F.count_if(F.col("end") == "last").alias("last_bodies"),
        F.sum(F.when(F.col("end") == "first", physics.kinetic_energy())).alias("first_kinetic_energy"),
        F.sum(F.when(F.col("end") == "last", physics.kinetic_energy())).alias("last_kinetic_energy"),
        F.sum(F.when(F.col("end") == "first", physics.angular_momentum())).alias("first_angular_momentum"),
        F.sum(F.when(F.col("end") == "last", physics.angular_momentum())).alias("last_angular_momentum"))

    def change(first: str, last: str):
        return F.try_divide(F.col(last) - F.col(first), F.abs(F.col(first)))

    zero = F.lit(0).cast("long")
    return (ends.join(totals, "run_id", "left")
            .select("run_id", "first_step", "last_step",
                    F.coalesce("first_bodies", zero).alias("first_bodies"),
                    F.coalesce("last_bodies", zero).alias("last_bodies"),
                    "first_kinetic_energy", "last_kinetic_energy",
                    change("first_kinetic_energy", "last_kinetic_energy").alias("kinetic_energy_change"),
                    "first_angular_momentum", "last_angular_momentum",
                    change("first_angular_momentum", "last_angular_momentum").alias("angular_momentum_change")))


def merger_history(store: Store, width_bits: int = 16) -> DataFrame:
    """Per recorded step: distinct bodies, the run's previous recorded step and its count, and
    how many bodies were lost since (mergers and ejections).

    The previous step is found per run by the bucketed lookup of
    :func:`simlake.operators.ordering.greatest_marked_below`, so a run with very many steps
    is never gathered into one window group.
    """
    counts = store.body_states.groupBy("run_id", "step").agg(F.count_distinct("body_id").alias("body_count"))
    steps = greatest_marked_below(store.steps, "step", groups=["run_id"], width_bits=width_bits)
    with_prev = steps.withColumn("previous_step", F.col("below").cast("int")).drop("below")
    zero = F.lit(0).cast("long")
    cur = counts.select("run_id", "step", "body_count")
    before = counts.select("run_id", F.col("step").alias("previous_step"),
                           F.col("body_count").alias("previous_body_count"))
    out = (with_prev.join(cur, ["run_id", "step"], "left")
           .join(before, ["run_id", "previous_step"], "left")
           .withColumn("body_count", F.coalesce("body_count", zero))
           .withColumn("previous_body_count",
                       F.when(F.col("previous_step").isNotNull(), F.coalesce("previous_body_count", zero))))
    return out.select("run_id", "step", "body_count", "previous_step", "previous_body_count",
                      F.greatest(F.col("previous_body_count") - F.col("body_count"), F.lit(0))
                      .alias("bodies_lost"))


def reviewer_activity(store: Store, policy: Policy = DEFAULT) -> DataFrame:
    """Per reviewer handle (equal ignoring case, accents and surrounding white space): the
    distinct submissions, how many the catalog accepts, and the mean accepted score.

    One handle may submit a large share of all reviews; the counts aggregate partially on
    every partition, so it is never gathered into one task.
    """
    known = store.entries.select("run_id").distinct().withColumn("_known", F.lit(True))
    subs = store.inbox.join(known, "run_id", "left")
    ok = policy.score_ok(F.col("score")) & F.col("_known").isNotNull()
    grouped = subs.groupBy(same_name(trim_space(F.col("reviewer"))).alias("_handle")).agg(
        F.min(F.lower(trim_space(F.col("reviewer")))).alias("reviewer"),
        F.count("*").alias("submissions"),
        F.count_if(ok).alias("accepted"),
        F.sum(F.when(ok, F.col("score"))).alias("_sum"))
    return grouped.select(
        "reviewer", "submissions", "accepted", (F.col("submissions") - F.col("accepted")).alias("rejected"),
        model.mean_half_up(F.col("_sum"), F.col("accepted"), 4).alias("mean_score"))


def body_lifetimes(store: Store) -> DataFrame:
    """Per run and body name (equal ignoring case, accents and trailing spaces): the first and
    last recorded step at which a body of that name appears, and at how many steps.

    A name's rows are one per step it appears in, so groups stay bounded by a run's steps, and
    the aggregation combines partially before the shuffle.
    """
    bodies = store.bodies
    return (bodies.groupBy("run_id", same_name("name").alias("_same"))
            .agg(F.min("name").alias("name"), F.min("step").alias("first_step"),
                 F.max("step").alias("last_step"), F.count_distinct("step").alias("steps_seen"))
            .drop("_same"))


def run_timeline(store: Store) -> DataFrame:
    """Per run: the parsed start, when its header arrived and how many seconds later, its last
    export attempt and status, and when the catalog imported it (null when not cataloged)."""
    runs = store.runs.select("run_id", parse_started_at("started_at").alias("started_at"), "received_at")
    ledger = store.ledger.select("run_id", F.col("status").alias("export_status"), "last_attempt_at")
    entries = store.entries.select("run_id", "imported_at")
    return (runs.join(ledger, "run_id", "left").join(entries, "run_id", "left")
            .select("run_id", "started_at", "received_at",
                    F.timestamp_diff("SECOND", F.col("started_at"), F.col("received_at")).alias("arrival_delay_s"),
                    "export_status", "last_attempt_at", "imported_at"))


# Reference SQL (DuckDB) over the delivered tables. -----------------------------------------
ENERGY_DRIFT_SQL = """
WITH e AS (SELECT run_id, min(step) AS first_step, max(step) AS last_step FROM sim_steps GROUP BY run_id),
b AS (SELECT DISTINCT * FROM body_states),
f AS (SELECT e.run_id, count(*) AS n, sum(0.5 * mass * (vel_x*vel_x + vel_y*vel_y)) AS ke,
             sum(mass * (pos_x*vel_y - pos_y*vel_x)) AS am
      FROM b JOIN e ON b.run_id = e.run_id AND b.step = e.first_step GROUP BY e.run_id),
l AS (SELECT e.run_id, count(*) AS n, sum(0.5 * mass * (vel_x*vel_x + vel_y*vel_y)) AS ke,
             sum(mass * (pos_x*vel_y - pos_y*vel_x)) AS am
      FROM b JOIN e ON b.run_id = e.run_id AND b.step = e.last_step GROUP BY e.run_id)
SELECT e.run_id, e.first_step, e.last_step, coalesce(f.n, 0) AS first_bodies, coalesce(l.n, 0) AS last_bodies,
       f.ke AS first_kinetic_energy, l.ke AS last_kinetic_energy,
       CASE WHEN abs(f.ke) <> 0 THEN (l.ke - f.ke) / abs(f.ke) END AS kinetic_energy_change,
       f.am AS first_angular_momentum, l.am AS last_angular_momentum,
       CASE WHEN abs(f.am) <> 0 THEN (l.am - f.am) / abs(f.am) END AS angular_momentum_change
FROM e LEFT JOIN f USING (run_id) LEFT JOIN l USING (run_id)
"""

MERGER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT run_id, step FROM sim_steps),
c AS (SELECT run_id, step, count(DISTINCT body_id) AS n FROM body_states GROUP BY run_id, step),
p AS (SELECT run_id, step, lag(step) OVER (PARTITION BY run_id ORDER BY step) AS previous_step FROM s)
SELECT p.run_id, p.step, coalesce(c.n, 0) AS body_count, p.previous_step,
       CASE WHEN p.previous_step IS NOT NULL THEN coalesce(c2.n, 0) END AS previous_body_count,
       greatest(CASE WHEN p.previous_step IS NOT NULL THEN coalesce(c2.n, 0) END - coalesce(c.n, 0), 0)
         AS bodies_lost
FROM p LEFT JOIN c USING (run_id, step)
     LEFT JOIN c c2 ON c2.run_id = p.run_id AND c2.step = p.previous_step
"""

REVIEWER_ACTIVITY_SQL = """
WITH i AS (SELECT DISTINCT * FROM review_inbox),
k AS (SELECT i.*, score BETWEEN 1 AND 5 AND run_id IN (SELECT run_id FROM catalog_entries) AS ok,
             replace(strip_accents(lower(trim(reviewer, ' \t\n\r'))), 'ß', 'ss') AS handle FROM i)
SELECT min(lower(trim(reviewer, ' \t\n\r'))) AS reviewer, count(*) AS submissions,
       count(*) FILTER (WHERE ok) AS accepted, count(*) - count(*) FILTER (WHERE ok) AS rejected,
       CAST(CAST((20000 * sum(score) FILTER (WHERE ok) + count(*) FILTER (WHERE ok)) //
                 (2 * count(*) FILTER (WHERE ok)) AS DECIMAL(18,0)) / 10000 AS DECIMAL(14,4)) AS mean_score
FROM k GROUP BY handle
"""

BODY_LIFETIMES_SQL = """
WITH b AS (SELECT DISTINCT * FROM body_states)
SELECT run_id, min(name) AS name, min(step) AS first_step, max(step) AS last_step,
       count(DISTINCT step) AS steps_seen
FROM b GROUP BY run_id, replace(strip_accents(lower(rtrim(name))), 'ß', 'ss')
"""

RUN_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sim_runs),
p AS (SELECT run_id, received_at,
             CASE WHEN regexp_matches(trim(started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
                  THEN try_strptime(replace(trim(started_at, ' \t\n\r'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_matches(trim(started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}$')
                  THEN try_strptime(trim(started_at, ' \t\n\r'), '%Y-%m-%d') END AS started_at
      FROM r)
SELECT p.run_id, p.started_at, p.received_at, date_diff('second', p.started_at, p.received_at) AS arrival_delay_s,
       e.status AS export_status, e.last_attempt_at, c.imported_at
FROM p LEFT JOIN export_ledger e USING (run_id) LEFT JOIN (SELECT DISTINCT run_id, imported_at FROM catalog_entries) c
     USING (run_id)
"""
