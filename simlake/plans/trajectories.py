"""Snapshot, trajectory and final-state queries over the raw store.

All take an optional ``run_ids`` (list or DataFrame; default every run).  Counts of bodies
are counts of distinct body ids, so re-delivered copies never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.functions.text import same_name
from simlake.plans import model
from simlake.plans.model import RunIds
from simlake.sources.store import Store, one_copy

BODY_COLS = ["body_id", "run_id", "step", "name", "mass", "pos_x", "pos_y", "vel_x", "vel_y", "density"]
HEADER_COLS = ["run_id", "started_at", "initial_bodies", "planned_steps", "duration_s"]


def _counts_per_step(body_states: DataFrame) -> DataFrame:
    return body_states.groupBy("run_id", "step").agg(F.count_distinct("body_id").alias("body_count"))


def _step_stats(steps: DataFrame) -> DataFrame:
    return steps.groupBy("run_id").agg(
        F.count_distinct("step").alias("step_count"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"))


def step_body_counts(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Each recorded step of runs with a header: start text and its number of distinct bodies."""
    runs = model.restrict(store.runs, run_ids).select("run_id", "started_at")
    steps = model.restrict(store.steps, run_ids).join(runs, "run_id", "inner")
    counts = _counts_per_step(store.bodies_of(run_ids))
    return (steps.join(counts, ["run_id", "step"], "left")
            .select("run_id", "step", "started_at",
                    F.coalesce("body_count", F.lit(0).cast("long")).alias("body_count"))
            .orderBy("run_id", "step"))


def bodies_at_step(store: Store, run_ids: RunIds = None, step: int = 0) -> DataFrame:
    """Every body of the chosen runs at one step, with distance and speed; by run, then name."""
    bodies = store.bodies_of(run_ids).filter(F.col("step") == step)
    return (one_copy(bodies)
            .select(*BODY_COLS, physics.distance().alias("distance"), physics.speed().alias("speed"))
            .orderBy("run_id", "name", "body_id"))


def run_history(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Every body state recorded at a known step of the chosen runs; by run, step, name."""
    steps = model.restrict(store.steps, run_ids)
    bodies = store.bodies_of(run_ids).join(steps, ["run_id", "step"], "left_semi")
    return (one_copy(bodies)
            .select("run_id", "step", "body_id", "name", "mass", "pos_x", "pos_y", "vel_x", "vel_y", "density")
            .orderBy("run_id", "step", "name", "body_id"))


def step_counts(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Recorded steps per run, 0 for a run without steps."""
    runs = model.restrict(store.runs, run_ids).select("run_id", "started_at")
    stats = _step_stats(model.restrict(store.steps, run_ids)).select("run_id", "step_count")
    return (runs.join(stats, "run_id", "left")
            .select("run_id", "started_at",
                    F.coalesce("step_count", F.lit(0).cast("long")).alias("step_count")))


def final_body_counts(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Last step and its body count for every run with a header and a step."""
    runs = model.restrict(store.runs, run_ids).select("run_id", "started_at")
    counts = model.final_counts(store.steps, store.bodies_of(run_ids), run_ids)
    return runs.join(counts, "run_id", "inner").select(
        "run_id", "started_at", "last_step", F.col("final_body_count").alias("body_count"))


def final_state(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Bodies of each run at its last recorded step, with distance and speed; by run, name."""
    bodies = model.final_bodies(store.steps, store.bodies_of(run_ids), run_ids)
    return (bodies.select(*BODY_COLS, physics.distance().alias("distance"), physics.speed().alias("speed"))
            .orderBy("run_id", "name", "body_id"))


def run_overview(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Header, distinct step count, first and last step of each run."""
    runs = model.restrict(store.runs, run_ids).select(*HEADER_COLS)
    stats = _step_stats(model.restrict(store.steps, run_ids))
    return (runs.join(stats, "run_id", "left")
            .select(*HEADER_COLS, F.coalesce("step_count", F.lit(0).cast("long")).alias("step_count"),
                    "first_step", "last_step"))


def body_trajectory(store: Store, run_ids: RunIds = None, name: str = "Star-a") -> DataFrame:
    """Position and distance of a named body at every step; names compare ignoring case,
    accents and trailing spaces."""
    bodies = store.bodies_of(run_ids).filter(same_name("name") == F.lit(name))
    return (one_copy(bodies)
            .select("run_id", "step", "body_id", "name", "pos_x", "pos_y", physics.distance().alias("distance"))
            .orderBy("run_id", "step", "body_id"))


def bodies_enriched(store: Store, run_ids: RunIds = None) -> DataFrame:
    """Every body state at a known step of a run with a header, with the run's start text,
    distance and speed.

    The start text is attached to the steps, so bodies are joined once, on run and step, and no
    task gets all bodies of a large run."""
    runs = model.restrict(store.runs, run_ids).select("run_id", "started_at")
    steps = model.restrict(store.steps, run_ids).join(runs, "run_id")
    return one_copy(store.bodies_of(run_ids).join(steps, ["run_id", "step"])).select(
        "body_id", "run_id", "started_at", "step", "name", "mass", "pos_x", "pos_y", "vel_x", "vel_y",
        "density", physics.distance().alias("distance"), physics.speed().alias("speed"))


def run_statistics(store: Store) -> DataFrame:
    """For all runs: header, distinct step count (0 when none) and last step (null when none)."""
    return run_overview(store).drop("first_step")


def run_census(store: Store) -> DataFrame:
    """For all runs: step count and final body count, both 0 for a run without steps."""
    runs = store.runs.select("run_id")
    stats = _step_stats(store.steps).select("run_id", "step_count")
    counts = model.final_counts(store.steps, store.body_states).select("run_id", "final_body_count")
    return (runs.join(stats, "run_id", "left").join(counts, "run_id", "left")
            .select("run_id", F.coalesce("step_count", F.lit(0).cast("long")).alias("step_count"),
                    F.coalesce("final_body_count", F.lit(0).cast("long")).alias("final_body_count"))
            .orderBy("run_id"))


def _surviving(store: Store, min_bodies: int, run_ids: RunIds = None) -> DataFrame:
    """Final bodies of runs with a header and at least ``min_bodies`` final bodies."""
    runs = model.restrict(store.runs, run_ids).select("run_id")
    bodies = model.final_bodies(store.steps, store.bodies_of(run_ids), run_ids).join(runs, "run_id", "left_semi")
    # Counts combine partially per partition and come back as one row per run, so even a
    # run with a very large last step is never gathered into one task.
    big = (bodies.groupBy("run_id").agg(F.count("*").alias("_n"))
           .filter(F.col("_n") >= min_bodies).select("run_id"))
    return bodies.join(big, "run_id", "left_semi")


def final_state_energy(store: Store, run_ids: RunIds = None, min_bodies: int = 3) -> DataFrame:
    """Final state of each run with at least three survivors, with distance, speed, kinetic
    energy and angular momentum of every body."""
    bodies = _surviving(store, min_bodies, run_ids)
    return bodies.select(
        "run_id", "step", "body_id", "name", "mass", "pos_x", "pos_y", "vel_x", "vel_y",
        physics.distance().alias("distance"), physics.speed().alias("speed"),
        physics.kinetic_energy().alias("kinetic_energy"),
        physics.angular_momentum().alias("angular_momentum"))


def final_energy_totals(store: Store, run_ids: RunIds = None, min_bodies: int = 3) -> DataFrame:
    """Per run with at least three survivors: count, total mass, kinetic energy and angular
    momentum of its final bodies."""
    runs = model.restrict(store.runs, run_ids).select("run_id")
    bodies = model.final_bodies(store.steps, store.bodies_of(run_ids), run_ids).join(runs, "run_id", "left_semi")
    return (bodies.groupBy("run_id")
            .agg(F.count("*").alias("body_count"),
                 F.sum("mass").alias("total_mass"),
                 F.sum(physics.kinetic_energy()).alias("total_kinetic_energy"),
                 F.sum(physics.angular_momentum()).alias("total_angular_momentum"))
            .filter(F.col("body_count") >= min_bodies))


# Reference SQL (DuckDB) over the delivered tables, for the default parameters. ------------
_BODIES = "b AS (SELECT DISTINCT * FROM body_states)"
_LAST = "l AS (SELECT run_id, max(step) AS step FROM sim_steps GROUP BY run_id)"
_RUNS = "r AS (SELECT DISTINCT * FROM sim_runs)"
_FINAL = "f AS (SELECT b.* FROM b JOIN l USING (run_id, step))"

STEP_BODY_COUNTS_SQL = f"""
WITH {_BODIES}, {_RUNS}, s AS (SELECT DISTINCT * FROM sim_steps)
SELECT s.run_id, s.step, r.started_at,
       (SELECT count(DISTINCT b.body_id) FROM b WHERE b.run_id = s.run_id AND b.step = s.step) AS body_count
FROM s JOIN r USING (run_id) ORDER BY s.run_id, s.step
"""

BODIES_AT_STEP_SQL = f"""
WITH {_BODIES}
SELECT *, sqrt(pos_x*pos_x + pos_y*pos_y) AS distance, sqrt(vel_x*vel_x + vel_y*vel_y) AS speed
FROM b WHERE step = 0 ORDER BY run_id, name, body_id
"""

RUN_HISTORY_SQL = f"""
WITH {_BODIES}
SELECT run_id, step, body_id, name, mass, pos_x, pos_y, vel_x, vel_y, density
FROM b WHERE (run_id, step) IN (SELECT (run_id, step) FROM sim_steps)
ORDER BY run_id, step, name, body_id
"""

STEP_COUNTS_SQL = f"""
WITH {_RUNS}
SELECT r.run_id, r.started_at,
       (SELECT count(DISTINCT s.step) FROM sim_steps s WHERE s.run_id = r.run_id) AS step_count
FROM r
"""

FINAL_BODY_COUNTS_SQL = f"""
WITH {_BODIES}, {_LAST}, {_RUNS}
SELECT r.run_id, r.started_at, l.step AS last_step,
       (SELECT count(DISTINCT b.body_id) FROM b WHERE b.run_id = l.run_id AND b.step = l.step) AS body_count
FROM r JOIN l USING (run_id)
"""

FINAL_STATE_SQL = f"""
WITH {_BODIES}, {_LAST}, {_FINAL}
SELECT *, sqrt(pos_x*pos_x + pos_y*pos_y) AS distance, sqrt(vel_x*vel_x + vel_y*vel_y) AS speed
FROM f ORDER BY run_id, name, body_id
"""

RUN_OVERVIEW_SQL = f"""
WITH {_RUNS}, st AS (SELECT run_id, count(DISTINCT step) AS n, min(step) AS lo, max(step) AS hi
                     FROM sim_steps GROUP BY run_id)
SELECT r.run_id, r.started_at, r.initial_bodies, r.planned_steps, r.duration_s,
       coalesce(st.n, 0) AS step_count, st.lo AS first_step, st.hi AS last_step
FROM r LEFT JOIN st USING (run_id)
"""

BODY_TRAJECTORY_SQL = f"""
WITH {_BODIES}
SELECT run_id, step, body_id, name, pos_x, pos_y, sqrt(pos_x*pos_x + pos_y*pos_y) AS distance
FROM b WHERE replace(strip_accents(lower(rtrim(name))), 'ß', 'ss') = replace(strip_accents(lower('Star-a')), 'ß', 'ss')
ORDER BY run_id, step, body_id
"""

BODIES_ENRICHED_SQL = f"""
WITH {_BODIES}, {_RUNS}
SELECT b.body_id, b.run_id, r.started_at, b.step, b.name, b.mass, b.pos_x, b.pos_y, b.vel_x, b.vel_y,
       b.density, sqrt(b.pos_x*b.pos_x + b.pos_y*b.pos_y) AS distance,
       sqrt(b.vel_x*b.vel_x + b.vel_y*b.vel_y) AS speed
FROM b JOIN r USING (run_id)
WHERE (b.run_id, b.step) IN (SELECT (run_id, step) FROM sim_steps)
"""

RUN_STATISTICS_SQL = f"""
WITH {_RUNS}, st AS (SELECT run_id, count(DISTINCT step) AS n, max(step) AS hi FROM sim_steps GROUP BY run_id)
SELECT r.run_id, r.started_at, r.initial_bodies, r.planned_steps, r.duration_s,
       coalesce(st.n, 0) AS step_count, st.hi AS last_step
FROM r LEFT JOIN st USING (run_id)
"""

RUN_CENSUS_SQL = f"""
WITH {_BODIES}, {_LAST}, {_RUNS}, {_FINAL}
SELECT r.run_id,
       (SELECT count(DISTINCT s.step) FROM sim_steps s WHERE s.run_id = r.run_id) AS step_count,
       (SELECT count(DISTINCT f.body_id) FROM f WHERE f.run_id = r.run_id) AS final_body_count
FROM r ORDER BY r.run_id
"""

FINAL_STATE_ENERGY_SQL = f"""
WITH {_BODIES}, {_LAST}, {_RUNS}, {_FINAL},
     big AS (SELECT run_id FROM f WHERE run_id IN (SELECT run_id FROM r) GROUP BY run_id HAVING count(*) >= 3)
SELECT run_id, step, body_id, name, mass, pos_x, pos_y, vel_x, vel_y,
       sqrt(pos_x*pos_x + pos_y*pos_y) AS distance, sqrt(vel_x*vel_x + vel_y*vel_y) AS speed,
       0.5 * mass * (vel_x*vel_x + vel_y*vel_y) AS kinetic_energy,
       mass * (pos_x*vel_y - pos_y*vel_x) AS angular_momentum
FROM f WHERE run_id IN (SELECT run_id FROM big)
"""

FINAL_ENERGY_TOTALS_SQL = f"""
WITH {_BODIES}, {_LAST}, {_RUNS}, {_FINAL}
SELECT run_id, count(*) AS body_count, sum(mass) AS total_mass,
       sum(0.5 * mass * (vel_x*vel_x + vel_y*vel_y)) AS total_kinetic_energy,
       sum(mass * (pos_x*vel_y - pos_y*vel_x)) AS total_angular_momentum
FROM f WHERE run_id IN (SELECT run_id FROM r)
GROUP BY run_id HAVING count(*) >= 3
"""
