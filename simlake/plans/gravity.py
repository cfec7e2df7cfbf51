"""Pairs of bodies: close encounters, total energy and final orbits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from simlake.functions import physics
from simlake.plans import model
from simlake.sources.store import Store

# Gravitational constant in m³/(kg·s²).
G = 6.674e-11
# Bodies of one step that a task compares with each other or with as many others.
BLOCK = 512


def _finite(*names: str) -> Column:
    """Whether none of the columns is null, NaN or infinite."""
    out = F.lit(True)
    for name in names:
        out = out & F.coalesce(physics.finite(name), F.lit(False))
    return out


def close_encounters(store: Store, max_distance: float = 5e9) -> DataFrame:
    """Every pair of bodies of one run and step at most ``max_distance`` metres apart.

    ``body_1`` has the lower id.  ``bound`` says whether their speed relative to each other is too
    low to part for good.  Bodies without a finite position form no pair; without a finite
    velocity a pair has no ``relative_speed`` and is not bound.

    The plane is cut into square cells of four times the distance.  A body is looked up in its own
    cell, and also in the neighbouring ones that it is close enough to, at most four in all, so
    the work follows the number of close pairs, not the square of a step's bodies.  Cell borders
    are computed by operations that keep the order of positions, so rounding loses no pair.
    """
    if not max_distance >= 0:
        raise ValueError("max_distance must be 0 or more")
    cell = 4 * max_distance or 1.0
    reach = F.lit(max_distance * (1 + 2.0 ** -40))

    def cell_of(position: Column) -> Column:
        return F.floor(position / cell)

    def touched(name: str) -> Column:
        return F.array_distinct(F.array(cell_of(F.col(name) - reach), cell_of(F.col(name) + reach)))
    keys = ["run_id", "step", "cell_x", "cell_y"]
    # Dealt by cell before the copies of a body are dropped, so that the join needs no second shuffle here.
    bodies = (store.body_states.where(_finite("pos_x", "pos_y"))
              .select("run_id", "step", "body_id", "name", "mass", "pos_x", "pos_y", "vel_x", "vel_y",
                      cell_of(F.col("pos_x")).alias("cell_x"), cell_of(F.col("pos_y")).alias("cell_y"))
              .repartition(*keys).dropDuplicates([*keys, "body_id", "name"]))
    seekers = (bodies.drop("cell_x", "cell_y").withColumn("cell_x", F.explode(touched("pos_x")))
               .withColumn("cell_y", F.explode(touched("pos_y"))))
    a, b = seekers.alias("a"), bodies.alias("b")
    dx, dy = F.col("a.pos_x") - F.col("b.pos_x"), F.col("a.pos_y") - F.col("b.pos_y")
    du, dv = F.col("a.vel_x") - F.col("b.vel_x"), F.col("a.vel_y") - F.col("b.vel_y")
    same_cell = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    near = F.sqrt(dx * dx + dy * dy) <= max_distance
    pairs = a.join(b, [*same_cell, F.col("a.body_id") < F.col("b.body_id"), near])
    fast = _finite("a.vel_x", "a.vel_y", "b.vel_x", "b.vel_y")
    return pairs.select(
        "a.run_id", "a.step", F.col("a.body_id").alias("body_1"), F.col("b.body_id").alias("body_2"),
        F.col("a.name").alias("name_1"), F.col("b.name").alias("name_2"),
        F.sqrt(dx * dx + dy * dy).alias("distance"), F.when(fast, F.sqrt(du * du + dv * dv)).alias("relative_speed"),
        (F.col("a.mass") + F.col("b.mass")).alias("_mass"),
    ).withColumn("bound", F.coalesce(
        F.col("relative_speed") * F.col("relative_speed") * F.col("distance") < F.lit(2 * G) * F.col("_mass"),
        F.lit(False))).drop("_mass")


@F.arrow_udf(DoubleType())
def _potential(tiles: pa.Array, same_block: pa.Array) -> pa.Array:
    """Potential energy between the bodies of two blocks (the ``second`` ones and the others), or inside one."""
    ends, rows = tiles.offsets.to_numpy(), tiles.values
    second, mass, x, y = (rows.field(name).to_numpy(zero_copy_only=False) for name in ("second", "mass", "x", "y"))
    out = []
    for start, end, same in zip(ends[:-1], ends[1:], same_block.to_pylist()):
        m, px, py, side = mass[start:end], x[start:end], y[start:end], second[start:end]
        one, other = (slice(None), slice(None)) if same else (~side, side)
        distance = np.hypot(px[one][:, None] - px[other], py[one][:, None] - py[other])
        # Bodies at the same place, and a body with itself, add nothing.
        parts = np.divide(m[other], distance, out=np.zeros_like(distance), where=distance > 0)
        total = float(m[one] @ parts.sum(axis=1))
        out.append(-G * (total / 2 if same else total))
    return pa.array(out, pa.float64())


def energy_balance(store: Store, block: int = BLOCK) -> DataFrame:
    """Kinetic, potential and total energy of every run and step of the body table.

    Bodies without a positive mass or a finite position and velocity are left out and counted in
    ``excluded_count``.  The potential energy runs over all pairs of a step's bodies.  They are
    dealt into blocks of about ``block`` bodies, and each pair of blocks is summed on its own, so a
    step of any size is spread over many tasks.  Only differences of positions enter, so the
    place of the origin doesn't matter.
    """
    good = F.coalesce(F.col("mass") > 0, F.lit(False)) & _finite("mass", "pos_x", "pos_y", "vel_x", "vel_y")
    bodies = (store.body_states.select("run_id", "step", "body_id", "mass", "pos_x", "pos_y", "vel_x", "vel_y")
              .dropDuplicates(["body_id"]).withColumn("_good", good))
    steps = bodies.groupBy("run_id", "step").agg(
        F.count_if("_good").alias("body_count"), F.count_if(~F.col("_good")).alias("excluded_count"),
        F.sum(F.when(F.col("_good"), physics.kinetic_energy())).alias("kinetic_energy"))
    blocks = steps.where("body_count > 1").select(
        "run_id", "step", F.ceil(F.col("body_count") / block).cast("int").alias("blocks"))
    dealt = bodies.where("_good").join(blocks, ["run_id", "step"]).withColumn(
        "own", F.pmod(F.xxhash64("body_id"), F.col("blocks")).cast("int"))
    tiles = (dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("run_id", "step", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"))
             .agg(F.collect_list(F.struct((F.col("own") > F.col("partner")).alias("second"), "mass",
                                          F.col("pos_x").alias("x"), F.col("pos_y").alias("y"))).alias("tile")))
    potential = tiles.select("run_id", "step", _potential("tile", F.col("low") == F.col("high")).alias("part")).groupBy("run_id", "step").agg(
        F.sum("part").alias("potential_energy"))
    zero = F.lit(0.0)
    kinetic, pairs = F.coalesce("kinetic_energy", zero), F.coalesce("potential_energy", zero)
    return steps.join(potential, ["run_id", "step"], "left").select(
        "run_id", "step", "body_count", "excluded_count", kinetic.alias("kinetic_energy"),
        pairs.alias("potential_energy"), (kinetic + pairs).alias("total_energy"))


def final_orbits(store: Store, run_ids: model.RunIds = None) -> DataFrame:
    """Orbit of every final body around the heaviest one of its run (ties: the lowest body id).

    Bodies without a positive mass or a finite position and velocity are left out, and so is one at
    the centre's exact place.  An open orbit has a negative semi-major axis and no period.
    """
    state = ["mass", "pos_x", "pos_y", "vel_x", "vel_y"]
    bodies = model.final_bodies(store.steps, store.bodies_of(None if hasattr(run_ids, "columns") else run_ids), run_ids)
    bodies = bodies.where((F.col("mass") > 0) & _finite(*state)).select("run_id", "body_id", "name", *state)
    # The maximum combines before the shuffle, so no task gathers a run for it.
    centre = bodies.groupBy("run_id").agg(
        F.max(F.struct("mass", (-F.col("body_id")).alias("order"), *state[1:])).alias("c"))
    x, y, u, v = (F.col(name) - F.col(f"c.{name}") for name in state[1:])
    rows = bodies.join(centre, "run_id").where(F.col("body_id") != -F.col("c.order")).select(
        "run_id", "body_id", "name", (-F.col("c.order")).alias("centre_id"), F.sqrt(x * x + y * y).alias("r"),
        (F.lit(G) * (F.col("mass") + F.col("c.mass"))).alias("mu"), (u * u + v * v).alias("speed2"),
        (x * v - y * u).alias("h")).where("r > 0")
    energy, mu, axis = F.col("energy"), F.col("mu"), F.col("semi_major_axis")
    shape = 1 + 2 * energy * F.col("h") * F.col("h") / (mu * mu)
    return (rows.withColumn("energy", F.col("speed2") / 2 - mu / F.col("r"))
            .withColumn("semi_major_axis", F.when(energy != 0, -mu / (2 * energy)))
            .withColumn("bound", energy < 0)
            .select("run_id", "body_id", "name", "centre_id", "semi_major_axis",
                    F.sqrt(F.greatest(shape, F.lit(0.0))).alias("eccentricity"),
                    F.when(F.col("bound"), 2 * np.pi * F.sqrt(axis * axis * axis / mu)).alias("period_s"), "bound"))


FINAL_ORBITS_SQL = f"""
WITH l AS (SELECT run_id, max(step) AS step FROM sim_steps GROUP BY run_id),
b AS (SELECT DISTINCT b.* FROM body_states b JOIN l USING (run_id, step)
      WHERE mass > 0 AND isfinite(pos_x) AND isfinite(pos_y) AND isfinite(vel_x) AND isfinite(vel_y)),
c AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mass DESC, body_id) = 1),
d AS (SELECT b.run_id, b.body_id, b.name, c.body_id AS centre_id, sqrt((b.pos_x - c.pos_x)**2 + (b.pos_y - c.pos_y)**2) AS r,
             {G} * (b.mass + c.mass) AS mu, ((b.vel_x - c.vel_x)**2 + (b.vel_y - c.vel_y)**2) / 2 AS k,
             (b.pos_x - c.pos_x) * (b.vel_y - c.vel_y) - (b.pos_y - c.pos_y) * (b.vel_x - c.vel_x) AS h
      FROM b JOIN c USING (run_id) WHERE b.body_id <> c.body_id),
e AS (SELECT *, k - mu / r AS energy FROM d WHERE r > 0)
SELECT run_id, body_id, name, centre_id, CASE WHEN energy <> 0 THEN -mu / (2 * energy) END AS semi_major_axis,
       sqrt(greatest(0, 1 + 2 * energy * h * h / (mu * mu))) AS eccentricity,
       CASE WHEN energy < 0 THEN 2 * pi() * sqrt((-mu / (2 * energy))**3 / mu) END AS period_s, energy < 0 AS bound
FROM e
"""

CLOSE_ENCOUNTERS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM body_states WHERE isfinite(pos_x) AND isfinite(pos_y)),
p AS (SELECT a.run_id, a.step, a.body_id AS body_1, b.body_id AS body_2, a.name AS name_1, b.name AS name_2,
             sqrt((a.pos_x - b.pos_x)**2 + (a.pos_y - b.pos_y)**2) AS distance,
             CASE WHEN isfinite(a.vel_x) AND isfinite(a.vel_y) AND isfinite(b.vel_x) AND isfinite(b.vel_y)
                  THEN sqrt((a.vel_x - b.vel_x)**2 + (a.vel_y - b.vel_y)**2) END AS relative_speed,
             a.mass + b.mass AS mass
      FROM b a JOIN b ON a.run_id = b.run_id AND a.step = b.step AND a.body_id < b.body_id)
SELECT * EXCLUDE (mass), coalesce(relative_speed**2 * distance < 2 * {G} * mass, false) AS bound
FROM p WHERE distance <= 5e9
"""

ENERGY_BALANCE_SQL = f"""
WITH d AS (SELECT DISTINCT run_id, step, body_id, mass, pos_x, pos_y, vel_x, vel_y FROM body_states),
b AS (SELECT *, coalesce(mass > 0 AND isfinite(pos_x) AND isfinite(pos_y) AND isfinite(vel_x) AND isfinite(vel_y), false) AS good
      FROM d),
s AS (SELECT run_id, step, count(*) FILTER (good) AS body_count, count(*) FILTER (NOT good) AS excluded_count,
             coalesce(sum(0.5 * mass * (vel_x**2 + vel_y**2)) FILTER (good), 0) AS kinetic_energy
      FROM b GROUP BY run_id, step),
p AS (SELECT a.run_id, a.step, sum(-{G} * a.mass * b.mass / sqrt((a.pos_x - b.pos_x)**2 + (a.pos_y - b.pos_y)**2))
             AS potential_energy
      FROM b a JOIN b ON a.run_id = b.run_id AND a.step = b.step AND a.body_id < b.body_id
      WHERE a.good AND b.good AND (a.pos_x <> b.pos_x OR a.pos_y <> b.pos_y) GROUP BY a.run_id, a.step)
SELECT run_id, step, body_count, excluded_count, kinetic_energy, coalesce(potential_energy, 0) AS potential_energy,
       kinetic_energy + coalesce(potential_energy, 0) AS total_energy
FROM s LEFT JOIN p USING (run_id, step)
"""
