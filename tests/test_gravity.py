"""Pairs of bodies and orbits on small tables built here, against brute force and by hand.  All bodies are made up."""

import itertools
import math
import random

import pytest

from simlake.plans import gravity
from simlake.sources import schemas
from simlake.sources.store import Store

G = 6.674e-11
NAN = float("nan")


@pytest.fixture()
def store_of(spark, scratch):
    """A store whose bodies are (run, step, mass, x, y, vx, vy), with ids 1, 2, ... and every row repeated."""
    def build(bodies, steps=()):
        rows = [(i, run, step, f"b{i}", m, x, y, u, v, 1000.0)
                for i, (run, step, m, x, y, u, v) in enumerate(bodies, 1)]
        spark.createDataFrame(rows + rows, schemas.BODY_STATES).write.parquet(f"{scratch}/body_states.parquet")
        spark.createDataFrame(list(steps), schemas.SIM_STEPS).write.parquet(f"{scratch}/sim_steps.parquet")
        return Store(spark, scratch)
    return build


def pairs(df):
    return sorted((r.body_1, r.body_2) for r in df.collect())


@pytest.mark.parametrize("limit", [0.0, 1e-3, 1.0, 2.5, 1e300])
def test_encounters_match_brute_force(store_of, limit):
    rng = random.Random(7)
    grid = [-1e12, -4.0, -2.5, -1.0, -0.0, 0.0, 1.0, 1.5, 2.5, 3.0, 4.0, 10.0, 1e12, 1e12 + 1, 1e19, 3e200]
    bodies = [(run, step, 1.0, rng.choice(grid), rng.choice(grid[3:9]), 0.0, 0.0)
              for run, step in [(1, 0), (1, 5), (2, 0)] for _ in range(60)]
    want = sorted((i, j) for (i, a), (j, b) in itertools.combinations(enumerate(bodies, 1), 2)
                  if a[:2] == b[:2] and math.sqrt((a[3] - b[3]) * (a[3] - b[3]) + (a[4] - b[4]) * (a[4] - b[4])) <= limit)
    assert pairs(gravity.close_encounters(store_of(bodies), limit)) == want


def test_encounters_without_finite_values(store_of):
    store = store_of([(1, 0, 1e20, 0.0, 0.0, 0.0, 0.0), (1, 0, 1e20, 3.0, 4.0, NAN, 0.0), (1, 0, 1e20, NAN, 0.0, 0.0, 0.0),
                      (1, 0, 1e20, 0.0, 5.0, 3.0, 4.0)])
    found = {(r.body_1, r.body_2): r for r in gravity.close_encounters(store, 5.0).collect()}
    assert sorted(found) == [(1, 2), (1, 4), (2, 4)]
    assert (found[1, 2].distance, found[1, 2].relative_speed, found[1, 2].bound) == (5.0, None, False)
    assert (found[1, 4].relative_speed, found[1, 4].bound) == (5.0, True)
    with pytest.raises(ValueError):
        gravity.close_encounters(store, -1.0)


@pytest.mark.parametrize("block", [1, 3, 512])
@pytest.mark.parametrize("shift", [0.0, 2.0 ** 30])
def test_energy_of_blocks_matches_brute_force(store_of, block, shift):
    rng = random.Random(3)
    bodies = [(1, step, rng.randint(1, 9) * 1e20, rng.randint(0, 50) + shift, rng.randint(0, 2) - shift, 1.0, 2.0)
              for step, n in [(0, 20), (1, 2), (2, 1)] for _ in range(n)]
    bodies += [(1, 2, 0.0, 1.0, 1.0, 1.0, 1.0), (1, 3, 1e20, NAN, 1.0, 1.0, 1.0)]
    got = {r.step: r for r in gravity.energy_balance(store_of(bodies), block).collect()}
    assert [(s, got[s].body_count, got[s].excluded_count) for s in sorted(got)] == [(0, 20, 0), (1, 2, 0), (2, 1, 1), (3, 0, 1)]
    for step in (0, 1, 2):
        good = [b for b in bodies if b[1] == step and b[2] > 0]
        potential = -G * sum(a[2] * b[2] / d for a, b in itertools.combinations(good, 2)
                             if (d := math.hypot(a[3] - b[3], a[4] - b[4])))
        kinetic = sum(2.5 * b[2] for b in good)
        assert got[step].potential_energy == pytest.approx(potential, rel=1e-12)
        assert got[step].total_energy == pytest.approx(kinetic + potential, rel=1e-12)
    assert (got[3].kinetic_energy, got[3].potential_energy, got[3].total_energy) == (0.0, 0.0, 0.0)


def test_final_orbits(store_of):
    m = 1e30
    round_speed = math.sqrt(G * (m + 1.0) / 1e9)
    store = store_of([
        (1, 9, m, 5.0, 5.0, 0.0, 0.0),  # two equally heavy bodies: the lower id is the centre
        (1, 9, m, 5.0, 1e12, 0.0, 0.0),
        (1, 9, 1.0, 5.0 + 1e9, 5.0, 0.0, round_speed),
        (1, 9, 1.0, 5.0 + 1e9, 5.0, 0.0, 3 * round_speed),
        (1, 9, 1.0, 5.0, 5.0, 1.0, 1.0),  # at the centre's place
        (1, 3, 9 * m, 0.0, 0.0, 0.0, 0.0),  # not the last step
        (2, 0, 0.75 * 2.0 ** 33, 0.0, 0.0, 0.0, 0.0), (2, 0, 0.25 * 2.0 ** 33, 1.0, 0.0, 0.0, 0.0),
    ], [(1, 3), (1, 9), (2, 0)])
    got = {r.body_id: r for r in gravity.final_orbits(store).collect()}
    assert sorted(got) == [2, 3, 4, 8] and {got[i].centre_id for i in (2, 3, 4)} == {1}
    assert got[3].bound and got[3].semi_major_axis == pytest.approx(1e9) and got[3].eccentricity == pytest.approx(0, abs=1e-6)
    assert got[3].period_s == pytest.approx(2 * math.pi * 1e9 / round_speed)
    assert not got[4].bound and got[4].semi_major_axis < 0 and got[4].period_s is None
    assert got[8].eccentricity == 1.0  # at rest: falls straight in


def test_orbit_between_bound_and_open(store_of, monkeypatch):
    monkeypatch.setattr(gravity, "G", 1.0)
    store = store_of([(1, 0, 6.0, 0.0, 0.0, 0.0, 0.0), (1, 0, 2.0, 1.0, 0.0, 0.0, 4.0)], [(1, 0)])
    (row,) = gravity.final_orbits(store).collect()
    assert (row.semi_major_axis, row.eccentricity, row.period_s, row.bound) == (None, 1.0, None, False)
