"""Groups, mergers and forecasts on small tables built here, against brute force and by hand.  All bodies are made up."""

import math
import random

import pytest

from simlake.operators.components import components, follow
from simlake.plans import clusters, forecast
from simlake.sources import schemas
from simlake.sources.store import Store

NAN = float("nan")


@pytest.fixture()
def store_of(spark, scratch):
    """A store whose bodies are (run, step, name, mass, x, y), with ids 1, 2, ... and every row repeated."""
    def build(bodies, steps=(), runs=()):
        rows = [(i, run, step, name, m, x, y, 0.0, 0.0, 1000.0) for i, (run, step, name, m, x, y) in enumerate(bodies, 1)]
        spark.createDataFrame(rows + rows, schemas.BODY_STATES).write.parquet(f"{scratch}/body_states.parquet")
        spark.createDataFrame(list(steps), schemas.SIM_STEPS).write.parquet(f"{scratch}/sim_steps.parquet")
        spark.createDataFrame(list(runs), schemas.SIM_RUNS).write.parquet(f"{scratch}/sim_runs.parquet")
        return Store(spark, scratch)
    return build


def joined(nodes, links):
    """Least node reachable from each linked node, by brute force."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {n: least[n] for link in links for n in link}


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 140)]
    links = [(a, b) for a, b in links if a != b]
    got = {r.node: r.root for r in components(spark.createDataFrame(links + [(7, 7)], "a long, b long")).collect()}
    assert got == joined({n for link in links for n in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_follow_counts_hops(spark):
    got = follow(spark.createDataFrame([(i, i + 1) for i in range(11)] + [(50, 3)], "node long, parent long")).collect()
    assert {r.node: (r.root, r.hops) for r in got} == {i: (11, 11 - i) for i in range(11)} | {50: (11, 9)}


@pytest.mark.parametrize("limit", [0.0, 1e-3, 1.0, 2.5, 30.0])
def test_groups_match_brute_force(store_of, limit):
    rng = random.Random(11)
    spots = [-1e15, -9.0, -2.5, -0.0, 0.0, 1.0, 3.5, 1e15, 1e15 + 1, 3e200]
    bodies = [(run, step, "b", float(rng.randint(1, 3)), rng.choice(spots), rng.choice(spots[1:7])) for run, step in
              [(1, 0), (2, 0)] for _ in range(25)]
    # A loose cloud, whose links run between the inner bodies of grid squares as well.
    bodies += [(1, 5, "b", 1.0, rng.uniform(0, 12), rng.uniform(0, 12)) for _ in range(120)]
    bodies += [(1, 0, "b", 1.0, NAN, 0.0), (1, 0, "b", -1.0, 0.0, 0.0), (1, 0, "b", math.inf, 0.0, 0.0)]
    good = {i: b for i, b in enumerate(bodies, 1) if 0 < b[3] < math.inf and math.isfinite(b[4])}

    def apart(a, b):
        return math.sqrt((a[4] - b[4]) * (a[4] - b[4]) + (a[5] - b[5]) * (a[5] - b[5]))

    links = [(i, j) for i, a in good.items() for j, b in good.items() if i < j and a[:2] == b[:2] and apart(a, b) <= limit]
    want = {}
    for body, group in joined(good, links).items():
        want.setdefault(group, []).append(body)
    got = {r.group_id: r for r in clusters.body_groups(store_of(bodies), limit).collect()}
    assert {g: r.member_count for g, r in got.items()} == {g: len(m) for g, m in want.items()}
    for group, members in want.items():
        heaviest = min(members, key=lambda i: (-good[i][3], i))
        assert got[group].heaviest_id == heaviest
        assert got[group].extent == max(apart(good[i], good[heaviest]) for i in members)


@pytest.mark.parametrize("block", [1, 4096])
def test_mergers_lead_to_the_survivor(store_of, block):
    store = store_of([
        (1, 0, "A", 1.0, 0.0, 0.0), (1, 0, "b", 1.0, 3.0, 0.0), (1, 0, "c", 1.0, 9.0, 0.0), (1, 0, "lost", 1.0, NAN, 0.0),
        (1, 4, "B ", 1.0, 5.0, 0.0), (1, 4, "C", 1.0, 9.0, 3.0), (1, 4, "b", 1.0, 0.0, 0.0),  # the lower id stands for b
        (1, 8, "c", 1.0, 0.0, 0.0), (2, 3, "alone", 1.0, 0.0, 0.0)])
    got = {r.body_id: tuple(r)[2:] for r in clusters.merger_tree(store, block).collect()}
    assert got == {1: ("A", 0, 2, 3.0, 8, 2), 4: ("lost", 0, None, None, None, 0), 5: ("B ", 4, 6, 5.0, 8, 1)}


def test_forecast_learns_from_other_finished_runs(store_of):
    def run(number, *counts):
        return [(number, step, f"b{i}", 1.0, 0.0, 0.0) for step, n in counts for i in range(n)]
    bodies = run(1, (0, 9), (50, 8), (100, 6)) + run(2, (50, 10), (100, 5)) + run(3, (50, 4))
    steps = [(1, 0), (1, 50), (1, 100), (2, 50), (2, 100), (3, 50), (4, 100)]
    store = store_of(bodies, steps, [(n, "2026-01-01", 10, 100, 1, None) for n in (1, 2, 3, 4)])
    got = {r.run_id: tuple(r)[1:] for r in forecast.survivor_forecast(store).collect()}
    # Run 1 learns from run 2 that half are lost, run 2 from run 1 a quarter, and run 3 from both 7 of 18.
    assert got == {1: (True, 50, 8, pytest.approx(4.0), 6), 2: (True, 50, 10, pytest.approx(7.5), 5),
                   3: (False, 50, 4, pytest.approx(4 * 11 / 18), None)}


def test_forecast_without_another_finished_run(store_of):
    store = store_of([(1, 5, "a", 1.0, 0.0, 0.0)], [(1, 5), (1, 9)], [(1, "2026-01-01", 1, 9, 1, None)])
    assert [tuple(r) for r in forecast.survivor_forecast(store).collect()] == [(1, True, 5, 1, 1.0, 0)]


def test_a_body_delivered_under_two_spellings_counts_once(spark, scratch):
    rows = [(i, 1, 0, name, 1.0, float(i), 0.0, 0.0, 0.0, 1.0) for i, name in [(1, "a"), (1, "A"), (2, "b")]]
    spark.createDataFrame(rows, schemas.BODY_STATES).write.parquet(f"{scratch}/body_states.parquet")
    (group,) = clusters.body_groups(Store(spark, scratch), 5.0).collect()
    assert (group.group_id, group.member_count, group.total_mass) == (1, 2, 2.0)
