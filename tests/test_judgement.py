"""Reviews in context, on small tables built here.  All reviews are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from simlake.plans import judgement
from simlake.sources import schemas
from simlake.sources.store import Store

START = dt.datetime(2026, 5, 1)


@pytest.fixture()
def store_of(spark, scratch):
    """A store with catalog entries for the runs and reviews (run, reviewer, score, hours after the start)."""
    def build(runs, reviews, removed=(), bodies=()):
        def save(name, rows, schema):
            spark.createDataFrame(list(rows), schema).write.parquet(f"{scratch}/{name}.parquet")
        save("catalog_entries", [(r, START, "x") for r in runs], schemas.CATALOG_ENTRIES)
        rows = [(i, run, START + dt.timedelta(hours=h), who, score, None) for i, (run, who, score, h) in enumerate(reviews, 1)]
        save("review_inbox", rows + rows, schemas.REVIEW_INBOX)
        save("purged_runs", removed, schemas.PURGED_RUNS)
        save("sim_steps", [(r, 0) for r in runs], schemas.SIM_STEPS)
        save("body_states", [(i, run, 0, "b", m, 0.0, 0.0, v, 0.0, 1.0) for i, (run, m, v) in enumerate(bodies, 1)], schemas.BODY_STATES)
        return Store(spark, scratch)
    return build


def test_calibrated_scores_match_a_direct_solution(store_of):
    rng = random.Random(2)
    reviews = [(rng.randint(1, 12), f"r{min(rng.randint(1, 9), 6)}", rng.randint(1, 5), 0) for _ in range(70)]
    handles = {"r1": [" R1", "r1\t", "ŕ1"]}
    typed = [(run, rng.choice(handles.get(who, [who])), score, h) for run, who, score, h in reviews]
    refused = [(99, "r1", 5, 0), (1, "r1", 9, 0), (2, "r1", None, 0)]
    got = {r.run_id: r for r in judgement.calibrated_scores(store_of(range(1, 15), typed + refused)).collect()}
    runs, people = sorted({r[0] for r in reviews}), sorted({r[1] for r in reviews})
    # Least squares with one more equation per value, which asks it to be zero.
    rows = np.zeros((len(reviews), len(runs) + len(people)))
    for i, (run, who, _, _) in enumerate(reviews):
        rows[i, runs.index(run)] = rows[i, len(runs) + people.index(who)] = 1
    scores = np.array([r[2] for r in reviews], float)
    values = np.linalg.lstsq(np.vstack([rows, np.eye(rows.shape[1])]),
                             np.concatenate([scores - scores.mean(), np.zeros(rows.shape[1])]), rcond=None)[0]
    assert sorted(got) == runs
    for run, value in zip(runs, values):
        assert got[run].calibrated_score == pytest.approx(scores.mean() + value, abs=1e-10)
        assert got[run].review_count == sum(r[0] == run for r in reviews)


def test_equal_scores_stay(store_of):
    rows = judgement.calibrated_scores(store_of([1, 2], [(1, "a", 4, 0), (1, "b", 4, 0), (2, "a", 4, 0)])).collect()
    assert {r.run_id: r.calibrated_score for r in rows} == {1: 4.0, 2: 4.0}


def test_no_reviews(store_of):
    store = store_of([1], [], bodies=[(1, 1.0, 1.0)])
    assert judgement.calibrated_scores(store).count() == judgement.similar_runs(store).count() == 0


@pytest.mark.parametrize("block", [2, 1024])
def test_similar_runs_match_brute_force(store_of, block):
    rng = random.Random(4)
    bodies = [(run, rng.choice([1.0, 2.0, 4.0]), 1.0) for run in range(1, 21) for _ in range(rng.randint(1, 2))]
    store = store_of(range(1, 23), [(run, "a", run % 5 + 1, 0) for run in range(1, 22, 2)], bodies=bodies + [(22, 0.0, 1.0)])
    masses = {run: [m for r, m, _ in bodies if r == run] for run in range(1, 21)}
    figures = {run: np.log([len(m), sum(m), sum(m) / 2]) for run, m in masses.items()}
    want = {}
    for run in range(2, 21, 2):
        ranked = sorted((round(float(np.linalg.norm(figures[run] - figures[o])), 9), o) for o in range(1, 21, 2))
        want |= {(run, rank): found for rank, found in enumerate(ranked[:3], 1)}
    got = {(r.run_id, r.rank): (round(r.difference, 9), r.similar_run_id) for r in judgement.similar_runs(store, 3, block).collect()}
    assert {key: value[0] for key, value in got.items()} == {key: value[0] for key, value in want.items()}


def test_periods_of_a_stay(store_of):
    def at(hours):
        return START + dt.timedelta(hours=hours)
    # Run 1: the third review comes first in time, so the earlier ids after it decide nothing.
    reviews = [(1, "a", 5, 50), (1, "a", 1, 60), (1, "a", 2, 30), (1, "a", 3, 70), (1, "a", 4, 90), (2, "a", 4, 0), (2, "a", 1, 400)]
    removed = [(1, 2, START, at(400)), (2, 2, START, at(400)), (3, 3, at(5), at(5)), (4, 4, at(-9), at(-3))]
    got = sorted((r.run_id, r.valid_from, r.status, str(r.valid_to)) for r in judgement.catalog_periods(store_of([1], reviews, removed)).collect())
    assert got == [(1, START, "PENDING", str(at(30))), (1, at(30), "UNDER_REVIEW", str(at(90))), (1, at(90), "OF_INTEREST", "None"),
                   (2, START, "OF_INTEREST", str(at(400))), (2, START, "OF_INTEREST", str(at(400))),
                   (4, at(-9), "PENDING", str(at(-3)))]
