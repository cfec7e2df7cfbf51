"""The analyses along a run on the six made-up runs of the scenario, worked out by hand."""

import datetime as dt
import math

import pytest

from simlake.plans import analysis, export
from simlake.sources.warehouse import Warehouse
from test_scenario import REVIEWS, T, write_store


@pytest.fixture()
def store(spark, scratch):
    # The last submission has a score that the catalog refuses, and a handle typed differently.
    store = write_store(spark, f"{scratch}/store", [*REVIEWS, (5, 2, T, " Reviewer-02 ", 9, None)])
    wh = Warehouse(spark, f"{scratch}/warehouse")
    export.export(spark, store, wh, now=T)
    return store.with_warehouse(wh)


def test_energy_drift(store):
    # Run 3 starts with masses of 1, 2, 3 and 4 (1e24 kg) and keeps the first of them:
    # 0.5 m v² adds up to (1.25 + 12.5 + 63.75 + 185) 1e27, m (x vy - y vx) to
    # (50 + 600 + 1650 + 3200) 1e33.
    row = analysis.energy_drift(store).filter("run_id = 3").first()
    assert (row.first_step, row.last_step, row.first_bodies, row.last_bodies) == (0, 135000, 4, 1)
    expected = {"first_kinetic_energy": 2.625e29, "last_kinetic_energy": 1.25e27,
                "kinetic_energy_change": -261.25 / 262.5, "first_angular_momentum": 5.5e36,
                "last_angular_momentum": 5e34, "angular_momentum_change": -5.45 / 5.5}
    for column, value in expected.items():
        assert math.isclose(row[column], value, rel_tol=1e-9), column


def test_merger_history(store):
    rows = analysis.merger_history(store).filter("run_id = 2").orderBy("step").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 9, None, None, 0), (60000, 7, 0, 9, 2), (120000, 6, 60000, 7, 1)]


def test_body_lifetimes(store):
    rows = analysis.body_lifetimes(store).filter("run_id = 2").collect()
    seen = {r.name: (r.first_step, r.last_step, r.steps_seen) for r in rows}
    assert seen == {f"body-{i:02d}": (0, 120000, 3) if i < 6 else (0, 60000, 2) if i < 7 else (0, 0, 1)
                    for i in range(9)}


def test_reviewer_activity(store):
    rows = {r.reviewer: tuple(r)[1:4] + (float(r.mean_score),) for r in analysis.reviewer_activity(store).collect()}
    assert rows == {"reviewer-01": (2, 2, 0, 3.5), "reviewer-02": (2, 1, 1, 5.0), "reviewer-03": (1, 1, 0, 4.0)}


def test_run_timeline(store):
    rows = {r.run_id: r for r in analysis.run_timeline(store).collect()}
    # From 2 March 21:40 to 9 March 09:30 are six days, eleven hours and fifty minutes.
    assert tuple(rows[2])[1:] == (dt.datetime(2026, 3, 2, 21, 40), T - dt.timedelta(days=1), 561000, "SUCCESS", T, T)
    assert (rows[1].export_status, rows[1].imported_at) == ("FAILED", None)
