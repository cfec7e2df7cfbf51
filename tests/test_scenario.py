"""An end-to-end scenario on small tables built here: six runs ending with 4, 6, 1, 3, 7 and 5
bodies are exported, reviewed and purged.  All values are made up for the test; run 4's final
bodies have round numbers, so that their energy and momentum can be worked out by hand."""

import datetime as dt
import math

import pytest

from simlake.plans import export, monitoring, retention, reviews
from simlake.plans.catalog import open_catalog
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse

T = dt.datetime(2026, 3, 10, 9, 30, 0)

RUNS = [  # run, started, initial bodies, planned steps, duration, {step: bodies}
    (1, "2026-03-09 07:15:00", 12, 400, 95, {0: 6, 400: 4}),
    (2, "2026-03-02 21:40:00", 410, 120000, 5310, {0: 9, 60000: 7, 120000: 6}),
    (3, "2026-03-01 03:05:00", 275, 135000, 6045, {0: 4, 135000: 1}),
    (4, "2026-02-27 16:20:00", 640, 480000, 20770, {0: 5, 480000: 3}),
    (5, "2026-02-25 11:55:00", 505, 310000, 13990, {0: 10, 310000: 7}),
    (6, "2026-02-14 05:30:00", 230, 101000, 4125, {0: 5, 101000: 5}),
]
RUN4_FINAL = [  # mass, x, y, vx, vy
    (2.0e20, 3.0e3, 4.0e3, 10.0, -20.0),
    (4.0e18, 1.0e6, 0.0, 0.0, 300.0),
    (5.0e17, -2.0e6, 5.0e5, 40.0, 0.0),
]


def write_store(spark, root, inbox=()):
    runs, steps, bodies = [], [], []
    body_id = 0
    for run, started, n0, planned, duration, per_step in RUNS:
        runs.append((run, started, n0, planned, duration, T - dt.timedelta(days=1)))
        last = max(per_step)
        for step, count in per_step.items():
            steps.append((run, step))
            for i in range(count):
                body_id += 1
                if run == 4 and step == last:
                    m, x, y, vx, vy = RUN4_FINAL[i]
                else:
                    m, x, y, vx, vy = 1.0e24 * (i + 1), 1.0e9 * (i + 1), -2.0e9, 100.0 * i, 50.0
                bodies.append((body_id, run, step, f"body-{i:02d}", m, x, y, vx, vy, 5000.0))
    frames = {
        "sim_runs": spark.createDataFrame(runs, schemas.SIM_RUNS),
        "sim_steps": spark.createDataFrame(steps, schemas.SIM_STEPS),
        "body_states": spark.createDataFrame(bodies, schemas.BODY_STATES),
        "export_ledger": spark.createDataFrame([], schemas.EXPORT_LEDGER),
        "catalog_entries": spark.createDataFrame([], schemas.CATALOG_ENTRIES),
        "review_inbox": spark.createDataFrame(list(inbox), schemas.REVIEW_INBOX),
        "purge_log": spark.createDataFrame([], schemas.PURGE_LOG),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return Store(spark, root)


REVIEWS = [(1, 2, T, "reviewer-01", 4, None), (2, 4, T, "reviewer-02", 5, None),
           (3, 5, T, "reviewer-01", 3, None), (4, 5, T, "reviewer-03", 4, "looks stable")]


@pytest.fixture()
def exported(spark, scratch):
    store = write_store(spark, f"{scratch}/store", REVIEWS)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    paths = export.export(spark, store, wh, now=T)
    return store, wh, paths


def outcomes(wh, paths):
    rows = wh.read_path(paths["export_outcomes"]).collect()
    return {r.run_id: r for r in rows}


def test_export_outcomes_and_ledger(spark, exported):
    store, wh, paths = exported
    got = outcomes(wh, paths)
    assert {k: v.outcome for k, v in got.items()} == {
        1: "REJECTED", 2: "EXPORTED", 3: "TOO_FEW_BODIES", 4: "EXPORTED", 5: "EXPORTED", 6: "EXPORTED"}
    assert got[1].broken == ["initial_bodies", "planned_steps"]
    ledger = {r.run_id: r for r in store.with_warehouse(wh).ledger.collect()}
    assert sorted(r.status for r in ledger.values()).count("SUCCESS") == 5
    assert ledger[1].status == "FAILED" and ledger[1].attempts == 1
    assert ledger[3].attempts == 0 and ledger[3].final_body_count == 1
    assert monitoring.export_success_rate(store.with_warehouse(wh)).first()[0] == "83.33%"


def test_catalog_contents_and_energy(spark, exported):
    store, wh, _ = exported
    catalog = open_catalog(store.with_warehouse(wh))
    assert catalog.runs.count() == 4
    assert catalog.final_steps.count() == 4
    assert catalog.final_bodies.count() == 21
    assert catalog.history.count() == 4
    run4 = sorted(catalog.final_bodies.filter("run_id = 4").collect(), key=lambda r: -r.mass)
    expected = [(5.0e22, -2.0e25), (1.8e23, 1.2e27), (4.0e20, -1.0e25)]
    for row, (ke, am) in zip(run4, expected):
        assert math.isclose(row.kinetic_energy, ke, rel_tol=1e-5)
        assert math.isclose(row.angular_momentum + 0.0, am, rel_tol=1e-5, abs_tol=1e-9)


def test_export_is_idempotent(spark, exported):
    store, wh, paths = exported
    assert export.export(spark, store, wh, now=T) == paths
    later = export.export(spark, store, wh, now=T + dt.timedelta(hours=1))
    got = outcomes(wh, later)
    assert {got[r].outcome for r in (2, 4, 5, 6)} == {"ALREADY_EXPORTED"}
    # The body-count rule comes before the already-exported rule.
    assert got[3].outcome == "TOO_FEW_BODIES" and got[3].status == "SUCCESS" and got[3].attempts == 0
    assert got[1].outcome == "REJECTED" and got[1].attempts == 2
    catalog = open_catalog(store.with_warehouse(wh))
    assert catalog.final_bodies.count() == 21 and catalog.history.count() == 4


def test_reviews_decide_status(spark, exported):
    store, wh, _ = exported
    reviews.add_reviews(store, wh, now=T)
    catalog = open_catalog(store.with_warehouse(wh))
    status = {r.run_id: r.status for r in catalog.runs.collect()}
    assert status == {2: "OF_INTEREST", 4: "OF_INTEREST", 5: "OF_INTEREST", 6: "PENDING"}
    assert [r.run_id for r in reviews.runs_of_interest(catalog).collect()] == [4, 2, 5]
    assert [r.run_id for r in reviews.pending_reviews(catalog, T).collect()] == [6]
    fan = {r.run_id: r for r in reviews.catalog_run_stats_fan_out(catalog).collect()}
    assert (fan[5].body_count, fan[5].review_count) == (14, 14)
    stats = {r.run_id: r for r in reviews.catalog_run_stats(catalog).collect()}
    assert (stats[5].body_count, stats[5].review_count) == (7, 2)
    # A rerun adds no review twice.
    reviews.add_reviews(store, wh, now=T + dt.timedelta(hours=1))
    assert open_catalog(store.with_warehouse(wh)).reviews.count() == 4


def test_purge_boundary_and_protection(spark, exported):
    store, wh, _ = exported
    reviews.add_reviews(store, wh, now=T)
    on_cutoff = T + dt.timedelta(days=7)
    first = retention.purge(spark, store, wh, now=on_cutoff)
    assert wh.read_path(first["purge_summary"]).first().runs_removed == 0
    after = on_cutoff + dt.timedelta(seconds=1)
    catalog = open_catalog(store.with_warehouse(wh))
    preview = retention.purge_preview_totals(catalog, after).first()
    spared = retention.purge(spark, store, wh, now=after, protect=retention.PROTECTED)
    row = wh.read_path(spared["purge_summary"]).first()
    assert (row.runs_removed, row.bodies_removed) == (1, 5)
    rest = retention.purge(spark, store, wh, now=after)
    row2 = wh.read_path(rest["purge_summary"]).first()
    assert row.runs_removed + row2.runs_removed == preview.runs
    assert row.bodies_removed + row2.bodies_removed == preview.bodies
    assert row.reviews_removed + row2.reviews_removed == preview.reviews
    assert open_catalog(store.with_warehouse(wh)).runs.count() == 0
    log = store.with_warehouse(wh).purge_log.orderBy("log_id").collect()
    assert len(log) == 3 and log[0].notes == "Nothing to remove" and log[1].retention_days == 7


def test_guide_rules_replace_and_fail(spark, exported):
    from simlake.policy import GUIDE
    store, wh, _ = exported
    paths = export.export(spark, store, wh, now=T + dt.timedelta(hours=2), policy=GUIDE)
    got = outcomes(wh, paths)
    assert got[3].outcome == "TOO_FEW_BODIES" and got[3].status == "FAILED" and got[3].attempts == 1
    assert got[2].outcome == "EXPORTED" and got[2].attempts == 2
    assert got[2].first_export_at == T + dt.timedelta(hours=2)
    assert open_catalog(store.with_warehouse(wh)).final_bodies.count() == 21


def test_stopped_job_leaves_nothing_visible(spark, scratch):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    from simlake.sources.warehouse import batch_name
    # A job that stops after writing some tables but before its commit.
    stopped = wh.begin(batch_name("export_runs", T, run_ids=None, policy="default"), "export_runs")
    stopped.stage("catalog_runs", spark.createDataFrame([], schemas.CATALOG_RUNS))
    stopped.stage("export_ledger", spark.createDataFrame([], schemas.EXPORT_LEDGER))
    assert wh.read("catalog_runs", schemas.CATALOG_RUNS) is None
    assert store.with_warehouse(wh).ledger.count() == 0
    # Its restart writes fresh versions beside the abandoned ones and publishes them together.
    paths = export.export(spark, store, wh, now=T)
    assert all(stopped.token not in p for p in paths.values())
    assert open_catalog(store.with_warehouse(wh)).runs.count() == 4
    assert store.with_warehouse(wh).ledger.count() == 6


def test_upkeep_retries_hourly_and_purges_at_midnight(spark, exported):
    from simlake.plans import maintenance
    store, wh, _ = exported
    midday = maintenance.upkeep(spark, store, wh, now=T + dt.timedelta(hours=1))
    assert [r.duty for r in midday.collect()] == ["retry_failed"]
    midnight = dt.datetime(2026, 3, 18, 0, 0, 0)
    duties = {r.duty: r for r in maintenance.upkeep(spark, store, wh, now=midnight).collect()}
    assert {"retry_failed", "purge_expired"} <= set(duties)
    assert duties["purge_expired"].runs == 4  # every run was imported at T, more than 7 days before
    # The midday retry appended a history layer; after midnight the history is one version
    # again (the purge rewrites it, and compaction handles whatever the purge left layered).
    assert len(wh.layers()["export_history"]) == 1


def test_views_answer_sql(spark, exported):
    from simlake.plans import maintenance
    store, wh, _ = exported
    frames = maintenance.register_views(store.with_warehouse(wh), open_catalog(store.with_warehouse(wh)), T)
    assert "catalog_summary" in frames
    rows = spark.sql("SELECT run_id, body_count FROM catalog_summary ORDER BY run_id").collect()
    assert [(r.run_id, r.body_count) for r in rows] == [(2, 6), (4, 3), (5, 7), (6, 5)]
    counts = {r.view_name: r.row_count for r in maintenance.view_counts(spark).collect()}
    assert counts["final_bodies"] == 21 and counts["sim_runs"] == 6
