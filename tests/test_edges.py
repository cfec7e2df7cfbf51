"""Boundaries and parameters on small tables built here (values made up for the test)."""

import datetime as dt

import pytest

from simlake.operators import integrity
from simlake.plans import export, monitoring, retention
from simlake.policy import GUIDE
from simlake.sources import schemas
from simlake.sources.store import Store

NOW = dt.datetime(2027, 1, 1)


def write(spark, root, **tables):
    for name, schema in schemas.DELIVERED.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return Store(spark, root)


def ledger_row(run_id, status, attempts, minutes_ago):
    at = None if minutes_ago is None else NOW - dt.timedelta(minutes=minutes_ago)
    return (run_id, at, status, attempts, None, None, None)


def test_backoff_needs_attempts_under_cap_and_whole_minutes(spark, scratch):
    rows = [ledger_row(1, "FAILED", 4, 60), ledger_row(2, "FAILED", 5, 60), ledger_row(3, "FAILED", 4, 59),
            ledger_row(4, "FAILED", 4, None), ledger_row(5, "PENDING", 0, 120), ledger_row(6, "FAILED", 0, 61)]
    store = write(spark, scratch, export_ledger=rows)
    got = {r.run_id for r in export.backoff_eligible(store.ledger, NOW).collect()}
    assert got == {1, 6}
    # 59 minutes and 59.9 seconds is still 59 whole minutes.
    almost = spark.createDataFrame([(7, NOW - dt.timedelta(minutes=59, seconds=59), "FAILED", 0, None, None, None)],
                                   schemas.EXPORT_LEDGER)
    assert export.backoff_eligible(almost, NOW).count() == 0


def test_history_limit_defaults_to_thirty(spark, scratch):
    log = [(i, NOW - dt.timedelta(days=i), 0, 0, 0, None, None, None, None, None) for i in range(1, 41)]
    store = write(spark, scratch, purge_log=log)
    for limit in (None, 0, -1):
        assert retention.purge_history(store, limit).count() == 30
    assert [r.log_id for r in retention.purge_history(store, 3).collect()] == [1, 2, 3]
    digest = retention.purge_digest(store, NOW).collect()
    assert len(digest) == 10 and digest[0].cutoff_age_days is None


def test_empty_ledger_has_no_success_rate(spark, scratch):
    store = write(spark, scratch)
    assert monitoring.export_success_rate(store).first()[0] is None
    assert monitoring.export_status_shares(store).count() == 0


def test_success_rate_rounds_half_up(spark, scratch):
    rows = [ledger_row(i, "SUCCESS" if i <= 5 else "FAILED", 1, 10) for i in range(1, 7)]
    store = write(spark, scratch, export_ledger=rows)
    assert monitoring.export_success_rate(store).first()[0] == "83.33%"
    shares = {r.status: r for r in monitoring.export_status_shares(store).collect()}
    assert str(shares["FAILED"].percentage) == "16.67"


def test_failed_exports_order_and_limit(spark, scratch):
    runs = [(i, "2026-12-01", 300, 200000, 10, NOW) for i in range(1, 5)]
    rows = [ledger_row(1, "FAILED", 2, 30), ledger_row(2, "FAILED", 3, 90), ledger_row(3, "FAILED", 3, 10),
            ledger_row(4, "FAILED", 1, None)]
    store = write(spark, scratch, sim_runs=runs, export_ledger=rows)
    assert [r.run_id for r in monitoring.failed_exports(store).collect()] == [3, 2, 1, 4]
    assert [r.run_id for r in monitoring.failed_exports(store, "time", 2).collect()] == [3, 1]


def test_catalog_bounds_are_inclusive(spark, scratch):
    runs = [(1, "2026-12-01 10:00:00", 199, 100000, 10, NOW), (2, "2026-12-01 10:00:00", 200, 99999, 10, NOW),
            (3, "2026-12-01 10:00:00", 200, 500000, 10, NOW), (4, "2026-12-01T10:00:00", 200, 500001, 10, NOW),
            (5, "2026-12-01", 200, 100000, 0, NOW)]
    steps = [(r, 0) for r in range(1, 6)]
    bodies = [(r * 10 + i, r, 0, f"b{i}", 1.0e20, 1.0, 2.0, 3.0, 4.0, 1.0) for r in range(1, 6) for i in range(3)]
    store = write(spark, scratch, sim_runs=runs, sim_steps=steps, body_states=bodies)
    got = {r.run_id: (r.outcome, list(r.broken)) for r in export.decisions(store).collect()}
    assert got[1] == ("REJECTED", ["initial_bodies"])
    assert got[2] == ("REJECTED", ["planned_steps"])
    assert got[3] == ("EXPORTED", [])
    assert got[4] == ("REJECTED", ["planned_steps"])
    assert got[5] == ("REJECTED", ["duration"])


def test_unknown_run_empty_last_step_and_bad_bodies(spark, scratch):
    runs = [(1, "2026-12-01", 300, 200000, 10, NOW), (2, "2026-12-01", 300, 200000, 10, NOW),
            (3, "2026-12-01", 300, 200000, 10, NOW)]
    steps = [(1, 0), (1, 10), (2, 0), (3, 0)]
    good = [(100 + i, 1, 0, "b", 1.0, 0.0, 0.0, 0.0, 0.0, 1.0) for i in range(3)]
    bad = [(200, 2, 0, "x", -0.0, 0.0, 0.0, 0.0, 0.0, 1.0), (201, 2, 0, "y", 1.0, float("nan"), 0.0, 0.0, 0.0, None),
           (202, 2, 0, "z" * 101, 1.0, 0.0, 0.0, float("inf"), 0.0, 1.0)]
    store = write(spark, scratch, sim_runs=runs, sim_steps=steps, body_states=good + bad)
    got = {r.run_id: r for r in export.decisions(store, run_ids=[1, 2, 3, -5]).collect()}
    assert got[1].outcome == "TOO_FEW_BODIES" and got[1].final_step == 10 and got[1].final_body_count == 0
    assert got[2].outcome == "REJECTED"
    assert list(got[2].broken) == ["body_mass", "body_density", "body_values", "body_name"]
    assert got[3].outcome == "TOO_FEW_BODIES" and got[3].final_body_count == 0
    assert got[-5].outcome == "NOT_FOUND" and got[-5].status is None
    guide = {r.run_id: r for r in export.decisions(store, run_ids=[1], policy=GUIDE).collect()}
    assert guide[1].status == "FAILED" and guide[1].attempts == 1


def test_rekey_refuses_used_ids(spark, scratch):
    runs = [(1, "2026-12-01", 300, 200000, 10, NOW), (2, "2026-12-01", 300, 200000, 10, NOW)]
    store = write(spark, scratch, sim_runs=runs, sim_steps=[(1, 0), (2, 0)])
    with pytest.raises(ValueError):
        integrity.cascade_rekey(store, {1: 2})
    tables, report = integrity.cascade_rekey(store, {1: 7})
    assert sorted(r.run_id for r in tables["sim_steps"].collect()) == [2, 7]
    assert {r.table_name: r.rows_changed for r in report.collect()} == {
        "sim_runs": 1, "sim_steps": 1, "body_states": 0, "export_ledger": 0}


def test_conform_fills_defaults_and_names_broken_rules(spark):
    # Made-up ledger rows: a missing status, an unknown status, attempts as text.
    rows = [(1, None, None), (2, "DONE", "3"), (None, "FAILED", "x")]
    df = spark.createDataFrame(rows, "run_id long, status string, attempts string")
    got = {r.run_id: (r.status, r.attempts, list(r.rules)) for r in integrity.conform(df, "export_ledger", NOW).collect()}
    assert got[1] == ("PENDING", 0, [])
    assert got[2] == ("DONE", 3, ["status_value"])
    assert got[None] == ("FAILED", 0, ["run_id_missing"])


def test_create_runs_continues_ids_in_arrival_order(spark, scratch):
    from simlake.plans import ingest
    from simlake.sources.warehouse import Warehouse
    store = write(spark, f"{scratch}/s", sim_runs=[(41, "2026-12-01", 300, 200000, 10, NOW)])
    new = spark.createDataFrame([("2026-12-03", 250, 150000, 20, NOW + dt.timedelta(hours=2)),
                                 ("2026-12-02", 250, 150000, 20, NOW + dt.timedelta(hours=1)),
                                 ("bad", 0, 150000, 20, NOW + dt.timedelta(hours=3))],
                                "started_at string, initial_bodies long, planned_steps long, duration_s long, "
                                "received_at timestamp_ntz")
    wh = Warehouse(spark, f"{scratch}/w")
    got = {r.run_id: (r.initial_bodies, r.accepted) for r in ingest.create_runs(spark, store, wh, new, "b1").collect()}
    assert got == {42: (250, True), 43: (250, True), 44: (0, False)}
    assert sorted(r.run_id for r in wh.read("sim_runs_store", schemas.RUN_STORE).collect()) == [42, 43]


def test_guide_checks_run_sizes_on_ingest(spark):
    from simlake.plans import ingest
    runs = spark.createDataFrame([(1, "2026-12-01", 199, 100000, 10, NOW), (2, "2026-12-01", 200, 500001, 10, NOW),
                                  (3, "2026-12-01", 200, 500000, 10, NOW)], schemas.SIM_RUNS)
    default = {r.run_id: list(r.rules) for r in ingest.validate_runs(runs).collect()}
    guide = {r.run_id: list(r.rules) for r in ingest.validate_runs(runs, GUIDE).collect()}
    assert default == {1: [], 2: [], 3: []}
    assert guide == {1: ["initial_bodies_size"], 2: ["planned_steps_range"], 3: []}


def test_plain_names_are_equal_when_the_collation_says_so(spark):
    from simlake.functions.text import plain_name, same_name
    chars = [chr(i) for i in range(32, 127)]
    names = spark.createDataFrame([(a + b,) for a in ["", *chars] for b in ["", *chars]], "name string").distinct()
    plain = names.select(plain_name("name")).distinct().count()
    both = names.select(plain_name("name").alias("p"), same_name("name").alias("s")).distinct().count()
    assert plain == both == names.select(same_name("name")).distinct().count()


def test_lowest_id_keeps_a_name_and_names_are_compared_once(spark):
    from simlake.plans import ingest
    names = ["Étoile", "etoile  ", " etoile", "ETOILE", "straße", "STRASSE", "Strasse", "a\n", "a", "A "]
    # Made-up bodies; each is delivered twice, and once more under another id in a later step.
    rows = [(20 * step + i, 1, step, n, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0)
            for step in (0, 1) for i, n in enumerate(names)] * 2
    bodies = spark.createDataFrame(rows, schemas.BODY_STATES)
    steps = spark.createDataFrame([(1, 0), (1, 1)], schemas.SIM_STEPS)
    checked = ingest.validate_bodies(bodies, steps, GUIDE)
    got = checked.collect()
    assert len(got) == 20 and all(r.accepted == (not r.rules) for r in got)
    assert sorted(r.body_id for r in got if r.accepted) == [0, 2, 4, 7, 8, 20, 22, 24, 27, 28]
    assert {tuple(r.rules) for r in got if not r.accepted} == {("name_unique",)}
    # A join on collated names works out two keys for every comparison of its sort.
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert "collationkey" not in plan.lower()


def test_bodies_are_written_once(spark, scratch):
    import glob

    from simlake.plans import ingest
    from simlake.sources.warehouse import Warehouse
    store = write(spark, f"{scratch}/s", sim_steps=[(1, 0), (250, 0)])
    wh = Warehouse(spark, f"{scratch}/w")

    def deliver(batch_id, *bodies):  # made-up bodies
        rows = spark.createDataFrame([(i, run, 0, f"b{i}", mass, 0.0, 0.0, 0.0, 0.0, 1.0) for i, run, mass in bodies],
                                     schemas.BODY_STATES)
        paths = ingest.ingest(spark, store, wh, "body_states", rows=rows, batch_id=batch_id)
        return {r.body_id: r.accepted for r in wh.read_path(paths["body_states_report"]).collect()}

    def held():
        return [sorted(r.body_id for r in wh.read(f"body_states_{x}", schemas.BODY_STATES).collect())
                for x in ("store", "quarantine")]
    assert deliver("none good", (1, 1, 0.0)) == {1: False} and held() == [[], [1]]
    assert deliver("all good", (2, 1, 1.0), (3, 250, 1.0)) == {2: True, 3: True} and held() == [[2, 3], [1]]
    assert deliver("again", (1, 1, 0.0), (2, 1, 1.0), (4, 250, 1.0)) == {1: False, 2: True, 4: True}
    assert held() == [[2, 3, 4], [1]]
    assert not glob.glob(f"{scratch}/w/tables/_body_states_validated/*")


def test_add_literal_steps_and_bodies(spark, scratch):
    from simlake.plans import ingest
    from simlake.sources.warehouse import Warehouse
    store = write(spark, f"{scratch}/s", sim_runs=[(1, "2026-12-01", 300, 200000, 10, NOW)],
                  sim_steps=[(1, 0)])
    wh = Warehouse(spark, f"{scratch}/w")
    steps = spark.createDataFrame([(1, 10), (1, 10), (2, 0), (1, -1)], schemas.SIM_STEPS)
    paths = ingest.ingest(spark, store, wh, "sim_steps", rows=steps, batch_id="steps-1")
    report = {(r.run_id, r.step): list(r.rules) for r in wh.read_path(paths["sim_steps_report"]).collect()}
    assert report == {(1, 10): [], (2, 0): ["run_known"], (1, -1): ["step_nonnegative"]}
    # Made-up body rows: one good, one with zero mass.
    bodies = spark.createDataFrame([(5, 1, 0, "star-A", 2.0e30, 0.0, 0.0, 0.0, 0.0, 1400.0),
                                    (6, 1, 0, "moon", 0.0, 1.0, 1.0, 1.0, 1.0, 3000.0)], schemas.BODY_STATES)
    ingest.ingest(spark, store, wh, "body_states", rows=bodies, batch_id="bodies-1")
    ingest.ingest(spark, store, wh, "body_states", rows=bodies, batch_id="bodies-2")
    stored = wh.read("body_states_store", schemas.BODY_STATES).collect()
    assert [r.body_id for r in stored] == [5]


def test_appended_layers_compact_into_one_version(spark, scratch):
    from simlake.plans import ingest
    from simlake.sources.warehouse import Warehouse
    store = write(spark, f"{scratch}/s", sim_runs=[(1, "2026-12-01", 300, 200000, 10, NOW)], sim_steps=[(1, 0)])
    wh = Warehouse(spark, f"{scratch}/w")
    for i in range(3):
        # Made-up bodies, one new body per delivery.
        rows = spark.createDataFrame([(10 + i, 1, 0, f"b{i}", 1.0, 0.0, 0.0, 0.0, 0.0, 1.0)], schemas.BODY_STATES)
        ingest.ingest(spark, store, wh, "body_states", rows=rows, batch_id=f"b{i}")
    assert len(wh.layers()["body_states_store"]) == 3
    before = sorted(r.body_id for r in wh.read("body_states_store", schemas.BODY_STATES).collect())
    wh.compact_layers("body_states_store", schemas.BODY_STATES, "compact-1", partition_by=["run_range"])
    assert len(wh.layers()["body_states_store"]) == 1
    assert sorted(r.body_id for r in wh.read("body_states_store", schemas.BODY_STATES).collect()) == before


def test_upkeep_compacts_layered_tables(spark, scratch):
    from simlake.plans import ingest, maintenance
    from simlake.sources.warehouse import Warehouse
    store = write(spark, f"{scratch}/s", sim_runs=[(1, "2026-12-01", 300, 200000, 10, NOW)], sim_steps=[(1, 0)])
    wh = Warehouse(spark, f"{scratch}/w")
    for i in range(2):
        # Made-up bodies, one new body per delivery.
        rows = spark.createDataFrame([(20 + i, 1, 0, f"b{i}", 1.0, 0.0, 0.0, 0.0, 0.0, 1.0)], schemas.BODY_STATES)
        ingest.ingest(spark, store, wh, "body_states", rows=rows, batch_id=f"d{i}")
    assert sorted(maintenance.compact_layered(wh, NOW)) == ["body_states_quarantine", "body_states_store"]
    assert len(wh.layers()["body_states_store"]) == 1
    assert sorted(r.body_id for r in wh.read("body_states_store", schemas.BODY_STATES).collect()) == [20, 21]
    assert maintenance.compact_layered(wh, NOW) == []
