"""Data that arrives in parts, whole runs, the archive and the catalog built in one job.  All rows are made up."""

import datetime as dt

import pytest

from simlake.operators.integrity import ROW_KEYS
from simlake.plans import build, export, ingest, reconcile, reviews, whole_runs
from simlake.plans.catalog import open_catalog
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse
from test_scenario import REVIEWS, T, write_store

RAW = ("sim_runs", "sim_steps", "body_states")


@pytest.fixture()
def delivery(spark, scratch):
    """Append rows to a delivered table of the store."""
    def add(name, rows):
        path = f"{scratch}/store/{name}.parquet"
        schema = schemas.PURGED_RUNS if name == "purged_runs" else schemas.DELIVERED[name]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
        spark.catalog.refreshByPath(path)
    return add


def body(i, run, step, mass=1e24):
    return (i, run, step, f"late-{i}", mass, 1e9, 1e9, 1.0, 2.0, 5000.0)


def late_run(run, first_body):
    return {"sim_runs": [(run, "2026-03-09 10:00:00", 300, 150000, 60, T)], "sim_steps": [(run, 0), (run, 9)],
            "body_states": [body(first_body + i, run, 9) for i in range(3)]}


def stored(wh, table):
    return wh.read(f"{table}_store", ingest.STORES[table])


def test_a_run_in_three_parts_ends_up_whole(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    for table, rows in late_run(7, 900).items():  # each delivery holds one table's rows only
        for name in RAW:
            spark.createDataFrame(rows if name == table else [], schemas.DELIVERED[name]).write.parquet(
                f"{scratch}/{table}/{name}.parquet")
        ingest.ingest(spark, Store(spark, f"{scratch}/{table}"), wh, table)
    assert [stored(wh, name).count() for name in RAW] == [1, 2, 3]


def test_strict_ingest_names_the_rules_and_stores_nothing(spark, scratch, delivery):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    delivery("body_states", [body(900, 1, 77), body(901, 1, 0, mass=0.0)])
    with pytest.raises(ingest.BrokenRules, match="mass_positive, step_known"):
        ingest.ingest(spark, store, wh, "body_states", strict=True)
    with pytest.raises(ingest.BrokenRules, match="mass_positive, step_known"):
        whole_runs.ingest_whole_runs(store, wh, strict=True)
    assert not wh.latest()


def test_whole_runs_or_nothing(spark, scratch, delivery):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    delivery("body_states", [body(900, 1, 77), body(901, 2, 0, mass=0.0), body(902, 99, 0)])

    def verdicts():
        paths = whole_runs.ingest_whole_runs(store, wh)
        return {r.run_id: r for r in wh.read_path(paths["run_verdicts"]).collect()}
    got = verdicts()
    assert {i for i, r in got.items() if r.accepted} == {3, 4, 5, 6}
    assert (got[1].broken, got[1].step_count, got[1].body_count) == (["step_known"], 2, 11)
    assert got[2].broken == ["mass_positive"] and got[99].broken == ["run_known", "step_known"]
    bodies = stored(wh, "body_states").count()
    assert {r.run_id for r in stored(wh, "body_states").select("run_id").distinct().collect()} == {3, 4, 5, 6}
    for table, rows in late_run(7, 910).items():
        delivery(table, rows)
    assert verdicts()[7].accepted and verdicts()[7].accepted  # the last call repeats the one before
    assert stored(wh, "body_states").count() == bodies + 3 and stored(wh, "sim_runs").count() == 5
    assert wh.read("rejected_body_states", schemas.BODY_STATES).count() == 11 + 23 + 1
    outcome = export.export(spark, Store(spark, f"{scratch}/store", wh), wh, run_ids=[7], now=T)
    assert [r.outcome for r in wh.read_path(outcome["export_outcomes"]).collect()] == ["EXPORTED"]


def test_later_runs_and_reviews_count_at_the_same_time(spark, scratch, delivery):
    store = write_store(spark, f"{scratch}/store", REVIEWS)
    wh = Warehouse(spark, f"{scratch}/warehouse")

    def outcomes():
        return wh.read_path(export.export(spark, store, wh, now=T)["export_outcomes"]).count()

    def confirmed():
        return wh.read_path(reviews.add_reviews(store, wh, T)["review_confirmations"]).where("accepted").count()
    assert (outcomes(), confirmed()) == (6, 4)
    for table, rows in late_run(7, 900).items():
        delivery(table, rows)
    delivery("review_inbox", [(9, 7, T, "reviewer-01", 5, None)])
    assert (outcomes(), confirmed(), outcomes(), confirmed()) == (7, 5, 7, 5)
    runs = open_catalog(store.with_warehouse(wh)).runs
    assert runs.where("run_id = 7").first().status == "OF_INTEREST"
    assert wh.read("reviews", schemas.REVIEWS).count() == 5


def test_a_retry_is_not_repeated(spark, scratch, delivery):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    delivery("export_ledger", [(1, T - dt.timedelta(hours=2), "FAILED", 2, None, None, None)])
    for _ in range(2):  # run 1 breaks a catalog rule, so it fails again
        export.retry_failed(spark, store, wh, T)
        (row,) = wh.read_path(export.retries(wh, "retry_failed", T)).collect()
        assert (row.run_id, row.outcome, row.attempts) == (1, "REJECTED", 3)
    assert wh.read("export_ledger", schemas.EXPORT_LEDGER).first().attempts == 3
    export.retry_failed(spark, store, wh, T + dt.timedelta(hours=1))
    assert wh.read("export_ledger", schemas.EXPORT_LEDGER).first().attempts == 4


def test_archive_moves_whole_runs_once(spark, scratch, delivery):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    delivery("export_ledger", [(run, T, status, 1, None, None, None)
                               for run, status in [(1, "FAILED"), (2, "SUCCESS"), (5, "SUCCESS")]])
    delivery("body_states", [body(900, 2, 77), body(900, 2, 77)])
    before = {name: set(store.table(name).select(*ROW_KEYS[name]).collect()) for name in RAW}
    at = T + dt.timedelta(days=13)  # headers came a day before T
    assert wh.read_path(whole_runs.archive_runs(store, wh, at, 14)).count() == 0
    for _ in range(2):
        report = wh.read_path(whole_runs.archive_runs(store, wh, at + dt.timedelta(seconds=1), 14)).collect()
        assert sorted((r.run_id, r.step_count, r.body_count) for r in report) == [(2, 3, 23), (5, 2, 17)]
        for name in RAW:
            raw = store.with_warehouse(wh).table(name).select(*ROW_KEYS[name]).collect()
            moved = whole_runs.archived(wh, name).select(*ROW_KEYS[name]).collect()
            assert not set(raw) & set(moved) and set(raw) | set(moved) == before[name]
            assert len(moved) == len(set(moved))
    assert whole_runs.archived(wh, "body_states", [5]).count() == 17


def test_ledger_repair_and_growth(spark, scratch, delivery):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    day = dt.timedelta(days=1)
    delivery("export_ledger", [(run, None, "SUCCESS", 2, None, None, None) for run in (2, 3, 4, 5, 99)]
             + [(6, None, "PENDING", 0, None, None, None)])
    delivery("catalog_entries", [(1, T, "a"), (2, T, "a"), (6, T + 2 * day, "b")])
    delivery("purged_runs", [(1, 4, T - 3 * day, T)])

    def repair():
        rows = wh.read_path(reconcile.repair_ledger(store, wh)["ledger_repairs"]).collect()
        ledger = wh.read("export_ledger", schemas.EXPORT_LEDGER).collect()
        return {r.run_id: (r.finding, r.status_after) for r in rows}, {r.run_id: (r.status, r.attempts) for r in ledger}
    found, ledger = repair()
    assert found == {1: ("UNRECORDED", "SUCCESS"), 2: ("EXPORTED", "SUCCESS"), 3: ("SKIPPED", "SUCCESS"),
                     4: ("PURGED", "SUCCESS"), 5: ("LOST", "FAILED"), 6: ("UNRECORDED", "SUCCESS"),
                     99: ("UNKNOWN_RUN", "SUCCESS")}
    assert ledger == {1: ("SUCCESS", 0), 2: ("SUCCESS", 2), 3: ("SUCCESS", 2), 4: ("SUCCESS", 2), 5: ("FAILED", 2),
                      6: ("SUCCESS", 0), 99: ("SUCCESS", 2)}
    again, same = repair()
    assert same == ledger and all(status == ledger[run][0] for run, (_, status) in again.items())
    growth = [tuple(r)[1:] for r in reconcile.catalog_growth(store).orderBy("day").collect()]
    assert growth == [(1, 0, 1, 0), (0, 0, 1, 0), (0, 0, 1, 0), (2, 1, 2, 0), (0, 0, 2, 0), (1, 0, 3, 0)]


def test_catalog_is_built_and_grows(spark, scratch, delivery):
    store = write_store(spark, f"{scratch}/store", REVIEWS)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    # Delivered catalog and ledger rows of before play no part: all stores start empty.
    delivery("catalog_entries", [(1, T, "old")])
    delivery("export_ledger", [(2, T, "SUCCESS", 1, None, None, None)])

    def built():
        return {r.run_id: r for r in build.build_catalog(store, wh, T).collect()}
    got = built()
    assert {i: (r.last_step, r.final_body_count, r.review_count, r.status) for i, r in got.items()} == {
        2: (120000, 6, 1, "OF_INTEREST"), 4: (480000, 3, 1, "OF_INTEREST"), 5: (310000, 7, 2, "OF_INTEREST"),
        6: (101000, 5, 0, "PENDING")}
    assert got[4].kinetic_energy == pytest.approx(0.5 * (2.0e20 * 500 + 4.0e18 * 90000 + 5.0e17 * 1600))
    assert wh.read("export_ledger", schemas.EXPORT_LEDGER).count() == 6
    for table, rows in late_run(7, 900).items():
        delivery(table, rows)
    assert sorted(built()) == [2, 4, 5, 6, 7]

    def written():
        return [sorted(wh.read(name, schema).collect(), key=str) for name, schema in (
            ("export_history", schemas.EXPORT_HISTORY), ("export_ledger", schemas.EXPORT_LEDGER))]
    before = written()
    assert sorted(built()) == [2, 4, 5, 6, 7]
    assert written() == before and [len(x) for x in before] == [5, 7]
