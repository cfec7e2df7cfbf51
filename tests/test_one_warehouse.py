"""Jobs that share a warehouse see each other's work: rows ingested there are exported, and every
report reads the catalog that exports and purges leave.  The runs are made up for the test."""

import datetime as dt

from simlake import jobs
from simlake.plans import ingest
from simlake.sources import schemas
from simlake.sources.store import Store
from simlake.sources.warehouse import Warehouse
from test_scenario import T, write_store

REPORTS = ["list_catalog", "review_status", "score_stats", "catalog_run_stats", "catalog_summary", "review_counts"]


def test_ingest_export_purge_and_report(spark, scratch):
    root, folder = f"{scratch}/store", f"{scratch}/warehouse"
    write_store(spark, root)
    for job in (jobs.ingest_runs, jobs.ingest_steps, jobs.ingest_bodies):
        assert job(spark, root, folder).filter("not accepted").count() == 0
    added = {
        "sim_runs": spark.createDataFrame([(7, "2026-03-10 08:00:00", 300, 150000, 60, T)], schemas.SIM_RUNS),
        "sim_steps": spark.createDataFrame([(7, 150000)], schemas.SIM_STEPS),
        "body_states": spark.createDataFrame([(9000 + i, 7, 150000, f"new-{i}", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)
                                              for i in range(3)], schemas.BODY_STATES)}
    for table, rows in added.items():
        warehouse = Warehouse(spark, folder)
        ingest.ingest(spark, Store(spark, root, warehouse), warehouse, table, rows=rows, batch_id=f"late {table}")
    assert jobs.final_state(spark, root, folder, run_ids=[7]).count() == 3

    first = jobs.export_runs(spark, root, folder, now=T, run_ids=[2, 7]).collect()
    assert {(r.run_id, r.outcome, r.final_body_count) for r in first} == {(2, "EXPORTED", 6), (7, "EXPORTED", 3)}
    assert [r.run_id for r in jobs.list_catalog(spark, root, folder).collect()] == [2, 7]

    later = T + dt.timedelta(days=8)
    jobs.export_runs(spark, root, folder, now=later, run_ids=[4])
    assert jobs.purge_expired(spark, root, folder, now=later).first().runs_removed == 2
    for report in REPORTS:
        assert [r.run_id for r in getattr(jobs, report)(spark, root, folder).collect()] == [4], report

    jobs.cascade_delete(spark, root, folder, run_ids=[7])
    assert jobs.final_state(spark, root, folder, run_ids=[7]).count() == 0
    assert jobs.list_runs(spark, root, folder).count() == 6


def test_second_command_line_export_adds_nothing(spark, scratch):
    write_store(spark, f"{scratch}/store")
    call = ["export_runs", f"{scratch}/store", "--warehouse", f"{scratch}/warehouse", "--now", "2026-03-10T09:30"]
    jobs.main([*call, "--out", f"{scratch}/first"])
    published = Warehouse(spark, f"{scratch}/warehouse").layers()
    jobs.main([*call, "--out", f"{scratch}/second"])
    assert Warehouse(spark, f"{scratch}/warehouse").layers() == published
    assert spark.read.parquet(f"{scratch}/first").count() == 6
