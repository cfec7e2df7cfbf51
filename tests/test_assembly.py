"""A run delivered in parts and in any order ends up whole.  All rows are made up."""

import itertools

import pytest

from simlake import jobs
from simlake.sources import schemas
from simlake.sources.warehouse import Warehouse

RUNS = [(1, "2026-01-01", 5, 9, 1, None), (2, "never", 5, 9, 1, None)]
STEPS = [(1, 0), (1, 3), (2, 0), (1, -1), (3, 0)]
BODIES = [(i, run, step, name, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0) for i, (run, step, name) in enumerate(
    [(1, 0, "a"), (1, 3, "b"), (1, 4, "c"), (1, 3, ""), (2, 0, "d")], 1)]
PARTS = {"sim_runs": (RUNS, schemas.SIM_RUNS), "sim_steps": (STEPS, schemas.SIM_STEPS), "body_states": (BODIES, schemas.BODY_STATES)}
WHOLE = [(1, "STORED", 2, 0, 1, 2, 1, 1), (2, "REJECTED", 0, 1, 0, 0, 1, 0), (3, "MISSING", 0, 1, 0, 0, 0, 0)]


@pytest.mark.parametrize("order", [("body_states", "sim_steps", "sim_runs"), ("sim_steps", "sim_runs", "body_states")])
def test_order_of_deliveries_changes_nothing(spark, scratch, order):
    for table in order:
        rows, schema = PARTS[table]
        spark.createDataFrame(rows + rows, schema).write.parquet(f"{scratch}/in/{table}.parquet")
        got = jobs.assemble_runs(spark, f"{scratch}/in", f"{scratch}/w", max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == WHOLE
    # A repeated delivery as new files, and a call without any, store no row twice.
    for table, (rows, schema) in itertools.islice(PARTS.items(), 3):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/in/{table}.parquet")
    for _ in range(2):
        assert sorted(map(tuple, jobs.assemble_runs(spark, f"{scratch}/in", f"{scratch}/w").collect())) == WHOLE
    refused = Warehouse(spark, f"{scratch}/w").read("body_states_refused", schemas._struct(
        ("body_id", schemas.L), ("rules", schemas.T.ArrayType(schemas.S))))
    assert [tuple(r) for r in refused.collect()] == [(4, ["name_length"])]
