"""Physical plans: filters and column lists reach the Parquet scan, no row-at-a-time Python,
and nothing reaches a single partition except the one-row-per-partition output of a partial
aggregate (global counts and sums)."""

import os

import pytest

from simlake import jobs
from simlake.plans import trajectories
from simlake.sources.store import Store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def store(spark, data_root):
    return Store(spark, os.path.join(data_root, "sf0.01"))


def test_run_and_step_filters_reach_the_scan(store):
    plan = plan_of(trajectories.bodies_at_step(store, run_ids=[1001, 1002], step=0))
    assert "PushedFilters: [" in plan
    scan = [line for line in plan.splitlines() if "body_states" in line][0]
    assert "In(run_id" in scan and "EqualTo(step,0)" in scan


def test_unused_columns_are_not_read(store):
    plan = plan_of(trajectories.final_state_energy(store))
    scan = [line for line in plan.splitlines() if "body_states" in line][0]
    assert "density" not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("name", ["final_state_energy", "run_history", "bodies_enriched", "run_census",
                                  "duplicate_keys", "orphan_rows", "catalog_summary", "export_decisions",
                                  "energy_drift", "merger_history", "reviewer_activity"])
def test_no_python_and_no_single_partition(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    funnels = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert all("HashAggregate" in child and "partial_" in child for child in funnels), funnels


def test_clustered_body_table_prunes_run_ranges(spark, data_root, scratch):
    from simlake import jobs
    from simlake.sources.warehouse import Warehouse
    root = os.path.join(data_root, "sf0.01")
    jobs.write_clustered(spark, root, f"{scratch}/w", run_range_width=100)
    clustered = Store(spark, root, Warehouse(spark, f"{scratch}/w"), run_range_width=100)
    df = trajectories.bodies_at_step(clustered, run_ids=[1001, 1002], step=0)
    scan = [line for line in plan_of(df).splitlines() if "PartitionFilters" in line][0]
    assert "run_range" in scan.split("PartitionFilters:")[1].split("]")[0]
    plain = trajectories.bodies_at_step(Store(spark, root), run_ids=[1001, 1002], step=0)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, plain.collect()))
