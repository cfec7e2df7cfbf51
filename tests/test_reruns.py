"""Later calls into the same warehouse do their own work, and exact reruns add nothing."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from simlake.operators import integrity
from simlake.plans import export, ingest, model
from simlake.sources import layout, lineage, schemas
from simlake.sources.warehouse import Warehouse
from test_scenario import T, write_store


def test_second_delivery_is_stored(spark, scratch):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")

    def stored():
        ingest.ingest(spark, store, wh, "sim_runs")
        return wh.read("sim_runs_store", schemas.RUN_STORE).count()
    assert stored() == 6
    more = spark.createDataFrame([(7, "2026-03-10 08:00:00", 300, 150000, 60, T)], schemas.SIM_RUNS)
    more.write.mode("append").parquet(f"{scratch}/store/sim_runs.parquet")
    spark.catalog.refreshByPath(f"{scratch}/store/sim_runs.parquet")
    assert stored() == 7
    assert stored() == 7


def test_second_set_of_ids_is_exported(spark, scratch):
    store = write_store(spark, f"{scratch}/store")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    for run in (2, 4):
        paths = export.export(spark, store, wh, spark.createDataFrame([(run,)], "run_id long"), now=T)
        assert [r.run_id for r in wh.read_path(paths["export_outcomes"]).collect()] == [run]


def test_two_runs_cannot_get_one_id(spark, scratch):
    with pytest.raises(ValueError):
        integrity.cascade_rekey(write_store(spark, f"{scratch}/store"), {1: 7, 2: 7})


def test_means_of_many_rows_round_half_up(spark):
    rows = spark.createDataFrame([(100, 2_000_001), (1, 8), (3, 0)], "total long, n long")
    got = [r[0] for r in rows.select(model.mean_half_up(F.col("total"), F.col("n"), 4)).collect()]
    assert [None if x is None else str(x) for x in got] == ["0.0000", "0.1250", None]


def test_clustered_files_are_sorted(spark, scratch):
    bodies = write_store(spark, f"{scratch}/store").bodies.orderBy(F.rand(1))
    layout.clustered(bodies, 2, 2).write.partitionBy("run_range").parquet(f"{scratch}/out")
    files = glob.glob(f"{scratch}/out/*/*.parquet")
    assert files
    for file in files:
        rows = [(r["run_id"], r["step"], r["name"]) for r in pq.ParquetFile(file).read().to_pylist()]
        assert rows == sorted(rows)


def test_ranks_need_a_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(lineage, "checkpoint_dir", lambda session: None)
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda context: None)
    with pytest.raises(RuntimeError):
        lineage.cut_lineage(spark.range(3))
