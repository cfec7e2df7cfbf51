"""Streaming jobs equal their batch or sequential definitions."""

import os

import pyarrow.parquet as pq

from simlake import jobs
from simlake.plans import export
from simlake.sources.store import Store


def test_stream_ingest_equals_batch_ingest(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    streamed = {r.body_id: (r.accepted, tuple(r.rules))
                for r in jobs.ingest_bodies_stream(spark, root, f"{scratch}/a").collect()}
    batch = {r.body_id: (r.accepted, tuple(r.rules))
             for r in jobs.ingest_bodies(spark, root, f"{scratch}/b").collect()}
    assert streamed == batch
    # Running the stream again over the same files adds nothing.
    again = jobs.ingest_bodies_stream(spark, root, f"{scratch}/a")
    assert again.count() == len(streamed)


def test_export_on_arrival_equals_sequential_closing(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    got = {r.run_id: (r.status, r.attempts, r.closed_by)
           for r in jobs.export_on_arrival(spark, root, f"{scratch}/w").collect()}
    # Brute force: process arrivals one at a time in (received_at, run_id) order.
    runs = pq.read_table(f"{root}/sim_runs.parquet").to_pylist()
    first = {}
    for r in runs:
        if r["run_id"] not in first or r["received_at"] < first[r["run_id"]]:
            first[r["run_id"]] = r["received_at"]
    order = sorted(first, key=lambda k: (first[k], k))
    ledger = {r["run_id"]: [r["status"], r["attempts"], None]
              for r in pq.read_table(f"{root}/export_ledger.parquet").to_pylist()}
    outcome = {r.run_id: r.outcome for r in export.decisions(Store(spark, root)).collect()}
    arrived = []
    for run in order:
        ledger.setdefault(run, ["PENDING", 0, None])
        lower = [a for a in arrived if a < run]
        arrived.append(run)
        if not lower:
            continue
        pred = max(lower)
        state = ledger[pred]
        if state[0] == "SUCCESS":
            continue
        o = outcome[pred]
        state[2] = run
        if o == "NO_STEPS":
            state[0] = "PENDING"
        elif o == "TOO_FEW_BODIES":
            state[0] = "SUCCESS"
        elif o == "REJECTED":
            state[0], state[1] = "FAILED", state[1] + 1
        else:
            state[0], state[1] = "SUCCESS", state[1] + 1
    want = {run: tuple(ledger[run]) for run in first}
    assert got == want


def _split(spark, df, folder, parts, order):
    """Write ``df`` cut into ``parts`` folders of one file each, in ``order``."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_ingest_resumes_and_ignores_redelivery(spark, data_root, scratch):
    import glob
    import shutil
    from simlake.plans import ingest
    from simlake.sources.warehouse import Warehouse
    from simlake.streaming.bodies import ingest_bodies_stream
    root = os.path.join(data_root, "sf0.001")
    store = Store(spark, root)
    staged = _split(spark, store.body_states, f"{scratch}/parts", 3, ["body_id"])
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def deliver(part, name):
        (src,) = glob.glob(f"{part}/*.parquet")
        shutil.copy(src, f"{landing}/{name}.parquet")

    wh = Warehouse(spark, f"{scratch}/w")
    deliver(staged[0], "a")
    deliver(staged[1], "b")
    first = ingest_bodies_stream(spark, store, wh, landing, max_files_per_trigger=1).count()
    deliver(staged[2], "c")
    deliver(staged[0], "d")  # the first file delivered again
    report = ingest_bodies_stream(spark, store, wh, landing, max_files_per_trigger=1)
    batch = ingest.validate_bodies(store.body_states, store.sim_steps)
    got = sorted((r.body_id, r.accepted, tuple(r.rules)) for r in report.collect())
    want = sorted((r.body_id, r.accepted, tuple(r.rules)) for r in batch.collect())
    assert 0 < first < len(want)
    assert got == want
    from simlake.sources import schemas
    accepted = wh.read("body_states_store", schemas.BODY_STATES)
    assert accepted.count() == accepted.select("body_id").distinct().count() == sum(1 for r in got if r[1])


def test_export_on_arrival_does_not_depend_on_batches(spark, data_root, scratch):
    from simlake.sources.warehouse import Warehouse
    from simlake.streaming import arrival
    root = os.path.join(data_root, "sf0.001")
    store = Store(spark, root)
    folder = f"{scratch}/runs"
    _split(spark, store.sim_runs, folder, 4, ["received_at", "run_id"])
    # Each part becomes one file of the landing folder, in arrival order.
    import glob
    import shutil
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, part in enumerate(sorted(glob.glob(f"{folder}/part-*"))):
        (src,) = glob.glob(f"{part}/*.parquet")
        shutil.copy(src, f"{landing}/{i:03d}.parquet")
    wh_many = Warehouse(spark, f"{scratch}/many")
    arrival.export_on_arrival(spark, store, wh_many, landing, max_files_per_trigger=1)
    many = {r.run_id: tuple(r[1:]) for r in arrival.arrival_ledger(wh_many, store).collect()}
    one = {r.run_id: tuple(r[1:]) for r in jobs.export_on_arrival(spark, root, f"{scratch}/one").collect()}
    assert many == one
