"""Export on arrival: each run header arriving on a stream registers itself in the ledger
and closes its predecessor, the greatest run id below it among the runs that arrived earlier.

A closed run that is not yet a SUCCESS is exported at ``now`` on the complete tables.  Its
outcome therefore depends only on the run, so k closings of one run in a micro-batch reduce
to one set-based update: a run that becomes SUCCESS (exported, or skipped for too few
bodies) is exported once, by its first closer; a run that stays PENDING (no steps) or FAILED
(a catalog rule fails) is attempted by every closer, and its attempts grow by k on failure.

Finding predecessors is an "all nearest smaller values" problem: in run-id order, the nearest
earlier id whose arrival came first.  Earlier micro-batches contribute the greatest stored id
below each arrival, and arrivals of the same micro-batch are compared bit by bit of their
arrival number.  Both use bucketed lookups whose window groups have a fixed greatest size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.operators.ordering import greatest_marked_below
from simlake.operators.ranking import consecutive_rank
from simlake.plans import export
from simlake.plans.catalog import open_catalog
from simlake.plans.export import EXPORTED, REJECTED, TOO_FEW_BODIES
from simlake.policy import DEFAULT, PENDING, SUCCESS
from simlake.session import DEFAULT_NOW
from simlake.sources import schemas
from simlake.sources.store import Store, stream_source
from simlake.sources.warehouse import Warehouse

ARRIVALS = "arrivals"
CLOSINGS = "closings"


def previous_smaller(df: DataFrame, key: str = "run_id", order: str = "seq") -> DataFrame:
    """For rows with unique ``key`` and unique ``order``: ``prev_key``, the greatest key
    below each row's key among rows with a smaller ``order`` (null when none).

    Of two different numbers, the smaller one has a 0 at the highest bit where they differ, and
    the larger one a 1.  So for each bit, rows are grouped by the bits above it, and a row with
    a 1 looks up the greatest key below its own among the rows with a 0.  The greatest answer
    over all bits is the result.  Each row takes part once per bit of the range of ``order``.
    """
    low, high = df.agg(F.min(order), F.max(order)).first()
    bits = 0 if low is None else (high - low).bit_length()
    if bits == 0:
        return df.select(key, F.lit(None).cast("long").alias("prev_key"))
    number = F.col(order) - F.lit(low)
    per_bit = df.select(key, F.posexplode(F.array(*[F.shiftright(number, i) for i in range(bits)])).alias("_bit", "_rest"))
    per_bit = per_bit.select(key, "_bit", F.shiftright("_rest", 1).alias("_above"), (F.col("_rest") % 2 == 1).alias("_one"))
    found = greatest_marked_below(per_bit, key, ~F.col("_one"), ["_bit", "_above"])
    return found.groupBy(key).agg(F.max(F.when(F.col("_one"), F.col("below"))).alias("prev_key"))


def greatest_below(queries: DataFrame, known: DataFrame, key: str = "run_id",
                   width_bits: int = 16) -> DataFrame:
    """For each query key, the greatest ``known`` key strictly below it (null when none), by
    the bucketed lookup of :func:`simlake.operators.ordering.greatest_marked_below`."""
    both = (known.select(F.col(key).cast("long").alias("_k"), F.lit(True).alias("_known"))
            .unionByName(queries.select(F.col(key).cast("long").alias("_k"), F.lit(False).alias("_known"))))
    found = greatest_marked_below(both, "_k", F.col("_known"), width_bits=width_bits)
    return found.filter(~F.col("_known")).select(F.col("_k").alias(key), F.col("below").alias("prev_key"))


def close_predecessors(spark: SparkSession, store: Store, warehouse: Warehouse, arrivals: DataFrame,
                       epoch: int, now: dt.datetime = DEFAULT_NOW) -> dict[str, str] | None:
    """Apply one micro-batch of arrivals: register, find predecessors, export, publish.

    ``arrivals`` holds run headers in any order; arrival order is (received_at, run_id) and
    a run seen in an earlier micro-batch (or twice) counts once.  The batch id is derived
    from ``epoch``, so a replayed micro-batch finds its commit and changes nothing.
    """
    batch_id = f"export_on_arrival-{epoch:012d}"
    if warehouse.batch(batch_id) is not None:
        return None
    store = store.with_warehouse(warehouse)
    batch = warehouse.begin(batch_id, "export_on_arrival")
    seen = warehouse.read(ARRIVALS, _ARRIVAL_SCHEMA)
    first = (arrivals.groupBy("run_id").agg(F.min("received_at").alias("received_at")))
    if seen is not None:
        first = first.join(seen.select("run_id"), "run_id", "left_anti")
    new = batch.stage("_new_arrivals", consecutive_rank(first, ["received_at", "run_id"], "seq"),
                      publish=False)
    if new.limit(1).count() == 0:
        batch.commit()
        return None
    start = 0 if seen is None else (seen.agg(F.max("seq")).first()[0] or 0)
    new = new.withColumn("seq", F.col("seq") + F.lit(start))
    in_batch = previous_smaller(new, "run_id", "seq").withColumnRenamed("prev_key", "_in_batch")
    if seen is not None:
        before = greatest_below(new.select("run_id"), seen.select("run_id")).withColumnRenamed(
            "prev_key", "_before")
        pred = in_batch.join(before, "run_id", "left").select(
            "run_id", F.greatest("_in_batch", "_before").alias("prev_key"))
    else:
        pred = in_batch.withColumnRenamed("_in_batch", "prev_key")
    closings = (pred.filter(F.col("prev_key").isNotNull())
                .join(new.select("run_id", "seq"), "run_id")
                .select(F.col("prev_key").alias("run_id"), F.col("run_id").alias("closer"), "seq"))
    closings = batch.stage("_closings", closings, publish=False)
    per_run = closings.groupBy("run_id").agg(
        F.count("*").alias("k"), F.min_by("closer", "seq").alias("first_closer"),
        F.max_by("closer", "seq").alias("last_closer"))

    # Register arrivals, then export each closed run that is not a SUCCESS.
    ledger = export.register_pending(store, new.select("run_id"))
    open_runs = per_run.join(ledger.filter(F.col("status") == SUCCESS).select("run_id"), "run_id", "left_anti")
    paths = _export_closed(spark, store, warehouse, batch, ledger, open_runs, now)
    seen_all = new.select("run_id", "received_at", "seq")
    batch.stage(ARRIVALS, seen_all, append=True)
    batch.stage(CLOSINGS, paths.withColumn("epoch", F.lit(epoch).cast("long")), append=True)
    return batch.commit()


_ARRIVAL_SCHEMA = schemas._struct(("run_id", schemas.L), ("received_at", schemas.TS), ("seq", schemas.L))
_CLOSING_SCHEMA = schemas._struct(("run_id", schemas.L), ("closed_by", schemas.L), ("epoch", schemas.L))


def _export_closed(spark: SparkSession, store: Store, warehouse: Warehouse, batch, ledger: DataFrame,
                   open_runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Export the closed runs once each, fold k closings into the ledger and the catalog, and
    stage the new ledger and catalog in ``batch``.  Returns (run_id, closed_by) rows."""
    open_runs = batch.stage("_open_runs", open_runs, publish=False)
    ids = open_runs.select("run_id")
    bodies = batch.stage("_candidate_bodies", export.candidate_bodies(store, ids), publish=False)
    decided = export.decisions(store, ids, now, DEFAULT, bodies, ledger).join(open_runs, "run_id")
    o = F.col("outcome")
    once = o.isin(TOO_FEW_BODIES, EXPORTED)
    attempts0 = F.coalesce("prev_attempts", F.lit(0).cast("long"))
    decided = decided.withColumns({
        "attempts": F.when(o == REJECTED, attempts0 + F.col("k"))
                     .when(o == EXPORTED, attempts0 + 1).otherwise(attempts0),
        "closed_by": F.when(once, F.col("first_closer")).otherwise(F.col("last_closer")),
    })
    decided = batch.stage("_decided", decided, publish=False)
    catalog = open_catalog(store)
    export.stage_catalog(batch, store, catalog, decided, bodies, ledger, now, ["run_id"])
    return decided.select("run_id", "closed_by")


def export_on_arrival(spark: SparkSession, store: Store, warehouse: Warehouse, source: str,
                      now: dt.datetime = DEFAULT_NOW, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Run the stream over the run-header files at ``source`` until all are processed.

    The warehouse's ledger is the job's state; progress is kept in a checkpoint folder inside
    the warehouse, so a stopped stream resumes where it stopped.
    """
    folder, name = stream_source(spark, source)
    reader = spark.readStream.schema(schemas.SIM_RUNS)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)

    def apply(df: DataFrame, epoch: int) -> None:
        close_predecessors(spark, store, warehouse, df, epoch, now)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{warehouse.root}/_checkpoints/export_on_arrival")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    warehouse.refresh()
    return warehouse.latest()


def arrival_ledger(warehouse: Warehouse, store: Store) -> DataFrame:
    """One row per arrived run: status, attempts and the last closer that exported it."""
    wh_store = store.with_warehouse(warehouse)
    arrived = warehouse.read(ARRIVALS, _ARRIVAL_SCHEMA).select("run_id").distinct()
    closings = warehouse.read(CLOSINGS, _CLOSING_SCHEMA)
    closed = closings.groupBy("run_id").agg(F.max_by("closed_by", "epoch").alias("closed_by"))
    ledger = wh_store.ledger.select("run_id", "status", "attempts")
    return (arrived.join(ledger, "run_id", "left").join(closed, "run_id", "left")
            .select("run_id", F.coalesce("status", F.lit(PENDING)).alias("status"),
                    F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"), "closed_by"))
