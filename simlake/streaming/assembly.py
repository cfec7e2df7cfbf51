"""Continuous intake of run headers, steps and bodies that arrive separately and in any order.

Every micro-batch checks its rows by their own rules.  Good rows wait in the warehouse, bad ones
are set aside with the rules they break, in one commit named after the micro-batch.  Then the
waiting rows whose parent is stored move on to the store: a step once its run's header is there,
a body once its step is.  The others go on waiting, also for later calls.  A job that stops in
between loses nothing, as each move is one commit too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.plans import ingest
from simlake.plans.whole_runs import PARSED_START
from simlake.sources import schemas
from simlake.sources.store import stream_source
from simlake.sources.warehouse import Warehouse, batch_name

# Rows in the form in which they wait: headers with their start time parsed.
ROWS = {"sim_runs": schemas.RUN_STORE, "sim_steps": schemas.SIM_STEPS, "body_states": schemas.BODY_STATES}
PARENTS = {"sim_steps": ("sim_runs", ["run_id"]), "body_states": ("sim_steps", ["run_id", "step"])}


def _checked(table: str, rows: DataFrame) -> DataFrame:
    """The rows with the rules of their own that they break."""
    if table == "sim_runs":
        return ingest.validate_runs(rows)
    if table == "sim_steps":
        return ingest.validate_steps(rows, None)
    return ingest.validate_bodies(rows, None, keep_columns=True)


def _refused(table: str):
    return schemas.T.StructType([*ROWS[table].fields, schemas.T.StructField("rules", schemas.T.ArrayType(schemas.S))])


def take_in(warehouse: Warehouse, table: str, rows: DataFrame, batch_id: str) -> None:
    """Let the good rows of one micro-batch wait and set the others aside."""
    if warehouse.batch(batch_id) is not None:
        return
    batch = warehouse.begin(batch_id, "assemble_runs")
    checked = batch.stage(f"_{table}_checked", _checked(table, rows), publish=False)
    columns, keys = schemas.columns(ROWS[table]), schemas.KEYS[table]
    refused = checked.where("not accepted").select(*columns, "rules")
    held = warehouse.read(f"{table}_refused", _refused(table))
    if held is not None:
        refused = refused.join(held.select(*keys), keys, "left_anti")
    batch.write(f"{table}_waiting", checked.where("accepted").select(*columns), append=True)
    batch.write(f"{table}_refused", refused, compact=True, append=True)
    batch.commit()


def settle(warehouse: Warehouse) -> None:
    """Move every waiting row whose parent is stored to the store, headers first, in one commit."""
    batch = warehouse.begin(f"assemble_settle-{len(warehouse.batches('assemble_settle-')):08d}", "assemble_runs")
    arrived = {}
    for table, schema in ROWS.items():
        waiting = warehouse.read(f"{table}_waiting", schema)
        if waiting is None:
            continue
        if len(warehouse.layers()[f"{table}_waiting"]) > 1:  # each delivery holds a key once
            waiting = waiting.dropDuplicates(schemas.KEYS[table])
        if table in PARENTS:
            parent, keys = PARENTS[table]
            stored = warehouse.read(f"{parent}_store", ingest.STORES[parent])
            known = [df.select(*keys) for df in (stored, arrived.get(parent)) if df is not None]
            if not known:
                continue
            parents = reduce(DataFrame.unionByName, known).distinct().withColumn("ready", F.lit(True))
            waiting = waiting.join(parents, keys, "left")
        else:
            waiting = waiting.withColumn("ready", F.lit(True))
        # Written first: children look up the parents that arrive with them, and the rows that
        # move and those that stay are read from one copy.
        told = batch.stage(f"_{table}_told", waiting, publish=False)
        arrived[table] = told.where("ready").select(*schemas.columns(schema))
        ingest.append_new(batch, table, arrived[table])
        batch.write(f"{table}_waiting", told.where("ready is null").select(*schemas.columns(schema)), compact=True)
    if arrived:
        batch.commit()


def run_parts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per run of which anything has arrived: the state of its header, and its steps and bodies that
    are stored, waiting and refused."""
    kinds = {"sim_runs": "header", "sim_steps": "steps", "body_states": "bodies"}
    tallies = [spark.createDataFrame([], "run_id long, part string, n long")]
    for table, kind in kinds.items():
        for state, schema in (("store", ingest.STORES[table]), ("waiting", ROWS[table]), ("refused", _refused(table))):
            rows = warehouse.read(f"{table}_{state}", schema)
            if rows is not None:
                tallies.append(rows.groupBy("run_id").agg(F.count("*").alias("n")).select(
                    "run_id", F.lit(f"{kind}_{state}").alias("part"), "n"))

    def total(part: str):
        return F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0).cast("long"))

    header = (F.when(total("header_store") > 0, F.lit("STORED")).when(total("header_refused") > 0, F.lit("REJECTED"))
              .otherwise(F.lit("MISSING")))
    return reduce(DataFrame.unionByName, tallies).groupBy("run_id").agg(header.alias("header"), *[
        total(f"{kind}_{state}").alias(f"{kind}_{name}") for kind in ("steps", "bodies")
        for state, name in (("store", "stored"), ("waiting", "waiting"), ("refused", "rejected"))])


def assemble_runs(spark: SparkSession, root: str, warehouse: Warehouse,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all files that are new under ``root`` since the last call and return :func:`run_parts`.

    Folders that hold only some of the three tables are fine.  Deliveries may come from different
    folders; each keeps its own progress in the warehouse.
    """
    for table in ROWS:
        path = f"{root.rstrip('/')}/{table}.parquet"
        try:
            folder, name = stream_source(spark, path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        reader = spark.readStream.schema(schemas.DELIVERED[table])
        if name:
            reader = reader.option("pathGlobFilter", name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        job = batch_name(f"assemble_{table}", None, source=path)

        def micro_batch(rows: DataFrame, epoch: int, table: str = table, job: str = job) -> None:
            take_in(warehouse, table, rows, f"{job}-{epoch:012d}")

        (reader.parquet(folder).writeStream.foreachBatch(micro_batch)
         .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{job}")
         .trigger(availableNow=True).start().awaitTermination())
    warehouse.refresh()
    settle(warehouse)
    return run_parts(spark, warehouse)


ASSEMBLE_RUNS_SQL = f"""
WITH r AS (SELECT run_id, bool_and(coalesce({PARSED_START} IS NOT NULL AND initial_bodies > 0 AND planned_steps > 0
                                            AND duration_s > 0, false)) AS good FROM sim_runs GROUP BY run_id),
s AS (SELECT DISTINCT s.run_id, step, coalesce(step >= 0, false) AS good, coalesce(r.good, false) AS parent
      FROM sim_steps s LEFT JOIN r USING (run_id)),
b AS (SELECT DISTINCT b.run_id, b.body_id, coalesce(s.good AND s.parent, false) AS parent,
             coalesce(length(name) BETWEEN 1 AND 100 AND mass > 0 AND density > 0 AND isfinite(pos_x) AND isfinite(pos_y)
                      AND isfinite(vel_x) AND isfinite(vel_y), false) AS good
      FROM body_states b LEFT JOIN s ON b.run_id = s.run_id AND b.step = s.step),
ids AS (SELECT run_id FROM r UNION SELECT run_id FROM s UNION SELECT run_id FROM b),
t AS (SELECT run_id, count(*) FILTER (good AND parent) AS st, count(*) FILTER (good AND NOT parent) AS wa,
             count(*) FILTER (NOT good) AS re FROM s GROUP BY run_id),
c AS (SELECT run_id, count(*) FILTER (good AND parent) AS st, count(*) FILTER (good AND NOT parent) AS wa,
             count(*) FILTER (NOT good) AS re FROM b GROUP BY run_id)
SELECT run_id, CASE WHEN r.good THEN 'STORED' WHEN NOT r.good THEN 'REJECTED' ELSE 'MISSING' END AS header,
       coalesce(t.st, 0) AS steps_stored, coalesce(t.wa, 0) AS steps_waiting, coalesce(t.re, 0) AS steps_rejected,
       coalesce(c.st, 0) AS bodies_stored, coalesce(c.wa, 0) AS bodies_waiting, coalesce(c.re, 0) AS bodies_rejected
FROM ids LEFT JOIN r USING (run_id) LEFT JOIN t USING (run_id) LEFT JOIN c USING (run_id)
"""
