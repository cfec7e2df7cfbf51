"""Continuous ingest of body-state files with the batch ingest's validation.

Each micro-batch is validated against the step table (read whole), collapsed to one row per
body id, and compared with the bodies already reported, so a re-delivered file adds nothing.
The report is written in files that each hold few run ranges, so that comparison skips the files
of other ranges by their statistics instead of reading the whole history.
Accepted bodies are appended to the body store, rejected ones to the quarantine, and every
new body id to the ingest report, all in one commit named after the micro-batch, so a
replayed micro-batch after a failure finds its commit and writes nothing twice.  Progress
lives in the stream's checkpoint inside the warehouse; a restarted stream resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.plans.ingest import (INGEST_BODIES_SQL, RUN_RANGE_WIDTH, known_parents, run_range, touched,
                                  validate_bodies)
from simlake.sources import schemas
from simlake.sources.store import Store, stream_source
from simlake.sources.warehouse import Warehouse

REPORT = "body_states_report"
STORE = "body_states_store"
QUARANTINE = "body_states_quarantine"

REPORT_SCHEMA = schemas._struct(("body_id", schemas.L), ("run_id", schemas.L), ("step", schemas.I),
                                ("name", schemas.S), ("accepted", schemas.T.BooleanType()),
                                ("rules", schemas.T.ArrayType(schemas.S)))
# The report as stored, with the run range that its files are ordered by.
STORED_REPORT = schemas.T.StructType([*REPORT_SCHEMA.fields, schemas.T.StructField("run_range", schemas.L)])


def ingest_micro_batch(store: Store, warehouse: Warehouse, bodies: DataFrame, epoch: int,
                       run_range_width: int = RUN_RANGE_WIDTH) -> None:
    batch_id = f"ingest_bodies_stream-{epoch:012d}"
    if warehouse.batch(batch_id) is not None:
        return
    batch = warehouse.begin(batch_id, "ingest_bodies_stream")
    rows = bodies.withColumn("run_range", run_range(run_range_width))
    reported = warehouse.read(REPORT, STORED_REPORT)
    if reported is not None:
        keys = ["run_range", "run_id", "step", "body_id"]
        rows = rows.join(touched(reported.select(*keys), rows), keys, "left_anti")
    # Validated once with every column kept; report, store and quarantine read the copy.
    labelled = batch.stage("_new_bodies", validate_bodies(rows, known_parents(
        store, warehouse, "sim_steps", ["run_id", "step"]), keep_columns=True), publish=False)
    ranged = labelled.withColumn("run_range", run_range(run_range_width))
    batch.write(REPORT, ranged.select(*schemas.columns(STORED_REPORT)).repartitionByRange("run_range", "run_id", "body_id"),
                append=True)
    batch.write(STORE, ranged.filter("accepted").select(*schemas.columns(schemas.BODY_STATES), "run_range"),
                compact=True, append=True, partition_by=["run_range"])
    batch.write(QUARANTINE, labelled.filter(~F.col("accepted")).drop("accepted"), compact=True, append=True)
    batch.commit()


def ingest_bodies_stream(spark: SparkSession, store: Store, warehouse: Warehouse, source: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every body-state file under ``source`` (availableNow) and return the report."""
    folder, name = stream_source(spark, source)
    reader = spark.readStream.schema(schemas.BODY_STATES)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch: ingest_micro_batch(store, warehouse, df, epoch))
             .option("checkpointLocation", f"{warehouse.root}/_checkpoints/ingest_bodies_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    warehouse.refresh()
    report = warehouse.read(REPORT, STORED_REPORT)
    if report is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report.select(*schemas.columns(REPORT_SCHEMA))


# The streamed result equals the batch ingest's report.
INGEST_BODIES_STREAM_SQL = INGEST_BODIES_SQL
