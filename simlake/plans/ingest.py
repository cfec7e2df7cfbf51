"""Ingest: validate delivered run headers, steps and body states, append the accepted rows to
the stores and quarantine the rest with the names of the rules they break.

Validation never drops a row silently: every distinct delivered row appears in the report,
accepted or with its broken rules.  The stores are append-only layers of a warehouse; rows
whose key is already stored are not appended again, so a rerun or a re-delivered file adds
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.functions.rules import broken
from simlake.functions.text import code_points, parse_started_at, plain_name, same_name
from simlake.operators.ranking import consecutive_rank
from simlake.policy import DEFAULT, Policy
from simlake.sources import schemas
from simlake.sources.store import Store, one_copy
from simlake.sources.warehouse import Batch, Warehouse, batch_name, content_mark

QUARANTINE = "quarantine"
# Ingested tables as stored; bodies also carry their run-range directory.
STORES = {"sim_runs": schemas.RUN_STORE, "sim_steps": schemas.SIM_STEPS,
          "body_states": schemas._struct(*((f.name, f.dataType) for f in schemas.BODY_STATES), ("run_range", schemas.L))}
# Width of the run-range directories of the body store.
RUN_RANGE_WIDTH = 100
BODY_REPORT = ["body_id", "run_id", "step", "name", "accepted", "rules"]


def _report(df: DataFrame, rules) -> DataFrame:
    return df.withColumn("rules", rules).withColumn("accepted", F.size("rules") == 0)


def validate_runs(runs: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """One row per distinct run id: parsed start, copied columns, accepted and broken rules.

    Under a policy that checks run sizes on ingest, the catalog's size rules apply too
    (initial bodies at least 200, planned steps 100,000 to 500,000)."""
    parsed = runs.dropDuplicates(["run_id"]).withColumn("started_at", parse_started_at("started_at"))
    checks = [
        ("started_at_missing", F.col("started_at").isNotNull()),
        ("initial_bodies_positive", F.col("initial_bodies") > 0),
        ("planned_steps_positive", F.col("planned_steps") > 0),
        ("duration_positive", F.col("duration_s") > 0),
    ]
    if policy.size_rules_on_ingest:
        checks += [("initial_bodies_size", F.col("initial_bodies") >= 200),
                   ("planned_steps_range", F.col("planned_steps").between(100_000, 500_000))]
    rules = broken(checks)
    return _report(parsed, rules).select(
        "run_id", "started_at", "initial_bodies", "planned_steps", "duration_s", "received_at",
        "accepted", "rules")


def _with_known(rows: DataFrame, parents: DataFrame | None, keys: list[str]) -> DataFrame:
    """``rows`` with ``_known``: whether the parent exists.  Without ``parents`` it always does."""
    if parents is None:
        return rows.withColumn("_known", F.lit(True))
    return rows.join(parents.select(*keys).distinct().withColumn("_known", F.lit(True)), keys, "left")


def validate_steps(steps: DataFrame, runs: DataFrame | None) -> DataFrame:
    """One row per distinct (run_id, step): the run must have a header, the step be ≥ 0.
    With None for ``runs`` only the step itself is checked."""
    rows = _with_known(steps.distinct(), runs, ["run_id"])
    rules = broken([
        ("run_known", F.col("_known").isNotNull()),
        ("step_nonnegative", F.col("step") >= 0),
    ])
    return _report(rows, rules).select("run_id", "step", "accepted", "rules")


def validate_bodies(bodies: DataFrame, steps: DataFrame | None, policy: Policy = DEFAULT,
                    keep_columns: bool = False) -> DataFrame:
    """One row per distinct body id with the body rules (and, under unique names, the name
    rule: among equal names of one run and step the lowest body id keeps the name).
    ``keep_columns`` keeps every body column beside the verdict.  With None for ``steps`` only
    the body itself is checked."""
    # Dealt by body id once, for the copies and for the join with the ids that keep their name.
    rows = one_copy(bodies.repartition("body_id"))
    if policy.unique_body_names:
        rows = rows.join(name_keepers(bodies), "body_id", "left")
    rows = _with_known(rows, steps, ["run_id", "step"])
    finite = (physics.finite("pos_x") & physics.finite("pos_y")
              & physics.finite("vel_x") & physics.finite("vel_y"))
    rules = [
        ("step_known", F.col("_known").isNotNull()),
        ("name_length", code_points("name").between(1, 100)),
        ("mass_positive", F.col("mass") > 0),
        ("density_positive", F.col("density") > 0),
        ("finite_values", finite),
    ]
    if policy.unique_body_names:
        rules.append(("name_unique", F.col("_keeps_name").isNotNull()))
    cols = schemas.columns(schemas.BODY_STATES) if keep_columns else ["body_id", "run_id", "step", "name"]
    return _report(rows, broken(rules)).select(*cols, "accepted", "rules")


def name_keepers(bodies: DataFrame) -> DataFrame:
    """The lowest body id of every name in a run and step.

    Comparing names under their collation is slow and one task at a time on a machine, so only distinct
    names are compared so, to find those that are another spelling of one; the rows are then grouped
    by plain text.  Bodies keep their name from step to step, so there are far fewer names than rows.
    """
    named = bodies.select("body_id", "run_id", "step", plain_name("name").alias("_name")).dropna()
    # A group holds the spellings of one name.
    spellings = (named.select("_name").distinct().groupBy(same_name("_name").alias("_same"))
                 .agg(F.min("_name").alias("_first"), F.collect_list("_name").alias("_all"))
                 .filter(F.size("_all") > 1)
                 .select("_first", F.explode("_all").alias("_name")))
    return (named.join(spellings, "_name", "left")
            .groupBy("run_id", "step", F.coalesce("_first", "_name").alias("_name"))
            .agg(F.min("body_id").alias("body_id"))
            .select("body_id", F.lit(True).alias("_keeps_name")))


def ingest(spark: SparkSession, store: Store, warehouse: Warehouse, table: str,
           policy: Policy = DEFAULT, rows: DataFrame | None = None,
           batch_id: str | None = None, strict: bool = False, only_stored_parents: bool = False) -> dict[str, str]:
    """Validate one delivered table and append accepted rows to its store in the warehouse.

    ``table`` is ``sim_runs``, ``sim_steps`` or ``body_states``.  Publishes the validation
    report (``<table>_report``), the accepted rows appended to ``<table>_store`` and the
    rejected rows with their rules appended to ``<table>_quarantine``, in one commit.
    ``rows`` validates and appends those rows (for example literal rows made with
    ``createDataFrame``) instead of the delivered table; name the batch with ``batch_id``.
    Rows whose key is already stored are not appended again.

    A step needs a run and a body needs a step, delivered with it or stored before; with
    ``only_stored_parents`` stored ones alone count.  With ``strict`` a row that breaks a rule makes
    the job fail with :class:`BrokenRules` and stores nothing.
    """
    if rows is not None and batch_id is None:
        raise ValueError("name the batch of explicit rows with batch_id")
    delivered = store.table(table) if rows is None else rows.select(*schemas.columns(schemas.DELIVERED[table]))
    # Named by what was delivered, so that the same folder with more rows is a new batch.
    parent = {"sim_steps": ("sim_runs", ["run_id"]), "body_states": ("sim_steps", ["run_id", "step"])}.get(table)
    parents = parent and known_parents(store, warehouse, *parent, only_stored_parents)
    batch_id = batch_id or batch_name(f"ingest_{table}", None, root=store.root, policy=policy.name,
                                      rows=content_mark(delivered, delivered.columns),
                                      parents=parent and content_mark(parents, parents.columns))
    done = warehouse.batch(batch_id)
    if done is not None:
        return done
    batch = warehouse.begin(batch_id, f"ingest_{table}")
    if table == "sim_runs":
        labelled = validate_runs(delivered, policy)
        report_cols = labelled.columns
        keys, store_schema = ["run_id"], schemas.RUN_STORE
    elif table == "sim_steps":
        labelled = validate_steps(delivered, parents)
        report_cols = labelled.columns
        keys, store_schema = ["run_id", "step"], schemas.SIM_STEPS
    elif table == "body_states":
        place_bodies(batch, delivered, validate_bodies(delivered, parents, policy, keep_columns=True), strict)
        return batch.commit()
    else:
        raise ValueError(f"cannot ingest {table}")
    labelled = batch.stage(f"_{table}_validated", labelled, publish=False)
    if strict:
        refuse_broken(labelled, "rules")
    batch.write(f"{table}_report", labelled.select(*report_cols), compact=True)
    append_new(batch, table, labelled.filter("accepted").select(*schemas.columns(store_schema)))
    quarantine(batch, table, labelled, keys)
    return batch.commit()


def quarantine(batch: Batch, table: str, labelled: DataFrame, keys: list[str]) -> None:
    """Stage the rejected rows that are not in quarantine yet, with the rules they break."""
    rejected = labelled.filter(~F.col("accepted")).select(
        *[c for c in labelled.columns if c not in ("accepted", "rules")], "rules")
    held = batch.warehouse.read(f"{table}_{QUARANTINE}", rejected.schema)
    if held is not None:
        rejected = rejected.join(held.select(*keys), keys, "left_anti")
    batch.write(f"{table}_{QUARANTINE}", rejected, compact=True, append=True)


def place_bodies(batch: Batch, delivered: DataFrame, labelled: DataFrame, strict: bool = False) -> None:
    """Stage validated bodies as report, store layer and quarantine, writing every body once.

    The report keeps all columns.  Its folder ``stored=true`` holds the accepted bodies that are new,
    by run range, and is the layer of the store; only the others are read again for the quarantine.
    """
    spark, table = batch.warehouse.spark, "body_states"
    existing = batch.warehouse.read(f"{table}_store", STORES[table])
    new = F.col("accepted")
    if existing is not None:
        keys = ["run_id", "step", "body_id"]
        held = touched(existing, delivered.select(run_range(RUN_RANGE_WIDTH).alias("run_range")))
        labelled = labelled.join(held.select(*keys).distinct().withColumn("_held", F.lit(True)), keys, "left")
        new = new & F.col("_held").isNull()
    columns = [*schemas.columns(schemas.BODY_STATES), "accepted", "rules"]
    placed = labelled.select(*columns, new.alias("stored"), F.when(new, run_range(RUN_RANGE_WIDTH)).alias("run_range"))
    found = Observation()
    path = batch.write(f"{table}_report", placed.observe(
        found, F.count_if("stored").alias("stored"), F.count_if(~F.col("stored")).alias("others")),
        compact=True, partition_by=["stored", "run_range"])
    # A folder that no row belongs to does not exist.
    others = placed.select(*columns).schema
    others = (spark.read.schema(others).parquet(f"{path}/stored=false").select(*columns) if found.get["others"]
              else spark.createDataFrame([], others))
    if strict:
        refuse_broken(others, "rules")
    if found.get["stored"]:
        batch.publish(f"{table}_store", f"{path}/stored=true", append=True)
    else:
        batch.write(f"{table}_store", spark.createDataFrame([], STORES[table]), append=True)
    quarantine(batch, table, others, ["body_id"])


def append_new(batch: Batch, table: str, accepted: DataFrame) -> None:
    """Stage the accepted rows of a raw table whose key is not stored yet as a layer of its store."""
    name, warehouse = f"{table}_store", batch.warehouse
    existing = warehouse.read(name, STORES[table])
    if table != "body_states":
        if existing is not None:
            accepted = accepted.join(existing.select(*schemas.KEYS[table]), schemas.KEYS[table], "left_anti")
        batch.write(name, accepted, compact=True, append=True)
        return
    # The body store lies in run-range directories: new bodies are compared only with those
    # between the least and the greatest range they touch.
    accepted = accepted.withColumn("run_range", run_range(RUN_RANGE_WIDTH))
    if existing is not None:
        join_keys = ["run_range", "run_id", "step", "body_id"]
        accepted = accepted.join(touched(existing, accepted).select(*join_keys), join_keys, "left_anti")
    batch.write(name, accepted, compact=True, append=True, partition_by=["run_range"])


def known_parents(store: Store, warehouse: Warehouse, table: str, keys: list[str],
                  only_stored: bool = False) -> DataFrame:
    """Keys of the rows of ``table`` that ``warehouse`` stores and, unless ``only_stored``, of the delivered ones."""
    stored = warehouse.read(f"{table}_store", STORES[table])
    known = store.table(table).select(*keys)
    if only_stored:
        known = known.limit(0)
    return (known if stored is None else known.unionByName(stored.select(*keys))).distinct()


class BrokenRules(ValueError):
    """Delivered rows break rules that a strict job demands."""


def refuse_broken(labelled: DataFrame, rules: str) -> None:
    """Raise :class:`BrokenRules` naming the rules that the array column ``rules`` lists anywhere."""
    names = sorted(r[0] for r in labelled.select(F.explode(rules)).distinct().collect())
    if names:
        raise BrokenRules("nothing was stored; broken rules: " + ", ".join(names))


def as_stored(warehouse: Warehouse, name: str, df: DataFrame) -> tuple[str, DataFrame, list[str] | None]:
    """Where a rewritten raw table belongs, its rows in that form and the directory columns: the
    ingested store if the warehouse has one, else the table itself."""
    stored = f"{name}_store"
    if stored not in warehouse.latest():
        return name, df, None
    if name == "sim_runs":
        return stored, df.withColumn("started_at", F.col("started_at").cast("timestamp_ntz")), None
    if name == "body_states":
        return stored, df.withColumn("run_range", run_range(RUN_RANGE_WIDTH)), ["run_range"]
    return stored, df, None


def touched(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows between the least and the greatest ``run_range`` of the new ones."""
    low, high = new.agg(F.min("run_range"), F.max("run_range")).first()
    return stored.filter(F.col("run_range").between(F.lit(low).cast("long"), F.lit(high).cast("long")))


def run_range(width: int):
    """The start of a run's id range of ``width`` ids, the directory of stored body layers."""
    return (F.floor(F.col("run_id") / width) * width).cast("long")


def create_runs(spark: SparkSession, store: Store, warehouse: Warehouse, new: DataFrame,
                batch_id: str) -> DataFrame:
    """Give new run headers (without run ids) increasing ids after the greatest stored one,
    in arrival order (``received_at``, then input order), validate them and append the
    accepted ones to the run store.  Returns the new rows with their ids and verdicts.
    """
    done = warehouse.batch(batch_id)
    if done is not None:
        return warehouse.read_path(done["created_runs"])
    stored = warehouse.read("sim_runs_store", schemas.RUN_STORE)
    delivered = store.sim_runs.agg(F.max("run_id")).first()[0] or 0
    start = max(delivered, (stored.agg(F.max("run_id")).first()[0] or 0) if stored is not None else 0)
    ordered = new.withColumn("_input", F.monotonically_increasing_id())
    ranked = consecutive_rank(ordered, [F.col("received_at").asc_nulls_last(), F.col("_input")], "run_id", start)
    report = validate_runs(ranked.select(*schemas.columns(schemas.SIM_RUNS)))
    batch = warehouse.begin(batch_id, "create_runs")
    created = batch.stage("created_runs", report, compact=True)
    batch.stage("sim_runs_store", created.filter("accepted").select(*schemas.columns(schemas.RUN_STORE)),
                append=True)
    batch.commit()
    return created


INGEST_RUNS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sim_runs),
p AS (SELECT *, CASE WHEN regexp_matches(trim(started_at, ' \t\n\r'),
                                         '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
                     THEN try_strptime(replace(trim(started_at, ' \t\n\r'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
                     WHEN regexp_matches(trim(started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}$')
                     THEN try_strptime(trim(started_at, ' \t\n\r'), '%Y-%m-%d') END AS parsed FROM r),
k AS (SELECT *, list_filter([CASE WHEN parsed IS NULL THEN 'started_at_missing' END,
                             CASE WHEN NOT coalesce(initial_bodies > 0, false) THEN 'initial_bodies_positive' END,
                             CASE WHEN NOT coalesce(planned_steps > 0, false) THEN 'planned_steps_positive' END,
                             CASE WHEN NOT coalesce(duration_s > 0, false) THEN 'duration_positive' END],
                            lambda x: x IS NOT NULL) AS rules FROM p)
SELECT run_id, parsed AS started_at, initial_bodies, planned_steps, duration_s, received_at,
       len(rules) = 0 AS accepted, rules
FROM k
"""

INGEST_STEPS_SQL = """
WITH s AS (SELECT DISTINCT run_id, step FROM sim_steps),
k AS (SELECT *, list_filter([CASE WHEN run_id NOT IN (SELECT run_id FROM sim_runs) THEN 'run_known' END,
                             CASE WHEN NOT coalesce(step >= 0, false) THEN 'step_nonnegative' END],
                            lambda x: x IS NOT NULL) AS rules FROM s)
SELECT run_id, step, len(rules) = 0 AS accepted, rules FROM k
"""

_BODY_RULES = """
CASE WHEN (b.run_id, b.step) NOT IN (SELECT (run_id, step) FROM sim_steps) THEN 'step_known' END,
CASE WHEN NOT coalesce(length(b.name) BETWEEN 1 AND 100, false) THEN 'name_length' END,
CASE WHEN NOT coalesce(b.mass > 0, false) THEN 'mass_positive' END,
CASE WHEN NOT coalesce(b.density > 0, false) THEN 'density_positive' END,
CASE WHEN NOT coalesce(isfinite(b.pos_x) AND isfinite(b.pos_y) AND isfinite(b.vel_x) AND isfinite(b.vel_y), false)
     THEN 'finite_values' END"""

INGEST_BODIES_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM body_states),
k AS (SELECT b.*, list_filter([{_BODY_RULES}], lambda x: x IS NOT NULL) AS rules FROM b)
SELECT body_id, run_id, step, name, len(rules) = 0 AS accepted, rules FROM k
"""

INGEST_BODIES_GUIDE_SQL = f"""
WITH b0 AS (SELECT DISTINCT * FROM body_states),
b AS (SELECT *, min(body_id) OVER (PARTITION BY run_id, step, replace(strip_accents(lower(rtrim(name))), 'ß', 'ss')) AS keeper
      FROM b0),
k AS (SELECT b.*, list_filter([{_BODY_RULES},
                               CASE WHEN b.keeper <> b.body_id THEN 'name_unique' END],
                              lambda x: x IS NOT NULL) AS rules FROM b)
SELECT body_id, run_id, step, name, len(rules) = 0 AS accepted, rules FROM k
"""
