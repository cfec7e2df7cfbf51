"""Integrity checks and key-preserving rewrites of the raw store.

Constraints of a relational store become reports here: check rules name what a row breaks,
key checks count copies and versions, foreign-key checks count orphans, and cascades remove
or re-key a run in every table that refers to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.functions.rules import broken, passes_when_null
from simlake.sources import schemas
from simlake.sources.store import Store

RAW_TABLES = ("sim_runs", "sim_steps", "body_states", "export_ledger")
# Key that identifies one distinct row of each raw table (copies of a key are identical).
ROW_KEYS = {"sim_runs": ["run_id"], "sim_steps": ["run_id", "step"], "body_states": ["body_id"],
            "export_ledger": ["run_id"], "catalog_entries": ["run_id"], "review_inbox": ["review_id"]}


def check_run_rules(runs: DataFrame) -> DataFrame:
    """Store and catalog check rules of each distinct run header; null breaks no rule."""
    rules = broken([
        ("initial_bodies_positive", passes_when_null(F.col("initial_bodies") > 0)),
        ("planned_steps_positive", passes_when_null(F.col("planned_steps") > 0)),
        ("duration_positive", passes_when_null(F.col("duration_s") > 0)),
        ("catalog_initial_bodies", passes_when_null(F.col("initial_bodies") >= 200)),
        ("catalog_planned_steps", passes_when_null(F.col("planned_steps").between(100_000, 500_000))),
        ("catalog_duration", passes_when_null(F.col("duration_s") > 0)),
    ])
    store_rules = F.array(*[F.lit(n) for n in ("initial_bodies_positive", "planned_steps_positive",
                                                "duration_positive")])
    out = runs.dropDuplicates(["run_id"]).select("run_id", rules.alias("broken"))
    return out.select("run_id", "broken",
                      (F.size(F.array_intersect("broken", store_rules)) == 0)
                      .alias("store_ok"),
                      (F.size("broken") == 0).alias("catalog_ok"))


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Keys occurring in more than one row, with copies and distinct versions per key.

    Keys are counted first, from their columns alone; whole rows are compared (null equals null,
    NaN equals NaN) only where a key repeats.
    """
    parts = []
    for name, (df, keys) in tables.items():
        repeated = (df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("*").alias("copies"))
                    .filter(F.col("copies") > 1))
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        rows = df.join(repeated, same_key).select(*df.columns, "copies").distinct()
        per_key = rows.groupBy(*keys, "copies").agg(F.count("*").alias("versions"))
        parts.append(per_key.select(
            F.lit(name).alias("table_name"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
            F.col("copies").cast("long").alias("copies"), F.col("versions").cast("long").alias("versions")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, parent: DataFrame, fk: Sequence[str], pk: Sequence[str] | None = None,
            row_key: Sequence[str] | None = None) -> DataFrame:
    """Distinct child rows whose foreign key has no parent (one row per child row key)."""
    pk = list(pk or fk)
    parents = parent.select(*[F.col(p).alias(f) for p, f in zip(pk, fk)]).distinct()
    rows = child.dropDuplicates(list(row_key)) if row_key else child.distinct()
    return rows.join(parents, list(fk), "left_anti")


def orphan_report(relations: Sequence[tuple[str, DataFrame, DataFrame, Sequence[str], Sequence[str]]]) -> DataFrame:
    """(relation, orphan_rows, missing_keys) for each (name, child, parent, fk, row_key)."""
    parts = []
    for name, child, parent, fk, row_key in relations:
        lost = orphans(child, parent, fk, row_key=row_key)
        parts.append(lost.agg(F.count("*").alias("orphan_rows"),
                              F.count_distinct(*[F.col(k) for k in fk]).alias("missing_keys"))
                     .select(F.lit(name).alias("relation"), "orphan_rows", "missing_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_orphans(store: Store) -> DataFrame:
    """Every foreign-key relation of the delivered tables."""
    return orphan_report([
        ("steps_to_runs", store.sim_steps, store.sim_runs, ["run_id"], ["run_id", "step"]),
        ("bodies_to_steps", store.body_states, store.sim_steps, ["run_id", "step"], ["body_id"]),
        ("ledger_to_runs", store.ledger, store.sim_runs, ["run_id"], ["run_id"]),
        ("catalog_to_runs", store.catalog_entries, store.sim_runs, ["run_id"], ["run_id"]),
        ("reviews_to_catalog", store.review_inbox, store.catalog_entries, ["run_id"], ["review_id"]),
    ])


def _id_frame(spark: SparkSession, ids: DataFrame | Sequence[int]) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias("run_id")).distinct()
    return spark.createDataFrame([(int(i),) for i in sorted(set(ids))], "run_id long")


def cascade_delete(store: Store, run_ids: DataFrame | Sequence[int]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the runs from the four raw tables (bodies whatever their step).

    Returns the rewritten tables and a report (table_name, rows_removed, rows_left) counting
    distinct rows, so re-delivered copies count once.
    """
    ids = _id_frame(store.spark, run_ids).withColumn("_gone", F.lit(True))
    tables, parts = {}, []
    for name in RAW_TABLES:
        df = store.table(name)
        tables[name] = df.join(ids.select("run_id"), "run_id", "left_anti")
        key = ROW_KEYS[name]
        flagged = df.select(*sorted(set(key) | {"run_id"})).join(ids, "run_id", "left")
        k = F.struct(*key) if len(key) > 1 else F.col(key[0])
        parts.append(flagged.select(k.alias("_key"), "_gone").distinct().agg(
            F.count(F.when(F.col("_gone"), F.col("_key"))).alias("rows_removed"),
            F.count(F.when(F.col("_gone").isNull(), F.col("_key"))).alias("rows_left"))
            .select(F.lit(name).alias("table_name"), "rows_removed", "rows_left"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return tables, report


def cascade_rekey(store: Store, mapping: Mapping[int, int]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Give every row of a mapped run its new run id in the four raw tables.

    Raises ValueError, changing nothing, when a new id is already used by any of them or
    given to two runs.
    """
    if len(set(mapping.values())) < len(mapping):
        raise ValueError("two runs would get the same new id; no table changed")
    pairs = store.spark.createDataFrame([(int(a), int(b)) for a, b in mapping.items()],
                                        "run_id long, new_run_id long")
    used = None
    for name in RAW_TABLES:
        hit = store.table(name).select("run_id").join(
            pairs.select(F.col("new_run_id").alias("run_id")), "run_id", "left_semi")
        used = hit if used is None else used.unionByName(hit)
    clash = used.limit(1).collect()
    if clash:
        raise ValueError(f"run id {clash[0].run_id} is already used; no table changed")
    tables, parts = {}, []
    for name in RAW_TABLES:
        df = store.table(name)
        joined = df.join(pairs, "run_id", "left")
        tables[name] = joined.withColumn("run_id", F.coalesce("new_run_id", "run_id")).select(*df.columns)
        key = ROW_KEYS[name]
        k = F.struct(*key) if len(key) > 1 else F.col(key[0])
        parts.append(joined.agg(F.count_distinct(F.when(F.col("new_run_id").isNotNull(), k)).alias("rows_changed"))
                     .select(F.lit(name).alias("table_name"), "rows_changed"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return tables, report


# Reference SQL (DuckDB) over the delivered tables, for the default parameters. ------------
CHECK_RUN_RULES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sim_runs),
k AS (SELECT run_id,
             list_filter([CASE WHEN initial_bodies <= 0 THEN 'initial_bodies_positive' END,
                          CASE WHEN planned_steps <= 0 THEN 'planned_steps_positive' END,
                          CASE WHEN duration_s <= 0 THEN 'duration_positive' END,
                          CASE WHEN initial_bodies < 200 THEN 'catalog_initial_bodies' END,
                          CASE WHEN planned_steps NOT BETWEEN 100000 AND 500000 THEN 'catalog_planned_steps' END,
                          CASE WHEN duration_s <= 0 THEN 'catalog_duration' END],
                         lambda x: x IS NOT NULL) AS broken
      FROM r)
SELECT run_id, broken,
       NOT coalesce(list_has_any(broken, ['initial_bodies_positive', 'planned_steps_positive',
                                          'duration_positive']), false) AS store_ok,
       len(broken) = 0 AS catalog_ok
FROM k
"""

DUPLICATE_KEYS_SQL = """
SELECT 'sim_runs' AS table_name, CAST(run_id AS VARCHAR) AS key_text, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sim_runs s2 WHERE s2.run_id = s.run_id)) AS versions
FROM sim_runs s GROUP BY run_id HAVING count(*) > 1
UNION ALL
SELECT 'sim_steps', CAST(run_id AS VARCHAR) || ',' || CAST(step AS VARCHAR), count(*), 1
FROM sim_steps GROUP BY run_id, step HAVING count(*) > 1
UNION ALL
SELECT 'body_states', CAST(body_id AS VARCHAR), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM body_states b2 WHERE b2.body_id = b.body_id))
FROM body_states b GROUP BY body_id HAVING count(*) > 1
UNION ALL
SELECT 'review_inbox', CAST(review_id AS VARCHAR), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM review_inbox i2 WHERE i2.review_id = i.review_id))
FROM review_inbox i GROUP BY review_id HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'steps_to_runs' AS relation, count(*) AS orphan_rows, count(DISTINCT run_id) AS missing_keys
FROM (SELECT DISTINCT run_id, step FROM sim_steps WHERE run_id NOT IN (SELECT run_id FROM sim_runs))
UNION ALL
SELECT 'bodies_to_steps', count(*), count(DISTINCT (run_id, step))
FROM (SELECT DISTINCT body_id, run_id, step FROM body_states
      WHERE (run_id, step) NOT IN (SELECT (run_id, step) FROM sim_steps))
UNION ALL
SELECT 'ledger_to_runs', count(*), count(DISTINCT run_id)
FROM export_ledger WHERE run_id NOT IN (SELECT run_id FROM sim_runs)
UNION ALL
SELECT 'catalog_to_runs', count(*), count(DISTINCT run_id)
FROM catalog_entries WHERE run_id NOT IN (SELECT run_id FROM sim_runs)
UNION ALL
SELECT 'reviews_to_catalog', count(*), count(DISTINCT run_id)
FROM (SELECT DISTINCT review_id, run_id FROM review_inbox WHERE run_id NOT IN (SELECT run_id FROM catalog_entries))
"""

LIST_RUNS_SQL = """
SELECT DISTINCT * FROM sim_runs ORDER BY run_id
"""

CASCADE_DELETE_SQL = """
WITH gone AS (SELECT DISTINCT run_id FROM sim_runs WHERE initial_bodies <= 0)
SELECT 'sim_runs' AS table_name,
       (SELECT count(DISTINCT run_id) FROM sim_runs WHERE run_id IN (SELECT run_id FROM gone)) AS rows_removed,
       (SELECT count(DISTINCT run_id) FROM sim_runs WHERE run_id NOT IN (SELECT run_id FROM gone)) AS rows_left
UNION ALL SELECT 'sim_steps',
       (SELECT count(*) FROM (SELECT DISTINCT run_id, step FROM sim_steps WHERE run_id IN (SELECT run_id FROM gone))),
       (SELECT count(*) FROM (SELECT DISTINCT run_id, step FROM sim_steps WHERE run_id NOT IN (SELECT run_id FROM gone)))
UNION ALL SELECT 'body_states',
       (SELECT count(DISTINCT body_id) FROM body_states WHERE run_id IN (SELECT run_id FROM gone)),
       (SELECT count(DISTINCT body_id) FROM body_states WHERE run_id NOT IN (SELECT run_id FROM gone))
UNION ALL SELECT 'export_ledger',
       (SELECT count(*) FROM export_ledger WHERE run_id IN (SELECT run_id FROM gone)),
       (SELECT count(*) FROM export_ledger WHERE run_id NOT IN (SELECT run_id FROM gone))
"""

CASCADE_REKEY_SQL = """
SELECT 'sim_runs' AS table_name, (SELECT count(DISTINCT run_id) FROM sim_runs WHERE run_id = 1000) AS rows_changed
UNION ALL SELECT 'sim_steps', (SELECT count(*) FROM (SELECT DISTINCT run_id, step FROM sim_steps WHERE run_id = 1000))
UNION ALL SELECT 'body_states', (SELECT count(DISTINCT body_id) FROM body_states WHERE run_id = 1000)
UNION ALL SELECT 'export_ledger', (SELECT count(*) FROM export_ledger WHERE run_id = 1000)
"""


# Conforming rows to a stored table's schema ------------------------------------------------
# Allowed values of the enumerated columns.
EXPORT_STATUSES = ("PENDING", "SUCCESS", "FAILED")
REVIEW_STATUSES = ("PENDING", "UNDER_REVIEW", "OF_INTEREST", "NO_INTEREST")
HISTORY_STATUSES = ("SUCCESS", "FAILED", "PARTIAL")

# Per table: defaults filled when a value is missing ("now" stands for the job's time),
# columns that may not stay null, maximum text lengths and allowed values.
CONFORM_RULES = {
    "export_ledger": {"defaults": {"status": "PENDING", "attempts": 0},
                      "not_null": ["run_id", "status", "attempts"], "lengths": {},
                      "allowed": {"status": EXPORT_STATUSES}},
    "catalog_runs": {"defaults": {"imported_at": "now", "status": "PENDING"},
                     "not_null": ["run_id", "imported_at", "status"], "lengths": {},
                     "allowed": {"status": REVIEW_STATUSES}},
    "export_history": {"defaults": {"attempted_at": "now", "bodies_exported": 0},
                       "not_null": ["export_id", "run_id", "attempted_at", "status"], "lengths": {},
                       "allowed": {"status": HISTORY_STATUSES}},
    "reviews": {"defaults": {"reviewed_at": "now"}, "not_null": ["review_id", "run_id", "reviewer", "score"],
                "lengths": {"reviewer": 100}, "allowed": {}},
    "purge_log": {"defaults": {"purged_at": "now", "runs_removed": 0, "bodies_removed": 0, "reviews_removed": 0},
                  "not_null": ["log_id", "purged_at"], "lengths": {}, "allowed": {}},
    "body_states": {"defaults": {}, "not_null": ["body_id", "run_id", "step", "name", "mass"],
                    "lengths": {"name": 100}, "allowed": {}},
}


def conform(df: DataFrame, table: str, now) -> DataFrame:
    """Cast ``df`` to the stored schema of ``table`` (unreadable values become null), fill the
    table's defaults, and add ``rules`` (broken not-null, length and allowed-value rules,
    named ``<column>_missing``, ``<column>_length`` and ``<column>_value``) and ``conformed``."""
    schema = {**schemas.CATALOG, **schemas.DELIVERED}[table]
    spec = CONFORM_RULES[table]
    cols = []
    for field in schema.fields:
        value = F.col(field.name).try_cast(field.dataType) if field.name in df.columns \
            else F.lit(None).cast(field.dataType)
        default = spec["defaults"].get(field.name)
        if default is not None:
            fill = F.lit(now.isoformat(sep=" ")) if default == "now" else F.lit(default)
            value = F.coalesce(value, fill.cast(field.dataType))
        cols.append(value.alias(field.name))
    out = df.select(*cols)
    rules = [(f"{c}_missing", F.col(c).isNotNull()) for c in spec["not_null"]]
    rules += [(f"{c}_length", passes_when_null(F.char_length(c).between(1, n)))
              for c, n in spec["lengths"].items()]
    rules += [(f"{c}_value", passes_when_null(F.col(c).isin(list(values))))
              for c, values in spec["allowed"].items()]
    return out.withColumn("rules", broken(rules)).withColumn("conformed", F.size("rules") == 0)
