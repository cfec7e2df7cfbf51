"""Declared schemas of the delivered tables and of the tables the jobs write.

Tables are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Delivered tables of the raw store and the review catalog.
SIM_RUNS = _struct(("run_id", L), ("started_at", S), ("initial_bodies", L), ("planned_steps", L),
                   ("duration_s", L), ("received_at", TS))
SIM_STEPS = _struct(("run_id", L), ("step", I))
BODY_STATES = _struct(("body_id", L), ("run_id", L), ("step", I), ("name", S), ("mass", D),
                      ("pos_x", D), ("pos_y", D), ("vel_x", D), ("vel_y", D), ("density", D))
EXPORT_LEDGER = _struct(("run_id", L), ("last_attempt_at", TS), ("status", S), ("attempts", L),
                        ("message", S), ("first_export_at", TS), ("final_body_count", L))
CATALOG_ENTRIES = _struct(("run_id", L), ("imported_at", TS), ("batch_id", S))
REVIEW_INBOX = _struct(("review_id", L), ("run_id", L), ("reviewed_at", TS), ("reviewer", S),
                       ("score", I), ("notes", S))
PURGE_LOG = _struct(("log_id", L), ("purged_at", TS), ("runs_removed", L), ("bodies_removed", L),
                    ("reviews_removed", L), ("cutoff", TS), ("elapsed_s", L), ("notes", S),
                    ("steps_removed", L), ("retention_days", I))
PURGED_RUNS = _struct(("removal_id", L), ("run_id", L), ("imported_at", TS), ("purged_at", TS))

# Tables of the catalog as the export, review and purge jobs write them.
CATALOG_RUNS = _struct(("run_id", L), ("started_at", TS), ("imported_at", TS), ("initial_bodies", L),
                       ("final_body_count", L), ("planned_steps", L), ("duration_s", L),
                       ("status", S), ("batch_id", S))
FINAL_STEPS = _struct(("run_id", L), ("step", I), ("duration_s", L))
FINAL_BODIES = _struct(("body_id", L), ("run_id", L), ("name", S), ("mass", D), ("pos_x", D),
                       ("pos_y", D), ("vel_x", D), ("vel_y", D), ("density", D),
                       ("kinetic_energy", D), ("angular_momentum", D))
EXPORT_HISTORY = _struct(("export_id", L), ("run_id", L), ("attempted_at", TS), ("status", S),
                         ("message", S), ("bodies_exported", L))
REVIEWS = _struct(("review_id", L), ("run_id", L), ("reviewed_at", TS), ("reviewer", S),
                  ("score", I), ("notes", S))

# Accepted run headers as ingest stores them: started_at parsed.
RUN_STORE = _struct(("run_id", L), ("started_at", TS), ("initial_bodies", L), ("planned_steps", L),
                    ("duration_s", L), ("received_at", TS))

DELIVERED = {
    "sim_runs": SIM_RUNS,
    "sim_steps": SIM_STEPS,
    "body_states": BODY_STATES,
    "export_ledger": EXPORT_LEDGER,
    "catalog_entries": CATALOG_ENTRIES,
    "review_inbox": REVIEW_INBOX,
    "purge_log": PURGE_LOG,
}

CATALOG = {
    "catalog_runs": CATALOG_RUNS,
    "final_steps": FINAL_STEPS,
    "final_bodies": FINAL_BODIES,
    "export_history": EXPORT_HISTORY,
    "reviews": REVIEWS,
}

# Keys of every stored table, used by the uniqueness checks.
KEYS = {
    "sim_runs": ["run_id"],
    "sim_steps": ["run_id", "step"],
    "body_states": ["body_id"],
    "export_ledger": ["run_id"],
    "catalog_entries": ["run_id"],
    "review_inbox": ["review_id"],
    "purge_log": ["log_id"],
    "catalog_runs": ["run_id"],
    "final_steps": ["run_id"],
    "final_bodies": ["body_id"],
    "export_history": ["export_id"],
    "reviews": ["review_id"],
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
