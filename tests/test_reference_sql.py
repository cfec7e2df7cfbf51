"""Every query that has reference SQL returns what DuckDB returns for that SQL over the same
tables, on a scale-factor copy and on the copy with nulls, repeats and repeated keys."""

import importlib
import os

import pytest

import compare
from simlake import jobs

MODULES = ["simlake.plans.analysis", "simlake.plans.trajectories", "simlake.plans.reviews", "simlake.plans.monitoring",
           "simlake.plans.retention", "simlake.plans.export", "simlake.plans.ingest", "simlake.plans.gravity",
           "simlake.plans.whole_runs", "simlake.plans.reconcile", "simlake.plans.build",
           "simlake.plans.clusters", "simlake.plans.judgement",
           "simlake.operators.integrity", "simlake.sources.layout", "simlake.streaming.bodies",
           "simlake.streaming.assembly"]
# Reference SQL that covers only some columns of a query (the rest is free text).
PARTIAL = {"export_decision_outcomes": "export_decisions", "ledger_transition_states": "ledger_transitions",
           "export_history_entries": "export_history_rows", "purge_expired_counts": "purge_expired",
           "purge_log_entry_counts": "purge_log_entry", "add_review_verdicts": "add_reviews",
           "table_sizes_rows": "table_sizes"}


def _cases():
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                yield pytest.param(name, getattr(mod, attr), id=name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", list(_cases()))
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    root = os.path.join(data_root, folder)
    query = PARTIAL.get(name, name)
    df = getattr(jobs, query)(spark, root)
    assert compare.compare(df, sql, root, subset=name in PARTIAL) is None


@pytest.mark.parametrize("name", ["expired_runs", "purge_preview", "catalog_dashboard", "pending_reviews",
                                  "catalog_summary", "conform_reviews", "ingest_runs", "retry_with_backoff",
                                  "oldest_runs", "purge_digest"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    mod_sql = {m: importlib.import_module(m) for m in MODULES}
    sql = next(getattr(mod, f"{name.upper()}_SQL") for mod in mod_sql.values()
               if hasattr(mod, f"{name.upper()}_SQL"))
    root = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert compare.compare(getattr(jobs, name)(spark, root), sql, root) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
