"""Reviewers' scores: validation, status of catalog runs and review statistics.

The latest accepted review of a run (greatest review_id, i.e. submission order) sets its
status; the mean score never does.  Bodies and reviews are aggregated per run before they
are joined, so neither multiplies the other, except in :func:`catalog_run_stats_fan_out`,
which reproduces the join-then-count numbers on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions.rules import broken
from simlake.functions.text import code_points
from simlake.operators.ranking import consecutive_rank
from simlake.plans import model
from simlake.plans.catalog import Catalog, is_committed, open_catalog
from simlake.sources import schemas
from simlake.sources.warehouse import Warehouse, batch_name, content_mark
from simlake.plans.model import RunIds
from simlake.policy import DEFAULT, OF_INTEREST, PENDING, Policy
from simlake.session import DEFAULT_NOW
from simlake.sources.store import Store


def _zero():
    return F.lit(0).cast("long")



def review_status(store: Store, policy: Policy = DEFAULT) -> DataFrame:
    """Status of every catalog run with the review that decided it (null for PENDING)."""
    ids = store.entries.select("run_id")
    submitted = open_catalog(store).reviews if is_committed(store) else store.inbox
    reviews = model.accepted_reviews(submitted, ids, policy)
    decided = model.deciding_reviews(reviews, policy)
    return (ids.join(decided, "run_id", "left")
            .select("run_id", F.coalesce("status", F.lit(PENDING)).alias("status"),
                    "deciding_review_id", "deciding_score"))


def _per_run(catalog: Catalog) -> DataFrame:
    """Catalog runs with last step, final-body aggregates and review aggregates."""
    bodies = catalog.final_bodies.groupBy("run_id").agg(
        F.count("*").alias("body_count"), F.sum("mass").alias("total_mass"),
        F.avg("mass").alias("mean_mass"))
    scores = model.score_summary(catalog.reviews)
    steps = catalog.final_steps.select("run_id", F.col("step").alias("last_step"))
    return (catalog.runs.join(steps, "run_id", "left")
            .join(bodies, "run_id", "left")
            .join(scores, "run_id", "left"))


def _mean_score():
    return model.mean_half_up(F.col("score_sum"), F.col("scored"), 4)


def catalog_run_stats(catalog: Catalog, run_ids: RunIds = None) -> DataFrame:
    """Header, last step, final body count, mean and total mass, mean score and review count."""
    runs = _per_run(Catalog(model.restrict(catalog.runs, run_ids), catalog.final_steps,
                            catalog.final_bodies, catalog.history, catalog.reviews))
    return runs.select(
        "run_id", "started_at", "imported_at", "initial_bodies", "planned_steps", "status", "last_step",
        F.coalesce("body_count", _zero()).alias("body_count"), "mean_mass", "total_mass",
        _mean_score().alias("mean_score"), F.coalesce("review_count", _zero()).alias("review_count"))


def catalog_run_stats_fan_out(catalog: Catalog) -> DataFrame:
    """The statistics as a join of bodies with reviews before counting gives them: each body
    counted once per review and each review once per body."""
    runs = _per_run(catalog)
    n = F.coalesce("body_count", _zero())
    r = F.coalesce("review_count", _zero())
    return runs.select(
        "run_id",
        (n * F.greatest(r, F.lit(1))).alias("body_count"),
        (r * F.greatest(n, F.lit(1))).alias("review_count"),
        F.when(n > 0, F.col("total_mass") * F.greatest(r, F.lit(1)).cast("double")).alias("total_mass"),
        "mean_mass", _mean_score().alias("mean_score"))


def catalog_summary(catalog: Catalog) -> DataFrame:
    """All catalog runs: header, status, last step, duration, final body count, mean score and
    review count."""
    return _per_run(catalog).select(
        "run_id", "started_at", "imported_at", "initial_bodies", "planned_steps", "duration_s", "status",
        "last_step", F.coalesce("body_count", _zero()).alias("body_count"), _mean_score().alias("mean_score"),
        F.coalesce("review_count", _zero()).alias("review_count"))


def score_stats(catalog: Catalog, run_ids: RunIds = None) -> DataFrame:
    """Per catalog run: review count and mean, best and worst accepted score."""
    scores = model.score_summary(catalog.reviews)
    return (model.restrict(catalog.run_ids, run_ids).join(scores, "run_id", "left")
            .select("run_id", F.coalesce("review_count", _zero()).alias("review_count"),
                    _mean_score().alias("mean_score"), "best_score", "worst_score"))


def runs_of_interest(catalog: Catalog) -> DataFrame:
    """Runs of interest whose unrounded mean score is at least 3, best mean first."""
    scores = model.score_summary(catalog.reviews)
    runs = (catalog.runs.filter(F.col("status") == OF_INTEREST)
            .join(scores, "run_id", "inner")
            .filter(F.col("score_sum") >= F.lit(3) * F.col("scored")))
    exact_mean = F.col("score_sum").cast("double") / F.col("scored")
    return (runs.orderBy(exact_mean.desc(), F.col("run_id"))
            .select("run_id", "imported_at", _mean_score().alias("mean_score"), "review_count"))


def pending_reviews(catalog: Catalog, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Runs without accepted review that have a final step, with body count and days waiting."""
    waiting = (catalog.runs.join(catalog.reviews.select("run_id"), "run_id", "left_anti")
               .join(catalog.final_steps.select("run_id", F.col("step").alias("last_step")), "run_id"))
    counts = catalog.final_bodies.groupBy("run_id").agg(F.count("*").alias("body_count"))
    return (waiting.join(counts, "run_id", "left")
            .select("run_id", "imported_at", "last_step", F.coalesce("body_count", _zero()).alias("body_count"),
                    model.days_between(F.col("imported_at"), now).alias("days_waiting"))
            .orderBy("imported_at", "run_id"))


def review_counts(catalog: Catalog) -> DataFrame:
    """Per catalog run: final body count, status and number of distinct accepted reviews."""
    counts = catalog.reviews.groupBy("run_id").agg(F.count_distinct("review_id").alias("review_count"))
    return (catalog.runs.join(counts, "run_id", "left")
            .select("run_id", F.coalesce("final_body_count", _zero()).alias("final_body_count"), "status",
                    F.coalesce("review_count", _zero()).alias("review_count")))


def list_catalog(catalog: Catalog, status: str | None = None) -> DataFrame:
    """Catalog runs by id, optionally only those of one status."""
    runs = catalog.runs if status is None else catalog.runs.filter(F.col("status") == status)
    return runs.select("run_id", "imported_at", "batch_id", "status").orderBy("run_id")


def conform_reviews(store: Store, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Submissions in the catalog's review schema: default review time, not-null and length
    rules.  Range and existence checks belong to :func:`add_reviews`."""
    rules = broken([
        ("reviewer_length", code_points("reviewer").between(1, 100)),
        ("score_missing", F.col("score").isNotNull()),
        ("run_missing", F.col("run_id").isNotNull()),
    ])
    return store.inbox.select(
        "review_id", "run_id", F.coalesce("reviewed_at", model.now_lit(now)).alias("reviewed_at"),
        "reviewer", "score", "notes").withColumn("rules", rules).select(
        "review_id", "run_id", "reviewed_at", "reviewer", "score", "notes",
        (F.size("rules") == 0).alias("conformed"), "rules")


def assign_ids(store: Store, start: int = 0, policy: Policy = DEFAULT) -> DataFrame:
    """New catalog ids start+1, start+2, ... for accepted reviews, in submission order."""
    accepted = model.accepted_reviews(store.inbox, store.entries, policy).select("review_id")
    return consecutive_rank(accepted, ["review_id"], "catalog_review_id", start).select(
        "review_id", "catalog_review_id")


def judge_submissions(inbox: DataFrame, catalog_ids: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Per distinct submission: accepted, reason for a rejection and the status it sets."""
    known = catalog_ids.select("run_id").distinct().withColumn("_known", F.lit(True))
    judged = inbox.join(known, "run_id", "left")
    reason = (F.when(~policy.score_ok(F.col("score")), F.lit("bad_score"))
               .when(F.col("_known").isNull(), F.lit("unknown_run")))
    judged = judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    status_after = F.when(F.col("accepted"), policy.status_of(F.col("score")))
    message = F.when(
        F.col("accepted"),
        F.format_string("review %d of run %d recorded; run is now %s", "review_id", "run_id", status_after),
    ).otherwise(F.format_string("review %d rejected: %s", F.col("review_id"), F.col("reason")))
    return judged.withColumns({"status_after": status_after, "message": message}).drop("_known")


def add_reviews(store: Store, warehouse: Warehouse, now: dt.datetime = DEFAULT_NOW,
                policy: Policy = DEFAULT) -> dict[str, str]:
    """Judge every submission of the inbox, append the accepted ones to the catalog's reviews,
    set each run's status from its latest review and quarantine the rejected ones.

    Publishes ``review_confirmations`` (one row per submission), the catalog and
    ``review_quarantine`` together.  Reviews already in the catalog (same review_id) are
    not added again, so a rerun changes nothing.
    """
    store = store.with_warehouse(warehouse)
    # Named by the submissions and the runs they may belong to, so that later ones are a new batch.
    batch_id = batch_name("add_reviews", now, policy=policy.name,
                          inbox=content_mark(store.inbox, store.inbox.columns),
                          runs=content_mark(store.entries, ["run_id"]))
    done = warehouse.batch(batch_id)
    if done is not None:
        return done
    seeded = not is_committed(store)
    batch = warehouse.begin(batch_id, "add_reviews")
    catalog = open_catalog(store, policy, with_reviews=False)
    if seeded:
        # Read the body table once for a seeded catalog: stage its final bodies first.
        bodies = batch.stage("_catalog_bodies", catalog.final_bodies, publish=False)
        catalog = open_catalog(store, policy, with_reviews=False, bodies=bodies)
    judged = batch.stage("review_confirmations", judge_submissions(store.inbox, catalog.run_ids, policy)
                         .select("review_id", "run_id", "accepted", "reason", "status_after", "message",
                                 "reviewed_at", "reviewer", "score", "notes"), compact=True)
    cols = schemas.columns(schemas.REVIEWS)
    new = (judged.filter("accepted").select(*cols)
           .join(catalog.reviews.select("review_id"), "review_id", "left_anti"))
    reviews = batch.stage("reviews", catalog.reviews.unionByName(new), compact=True)
    decided = model.deciding_reviews(reviews, policy).select("run_id", F.col("status").alias("_new"))
    runs = (catalog.runs.join(decided, "run_id", "left")
            .withColumn("status", F.coalesce("_new", "status")).drop("_new"))
    tables = {"catalog_runs": runs.select(*schemas.columns(schemas.CATALOG_RUNS))}
    if seeded:
        for name, df in (("final_steps", catalog.final_steps), ("final_bodies", catalog.final_bodies),
                         ("export_history", catalog.history)):
            tables[name] = df.select(*schemas.columns(schemas.CATALOG[name]))
    batch.stage_all(tables, compact=True)
    batch.stage("review_quarantine", judged.filter(~F.col("accepted")).drop("accepted", "status_after"),
                append=True)
    return batch.commit()


# Reference SQL (DuckDB) over the delivered tables, for the default parameters. ------------
_CATALOG = """
ce AS (SELECT DISTINCT run_id, imported_at FROM catalog_entries),
r AS (SELECT DISTINCT * FROM sim_runs),
acc AS (SELECT DISTINCT * FROM review_inbox
        WHERE score BETWEEN 1 AND 5 AND run_id IN (SELECT run_id FROM ce)),
dec AS (SELECT run_id, max(review_id) AS rid, arg_max(score, review_id) AS sc FROM acc GROUP BY run_id),
st AS (SELECT ce.run_id, CASE WHEN dec.sc >= 4 THEN 'OF_INTEREST' WHEN dec.sc >= 2 THEN 'UNDER_REVIEW'
                              WHEN dec.sc = 1 THEN 'NO_INTEREST' ELSE 'PENDING' END AS status
       FROM ce LEFT JOIN dec USING (run_id)),
l AS (SELECT run_id, max(step) AS step FROM sim_steps GROUP BY run_id),
fb AS (SELECT DISTINCT b.* FROM body_states b JOIN l USING (run_id, step)),
bc AS (SELECT run_id, count(DISTINCT body_id) AS n, sum(mass) AS total_mass, avg(mass) AS mean_mass
       FROM fb GROUP BY run_id),
rc AS (SELECT run_id, count(*) AS n, sum(score) AS s, max(score) AS best, min(score) AS worst
       FROM acc GROUP BY run_id)"""

# started_at parsed from text: trimmed, 'YYYY-MM-DD HH:MM:SS', with 'T', or a date alone.
_PARSED = """CASE WHEN regexp_matches(trim(r.started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
          THEN try_strptime(replace(trim(r.started_at, ' \t\n\r'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
          WHEN regexp_matches(trim(r.started_at, ' \t\n\r'), '^\\d{4}-\\d{2}-\\d{2}$')
          THEN try_strptime(trim(r.started_at, ' \t\n\r'), '%Y-%m-%d') END"""

_MEAN4 = "CAST((20000 * rc.s + rc.n) // (2 * rc.n) AS DECIMAL(18,0)) / 10000"

REVIEW_STATUS_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, st.status, dec.rid AS deciding_review_id, dec.sc AS deciding_score
FROM ce JOIN st USING (run_id) LEFT JOIN dec USING (run_id)
"""

REVIEW_STATUS_GUIDE_SQL = """
WITH ce AS (SELECT DISTINCT run_id FROM catalog_entries),
acc AS (SELECT DISTINCT * FROM review_inbox
        WHERE (score IS NULL OR score BETWEEN 1 AND 5) AND run_id IN (SELECT run_id FROM ce)),
dec AS (SELECT run_id, max(review_id) AS rid FROM acc GROUP BY run_id)
SELECT ce.run_id,
       CASE WHEN dec.rid IS NULL THEN 'PENDING' WHEN a.score >= 4 THEN 'OF_INTEREST' ELSE 'UNDER_REVIEW' END
         AS status,
       dec.rid AS deciding_review_id, a.score AS deciding_score
FROM ce LEFT JOIN dec USING (run_id) LEFT JOIN acc a ON a.review_id = dec.rid
"""

CATALOG_RUN_STATS_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, {_PARSED} AS started_at, ce.imported_at, r.initial_bodies, r.planned_steps, st.status,
       l.step AS last_step, coalesce(bc.n, 0) AS body_count, bc.mean_mass, bc.total_mass,
       CAST({_MEAN4} AS DECIMAL(14,4)) AS mean_score, coalesce(rc.n, 0) AS review_count
FROM ce LEFT JOIN r USING (run_id) JOIN st USING (run_id) LEFT JOIN l USING (run_id)
     LEFT JOIN bc USING (run_id) LEFT JOIN rc USING (run_id)
"""

CATALOG_RUN_STATS_FAN_OUT_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, coalesce(bc.n, 0) * greatest(coalesce(rc.n, 0), 1) AS body_count,
       coalesce(rc.n, 0) * greatest(coalesce(bc.n, 0), 1) AS review_count,
       bc.total_mass * greatest(coalesce(rc.n, 0), 1) AS total_mass, bc.mean_mass,
       CAST({_MEAN4} AS DECIMAL(14,4)) AS mean_score
FROM ce LEFT JOIN bc USING (run_id) LEFT JOIN rc USING (run_id)
"""

CATALOG_SUMMARY_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, {_PARSED} AS started_at, ce.imported_at, r.initial_bodies, r.planned_steps, r.duration_s,
       st.status, l.step AS last_step, coalesce(bc.n, 0) AS body_count,
       CAST({_MEAN4} AS DECIMAL(14,4)) AS mean_score, coalesce(rc.n, 0) AS review_count
FROM ce LEFT JOIN r USING (run_id) JOIN st USING (run_id) LEFT JOIN l USING (run_id)
     LEFT JOIN bc USING (run_id) LEFT JOIN rc USING (run_id)
"""

SCORE_STATS_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, coalesce(rc.n, 0) AS review_count, CAST({_MEAN4} AS DECIMAL(14,4)) AS mean_score,
       rc.best AS best_score, rc.worst AS worst_score
FROM ce LEFT JOIN rc USING (run_id)
"""

RUNS_OF_INTEREST_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, ce.imported_at, CAST({_MEAN4} AS DECIMAL(14,4)) AS mean_score, rc.n AS review_count
FROM ce JOIN st USING (run_id) JOIN rc USING (run_id)
WHERE st.status = 'OF_INTEREST' AND rc.s >= 3 * rc.n
ORDER BY rc.s / rc.n DESC, ce.run_id
"""

PENDING_REVIEWS_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, ce.imported_at, l.step AS last_step, coalesce(bc.n, 0) AS body_count,
       CAST(date_diff('day', ce.imported_at::DATE, DATE '2027-01-01') AS INTEGER) AS days_waiting
FROM ce JOIN l USING (run_id) LEFT JOIN bc USING (run_id)
WHERE ce.run_id NOT IN (SELECT run_id FROM acc)
ORDER BY ce.imported_at, ce.run_id
"""

REVIEW_COUNTS_SQL = f"""
WITH {_CATALOG}
SELECT ce.run_id, coalesce(bc.n, 0) AS final_body_count, st.status,
       (SELECT count(DISTINCT review_id) FROM acc WHERE acc.run_id = ce.run_id) AS review_count
FROM ce JOIN st USING (run_id) LEFT JOIN bc USING (run_id)
"""

LIST_CATALOG_SQL = f"""
WITH {_CATALOG}
SELECT c.run_id, c.imported_at, c.batch_id, st.status
FROM catalog_entries c JOIN st USING (run_id) ORDER BY c.run_id
"""

CONFORM_REVIEWS_SQL = """
WITH i AS (SELECT DISTINCT * FROM review_inbox),
k AS (SELECT *, list_filter([CASE WHEN reviewer IS NULL OR length(reviewer) NOT BETWEEN 1 AND 100
                                   THEN 'reviewer_length' END,
                              CASE WHEN score IS NULL THEN 'score_missing' END,
                              CASE WHEN run_id IS NULL THEN 'run_missing' END], lambda x: x IS NOT NULL) AS rules
      FROM i)
SELECT review_id, run_id, coalesce(reviewed_at, TIMESTAMP '2027-01-01 00:00:00') AS reviewed_at, reviewer,
       score, notes, len(rules) = 0 AS conformed, rules
FROM k
"""

ASSIGN_IDS_SQL = """
WITH acc AS (SELECT DISTINCT review_id FROM review_inbox
             WHERE score BETWEEN 1 AND 5 AND run_id IN (SELECT run_id FROM catalog_entries))
SELECT review_id, row_number() OVER (ORDER BY review_id) AS catalog_review_id FROM acc
"""

# The fixed columns of the confirmations (the message wording is free).
ADD_REVIEW_VERDICTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM review_inbox),
k AS (SELECT *, coalesce(score BETWEEN 1 AND 5, false) AS score_ok,
             run_id IN (SELECT run_id FROM catalog_entries) AS known FROM i)
SELECT review_id, run_id, score_ok AND known AS accepted,
       CASE WHEN NOT score_ok THEN 'bad_score' WHEN NOT known THEN 'unknown_run' END AS reason,
       CASE WHEN score_ok AND known THEN CASE WHEN score >= 4 THEN 'OF_INTEREST' WHEN score >= 2 THEN 'UNDER_REVIEW'
                                              ELSE 'NO_INTEREST' END END AS status_after
FROM k ORDER BY review_id
"""
