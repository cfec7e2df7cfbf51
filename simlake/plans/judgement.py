"""Reviews put in context: evened-out scores, similar runs, and a run's statuses over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.functions.text import same_name, trim_space
from simlake.plans import model
from simlake.policy import DEFAULT, PENDING, Policy
from simlake.sources.lineage import cut_lineage
from simlake.sources.store import Store

# Runs on each side of one comparison.
BLOCK = 1024
# Calibration ends once the remaining error is this small against the first one.
TOLERANCE = 1e-13


def _reviewer_biases(cells: DataFrame, mean: float) -> DataFrame:
    """(reviewer, bias): the least-squares solution by conjugate gradients.

    ``cells`` holds per run and reviewer the number of reviews ``n`` and their ``total``, and the
    run's number of reviews ``run_n``.  The runs' values are eliminated, which leaves one
    equation per reviewer.  Every round is a join and an aggregation of the cells; only two sums
    a round reach the driver.
    """
    def through_runs(values: DataFrame, value: str) -> DataFrame:
        """Per reviewer, what ``value`` (per cell, times n) adds by way of the runs."""
        per_run = values.groupBy("run_id").agg((F.sum(value) / (F.first("run_n") + 1)).alias("share"))
        return cells.join(per_run, "run_id").groupBy("reviewer").agg(F.sum(F.col("n") * F.col("share")).alias("shared"))

    centred = cells.withColumn("excess", F.col("total") - mean * F.col("n"))
    own = centred.groupBy("reviewer").agg(F.sum("excess").alias("excess"), (F.sum("n") + 1.0).alias("weight"))
    state = cut_lineage(own.join(through_runs(centred, "excess"), "reviewer").select(
        "reviewer", "weight", F.lit(0.0).alias("bias"), (F.col("excess") - F.col("shared")).alias("rest"))
        .withColumn("way", F.col("rest") / F.col("weight")))
    error = first = state.agg(F.sum(F.col("rest") * F.col("rest") / F.col("weight"))).first()[0] or 0.0
    # In exact arithmetic there are at most as many rounds as reviewers.
    for _ in range(state.count()):
        if error <= TOLERANCE ** 2 * first:
            break
        steps = cells.join(state.select("reviewer", "way"), "reviewer").withColumn("move", F.col("n") * F.col("way"))
        pushed = cut_lineage(state.join(through_runs(steps, "move"), "reviewer").withColumn(
            "push", F.col("weight") * F.col("way") - F.col("shared")).drop("shared"))
        length = error / pushed.agg(F.sum(F.col("way") * F.col("push"))).first()[0]
        moved = pushed.withColumns({"bias": F.col("bias") + length * F.col("way"), "rest": F.col("rest") - length * F.col("push")})
        before, error = error, moved.agg(F.sum(F.col("rest") * F.col("rest") / F.col("weight"))).first()[0]
        state = moved.withColumn("way", F.col("rest") / F.col("weight") + error / before * F.col("way")).drop("push")
    return state.select("reviewer", "bias")


def calibrated_scores(store: Store, policy: Policy = DEFAULT) -> DataFrame:
    """Per catalog run with accepted reviews: their number and mean, and a score with strict and
    lenient reviewers evened out.

    Every score is read as the overall mean plus a value of the run plus one of the reviewer.  The
    values are those with the least sum of squared errors plus squared values.  Handles belong to one
    reviewer when equal ignoring case, accents and surrounding white space.
    """
    reviews = model.accepted_reviews(store.inbox, store.entries, policy).where("score is not null").select(
        "run_id", "review_id", "score", same_name(trim_space(F.col("reviewer"))).alias("handle"))
    cells = cut_lineage(reviews.groupBy("run_id", "handle").agg(
        F.count("*").alias("n"), F.sum("score").alias("total"), F.min("review_id").alias("first")))
    runs = cells.groupBy("run_id").agg(F.sum("n").alias("run_n"), F.sum("total").alias("run_total"))
    # Reviewers are numbered by their first review, so that later joins compare numbers, not texts.
    numbers = cells.groupBy("handle").agg(F.min("first").alias("reviewer"))
    cells = cut_lineage(cells.join(numbers, "handle").join(runs, "run_id").select(
        "run_id", "reviewer", "n", "total", "run_n", "run_total"))
    count, total = cells.agg(F.sum("n"), F.sum("total")).first()
    mean = total / count if count else 0.0
    scored = cells.join(_reviewer_biases(cells, mean), "reviewer").groupBy("run_id", "run_n", "run_total").agg(
        F.sum(F.col("total") - F.col("n") * (mean + F.col("bias"))).alias("excess"))
    return scored.select("run_id", F.col("run_n").alias("review_count"),
                         model.mean_half_up(F.col("run_total"), F.col("run_n"), 4).alias("mean_score"),
                         (mean + F.col("excess") / (F.col("run_n") + 1)).alias("calibrated_score"))


def similar_runs(store: Store, k: int = 5, block: int = BLOCK, policy: Policy = DEFAULT) -> DataFrame:
    """For each catalog run without an accepted review, the ``k`` reviewed runs that ended most like it.

    Runs are compared by the number, total mass and total kinetic energy of their final bodies, each
    on a logarithmic scale; ``difference`` is the distance between the three logarithms.  Runs with a
    figure that is not positive and finite are left out.  Ties go to the lowest run id.

    Both sides are dealt into blocks of about ``block`` runs.  A pair of blocks is compared in one
    task and returns its ``k`` best per run only.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    entries = store.entries.select("run_id")
    totals = model.final_bodies(store.steps, store.body_states, entries).groupBy("run_id").agg(
        F.count("*").cast("double").alias("bodies"), F.sum("mass").alias("mass"), F.sum(physics.kinetic_energy()).alias("energy"))
    figures = ["bodies", "mass", "energy"]
    for name in figures:
        totals = totals.where((F.col(name) > 0) & physics.finite(name))
    scores = model.score_summary(model.accepted_reviews(store.inbox, entries, policy))
    runs = cut_lineage(totals.select("run_id", *[F.log(name).alias(name) for name in figures]).join(
        scores.select("run_id", model.mean_half_up(F.col("score_sum"), F.col("scored"), 4).alias("mean_score"),
                      F.lit(True).alias("reviewed")), "run_id", "left"))
    known, asked = runs.where("reviewed"), runs.where("reviewed is null")
    known_blocks, asked_blocks = -(-known.count() // block), -(-asked.count() // block)

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (side.select("run_id", *figures).withColumn(own, F.pmod(F.xxhash64("run_id"), F.lit(max(blocks, 1))))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(others, 1) - 1).cast("long")))))

    def nearest(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        other = other.sort_values("run_id")
        squares = sum((one[f].to_numpy()[:, None] - other[f].to_numpy()) ** 2 for f in figures) if len(other) else np.empty((len(one), 0))
        apart = np.sqrt(squares)
        best = np.argsort(apart, axis=1, kind="stable")[:, :k]
        return pd.DataFrame({"run_id": np.repeat(one["run_id"].to_numpy(), best.shape[1]),
                             "similar_run_id": other["run_id"].to_numpy()[best.ravel()],
                             "difference": np.take_along_axis(apart, best, axis=1).ravel()})

    a = dealt(asked, "p", asked_blocks, "q", known_blocks).groupBy("p", "q")
    b = dealt(known, "q", known_blocks, "p", asked_blocks).groupBy("p", "q")
    found = a.cogroup(b).applyInPandas(nearest, "run_id long, similar_run_id long, difference double")
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("difference", "similar_run_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .join(known.select(F.col("run_id").alias("similar_run_id"), "mean_score"), "similar_run_id")
            .select("run_id", "rank", "similar_run_id", "difference", "mean_score"))


def catalog_periods(store: Store, policy: Policy = DEFAULT) -> DataFrame:
    """The periods that each run spent in the catalog under one review status, removed runs included.

    A stay lasts from a run's import to its removal.  Its status is PENDING until the first accepted
    review within the stay, then that of the greatest review id so far.  ``valid_to`` is excluded, and
    null while the period lasts.  Stays of the same run are kept apart.

    Reviews are first reduced to one per moment, then put in order day by day, so that no task gets
    all reviews of a much-reviewed run.
    """
    lasting = store.entries.select("run_id", "imported_at", F.lit(None).cast("timestamp_ntz").alias("purged_at"))
    stays = (lasting.unionByName(store.purged_runs.select("run_id", "imported_at", "purged_at"))
             .where("purged_at is null or purged_at > imported_at")
             .groupBy("run_id", "imported_at", "purged_at").agg(F.count("*").alias("copies"))
             .withColumn("stay", F.struct("run_id", "imported_at", F.coalesce(F.col("purged_at").cast("string"), F.lit("")))))
    reviews = store.inbox.where(policy.score_ok(F.col("score"))).select("run_id", "reviewed_at", "review_id", "score")
    moments = (reviews.join(stays.select("run_id", "stay", "imported_at", "purged_at"), "run_id")
               .where("reviewed_at >= imported_at and (purged_at is null or reviewed_at < purged_at)")
               .groupBy("stay", F.col("reviewed_at").alias("at")).agg(F.max(F.struct("review_id", "score")).alias("latest"))
               .withColumn("day", F.to_date("at")))
    days = Window.partitionBy("stay").orderBy("day")
    within = Window.partitionBy("stay", "day").orderBy("at")
    earlier = moments.groupBy("stay", "day").agg(F.max("latest").alias("top")).select(
        "stay", "day", F.max("top").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    decided = moments.join(earlier, ["stay", "day"]).select(
        "stay", "day", "at", F.greatest("earlier", F.max("latest").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("now"),
        F.greatest("earlier", F.max("latest").over(within.rowsBetween(Window.unboundedPreceding, -1))).alias("before"))
    changes = decided.select("stay", "day", "at", policy.status_of(F.col("now.score")).alias("status"), F.coalesce(
        policy.status_of(F.col("before.score")), F.lit(PENDING)).alias("_before")).where("status <> _before").drop("_before")
    starts = changes.unionByName(stays.select("stay", F.to_date("imported_at").alias("day"), F.col("imported_at").alias("at"),
                                              F.lit(PENDING).alias("status")))
    # A review at the very moment of the import leaves no time for PENDING.
    starts = starts.groupBy("stay", "day", "at").agg(F.min_by("status", F.col("status") == PENDING).alias("status"))
    following = starts.groupBy("stay", "day").agg(F.min("at").alias("first")).select(
        "stay", "day", F.lead("first").over(days).alias("next_day"))
    return (starts.withColumn("next", F.lead("at").over(within)).join(following, ["stay", "day"]).join(stays, "stay")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("run_id", "imported_at", "status", F.col("at").alias("valid_from"),
                    F.coalesce("next", "next_day", "purged_at").alias("valid_to")))


SIMILAR_RUNS_SQL = """
WITH l AS (SELECT run_id, max(step) AS step FROM sim_steps WHERE run_id IN (SELECT run_id FROM catalog_entries) GROUP BY run_id),
b AS (SELECT DISTINCT run_id, body_id, mass, vel_x, vel_y FROM body_states JOIN l USING (run_id, step)),
f AS (SELECT run_id, count(*) AS n, sum(mass) AS m, sum(0.5 * mass * (vel_x**2 + vel_y**2)) AS e FROM b GROUP BY run_id
      HAVING m > 0 AND e > 0 AND isfinite(m) AND isfinite(e)),
r AS (SELECT run_id, floor(sum(score) * 10000 / count(*) + 0.5) / 10000 AS mean_score
      FROM (SELECT DISTINCT * FROM review_inbox WHERE score BETWEEN 1 AND 5) GROUP BY run_id),
p AS (SELECT a.run_id, b.run_id AS similar_run_id, mean_score,
             sqrt((ln(a.n) - ln(b.n))**2 + (ln(a.m) - ln(b.m))**2 + (ln(a.e) - ln(b.e))**2) AS difference
      FROM f a, f b JOIN r ON b.run_id = r.run_id WHERE a.run_id NOT IN (SELECT run_id FROM r))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY difference, similar_run_id) AS rank, similar_run_id, difference, mean_score
FROM p QUALIFY rank <= 5
"""

CATALOG_PERIODS_SQL = """
WITH s AS (SELECT row_number() OVER () AS stay, * FROM (SELECT run_id, imported_at, NULL::TIMESTAMP AS purged_at FROM catalog_entries
           UNION ALL SELECT run_id, imported_at, purged_at FROM purged_runs WHERE purged_at > imported_at)),
r AS (SELECT DISTINCT run_id, review_id, reviewed_at, score FROM review_inbox WHERE score BETWEEN 1 AND 5),
e AS (SELECT stay, reviewed_at AS at_time, review_id, score FROM s JOIN r USING (run_id)
      WHERE reviewed_at >= imported_at AND (purged_at IS NULL OR reviewed_at < purged_at)
      UNION ALL SELECT stay, imported_at, -1, 0 FROM s),
d AS (SELECT DISTINCT stay, at_time, arg_max(score, review_id) OVER (PARTITION BY stay ORDER BY at_time) AS score FROM e),
t AS (SELECT stay, at_time, CASE WHEN score >= 4 THEN 'OF_INTEREST' WHEN score >= 2 THEN 'UNDER_REVIEW'
                                 WHEN score = 1 THEN 'NO_INTEREST' ELSE 'PENDING' END AS status FROM d),
c AS (SELECT * FROM t QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY stay ORDER BY at_time))
SELECT run_id, imported_at, status, at_time AS valid_from,
       coalesce(lead(at_time) OVER (PARTITION BY stay ORDER BY at_time), purged_at) AS valid_to
FROM c JOIN s USING (stay)
"""
