"""Shared derivations: last steps, final bodies, catalog runs, accepted reviews and status.

The last step of a run is the greatest step recorded in the step table, never the greatest
step in the body table and never the planned count.  Final bodies are the distinct body ids
recorded at that run and step.  The join from bodies to last steps is on (run_id, step), so
no single key holds more than one step's bodies, however large a run grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.functions import physics
from simlake.policy import DEFAULT, Policy
from simlake.sources.store import one_copy

RunIds = Iterable[int] | DataFrame | None


def restrict(df: DataFrame, run_ids: RunIds, column: str = "run_id") -> DataFrame:
    """Keep the rows of the chosen runs; None keeps all.

    A literal list becomes an IN predicate that reaches the Parquet scan; a DataFrame of
    ids becomes a semi join.
    """
    if run_ids is None:
        return df
    if isinstance(run_ids, DataFrame):
        ids = run_ids.select(F.col(run_ids.columns[0]).cast("long").alias(column)).distinct()
        return df.join(ids, column, "left_semi")
    return df.filter(F.col(column).isin([int(r) for r in run_ids]))


def requested_ids(spark, run_ids: RunIds, default: DataFrame) -> DataFrame:
    """One row per requested run id (column ``run_id``)."""
    if run_ids is None:
        return default.select("run_id").distinct()
    if isinstance(run_ids, DataFrame):
        return run_ids.select(F.col(run_ids.columns[0]).cast("long").alias("run_id")).distinct()
    ids = sorted({int(r) for r in run_ids})
    return spark.createDataFrame([(r,) for r in ids], "run_id long")


def now_lit(now: dt.datetime) -> Column:
    """``now`` as a ``timestamp_ntz`` literal; built from text, so no time zone applies."""
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(start: Column, now: dt.datetime) -> Column:
    """Calendar days from the date of ``start`` to the date of ``now``."""
    return F.datediff(F.lit(now.date().isoformat()).cast("date"), start.cast("date"))


def mean_half_up(total: Column, n: Column, places: int, precision: int = 14) -> Column:
    """total / n rounded half up to ``places`` decimals, exactly, for non-negative totals."""
    scale = 10 ** places
    whole, rest = F.call_function("div", total, n), total % n
    # Whole-number arithmetic: a decimal quotient would be rounded before it is cut.
    part = F.call_function("div", rest * F.lit(2 * scale) + n, n * F.lit(2))
    q = whole * F.lit(scale) + part
    return F.when(n > 0, (q.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})"))


def last_steps(steps: DataFrame) -> DataFrame:
    """Greatest recorded step per run: (run_id, last_step)."""
    return steps.groupBy("run_id").agg(F.max("step").alias("last_step"))


def final_bodies(steps: DataFrame, body_states: DataFrame, run_ids: RunIds = None) -> DataFrame:
    """Distinct body states at each run's last step, with the body columns as stored."""
    last = restrict(last_steps(restrict(steps, run_ids)), run_ids).select(
        "run_id", F.col("last_step").alias("step"))
    # A literal list of runs also prunes the body scan; otherwise the join on (run_id, step)
    # against the (small) last-step table does the selecting.
    bodies = body_states if isinstance(run_ids, DataFrame) else restrict(body_states, run_ids)
    return one_copy(bodies.join(last, ["run_id", "step"], "inner"))


def with_energy(bodies: DataFrame) -> DataFrame:
    return bodies.withColumns({
        "kinetic_energy": physics.kinetic_energy(),
        "angular_momentum": physics.angular_momentum(),
    })


def final_counts(steps: DataFrame, body_states: DataFrame, run_ids: RunIds = None) -> DataFrame:
    """(run_id, last_step, final_body_count) for every run with a step; 0 for an empty last step."""
    last = last_steps(restrict(steps, run_ids))
    counts = final_bodies(steps, body_states.select("body_id", "run_id", "step"), run_ids).groupBy("run_id").agg(
        F.count("*").alias("final_body_count"))
    return (last.join(counts, "run_id", "left")
                .withColumn("final_body_count", F.coalesce("final_body_count", F.lit(0).cast("long"))))


# Reviews ---------------------------------------------------------------------------------
def accepted_reviews(inbox: DataFrame, catalog_run_ids: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Distinct submissions with an acceptable score whose run is in the catalog."""
    ids = catalog_run_ids.select("run_id").distinct()
    return inbox.filter(policy.score_ok(F.col("score"))).join(ids, "run_id", "left_semi")


def deciding_reviews(reviews: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Per run, the review with the greatest review_id and the status it sets.

    Insertion order (review_id) decides, not review time.  ``max``/``max_by`` aggregate
    partially on each partition, so a run with very many reviews is never gathered whole.
    """
    return (reviews.groupBy("run_id")
            .agg(F.max("review_id").alias("deciding_review_id"),
                 F.max_by("score", "review_id").alias("deciding_score"))
            .withColumn("status", policy.status_of(F.col("deciding_score"))))


def score_summary(reviews: DataFrame) -> DataFrame:
    """Per run: review_count, score_sum (for exact means), best and worst score."""
    return reviews.groupBy("run_id").agg(
        F.count("*").alias("review_count"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
        F.max("score").alias("best_score"),
        F.min("score").alias("worst_score"),
    )
