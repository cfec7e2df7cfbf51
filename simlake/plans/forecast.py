"""How many bodies unfinished runs will have left at their planned end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.sources.lineage import cut_lineage
from simlake.sources.store import Store


def survivor_forecast(store: Store) -> DataFrame:
    """Forecast the bodies left at the planned end, from each run's last step on.

    The share of bodies lost by the end is learned from finished runs: between their second
    greatest step and their greatest, as a straight line over the part of the run that still lies
    ahead, weighted by their bodies.  A finished run is forecast as well, from its second greatest
    step, and left out of what its own forecast learns, so ``predicted_count`` and ``actual_count``
    show how good the forecasts are.  Without another finished run nothing is lost.

    A least-squares line needs sums only, so one aggregation serves all runs.
    """
    steps = store.sim_steps
    last = steps.groupBy("run_id").agg(F.max("step").alias("greatest"))
    second = steps.join(last, "run_id").where("step < greatest").groupBy("run_id").agg(F.max("step").alias("second"))
    runs = (store.runs.select("run_id", "planned_steps").join(last, "run_id").join(second, "run_id", "left")
            .withColumn("finished", F.col("greatest") >= F.col("planned_steps")).where("not finished or second is not null")
            .withColumn("last_step", F.when(F.col("finished"), F.col("second")).otherwise(F.col("greatest"))))
    asked = runs.select("run_id", F.explode(F.array_distinct(F.array("last_step", "greatest"))).alias("step"))
    counts = (store.body_states.select("run_id", "step", "body_id").join(asked, ["run_id", "step"]).distinct()
              .groupBy("run_id", "step").agg(F.count("*").alias("bodies")))

    def bodies_at(step: str, name: str) -> DataFrame:
        return counts.select("run_id", F.col("step").alias(step), F.col("bodies").alias(name))

    none = F.lit(0).cast("long")
    ahead = F.greatest(F.col("planned_steps") - F.col("last_step"), none)
    rows = (runs.join(bodies_at("last_step", "body_count"), ["run_id", "last_step"], "left")
            .join(bodies_at("greatest", "end_count"), ["run_id", "greatest"], "left")
            .withColumn("body_count", F.coalesce("body_count", none))
            .withColumn("actual_count", F.when(F.col("finished"), F.coalesce("end_count", none)))
            .withColumn("ahead", ahead / F.greatest("planned_steps", F.lit(1).cast("long"))))
    # Sums of a weighted line: weights, x, x², lost bodies, and lost bodies times x.
    lost = F.col("body_count") - F.col("actual_count")
    parts = {"w": F.col("body_count").cast("double"), "wx": F.col("body_count") * F.col("ahead"),
             "wxx": F.col("body_count") * F.col("ahead") * F.col("ahead"), "wy": lost.cast("double"), "wxy": lost * F.col("ahead")}
    rows = cut_lineage(rows.withColumns({name: F.coalesce(F.when(F.col("finished"), part), F.lit(0.0)) for name, part in parts.items()}))
    totals = rows.agg(*[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in parts]).first()
    w, wx, wxx, wy, wxy = (F.lit(totals[name]) - F.col(name) for name in parts)
    spread = w * wxx - wx * wx
    # Runs that all look ahead equally far fix no slope; their mean loss holds then.
    sloped = spread > 1e-9 * w * w
    slope = F.when(sloped, (w * wxy - wx * wy) / spread).otherwise(F.lit(0.0))
    share = F.when(w > 0.5, (wy - slope * wx) / w + slope * F.col("ahead")).otherwise(F.lit(0.0))
    kept = 1 - F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))
    return rows.select("run_id", "finished", "last_step", "body_count", (F.col("body_count") * kept).alias("predicted_count"),
                       "actual_count")
