"""The review catalog: exported runs, their final steps and bodies, export history and reviews.

A catalog is either opened from the tables a job committed to a warehouse, or seeded from
the delivered tables: the runs listed in ``catalog_entries``, with their header from the run
store, their final step and final bodies derived from the raw store, one history row per
entry and the accepted submissions of ``review_inbox`` as reviews.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions.text import parse_started_at
from simlake.plans import model
from simlake.policy import DEFAULT, PENDING, Policy, SUCCESS
from simlake.sources import schemas
from simlake.sources.store import Store

CATALOG_TABLES = ("catalog_runs", "final_steps", "final_bodies", "export_history", "reviews")


@dataclass(frozen=True)
class Catalog:
    runs: DataFrame
    final_steps: DataFrame
    final_bodies: DataFrame
    history: DataFrame
    reviews: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"catalog_runs": self.runs, "final_steps": self.final_steps,
                "final_bodies": self.final_bodies, "export_history": self.history,
                "reviews": self.reviews}

    @property
    def run_ids(self) -> DataFrame:
        return self.runs.select("run_id")


def seed(store: Store, policy: Policy = DEFAULT, with_reviews: bool = True,
         bodies: DataFrame | None = None) -> Catalog:
    """Catalog derived from the delivered tables.

    ``with_reviews=False`` gives the catalog before any submission of the inbox is applied:
    no reviews, every run PENDING.  ``bodies`` may pass final bodies (with energy and
    momentum) already computed for at least the catalog's runs, so the body table is not
    read again.
    """
    entries = store.entries
    ids = entries.select("run_id")
    header = store.runs.join(ids, "run_id", "left_semi")
    reviews = model.accepted_reviews(store.inbox, ids, policy).select(*schemas.columns(schemas.REVIEWS))
    if not with_reviews:
        reviews = reviews.limit(0)
    status = model.deciding_reviews(reviews, policy).select("run_id", "status")
    last = model.last_steps(model.restrict(store.steps, ids))
    if bodies is None:
        bodies = model.with_energy(model.final_bodies(store.steps, store.body_states, ids))
    else:
        bodies = bodies.join(ids, "run_id", "left_semi")
    counts = bodies.groupBy("run_id").agg(F.count("*").alias("final_body_count"))
    runs = (entries.join(header, "run_id", "left")
            .join(status, "run_id", "left")
            .join(counts, "run_id", "left")
            .select("run_id",
                    parse_started_at("started_at").alias("started_at"),
                    "imported_at", "initial_bodies",
                    F.coalesce("final_body_count", F.lit(0).cast("long")).alias("final_body_count"),
                    "planned_steps", "duration_s",
                    F.coalesce("status", F.lit(PENDING)).alias("status"),
                    "batch_id"))
    final_steps = (last.join(header.select("run_id", "duration_s"), "run_id", "left")
                   .select("run_id", F.col("last_step").alias("step"), "duration_s"))
    history = (entries.join(counts, "run_id", "left")
               .select(F.col("run_id").alias("export_id"), "run_id",
                       F.col("imported_at").alias("attempted_at"),
                       F.lit(SUCCESS).alias("status"), F.lit(None).cast("string").alias("message"),
                       F.coalesce("final_body_count", F.lit(0).cast("long")).alias("bodies_exported")))
    return Catalog(runs=runs, final_steps=final_steps,
                   final_bodies=bodies.select(*schemas.columns(schemas.FINAL_BODIES)),
                   history=history, reviews=reviews)


def is_committed(store: Store) -> bool:
    return store.warehouse is not None and "catalog_runs" in store.warehouse.latest()


def open_catalog(store: Store, policy: Policy = DEFAULT, with_reviews: bool = True,
                 bodies: DataFrame | None = None) -> Catalog:
    """The committed catalog of the store's warehouse, or the seeded one before any commit
    (built from ``bodies`` when given, see :func:`seed`)."""
    wh = store.warehouse
    if is_committed(store):
        return Catalog(*(wh.read(name, schemas.CATALOG[name]) for name in CATALOG_TABLES))
    return seed(store, policy, with_reviews, bodies)


def without_runs(catalog: Catalog, removed: DataFrame) -> Catalog:
    """The catalog without the given runs and everything that belongs to them."""
    ids = removed.select("run_id").distinct()
    keep = {name: df.join(ids, "run_id", "left_anti") for name, df in catalog.tables().items()}
    return Catalog(keep["catalog_runs"], keep["final_steps"], keep["final_bodies"],
                   keep["export_history"], keep["reviews"])
