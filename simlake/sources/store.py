"""Reading the raw store and the review catalog with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from simlake.sources import schemas
from simlake.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (never inferred)."""
    return spark.read.schema(schema or schemas.DELIVERED[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


# Ingested tables whose columns differ in type from the delivered ones.
INGESTED = {"sim_runs": schemas.RUN_STORE}


def one_copy(rows: DataFrame) -> DataFrame:
    """One row per body id.  Copies are identical, so their name joins the key: without a text
    among the other columns the rows are hashed instead of sorted."""
    return rows.dropDuplicates([c for c in ("body_id", "name") if c in rows.columns])


@dataclass(frozen=True)
class Store:
    """The delivered tables under ``root``, overlaid by versions committed to ``warehouse``.

    Once a warehouse holds ingested runs, steps or bodies, these are the table.  Once it holds a
    catalog, its runs are the catalog entries.

    The raw accessors (``sim_runs``, ``body_states``, ...) return every stored row.  The
    distinct accessors (``runs``, ``steps``, ``bodies``, ``inbox``) collapse re-delivered
    copies: rows sharing a key are identical, so one copy per key is kept.  For a store whose
    keys are known to be unique (the output of ingest), ``unique=True`` skips that collapse
    and with it a shuffle of the whole body table.  ``run_range_width`` names the width of
    the run-range directories of a body table written by ``write_clustered``; a literal list
    of runs then also prunes those directories.
    """

    spark: SparkSession
    root: str
    warehouse: Warehouse | None = None
    unique: bool = False
    run_range_width: int | None = None

    def table(self, name: str) -> DataFrame:
        schema = schemas.DELIVERED[name]
        if self.warehouse is not None:
            ingested = self.warehouse.read(f"{name}_store", INGESTED.get(name, schema))
            if ingested is not None:
                return ingested.select(*[F.col(f.name).cast(f.dataType) for f in schema])
            if name == "catalog_entries":
                runs = self.warehouse.read("catalog_runs", schemas.CATALOG_RUNS)
                if runs is not None:
                    return runs.select(*schemas.columns(schema))
            df = self.warehouse.read(name, schema)
            if df is not None:
                return df
        return scan_table(self.spark, self.root, name)

    # raw tables ---------------------------------------------------------------------------
    @property
    def sim_runs(self) -> DataFrame:
        return self.table("sim_runs")

    @property
    def sim_steps(self) -> DataFrame:
        return self.table("sim_steps")

    @property
    def body_states(self) -> DataFrame:
        return self.table("body_states")

    @property
    def ledger(self) -> DataFrame:
        return self.table("export_ledger")

    @property
    def catalog_entries(self) -> DataFrame:
        return self.table("catalog_entries")

    @property
    def review_inbox(self) -> DataFrame:
        return self.table("review_inbox")

    @property
    def purge_log(self) -> DataFrame:
        return self.table("purge_log")

    @property
    def purged_runs(self) -> DataFrame:
        """Every removal from the catalog: the delivered ones and those of purges in the warehouse."""
        delivered = scan_table(self.spark, self.root, "purged_runs", schemas.PURGED_RUNS).drop("removal_id")
        own = self.warehouse.read("purged_runs", delivered.schema) if self.warehouse is not None else None
        return delivered if own is None else delivered.unionByName(own)

    # one row per key ----------------------------------------------------------------------
    @property
    def runs(self) -> DataFrame:
        return self.sim_runs if self.unique else self.sim_runs.dropDuplicates(["run_id"])

    @property
    def steps(self) -> DataFrame:
        return self.sim_steps if self.unique else self.sim_steps.distinct()

    @property
    def bodies(self) -> DataFrame:
        return self.body_states if self.unique else one_copy(self.body_states)

    @property
    def inbox(self) -> DataFrame:
        return self.review_inbox if self.unique else self.review_inbox.dropDuplicates(["review_id"])

    @property
    def entries(self) -> DataFrame:
        return self.catalog_entries if self.unique else self.catalog_entries.dropDuplicates(["run_id"])

    def bodies_of(self, run_ids=None) -> DataFrame:
        """Body states of the chosen runs (a list or a DataFrame of ids; None for all).

        A literal list becomes an IN filter on run_id that reaches the Parquet scan and, for a
        clustered body table, a filter on its run-range directories (partition pruning).
        """
        df = self.body_states
        if run_ids is None or isinstance(run_ids, DataFrame):
            return df if run_ids is None else df.join(
                run_ids.select(F.col(run_ids.columns[0]).cast("long").alias("run_id")).distinct(),
                "run_id", "left_semi")
        ids = sorted({int(r) for r in run_ids})
        if self.run_range_width and "run_range" in df.columns:
            w = self.run_range_width
            df = df.filter(F.col("run_range").isin(sorted({r // w * w for r in ids})))
        return df.filter(F.col("run_id").isin(ids))

    def with_warehouse(self, warehouse: Warehouse | None) -> Store:
        return Store(self.spark, self.root, warehouse, self.unique, self.run_range_width)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(directory, file-name filter) for streaming the files of a stored table.

    A table stored as one file is streamed from its folder with a filter on its name; a table
    stored as a folder of files is streamed from that folder.
    """
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    files = spark.read.parquet(path).inputFiles()
    if files and all(f.rstrip("/").rsplit("/", 1)[-1] == name for f in files):
        return path.rsplit("/", 1)[0], name
    return path, None
