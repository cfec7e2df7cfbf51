"""Row changes on immutable Parquet tables, expressed as joins: upsert, update, delete, replace.

Each returns the new table as a DataFrame; writing it is the caller's job (see
:class:`simlake.sources.warehouse.Batch`).  Keys are equi-join keys, so every change is one
shuffle on the key (or a broadcast when Spark measures the change set as small).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           on_update: Mapping[str, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """Insert source rows with new keys; for matching keys change only the named columns.

    ``on_update`` maps a column to ``f(old, new)`` giving its value on a match, so a column
    may be computed from its old value.  Columns not named keep the target's value.  Without
    ``on_update`` a match changes nothing (insert-only).
    """
    on_update = dict(on_update or {})
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn("_in_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_in_s", F.lit(True))
    cond = [F.col(f"_t_{k}") == F.col(f"_s_{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    out = []
    for c in cols:
        old, new = F.col(f"_t_{c}"), F.col(f"_s_{c}")
        if c in keys:
            value = F.coalesce(old, new)
        elif c in on_update:
            value = F.when(F.col("_in_t").isNull(), new).when(F.col("_in_s").isNull(), old) \
                     .otherwise(on_update[c](old, new))
        else:
            value = F.when(F.col("_in_t").isNull(), new).otherwise(old)
        out.append(value.alias(c))
    return joined.select(*out)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Change the named columns where ``cond`` holds; a null condition changes nothing."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column | None = None, using: DataFrame | None = None,
                 keys: Sequence[str] | None = None) -> DataFrame:
    """Remove rows meeting ``cond`` or matching ``using`` on ``keys``; a row whose condition is
    unknown (null) is kept."""
    out = df
    if cond is not None:
        out = out.filter(~F.coalesce(cond, F.lit(False)))
    if using is not None:
        if not keys:
            raise ValueError("keys are required with using")
        out = out.join(using.select(*keys).distinct(), list(keys), "left_anti")
    return out


def replace_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every target row whose key occurs in ``source``, then add the source rows."""
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))
