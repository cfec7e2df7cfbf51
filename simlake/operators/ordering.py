"""Order lookups without global windows: the greatest key below each key.

Keys are cut into buckets of 2^w consecutive values, buckets into larger buckets of 2^w buckets,
and so on.  The greatest marked key below k lies in k's own bucket or is the maximum of an
earlier one, so a running max inside each bucket of every level answers the question.  Keys
are distinct within a group: with the default width of 16 bits, the four levels cover all
64-bit keys and no window group holds more than 2^16 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Levels of buckets above the keys themselves.
BUCKET_LEVELS = 3


def _maxima_before(buckets: DataFrame, groups: list[str], width_bits: int, levels: int) -> DataFrame:
    """Add ``_before``: the greatest ``_best`` of the buckets before each ``_bucket``."""
    before = Window.unboundedPreceding, -1
    if levels == 1:
        window = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(*before)
        return buckets.withColumn("_before", F.max("_best").over(window))
    inside = buckets.withColumn("_parent", F.shiftright("_bucket", width_bits))
    window = Window.partitionBy(*groups, "_parent").orderBy("_bucket").rowsBetween(*before)
    parents = inside.groupBy(*groups, F.col("_parent").alias("_bucket")).agg(F.max("_best").alias("_best"))
    outside = _maxima_before(parents, groups, width_bits, levels - 1).select(
        *groups, F.col("_bucket").alias("_parent"), F.col("_before").alias("_outside"))
    return (inside.withColumn("_inside", F.max("_best").over(window))
            .join(outside, [*groups, "_parent"], "left")
            .select(*groups, "_bucket", "_best", F.coalesce("_inside", "_outside").alias("_before")))


def greatest_marked_below(df: DataFrame, key: str, marked: Column | None = None,
                          groups: Sequence[str] = (), width_bits: int = 16) -> DataFrame:
    """Add ``below``: the greatest key of a marked row strictly below each row's key, within
    the same ``groups`` (null when none).  Keys must be distinct within a group; all rows are
    marked when ``marked`` is None."""
    groups = list(groups)
    k = F.col(key).cast("long")
    mark = F.lit(True) if marked is None else marked
    rows = df.withColumns({"_key": k, "_marked": mark, "_bucket": F.shiftright(k, width_bits)})
    carried = F.when(F.col("_marked"), F.col("_key"))
    # Unmarked rows sort before marked rows of an equal key, so "below" stays strict.
    in_bucket = F.max(carried).over(Window.partitionBy(*groups, "_bucket").orderBy("_key", "_marked")
                                    .rowsBetween(Window.unboundedPreceding, -1))
    buckets = rows.groupBy(*groups, "_bucket").agg(F.max(carried).alias("_best"))
    earlier = _maxima_before(buckets, groups, width_bits, BUCKET_LEVELS).drop("_best")
    return (rows.withColumn("_own", in_bucket).join(earlier, [*groups, "_bucket"], "left")
            .withColumn("below", F.coalesce("_own", "_before"))
            .drop("_key", "_marked", "_bucket", "_own", "_before"))
