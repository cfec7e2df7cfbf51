"""Consecutive ranks over a total order, computed without gathering rows in one task.

Rows are range-partitioned and sorted by the order; each row gets its position inside its
partition, and a prefix sum of the partition sizes (one row per partition, a number set by
the plan, not by the data) turns positions into global ranks 1, 2, 3, ...  Because the
result is used twice, the sorted rows are checkpointed first, so that both uses read one copy; a
session without a checkpoint folder gets an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlake.sources.lineage import cut_lineage

_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33


def consecutive_rank(df: DataFrame, order: list[Column | str], name: str = "rank",
                     start: int | Column = 0) -> DataFrame:
    """Add ``name`` = start + 1-based rank of each row in ``order`` (which must be total)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition: the prefix sum runs over a table of bounded size.
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", before.alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    pos = F.col("_mono") - F.col("_part").cast("long") * F.lit(_SHIFT)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + pos + F.lit(1)).cast("long"))
            .drop("_part", "_mono", "_offset"))
