"""Running totals in a global order, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.runtime import cut_lineage


def running_total(rows: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over all rows that sort before each one.

    The rows are cut into ranges of their order. Each range is summed alone and
    then shifted by the sums of those before it, so no task sorts all rows, nor
    all rows of a frequent value if further columns of ``order`` tell them apart.
    ``rows`` are read twice and should be stored.
    """
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = cut_lineage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
                         .withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("_range").agg(F.sum(amount).alias("_total"))
              .select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    # One row per range, so this side is as small as the number of partitions.
    return (ranged.join(F.broadcast(shifts), "_range").withColumn(name, F.col("_inside") + F.col("_before"))
            .drop("_range", "_inside", "_before"))
