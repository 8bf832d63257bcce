"""Row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.common import stored


def numbered(df: DataFrame, group: str, *order) -> DataFrame:
    """``df`` with ``place`` (from 0, by ``order``) and ``width`` (rows) within each ``group``, which is never null.

    The rows are sorted over all partitions at once; each then counts from the first row of its group in its own
    partition, plus the group's rows in earlier partitions. Only those counts are added up in one place.
    """
    spread = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = stored(spread.withColumn("row", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy(group)).alias("width"))
    return (rows.join(parts, [group, "part"])
            .select(*df.columns, (F.col("before") + F.col("row") - F.col("first")).alias("place"), "width"))
