"""Values that stay valid until they change, for every time at which one of them did.

A window over a key would put the key's whole history into one task. Instead the rows are
sorted into ranges, and a key's history may go on from one range to the next. Every range is
filled on its own; the few keys that are cut get what the earlier ranges end with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewise.session import cut_lineage


def carry_forward(changes: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """Replace each null among ``values`` by the key's latest earlier value, and add ``next_time``.

    ``changes`` has one row per key and time, neither of them null. A value stays null until the
    key's first one; ``next_time`` is the key's next time, null for its last row.
    """
    ranged = cut_lineage(changes.select(key, time, *values).repartitionByRange(key, time).withColumn("range", F.spark_partition_id()))
    within = Window.partitionBy(key, "range").orderBy(time)
    filled = ranged.select(key, time, "range", F.lead(time).over(within).alias("next_time"),
                           *(F.last(name, ignorenulls=True).over(within).alias(name) for name in values))

    # No more keys are cut than there are ranges.
    cut = ranged.groupBy(key).agg(F.min("range").alias("from"), F.max("range").alias("to")).where("`from` < `to`")
    ends = ranged.join(cut.select(key), key, "left_semi").groupBy(key, "range").agg(
        F.min(time).alias("begin"),
        *(F.max(F.when(F.col(name).isNotNull(), F.struct(time, F.col(name).alias("value")))).alias(name) for name in values))
    ranges = Window.partitionBy(key).orderBy("range")
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "range", F.struct(
        F.lead("begin").over(ranges).alias("next_time"),
        *(F.last(name, ignorenulls=True).over(before)["value"].alias(name) for name in values)).alias("carried"))
    return filled.join(carried, [key, "range"], "left").select(
        key, time, *(F.coalesce(F.col(name), F.col("carried")[name]).alias(name) for name in ("next_time", *values)))
