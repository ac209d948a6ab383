"""Running totals in a global order per group, without a one-task window.

A window ``partitionBy(group).orderBy(key)`` sends a whole group to a single
task; when one group holds a large share of the data (one model's hold-out,
one run) that task becomes the job. Instead:

1. range-partition the rows on ``(group, key)`` into balanced ranges (their
   number sized by adaptive execution unless given);
   each range is a contiguous slice of the global order, and the range
   number (``spark_partition_id``) is recorded as a bucket. The bucketed
   rows are checkpointed once to the shared checkpoint folder: the steps
   below read them twice, and two separately planned range exchanges
   (pruned to different columns, or fed by differently coalesced inputs)
   need not draw the same range boundaries;
2. take running sums inside each (group, bucket) — a bucket is about
   ``1 / n`` of the data;
3. add per-(group, bucket) offsets: the totals of the earlier buckets of the
   same group. The bucket-total table has at most ``n + groups`` rows, so its
   window and join are cheap; adaptive execution broadcasts it at run time.

The rows must be unique on ``(group, key)`` — aggregate ties first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewise.session import cut_lineage

BUCKET = "_range_bucket"


def running_totals(df: DataFrame, group_cols: list[str], key: str, value_cols: list[str],
                   descending: bool = False, n_ranges: int | None = None,
                   suffix: str = "_cum", with_totals: bool = False) -> DataFrame:
    """Add ``<value><suffix>``: the inclusive running sum of each value column
    within its group, in ``key`` order (descending if asked). With
    ``with_totals`` also add ``<value>_total``, the group's sum, taken from
    the small bucket-total table rather than another pass over the data."""
    order = F.col(key).desc() if descending else F.col(key).asc()
    sort_cols = [*[F.col(g) for g in group_cols], order]
    # Without an explicit count, adaptive execution sizes the ranges to the
    # data by merging neighbouring ranges, which keeps them in order.
    repartitioned = (df.repartitionByRange(n_ranges, *sort_cols) if n_ranges
                     else df.repartitionByRange(*sort_cols))
    ranged = cut_lineage(repartitioned.withColumn(BUCKET, F.spark_partition_id()))

    within = Window.partitionBy(*group_cols, BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"{v}_local") for v in value_cols])

    totals = ranged.groupBy(*group_cols, BUCKET).agg(*[F.sum(v).alias(f"{v}_bucket")
                                                       for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(*group_cols, BUCKET, *[
        F.coalesce(F.sum(f"{v}_bucket").over(before), F.lit(0)).alias(f"{v}_offset")
        for v in value_cols], *[
        F.sum(f"{v}_bucket").over(whole).alias(f"{v}_total") for v in value_cols])

    joined = local.join(offsets, [*group_cols, BUCKET])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"{v}_local") + F.col(f"{v}_offset")).alias(f"{v}{suffix}") for v in value_cols],
        *([F.col(f"{v}_total") for v in value_cols] if with_totals else []))
