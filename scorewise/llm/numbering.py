"""Gapless numbers within groups, whatever share of the rows one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, about.
ROWS_PER_BUCKET = 50_000
LEAST_BUCKETS = 256


def number_rows(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's number in its group, gapless from 0.

    The rows are dealt into buckets by a hash of their ``order`` columns. A
    group's numbers run through its buckets one after the other, in ``order``
    within each, so no task needs a whole group. ``rows`` is read three times:
    give a written or checkpointed table.
    """
    buckets = max(LEAST_BUCKETS, rows.count() // ROWS_PER_BUCKET)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy(*keys).count()
              .select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin")))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.join(begins, keys).withColumn(name, (F.col("_begin") + inside - 1).cast("long"))
            .drop("_bucket", "_begin"))
