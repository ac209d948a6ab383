"""Leaving a few rows out of a table without moving the others.

A join that drops rows would shuffle the whole table, texts included, once the
dropped rows are too many to be sent to every task. A bitmap of fixed size stands for them
first: rows that it doesn't mark stay for sure and aren't moved. Only
marked ones, the dropped rows and a few others, meet the exact list.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.session import new_work_dir

#: Bits that mark rows; they bound what each executor gets of them (4 MB).
MARKS = 1 << 25
#: Folders that ``written`` has made since ``written_for_now`` began.
_FOR_NOW: ContextVar[list[str] | None] = ContextVar("_FOR_NOW", default=None)


@contextmanager
def written_for_now(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``written`` makes in this block when it ends.

    For jobs whose result is saved within the block: what they wrote on the
    way, whole texts among it, would fill the disks through all later jobs.
    """
    before = _FOR_NOW.set(made := [])
    try:
        yield
    finally:
        _FOR_NOW.reset(before)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written to the shared folder and read again: its size is known and its rows are fixed."""
    path = new_work_dir(table.sparkSession, purpose)
    if (made := _FOR_NOW.get()) is not None:
        made.append(path)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def numbered(documents: DataFrame) -> DataFrame:
    """Each row as one column ``document``, with a number ``row`` of its own, written once.

    No column name of the documents can clash with another, and a row has the same
    number whenever it is read.
    """
    return written(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "rows")


def with_marks(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``_marked``: true for every row whose key is among ``keys``, and for a few others."""
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1
    bitmaps = keys.select(mark.alias("_mark")).groupBy(F.bitmap_bucket_number("_mark").alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_mark")).alias("_bits"))
    place = F.bitmap_bit_position("_mark")
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1
    return (rows.withColumn("_mark", mark).withColumn("_block", F.bitmap_bucket_number("_mark"))
            .join(F.broadcast(bitmaps), "_block", "left").select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("_marked")))


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows whose number isn't among the dropped ones, columns unchanged."""
    dropped = written(dropped.select("row"), "dropped")
    marked = with_marks(rows, dropped, "row")
    unsure = marked.filter("_marked").join(dropped, "row", "left_anti")
    return marked.filter("!_marked").select("document.*").union(unsure.select("document.*"))
