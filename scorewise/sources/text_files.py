"""Landed CSV text files as a table of lines, each file loaded once.

A line table is a folder of loads, ``BASE/loads/load=N``. A load holds the
lines of the files that no earlier load has (``lines``) and a ledger of these
files (``files``). Both appear in one rename, so a job that stops midway leaves
nothing behind that a reader sees, and the next run loads the same files again. Two runs
at a time claim the same number, and the later one fails.

Spark reads a large file in several tasks, each from a byte offset on. A line's
number is its place within its own part plus the lines of the file's earlier
parts, which are counted per part: no task needs a whole file.

Files should land complete, for example by a rename. A loaded file is known by its
path; what is written to it later is not read. Empty files wait until they have content, and
names that begin with ``_`` or ``.`` are left out.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.session import cut_lineage
from scorewise.sources import storage

LINES = "line_id bigint, source_file string, line_no bigint, landed_at timestamp, line string"
LEDGER = "source_file string, landed_at timestamp, n_bytes bigint, n_lines bigint, last_line_id bigint"
#: The offsets of so many file parts, about 100 bytes each, are sent to every task; more are joined.
PARTS_TO_SEND = 500_000
#: Line ids of one task, as Spark numbers rows.
TASK_IDS = 1 << 33


def _loads(spark: SparkSession, base: str) -> list[str]:
    folder = f"{base.rstrip('/')}/loads"
    return [f"{folder}/{name}" for name in storage.children(spark, folder) if name.startswith("load=")]


def _read(spark: SparkSession, base: str, part: str, schema: str) -> DataFrame:
    loads = [f"{load}/{part}" for load in _loads(spark, base)]
    return spark.read.schema(schema).parquet(*loads) if loads else spark.createDataFrame([], schema)


def read_line_table(spark: SparkSession, base: str) -> DataFrame:
    """Every loaded line: line_id, source_file, line_no, landed_at, line."""
    return _read(spark, base, "lines", LINES)


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every loaded file with its landing time, size, lines and greatest line id."""
    return _read(spark, base, "files", LEDGER)


def _below(folder: str, path: str):
    """The part of a file's path below the folder."""
    return F.expr(f"substring({path}, {len(folder) + 1})")


def _literal(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def load_new_files(spark: SparkSession, folder: str, base: str) -> int:
    """Load the files below ``folder`` that the line table at ``base`` lacks; returns how many.

    One row per line, empty and repeated ones included. A line ends at a line feed, a carriage
    return or both; a byte-order mark that opens a file belongs to no line. ``line_no`` counts
    from 1 within a file, ``landed_at`` is the file's modification time, and ``line_id`` is unique.
    """
    root = storage.qualified(spark, folder).rstrip("/") + "/"
    ledger = read_ledger(spark, base)
    # This source lists files in parallel, and reads none if only their names and sizes are asked for.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(_literal(root)).select(
        "path", _below(root, "path").alias("source_file"), F.col("modificationTime").alias("landed_at"), F.col("length").alias("n_bytes"))
    new = cut_lineage(listed.join(ledger.select("source_file"), "source_file", "left_anti"))
    paths = [_literal(row["path"]) for row in new.select("path").collect()]
    if not paths:
        return 0
    done = ledger.agg(F.max("last_line_id")).first()[0]
    first_id = 0 if done is None else (done // TASK_IDS + 1) * TASK_IDS

    # The path is given as a URL, in which a plus sign is no space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("place"), "value", path.alias("path"),
        F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_modification_time").alias("landed_at"))
    # Kept as read: the next reading might cut the files elsewhere.
    text = cut_lineage(text.select((F.col("place") + first_id).alias("line_id"), _below(root, "path").alias("source_file"), "start",
                                   "landed_at", F.col("value").alias("line")))
    earlier = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut_lineage(text.groupBy("source_file", "start").agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"),
                                                                 F.count("*").alias("n_lines"))
                        .withColumn("before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))))
    offsets = parts.select("source_file", "start", (F.col("before") - F.col("first") + 1).alias("offset"))
    if parts.count() <= PARTS_TO_SEND:
        offsets = F.broadcast(offsets)
    lines = text.join(offsets, ["source_file", "start"]).select(
        "line_id", "source_file", (F.col("line_id") + F.col("offset")).alias("line_no"), "landed_at", "line")
    files = new.join(parts.groupBy("source_file").agg(F.sum("n_lines").alias("n_lines"), F.max("last").alias("last_line_id")),
                     "source_file", "left").select("source_file", "landed_at", "n_bytes", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                                                   "last_line_id")
    target = f"{base.rstrip('/')}/loads/load={len(_loads(spark, base)) + 1:08d}"
    attempt = storage.attempt_path(target)
    lines.write.parquet(f"{attempt}/lines")
    files.write.parquet(f"{attempt}/files")
    storage.commit(spark, attempt, target)
    return len(paths)
