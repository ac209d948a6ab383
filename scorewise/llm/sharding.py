"""Dealing documents into shards of nearly equal bytes by sampled splitters.

The key is a hash of the text, so equal texts lie side by side. A sample of keys,
each drawn with a chance in proportion to its document's size, gives boundaries
between ranges of nearly equal bytes. Then every document is counted: a range
that is overfull holds a text with many copies, which becomes a range of its own;
one too large for a shard is divided further by the documents' ids. The ranges, all
small beside a shard, are dealt to the shards by size, the largest first.

So equal texts share a shard unless they alone would overfill it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.llm.numbering import number_rows
from scorewise.session import cut_lineage

SHARDS = 40
#: Bytes a document takes beside its text.
ROW_BYTES = 16
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16


def _splitters(keyed: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Boundaries of ``ranges`` key ranges, from about SAMPLES_PER_RANGE keys each."""
    rate = ranges * SAMPLES_PER_RANGE / max(total, 1)
    chance = F.pmod(F.xxhash64(F.lit("splitter"), "id", "key"), F.lit(1 << 40)) / float(1 << 40)
    # A document larger than a sampling step counts once; its range is measured later anyway.
    drawn = keyed.filter(chance < F.col("size") * rate).select("key").toPandas()["key"].to_numpy()
    drawn = np.sort(drawn.astype(np.int64))
    return np.unique(drawn[SAMPLES_PER_RANGE - 1::SAMPLES_PER_RANGE])


def _in_ranges(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add ``range``: the number of boundaries below the key."""
    schema = T.StructType([*keyed.schema.fields, T.StructField("range", T.LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.searchsorted(splitters, batch.column("key").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], schema.fieldNames())

    return keyed.mapInArrow(find, schema)


def shard_documents(documents: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a slot in it.

    Returns one row per document: its id, ``size`` (UTF-8 bytes of the text and
    ROW_BYTES more), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in
    each shard). The sum of sizes is nearly the same in every shard, as far as
    single documents allow. A null text has no bytes and equals an empty one;
    rows with a null or repeated id are documents like others. No rows give
    no rows. The columns in ``keep`` are returned too, others are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = cut_lineage(documents.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"), *keep))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    fair, unit = total / shards, max(total / shards / RANGES_PER_SHARD, 1)
    ranged = _in_ranges(keyed, _splitters(keyed, shards * RANGES_PER_SHARD, total))
    # Texts that weigh a unit or more: there are at most as many as units in all.
    heavy = (keyed.groupBy(F.col("key").alias("heavy")).agg(F.sum("size").alias("weight"))
             .filter(F.col("weight") >= unit)
             .withColumn("parts", F.when(F.col("weight") > fair, F.ceil(F.col("weight") / unit)).otherwise(1)))
    part = F.when(F.col("heavy").isNull(), -1).otherwise(F.pmod(F.xxhash64(F.lit("part"), "id"), "parts"))
    ranged = (ranged.join(F.broadcast(heavy.select("heavy", "parts")), F.col("key") == F.col("heavy"), "left")
              .withColumn("part", part).withColumn("heavy", F.coalesce("heavy", F.lit(0))).drop("parts"))
    ranges = ["range", "heavy", "part"]
    weights = ranged.groupBy(*ranges).agg(F.sum("size").alias("weight")).collect()
    # Each range, the largest first, goes to the shard that is emptiest so far.
    emptiest = [(0, shard) for shard in range(shards)]
    dealt = []
    for row in sorted(weights, key=lambda row: (-row["weight"], row["range"], row["heavy"], row["part"])):
        held, shard = emptiest[0]
        heapq.heapreplace(emptiest, (held + row["weight"], shard))
        dealt.append((row["range"], row["heavy"], row["part"], shard))
    table = documents.sparkSession.createDataFrame(dealt, "range long, heavy long, part long, shard int")
    # A few ranges for each unit of a shard, whatever the corpus size.
    placed = cut_lineage(ranged.join(F.broadcast(table), ranges))
    return number_rows(placed, ["shard"], ["key", "id"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", *keep)


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the documents below ``path``, one folder per shard, each row with its slot.

    ``path`` must be new. Every row is written once, also if its id is null or comes again. A
    document's own column ``shard`` or ``slot`` is written as ``document_shard`` or ``document_slot``.
    """
    taken = {name: f"document_{name}" for name in documents.columns if name.lower() in ("shard", "slot")}
    documents = documents.withColumnsRenamed(taken)
    # Checkpointed, so that a row has the same number, and rows alike the same slots, whenever they are read.
    rows = cut_lineage(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    texts = rows.select("row", F.col("document")[id_col].alias("id"), F.col("document")[text_col].alias("text"))
    places = cut_lineage(shard_documents(texts, shards, "id", "text", ["row"]).select("row", "shard", "slot"))
    rows.join(places, "row").select("document.*", "shard", "slot").write.partitionBy("shard").parquet(path)
