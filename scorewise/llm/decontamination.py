"""Benchmark passages in training documents, found by winnowing.

A passage is a run of PASSAGE words of a benchmark item, or a shorter item as a
whole. Of the hashes of all short word runs (k-grams) within a passage the
smallest is its fingerprint. It depends on nothing outside the passage, so
every copy of the passage has the same one: no shared passage is missed.

The benchmark's fingerprints form a bitmap of fixed size that all tasks hold. It
rules out nearly all of a document's fingerprints where the text is read. What is left
meets the benchmark's fingerprints in a join, in which the hit is extended to the
whole passage. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm.words import mix, sequences, text_runs, word_hashes
from scorewise.session import cut_lineage

PASSAGE = 10
#: Size of the fingerprints' bitmap (8 MB). A fuller one lets more through to the join.
BITMAP_BITS = 2**26
#: Parts of every join key, so that a passage in very many documents is spread.
SALTS = 32

# Words are runs of letters, digits and everything beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
_GAPS[128:] = False
for _first, _last in ("09", "AZ", "az"):
    _GAPS[ord(_first):ord(_last) + 1] = False

_FOUND = "array<struct<print:long,passage:long,length:int,starts:array<int>>>"
_SPANS = "array<struct<start:int,end:int>>"


def passage_prints(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and identity of the passage of ``length`` words from each place on.

    The identity is made of the k-grams at both ends, which together cover the passage.
    """
    k = (length + 1) // 2
    grams = sequences(words, k)
    window = length - k + 1
    count = max(len(grams) - window + 1, 0)
    least = grams[:count]
    for step in range(1, window):
        least = np.minimum(least, grams[step:step + count])
    return least, mix(grams[:count] * np.uint64(3) + mix(grams[window - 1:window - 1 + count]))


def _texts_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_runs(texts):
        words, starts = word_hashes(data, offsets, _GAPS)
        for first, last in zip(starts[:-1], starts[1:], strict=True):
            yield words[first:last]


def benchmark_passages(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every passage of every item: item, length, print, passage."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in enumerate(_texts_words(batch.column(1))):
                if len(words):
                    length = min(len(words), PASSAGE)
                    prints, passage = passage_prints(words, length)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column(0)[row].as_py()] * len(prints), pa.string()),
                        pa.array(np.full(len(prints), length, dtype=np.int32)),
                        pa.array(prints.view(np.int64)), pa.array(passage.view(np.int64))],
                        ["item", "length", "print", "passage"])

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(passages, "item string, length int, print long, passage long").distinct()


def _bitmap(passages: DataFrame) -> np.ndarray:
    """One bit for each value of the fingerprints' lowest bits; its size doesn't depend on the data."""
    # The bitmap functions count from 1 and give parts of equal size.
    bit = F.pmod("print", F.lit(BITMAP_BITS)) + 1
    parts = passages.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for part in parts:
        values = np.frombuffer(part["bits"], dtype=np.uint8)
        bits[(part["part"] - 1) * len(values):part["part"] * len(values)] = values
    return bits


def _candidates(words: np.ndarray, lengths: list[int], bits: np.ndarray) -> list[dict]:
    """A text's passages whose fingerprints may be the benchmark's, each with all its places."""
    found = []
    for length in lengths:
        prints, passages = passage_prints(words, length)
        places = np.flatnonzero(bits[(prints % np.uint64(BITMAP_BITS)) >> np.uint64(3)]
                                >> (prints % np.uint64(8)).astype(np.uint8) & 1)
        different, which = np.unique(passages[places], return_inverse=True)
        order = np.argsort(which, kind="stable")
        starts = np.split(places[order].astype(np.int32), np.searchsorted(which[order], np.arange(1, len(different))))
        found += [{"print": prints[at[0]].astype(np.int64), "passage": passages[at[0]].astype(np.int64),
                   "length": length, "starts": at} for at in starts if len(at)]
    return found


def _merged(spans: pd.Series) -> pd.Series:
    """Overlapping and adjoining spans as one, in order."""
    def merge(groups) -> list[dict]:
        starts = np.concatenate([group["starts"] for group in groups])
        ends = np.concatenate([group["starts"] + group["length"] for group in groups])
        order = np.argsort(starts, kind="stable")
        starts, reach = starts[order], np.maximum.accumulate(ends[order])
        first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
        last = np.append(first[1:], len(starts)) - 1
        return [{"start": start, "end": end} for start, end in zip(starts[first], reach[last], strict=True)]
    return spans.map(merge)


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """What each document shares with a benchmark.

    Returns one row per document, whatever its id: the id, ``n_words``, ``spans`` (the
    words inside any benchmark passage, from ``start`` to before ``end``), ``n_hit`` (how
    many words that are) and ``items`` (the sorted ids, as text, of the items whose passages
    occur). Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    A text that is null or has no words shares nothing. Items that share an id count as
    one; what an item without an id shares is in ``spans`` alone.
    """
    spark = documents.sparkSession
    passages = cut_lineage(benchmark_passages(benchmark, item_col, item_text_col))
    lengths = sorted(row["length"] for row in passages.select("length").distinct().collect())
    bitmap = spark.sparkContext.broadcast(_bitmap(passages))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("print", pa.int64()), ("passage", pa.int64()), ("length", pa.int32()),
                                   ("starts", pa.list_(pa.int32()))]))
        for batch in batches:
            counts, found = [], []
            for words in _texts_words(batch.column(2)):
                counts.append(len(words))
                found.append(_candidates(words, lengths, bitmap.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                              pa.array(found, kind)], ["row", "id", "n_words", "found"])

    id_type = documents.schema[id_col].dataType.simpleString()
    read = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = cut_lineage(read.mapInArrow(search, f"row long, id {id_type}, n_words long, found {_FOUND}"))

    # Passages of the same items are one set, so that a document names the items of a long passage once.
    key = ["print", "passage", "length"]
    sets = passages.groupBy(*key).agg(F.array_sort(F.collect_set("item")).alias("items"))
    sets = cut_lineage(sets.withColumn("set", F.md5(F.to_json("items"))))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    hits = (read.select("row", F.pmod("row", F.lit(SALTS)).cast("int").alias("salt"), F.inline("found"))
            .join(sets.select(*key, "set", salts), [*key, "salt"]))
    hits = cut_lineage(hits.groupBy("row").agg(F.collect_list(F.struct("starts", "length")).alias("spans"),
                                               F.collect_set("set").alias("sets")))
    named = (hits.select("row", F.explode("sets").alias("set")).withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
             .join(sets.groupBy("set").agg(F.first("items").alias("items")).select("set", "items", salts), ["set", "salt"])
             .groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    merged = F.pandas_udf(_merged, _SPANS)
    hits = hits.select("row", merged("spans").alias("spans")).join(named, "row")
    none = F.array().cast(_SPANS)
    spans = F.coalesce("spans", none)
    return read.join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", spans.alias("spans"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
