"""Token id files: bit-plane shuffled, compressed, readable in parts.

The ids of all documents stand in the order of the documents' ids. A run of
whole documents makes a chunk. Its ids are cut into blocks of fixed size, each
block is turned over into planes (the first bit or byte of every id, then the
second, and so on) and every plane is compressed with zstandard: the high planes
hold nearly nothing.

Chunks are rows of Parquet files, so that Spark's writer commits them and lost
executors do no harm. The chunk index stands in the rows themselves (documents,
lengths, place in the part) and in a small table with each part's first place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.llm.tokens import END_ID, encoder, tokenizer_path

BLOCK_IDS = 65_536
#: A chunk ends with the document that brings it to so many ids.
CHUNK_IDS = 262_144


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Turn 32-bit ids over into 4 byte planes or 32 bit planes."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [np.ascontiguousarray(plane).tobytes() for plane in octets.T]
    bits = np.unpackbits(octets, axis=1, bitorder="little")
    return [plane.tobytes() for plane in np.packbits(bits.T, axis=1)]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids that ``to_planes`` turned over."""
    table = np.stack([np.frombuffer(plane, dtype=np.uint8) for plane in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(table.T).view("<u4").ravel()


def write_token_files(documents: DataFrame, path: str, id_col: str = "doc_id",
                      text_col: str = "text", tokenizer: str | None = None, end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS, plane_bits: int = 8) -> None:
    """Encode every text, add ``end_id`` to each, and write the ids below ``path``.

    ``path`` must be new: it gets the folders ``chunks`` and ``parts``. A null
    or empty text is its end id alone. Rows with a null id come first; rows that
    share an id stand in the order of their texts' hashes. Other columns are not read.
    """
    place, end = tokenizer_path(tokenizer), np.array([end_id], dtype="<u4").tobytes()
    kind = documents.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("documents", T.ArrayType(kind)),
        T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("planes", T.ArrayType(T.ArrayType(T.BinaryType())))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, squeeze = encoder(place), zstandard.ZstdCompressor(level=3).compress
        part, start, names, texts = TaskContext.get().partitionId(), 0, [], []

        def chunk(name_kind: pa.DataType) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            planes = [[squeeze(plane) for plane in to_planes(ids[at:at + block_ids], plane_bits)]
                      for at in range(0, len(ids), block_ids)]
            columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                       pa.array([len(ids)], pa.int64()), pa.array([names], pa.list_(name_kind)),
                       pa.array([[len(text) // 4 for text in texts]], pa.list_(pa.int64())),
                       pa.array([planes], pa.list_(pa.list_(pa.binary())))]
            return pa.RecordBatch.from_arrays(columns, schema.fieldNames())

        held, name_kind = 0, None
        for batch in batches:
            name_kind = batch.column(0).type
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                names.append(name.as_py())
                texts.append(tokens.encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= CHUNK_IDS:
                    yield chunk(name_kind)
                    start, held, names, texts = start + held, 0, [], []
        if texts:
            yield chunk(name_kind)

    (documents.select(id_col, text_col).repartitionByRange(id_col, F.xxhash64(text_col))
     .sortWithinPartitions(id_col, F.xxhash64(text_col)).mapInArrow(write, schema)
     .write.parquet(f"{path}/chunks"))
    spark = documents.sparkSession
    # One row for each task that wrote: the window is small at any corpus size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(schema).parquet(f"{path}/chunks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
     .select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
     .write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of ``write_token_files``: its id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian, unsigned, 32 bits)."""
    chunks = spark.read.parquet(f"{path}/chunks")
    # As many rows as tasks wrote the files.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    schema = T.StructType([
        T.StructField(id_col, chunks.schema["documents"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(batch.num_rows):
                start, total, names, lengths, blocks = (column[at] for column in batch.columns)
                block, left, ids = None, total.as_py(), []
                for block in blocks.as_py():
                    planes = [expand(plane) for plane in block]
                    # Bit planes are padded to whole bytes; only a chunk's last block can be.
                    count = min(left, len(planes[0]) * (8 if len(planes) == 32 else 1))
                    ids.append(from_planes(planes, count).tobytes())
                    left -= count
                ids, lengths = b"".join(ids), np.array(lengths.as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + begins), pa.array(lengths),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary())],
                    schema.fieldNames())

    return (chunks.join(parts, "part")
            .select((F.col("start") + F.col("first")).alias("start"), "n_ids", "documents", "lengths", "planes")
            .mapInArrow(read, schema))
