"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into equal segments, and each segment is known by its mean and
its deviation (the length of what remains without the mean). Of two vectors a
and b, a segment of n components adds at most n mean(a) mean(b) + dev(a) dev(b)
to the inner product, which is the same as a lower bound of their distance. The
bounds get closer with every halving of the segments. They are computed coarse
to fine, a pair is left out as soon as its bound is below the query's k-th best
score so far, and the pairs that survive are scored exactly, in integers.

Queries and candidates meet in blocks of bounded size, so tasks need bounded
memory at any table size, and a block that is lost is computed again alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 16_384
LEAST_BLOCKS = 64
#: Candidates that give each query its first k-th best score.
SEED_ROWS = 1024
#: Pairs scored at a time, to bound memory.
PAIRS = 65_536
SCALE = 256


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(SCALE * x); shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def _statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the inner
    product of two rows of statistics bounds that of the vectors."""
    size = -(-rows.shape[1] // segments)
    padded = np.zeros((len(rows), size * segments))
    padded[:, :rows.shape[1]] = rows
    parts = padded.reshape(len(rows), segments, size)
    means = parts.mean(axis=2)
    deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
    return np.hstack([means * np.sqrt(size), deviations])


def _survivors(queries: np.ndarray, candidates: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) whose bounds reach the query's ``least`` score."""
    mine, theirs = np.arange(len(queries)), np.arange(len(candidates))
    reach = np.ones((len(queries), len(candidates)), dtype=bool)
    for segments in LEVELS:
        bound = _statistics(queries[mine], segments) @ _statistics(candidates[theirs], segments).T
        # Rounding must not lose a pair.
        reach &= bound + 1e-6 * (1 + np.abs(bound)) >= least[mine, None]
        rows, columns = reach.any(axis=1), reach.any(axis=0)
        mine, theirs, reach = mine[rows], theirs[columns], reach[rows][:, columns]
    query, candidate = np.nonzero(reach)
    return mine[query], theirs[candidate]


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best pairs of each query, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    firsts = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - firsts < k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
                 ids: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best candidates within a block: query ids, ids and scores."""
    found = []
    step = max(1, 2_000_000 // max(len(ids), 1))
    for first in range(0, len(queries), step):
        query, candidate = _survivors(queries[first:first + step], candidates, least[first:first + step])
        query = query + first
        scores = np.concatenate([np.zeros(0, dtype=np.int64), *(
            np.einsum("ij,ij->i", queries[query[at:at + PAIRS]], candidates[candidate[at:at + PAIRS]])
            for at in range(0, len(query), PAIRS))])
        other = query_ids[query] != ids[candidate]
        query, candidate, scores = query[other], candidate[other], scores[other]
        best = _best(query, ids[candidate], scores, k)
        found.append((query_ids[query[best]], ids[candidate[best]], scores[best]))
    return tuple(np.concatenate([part[column] for part in found]) if found else np.zeros(0, dtype=np.int64)
                 for column in range(3))


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for each row where ``queries`` holds.

    Components count as floor(SCALE * x). Returns query_id, rank (from 1), the
    row's id and score, ties to smaller ids; fewer than k if there are fewer. A query
    is not its own candidate. Rows without an id take no part, nor do vectors that are null
    or hold a null, a NaN or an infinity. Rows that share an id count once, with the
    greatest vector. Of vectors of different length the shorter one ends in zeros.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"),
                      F.max(F.size("vector")).alias("width")).first()
    width = max(counts["width"] or 0, 1)
    blocks = max(LEAST_BLOCKS, -(-counts["rows"] // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-counts["queries"] // QUERY_BLOCK))
    # At most SEED_ROWS vectors: a first k-th best score for every query.
    seed = rows.orderBy(F.xxhash64("id"), "id", F.col("vector").desc()).limit(SEED_ROWS).toArrow()
    seed_ids, seed_rows = _distinct(seed, width)

    def start(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            ids, mine = table["id"].to_numpy(), _matrix(table["vector"], width)
            scores = (mine @ seed_rows.T).astype(np.float64)
            scores[ids[:, None] == seed_ids] = -np.inf
            least = np.sort(scores, axis=1)[:, -k] if len(seed_ids) >= k else np.full(len(ids), -np.inf)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(least)], ["id", "vector", "least"])

    asking = rows.filter("asks").select("id", "vector").mapInArrow(start, "id long, vector array<double>, least double")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    query_block = F.pmod(F.xxhash64(F.lit("query"), "id"), F.lit(query_blocks)).alias("query_block")

    def all_of(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)

    asking = asking.select("id", "vector", "least", query_block, all_of(blocks, "block"))
    offered = rows.select("id", "vector", block, all_of(query_blocks, "query_block"))

    def search(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        if not len(mine) or not len(theirs):
            found = (np.zeros(0, dtype=np.int64),) * 3
        else:
            query_ids, asked, least = _distinct(mine, width, "least")
            found = search_block(query_ids, asked, least, *_distinct(theirs, width), k)
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, found), strict=True)))

    found = (asking.groupBy("block", "query_block").cogroup(offered.groupBy("block", "query_block"))
             .applyInArrow(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _distinct(table: pa.Table, width: int, extra: str | None = None) -> tuple[np.ndarray, ...]:
    """Ids and whole-number vectors of a block, one row per id: the greatest vector."""
    ids, rows = table["id"].to_numpy(), _matrix(table["vector"], width)
    order = np.argsort(ids, kind="stable")
    firsts = np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] - 1)) if len(ids) else order
    if len(firsts) < len(ids):
        order = np.lexsort((*(-rows.T[::-1]), ids))
    kept = order[firsts]
    return (ids[kept], rows[kept], *([table[extra].to_numpy()[kept]] if extra else []))
