"""Hard negatives: rows of other labels that score close below an anchor's positives.

Each of an anchor's positives opens a window of scores for its negatives, from a
lower limit to an upper one. The upper limits of all its positives split the
scores into disjoint slots. Every task keeps an anchor's best rows of each slot,
and so does every merge of two tasks' rows, so what is shuffled depends on the number of
slots and not of windows. The slots below a positive's upper limit, read from the
highest down, are the best rows of its window, up to the lower limit.

Anchors and rows meet in blocks of bounded size: a block pair costs more time to score
than to move, and one that is lost is computed again alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.session import cut_lineage

ANCHOR_BLOCK = 4096
ROW_BLOCK = 32_768
LEAST_BLOCKS = 16
#: Scores held at a time, to bound memory.
SCORES = 4_000_000
#: A component x counts as floor(SCALE * x).
SCALE = 256


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products, in floating point only where that is exact."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def best_of_each(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (line, column) of every line's k highest allowed scores, ties to smaller ids."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] > k:
        least = np.partition(held, held.shape[1] - k, axis=1)[:, -k:].min(axis=1)
        allowed = allowed & (held >= least[:, None])
    line, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    kept = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[kept], column[kept]


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], width: int,
          choose: Callable[[pa.Table, np.ndarray, pa.Table], list[tuple[np.ndarray, ...]]]) -> DataFrame:
    """Score every anchor with every row; ``choose`` picks (line, column, slot) from a block's scores.

    Returns the chosen pairs: anchor, slot, id, score.
    """
    anchor_blocks, row_blocks = blocks

    def part(count: int, seed: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def score(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if len(mine) and len(theirs):
            asked, offered = _matrix(mine["vector"], width), _matrix(theirs["vector"], width)
            anchor_ids, ids = mine["id"].to_numpy(), theirs["id"].to_numpy()
            step = max(1, SCORES // len(theirs))
            for first in range(0, len(mine), step):
                scores = _products(asked[first:first + step], offered)
                for line, column, slot in choose(mine.slice(first, step), scores, theirs):
                    found.append((anchor_ids[first + line], slot, ids[column], scores[line, column]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] or [np.zeros(0, dtype=np.int64)] * 4
        return pa.table(dict(zip(("anchor", "slot", "id", "score"), map(pa.array, columns), strict=True)))

    asking = anchors.withColumns({"anchor_block": part(anchor_blocks, "anchor"), "row_block": every(row_blocks)})
    offered = rows.withColumns({"row_block": part(row_blocks, "row"), "anchor_block": every(anchor_blocks)})
    keys = ["anchor_block", "row_block"]
    return asking.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        score, "anchor long, slot long, id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each anchor's slot, with their rank."""
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Hard negatives for each row where ``anchors`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    products. A positive's negatives are the ``negatives`` best rows of other labels whose
    score is from ``least`` to ``most`` percent of the positive's. Ties go to smaller ids.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score; a positive with a negative score has no negatives.

    Rows without an id or a label take no part, nor do vectors that are null or hold a null,
    a NaN or an infinity. Rows that share an id count once, with the greatest label and
    vector. Of vectors of different length the shorter one ends in zeros.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(anchors, F.lit(False)).alias("asks"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    best = rows.groupBy("id").agg(F.max(F.struct("label", "vector", "asks")).alias("row"))
    # Labels of any type as whole numbers.
    rows = cut_lineage(best.select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.asks"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    blocks = max(1, -(-counts["anchors"] // ANCHOR_BLOCK)), max(LEAST_BLOCKS, -(-counts["rows"] // ROW_BLOCK))
    width = max(counts["width"] or 0, 1)
    offered = rows.select("id", "label", "vector")
    # Columns of their own, so that the two sides of a grouping aren't taken for one.
    asking = rows.filter("asks").select(*(F.col(name).alias(name) for name in offered.columns))

    def same_label(mine: pa.Table, theirs: pa.Table) -> np.ndarray:
        return mine["label"].to_numpy()[:, None] == theirs["label"].to_numpy()

    def choose_positives(mine: pa.Table, scores: np.ndarray, theirs: pa.Table) -> list[tuple[np.ndarray, ...]]:
        ids = theirs["id"].to_numpy()
        line, column = best_of_each(scores, same_label(mine, theirs) & (mine["id"].to_numpy()[:, None] != ids), ids, positives)
        return [(line, column, np.zeros(len(line), dtype=np.int64))]

    def choose_negatives(mine: pa.Table, scores: np.ndarray, theirs: pa.Table) -> list[tuple[np.ndarray, ...]]:
        ids, limits = theirs["id"].to_numpy(), _matrix(mine["limits"], positives + 1)
        other = ~same_label(mine, theirs)
        found = []
        for slot in range(positives):
            allowed = other & (scores <= limits[:, slot, None]) & (scores > limits[:, slot + 1, None])
            line, column = best_of_each(scores, allowed, ids, negatives)
            found.append((line, column, np.full(len(line), slot)))
        return found

    chosen = _first(_meet(asking, offered, blocks, width, choose_positives), positives).withColumns({
        "lowest": F.ceil(F.col("score") * least / 100), "highest": F.floor(F.col("score") * most / 100)})
    chosen = cut_lineage(chosen.filter("lowest <= highest").select("anchor", F.col("id").alias("positive_id"),
                                                                  F.col("score").alias("positive_score"), "lowest", "highest"))
    # Upper limits from the highest down, then the end of the lowest window, repeated to the full number: empty slots.
    limits = F.concat(F.sort_array(F.collect_set("highest"), asc=False),
                      F.array_repeat(F.min("lowest") - 1, positives))
    limits = chosen.groupBy(F.col("anchor").alias("id")).agg(F.slice(limits, 1, positives + 1).alias("limits"))
    limited = asking.join(limits, "id")
    slots = _first(_meet(limited, offered, blocks, width, choose_negatives), negatives)
    # At most positives * negatives rows an anchor, in order of all its slots.
    merged = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), F.col("id").alias("negative_id")))).alias("best"))
    inside = F.filter("best", lambda row: (-row["below"]).between(F.col("lowest"), F.col("highest")))
    return chosen.join(merged, "anchor").select(
        "anchor", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives))).select(
        F.col("anchor").alias("anchor_id"), "positive_id", (F.col("pos") + 1).alias("rank"), "col.negative_id",
        "positive_score", (-F.col("col.below")).alias("negative_score"))
