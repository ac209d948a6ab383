"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewise.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain_negatives(rows, step, positives=5, negatives=10, least=30, most=90):
    whole = {n: (np.floor(np.array(x) * 256).astype(int), label) for n, x, label in rows}
    found = []
    for anchor in [n for n in whole if n % step == 0]:
        mine, label = whole[anchor]
        scored = sorted((-int(mine @ other), n, other_label == label) for n, (other, other_label) in whole.items() if n != anchor)
        for best, positive, _ in [row for row in scored if row[2]][:positives]:
            window = [row for row in scored if not row[2] and -least * best <= -100 * row[0] <= -most * best]
            found += [(anchor, positive, rank, n, -best, -score) for rank, (score, n, _) in enumerate(window[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1, 40])
def test_negatives_match_all_pairs(spark, spread):
    random = np.random.default_rng(spread)
    # A few different values give many ties and equal vectors.
    rows = [(n, [float(x) for x in random.integers(-spread, 3 * spread + 1, 6) / (4 * spread)], int(random.integers(0, 4))) for n in range(600)]
    rows += [(n, [0.5] * 6, 1) for n in range(600, 700)]
    odd = [(700, None, 1), (701, [1.0, None], 1), (702, [float("nan")] * 6, 1), (703, [float("inf")] * 6, 1),
           (704, [1.0] * 6, None), (None, [1.0] * 6, 1), (rows[0][0], [-9.0] * 6, -1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("anchor", F.lit("x")).withColumn("score", F.lit(1))
    found = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()))
    assert found == plain_negatives(rows, 20) and found


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    random = np.random.default_rng(7)
    rows = [(n, [float(x) for x in random.random(5)], n % 3) for n in range(300)]
    table = spark.createDataFrame(rows, SCHEMA)
    for name, size in {"ANCHOR_BLOCK": 7, "ROW_BLOCK": 11, "SCORES": 50}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 30 == 0, 3, 4, 50, 95).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, 30, 3, 4, 50, 95)


def test_tables_without_pairs(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2), (2, [], 1)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(1), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
