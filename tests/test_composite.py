"""Score history, fitted weights and attribute signal against plain versions."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck
from scorewise.operators.domains import DOMAINS
from scorewise.operators.history import carry_forward
from scorewise.operators.weights import best_weights
from scorewise.plans import composite_jobs as cj
from scorewise.plans import customer_tables as ct
from scorewise.session import new_work_dir, read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_history_and_signal_match_sql(spark, folder):
    folder = data_dir(folder)
    assert_same_rows(cj.composite_score_history(spark, folder), duck(folder, cj.COMPOSITE_SCORE_HISTORY_SQL))
    assert_same_rows(ct.attribute_signal(spark, folder), duck(folder, ct.ATTRIBUTE_SIGNAL_SQL))


def test_history_is_the_same_in_any_order_of_runs(spark, small):
    scores, base = read_table(spark, small, "domain_scores"), new_work_dir(spark, "t-history")
    runs = sorted(row.run_id for row in scores.select("run_id").distinct().collect())
    random.Random(2).shuffle(runs)
    for run in [*runs, runs[0]]:
        cj.add_score_runs(scores.where(F.col("run_id") == run), base)
    assert_same_rows(cj.score_history(spark, base), duck(small, cj.COMPOSITE_SCORE_HISTORY_SQL))


def test_a_long_history_is_spread_over_ranges(spark):
    """One key holds most rows, and its values go on from one range to another."""
    start, rng = datetime.datetime(2026, 1, 1), random.Random(4)
    rows = [(key, start + datetime.timedelta(hours=hour), *(rng.choice([None, None, None, hour]) for _ in "ab"))
            for key, hours in ((1, 5), (2, 4000), (3, 1), (4, 40)) for hour in range(hours)]
    rows = [(*row[:2], row[2], row[3] if row[1] == start else None) for row in rows]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        filled = carry_forward(spark.createDataFrame(rows, "key long, time timestamp, a long, b long"), "key", "time", ["a", "b"])
        found = {(row.key, row.time): (row.next_time, row.a, row.b) for row in filled.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(rows)
    for (key, time, a, b), after in zip(rows, [*rows[1:], (None,) * 4]):
        if time == start:
            held = [None, None]
        held = [new if new is not None else old for new, old in zip((a, b), held)]
        assert found[key, time] == (after[1] if after[0] == key else None, *held)


def test_best_weights_beat_all_others():
    rng = np.random.default_rng(6)
    start = np.array([0.25, 0.2, 0.15, 0.3, 0.1])
    for case in range(20):
        truth = rng.integers(0, 2, 400)
        quality = rng.random(5) * (case % 4)
        errors = truth[:, None] - np.clip(truth[:, None] * quality + rng.normal(size=(400, 5)), -2, 2)
        if case % 5 == 0:
            errors[:, 1] = errors[:, 0]  # predictors that agree
        products = errors.T @ errors / 400
        found = best_weights(products, start)
        assert found.min() >= 0 and found.sum() == pytest.approx(1)
        others = np.vstack([rng.dirichlet(np.full(5, 0.3), 20_000), np.eye(5), start])
        assert found @ products @ found <= (others @ products * others).sum(axis=1).min() + 1e-12
    assert list(best_weights(np.zeros((5, 5)), start)) == list(start)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fitted_weights_have_the_errors_they_report(spark, folder):
    folder = data_dir(folder)
    rows = {row.domain: row for row in cj.fit_composite_weights(spark, folder).collect()}
    assert list(rows) == list(DOMAINS) and sum(row.new_weight for row in rows.values()) == pytest.approx(1, abs=1e-5)
    known = [row for row in cj.labelled_composites(spark, folder).collect()
             if all(row[spec.score_column] is not None and np.isfinite(row[spec.score_column]) for spec in DOMAINS.values())]
    for kind in ("old", "new"):
        errors = [((row.label > 0.5) - sum(rows[name][f"{kind}_weight"] * (row[spec.score_column] - 350) / 500 for name, spec in DOMAINS.items())) ** 2
                  for row in known]
        assert {row.n for row in rows.values()} == {len(known)}
        assert all(row[f"{kind}_mse"] == pytest.approx(np.mean(errors), abs=1e-6) for row in rows.values())
    assert all(row.new_mse <= row.old_mse for row in rows.values())


def test_without_labelled_customers_there_are_no_weights(spark, small, tmp_path):
    for table in ("domain_scores", "training_rows"):
        read_table(spark, small, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert cj.fit_composite_weights(spark, str(tmp_path)).count() == 0
    signal = ct.attribute_signal(spark, str(tmp_path)).collect()
    assert len(signal) == 122 and {(row.n_values, row.area_under_roc, row.missing_good) for row in signal} == {(0, None, None)}
    assert sum(row.n_domains == 0 for row in signal) == 43
