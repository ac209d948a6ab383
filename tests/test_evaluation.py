"""Exact threshold metrics against independent SQL and the worked example."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows, data_dir, duck
from scorewise.operators import evaluation as ev
from scorewise.operators import positional
from scorewise.plans import evaluation_jobs as ej

SQL_CASES = {
    "eval_thresholds": ej.EVAL_THRESHOLDS_SQL,
    "eval_precision": ej.EVAL_PRECISION_SQL,
    "eval_recall": ej.EVAL_RECALL_SQL,
    "eval_f_measure": ej.EVAL_F_MEASURE_SQL,
    "eval_pr_curve": ej.EVAL_PR_CURVE_SQL,
    "eval_roc_curve": ej.EVAL_ROC_CURVE_SQL,
    "eval_area_under_roc": ej.EVAL_AREA_UNDER_ROC_SQL,
    "eval_area_under_pr": ej.EVAL_AREA_UNDER_PR_SQL,
    "eval_mse": ej.EVAL_MSE_SQL,
    "evaluate_holdout_report": ej.EVALUATE_HOLDOUT_REPORT_SQL,
    "eval_swapped_arguments": ej.EVAL_SWAPPED_ARGUMENTS_SQL,
    "score_scale": ej.SCORE_SCALE_SQL,
    "score_blend": ej.SCORE_BLEND_SQL,
    "concat_by_position": ej.CONCAT_BY_POSITION_SQL,
}

EXAMPLE = [(1, .9), (0, .8), (1, .7), (0, .6), (1, .6), (1, .5), (0, .2), (0, -.1)]
PAIRS = ("pair_id long, run_id string, domain string, model string, cust_id long, "
         "label double, prediction double")



@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(ej, name)(spark, folder), duck(folder, SQL_CASES[name]))


def _pairs(spark, rows, model="m"):
    return spark.createDataFrame(
        [(i, "r", "d", model, i, float(l), float(p)) for i, (l, p) in enumerate(rows)], PAIRS)


def test_worked_example(spark):
    df = _pairs(spark, EXAMPLE)
    rep = ev.holdout_report(df).first()
    assert abs(rep.mse - 0.195) < 1e-12
    assert abs(rep.area_under_roc - 0.71875) < 1e-12
    assert abs(rep.area_under_pr - 0.7125) < 1e-12
    f = {r.threshold: (r.f1, r.f05) for r in ev.f_measure_by_threshold(df).collect()}
    assert abs(f[0.5][0] - 0.8) < 1e-12 and abs(f[0.5][1] - 5 / 7) < 1e-12
    sw = {r.threshold: r for r in ev.swapped_report(df).collect()}
    assert (sw[1.0].precision, sw[1.0].recall) == (0.75, 0.6)
    assert abs(sw[0.0].area_under_roc - 19 / 30) < 1e-12 and abs(sw[0.0].area_under_pr - 0.725) < 1e-12


def test_single_class_areas(spark):
    neg = ev.areas(_pairs(spark, [(0, .3), (0, .2)])).first()
    pos = ev.areas(_pairs(spark, [(1, .3), (1, .2)])).first()
    assert (neg.area_under_roc, neg.area_under_pr) == (0.0, 0.0)
    assert (pos.area_under_roc, pos.area_under_pr) == (1.0, 1.0)


def test_roc_ends_with_one_one_twice(spark):
    pts = sorted(ev.roc_curve(_pairs(spark, EXAMPLE)).collect(), key=lambda r: r.point)
    assert (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    assert [(p.fpr, p.tpr) for p in pts[-2:]] == [(1.0, 1.0), (1.0, 1.0)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.1, 0.2, 0.35, 0.5, 0.9])),
                min_size=1, max_size=30), st.integers(1, 7))
def test_partitioning_does_not_change_thresholds(spark, rows, parts):
    a = ev.threshold_table(_pairs(spark, rows), n_ranges=1).select("threshold", "tp", "fp", "k")
    b = ev.threshold_table(_pairs(spark, rows).repartition(parts), n_ranges=parts).select(
        "threshold", "tp", "fp", "k")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_binned_area_close_to_exact(spark, small):
    exact = {(r.run_id, r.domain, r.model): r.area_under_roc
             for r in ej.eval_area_under_roc(spark, small).collect()}
    for max_bins in (1000, 10):
        for r in ej.approx_area_under_roc_binned(spark, small, max_bins).collect():
            e = exact[(r.run_id, r.domain, r.model)]
            assert abs(r.area_under_roc - e) <= (0.01 * e if max_bins == 1000 else 0.1)


def test_unequal_lengths_fail(spark):
    left = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0)], "g string, lk long, lv double")
    right = spark.createDataFrame([("a", 5, 1.0)], "g string, rk long, rv double")
    with pytest.raises(Exception, match="differ in length"):
        positional.concat_by_position(left, right, ["g"], ("lk", "rk")).collect()


@pytest.mark.parametrize("name", ["eval_thresholds", "eval_area_under_roc", "concat_by_position"])
def test_matches_sql_on_the_largest_set(spark, name):
    folder = data_dir("sf0.1")
    assert_same_rows(getattr(ej, name)(spark, folder), duck(folder, SQL_CASES[name]))


def test_calibration_bins_cover_every_row(spark, small):
    cal = ej.holdout_calibration(spark, small)
    total = duck(small, "SELECT run_id, domain, model, count(*) AS n FROM holdout_pairs GROUP BY ALL")
    got = {(r.run_id, r.domain, r.model): r.n for r in
           cal.groupBy("run_id", "domain", "model").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    assert got == {(r.run_id, r.domain, r.model): r.n for r in total.itertuples(index=False)}
    assert cal.where("bin < 1 OR bin > 10 OR positive_rate < 0 OR positive_rate > 1").count() == 0
    ranges = cal.orderBy("run_id", "domain", "model", "bin").collect()
    for a, b in zip(ranges, ranges[1:]):
        if (a.run_id, a.domain, a.model) == (b.run_id, b.domain, b.model):
            assert a.high < b.low


def test_quality_trend_lines_up_runs(spark, small):
    trend = ej.holdout_quality_trend(spark, small).collect()
    report = {(r.run_id, r.domain, r.model): r.area_under_roc
              for r in ej.evaluate_holdout_report(spark, small).collect()}
    assert len(trend) == len(report)
    for r in trend:
        if r.prev_run_id is None:
            assert r.area_under_roc_change is None
        else:
            assert r.prev_run_id < r.run_id
            prev = report[(r.prev_run_id, r.domain, r.model)]
            assert abs(r.area_under_roc_change - (r.area_under_roc - prev)) < 1e-12


def test_binned_area_withstands_an_extreme_prediction(spark):
    pairs = [(int(n % 3 == 0), ((n * 37) % 4000) / 4000 + (n % 3 == 0) * 0.3) for n in range(4000)] + [(0, 1000.0)]
    table = _pairs(spark, pairs)
    exact, binned = ev.areas(table).first().area_under_roc, ev.binned_area_under_roc(table).first().area_under_roc
    assert binned == pytest.approx(exact, rel=0.01)
    for good, expected in ((0.9, 1.0), (0.1, 0.0)):
        apart = _pairs(spark, [(1, good + n / 1e5) for n in range(2000)] + [(0, 0.5 + n / 1e5) for n in range(3000)])
        assert ev.binned_area_under_roc(apart).first().area_under_roc == expected
