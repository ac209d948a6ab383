"""Current scores, composite scores and saved score folders."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck
from scorewise.operators import scores as sc
from scorewise.plans import score_jobs as sj
from scorewise.sources import score_store, storage

SQL_CASES = {
    "merge_score_runs": sj.MERGE_SCORE_RUNS_SQL,
    "combine_domain_scores": sj.COMBINE_DOMAIN_SCORES_SQL,
    "merge_domain_scores": sj.MERGE_DOMAIN_SCORES_SQL,
    "missing_domain_scores": sj.MISSING_DOMAIN_SCORES_SQL,
    "scores_out_of_range": sj.SCORES_OUT_OF_RANGE_SQL,
    "score_band_distribution": sj.SCORE_BAND_DISTRIBUTION_SQL,
    "clamp_scores": sj.CLAMP_SCORES_SQL,
    "preview_scores": sj.PREVIEW_SCORES_SQL,
    "compare_with_previous_score": sj.COMPARE_WITH_PREVIOUS_SCORE_SQL,
    "write_domain_scores": sj.WRITE_DOMAIN_SCORES_SQL,
    "read_domain_scores": sj.READ_DOMAIN_SCORES_SQL,
}



@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(sj, name)(spark, folder), duck(folder, SQL_CASES[name]))


SCHEMA = "id long, domain string, score double, run_id string, scored_at timestamp"


def _rows(spark, rows):
    import datetime as dt
    return spark.createDataFrame(
        [(i, d, s, r, dt.datetime(2026, 1, day)) for i, d, s, r, day in rows], SCHEMA)


def test_latest_run_wins_ties_and_repeats(spark):
    df = _rows(spark, [
        (1, "consume", 500.0, "score-2026-03", 1),
        (1, "consume", 600.0, "score-2026-04", 2),   # later scored_at wins
        (1, "consume", 600.0, "score-2026-04", 2),   # exact repeat
        (2, "finance", 400.0, "score-2026-03", 5),
        (2, "finance", 410.0, "score-2026-05", 5),   # tie on time: larger run_id
        (3, "people", 420.0, "score-2026-05", 5),
        (3, "people", 430.0, "score-2026-05", 5),    # tie on both: larger score
        (4, "Consume", 999.0, "score-2026-05", 9),   # not a domain name
    ])
    got = {(r.id, r.domain): r.score for r in sc.current_scores(df).collect()}
    assert got == {(1, "consume"): 600.0, (2, "finance"): 410.0, (3, "people"): 430.0}


def test_composite_weights_and_order_independence(spark):
    rows = [(7, "people", 700.0, "r", 1), (7, "consume", 600.0, "r", 1),
            (7, "finance", 500.0, "r", 1), (7, "interaction", 400.0, "r", 1),
            (7, "relation", 800.0, "r", 1), (8, "people", 700.0, "r", 1)]
    a = sc.composite_scores(_rows(spark, rows)).collect()
    b = sc.composite_scores(_rows(spark, list(reversed(rows))).repartition(3)).collect()
    by_id = {r.id: r for r in a}
    assert abs(by_id[7].score_all - 600.0) < 1e-9
    assert by_id[8].score_all is None and by_id[8].score_people == 700.0
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_write_refuses_existing_and_reads_back(spark, small):
    base = os.path.join(spark.sparkContext.getCheckpointDir(), "refuse-test")
    cur = sc.current_scores(spark.read.parquet(f"{small}/domain_scores.parquet"))
    score_store.write_domain_scores(cur, base)
    n = score_store.read_domain_scores(spark, base).count()
    assert n == cur.count()
    with pytest.raises(storage.FolderExistsError):
        score_store.write_domain_scores(cur, base)
    assert score_store.read_domain_scores(spark, base).count() == n


def test_refuse_overwrite_report(spark, small):
    rows = sj.refuse_overwrite(spark, small).collect()
    assert len(rows) == 5 and all(r.first_ok and r.second_refused for r in rows)
    cur = sc.current_scores(spark.read.parquet(f"{small}/domain_scores.parquet"))
    counts = {r.domain: r["count"] for r in cur.groupBy("domain").count().collect()}
    assert {r.domain: r.rows_kept for r in rows} == counts


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        score_store.read_domain_scores(spark, str(tmp_path / "nothing")).count()


def test_approximations_within_bounds(spark, small):
    est = {(r.run_id, r.domain): r.customers
           for r in sj.approx_distinct_scored_customers(spark, small).collect()}
    exact = duck(small, "SELECT run_id, domain, count(DISTINCT id) n FROM domain_scores GROUP BY ALL")
    for r in exact.itertuples(index=False):
        assert abs(est[(r.run_id, r.domain)] - r.n) <= 0.05 * r.n
    q = sj.approx_score_quantiles(spark, small)
    assert q.count() == 25 and q.where(F.col("value").isNull()).count() == 0


def test_drift_lines_up_consecutive_runs(spark, small):
    drift = sj.score_drift_by_domain(spark, small)
    exact = duck(small, "SELECT domain, run_id, count(*) FILTER (WHERE NOT isnan(score)) AS n, "
                        "avg(score) FILTER (WHERE NOT isnan(score)) AS m FROM domain_scores "
                        "WHERE domain IN ('consume','finance','interaction','people','relation') "
                        "GROUP BY ALL")
    got = {(r.domain, r.run_id): (r.n, r.mean) for r in drift.collect()}
    for r in exact.itertuples(index=False):
        n, m = got[(r.domain, r.run_id)]
        assert n == r.n and abs(m - r.m) < 1e-9
    for r in drift.collect():
        if r.prev_run_id is not None:
            assert abs(r.mean_shift - (r.mean - got[(r.domain, r.prev_run_id)][1])) < 1e-9



@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["consume", "people", "other"]),
                          st.sampled_from([300.0, 500.0, 900.0]), st.sampled_from(["a", "b"]),
                          st.integers(1, 3)), min_size=1, max_size=25),
       st.randoms())
def test_current_scores_ignore_order_and_repeats(spark, rows, rnd):
    shuffled = list(rows) + rows[:3]
    rnd.shuffle(shuffled)
    a = sc.current_scores(_rows(spark, rows)).collect()
    b = sc.current_scores(_rows(spark, shuffled).repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_score_quantiles_within_rank_error(spark, small):
    import math
    got = sj.approx_score_quantiles(spark, small).collect()
    exact = duck(small, sj.MERGE_SCORE_RUNS_SQL)
    for r in got:
        vals = sorted(x for x in exact[exact.domain == r.domain].score if not math.isnan(x))
        n = len(vals)
        lo = vals[max(0, math.ceil((r.q - 0.01) * n) - 1)]
        hi = vals[min(n - 1, max(0, math.ceil((r.q + 0.01) * n) - 1))]
        assert lo <= r.value <= hi
