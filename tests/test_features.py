"""Feature derivation against independent DuckDB SQL and small built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck
from scorewise.functions.arith import fill_missing, ieee_ratio, safe_ratio
from scorewise.operators import features as feat
from scorewise.plans import customer_tables as ct

SQL_CASES = {
    "ratio_features": ct.RATIO_FEATURES_SQL,
    "balance_sum": ct.BALANCE_SUM_SQL,
    "ieee_ratio": ct.IEEE_RATIO_SQL,
    "label_balance": ct.LABEL_BALANCE_SQL,
    "duplicate_training_rows": ct.DUPLICATE_TRAINING_ROWS_SQL,
    "features_relation": ct.FEATURES_RELATION_SQL,
    "features_interaction": ct.FEATURES_INTERACTION_SQL,
    "features_people": ct.FEATURES_PEOPLE_SQL,
    "features_consume_train": ct.FEATURES_CONSUME_TRAIN_SQL,
    "features_consume_score": ct.FEATURES_CONSUME_SCORE_SQL,
    "features_finance": ct.FEATURES_FINANCE_SQL,
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(ct, name)(spark, folder)
    assert_same_rows(actual, duck(folder, SQL_CASES[name]))


def _one(spark, n, d):
    return spark.createDataFrame([(n, d)], "n double, d double")


@pytest.mark.parametrize("n,d,ratio,train,score,ieee", [
    (6.0, 3.0, 2.0, 2.0, 2.0, 2.0),
    (0.0, 0.0, None, -1.0, 0.0, 1.0),
    (5.0, 0.0, None, -1.0, 0.0, math.inf),
    (-5.0, 0.0, None, -1.0, 0.0, -math.inf),
    (math.nan, 2.0, math.nan, -1.0, 0.0, 1.0),
    (math.inf, 2.0, math.inf, math.inf, math.inf, math.inf),
])
def test_ratio_fill_and_ieee(spark, n, d, ratio, train, score, ieee):
    row = _one(spark, n, d).select(
        safe_ratio("n", "d").alias("r"),
        fill_missing(safe_ratio("n", "d"), -1).alias("t"),
        fill_missing(safe_ratio("n", "d"), 0).alias("s"),
        ieee_ratio("n", "d").alias("i")).first()
    for got, want in zip(row, (ratio, train, score, ieee)):
        if want is None:
            assert got is None
        elif math.isnan(want):
            assert math.isnan(got)
        else:
            assert got == want


def test_ieee_ratio_null_and_negative_zero(spark):
    rows = spark.createDataFrame([(None, 1.0), (1.0, None), (5.0, -0.0)], "n double, d double")
    got = [r[0] for r in rows.select(ieee_ratio("n", "d")).collect()]
    assert got[0] is None and got[1] is None and got[2] == -math.inf


def test_balance_counts_wallet_twice(spark):
    df = spark.createDataFrame([(1, 100.0, 10.0, 1.0)],
                               "cust_id long, cap_tmoney_balance double, "
                               "cap_wallet_balance double, cap_refund_balance double")
    assert feat.balance_sum(df).first()["cap_balance"] == 120.0


def test_fill_missing_keeps_key_label_and_infinities(spark, small):
    out = ct.fill_missing_features(spark, small)
    assert out.columns == ["cust_id", "attrs", "uid_flag"]
    bad = out.where(F.size("attrs") != 122).count() + out.where(
        F.exists("attrs", lambda x: x.isNull() | F.isnan(x))).count()
    assert bad == 0
    src = spark.read.parquet(f"{small}/training_rows.parquet")
    assert out.where(F.col("uid_flag").isNull()).count() == src.where(F.col("uid_flag").isNull()).count()


def test_all_domains_arrays_equal_single_domain_queries(spark, small):
    allf = ct.features_all_domains(spark, small)
    single = ct.features_consume_score(spark, small)
    cols = [c for c in single.columns if c != "id"]
    a = allf.select("id", "consume").withColumn("_r", F.monotonically_increasing_id())
    b = single.select("id", F.array(*cols).alias("consume"))
    assert_same_rows(a.drop("_r"), b)
    fin = ct.features_finance(spark, small, mode="score")
    assert_same_rows(allf.select("id", "finance"),
                     fin.select("id", F.array(*[c for c in fin.columns if c != "id"])))


def test_attribute_profile_counts(spark, small):
    prof = ct.attribute_profile(spark, small)
    assert prof.count() == 122
    want = duck(small, "SELECT count(*) AS n, count(*) FILTER (WHERE uid_age IS NULL) AS nn, "
                       "min(uid_age) AS lo, max(uid_age) AS hi FROM training_rows").iloc[0]
    got = prof.where("attribute = 'uid_age'").first()
    assert (got.n_rows, got.n_null, got.min_value, got.max_value, got.position) == (
        want.n, want.nn, want.lo, want.hi, 3)


def test_read_catalog_table_by_name(spark, small):
    tr = ct.read_catalog_table(spark, small, "training_rows")
    sc = ct.read_catalog_table(spark, small, "scoring_rows")
    assert tr.count() == duck(small, "SELECT count(*) c FROM training_rows").c[0]
    assert sc.count() == duck(small, "SELECT count(*) c FROM scoring_rows").c[0]
    with pytest.raises(ValueError):
        ct.read_catalog_table(spark, small, "orders")


def test_attribute_quantiles_within_rank_error(spark, small):
    q = ct.approx_attribute_quantiles(spark, small).where("attribute = 'uid_signupdays'")
    vals = sorted(r[0] for r in duck(small, "SELECT uid_signupdays FROM training_rows "
                                            "WHERE uid_signupdays IS NOT NULL").itertuples(index=False))
    n = len(vals)
    for r in q.collect():
        lo = vals[max(0, math.ceil((r.q - 0.01) * n) - 1)]
        hi = vals[min(n - 1, max(0, math.ceil((r.q + 0.01) * n) - 1))]
        assert lo <= r.value <= hi
