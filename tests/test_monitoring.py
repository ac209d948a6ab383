"""Population shift, validation of the composite score and tuned models against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck
from scorewise.operators import shift
from scorewise.operators.domains import DOMAINS, SCORE, TRAIN
from scorewise.plans import customer_tables as ct
from scorewise.plans import model_jobs as mj
from scorewise.plans import score_jobs as sj
from scorewise.session import new_work_dir, read_table
from scorewise.sources import landing


def plain_deciles(values):
    values = sorted(x for x in values if x is not None and not math.isnan(x))
    return [values[-(-k * len(values) // 10) - 1] for k in range(1, 10)] if values else []


def plain_shift(before, after):
    cuts = sorted(set(plain_deciles(before)))

    def shares(values):
        found = [0] * (len(cuts) + 2)
        for x in values:
            found[-1 if x is None or math.isnan(x) else sum(cut < x for cut in cuts)] += 1
        return [max(n / max(len(values), 1), 0.0001) for n in found]
    return math.fsum((s - t) * math.log(s / t) for t, s in zip(shares(before), shares(after)))


def test_deciles_of_values_of_every_kind(spark):
    random = np.random.default_rng(3)
    columns = [random.normal(size=3000), np.exp(300 * random.normal(size=3000)) * random.choice([-1, 1], 3000), random.integers(0, 3, 3000) * 1.0,
               np.full(3000, np.nan), np.where(random.random(3000) < 0.5, np.nan, 7.0), random.choice([np.inf, -np.inf, -0.0, 0.0, 5e-324], 3000)]
    rows = [([None if x == 1 else float(x) for x in row],) for row in zip(*columns)]
    table = spark.createDataFrame(rows, "x array<double>").repartition(5)
    found = shift.exact_quantiles(table, F.col("x"), len(columns))
    assert found == [plain_deciles([row[0][n] for row in rows]) for n in range(len(columns))]
    assert shift.exact_quantiles(table.limit(0), F.col("x"), 2) == [[], []]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_shift_matches_plain_version(spark, folder):
    folder = data_dir(folder)
    found = {(row.domain, row.position): (row.feature, row.psi) for row in ct.feature_population_shift(spark, folder).collect()}
    assert len(found) == sum(len(spec.features) for spec in DOMAINS.values())
    for spec in DOMAINS.values():
        before, after = ([row[0] for row in read_table(spark, folder, table).select(spec.feature_array(mode)).collect()]
                         for table, mode in (("training_rows", TRAIN), ("scoring_rows", SCORE)))
        for place, feature in enumerate(spec.features):
            name, psi = found[spec.name, place + 1]
            assert name == feature and psi == pytest.approx(plain_shift([row[place] for row in before], [row[place] for row in after]), abs=1e-9)


def test_equal_populations_do_not_differ(spark, small):
    rows = read_table(spark, small, "training_rows")
    assert shift.population_shift(rows, F.array("uid_age", "uid_grade"), rows, F.array("uid_age", "uid_grade"), 2) == [0, 0]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_validation_matches_sql(spark, folder):
    folder = data_dir(folder)
    assert_same_rows(sj.validate_composite_score(spark, folder), duck(folder, sj.VALIDATE_COMPOSITE_SCORE_SQL))


def test_validation_with_ties_and_one_class(spark, tmp_path):
    domains, time = list(DOMAINS), "timestamp'2026-01-01'"
    for name, labels in {"both": [1.0, 0.0, 1.0, 0.0], "good": [1.0] * 4, "none": [None] * 4}.items():
        scores = [(n, d, [500.0, 500.0, 700.0, 400.0][n]) for n in range(4) for d in domains]
        spark.createDataFrame(scores, "id long, domain string, score double").selectExpr(
            "*", "'r' AS run_id", f"{time} AS scored_at").write.parquet(str(tmp_path / name / "domain_scores.parquet"))
        spark.createDataFrame(list(enumerate(labels)), "cust_id long, uid_flag double").write.parquet(str(tmp_path / name / "training_rows.parquet"))
    both, good, none = (sj.validate_composite_score(spark, str(tmp_path / name)).collect() for name in ("both", "good", "none"))
    assert len(both) == 6 and {(row.n, row.n_good, row.area_under_roc, row.ks) for row in both} == {(4, 2, 0.875, 0.5)}
    assert {(row.n, row.n_good, row.area_under_roc, row.ks) for row in good} == {(4, 4, 1.0, None)} and none == []


def test_tuned_models_are_found_by_scoring(spark, small):
    base = new_work_dir(spark, "t-tune")
    report = mj.tune_domain_models(spark, small, base=base, k=2, depths=(2, 3)).collect()
    good = read_table(spark, small, "training_csv_lines").where(landing.is_good_line("training")).count()
    assert {(row.model, row.max_depth) for row in report} == {(m, d) for m in ("rf", "gbt") for d in (2, 3)}
    assert {row.n_eval for row in report} == {good}
    best = {row.model: row for row in report if row.best}
    assert len(best) == 2 and all(best[row.model].mse <= row.mse for row in report)
    model = mj.load_models(base, ["relation"])["relation"]
    assert (model.stages[3].getMaxDepth(), model.stages[4].getMaxDepth()) == (best["rf"].max_depth, best["gbt"].max_depth)
    assert mj.predict_domain_scores(spark, small, base, "relation").count() > 0
    with pytest.raises(ValueError):
        mj.tune_domain_models(spark, small, "travel")


def test_equal_lines_share_a_fold(spark):
    keys = spark.createDataFrame([(str(n % 300),) for n in range(900)], "line string").withColumn("line_key", F.md5(F.encode("line", "utf-8")))
    folds = keys.withColumn("fold", mj.md.hash_bucket("line_key", 42) % 3)
    assert folds.groupBy("line").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    assert all(200 < row["count"] < 400 for row in folds.groupBy("fold").count().collect())
