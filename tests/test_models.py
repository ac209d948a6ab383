"""Model fitting, persistence and scoring (established tree settings)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from scorewise.operators import models as md
from scorewise.operators.domains import DOMAINS, get_domain
from scorewise.plans import model_jobs as mj
from scorewise.session import new_work_dir, read_table
from scorewise.sources import score_store, storage


@pytest.fixture(scope="module")
def fitted(spark, small):
    f = md.fit_domain(read_table(spark, small, "training_rows"), "relation", "cust_id", "uid_flag")
    yield f
    f.holdout.unpersist()


def test_settings_are_the_established_ones(fitted):
    rf, gbt = fitted.model.stages[3], fitted.model.stages[4]
    assert (rf.getNumTrees, rf.getMaxDepth(), rf.getMaxBins(), rf.getImpurity(),
            rf.getFeatureSubsetStrategy()) == (30, 10, 32, "variance", "onethird")
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize(), gbt.getLossType(),
            gbt.getSubsamplingRate()) == (50, 10, 0.1, "squared", 1.0)
    weights = list(gbt.treeWeights)
    assert weights[0] == 1.0 and all(w == 0.1 for w in weights[1:])


def test_a_forest_caches_its_rows_nodes_and_stays_the_same(spark, small, fitted):
    settings = md.TreeSettings(rf=md.RF_PARAMS | {"cacheNodeIds": False})
    plain = md.fit_domain(read_table(spark, small, "training_rows"), "relation", "cust_id", "uid_flag", settings=settings, kinds=("rf",))
    plain.holdout.unpersist()
    forests = [one.model.stages[3] for one in (fitted, plain)]
    assert [forest.getCacheNodeIds() for forest in forests] == [True, False]
    first, second = (forest.toDebugString.split("\n", 1)[1] for forest in forests)
    assert first == second


def test_feature_order_travels_with_model(fitted):
    assembler = fitted.model.stages[1]
    assert assembler.getInputCols() == [f"relation__{f}" for f in get_domain("relation").features]


def test_split_sizes_and_forest_range(spark, small, fitted):
    labelled = read_table(spark, small, "training_rows").where(F.col("uid_flag").isNotNull())
    assert fitted.n_train + fitted.n_holdout == labelled.count()
    sides = mj.holdout_split(spark, small).join(labelled.select("cust_id"), "cust_id")
    assert fitted.n_holdout == sides.where("side = 'holdout'").count()
    lo, hi = labelled.agg(F.min("uid_flag"), F.max("uid_flag")).first()
    preds = [r.rf for r in fitted.holdout.collect()]
    assert preds and all(lo <= p <= hi for p in preds)


def test_save_load_scores_identically(spark, small, fitted):
    target = score_store.model_path(new_work_dir(spark, "t-models"), "relation")
    md.save_model(fitted.model, target)
    with pytest.raises(storage.FolderExistsError):
        md.save_model(fitted.model, target)
    loaded = md.load_model(target)
    rows = read_table(spark, small, "scoring_rows")
    c = md.cols("relation")
    a = fitted.model.transform(rows).select("id", c["rf"], c["gbt"])
    b = loaded.transform(rows).select("id", c["rf"], c["gbt"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_scoring_plan_has_no_shuffle_and_no_python(spark, small, fitted):
    rows = read_table(spark, small, "scoring_rows")
    scored = rows.transform(lambda df: fitted.model.transform(df)).select(
        "id", *md.score_columns({"relation": fitted.model}))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_domain_score_formulas(spark):
    df = spark.createDataFrame([(0.8, 0.6), (0.0, -0.2), (1.0, 1.2)], "rf double, gbt double")
    out = df.select(md.domain_score(get_domain("relation"), F.col("rf"), F.col("gbt")).alias("only"),
                    md.domain_score(get_domain("consume"), F.col("rf"), F.col("gbt")).alias("blend"))
    got = [(round(r.only, 9), round(r.blend, 9)) for r in out.collect()]
    assert got == [(750.0, 700.0), (350.0, 300.0), (850.0, 900.0)]


def test_unknown_domain_is_an_error(spark, small):
    with pytest.raises(ValueError):
        mj.train_domain_models(spark, small, domain="travel")
    with pytest.raises(ValueError):
        mj.predict_domain_scores(spark, small, "/nowhere", domain="travel")


def test_one_pass_equals_predict_then_combine(spark, small, saved_models):
    out = new_work_dir(spark, "t-predict")
    lines = read_table(spark, small, "scoring_csv_lines")
    preds = mj.predict_domains(spark, lines, saved_models, out, list(DOMAINS))
    with pytest.raises(storage.FolderExistsError):
        mj.predict_domains(spark, lines, saved_models, out, list(DOMAINS))
    one_pass = mj.score_all_domains_one_pass(spark, small, new_work_dir(spark, "t-pass"), models=saved_models)
    assert_same_rows(mj.combine_predictions(spark, out), one_pass)
    n_good = preds.select("line_id").distinct().count()
    assert preds.count() == 5 * n_good == 5 * one_pass.count()
    for d in DOMAINS:
        column = get_domain(d).score_column
        assert_same_rows(mj.score_lines(spark, small, saved_models, d), one_pass.select("line_id", "id", column))
        if not get_domain(d).gbt_weight:
            lo, hi = one_pass.agg(F.min(column), F.max(column)).first()
            assert 350 <= lo and hi <= 850


def test_training_reports_every_domain(spark, small, saved_models):
    report = mj.read_reports(spark, saved_models, list(DOMAINS)).collect()
    assert {(row.domain, row.model) for row in report} == {(d, m) for d in DOMAINS for m in ("rf", "gbt")}
    good = read_table(spark, small, "training_csv_lines").where(mj.landing.is_good_line("training")).count()
    assert {row.n_train + row.n_holdout for row in report} == {good} and all(0 <= row.area_under_roc <= 1 for row in report)


def test_a_stopped_training_is_taken_up_again(spark, small, saved_models, monkeypatch):
    """Only the domain without a model is fitted; the others keep theirs."""
    base, fitted = new_work_dir(spark, "t-resume"), []
    lines = read_table(spark, small, "training_csv_lines")
    fit_domain = md.fit_domain
    monkeypatch.setattr(md, "fit_domain", lambda rows, d, *args, **options: fitted.append(d) or fit_domain(rows, d, *args, **options))
    mj.train_domains(spark, lines, base, ["relation"])
    report = mj.train_domains(spark, lines, base, ["relation", "interaction"], resume=True)
    assert fitted == ["relation", "interaction"] and report.count() == 4


def test_scoring_uses_the_given_models(spark, small, saved_models):
    other = new_work_dir(spark, "t-other")
    lines = read_table(spark, small, "training_csv_lines")
    mj.train_domains(spark, lines, other, ["relation"], seed=7)
    first, second = (mj.score_lines(spark, small, base, "relation").orderBy("line_id").collect() for base in (saved_models, other))
    assert len(first) == len(second) and first != second
    with pytest.raises(Exception, match="nothing-here"):
        mj.predict_domain_scores(spark, small, new_work_dir(spark, "nothing-here"), "relation")


def test_a_partly_written_score_folder_is_replaced(spark, small, saved_models):
    out, lines = new_work_dir(spark, "t-partly"), read_table(spark, small, "scoring_csv_lines")
    whole = mj.predict_domains(spark, lines, saved_models, out, ["finance"])
    kept = set(whole.inputFiles())
    partly = score_store.predict_path(out, "relation")
    whole.limit(3).selectExpr("line_id", "id", "score AS score_relation").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partly)
    assert not storage.is_complete(spark, partly)
    resumed = mj.predict_domains(spark, lines, saved_models, out, ["finance", "relation"], resume=True)
    assert_same_rows(resumed.where("domain = 'relation'").select("line_id", "id", F.col("score").alias("score_relation")),
                     mj.score_lines(spark, small, saved_models, "relation"))
    assert kept <= set(resumed.inputFiles()) and resumed.count() == 2 * whole.count()


def test_scoring_lines_writes_nothing_and_does_not_shuffle(spark, small, saved_models):
    scored = mj.score_lines(spark, small, saved_models, "relation")
    assert all(path.startswith(f"file://{small}") for path in scored.inputFiles())
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_feature_importances_sum_to_one(spark, saved_models):
    rep = mj.feature_importance_report(spark, saved_models)
    sums = rep.groupBy("domain", "model").sum("importance").collect()
    assert len(sums) == 10 and all(abs(r[2] - 1.0) < 1e-6 for r in sums)
    n = {d: len(get_domain(d).features) for d in DOMAINS}
    assert rep.count() == 2 * sum(n.values())


def test_scaler_statistics_small_cases(spark):
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array
    three = spark.createDataFrame([([1.0, 7.0],), ([2.0, 7.0],), ([3.0, 7.0],)], "f array<double>")
    one = spark.createDataFrame([([1.0, 7.0],)], "f array<double>")
    for df, mean, std, scaled in [
        (three, [2.0, 7.0], [1.0, 0.0], [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]),
        (one, [1.0, 7.0], [0.0, 0.0], [[0.0, 0.0]]),
    ]:
        v = df.select(array_to_vector("f").alias("v"))
        m = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(v)
        assert list(m.mean) == mean and list(m.std) == std
        got = sorted(r[0] for r in m.transform(v).select(vector_to_array("s")).collect())
        assert got == scaled


def test_training_refuses_an_existing_model_folder(spark, small, tmp_path):
    base = str(tmp_path / "models")
    (tmp_path / "models" / "relation" / "model").mkdir(parents=True)
    lines = read_table(spark, small, "training_csv_lines")
    with pytest.raises(storage.FolderExistsError):
        mj.train_domains(spark, lines, base, ["relation"])
    assert not (tmp_path / "models" / "training_lines").exists()


@pytest.mark.parametrize("which", ["rf", "gbt"])
def test_single_models_are_saved_and_predict(spark, small, fitted, which):
    base = new_work_dir(spark, "t-single")
    train, predict = {"rf": (mj.train_rf, mj.predict_rf), "gbt": (mj.train_gbt, mj.predict_gbt)}[which]
    rows = train(spark, small, base=base).collect()
    expected = {(row.cust_id, row.label, row[which]) for row in fitted.holdout.collect()}
    assert len(rows) == fitted.n_holdout and set(map(tuple, rows)) == expected
    with pytest.raises(storage.FolderExistsError):
        train(spark, small, base=base)
    predictions = predict(spark, small, base).collect()
    good = read_table(spark, small, "scoring_csv_lines").where(mj.landing.is_good_line("scoring") & ~mj.landing.is_header()).count()
    assert len(predictions) == good and len({row.prediction for row in predictions}) > 1


def test_loaded_models_score_like_fitted_ones(spark, small):
    rows = mj.save_and_load_models(spark, small).collect()
    assert len(rows) == read_table(spark, small, "scoring_rows").count()
    assert all(row.rf_fitted == row.rf_loaded and row.gbt_fitted == row.gbt_loaded for row in rows)


def test_trees_are_fitted_with_no_more_tasks_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert md._at_most_per_core(spark.range(0, 1000, 1, 5 * cores)).rdd.getNumPartitions() == cores
    assert md._at_most_per_core(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() == 1
    many = md._at_most_per_core(spark.range(0, cores * md.ROWS_PER_CORE, 1, 1))
    assert many.rdd.glom().map(len).collect() == [md.ROWS_PER_CORE] * cores
