"""Model jobs: vectors, scaling, the hold-out split, fitting, saving,
scoring landed lines and the whole train -> predict -> combine cycle.

Training reads landed training lines (or the ``training_rows`` table),
scoring reads landed scoring lines; both validate lines as the quarantine
job does and either set bad lines aside or, when ``strict``, fail.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import evaluation as ev
from scorewise.operators import models as md
from scorewise.operators import scores as sc
from scorewise.operators.domains import DOMAINS, SCORE, get_domain
from scorewise.schema import LABEL
from scorewise.session import new_work_dir, read_table
from scorewise.sources import landing, score_store, storage


# -- vectors, scaler and split over the customer tables ----------------------

def assemble_labeled_vectors(spark: SparkSession, data_dir: str, domain: str = "finance") -> DataFrame:
    """Labelled customers with the ordered training-mode features of a domain."""
    spec = get_domain(domain)
    return md.labeled_vectors(read_table(spark, data_dir, "training_rows"), spec,
                              "cust_id", LABEL)


def assemble_vectors(spark: SparkSession, data_dir: str, domain: str = "finance") -> DataFrame:
    """Customers to score with the ordered scoring-mode features of a domain."""
    spec = get_domain(domain)
    return read_table(spark, data_dir, "scoring_rows").select(
        "id", md.feature_array_checked(spec, SCORE).alias("features"))


def _fit_scaler(vectors: DataFrame):
    vec = vectors.withColumn("v", array_to_vector("features"))
    return StandardScaler(inputCol="v", outputCol="scaled", withMean=True, withStd=True).fit(vec)


def scaler_fit(spark: SparkSession, data_dir: str, domain: str = "finance") -> DataFrame:
    """Per-feature mean and sample standard deviation over all labelled rows."""
    spec = get_domain(domain)
    model = _fit_scaler(assemble_labeled_vectors(spark, data_dir, domain))
    rows = [(spec.name, i + 1, f, float(m), float(s))
            for i, (f, m, s) in enumerate(zip(spec.features, model.mean, model.std))]
    return spark.createDataFrame(
        rows, "domain string, position int, feature string, mean double, std double")


def scaler_apply(spark: SparkSession, data_dir: str, domain: str = "finance") -> DataFrame:
    """Scoring rows standardized with statistics fitted on labelled rows."""
    model = _fit_scaler(assemble_labeled_vectors(spark, data_dir, domain))
    vec = assemble_vectors(spark, data_dir, domain).withColumn("v", array_to_vector("features"))
    return model.transform(vec).select("id", vector_to_array("scaled").alias("features"))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The side of every labelled row in the seeded 75/25 hash split."""
    return read_table(spark, data_dir, "training_rows").select(
        "cust_id", md.holdout_side("cust_id", seed).alias("side"))


# -- model folders -------------------------------------------------------------

def load_models(base: str, domains=tuple(DOMAINS)) -> dict[str, PipelineModel]:
    """Load the domains' saved pipelines concurrently (each load runs small Spark jobs)."""
    domains = list(domains)
    with ThreadPoolExecutor(max_workers=max(1, len(domains))) as pool:
        loaded = pool.map(lambda d: md.load_model(score_store.model_path(base, d)), domains)
    return dict(zip(domains, loaded))


def models_version(base: str, domains=tuple(DOMAINS)) -> str:
    """A name for the present state of the domains' saved models; it changes whenever one is replaced."""
    versions = "\n".join(md.model_version(score_store.model_path(base, d)) for d in domains)
    return hashlib.sha256(versions.encode()).hexdigest()[:16]


# -- training ------------------------------------------------------------------

def set_bad_lines_aside(lines: DataFrame, layout: str, folder: str) -> None:
    """Write the bad lines to a new folder, with the reason."""
    score_store.write_committed(landing.classify_lines(lines, layout).where("status = 'bad'").select(
        "line_id", "source_file", "line_no", "line", "reason", "bad_field"), folder)


def good_rows(lines: DataFrame, layout: str, strict: bool = False, aside: str | None = None,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """The good lines as typed rows with a column per attribute, parsed where they are read.

    Bad lines are left out, and written to the folder ``aside`` with their reason if one is
    given; with ``strict`` any bad line fails the job.
    """
    classified = landing.classify_lines(lines, layout)
    if strict:
        typed = landing.typed_rows(landing.fail_on_bad_lines(classified), layout, only_ok=False, keep=keep)
    else:
        typed = landing.typed_rows(classified, layout, keep=keep)
        if aside:
            set_bad_lines_aside(lines, layout, aside)
    return landing.with_named_attributes(typed, layout)


def bad_lines_path(base: str, layout: str) -> str:
    """A new folder for the bad lines of one run."""
    return f"{base.rstrip('/')}/bad_lines/{layout}-{uuid.uuid4().hex[:12]}"


REPORT = ("domain", "model", "n_train", "n_holdout", "mse", "area_under_roc", "area_under_pr")


def fit_and_save(rows: DataFrame, domains, base: str, key: str, seed: int,
                 settings: md.TreeSettings = md.DEFAULT_SETTINGS) -> None:
    """Fit every domain (concurrently) and save each under ``base/DOMAIN/model``, with its
    hold-out report, one row per model, beside it under ``base/DOMAIN/report``."""
    spark = rows.sparkSession
    targets = {d: score_store.model_path(base, d) for d in domains}
    storage.refuse_existing(spark, *targets.values())
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()  # parsed once, before the domains ask for the rows all at the same time
        with ThreadPoolExecutor(max_workers=len(targets)) as pool:
            fitted = dict(zip(targets, pool.map(
                lambda d: md.fit_domain(rows, d, key, LABEL, seed=seed, settings=settings),
                targets)))
    finally:
        rows.unpersist()
    pairs = reduce(DataFrame.unionByName, [
        f.holdout.select(F.lit(d).alias("domain"), F.lit(m).alias("model"), "label",
                         F.col(m).alias("prediction"))
        for d, f in fitted.items() for m in ("rf", "gbt")])
    measured = {(row["domain"], row["model"]): row for row in ev.holdout_report(pairs, ["domain", "model"]).collect()}
    for d, f in fitted.items():
        # Without hold-out rows there is nothing to report.
        report = [(d, m, f.n_train, f.n_holdout, *(measured[d, m][c] for c in REPORT[4:])) for m in ("rf", "gbt") if (d, m) in measured]
        # The model comes last: a domain that has one is finished.
        score_store.write_committed(spark.createDataFrame(
            report, "domain string, model string, n_train bigint, n_holdout bigint, mse double, "
                    "area_under_roc double, area_under_pr double").coalesce(1), score_store.report_path(base, d), replace=True)
        md.save_model(f.model, targets[d])
        f.holdout.unpersist()


def read_reports(spark: SparkSession, base: str, domains) -> DataFrame:
    """The saved hold-out reports of the given domains."""
    return spark.read.parquet(*(score_store.report_path(base, d) for d in domains)).select(*REPORT)


def train_domains(spark: SparkSession, training_lines: DataFrame, base: str, domains,
                  seed: int = 42, strict: bool = False,
                  settings: md.TreeSettings = md.DEFAULT_SETTINGS, resume: bool = False) -> DataFrame:
    """Validate landed training lines once and fit the given domains on the
    good rows, split by line_id; models go to ``base/DOMAIN/model``.

    An existing model is refused; with ``resume`` it is kept, and only the domains without one
    are fitted, so a training that stopped between two domains can be taken up again.
    """
    domains = [get_domain(d).name for d in domains]
    todo = [d for d in domains if not (resume and storage.exists(spark, score_store.model_path(base, d)))]
    storage.refuse_existing(spark, *[score_store.model_path(base, d) for d in todo])
    if todo:
        rows = good_rows(training_lines, landing.TRAINING, strict, bad_lines_path(base, landing.TRAINING))
        fit_and_save(rows, todo, base, "line_id", seed, settings)
    return read_reports(spark, base, domains)


def train_domain_models(spark: SparkSession, data_dir: str, domain: str = "relation",
                        base: str | None = None, seed: int = 42, strict: bool = False) -> DataFrame:
    """Train one domain's scaler, forest and boosted trees from landed lines."""
    get_domain(domain)
    base = base or new_work_dir(spark, "train")
    return train_domains(spark, read_table(spark, data_dir, "training_csv_lines"), base,
                         [domain], seed, strict)


def train_all_domains(spark: SparkSession, data_dir: str, base: str | None = None,
                      seed: int = 42, strict: bool = False) -> DataFrame:
    """Train all five domains from one read and validation of landed lines."""
    base = base or new_work_dir(spark, "train")
    return train_domains(spark, read_table(spark, data_dir, "training_csv_lines"), base,
                         list(DOMAINS), seed, strict)


# -- scoring landed lines ----------------------------------------------------------

def score_rows(rows: DataFrame, models: dict[str, PipelineModel], composite: bool = False) -> DataFrame:
    """line_id, id and each domain's score column (plus score_all if asked),
    all domains in one pass over ``rows``."""
    needed = {a for d in models for a in get_domain(d).raw_attributes()}
    rows = rows.select("line_id", "id", *[c for c in rows.columns if c in needed])
    scored = md.apply_models(rows, models)
    out = scored.select("line_id", "id", *md.score_columns(models))
    return sc.with_composite(out) if composite else out


def score_lines(spark: SparkSession, data_dir: str, models: str, domain: str, strict: bool = False) -> DataFrame:
    """One domain's score of every good landed scoring line, by the models saved under
    ``models``: line_id, id and the domain's score column. Nothing is written."""
    loaded = load_models(models, [get_domain(domain).name])
    return score_rows(good_rows(read_table(spark, data_dir, "scoring_csv_lines"), landing.SCORING, strict), loaded)


def predict_domains(spark: SparkSession, scoring_lines: DataFrame, model_base: str,
                    out_base: str, domains, strict: bool = False,
                    resume: bool = False) -> DataFrame:
    """Score every good scoring line in the given domains from one read and
    validation, and save each domain to ``out_base/DOMAIN/predict``.

    Without ``resume`` an existing target folder is refused. With ``resume``
    complete folders (with their success marker) are kept; the other domains
    are scored, and a partly written folder makes way for the whole one.
    """
    for d in domains:
        get_domain(d)
    targets = {d: score_store.predict_path(out_base, d) for d in domains}
    if resume:
        todo = [d for d, p in targets.items() if not storage.is_complete(spark, p)]
    else:
        storage.refuse_existing(spark, *targets.values())
        todo = list(domains)
    if todo:
        rows = good_rows(scoring_lines, landing.SCORING, strict, bad_lines_path(out_base, landing.SCORING))
        scored = score_rows(rows, load_models(model_base, todo)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for d in todo:
                col = get_domain(d).score_column
                score_store.write_committed(scored.select("line_id", "id", col), targets[d], replace=resume)
        finally:
            scored.unpersist()
    return read_predictions(spark, out_base, domains)


def read_predictions(spark: SparkSession, out_base: str, domains=tuple(DOMAINS)) -> DataFrame:
    """Saved per-domain scores as (line_id, id, domain, score)."""
    parts = [spark.read.parquet(score_store.predict_path(out_base, d)).select(
        "line_id", "id", F.lit(d).alias("domain"), F.col(get_domain(d).score_column).alias("score"))
        for d in domains]
    return reduce(DataFrame.unionByName, parts)


def predict_domain_scores(spark: SparkSession, data_dir: str, base: str, domain: str = "consume",
                          strict: bool = False, models: str | None = None) -> DataFrame:
    """Score every good landed scoring line for one domain with the models saved under
    ``base`` (or ``models``) and save the scores under ``base/DOMAIN/predict``."""
    preds = predict_domains(spark, read_table(spark, data_dir, "scoring_csv_lines"), models or base, base, [domain], strict)
    return preds.select("line_id", "id", "score")


def predict_all_domains(spark: SparkSession, data_dir: str, base: str, strict: bool = False,
                        models: str | None = None) -> DataFrame:
    """``predict_domain_scores`` for all five domains, with one read of the lines."""
    return predict_domains(spark, read_table(spark, data_dir, "scoring_csv_lines"), models or base, base, list(DOMAINS), strict)


def combine_predictions(spark: SparkSession, out_base: str) -> DataFrame:
    """Composite scores of the five saved prediction folders, joined by line."""
    saved = read_predictions(spark, out_base)
    wide = saved.groupBy("line_id").agg(
        F.first("id").alias("id"),
        *[F.max(F.when(F.col("domain") == d, F.struct("score"))).alias(d) for d in DOMAINS])
    wide = wide.select("line_id", "id", *[F.col(f"{d}.score").alias(get_domain(d).score_column)
                                          for d in DOMAINS])
    return sc.with_composite(wide)


def score_all_domains_one_pass(spark: SparkSession, data_dir: str, base: str, strict: bool = False,
                               models: str | None = None) -> DataFrame:
    """All five domain scores and the composite from one scan of the lines, by the models
    saved under ``base`` (or ``models``); the table is written to ``base/composite``."""
    target = score_store.composite_path(base)
    storage.refuse_existing(spark, target)
    loaded = load_models(models or base)
    rows = good_rows(read_table(spark, data_dir, "scoring_csv_lines"), landing.SCORING, strict, bad_lines_path(base, landing.SCORING))
    score_store.write_committed(score_rows(rows, loaded, composite=True), target)
    return spark.read.parquet(target)


def train_predict_combine(spark: SparkSession, data_dir: str, base: str | None = None,
                          seed: int = 42, strict: bool = False) -> DataFrame:
    """Train all domains, score all landed scoring lines, combine the scores.

    Everything lands under one new ``base``: models, five prediction
    folders, quarantined lines and the composite table. A failing stage
    fails the job before any composite is written.
    """
    base = base or new_work_dir(spark, "cycle")
    storage.refuse_existing(spark, score_store.composite_path(base))
    train_domains(spark, read_table(spark, data_dir, "training_csv_lines"), base,
                  list(DOMAINS), seed, strict)
    predict_domains(spark, read_table(spark, data_dir, "scoring_csv_lines"), base, base,
                    list(DOMAINS), strict)
    score_store.write_committed(combine_predictions(spark, base), score_store.composite_path(base))
    return spark.read.parquet(score_store.composite_path(base))


def feature_importance_report(spark: SparkSession, models: str) -> DataFrame:
    """Per domain and model, each feature's importance in the forest and the
    boosted trees saved under ``models``, by position."""
    models = load_models(models)
    rows = []
    for d, model in models.items():
        spec = get_domain(d)
        for name, stage in (("rf", model.stages[3]), ("gbt", model.stages[4])):
            for i, (f, imp) in enumerate(zip(spec.features, stage.featureImportances.toArray())):
                rows.append((d, name, i + 1, f, float(imp)))
    return spark.createDataFrame(
        rows, "domain string, model string, position int, feature string, importance double")


# -- single models over the customer tables --------------------------------------

def _train_one(spark: SparkSession, data_dir: str, domain: str, which: str, seed: int, base: str | None) -> DataFrame:
    target = score_store.model_path(base or new_work_dir(spark, f"train-{which}"), get_domain(domain).name)
    storage.refuse_existing(spark, target)
    fitted = md.fit_domain(read_table(spark, data_dir, "training_rows"), domain, "cust_id", LABEL, seed=seed, kinds=(which,))
    md.save_model(fitted.model, target)
    fitted.holdout.unpersist()
    return fitted.holdout.select("cust_id", "label", F.col(which).alias("prediction"))


def train_rf(spark: SparkSession, data_dir: str, domain: str = "relation", seed: int = 42, base: str | None = None) -> DataFrame:
    """Fit a domain's forest on the training side and save it under ``base/DOMAIN/model`` (a new
    ``base`` by default); its hold-out predictions."""
    return _train_one(spark, data_dir, domain, "rf", seed, base)


def train_gbt(spark: SparkSession, data_dir: str, domain: str = "relation", seed: int = 42, base: str | None = None) -> DataFrame:
    """``train_rf`` for a domain's boosted trees."""
    return _train_one(spark, data_dir, domain, "gbt", seed, base)


def _predict_one(spark: SparkSession, data_dir: str, models: str, domain: str, which: str) -> DataFrame:
    model = md.load_model(score_store.model_path(models, get_domain(domain).name))
    rows = good_rows(read_table(spark, data_dir, "scoring_csv_lines"), landing.SCORING)
    rows = rows.select("line_id", "id", *get_domain(domain).raw_attributes())
    return model.transform(rows).select("line_id", "id", F.col(md.cols(domain)[which]).alias("prediction"))


def predict_rf(spark: SparkSession, data_dir: str, models: str, domain: str = "relation") -> DataFrame:
    """Every good landed scoring line's prediction by the forest saved under ``models``."""
    return _predict_one(spark, data_dir, models, domain, "rf")


def predict_gbt(spark: SparkSession, data_dir: str, models: str, domain: str = "relation") -> DataFrame:
    """Every good landed scoring line's prediction by the boosted trees saved under ``models``."""
    return _predict_one(spark, data_dir, models, domain, "gbt")


def save_and_load_models(spark: SparkSession, data_dir: str, domain: str = "relation",
                         seed: int = 42) -> DataFrame:
    """Fit, save and load a domain's models; score the scoring table with both."""
    fitted = md.fit_domain(read_table(spark, data_dir, "training_rows"), domain,
                           "cust_id", LABEL, seed=seed)
    fitted.holdout.unpersist()
    target = score_store.model_path(new_work_dir(spark, "save-load"), domain)
    md.save_model(fitted.model, target)
    loaded = PipelineModel.load(target)
    c = md.cols(domain)
    rows = read_table(spark, data_dir, "scoring_rows")
    # Only the raw attributes go on to the loaded pipeline, so its own scaler is used too.
    scored = fitted.model.transform(rows).select(
        *rows.columns, F.col(c["rf"]).alias("rf_fitted"), F.col(c["gbt"]).alias("gbt_fitted"))
    return loaded.transform(scored).select("id", "rf_fitted", F.col(c["rf"]).alias("rf_loaded"),
                                           "gbt_fitted", F.col(c["gbt"]).alias("gbt_loaded"))


def cross_validate_domain(spark: SparkSession, data_dir: str, domain: str = "relation",
                          k: int = 3, seed: int = 42) -> DataFrame:
    """k-fold estimate of a domain's forest and boosted-tree AUROC."""
    rows = read_table(spark, data_dir, "training_rows")

    def one(i):
        f = md.fit_domain(rows, domain, "cust_id", LABEL, seed=seed, fold=(i, k))
        return i, f

    with ThreadPoolExecutor(max_workers=k) as pool:
        fitted = list(pool.map(one, range(k)))
    pairs = reduce(DataFrame.unionByName, [
        f.holdout.select(F.lit(i).alias("fold"), F.lit(m).alias("model"), "label",
                         F.col(m).alias("prediction"))
        for i, f in fitted for m in ("rf", "gbt")])
    report = ev.holdout_report(pairs, ["fold", "model"])
    return report.select(F.col("fold").cast("int"), "model", F.col("n").alias("n_eval"),
                         "area_under_roc")


def tune_domain_models(spark: SparkSession, data_dir: str, domain: str = "relation", base: str | None = None,
                       k: int = 3, seed: int = 42, depths: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Choose the tree depths of a domain's models by cross-validation, and save the best ones.

    The good landed training lines are dealt into ``k`` folds by their text, so a line that was
    delivered twice is never tested by models that have seen it. For every depth, models
    fitted on the other folds predict each fold. Returns one row per model and depth with the
    quality of all these predictions; ``best`` marks the least squared error (ties: the smaller
    depth). Forest and boosted trees of their best depths are fitted on all good lines and
    saved under ``base/DOMAIN/model``, where scoring finds them; an existing model is refused.
    """
    base = base or new_work_dir(spark, "tune")
    target = score_store.model_path(base, get_domain(domain).name)
    storage.refuse_existing(spark, target)
    lines = read_table(spark, data_dir, "training_csv_lines").withColumn("line_key", F.md5(F.encode("line", "utf-8")))
    rows = good_rows(lines, landing.TRAINING, aside=bad_lines_path(base, landing.TRAINING), keep=("line_key",))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    def fit(depth: dict[str, int], fold: int) -> md.FittedDomain:
        settings = md.TreeSettings(rf=md.RF_PARAMS | {"maxDepth": depth["rf"]}, gbt=md.GBT_PARAMS | {"maxDepth": depth["gbt"]})
        return md.fit_domain(rows, domain, "line_key", LABEL, seed=seed, settings=settings, fold=(fold, k))

    try:
        trials = [(depth, fold) for depth in depths for fold in range(k)]
        with ThreadPoolExecutor(max_workers=k) as pool:
            fitted = list(pool.map(lambda trial: fit(dict.fromkeys(("rf", "gbt"), trial[0]), trial[1]), trials))
        pairs = reduce(DataFrame.unionByName, [
            f.holdout.select(F.lit(m).alias("model"), F.lit(depth).alias("max_depth"), "label", F.col(m).alias("prediction"))
            for (depth, _), f in zip(trials, fitted, strict=True) for m in ("rf", "gbt")])
        report = ev.holdout_report(pairs, ["model", "max_depth"]).collect()
        best = {m: min((row["mse"], row["max_depth"]) for row in report if row["model"] == m)[1] for m in ("rf", "gbt")}
        for f in fitted:
            f.holdout.unpersist()
        # No line is in fold k, so these are fitted on all of them.
        final = fit(best, k)
        final.holdout.unpersist()
    finally:
        rows.unpersist()
    md.save_model(final.model, target)
    return spark.createDataFrame(
        [(row["model"], row["max_depth"], row["n"], row["mse"], row["area_under_roc"], best[row["model"]] == row["max_depth"]) for row in report],
        "model string, max_depth int, n_eval bigint, mse double, area_under_roc double, best boolean")


# Expected results in DuckDB SQL over the same tables (views named as the
# tables), written independently of the Spark code above as a cross-check.

HOLDOUT_SPLIT_SQL = """
SELECT cust_id,
  CASE WHEN ('0x' || substr(md5('42:' || CAST(cust_id AS VARCHAR)), 1, 8))::UBIGINT < 3221225472
       THEN 'train' ELSE 'holdout' END AS side
FROM training_rows
"""

_FINANCE_TERMS = [
    "voi_complrefund_count", "fai_lackbalance", "bil_refundord_count", "bil_ordertype_count",
    "bil_platform_count", "pro_htl_star_prefer", "pro_htl_consuming_capacity",
    "pro_phone_type", "ord_success_max_order_amount", "ord_total_order_amount",
    "ord_success_flt_first_class_order_count", "ord_success_trn_max_order_amount",
    "ord_success_htl_first_class_order_count", "ord_success_htl_max_order_amount",
    "ord_success_aboard_order_count",
    "cap_tmoney_balance + cap_wallet_balance + cap_wallet_balance",
    "ord_success_htl_aboard_order_amount / nullif(ord_success_htl_aboard_order_count, 0)",
    "ord_success_first_class_order_amount / nullif(ord_success_first_class_order_count, 0)",
    "bil_paysord_debit_count / nullif(bil_payord_debit_count, 0)",
    "bil_paysord_credit_count / nullif(bil_payord_credit_count, 0)",
    "bil_paysord_count / nullif(bil_payord_count, 0)",
]
# Missing (NULL or NaN) finance features become 0.
_FINANCE_LIST = "[" + ", ".join(
    f"CASE WHEN ({t}) IS NULL OR isnan({t}) THEN 0.0 ELSE ({t}) END" for t in _FINANCE_TERMS) + "]"

ASSEMBLE_LABELED_VECTORS_SQL = f"""
SELECT cust_id, uid_flag AS label, {_FINANCE_LIST} AS features
FROM training_rows WHERE uid_flag IS NOT NULL
"""

ASSEMBLE_VECTORS_SQL = f"SELECT id, {_FINANCE_LIST} AS features FROM scoring_rows"

_STATS = f"""
WITH v AS (SELECT {_FINANCE_LIST} AS features FROM training_rows WHERE uid_flag IS NOT NULL),
u AS (SELECT unnest(range(1, 22)) AS position, unnest(features) AS x FROM v),
s AS (SELECT position, avg(x) AS mean,
             CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(x) END AS std
      FROM u GROUP BY position)
"""

SCALER_FIT_SQL = _STATS + """
SELECT 'finance' AS domain, CAST(position AS INTEGER) AS position,
  ['voi_complrefund_count', 'fai_lackbalance', 'bil_refundord_count', 'bil_ordertype_count',
   'bil_platform_count', 'pro_htl_star_prefer', 'pro_htl_consuming_capacity', 'pro_phone_type',
   'ord_success_max_order_amount', 'ord_total_order_amount',
   'ord_success_flt_first_class_order_count', 'ord_success_trn_max_order_amount',
   'ord_success_htl_first_class_order_count', 'ord_success_htl_max_order_amount',
   'ord_success_aboard_order_count', 'cap_balance', 'ord_success_htl_aboard_order_price',
   'ord_success_first_class_order_price', 'bil_pays_debit_ratio', 'bil_pays_credit_ratio',
   'bil_pays_ratio'][position] AS feature, mean, std
FROM s
"""

SCALER_APPLY_SQL = _STATS + f"""
, l AS (SELECT list(mean ORDER BY position) AS means, list(std ORDER BY position) AS stds FROM s)
SELECT id, list_transform({_FINANCE_LIST},
  lambda x, i: CASE WHEN stds[i] = 0 THEN 0.0 ELSE (x - means[i]) / stds[i] END) AS features
FROM scoring_rows, l
"""
