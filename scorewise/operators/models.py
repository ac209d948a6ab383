"""Per-domain model fitting, persistence and scoring with ``pyspark.ml``.

A fitted domain is one ``PipelineModel``:

1. ``SQLTransformer`` deriving the domain's scoring-mode features from the
   raw attributes into columns ``<domain>__<feature>``;
2. ``VectorAssembler`` putting them into one vector in the domain's order
   (a NULL or NaN feature fails the job, infinities pass);
3. ``StandardScalerModel`` with mean and sample standard deviation;
4. ``RandomForestRegressionModel`` -> ``<domain>__rf``;
5. ``GBTRegressionModel`` -> ``<domain>__gbt``.

The feature derivation and order travel with the saved model, so a loaded
pipeline scores raw attribute rows by itself. Scoring is a chain of
projections with JVM-side model UDFs: no shuffle and no Python per row.
Fitted models are bounded by their settings (trees x nodes), not by data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators.domains import SCORE, TRAIN, DomainSpec, get_domain
from scorewise.session import cut_lineage
from scorewise.sources import storage

# Forest settings of the established scorecard: 30 regression trees, depth 10,
# 32 bins, variance impurity, a third of the features per split, bootstrap.
RF_PARAMS = dict(numTrees=30, maxDepth=10, maxBins=32, impurity="variance",
                 featureSubsetStrategy="onethird", subsamplingRate=1.0, bootstrap=True)
# A forest's rows keep their place in every tree; otherwise each level sends them down all trees
# again. The trees are the same. Boosted trees grow one by one, and there it takes longer.
RF_CACHES_NODES = True
# Boosted-tree settings: 50 rounds of depth-10 regression trees, 32 bins,
# squared loss, learning rate 0.1, no subsampling.
GBT_PARAMS = dict(maxIter=50, maxDepth=10, maxBins=32, lossType="squared", stepSize=0.1,
                  subsamplingRate=1.0)
# The errors of the boosted trees so far are saved after every second tree: until then each
# task is sent all trees since the last time.
GBT_CHECKPOINTS = 2
ROWS_PER_PART = 1_000_000
# From so many rows per core on, they are dealt out to all cores.
ROWS_PER_CORE = 5_000

# Fraction of rows on the training side of the hold-out split, as 2^32 * 0.75.
TRAIN_SIDE_LIMIT = 3221225472


@dataclass(frozen=True)
class TreeSettings:
    rf: dict = field(default_factory=lambda: dict(RF_PARAMS))
    gbt: dict = field(default_factory=lambda: dict(GBT_PARAMS))


DEFAULT_SETTINGS = TreeSettings()


def cols(domain: str) -> dict[str, str]:
    """Working column names of one domain inside a scoring frame."""
    return {"features": f"{domain}__features", "scaled": f"{domain}__scaled",
            "rf": f"{domain}__rf", "gbt": f"{domain}__gbt"}


def _feature_names(spec: DomainSpec) -> list[str]:
    return [f"{spec.name}__{f}" for f in spec.features]


def feature_stage(spec: DomainSpec, mode: str) -> SQLTransformer:
    exprs = [f"{e} AS `{n}`" for e, n in zip(spec.feature_sql(mode), _feature_names(spec))]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def assembler_stage(spec: DomainSpec) -> VectorAssembler:
    return VectorAssembler(inputCols=_feature_names(spec), outputCol=cols(spec.name)["features"],
                           handleInvalid="error")


def hash_bucket(key: Column | str, seed: int) -> Column:
    """First 8 hex digits of md5("SEED:KEY") as an unsigned 32-bit number."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_side(key: Column | str, seed: int = 42) -> Column:
    """'train' for about 75% of keys, else 'holdout'; copies of a key agree."""
    return F.when(hash_bucket(key, seed) < F.lit(TRAIN_SIDE_LIMIT), F.lit("train")) \
        .otherwise(F.lit("holdout"))


def feature_array_checked(spec: DomainSpec, mode: str) -> Column:
    """The domain's features as ``array<double>``; NULL or NaN fails the job."""
    arr = spec.feature_array(mode)
    bad = F.exists(arr, lambda x: x.isNull() | F.isnan(x))
    return F.when(bad, F.raise_error(F.lit(
        f"{spec.name}: a feature is NULL or NaN; fill it or drop the row"))).otherwise(arr)


def labeled_vectors(df: DataFrame, spec: DomainSpec, key: str, label: str) -> DataFrame:
    """Rows with a label: key, label and the training-mode feature array.

    Only a NULL label leaves a row out; a NaN stays, and fitting fails on it.
    """
    return (df.where(F.col(label).isNotNull())
            .select(F.col(key), F.col(label).alias("label"),
                    feature_array_checked(spec, TRAIN).alias("features")))


def _at_most_per_core(rows: DataFrame) -> DataFrame:
    """The rows in no more parts than the cluster has cores, as long as a part stays below about a million rows.

    A file's rows often come in one part or a few. If they are many, all cores get the same share of them.
    """
    cores, n = rows.sparkSession.sparkContext.defaultParallelism, rows.count()
    parts = max(cores, -(-n // ROWS_PER_PART))
    return rows.repartition(parts) if n >= cores * ROWS_PER_CORE else rows.coalesce(parts)


@dataclass
class FittedDomain:
    spec: DomainSpec
    model: PipelineModel          # scoring pipeline (scoring-mode features)
    holdout: DataFrame            # key, label, rf, gbt predictions of the hold-out rows
    n_train: int
    n_holdout: int


def fit_domain(df: DataFrame, domain: str | DomainSpec, key: str, label: str,
               seed: int = 42, settings: TreeSettings = DEFAULT_SETTINGS,
               kinds: tuple[str, ...] = ("rf", "gbt"), fold: tuple[int, int] | None = None) -> FittedDomain:
    """Fit one domain on labelled rows with named attribute columns.

    The scaler sees all labelled rows; the trees see the training side of
    the seeded hash split (or, with ``fold=(i, k)``, every fold but ``i``).
    Forest and boosted trees are fitted concurrently as separate Spark jobs;
    ``kinds`` leaves one of them out, and its predictions are null.
    """
    spec = get_domain(domain) if isinstance(domain, str) else domain
    c = cols(spec.name)
    train_prep = PipelineModel(stages=[feature_stage(spec, TRAIN), assembler_stage(spec)])
    labelled = df.where(F.col(label).isNotNull())
    sound = F.when(F.isnan(label), F.raise_error(F.lit(f"{spec.name}: a label is NaN"))).otherwise(F.col(label))
    vec = train_prep.transform(labelled).select(key, sound.alias("label"), c["features"])
    if fold is None:
        side = holdout_side(key, seed)
    else:
        i, k = fold
        side = F.when(hash_bucket(key, seed) % k == i, "holdout").otherwise("train")
    vec = vec.withColumn("_side", side).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = StandardScaler(inputCol=c["features"], outputCol=c["scaled"],
                                withMean=True, withStd=True).fit(vec)
        # The trees are fitted in thousands of short stages. What a task is sent for each of them grows with the
        # steps behind its rows, so these are cut off; parts beyond one per core would only add tasks.
        scaled = cut_lineage(_at_most_per_core(scaler.transform(vec))).persist(StorageLevel.MEMORY_AND_DISK)
        scaled.count()
        vec.unpersist()  # keep one cached copy of the features during the long fits
        train_side = scaled.where(F.col("_side") == "train")
        estimators = {"rf": RandomForestRegressor(featuresCol=c["scaled"], labelCol="label",
                                                  predictionCol=c["rf"], seed=seed,
                                                  **{"cacheNodeIds": RF_CACHES_NODES} | settings.rf),
                      "gbt": GBTRegressor(featuresCol=c["scaled"], labelCol="label",
                                          predictionCol=c["gbt"], seed=seed,
                                          **{"checkpointInterval": GBT_CHECKPOINTS} | settings.gbt)}
        with ThreadPoolExecutor(max_workers=2) as pool:
            fits = [pool.submit(estimators[kind].fit, train_side) for kind in kinds]
            counts = {r["_side"]: r["n"] for r in
                      scaled.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
            trees = [fit.result() for fit in fits]
        model = PipelineModel(stages=[feature_stage(spec, SCORE), assembler_stage(spec), scaler, *trees])
        holdout = scaled.where(F.col("_side") == "holdout")
        for one in trees:
            holdout = one.transform(holdout)
        holdout = holdout.withColumns({c[kind]: F.lit(None).cast("double") for kind in estimators if kind not in kinds})
        holdout = holdout.select(key, "label", F.col(c["rf"]).alias("rf"),
                                 F.col(c["gbt"]).alias("gbt")).persist(StorageLevel.MEMORY_AND_DISK)
        holdout.count()
    finally:
        vec.unpersist()
        if "scaled" in locals():
            scaled.unpersist()
    return FittedDomain(spec, model, holdout, int(counts.get("train", 0)),
                        int(counts.get("holdout", 0)))


def save_model(model: PipelineModel, target: str) -> None:
    """Save a fitted pipeline; an existing folder is refused."""
    spark = _active_session()
    storage.refuse_existing(spark, target)
    attempt = storage.attempt_path(target)
    model.write().save(attempt)
    storage.commit(spark, attempt, target)


_LOADED: dict[str, tuple[str, PipelineModel]] = {}


def model_version(path: str) -> str:
    """What tells a saved pipeline from any other: its description with the id and time of the fit."""
    # Models are also loaded in threads, which have no active session of their own.
    return SparkSession.builder.getOrCreate().read.text(f"{path}/metadata").first()[0]


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline, or reuse it as long as the folder holds the same one."""
    version = model_version(path)
    if path not in _LOADED or _LOADED[path][0] != version:
        _LOADED[path] = version, PipelineModel.load(path)
    return _LOADED[path][1]


def _active_session():
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark


def domain_score(spec: DomainSpec, rf: Column, gbt: Column | None) -> Column:
    """Scale each model's prediction to ``p * 500 + 350`` and blend by the
    domain's weights; models with weight 0 are left out of the expression."""
    rf_score = rf * 500 + 350
    if not spec.gbt_weight or gbt is None:
        return rf_score if spec.rf_weight == 1.0 else F.lit(spec.rf_weight) * rf_score
    gbt_score = F.lit(spec.gbt_weight) * (gbt * 500 + 350)
    if not spec.rf_weight:
        return gbt_score
    return F.lit(spec.rf_weight) * rf_score + gbt_score


def apply_models(df: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Run each domain's pipeline over ``df`` (raw attributes as named
    columns) and add its prediction columns ``<domain>__rf`` / ``__gbt``."""
    out = df
    for _, model in models.items():
        out = model.transform(out)
    return out


def score_columns(models: dict[str, PipelineModel]) -> list[Column]:
    """The domains' score columns over a frame that ``apply_models`` produced."""
    result = []
    for d, model in models.items():
        spec = get_domain(d)
        c = cols(d)
        has_gbt = len(model.stages) > 4
        result.append(domain_score(spec, F.col(c["rf"]),
                                   F.col(c["gbt"]) if has_gbt else None).alias(spec.score_column))
    return result
