"""Jobs over saved domain scores (the ``domain_scores`` table of score runs)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import evaluation as ev
from scorewise.operators import models as md
from scorewise.operators import scores as sc
from scorewise.operators.domains import DOMAINS, SCORE, SCORE_COLUMNS
from scorewise.schema import LABEL
from scorewise.session import new_work_dir, read_table
from scorewise.sources import score_store, storage


def _domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "domain_scores")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.current_scores(_domain_scores(spark, data_dir))


def merge_score_runs(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Upsert all score runs into one current score per customer and domain.

    The current table is written to ``base/current`` and read back from there.
    """
    base = base or new_work_dir(spark, "current-scores")
    target = f"{base}/current"
    score_store.write_committed(_current(spark, data_dir), target)
    return spark.read.parquet(target)


def combine_saved_scores(spark: SparkSession, base: str, key: str = "id") -> DataFrame:
    """Composite scores from the five saved domain folders under ``base``."""
    saved = score_store.read_domain_scores(spark, base, key=key)
    return sc.with_composite(sc.side_by_side(saved.withColumnRenamed(key, "id"),
                                             with_recency=False)).withColumnRenamed("id", key)


def combine_domain_scores(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Weighted composite score per customer from the current domain scores.

    Saves each domain's current scores to ``base/DOMAIN/predict``, reads the
    five folders back, combines them and writes the composite table to
    ``base/composite``; returns the composite table as stored.
    """
    base = base or new_work_dir(spark, "combine")
    score_store.write_domain_scores(_current(spark, data_dir), base)
    composite = combine_saved_scores(spark, base)
    score_store.write_committed(composite, score_store.composite_path(base))
    return spark.read.parquet(score_store.composite_path(base))


def merge_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five current domain scores of each customer side by side."""
    return sc.merged_domain_scores(_domain_scores(spark, data_dir))


def missing_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers lacking a score in some domain."""
    return sc.missing_domains(_domain_scores(spark, data_dir))


def scores_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current domain scores outside 350 to 850 (or NaN)."""
    return sc.out_of_range(_current(spark, data_dir))


def score_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores per domain in 50-point bands."""
    return sc.band_distribution(_current(spark, data_dir))


def clamp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores clamped into 350 to 850, with a flag on clamped ones."""
    return sc.clamp(_current(spark, data_dir))


def preview_scores(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` composite scores by customer id."""
    return sc.preview(sc.composite_scores(_domain_scores(spark, data_dir)), n)


def compare_with_previous_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """New composite score beside the previous score of the scoring table."""
    composite = sc.composite_scores(_domain_scores(spark, data_dir))
    return sc.compare_with_previous(composite, read_table(spark, data_dir, "scoring_rows"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score percentiles per domain over the current scores."""
    return sc.score_quantiles(_current(spark, data_dir))


def approx_distinct_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per score run and domain."""
    return sc.distinct_customers(_domain_scores(spark, data_dir))


def score_drift_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain and run, the score distribution beside the previous run's."""
    return sc.run_drift(_domain_scores(spark, data_dir))


def write_domain_scores(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Save current scores as one folder per domain; returns what was stored."""
    base = base or new_work_dir(spark, "domain-scores")
    score_store.write_domain_scores(_current(spark, data_dir), base)
    return score_store.read_domain_scores(spark, base)


def read_domain_scores(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Load the five saved domain score folders back as one table.

    Without ``base``, the current scores of ``domain_scores`` are saved to a
    new folder first.
    """
    if base is None:
        base = new_work_dir(spark, "domain-scores")
        score_store.write_domain_scores(_current(spark, data_dir), base)
    return score_store.read_domain_scores(spark, base)


def _refused(write: Callable[..., object], *args) -> bool:
    """Whether a write is refused because its folder exists; any other error is raised."""
    try:
        write(*args)
    except storage.FolderExistsError:
        return True
    return False


def refuse_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each domain's scores and a pipeline twice to the same folders; the
    second writes must be refused and leave the first intact."""
    base = new_work_dir(spark, "refuse-overwrite")
    current = _current(spark, data_dir)
    rows = []
    for d, spec in DOMAINS.items():
        part = current.where(F.col("domain") == d).select("id", F.col("score").alias(spec.score_column))
        # The rule doesn't depend on what was fitted: the unfitted stages will do.
        pipeline = PipelineModel(stages=[md.feature_stage(spec, SCORE), md.assembler_stage(spec)])
        writes = [(score_store.write_committed, part, score_store.predict_path(base, d)),
                  (md.save_model, pipeline, score_store.model_path(base, d))]
        first = [_refused(*write) for write in writes]
        second = [_refused(*write) for write in writes]
        PipelineModel.load(score_store.model_path(base, d))
        kept = spark.read.parquet(score_store.predict_path(base, d)).count()
        rows.append((d, not any(first), all(second), kept))
    return spark.createDataFrame(
        rows, "domain string, first_ok boolean, second_refused boolean, rows_kept bigint")


def _is_number(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name)


def labelled_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers with a composite score and a known ``label``; of several labels the largest counts."""
    composite = sc.composite_scores(_domain_scores(spark, data_dir))
    labels = read_table(spark, data_dir, "training_rows").where(_is_number(LABEL)).groupBy("cust_id").agg(F.max(LABEL).alias("label"))
    return composite.where(_is_number("score_all")).join(labels, F.col("id") == F.col("cust_id"))


def validate_composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the composite score, and each domain score alone, ranks good customers above bad ones.

    All six scores are measured in one pass: the area under ROC, and ``ks``, the largest
    distance between the shares of good and of bad customers at or above a score.
    """
    known = labelled_composites(spark, data_dir)
    each = F.array(*(F.struct(F.lit(name).alias("score_name"), F.col(name).alias("prediction")) for name in (*SCORE_COLUMNS, "score_all")))
    return ev.areas(known.select("label", F.inline(each)), ["score_name"]).select(
        "score_name", "n", F.col("n_positive").alias("n_good"), "area_under_roc", "ks")


# Expected results in DuckDB SQL over the same tables (views named as the
# tables), written independently of the Spark code above as a cross-check.

_CURRENT_CTE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, domain
                               ORDER BY scored_at DESC, run_id DESC, score DESC) AS rn
  FROM domain_scores
  WHERE domain IN ('consume', 'finance', 'interaction', 'people', 'relation')
), cur AS (
  SELECT id, domain, score, run_id, scored_at FROM ranked WHERE rn = 1
), wide AS (
  SELECT id,
    max(score) FILTER (WHERE domain = 'consume') AS score_consuming,
    max(score) FILTER (WHERE domain = 'finance') AS score_fanacial,
    max(score) FILTER (WHERE domain = 'interaction') AS score_interaction,
    max(score) FILTER (WHERE domain = 'people') AS score_people,
    max(score) FILTER (WHERE domain = 'relation') AS score_relation
  FROM cur GROUP BY id
), composite AS (
  SELECT *, score_people * 0.3 + score_consuming * 0.25 + score_fanacial * 0.2
            + score_interaction * 0.15 + score_relation * 0.1 AS score_all
  FROM wide
)
"""

MERGE_SCORE_RUNS_SQL = _CURRENT_CTE + "SELECT * FROM cur"

COMBINE_DOMAIN_SCORES_SQL = _CURRENT_CTE + "SELECT * FROM composite"

MERGE_DOMAIN_SCORES_SQL = _CURRENT_CTE + """
SELECT *, CAST((score_consuming IS NOT NULL)::INT + (score_fanacial IS NOT NULL)::INT
  + (score_interaction IS NOT NULL)::INT + (score_people IS NOT NULL)::INT
  + (score_relation IS NOT NULL)::INT AS INTEGER) AS n_domains
FROM wide
"""

MISSING_DOMAIN_SCORES_SQL = _CURRENT_CTE + """
SELECT i.id, d.domain
FROM (SELECT DISTINCT id FROM cur) i
CROSS JOIN (VALUES ('consume'), ('finance'), ('interaction'), ('people'), ('relation')) d(domain)
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = i.id AND c.domain = d.domain)
"""

SCORES_OUT_OF_RANGE_SQL = _CURRENT_CTE + """
SELECT id, domain, score, run_id FROM cur WHERE isnan(score) OR score < 350 OR score > 850
"""

SCORE_BAND_DISTRIBUTION_SQL = _CURRENT_CTE + """
SELECT domain, 50 * floor(score / 50) AS band_start, count(*) AS n
FROM cur WHERE NOT isnan(score) GROUP BY ALL
"""

CLAMP_SCORES_SQL = _CURRENT_CTE + """
SELECT id, domain,
  CASE WHEN isnan(score) THEN score WHEN score < 350 THEN 350.0
       WHEN score > 850 THEN 850.0 ELSE score END AS score,
  NOT isnan(score) AND (score < 350 OR score > 850) AS clamped
FROM cur
"""

PREVIEW_SCORES_SQL = _CURRENT_CTE + "SELECT * FROM composite ORDER BY id LIMIT 10"

COMPARE_WITH_PREVIOUS_SCORE_SQL = _CURRENT_CTE + """
SELECT c.id, p.previous, c.score_all, c.score_all - p.previous AS delta
FROM composite c
JOIN (SELECT id, max(score) AS previous FROM scoring_rows WHERE score IS NOT NULL GROUP BY id) p
  USING (id)
WHERE c.score_all IS NOT NULL
"""

WRITE_DOMAIN_SCORES_SQL = _CURRENT_CTE + "SELECT id, domain, score FROM cur"

READ_DOMAIN_SCORES_SQL = WRITE_DOMAIN_SCORES_SQL

# The area is the share of (good, bad) pairs in which the good customer scores higher; ties count half.
VALIDATE_COMPOSITE_SCORE_SQL = _CURRENT_CTE + """
, labels AS (
  SELECT cust_id, max(uid_flag) > 0.5 AS good FROM training_rows WHERE uid_flag IS NOT NULL AND NOT isnan(uid_flag) GROUP BY cust_id
), known AS (
  SELECT c.*, good FROM composite c JOIN labels ON id = cust_id WHERE score_all IS NOT NULL AND NOT isnan(score_all)
), scores AS (
  UNPIVOT known ON score_consuming, score_fanacial, score_interaction, score_people, score_relation, score_all
  INTO NAME score_name VALUE score
), steps AS (
  SELECT score_name, score, count(*) FILTER (WHERE good) AS g, count(*) FILTER (WHERE NOT good) AS b FROM scores GROUP BY ALL
), above AS (
  SELECT *, sum(g) OVER w AS tp, sum(b) OVER w AS fp, sum(g) OVER (PARTITION BY score_name) AS p, sum(b) OVER (PARTITION BY score_name) AS n
  FROM steps WINDOW w AS (PARTITION BY score_name ORDER BY score DESC)
)
SELECT score_name, CAST(any_value(p + n) AS BIGINT) AS n, CAST(any_value(p) AS BIGINT) AS n_good,
       CASE WHEN any_value(p) = 0 THEN 0.0 WHEN any_value(n) = 0 THEN 1.0 ELSE sum(b * (tp - g / 2)) / any_value(p * n) END AS area_under_roc,
       CASE WHEN any_value(p * n) > 0 THEN max(tp / nullif(p, 0) - fp / nullif(n, 0)) END AS ks
FROM above GROUP BY score_name
"""
