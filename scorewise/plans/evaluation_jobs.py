"""Jobs over the hold-out predictions of training runs (``holdout_pairs``).

Groups are (run_id, domain, model); every row counts, repeated customers
included, and a row is positive when its label exceeds 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise.operators import evaluation as ev
from scorewise.operators import positional
from scorewise.session import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_pairs")


def eval_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error per model."""
    return ev.mse(_pairs(spark, data_dir))


def eval_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives at every distinct prediction."""
    return ev.thresholds(_pairs(spark, data_dir))


def eval_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at every distinct prediction."""
    return ev.precision_by_threshold(_pairs(spark, data_dir))


def eval_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall at every distinct prediction."""
    return ev.recall_by_threshold(_pairs(spark, data_dir))


def eval_f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and F0.5 at every distinct prediction."""
    return ev.f_measure_by_threshold(_pairs(spark, data_dir))


def eval_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points."""
    return ev.pr_curve(_pairs(spark, data_dir))


def eval_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points."""
    return ev.roc_curve(_pairs(spark, data_dir))


def eval_area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under each precision-recall curve."""
    return ev.areas(_pairs(spark, data_dir)).select(*ev.GROUP, "area_under_pr")


def eval_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under each ROC curve."""
    return ev.areas(_pairs(spark, data_dir)).select(*ev.GROUP, "area_under_roc")


def evaluate_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per run, domain and model."""
    return ev.holdout_report(_pairs(spark, data_dir))


def eval_swapped_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with labels passed where scores belong, for comparing old figures."""
    return ev.swapped_report(_pairs(spark, data_dir))


def approx_area_under_roc_binned(spark: SparkSession, data_dir: str,
                                 max_bins: int = 1000) -> DataFrame:
    """Area under ROC over at most ``max_bins`` threshold groups."""
    return ev.binned_area_under_roc(_pairs(spark, data_dir), max_bins=max_bins)


def holdout_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error and areas of each training run beside the previous run's."""
    return ev.quality_trend(_pairs(spark, data_dir))


def holdout_calibration(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Per model: mean prediction against observed positive rate in
    prediction deciles of the hold-out, to see whether scores are calibrated."""
    return ev.calibration(_pairs(spark, data_dir), n_bins=n_bins)


def score_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hold-out prediction on the 350-850 score scale."""
    return ev.scaled_scores(_pairs(spark, data_dir))


def score_blend(spark: SparkSession, data_dir: str, w_rf: float = 0.5,
                w_gbt: float = 0.5) -> DataFrame:
    """Forest and boosted-tree scores of a customer blended with fixed weights."""
    return ev.blended_scores(_pairs(spark, data_dir), w_rf, w_gbt)


def concat_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and boosted-tree hold-out rows paired by position in pair_id order."""
    return positional.pair_models(_pairs(spark, data_dir))


# Expected results in DuckDB SQL over the same tables (views named as the
# tables), written independently of the Spark code above as a cross-check.
# Running sums use ordinary ordered windows here, areas a lag over points.

_CURVE_CTE = """
WITH counts AS (
  SELECT run_id, domain, model, prediction AS threshold,
         count(*) FILTER (WHERE label > 0.5) AS np,
         count(*) FILTER (WHERE NOT (label > 0.5)) AS nn
  FROM holdout_pairs GROUP BY ALL
), t AS (
  SELECT *,
    sum(np) OVER w AS tp, sum(nn) OVER w AS fp,
    row_number() OVER w AS k,
    sum(np) OVER (PARTITION BY run_id, domain, model) AS p_all,
    sum(nn) OVER (PARTITION BY run_id, domain, model) AS n_all
  FROM counts
  WINDOW w AS (PARTITION BY run_id, domain, model ORDER BY threshold DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), r AS (
  SELECT *, tp / (tp + fp) AS precision,
    CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS recall,
    CASE WHEN n_all = 0 THEN 0.0 ELSE fp / n_all END AS fpr
  FROM t
), roc AS (
  SELECT run_id, domain, model, 0 AS point, 0.0 AS fpr, 0.0 AS tpr FROM r WHERE k = 1
  UNION ALL SELECT run_id, domain, model, k, fpr, recall FROM r
  UNION ALL SELECT run_id, domain, model, max(k) + 1, 1.0, 1.0 FROM r GROUP BY ALL
), pr AS (
  SELECT run_id, domain, model, 0 AS point, 0.0 AS recall, precision FROM r WHERE k = 1
  UNION ALL SELECT run_id, domain, model, k, recall, precision FROM r
), roc_area AS (
  SELECT run_id, domain, model, coalesce(sum(s), 0.0) AS area_under_roc FROM (
    SELECT *, (fpr - lag(fpr) OVER o) * (tpr + lag(tpr) OVER o) / 2 AS s FROM roc
    WINDOW o AS (PARTITION BY run_id, domain, model ORDER BY point)) GROUP BY ALL
), pr_area AS (
  SELECT run_id, domain, model, coalesce(sum(s), 0.0) AS area_under_pr FROM (
    SELECT *, (recall - lag(recall) OVER o) * (precision + lag(precision) OVER o) / 2 AS s FROM pr
    WINDOW o AS (PARTITION BY run_id, domain, model ORDER BY point)) GROUP BY ALL
)
"""

EVAL_THRESHOLDS_SQL = _CURVE_CTE + "SELECT run_id, domain, model, threshold, tp, fp FROM r"
EVAL_PRECISION_SQL = _CURVE_CTE + "SELECT run_id, domain, model, threshold, precision FROM r"
EVAL_RECALL_SQL = _CURVE_CTE + "SELECT run_id, domain, model, threshold, recall FROM r"
EVAL_F_MEASURE_SQL = _CURVE_CTE + """
SELECT run_id, domain, model, threshold,
  CASE WHEN precision + recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN 0.25 * precision + recall = 0 THEN 0.0
       ELSE 1.25 * precision * recall / (0.25 * precision + recall) END AS f05
FROM r
"""
EVAL_PR_CURVE_SQL = _CURVE_CTE + "SELECT * FROM pr"
EVAL_ROC_CURVE_SQL = _CURVE_CTE + "SELECT * FROM roc"
EVAL_AREA_UNDER_ROC_SQL = _CURVE_CTE + "SELECT * FROM roc_area"
EVAL_AREA_UNDER_PR_SQL = _CURVE_CTE + "SELECT * FROM pr_area"
EVAL_MSE_SQL = """
SELECT run_id, domain, model, avg((label - prediction) * (label - prediction)) AS mse
FROM holdout_pairs GROUP BY ALL
"""
EVALUATE_HOLDOUT_REPORT_SQL = _CURVE_CTE + """
SELECT run_id, domain, model, b.n, b.n_positive, b.mse, area_under_roc, area_under_pr
FROM (SELECT run_id, domain, model, count(*) AS n, count(*) FILTER (WHERE label > 0.5) AS n_positive,
             avg((label - prediction) * (label - prediction)) AS mse
      FROM holdout_pairs GROUP BY ALL) b
JOIN roc_area USING (run_id, domain, model) JOIN pr_area USING (run_id, domain, model)
"""

EVAL_SWAPPED_ARGUMENTS_SQL = (
    _CURVE_CTE.replace("prediction AS threshold", "label AS threshold")
    .replace("FILTER (WHERE label > 0.5)", "FILTER (WHERE prediction > 0.5)")
    .replace("FILTER (WHERE NOT (label > 0.5))", "FILTER (WHERE NOT (prediction > 0.5))")
    + """
SELECT run_id, domain, model, threshold, precision, recall, area_under_roc, area_under_pr
FROM r JOIN roc_area USING (run_id, domain, model) JOIN pr_area USING (run_id, domain, model)
""")

SCORE_SCALE_SQL = "SELECT pair_id, prediction * 500 + 350 AS score FROM holdout_pairs"

SCORE_BLEND_SQL = """
SELECT run_id, domain, cust_id, rf * 500 + 350 AS rf_score, gbt * 500 + 350 AS gbt_score,
       0.5 * (rf * 500 + 350) + 0.5 * (gbt * 500 + 350) AS blended
FROM (SELECT run_id, domain, cust_id,
             avg(prediction) FILTER (WHERE model = 'rf') AS rf,
             avg(prediction) FILTER (WHERE model = 'gbt') AS gbt
      FROM holdout_pairs GROUP BY ALL)
WHERE rf IS NOT NULL AND gbt IS NOT NULL
"""

CONCAT_BY_POSITION_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, domain, model ORDER BY pair_id) AS position
  FROM holdout_pairs WHERE model IN ('rf', 'gbt')
)
SELECT a.run_id, a.domain, a.position, a.pair_id AS rf_pair_id, a.prediction AS rf_prediction,
       b.pair_id AS gbt_pair_id, b.prediction AS gbt_prediction
FROM n a JOIN n b ON a.run_id = b.run_id AND a.domain = b.domain AND a.position = b.position
WHERE a.model = 'rf' AND b.model = 'gbt'
"""
