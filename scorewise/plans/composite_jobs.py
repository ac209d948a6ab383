"""Jobs on the composite score: its history per customer, and weights that predict known labels."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.arith import is_infinite
from scorewise.operators import scores as sc
from scorewise.operators.domains import DOMAINS, SCORE_COLUMNS
from scorewise.operators.history import carry_forward
from scorewise.operators.weights import best_weights
from scorewise.plans.score_jobs import labelled_composites
from scorewise.session import new_work_dir, read_table
from scorewise.sources import current_table, score_store


def add_score_runs(scores: DataFrame, base: str) -> None:
    """Add domain scores to the changes stored at ``base``, in any order; repeated rows do no harm."""
    score = F.struct("run_id", "score")
    changes = sc.known_domains(scores).select(
        "id", "scored_at", *(F.when(F.col("domain") == name, score).alias(name) for name in DOMAINS))
    current_table.merge_current(changes, f"{base}/changes", ["id", "scored_at"])


def score_history(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's scores for each period between two changes stored at ``base``."""
    changes = current_table.read_current(spark, f"{base}/changes")
    periods = carry_forward(changes, "id", "scored_at", list(DOMAINS))
    return sc.with_composite(periods.select(
        "id", F.col("scored_at").alias("valid_from"), F.col("next_time").alias("valid_to"),
        *(F.col(name)["score"].alias(spec.score_column) for name, spec in DOMAINS.items())))


def composite_score_history(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Bring the history at ``base`` (a new one by default) up to date with all score runs.

    One row per customer and time at which a domain was scored: the five domain scores and the
    composite that were valid from ``valid_from`` to before ``valid_to`` (null: still valid). The score
    behind a decision is that of the period in which the decision lies. The composite is null
    until all domains have a score. A late run changes the periods that it belongs to.
    """
    base = base or new_work_dir(spark, "score-history")
    add_score_runs(read_table(spark, data_dir, "domain_scores"), base)
    score_store.write_committed(score_history(spark, base), f"{base}/history", replace=True)
    return spark.read.parquet(f"{base}/history")


def fit_composite_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain weights that predict known labels with the least squared error, beside those in use.

    Takes the customers with a known label and five finite scores. The weights are at least 0 and sum to
    1, so the composite keeps its scale. One pass sums up products of the domains' errors; the
    weights follow from these few numbers. Without such customers there are no rows.
    """
    known = labelled_composites(spark, data_dir)
    for column in SCORE_COLUMNS:
        known = known.where(F.col(column).isNotNull() & ~F.isnan(column) & ~is_infinite(column))
    good = (F.col("label") > 0.5).cast("double")
    errors = [good - (F.col(column) - 350) / 500 for column in SCORE_COLUMNS]
    pairs = list(combinations_with_replacement(range(len(errors)), 2))
    sums = known.agg(F.count("*"), *(F.avg(errors[one] * errors[other]) for one, other in pairs)).first()
    products = np.zeros((len(errors), len(errors)))
    for (one, other), value in zip(pairs, sums[1:], strict=True):
        products[one, other] = products[other, one] = value or 0
    old = np.array([spec.composite_weight for spec in DOMAINS.values()])
    new = best_weights(products, old)
    rows = [(name, sums[0], float(old[at]), round(float(new[at]), 6), float(old @ products @ old), float(new @ products @ new))
            for at, name in enumerate(DOMAINS) if sums[0]]
    return spark.createDataFrame(rows, "domain string, n bigint, old_weight double, new_weight double, old_mse double, new_mse double")


# Expected results in DuckDB SQL over the same tables (views named as the
# tables), written independently of the Spark code above as a cross-check.

_LAST = "last_value({0} IGNORE NULLS) OVER (PARTITION BY id ORDER BY scored_at) AS {0}"

COMPOSITE_SCORE_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, scored_at, domain ORDER BY run_id DESC, score DESC) AS place
  FROM domain_scores WHERE domain IN ('consume', 'finance', 'interaction', 'people', 'relation')
), changes AS (
  SELECT id, scored_at,
    max(score) FILTER (WHERE domain = 'consume') AS score_consuming, max(score) FILTER (WHERE domain = 'finance') AS score_fanacial,
    max(score) FILTER (WHERE domain = 'interaction') AS score_interaction, max(score) FILTER (WHERE domain = 'people') AS score_people,
    max(score) FILTER (WHERE domain = 'relation') AS score_relation
  FROM ranked WHERE place = 1 GROUP BY id, scored_at
), valid AS (
  SELECT id, scored_at AS valid_from, lead(scored_at) OVER (PARTITION BY id ORDER BY scored_at) AS valid_to,
    {", ".join(_LAST.format(column) for column in SCORE_COLUMNS)}
  FROM changes
)
SELECT *, score_people * 0.3 + score_consuming * 0.25 + score_fanacial * 0.2 + score_interaction * 0.15 + score_relation * 0.1 AS score_all
FROM valid
"""
