"""Domain score tables: current scores, side-by-side merge, composite score.

Saved scores arrive as rows ``(id, domain, score, run_id, scored_at)``, one
per customer, domain and run, with re-scored customers, retried writes and
late rows. The current score of a customer and domain is its row with the
latest ``scored_at`` (ties: larger ``run_id``, then larger ``score``). Taking
the maximum of the struct ``(scored_at, run_id, score)`` picks exactly that
row; ``max`` is associative and commutative, so it merges partial results in
any order, runs as a partial (map-side) aggregation and is unaffected by
input order, repeats or a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.functions.arith import is_infinite
from scorewise.operators.domains import COMPOSITE_ORDER, DOMAINS

DOMAIN_NAMES = tuple(DOMAINS)
SCORE_LOW, SCORE_HIGH = 350.0, 850.0


def _recency() -> Column:
    return F.struct("scored_at", "run_id", "score")


def known_domains(scores: DataFrame) -> DataFrame:
    """Rows of the five domains only (names matched exactly)."""
    return scores.where(F.col("domain").isin(*DOMAIN_NAMES))


def current_scores(scores: DataFrame) -> DataFrame:
    """One current row per (id, domain): id, domain, score, run_id, scored_at."""
    best = known_domains(scores).groupBy("id", "domain").agg(F.max(_recency()).alias("c"))
    return best.select("id", "domain", F.col("c.score").alias("score"),
                       F.col("c.run_id").alias("run_id"), F.col("c.scored_at").alias("scored_at"))


def weighted_total(cols: dict[str, Column]) -> Column:
    """``score_all``: the weighted domain scores added in the fixed order
    (people, consume, finance, interaction, relation); NULL if any is NULL."""
    terms = [cols[d] * F.lit(DOMAINS[d].composite_weight) for d in COMPOSITE_ORDER]
    return reduce(lambda a, b: a + b, terms)


def side_by_side(scores: DataFrame, with_recency: bool = True) -> DataFrame:
    """The current score of every domain as its own column, one row per id.

    One aggregation keyed by id: for each domain the maximum recency struct
    of that domain's rows. Without ``with_recency`` the input already holds
    one row per (id, domain) with ``id``, ``domain`` and ``score``.
    """
    value = _recency() if with_recency else F.struct("score")
    aggs = [F.max(F.when(F.col("domain") == d, value)).alias(d) for d in DOMAIN_NAMES]
    wide = known_domains(scores).groupBy("id").agg(*aggs)
    return wide.select("id", *[F.col(f"{d}.score").alias(DOMAINS[d].score_column)
                               for d in DOMAIN_NAMES])


def with_composite(wide: DataFrame) -> DataFrame:
    """Add ``score_all`` to a frame holding the five score columns."""
    cols = {d: F.col(DOMAINS[d].score_column) for d in DOMAIN_NAMES}
    return wide.withColumn("score_all", weighted_total(cols))


def composite_scores(scores: DataFrame) -> DataFrame:
    """Five current domain scores per id and their weighted composite."""
    return with_composite(side_by_side(scores))


def merged_domain_scores(scores: DataFrame) -> DataFrame:
    """Five current domain scores per id and how many of them exist."""
    wide = side_by_side(scores)
    present = [F.col(DOMAINS[d].score_column).isNotNull().cast("int") for d in DOMAIN_NAMES]
    return wide.withColumn("n_domains", reduce(lambda a, b: a + b, present))


def missing_domains(scores: DataFrame) -> DataFrame:
    """(id, domain) pairs where the id has rows in some domain but not this one."""
    flags = known_domains(scores).groupBy("id").agg(
        *[F.max(F.col("domain") == d).alias(d) for d in DOMAIN_NAMES])
    missing = F.array(*[F.when(~F.col(d), F.lit(d)) for d in DOMAIN_NAMES])
    return flags.select("id", F.explode(F.array_compact(missing)).alias("domain"))


def out_of_range(current: DataFrame, low: float = SCORE_LOW, high: float = SCORE_HIGH) -> DataFrame:
    """Current scores below ``low``, above ``high`` or NaN."""
    s = F.col("score")
    return current.where(F.isnan(s) | (s < low) | (s > high)).select("id", "domain", "score", "run_id")


def band_distribution(current: DataFrame, width: float = 50.0) -> DataFrame:
    """Current scores per domain in bands ``[k * width, (k + 1) * width)``."""
    s = F.col("score")
    band = F.when(is_infinite(s), s).otherwise(F.floor(s / F.lit(width)).cast("double") * F.lit(width))
    return (current.where(~F.isnan(s)).withColumn("band_start", band)
            .groupBy("domain", "band_start").agg(F.count(F.lit(1)).alias("n")))


def clamp(current: DataFrame, low: float = SCORE_LOW, high: float = SCORE_HIGH) -> DataFrame:
    """Scores limited to ``[low, high]`` with a flag on changed ones; NaN stays."""
    s = F.col("score")
    outside = ~F.isnan(s) & ((s < low) | (s > high))
    clamped = F.when(F.isnan(s), s).when(s < low, F.lit(low)).when(s > high, F.lit(high)).otherwise(s)
    return current.select("id", "domain", clamped.alias("score"), outside.alias("clamped"))


def preview(composite: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest id, in id order (a top-n, not a scan)."""
    return composite.orderBy("id").limit(n)


def compare_with_previous(composite: DataFrame, scoring_rows: DataFrame) -> DataFrame:
    """New composite score beside the previous score of the scoring table."""
    previous = (scoring_rows.where(F.col("score").isNotNull())
                .groupBy("id").agg(F.max("score").alias("previous")))
    new = composite.where(F.col("score_all").isNotNull()).select("id", "score_all")
    return new.join(previous, "id").select(
        "id", "previous", "score_all", (F.col("score_all") - F.col("previous")).alias("delta"))


def score_quantiles(current: DataFrame, quantiles=(0.05, 0.25, 0.5, 0.75, 0.95),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate score quantiles per domain (NaN left out), from sketches."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = (current.where(~F.isnan("score")).groupBy("domain")
           .agg(F.percentile_approx("score", qs, accuracy).alias("values")))
    return agg.select("domain", F.posexplode("values").alias("i", "value")).select(
        "domain", qs[F.col("i")].alias("q"), "value")


def run_drift(scores: DataFrame, quantiles=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per domain and score run: size, mean and approximate quantiles of the
    run's scores (NaN left out), beside the same figures of the domain's
    previous run (runs ordered by their first ``scored_at``).

    One aggregation per (domain, run) with mergeable sketches; the window
    that lines a run up with the previous one runs over that small table.
    """
    s = F.col("score")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    ok = F.when(~F.isnan(s), s)
    stats = known_domains(scores).groupBy("domain", "run_id").agg(
        F.min("scored_at").alias("first_scored_at"),
        F.count(ok).alias("n"), F.avg(ok).alias("mean"),
        F.percentile_approx(ok, qs, accuracy).alias("q"))
    w = Window.partitionBy("domain").orderBy("first_scored_at", "run_id")
    names = [f"p{round(q * 100):02d}" for q in quantiles]
    cols = [F.col("q")[i].alias(n) for i, n in enumerate(names)]
    flat = stats.select("domain", "run_id", "first_scored_at", "n", "mean", *cols)
    prev = [F.lag(c).over(w).alias(f"prev_{c}") for c in ["run_id", "n", "mean", *names]]
    out = flat.select("*", *prev)
    return out.select("*", (F.col("mean") - F.col("prev_mean")).alias("mean_shift"),
                      *[(F.col(n) - F.col(f"prev_{n}")).alias(f"{n}_shift") for n in names])


def distinct_customers(scores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per (run_id, domain) with HyperLogLog++."""
    return scores.groupBy("run_id", "domain").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("customers"))
