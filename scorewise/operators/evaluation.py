"""Exact binary-classification metrics of hold-out predictions, per model.

Input rows are ``(group..., label, prediction)``; a row is positive when
``label > 0.5``. Thresholds are the distinct prediction values of a group
(NaN ranks above every number, as in Spark's ordering), and at threshold
``t`` the counts ``tp`` / ``fp`` cover rows with ``prediction >= t``.

Plan: one aggregation to (group, threshold) counts, then running totals in
descending threshold order with the range-bucket method of
``operators.running`` (no single-task window), then projections. The area
under a curve needs each point's predecessor, which is the running count
minus the threshold's own count, so no ``lag`` over the group is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.operators.running import running_totals

GROUP = ["run_id", "domain", "model"]


def _rate(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def threshold_counts(pairs: DataFrame, group=GROUP, score: str = "prediction",
                     label: str = "label", positive: Column | None = None) -> DataFrame:
    """Positive and negative rows per (group, distinct score), and the sum of
    squared errors of those rows (so one scan also yields the error)."""
    pos = positive if positive is not None else F.col(label) > 0.5
    err = F.col("label") - F.col("prediction")
    return pairs.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count_if(pos).alias("n_pos"), F.count_if(~pos).alias("n_neg"),
        F.sum(err * err).alias("sq_err"))


def threshold_table(pairs: DataFrame, group=GROUP, score: str = "prediction",
                    label: str = "label", positive: Column | None = None,
                    n_ranges: int | None = None) -> DataFrame:
    """Per (group, threshold): ``tp``, ``fp``, the threshold's own ``n_pos`` /
    ``n_neg``, its rank ``k`` (1 = highest), and the group totals
    ``pos_total``, ``neg_total`` and ``n_thr`` (number of thresholds)."""
    counts = threshold_counts(pairs, group, score, label, positive).withColumn("one", F.lit(1))
    cum = running_totals(counts, list(group), "threshold", ["n_pos", "n_neg", "one", "sq_err"],
                         descending=True, n_ranges=n_ranges, with_totals=True)
    return cum.select(
        *group, "threshold", F.col("n_pos_cum").alias("tp"), F.col("n_neg_cum").alias("fp"),
        "n_pos", "n_neg", F.col("one_cum").alias("k"), F.col("n_pos_total").alias("pos_total"),
        F.col("n_neg_total").alias("neg_total"), F.col("one_total").alias("n_thr"),
        F.col("sq_err_total").alias("sq_err_total"))


def with_rates(t: DataFrame) -> DataFrame:
    """Add precision, recall (tpr) and fpr, and the previous point's values."""
    prev_tp = F.col("tp") - F.col("n_pos")
    prev_fp = F.col("fp") - F.col("n_neg")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return t.select(
        "*",
        precision.alias("precision"),
        _rate(F.col("tp"), F.col("pos_total")).alias("recall"),
        _rate(F.col("fp"), F.col("neg_total")).alias("fpr"),
        _rate(prev_tp, F.col("pos_total")).alias("prev_recall"),
        _rate(prev_fp, F.col("neg_total")).alias("prev_fpr"),
        F.when(prev_tp + prev_fp == 0, precision)
        .otherwise(prev_tp / (prev_tp + prev_fp)).alias("prev_precision"),
    )


def f_measure(precision: Column, recall: Column, beta: float) -> Column:
    """(1 + b^2) p r / (b^2 p + r), 0 when the denominator is 0."""
    b2 = float(beta) ** 2
    den = F.lit(b2) * precision + recall
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(1 + b2) * precision * recall / den)


def thresholds(pairs: DataFrame, group=GROUP) -> DataFrame:
    return threshold_table(pairs, group).select(*group, "threshold", "tp", "fp")


def precision_by_threshold(pairs: DataFrame, group=GROUP) -> DataFrame:
    return with_rates(threshold_table(pairs, group)).select(*group, "threshold", "precision")


def recall_by_threshold(pairs: DataFrame, group=GROUP) -> DataFrame:
    return with_rates(threshold_table(pairs, group)).select(*group, "threshold", "recall")


def f_measure_by_threshold(pairs: DataFrame, group=GROUP) -> DataFrame:
    r = with_rates(threshold_table(pairs, group))
    return r.select(*group, "threshold",
                    f_measure(F.col("precision"), F.col("recall"), 1.0).alias("f1"),
                    f_measure(F.col("precision"), F.col("recall"), 0.5).alias("f05"))


def pr_curve(pairs: DataFrame, group=GROUP) -> DataFrame:
    """Point 0 is (0, precision at the highest threshold); point k is the
    k-th highest threshold's (recall, precision)."""
    r = with_rates(threshold_table(pairs, group))
    points = r.select(*group, F.col("k").cast("bigint").alias("point"), "recall", "precision")
    start = r.where(F.col("k") == 1).select(*group, F.lit(0).cast("bigint").alias("point"),
                                           F.lit(0.0).alias("recall"), "precision")
    return start.unionByName(points)


def roc_curve(pairs: DataFrame, group=GROUP) -> DataFrame:
    """(0, 0), one (fpr, tpr) point per threshold in descending order, then (1, 1)."""
    r = with_rates(threshold_table(pairs, group))
    points = r.select(*group, F.col("k").cast("bigint").alias("point"), "fpr",
                      F.col("recall").alias("tpr"))
    first = r.where(F.col("k") == 1).select(*group, F.lit(0).cast("bigint").alias("point"),
                                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    last = r.where(F.col("k") == F.col("n_thr")).select(
        *group, (F.col("n_thr") + 1).cast("bigint").alias("point"),
        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return first.unionByName(points).unionByName(last)


def _areas(r: DataFrame, group) -> DataFrame:
    """Trapezoid areas under ROC and PR from rows carrying each point and its predecessor."""
    roc_seg = (F.col("fpr") - F.col("prev_fpr")) * (F.col("recall") + F.col("prev_recall")) / 2
    pr_seg = (F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2
    # The ROC curve ends with (1, 1) after the lowest threshold's point.
    last_fpr = F.when(F.col("neg_total") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    last_tpr = F.when(F.col("pos_total") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    closing = F.when(F.col("k") == F.col("n_thr"), (F.lit(1.0) - last_fpr) * (last_tpr + 1) / 2) \
        .otherwise(F.lit(0.0))
    n = F.max(F.col("pos_total") + F.col("neg_total"))
    return r.groupBy(*group).agg(
        F.sum(roc_seg + closing).alias("area_under_roc"),
        F.sum(pr_seg).alias("area_under_pr"),
        # The largest distance between the classes' shares at or above a threshold.
        F.when((F.max("pos_total") > 0) & (F.max("neg_total") > 0), F.max(F.col("recall") - F.col("fpr"))).alias("ks"),
        n.alias("n"), F.max("pos_total").alias("n_positive"),
        (F.max("sq_err_total") / n).alias("mse"))


def areas(pairs: DataFrame, group=GROUP, score: str = "prediction", label: str = "label",
          positive: Column | None = None) -> DataFrame:
    """Exact areas under the ROC and PR curves per group (with the group's
    size, positives and mean squared error from the same pass)."""
    return _areas(with_rates(threshold_table(pairs, group, score, label, positive)), group)


def mse(pairs: DataFrame, group=GROUP) -> DataFrame:
    err = F.col("label") - F.col("prediction")
    return pairs.groupBy(*group).agg(F.avg(err * err).alias("mse"))


def holdout_report(pairs: DataFrame, group=GROUP) -> DataFrame:
    """Size, positives, mean squared error and both exact areas per group,
    all from one scan of the pairs."""
    return areas(pairs, group).select(
        *group, "n", "n_positive", "mse", "area_under_roc", "area_under_pr")


def quality_trend(pairs: DataFrame) -> DataFrame:
    """Each training run's hold-out quality per domain and model beside the
    previous run's (runs in run_id order), to spot a model getting worse.

    The report is one row per (run, domain, model), so the window that lines
    runs up is over a small table.
    """
    rep = holdout_report(pairs)
    w = Window.partitionBy("domain", "model").orderBy("run_id")
    out = rep.select("*", *[F.lag(c).over(w).alias(f"prev_{c}")
                            for c in ("run_id", "mse", "area_under_roc", "area_under_pr")])
    return out.select("*", *[(F.col(c) - F.col(f"prev_{c}")).alias(f"{c}_change")
                             for c in ("mse", "area_under_roc", "area_under_pr")])


def swapped_report(pairs: DataFrame, group=GROUP) -> DataFrame:
    """The report with label and prediction in each other's place: the label
    acts as the score and a row is positive when ``prediction > 0.5``."""
    positive = F.col("prediction") > 0.5
    r = with_rates(threshold_table(pairs, group, score="label", positive=positive))
    per_threshold = r.select(*group, "threshold", "precision", "recall")
    return per_threshold.join(_areas(r, group).select(*group, "area_under_roc", "area_under_pr"),
                              list(group))


#: Parts of every join key where many predictions meet a group's cuts, so that few groups are spread.
SALTS = 16
#: Cuts compared at a time.
BLOCK = 32


def _with_bins(counts: DataFrame, cuts: DataFrame, group) -> DataFrame:
    """Add ``bin`` to (group, threshold) rows: how many of the group's sorted ``_cuts`` lie below."""
    threshold = F.col("threshold")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    # Every block's greatest cut tells which block to look through.
    ends = F.filter("_cuts", lambda cut, place: (place + 1) % BLOCK == 0)
    block = F.size(F.filter("_ends", lambda cut: cut < threshold)) * BLOCK
    inside = F.size(F.filter(F.slice("_cuts", F.col("_block") + 1, BLOCK), lambda cut: cut < threshold))
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("threshold"), F.lit(SALTS)).cast("int"))
    joined = salted.join(cuts.select(*group, "_cuts", ends.alias("_ends"), salts), [*group, "_salt"])
    return joined.withColumn("_block", block).withColumn("bin", F.col("_block") + inside).drop("_cuts", "_ends", "_salt", "_block")


def binned_area_under_roc(pairs: DataFrame, group=GROUP, max_bins: int = 1000, accuracy: int = 10000) -> DataFrame:
    """Area under ROC from at most ``max_bins`` groups of consecutive thresholds.

    Cheaper than the exact curve, which sorts all distinct predictions. The bins are cut by
    rank, at quantiles of the positive and of the negative predictions, so each holds a small
    share of either class however the values are spread. The quantiles come from sketches
    that tasks merge. The greatest prediction of either class is a cut too, so classes
    that don't overlap are told apart exactly. Within a bin the curve is a straight line.
    """
    p, pos = F.col("prediction"), F.col("label") > 0.5
    steps = max_bins // 2 - 2
    shares = F.array(*[F.lit(i / steps) for i in range(1, steps)])
    sides = [F.when(pos, p), F.when(~pos, p)]
    parts = [F.coalesce(F.percentile_approx(side, shares, accuracy), F.array().cast("array<double>")) for side in sides]
    cuts = pairs.groupBy(*group).agg(F.sort_array(F.array_distinct(F.array_compact(
        F.concat(*parts, F.array(*map(F.max, sides)))))).alias("_cuts"))
    bins = _with_bins(threshold_counts(pairs, group), cuts, group).groupBy(*group, "bin").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
    above = Window.partitionBy(*group).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("tp", F.coalesce(F.sum("n_pos").over(above), F.lit(0)))
    positives, negatives = F.sum("n_pos"), F.sum("n_neg")
    area = F.sum(F.col("n_neg") * (F.col("tp") + F.col("n_pos") / 2)) / F.nullif(positives.cast("double") * negatives, F.lit(0.0))
    return bins.groupBy(*group).agg(F.when(positives == 0, 0.0).when(negatives == 0, 1.0).otherwise(area).alias("area_under_roc"))


def calibration(pairs: DataFrame, group=GROUP, n_bins: int = 10,
                accuracy: int = 10000) -> DataFrame:
    """Mean prediction against the observed positive rate per prediction bin.

    Bins are approximate quantiles of each group's predictions, from one sketch aggregation,
    so every bin holds about ``1 / n_bins`` of the rows; ties stay in one bin, and NaN has a
    bin of its own. Rows are counted per distinct prediction before they meet the cuts.
    """
    shares = F.array(*[F.lit(i / n_bins) for i in range(1, n_bins)])
    p = F.col("prediction")
    cuts = pairs.groupBy(*group).agg(F.coalesce(F.percentile_approx(F.when(~F.isnan(p), p), shares, accuracy),
                                                F.array().cast("array<double>")).alias("_cuts"))
    binned = _with_bins(threshold_counts(pairs, group), cuts, group)
    n, value = F.col("n_pos") + F.col("n_neg"), F.col("threshold")
    bin_ = F.when(F.isnan(value), F.lit(n_bins)).otherwise(F.col("bin") + 1)
    return (binned.withColumn("bin", bin_.cast("int")).groupBy(*group, "bin").agg(
        F.sum(n).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"),
        (F.sum(value * n) / F.sum(n)).alias("mean_prediction"), (F.sum("n_pos") / F.sum(n)).alias("positive_rate")))


def scaled_scores(pairs: DataFrame) -> DataFrame:
    """Every prediction on the score scale: prediction x 500 + 350."""
    return pairs.select("pair_id", (F.col("prediction") * 500 + 350).alias("score"))


def blended_scores(pairs: DataFrame, w_rf: float = 0.5, w_gbt: float = 0.5) -> DataFrame:
    """Per (run, domain, customer) with both models: mean prediction per model,
    scaled to the score scale, and the weighted blend."""
    agg = pairs.groupBy("run_id", "domain", "cust_id").agg(
        F.avg(F.when(F.col("model") == "rf", F.col("prediction"))).alias("rf"),
        F.avg(F.when(F.col("model") == "gbt", F.col("prediction"))).alias("gbt"),
        F.count_if(F.col("model") == "rf").alias("n_rf"),
        F.count_if(F.col("model") == "gbt").alias("n_gbt"))
    rf = F.col("rf") * 500 + 350
    gbt = F.col("gbt") * 500 + 350
    return agg.where((F.col("n_rf") > 0) & (F.col("n_gbt") > 0)).select(
        "run_id", "domain", "cust_id", rf.alias("rf_score"), gbt.alias("gbt_score"),
        (F.lit(w_rf) * rf + F.lit(w_gbt) * gbt).alias("blended"))
