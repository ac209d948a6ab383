"""Feature derivation and input profiling over the wide customer tables.

Everything here is a projection or an aggregation with partial (map-side)
combining, so the work is spread over the input's partitions; no operator
moves a customer-sized table into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.functions.arith import (
    fill_missing, ieee_ratio, is_infinite, is_missing, safe_ratio,
)
from scorewise.operators.domains import (
    ALL_RATIOS, BALANCE, DOMAINS, SCORE, TRAIN, DomainSpec, domain_features,
)
from scorewise.schema import CUSTOMER_TABLES, LABEL, TRAINING_ATTRIBUTES, TRAINING_KEY


def ratio_features(df: DataFrame, key: str = TRAINING_KEY) -> DataFrame:
    """The thirteen average-price and payment-success ratios per customer.

    NULL where the denominator is zero or either side is NULL.
    """
    return df.select(F.col(key), *[d.column().alias(name) for name, d in ALL_RATIOS.items()])


def balance_sum(df: DataFrame, key: str = TRAINING_KEY) -> DataFrame:
    """The balance feature: tmoney + wallet + wallet (wallet counted twice)."""
    return df.select(F.col(key), BALANCE.column().alias("cap_balance"))


def ieee_ratio_table(df: DataFrame, numerator: str = "ord_success_htl_order_amount",
                     denominator: str = "ord_success_htl_order_count",
                     key: str = TRAINING_KEY) -> DataFrame:
    """``numerator / denominator`` by IEEE rules, NaN results set to 1."""
    return df.select(F.col(key), ieee_ratio(numerator, denominator).alias("ratio"))


def fill_missing_attributes(df: DataFrame, value: float = 0.0,
                            attributes=TRAINING_ATTRIBUTES, key: str = TRAINING_KEY,
                            label: str = LABEL) -> DataFrame:
    """All attributes as one array with NULL and NaN replaced by ``value``.

    The key and the label pass through untouched.
    """
    return df.select(
        F.col(key),
        F.array(*[fill_missing(a, value) for a in attributes]).alias("attrs"),
        F.col(label),
    )


def features(df: DataFrame, domain: str | DomainSpec, mode: str = TRAIN,
             key: str | None = None) -> DataFrame:
    """One domain's feature table in training or scoring mode."""
    spec = DOMAINS[domain] if isinstance(domain, str) else domain
    return domain_features(df, spec, mode, key=key)


def all_domain_feature_arrays(df: DataFrame, mode: str = SCORE, key: str = "id") -> DataFrame:
    """Every domain's features as one array per domain, from one scan.

    Each domain evaluates its own derived expressions, so two domains that
    derive a column of the same name each keep their own fill.
    """
    return df.select(F.col(key), *[spec.feature_array(mode).alias(name)
                                   for name, spec in DOMAINS.items()])


def _profile_aggregates(value: Column) -> list[Column]:
    ok = F.when(~is_missing(value), value)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(F.coalesce(F.isnan(value), F.lit(False))).alias("n_nan"),
        F.min(ok).alias("min_value"),
        F.max(ok).alias("max_value"),
        F.avg(ok).alias("mean"),
    ]


def attribute_profile(df: DataFrame, table: str = "training_rows") -> DataFrame:
    """Missing, NaN, range and mean of every attribute of a customer table.

    The table is unpivoted to (attribute, value) and aggregated with partial
    aggregation, so each task ships one small row per attribute.
    """
    key, attributes, _tail = CUSTOMER_TABLES[table]
    positions = {c: i + 1 for i, c in enumerate(df.columns)}
    long = df.select(*attributes).unpivot([], list(attributes), "attribute", "value")
    prof = long.groupBy("attribute").agg(*_profile_aggregates(F.col("value")))
    pos = F.create_map(*[x for a in attributes for x in (F.lit(a), F.lit(positions[a]))])
    return prof.select(
        "attribute", pos[F.col("attribute")].cast("int").alias("position"),
        "n_rows", "n_null", "n_nan", "min_value", "max_value", "mean")


def label_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value (NULL is a value of its own)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).select(
        F.col(label), F.col("n"), (F.col(label) > 0.5).alias("is_positive"))


def duplicate_rows(df: DataFrame, key: str = TRAINING_KEY) -> DataFrame:
    """Keys loaded more than once, and how many distinct versions they have.

    Rows compare on all columns, NULL equal to NULL and NaN equal to NaN (as
    Spark's grouping does). First count rows per key (a narrow shuffle of the
    key only); only keys seen twice go through the wide distinct.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    repeated = df.join(counts.select(key), key, "left_semi")
    versions = (repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy(key).agg(F.count(F.lit(1)).alias("n_versions")))
    return counts.join(versions, key).select(
        F.col(key), "n_rows", "n_versions", (F.col("n_versions") == 1).alias("identical"))


def feature_missing_profile(df: DataFrame) -> DataFrame:
    """NULL, NaN and infinite counts of every domain feature before filling."""
    cols, meta = [], {}
    for dname, spec in DOMAINS.items():
        for pos, c in enumerate(spec.unfilled_columns(), start=1):
            name = f"{dname}#{pos}"
            meta[name] = (dname, pos, spec.features[pos - 1])
            cols.append(c.alias(name))
    long = df.select(*cols).unpivot([], list(meta), "slot", "value")
    agg = long.groupBy("slot").agg(
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.coalesce(F.isnan("value"), F.lit(False))).alias("n_nan"),
        F.count_if(is_infinite("value")).alias("n_infinite"),
    )
    lookup = F.create_map(*[x for s, (d, p, f) in meta.items()
                            for x in (F.lit(s), F.struct(F.lit(d).alias("domain"),
                                                         F.lit(p).alias("position"),
                                                         F.lit(f).alias("feature")))])
    m = lookup[F.col("slot")]
    return agg.select(m["domain"].alias("domain"), m["position"].cast("int").alias("position"),
                      m["feature"].alias("feature"), "n_null", "n_nan", "n_infinite")


def attribute_quantiles(df: DataFrame, attributes=TRAINING_ATTRIBUTES,
                        quantiles=(0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every attribute (NULL and NaN left out).

    One pass of mergeable quantile sketches (``percentile_approx``) per
    attribute; the rank error is about ``1 / accuracy``.
    """
    long = df.select(*attributes).unpivot([], list(attributes), "attribute", "value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = long.groupBy("attribute").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"))
    return agg.select("attribute", F.posexplode("values").alias("i", "value")).select(
        "attribute", qs[F.col("i")].alias("q"), "value")


def customer_table_arrays(df: DataFrame, table: str) -> DataFrame:
    """A customer table as (key, 122 attributes as one array, last column)."""
    key, attributes, tail = CUSTOMER_TABLES[table]
    return df.select(F.col(key).alias("cust_id"),
                     F.array(*[F.col(a) for a in attributes]).alias("attrs"),
                     F.col(tail).alias("tail"))


__all__ = [
    "ratio_features", "balance_sum", "ieee_ratio_table", "fill_missing_attributes",
    "features", "all_domain_feature_arrays", "attribute_profile", "label_balance",
    "duplicate_rows", "feature_missing_profile", "attribute_quantiles",
    "customer_table_arrays", "safe_ratio",
]
