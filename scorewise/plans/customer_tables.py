"""Jobs over the customer catalog tables ``training_rows`` and ``scoring_rows``.

Each job takes the session and the folder holding the tables (one Parquet
file per table, ``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.arith import is_missing
from scorewise.operators import evaluation as ev
from scorewise.operators import features as feat
from scorewise.operators import shift
from scorewise.operators.domains import DOMAINS, SCORE, TRAIN
from scorewise.schema import CUSTOMER_TABLES, LABEL, TRAINING_ATTRIBUTES
from scorewise.session import read_table


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def _scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_rows")


def _domain_table(spark: SparkSession, data_dir: str, domain: str, mode: str) -> DataFrame:
    if mode == TRAIN:
        return feat.features(_training(spark, data_dir), domain, TRAIN, key="cust_id")
    return feat.features(_scoring(spark, data_dir), domain, SCORE, key="id")


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen price and payment ratios per labelled customer."""
    return feat.ratio_features(_training(spark, data_dir))


def balance_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance feature per labelled customer."""
    return feat.balance_sum(_training(spark, data_dir))


def ieee_ratio(spark: SparkSession, data_dir: str,
               numerator: str = "ord_success_htl_order_amount",
               denominator: str = "ord_success_htl_order_count") -> DataFrame:
    """IEEE ratio of two attributes with NaN set to one."""
    return feat.ieee_ratio_table(_training(spark, data_dir), numerator, denominator)


def fill_missing_features(spark: SparkSession, data_dir: str, value: float = 0.0) -> DataFrame:
    """All 122 attributes with missing values replaced by ``value``."""
    return feat.fill_missing_attributes(_training(spark, data_dir), value)


def features_consume_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending features of labelled customers (missing set to -1)."""
    return _domain_table(spark, data_dir, "consume", TRAIN)


def features_consume_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending features of customers to score (missing set to 0)."""
    return _domain_table(spark, data_dir, "consume", SCORE)


def features_finance(spark: SparkSession, data_dir: str, mode: str = TRAIN) -> DataFrame:
    """Payment and balance features (missing set to 0 in both modes)."""
    return _domain_table(spark, data_dir, "finance", mode)


def features_interaction(spark: SparkSession, data_dir: str, mode: str = TRAIN) -> DataFrame:
    """Engagement features, unfilled."""
    return _domain_table(spark, data_dir, "interaction", mode)


def features_people(spark: SparkSession, data_dir: str, mode: str = TRAIN) -> DataFrame:
    """Identity and profile features, unfilled."""
    return _domain_table(spark, data_dir, "people", mode)


def features_relation(spark: SparkSession, data_dir: str, mode: str = TRAIN) -> DataFrame:
    """Contact features, unfilled."""
    return _domain_table(spark, data_dir, "relation", mode)


def features_all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features of all five domains from one scan of scoring_rows."""
    return feat.all_domain_feature_arrays(_scoring(spark, data_dir), SCORE, key="id")


def feature_population_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every model feature: customers to score against training customers.

    Features are taken as the models get them, fills included. Above about 0.25 a model sees
    customers unlike those it was trained on.
    """
    names = [(spec.name, place, feature) for spec in DOMAINS.values() for place, feature in enumerate(spec.features, 1)]
    features = {mode: F.concat(*(spec.feature_array(mode) for spec in DOMAINS.values())) for mode in (TRAIN, SCORE)}
    shifts = shift.population_shift(read_table(spark, data_dir, "training_rows"), features[TRAIN],
                                    read_table(spark, data_dir, "scoring_rows"), features[SCORE], len(names))
    return spark.createDataFrame([(*name, psi) for name, psi in zip(names, shifts, strict=True)],
                                 "domain string, position int, feature string, psi double")


def attribute_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each attribute alone tells good customers from bad ones, and how many domains read it.

    The area under ROC is 0.5 without any signal; an attribute that is lower for good customers has
    an area below that. An attribute that no domain reads and whose area is far from 0.5 is worth adding.
    ``missing_good`` and ``missing_bad`` are the classes' shares of missing values, which can tell
    them apart too. All attributes are measured together, on counts per value.
    """
    rows = _training(spark, data_dir).where(~is_missing(LABEL))
    values = F.array(*(F.when(~F.isnan(name), F.col(name)) for name in TRAINING_ATTRIBUTES))
    each = rows.select(F.col(LABEL).alias("label"), F.posexplode(values).alias("place", "prediction")).where("prediction is not null")
    areas = ev.areas(each, ["place"])
    good, bad = rows.agg(F.count_if(F.col(LABEL) > 0.5), F.count_if(F.col(LABEL) <= 0.5)).first()
    names = spark.createDataFrame([(place, name, sum(name in spec.raw_attributes() for spec in DOMAINS.values()))
                                   for place, name in enumerate(TRAINING_ATTRIBUTES)], "place int, attribute string, n_domains int")
    n, n_good = F.coalesce("n", F.lit(0)), F.coalesce("n_positive", F.lit(0))
    return names.join(areas, "place", "left").select(
        "attribute", "n_domains", n.alias("n_values"),
        F.when((n_good > 0) & (n_good < n), F.col("area_under_roc")).alias("area_under_roc"),
        (1 - F.try_divide(n_good, F.lit(good))).alias("missing_good"), (1 - F.try_divide(n - n_good, F.lit(bad))).alias("missing_bad"))


def attribute_profile(spark: SparkSession, data_dir: str, table: str = "training_rows") -> DataFrame:
    """Missing, NaN, range and mean of every attribute of a customer table."""
    if table not in CUSTOMER_TABLES:
        raise ValueError(f"unknown customer table {table!r}")
    return feat.attribute_profile(read_table(spark, data_dir, table), table)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers per label value."""
    return feat.label_balance(_training(spark, data_dir))


def duplicate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers loaded more than once and whether the copies agree."""
    return feat.duplicate_rows(_training(spark, data_dir))


def feature_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and infinite counts per domain feature before filling."""
    return feat.feature_missing_profile(_training(spark, data_dir))


def approx_attribute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, median and 99% of every attribute."""
    return feat.attribute_quantiles(_training(spark, data_dir))


def approx_attribute_quantiles_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, median and 99% of every attribute of the customers to
    score, to compare them with the labelled population before scoring."""
    _key, attributes, _tail = CUSTOMER_TABLES["scoring_rows"]
    return feat.attribute_quantiles(_scoring(spark, data_dir), attributes)


def catalog_table(spark: SparkSession, table: str) -> DataFrame:
    """A whole customer table of the session catalog, looked up by the name
    given, as (cust_id, attrs, tail); an unknown name is an error."""
    if table not in CUSTOMER_TABLES:
        raise ValueError(f"unknown customer table {table!r}")
    return feat.customer_table_arrays(spark.table(table), table)


def read_catalog_table(spark: SparkSession, data_dir: str, table: str = "training_rows") -> DataFrame:
    """Register the customer table of ``data_dir`` in the session catalog
    under its name, then scan it by that name."""
    if table not in CUSTOMER_TABLES:
        raise ValueError(f"unknown customer table {table!r}")
    read_table(spark, data_dir, table).createOrReplaceTempView(table)
    return catalog_table(spark, table)


# Expected results in DuckDB SQL over the same tables (views named as the
# tables), written independently of the Spark code above as a cross-check.

RATIO_FEATURES_SQL = """
SELECT cust_id,
  ord_success_order_amount / nullif(ord_success_order_count, 0) AS ord_success_order_price,
  ord_success_first_class_order_amount / nullif(ord_success_first_class_order_count, 0) AS ord_success_first_class_order_price,
  ord_success_aboard_order_amount / nullif(ord_success_aboard_order_count, 0) AS ord_success_aboard_order_price,
  ord_success_flt_first_class_order_amount / nullif(ord_success_flt_first_class_order_count, 0) AS ord_success_flt_first_class_order_price,
  ord_success_flt_aboard_order_amount / nullif(ord_success_flt_aboard_order_count, 0) AS ord_success_flt_aboard_order_price,
  ord_success_flt_order_amount / nullif(ord_success_flt_order_count, 0) AS ord_success_flt_order_price,
  ord_success_htl_first_class_order_amount / nullif(ord_success_htl_first_class_order_count, 0) AS ord_success_htl_first_class_order_price,
  ord_success_htl_aboard_order_amount / nullif(ord_success_htl_aboard_order_count, 0) AS ord_success_htl_aboard_order_price,
  ord_success_htl_order_amount / nullif(ord_success_htl_order_count, 0) AS ord_success_htl_order_price,
  ord_success_trn_order_amount / nullif(ord_success_trn_order_count, 0) AS ord_success_trn_order_price,
  bil_paysord_count / nullif(bil_payord_count, 0) AS bil_pays_ratio,
  bil_paysord_credit_count / nullif(bil_payord_credit_count, 0) AS bil_pays_credit_ratio,
  bil_paysord_debit_count / nullif(bil_payord_debit_count, 0) AS bil_pays_debit_ratio
FROM training_rows
"""

BALANCE_SUM_SQL = """
SELECT cust_id, cap_tmoney_balance + cap_wallet_balance + cap_wallet_balance AS cap_balance
FROM training_rows
"""

IEEE_RATIO_SQL = """
SELECT cust_id,
  CASE
    WHEN ord_success_htl_order_amount IS NULL OR ord_success_htl_order_count IS NULL THEN NULL
    WHEN isnan(ord_success_htl_order_amount) OR isnan(ord_success_htl_order_count) THEN 1.0
    WHEN ord_success_htl_order_count = 0 AND ord_success_htl_order_amount = 0 THEN 1.0
    WHEN ord_success_htl_order_count = 0 AND ord_success_htl_order_amount > 0 THEN 'Infinity'::DOUBLE
    WHEN ord_success_htl_order_count = 0 THEN '-Infinity'::DOUBLE
    WHEN isnan(ord_success_htl_order_amount / ord_success_htl_order_count) THEN 1.0
    ELSE ord_success_htl_order_amount / ord_success_htl_order_count
  END AS ratio
FROM training_rows
"""

LABEL_BALANCE_SQL = """
SELECT uid_flag, count(*) AS n, uid_flag > 0.5 AS is_positive
FROM training_rows GROUP BY uid_flag
"""

DUPLICATE_TRAINING_ROWS_SQL = """
WITH versions AS (
  SELECT DISTINCT * FROM training_rows
)
SELECT t.cust_id, t.n_rows, v.n_versions, v.n_versions = 1 AS identical
FROM (SELECT cust_id, count(*) AS n_rows FROM training_rows GROUP BY cust_id HAVING count(*) > 1) t
JOIN (SELECT cust_id, count(*) AS n_versions FROM versions GROUP BY cust_id) v USING (cust_id)
"""

FEATURES_RELATION_SQL = """
SELECT cust_id, uid_flag, com_passenger_count, com_idno_count, com_mobile_count,
       ord_success_order_cmobile_count
FROM training_rows
"""

FEATURES_INTERACTION_SQL = """
SELECT cust_id, uid_flag, voi_complaint_count, voi_complrefund_count, voi_comment_count,
       acc_loginday_count, pro_validpoints, pro_base_active, pro_platform_profits,
       pro_customervalue
FROM training_rows
"""

FEATURES_PEOPLE_SQL = """
SELECT cust_id, uid_flag, uid_grade, uid_dealorders, uid_emailvalid, uid_age, uid_mobilevalid,
       uid_addressvalid, uid_isindentify, uid_authenticated_days, uid_signupdays,
       uid_signmonths, uid_lastlogindays, uid_samemobile, ord_success_order_cmobile_count,
       com_mobile_count, pro_generous_stingy_tag, pro_base_active, pro_customervalue,
       pro_phone_type, pro_validpoints, pro_htl_consuming_capacity
FROM training_rows
"""

# Missing (NULL or NaN) becomes the fill value F; used by the filled domains.
_FILLED = "CASE WHEN ({e}) IS NULL OR isnan({e}) THEN {f} ELSE ({e}) END"


def _consume_sql(key: str, label: str | None, table: str, fill: str) -> str:
    raw = ["pro_advanced_date", "pro_htl_star_prefer", "pro_platform_profits",
           "ord_success_max_order_amount", "ord_success_avg_leadtime", "ord_cancel_order_count",
           "ord_success_order_type_count", "ord_success_order_acity_count",
           "ord_success_flt_last_order_days", "ord_success_flt_max_order_amount",
           "ord_success_flt_avg_order_pricerate", "ord_success_flt_order_acity_count",
           "ord_success_htl_last_order_days", "ord_success_htl_max_order_amount",
           "ord_success_htl_order_refund_ratio", "ord_success_htl_guarantee_order_count",
           "ord_success_htl_noshow_order_count", "ord_cancel_htl_order_count",
           "ord_success_trn_last_order_days"]
    prices = ["ord_success", "ord_success_first_class", "ord_success_aboard",
              "ord_success_flt_first_class", "ord_success_flt_aboard", "ord_success_flt",
              "ord_success_htl_first_class", "ord_success_htl_aboard", "ord_success_htl",
              "ord_success_trn"]
    cols = [f"{_FILLED.format(e=c, f=fill)} AS {c}" for c in raw]
    cols += [f"{_FILLED.format(e=f'{p}_order_amount / nullif({p}_order_count, 0)', f=fill)} "
             f"AS {p}_order_price" for p in prices]
    head = f"{key}, {label}, " if label else f"{key}, "
    return f"SELECT {head}{', '.join(cols)} FROM {table}"


FEATURES_CONSUME_TRAIN_SQL = _consume_sql("cust_id", "uid_flag", "training_rows", "-1.0")
FEATURES_CONSUME_SCORE_SQL = _consume_sql("id", None, "scoring_rows", "0.0")

FEATURES_FINANCE_SQL = "SELECT cust_id, uid_flag, " + ", ".join(
    f"{_FILLED.format(e=e, f='0.0')} AS {n}" for n, e in [
        ("voi_complrefund_count", "voi_complrefund_count"),
        ("fai_lackbalance", "fai_lackbalance"),
        ("bil_refundord_count", "bil_refundord_count"),
        ("bil_ordertype_count", "bil_ordertype_count"),
        ("bil_platform_count", "bil_platform_count"),
        ("pro_htl_star_prefer", "pro_htl_star_prefer"),
        ("pro_htl_consuming_capacity", "pro_htl_consuming_capacity"),
        ("pro_phone_type", "pro_phone_type"),
        ("ord_success_max_order_amount", "ord_success_max_order_amount"),
        ("ord_total_order_amount", "ord_total_order_amount"),
        ("ord_success_flt_first_class_order_count", "ord_success_flt_first_class_order_count"),
        ("ord_success_trn_max_order_amount", "ord_success_trn_max_order_amount"),
        ("ord_success_htl_first_class_order_count", "ord_success_htl_first_class_order_count"),
        ("ord_success_htl_max_order_amount", "ord_success_htl_max_order_amount"),
        ("ord_success_aboard_order_count", "ord_success_aboard_order_count"),
        ("cap_balance", "cap_tmoney_balance + cap_wallet_balance + cap_wallet_balance"),
        ("ord_success_htl_aboard_order_price",
         "ord_success_htl_aboard_order_amount / nullif(ord_success_htl_aboard_order_count, 0)"),
        ("ord_success_first_class_order_price",
         "ord_success_first_class_order_amount / nullif(ord_success_first_class_order_count, 0)"),
        ("bil_pays_debit_ratio", "bil_paysord_debit_count / nullif(bil_payord_debit_count, 0)"),
        ("bil_pays_credit_ratio", "bil_paysord_credit_count / nullif(bil_payord_credit_count, 0)"),
        ("bil_pays_ratio", "bil_paysord_count / nullif(bil_payord_count, 0)"),
    ]) + " FROM training_rows"

FILL_MISSING_FEATURES_SQL = """
SELECT cust_id,
  list_transform(vals, lambda x: CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE x END) AS attrs,
  uid_flag
FROM (SELECT cust_id, uid_flag, list_value(*COLUMNS(* EXCLUDE (cust_id, uid_flag))) AS vals
      FROM training_rows)
"""

READ_CATALOG_TABLE_SQL = """
SELECT cust_id, list_value(*COLUMNS(* EXCLUDE (cust_id, uid_flag))) AS attrs, uid_flag AS tail
FROM training_rows
"""

# The area is the share of (good, bad) pairs in which the good customer has the larger value; ties count half.
ATTRIBUTE_SIGNAL_SQL = f"""
WITH known AS (
  SELECT uid_flag > 0.5 AS good, COLUMNS(* EXCLUDE (cust_id, uid_flag)) FROM training_rows WHERE uid_flag IS NOT NULL AND NOT isnan(uid_flag)
), long AS (
  FROM known UNPIVOT INCLUDE NULLS (x FOR attribute IN (COLUMNS(* EXCLUDE (good))))
), steps AS (
  SELECT attribute, CASE WHEN NOT isnan(x) THEN x END AS x, count(*) FILTER (WHERE good) AS g, count(*) FILTER (WHERE NOT good) AS b FROM long GROUP BY ALL
), above AS (
  SELECT *, sum(g) OVER (PARTITION BY attribute, x IS NULL ORDER BY x DESC) AS tp FROM steps
), found AS (
  SELECT attribute, coalesce(sum(g) FILTER (WHERE x IS NOT NULL), 0) AS p, coalesce(sum(b) FILTER (WHERE x IS NOT NULL), 0) AS n,
         sum(b * (tp - g / 2)) FILTER (WHERE x IS NOT NULL) AS pairs, sum(g) AS all_good, sum(b) AS all_bad
  FROM above GROUP BY attribute
), used(domain, attribute) AS (
  VALUES {", ".join(f"('{d}', '{a}')" for d, spec in DOMAINS.items() for a in spec.raw_attributes())}
)
SELECT attribute, CAST((SELECT count(*) FROM used WHERE used.attribute = found.attribute) AS INTEGER) AS n_domains,
       CAST(p + n AS BIGINT) AS n_values, pairs / nullif(p * n, 0) AS area_under_roc,
       1 - p / nullif(all_good, 0) AS missing_good, 1 - n / nullif(all_bad, 0) AS missing_bad
FROM found
"""

ATTRIBUTE_PROFILE_SQL = """
WITH names AS (
  SELECT list(column_name ORDER BY column_index) AS n, list(column_index ORDER BY column_index) AS p
  FROM duckdb_columns()
  WHERE table_name = 'training_rows' AND column_name NOT IN ('cust_id', 'uid_flag')
), long AS (
  SELECT unnest(n) AS attribute, CAST(unnest(p) AS INTEGER) AS position, unnest(vals) AS value
  FROM (SELECT list_value(*COLUMNS(* EXCLUDE (cust_id, uid_flag))) AS vals FROM training_rows) t,
       names
)
SELECT attribute, position, count(*) AS n_rows,
  count(*) FILTER (WHERE value IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(value)) AS n_nan,
  min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
  max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
  avg(value) FILTER (WHERE NOT isnan(value)) AS mean
FROM long GROUP BY attribute, position
"""
