"""The five scoring domains as data.

A domain is a frozen ``DomainSpec``: its derived columns, its ordered feature
list, its fills for training and scoring, the weights of its two models, its
score column and its weight in the composite score. One generic pipeline
runs every domain; the presets below reproduce the established scorecard.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.functions.arith import fill_missing, row_sum, safe_ratio
from scorewise.schema import LABEL, SCORING_KEY, TRAINING_KEY

TRAIN = "train"
SCORE = "score"


@dataclass(frozen=True)
class Derived:
    """A derived column: ``ratio`` of two attributes or ``sum`` of several."""

    kind: str
    terms: tuple[str, ...]

    def column(self) -> Column:
        if self.kind == "ratio":
            numerator, denominator = self.terms
            return safe_ratio(numerator, denominator)
        if self.kind == "sum":
            return row_sum(*self.terms)
        raise ValueError(f"unknown derived kind {self.kind!r}")

    def sql(self) -> str:
        """The same expression as Spark SQL text (for saved pipelines)."""
        if self.kind == "ratio":
            numerator, denominator = self.terms
            return f"try_divide(`{numerator}`, `{denominator}`)"
        if self.kind == "sum":
            return "(" + " + ".join(f"`{t}`" for t in self.terms) + ")"
        raise ValueError(f"unknown derived kind {self.kind!r}")


@dataclass(frozen=True)
class DomainSpec:
    name: str
    features: tuple[str, ...]
    derived: dict[str, Derived] = field(default_factory=dict)
    train_fill: float | None = None
    score_fill: float | None = None
    rf_weight: float = 1.0
    gbt_weight: float = 0.0
    score_column: str = ""
    composite_weight: float = 0.0

    def fill_for(self, mode: str) -> float | None:
        if mode == TRAIN:
            return self.train_fill
        if mode == SCORE:
            return self.score_fill
        raise ValueError(f"mode must be {TRAIN!r} or {SCORE!r}, not {mode!r}")

    def raw_attributes(self) -> tuple[str, ...]:
        """Attributes this domain reads, derived terms included."""
        seen: dict[str, None] = {}
        for f in self.features:
            if f in self.derived:
                for t in self.derived[f].terms:
                    seen[t] = None
            else:
                seen[f] = None
        return tuple(seen)

    def unfilled_columns(self) -> list[Column]:
        """The features as derived, before any fill, in vector order."""
        return [
            (self.derived[f].column() if f in self.derived else F.col(f)).alias(f)
            for f in self.features
        ]

    def feature_columns(self, mode: str) -> list[Column]:
        """The features in vector order, with the mode's fill applied."""
        fill = self.fill_for(mode)
        cols = []
        for f in self.features:
            c = self.derived[f].column() if f in self.derived else F.col(f)
            if fill is not None:
                c = fill_missing(c, fill)
            cols.append(c.alias(f))
        return cols

    def feature_sql(self, mode: str) -> list[str]:
        """The features as Spark SQL expressions, in vector order, filled."""
        fill = self.fill_for(mode)
        out = []
        for f in self.features:
            e = self.derived[f].sql() if f in self.derived else f"`{f}`"
            if fill is not None:
                v = f"CAST({float(fill)!r} AS DOUBLE)"
                e = f"nanvl(coalesce({e}, {v}), {v})"
            out.append(e)
        return out

    def feature_array(self, mode: str) -> Column:
        """All features of the domain as one ``array<double>``, in order."""
        return F.array(*self.feature_columns(mode))


def _price(prefix: str) -> tuple[str, Derived]:
    return (f"{prefix}_order_price",
            Derived("ratio", (f"{prefix}_order_amount", f"{prefix}_order_count")))


# Order prefixes whose average price (amount / count) is a spending feature.
PRICE_PREFIXES = (
    "ord_success", "ord_success_first_class", "ord_success_aboard",
    "ord_success_flt_first_class", "ord_success_flt_aboard", "ord_success_flt",
    "ord_success_htl_first_class", "ord_success_htl_aboard", "ord_success_htl",
    "ord_success_trn",
)

# Payment success ratios: paid orders over payable orders, overall and by card type.
PAYMENT_RATIOS = {
    "bil_pays_ratio": Derived("ratio", ("bil_paysord_count", "bil_payord_count")),
    "bil_pays_credit_ratio": Derived(
        "ratio", ("bil_paysord_credit_count", "bil_payord_credit_count")),
    "bil_pays_debit_ratio": Derived(
        "ratio", ("bil_paysord_debit_count", "bil_payord_debit_count")),
}

# The balance feature adds the wallet balance twice; kept as established.
BALANCE = Derived("sum", ("cap_tmoney_balance", "cap_wallet_balance", "cap_wallet_balance"))

ALL_RATIOS: dict[str, Derived] = dict(_price(p) for p in PRICE_PREFIXES) | PAYMENT_RATIOS

CONSUME = DomainSpec(
    name="consume",
    features=(
        "pro_advanced_date", "pro_htl_star_prefer", "pro_platform_profits",
        "ord_success_max_order_amount", "ord_success_avg_leadtime",
        "ord_cancel_order_count", "ord_success_order_type_count",
        "ord_success_order_acity_count", "ord_success_flt_last_order_days",
        "ord_success_flt_max_order_amount", "ord_success_flt_avg_order_pricerate",
        "ord_success_flt_order_acity_count", "ord_success_htl_last_order_days",
        "ord_success_htl_max_order_amount", "ord_success_htl_order_refund_ratio",
        "ord_success_htl_guarantee_order_count",
        "ord_success_htl_noshow_order_count", "ord_cancel_htl_order_count",
        "ord_success_trn_last_order_days",
    ) + tuple(f"{p}_order_price" for p in PRICE_PREFIXES),
    derived=dict(_price(p) for p in PRICE_PREFIXES),
    train_fill=-1.0,
    score_fill=0.0,
    rf_weight=0.5,
    gbt_weight=0.5,
    score_column="score_consuming",
    composite_weight=0.25,
)

FINANCE = DomainSpec(
    name="finance",
    features=(
        "voi_complrefund_count", "fai_lackbalance", "bil_refundord_count",
        "bil_ordertype_count", "bil_platform_count", "pro_htl_star_prefer",
        "pro_htl_consuming_capacity", "pro_phone_type",
        "ord_success_max_order_amount", "ord_total_order_amount",
        "ord_success_flt_first_class_order_count",
        "ord_success_trn_max_order_amount",
        "ord_success_htl_first_class_order_count",
        "ord_success_htl_max_order_amount", "ord_success_aboard_order_count",
        "cap_balance", "ord_success_htl_aboard_order_price",
        "ord_success_first_class_order_price", "bil_pays_debit_ratio",
        "bil_pays_credit_ratio", "bil_pays_ratio",
    ),
    derived={
        "cap_balance": BALANCE,
        "ord_success_htl_aboard_order_price": _price("ord_success_htl_aboard")[1],
        "ord_success_first_class_order_price": _price("ord_success_first_class")[1],
        **PAYMENT_RATIOS,
    },
    train_fill=0.0,
    score_fill=0.0,
    rf_weight=1.0,
    gbt_weight=0.0,
    score_column="score_fanacial",
    composite_weight=0.2,
)

INTERACTION = DomainSpec(
    name="interaction",
    features=(
        "voi_complaint_count", "voi_complrefund_count", "voi_comment_count",
        "acc_loginday_count", "pro_validpoints", "pro_base_active",
        "pro_platform_profits", "pro_customervalue",
    ),
    score_column="score_interaction",
    composite_weight=0.15,
)

PEOPLE = DomainSpec(
    name="people",
    features=(
        "uid_grade", "uid_dealorders", "uid_emailvalid", "uid_age",
        "uid_mobilevalid", "uid_addressvalid", "uid_isindentify",
        "uid_authenticated_days", "uid_signupdays", "uid_signmonths",
        "uid_lastlogindays", "uid_samemobile", "ord_success_order_cmobile_count",
        "com_mobile_count", "pro_generous_stingy_tag", "pro_base_active",
        "pro_customervalue", "pro_phone_type", "pro_validpoints",
        "pro_htl_consuming_capacity",
    ),
    rf_weight=0.5,
    gbt_weight=0.5,
    score_column="score_people",
    composite_weight=0.3,
)

RELATION = DomainSpec(
    name="relation",
    features=(
        "com_passenger_count", "com_idno_count", "com_mobile_count",
        "ord_success_order_cmobile_count",
    ),
    score_column="score_relation",
    composite_weight=0.1,
)

# Domains in the order their score columns appear side by side.
DOMAINS: dict[str, DomainSpec] = {
    d.name: d for d in (CONSUME, FINANCE, INTERACTION, PEOPLE, RELATION)
}

# Order in which the weighted domain scores are added up for ``score_all``.
COMPOSITE_ORDER = ("people", "consume", "finance", "interaction", "relation")

SCORE_COLUMNS = tuple(d.score_column for d in DOMAINS.values())


def get_domain(name: str) -> DomainSpec:
    """The preset of a domain; an unknown name is an error."""
    try:
        return DOMAINS[name]
    except KeyError:
        raise ValueError(
            f"unknown domain {name!r}; expected one of {sorted(DOMAINS)}") from None


def domain_features(df: DataFrame, spec: DomainSpec, mode: str,
                    key: str | None = None, label: str | None = LABEL) -> DataFrame:
    """One domain's feature table: key, label (training only), then features.

    The label is passed through unchanged and never filled.
    """
    if key is None:
        key = TRAINING_KEY if mode == TRAIN else SCORING_KEY
    head = [F.col(key)]
    if mode == TRAIN and label is not None:
        head.append(F.col(label))
    return df.select(*head, *spec.feature_columns(mode))
