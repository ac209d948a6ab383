"""Column layouts of the customer tables and landed CSV files.

Every customer is one wide row of 122 aggregated attributes. Two layouts
exist: the training layout (attributes, then the label ``uid_flag``) and the
scoring layout (``id``, the same attributes with four of them moved to the
end, then the previous ``score``). Vectors are positional, so these orders
are part of the model contract.
"""

from __future__ import annotations

# The 122 customer attributes in training-file order (uid_grade first,
# voi_comment_count last). Prefixes: uid account, pro profile, ord orders,
# com contacts, fai payment failures, bil billing, cap balances, acc activity,
# voi feedback; within orders flt flight, htl hotel, pkg package, trn train.
TRAINING_ATTRIBUTES: tuple[str, ...] = (
    "uid_grade", "uid_age", "uid_lastlogindays", "uid_dealorders",
    "uid_emailvalid", "uid_mobilevalid", "uid_addressvalid", "uid_isindentify",
    "uid_authenticated_days", "uid_samemobile", "uid_signupdays",
    "uid_signmonths", "uid_haspaypwd", "pro_advanced_date",
    "pro_generous_stingy_tag", "pro_htl_star_prefer",
    "pro_htl_consuming_capacity", "pro_phone_type", "pro_validpoints",
    "pro_base_active", "pro_secretary", "pro_agent", "pro_platform_profits",
    "pro_customervalue", "pro_generousindex_fltn", "pro_lastyearprofits_fltn",
    "pro_pricesensitivity_fltn", "pro_ismarketing",
    "ord_success_last_order_days", "ord_success_max_order_amount",
    "ord_success_order_count", "ord_success_order_quantity",
    "ord_success_order_amount", "ord_success_avg_leadtime",
    "ord_total_order_count", "ord_total_order_quantity",
    "ord_total_order_amount", "ord_cancel_order_count",
    "ord_refund_order_count", "ord_success_first_class_order_count",
    "ord_success_first_class_order_amount", "ord_success_order_type_count",
    "ord_success_self_order_count", "ord_success_self_order_amount",
    "ord_success_aboard_order_count", "ord_success_aboard_order_amount",
    "ord_success_order_acity_count", "ord_success_order_cmobile_count",
    "ord_success_flt_last_order_days", "ord_success_flt_first_class_order_count",
    "ord_success_flt_first_class_order_amount",
    "ord_success_flt_max_order_amount", "ord_success_flt_avg_order_pricerate",
    "ord_success_flt_aboard_order_count", "ord_success_flt_aboard_order_amount",
    "ord_success_flt_order_count", "ord_success_flt_order_amount",
    "ord_success_flt_order_acity_count", "ord_cancel_flt_order_count",
    "ord_refund_flt_order_count", "ord_success_htl_last_order_days",
    "ord_success_htl_first_class_order_count",
    "ord_success_htl_first_class_order_amount",
    "ord_success_htl_max_order_amount", "ord_success_htl_order_refund_ratio",
    "ord_success_htl_aboard_order_count", "ord_success_htl_aboard_order_amount",
    "ord_success_htl_guarantee_order_count",
    "ord_success_htl_noshow_order_count", "ord_success_htl_avg_order_pricerate",
    "ord_success_htl_order_count", "ord_success_htl_order_amount",
    "ord_cancel_htl_order_count", "ord_refund_htl_order_count",
    "ord_success_pkg_last_order_days", "ord_success_pkg_first_class_order_count",
    "ord_success_pkg_first_class_order_amount",
    "ord_success_pkg_max_order_amount", "ord_success_pkg_aboard_order_count",
    "ord_success_pkg_aboard_order_amount", "ord_success_pkg_order_count",
    "ord_success_pkg_order_amount", "ord_cancel_pkg_order_count",
    "ord_refund_pkg_order_count", "ord_success_trn_last_order_days",
    "ord_success_trn_first_class_order_count",
    "ord_success_trn_first_class_order_amount",
    "ord_success_trn_max_order_amount", "ord_success_trn_order_count",
    "ord_success_trn_order_amount", "ord_cancel_trn_order_count",
    "ord_refund_trn_order_count", "com_passenger_count", "com_idno_count",
    "com_mobile_count", "com_has_child", "fai_lackbalance", "fai_risk",
    "fai_putwrong", "fai_invalid", "bil_payord_count", "bil_paysord_count",
    "bil_refundord_count", "bil_payord_credit_count", "bil_payord_debit_count",
    "bil_paysord_credit_count", "bil_paysord_debit_count",
    "bil_ordertype_count", "bil_platform_count", "cap_tmoney_balance",
    "cap_wallet_balance", "cap_refund_balance", "cap_total_balance",
    "cap_withdrow_count", "cap_withdrow_amount", "acc_loginday_count",
    "acc_pwd_count", "acc_paypwd_count", "acc_bindmobile_count",
    "voi_complaint_count", "voi_complrefund_count", "voi_comment_count",
)

# Attributes that the scoring layout moves to the end, in this order.
SCORING_TAIL_ATTRIBUTES: tuple[str, ...] = (
    "uid_samemobile", "uid_haspaypwd", "pro_ismarketing",
    "ord_refund_flt_order_count",
)

# Scoring order: the training order without the four tail attributes, then them.
SCORING_ATTRIBUTES: tuple[str, ...] = tuple(
    a for a in TRAINING_ATTRIBUTES if a not in SCORING_TAIL_ATTRIBUTES
) + SCORING_TAIL_ATTRIBUTES

LABEL = "uid_flag"
TRAINING_KEY = "cust_id"
SCORING_KEY = "id"
PREVIOUS_SCORE = "score"

# Number of comma-separated fields of a landed data line.
TRAINING_FIELD_COUNT = len(TRAINING_ATTRIBUTES) + 1
SCORING_FIELD_COUNT = len(SCORING_ATTRIBUTES) + 2

# Text that marks a header line of a landed file (case-sensitive).
HEADER_TOKEN = "uid_grade"

# Catalog tables of customers and how their columns line up.
CUSTOMER_TABLES = {
    "training_rows": (TRAINING_KEY, TRAINING_ATTRIBUTES, LABEL),
    "scoring_rows": (SCORING_KEY, SCORING_ATTRIBUTES, PREVIOUS_SCORE),
}

assert len(TRAINING_ATTRIBUTES) == 122 == len(set(TRAINING_ATTRIBUTES))
assert sorted(SCORING_ATTRIBUTES) == sorted(TRAINING_ATTRIBUTES)
