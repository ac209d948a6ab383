"""Putting two frames side by side by row position.

A DataFrame has no row order, so positions come from an explicit, unique
ordering column: rows are numbered 1, 2, ... within their group with the
range-bucket running count of ``operators.running`` and then joined on
(group, position). Unequal lengths make the job fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.operators.running import running_totals


def number_rows(df: DataFrame, group_cols: list[str], order_col: str,
                name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each group by ascending ``order_col``
    (which must be unique within a group)."""
    numbered = running_totals(df.withColumn("_one", F.lit(1)), group_cols, order_col, ["_one"])
    return numbered.withColumnRenamed("_one_cum", name).drop("_one")


def concat_by_position(left: DataFrame, right: DataFrame, group_cols: list[str],
                       order_col: str) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` per group.

    Non-key columns of the two sides must not share names. A group whose
    sides have different lengths makes any action over the result fail.
    """
    shared = (set(left.columns) & set(right.columns)) - set(group_cols)
    if shared:
        raise ValueError(f"both sides have columns {sorted(shared)}")
    lpos = number_rows(left, group_cols, order_col[0]).withColumn("_l", F.lit(True))
    rpos = number_rows(right, group_cols, order_col[1]).withColumn("_r", F.lit(True))
    keys = [*group_cols, "position"]
    joined = lpos.join(rpos, keys, "full")
    message = F.concat(F.lit("frames differ in length in group "),
                       F.concat_ws("/", *[F.col(g).cast("string") for g in group_cols]))
    checked = joined.where(
        F.when(F.col("_l").isNull() | F.col("_r").isNull(), F.raise_error(message))
        .otherwise(F.lit(True)))
    return checked.drop("_l", "_r")


def pair_models(pairs: DataFrame, left_model: str = "rf", right_model: str = "gbt") -> DataFrame:
    """Hold-out rows of two models of each (run, domain) paired by ``pair_id`` order."""
    group = ["run_id", "domain"]
    left = pairs.where(F.col("model") == left_model).select(
        *group, F.col("pair_id").alias(f"{left_model}_pair_id"),
        F.col("prediction").alias(f"{left_model}_prediction"))
    right = pairs.where(F.col("model") == right_model).select(
        *group, F.col("pair_id").alias(f"{right_model}_pair_id"),
        F.col("prediction").alias(f"{right_model}_prediction"))
    out = concat_by_position(left, right, group, (f"{left_model}_pair_id", f"{right_model}_pair_id"))
    return out.select(*group, F.col("position").cast("bigint").alias("position"),
                      f"{left_model}_pair_id", f"{left_model}_prediction",
                      f"{right_model}_pair_id", f"{right_model}_prediction")
