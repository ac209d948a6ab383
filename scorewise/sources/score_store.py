"""Saved domain scores: one columnar folder per domain, ``base/DOMAIN/predict``.

Each folder holds the key and that domain's score column (``score_consuming``,
``score_fanacial``, ...). Folders are written to an attempt folder and
renamed into place, so a ``predict`` folder is always complete, and an
existing folder is never written over.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators.domains import DOMAINS
from scorewise.sources import storage


def predict_path(base: str, domain: str) -> str:
    return f"{base.rstrip('/')}/{domain}/predict"


def model_path(base: str, domain: str) -> str:
    return f"{base.rstrip('/')}/{domain}/model"


def report_path(base: str, domain: str) -> str:
    return f"{base.rstrip('/')}/{domain}/report"


def composite_path(base: str) -> str:
    return f"{base.rstrip('/')}/composite"


def write_committed(df: DataFrame, target: str, partition_by: tuple[str, ...] = (), replace: bool = False) -> None:
    """Write ``df`` as Parquet so that ``target`` appears only when complete.

    An existing folder is refused; with ``replace`` it is moved aside when the new one is ready.
    """
    spark = df.sparkSession
    if not replace:
        storage.refuse_existing(spark, target)
    attempt = storage.attempt_path(target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    if replace:
        storage.set_aside(spark, target)
    storage.commit(spark, attempt, target)


def write_domain_scores(current: DataFrame, base: str, key: str = "id",
                        domains=tuple(DOMAINS)) -> dict[str, str]:
    """Write each domain's current scores to ``base/DOMAIN/predict``.

    Fails before writing anything if any target folder exists. ``current``
    has one row per (key, domain) with a ``score`` column.
    """
    spark = current.sparkSession
    targets = {d: predict_path(base, d) for d in domains}
    storage.refuse_existing(spark, *targets.values())
    cached = current.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for d, path in targets.items():
            part = cached.where(F.col("domain") == d).select(
                key, F.col("score").alias(DOMAINS[d].score_column))
            write_committed(part, path)
    finally:
        cached.unpersist()
    return targets


def read_domain_scores(spark: SparkSession, base: str, key: str = "id",
                       domains=tuple(DOMAINS)) -> DataFrame:
    """All saved domain scores as (key, domain, score); a missing folder fails."""
    parts = [spark.read.parquet(predict_path(base, d)).select(
        key, F.lit(d).alias("domain"), F.col(DOMAINS[d].score_column).alias("score"))
        for d in domains]
    return reduce(DataFrame.unionByName, parts)
