"""Plan checks: per-customer work stays narrow and JVM-side, aggregations
combine map-side, and scans read only the columns they need."""

from __future__ import annotations

from scorewise.operators import scores as sc
from scorewise.plans import customer_tables as ct
from scorewise.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_arrays_are_one_narrow_stage(spark, small):
    plan = _plan(ct.features_all_domains(spark, small))
    assert "Exchange" not in plan and "Python" not in plan


def test_feature_scan_reads_only_needed_columns(spark, small):
    plan = _plan(ct.features_relation(spark, small))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "com_passenger_count" in read_schema and "uid_age" not in read_schema


def test_composite_is_one_keyed_aggregation(spark, small):
    plan = _plan(sc.composite_scores(read_table(spark, small, "domain_scores")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan
