"""Landed-line validation, profiles and vectors against independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck
from scorewise.plans import customer_tables as ct
from scorewise.plans import model_jobs as mj
from scorewise.sources import landing

SQL_CASES = {
    (ct, "fill_missing_features"): ct.FILL_MISSING_FEATURES_SQL,
    (ct, "read_catalog_table"): ct.READ_CATALOG_TABLE_SQL,
    (ct, "attribute_profile"): ct.ATTRIBUTE_PROFILE_SQL,
    (mj, "holdout_split"): mj.HOLDOUT_SPLIT_SQL,
    (mj, "assemble_labeled_vectors"): mj.ASSEMBLE_LABELED_VECTORS_SQL,
    (mj, "assemble_vectors"): mj.ASSEMBLE_VECTORS_SQL,
    (mj, "scaler_fit"): mj.SCALER_FIT_SQL,
    (mj, "scaler_apply"): mj.SCALER_APPLY_SQL,
}



@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(SQL_CASES, key=lambda k: k[1]), ids=lambda k: k[1])
def test_matches_sql(spark, case, scale):
    module, name = case
    folder = data_dir(scale)
    assert_same_rows(getattr(module, name)(spark, folder), duck(folder, SQL_CASES[case]),
                     rel=1e-9, abs_=1e-9)


LINES = "line_id long, source_file string, line_no long, landed_at timestamp, line string"


def _lines(spark, texts):
    import datetime as dt
    return spark.createDataFrame(
        [(i, "f.csv", i, dt.datetime(2026, 1, 1), t) for i, t in enumerate(texts)], LINES)


def _row(values):
    return ",".join(values)


def test_two_field_rules(spark):
    # Made-up lines of the training layout: headers, padding, damage.
    good = ["1"] * 123
    texts = [
        "uid_grade,uid_age",                       # header, dropped
        "﻿uid_grade,uid_age",                 # header after a byte-order mark
        _row(good),                                # ok
        _row([" 2 \r"] + good[1:]),               # spaces and carriage return trimmed
        _row(["1e3", "-Infinity", "NaN", "+.5", "7."] + good[5:]),
        "UID_GRADE," + _row(good[1:]),             # upper-case header is data: bad
        _row(good[:-1]),                           # too few fields
        "",                                        # empty line: one field
        _row(good[:4] + [""] + good[5:]),          # empty field
        _row(good[:9] + ['"1'] + good[10:]),      # quote
        _row(["﻿1"] + good[1:]),              # byte-order mark is not trimmed
    ]
    verdict = {r.line_id: (r.status, r.reason, r.bad_field)
               for r in landing.classify_lines(_lines(spark, texts), landing.TRAINING).collect()}
    assert 0 not in verdict and 1 not in verdict
    assert verdict[2] == verdict[3] == verdict[4] == ("ok", None, None)
    assert verdict[5] == ("bad", "bad_value", 1)
    assert verdict[6] == verdict[7] == ("bad", "field_count", None)
    assert verdict[8] == ("bad", "bad_value", 5)
    assert verdict[9] == ("bad", "bad_value", 10)
    assert verdict[10] == ("bad", "bad_value", 1)
    typed = {r.line_id: r for r in landing.read_lines(_lines(spark, texts), landing.TRAINING,
                                                      strict=False).collect()}
    assert typed[3].attrs[0] == 2.0
    assert typed[4].attrs[:4] == [1000.0, float("-inf")] + typed[4].attrs[2:4]
    assert typed[4].attrs[3] == 0.5 and typed[4].attrs[4] == 7.0


def test_strict_read_fails_on_bad_line(spark):
    good = _row(["1"] * 124)
    ok = landing.read_lines(_lines(spark, ["uid_grade", good, good]), landing.SCORING)
    assert ok.count() == 2
    bad = landing.read_lines(_lines(spark, [good, good[:-2]]), landing.SCORING)
    with pytest.raises(Exception, match="bad landed line"):
        bad.count()
    with pytest.raises(Exception, match="bad landed line"):
        bad.select("line_id").collect()


def test_scoring_id_kept_as_text(spark):
    big = "1152921505606846977"
    line = _row([big] + ["0"] * 123)
    row = landing.read_lines(_lines(spark, [line]), landing.SCORING).first()
    assert row.id == big and len(row.attrs) == 122


def test_assembly_fails_on_missing_feature(spark, small):
    with pytest.raises(Exception):
        mj.assemble_labeled_vectors(spark, small, "people").collect()
    assert mj.assemble_labeled_vectors(spark, small, "relation").where(
        F.size("features") != 4).count() == 0


def test_rows_with_a_nan_label_stay_until_fitting_fails_on_them(spark, small):
    from scorewise.operators import models as md
    from scorewise.operators.domains import get_domain
    rows = spark.read.parquet(f"{small}/training_rows.parquet").where("uid_flag is not null")
    nan = rows.withColumn("uid_flag", F.when(F.col("uid_flag") == 0, F.lit(float("nan"))).otherwise(1.0))
    assert md.labeled_vectors(nan, get_domain("finance"), "cust_id", "uid_flag").count() == rows.count()
    with pytest.raises(Exception, match="label is NaN"):
        md.fit_domain(nan, "finance", "cust_id", "uid_flag")


def test_good_lines_are_trimmed_without_a_function_per_field(spark):
    fields = ["7", " 1.5", "2\u00a0", "\t-3e2 ", *["4"] * 118, "NaN ", "\u20030.5"]
    lines = spark.createDataFrame([(1, "a.csv", 1, ",".join(fields)), (2, "a.csv", 2, ",".join(["8"] * 124))],
                                  "line_id bigint, source_file string, line_no bigint, line string")
    typed = landing.read_lines(lines, landing.SCORING, strict=False)
    first, second = typed.orderBy("line_id").collect()
    assert (first.id, first.attrs[:4], first.score, second.attrs) == ("7", [1.5, 2.0, -300.0, 4.0], 0.5, [8.0] * 122)
    assert first.attrs[121] != first.attrs[121]
    assert "transform(" not in typed._jdf.queryExecution().optimizedPlan().toString()


def test_short_pattern_finds_plain_lines_and_no_bad_ones(spark):
    plain = ["1", "-2.50", "+3.", "4e5", "6.7E-8", "NaN", "-Infinity"]
    other = [" 1", ".5", "1\t"]  # good too, but left to the full pattern
    bad = ["", "1 2", "1e", "--1", "nan", "1.2.3", "x", "1\n2", "1,1"]
    texts = [",".join(["0"] * at + [field] + ["0"] * (122 - at)) for field in plain + other + bad for at in (0, 60, 122)]
    short = F.col("line").rlike(landing.plain_line_pattern(123))
    found = spark.createDataFrame([(text,) for text in texts], "line string").select(
        short, landing.is_good_line(landing.TRAINING)).collect()
    each = [(True, True)] * len(plain) + [(False, True)] * len(other) + [(False, False)] * len(bad)
    assert [tuple(row) for row in found] == [one for one in each for _ in range(3)]
