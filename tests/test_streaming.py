"""Streaming jobs: files land in waves, the query stops and restarts from its
checkpoint, and the final tables equal the batch jobs over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from scorewise.operators import scores as sc
from scorewise.session import new_work_dir, read_table
from scorewise.sources import landing, storage
from scorewise.streaming import jobs


def _land_and_run(spark, df, order, start, waves=3):
    work = new_work_dir(spark, "t-stream")
    src, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    bounds = df.approxQuantile(order, [i / waves for i in range(1, waves)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order) > lo)
        if hi is not None:
            cond = cond & (F.col(order) <= hi)
        df.where(cond).repartition(2).write.mode("append").parquet(src)
        start(src, out, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    start(src, out, ckpt).awaitTermination()
    return out


@pytest.fixture(scope="module")
def lines(spark, small):
    return read_table(spark, small, "scoring_csv_lines")


def test_quarantine_stream_equals_batch(spark, lines):
    out = _land_and_run(spark, lines, "line_id", lambda s, o, c: jobs.quarantine_stream(
        spark, s, o, c, max_files_per_trigger=1))
    batch = landing.quarantine_report(landing.classify_lines(lines, landing.SCORING))
    assert_same_rows(jobs.read_quarantine_stream(spark, out), batch)


def test_score_streams_equal_batch(spark, small):
    scores = read_table(spark, small, "domain_scores").withColumn(
        "_stored", F.monotonically_increasing_id())
    out = _land_and_run(spark, scores, "_stored", lambda s, o, c: jobs.merge_scores_stream(
        spark, s, o, c, max_files_per_trigger=1))
    raw = read_table(spark, small, "domain_scores")
    assert_same_rows(jobs.read_current_scores(spark, out), sc.current_scores(raw))
    out = _land_and_run(spark, scores, "_stored", lambda s, o, c: jobs.combine_scores_stream(
        spark, s, o, c, max_files_per_trigger=1))
    table = jobs.read_composite_stream(spark, out)
    assert_same_rows(table, sc.composite_scores(raw))
    # A read takes each bucket's newest version, however many batches there were.
    assert len({path.split("bucket=")[1].split("/")[0] for path in table.inputFiles() if "bucket=" in path}) == sum(
        "bucket=" in path for path in table.inputFiles())


def test_an_output_belongs_to_one_stream_and_checkpoint(spark, lines):
    work = new_work_dir(spark, "t-owner")
    lines.limit(50).write.parquet(f"{work}/landing")
    jobs.quarantine_stream(spark, f"{work}/landing", f"{work}/out", f"{work}/one").awaitTermination()
    with pytest.raises(storage.FolderExistsError):
        jobs.quarantine_stream(spark, f"{work}/landing", f"{work}/out", f"{work}/two")


def test_a_large_file_is_worked_on_by_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    batch = spark.range(0, cores * jobs.LINES_PER_TASK, 1, 1)
    assert jobs._over_cores(batch).rdd.getNumPartitions() == cores
    assert jobs._over_cores(batch.limit(10)).rdd.getNumPartitions() == 1
