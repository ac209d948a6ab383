"""Continuous versions of the landing, scoring and score-merge jobs.

Sources are Parquet folders that files land in (``readStream``, a bounded
number of files per micro-batch). Every job writes through ``foreachBatch``
into one committed folder per micro-batch, ``<table>/batch=<id>``: a batch
folder is written to an attempt folder and renamed into place when
complete, and a batch whose folder already exists is skipped. A query
restarted from its checkpoint replays at most the batch it was stopped in,
so every input row lands exactly once, with nothing ever deleted. Batch numbers
mean something only within one checkpoint, so each output table belongs to the
stream and checkpoint that first wrote it; any other is refused at its start.

Current scores are kept in stored tables (``sources.current_table``): a batch
rewrites only the buckets that it touches, and late or repeated rows change nothing.
Counts per landed file live in Spark's state store: the streaming aggregation
emits the updated files of each batch, and readers take each one's latest version.
No watermark is set, because late rows must never be dropped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewise.operators import scores as sc
from scorewise.operators.domains import DOMAINS
from scorewise.sources import current_table, landing, score_store, storage

LINE_SCHEMA = ("line_id bigint, source_file string, line_no bigint, "
               "landed_at timestamp, line string")
SCORE_SCHEMA = "id bigint, domain string, score double, run_id string, scored_at timestamp"
#: Lines of a batch that are worth a task of their own, about a second's work.
LINES_PER_TASK = 5_000


def read_landing(spark: SparkSession, folder: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_path(out: str, table: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{table}/batch={batch_id}"


def _write_batch(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    target = _batch_path(out, table, batch_id)
    if not storage.exists(df.sparkSession, target):
        score_store.write_committed(df, target)


def read_batches(spark: SparkSession, out: str, table: str, schema: str | None = None) -> DataFrame:
    """All committed batch folders of one output table (column ``batch``)."""
    path = f"{out.rstrip('/')}/{table}"
    if not storage.exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.parquet(path)


def _over_cores(lines: DataFrame) -> DataFrame:
    """A batch dealt out to the cluster's cores: a few large files would keep only a few of them busy."""
    parts = min(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_PER_TASK + 1)
    return lines.repartition(parts)


def _start(df: DataFrame, fn, checkpoint: str, name: str, available_now: bool, out: str,
           tables: tuple[str, ...], output_mode: str = "append") -> StreamingQuery:
    for table in tables:
        storage.claim(df.sparkSession, f"{out.rstrip('/')}/_owners/{table}", f"{name} at {checkpoint.rstrip('/')}")
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(fn))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# -- landed lines --------------------------------------------------------------

QUARANTINE_ROW = ("line_id bigint, source_file string, line_no bigint, status string, "
                  "reason string, bad_field int")


def quarantine_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                      layout: str = landing.SCORING, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Validate landed lines continuously: good lines are appended as typed
    rows to ``out/typed``, bad ones with their reason to ``out/quarantine``."""
    lines = read_landing(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = landing.classify_lines(_over_cores(batch), layout).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed = landing.typed_rows(classified, layout, keep=("source_file", "line_no"))
            _write_batch(typed, out, "typed", batch_id)
            _write_batch(classified.where(F.col("status") == "bad").select(
                "line_id", "source_file", "line_no", "line", "reason", "bad_field"),
                out, "quarantine", batch_id)
        finally:
            classified.unpersist()

    return _start(lines, per_batch, checkpoint, f"quarantine-{layout}", available_now, out,
                  ("typed", "quarantine"))


def read_quarantine_stream(spark: SparkSession, out: str) -> DataFrame:
    """The per-line verdicts of everything the quarantine stream has written."""
    ok = read_batches(spark, out, "typed").select(
        "line_id", "source_file", "line_no", F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("int").alias("bad_field"))
    bad = read_batches(spark, out, "quarantine").select(
        "line_id", "source_file", "line_no", F.lit("bad").alias("status"), "reason",
        F.col("bad_field").cast("int"))
    return ok.unionByName(bad)


def file_report_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                       layout: str = landing.SCORING, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep per-file landing counts current; each batch appends the files
    whose running counts changed to ``out/report``."""
    lines = read_landing(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger)
    counts = landing.file_report(lines, layout)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, "report", batch_id)

    return _start(counts, per_batch, checkpoint, "file-report", available_now, out,
                  ("report",), "update")


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


def read_file_report_stream(spark: SparkSession, out: str) -> DataFrame:
    """The latest counts of every file seen by the file-report stream."""
    return _latest_per_key(read_batches(spark, out, "report"), ["source_file"])


# -- scores --------------------------------------------------------------------

def _newest() -> Column:
    """A score behind what makes it newer than another."""
    return F.struct("scored_at", "run_id", "score")


def merge_scores_stream(spark: SparkSession, scores_dir: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert arriving score rows into the table of current scores per (id, domain), ``out/current``."""
    rows = sc.known_domains(read_landing(spark, scores_dir, SCORE_SCHEMA, max_files_per_trigger))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        current_table.merge_current(batch.select("id", "domain", _newest().alias("newest")), f"{out}/current", ["id", "domain"])

    return _start(rows, per_batch, checkpoint, "merge-scores", available_now, out, ("current",))


def read_current_scores(spark: SparkSession, out: str) -> DataFrame:
    """The current score table kept by the merge stream."""
    return current_table.read_current(spark, f"{out}/current").select("id", "domain", "newest.score", "newest.run_id", "newest.scored_at")


def combine_scores_stream(spark: SparkSession, scores_dir: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Maintain every customer's five current domain scores, side by side, in the table ``out/composite``."""
    rows = sc.known_domains(read_landing(spark, scores_dir, SCORE_SCHEMA, max_files_per_trigger))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        wide = batch.select("id", *[F.when(F.col("domain") == d, _newest()).alias(d) for d in DOMAINS])
        current_table.merge_current(wide, f"{out}/composite", ["id"])

    return _start(rows, per_batch, checkpoint, "combine-scores", available_now, out, ("composite",))


def read_composite_stream(spark: SparkSession, out: str) -> DataFrame:
    """Composite scores from the table kept by the combine stream."""
    wide = current_table.read_current(spark, f"{out}/composite")
    return sc.with_composite(wide.select("id", *[F.col(f"{d}.score").alias(DOMAINS[d].score_column) for d in DOMAINS]))


def scoring_stream(spark: SparkSession, landing_dir: str, model_base: str, out: str,
                   checkpoint: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Score landed scoring lines in all domains as files arrive: good lines
    get five domain scores and the composite (``out/composite``), bad lines
    are set aside (``out/quarantine``)."""
    from scorewise.plans.model_jobs import load_models, score_rows

    models = load_models(model_base)
    lines = read_landing(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = landing.classify_lines(_over_cores(batch), landing.SCORING).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            typed = landing.typed_rows(classified, landing.SCORING)
            rows = landing.with_named_attributes(typed, landing.SCORING)
            _write_batch(score_rows(rows, models, composite=True), out, "composite", batch_id)
            _write_batch(classified.where(F.col("status") == "bad").select(
                "line_id", "source_file", "line_no", "line", "reason", "bad_field"),
                out, "quarantine", batch_id)
        finally:
            classified.unpersist()

    return _start(lines, per_batch, checkpoint, "score-landing", available_now, out,
                  ("composite", "quarantine"))


def read_scoring_stream(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "composite").drop("batch")


__all__ = [
    "read_landing", "quarantine_stream", "read_quarantine_stream", "file_report_stream",
    "read_file_report_stream", "merge_scores_stream", "read_current_scores",
    "combine_scores_stream", "read_composite_stream", "scoring_stream", "read_scoring_stream",
]
