"""Mixing sources to target weights by Pareto order sampling.

Each source gets its share of all words by weight, up to a greatest number of
repetitions; what a small source can't take goes to the others. A source's
documents are first copied whole as often as the target allows. The rest is a
sample: every document gets a random number from its id, its odds are divided
by the odds of being included, and the documents are taken from the smallest
quotient on. One that has more words than are still missing is passed over, until
no document fits any more. One more then closes the gap if that brings the sum nearer.

A document's random number, and so its rank, depends on its id and the seed
alone. The ranking is followed in stretches, each up to the next document that is
passed over. That one is found through counts of rank ranges: only one range of
each source is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.llm.words import WORD_PATTERN
from scorewise.operators.running import running_totals
from scorewise.session import cut_lineage, new_work_dir

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
RANK_RANGES = 65_536


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _random(id_col: str, seed: int) -> Column:
    """A number between 0 and 1, both excluded, from the id."""
    bits = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52))
    return (bits + 0.5) / float(1 << 52)


def _rank(random: Column, inclusion: Column) -> Column:
    """Random odds by inclusion odds, brought from 0..infinity to 0..1."""
    ratio = random / (1 - random) * (1 - inclusion) / inclusion
    return F.when(inclusion > 0, ratio / (1 + ratio)).otherwise(1.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The words to take from each source: source, source_size, target.

    ``sizes`` has source and size. The weights go to the sources in code point
    order, null last, again and again. They share the sum of all sizes; none
    gets over ``most_repeats`` times its own, and the excess is shared anew.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = running_totals(
        sources.select("source", "source_size", F.lit(1).alias("one"),
                       F.struct(F.col("source").isNull(), "source").alias("place")), [], "place", ["one"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("one_cum") - 1, F.lit(len(weights))) + 1).cast("int"))
    shares = cut_lineage(ordered.select("source", "source_size", weight.alias("weight"),
                                        (most_repeats * F.col("source_size")).alias("most")))
    # The level at which the sources fill: it only rises, and stands once no further source is full.
    level, full = 0.0, -1
    while True:
        over = F.col("most") <= level * F.col("weight")
        total = shares.agg(F.sum("source_size").alias("all"), F.count_if(over).alias("full"),
                           F.sum(F.when(over, F.col("most"))).alias("taken"),
                           F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if total["full"] == full or not total["weight"]:
            break
        full, level = total["full"], (total["all"] - (total["taken"] or 0)) / total["weight"]
    return shares.select("source", "source_size",
                         F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def _samples(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Which documents each source's sample has, written as a small table.

    Columns: source, source_size, target, copies (whole copies of every
    document), inclusion, stretches (of the ranking: the places before and behind
    each, and the most words of a document taken there) and closing (rank, id and
    size of the closing document).
    """
    spark = sized.sparkSession
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A target just below a whole number of copies, by rounding, is that number.
    copies = F.floor(ratio + 1e-12)
    kind = sized.schema["id"].dataType.simpleString()
    place = f"struct<rank: double, id: {kind}>"

    def outside(rank: float) -> Column:
        """A place before or behind all documents, whose ranks are from 0 to 1."""
        return F.struct(F.lit(rank).alias("rank"), F.lit(None).cast(kind).alias("id"))

    def written(table: DataFrame) -> DataFrame:
        # A written table has a known size, so Spark broadcasts it only when it is small.
        table.write.parquet(path := new_work_dir(spark, "mix"))
        return spark.read.parquet(path)

    def with_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(table.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")

    def ranked(rows: DataFrame) -> DataFrame:
        return with_source(rows, samples).withColumn("rank", _rank(F.col("random"), F.col("inclusion")))

    samples = (targets.withColumn("copies", copies)
               .withColumn("inclusion", F.least(F.greatest(ratio - copies, F.lit(0.0)), F.lit(1 - 1e-9)))
               .withColumn("gap", F.col("inclusion") * F.col("source_size")).withColumn("after", outside(-1.0))
               .withColumn("stretches", F.array().cast(f"array<struct<after: {place}, stop: {place}, most: double>>")))
    left = sized
    while True:
        samples = written(samples)
        fitting = cut_lineage(ranked(left).filter(
            (F.col("inclusion") > 0) & (F.struct("rank", "id") > F.col("after")) & _fits(F.col("after"), F.col("gap")))
            .select(*sized.columns, "rank", F.floor(F.col("rank") * RANK_RANGES).alias("range"), "gap"))
        if fitting.isEmpty():
            break
        enough = F.col("upto") > F.col("gap")
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        full = written(fitting.groupBy("source", "range", "gap").agg(F.sum("size").alias("words")).withColumn("upto", upto)
                       .groupBy("source").agg(F.coalesce(F.max(F.when(~enough, F.col("upto"))), F.lit(0)).alias("before"),
                                              F.min(F.when(enough, F.col("range"))).alias("last_range")))
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id"))
        inside = (with_source(fitting, full).filter("range = last_range").withColumn("upto", upto).groupBy("source")
                  .agg(F.max(F.when(~enough, F.col("upto"))).alias("words"),
                       F.min(F.when(enough, F.struct("rank", "id"))).alias("stop")))
        taken = with_source(full, inside, "left").select(
            "source", F.coalesce("words", "before").alias("words"), F.coalesce("stop", outside(2.0)).alias("stop"))
        stretch = F.array(F.struct("after", "stop", F.col("gap").alias("most")))
        samples = (with_source(samples, taken, "left")
                   .withColumn("stretches", F.when(F.col("stop").isNull(), F.col("stretches")).otherwise(F.concat("stretches", stretch)))
                   .withColumn("after", F.coalesce("stop", "after"))
                   .withColumn("gap", F.col("gap") - F.coalesce("words", F.lit(0))).drop("words", "stop"))
        left = fitting.select(*sized.columns)
    # Of the documents left, the one that comes nearest to the gap; rows that share an id and a size count together.
    best = F.min(F.struct(F.abs(F.col("gap") - F.col("words")).alias("off"), "rank", "id", "size"))
    closing = (ranked(sized).filter((F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")) & ~_in_stretches())
               .groupBy("source", "rank", "id", "size", "gap").agg(F.sum("size").alias("words"))
               .filter(F.col("words") < 2 * F.col("gap")).groupBy("source").agg(best.alias("best"))
               .select("source", F.struct("best.rank", "best.id", "best.size").alias("closing")))
    return written(with_source(samples, closing, "left").drop("after", "gap"))


def _fits(after: Column, most: Column) -> Column:
    """Whether a document's words are no more than ``most``. One without words fills no gap: it is taken in the first stretch only."""
    return (F.col("size") <= most) & ((F.col("size") > 0) | (after["rank"] < 0))


def _in_stretches() -> Column:
    """Whether a ranked document is in its source's sample, apart from the closing one."""
    place = F.struct("rank", "id")
    return F.exists("stretches", lambda one: (place > one["after"]) & (place < one["stop"]) & _fits(one["after"], one["most"]))


def mix_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                  most_repeats: int = MOST_REPEATS, seed: int = 11) -> DataFrame:
    """How often each document enters a mix of the sources.

    Returns all columns and, for every document, ``size`` (its words),
    ``source_size``, ``target`` (words to take from its source), ``copies`` and
    ``taken`` (its words in the mix, repeats counted). A column of the documents that has
    one of these names gives way to it. A null text has no words; null
    is a source of its own, the last. Rows that share an id and a size are taken or
    left together. No rows give no rows.
    """
    kept = [name for name in documents.columns
            if name.lower() not in {"size", "source_size", "target", "copies", "taken"}]
    sized = cut_lineage(documents.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("id"),
        word_count(F.col(text_col)).alias("size"), _random(id_col, seed).alias("random")))
    samples = _samples(sized, source_targets(sized, weights, most_repeats))
    decided = (documents.select(F.struct(*kept).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"), _random(id_col, seed).alias("random"))
               .join(samples.select(F.struct("*").alias("sample")), F.col("source").eqNullSafe(F.col("sample.source")))
               .select("row", "id", "size", "sample.source_size", "sample.target", F.col("sample.copies").alias("whole"),
                       "sample.stretches", "sample.closing", _rank(F.col("random"), F.col("sample.inclusion")).alias("rank")))
    sampled = _in_stretches() | F.struct("rank", "id", "size").eqNullSafe(F.col("closing"))
    copies = (F.col("whole") + sampled.cast("int")).cast("int")
    return decided.withColumn("copies", copies).select("row.*", "size", "source_size", "target", "copies",
                          (F.col("size") * F.col("copies")).alias("taken"))


def mixed_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_documents`` says, columns unchanged."""
    rows = documents.select(F.struct("*").alias("_row"), id_col, text_col, source_col)
    mixed = mix_documents(rows, id_col, text_col, source_col, **options).filter("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
