"""The operators of this package applied to whole tables of a data folder.

Each function takes the session and the folder and returns one table; what it
adds to the operator are digests of texts, ids or spans in place of themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm import (decontamination, exact_dedup, language_id, mixing, ngram_join, packing, pii,
                           sharding, token_files, topk, toxicity)
from scorewise.session import new_work_dir, read_table

NEIGHBOURS = 5
QUERY_STEP = 50


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best neighbours of every 50th vector among all others."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mixing.mix_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, by a text model learned from the documents."""
    model = language_id.train_text_model(read_table(spark, data_dir, "documents"))
    return language_id.identify_languages(read_table(spark, data_dir, "pages"), model)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def held_out(doc_id):
    """Whether a document's label is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model learned from the labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision that follows from it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         toxicity.is_toxic(F.col("score")).cast("int").alias("predicted"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and digest in token files that are written and read back."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    The counts and ``base_sha256`` cover the spans of the four main kinds whose form
    alone is enough; ``spans`` has all.
    """
    found = pii.with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = pii.KINDS[:4]
    base = F.filter("personal_data", lambda span: span["plain"] & span["kind"].isin(*kinds))

    def written(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", "personal_data", base.alias("base")).select(
        "doc_id", *map(count, kinds), F.sha2(written("base"), 256).alias("base_sha256"), written("personal_data").alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return ngram_join.link_documents(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
