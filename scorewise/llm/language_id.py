"""Language of web pages by Bayesian evidence fusion.

Four pieces of evidence, each a likelihood per language, are multiplied: the
visible text (character trigrams), the language that the markup declares, the
address suffix, and a prior from the other pages of the host. Host priors are
smoothed by those of the registered domain, and these by the whole
crawl, so a host with few pages follows its neighbours and one with many its own.
All counts come from grouped aggregation over every page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.llm.words import mix, text_runs
from scorewise.session import cut_lineage

FEATURE_BITS = 16
#: About so many labelled texts of each language fit the trigram model.
TRAINING_ROWS = 8_000
#: Trigrams of one text aren't independent: its evidence counts as that of so many at most.
MOST_TRIGRAMS = 40.0
#: Pages that a parent's share counts for in a host's or domain's prior.
PRIOR_PAGES = 5.0


@dataclass(frozen=True)
class TextModel:
    """Log-likelihoods of hashed trigrams: one row per language."""

    languages: list[str]
    table: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte trigram's text and hashed value; letters only count lower-cased."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    value = (lower[:-2] << np.uint64(16)) + (lower[1:-1] << np.uint64(8)) + lower[2:]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    same = owner[:-2] == owner[2:]
    return owner[:-2][same], (mix(value[same]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def train_text_model(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
                     rows: int = TRAINING_ROWS) -> TextModel:
    """Learn each language's trigrams from texts of known language.

    Of a language with more than ``rows`` texts, a random share of about so many is
    used, by a hash of the text, and at least one. Null languages and texts are left out.
    Without any text to learn from there is one language, ``und`` (undetermined).
    """
    sound = labelled.filter(F.col(language_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(language_col).alias("lang"))
    sound = sound.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 40)))
    # One row per language; one without trigrams can't be learned from, so it isn't the text that stands for its language.
    sizes = sound.groupBy("lang").agg(
        F.count("*").alias("texts"), F.min(F.when(F.octet_length("text") > 2, F.col("draw"))).alias("least"))
    drawn = (sound.join(F.broadcast(sizes), "lang")
             .filter((F.col("draw") < rows / F.col("texts") * (1 << 40)) | (F.col("draw") == F.col("least")))
             .select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            codes, names = languages.indices.to_numpy(), languages.dictionary
            for first, data, offsets in text_runs(batch.column("text")):
                owner, value = _trigrams(data, offsets)
                for code in np.unique(codes[first:first + len(offsets) - 1]):
                    found = np.bincount(value[codes[first + owner] == code], minlength=1)
                    seen = np.flatnonzero(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names[code].as_py()] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])],
                        ["lang", "value", "n"])

    counts = (drawn.mapInArrow(count, "lang string, value long, n long")
              .groupBy("lang", "value").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return TextModel(["und"], np.full((1, 1 << FEATURE_BITS), -np.log(1 << FEATURE_BITS)))
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << FEATURE_BITS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["value"].astype(int)] += counts["n"]
    return TextModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def text_evidence(model: TextModel, texts: pa.Array) -> np.ndarray:
    """Each text's probability of each language by its trigrams alone."""
    total = np.zeros((len(texts), len(model.languages)))
    for first, data, offsets in text_runs(texts):
        rows = slice(first, first + len(offsets) - 1)
        owner, value = _trigrams(data, offsets)
        count = np.bincount(owner, minlength=len(offsets) - 1)
        weight = np.minimum(count, MOST_TRIGRAMS) / np.maximum(count, 1)
        for language, row in enumerate(model.table):
            total[rows, language] = weight * np.bincount(owner, row[value], len(offsets) - 1)
    likely = np.exp(total - total.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments, tags and entities."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " ")


def _fused(evidence: list[Column]) -> Column:
    """The product of the evidence per language, brought to a sum of 1."""
    product = evidence[0]
    for more in evidence[1:]:
        product = F.zip_with(product, more, lambda a, b: a * b)
    total = F.aggregate(product, F.lit(0.0), lambda a, b: a + b)
    return F.transform(product, lambda share: share / total)


def identify_languages(pages: DataFrame, model: TextModel, id_col: str = "page_id",
                       url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The most likely language of each page and its probability.

    Returns one row per page: its id, ``host``, ``declared`` (the markup's
    language, null without one), ``text_lang`` (by the text alone), ``lang`` and
    ``probability``. Evidence that a page lacks (null or empty html, no host, no
    declaration) says nothing, so a page with none gets the most common language.
    Rows with a null or repeated id are pages like others. No rows give no
    rows, and other columns are not read.
    """
    count = len(model.languages)
    names = F.array(*map(F.lit, model.languages))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def by_text(texts: pa.Array) -> pa.Array:
        shares = text_evidence(model, texts)
        return pa.array(list(shares), pa.list_(pa.float64()))

    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(html_col, F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    seen = cut_lineage(pages.select(
        F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"),
        by_text(visible_text(F.col(html_col))).alias("text_share"))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]+$", 0))
        .withColumn("suffix", F.regexp_extract("host", r"[^.]+$", 0)))

    def shares(key: str) -> DataFrame:
        """Sums of the text's evidence over all pages with the same key."""
        return seen.groupBy(key).agg(
            F.array(*[F.sum(F.col("text_share")[place]) for place in range(count)]).alias(f"{key}_sum"))

    whole = seen.agg(*[F.sum(F.col("text_share")[place]) for place in range(count)]).first()
    pages_in_all = sum(share or 0 for share in whole) or 1
    base = F.array(*[F.lit(((share or 0) + 1) / (pages_in_all + count)) for share in whole])

    def smoothed(sums: Column, parent: Column) -> Column:
        total = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(sums, parent, lambda own, up: (own + PRIOR_PAGES * up) / (total + PRIOR_PAGES))

    def likelihood(sums: Column) -> Column:
        """How much more common a mark is among a language's pages than among all."""
        return F.zip_with(smoothed(sums, base), base, lambda own, all_pages: own / all_pages)

    # The hosts' own sums are small beside the pages, and a hot host is one row of them.
    hosts = (seen.select("host", "domain").distinct().join(shares("host"), "host").join(shares("domain"), "domain")
             .select("host", smoothed(F.col("host_sum"), smoothed(F.col("domain_sum"), base)).alias("prior")))
    marks = [shares(key).select(key, likelihood(F.col(f"{key}_sum")).alias(f"{key}_share"))
             for key in ("declared", "suffix")]
    none = F.array(*[F.lit(1.0)] * count)
    fused = (seen.join(hosts, "host").join(marks[0], "declared").join(marks[1], "suffix")
             .withColumn("share", _fused([
                 F.when(F.col("host") == "", base).otherwise(F.col("prior")), F.col("text_share"),
                 F.when(F.col("declared") == "", none).otherwise(F.col("declared_share")),
                 F.when(F.col("suffix") == "", none).otherwise(F.col("suffix_share"))])))

    def best(share: str) -> Column:
        return F.element_at(names, F.array_position(share, F.array_max(share)).cast("int"))

    return fused.select(F.col("id").alias(id_col), "host", F.nullif("declared", F.lit("")).alias("declared"),
                        best("text_share").alias("text_lang"), best("share").alias("lang"),
                        F.array_max("share").alias("probability"))
