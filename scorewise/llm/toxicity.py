"""Toxicity scores by logistic regression, trained with FTRL-proximal.

Features are the hashed words, word pairs and word pairs with one word between
them, each present or absent. Every weight learns at its own rate, and the L1 term leaves
most of them at exactly zero: the model is a short list of weights that every task
can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.llm.words import mix, text_runs, word_hashes
from scorewise.llm.workers import lean, lean_group, return_memory

FEATURE_BITS = 20
#: About so many labelled texts train the model; a bound on what its one task reads.
TRAINING_ROWS = 16_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class Settings:
    """How the weights are learned.

    ``alpha`` and ``beta`` are the learning rate's scale and offset, ``l1`` is the weight of the L1
    term and ``epochs`` the number of passes. A feature of fewer than ``least_texts`` training
    texts is left out: it can't tell more than which texts they are.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 5.0
    epochs: int = 8
    least_texts: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that aren't zero, by feature, and the constant."""

    features: np.ndarray
    weights: np.ndarray
    constant: float


def text_features(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: (first row, each feature's text within the run, features)."""
    for first, data, offsets in text_runs(texts):
        words, starts = word_hashes(data, offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
        rows, features = [owner], [words]
        for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
            pairs = mix(words[:-step] * np.uint64(factor) + words[step:])
            same = owner[:-step] == owner[step:]
            rows.append(owner[:-step][same])
            features.append(pairs[same])
        yield first, np.concatenate(rows), np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)


def distinct_features(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Each text's features, every one once."""
    found = [np.zeros(0, dtype=np.int32)] * len(texts)
    for first, owner, features in text_features(texts):
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(1, owner.max(initial=0) + 1))
        for at, part in enumerate(np.split(features[order].astype(np.int32), cuts), first):
            found[at] = np.unique(part)
    return found


def _sigmoid(total):
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit_weights(documents: list[np.ndarray], labels: np.ndarray, settings: Settings = Settings()) -> ToxicityModel:
    """FTRL-proximal over documents given as arrays of distinct features."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        held = z[at]
        shrunk = np.sign(held) * np.maximum(np.abs(held) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha)

    random = np.random.default_rng(5)
    texts = np.zeros(size, dtype=np.int32)
    for features in documents:
        texts[features] += 1
    # The last feature is the constant.
    documents = [np.append(features[texts[features] >= settings.least_texts], np.int32(size)) for features in documents]
    for _ in range(settings.epochs):
        for row in random.permutation(len(documents)):
            at = documents[row]
            w = weights(at)
            slope = _sigmoid(w.sum()) - labels[row]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += slope * slope
    features = np.flatnonzero(np.abs(z[:size]) > settings.l1)
    return ToxicityModel(features, weights(features), float(weights(size)))


def train_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks 0 or 1; other labels are left out.

    With more than ``rows`` labels, a random share of about so many is used, chosen
    by a hash of the id. One task trains, so that bound is also its own. A null text counts
    as empty. Without any labelled text every text scores 0.5.
    """
    sound = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    share = rows / max(sound.count(), rows)
    drawn = sound.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    # About ``rows`` small rows: sent to the texts, so that these stay where they are.
    drawn = documents.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(
        F.broadcast(drawn), id_col).select("text", "label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features.tobytes() for features in distinct_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["features", "label"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("features", "ascending"), ("label", "ascending")])
        documents = [np.frombuffer(features.as_buffer(), dtype=np.int32) for features in table["features"]]
        model = fit_weights(documents, table["label"].to_numpy())
        return pa.table({"features": pa.array([model.features], pa.list_(pa.int64())),
                         "weights": pa.array([model.weights], pa.list_(pa.float64())), "constant": [model.constant]})

    drawn = drawn.mapInArrow(lean(describe), "features binary, label int")
    found = (drawn.groupBy(F.lit(0).alias("one")).applyInArrow(
        lean_group(fit), "features array<long>, weights array<double>, constant double").collect())
    if not found:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), 0.0)
    return ToxicityModel(np.array(found[0]["features"], dtype=np.int64),
                         np.array(found[0]["weights"]), found[0]["constant"])


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Each text's score from 0 to 1."""
    table = np.zeros(1 << FEATURE_BITS)
    table[model.features] = model.weights
    totals = np.full(len(texts), model.constant)
    for first, owner, features in text_features(texts):
        known = np.flatnonzero(table[features])
        # A feature counts once per text.
        pairs = np.unique((owner[known].astype(np.int64) << FEATURE_BITS) + features[known].astype(np.int64))
        totals += np.bincount((pairs >> FEATURE_BITS) + first, table[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
    return _sigmoid(totals)


def with_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                  score: str = "score") -> DataFrame:
    """Add ``score``, the toxicity of each whole text; a null text counts as empty.

    A column of that name is replaced.
    """
    rest = documents.drop(score)

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        scores = pa.array(score_texts(model, texts))
        return_memory()
        return scores

    return rest.withColumn(score, scored(F.col(text_col)))


def is_toxic(score: Column, threshold: float = THRESHOLD) -> Column:
    """Whether a score means that the text is toxic."""
    return score >= threshold
