"""Search, mixing, language and toxicity against plain versions and held-out rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from scorewise.llm import language_id, mixing, queries, topk, toxicity


def test_search_matches_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = [(n, [float(x) for x in random.integers(-3, 4, 8) / 4]) for n in range(400)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, []), (404, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()))
    whole = {n: np.floor(np.array(x) * 256).astype(int) for n, x in [*vectors, (404, [0.0] * 8)]}
    expected = []
    for query in range(0, 400, 50):
        best = sorted((-int(whole[query] @ other), n) for n, other in whole.items() if n != query)[:5]
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)]
    assert found == expected
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0


def test_mix_comes_near_its_targets(spark, medium):
    found = queries.source_mix(spark, medium).toPandas()
    assert (found["taken"] <= 3 * found["size"]).all()
    documents = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "source").toPandas()
    sources = found.merge(documents, on="doc_id").groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources["taken"] - sources["target"]) <= 0.03 * sources["target"]).all()
    assert abs(sources["target"].sum() - found["size"].sum()) < 1


def test_mix_meets_its_targets_beside_a_dominant_text(spark):
    # Invented texts: in ten sources one is as long as the 200 others together.
    texts = [(1000 * source + n, "w " * (20_000 if n == 200 else 100), f"a{source}") for source in range(10) for n in range(201)]
    texts += [(20_000 + n, "w " * 1000, "z") for n in range(100)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = mixing.mix_documents(documents, weights=[1.0] * 10 + [15.0]).groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken")).toPandas()
    assert (abs(found["taken"] - found["target"]) <= 50).all(), found


def test_mix_of_odd_rows(odd_documents, no_documents):
    found = mixing.mix_documents(odd_documents).collect()
    assert len(found) == odd_documents.count() and all(row.copies <= 3 for row in found)
    assert mixing.mixed_copies(odd_documents).columns == odd_documents.columns
    assert mixing.mix_documents(no_documents).count() == 0


def test_languages_of_pages(spark, medium):
    found = queries.page_languages(spark, medium).toPandas()
    assert (found["lang"] == found["declared"]).mean() > 0.95
    model = language_id.train_text_model(spark.read.parquet(f"{medium}/documents.parquet"))
    odd = spark.createDataFrame([(1, None, None), (None, "http://a.de", ""), (1, "x", "<p>the</p>")], "page_id long, url string, html string")
    assert language_id.identify_languages(odd, model).count() == 3


def test_a_rare_language_is_in_the_model(spark):
    # Invented texts: one in a language of its own among thousands.
    texts = [(f"text number {n}", "en") for n in range(3000)] + [("ein Text", "de")]
    model = language_id.train_text_model(spark.createDataFrame(texts, "text string, lang string"), rows=50)
    assert model.languages == ["de", "en"]


def test_toxicity_learns_words_it_was_shown():
    # Invented texts: one word in ten marks the toxic ones.
    random = np.random.default_rng(2)
    texts = [np.unique(random.integers(0, 5000, 60)) for _ in range(1200)]
    labels = np.array([int(n % 6 == 0) for n in range(1200)])
    texts = [np.append(text, 6000 + n % 5) if label else text for n, (text, label) in enumerate(zip(texts, labels, strict=True))]
    model = toxicity.fit_weights(texts[:900], labels[:900])
    table = np.zeros(1 << toxicity.FEATURE_BITS)
    table[model.features] = model.weights
    scores = np.array([model.constant + table[text].sum() for text in texts[900:]])
    assert ((scores > 0) == (labels[900:] == 1)).mean() > 0.97


def test_toxicity_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 0), (5, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(odd_documents, toxicity.train_toxicity(odd_documents, labels)).collect()
    assert len(scored) == odd_documents.count() and all(0 <= row.score <= 1 for row in scored)
