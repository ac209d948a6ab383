"""Benchmark passages in documents against a search of every passage in every text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from scorewise.llm import decontamination, queries


def text_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shared(text, items):
    """Words inside passages and the items that they are from, one passage at a time."""
    words, hit, named = text_words(text), set(), set()
    for item, passage_text in items:
        passage = text_words(passage_text)
        length = min(len(passage), 10)
        for first in range(len(passage) - length + 1 if length else 0):
            for place in range(len(words) - length + 1):
                if words[place:place + length] == passage[first:first + length]:
                    hit |= set(range(place, place + length))
                    named |= {str(item)} if item is not None else set()
    return len(words), sorted(hit), sorted(named)


def check(found, documents, items):
    found = sorted((str(row["doc_id"]), row["n_words"], [place for span in row["spans"] for place in range(span["start"], span["end"])],
                    row["n_hit"], row["items"]) for row in found)
    expected = sorted((str(doc_id), count, hit, len(hit), named)
                      for doc_id, text in documents for count, hit, named in [shared(text, items)])
    assert found == expected


@given(st.lists(st.text(alphabet="abC é.", max_size=40), max_size=3), st.lists(st.text(alphabet="abC é.", max_size=60), min_size=1, max_size=4))
@settings(max_examples=8, deadline=None)
def test_shared_passages_of_any_length(spark, items, texts):
    items, documents = list(enumerate(items)), list(enumerate(texts))
    found = decontamination.find_contamination(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    check(found.collect(), documents, items)


def test_odd_documents_and_items(spark, odd_documents, no_documents):
    # Invented items: one inside a long text, a short one, a repeated one, one without an id, and empty ones.
    items = [(1, " ".join(f"word{n % 997} and-{n % 31}" for n in range(500, 530))), (2, "three FOUR five"), (2, "three FOUR five"),
             (None, "six seven"), (3, None), (4, " - "), (10, "no such passage in any of the documents at all anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = odd_documents.withColumnRenamed("lang", "items").withColumnRenamed("source", "row")
    found = decontamination.find_contamination(documents, benchmark).collect()
    short = [row for row in odd_documents.select("doc_id", "text").collect() if len(row.text or "") < 1000]
    check([row for row in found if row.n_words < 1000 and row.doc_id != 11], [tuple(row) for row in short], items)
    whole = {row.doc_id: row for row in found}
    assert len(found) == odd_documents.count() and whole[7]["items"] == whole[8]["items"] == ["1"]
    assert whole[7].n_hit >= 30
    assert decontamination.find_contamination(no_documents, benchmark).count() == 0
    clean = decontamination.find_contamination(documents, benchmark.limit(0)).collect()
    assert len(clean) == odd_documents.count() and not any(row.n_hit for row in clean)


def test_contaminated_documents_of_a_corpus(spark, small):
    found = queries.benchmark_contamination(spark, small).collect()
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(row) for row in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    passages = {}
    for item, text in items:
        words = text_words(text)
        for first in range(len(words) - 9):
            passages.setdefault(tuple(words[first:first + 10]), set()).add(item)
    hits = {}
    for doc_id, text in documents:
        words = text_words(text)
        hits[doc_id] = len({place for first in range(len(words) - 9) if tuple(words[first:first + 10]) in passages
                            for place in range(first, first + 10)})
    assert {row.doc_id: row.n_hit for row in found} == hits and any(hits.values())
    assert all(row.contaminated == (row.n_hit > 0) for row in found)
