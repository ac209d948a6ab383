"""Operators on texts against plain versions that see one text at a time."""

from __future__ import annotations

import functools
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scorewise.llm import exact_dedup, ngram_join, packing, pii, queries, removal, sharding, token_files, tokens, words
from scorewise.session import new_work_dir, shared_dir


def rows_of(table):
    return [row.asDict() for row in table.collect()]


def text_words(text):
    return re.findall(words.WORD_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    found = text_words(text)
    return {tuple(found[n:n + 5]) for n in range(max(len(found) - 4, 1))} if found else set()


whole_tokenizer = functools.cache(Tokenizer.from_file)


def plain_ids(text):
    tokenizer = whole_tokenizer(tokens.tokenizer_path())
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], dtype="<u4")


@given(st.text(alphabet="aB .,\n\t é1'|<>-ß漢", max_size=40))
@settings(max_examples=300, deadline=None)
def test_encoder_gives_the_ids_of_the_whole_text(text):
    ids = tokens.encoder(tokens.tokenizer_path()).encode(text)
    assert ids == plain_ids(text)[:-1].tobytes()


def test_words_with_marks_and_line_ends_need_no_general_splitting():
    encoder = tokens.Encoder(tokens.tokenizer_path())
    encoder.first.cut = encoder.later.cut = None
    text = "One line ends!!\nThe next one, too...\nVoilà?)"
    assert encoder.encode(text) == plain_ids(text)[:-1].tobytes()


def test_an_encoder_remembers_no_more_words_than_asked_for():
    few = tokens.encoder(tokens.tokenizer_path(), 5)
    for text in (" ".join(f"word{n % 40}. and-{n % 7}" for n in range(200)), "a b c d e f g a b c"):
        ids = whole_tokenizer(tokens.tokenizer_path()).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(few.encode(text), dtype="<u4").tolist() == ids
        assert max(map(len, (few.first, few.later, few.later.parts))) <= 5


@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAb \n\x0bé", max_size=30)), max_size=6))
@settings(max_examples=200, deadline=None)
def test_shingle_sets_have_the_size_of_plain_ones(texts):
    found = [len(one) for one in words.shingle_sets(pa.array(texts, pa.string()))]
    assert found == [len(shingles(text)) for text in texts]


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("count", [1, 7, 65_536])
def test_planes_give_back_the_ids(bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, bits), count) == ids).all()


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_round_trip(spark, odd_documents, bits):
    token_files.write_token_files(odd_documents, path := new_work_dir(spark, "t"), plane_bits=bits, block_ids=1000)
    found = rows_of(token_files.read_token_files(spark, path))
    texts = defaultdict(list)
    for row in odd_documents.collect():
        texts[row.doc_id].append(plain_ids(row.text).tobytes())
    assert len(found) == odd_documents.count()
    assert all(bytes(row["ids"]) in texts[row["doc_id"]] for row in found)
    found.sort(key=lambda row: row["start"])
    assert [row["start"] for row in found] == [0, *np.cumsum([row["n_tokens"] for row in found])[:-1]]
    keys = [row["doc_id"] or 0 for row in found]
    assert keys == sorted(keys)


def check_packing(found, texts, room):
    used = defaultdict(list)
    for row in found:
        used[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in used.values():
        places.sort()
        assert [place for place, _ in places] == [0, *np.cumsum([length for _, length in places])[:-1]]
        assert sum(length for _, length in places) <= room
    whole = Counter((row["doc_id"], row["piece"], row["start"], row["length"], row["ids_crc32"]) for row in found)
    expected = Counter()
    for doc_id, text in texts:
        ids = plain_ids(text)
        start, stop, piece = 0, len(ids) % room or room, 0
        while start < len(ids):
            expected[doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())] += 1
            start, stop, piece = stop, stop + room, piece + 1
    assert whole == expected
    return len(used)


def test_packing_places_every_piece(odd_documents):
    found = rows_of(packing.pack_documents(odd_documents, keep_ids=True))
    assert all(zlib.crc32(row["ids"]) == row["ids_crc32"] for row in found)
    check_packing(found, [(row.doc_id, row.text) for row in odd_documents.collect()], 1024)


def test_token_ids_wait_for_their_places_in_less_than_half_their_size(odd_documents):
    pieces = rows_of(packing.cut_pieces(odd_documents, "doc_id", "text", tokens.tokenizer_path(), 1024, 2, keep_ids=True))
    assert sum(len(row["ids"]) for row in pieces) < 4 * sum(row["length"] for row in pieces) / 2


def test_tables_written_on_the_way_are_deleted_with_the_result_saved(spark, odd_documents, tmp_path):
    def tables():
        return set(os.listdir(f"{shared_dir(spark).removeprefix('file:')}/scorewise"))

    kept = removal.written(odd_documents, "kept")
    before = tables()
    with removal.written_for_now(spark):
        corpus_pipeline.drop_near_copies(spark, odd_documents, "").write.parquet(f"{tmp_path}/result")
        assert any(name.startswith("rows-") for name in tables() - before)
    assert not any(name.startswith("rows-") for name in tables() - before)
    assert kept.count() == odd_documents.count() and spark.read.parquet(f"{tmp_path}/result").count()


def test_pipeline_ends_in_token_ids(spark, odd_documents):
    found = rows_of(corpus_pipeline.pack_sequences(spark, odd_documents, ""))
    ids = sorted(token for row in found for token in np.frombuffer(row["ids"], dtype="<u4").tolist())
    assert ids == sorted(token for row in odd_documents.collect() for token in plain_ids(row.text).tolist())


def test_packing_is_tight(spark, medium):
    found = rows_of(queries.packed_documents(spark, medium))
    texts = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()
    sequences = check_packing(found, [tuple(row) for row in texts], 1024)
    assert sequences <= 1.01 * sum(row["length"] for row in found) / 1024 + 1


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 400), min_size=1))
@settings(max_examples=150, deadline=None)
def test_plan_uses_every_piece_once(counts):
    plan = packing.plan_packing(counts, 64, (2, 8))
    placed = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for length in lengths:
            placed[length] += times
    assert placed == Counter(counts)


def test_equal_texts_form_groups(odd_documents):
    found = rows_of(exact_dedup.duplicate_groups(odd_documents))
    groups = defaultdict(list)
    for row in odd_documents.collect():
        groups[hashlib.sha256((row.text or "").encode()).hexdigest()].append(row.doc_id)
    assert len(found) == sum(map(len, groups.values()))
    for row in found:
        ids = groups[row["text_sha256"]]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == max((one for one in ids if one is not None), default=None)
    kept = Counter(row["text_sha256"] for row in found if row["kept"])
    assert kept == dict.fromkeys(groups, 1)
    assert all(row["doc_id"] == row["keep_id"] for row in found if row["kept"])
    assert Counter(row.text or "" for row in exact_dedup.drop_duplicates(odd_documents).collect()).most_common(1)[0][1] == 1


def test_equal_texts_are_found_among_all_documents(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    expected = {tuple(row) for row in documents.groupBy("text").agg(F.max("doc_id"), F.count("*")).select(
        "max(doc_id)", "count(1)").collect()}
    found = queries.duplicate_texts(spark, medium).filter("kept").select("keep_id", "group_size")
    assert {tuple(row) for row in found.collect()} == expected
    assert exact_dedup.drop_duplicates(documents).count() == len(expected)


def plain_components(texts):
    """Smallest id reachable by links between all pairs of documents."""
    sets = {doc_id: shingles(text) for doc_id, text in texts}
    holders = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in sets}

    def root(one):
        while parent[one] != one:
            one = parent[one]
        return one

    for doc_id in sorted(sets):
        common = Counter(other for shingle in sets[doc_id] for other in holders[shingle])
        for other, both in common.items():
            if 100 * both >= 75 * (len(sets[doc_id]) + len(sets[other]) - both):
                a, b = sorted((root(doc_id), root(other)))
                parent[b] = a
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in sets}


def test_near_duplicates_match_all_pairs(spark, medium):
    texts = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in queries.near_duplicates(spark, medium).collect()}
    assert found == plain_components([tuple(row) for row in texts])


def test_near_duplicates_of_every_size_match_all_pairs(spark):
    random = np.random.default_rng(3)
    texts = []
    for size in [*range(1, 16), 20, 33, 60, 120] * 3:  # invented words, each text with changed copies
        base = [f"w{n}" for n in random.integers(0, 60, size)]
        for _ in range(6):
            changed = [w if random.random() > 0.03 else f"v{random.integers(9)}" for w in base]
            texts.append((len(texts), " ".join(changed[:len(changed) - int(random.integers(0, 3))])))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.link_documents(documents).collect()}
    assert found == plain_components(texts)


def test_near_duplicates_of_odd_rows(odd_documents):
    sound = odd_documents.filter("doc_id is not null").dropDuplicates(["doc_id"])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.link_documents(sound).collect()}
    assert found == plain_components([(row.doc_id, row.text) for row in sound.collect()])
    assert ngram_join.link_documents(odd_documents).count() == odd_documents.count()


def test_near_copies_are_dropped_whatever_their_ids(spark, odd_documents):
    # Invented texts: near copies that share an id or have none, and others with such ids.
    text = " ".join(f"w{n}" for n in range(60))
    copies = [(3, text), (1, text + " a"), (1, text + " b"), (None, text + " c")]
    others = [(None, "a text without an id"), (None, None), (2, "one of two texts"), (2, "the other has its id")]
    kept = list(map(tuple, ngram_join.keep_one_of_each(spark.createDataFrame(copies + others, "doc_id long, text string")).collect()))
    assert Counter(one for one in kept if one not in copies) == Counter(others)
    assert [doc_id for doc_id, _ in filter(copies.__contains__, kept)] == [1]
    odd = ngram_join.keep_one_of_each(odd_documents)
    assert odd.columns == odd_documents.columns
    # Of three equal texts with another case and two long ones, one each stays.
    assert sorted(row.doc_id or 0 for row in odd.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11]


def test_shards_are_even_and_keep_equal_texts_together(spark, medium):
    found = queries.document_shards(spark, medium).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 40
    assert sizes.max() - sizes.min() <= found["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    texts = found.groupby(["text_crc32", "size"]).agg(bytes=("size", "sum"), shards=("shard", "nunique"))
    assert (texts["shards"][texts["bytes"] <= sizes.mean()] == 1).all()


def test_a_text_too_common_for_a_shard_is_spread(spark):
    texts = [(n, "the same text" if n % 3 == 0 else f"text {n}") for n in range(6000)]
    found = sharding.shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() <= 1.05 * sizes.mean()


def test_shards_of_odd_rows(odd_documents):
    found = sharding.shard_documents(odd_documents, 3).toPandas()
    texts = [row.text or "" for row in odd_documents.collect()]
    assert sorted(zip(found["size"], found["text_crc32"], strict=True)) == sorted(
        (len(text.encode()) + 16, zlib.crc32(text.encode())) for text in texts)


def test_written_shards_hold_every_row_once(spark, odd_documents):
    sharding.write_shards(odd_documents, path := new_work_dir(spark, "shards"), 3)
    found = spark.read.parquet(path)
    assert Counter(map(tuple, found.select(*odd_documents.columns).collect())) == Counter(map(tuple, odd_documents.collect()))
    slots = found.select("shard", "slot").toPandas()
    assert all(sorted(one) == list(range(len(one))) for _, one in slots.groupby("shard")["slot"])


def plain_spans(text):
    """The base forms as patterns that scan the text once."""
    found = []

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    for kind, (pattern, sound) in forms.items():
        found += [(kind, *match.span()) for match in re.finditer(pattern, text) if sound(match)]
    return found


def plain_found(text):
    return [span[:3] for span in pii.find_spans(text) if span.plain and span.kind in pii.KINDS[:4]]


@given(st.text(alphabet="a1+@. -_(92", max_size=60))
@settings(max_examples=1000, deadline=None)
def test_personal_data_has_all_plain_forms(text):
    assert plain_found(text) == plain_spans(text)


def test_personal_data_of_all_documents(spark, medium):
    texts = dict(map(tuple, spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()))
    for row in queries.personal_data(spark, medium).collect():
        spans = plain_spans(texts[row.doc_id])
        assert plain_found(texts[row.doc_id]) == spans
        assert row.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % span for span in spans).encode()).hexdigest()
        counts = Counter(kind for kind, _, _ in spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [counts[kind] for kind in pii.KINDS[:4]]


def test_context_decides_on_loose_forms():
    # Invented numbers: a 15-digit card, a telephone number without its country, a bank account.
    assert [s.kind for s in pii.find_spans("my card 378282246310005 is new")] == ["card"]
    assert pii.find_spans("lot 378282246310005") == []
    assert [s.kind for s in pii.find_spans("call 555-010-2345 today")] == ["phone"]
    assert [s.kind for s in pii.find_spans("to GB82 WEST 1234 5698 7654 32 please")] == ["iban"]
    assert pii.find_spans("GB83 WEST 1234 5698 7654 32") == [] and pii.find_spans(None) == []


def test_account_numbers_end_where_their_country_says():
    # Invented bank accounts before words and numbers that could be part of them.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for after in (" Please", " BIC", " 2024", " 5", "", ".", " X"):
        found = [s[:3] for s in pii.find_spans(german + after) if s.kind == "iban"]
        assert found == [("iban", 0, len(german))], after
    both = [s for s in pii.find_spans(f"{german} {british} AND") if s.kind == "iban"]
    assert [(s.start, s.end) for s in both] == [(0, 27), (28, 55)]
    assert not [s for s in pii.find_spans(german + "7 and " + british + "X") if s.kind == "iban"]


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert pii.with_personal_data(odd_documents, name="lang").count() == odd_documents.count()
    assert len(pii.find_spans("9" * 50_000 + " " + "a@" * 5_000)) == 0
    for operator in (exact_dedup.duplicate_groups, exact_dedup.drop_duplicates, packing.pack_documents,
                     sharding.shard_documents, ngram_join.link_documents, pii.with_personal_data):
        assert operator(no_documents).count() == 0, operator.__name__


def test_tokenizer_dir_is_set():
    assert os.path.exists(tokens.tokenizer_path())


# Column names that the stages use themselves, in documents made up for the test.
CLASHING = ["_digest", "_id", "_toxicity", "_row", "row", "document", "shard", "slot", "size", "copies", "score", "id", "_marked", "word", "n"]


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_every_column_of_every_row(spark, tmp_path, odd_documents, no_documents, stage):
    work = dict(corpus_pipeline.STAGES)[stage]
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0), (9, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    documents = odd_documents.withColumns({name: F.concat(F.lit(name), F.length("text")) for name in CLASHING if name not in ("size", "copies")})
    found = work(spark, documents, str(tmp_path))
    assert found.columns == documents.columns
    rows = found.collect()
    assert rows and set(rows) <= set(documents.collect())
    assert work(spark, no_documents, str(tmp_path)).columns == no_documents.columns
    assert work(spark, no_documents, str(tmp_path)).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, ngram_join.keep_one_of_each])
def test_dropping_copies_does_not_shuffle_texts(spark, medium, drop):
    kept = drop(spark.read.parquet(f"{medium}/documents.parquet"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    # What is dealt out by hash are the marks of the dropped rows alone.
    dealt = re.findall(r"hashpartitioning\((\w+)", plan)
    assert dealt and set(dealt) == {"_groupingexpression"}


def test_rows_are_left_out_exactly_with_few_marks(spark, monkeypatch):
    monkeypatch.setattr(removal, "MARKS", 8)
    monkeypatch.setattr(removal.F, "broadcast", lambda table: table)
    rows = removal.numbered(spark.range(1000).withColumn("row", F.col("id") * 2))
    dropped = rows.filter(F.col("document.id") % 10 == 3)
    assert sorted(row.id for row in removal.without_rows(rows, dropped).collect()) == [n for n in range(1000) if n % 10 != 3]
