"""Near-duplicate documents: an exact Jaccard join of word shingle sets.

Two documents are linked when their sets of distinct word shingles have a
Jaccard similarity of at least SHARE. The join treats sets by size:

* Small sets list all their subsets of the size that a link needs. Documents
  with a common subset are linked, nothing is left to verify.
* Large sets go to inverted lists, but only with the rarest part of their
  shingles: two similar sets must meet there several times. Pairs that do are
  verified on the whole sets. Where a shingle stands in a set's order tells how many
  shingles the partner lacks at least, which rules out most pairs that only have a passage in common.

The boundary lies where listing subsets gets dearer than postings. Equal sets are one
class from the start. In the lists every class is first paired with a few
partners, in rounds that each join more of a group of near copies; what these links
connect needs no further pairs, and only pairs that are still apart are counted and
verified. So many near copies of one text cost a few comparisons for each
copy, and still no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewise.llm.components import connected_components
from scorewise.llm.removal import numbered, with_marks, without_rows, written
from scorewise.llm.words import mix, sequences, shingle_sets, text_runs, word_hashes
from scorewise.llm.workers import lean, lean_group

SHINGLE_WORDS = 5
#: Least similarity, in hundredths.
SHARE = 75
#: A posting is sorted, paired and often verified: it costs about as much as so many subsets.
POSTING_COST = 8
#: Counters for how common a shingle is; several shingles share one.
SLOTS = 1 << 20
SLOT_BLOCKS = 64
ADDING_STEPS = 256
#: Near copies that are compared with their common partner in one run.
COMPARED = 256
#: Rounds that link each class to other components, and the partners it is compared with in each.
ROUNDS = 2
PARTNERS = 3
#: Similar sets meet in this share of a set's size more postings than one.
MEETINGS = 1 / 32
POSTINGS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 48
#: Rows whose sets are described at a time.
ROWS = 1000
#: Pairs of a list that are counted at a time.
PAIRS = 500_000


def needed_overlap(a, b, share: int):
    """Common shingles that two sets of these sizes need."""
    return -(-(share * (a + b)) // (100 + share))


def _partners(size: int, share: int) -> range:
    return range(-(-size * share // 100), size * 100 // share + 1)


def small_boundary(share: int) -> int:
    """The greatest size up to which subsets are cheaper than postings."""
    size = 1
    while True:
        subsets = sum(comb(size, overlap) for other in _partners(size, share)
                      if (overlap := needed_overlap(size, other, share)) <= size)
        if subsets > POSTING_COST * (size - needed_overlap(size, size, share) + 1) and size > 1:
            return size - 1
        size += 1


def _subsets(shingles: np.ndarray, share: int) -> Iterator[tuple[int, bool]]:
    """Keys of a small set's subsets, and whether it is the smaller partner there.

    Sets with a common key are all linked to its smaller partners.
    """
    size = len(shingles)
    for other in _partners(size, share):
        low, high = min(size, other), max(size, other)
        for subset in combinations(shingles, needed_overlap(low, high, share)):
            part = sequences(np.array([low, high], dtype=np.uint64), 2)[0]
            total = np.array([part], dtype=np.uint64)
            for shingle in subset:
                total = mix(total + shingle)
            yield int(total.view(np.int64)[0]), size == low


def _commonness(documents: DataFrame, text_col: str, words: int) -> np.ndarray:
    """How common the shingles of each slot are, over all documents: 0 to 31, in powers of two."""
    width = SLOTS // SLOT_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_runs(batch.column(0)):
                hashes = sequences(word_hashes(data, offsets)[0], words)
                total += np.bincount((hashes & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLOT_BLOCKS)), pa.array([total[at:at + width].tobytes() for at in range(0, SLOTS, width)])],
            ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), dtype=np.int64) for counts in table["counts"])
        return pa.table({"block": table["block"][:1], "counts": [total.tobytes()]})

    counts = documents.select(text_col).mapInArrow(lean(count), "block long, counts binary")
    # In two steps, so that no task adds up all tasks' counters.
    kind, step = "block long, counts binary", F.pmod(F.spark_partition_id(), F.lit(ADDING_STEPS))
    counts = counts.groupBy("block", step.alias("step")).applyInArrow(add, kind).groupBy("block").applyInArrow(add, kind)
    blocks = counts.orderBy("block").collect()
    if not blocks:
        return np.zeros(SLOTS, dtype=np.uint8)
    total = np.concatenate([np.frombuffer(row["counts"], dtype=np.int64) for row in blocks])
    return np.clip(np.log2((total + 1) / (total.mean() + 1)) + 1, 0, 31).astype(np.uint8)


def _digest(shingles: np.ndarray) -> int | None:
    """A number for a set that isn't empty: equal sets have equal ones."""
    total = mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))
    return int(total.view(np.int64)[0]) if len(shingles) else None


def _describe(documents: DataFrame, id_col: str, text_col: str, words: int, share: int) -> DataFrame:
    """Each document's set size and digest, a small set's subsets and a large
    one's rarest shingles: as many as similar sets need to meet in."""
    small, common = small_boundary(share), _commonness(documents, text_col, words)
    kind = documents.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = common.astype(np.uint64) << np.uint64(59)
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            sizes, digests, subsets, rarest = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                size = len(shingles)
                sizes.append(size)
                digests.append(_digest(shingles))
                subsets.append([{"key": key, "smaller": smaller} for key, smaller in _subsets(shingles, share)]
                               if 0 < size <= small else None)
                if size * 100 <= small * share:  # no partner is large
                    rarest.append(None)
                    continue
                order = level[shingles & np.uint64(SLOTS - 1)] | shingles >> np.uint64(5)
                length = min(size - -(-size * share // 100) + _meetings(size), size)
                rarest.append(np.sort(np.partition(order, length - 1)[:length]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("smaller", pa.bool_())]))),
                 pa.array(rarest, pa.binary())], ["id", "size", "digest", "subsets", "rarest"])

    return written(documents.select(id_col, text_col).mapInArrow(
        lean(describe), f"id {kind}, size long, digest long, subsets array<struct<key: long, smaller: boolean>>, rarest binary"), "sets")


def _meetings(size):
    """Postings in which a set of this size meets each similar one."""
    return np.maximum(1, (size * MEETINGS)).astype(np.int64) if isinstance(size, np.ndarray) else max(1, int(size * MEETINGS))


def _small_links(classes: DataFrame) -> DataFrame:
    """Links between sets that share a subset."""
    keys = classes.filter("subsets is not null").select("digest", F.explode("subsets").alias("subset")).select(
        "digest", "subset.key", "subset.smaller")
    smallest = keys.filter("smaller").groupBy("key").agg(F.min("digest").alias("b"))
    return keys.join(smallest, "key").select(F.col("digest").alias("a"), "b").filter("a != b").distinct()


def _meeting_pairs(postings: DataFrame, share: int, buckets: int, turn: int | None = None) -> DataFrame:
    """Pairs of classes with different labels and in how many lists they meet: a, b, least (lists needed), n.

    ``postings`` has digest, size, label and rarest. With a ``turn`` each class is paired with one
    member of each list only, else these are all pairs. That member has the fewest rarer shingles, so
    among near copies it has changed least and is similar to most; the next turn takes the next one.
    """
    columns = {"digest": np.int64, "size": np.int32, "label": np.int64}
    # The smaller set of a similar pair lacks no more than this part of its shingles, in 256ths.
    early = 256 * (100 - share) // (100 + share)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = batch.column("rarest").to_pylist()
            counts = np.array([len(one) // 8 for one in rarest], dtype=np.int64)
            shingles, owner = mix(np.frombuffer(b"".join(rarest), dtype=np.uint64)), np.repeat(np.arange(len(counts)), counts)
            classes = {name: batch.column(name).to_numpy().astype(kind) for name, kind in columns.items()}
            size = classes["size"].astype(np.int64)
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(counts) - counts, counts)
            lacks = np.maximum(place + 1 - _meetings(size)[owner], 0) * 256 // size[owner]
            bucket = (shingles % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            # The bucket and half of the hash tell shingles apart well enough to find candidates.
            shingles, lacks, owner = (shingles[order] >> np.uint64(32)).astype(np.uint32), lacks[order].astype(np.uint8), owner[order]
            filled, packed = np.flatnonzero(np.diff(cuts)), []
            for at in filled:
                # The order is stable: a class's shingles of one bucket stand together.
                part = slice(cuts[at], cuts[at + 1])
                rows, many = np.unique(owner[part], return_counts=True)
                packed.append([one.tobytes() for one in (shingles[part], lacks[part], many.astype(np.int32),
                                                         *(one[rows] for one in classes.values()))])
            names = ["shingle", "lacks", "many", *columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int64()), *(pa.array([one[at] for one in packed], pa.binary()) for at in range(len(names)))],
                ["bucket", *names])

    def meet(table: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)

        shingle, lacks, many = column("shingle", np.uint32), column("lacks", np.uint8), column("many", np.int32)
        classes = {name: np.repeat(column(name, kind), many) for name, kind in columns.items()}
        digest, size, label = classes["digest"], classes["size"].astype(np.int64), classes["label"]
        late = lacks > early
        order = np.lexsort((digest, label, late, shingle) if turn is None else (digest, lacks, shingle))
        shingle, lacks, late, digest, label, size = (one[order] for one in (shingle, lacks, late, digest, label, size))
        places, found = np.arange(len(shingle)), []
        new_list = np.diff(shingle.astype(np.int64), prepend=-1) != 0

        def keep(a: np.ndarray, b: np.ndarray) -> None:
            common = needed_overlap(size[a], size[b], share)
            fits = ((label[a] != label[b]) & (np.minimum(size[a], size[b]) >= common)
                    & (lacks[a] * size[a] <= 256 * (size[a] - common)) & (lacks[b] * size[b] <= 256 * (size[b] - common)))
            a, b = a[fits], b[fits]
            least = np.minimum(_meetings(size[a]), _meetings(size[b]))
            # A pair's two sets can stand in either order.
            one, other = (np.minimum(digest[a], digest[b]), np.maximum(digest[a], digest[b])) if turn is None else (digest[a], digest[b])
            found.append(_counted(one, other, least, np.ones(len(a), dtype=np.int64)))

        if turn is None:
            # An early posting's partners are those behind the last early one with its label, to the end of the list.
            new_label = new_list | (np.diff(label, prepend=label[:1]) != 0) | (np.diff(late, prepend=late[:1]) != 0)
            ends, label_ends = _next(new_list), _next(new_label)
            counts = np.where(late, 0, ends - label_ends)
            busy = np.flatnonzero(counts)
            cuts = np.searchsorted(np.cumsum(counts[busy]), np.arange(PAIRS, counts.sum(), PAIRS))
            for some in np.split(busy, cuts):
                many = counts[some]
                inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                keep(np.repeat(some, many), np.repeat(label_ends[some], many) + inside)
        else:
            first = np.maximum.accumulate(np.where(new_list, places, 0))
            partner = np.minimum(first + turn, _next(new_list) - 1)
            keep(places[places != partner], partner[places != partner])
        empty = np.zeros(0, dtype=np.int64)
        pairs = _counted(*(np.concatenate(column) for column in zip(*found, strict=True))) if found else (empty,) * 4
        return pa.table(dict(zip(("a", "b", "least", "n"), map(pa.array, pairs), strict=True)))

    dealt = postings.select("rarest", *columns).mapInArrow(
        lean(deal), ", ".join(["bucket long", *(f"{name} binary" for name in ("shingle", "lacks", "many", *columns))]))
    return (dealt.groupBy("bucket").applyInArrow(lean_group(meet), "a long, b long, least long, n long")
            .groupBy("a", "b", "least").agg(F.sum("n").alias("n")))


def _next(begins: np.ndarray) -> np.ndarray:
    """For each place, where the next run begins."""
    edges = np.append(np.flatnonzero(begins), len(begins))
    return edges[np.searchsorted(edges, np.arange(len(begins)), side="right")]


def _counted(a: np.ndarray, b: np.ndarray, least: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal pairs as one, with the sum of their counts."""
    order = np.lexsort((b, a))
    a, b, least, n = a[order], b[order], least[order], n[order]
    firsts = np.flatnonzero((np.diff(a, prepend=a[:1] - 1) != 0) | (np.diff(b, prepend=b[:1] - 1) != 0))
    return a[firsts], b[firsts], least[firsts], np.add.reduceat(n, firsts) if len(firsts) else n


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, share: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    ``texts`` has id and text. The text of b comes once for COMPARED partners, and before them.
    """
    runs = pairs.groupBy("b").agg(F.ceil(F.count("*") / COMPARED).alias("runs"))
    members = pairs.join(runs, "b").select(
        F.col("a").alias("digest"), "b", F.pmod(F.xxhash64("a"), "runs").alias("run"), F.lit(1).alias("place"))
    members = members.union(runs.select(
        F.col("b").alias("digest"), "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("runs") - 1)), F.lit(0)))
    members = written(members.join(classes.select("digest", "id"), "digest"), "members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, theirs = None, None
        for batch in batches:
            links = []
            rows = zip(*(batch.column(name).to_pylist() for name in ("digest", "b", "run", "place")), strict=True)
            for (digest, b, run, place), mine in zip(rows, shingle_sets(batch.column("text"), words), strict=True):
                if _digest(mine) != digest:  # where an id comes again, another row's text has come too
                    continue
                if place == 0:
                    current, theirs = (b, run), mine
                elif current == (b, run):
                    both = len(np.intersect1d(mine, theirs, assume_unique=True))
                    if both * 100 >= share * (len(mine) + len(theirs) - both):
                        links.append((digest, b))
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (with_marks(texts, members, "id").filter("_marked").join(members, "id").select("digest", "b", "run", "place", "text")
            .repartition("b", "run").sortWithinPartitions("b", "run", "place").mapInArrow(lean(compare), "a long, b long"))


def _labelled(classes: DataFrame, labels: DataFrame) -> DataFrame:
    """The classes with the label of their component so far; one without links is its own."""
    return classes.join(labels.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "label", F.coalesce("label", "digest"))


def link_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = SHINGLE_WORDS, share: int = SHARE) -> DataFrame:
    """Find groups of documents that are connected by near-duplicate links.

    Returns one row per document: its id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, its own included. A
    text with fewer than ``words`` words has one shingle, all of them; a null or
    empty text has none and is linked with nothing. No rows give no rows. Ids must
    be unique and not null. Other columns are not read.
    """
    described = _describe(documents, id_col, text_col, words, share)
    classes = described.filter("size > 0").groupBy("digest").agg(F.min("id").alias("id"))
    one_each = written(described.join(classes, ["digest", "id"]), "classes")
    large = one_each.filter("rarest is not null")
    postings = large.agg(F.sum(F.octet_length("rarest") / 8)).first()[0] or 0
    buckets = max(LEAST_BUCKETS, int(postings // POSTINGS_PER_BUCKET))

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = written(_small_links(one_each), "links")
    labels = connected_components(links)
    for turn in range(ROUNDS):
        met = _meeting_pairs(_labelled(large, labels), share, buckets, turn).filter("n >= least / 2")
        most = Window.partitionBy("a").orderBy(F.desc("n"), "b")
        few = written(met.withColumn("rank", F.row_number().over(most)).filter(
            F.col("rank") <= PARTNERS).select("a", "b"), "pairs")
        links = written(links.union(_verified(few, one_each, texts, words, share)), "links")
        labels = connected_components(links)

    # Then all pairs that these links leave apart.
    rest = written(_meeting_pairs(_labelled(large, labels), share, buckets).filter("n >= least"), "pairs")
    labels = connected_components(links.union(_verified(rest, one_each, texts, words, share)))

    grouped = _labelled(one_each.select("digest", "id"), labels)
    smallest = grouped.groupBy("label").agg(F.min("id").alias("component_id"))
    components = grouped.join(smallest, "label").select("digest", "component_id")
    return described.select("id", "size", "digest").join(components, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with only the first of each group of near duplicates, all columns kept.

    The first is the one with the smallest id, null last. Every row is a document of its
    own, also if its id is null or comes again.
    """
    rows, document = numbered(documents), F.col("document")
    linked = link_documents(rows.select("row", document[text_col].alias("text")), "row", "text", **options)
    linked = written(linked.select("row", "component_id"), "linked")
    first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "row"))
    # A row alone in its component stays: only the others are compared by id.
    several = linked.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1").select("component_id")
    several = written(linked.join(several, "component_id").join(rows.select("row", document[id_col].alias("id")), "row"), "groups")
    kept = several.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return without_rows(rows, several.join(kept, "row", "left_anti"))
