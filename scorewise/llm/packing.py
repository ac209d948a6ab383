"""Packing documents of different lengths into sequences of one length.

Linear grouping: the long pieces are sorted and cut into groups of equal
size, and each counts as long as the longest of its group. With so few lengths
the fullest fillings of a sequence can be searched for exactly; each is used as
often as the groups allow. The actual pieces then take their groups' places,
and the short ones go, longest first, where they leave the least room.

Only the number of pieces of each length matters for this, at most one number
per token of a sequence, so the plan is made on the driver at any corpus size.
Spark counts the lengths, numbers the pieces of each length and looks up every
piece's place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.llm.numbering import number_rows
from scorewise.llm.tokens import END_ID, KNOWN_WORDS, encoder, tokenizer_path
from scorewise.llm.workers import lean
from scorewise.session import cut_lineage

SEQUENCE_TOKENS = 1024
#: Numbers of groups to try; the plan with the fewest sequences is used.
GROUP_COUNTS = (16, 48, 128)
#: Documents whose ids are held at a time.
ROWS = 1000
#: Pieces up to this share of a sequence are short ones.
SHORT_SHARE = 1 / 8

#: Sequences filled alike: the pieces' lengths, and how many such sequences there are.
Filling = tuple[tuple[int, ...], int]


def _fullest(room: int, lengths: list[int], left: list[int]) -> list[int]:
    """Groups whose lengths fill ``room`` best, a group as often as it has pieces left.

    Bit n of ``sums[g]`` says that pieces of the first g groups can take n tokens.
    """
    mask, sums = (1 << (room + 1)) - 1, [1]
    for length, count in zip(lengths, left, strict=True):
        reach = sums[-1]
        for _ in range(min(count, room // length)):
            more = (reach | reach << length) & mask
            if more == reach:
                break
            reach = more
        sums.append(reach)
    taken, at = [], sums[-1].bit_length() - 1
    for group in range(len(lengths) - 1, -1, -1):
        while not sums[group] >> at & 1:
            taken.append(group)
            at -= lengths[group]
    return taken


def _pack_long(counts: list[tuple[int, int]], room: int, groups: int) -> list[Filling]:
    """Fill sequences with long pieces; ``counts``: (length, pieces), longest first."""
    size = -(-sum(count for _, count in counts) // groups)
    members: list[list[list[int]]] = [[]]
    free = size
    for length, count in counts:
        while count:
            if not free:
                members.append([])
                free = size
            members[-1].append([length, part := min(free, count)])
            free, count = free - part, count - part
    lengths = [group[0][0] for group in members]
    left = [sum(count for _, count in group) for group in members]
    filled: list[Filling] = []
    for longest in range(len(members)):
        while left[longest]:
            left[longest] -= 1
            used = [longest, *_fullest(room - lengths[longest], lengths, left)]
            left[longest] += 1
            times = min(left[group] // used.count(group) for group in set(used))
            for group in used:
                left[group] -= times
            while times:  # the actual pieces of the groups, as long as their lengths stay the same
                fronts = [members[group][0] for group in used]
                run = min([times, *(m[1] // sum(x is m for x in fronts) for m in fronts)])
                if run:
                    taken = [m[0] for m in fronts]
                    for m in fronts:
                        m[1] -= run
                else:  # a length runs out within this sequence
                    run, taken = 1, []
                    for group in used:
                        front = next(m for m in members[group] if m[1])
                        taken.append(front[0])
                        front[1] -= 1
                filled.append((tuple(taken), run))
                times -= run
                for group in set(used):
                    members[group] = [m for m in members[group] if m[1]]
    return filled


def _add_short(filled: list[Filling], counts: list[tuple[int, int]], room: int) -> list[Filling]:
    """Best fit: each short piece, longest first, where the least room stays."""
    by_room: dict[int, list[Filling]] = defaultdict(list)
    for lengths, times in filled:
        by_room[room - sum(lengths)].append((lengths, times))
    for length, count in counts:
        fitting = sorted(free for free in by_room if free >= length and by_room[free])
        while count:
            while fitting and not by_room[fitting[0]]:
                fitting.pop(0)
            if not fitting:
                each = room // length
                for pieces, times in ((each, count // each), (count % each, 1)):
                    if pieces and times:
                        by_room[room - pieces * length].append(((length,) * pieces, times))
                break
            free = fitting[0]
            lengths, times = by_room[free].pop()
            used = min(count, times)
            if times > used:
                by_room[free].append((lengths, times - used))
            by_room[free - length].append(((*lengths, length), used))
            if free - length >= length and free - length not in fitting:
                fitting.insert(0, free - length)
            count -= used
    return [one for fillings in by_room.values() for one in fillings]


def plan_packing(counts: dict[int, int], room: int = SEQUENCE_TOKENS,
                 group_counts: tuple[int, ...] = GROUP_COUNTS) -> list[Filling]:
    """How to fill sequences of ``room`` tokens with so many pieces of each length."""
    ordered = sorted(counts.items(), reverse=True)
    long = [one for one in ordered if one[0] > room * SHORT_SHARE]
    short = [one for one in ordered if one[0] <= room * SHORT_SHARE]
    plans = [_add_short(_pack_long(long, room, groups) if long else [], short, room)
             for groups in group_counts]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _places(plan: list[Filling]) -> tuple[np.ndarray, ...]:
    """Runs of pieces of one length that go to sequences in a row.

    Arrays of each run's length, the number of its first piece among the
    pieces of that length, its first sequence and its place in the sequences.
    """
    runs, seen, sequence = [], defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append((length, seen[length], sequence, offset))
            seen[length] += times
            offset += length
        sequence += times
    runs.sort()
    return tuple(np.array(runs, dtype=np.int64).reshape(-1, 4).T)


def cut_pieces(documents: DataFrame, id_col: str, text_col: str, path: str, room: int,
               end_id: int, keep_ids: bool, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Each document's pieces: id, piece, start, length, ids_crc32 and, if asked for, ids, compressed with zstandard."""
    kind = documents.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, kind), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.BinaryType())] if keep_ids else [])])
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, squeeze = encoder(path, known_words), zstandard.ZstdCompressor(level=1).compress
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            rows, columns = [], ([], [], [], [], [])
            for row, text in enumerate(batch.column(1)):
                ids = tokens.encode(text.as_py()) + end
                total = len(ids) // 4
                begin, stop, piece = 0, total % room or room, 0
                while begin < total:
                    part = ids[4 * begin:4 * stop]
                    rows.append(row)
                    made = (piece, begin, stop - begin, zlib.crc32(part), squeeze(part) if keep_ids else None)
                    for column, value in zip(columns, made, strict=True):
                        column.append(value)
                    begin, stop, piece = stop, stop + room, piece + 1
            made = [pa.array(column, kind) for column, kind in
                    zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *made[:5 if keep_ids else 4]],
                schema.fieldNames())

    return documents.select(id_col, text_col).mapInArrow(lean(cut), schema)


def pack_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, room: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, keep_ids: bool = False,
                   known_words: int = KNOWN_WORDS) -> DataFrame:
    """Pack whole documents into as few sequences of ``room`` tokens as the plan finds.

    A document is its token ids and ``end_id``; only one longer than ``room``
    is cut, into pieces of ``room`` tokens after a first one with the rest. Returns
    one row per piece: the document's id, ``piece`` (from 0), ``start`` (its
    tokens before the piece), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place in the sequence), and with ``keep_ids`` the ids as
    little-endian unsigned 32-bit numbers.

    A null or empty text is its end id alone. Every row is a document of its
    own, also if its id is null or comes again. No rows give no pieces. Other
    columns are not read. Python workers remember the ids of up to ``known_words``
    words: fewer take less memory and more time, and give the same ids.
    """
    pieces = cut_lineage(cut_pieces(documents, id_col, text_col, tokenizer_path(tokenizer),
                                    room, end_id, keep_ids, known_words))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    lengths, firsts, sequences, offsets = _places(plan_packing(counts, room))
    # One sortable number for a length and a number within it.
    begins = (lengths << 44) + firsts
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            number = batch.column("_number").to_numpy()
            run = np.searchsorted(begins, (batch.column("length").to_numpy() << 44) + number, "right") - 1
            made = [pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])]
            columns = batch.columns[:-1]
            if keep_ids:  # written to disk and shuffled in less than half of their size
                columns[-1] = pa.array([expand(ids.as_py()) for ids in columns[-1]], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, *made], schema.fieldNames())

    numbered = number_rows(pieces, ["length"], [id_col, "piece", "ids_crc32"], "_number")
    return numbered.select(*pieces.columns, F.col("_number")).mapInArrow(lean(place), schema)
