"""Cheapest repair of chat conversations whose turns are missing, repeated or cut off.

A sound conversation is an optional system turn, then user and assistant turns by
turns, and ends with the assistant. The cheapest edits come from a Viterbi search: for every
state that the repaired turns can be in, the best edits so far survive. Their
backpointers form a tree, in which each edit counts the later ones that build on it.
As soon as all survivors share an edit it is final and leaves memory, so a task holds
only the part of a conversation that is still open. A state from which another one
is always cheaper to go on from doesn't survive.

Of equally cheap edits those whose initials come first in the alphabet win, over the whole
conversation. Inserted turns count to the turn that follows, so no turn's initials begin
those of another choice. The order of two survivors therefore never changes once they
differ, and each carries its place in the order of all complete open edits.

Turns are sorted into ranges, and a range may begin or end within a conversation. Such a
part is first searched from every state it may begin in, which gives a few
numbers for each; these tell in which states the parts of the best repair meet.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewise.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a cut-off turn costs if it stays.
TRUNCATED = 3
FAULTS = ("blank", "duplicate", "truncated")

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Initials of two roles that may follow each other.
LEGAL = ("su", "ua", "au")
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert so that a conversation can end in a state.
_CLOSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: The most that going on from the first state can cost more than from the second.
_DETOUR = {(EMPTY, SYSTEM): 0, (EMPTY, USER): 3, (EMPTY, ASSISTANT): 0, (SYSTEM, EMPTY): 6, (SYSTEM, USER): 3,
           (SYSTEM, ASSISTANT): 6, (USER, EMPTY): 7, (USER, SYSTEM): 3, (USER, ASSISTANT): 3,
           (ASSISTANT, EMPTY): 4, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 3}
#: Parts of every join key, so that one that many turns share is spread.
SALTS = 32
#: Turns between two looks for edits that are final, at least.
LOOK_EVERY = 32
#: Rows that a task writes at a time.
BATCH = 5_000


@functools.cache
def _choices(state: int, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """What can be done with a turn from a state: (initials of the edits, cost, next state)."""
    found = []
    for inserted in range(3):
        if inserted:
            state = ASSISTANT if state == USER else USER
        before, cost = INSERT * inserted, COSTS[INSERT] * inserted
        found.append((before + DELETE, cost + COSTS[DELETE], state))
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED if fault else 0
            if (state, initial) in _NEXT:
                found.append((before + KEEP, cost + COSTS[KEEP], _NEXT[state, initial]))
            found.append((before + REROLE, cost + COSTS[REROLE], ASSISTANT if state == USER else USER))
    return found


@functools.lru_cache(maxsize=100_000)
def advance(survivors: tuple[tuple[int, int, int, int], ...], initial: str, fault: str | None):
    """The survivors after one more turn, and of which survivor and edits each comes.

    A survivor is (first state, state, cost, order): the best edits from a first state to a
    state, with their place in the alphabetical order of all survivors' edits.
    """
    best: dict[tuple[int, int], tuple] = {}
    for index, (first, state, cost, order) in enumerate(survivors):
        for edits, more, then in _choices(state, initial, fault):
            option = (cost + more, (order, edits), index)
            if (first, then) not in best or option < best[first, then]:
                best[first, then] = option
    kept = {key: option for key, option in best.items()
            if all(option[0] <= best[key[0], other][0] + detour for (other, state), detour in _DETOUR.items()
                   if state == key[1] and (key[0], other) in best)}
    orders = {edits: place for place, edits in enumerate(sorted({option[1] for option in kept.values()}))}
    return (tuple((first, state, cost, orders[edits]) for (first, state), (cost, edits, _) in kept.items()),
            tuple((index, edits[1]) for _, edits, index in kept.values()))


class _Edit:
    """An edit in the tree: what it builds on, and how many survivors and edits build on it."""

    __slots__ = ("before", "edits", "turn", "users")

    def __init__(self, before: _Edit | None, edits: str, turn: tuple | None):
        self.before, self.edits, self.turn, self.users = before, edits, turn, 1
        if before:
            before.users += 1

    def release(self) -> None:
        """Drop a survivor, and with it all edits that only it needed."""
        edit = self
        edit.users -= 1
        while edit.before and not edit.users:
            edit.before, edit = None, edit.before
            edit.users -= 1


def _path(leaf: _Edit) -> list[_Edit]:
    """The open edits from a survivor back to the last final one."""
    path = [leaf]
    while path[-1].before:
        path.append(path[-1].before)
    return path


def _step(survivors: tuple, turn: tuple):
    """``advance`` with costs from the cheapest survivor on, so that equal situations are known again."""
    least = min(cost for _, _, cost, _ in survivors)
    return least, *advance(tuple((first, state, cost - least, order) for first, state, cost, order in survivors), *turn[:2])


def cheapest_edits(turns: Iterator[tuple], first: int = EMPTY, last: int | None = None) -> Iterator[tuple[str, tuple | None]]:
    """Each turn with the initials of its edits, as soon as they are final.

    A turn begins with its role's initial and its fault. The turns begin in state ``first``
    and end in ``last``; without that the conversation is closed, and turns to insert at
    its end come with None.
    """
    survivors, leaves = ((first, first, 0, 0),), [_Edit(None, "", None)]
    seen = given = 0
    look = LOOK_EVERY
    for turn in turns:
        _, survivors, origins = _step(survivors, turn)
        before, leaves = leaves, [_Edit(leaves[index], edits, turn) for index, edits in origins]
        for leaf in before:
            leaf.release()
        seen += 1
        if seen >= look:
            path = _path(leaves[0])
            while len(path) > 1 and path[-1].users == 1:
                path.pop()
                path[-1].before = None
                given += 1
                yield path[-1].edits, path[-1].turn
            # Long open parts are looked through less often.
            look = seen + max(LOOK_EVERY, (seen - given) // 2)
    ends = [(cost + COSTS[INSERT] * _CLOSING[state], order, index, state)
            for index, (_, state, cost, order) in enumerate(survivors) if last in (None, state)]
    _, _, chosen, state = min(ends)
    for edit in reversed(_path(leaves[chosen])[:-1]):
        yield edit.edits, edit.turn
    if last is None and _CLOSING[state]:
        yield INSERT * _CLOSING[state], None


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Sorted rows grouped by their first columns, without these."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for key, group in itertools.groupby(rows, key=lambda row: row[:keys]):
        yield key, (row[keys:] for row in group)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some, strict=True), schema, strict=True)],
                                         schema=schema)


def _search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The survivors of each part of a conversation, from every state it may begin in."""
    for (part, conversation), turns in _grouped(batches, 2):
        survivors, total = tuple((state, state, 0, 0) for state in range(4)), 0
        for turn in turns:
            least, survivors, _ = _step(survivors, turn)
            total += least
            initial = turn[0] or " "
        yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": conversation, "initial": initial, "survivors": [
            [first, state, cost + total, order] for first, state, cost, order in survivors]}])


def _join_parts(parts: list[tuple]) -> dict[tuple, tuple[int, int | None, str]]:
    """For each part of a cut conversation: first state, last state and the initial before it.

    ``parts`` holds (range, conversation, last initial, survivors from every first state).
    """
    plans, by_conversation = {}, {}
    for part in sorted(parts, key=lambda part: part[0]):
        by_conversation.setdefault(part[1], []).append(part)
    for conversation, mine in by_conversation.items():
        best, steps = {EMPTY: (0, 0)}, []
        for _, _, _, survivors in mine:
            options = {}
            for first, state, cost, order in survivors:
                if first in best:
                    option = (best[first][0] + cost, (best[first][1], order), first)
                    options[state] = min(options.get(state, option), option)
            orders = {order: place for place, order in enumerate(sorted({option[1] for option in options.values()}))}
            best = {state: (cost, orders[order]) for state, (cost, order, _) in options.items()}
            steps.append({state: first for state, (_, _, first) in options.items()})
        last = min(best, key=lambda state: (best[state][0] + COSTS[INSERT] * _CLOSING[state], best[state][1]))
        end = None
        for place in range(len(mine) - 1, -1, -1):
            first = steps[place][last]
            plans[mine[place][0], conversation] = first, end, mine[place - 1][2] if place else ""
            last = end = first
    return plans


def _edit_turns(plans: dict, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work: the edits of its conversations, one row each, in order."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        count = itertools.count()
        for (part, conversation), turns in _grouped(batches, 2):
            state, last, before = plans.get((part, conversation), (EMPTY, None, ""))
            for edits, turn in cheapest_edits(turns, state, last):
                for edit in edits:
                    initial, fault, row, number = turn if turn and edit != INSERT else ("", None, None, None)
                    illegal, cost = False, COSTS[edit]
                    if edit != INSERT:
                        illegal = bool(before) and before + initial not in LEGAL
                        before = initial or " "
                        cost += TRUNCATED if fault == "truncated" and edit != DELETE else 0
                    role = None
                    if edit == KEEP:
                        state = _NEXT[state, initial]
                    elif edit != DELETE:
                        state = ASSISTANT if state == USER else USER
                        role = _ROLES[state]
                    yield conversation, (part << 33) + next(count), edit, row, number, fault, illegal, role, cost

    return lambda batches: _batches(rows(batches), schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The edits that make every conversation sound at the least cost, one row each.

    ``turns`` has a conversation's id, turn, role and text. Its turns are taken by number, nulls
    first, ties by role and text. A turn has at most one fault: blank, duplicate (its role and text came
    earlier in the conversation) or truncated (its last visible character ends no sentence).
    Keeping a turn costs nothing, a new role 3, deleting it 4 (blank and duplicate ones always go),
    inserting an empty turn 3, and a truncated turn that stays 3 more.

    Returns the id, ``place`` (which sorts a conversation's edits), ``edit`` (K keep, R new role,
    D delete, I insert), the turn's number, ``fault``, ``illegal`` (its role can't follow the one
    before), ``cost``, and ``role`` and ``text`` after the edit (null if deleted).
    A null role or text counts as empty; rows without an id form one conversation.
    """
    types = {name: turns.schema[name].dataType.simpleString() for name in (id_col, "turn")}
    rows = cut_lineage(turns.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("conv_id"), "turn",
                                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    # The last visible character decides, so a text is trimmed of the six kinds of white space.
    seen = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    light = rows.select("row", "conv_id", "turn", F.left("role", F.lit(20)).alias("role"), F.left("role", F.lit(1)).alias("initial"),
                        F.left("text", F.lit(20)).alias("begin"), F.xxhash64("text").alias("hash"),
                        F.xxhash64("role", "text").alias("content"), F.xxhash64(F.lit(1), "text", "role").alias("content_2"),
                        (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(*".!?")).alias("open"))
    # Only contents that occur more than once are joined; nulls come first in the order of turns.
    key = ["conversation", "content", "content_2"]
    light = light.withColumn("conversation", F.xxhash64("conv_id", F.col("conv_id").isNull()))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    first = light.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct("turn", "row")).alias("first"))
    first = first.filter("copies > 1").select(*key, F.col("first.row").alias("first"), salts.alias("salt"))
    light = light.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(first, [*key, "salt"], "left")
    fault = (F.when(F.col("blank"), FAULTS[0]).when(F.col("first") != F.col("row"), FAULTS[1]).when(F.col("open"), FAULTS[2]))
    order = ["conv_id", "turn", "role", "begin", "hash", "row"]
    ordered = cut_lineage(light.select(*order, "initial", fault.alias("fault")).repartitionByRange(*order).sortWithinPartitions(*order)
                          .select(F.spark_partition_id().cast("long").alias("part"), "conv_id", "initial", "fault", "row", "turn"))

    # No more conversations are cut than there are ranges.
    cut = ordered.groupBy("conv_id").agg(F.min("part").alias("from"), F.max("part").alias("to")).filter("`from` < `to`")
    cut = F.broadcast(cut.select(F.col("conv_id").alias("cut_id")))
    parts = ordered.join(cut, F.col("conv_id").eqNullSafe(F.col("cut_id")), "left_semi").mapInArrow(
        _search_parts, f"part long, conv_id {types[id_col]}, initial string, survivors array<array<long>>").collect()
    schema = (f"conv_id {types[id_col]}, place long, edit string, row long, turn {types['turn']}, fault string, "
              "illegal boolean, new_role string, cost long")
    edits = ordered.mapInArrow(_edit_turns(_join_parts(parts), to_arrow_schema(StructType.fromDDL(schema))), schema)
    return edits.join(rows.select("row", "role", "text"), "row", "left").select(
        F.col("conv_id").alias(id_col), "place", "edit", "turn", "fault", "illegal", "cost",
        F.when(F.col("edit") != DELETE, F.coalesce("new_role", "role")).alias("role"),
        F.when(F.col("edit") != DELETE, F.coalesce("text", F.lit(""))).alias("text"))


def summarize_repairs(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per repaired conversation, read turn by turn, so that none has to fit in memory.

    Returns the id, ``gaps`` (turn numbers missing between the first and the last), how many
    turns are ``blank``, ``duplicate``, ``truncated`` and ``illegal``, the ``cost``, the
    edits' initials as ``audit``, and the SHA-256 of the repaired turns, ``role:text`` a line.
    """
    kind = edits.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conversation,), rows in _grouped(batches, 1):
            digest, audit, counts, illegal, total = hashlib.sha256(), [], dict.fromkeys(FAULTS, 0), 0, 0
            first = last = None
            distinct = lines = 0
            for edit, turn, fault, wrong, cost, role, text in rows:
                audit.append(edit)
                illegal, total = illegal + wrong, total + cost
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                if edit != DELETE:
                    digest.update(("\n" * bool(lines) + f"{role}:{text}").encode())
                    lines += 1
            gaps = last - first + 1 - distinct if distinct else 0
            yield conversation, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()

    rows = edits.select(id_col, "edit", "turn", "fault", "illegal", "cost", "role", "text", "place")
    rows = rows.repartition(id_col).sortWithinPartitions(id_col, "place").drop("place")
    return rows.mapInArrow(lambda batches: _batches(summaries(batches), arrow), schema).withColumnRenamed("id", id_col)
