"""Conversation repair against a search of all edits, one conversation at a time."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewise.llm import conversations as cv
from scorewise.session import cut_lineage

SPACE = " \t\n\x0b\f\r"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        rest = text.rstrip(SPACE)
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(initials, found):
    """The cheapest edits' cost and initials, tried from each turn on with plain strings."""
    @functools.cache
    def best(place, state, inserted):
        options = [(0, "")] if place == len(initials) and state in "ea" else []
        if inserted < 2:
            cost, edits = best(place, "a" if state == "u" else "u", inserted + 1)
            options.append((cost + 3, "I" + edits))
        if place < len(initials):
            cost, edits = best(place + 1, state, 0)
            options.append((cost + 4, "D" + edits))
            if found[place] in (None, "truncated"):
                more = 3 if found[place] else 0
                if state + initials[place] in ("es", "eu", "su", "ua", "au"):
                    cost, edits = best(place + 1, initials[place], 0)
                    options.append((cost + more, "K" + edits))
                cost, edits = best(place + 1, "a" if state == "u" else "u", 0)
                options.append((cost + more + 3, "R" + edits))
        return min(options, default=(10**9, ""))
    return best(0, "e", 0)


@given(st.lists(st.tuples(st.sampled_from("suaux"), st.sampled_from([None, None, None, "truncated", "blank"])), max_size=40))
@settings(max_examples=400, deadline=None)
def test_edits_are_the_cheapest_and_first_ones(turns):
    found = "".join(edits for edits, _ in cv.cheapest_edits(iter(turns)))
    assert found == plain_repair("".join(turn[0] for turn in turns), [turn[1] for turn in turns])[1]


def test_edits_leave_memory_early():
    given_out = []

    def turns():
        for n in range(20_000):
            given_out.append(n - len(done))
            yield ("u", "a", "x", "s")[n % 7 % 4], None, n

    done = []
    for edit in cv.cheapest_edits(turns()):
        done.append(edit)
    assert max(given_out) < 200 and len(done) >= 20_000


# Made-up turns: few roles and texts, so that every fault and many ties occur.
ROLES, TEXTS = ["user", "assistant", "system", "user", "assistant", "", "tool"], ["Yes.", "No", " ", "", "Why?\n", "Fine!", "So é"]


def chat(seed, count):
    choose = random.Random(seed)
    return [(n // 2 * 3 if seed % 3 else n, choose.choice(ROLES), f"{choose.choice(TEXTS)}{choose.choice(['', n, f'{n}.'])}") for n in range(count)]


def expected(turns):
    turns = sorted(turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2]))
    found = faults(turns)
    cost, audit = plain_repair(tuple(role[:1] or "-" for _, role, _ in turns), tuple(found))
    numbers = [number for number, _, _ in turns if number is not None]
    rest, lines, last = iter(turns), [], ""
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rest)[1:]
        if edit in "IR":
            role = "assistant" if last == "user" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
            last = role
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, found.count("blank"), found.count("duplicate"),
            found.count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("ranges", [1, 7])
def test_conversations_match_plain_repair(spark, ranges):
    chats = {n: chat(n, n % 23) for n in range(80)} | {100: chat(100, 290), 101: [(None, "user", "a."), (None, "user", "a."), (4, "assistant", "b.")]}
    rows = [(n, *turn, "extra") for n, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        edits = cut_lineage(cv.repair_conversations(table))
        found = {row.conv_id: tuple(row)[1:] for row in cv.summarize_repairs(edits).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert found == {n: expected(turns) for n, turns in chats.items() if turns}


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (1, 2, None, "x"), (2, 1, "user", "long " * 100_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in cv.summarize_repairs(cv.repair_conversations(table)).collect()}
    assert found[None].audit == "DKI" and found[1].audit == "D" and found[2].audit == "KI"
    assert cv.repair_conversations(table.limit(0)).count() == 0
