"""Conversation repair against a plain search over whole edit strings."""

import hashlib
import itertools
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from salescast.llm import repair

FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(turns):
    """Cost and initials of the cheapest edits, by comparing whole strings."""

    @cache
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def add(cost, edit, after):
            if after:
                found.append((after[0] + cost, edit + after[1]))

        if inserted < 3:
            add(2, "I", rest(i, FOLLOWING[last][-1], inserted + 1))
        if i < len(turns):
            add(3, "D", rest(i + 1, last, 0))
            for role in FOLLOWING[last] if turns[i] != "-" else "":
                late = int(turns[i].isupper())
                if role == turns[i].lower():
                    add(late, "K", rest(i + 1, role, 0))
                if role != "s":
                    add(2 + late, "R", rest(i + 1, role, 0))
        return min(found, default=None)

    return rest(0, "", 0)


def test_cheapest_edits():
    short = ["".join(t) for n in range(5) for t in itertools.product("suaxUA-", repeat=n)]
    random = np.random.default_rng(5)
    long = ["".join(random.choice(list("ssuuuaaaxUAS-"), random.integers(5, 90))) for _ in range(300)]
    for turns in short + long:
        assert repair.cheapest_edits(turns) == plain_edits(turns)


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(repair, "_PRIME", 3)  # nearly all hashes collide
    random = np.random.default_rng(6)
    for _ in range(300):
        turns = "".join(random.choice(list("suaxUA-"), 30))
        assert repair.cheapest_edits(turns) == plain_edits(turns)


def plain_repair(rows):
    """What is wrong with a conversation of (turn, role, text) rows, and its repair."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, ""
    for i, (_, role, text) in enumerate(rows):
        text = text.strip(" \t\n\v\f\r")
        fault = "blank" if not text else "duplicate" if rows[i][1:] in [r[1:] for r in rows[:i]] else "" if text[-1] in ".!?" else "truncated"
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        if fault:
            faults[fault] += 1
    cost, audit = plain_edits(letters)
    numbers = [t for t, *_ in rows if t is not None]
    out, place, last = [], 0, ""
    for edit in audit:
        if edit != "D":
            last = letters[place].lower() if edit == "K" else FOLLOWING[last][-1]
            named = rows[place][1] if edit == "K" else {"u": "user", "a": "assistant"}[last]
            out.append((named, "" if edit == "I" else rows[place][2]))
        place += edit != "I"
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *faults.values(), illegal, cost, audit, out)


@pytest.fixture(scope="module")
def conversations():
    # made-up turns with odd roles, texts and numbers
    random = np.random.default_rng(7)
    texts = ["So.", "Yes!", "No?", "cut of", "", " \t\n", None, "é.", "tail. \n", "* " * 2000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return [
        (int(c), None if random.random() < 0.1 else int(random.integers(0, 9)), roles[random.integers(0, 8)], texts[random.integers(0, 10)])
        for c in range(300) for _ in range(random.integers(1, 9))
    ] + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Oh.")]


def test_repair_of_conversations(spark, conversations):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame(conversations, schema).withColumns({"turns": F.lit(1), "said": F.lit(2), "cost": F.lit(3)})
    known = spark.createDataFrame([(7,), (7,), (999,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair.repair_conversations(turns.repartition(5), known).withColumn("digest", repair.digest(F.col("repaired"))).collect()}
    assert set(got) == {c for c, *_ in conversations} | {999}
    for conv_id, row in got.items():
        want = plain_repair([r[1:] for r in conversations if r[0] == conv_id])
        assert (*row[1:8], [tuple(t) for t in row["repaired"]]) == want
        assert row["digest"] == hashlib.sha256("\n".join(":".join(t) for t in want[-1]).encode()).hexdigest()
    assert repair.repair_conversations(turns.limit(0)).count() == 0
