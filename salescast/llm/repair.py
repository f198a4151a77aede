"""Repairing conversations whose turns are missing, repeated or out of order.

A sound conversation is an optional system turn and then user and assistant in
turn, or nothing at all. The cheapest edits that make one are searched turn by
turn, with the best way to each state kept. Ways share their beginnings as
linked edits, so a step costs no copy, and of two equally cheap ways the one
whose edits come first in ASCII order wins: the first difference is found by
jumping back over ancestors whose hashes differ.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.session import ship_package

#: Costs of edits, by initial: keep a turn, give it another role, delete it, insert an empty one. A truncated turn that stays costs TRUNCATED more.
COSTS, TRUNCATED = {"K": 0, "R": 2, "D": 3, "I": 2}, 1
#: Roles that may follow the last one, by initials; nothing comes before the first.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: A conversation may end after these.
FINAL = ("", "a")
_BLANKS = " \t\n\v\f\r"
_PRIME = (1 << 61) - 1


class Edits:
    """A sequence of edits: its last one, and the sequences 1, 2, 4, 8 and so on edits shorter."""

    __slots__ = ("ancestors", "hash", "initial", "length")

    def __init__(self, shorter: Edits | None = None, initial: str = ""):
        self.initial, self.ancestors, self.length, self.hash = initial, [], 0, 0
        if shorter is not None:
            self.length, self.hash = shorter.length + 1, (shorter.hash * 1_000_003 + ord(initial)) % _PRIME
            self.ancestors.append(shorter)
            while len(self.ancestors) <= len(self.ancestors[-1].ancestors):
                self.ancestors.append(self.ancestors[-1].ancestors[len(self.ancestors) - 1])

    def first(self, length: int) -> Edits:
        """The first ``length`` edits."""
        out = self
        while out.length > length:
            out = out.ancestors[(out.length - length).bit_length() - 1]
        return out

    def __lt__(self, other: Edits) -> bool:
        shared = min(self.length, other.length)
        a, b, found = self.first(shared), other.first(shared), None
        if a.hash != b.hash:
            for k in reversed(range(len(a.ancestors))):
                if k < len(a.ancestors) and a.ancestors[k].hash != b.ancestors[k].hash:
                    a, b = a.ancestors[k], b.ancestors[k]
            found, a, b = (a.initial, b.initial), a.ancestors[0], b.ancestors[0]
        while a is not b:  # equal hashes may hide an earlier difference
            if a.initial != b.initial:
                found = a.initial, b.initial
            a, b = a.ancestors[0], b.ancestors[0]
        return found[0] < found[1] if found else self.length < other.length

    def __str__(self) -> str:
        out, edits = [], self
        while edits.length:
            out.append(edits.initial)
            edits = edits.ancestors[0]
        return "".join(reversed(out))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation, of equally
    cheap ones the first in ASCII order. ``turns`` has a letter for each turn:
    its role's initial, in upper case if it is truncated; ``x`` for any other
    role, and ``-`` for a turn that must go."""
    ways = {"": (0, Edits())}

    def offer(to: dict[str, tuple[int, Edits]], state: str, before: tuple[int, Edits], edit: str, more: int = 0) -> None:
        cost = before[0] + COSTS[edit] + more
        if state not in to or cost <= to[state][0]:
            way = cost, Edits(before[1], edit)
            if state not in to or way < to[state]:
                to[state] = way

    def insert(to: dict[str, tuple[int, Edits]]) -> None:
        for state in FOLLOWING:
            if state in to:
                offer(to, FOLLOWING[state][-1], to[state], "I")

    insert(ways)
    for turn in turns:
        on: dict[str, tuple[int, Edits]] = {}
        more = TRUNCATED * turn.isupper()
        for state, way in ways.items():
            offer(on, state, way, "D")
            for role in FOLLOWING[state] if turn != "-" else "":
                if role == turn.lower():
                    offer(on, role, way, "K", more)
                elif role != "s":
                    offer(on, role, way, "R", more)
        insert(on)
        ways = on
    cost, edits = min(ways[state] for state in FINAL if state in ways)
    return cost, str(edits)


@lru_cache(1 << 16)
def repaired(turns: str) -> dict[str, object]:
    """Cost, edits and repaired turns of a conversation: for each the number of
    the turn that it comes from (null if inserted) and its role if that is new."""
    cost, audit = cheapest_edits(turns)
    out, place, last = [], 0, ""
    for edit in audit:
        if edit == "K":
            last = turns[place].lower()
        elif edit != "D":
            last = FOLLOWING[last][-1]
        if edit != "D":
            out.append({"turn": None if edit == "I" else place, "role": None if edit == "K" else {"u": "user", "a": "assistant"}[last]})
        place += edit != "I"
    return {"cost": cost, "audit": audit, "turns": out}


def repair_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text).

    Returns what is wrong with it: ``gaps`` (turn numbers missing between the
    first and the last), how many turns are ``blank``, ``duplicate`` (role and
    text of an earlier turn) or ``truncated`` (the last character isn't one of
    ``.!?``), each turn counted under the first that holds, and ``illegal``
    (neighbours other than system-user, user-assistant and assistant-user).
    Then the ``cost`` and ``audit`` of the cheapest edits (initials of keep,
    rerole, delete and insert, in order) and the ``repaired`` turns (role, text).

    Turns are ordered by number, null first, then role and text. A null role or
    text counts as empty; blank and duplicate turns are always deleted. A null
    conv_id is a conversation of its own. Conversations of ``known`` (conv_id)
    without any turn are returned as empty. Other columns are ignored. A
    conversation becomes one row, so its size is bounded by what a row can
    hold, not by the table's; only a letter for each turn leaves the JVM."""
    ship_package(turns.sparkSession)
    said = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", said.alias("said"))
    if known is not None:
        rows = rows.unionByName(known.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")).distinct())
    number = F.row_number().over(Window.partitionBy("conv_id", "said.role", "said.text").orderBy("said.turn"))
    text = F.rtrim(F.col("said.text"), F.lit(_BLANKS))
    fault = F.when(text == "", "blank").when(number > 1, "duplicate").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    rows = rows.repartition("conv_id").withColumn("turn", F.when(F.col("said").isNotNull(), F.struct("said.*", number.alias("number"), fault.alias("fault"))))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"), (F.max("turn.turn") - F.min("turn.turn") + 1 - F.count_distinct("turn.turn")).alias("gaps"))

    initial = lambda t: F.when(F.left(t["role"], F.lit(1)).isin("s", "u", "a"), F.left(t["role"], F.lit(1))).otherwise("x")
    letter = lambda t: F.when(t["fault"].isin("blank", "duplicate"), "-").when(t["fault"] == "truncated", F.upper(initial(t))).otherwise(initial(t))
    roles = F.transform("turns", initial)
    pairs = F.transform(F.sequence(F.lit(2), F.size("turns")), lambda i: F.concat(F.get(roles, i - 2), F.get(roles, i - 1)))

    @F.arrow_udf("cost long, audit string, turns array<struct<turn: int, role: string>>")
    def plan(letters: pa.Array) -> pa.Array:
        kind = pa.struct({"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(pa.struct({"turn": pa.int32(), "role": pa.string()}))})
        return pa.array(map(repaired, letters.to_pylist()), kind)

    found = found.withColumn("plan", plan(F.array_join(F.transform("turns", letter), "")))
    count = lambda kind: F.size(F.filter("turns", lambda t: t["fault"] == kind)).cast("long")
    of_plan = lambda p: F.struct(F.coalesce(p["role"], F.get("turns", p["turn"])["role"]).alias("role"), F.coalesce(F.get("turns", p["turn"])["text"], F.lit("")).alias("text"))
    return found.select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        *[count(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.when(F.size("turns") > 1, F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))).otherwise(0).cast("long").alias("illegal"),
        "plan.cost", "plan.audit", F.transform("plan.turns", of_plan).alias("repaired"))


def digest(repaired: Column) -> Column:
    """SHA-256 of repaired turns, written as role, colon and text, with a line end between each two."""
    return F.sha2(F.array_join(F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)
