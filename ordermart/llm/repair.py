"""Repairing the structure of conversations with the cheapest edits.

A conversation is sound when it is empty, or when user and assistant take turns,
the user first and the assistant last, after at most one system turn. Edits keep
a turn, give it another role, delete it or insert an empty one. All ways to
edit a conversation form a lattice: a layer for each turn, a node in it for what
came last. The cheapest path is searched from both ends until the two searches
have finished every crossing of the least cost; of these, the edits that come first in
ASCII order are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: What came last, the next role's initial, and what then came last.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = [(START, "s", SYSTEM), (START, "u", USER), (SYSTEM, "u", USER), (USER, "a", ASSISTANT),
         (ASSISTANT, "u", USER)]
SOUND_ENDS = (START, ASSISTANT)
SEGMENT = 512


def _moves(turns: str, layer: int, last: int, back: bool) -> Iterator[tuple[tuple, int, str]]:
    """The edits that lead on from a node, or back from it: the node there, cost, initial.

    A turn is the initial of its role, ``o`` for any other role, in upper case if
    its text is truncated, or ``x`` if it has to go.
    """
    step = -1 if back else 1
    turn = turns[layer - back:layer - back + 1] if layer or not back else ""
    ways = [(a if back else b, role) for a, role, b in STEPS if (b if back else a) == last]
    if turn:
        yield (layer + step, last), DELETE, "D"
    for there, role in ways:
        if role != "s":
            yield (layer, there), INSERT, "I"
        if turn and turn != "x":
            cost = TRUNCATED if turn.isupper() else 0
            if role == turn.lower():
                yield (layer + step, there), cost, "K"
            elif role != "s":
                yield (layer + step, there), cost + REROLE, "R"


@lru_cache(1 << 14)
def cheapest_edits(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """The least cost, and the first in ASCII order of its edits, from ``start`` to ``end``."""
    sources = (0, start), (len(turns), end)
    labels = [{node: (0, "")} for node in sources]
    heaps = [[(0, 0, node)] for node in sources]
    done: tuple[set, set] = set(), set()
    least = 0 if sources[0] == sources[1] else inf
    # Crossings that cost as much as the best one are finished too.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        back = heaps[1][0][0] < heaps[0][0][0]
        _, _, node = heappop(heaps[back])
        if node in done[back]:
            continue
        done[back].add(node)
        cost, edits = labels[back][node]
        for there, more, edit in _moves(turns, *node, back):
            found = cost + more, edit + edits if back else edits + edit
            if there not in labels[back] or found < labels[back][there]:
                labels[back][there] = found
                # Edits without cost lead to the next layer, so a layer is final before the next.
                layer = len(turns) - there[0] if back else there[0]
                heappush(heaps[back], (found[0], layer, there))
                if there in labels[not back]:
                    least = min(least, found[0] + labels[not back][there][0])
    return min(((labels[0][node][0] + labels[1][node][0], labels[0][node][1] + labels[1][node][1])
                for node in labels[0].keys() & labels[1].keys()), default=None)


def repair_plan(turns: str) -> str:
    """The initials of the cheapest edits that make a conversation sound, in order."""
    best = {START: (0, "")}
    for first in range(0, len(turns), SEGMENT):
        part, reached = turns[first:first + SEGMENT], {}
        ends = SOUND_ENDS if first + SEGMENT >= len(turns) else range(4)
        for start, (cost, edits) in best.items():
            for end in ends:
                if found := cheapest_edits(part, start, end):
                    total = cost + found[0], edits + found[1]
                    reached[end] = min(reached.get(end, total), total)
        best = reached
    return min(best.values())[1]


class _Conversation:
    """The edits of one conversation, made while its turns pass by."""

    def __init__(self) -> None:
        self.symbols: list[str] = []
        self.faults: list[str | None] = []
        self.misplaced: list[bool] = []
        self.seen: set[tuple[str, bytes]] = set()
        self.before = ""
        self.plan: str | None = None
        self.step = self.turn = 0
        self.last = START

    def look(self, role: str, digest: bytes, fault: str | None) -> None:
        """Note a turn's role and fault, without its text."""
        if fault != "blank" and (role, digest) in self.seen:
            fault = "duplicate"
        self.seen.add((role, digest))
        initial = role[:1]
        symbol = initial if initial in ("s", "u", "a") else "o"
        self.symbols.append("x" if fault in ("blank", "duplicate")
                            else symbol.upper() if fault else symbol)
        self.faults.append(fault)
        self.misplaced.append(bool(self.faults[1:]) and self.before + initial not in ("su", "ua", "au"))
        self.before = initial

    def _edited(self, edit: str, role: str | None) -> str | None:
        if edit in "RI":
            role = "assistant" if self.last == USER else "user"
        if edit != "D":
            self.last = next(b for a, r, b in STEPS if a == self.last and r == role[0])
        self.step += 1
        return None if edit == "D" else role

    def inserted(self) -> Iterator[tuple]:
        """The turns to insert here."""
        while self.plan[self.step:self.step + 1] == "I":
            role = self._edited("I", None)
            yield self.step, "I", None, None, False, role, "", INSERT

    def edit(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """A turn's own edit, after those that insert turns before it."""
        if self.plan is None:
            self.plan = repair_plan("".join(self.symbols))
            self.seen.clear()
        yield from self.inserted()
        edit, fault = self.plan[self.step], self.faults[self.turn]
        cost = {"D": DELETE, "K": 0, "R": REROLE}[edit]
        cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
        new_role = self._edited(edit, role)
        yield (self.step, edit, turn, fault, self.misplaced[self.turn], new_role,
               None if edit == "D" else text, cost)
        self.turn += 1


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation sound, one row for each edit.

    Returns ``conv_col``, step (from 1), edit (K keep, R change the role, D delete, I
    insert), turn, fault, misplaced, role, text and cost. ``role`` and ``text`` are
    the repaired turn's, null for a deleted one. ``fault`` is the first that holds:
    blank (only white space), duplicate (role and text came before) or
    truncated (no ``.``, ``!`` or ``?`` at the end). ``misplaced`` marks a turn whose role can't
    follow the role before it. Blank and duplicate turns are always deleted; leaving
    a truncated one costs extra.

    Turns are taken in order of their numbers, those without one first, and ties by role
    and text; repeated rows are duplicates. A null role or text counts as empty, and a null
    conversation id is a conversation of its own. An empty table gives an empty result.

    Each conversation passes through its task twice, first without its texts and then
    with them, so that no task holds a conversation's texts, however long it is.
    """
    conv_type = turns.schema[conv_col].dataType
    text = F.coalesce(F.col(text_col), F.lit(""))
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    rows = (
        turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                     F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"),
                     F.left(text, F.lit(64)).alias("opening"), F.unhex(F.md5(text.cast("binary"))).alias("digest"),
                     F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
                     .alias("fault"))
        .withColumn("pass", F.explode(F.array(F.lit(1), F.lit(2))))
        .withColumn("text", F.when(F.col("pass") == 2, F.col("text"))))
    order = ["conv", "pass", F.col("turn").asc_nulls_first(), "role", "opening", "digest"]
    fields = [("conv", conv_type), ("step", T.LongType()), ("edit", T.StringType()),
              ("turn", T.LongType()), ("fault", T.StringType()), ("misplaced", T.BooleanType()),
              ("role", T.StringType()), ("text", T.StringType()), ("cost", T.LongType())]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string(),
             pa.int64()]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, key, schema = None, None, None

        def batch(convs: list, edits: list[tuple]) -> pa.RecordBatch:
            columns = zip(*edits, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(convs, schema.field(0).type),
                 *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [f[0] for f in fields])

        for rows in batches:
            schema = rows.schema
            convs, edits = [], []
            for conv, which, turn, role, text, digest, fault in zip(
                    *(c.to_pylist() for c in rows.columns), strict=True):
                if now is None or conv != key:
                    if now is not None:
                        edits.extend(now.inserted())
                        convs.extend([key] * (len(edits) - len(convs)))
                    now, key = _Conversation(), conv
                if which == 1:
                    now.look(role, digest, fault)
                else:
                    edits.extend(now.edit(turn, role, text))
                    convs.extend([key] * (len(edits) - len(convs)))
            if edits:
                yield batch(convs, edits)
        if now is not None and (edits := list(now.inserted())):
            yield batch([key] * len(edits), edits)

    return (rows.repartition("conv").sortWithinPartitions(*order)
            .select("conv", "pass", "turn", "role", "text", "digest", "fault")
            .mapInArrow(edited, T.StructType([T.StructField(*f) for f in fields]))
            .withColumnRenamed("conv", conv_col))


def repair_report(edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What was wrong with each conversation, its edits and the repaired dialogue.

    Takes the result of ``repair_conversations``. Returns one row per conversation:
    ``conv_col``, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (turns that can't follow the one before), cost, audit (the edits'
    initials in order) and dialogue (``role:text`` lines).
    """
    steps = F.sort_array(F.collect_list(F.struct(
        "step", "edit", F.concat("role", F.lit(":"), "text").alias("line"))))
    return edits.groupBy(conv_col).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0))
        .alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)
          for fault in ("blank", "duplicate", "truncated")),
        F.count_if("misplaced").alias("illegal"), F.sum("cost").alias("cost"),
        steps.alias("steps"),
    ).select(
        conv_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("steps.edit", "").alias("audit"),
        F.array_join("steps.line", "\n").alias("dialogue"))
