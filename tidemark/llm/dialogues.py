"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
alternation, ending with the assistant. The repair with the least cost is found as a lightest
derivation: an item says that the first turns have been repaired and which role came last; a rule
keeps, renames or deletes the next turn or inserts one. Rules add to an item's cost and to its
list of edits, so items can be popped from an agenda in order of (cost, edits), and the first
derivation popped for an item is its best.

Long conversations are read in blocks. All items at a block's end go into the next block; edits
that they have in common are final and leave memory.
"""

from __future__ import annotations

import heapq
import os

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RENAME: 1, DELETE: 2, INSERT: 5}
CUT_SHORT = 5  # on top, for a turn that stays although its text is cut short
ROLES = {"u": "user", "a": "assistant"}
#: After the role at the left (none at the start), which roles may follow, by initial.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")  # a conversation may end after these
BLOCK_TURNS = 500


def derive(turns: list[tuple[str, bool, bool]], items: dict[str, tuple[int, str]]) -> dict[str, tuple[int, str]]:
    """The best (cost, edits) for each last role after ``turns``, given those before them.

    A turn is its role's initial, whether it must go, and whether its text is cut short.
    """
    agenda = [(cost, edits, 0, last) for last, (cost, edits) in items.items()]
    heapq.heapify(agenda)
    done = set()
    result = {}
    while agenda:
        cost, edits, at, last = heapq.heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))

        def add(edit, extra, at, last, cost=cost, edits=edits):
            if (at, last) not in done:
                heapq.heappush(agenda, (cost + COSTS[edit] + extra, edits + edit, at, last))

        new = [role for role in NEXT[last] if role in ROLES]
        for role in new:
            add(INSERT, 0, at, role)
        if at == len(turns):
            result[last] = cost, edits
            continue
        initial, must_go, cut_short = turns[at]
        add(DELETE, 0, at + 1, last)
        if not must_go:
            extra = CUT_SHORT if cut_short else 0
            if initial and initial in NEXT[last]:
                add(KEEP, extra, at + 1, initial)
            for role in new:
                add(RENAME, extra, at + 1, role)
    return result


class _Conversation:
    """Turns read so far whose edits are not final, and the items that reach them."""

    def __init__(self) -> None:
        self.items = {"": (0, "")}
        self.open: list[dict] = []
        self.at = self.place = 0  # turns in ``open`` that the items cover; edits handed out
        self.last = ""

    def read(self, turn: dict) -> list[dict]:
        self.open.append(turn)
        return self._advance() if len(self.open) - self.at >= BLOCK_TURNS else []

    def _advance(self) -> list[dict]:
        turns = [((t["role"] or "")[:1], t["fault"] in ("blank", "duplicate"), t["fault"] == "truncated") for t in self.open[self.at:]]
        self.items, self.at = derive(turns, self.items), len(self.open)
        return self._settle(os.path.commonprefix([edits for _, edits in self.items.values()]))

    def finish(self) -> list[dict]:
        done = self._advance()
        return done + self._settle(min(self.items[last] for last in COMPLETE if last in self.items)[1])

    def _settle(self, edits: str) -> list[dict]:
        """Carry out ``edits``, the first of every item that is still wanted."""
        done, used = [], 0
        for edit in edits:
            if edit == INSERT:
                turn = {"conv_id": self.open[0]["conv_id"] if self.open else self.conv_id, "text": ""}
            else:
                turn = self.open[used]
                used += 1
                self.conv_id = turn["conv_id"]
            cost = COSTS[edit] + (CUT_SHORT if edit in (KEEP, RENAME) and turn["fault"] == "truncated" else 0)
            if edit in (RENAME, INSERT):
                turn = {**turn, "role": ROLES[next(r for r in NEXT[self.last] if r in ROLES)]}
            if edit != DELETE:
                self.last = turn["role"][0]
            done.append({**turn, "place": self.place, "edit": edit, "cost": cost})
            self.place += 1
        self.open, self.at = self.open[used:], self.at - used
        self.items = {last: (cost, rest[len(edits):]) for last, (cost, rest) in self.items.items() if rest.startswith(edits)}
        return done


def _repair(batches):
    now, of = None, None
    for batch in batches:
        schema = pa.schema([*batch.schema, ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64())])
        done = []
        for turn in batch.to_pylist():
            if now is None or turn["conv_id"] != of:
                done += now.finish() if now else []
                now, of = _Conversation(), turn["conv_id"]
            done += now.read(turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist(now.finish(), schema)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text), edit by edit.

    Turns are taken by ``turn`` (NULLs first), then role and text. A turn's ``fault`` is ``blank``
    (no text but white space), ``duplicate`` (role and text occurred earlier in the conversation),
    ``truncated`` (the text does not end a sentence) or NULL; ``misplaced`` tells that its role
    cannot follow that of the turn before it. Each row of the result is an ``edit`` with its
    ``place`` in the conversation from 0 and its ``cost``:

    * ``K`` keeps a turn (0), ``R`` makes it a user or assistant turn (1), each 5 more if truncated;
    * ``D`` deletes it (2; blank and duplicate turns must go); ``role`` and ``text`` are its old ones;
    * ``I`` inserts an empty turn (5); it has no ``turn``, ``fault`` or ``misplaced``.

    All rows but the deleted ones make up the repaired conversation. Of equally cheap repairs the
    one whose edits come first as letters is taken. Roles are told apart by their first letter; a
    turn without a role is renamed or deleted. Rows without a ``conv_id`` form one conversation;
    other columns are not used. One task reads all of a conversation, block by block.
    """
    visible, ending = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    by_turn = Window.partitionBy("conv_id").orderBy(*order[1:])
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    known = (rows.withColumn("copy", F.row_number().over(same))
             .withColumn("misplaced", F.coalesce(
                 ~F.concat(F.lag(initial).over(by_turn), initial).isin("su", "ua", "au"), F.lit(False)))
             .withColumn("fault", F.when(~F.coalesce(F.col("text").rlike(visible), F.lit(False)), "blank")
                         .when(F.col("copy") > 1, "duplicate").when(~F.col("text").rlike(ending), "truncated")))
    columns = [*rows.columns, "fault", "misplaced"]
    types = dict(known.dtypes)
    return known.select(columns).sortWithinPartitions(*order).mapInArrow(
        _repair, ", ".join(f"{c} {types[c]}" for c in columns) + ", place long, edit string, cost long")
