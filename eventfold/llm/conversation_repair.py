"""Repairing the structure of conversations at the least cost.

A repaired conversation is empty, or starts with at most one system turn followed by pairs of
a user turn and an assistant turn. Turns can be kept, given another role, deleted or inserted
(see ``COSTS``); blank and repeated turns must go. Each conversation is sorted by turn within
one Spark partition and read as a stream, so only the state of the search is held: the least
cost for each role the output may end with. One byte per such role records how it was reached.
These bytes and the turns of a giant conversation wait in a scratch file of the task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn costs besides, unless it is deleted.
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]

#: Turns of one conversation held in memory, by count and characters, before they go to the scratch file.
HELD_TURNS, HELD_CHARACTERS = 50_000, 8_000_000
#: Rows and characters of an Arrow batch that is passed on.
ROWS_OUT, CHARACTERS_OUT = 5_000, 8_000_000

# What the output ends with, by the number used in the search.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_ROLE = {"u": "user", "a": "assistant"}
#: A turn is reached from a state by up to two insertions and one edit of its own.
_MOVES = [(state, inserted, edit) for state in range(4) for inserted in range(3) for edit in (KEEP, REROLE, DELETE)]


def _due(state: int) -> str:
    """The role that can always follow: a user turn, or the answer to it."""
    return "a" if state == USER else "u"


def _insert(state: int, count: int) -> int:
    for _ in range(count):
        state = _AFTER[state, _due(state)]
    return state


@cache
def _step(costs: tuple, order: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple, int, bytes]:
    """Costs and order after one more turn, what all costs have grown by, and a move for each state.

    ``order`` ranks the edits that lead to each state as text, which settles ties. Costs are
    relative to the least, so few different steps exist and each is worked out once.
    """
    best: dict[int, tuple] = {}
    for number, (state, inserted, edit) in enumerate(_MOVES):
        if costs[state] is None or (fault in (BLANK, DUPLICATE) and edit != DELETE):
            continue
        before = _insert(state, inserted)
        reached = before if edit == DELETE else _AFTER.get((before, initial if edit == KEEP else _due(before)))
        if reached is None:
            continue
        cost = costs[state] + inserted * COSTS[INSERT] + COSTS[edit]
        cost += TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
        found = (cost, (order[state], INSERT * inserted + edit), number)
        best[reached] = min(found, best.get(reached, found))
    least = min(cost for cost, _, _ in best.values())
    ranked = sorted(path for _, path, _ in best.values())
    return (tuple(best[s][0] - least if s in best else None for s in range(4)),
            tuple(ranked.index(best[s][1]) if s in best else 0 for s in range(4)),
            least, bytes(best[s][2] if s in best else 0 for s in range(4)))


class _Conversation:
    """The turns of one conversation, added in order, and then its cheapest edits."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.costs, self.order, self.cost = (0, None, None, None), (0, 0, 0, 0), 0
        self.turns: list[tuple] = []
        self.moves = bytearray()
        self.characters = 0
        self.scratch, self.blocks = None, []

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.costs, self.order, more, moves = _step(self.costs, self.order, role[:1], fault)
        self.cost += more
        self.moves += moves
        self.turns.append((turn, role, text, fault))
        self.characters += len(text)
        if len(self.turns) >= HELD_TURNS or self.characters >= HELD_CHARACTERS:
            self._set_aside()

    def _set_aside(self) -> None:
        self.scratch = self.scratch or tempfile.TemporaryFile()  # removed when the task lets go of it
        at = self.scratch.tell()
        self.scratch.write(self.moves)
        self.blocks.append((at, len(self.moves), self.scratch.tell()))
        pickle.dump(self.turns, self.scratch, pickle.HIGHEST_PROTOCOL)
        self.turns, self.moves, self.characters = [], bytearray(), 0

    def _choose(self, moves: bytearray, state: int) -> int:
        """Replace the first of each turn's four bytes by the move taken, from the last turn back."""
        for i in range(len(moves) - 4, -1, -4):
            moves[i] = moves[i + state]
            state = _MOVES[moves[i]][0]
        return state

    def edits(self) -> Iterator[tuple]:
        """``edit, turn, role, new role, text, fault`` of all edits in order."""
        missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert at the end
        cost, _, state = min((self.costs[s] + missing[s] * COSTS[INSERT], self.order[s], s)
                             for s in range(4) if self.costs[s] is not None)
        self.cost += cost
        at_end = missing[state]
        state = self._choose(self.moves, state)
        for at, size, _ in reversed(self.blocks):
            self.scratch.seek(at)
            moves = bytearray(self.scratch.read(size))
            state = self._choose(moves, state)
            self.scratch.seek(at)
            self.scratch.write(moves)
        state = START
        for moves, turns in self._blocks():
            for i, (turn, role, text, fault) in enumerate(turns):
                _, inserted, edit = _MOVES[moves[4 * i]]
                for _ in range(inserted):
                    yield INSERT, None, None, _ROLE[_due(state)], "", None
                    state = _insert(state, 1)
                new_role = {KEEP: role, REROLE: _ROLE[_due(state)], DELETE: None}[edit]
                yield edit, turn, role, new_role, text, fault
                if new_role is not None:
                    state = _AFTER[state, new_role[:1]]
        for _ in range(at_end):
            yield INSERT, None, None, _ROLE[_due(state)], "", None
            state = _insert(state, 1)

    def _blocks(self) -> Iterator[tuple[bytearray, list[tuple]]]:
        for at, size, turns_at in self.blocks:
            self.scratch.seek(at)
            moves = self.scratch.read(size)
            self.scratch.seek(turns_at)
            yield moves, pickle.load(self.scratch)  # written by this task a moment ago
        yield self.moves, self.turns


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    """Whole conversations, from batches that hold each one's turns in order and together."""
    current = None
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        for conv_id, turns in groupby(rows, lambda row: row[0]):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current
                current = _Conversation(conv_id)
            for _, turn, role, text, fault in turns:
                current.add(turn, role, text, fault)
    if current is not None:
        yield current


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``, each conversation whole and in order in one partition.

    Turns stand by ``turn``, nulls first, then by role and text. A null role or text reads as
    empty. A turn is blank if it holds only white space, a duplicate if its role and text were
    seen before, truncated if it does not end like a sentence; the first of these counts.
    """
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", BLANK).when(F.col("_copy") > 1, DUPLICATE)
             .when(~F.right(end, F.lit(1)).isin(SENTENCE_ENDS), TRUNCATED))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")  # nulls first
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), _or_empty("role"), _or_empty("text"))
            .repartition("conv_id")
            .withColumn("_copy", F.row_number().over(copies))
            .sortWithinPartitions("conv_id", "turn", "role", "text", "_copy")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def _or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row each.

    ``step`` counts a conversation's edits from 1; ``edit`` is K (kept), R (another role), D
    (deleted) or I (inserted). Rows with a ``new_role`` make up the repaired conversation. Of
    equally cheap repairs the one whose letters come first in ASCII order is taken. Other
    columns of ``turns`` are left out. An empty table gives an empty one.
    """
    marked = find_faults(turns)
    id_type = marked.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "step", "edit", "turn", "role", "new_role", "text", "fault"]
    schema = f"conv_id {id_type}, step long, edit string, turn long, role string, new_role string, text string, fault string"
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(id_type)
    types = [arrow_id, pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, characters = [], 0
        for conversation in _conversations(batches):
            for step, edit in enumerate(conversation.edits(), 1):
                rows.append((conversation.conv_id, step, *edit))
                characters += len(edit[4])
                if len(rows) >= ROWS_OUT or characters >= CHARACTERS_OUT:
                    yield _batch(rows, names, types)
                    rows, characters = [], 0
        if rows:
            yield _batch(rows, names, types)

    return marked.mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts turn numbers missing between the least and the greatest, ``illegal``
    neighbours whose roles cannot follow each other. ``repaired_sha256`` covers ``role:text``
    of the repaired turns, joined by line breaks.
    """
    marked = find_faults(turns)
    id_type = marked.schema["conv_id"].dataType.simpleString()
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(id_type)
    counts = ["gaps", *(BLANK, DUPLICATE, TRUNCATED), "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    types = [arrow_id, *[pa.int64()] * len(counts), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conversation in _conversations(batches):
            rows.append((conversation.conv_id, *_summary(conversation)))
            if len(rows) >= ROWS_OUT:
                yield _batch(rows, names, types)
                rows = []
        if rows:
            yield _batch(rows, names, types)

    return marked.mapInArrow(run, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")


def _summary(conversation: _Conversation) -> tuple:
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    digest, between, audit = hashlib.sha256(), b"", bytearray()
    first = last = before = None
    numbers = illegal = 0
    for edit, turn, role, new_role, text, fault in conversation.edits():
        audit += edit.encode()
        if new_role is not None:
            digest.update(between + f"{new_role}:{text}".encode())
            between = b"\n"
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, conversation.cost, audit.decode(), digest.hexdigest()


__all__ = ["find_faults", "repair", "repair_report"]
