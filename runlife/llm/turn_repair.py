"""Repairing the turns of conversations at the least cost.

A well-formed conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant. Edits that make it so have costs: a turn
is kept for nothing, given the role that is due for 2 or deleted for 3, and an empty turn
of the role that is due may be put in anywhere for 2. Blank and repeated turns must be
deleted; an unfinished one that stays costs 1 more.

Conversations are dealt to tasks whole and read as streams in the order of their turns,
twice. The first pass runs from the last turn to the first. All that it remembers is the
cheapest cost from each of the four states in which a conversation can be; it notes the
best edit in each state as two bits, one byte a turn. Spark's sort, which spills to disk,
then turns the order round, and the second pass follows the notes from the start. So a
conversation of any length needs the memory of one Arrow batch.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from runlife.llm.workers import ship

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
DELETE, INSERT, KEEP, REROLE = "DIKR"  # ties go to the first of these
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
DUE = ["user", "user", "assistant", "user"]
AFTER_DUE = [2, 2, 3, 2]
AT_END = (0, 4, 2, 0)  # cost of the turns that are still missing at the end


def _kept(state: int, initial: str) -> int | None:
    """State after keeping a turn of a role with this initial; None where it is not allowed."""
    if initial == "s":
        return 1 if state == 0 else None
    return AFTER_DUE[state] if initial == DUE[state][0] else None


@functools.cache
def _step(ahead: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs from each state on before a turn, given those after it, and the best edits as two bits a state.

    Costs are kept relative to the smallest, so few different ones occur and the cache stays small.
    """
    options = []
    for state in range(4):
        edits = {DELETE: COST[DELETE] + ahead[state]}
        if fault not in (BLANK, DUPLICATE):
            unfinished = int(fault == TRUNCATED)
            edits[REROLE] = COST[REROLE] + unfinished + ahead[AFTER_DUE[state]]
            if (kept := _kept(state, initial)) is not None:
                edits[KEEP] = COST[KEEP] + unfinished + ahead[kept]
        options.append(edits)
    costs = [min(edits.values()) for edits in options]
    for _ in range(3):  # turns put in before this one
        costs = [min(cost, COST[INSERT] + costs[AFTER_DUE[state]]) for state, cost in enumerate(costs)]
    notes = 0
    for state, edits in enumerate(options):
        edits[INSERT] = COST[INSERT] + costs[AFTER_DUE[state]]
        best = min(edit for edit, cost in edits.items() if cost == costs[state])
        notes |= "DIKR".index(best) << 2 * state
    least = min(costs)
    return tuple(cost - least for cost in costs), notes


def _note_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``notes`` to turns that come last first; the costs go on from batch to batch."""
    conversation, ahead = object(), AT_END
    for batch in batches:
        notes = []
        for conv_id, initial, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "initial", "fault")), strict=True):
            if conv_id != conversation:
                conversation, ahead = conv_id, AT_END
            ahead, note = _step(ahead, initial, fault)
            notes.append(note)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(notes, pa.int16())], [*batch.schema.names, "notes"])


def noted_turns(conversations: DataFrame) -> DataFrame:
    """The turns with their fault and the best edits, each conversation in order within one partition.

    Turns are in the order of ``turn`` (nulls first), role and text. ``fault`` is the first that applies:
    1 no characters but white space, 2 role and text stood earlier in the conversation, 3 the last
    character but white space is not a full stop, exclamation or question mark, else 0. A null role
    or text counts as an empty one.
    """
    ship(conversations.sparkSession)
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(body == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(0)
    )
    turns = turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    turns = turns.select("*", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    order = ["conv_id", "turn", "role", "text", "copy"]
    schema = turns.schema.add("notes", "short")
    noted = turns.sortWithinPartitions(*(F.desc(name) for name in order)).mapInArrow(_note_edits, schema)
    return noted.sortWithinPartitions(*order)


class _Edits:
    """Follows the notes through one conversation and adds its edits to ``out`` as rows."""

    COLUMNS = "step long, turn long, edit string, role string, text string"

    def __init__(self, conv_id, out: list[tuple]):
        self.conv_id, self.out, self.state, self.step = conv_id, out, 0, 0

    def edit(self, letter: str, turn: int | None, role: str, text: str, fault: int) -> None:
        self.out.append((self.conv_id, self.step, turn, letter, role, text))
        self.step += 1

    def insert(self) -> None:
        role, self.state = DUE[self.state], AFTER_DUE[self.state]
        self.edit(INSERT, None, role, "", 0)

    def add(self, turn: int | None, role: str, text: str, fault: int, notes: int) -> None:
        while (letter := "DIKR"[notes >> 2 * self.state & 3]) == INSERT:
            self.insert()
        if letter == REROLE:
            role = DUE[self.state]
        if letter != DELETE:
            self.state = _kept(self.state, role[:1])
        self.edit(letter, turn, role, text, fault)

    def finish(self) -> None:
        while AT_END[self.state]:
            self.insert()


class _Summary(_Edits):
    """Adds one row of figures instead; the repaired text goes into the digest and is not kept."""

    COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def __init__(self, conv_id, out: list[tuple]):
        super().__init__(conv_id, out)
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.faults, self.audit, self.digest, self.joint = [0] * 4, bytearray(), hashlib.sha256(), ""

    def edit(self, letter: str, turn: int | None, role: str, text: str, fault: int) -> None:
        self.audit += letter.encode()
        self.cost += COST[letter] + (fault == TRUNCATED and letter != DELETE)
        if letter != DELETE:
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def add(self, turn: int | None, role: str, text: str, fault: int, notes: int) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.turns += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.faults[fault] += 1
        super().add(turn, role, text, fault, notes)

    def finish(self) -> None:
        super().finish()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        self.out.append((self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()))


def _repaired(conversations: DataFrame, report: type[_Edits]) -> DataFrame:
    turns = noted_turns(conversations)
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(report.COLUMNS)])
    columns = to_arrow_schema(schema)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, now = [], None

        def taken() -> pa.RecordBatch:
            values = zip(*out, strict=True) if out else [[]] * len(columns)
            table = pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, columns.types, strict=True)], columns.names)
            out.clear()
            return table

        for batch in batches:
            for conv_id, *turn in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "fault", "notes")), strict=True):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        now.finish()
                    now = report(conv_id, out)
                now.add(*turn)
            yield taken()
        if now is not None:
            now.finish()
            yield taken()

    return turns.mapInArrow(follow, schema)


def repair_edits(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation: ``conv_id, step, turn, edit, role, text``.

    ``edit`` is D for a deleted turn, I for one put in, K for one kept and R for one with a new
    role. The repaired conversation is the rows other than D in the order of ``step``. Of equally
    cheap repairs the one whose letters come first in the alphabet is taken. Takes ``conv_id, turn,
    role, text``; other columns are not read. Turns without a conv_id form one conversation.
    """
    return _repaired(conversations, _Edits)


def repair_summary(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost of its repair, the edits' letters and a digest.

    ``gaps`` counts the missing numbers between the smallest and the largest turn; ``blank``,
    ``duplicate`` and ``truncated`` the turns with that fault; ``illegal`` the neighbours whose roles
    may not follow each other. ``repaired_sha256`` is that of the repaired turns as ``role:text``,
    joined by line feeds. Turns, ties and nulls are treated as in ``repair_edits``.
    """
    return _repaired(conversations, _Summary)
