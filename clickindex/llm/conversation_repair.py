"""Give conversations the structure that chat training needs, with the cheapest edits.

A well-formed conversation may open with a system turn; then user and assistant
turns take turns, and the assistant has the last word. An empty one is well-formed
too. Every turn is kept, given another role, or deleted, and empty turns may be
inserted anywhere. Blank turns and repeated ones must be deleted; a turn that stops
short costs extra if it stays.

The edits come from a Viterbi search over four states: nothing yet, or the role of
the last turn. The best way to each state is a path in a tree of backpointers that
count their references. As soon as the paths of all states have a common ancestor,
the edits up to it are final and leave the tree, so memory stays small in a
conversation of any length. Of equally cheap paths the one whose edits come first
in the alphabet wins, compared over all that is not final yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What edits cost: a new role, a deletion, an empty turn, and a turn that stops short and stays.
REROLE, DELETE, INSERT, STOPS_SHORT = 3, 4, 3, 3
_BLANKS = " \t\n\r\x0b\x0c"
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

EDITS_TYPE = "edit string, cost int, fault string, turn bigint, old_role string, role string, text string"


class _Edit:
    """One edit on a path, with the number of paths and edits that build on it."""

    __slots__ = ("before", "letter", "cost", "row", "role", "references")

    def __init__(self, before: _Edit | None, letter: str, cost: int, row: tuple | None, role: str | None):
        self.before, self.letter, self.cost, self.row, self.role, self.references = before, letter, cost, row, role, 0
        if before is not None:
            before.references += 1


def _release(edit: _Edit | None) -> None:
    while edit is not None:
        edit.references -= 1
        if edit.references:
            return
        before, edit.before = edit.before, None
        edit = before


def fault_of(text: str | None, repeated: bool) -> str | None:
    """The first fault of a turn: ``blank``, ``duplicate`` or ``truncated``."""
    ink = (text or "").rstrip(_BLANKS)
    if not ink:
        return "blank"
    return "duplicate" if repeated else None if ink[-1] in ".!?" else "truncated"


class Repair:
    """The search over one conversation; ``add`` and ``finish`` return the edits that have become final."""

    def __init__(self):
        self.root = _Edit(None, "", 0, None, None)
        self.best: dict[int, tuple[int, _Edit]] = {_EMPTY: (0, self.root)}
        self.root.references = 1
        self._insert_turns()

    def _open_letters(self, edit: _Edit) -> str:
        letters = []
        while edit is not self.root:
            letters.append(edit.letter)
            edit = edit.before
        return "".join(reversed(letters))

    def _offer(self, best: dict, state: int, total: int, before: _Edit, letter: str, cost: int, row: tuple | None, role: str | None) -> None:
        """Make an edit the way to a state if it is cheaper than the present one, or as cheap and first in the alphabet."""
        known = best.get(state)
        if known is not None:
            if known[0] < total or (known[0] == total and self._open_letters(known[1]) <= self._open_letters(before) + letter):
                return
        edit = _Edit(before, letter, cost, row, role)
        edit.references = 1
        best[state] = (total, edit)
        if known is not None:
            _release(known[1])

    def _insert_turns(self) -> None:
        for _ in range(2):
            for state in sorted(self.best, key=lambda s: self.best[s][0]):
                total, edit = self.best[state]
                then = _ASSISTANT if state == _USER else _USER
                self._offer(self.best, then, total + INSERT, edit, "I", INSERT, None, _ROLES[then])

    def add(self, turn: int | None, role: str | None, text: str | None, repeated: bool) -> Iterator[_Edit]:
        fault = fault_of(text, repeated)
        row = (turn, role, text, fault)
        extra = STOPS_SHORT if fault == "truncated" else 0
        found: dict[int, tuple[int, _Edit]] = {}
        for state, (total, edit) in self.best.items():
            self._offer(found, state, total + DELETE, edit, "D", DELETE, row, None)
            if fault in ("blank", "duplicate"):
                continue
            then = _ASSISTANT if state == _USER else _USER
            if role and role[0] == _ROLES[then][0]:
                self._offer(found, then, total + extra, edit, "K", extra, row, role)
            else:
                self._offer(found, then, total + REROLE + extra, edit, "R", REROLE + extra, row, _ROLES[then])
                if state == _EMPTY and role and role[0] == "s":
                    self._offer(found, _SYSTEM, total + extra, edit, "K", extra, row, role)
        for _, edit in self.best.values():
            _release(edit)
        self.best = found
        self._insert_turns()
        # After the assistant all is allowed but a system turn, which could be deleted instead.
        most = self.best[_ASSISTANT][0]
        for state, lead in ((_EMPTY, DELETE), (_SYSTEM, 0)):
            if state in found and found[state][0] > most + lead:
                _release(found.pop(state)[1])
        return self._final(next(iter(found.values()))[1])

    def _final(self, edit: _Edit) -> Iterator[_Edit]:
        """Move the root down to the last common ancestor of all paths."""
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        while path and self.root.references == 1:
            self.root = path.pop()
            self.root.before = None
            yield self.root

    def finish(self) -> Iterator[_Edit]:
        """The rest of the cheapest path that ends well."""
        ends = [self.best[state] for state in (_EMPTY, _ASSISTANT) if state in self.best]
        edit = min(ends, key=lambda end: (end[0], self._open_letters(end[1])))[1]
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        yield from reversed(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _packed(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 5000, most_text: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) == most_rows or size > most_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repair(id_type: pa.DataType) -> Callable:
    names = ["conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text"]
    types = [id_type, pa.string(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def line(conv_id, edit: _Edit) -> tuple:
        turn, old_role, text, fault = edit.row or (None, None, "", None)
        return conv_id, edit.letter, edit.cost, fault, turn, old_role, edit.role, text

    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        search, now, last = None, None, None
        for conv_id, turn, role, text, repeated in rows:
            if search is None or conv_id != now:
                if search is not None:
                    yield from (line(now, edit) for edit in search.finish())
                search, now, last = Repair(), conv_id, None
            same = last == (turn, role, text)
            last = (turn, role, text)
            yield from (line(now, edit) for edit in search.add(turn, role, text, repeated or same))
        if search is not None:
            yield from (line(now, edit) for edit in search.finish())

    return lambda batches: _packed(edits(_rows(batches)), pa.schema(list(zip(names, types))))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of every conversation, in order: ``conv_id`` and the columns of ``EDITS_TYPE``.

    ``turns`` holds ``conv_id, turn, role, text``. Turns are taken in order of
    ``turn``, nulls first; of equal numbers by role and text. ``edit`` is K (kept),
    R (new role), D (deleted) or I (inserted); ``role`` is the new role, null if
    deleted. A role counts by its first letter; null and empty ones fit nowhere.
    Null texts are blank. A turn is a duplicate if an earlier one has its role and
    text. Rows with a null ``conv_id`` are one conversation.

    Each conversation comes as one run of rows of one partition.
    """
    digest = F.md5(F.concat(F.coalesce("role", F.lit("\0")), F.lit("\1"), F.coalesce("text", F.lit("\0"))))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("bigint").alias("turn"))
    rows = turns.select("conv_id", place.alias("place"), "role", "text", digest.alias("digest"))
    # Summed up before the shuffle, so a text repeated very often is no burden.
    firsts = rows.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = firsts.select(F.col("conv_id").alias("conv"), F.col("digest").alias("same"), "first")
    known = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("digest") == F.col("same")), "left")
    marked = known.select("conv_id", "place.turn", "role", "text", F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("repeated"))
    in_order = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    id_type = turns.schema["conv_id"].dataType
    kind = f"conv_id {id_type.simpleString()}, {EDITS_TYPE}"
    return in_order.mapInArrow(_repair(pa.string() if id_type.simpleString() == "string" else pa.int64()), kind)


SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summarise(id_type: pa.DataType) -> Callable:
    names = ["conv_id", *SUMMARY, "audit", "repaired_sha256"]
    types = [id_type, *[pa.int64()] * len(SUMMARY), pa.string(), pa.string()]

    def summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        now, counts = None, None

        def closed() -> tuple:
            gaps = turn_range[1] - turn_range[0] + 1 - distinct if distinct else 0
            return now, gaps, *(counts[name] for name in SUMMARY[1:]), "".join(letters), digest.hexdigest()

        for conv_id, edit, cost, fault, turn, old_role, role, text in rows:
            if counts is None or conv_id != now:
                if counts is not None:
                    yield closed()
                now, counts, letters, digest = conv_id, dict.fromkeys(SUMMARY, 0), [], hashlib.sha256()
                turn_range, distinct, last_role, filled = [0, 0], 0, None, False
            letters.append(edit)
            counts["cost"] += cost
            if fault:
                counts[fault] += 1
            if edit != "I":
                initial = (old_role or "")[:1]
                counts["illegal"] += last_role is not None and last_role + initial not in ("su", "ua", "au")
                last_role = initial
                if turn is not None and (not distinct or turn != turn_range[1]):
                    turn_range = [turn_range[0] if distinct else turn, turn]
                    distinct += 1
            if edit != "D":
                digest.update(("\n" * filled + f"{role}:{text}").encode())
                filled = True
        if counts is not None:
            yield closed()

    return lambda batches: _packed(summaries(_rows(batches)), pa.schema(list(zip(names, types))))


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``.

    ``gaps`` counts the missing turn numbers between the first and the last one,
    ``illegal`` the neighbours whose roles may not follow each other, ``cost`` what
    all edits cost; ``audit`` lists the edits, and ``repaired_sha256`` is the digest
    of the repaired turns as lines ``role:text``.
    """
    id_type = edits.schema["conv_id"].dataType.simpleString()
    kind = f"conv_id {id_type}, {', '.join(f'{name} bigint' for name in SUMMARY)}, audit string, repaired_sha256 string"
    return edits.mapInArrow(_summarise(pa.string() if id_type == "string" else pa.int64()), kind)
