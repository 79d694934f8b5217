"""Repairs the order of roles in conversations with the cheapest edits.

A sound conversation is empty, or has user and assistant turns in alternation, a user first and an
assistant last, after at most one system turn. Turns can be kept (K), given another role (R) or deleted
(D), and empty turns can be inserted (I). Repeated and blank turns must go.

The edits are found in one pass over the turns, whatever their number. The pass keeps the cheapest edits
for each place in that pattern where the conversation may stand: the survivors. Their edits form a tree;
a branch that no survivor continues is dropped, and edits that all survivors share are final and leave
the tree at once. Edits of equal cost are compared as whole texts: survivors are held in the order of
their edits so far, which decides between them and carries over to the next turn.

Only edits are held while they are open, one byte each. Turns pass by with their number, and a sort
within the task brings every turn and its edit together again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import bounded_batches

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# Where a conversation stands: nothing yet, after the system turn, after a user, after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# A kept system turn has a letter of its own next to K, which doesn't change the order of edits.
_KEPT_SYSTEM = "L"


class Costs(NamedTuple):
    """What each edit costs, and what a truncated turn costs that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Branch:
    """Edits that the survivors below share, as one byte each; ``users`` are the branches and survivors that go on from it."""

    __slots__ = ("above", "edits", "users")

    def __init__(self, above: Branch | None):
        self.above, self.edits, self.users = above, bytearray(), []


class Survivor:
    """The cheapest edits that leave a conversation at ``place``."""

    __slots__ = ("place", "cost", "above")

    def __init__(self, place: int, cost: int, above: Branch):
        self.place, self.cost, self.above = place, cost, above


class Repair:
    """Finds the edits of one conversation, turn by turn; ``turn`` and ``end`` return those that became final."""

    def __init__(self, costs: Costs):
        self.costs = costs
        self.root = Branch(None)
        self.survivors = [Survivor(EMPTY, 0, self.root)]
        self.root.users = list(self.survivors)
        self.choices: dict[tuple, list] = {}

    def _choices(self, initial: str, must_go: bool, truncated: bool) -> list[list[tuple[int, int, str]]]:
        """For each place: (next place, cost, edits) of everything that can happen to a turn.

        An insertion before a deleted turn can as well follow it, which comes first in the order of edits.
        """
        costs, every = self.costs, []
        for place in range(4):
            found = [(place, costs.delete, "D")]
            if not must_go:
                stay = costs.truncated if truncated else 0
                if place == EMPTY and initial == "s":
                    found.append((SYSTEM, stay, _KEPT_SYSTEM))
                for before, inserted in ((place, ""), (_NEXT[place], "I")):
                    after, price = _NEXT[before], stay + costs.insert * len(inserted)
                    if initial == _ROLES[after][0]:
                        found.append((after, price, inserted + "K"))
                    found.append((after, price + costs.rerole, inserted + "R"))
            every.append(found)
        return every

    def turn(self, initial: str, must_go: bool, truncated: bool) -> bytes:
        kind = (initial if initial in ("s", "u", "a") else "", must_go, truncated)
        choices = self.choices.get(kind)
        if choices is None:
            choices = self.choices[kind] = self._choices(*kind)
        best: dict[int, tuple[int, int, str]] = {}
        for order, survivor in enumerate(self.survivors):
            for place, price, edits in choices[survivor.place]:
                found = (survivor.cost + price, order, edits)
                if place not in best or found < best[place]:
                    best[place] = found
        return self._go_on(best)

    def _hopeless(self, place: int, cost: int, best: dict[int, tuple[int, int, str]]) -> bool:
        """Whether another survivor can do all that this one can, at a lower cost."""
        other = ASSISTANT if place == USER else USER
        bounds = [best[other][0] + self.costs.insert] if other in best and place != other else []
        if place in (EMPTY, SYSTEM) and ASSISTANT in best:
            bounds.append(best[ASSISTANT][0])
        # Only an empty conversation can still take a system turn; another one has to delete it.
        return bool(bounds) and cost > min(bounds) + (self.costs.delete if place == EMPTY else 0)

    def _go_on(self, best: dict[int, tuple[int, int, str]]) -> bytes:
        kept = sorted((order, edits, place, cost) for place, (cost, order, edits) in best.items()
                      if not self._hopeless(place, cost, best))
        old, self.survivors = self.survivors, []
        heirs = [0] * len(old)
        for order, *_ in kept:
            heirs[order] += 1
        for order, survivor in enumerate(old):
            if not heirs[order]:
                self._drop(survivor)
        for order, edits, place, cost in kept:
            above = old[order].above
            if heirs[order] > 1:
                if old[order] in above.users:
                    above.users.remove(old[order])
                above.users.append(Branch(above))
                above = above.users[-1]
            else:
                above.users.remove(old[order])
            above.edits += edits.encode()
            self.survivors.append(Survivor(place, cost, above))
            above.users.append(self.survivors[-1])
        return self._final()

    def _drop(self, user: Survivor | Branch) -> None:
        above = user.above
        above.users.remove(user)
        if not above.users and above.above is not None:
            self._drop(above)
        elif len(above.users) == 1:
            self._join(above)

    def _join(self, branch: Branch) -> None:
        """Takes the only branch that goes on from this one into it."""
        while len(branch.users) == 1 and isinstance(branch.users[0], Branch):
            only = branch.users[0]
            branch.edits += only.edits
            branch.users = only.users
            for user in branch.users:
                user.above = branch

    def _final(self) -> bytes:
        self._join(self.root)
        final = bytes(self.root.edits)
        self.root.edits.clear()
        return final

    def end(self) -> bytes:
        """The last edits, with the insertions that complete the conversation."""
        missing = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, order, edits = min((survivor.cost + self.costs.insert * len(missing[survivor.place]), order,
                                  missing[survivor.place]) for order, survivor in enumerate(self.survivors))
        return self._go_on({ASSISTANT: (cost, order, edits)})


def _fault(text: str, repeated: bool) -> str | None:
    end = text.rstrip(BLANKS)
    if not end:
        return "blank"
    if repeated:
        return "duplicate"
    return None if end.endswith(SENTENCE_ENDS) else "truncated"


_PASSING = "conv_id long, place long, part int, edit string, role string, text string, turn long, fault string"
_REPAIRED = "conv_id long, place long, edit string, role string, text string, turn long, given_role string, fault string"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _arrow_schema(text: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in text.split(", "))])


def _decide(costs: Costs):
    """Numbers the turns of every conversation and adds a row for each edit once it is final."""
    schema = _arrow_schema(_PASSING)

    def edit_rows(conv_id: int, final: bytes, at: list[int]) -> Iterator[tuple]:
        # ``at``: the next turn without an edit, and where the conversation then stands.
        for edit in final.decode():
            if edit == "D":
                yield conv_id, at[0], 2, "D", None, None, None, None
            elif edit == _KEPT_SYSTEM:
                at[1] = SYSTEM
                yield conv_id, at[0], 2, "K", None, None, None, None
            else:
                at[1] = _NEXT[at[1]]
                role = None if edit == "K" else _ROLES[at[1]]
                # Of two inserted turns the user's comes first.
                part = 2 if edit != "I" else 0 if at[1] == USER else 1
                yield conv_id, at[0], part, edit, role, None, None, None
            at[0] += edit != "I"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, place, at = None, None, 0, [0, EMPTY]
        for batch in batches:
            rows = []
            for conv_id, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current or repair is None:
                    if repair is not None:
                        rows += edit_rows(current, repair.end(), at)
                    known = repair.choices if repair is not None else {}
                    current, repair, place, at = conv_id, Repair(costs), 0, [0, EMPTY]
                    repair.choices = known
                fault = _fault(text, repeated)
                rows.append((conv_id, place, 3, None, role, text, turn, fault))
                place += 1
                rows += edit_rows(conv_id, repair.turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"), at)
            yield _batch(rows, schema)
        if repair is not None:
            yield _batch(list(edit_rows(current, repair.end(), at)), schema)

    return run


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives every turn the edit that lies before it."""
    schema, edit, new_role = _arrow_schema(_REPAIRED), None, None
    for batch in batches:
        rows = []
        for conv_id, place, part, *rest in zip(*(column.to_pylist() for column in batch.columns)):
            if part < 2:
                rows.append((conv_id, place, "I", rest[1], "", None, None, None))
            elif part == 2:
                edit, new_role = rest[:2]
            else:
                _, role, text, turn, fault = rest
                repaired = None if edit == "D" else new_role or role
                rows.append((conv_id, place, edit, repaired, text, turn, role, fault))
        yield _batch(rows, schema)


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its edit, and the inserted turns.

    Columns: conv_id, place (number of the turn in its conversation, from 0; inserted turns have that of the
    turn they precede), edit (K, R, D or I), role (after the repair; null if deleted), text, turn, given_role
    and fault (blank; duplicate: its role and text were there before; truncated: it ends in no full stop,
    question or exclamation mark; only the first counts). Of equally cheap repairs it takes the one whose
    edits come first in the alphabet.

    Turns are taken in order of ``turn`` (nulls first), then role and text. A null role or text is an empty one,
    and rows that are wholly equal are turns of their own, which makes all but one duplicates. An empty table
    gives no rows. The rows of a conversation lie together and in order, until a later step moves them.
    """
    bounded_batches(turns.sparkSession)
    narrow = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                          *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    # One shuffle: the window and both sorts keep to the conversations of a task.
    numbered = narrow.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    ordered = numbered.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    passing = ordered.select("conv_id", "turn", "role", "text", F.col("copy") > 1).mapInArrow(_decide(costs), _PASSING)
    return passing.sortWithinPartitions("conv_id", "place", "part").mapInArrow(_apply, _REPAIRED)


_AUDITED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


class _Audit:
    """Sums up one conversation, row by row."""

    def __init__(self, costs: Costs):
        self.prices = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
        self.stay = costs.truncated
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.edits: list[str] = []
        self.hash, self.started = sha256(), False
        self.cost = self.illegal = self.turns = 0
        self.first = self.last = self.initial = None

    def add(self, edit, role, text, turn, given_role, fault) -> None:
        self.edits.append(edit)
        self.cost += self.prices[edit] + (self.stay if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.hash.update((f"\n{role}:{text}" if self.started else f"{role}:{text}").encode())
            self.started = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + given_role[:1] not in ("su", "ua", "au")
        self.initial = given_role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self, conv_id: int) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.hash.hexdigest())


def audit_repairs(repaired: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose rows must still lie in their order.

    gaps (numbers missing between the first and last ``turn``), turns by fault, illegal (neighbouring roles that
    may not follow each other, before the repair), cost, audit (all edits) and the SHA-256 of the repaired
    turns as ``role:text`` lines.
    """
    schema = _arrow_schema(_AUDITED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit = None, None
        for batch in batches:
            done = []
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for conv_id, group in groupby(rows, key=lambda row: row[0]):
                if audit is None or conv_id != current:
                    if audit is not None:
                        done.append(audit.row(current))
                    current, audit = conv_id, _Audit(costs)
                for row in group:
                    audit.add(*row[1:])
            yield _batch(done, schema)
        if audit is not None:
            yield _batch([audit.row(current)], schema)

    return repaired.select("conv_id", "edit", "role", "text", "turn", "given_role", "fault").mapInArrow(run, _AUDITED)
