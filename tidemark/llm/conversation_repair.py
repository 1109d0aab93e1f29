"""Repair of conversations: the cheapest edits that restore an order of turns.

A sound conversation is empty, or an optional system message followed by pairs of a user's and
an assistant's message.  Rows can be kept, given another role, or deleted, and empty messages
inserted; blank and repeated rows have to go.  Of equally cheap repairs the one whose edits
come first in the alphabet is taken (delete, insert, keep, rerole).

The search is a Viterbi search over the states of that pattern, reading a conversation's rows
in order.  The edits that led to each state's best repair form a tree of back pointers.  Each
node counts what still points to it; as soon as all survivors share an ancestor, the edits up to
there are final and leave memory.  Ties are decided by the survivors' whole strings of edits, of
which the outcome of each comparison is carried along.  So a conversation of any length is read in
one pass, and only its undecided end is held.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: States: nothing said yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a message, by the state before it and the initial of its role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The message that may be inserted in each state.
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
SPACE = r"\x20\x09-\x0D"
#: Edits that a task gathers, and characters of text among them, before it hands them on.
BATCH_EDITS, BATCH_CHARACTERS = 5_000, 8_000_000


class Edit:
    """A node of the tree: one edit, with the row it treats and the role it leaves."""

    __slots__ = ("before", "letter", "place", "role", "row", "uses")

    def __init__(self, before: Edit | None, letter: str, row: dict | None, role: str | None) -> None:
        self.before, self.letter, self.row, self.role, self.uses = before, letter, row, role, 0
        self.place = before.place + 1 if before else 0
        if before:
            before.uses += 1


class Way(NamedTuple):
    """A way into a state: what it costs in all, the survivor it goes on from, and the edits it adds."""

    cost: int
    origin: int
    letters: str
    roles: tuple[str | None, ...]

    def then(self, cost: int, letter: str, role: str | None) -> Way:
        return Way(self.cost + cost, self.origin, self.letters + letter, (*self.roles, role))


def apart(a: str, b: str) -> tuple[str, str]:
    """What is left of two strings behind their common start; the first letters, if they decide."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return (a[0], b[0]) if a and b else (a, b)


class Repair:
    """The search over one conversation; ``add`` and ``finish`` yield edits that are final.

    ``ends`` holds, for each two survivors, how their whole strings of edits compare: where both
    go on after their common start, the first letters; else the few letters that one has more.
    """

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None)
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.root)}
        self.ends = {(START, START): ("", "")}
        self.root.uses = self.check_at = 1
        self._survive({START: Way(0, START, "", ())}, None)

    def add(self, row: dict) -> Iterator[Edit]:
        """Read the next row: ``role`` and ``fault`` decide what may be done with it."""
        found: dict[int, Way] = {}
        initial, extra = row["role"][:1], TRUNCATED_COST if row["fault"] == "truncated" else 0
        for state, (cost, _) in self.best.items():
            here, expected = Way(cost, state, "", ()), EXPECTED[state]
            self._offer(found, state, here.then(DELETE_COST, DELETE, None))
            if row["fault"] not in ("blank", "duplicate"):
                if (state, initial) in NEXT:
                    self._offer(found, NEXT[state, initial], here.then(extra, KEEP, row["role"]))
                self._offer(found, NEXT[state, expected[0]], here.then(extra + REROLE_COST, REROLE, expected))
        self._survive(found, row)
        newest = self.best[ASSISTANT][1].place
        if newest >= self.check_at:
            yield from self._settled()
            # Looking again only after as many edits as are still open keeps the effort per row constant.
            self.check_at = 2 * newest - self.root.place + 1

    def finish(self) -> Iterator[Edit]:
        """The edits still open of the cheapest repair that ends after an assistant or says nothing."""
        found: dict[int, Way] = {}
        for state in (START, ASSISTANT):
            if state in self.best:
                self._offer(found, START, Way(self.best[state][0], state, "", ()))
        yield from self._path(self.best[found[START].origin][1])

    def _offer(self, found: dict[int, Way], state: int, way: Way) -> None:
        """Take the way if it is cheaper than the one known, or as cheap and first in the alphabet."""
        known = found.get(state)
        if known is not None and way.cost == known.cost:
            end, known_end = self.ends[way.origin, known.origin]
            if end + way.letters < known_end + known.letters:
                found[state] = way
        elif known is None or way.cost < known.cost:
            found[state] = way

    def _survive(self, found: dict[int, Way], row: dict | None) -> None:
        """Let inserted messages lead on, drop what can't win any more, and replace the survivors.

        What follows on silence can follow on an assistant's message as well, but for a system
        message, which could be deleted; what follows on a system message always can.
        """
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in found:
                role = EXPECTED[state]
                self._offer(found, NEXT[state, role[0]], found[state].then(INSERT_COST, INSERT, role))
        for state, reserve in ((START, DELETE_COST), (SYSTEM, 0)):
            if state in found and found[state].cost > found[ASSISTANT].cost + reserve:
                del found[state]
        made: dict[tuple, Edit] = {}
        reached = {}
        for state, way in found.items():
            last = self.best[way.origin][1]
            for n, (letter, role) in enumerate(zip(way.letters, way.roles, strict=True), start=1):
                step = (way.origin, way.letters[:n], way.roles[:n])
                last = made.get(step) or made.setdefault(step, Edit(last, letter, None if letter == INSERT else row, role))
            last.uses += 1
            reached[state] = (way.cost, last)
        pairs = ((a, b, *self.ends[found[a].origin, found[b].origin]) for a in found for b in found)
        self.ends = {(a, b): apart(end_a + found[a].letters, end_b + found[b].letters) for a, b, end_a, end_b in pairs}
        for _, last in self.best.values():
            last.uses -= 1
            while last.uses == 0 and last.before is not None:  # nothing needs it any more
                last = last.before
                last.uses -= 1
        self.best = reached

    def _path(self, last: Edit) -> Iterator[Edit]:
        path = []
        while last is not self.root:
            path.append(last)
            last = last.before
        yield from reversed(path)

    def _settled(self) -> Iterator[Edit]:
        """Hand on the edits that all survivors share, and let the tree start behind them."""
        for edit in self._path(self.best[ASSISTANT][1]):
            if self.root.uses > 1:
                return
            yield edit
            edit.before, self.root = None, edit


def assessed(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every row with its first ``fault``, each conversation in one partition and in order.

    Rows stand by turn, nulls first, then by role and text.  A row is ``blank`` without any
    character but white space, else a ``duplicate`` if role and text came before, else
    ``truncated`` if its last such character ends no sentence.  Null role and text count as empty.
    """
    columns = [F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), *(F.coalesce(F.col(name), F.lit("")).alias(alias) for name, alias in ((role, "role"), (text, "text")))]
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    numbered = rows.select(*columns).repartition("conversation").withColumn("copy", F.row_number().over(same))
    in_order = numbered.sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "copy")
    return in_order.select("conversation", "turn", "role", "text", fault.alias("fault"))


def repaired(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, as its edits in order.

    Returns ``conversation``, ``place`` of the edit, ``edit`` (keep, rerole, delete or insert, by
    its initial), the treated row's ``turn``, ``given_role`` and ``fault`` (null for inserts), and
    the repaired ``role`` and ``text`` (null if deleted).  A conversation's edits stand together
    and in order.  A conversation of which only deleted rows are left has only those; an empty
    table gives an empty result.  One task reads a whole conversation, but holds only what is
    undecided.
    """
    faults = assessed(rows, conversation, turn, role, text)
    types = {name: faults.schema[name].dataType.simpleString() for name in ("conversation", "turn")}
    schema = f"conversation {types['conversation']}, place bigint, edit string, turn {types['turn']}, given_role string, fault string, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple] = []
        characters = 0
        for name, edit in _edits(row for batch in batches for row in batch.to_pylist()):
            row = edit.row or {"turn": None, "role": None, "fault": None, "text": ""}
            body = None if edit.letter == DELETE else row["text"]
            gathered.append((name, edit.place - 1, edit.letter, row["turn"], row["role"], row["fault"], edit.role, body))
            characters += len(body or "")
            if len(gathered) >= BATCH_EDITS or characters >= BATCH_CHARACTERS:
                yield _batch(gathered, types_out)
                gathered, characters = [], 0
        if gathered:
            yield _batch(gathered, types_out)

    types_out = to_arrow_schema(T.StructType.fromDDL(schema))
    return faults.mapInArrow(repair, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _edits(rows: Iterator[dict]) -> Iterator[tuple[object, Edit]]:
    """Repair the conversations of one partition, one after another."""
    name, search = None, None
    for row in rows:
        if search is None or row["conversation"] != name:
            if search is not None:
                yield from ((name, edit) for edit in search.finish())
            name, search = row["conversation"], Repair()
        for edit in search.add(row):
            yield name, edit
    if search is not None:
        yield from ((name, edit) for edit in search.finish())


SOUND_PAIRS = ("su", "ua", "au")
COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}


class Summary:
    """Counts of one conversation's faults and edits, and a digest of the repaired text."""

    def __init__(self, name: object) -> None:
        self.name, self.faults, self.letters = name, Counter(), []
        self.turns: list[int] = []  # the first and the last one
        self.distinct = self.illegal = self.cost = 0
        self.initial: str | None = None
        self.digest, self.said = hashlib.sha256(), False

    def add(self, edit: dict) -> None:
        self.letters.append(edit["edit"])
        self.cost += COSTS[edit["edit"]]
        if edit["edit"] != INSERT:
            self._count_row(edit)
        if edit["edit"] != DELETE:
            self.digest.update(f"{chr(10) * self.said}{edit['role']}:{edit['text']}".encode())
            self.said = True

    def _count_row(self, edit: dict) -> None:
        self.faults[edit["fault"]] += 1
        self.cost += TRUNCATED_COST * (edit["fault"] == "truncated" and edit["edit"] != DELETE)
        initial = edit["given_role"][:1]
        self.illegal += self.initial is not None and self.initial + initial not in SOUND_PAIRS
        self.initial = initial
        if edit["turn"] is not None and self.turns[1:] != [edit["turn"]]:
            self.distinct += 1
            self.turns = [*(self.turns[:1] or [edit["turn"]]), edit["turn"]]

    def row(self) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        counts = {fault: self.faults[fault] for fault in ("blank", "duplicate", "truncated")}
        return {"conversation": self.name, "gaps": gaps, **counts, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}


def summary_schema(edits: DataFrame) -> str:
    kind = edits.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return f"conversation {kind}, {counts}, audit string, repaired_sha256 string"


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` on the result of ``repaired``: one row per conversation.

    ``gaps`` are turns missing between the first and the last; ``illegal`` counts neighbouring
    rows whose given roles don't follow each other; the digest is of ``role:text`` of all repaired
    messages, one a line.
    """
    current, done, name_type = None, [], None

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        columns = {name: pa.array([row[name] for row in rows], name_type if name == "conversation" else None) for name in rows[0]}
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        name_type = batch.schema.field("conversation").type
        for edit in batch.to_pylist():
            if current is None or edit["conversation"] != current.name:
                done += [current.row()] if current else []
                current = Summary(edit["conversation"])
            current.add(edit)
        if done:
            yield batch_of(done)
            done = []
    if current:
        yield batch_of([current.row()])
