"""The streamed search finds the same repair as a search that keeps whole paths."""

import hashlib
import random

import pytest

from tidemark.llm.conversation_repair import Repair, repaired
from tidemark.llm.queries import repair_report

SPACE = " \t\n\v\f\r"
FOLLOWING = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(rows):
    """Cost, edits and messages of the best repair of ``(role, text, fault)`` rows, from all paths into each state."""

    def offer(found, state, way):
        if state not in found or way[:2] < found[state][:2]:
            found[state] = way

    def with_inserts(found):
        for _ in range(3):
            for state, (cost, edits, said) in list(found.items()):
                role = "assistant" if state == 2 else "user"
                offer(found, FOLLOWING[state, role[0]], (cost + 3, edits + "I", [*said, (role, "")]))
        return found

    best = with_inserts({0: (0, "", [])})
    for role, text, fault in rows:
        found = {}
        for state, (cost, edits, said) in best.items():
            offer(found, state, (cost + 4, edits + "D", said))
            extra = 3 * (fault == "truncated")
            for new, price, letter in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                if fault not in ("blank", "duplicate") and (state, new[:1]) in FOLLOWING:
                    offer(found, FOLLOWING[state, new[:1]], (cost + extra + price, edits + letter, [*said, (new, text)]))
        best = with_inserts(found)
    return min((best[state] for state in (0, 3) if state in best), key=lambda way: way[:2])


def faults(rows):
    seen = set()
    for role, text in rows:
        kind = "blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else None if text.rstrip(SPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))
        yield role, text, kind


def test_streamed_edits_equal_the_best_path():
    rng = random.Random(1)
    for _ in range(3000):
        n = rng.choice([0, 1, 2, 3, 5, 8, 30])
        rows = [(rng.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]), str(i), rng.choice([None, None, "truncated", "blank", "duplicate"])) for i in range(n)]
        search = Repair()
        edits = [edit for role, text, fault in rows for edit in search.add({"role": role, "text": text, "fault": fault})]
        edits += search.finish()
        _, letters, said = cheapest(rows)
        assert "".join(edit.letter for edit in edits) == letters
        assert [(edit.role, edit.row["text"] if edit.row else "") for edit in edits if edit.letter != "D"] == said


def test_decided_edits_leave_memory():
    search, left = Repair(), 0
    for i in range(20_000):
        left += 1 - sum(1 for _ in search.add({"role": ("user", "assistant")[i % 2], "text": "", "fault": None}))
        assert left < 10


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up turns: faults of every kind, nulls in every column, turns that repeat, and a long conversation.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Hi?"), (1, 6, "user", "So"),
        (2, None, None, "Who am I?"), (2, 3, "assistant", None), (2, 3, "assistant", " \t"), (None, 1, "user", "Lost."),
        *((3, i, ("user", "assistant", "assistant")[i % 3], f"Part {i}" + "." * (i % 5 > 0)) for i in range(7000)),
    ]
    return spark.createDataFrame([(*row, "own") for row in rows], "conv_id int, turn int, role string, text string, place string")


def test_report_describes_every_conversation(spark, turns):
    listed = turns.select("conv_id").union(spark.createDataFrame([(4,)], "conv_id int"))
    found = {row["conv_id"]: row for row in repair_report(turns, listed).collect()}
    assert set(found) == {None, 1, 2, 3, 4}
    by_name = {}
    for row in turns.collect():
        by_name.setdefault(row["conv_id"], []).append((row["turn"] is not None, row["turn"] or 0, row["role"] or "", row["text"] or ""))
    for name, rows in by_name.items():
        kinds = list(faults([row[2:] for row in sorted(rows)]))
        cost, letters, said = cheapest(kinds)
        own = found[name]
        assert (own["cost"], own["audit"]) == (cost, letters)
        assert own["repaired_sha256"] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()
        assert [own[kind] for kind in ("blank", "duplicate", "truncated")] == [sum(fault == kind for *_, fault in kinds) for kind in ("blank", "duplicate", "truncated")]
    assert (found[1]["gaps"], found[1]["illegal"], found[2]["gaps"]) == (2, 1, 0)
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_rows_give_no_edits(turns):
    assert repaired(turns.where("false")).count() == 0
