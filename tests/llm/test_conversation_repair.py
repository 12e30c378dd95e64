"""The cheapest repair of conversations against a search through all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random

from clickindex.llm.conversation_repair import Repair, fault_of, repair_conversations, summarise_repairs


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines for turns ``(role, text, fault)``."""
    best: list = [(4 * len(turns) + 1, "", [])]

    def go(at: int, last: str, cost: int, edits: str, lines: list[str]) -> None:
        if cost > best[0][0]:
            return
        if at == len(turns) and last in ("", "a"):
            best[0] = min(best[0], (cost, edits, lines))
        new = "assistant" if last == "u" else "user"
        if at < len(turns):
            role, text, fault = turns[at]
            go(at + 1, last, cost + 4, edits + "D", lines)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                if role and (role[0] == new[0] or (role[0] == "s" and not last)):
                    go(at + 1, role[0], cost + extra, edits + "K", [*lines, f"{role}:{text}"])
                go(at + 1, new[0], cost + 3 + extra, edits + "R", [*lines, f"{new}:{text}"])
        go(at, new[0], cost + 3, edits + "I", [*lines, f"{new}:"])

    go(0, "", 0, "", [])
    return best[0]


def made_up_turns(rng: random.Random) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", None, ""]
    return [(rng.choice(roles), rng.choice(["a.", "b.", "c", " \n", "d!", None, "e? \t"])) for _ in range(rng.randint(1, 6))]


def with_faults(turns: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for role, text in turns:
        out.append((role, text, fault_of(text, (role, text) in seen)))
        seen.add((role, text))
    return out


def test_edits_equal_exhaustive_search():
    rng = random.Random(3)
    for _ in range(800):
        turns = with_faults(made_up_turns(rng))
        search = Repair()
        edits = [e for role, text, fault in turns for e in search.add(0, role, text, fault == "duplicate")] + list(search.finish())
        lines = [f"{e.role}:{e.row[2] if e.row else ''}" for e in edits if e.letter != "D"]
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits), lines) == cheapest(turns)


def test_long_conversations_need_little_memory():
    rng, search, open_edits = random.Random(6), Repair(), 0
    for turn in range(5000):
        list(search.add(turn, rng.choice(["user", "assistant", "system", "tool"]), f"{turn}.", False))
        open_edits = max(open_edits, *(len(search._open_letters(edit)) for _, edit in search.best.values()))
    assert open_edits < 40


def test_tables_of_conversations(spark):
    rng = random.Random(8)
    talks = {i: made_up_turns(rng) for i in range(60)} | {None: [("user", "hi."), ("assistant", "yes.")]}
    rows = [(i, n, role, text, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(5)
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in summarise_repairs(repair_conversations(table)).collect()}
    expected = {i: cheapest(with_faults(turns)) for i, turns in talks.items()}
    assert got == {i: (cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()) for i, (cost, edits, lines) in expected.items()}


def test_summary_of_faults(spark):
    rows = [(1, None, "user", "A."), (1, 2, "user", "b"), (1, 2, "user", "b"), (1, 5, "assistant", ""), (1, 6, "assistant", "c.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = summarise_repairs(repair_conversations(table)).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) == (2, 1, 1, 1, 3, 12, "KDDDK")
    assert repair_conversations(table.limit(0)).count() == 0 and summarise_repairs(repair_conversations(table.limit(0))).count() == 0
