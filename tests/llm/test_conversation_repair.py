from random import Random

import pytest

from tidemark.llm.conversation_repair import Costs, Repair, audit_repairs, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, kind string"


def all_repairs(rows, costs):
    """The cheapest edits, the first in the alphabet, by trying every sequence of edits that can still succeed."""
    found = []

    def go(row, roles, cost, edits):
        pairs = roles.removeprefix("s")
        if pairs != ("ua" * len(pairs))[:len(pairs)] or edits.endswith("III"):
            return
        if row == len(rows) and (not roles or pairs and len(pairs) % 2 == 0):
            found.append((cost, edits))
        for role in "ua":
            go(row, roles + role, cost + costs.insert, edits + "I")
        if row < len(rows):
            initial, must_go, truncated = rows[row]
            go(row + 1, roles, cost + costs.delete, edits + "D")
            if not must_go:
                stay = cost + costs.truncated * truncated
                go(row + 1, roles + initial, stay, edits + "K")
                for role in "ua":
                    go(row + 1, roles + role, stay + costs.rerole, edits + "R")

    go(0, "", 0, "")
    return min(found)[1]


def edits_of(rows, costs):
    repair = Repair(costs)
    return (b"".join([repair.turn(*row) for row in rows]) + repair.end()).decode().replace("L", "K")


@pytest.mark.parametrize("costs", [Costs(), Costs(3, 4, 1, 2), Costs(1, 1, 1, 1), Costs(2, 5, 1, 0)])
def test_edits_equal_brute_force(costs):
    random = Random(3)
    for _ in range(120):
        rows = [(random.choice("suuaax"), random.random() < .2, random.random() < .2) for _ in range(random.randint(0, 4))]
        assert edits_of(rows, costs) == all_repairs(rows, costs), rows


def test_settled_edits_leave_the_tree():
    repair = Repair(Costs())
    held = []
    for turn in range(2000):
        repair.turn("ua"[turn % 2], turn % 7 == 0, False)
        held.append(sum(len(s.above.edits) for s in repair.survivors))
    assert max(held) < 40


def test_repaired_turns(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Are you there?"), (1, 3, "assistant", "Yes."),
            (1, 3, "assistant", "Yes."), (1, 5, "user", " "), (2, None, None, None), (3, 0, "assistant", "no end")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    repaired = repair_conversations(turns).collect()
    assert [(r.conv_id, r.edit, r.role, r.text, r.fault) for r in sorted(repaired, key=lambda r: (r.conv_id, r.place))] == [
        (1, "K", "system", "Be brief.", None), (1, "D", None, "Hi.", None), (1, "K", "user", "Are you there?", None),
        (1, "K", "assistant", "Yes.", None), (1, "D", None, "Yes.", "duplicate"), (1, "D", None, " ", "blank"),
        (2, "D", None, "", "blank"), (3, "D", None, "no end", "truncated")]
    audit = {r.conv_id: r for r in audit_repairs(repair_conversations(turns)).collect()}
    assert audit[1][1:8] == (1, 1, 1, 0, 2, 6, "KDKKDD") and audit[2].gaps == 0


def test_inserted_turns(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Hello."), (2, 0, "assistant", "Hi.")], "conv_id long, turn long, role string, text string")
    rows = repair_conversations(turns, Costs(rerole=9, delete=9, insert=1)).collect()
    assert [(r.conv_id, r.edit, r.role) for r in rows if r.conv_id == 1] == [(1, "K", "system"), (1, "I", "user"), (1, "I", "assistant")]
    assert [(r.conv_id, r.edit, r.role) for r in rows if r.conv_id == 2] == [(2, "I", "user"), (2, "K", "assistant")]


def test_empty_table(spark):
    assert audit_repairs(repair_conversations(spark.createDataFrame([], TURNS))).collect() == []
