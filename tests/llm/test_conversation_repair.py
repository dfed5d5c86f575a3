"""Conversation repair against all possible edits, on made-up conversations."""

import random

from platterflow.llm import conversation_repair
from platterflow.llm.turn_repair import cheapest_edits, repair
from tests.llm import plain

FAULTS = [None, None, None, "blank", "duplicate", "truncated"]


def test_search_finds_the_best_edits():
    dice = random.Random(3)
    for _ in range(150):
        turns = [(dice.choice("suaau "), dice.choice(FAULTS)) for _ in range(dice.randint(0, 4))]
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == plain.cheapest_edits(turns, cost)
        for size in (1, 2, 3):
            total, parts = repair([turns[i : i + size] for i in range(0, len(turns), size)])
            assert (total, "".join(parts)) == (cost, audit)


def test_long_conversation_in_parts():
    dice = random.Random(4)
    turns = [(dice.choice("uuaa"), dice.choice(FAULTS)) for _ in range(600)]
    total, parts = repair([turns[i : i + 100] for i in range(0, 600, 100)])
    assert (total, "".join(parts)) == cheapest_edits(turns)


def test_report_and_repaired_turns(spark):
    made = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "no end"),
        (3, None, "user", None), (3, 2, None, "What?"),
        (None, None, None, " \t"), (4, 7, "user", "long " * 100_000 + "."),
    ]
    messages = spark.createDataFrame([(*row, "x") for row in made], "conv_id long, turn long, role string, text string, conv string")
    report = {r.conv_id: r for r in conversation_repair.repair_report(messages).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in report.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        None: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert report[1].repaired_sha256 == plain.sha("system:Be kind.\nuser:Hello.\nassistant:Hi.")
    assert report[3].repaired_sha256 == plain.sha("")
    edits = conversation_repair.repair_conversations(conversation_repair.mark_faults(messages)).where("conv.conv_id = 4").orderBy("slot").collect()
    assert [(r.edit, r.role, r.text[-6:]) for r in edits] == [("K", "user", "long ."), ("I", "assistant", "")]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(empty).count() == 0
