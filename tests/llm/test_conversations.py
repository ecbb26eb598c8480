"""Conversation repair against every possible repair of short conversations."""

import hashlib
import itertools
import random
import re

import pytest

from specflow.llm import conversations
from specflow.llm.conversations import CODES, LETTERS, align, repair_report

TURNS = "conv_id long, turn long, role string, text string"


def plain_repairs(code, inserts=4):
    """Cheapest (cost, audit) by trying every edit of every turn and up to ``inserts`` new turns."""
    best = None
    for edits in itertools.product(*[("K", "Du", "Ru", "Ra") for _ in code]):
        slots = range(len(code) + 1)
        for count in range(inserts + 1):
            for places in itertools.combinations_with_replacement(slots, count):
                for names in itertools.product("ua", repeat=count):
                    cost, audit, roles, added = 5 * count, "", "", list(zip(places, names))
                    for i in slots:
                        for _, name in [x for x in added if x[0] == i]:
                            audit, roles = audit + "I", roles + name
                        if i < len(code):
                            fault, role = CODES[LETTERS.index(code[i])]
                            edit = edits[i][0]
                            if edit == "D":
                                cost += 2
                            else:
                                roles += role if edit == "K" else edits[i][1]
                                cost += (edit == "R") + 5 * (fault == "truncated") + 1000 * (fault in ("blank", "duplicate"))
                            audit += edit
                    if re.fullmatch("(s?(ua)+)?", roles):
                        best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("block", [256, 1, 2])
def test_alignment_finds_the_cheapest_repair(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    align.cache_clear()
    codes = ["".join(code) for n in (1, 2) for code in itertools.product("abcdefghij", repeat=n)]
    own = random.Random(4)
    codes += ["".join(own.choices("abcdefgim", k=3)) for _ in range(60)]
    for code in codes:
        assert align(code) == plain_repairs(code, 2), code
    align.cache_clear()


def test_long_conversations_need_no_more_than_their_blocks(monkeypatch):
    own = random.Random(6)
    code = "".join(own.choices("abcdefghimn", k=900))
    whole = align(code)
    monkeypatch.setattr(conversations, "BLOCK", 4096)
    align.cache_clear()
    assert align(code) == whole
    assert len(whole[1]) - whole[1].count("I") == len(code)


def test_report_of_faulty_conversations(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "One."), (2, 7, "user", "One."), (2, 8, "user", "Two"), (2, None, "assistant", None),
        (None, 1, None, "Lost."), (3, 1, "assistant", "Yes. "), (3, 1, "assistant", "Yes. "),
    ]
    named = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, None)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(spark.createDataFrame(rows, TURNS), named).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi?", "assistant:Hello!")),
        2: (1, 1, 1, 1, 2, 8, "DDDD", digest()),
        3: (0, 0, 1, 0, 1, 4, "DD", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
    }


def test_repaired_turns_keep_their_texts(spark):
    rows = [(9, i, role, f"Turn {i}.") for i, role in enumerate(["user", "user", "assistant", "system", "user", "assistant"])]
    found = repair_report(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(9,)], "conv_id long")).first()
    edits = dict(zip(range(6), found.audit))
    assert found.cost == 3 and "I" not in found.audit
    kept = [i for i in range(6) if edits[i] != "D"]
    lines = [f"{('user', 'assistant')[n % 2]}:Turn {i}." for n, i in enumerate(kept)]
    assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_report(none, none).count() == 0
