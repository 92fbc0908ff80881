"""Cheapest repairs against a search of all edits, on turns made up for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from rollcall.llm import repair


def every_repair(kinds, limit):
    """The least (cost, audit) of all edit sequences up to a cost, found by depth-first search."""
    best = (limit + 1, "")

    def go(read, roles, cost, audit):
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if read == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        for role in "ua":
            go(read, roles + role, cost + 2, audit + "I")
        if read < len(kinds):
            kind = kinds[read]
            go(read + 1, roles, cost + 3, audit + "D")
            if kind != "-":
                more = kind.isupper()
                go(read + 1, roles + kind.lower(), cost + more, audit + "K")
                for role in "ua":
                    go(read + 1, roles + role, cost + 2 + more, audit + "R")

    go(0, "", 0, "")
    return best


def test_cheapest_edits_against_all_edits():
    for n in range(4):
        for kinds in itertools.product("suaxUA-", repeat=n):
            cost, audit, roles = repair.cheapest_edits("".join(kinds))
            assert (cost, audit) == every_repair(kinds, 3 * n)
            assert len(audit) == len(roles)
    rng = random.Random(3)
    for _ in range(60):
        kinds = "".join(rng.choices("ssuuuaaaxSUA-", k=rng.randint(4, 6)))
        found = repair.cheapest_edits(kinds)[:2]
        assert found == every_repair(kinds, found[0])


def test_long_conversation():
    cost, audit, _ = repair.cheapest_edits("s" + "ua" * 5000 + "u")
    assert (cost, audit) == (2, "K" * 10_002 + "I")


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi"), (1, 4, "assistant", "Hi"),
        (1, 5, "user", " \t"), (1, 9, "user", "Bye."),
        (2, 1, "user", "One.\n"), (2, 0, None, "No role."), (2, None, "user", None),
        (3, 2, "tool", "Result!"), (None, 1, "user", "Alone."), (None, 2, "assistant", "Yes."),
        (4, None, "user", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn(
        "cost", F.lit(1)).withColumn("source", F.lit("x")).repartition(3)
    got = {r["conv_id"]: (*r[1:8], [tuple(t) for t in r["turns"]]) for r in repair.repair_conversations(turns).collect()}
    assert got == {
        1: (4, 1, 1, 1, 2, 9, "KKKDDKI", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi"), ("user", "Bye."),
                                         ("assistant", "")]),
        2: (0, 1, 0, 0, 2, 7, "DRR", [("user", "No role."), ("assistant", "One.\n")]),
        3: (0, 0, 0, 0, 0, 3, "D", []),
        4: (0, 1, 0, 0, 0, 3, "D", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "Alone."), ("assistant", "Yes.")]),
    }
    assert repair.repair_conversations(turns.limit(0)).count() == 0
