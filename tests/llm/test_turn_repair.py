"""Turn repair against a plain search over all edits.  The conversations are made up for the test."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import product

from pumpwatch.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, label string"
VALID, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def cheapest(kinds: tuple[str, ...]) -> tuple[int, str, str]:
    """Least (cost, edits, roles) over every way to treat the turns."""

    @cache
    def on(i: int, last: str, inserted: int) -> tuple[int, str, str]:
        ways = [(0, "", "")] if i == len(kinds) and last in "-a" else []

        def add(letter, initial, cost, j, fresh):
            to = initial if initial != "-" else last
            if initial == "-" or BEGUN.fullmatch({"-": "", "s": "s", "u": "u", "a": "ua"}[last] + initial):
                rest = on(j, to, fresh)
                ways.append((cost + rest[0], letter + rest[1], initial + rest[2]))

        if inserted < 3:
            add("I", "u", 3, i, inserted + 1)
            add("I", "a", 3, i, inserted + 1)
        if i < len(kinds):
            add("D", "-", 4, i + 1, 0)
            if kinds[i] != "x":
                more = 3 * (kinds[i][1] == "~")
                add("R", "u", 3 + more, i + 1, 0)
                add("R", "a", 3 + more, i + 1, 0)
                if kinds[i][0] != "-":
                    add("K", kinds[i][0], more, i + 1, 0)
        return min(ways, default=(1 << 30, "", ""))

    return on(0, "-", 0)


def test_every_short_conversation_and_random_longer_ones():
    kinds = ["x", "s.", "s~", "u.", "u~", "a.", "a~", "-.", "-~"]
    picked = random.Random(5)
    longer = [tuple(picked.choices(kinds, k=picked.randint(4, 40))) for _ in range(400)]
    for case in [*(k for n in range(4) for k in product(kinds, repeat=n)), *longer]:
        found = turn_repair.cheapest_edits(list(case))
        assert found == cheapest(case), case
        assert VALID.fullmatch(found[2].replace("-", ""))


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 4, "user", "Hi."), (2, 5, "assistant", "Well, this"), (2, None, "system", "Go. \n"),
        (3, 0, "assistant", "I start."), (3, 2, "tool", "42."), (3, 2, None, None),
        (4, 7, "user", " \n"), (None, 0, "user", "No conversation."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be brief.\nuser:Hi.\nassistant:Hello!"),
        2: (3, 0, 1, 1, 1, 7, "KKDK", "system:Go. \n\nuser:Hi.\nassistant:Well, this"),
        3: (1, 1, 0, 0, 2, 10, "RDR", "user:I start.\nassistant:42."),
        4: (0, 1, 0, 0, 0, 4, "D", ""),
        5: (0, 0, 0, 0, 0, 0, "", ""),
    }


def test_empty_table(spark):
    assert turn_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
