"""The prefix trie against a plain dictionary of prefixes.  The conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pumpwatch.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, shard long"


def plain_nodes(sequences: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix, inside in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ending = ",".join(str(c) for c in inside if len(sequences[c]) == len(prefix))
        nodes.append((
            inside[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(inside),
            sum(len(q) == len(prefix) + 1 for q in below), len(childless),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ending.encode()).hexdigest(),
        ))
    return sorted(nodes, key=repr)


@pytest.mark.parametrize("conversations", [3, 4096])
def test_nodes_match_plain_prefixes(spark, monkeypatch, conversations):
    monkeypatch.setattr(prefix_trie, "CONVERSATIONS", conversations)
    picked = random.Random(11)
    sequences = {c: [(picked.choice("ua"), picked.choice(["yes", "no no", ""])) for _ in range(picked.choice([0, 1, 2, 3, 9]))] for c in range(-5, 40)}
    sequences |= {100 + c: [("u", "same start")] + [("a", f"reply {i}") for i in range(c % 3)] for c in range(20)}
    sequences[500] = [("u", "same start")] + [("a", "on and on")] * 300
    rows = [(c, i, role or None, text or None, 9) for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "u", "no conversation", 9)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie.prefix_nodes(turns, ids).collect()), key=repr)
    assert got == plain_nodes(sequences)


def test_order_of_turns_and_empty_table(spark):
    rows = [(1, None, "system", "first", 0), (1, 2, "assistant", "third", 0), (1, 1, "user", "second", 0), (2, 5, "system", "first", 0), (2, 7, "user", "second", 0)]
    nodes = {r["depth"]: r["n_convs"] for r in prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert nodes == {0: 2, 1: 2, 2: 2, 3: 1}
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
