"""Rule statistics against a plain count, and the forest's verdicts on made-up documents held out from it."""

from __future__ import annotations

import random
import re
from collections import Counter

from pumpwatch.llm import quality_rules
from pumpwatch.llm.labelled import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    inside = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    echoes = sum(a == b for a, b in zip(words, words[1:]))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), echoes


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"{a}{b}er" for a in "bdfglmn" for b in ("ab", "ol", "ist")], k=n))


ODD = [None, "", " \n\t ", "one", "a b c d e", "a a a a a a a", "p q r s t p q r s t", "a\nb\n \n\na\n a", "\x00é \x00 漢字\x85", "T t " * 20_000, "\n".join([prose(1)] * 4)]


def test_statistics_match_a_plain_count():
    texts = [*ODD, *(prose(i, i) + "\n# " + prose(i % 7, 9) for i in range(80))]
    got = quality_rules.rule_statistics([None if t is None else t.encode() for t in texts])
    assert [tuple(row) for row in got.tolist()] == [plain_statistics(t) for t in texts]


def test_forest_rejects_unusual_documents_and_keeps_others(spark):
    texts = [prose(i) if i % 4 else prose(i).replace(" ", random.Random(i).choice([" | ", "## ", "$$$ "])) for i in range(600)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(1000 + i, t, 1, "x") for i, t in enumerate(ODD)]
    documents = spark.createDataFrame([*rows, rows[1], (None, prose(3), 1, "x")], "doc_id long, text string, n_words int, kept string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")
    model = quality_rules.fit(documents, labels)
    verdicts = quality_rules.judge(documents, model).withColumn("unseen", held_out()).collect()
    assert len(verdicts) == len(rows) + 2
    unseen = [r for r in verdicts if r["unseen"] and r["doc_id"] < 1000]
    assert len(unseen) > 80 and all(r["kept"] == (r["doc_id"] % 4 > 0) for r in unseen)
    for r in verdicts:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_without_labels_only_the_fixed_rules_apply(spark):
    documents = spark.createDataFrame([(1, prose(1)), (2, "# " * 30 + prose(2)), (3, "few words")], "doc_id long, text string")
    model = quality_rules.fit(documents, spark.createDataFrame([], "doc_id long, quality int"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(documents, model).collect()}
    assert kept == {1: True, 2: False, 3: False}
    assert quality_rules.judge(documents.limit(0), model).count() == 0
