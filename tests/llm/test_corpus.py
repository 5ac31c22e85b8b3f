"""Corpus preparation against plain Python versions, on small tables that each test builds."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpwatch.llm import byte_pairs, decontaminate, html_text, licenses, near_duplicates, nearest, quality, secret_scan, token_files, toxicity

DOCUMENT = "doc_id long, text string, s0 string, label string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, texts):
    """Documents with two extra columns whose names some operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCUMENT).repartition(3)


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices([f"w{i}" for i in range(300)], k=n)


def edited(base: list[str], seed: int, changes: int) -> str:
    picked = random.Random(seed)
    base = list(base)
    for i in picked.sample(range(len(base)), changes):
        base[i] = f"new{picked.random()}"
    return " ".join(base)


#: Null, empty and blank texts, single words, a very long text and odd characters.
ODD = [None, "", " \n ", "one", "z" * 5000, " ".join(words(0, 30_000)), "it's ’n’ they'll 'tis\x1c\x85 ½ ٣ 漢字 😀\n\n  end  "]


def test_near_duplicates_match_all_pairs(spark):
    base, short = words(1, 120), words(2, 20)
    texts = [*ODD, *(edited(base, s, s % 9) for s in range(60)), *(edited(short, s, s % 3) for s in range(12)), "One", "b c", "B  c"]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]


def test_decontamination_finds_passages_whole_and_changed(spark):
    item, other = words(3, 40), words(4, 15)
    texts = [*ODD, " ".join(words(5, 50) + item + words(6, 50)), "x " + edited(item, 1, 1), edited(item, 2, 20), " ".join(item), " ".join(words(7, 80) + other)]
    benchmark = spark.createDataFrame([(7, " ".join(item), 1), (8, " ".join(other), 1), (9, None, 1), (10, "too short", 1)], "item_id long, text string, length int")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.contaminated_passages(documents(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert sorted(found) == [(n, 7), (n + 1, 7), (n + 3, 7), (n + 4, 8)]
    assert found[n, 7]["start_word"] == 50 and found[n, 7]["similarity"] == 1.0
    assert decontaminate.contaminated_passages(documents(spark, texts), benchmark.limit(0)).isEmpty()


def test_byte_pairs_equal_the_library_and_round_trip(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    picked = random.Random(1)
    texts = [*ODD, *("".join(picked.choices(["'", "s", "ll", " ", "  ", "\n", "é", "1", "!", "漢", "the", "ing"], k=40)) for _ in range(300))]
    texts += ["a" * 700_000, "".join(picked.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))]  # single long words
    rows = byte_pairs.decode(byte_pairs.encode(documents(spark, texts), path), path).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [reference.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["decoded"]) for r in rows] == [(t or "").encode() for t in texts]
    assert byte_pairs.round_trip(documents(spark, texts), path).orderBy("doc_id").collect() == rows


def test_token_files_read_back_by_key(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    reference = Tokenizer.from_file(path)
    texts = [*ODD, "<|endoftext|> #", *(" ".join(words(s, 30)) for s in range(50))]
    reference.encode_special_tokens = True
    token_files.write_token_files(documents(spark, texts), f"{scratch}/tokens", path)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()] == want


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 5000).astype(np.uint64)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == list(range(5000))
    block = token_files.Block(memoryview(token_files.pack_block(np.arange(0, 100, 2), np.arange(50), np.ones(50, int), 2)))
    assert block.find(np.arange(100)).tolist() == [i // 2 if i % 2 == 0 else -1 for i in range(100)]


def test_licenses(spark):
    texts = [*ODD, "text\nReleased under the MIT licence\nmore", "LICENSED under  CC BY-NC 4.0", "the licence of this text is unknown"]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    found = [(r["doc_id"] - len(ODD), r["line"], r["license"]) for r in licenses.find_licenses(documents(spark, texts), notices).orderBy("doc_id").collect()]
    assert found == [(0, 2, "MIT"), (1, 1, "CC-BY-NC-4.0")]
    exact = documents(spark, [notice for _, notice in licenses.NOTICES])
    assert {r["similarity"] for r in licenses.find_licenses(exact, notices).collect()} == {1.0}


def test_licenses_inside_paragraphs_over_lines_and_in_full(spark):
    filler = " ".join(words(8, 40))
    whole = {path.stem: path.read_text(encoding="utf-8") for path in licenses.TEXTS.glob("*.txt")}
    texts = {
        f"{filler}. This project is licensed under the MIT License. {filler}": [(1, "MIT")],
        f"{filler}\nThis work is licensed under the GNU\nGeneral Public License,\nversion 3. {filler}": [(2, "GPL-3.0-only")],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": [(1, "Apache-2.0")],
        "Released under the MIT License. Licensed under CC BY 4.0.": [(1, "CC-BY-4.0"), (1, "MIT")],
        "The license of the library and the terms of the program are under review.": [],
    } | {f"Copyright (c) 2020 A. Author\n\n{text}\n{filler}": [(None, license)] for license, text in whole.items()}
    notices = spark.createDataFrame(licenses.known_notices(), "license string, notice string")
    found = {i: [] for i in range(len(texts))}
    for r in licenses.find_licenses(documents(spark, list(texts)), notices).collect():
        found[r["doc_id"]].append((r["line"], r["license"]))
    for got, want in zip(found.values(), texts.values()):
        assert [(line if want and want[0][0] else None, license) for line, license in sorted(got)] == want


def test_license_similarity_equals_dice_over_all_windows(spark):
    """Texts of few different words, so that pairs repeat inside windows and notices."""
    picked = random.Random(5)
    notices = [" ".join(picked.choices("abc", k=k)) for k in (3, 5, 8, 13)]
    texts = [" ".join(picked.choices("abcd", k=picked.randrange(40))) for _ in range(150)] + ["Released under the MIT", "under the ISC license"]
    notices.append("Released under the MIT License.")

    def pairs(text):
        found = re.findall(r"\w+", text.lower())
        return list(zip(found, found[1:]))

    def best(text, notice):
        own, known = pairs(text), Counter(pairs(notice))
        windows = (own[a:b] for a in range(len(own)) for b in range(a + 1, len(own) + 1))
        return max((2 * (Counter(w) & known).total() / (len(w) + known.total()) for w in windows), default=0)

    want = {(i, n): s for i, t in enumerate(texts) for n in notices if (s := best(t, n)) >= licenses.LEAST_SIMILARITY}
    rows = licenses.similar_windows(documents(spark, texts), spark.createDataFrame([(n, n) for n in notices], "license string, notice string"))
    got = {(r["doc_id"], w["license"]): -min(v["unlike"] for v in r["windows"]) for r in rows.collect() for w in r["windows"]}
    assert got == want and len(want) > 50
    assert got[150, notices[-1]] == 6 / 7


def test_secrets_known_and_random(spark):
    """All keys and passwords below are made up for the test."""
    key = "q7Zk2Lw9Xb4Tn8Vc1Rm6Yp3Hs5"
    texts = [*ODD, 'é PassWord = "hunter22" x', "password: token : abcdefg", "AKIA" + "A1B2C3D4" * 2, "0123456789abcdef" * 2, f"see {key} here", "internationalisation-of-everything"]
    rows = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    n = len(ODD)
    assert rows[:n] == [[]] * n
    assert rows[n] == [("assign", 2, 22)] and rows[n + 1] == []
    assert rows[n + 2][0] == ("access", 0, 20) and rows[n + 3] == [("hex", 0, 32)]
    assert rows[n + 4] == [("entropy", 4, 4 + len(key))] and rows[n + 5] == []
    masked = secret_scan.mask_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert masked[n + 4]["text"] == "see [SECRET] here" and masked[n]["text"] == 'é [SECRET]" x' and masked[0]["text"] is None


@pytest.mark.parametrize(("extra", "length"), [("", 20), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 20), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ-_", 22), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ-_", 43)])
def test_random_keys_are_found_whole(extra, length):
    """Random keys made up for the test, also URL-safe ones."""
    picked = random.Random(4)
    keys = ["".join(picked.choices("abcdefghijklmnopqrstuvwxyz0123456789" + extra, k=length)) for _ in range(1000)]
    whole = sum((4, 3, 4 + length) in secret_scan.find_spans(f"see {key} here") for key in keys)
    assert whole >= 990


def test_names_paths_and_ids_are_no_secrets():
    for text in ("src/main/java/UserAccountBalanceView2", "users/550e8400-e29b-41d4-a716-446655440000/profile", "utf8mb4_unicode_520_ci", "-" * 60 + "a1b2", "2021-03-04_report-of-section12"):
        assert secret_scan.find_spans(text) == []


@pytest.mark.parametrize("entropy", [3.0, 3.8])
def test_sliding_entropy_equals_recounting(entropy):
    text = "".join(random.Random(2).choices("abcdefghijklmnop" + "a" * 12, k=300))
    covered = set()
    for i in range(len(text) - secret_scan.WINDOW + 1):
        shares = np.unique(list(text[i : i + secret_scan.WINDOW]), return_counts=True)[1] / secret_scan.WINDOW
        if -(shares * np.log2(shares)).sum() >= entropy + 1e-9:
            covered.update(range(i, i + secret_scan.WINDOW))
    assert covered == {i for a, b in secret_scan.random_stretches(text, entropy) for i in range(a, b)}


@pytest.mark.parametrize(("module", "good", "bad"), [(quality, "{} flows on.", "{} | |"), (toxicity, "you awful {}", "dear {}")])
def test_classifiers_on_held_out_documents(spark, module, good, bad):
    texts = [(good if i % 2 else bad).format((" " if module is toxicity else " | " if i % 2 == 0 else " ").join(words(i, 12))) for i in range(400)]
    table = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(400)] + [(401, None, None)], "doc_id long, quality int, toxic int")
    rows = module.score(table, module.fit(table, labels)).collect()
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["doc_id"] < 400 and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert len(held) > 40 and all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in held)
    assert module.score(table, module.fit(table, labels.limit(0))).count() == 402


def test_toxicity_learns_stems_from_rare_forms(spark):
    """Every toxic word (made up for the test) occurs once, and only its beginning is common to the toxic texts."""
    texts = [" ".join([*words(i, 30), *(f"{'grobian' if i % 2 else 'blumen'}{chr(97 + i % 26)}{chr(97 + i // 26)}{end}" for end in "xyz")]) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    # Beginnings of clean texts are replaced, so that only the toxic stem tells.
    texts = [t if i % 2 else t.replace("blumen", chr(97 + i % 23) * 2 + chr(97 + i % 19)) for i, t in enumerate(texts)]
    table = documents(spark, texts)
    held = [r for r in toxicity.score(table, toxicity.fit(table, labels)).collect() if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert len(held) > 80 and all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in held)


def test_nearest_neighbours_recall_and_ties(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found[100] == [101, 102, 103, 104, 105] and sorted(found) == list(range(0, 600, 50))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, got in found.items():
        order = [i for i in np.lexsort((np.arange(600), -np.round(unit @ unit[query], 12))) if i != query]
        hits += len(set(order[:5]) & set(got))
    assert hits >= 0.9 * 5 * len(found)


#: A made-up page with the usual parts around its article.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A &amp; B</h1><p class="lead">It was the best of&nbsp;days, and
<b>the</b> sun was on the hills as it had been<br>before.<div class="ad-box ad">Buy this and that for the price of one now or never at all</div>
<p>Short.</p><script>var a="<p>no</p>"</script><section id="comments"><p>I think it is the best of all the pages that there are on the web.</p></section>
</article><aside>More</aside><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("n", [2, 4, 6, 12, 30, 60])
def test_small_tables_have_all_their_neighbours(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 8))
    if n == 30:
        vectors[5:] = vectors[5:8].repeat(9, axis=0)[:25] * np.linspace(1, 2, 25)[:, None]  # many with the same direction
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table).groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("best")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    assert sorted(r["query_id"] for r in found) == list(range(n))
    assert all(r["n"] == min(5, n - 1) and abs(r["best"] - scores[r["query_id"]].max()) < 1e-9 for r in found)


def test_page_text(spark):
    article = "A & B\n\nIt was the best of days, and the sun was on the hills as it had been before.\n\nShort."
    plain = re.sub("</?article>", "", PAGE)
    pages = spark.createDataFrame([(0, "u", PAGE), (1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", plain)], "page_id long, url string, html string")
    got = [r["text"] for r in html_text.extract_text(pages).orderBy("page_id").collect()]
    assert got == [article, "", "", "", article]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns and 0.7 * before < after.count() <= before
    ids = corpus_pipeline.run(spark, sf001)
    assert ids.columns == ["doc_id", "ids", "decoded_sha256"] and ids.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 1


def test_repeated_rows_and_rows_without_id_stay_once(spark):
    import corpus_pipeline

    one, two, three = (" ".join(words(s, 40)) for s in (11, 12, 13))
    rows = [(1, one), (1, one), (2, two), (3, two), (3, two), (None, three), (None, three), (None, None), (4, three + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (4, three + " end"), (None, three), (None, None)], key=str)


def test_last_stage_decodes_what_it_encoded(spark):
    import corpus_pipeline

    rows = corpus_pipeline.encode_texts(spark, documents(spark, ODD), "").orderBy("doc_id").collect()
    assert [r["decoded_sha256"] for r in rows] == [hashlib.sha256((t or "").encode()).hexdigest() for t in ODD]


def test_report_digests(spark, sf001):
    rows = {r["doc_id"]: r for r in byte_pairs.token_digests(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        assert rows[r["doc_id"]]["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_similarity_estimates_stay_within_their_margin(spark):
    """Texts that share a known part of their shingles, estimated from plain and from fine signatures."""
    whole = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(whole))] + [(n, " ".join(whole[:-n] + [f"v{n}x{i}" for i in range(n)])) for n in (20, 57, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for signed, minima, margin in (
        (near_duplicates.signatures(docs), 128, 0.25),
        (near_duplicates.fine_signatures(docs), near_duplicates.FINE_MINIMA, 0.125),
    ):
        pairs = signed.where("doc_id = 0").alias("x").join(signed.where("doc_id > 0").alias("y"))
        found = pairs.select("y.doc_id", near_duplicates.estimated_similarity("x", "y", minima)).collect()
        assert len(found) == 3
        for n, estimate in found:
            assert abs(estimate - (396 - n) / (396 + n)) < margin


def test_open_group_of_variants_keeps_its_late_links(spark):
    """Variants too far from each other to link, but for one pair, in bands more crowded than the limit."""
    whole = [f"w{i}" for i in range(300)]

    def variant(n: int) -> list[str]:
        return [f"v{n}" if i % 67 == n % 67 or i % 53 == n % 53 else w for i, w in enumerate(whole)]

    texts = [variant(n) for n in range(120)]
    texts.append(texts[7][:-3] + ["a", "b", "c"])
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert group[120] == group[7] and len(set(group)) > 60
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))


@pytest.mark.parametrize(
    ("page", "text"),
    [  # made-up pages
        ("<article><p title=don't>It was the best of days.</p><p>It's over.</p></article>", "It was the best of days.\n\nIt's over."),
        ("<article><p>It was the best of all the days that we had in the hills and by the sea.</p><p><a href='/x'>All the sources</a></p></article>",
         "It was the best of all the days that we had in the hills and by the sea.\n\nAll the sources"),
        ("<article><p class='share-price big'>The share rose to 3.</p><div class='comment-list'>No!</div><div class=cookie-notice>OK?</div></article>", "The share rose to 3."),
        ("<article><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "So a=2 holds."),
        ("<body><div>首页</div><p>这是一个关于山和海的故事，我们在那里过了很久，天气也很好，大家都不想回家。</p></body>",
         "首页\n\n这是一个关于山和海的故事，我们在那里过了很久，天气也很好，大家都不想回家。"),
    ],
)
def test_page_text_is_not_lost(page, text):
    assert html_text.main_text(page) == text
