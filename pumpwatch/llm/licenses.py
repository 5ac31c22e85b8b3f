"""Find licence notices in documents by the words they share with known notices.

Known are short statements, file headers, SPDX lines and whole licence texts.
A notice may stand anywhere in a text and run over lines, so it is compared with
windows of the text.  Similarity is the Dice coefficient of their word pairs:
twice the shared pairs by the pairs of both, repeated pairs counted.  It bounds
a window's length and the pairs it has to share, so most notices are ruled out
before any window is rated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from math import ceil, floor
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.8
#: Word pairs of all notices up to which they are broadcast; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: Words of so many letters are rare enough to tell which texts may hold a notice.
LONG_WORD = 7

#: Notices by SPDX licence identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
)


#: Names under which statements refer to a licence, by SPDX licence identifier.
NAMES = (
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-1.0-only", "GNU General Public License, version 1"),
    ("GPL-2.0-only", "GNU General Public License, version 2"),
    ("GPL-2.0-only", "GNU General Public License v2.0"),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    ("GPL-3.0-only", "GNU General Public License v3.0"),
    ("LGPL-2.1-only", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "GNU Lesser General Public License, version 3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
)
_GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by"
    " the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
HEADERS = (
    ("GPL-2.0-or-later", _GNU_HEADER.format(work="program", name="General Public License", version="2")),
    ("GPL-3.0-or-later", _GNU_HEADER.format(work="program", name="General Public License", version="3")),
    ("LGPL-2.1-or-later", _GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0-or-later", _GNU_HEADER.format(work="library", name="Lesser General Public License", version="3")),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
#: One file per licence, named by its identifier.
TEXTS = Path(__file__).parent / "license_texts"


def known_notices() -> list[tuple[str, str]]:
    """All known notices: licence and text."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    named = [(license, f"{opening} {name}") for license, name in NAMES for opening in ("under", "under the", "under the terms of the")]
    every = sorted({license for license, _ in (*NOTICES, *NAMES, *HEADERS, *texts)})
    # Without "SPDX", so that the identifier weighs enough to tell licences apart.
    return [*NOTICES, *named, *HEADERS, *texts, *((license, f"License-Identifier: {license}") for license in every)]


def lined_pairs(text: str) -> Column:
    """Adjacent word pairs of a text in order, each with the line of its first word (from 1).

    Words are in lower case and without punctuation; "licence" counts as "license".
    """

    def words(line: Column, at: Column) -> Column:
        plain = F.filter(F.split(F.replace(F.lower(line), F.lit("licence"), F.lit("license")), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
        return F.transform(plain, lambda w: F.struct(w.alias("word"), (at + 1).alias("line")))

    found = F.flatten(F.transform(F.split(text, "\n"), words))
    following = F.slice(found, 2, F.greatest(F.size(found), F.lit(0)))
    pairs = F.zip_with(found, following, lambda a, b: F.when(b.isNotNull(), F.struct(F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["line"].alias("line"))))
    return F.filter(pairs, lambda p: p.isNotNull())


def telling_words(notices: Iterable[tuple[list[str], int]]) -> list[str]:
    """Words of which every text holds one that has at least so many of a notice's word pairs."""
    chosen: set[str] = set()
    for pairs, least in sorted(notices, key=lambda n: (len(n[0]), n[0])):
        open_pairs = [p for p in map(str.split, pairs) if chosen.isdisjoint(p)]
        while len(open_pairs) >= least:
            counts = Counter(w for p in open_pairs for w in set(p))
            word = max(counts, key=lambda w: (min(len(w), LONG_WORD), counts[w], w))
            chosen.add(word)
            open_pairs = [p for p in open_pairs if word not in p]
    return sorted(chosen)


def length_bounds(pairs: int) -> tuple[int, int]:
    """Fewest pairs that a similar window shares with a notice of so many, and most that it may hold."""
    ratio = Fraction(str(LEAST_SIMILARITY)) / (2 - Fraction(str(LEAST_SIMILARITY)))
    return ceil(pairs * ratio), floor(pairs / ratio)


def similar_windows(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Windows of texts that resemble a notice: doc_id, text_hash and an array of windows per notice.

    A window begins where no pair before it could raise its similarity, and ends
    where its similarity is greatest.  So the most similar window of a text is
    always among them.
    """
    spark = documents.sparkSession
    known = notices.select("license", F.transform(lined_pairs("notice"), lambda p: p["pair"]).alias("pairs")).where(F.size("pairs") > 0).distinct().collect()
    rows, telling, shared = [], [], []
    for n, (license, pairs) in enumerate(sorted(known)):
        least, longest = length_bounds(len(pairs))
        rows.append((n, license, len(pairs), least, longest))
        telling.append((sorted(pairs), least))
        shared.extend((n, pair, times) for pair, times in Counter(pairs).items())
    sizes = F.broadcast(spark.createDataFrame(rows, "notice int, license string, known int, least int, longest int"))
    pairs = spark.createDataFrame(shared, "notice int, pair string, times int")
    if len(shared) <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    words = "|".join(telling_words(telling)).replace("license", "licen[sc]e") or "(?!)"
    whole_word = f"(?<![a-z0-9])(?:{words})(?![a-z0-9])"

    def linked(place: Column, i: Column) -> Column:
        """A place with those between which its pair occurs as often as in the notice."""
        before = F.coalesce(F.get("places", i - F.col("times"))["at"], F.lit(-1))
        return F.struct(place["at"].alias("at"), before.alias("before"), F.get("places", i + F.col("times"))["at"].alias("after"), place["line"].alias("line"))

    text = ["doc_id", "text_hash", "notice"]
    hits = (
        documents.where(F.lower("text").rlike(whole_word))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lined_pairs("text")).alias("at", "found"))
        .select("doc_id", "text_hash", "at", "found.line", "found.pair")
        .join(pairs, "pair")
        .groupBy(*text, "pair", "times")
        .agg(F.array_sort(F.collect_set(F.struct("at", "line"))).alias("places"))
        .select(*text, F.transform("places", linked).alias("places"))
        .groupBy(*text)
        .agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("hits"))
        .join(sizes, "notice")
        .where(F.size("hits") >= F.col("least"))
    )

    def window(hit: Column, i: Column) -> Column:
        """The best window that begins at a hit; null if it cannot be similar enough."""
        end = hit["at"] + F.col("longest")
        last = F.get("hits", i - 1)
        begins = (i == 0) | (last["at"] < hit["at"] - 1) | F.coalesce(last["after"] < end, F.lit(False))
        enough = F.get("hits", i + F.col("least") - 1)["at"] < end

        def rate(state: Column, h: Column) -> Column:
            same = state["same"] + (h["before"] < hit["at"]).cast("int")
            similarity = 2 * same / (h["at"] - hit["at"] + 1 + F.col("known"))
            rated = F.struct(similarity.alias("similarity"), (-h["at"]).alias("end"), same.alias("same"))
            return F.struct(same.alias("same"), F.greatest(state["best"], rated).alias("best"))

        none = F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("end"), F.lit(0).alias("same"))
        inside = F.filter(F.slice("hits", i + 1, F.col("longest")), lambda h: h["at"] < end)
        best = F.aggregate(inside, F.struct(F.lit(0).alias("same"), none.alias("best")), rate, lambda s: s["best"])
        return F.when(begins & enough, F.struct(best.alias("best"), hit["at"].alias("start"), hit["line"].alias("line")))

    def ranked(w: Column) -> Column:
        """Fields in the order in which windows count."""
        return F.struct(
            (-w["best"]["same"]).alias("order"), (-w["best"]["similarity"]).alias("unlike"), F.col("license").alias("license"),
            w["start"].alias("start"), (-w["best"]["end"]).alias("end"), w["line"].alias("line"),
        )

    windows = F.transform(F.filter(F.transform("hits", window), lambda w: w["best"]["similarity"] >= LEAST_SIMILARITY), ranked)
    return hits.select("doc_id", "text_hash", windows.alias("windows")).where(F.size("windows") > 0)


def find_licenses(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Notices in documents: doc_id, line on which the notice begins, license, similarity.

    Takes (doc_id, text) and (license, notice); other columns are ignored.  Of
    notices that overlap, the one that shares most word pairs with the text
    counts, then the most similar, then the first by name.  Null and empty texts
    match nothing, nor does an empty table; repeated documents count once.
    """
    found = similar_windows(documents, notices).groupBy("doc_id", "text_hash").agg(F.array_sort(F.flatten(F.collect_list("windows"))).alias("windows"))

    def keep(kept: Column, w: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (w["start"] <= k["end"]) & (w["end"] >= k["start"])), kept).otherwise(F.concat(kept, F.array(w)))

    best = F.aggregate("windows", F.slice("windows", 1, 0), keep)
    return found.select("doc_id", F.explode(best).alias("w")).select("doc_id", "w.line", "w.license", (-F.col("w.unlike")).alias("similarity")).distinct()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    notices = spark.createDataFrame(known_notices(), "license string, notice string")
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), notices)
