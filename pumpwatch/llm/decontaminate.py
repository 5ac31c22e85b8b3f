"""Find benchmark passages in documents by SimHash, with DataFrame functions only.

1. Texts become sequences of five-word shingles.  A window that resembles an
   item shares a shingle with it, so windows of the item's length are cut only
   where document and item meet, aligned on the shared shingle.
2. Every window and every item gets a 64-bit SimHash of its shingles.
3. The 64 bits are cut into one block more than the allowed number of different
   bits.  Two fingerprints within that radius agree on at least one block, so an
   equality join on (length, block, bits) finds them all.
4. For these candidates the weighted Jaccard similarity of the shingles, with
   repeated shingles counted, decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75
#: At similarity 0.75 fingerprints differ in 11 of 64 bits on average, with a standard deviation of 3.
RADIUS = 23
#: Item shingles joined by broadcast at once (24 bytes each); larger benchmarks go in several passes.
BROADCAST_SHINGLES = 500_000


def shingles(text: str) -> Column:
    """Hashes of all five-word shingles in order; shorter texts have none."""
    words = F.array_remove(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), "")
    # Naming the word array through a one-element transform lets Spark compute it once.
    named = F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= SHINGLE_WORDS,
            F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(SHINGLE_WORDS)))),
        ),
    )
    return F.coalesce(named[0], F.array().cast("array<bigint>"))


def simhash(hashes: str) -> Column:
    """64-bit fingerprint: each bit is the majority of that bit over all shingles."""
    votes = F.aggregate(
        hashes,
        F.array_repeat(F.lit(0), 64),
        lambda sums, h: F.transform(sums, lambda n, i: n + F.call_function("getbit", h, i).cast("int") * 2 - 1),
    )
    bits = F.transform(votes, lambda n, i: F.when(n > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks as structs (block, bits)."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(
        *(
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        )
    )


def weighted_similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two shingle sequences with repetitions counted."""

    def times(rows: str, x: Column) -> Column:
        return F.size(F.filter(rows, lambda y: y == x))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start_word, similarity.

    Takes (doc_id, text) and (item_id, text); other columns are ignored.  Each
    document and item has one row, for its most similar window (the first one
    at equal similarity).  Null and empty texts, and texts under five words,
    match nothing; equal items each have their row; a document shorter than an
    item is compared as a whole.
    """
    items = staged(
        benchmark.select("item_id", shingles("text").alias("item")).where(F.size("item") > 0).dropDuplicates()
        .select("item_id", "item", F.size("item").alias("length"), simhash("item").alias("item_print")),
        "benchmark",
    )
    places = items.select("length", F.posexplode("item").alias("place", "hash")).distinct()
    passes = max(1, -(-items.agg(F.sum("length")).first()[0] // BROADCAST_SHINGLES)) if not items.isEmpty() else 1
    text = documents.select("doc_id", shingles("text").alias("all")).select("doc_id", "all", F.posexplode("all").alias("at", "hash"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.size("all") - F.col("length")))
    windows = reduce(
        DataFrame.union,
        (
            text.join(F.broadcast(places.where(F.pmod("hash", F.lit(passes)) == i)), "hash")
            .select("doc_id", "length", start.alias("start"), "all")
            .select("doc_id", "length", "start", F.slice("all", F.col("start") + 1, F.col("length")).alias("window"))
            for i in range(passes)
        ),
    )
    windows = staged(windows.groupBy("doc_id", "length", "start").agg(F.first("window").alias("window")), "windows")
    marked = windows.select("*", simhash("window").alias("print"))
    near = (
        marked.select("doc_id", "start", "length", "print", F.inline(_blocks("print")))
        .join(items.select("item_id", "length", "item_print", F.inline(_blocks("item_print"))), ["length", "block", "bits"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "start", "length", "item_id", "item_print")
        .distinct()
    )
    return (
        near.join(windows, ["doc_id", "length", "start"])
        .join(items, ["item_id", "length", "item_print"])
        .select("doc_id", "item_id", "start", weighted_similarity("window", "item").alias("similarity"))
        .where(F.col("similarity") >= LEAST_SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("order"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.order")).alias("start_word"), "best.similarity")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    return contaminated_passages(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
