"""Approximate nearest neighbours by cosine along shifted Hilbert curves.

Each curve orders the vectors by the Hilbert key of their own random projection,
shifted by a random offset.  The order is cut into ranges; a query looks at its
own range and the two next to it.  The candidates of all curves merge and are
ranked by their exact cosine.  Equal vectors count as one until the end, so any
number of copies costs one row per curve.

On vectors without structure (every direction about equally likely) no ordering
can put most neighbours close together.  The default of 12 curves and 20 ranges
finds over 0.9 of them, at the price of comparing a query with most vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged

CURVES, RANGES, DIMENSIONS, BITS = 12, 20, 6, 5
#: Vectors that a range holds at least, about; a table with no more has one range and exact results.
LEAST = 50
#: Vectors of one range that one task compares with queries at once.
CHUNK = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below 2**bits."""
    axes = cells.T.astype(np.int64)
    low = 1 << (bits - 1)
    while low > 1:
        for i in range(len(axes)):
            high = (axes[i] & low) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & (low - 1))
            axes[0] ^= np.where(high, low - 1, swap)
            axes[i] ^= swap
        low >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> b) & 1, (1 << b) - 1, 0)
    axes ^= turn
    key = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> b) & 1)
    return key


def _curve(number: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(number)
    directions = np.linalg.qr(random.normal(size=(width, min(DIMENSIONS, width))))[0]
    return directions, random.uniform(-0.15, 0.15, directions.shape[1])


def _keys(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for width, rows in part.groupby(part["vector"].map(len)):
            matrix = np.stack(rows["vector"].to_list())
            matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for number in range(CURVES):
                directions, shift = _curve(number, width)
                spread = matrix @ directions * np.sqrt(width) / 6 + 0.5 + shift
                cells = (np.clip(spread, 0, 0.9999) * (1 << BITS)).astype(np.int64)
                yield pd.DataFrame({"first": rows["first"], "width": width, "curve": number, "key": hilbert_keys(cells, BITS)})


def _compare(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    if queries.empty or rows.empty:
        return pd.DataFrame({"query": [], "first": [], "score": []})
    found = []
    vectors = np.stack(rows["vector"].to_list()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    most = int(queries["most"].iloc[0])
    for at in range(0, len(queries), 256):
        block = queries.iloc[at : at + 256]
        wanted = np.stack(block["vector"].to_list()).astype(np.float64)
        scores = wanted / np.linalg.norm(wanted, axis=1, keepdims=True) @ vectors.T
        # Ties with the last place stay in, so that the smaller id can win later.
        least = np.partition(scores, -min(most, scores.shape[1]), axis=1)[:, -min(most, scores.shape[1])]
        query, row = np.nonzero(scores >= least[:, None] - 1e-12)
        found.append(pd.DataFrame({"query": block["first"].to_numpy()[query], "first": rows["first"].to_numpy()[row], "score": scores[query, row]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """The nearest found ``neighbours`` of each query by cosine: query_id, rank, vec_id, score.

    ``vectors`` is (vec_id, embedding) and ``queries`` holds some of its
    vec_id; other columns are ignored.  A vector is never its own neighbour.
    Null, empty or zero vectors and those with null or non-finite components
    take no part; only vectors of equal length are compared; ties go to the
    smaller vec_id; repeated rows count once.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
        .dropDuplicates(["vec_id"])
    )
    # Of equal vectors, a query can need one more than the neighbours: it may be among them itself.
    usable = staged(usable.withColumn("code", F.xxhash64("vector")), "vectors")
    groups = usable.groupBy("code", "vector").agg(F.min("vec_id").alias("first"))
    groups = staged(groups, "distinct-vectors")
    member = usable.join(groups.select("code", "vector", "first"), ["code", "vector"]).select("first", "vec_id")
    member = staged(member, "members")

    keyed = staged(groups.select("first", "vector").mapInPandas(_keys, "first long, width int, curve int, key long"), "curve-keys")
    edges = keyed.groupBy("width", "curve").agg(
        F.percentile_approx("key", [i / RANGES for i in range(1, RANGES)], 10_000).alias("edges"),
        F.ceil(F.count("*") / RANGES / CHUNK).alias("chunks"), F.ceil(RANGES * LEAST / F.count("*")).alias("step"),
    )
    # Few vectors have fewer ranges, and no key ends two ranges, so none of those between others is empty.
    thinned = F.filter("edges", lambda _, i: (i + 1) % F.col("step") == 0)
    edges = edges.select("width", "curve", "chunks", F.array_distinct(thinned).alias("edges"))
    placed = keyed.join(F.broadcast(edges), ["width", "curve"]).withColumn("range", F.size(F.filter("edges", lambda e: e < F.col("key"))))
    wanted = member.join(queries.select("vec_id").distinct(), "vec_id").select("first").distinct()
    vector = groups.select("first", "vector")
    rows = placed.select("first", "width", "curve", "range", F.pmod(F.xxhash64("first"), "chunks").alias("chunk")).join(vector, "first")
    asked = (
        placed.join(wanted, "first")
        .select("first", "width", "curve", "chunks", F.explode(F.sequence(F.col("range") - 1, F.col("range") + 1)).alias("range"))
        .select("first", "width", "curve", "range", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
        .join(vector, "first")
        .withColumn("most", F.lit(neighbours + 1))
    )
    key = ["width", "curve", "range", "chunk"]
    found = staged(asked, "queries").groupBy(key).cogroup(rows.groupBy(key)).applyInPandas(_compare, "query long, first long, score double")

    order = Window.partitionBy("first").orderBy("vec_id")
    few = member.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours + 1).select("first", "vec_id")
    classes = found.groupBy("query", "first").agg(F.max("score").alias("score"))
    classes = staged(classes.withColumn("place", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("place") <= neighbours + 1), "found")
    pairs = (
        member.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), F.col("first").alias("query"))
        .join(classes, "query").join(few, "first").where("vec_id <> query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours, in the whole ``embeddings`` table, of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
