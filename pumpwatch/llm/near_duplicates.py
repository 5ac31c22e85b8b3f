"""Near-duplicate documents by b-bit MinHash over five-word shingles.

1. Every text becomes the set of its distinct shingle hashes, 128 minima of
   that set, 32 band keys of four minima each, and a packed signature that
   retains two low bits of every minimum.
2. Documents with equal sets form a class; only one document of each class
   goes on, so any number of exact copies costs one row.
3. Classes that share a band key are candidates.  In each band the class that
   shares most keys overall is the hub, and all others are compared with it.
   Only classes still in different groups after that are compared pair by
   pair.  In crowded bands a bound comes first: a shingle that no other
   document there has cannot be shared, so variants that differ too much from
   all others drop out, and large groups don't expand into all their pairs.
4. A candidate pair goes on if the similarity estimated from the packed
   signatures, corrected for chance agreement of two-bit values, allows the
   threshold; the full shingle sets then decide.  Pairs inside bands that stay
   open after step 3 are estimated from finer signatures, made only for them.

At similarity 0.75 the chance that a pair shares no band is 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.components import connected_components
from pumpwatch.llm.staging import staged
from pumpwatch.llm.words import WHITESPACE, batches, fold_table, mix, shingle_sets

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
#: Links need 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 75
#: Estimates have a standard deviation of 0.046 at the threshold; pairs below this go no further.
LEAST_ESTIMATE = 0.5
#: Documents whose bands stay open get finer signatures of this many minima: a deviation of 0.023, and the same margin of 5.4 deviations.
FINE_MINIMA = 512
LEAST_FINE_ESTIMATE = 0.625

#: Bands with more classes than this get the bound by unshared shingles first.
CROWDED = 32

_MULTIPLIERS = mix(np.arange(1, FINE_MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
        ("s0", pa.int64()), ("s1", pa.int64()), ("s2", pa.int64()), ("s3", pa.int64()), ("bands", pa.list_(pa.int64())),
    ]
)
_SIGNATURE_DDL = (
    "doc_id long, n_shingles long, set_a long, set_b long, s0 long, s1 long, s2 long, s3 long, bands array<long>"
)


def _minima(shingles: np.ndarray, count: int) -> np.ndarray:
    low = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[at : at + 4096, None] * _MULTIPLIERS[:count]).min(axis=0), out=low)
    return low


def _low_bits(keys: np.ndarray) -> np.ndarray:
    """The two lowest bits of every key, 32 keys to an integer."""
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    return ((keys & np.uint64(3)).reshape(len(keys), -1, 32) << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)


def _sign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = fold_table(WHITESPACE)
    band_number = np.arange(BANDS, dtype=np.uint64)
    for part in parts:
        texts = part.column(1).cast(pa.binary()).to_pylist()
        for begin, end in batches(texts):
            sets = shingle_sets(texts[begin:end], table, SHINGLE_WORDS)
            minima = np.stack([_minima(s, BANDS * ROWS) for s in sets])
            keys = mix(minima)
            folded = band_number
            for j in range(ROWS):
                folded = mix(folded + keys[:, j::ROWS])
            # The lowest bits of a product hang on few bits of the shingle, so the retained bits come from the mixed minima.
            packed = _low_bits(keys)
            size = np.array([len(s) for s in sets], dtype=np.int64)
            folded = folded[size > 0]
            offsets = np.concatenate(([0], np.cumsum(np.where(size > 0, BANDS, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).slice(begin, end - begin).cast(pa.int64()),
                    pa.array(size),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    *(pa.array(packed[:, i].copy()) for i in range(4)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(folded.reshape(-1).view(np.int64))),
                ],
                schema=_SIGNATURE,
            )


def signatures(documents: DataFrame) -> DataFrame:
    """One row per document: set size, two sums that identify the set, packed minima, band keys (none for empty sets)."""
    return documents.select("doc_id", "text").mapInArrow(_sign, _SIGNATURE_DDL)


def _sign_finely(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = fold_table(WHITESPACE)
    for part in parts:
        texts = part.column(1).cast(pa.binary()).to_pylist()
        for begin, end in batches(texts):
            sets = shingle_sets(texts[begin:end], table, SHINGLE_WORDS)
            packed = _low_bits(mix(np.stack([_minima(s, FINE_MINIMA) for s in sets])))
            columns = {f"s{i}": pa.array(packed[:, i].copy()) for i in range(packed.shape[1])}
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0).slice(begin, end - begin)} | columns)


def fine_signatures(documents: DataFrame) -> DataFrame:
    """Packed signatures of ``FINE_MINIMA`` minima: doc_id, s0, s1, ..."""
    columns = ", ".join(f"s{i} long" for i in range(FINE_MINIMA // 32))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sign_finely, f"doc_id long, {columns}")


def estimated_similarity(a: str, b: str, minima: int = BANDS * ROWS) -> Column:
    """Jaccard similarity estimated from two packed signatures.

    Two bits agree by chance in one of four cases, so an agreement rate p
    stands for a similarity of (p - 1/4) / (3/4).
    """
    differ = F.lit(0)
    for i in range(minima // 32):
        x = F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - differ / F.lit(minima) / F.lit(0.75)


def _confirm(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = fold_table(WHITESPACE)
    hub, hub_set = None, None
    for part in parts:
        a, b = part.column(0).to_pylist(), part.column(1).to_pylist()
        left, right = (part.column(i).cast(pa.binary()).to_pylist() for i in (2, 3))
        keep = []
        for begin, end in batches(right):
            for i, other in zip(range(begin, end), shingle_sets(right[begin:end], table, SHINGLE_WORDS)):
                if a[i] != hub:
                    hub, hub_set = a[i], shingle_sets([left[i]], table, SHINGLE_WORDS)[0]
                both = len(np.intersect1d(hub_set, other, assume_unique=True))
                if 100 * both >= LEAST_PERCENT * (len(hub_set) + len(other) - both):
                    keep.append(i)
        yield pa.RecordBatch.from_pydict({"a": [a[i] for i in keep], "b": [b[i] for i in keep]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _estimated(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) whose packed signatures allow the threshold."""
    packed = signed.select("doc_id", "s0", "s1", "s2", "s3")
    return (
        pairs.join(packed.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(packed.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(estimated_similarity("x", "y") >= LEAST_ESTIMATE)
        .select("a", "b")
    )


def _links(near: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    return (
        near.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirm, "a long, b long")
    )


def _shingles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = fold_table(WHITESPACE)
    for part in parts:
        ids = part.column(0).to_numpy()
        texts = part.column(1).cast(pa.binary()).to_pylist()
        for begin, end in batches(texts, 1 << 20):
            sets = shingle_sets(texts[begin:end], table, SHINGLE_WORDS)
            owner = np.repeat(ids[begin:end], [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(sets).view(np.int64))], names=["doc_id", "shingle"])


def _shareable(member: DataFrame, texts: DataFrame) -> DataFrame:
    """Per document of ``member``, how many of its shingles another one has too: doc_id, shared."""
    rows = texts.join(member.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_shingles, "doc_id long, shingle long")
    single = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    alone = single.groupBy("doc_id").agg(F.count("*").alias("alone"))
    every = member.select("doc_id", "n_shingles").distinct()
    return every.join(alone, "doc_id", "left").select("doc_id", (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("shared"))


def _sizes_allow(a: str, b: str) -> Column:
    """Whether two sets are close enough in size to reach the threshold at all."""
    return 100 * F.least(a, b) >= LEAST_PERCENT * F.greatest(a, b)


def _hub_pairs(member: DataFrame, rank: Column) -> DataFrame:
    """In each band, pair the document of highest ``rank`` with every other one that its size lets it link to."""
    hubs = (
        member.groupBy("band")
        .agg(F.max(F.struct(rank.alias("rank"), (-F.col("doc_id")).alias("order"), "n_shingles")).alias("hub"))
        .select("band", (-F.col("hub.order")).alias("hub"), F.col("hub.n_shingles").alias("hub_size"))
    )
    return (
        member.join(hubs, "band")
        .where((F.col("hub") != F.col("doc_id")) & _sizes_allow("hub_size", "n_shingles"))
        .select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b"))
        .distinct()
    )


def _grouped(member: DataFrame, groups: DataFrame) -> DataFrame:
    """Set ``group`` to each document's component, or to itself if it has no link yet."""
    labels = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    return member.join(labels, "doc_id", "left").withColumn("group", F.coalesce("label", "doc_id")).drop("label")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of 0.75, directly or through others.

    Takes (doc_id, text) and ignores other columns.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept
    (whether the document is that one).  A null, empty or blank text has no
    shingles and stays alone; equal texts always share a group; a repeated
    row gives a repeated result row.  An empty table gives an empty result.
    """
    signed = staged(signatures(documents), "signatures")
    key = ["set_a", "set_b", "n_shingles"]
    classes = staged(signed.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first")), "classes")
    single = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    member = single.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.count("*").alias("classes")).where("classes > 1")
    member = staged(member.join(shared, "band"), "bands")
    weight = member.groupBy("doc_id").agg(F.sum("classes").alias("weight"))
    pairs = staged(_hub_pairs(member.join(weight, "doc_id"), F.col("weight")), "pairs")
    texts = staged(
        documents.select("doc_id", "text").join(member.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "texts",
    )
    links = staged(_links(_estimated(pairs, signed), texts), "links")
    groups = connected_components(links)

    member = staged(_grouped(member, groups), "bands")
    open_bands = (
        member.groupBy("band")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), (F.count("*") > CROWDED).alias("crowded"))
        .where("low < high")
    )
    rest = staged(member.join(open_bands.select("band", "crowded"), "band"), "bands")
    crowd = rest.where("crowded")
    crowd = crowd.join(_shareable(crowd, texts), "doc_id").where(_sizes_allow("shared", "n_shingles"))
    rest = rest.where("not crowded").withColumn("shared", F.col("n_shingles")).unionByName(crowd)
    # Two documents often share several bands; only the one of the smallest key compares them.
    keys = signed.dropDuplicates(["doc_id"]).select("doc_id", "bands")
    rest = rest.join(keys, "doc_id").withColumn("earlier", F.filter("bands", lambda key: key < F.col("band"))).drop("bands")
    rest = staged(rest, "bands")
    fine = fine_signatures(texts.join(rest.select("doc_id").distinct(), "doc_id", "left_semi"))
    rest = staged(rest.join(fine, "doc_id"), "bands")
    x, y = rest.alias("x"), rest.alias("y")
    most = F.least("x.shared", "y.shared")
    across = (
        x.join(y, "band")
        .where((F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.group") != F.col("y.group")))
        .where(100 * most >= LEAST_PERCENT * (F.col("x.n_shingles") + F.col("y.n_shingles") - most))
        .where(estimated_similarity("x", "y", FINE_MINIMA) >= LEAST_FINE_ESTIMATE)
        .where(~F.arrays_overlap("x.earlier", "y.earlier"))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .join(pairs, ["a", "b"], "left_anti")
    )
    more = staged(_links(across, texts), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    component = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        *key, F.coalesce("component", "first").alias("component_id")
    )
    return signed.join(component, key, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
