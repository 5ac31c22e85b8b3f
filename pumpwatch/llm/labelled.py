"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id's decimal digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def examples(documents: DataFrame, labels: DataFrame, target: str, most: int) -> DataFrame:
    """Texts and labels (doc_id, text, label) of at most ``most`` labelled documents that aren't held out.

    The sample is the same in every run: the ids with the smallest hashes.
    Rows without an id or a label don't count.
    """
    chosen = (
        labels.select("doc_id", F.col(target).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
