"""Prepare a training corpus from raw documents: filter, deduplicate, decontaminate, mask secrets, encode.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns they came with; the last stage returns token ids and a digest
of the text that they decode to.  ``data_dir``
holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm import byte_pairs, decontaminate, near_duplicates, quality, secret_scan
from pumpwatch.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.keep_accepted(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Of rows with the same doc_id one stays, and of rows without a doc_id one per text.
    """
    extra = staged(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "extra-documents")
    repeated = staged(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    single = docs.where("doc_id IS NOT NULL").join(extra.unionByName(repeated), "doc_id", "left_anti").select(docs.columns)
    again = docs.join(repeated, "doc_id", "left_semi").join(extra, "doc_id", "left_anti").select(docs.columns)
    again = again.unionByName(docs.where("doc_id IS NULL"))
    text = F.when(F.col("doc_id").isNull(), F.col("text"))
    return single.unionByName(again.groupBy("doc_id", text.alias("own")).agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.contaminated_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return secret_scan.mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and decode them again: doc_id, ids, and the SHA-256 of the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    return byte_pairs.round_trip(docs, path).select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's output is written before the next starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
