"""Quality of documents by votes of their nearest labelled neighbours in a latent-semantic space.

A text's terms are the shapes of its words (runs of capitals, letters, digits
and marks) and the event that a word repeats the one before it.  Weighted term
counts of the labelled sample are reduced to their main directions; the sample's
vectors go to every executor, and each document is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.labelled import examples, held_out
from pumpwatch.llm.words import WHITESPACE, batches, fold_table, hash_words

TERMS = 1024
DIRECTIONS = 48
NEIGHBOURS = 25
#: Labelled documents that the model keeps: 4,000 vectors of 48 numbers are under 1 MB.
MOST_EXAMPLES = 4000
#: Documents compared with the labelled ones at once.
BLOCK = 512
ACCEPT = 0.3


def _shape_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for low, high, stands in (("0", "9", "9"), ("A", "Z", "A"), ("a", "z", "a")):
        table[ord(low) : ord(high) + 1] = ord(stands)
    table[128:] = ord("a")
    table[list(WHITESPACE)] = ord(" ")
    return table


def term_counts(texts: list[bytes | None]) -> np.ndarray:
    """Term counts of each text; words of the same shape share a column, the last column counts repeated words."""
    shapes = _shape_table()
    plain = fold_table(WHITESPACE)
    short = []
    for text in texts:
        codes = shapes[np.frombuffer(text or b"", dtype=np.uint8)]
        short.append(codes[np.concatenate(([True], codes[1:] != codes[:-1]))[: len(codes)]].tobytes())
    counts = np.zeros((len(texts), TERMS), dtype=np.float32)
    terms, first = hash_words(short, plain)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    np.add.at(counts, (owner, (terms % np.uint64(TERMS - 1)).astype(np.int64)), 1)
    words, first = hash_words(texts, plain)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = again[~np.isin(again, first)]
    np.add.at(counts, (np.searchsorted(first, again, side="right") - 1, TERMS - 1), 1)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Labelled documents as unit vectors, and how to place others among them."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows = _unit(np.sqrt(counts) * weights)
        _, vectors = np.linalg.eigh(rows.T.astype(np.float64) @ rows)
        directions = vectors[:, ::-1][:, :DIRECTIONS].astype(np.float32)
        return cls(weights, directions, _unit(rows @ directions), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(counts), usual)
        filled = np.flatnonzero(counts.any(axis=1)) if len(self.labels) else []
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(filled), BLOCK):
            block = filled[at : at + BLOCK]
            near = _unit(_unit(np.sqrt(counts[block]) * self.weights) @ self.directions) @ self.vectors.T
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8 + 1e-9
            scores[block] = (votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1)
        return scores


def fit(documents: DataFrame, labels: DataFrame, target: str = "quality") -> NeighbourModel:
    """Fit on a sample of labelled documents, bounded by ``MOST_EXAMPLES``; without any, all scores are 0.5."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(0).cast(pa.binary()).to_pylist()
            rows = [row.tobytes() for begin, end in batches(texts) for row in term_counts(texts[begin:end])]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(rows, pa.binary())], names=["label", "counts"])

    rows = examples(documents, labels, target, MOST_EXAMPLES).select("text", "label").mapInArrow(run, "label int, counts binary").collect()
    rows.sort(key=lambda r: (bytes(r["counts"]), r["label"]))
    counts = np.array([np.frombuffer(r["counts"], dtype=np.float32) for r in rows]).reshape(len(rows), TERMS)
    return NeighbourModel.fit(counts, np.array([r["label"] for r in rows]))


def score(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """Score every row of (doc_id, text) from 0 to 1; other columns are ignored.

    A null, empty or blank text gets the share of label 1 in the sample.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(1).cast(pa.binary()).to_pylist()
            scores = [shared.value.score(term_counts(texts[a:b])) for a, b in batches(texts, 4 << 20)]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_accepted(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """The rows whose text scores at least ``ACCEPT``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(place).cast(pa.binary()).to_pylist()
            for a, b in batches(texts, 4 << 20):
                yield part.slice(a, b - a).filter(pa.array(shared.value.score(term_counts(texts[a:b])) >= ACCEPT))

    return documents.mapInArrow(run, documents.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for the whole ``documents`` table."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score(documents, fit(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
