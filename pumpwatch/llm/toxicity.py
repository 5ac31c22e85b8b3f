"""Toxicity of documents, learnt from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so treating it as clean would be
wrong.  The risk of a linear classifier is instead estimated from the positives
and the unlabelled documents with the share of toxic documents (the class
prior); the part that stands for clean documents is kept from turning negative.

A text is described by the words it holds and by how its words begin.  Where
toxic words are many rare forms of a few stems, no single form is frequent
enough to learn from, but the share of the text that begins like them is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.labelled import examples, held_out
from pumpwatch.llm.words import batches, fold_table, hash_words

#: Columns of whole words; those of beginnings follow, as many again.
WORDS = 1 << 16
COLUMNS = 2 * WORDS
#: Lengths of the beginnings, in bytes.
BEGINNINGS = (3, 4, 5, 6)
#: The share of a text's words at which a beginning counts half as much as it can at most.
HALF_SHARE = 0.01
#: Labelled rows in the sample that training sees.
MOST_EXAMPLES = 8000
#: Only columns whose mean over the toxic documents lies this many standard errors off their mean over all carry weight.
LEAST_DEVIATION = 4.0
STEPS, RATE, SHRINK = 300, 0.05, 2e-4


_FEATURE = np.dtype([("column", "<i4"), ("value", "<f4")])


def features(texts: list[bytes | None]) -> list[np.ndarray]:
    """Per text, the columns that aren't 0 and their values.

    Words are runs of letters in lower case.  A word that occurs has the value
    1, a beginning a value from 0 to 1 that rises with its share of the words.
    """
    table = fold_table()
    words, first = hash_words(texts, table)
    columns = [words % np.uint64(WORDS)]
    for length in BEGINNINGS:
        columns.append(hash_words(texts, table, length)[0] % np.uint64(WORDS) + np.uint64(WORDS))
    columns = np.stack(columns).astype(np.int32)
    rows = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        found, times = np.unique(columns[:, a:b], return_counts=True)
        row = np.empty(len(found), _FEATURE)
        row["column"], row["value"] = found, np.where(found < WORDS, 1, times / (times + HALF_SHARE * (b - a)))
        rows.append(row)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling(columns: np.ndarray, values: np.ndarray, inside: np.ndarray, n_inside: int, n_overall: int) -> np.ndarray:
    """Whether each column's mean over the positive documents differs clearly from its mean over all."""
    total, squares = (np.bincount(columns[~inside], values[~inside] ** n, minlength=COLUMNS) for n in (1, 2))
    expected = (total + 1) / (n_overall + 2)
    error = np.sqrt(np.maximum((squares + 1) / (n_overall + 2) - expected**2, 0) / max(n_inside, 1))
    mean = np.bincount(columns[inside], values[inside], minlength=COLUMNS) / max(n_inside, 1)
    return np.abs(mean - expected) >= LEAST_DEVIATION * error


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
        """Minimise the non-negative risk by gradient steps with per-weight step sizes."""
        rows = positive + unlabelled
        sizes = np.array([len(r) for r in rows], dtype=np.int64)
        cells = np.concatenate(rows) if rows else np.zeros(0, _FEATURE)
        columns, values = cells["column"], cells["value"].astype(np.float64)
        owner = np.repeat(np.arange(len(rows)), sizes)
        telling = _telling(columns, values, owner < len(positive), len(positive), len(unlabelled))[columns]
        owner, columns, values = owner[telling], columns[telling], values[telling]
        weights, bias = np.zeros(COLUMNS), float(np.log(prior / (1 - prior)))
        if not positive or not unlabelled:
            return cls(weights, bias)
        is_positive = np.arange(len(rows)) < len(positive)
        moment, scale = np.zeros(COLUMNS + 1), np.zeros(COLUMNS + 1)
        for step in range(1, STEPS + 1):
            value = bias + np.bincount(owner, weights[columns] * values, minlength=len(rows))
            chance = _sigmoid(value)
            clean_risk = np.logaddexp(0, value)
            negative_part = clean_risk[~is_positive].mean() - prior * clean_risk[is_positive].mean()
            clean = np.where(is_positive, -prior * chance / len(positive), chance / len(unlabelled))
            toxic = np.where(is_positive, -prior * (1 - chance) / len(positive), 0)
            slope = toxic + clean if negative_part >= 0 else -clean
            gradient = np.append(np.bincount(columns, slope[owner] * values, minlength=COLUMNS) + SHRINK * weights, slope.sum())
            moment = 0.9 * moment + 0.1 * gradient
            scale = 0.99 * scale + 0.01 * gradient**2
            change = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
            weights, bias = weights - change[:-1], bias - change[-1]
        return cls(weights, float(bias))

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        return _sigmoid(np.array([self.bias + self.weights[r["column"]] @ r["value"] for r in rows]))


def fit(documents: DataFrame, labels: DataFrame, target: str = "toxic") -> ToxicityModel:
    """Learn from a sample of labelled documents, bounded by ``MOST_EXAMPLES``.

    Rows with label 1 are the confirmed examples.  The sample as a whole,
    without its labels, is the unlabelled text, and the share of label 1 in it
    is the class prior.  Without examples every text gets the same score.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(0).cast(pa.binary()).to_pylist()
            rows = [row.tobytes() for a, b in batches(texts) for row in features(texts[a:b])]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(rows, pa.binary())], names=["label", "features"])

    sample = examples(documents, labels, target, MOST_EXAMPLES).select("text", "label").mapInArrow(run, "label int, features binary").collect()
    sample.sort(key=lambda r: (bytes(r["features"]), r["label"]))
    rows = [np.frombuffer(r["features"], dtype=_FEATURE) for r in sample]
    positive = [row for row, r in zip(rows, sample) if r["label"] == 1]
    prior = min(max(len(positive) / max(len(rows), 1), 0.001), 0.999)
    return ToxicityModel.fit(positive, rows, prior)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of (doc_id, text) from 0 to 1; other columns are ignored.

    A null, empty or wordless text gets the score of the bias alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(1).cast(pa.binary()).to_pylist()
            scores = [shared.value.score(features(texts[a:b])) for a, b in batches(texts)]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for the whole ``documents`` table."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score(documents, fit(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
