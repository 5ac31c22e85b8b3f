"""Quality rules on whole texts, with an isolation forest for what fixed limits miss.

Every text gives a few rule statistics: words, their length, symbols, repeated
lines, repeated word runs and words said twice.  Two fixed rules reject texts that are too short
or mostly repetition.  The rest is judged by an isolation forest: random splits
part the space of the statistics until each sample document stands alone, and
a text that is reached after few splits is unlike the documents known to be good.
How few is decided on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pumpwatch.llm.labelled import examples
from pumpwatch.llm.words import WHITESPACE, batches, hash_words, mix

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words"]
SYMBOLS = b"#*$%&|<>"
#: Words of the runs that count as repeated.
WINDOW = 5
#: The fixed rules: least number of words, and most repeated words in a hundred.
LEAST_WORDS, MOST_REPEATED = 10, 20

TREES, SAMPLE, DEPTH = 100, 256, 10
#: Labelled documents that the forest is grown and calibrated on; each is a row of numbers.
MOST_EXAMPLES = 4000
#: A lost good document weighs as much as this many caught bad ones.
LOSS = 20.0


def _word_bytes() -> np.ndarray:
    """Byte table for words as they are: only white space separates, and a NUL is part of a word."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[list(WHITESPACE)] = 0
    return table


def _counts(data: np.ndarray, counted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(counted[data], dtype=np.int64)))
    return np.diff(sums[np.concatenate(([0], ends))])


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside runs of ``WINDOW`` words that the text holds twice or more."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = len(words) - WINDOW + 1
    if n > 0:
        runs = np.zeros(n, dtype=np.uint64)
        for j in range(WINDOW):
            runs = mix(runs + words[j : j + n])
        at = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
        order = at[np.argsort(runs[at], kind="stable")]
        same = (runs[order[1:]] == runs[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW, -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    return np.diff(inside[first])


def _echo_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that equal the word before them."""
    again = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, dtype=bool)
    again[first[:-1][first[:-1] < len(words)]] = False
    return np.diff(np.concatenate(([0], np.cumsum(again)))[first])


def rule_statistics(texts: list[bytes | None]) -> np.ndarray:
    """The ``STATISTICS`` of each text, as rows of integers; null and empty texts give zeros."""
    texts = [t or b"" for t in texts]
    words, first = hash_words(texts, _word_bytes())
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    letters = np.ones(256, dtype=np.uint8)  # bytes that start a character outside white space
    letters[128:192] = 0
    letters[list(WHITESPACE)] = 0
    symbols = np.isin(np.arange(256), list(SYMBOLS)).astype(np.uint8)
    repeated_lines = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
        repeated_lines.append(len(lines) - len(set(lines)))
    return np.column_stack(
        (np.diff(first), _counts(data, letters, ends), _counts(data, symbols, ends), repeated_lines, _repeated_words(words, first), _echo_words(words, first))
    ).astype(np.int64)


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Whether the fixed rules reject each row."""
    n, repeated = statistics[:, 0], statistics[:, 4]
    return (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)


def features(statistics: np.ndarray) -> np.ndarray:
    """Rates per word, on scales where equal steps are about equally telling."""
    n, chars, symbols, lines, repeated, echoes = statistics.T.astype(np.float64)
    n = np.maximum(n, 1)
    return np.column_stack((np.log1p(chars / n), np.log1p(10 * symbols / n), np.sqrt(lines / n), np.sqrt(repeated / n), np.sqrt(echoes / n)))


def _usual_path(n: float) -> float:
    """Mean number of splits that part one of ``n`` rows from the others."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random trees as arrays: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    usual: float

    @classmethod
    def grow(cls, good: np.ndarray, low: np.ndarray, high: np.ndarray) -> IsolationForest:
        """Grow trees on samples of ``good`` rows.

        Cuts are drawn from the whole box between ``low`` and ``high``, so a
        region that holds no good document ends after few splits even where all
        good ones share one value.
        """
        random = np.random.default_rng(7)
        inner = (1 << DEPTH) - 1
        feature = np.zeros((TREES, inner), dtype=np.int8)
        cut = np.full((TREES, inner), np.inf)
        length = np.zeros((TREES, inner + 1))
        wide = np.flatnonzero(high > low)
        size = min(SAMPLE, len(good))
        for tree in range(TREES):
            waiting = [(0, 0, good[random.choice(len(good), size, replace=False)], low.copy(), high.copy())]
            while waiting:
                node, depth, rows, a, b = waiting.pop()
                if depth == DEPTH or len(rows) <= 1 or not len(wide):
                    left = (node + 1) * (1 << (DEPTH - depth)) - 1 - inner  # rows that end here run down the left side
                    length[tree, left] = depth + _usual_path(len(rows))
                    continue
                f = random.choice(wide)
                at = random.uniform(a[f], b[f])
                feature[tree, node], cut[tree, node] = f, at
                right = rows[:, f] >= at
                upper, lower = b.copy(), a.copy()
                upper[f] = lower[f] = at
                waiting += [(2 * node + 1, depth + 1, rows[~right], a, upper), (2 * node + 2, depth + 1, rows[right], lower, b)]
        return cls(feature, cut, length, max(_usual_path(size), 1.0))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row from 0 to 1: the fewer splits reach it, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] >= cut[node])
            total += length[node - len(cut)]
        return 2.0 ** (-total / len(self.feature) / self.usual)


@dataclass
class RuleModel:
    """The forest and the anomaly from which a text is rejected."""

    forest: IsolationForest | None
    threshold: float = np.inf

    @classmethod
    def fit(cls, statistics: np.ndarray, labels: np.ndarray) -> RuleModel:
        """Grow the forest on good rows and set the threshold on all that pass the fixed rules."""
        judged = ~base_failed(statistics)
        rows, good = features(statistics[judged]), labels[judged] == 1
        if not good.any():
            return cls(None)
        forest = IsolationForest.grow(rows[good], rows.min(axis=0), rows.max(axis=0))
        scores = forest.score(rows)
        levels = np.unique(scores)
        caught = [(scores[~good] >= s).sum() / max((~good).sum(), 1) - LOSS * (scores[good] >= s).mean() for s in levels]
        best = int(np.argmax(caught))
        if caught[best] <= 0:
            return cls(forest, np.nextafter(levels[-1], 2))
        return cls(forest, (levels[best] + levels[max(best - 1, 0)]) / 2)

    def keeps(self, statistics: np.ndarray) -> np.ndarray:
        kept = ~base_failed(statistics)
        if self.forest is not None and kept.any():
            kept[kept] = self.forest.score(features(statistics[kept])) < self.threshold
        return kept


def fit(documents: DataFrame, labels: DataFrame, target: str = "quality") -> RuleModel:
    """Fit on at most ``MOST_EXAMPLES`` labelled documents; without a good one only the fixed rules apply."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(0).cast(pa.binary()).to_pylist()
            for a, b in batches(texts):
                rows = rule_statistics(texts[a:b])
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=STATISTICS).assign(label=part.column(1).to_numpy()[a:b]))

    schema = ", ".join(f"{name} long" for name in STATISTICS) + ", label int"
    rows = examples(documents, labels, target, MOST_EXAMPLES).select("text", "label").mapInArrow(run, schema).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return RuleModel.fit(rows[STATISTICS].to_numpy(dtype=np.int64).reshape(-1, len(STATISTICS)), rows["label"].to_numpy())


def judge(documents: DataFrame, model: RuleModel) -> DataFrame:
    """Statistics and verdict of every row of (doc_id, text): doc_id, ``STATISTICS``, base_failed, kept.

    Other columns are ignored.  Null, empty and blank texts have no words and
    fail; repeated rows give repeated results; an empty table gives none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(1).cast(pa.binary()).to_pylist()
            for a, b in batches(texts):
                rows = rule_statistics(texts[a:b])
                columns = [pa.array(column) for column in rows.T]
                verdicts = [pa.array(base_failed(rows)), pa.array(shared.value.keeps(rows))]
                ids = part.column(0).slice(a, b - a).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *columns, *verdicts], names=["doc_id", *STATISTICS, "base_failed", "kept"])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict for the whole ``documents`` table."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(documents, fit(documents, labels))
