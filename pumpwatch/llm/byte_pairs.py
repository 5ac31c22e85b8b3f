"""Byte-level BPE encoding and decoding with DuckDB recursive queries inside Spark tasks.

Every Spark task splits its texts into pieces and encodes each distinct piece
once: rows (word, position, token) join the merge table, every word contracts
its pairs of lowest rank from the left, and the query repeats until no word has
a pair left.  Decoding joins ids with the vocabulary and concatenates their bytes
in order.  Nothing is shuffled, and a worker keeps a bounded store of pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.pretokens import PieceStore, take_runs
from pumpwatch.llm.words import batches

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Megabytes that DuckDB may take in one task.  A single word above half a megabyte gets 400 times its size.
DUCKDB_MEMORY = 256
#: Bytes of words, and ids, that one DuckDB query works on.
_WORDS, _IDS = 1 << 17, 250_000
#: Bytes of text that are encoded, and decoded again, at once.
_TEXTS = 2 << 20

#: The least rank that any pair of a word has is contracted everywhere in the word at once; where such
#: pairs overlap, every other one from the left.  Rows are kept by key, so only the newest tokens are held.
_MERGE = """
WITH RECURSIVE state(word, pos, token) USING KEY (word, pos) AS (
  SELECT word, pos, token FROM parts
  UNION
  SELECT word, unnest([pos, next_pos]), unnest([merged, -1])
  FROM (
    SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY pos) AS place
    FROM (
      SELECT *, sum(starts) OVER (PARTITION BY word ORDER BY pos) AS run
      FROM (
        SELECT *, CASE WHEN lag(next_pos) OVER (PARTITION BY word ORDER BY pos) = pos THEN 0 ELSE 1 END AS starts
        FROM (
          SELECT word, pos, next_pos, merged, min(merged) OVER (PARTITION BY word) AS least
          FROM (
            SELECT word, pos, token, lead(token) OVER w AS next_token, lead(pos) OVER w AS next_pos
            FROM recurring.state WHERE token >= 0 AND word IN (SELECT word FROM state)
            WINDOW w AS (PARTITION BY word ORDER BY pos)
          ) JOIN merges ON left_token = token AND right_token = next_token
        ) WHERE merged = least
      )
    )
  ) WHERE place % 2 = 1
)
SELECT word, token FROM state WHERE token >= 0 ORDER BY word, pos
"""

_DECODE = """
SELECT string_agg(hex, '' ORDER BY pos) AS hex
FROM ids JOIN vocabulary USING (token)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class Codec:
    """One worker's DuckDB tables for a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None:
                    left.append(a), right.append(b), merged.append(rank)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": f"{DUCKDB_MEMORY}MB", "temp_directory": ""})
        self._table("merges", left_token=left, right_token=right, merged=merged)
        self.db.register("source", pa.table({"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM source")
        self.store = PieceStore(self.encode_pieces)

    def _table(self, name: str, **columns) -> None:
        self.db.register("source", pa.table({k: pa.array(v, pa.int32()) for k, v in columns.items()}))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM source")

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each piece has."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        ids, sizes = [], []
        for begin, end in batches(raw, _WORDS):
            part = raw[begin:end]
            whole = np.array([self.ranks.get(p, -1) for p in part], dtype=np.int32)
            length = np.where(whole >= 0, 1, [len(p) for p in part])
            tokens = self.single[np.frombuffer(b"".join(b"\0" if w >= 0 else p for w, p in zip(whole, part)), dtype=np.uint8)]
            word = np.repeat(np.arange(len(part), dtype=np.int32), length)
            tokens = np.where(whole[word] >= 0, whole[word], tokens)
            self._table("parts", word=word, pos=(np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)).astype(np.int32), token=tokens)
            self.db.execute(f"SET memory_limit = '{max(DUCKDB_MEMORY, 400 * len(word) >> 20)}MB'")
            found = self.db.execute(_MERGE).fetchnumpy()
            ids.append(np.asarray(found["token"], dtype=np.int32))
            sizes.append(np.bincount(np.asarray(found["word"]), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(sizes)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The bytes that each run of ``ids`` stands for."""
        texts = [b""] * len(lengths)
        filled = np.flatnonzero(lengths)
        ends = np.cumsum(lengths)
        for group in np.split(filled, np.flatnonzero(np.diff(ends[filled] // _IDS)) + 1) if len(filled) else []:
            size = lengths[group]
            tokens = take_runs(ids, ends[group] - size, size)
            self._table("ids", text=np.repeat(np.arange(len(group)), size), pos=np.arange(len(tokens)), token=tokens)
            for i, (text,) in zip(group.tolist(), self.db.execute(_DECODE).fetchall()):
                texts[i] = bytes.fromhex(text)
        return texts


@cache
def _codec(packed: bytes) -> Codec:
    lines = (line.split() for line in packed.splitlines())
    return Codec({base64.b64decode(token): int(rank) for token, rank in lines})


def _vocabulary(df: DataFrame, path: str):
    """The rank file's bytes, sent once to every executor (about 1 MB for 50,000 tokens)."""
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
_DECODED = pa.schema([*_ENCODED, ("decoded", pa.binary())])


def _encode(parts: Iterator[pa.RecordBatch], packed: bytes) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts = part.column(1).to_pylist()
        for begin, end in batches(texts, _TEXTS):
            ids, lengths = _codec(packed).store.ids_of([t or "" for t in texts[begin:end]])
            offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))
            names = part.column(0).slice(begin, end - begin).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([names, pa.ListArray.from_arrays(offsets, pa.array(ids))], schema=_ENCODED)


def _decode(parts: Iterator[pa.RecordBatch], packed: bytes) -> Iterator[pa.RecordBatch]:
    for part in parts:
        lengths = np.nan_to_num(part.column(1).value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        for begin, end in batches([range(n) for n in lengths.tolist()], 2 * _IDS):
            rows = part.slice(begin, end - begin)
            texts = _codec(packed).decode(rows.column(1).flatten().to_numpy(), lengths[begin:end])
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1).cast(_DECODED.field(1).type), pa.array(texts, pa.binary())], schema=_DECODED)


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode whole texts, without special tokens.

    Takes (doc_id, text) and ignores other columns; ``vocabulary`` is the path
    of a rank file on the driver.  Returns doc_id and ids; a null or empty text
    has no ids, repeated rows give repeated results and an empty table none.
    """
    packed = _vocabulary(documents, vocabulary)
    return documents.select("doc_id", "text").mapInArrow(lambda parts: _encode(parts, packed.value), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the bytes that ``ids`` stand for, as ``decoded``, to (doc_id, ids).

    Null or empty ids decode to no bytes.
    """
    packed = _vocabulary(encoded, vocabulary)
    return encoded.select("doc_id", "ids").mapInArrow(lambda parts: _decode(parts, packed.value), "doc_id long, ids array<int>, decoded binary")


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode whole texts and decode the ids again: doc_id, ids and decoded.

    The same as :func:`decode` after :func:`encode`, in one Python worker per
    task instead of two that each hold the vocabulary.
    """
    packed = _vocabulary(documents, vocabulary)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(_encode(parts, packed.value), packed.value)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded bytes."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip(documents, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
