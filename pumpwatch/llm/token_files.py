"""Token ids in binary files with constant-time access by document key.

A folder holds files of blocks, in ascending key order.  A block is a header of
six little-endian 64-bit integers (mark, bytes in the block, documents, ids,
bytes per id, bytes of the hash bits) followed by the keys, the minimal perfect
hash, per hash slot the key's fingerprint and the place of its document, where
each document's ids start, and the ids themselves.  A lookup hashes the key to its slot,
compares the fingerprint, and reads the ids at the stored place.

Spark's own text writer puts the blocks in place, one per record, so files go
to any storage Spark can write and a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.llm.pretokens import PieceStore
from pumpwatch.llm.staging import staged
from pumpwatch.llm.words import batches, mix
from pumpwatch.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Text bytes whose ids share a block.
BLOCK_BYTES = 4 << 20
_MARK = 0x31304B4C42444954
_HEADER = 6


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Level by level, keys that hash alone to a bit set it; the others go to the
    next level.  A key's slot is the number of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate(([0], np.cumsum(bits)))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            place = cls._place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; unknown keys get any slot, or -1."""
        slots, base = np.full(len(keys), -1), 0
        for level, size in enumerate(self.sizes):
            place = base + self._place(keys, level, size)
            hit = (slots < 0) & self.bits[place]
            slots[hit] = self.before[place[hit]]
            base += size
        return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)).astype("<u4")


def pack_block(keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """One block; a key that occurs more than once leads to its first document."""
    own, first = np.unique(keys, return_index=True)
    own = own.view(np.uint64)
    index = PerfectHash.build(own)
    slots = index.slots(own)
    marks, places = np.zeros(len(own), "<u4"), np.zeros(len(own), "<u4")
    marks[slots], places[slots] = _fingerprints(own), first
    sizes = np.array([len(index.sizes), *index.sizes], "<u8").tobytes() + np.packbits(index.bits).tobytes()
    starts = np.concatenate(([0], np.cumsum(lengths))).astype("<u8")
    body = b"".join((keys.astype("<i8").tobytes(), sizes, np.array([len(own)], "<u8").tobytes(), marks.tobytes(), places.tobytes(), starts.tobytes(), ids.astype(f"<u{width}").tobytes()))
    return np.array([_MARK, 8 * _HEADER + len(body), len(keys), len(ids), width, len(sizes)], "<u8").tobytes() + body


class Block:
    """A block read back."""

    def __init__(self, data: memoryview):
        mark, self.size, documents, total, width, hash_bytes = np.frombuffer(data, "<u8", _HEADER).tolist()
        if mark != _MARK:
            raise ValueError("not a block of token ids")
        at = 8 * _HEADER

        def read(kind: str, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += part.nbytes
            return part

        self.keys = read("<i8", documents)
        until = at + hash_bytes
        sizes = read("<u8", int(read("<u8", 1)[0])).tolist()
        self.index = PerfectHash(sizes, np.unpackbits(read("u1", until - at), count=sum(sizes)).astype(bool))
        slots = int(read("<u8", 1)[0])
        self.marks, self.places = read("<u4", slots), read("<u4", slots)
        self.starts, self.ids = read("<u8", documents + 1).astype(np.int64), read(f"<u{width}", total)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's document in this block, or -1."""
        keys = keys.astype(np.int64).view(np.uint64)
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.marks[slots[known]] == _fingerprints(keys[known])
        return np.where(known, self.places.astype(np.int64)[slots] if len(self.places) else -1, -1)


def blocks(content: bytes) -> Iterator[Block]:
    """The blocks of one file, in order; a line break follows each."""
    data, at = memoryview(content), 0
    while at < len(data):
        block = Block(data[at:])
        yield block
        at += block.size + 1


@cache
def _store(tokenizer: str) -> PieceStore:
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = model.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, dtype=np.int32), np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(pieces))

    return PieceStore(encode)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode (doc_id, text) and write the ids under ``path`` in ascending doc_id order, ``end_id`` after each document.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the driver.
    Null texts count as empty and hold the end id alone; rows without a doc_id
    are left out, as nothing could find them.
    """
    with open(tokenizer, encoding="utf-8") as file:
        packed = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for part in parts:
            keys, texts = part.column(0).to_numpy(), part.column(1).to_pylist()
            for begin, end in batches([(t or "") for t in texts], BLOCK_BYTES):
                ids, lengths = _store(packed.value).ids_of([t or "" for t in texts[begin:end]])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                width = 2 if ids.max() < 1 << 16 else 4
                yield pa.RecordBatch.from_arrays([pa.array([pack_block(keys[begin:end], ids, lengths + 1, width)], pa.binary())], names=["block"])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "block binary").select(F.col("block").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document found by its key in the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for name, content in zip(part.column(0).to_pylist(), part.column(1)):
                base = 0
                for block in blocks(content.as_buffer()):
                    place = block.find(block.keys)
                    if (block.keys[place] != block.keys).any():
                        raise ValueError(f"the index of {name} misses a document")
                    again = np.flatnonzero(np.diff(block.keys, prepend=block.keys[0] - 1) == 0)
                    place[again] = again  # further rows of a repeated key lie right behind its first
                    start, end = block.starts[place], block.starts[place + 1]
                    sums = [zlib.crc32(block.ids[a:b].astype("<u4").tobytes()) for a, b in zip(start.tolist(), end.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(place), pa.string()), pa.array(block.keys), pa.array(base + start), pa.array(end - start), pa.array(sums, pa.int64())],
                        names=["file", "doc_id", "place", "n_tokens", "ids_crc32"],
                    )
                    base += len(block.ids)

    files = spark.read.format("binaryFile").load(f"{path}/part-*")
    file_name = F.element_at(F.split("path", "/"), -1)
    found = staged(files.select(file_name.alias("file"), "content").mapInArrow(run, "file string, doc_id long, place long, n_tokens long, ids_crc32 long"), "token-places")
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("file", F.coalesce(before, F.lit(0)).alias("offset"))
    return found.join(offsets, "file").select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and report every document as read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path)
