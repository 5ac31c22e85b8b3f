"""Find and mask secrets: known forms, and strings whose characters look random.

Known forms are assignments to a password-like name, access keys and long
hexadecimal runs.  Beyond them, every long run of key-like characters is a
candidate, unless it reads like words, names or numbers: a window slides over
its stretches of one character class, the counts inside it are kept up to date,
and the whole candidate is reported once the Shannon entropy of one window
reaches the class's threshold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Character classes: stretches to slide over, and the entropy in bits per character that about 999 of 1,000 random windows of the class reach.
_CLASSES = tuple(
    (re.compile(f"[{chars}]{{{WINDOW},}}"), least)
    for chars, least in (("0-9a-fA-F", 2.7), ("0-9a-z", 3.2), ("0-9A-Z", 3.2), ("A-Za-z0-9+/_=-", 3.5))
)
#: Random-looking text that is no secret: counting sequences and stand-ins, UUIDs, and plain words, names and numbers.
_STAND_IN = re.compile(r"0123456789|abcdefghij|example|placeholder", re.IGNORECASE)
_UUID = re.compile(r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])")
_PART = re.compile(r"[A-Za-z0-9]+")
_PLAIN = re.compile(r"(?:[A-Z]+|[A-Z]?[a-z]+(?:[A-Z][a-z]+)*)?[0-9]*")
#: Characters outside plain parts that a candidate needs.
LEAST_ODD = WINDOW // 2
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"


def random_stretches(text: str, least: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of at least ``least`` bits per character."""
    counts: dict[str, int] = {}
    weight, begin, end = 0.0, -1, -1
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new] = n + 1
        weight += _TERM[n + 1] - _TERM[n] if n < WINDOW else 0.0
        if i + 1 < WINDOW:
            continue
        if math.log2(WINDOW) - weight / WINDOW >= least:
            if begin >= 0 and i + 1 - WINDOW > end:
                yield begin, end
                begin = -1
            begin, end = (i + 1 - WINDOW if begin < 0 else begin), i + 1
        old = text[i + 1 - WINDOW]
        weight -= _TERM[counts[old]] - _TERM[counts[old] - 1]
        counts[old] -= 1
    if begin >= 0:
        yield begin, end


def looks_random(candidate: str) -> bool:
    """Whether a run of key-like characters is as random as a key, and not made of plain parts."""
    if _STAND_IN.search(candidate):
        return False
    if sum(len(part) for part in _PART.findall(_UUID.sub("", candidate)) if not _PLAIN.fullmatch(part)) < LEAST_ODD:
        return False
    return any(True for chars, least in _CLASSES for m in chars.finditer(candidate) for _ in random_stretches(m[0], least))


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """All secrets of one text as (start, kind's number, end), in listed order; positions are code points."""
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in _CANDIDATE.finditer(text):
        part, at = run[0], run.start()
        spans += [(at + m.start(), 1, at + m.end()) for m in _ACCESS.finditer(part)]
        spans += [(at + m.start(), 2, at + m.end()) for m in _HEX.finditer(part)]
        if looks_random(part):
            spans.append((at, 3, run.end()))
    return sorted(spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return doc_id and secrets, the ordered spans (kind, start, end), for each row of (doc_id, text).

    Ends are exclusive, positions count code points.  A null or empty text has
    no secrets; other columns are ignored; spans of different kinds may overlap.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t or "")] for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(spans, pa.list_(_SPAN))], names=["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, secrets {SPANS_DDL}")


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask`` and keep all rows and columns; ``n_chars``, if present, follows."""
    names = documents.columns

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(names.index("text")).to_pylist()
            for i, text in enumerate(texts):
                done, at = [], 0
                for a, _, b in find_spans(text or ""):
                    if a >= at:
                        done += [text[at:a], mask]
                    at = max(at, b)
                if done:
                    texts[i] = "".join(done) + text[at:]
            part = part.set_column(names.index("text"), "text", pa.array(texts, pa.string()))
            yield part

    masked = documents.mapInArrow(run, documents.schema)
    return masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in names else masked


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", _count("assign"), _count("access"), _count("hex"),
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"), _count("entropy"),
    )
