"""Vectorised word hashes and shingle sets over batches of texts (numpy, inside Spark tasks).

Words are cut and hashed for a whole batch at once: every byte maps through a
256-entry table to its folded form, 0 for bytes that separate words, and the
hash of each word comes from running sums of byte terms.
"""

from __future__ import annotations

import numpy as np

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection, so distinct keys stay distinct)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_TERMS = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def fold_table(separators: bytes | None = None) -> np.ndarray:
    """Byte table that lower-cases A-Z; ``separators`` map to 0.

    Without ``separators``, every ASCII byte but letters separates words, so
    words are runs of letters (non-ASCII characters count as letters).
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    if separators is None:
        table[[i for i in range(128) if not chr(i).isalpha()]] = 0
    else:
        table[list(separators)] = 0
    if separators is not None:
        table[0] = 255  # a NUL is part of a word; 255 occurs in no UTF-8 text
    return table


WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, _SLICE)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def hash_runs(codes: np.ndarray, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``codes[start:end]`` for every run; ``terms`` are the positions' 64-bit terms."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(terms * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(texts: list[bytes | None], table: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the index of its first word (with the total at the end).

    With ``most``, only the first ``most`` bytes of each word count.
    """
    lengths = np.array([len(t) + 1 if t else 1 for t in texts], dtype=np.int64)
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", dtype=np.uint8)
    found, places, at = [], [], 0
    while at < len(data):
        size = _SLICE
        while True:
            codes = table[data[at : at + size]]
            if at + size >= len(data):
                break
            gaps = np.flatnonzero(codes == 0)
            if len(gaps):  # end the slice between two words
                codes = codes[: gaps[-1] + 1]
                break
            size *= 2
        inside = np.concatenate(([False], codes != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if most:
            ends = np.minimum(ends, starts + most)
        found.append(hash_runs(codes, _BYTE_TERMS[codes], starts, ends))
        places.append(starts + at)
        at += len(codes)
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    starts = np.concatenate(places) if places else np.zeros(0, np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes | None], table: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives an empty set.
    """
    words, first = hash_words(texts, table)
    n = max(0, len(words) - size + 1)
    rows = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        rows += words[j : j + n] * _PLACES[j]
    rows = mix(rows)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rows[a : b - size + 1]))
        elif b > a:
            short = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def batches(texts: list[bytes | None], most: int = 8 << 20):
    """Index ranges of consecutive texts holding about ``most`` bytes each."""
    begin, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or b"")
        if held >= most:
            yield begin, i + 1
            begin, held = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
