"""Cut texts into the pieces that a byte-level BPE vocabulary encodes one by one.

The rule is the split pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
applied to whole batches with numpy: pieces are runs of one character class,
a single space joins the run after it, and a contraction splits off.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pandas as pd

from pumpwatch.llm.words import hash_runs, mix

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Characters worked on at once.
_SLICE = 1 << 20
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    for i in range(len(table)):
        kind = unicodedata.category(chr(i))[0]
        if kind == "L":
            table[i] = _LETTER
        elif kind == "N":
            table[i] = _NUMBER
        elif chr(i).isspace() and not 0x1C <= i <= 0x1F:
            table[i] = _SPACE
    return table


@cache
def _low_terms() -> np.ndarray:
    return mix(np.arange(1, 0x10001, dtype=np.uint64))


def _terms(codes: np.ndarray) -> np.ndarray:
    if codes.max() < 0x10000:
        return _low_terms()[codes]
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character; ``first`` marks where texts start."""
    kind = _classes()[codes]
    begin = first.copy()
    begin[1:] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero(begin[1:] & (kind[:-1] == _SPACE) & ~first[1:]) + 1
    begin[after_space - 1] = True
    begin[after_space[codes[after_space - 1] == 32]] = False

    n = len(codes)
    quote = np.flatnonzero((codes[:-1] == 39) & begin[:-1] & (kind[1:] == _LETTER) & ~first[1:])
    for letters in _CONTRACTIONS:
        fits = quote + len(letters) < n
        for j, letter in enumerate(letters, 1):
            place = np.minimum(quote + j, n - 1)
            fits &= (codes[place] == ord(letter)) & ~first[place]
        hit = quote[fits]
        begin[hit + 1] = False
        rest = hit + 1 + len(letters)
        begin[rest[rest < n]] = True
    return begin


def _slices(texts: list[str]):
    """Runs of (text number, piece of text) of about ``_SLICE`` characters; texts are cut only before a single space."""
    held, size = [], 0
    for i, text in enumerate(texts):
        at = 0
        while len(text) - at > _SLICE:
            cut = at + _SLICE
            while cut < len(text) and not (text[cut] == " " and not text[cut - 1].isspace() and text[cut - 1] not in "\x1c\x1d\x1e\x1f"):
                cut += 1
            yield [*held, (i, text[at:cut])]
            held, size, at = [], 0, cut
        held.append((i, text[at:]))
        size += len(text) - at
        if size >= _SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def pieces(texts: list[str]):
    """Split ``texts``, slice by slice.

    Yields the slice's text, where each piece starts and ends in it, the
    pieces' hashes, and per text in the slice its number and count of pieces.
    """
    for part in _slices(texts):
        whole = "".join(t for _, t in part)
        if not whole:
            continue
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        offsets = np.cumsum([0] + [len(t) for _, t in part])
        first = np.zeros(len(codes), dtype=bool)
        first[offsets[:-1][offsets[:-1] < len(codes)]] = True
        begin = np.flatnonzero(_starts(codes, first))
        end = np.append(begin[1:], len(codes))
        yield whole, begin, end, hash_runs(codes, _terms(codes), begin, end), [i for i, _ in part], np.diff(np.searchsorted(begin, offsets))


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` over all runs."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class PieceStore:
    """Ids of the pieces a worker has met, kept as flat arrays ordered by piece hash.

    ``most`` bounds its memory: beyond so many pieces it starts afresh and
    encodes pieces again as they come.
    """

    def __init__(self, encode, most: int = 1_500_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts, self.lengths, self.ids = (np.zeros(0, dtype=t) for t in (np.int64, np.int32, np.int32))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        return place, known

    def _learn(self, fresh: dict[int, str]) -> None:
        ids, lengths = self.encode(list(fresh.values()))
        every = np.concatenate((self.hashes, np.fromiter(fresh, dtype=np.uint64, count=len(fresh))))
        order = np.argsort(every)
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))[order]
        self.lengths = np.concatenate((self.lengths, lengths.astype(np.int32)))[order]
        self.ids, self.hashes = np.concatenate((self.ids, ids.astype(np.int32))), every[order]

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and how many each text has."""
        if len(self.hashes) > self.most:
            self._clear()
        parts, fresh = [], {}
        for whole, begin, end, hashes, owners, counts in pieces(texts):
            number, distinct = pd.factorize(hashes)
            new = np.flatnonzero(~self._places(distinct)[1])
            if len(new):
                seen = np.empty(len(distinct), dtype=np.int64)
                seen[number[::-1]] = np.arange(len(number))[::-1]
                at = seen[new]
                for h, a, b in zip(distinct[new].tolist(), begin[at].tolist(), end[at].tolist()):
                    if h not in fresh:
                        fresh[h] = whole[a:b]
            parts.append((number.astype(np.int32), distinct, owners, counts))
        if fresh:
            self._learn(fresh)
        ids, sizes = [], np.zeros(len(texts), dtype=np.int64)
        for number, distinct, owners, counts in parts:
            place = self._places(distinct)[0][number]
            lengths = self.lengths[place]
            ids.append(take_runs(self.ids, self.starts[place], lengths))
            ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))[np.concatenate(([0], np.cumsum(counts)))]
            np.add.at(sizes, owners, np.diff(ends))
        return (np.concatenate(ids) if ids else np.zeros(0, dtype=np.int32)), sizes
