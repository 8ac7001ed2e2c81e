"""Words of an Arrow text column as 64-bit hashes, computed for a whole batch at once.

No Python object is made for a word: the UTF-8 bytes of a batch are cut and hashed as
NumPy arrays, block by block, so the extra memory does not grow with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: 0 for white space (space and 9 to 13), else 1.
BLANK_SEPARATED = np.ones(256, dtype=np.uint8)
BLANK_SEPARATED[[9, 10, 11, 12, 13, 32]] = 0
#: As above, with ASCII punctuation as a kind of its own: "word!!" is "word" and "!!".
LETTERS_AND_SIGNS = BLANK_SEPARATED.copy()
for _c in range(33, 127):
    if not chr(_c).isalnum():
        LETTERS_AND_SIGNS[_c] = 2

_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


@dataclass
class Words:
    """Hashes of all words of some texts; text i has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


class WordHasher:
    """Cuts texts into runs of bytes of one kind and hashes each run.

    ``kinds`` gives the kind of each byte, 0 for separators. With ``fold`` the letters
    A to Z count as a to z.
    """

    def __init__(self, kinds: np.ndarray = BLANK_SEPARATED, fold: bool = True):
        self.kinds = kinds
        self.codes = _FOLDED if fold else _CODES
        self.powers = _powers(_BASE, BLOCK_BYTES)
        self.inverse = _powers(_BASE_INVERSE, BLOCK_BYTES)

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        hashes, starts = [], []
        at, end = 0, len(data)
        row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        while at < end:
            stop = self._cut(data, row_starts, at, min(at + BLOCK_BYTES, end))
            block_rows = row_starts[np.searchsorted(row_starts, at) : np.searchsorted(row_starts, stop)]
            h, s = self._block(data[at:stop], block_rows - at)
            hashes.append(h)
            starts.append(s + at)
            at = stop
        found = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
        return Words(
            np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64),
            np.searchsorted(found, offsets),
        )

    def _cut(self, data: np.ndarray, row_starts: np.ndarray, at: int, stop: int) -> int:
        """The last place up to ``stop`` where no word is cut; beyond it for a longer word."""
        if stop == len(data):
            return stop
        row = row_starts[np.searchsorted(row_starts, stop, side="right") - 1] if len(row_starts) else 0
        size = 4096
        while True:
            low = max(at, stop - size)
            gaps = np.flatnonzero(self.kinds[data[low:stop]] == 0)
            if len(gaps) or low == at:
                break
            size *= 8
        best = max(int(row), low + int(gaps[-1]) + 1 if len(gaps) else at)
        if best > at:
            return best
        while stop < len(data):
            gaps = np.flatnonzero(self.kinds[data[stop : stop + BLOCK_BYTES]] == 0)
            next_row = np.searchsorted(row_starts, stop)
            limit = int(row_starts[next_row]) if next_row < len(row_starts) else len(data)
            if len(gaps):
                return min(stop + int(gaps[0]), limit)
            if limit <= stop + BLOCK_BYTES:
                return limit
            stop += BLOCK_BYTES
        return len(data)

    def _block(self, data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n > len(self.powers):
            self.powers, self.inverse = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        kind = self.kinds[data]
        change = np.ones(n + 1, dtype=bool)
        np.not_equal(kind[1:], kind[:-1], out=change[1:n])
        change[row_starts] = True
        edges = np.flatnonzero(change)
        is_word = kind[edges[:-1]] != 0
        starts, ends = edges[:-1][is_word], edges[1:][is_word]
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts]), starts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring words (order counts)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    factor, total = _STEP, np.full(n, size, dtype=np.uint64)
    for j in range(size):
        total += hashes[j : j + n] * factor
        factor = np.uint64(int(factor) * int(_STEP) % (1 << 64))
    return mix(total)


def shingle_sets(words: Words, size: int):
    """The sorted distinct shingles of each text: runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    runs = combine(words.hashes, size)
    for low, high in zip(words.first[:-1], words.first[1:]):
        count = high - low
        if count >= size:
            yield np.unique(runs[low : high - size + 1])
        else:
            yield combine(words.hashes[low:high], int(count)) if count else np.empty(0, dtype=np.uint64)
