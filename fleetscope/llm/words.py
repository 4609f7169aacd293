"""Words and rolling hashes of many texts at once, on flat numpy arrays.

Texts are UTF-8 bytes; a word is a run of bytes other than space and the ASCII
controls 9 to 13. All hashes are 64-bit polynomials over random byte codes
(arithmetic wraps at 2**64), finished with a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CHUNK_BYTES = 1_000_000
HASHED_BYTES = 250_000  # taken at a time, as hashing needs many times the memory of the text

_codes = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES = _codes * np.uint64(2) + np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return _powers(int(base), 1 << max(10, int(n - 1).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every bit over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """Words of a list of texts: start and end byte, hash, and the text each belongs to.

    ``first[i]:first[i + 1]`` are the words of text i. Null texts have none.
    """

    def __init__(self, texts: list[bytes | None], codes: np.ndarray = BYTE_CODES):
        joined = b"\n".join([t or b"" for t in texts]) + b"\n"
        self.data = data = np.frombuffer(joined, dtype=np.uint8)
        lengths = np.array([len(t or b"") + 1 for t in texts], dtype=np.int64)
        self.text_start = np.concatenate([[0], np.cumsum(lengths)])
        space = SPACES[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(data) and not space[0]:
            edges = np.concatenate([[0], edges])
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.text_start)
        self.hash = np.empty(len(self.start), dtype=np.uint64)
        for a, b in chunks(texts, HASHED_BYTES):
            low, high = self.text_start[a], self.text_start[b]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(codes[data[low:high]] * powers(BASE, high - low), dtype=np.uint64)])
            i, j = self.first[a], self.first[b]
            start, end = self.start[i:j] - low, self.end[i:j] - low
            self.hash[i:j] = mix((sums[end] - sums[start]) * powers(BASE_INVERSE, high - low)[start])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rabin-Karp hash of every run of ``size`` words inside one text, and the index of its first word."""
        n = len(self.hash)
        if n < size:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hash * powers(BASE, n), dtype=np.uint64)])
        hashes = mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, n)[: n - size + 1])
        left = np.repeat(self.first[1:], np.diff(self.first))[: n - size + 1] - np.arange(n - size + 1)
        at = np.flatnonzero(left >= size)
        return hashes[at], at

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct shingle hashes of every text, flat, and the offsets of each text's set.

        A text with fewer words than ``size`` has its whole word sequence as one shingle; one without words has none.
        """
        hashes, at = self.windows(size)
        owner = np.searchsorted(self.first, at, side="right") - 1
        counts = np.diff(self.first)
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            whole = np.array([_sequence_hash(self.hash[self.first[i]:self.first[i + 1]]) for i in short], dtype=np.uint64)
            hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        keep = np.ones(len(hashes), dtype=bool)
        keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        return hashes[keep], np.searchsorted(owner[keep], np.arange(len(counts) + 1))


def _sequence_hash(words: np.ndarray) -> np.uint64:
    return mix(np.sum(words * powers(BASE, len(words) + 1)[1:], dtype=np.uint64, keepdims=True))[0]


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices start[i] .. start[i] + length[i] - 1 of every i, one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - length), length)


def chunks(texts: list[bytes | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``size`` bytes; a longer text is a range of its own."""
    begin = held = 0
    for i, t in enumerate(texts):
        n = len(t or b"")
        if i > begin and held + n > size:
            yield begin, i
            begin, held = i, 0
        held += n
    if len(texts) > begin:
        yield begin, len(texts)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text in ``column``; a longer text is a batch of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        begin = held = 0
        while begin < len(ends):
            end = max(begin + 1, int(np.searchsorted(ends, held + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin, held = end, int(ends[end - 1])
