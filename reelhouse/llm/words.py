"""Word and shingle fingerprints computed on whole Arrow batches of text.

A word is hashed from its bytes with a polynomial whose powers come from one
running sum, so a batch costs a few array passes instead of a Python step per
word. Fingerprints are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5


def _bytes_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


#: Bytes of words that white space separates.
SPACED = _bytes_table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Bytes of words made of digits, letters and everything outside ASCII, after A-Z became a-z.
ALPHANUMERIC = _bytes_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of several texts, text after text.

    `first[i]:first[i + 1]` are the words of text i; `start` and `end` are byte
    positions within the text, `at` is where the text starts among all bytes, and
    `running` is the sum from which the fingerprint of any stretch of bytes follows.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    at: np.ndarray
    running: np.ndarray

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words have over `length` bytes, and the fingerprints of their beginnings."""
        longer = np.flatnonzero(self.end - self.start > length)
        start = self.start[longer] + self.at[longer]
        return longer, stretches(self.running, start, start + length) ^ np.uint64(length)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values = values * MIX
    return values ^ (values >> np.uint64(29))


class Powers:
    """Powers of BASE and of its inverse, computed once per process: a task is sent none."""

    def __init__(self):
        self.known: tuple[np.ndarray, np.ndarray] = (np.zeros(0), np.zeros(0))

    def __reduce__(self):
        return type(self), ()

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known[0]) < size:
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            up, down = np.full(size, BASE), np.full(size, inverse)
            up[0] = down[0] = 1
            self.known = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.known


POWERS = Powers()


def stretches(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of stretches of bytes, wherever they lie."""
    _, down = POWERS.upto(1 << max(21, len(running).bit_length()))
    return mixed((running[end] - running[start]) * down[start])


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about a megabyte of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Fingerprints of all words, with A-Z lower-cased; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), none, none, none, np.zeros(1, dtype=np.uint64))
    data = LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < size)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, _ = POWERS.upto(1 << max(21, size.bit_length()))
    running = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:size], out=running[1:])
    first = np.searchsorted(start, offsets)
    at = np.repeat(offsets[:-1], np.diff(first))
    return Words(stretches(running, start, end), first, start - at, end - at, at, running)


def shingles_of(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of `size` words, and each text's first one.

    A text with fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = words.counts()
    total = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(total)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], total)
    width = np.repeat(np.minimum(counts, size), total)
    out = width.astype(np.uint64) * MIX
    factor = BASE
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        part = padded[at + k] * factor
        if k and len(width) and width.min() <= k:
            part[width <= k] = 0
        out += part
        factor = np.uint64((int(factor) * int(BASE)) % (1 << 64))
    return mixed(out), first


def hash_of(text: str, word_bytes: np.ndarray = SPACED) -> np.ndarray:
    """The word fingerprints of one text."""
    return words_of(pa.array([text], pa.string()), word_bytes).hashes
