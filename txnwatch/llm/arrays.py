"""Batches of texts as flat UTF-8 byte arrays.

Words, hashes and shingles of a whole batch are found by array arithmetic, without a Python
object per word.  Words are runs of bytes other than the ASCII white space 0x09-0x0D and 0x20;
those bytes never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

#: Byte strings are polynomials, evaluated at one point modulo each of two primes below 2**31.
_PRIMES = (2147483647, 2147483629)
_POINTS = (1580030173, 1406077589)
#: Spans from this length on could overflow the sums, and are hashed one by one.
_LONG_SPAN = 1 << 24
_IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_PLACES = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Texts:
    """Rows ``first`` to ``last`` of a batch: their bytes and where each text starts and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, self.last, _LOWER[self.data], self.offsets)


def slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(point: int, prime: int, n: int) -> np.ndarray:
    """``point`` to the powers 0 to ``n``, modulo ``prime``."""
    out = np.ones(n + 1, np.uint64)
    done = 1
    while done <= n:
        more = min(done, n + 1 - done)
        out[done : done + more] = out[:more] * np.uint64(pow(point, done, prime)) % np.uint64(prime)
        done += more
    return out.astype(np.uint32)


class _Powers:
    """Powers of both points and of their inverses, kept by each process for slices of usual size."""

    def __init__(self) -> None:
        self.kept: list[tuple[np.ndarray, np.ndarray]] = []

    def __reduce__(self) -> tuple:
        return _Powers, ()

    def to(self, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if self.kept and len(self.kept[0][0]) > n:
            return self.kept
        made = [
            (_powers(point, prime, max(n, SLICE_BYTES)), _powers(pow(point, -1, prime), prime, max(n, SLICE_BYTES)))
            for point, prime in zip(_POINTS, _PRIMES, strict=True)
        ]
        if n <= 4 * SLICE_BYTES:
            self.kept = made
        return made


_POWERS = _Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    out = np.zeros(len(starts), np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    digits = data.astype(np.uint64) + np.uint64(1)
    for (power, inverse), prime in zip(_POWERS.to(len(data)), _PRIMES, strict=True):
        np.cumsum(digits * power[: len(data)], out=sums[1:])
        value = (sums[ends] - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime)
        out = out << np.uint64(32) | value
    for i in np.flatnonzero(ends - starts >= _LONG_SPAN):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return mixed(out)


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the index of its first word (one more at
    the end, so that text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``)."""
    space = _IS_SPACE[texts.data]
    n = len(space)
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before[cuts] = True
    after[cuts - 1] = True
    starts = np.flatnonzero(before & ~space)
    return starts, np.flatnonzero(after & ~space) + 1, np.searchsorted(starts, texts.offsets)


def shingles(texts: Texts, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and per text the index of its first one.

    A text of fewer words has one shingle, its whole word sequence; a text without words none.
    """
    starts, ends, bounds = word_spans(texts)
    words = span_hashes(texts.data, starts, ends)
    lengths = np.diff(bounds)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total += padded[at + j] * _PLACES[j]
    for length in range(1, width):
        short = np.flatnonzero(lengths == length)
        if len(short):
            one = np.full(len(short), _PLACES[width + length], np.uint64)
            for j in range(length):
                one += words[bounds[short] + j] * _PLACES[j]
            total[out_bounds[short]] = one
    return mixed(total), out_bounds


def distinct_by_text(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct values of each text."""
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
