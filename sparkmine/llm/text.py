"""Vectorised word and hash work on Arrow batches of texts.

Texts are handled as UTF-8 bytes. White space is the six ASCII characters space, tab, line feed,
vertical tab, form feed and carriage return, none of which occurs inside a multi-byte character, so
splitting and lower-casing ASCII letters byte by byte is safe.

Hashes of runs come from prefix sums: with ``H`` the running sum of ``value * B**position`` modulo
2**64, the run from ``s`` to ``e`` has the hash ``(H[e] - H[s]) * B**-s`` wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def white_space() -> np.ndarray:
    """Whether each byte value is white space."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def lower_table() -> np.ndarray:
    """Each byte value with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Texts:
    """Some whole texts of a batch: rows ``first`` to ``last``, joined in ``data`` and cut at ``offsets``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``max_bytes``; a longer text stands alone."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class RunHasher:
    """Hashes of runs of a sequence of 64-bit values; equal runs have equal hashes wherever they stand."""

    def __init__(self, base: int = BASES[0]) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 1 << 16)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]), dtype=np.uint64)
                for b in (self.base, self.inverse)
            )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums of ``values``, one more than there are values."""
        self._powers(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], dtype=np.uint64, out=out[1:])
        return out

    def runs(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run from ``starts`` up to ``ends``."""
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


BYTE_VALUES_SEED = 0x5DEECE66D


def byte_values() -> np.ndarray:
    """A fixed 64-bit value for each byte, to be summed by a RunHasher."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_VALUES_SEED))


@dataclass
class Words:
    """Words of some texts: byte ``starts`` and ``ends``, and where each text's words begin in them."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(texts: Texts, separator: np.ndarray) -> Words:
    """Maximal runs of bytes that ``separator`` doesn't mark, never across two texts."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~separator[texts.data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


class WordHasher:
    """Hash every word of a chunk of texts."""

    def __init__(self, lower: bool = True, separator: np.ndarray | None = None) -> None:
        self.separator = white_space() if separator is None else separator
        self.values = byte_values()[lower_table()] if lower else byte_values()
        self.hasher = RunHasher()

    def __call__(self, texts: Texts) -> tuple[Words, np.ndarray]:
        words = find_words(texts, self.separator)
        return words, self.hasher.runs(self.hasher.sums(self.values[texts.data]), words.starts, words.ends)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of a list of lists, the number of the list it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct_per_text(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each of ``n`` texts, sorted within the text, and their offsets."""
    offsets = np.searchsorted(owner, np.arange(n + 1))
    values = values.copy()
    for a, b in zip(offsets[:-1], offsets[1:]):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def shingles(word_hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words of each text, with their offsets.

    A text of fewer words has its whole sequence as one shingle, a text without words has none.
    """
    n, counts = len(offsets) - 1, np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(n), made)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made) + offsets[owner]
    hasher = RunHasher(BASES[1])
    sums = hasher.sums(word_hashes)
    return distinct_per_text(hasher.runs(sums, first, np.minimum(first + size, offsets[owner + 1])), owner, n)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's signed longs."""
    return x.view(np.int64)
