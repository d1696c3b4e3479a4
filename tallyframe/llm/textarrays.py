"""Words of many texts as NumPy arrays, for code that runs inside tasks.

A batch of texts is one run of UTF-8 bytes. Word limits and 64-bit word hashes
are computed on that run at once, without a Python object per word. Work goes
in slices that fit a core's cache, so memory stays level however many rows a
batch has; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10
#: The largest slice that callers ask for; hash powers up to this length are kept.
MOST_BYTES = 2 << 20

#: Words are runs of bytes other than the six ASCII white-space characters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of any character beyond ASCII.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    counts: np.ndarray  # words of each text
    hashes: np.ndarray  # uint64, one per word
    last: np.ndarray  # the last two bytes of each word as one number
    starts: np.ndarray  # where each word starts in the texts' bytes
    ends: np.ndarray

    @property
    def limits(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each input bit reaches all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, MOST_BYTES)
        made = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if n > MOST_BYTES:
            return made[0], made[1]
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts and ends (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[limits[0] : limits[-1]], limits - limits[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        _, limits = text_bytes(texts)
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(limits, limits[at] + size, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def _edges(data: np.ndarray, limits: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; a word never goes on into the next text."""
    inside = ~separators.take(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = limits[(limits > 0) & (limits < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Split texts into words; a null text has none. Hashes ignore the case of A-Z if ``lower`` is set."""
    data, limits = text_bytes(texts)
    if lower:
        data = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))  # A-Z to a-z
    n = len(data)
    starts, ends = _edges(data, limits, separators)
    power, inverse = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.add(data, np.uint64(1), out=sums[1:])
    sums[1:] *= power[:n]
    np.cumsum(sums, out=sums)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    tail = data[ends - 1].astype(np.int64)
    tail += np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int64) << 8
    return Words(np.diff(np.searchsorted(starts, limits)), hashes, tail, starts, ends)
