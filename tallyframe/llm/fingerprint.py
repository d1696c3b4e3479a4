"""Document fingerprints: quartile digests of hashed byte triplets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import slices, text_bytes

BUCKETS = 128
#: Places of a triplet's bytes. Wide gaps make triplets differ between texts of one language.
OFFSETS = (0, 5, 11)
#: Bits that a difference of one length step costs, and the most that lengths can cost.
LENGTH_COST, LENGTH_MOST = 6, 48
#: Length steps: each is a quarter of a doubling.
STEPS = 4


def _digest(text: np.ndarray) -> np.ndarray:
    """The digest of a text's bytes: one byte for its length, then two bits for each bucket."""
    n = len(text)
    ring = np.resize(text, n + OFFSETS[-1]).astype(np.uint32) if n else np.zeros(0, np.uint32)
    mixed = np.zeros(n, np.uint32)
    for offset, factor in zip(OFFSETS, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D), strict=True):
        mixed += ring[offset : offset + n] * np.uint32(factor)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    counts = np.bincount(mixed >> np.uint32(25), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartile = sum((counts > ordered[k * BUCKETS // 4 - 1]).astype(np.uint8) for k in (1, 2, 3)).reshape(-1, 4)
    length = min(255, round(STEPS * np.log2(n + 1)))
    return np.concatenate([[length], quartile @ np.array([1, 4, 16, 64], np.uint8)]).astype(np.uint8)


def digests(texts: pa.Array) -> Iterator[str]:
    """The digest of each text as hexadecimal digits; a null text is an empty one."""
    data, limits = text_bytes(texts)
    for low, high in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        yield _digest(data[low:high]).tobytes().hex()


def fingerprint(text: str | Column) -> Column:
    """Column expression: a text's fingerprint.

    All bytes of the text count, in triplets that go round from its end to its
    start. Each of ``BUCKETS`` buckets notes in which quarter of all buckets its
    count lies. Equal texts have equal fingerprints, similar texts similar ones.
    """

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))
        return pa.array([d for part in parts for d in digests(part.column("text"))], pa.string())

    return run(F.col(text) if isinstance(text, str) else text)


def _differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How much rows of digests differ, from 0 to 1."""
    length = np.minimum(abs(a[:, 0].astype(int) - b[:, 0]) * LENGTH_COST, LENGTH_MOST)
    total = length.astype(np.float64)
    for shift in (0, 2, 4, 6):
        total += abs(((a[:, 1:] >> shift) & 3).astype(np.int8) - ((b[:, 1:] >> shift) & 3).astype(np.int8)).sum(axis=1)
    return total / (3 * BUCKETS + LENGTH_MOST)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Column expression: how alike two fingerprints are, from 0 to 1 (equal); null if one is null."""

    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        size = 1 + BUCKETS // 4
        known = np.array(left.is_valid()) & np.array(right.is_valid())
        rows = [
            np.frombuffer(bytes.fromhex("".join(x.fill_null("00" * size).to_pylist())), np.uint8).reshape(-1, size)
            for x in (left, right)
        ]
        return pa.array(1 - _differences(*rows), mask=~known)

    return run(*(F.col(x) if isinstance(x, str) else x for x in (a, b)))
