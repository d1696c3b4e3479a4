"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.spanning import spanning_links
from tallyframe.llm.textarrays import mix, slices, words
from tallyframe.operators.components import connected_components
from tallyframe.plans.common import store
from tallyframe.session import run_dir

SHINGLE_WORDS = 5
BANDS = 20
BAND_ROWS = 5
#: Shingles are mapped to this many coordinates before they are permuted.
UNIVERSE_BITS = 20
#: Documents compared at once, and their shingles; larger candidate groups are compared block by block.
BLOCK, BLOCK_SHINGLES = 1024, 4_000_000
#: Signatures compared at once, a byte for each entry.
MARKS_BLOCK = 8192


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct ``size``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    found = words(texts)
    limits = found.limits
    spread = [np.uint64(2 * i + 1) for i in range(size)]
    runs = found.hashes[: max(len(found.hashes) - size + 1, 0)].copy()
    for i in range(1, size):
        runs = mix(runs + found.hashes[i : i + len(runs)] * spread[i])
    for start, end in zip(limits[:-1], limits[1:], strict=True):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        elif end > start:
            whole = np.uint64(end - start)
            for word in found.hashes[start:end]:
                whole = mix(np.array([whole + word * spread[1]]))[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, np.uint64)


class CirculantMinHash:
    """MinHash signatures from two permutations.

    The first permutation scrambles the shingles' coordinates. The second gives
    each coordinate its rank; signature entry k uses the second permutation
    shifted circularly by k. The entries of one shingle are therefore
    neighbours in memory, and one read fetches all of them.
    """

    def __init__(self, entries: int, bits: int = UNIVERSE_BITS, seed: int = 1) -> None:
        make = np.random.default_rng(seed)
        self.bits = bits
        self.first = make.permutation(1 << bits).astype(np.int32)
        second = make.permutation(1 << bits).astype(np.int32)
        ring = np.concatenate([second, second[: entries - 1]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(ring, entries)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The signature of a non-empty set of 64-bit shingle hashes."""
        places = self.first[(shingles >> np.uint64(64 - self.bits)).astype(np.int64)]
        least = self.shifted[places[:4096]].min(axis=0)
        for at in range(4096, len(places), 4096):
            np.minimum(least, self.shifted[places[at : at + 4096]].min(axis=0), out=least)
        return least


def _signatures(bands: int, rows: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(bands * rows)
        salt = np.arange(bands, dtype=np.uint64) << np.uint64(32)
        for batch in slices(batches):
            counts, first, second, keys, marks = [], [], [], [], []
            for found in shingle_sets(batch.column("text"), size):
                counts.append(len(found))
                first.append(np.bitwise_xor.reduce(mix(found)) if len(found) else np.uint64(0))
                second.append(np.add.reduce(mix(found ^ np.uint64(0x5555)), dtype=np.uint64))
                marks.append(b"")
                if len(found):
                    signature = hasher.signature(found)
                    marks[-1] = signature.astype(np.uint8).tobytes()
                    parts = signature.reshape(bands, rows).astype(np.uint64)
                    key = salt
                    for i in range(rows):
                        key = mix(key + parts[:, i] * np.uint64(2 * i + 3))
                    keys.append(key)
            limits = np.concatenate([[0], np.cumsum(np.array(counts) > 0)]) * bands
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(flat.view(np.int64))),
                    pa.array(marks, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest_1", "digest_2", "bands", "marks"],
            )

    return run


def _shared(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows and columns of the shingles that two or more of the sets hold."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    kept = seen > 1
    place = np.cumsum(kept) - 1
    mask = kept[column]
    return owner[mask], place[column[mask]], int(kept.sum())


def links_within(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that join the sets into the groups their true links make.

    A pair is linked when 100 * intersection >= percent * union. All pairs are
    compared, by multiplying membership matrices a slice of shingles at a time,
    but only one link for each set that joins a group is returned.
    """
    n = len(sets)
    rows, columns, width = _shared(sets)
    common = np.zeros((n, n), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for at in range(0, width, 4096):
        low, high = np.searchsorted(columns, [at, at + 4096])
        member = np.zeros((n, min(4096, width - at)), np.float32)
        member[rows[low:high], columns[low:high] - at] = 1
        common += member @ member.T
    sizes = np.array([len(s) for s in sets], np.int64)
    shared = common.astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    linked &= sizes[:, None] > 0
    return spanning_links(linked)


def similar_marks(marks: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that join the rows into the groups that chains of ``least`` or more equal entries make.

    A row is compared with those only that have not joined a group yet, so many copies cost little.
    """
    left, right = [], []
    waiting = np.arange(len(marks))
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            here = front.pop()
            near = (marks[waiting] == marks[here]).sum(axis=1) >= least
            new, waiting = waiting[near].tolist(), waiting[~near]
            left += [here] * len(new)
            right += new
            front += new
    return np.array(left, np.int64), np.array(right, np.int64)


def _similar(percent: int, entries: int):
    """Links between documents of one band whose signatures agree as often as near duplicates' do.

    Entries agree with the chance of the pair's similarity. Six standard deviations below
    the expected number, less than one near duplicate in fifty million is missed.
    """
    share = percent / 100
    least = math.floor(entries * share - 6 * math.sqrt(entries * share * (1 - share)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ids = members.flatten().field("doc_id").to_numpy()
            flat = b"".join(members.flatten().field("marks").to_pylist())
            marks = np.frombuffer(flat, np.uint8).reshape(len(ids), entries)
            starts = np.append(0, np.cumsum(members.value_lengths().to_numpy()))
            # Most groups are pairs, which are compared all at once.
            first = starts[:-1][np.diff(starts) == 2]
            first = first[(marks[first] == marks[first + 1]).sum(axis=1) >= least]
            left, right = [first], [first + 1]
            for i in np.flatnonzero(np.diff(starts) > 2):
                found = similar_marks(marks[starts[i] : starts[i + 1]], least)
                left.append(found[0] + starts[i])
                right.append(found[1] + starts[i])
            yield pa.RecordBatch.from_pydict({"a": ids[np.concatenate(left)], "b": ids[np.concatenate(right)]})

    return run


def _in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal each group's ``doc_id`` to ``blocks`` blocks, and add the numbers ``i, j`` of each pair of blocks to compare.

    Groups of one are left out.
    """
    sizes = members.groupBy(group).agg(blocks.cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        members.join(sizes.drop("n"), group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .select(*members.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )


def _verify(percent: int, size: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        sets: list[np.ndarray] = []
        for part in slices(iter([pa.RecordBatch.from_pandas(group[["text"]], preserve_index=False)])):
            sets += shingle_sets(part.column("text"), size)
        left, right = links_within(sets, percent)
        return pd.DataFrame({"a": ids[left], "b": ids[right]})

    return run


def near_duplicates(
    docs: DataFrame, percent: int = 85, size: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = BAND_ROWS
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id, n_shingles, component_id, kept``.
    A component is every document that links reach, named after its smallest
    id, which is the one kept. Documents with null, empty or blank text are
    linked with nothing and kept; rows with a null ``doc_id`` are kept and have
    a null component.

    Documents with equal sets are reduced to their smallest id first, so a
    large group of copies costs one row. Documents that share a band are compared by
    their signatures. That leaves groups whose members are alike, and these are compared
    on their full sets: in one task up to ``BLOCK`` documents and ``BLOCK_SHINGLES``
    shingles, in one task for each pair of blocks beyond it. Pairs are never written
    out, only the links that join a group.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, bands array<bigint>, marks binary"
    signed = store(texts.mapInArrow(_signatures(bands, rows, size), schema), f"{work}/signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "digest_1", "digest_2"]
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("same_as"))
    single = filled.join(first, same).where("doc_id = same_as")
    keys = single.select("doc_id", "marks", F.explode("bands").alias("band"))
    alike = (
        _in_blocks(keys, "band", F.ceil(F.count(F.lit(1)) / MARKS_BLOCK))
        .groupBy("band", "i", "j")
        .agg(F.collect_list(F.struct("doc_id", "marks")).alias("members"))
        .select("members")
        .mapInArrow(_similar(percent, bands * rows), "a bigint, b bigint")
    )
    maybe = connected_components(store(alike, f"{work}/alike"), "a", "b")
    members = maybe.withColumnRenamed("node", "doc_id").join(single.select("doc_id", "n_shingles"), "doc_id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    paired = _in_blocks(members.select("doc_id", "component", "n_shingles"), "component", blocks).drop("n_shingles")
    links = (
        texts.join(paired, "doc_id")
        .groupBy("component", "i", "j")
        .applyInPandas(_verify(percent, size), "a bigint, b bigint")
    )
    groups = connected_components(store(links, f"{work}/links"), "a", "b")
    return (
        signed.select("doc_id", *same)
        .join(first, same, "left")
        .join(groups.withColumnRenamed("node", "same_as"), "same_as", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "same_as", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85, bands: int = BANDS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays.

    All columns are returned unchanged. Rows with a null ``doc_id`` stay.
    """
    gone = near_duplicates(docs, percent, bands=bands).where(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
