"""Token-id files with direct access to any token, written and read by Spark tasks."""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import MOST_BYTES, slices, text_bytes, words
from tallyframe.plans.common import store

#: Ids after which a task starts its next file (a document is never divided).
FILE_IDS = 4_000_000
#: Words whose ids a Python worker remembers, from task to task.
KNOWN_WORDS = 3_000_000
#: Bits between two entries of a rank directory.
RANK_BITS = 512
MAGIC = b"idlevels"


def _extend(array: np.ndarray, more: np.ndarray) -> None:
    """Append in place, which seldom copies a long array."""
    size = len(array)
    array.resize(size + len(more), refcheck=False)
    array[size:] = more


class WordTokenizer:
    """Encodes texts with a tokenizer that treats white space only as a border between words.

    Most words of a corpus are repeats, so each distinct word is encoded once and
    its ids are copied to all its places. The result is that of encoding the whole
    text, for tokenizers whose normalizer and pre-tokenizer drop white space.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of known words, sorted
        self.slots = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts."""
        found = words(texts, lower=False)
        if len(self.slots) > KNOWN_WORDS:
            self._forget()
        each, first, places = np.unique(found.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, each)
        slots = np.full(len(each), -1)
        if len(self.hashes):
            near = np.minimum(at, len(self.hashes) - 1)
            slots = np.where(self.hashes[near] == each, self.slots[near], -1)
        new = np.flatnonzero(slots < 0)
        if len(new):
            data = text_bytes(texts)[0].tobytes()
            spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)
            made = self.tokenizer.encode_batch_fast([data[a:b].decode() for a, b in spans], add_special_tokens=False)
            made = [e.ids for e in made]
            slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.hashes = np.insert(self.hashes, at[new], each[new])
            self.slots = np.insert(self.slots, at[new], slots[new])
            _extend(self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in made]))
            _extend(self.ids, np.fromiter(chain.from_iterable(made), np.uint32))
        slots = slots[places]
        counts = self.starts[slots + 1] - self.starts[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[slots] - ends[:-1], counts)
        return np.diff(ends[found.limits]), self.ids[at]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, which goes on to further tasks with the words it knows.

    The worker has one core, so the tokenizer must not start threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def pack_ids(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split ids into levels of one byte each.

    Level 0 has the lowest byte of every id. A bitmap tells which ids go on; the
    next level has the next byte of those alone. The rank directory counts the
    bits set before every ``RANK_BITS``-th, which leads from an id's place in one
    level to its place in the next.
    """
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        before = np.add.reduceat(more.astype(np.int64), np.arange(0, len(more), RANK_BITS))
        levels.append((rest.astype(np.uint8), bits, np.concatenate([[0], np.cumsum(before)[:-1]])))
        rest = rest[more] >> np.uint32(8)
    return levels


class TokenFile:
    """A token file in memory: documents and the ids at any position."""

    def __init__(self, data: bytes) -> None:
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("this is not a token file")
        size = int.from_bytes(data[8:16], "little")
        head = json.loads(data[16 : 16 + size])
        at, arrays = 16 + size, []
        for kind, n in head["arrays"]:
            arrays.append(np.frombuffer(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
        self.doc_ids, self.starts = arrays[:2]
        self.levels = [tuple(arrays[i : i + 3]) for i in range(2, len(arrays), 3)]

    @staticmethod
    def write(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
        """The bytes of a file with these documents, in order."""
        starts = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
        arrays = [doc_ids.astype("<i8"), starts]
        for chunk, bits, ranks in pack_ids(ids):
            arrays += [chunk, bits, ranks.astype("<i8")]
        head = json.dumps({"arrays": [[a.dtype.str, len(a)] for a in arrays]}).encode()
        return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *(a.tobytes() for a in arrays)])

    def _rank(self, level: int, at: int) -> int:
        """How many ids before position ``at`` of a level go on."""
        _, bits, ranks = self.levels[level]
        block = min(at // RANK_BITS, len(ranks) - 1)
        low = block * RANK_BITS
        part = np.unpackbits(bits[low // 8 : -(-at // 8)], count=at - low, bitorder="little")
        return int(ranks[block]) + int(part.sum())

    def ids(self, low: int, high: int) -> np.ndarray:
        """The ids at positions ``low`` to ``high`` - 1; nothing outside them is decoded."""
        out = np.zeros(max(high - low, 0), np.uint32)
        places = np.arange(len(out))
        for level, (chunk, bits, _) in enumerate(self.levels):
            if not len(places):
                break
            out[places] |= chunk[low:high].astype(np.uint32) << np.uint32(8 * level)
            start = low // 8
            more = np.unpackbits(bits[start : -(-high // 8)], count=high - start * 8, bitorder="little")[low % 8 :]
            places = places[more.astype(bool)]
            low = self._rank(level, low)
            high = low + len(places)
        return out

    def __getitem__(self, at: int) -> int:
        return int(self.ids(at, at + 1)[0])

    def document(self, index: int) -> np.ndarray:
        """All ids of the file's document number ``index``."""
        return self.ids(int(self.starts[index]), int(self.starts[index + 1]))


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that driver and executors share."""
    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def _write_files(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        system, root = _folder(folder)
        system.create_dir(root, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            docs, counts, ids = (np.concatenate(x) for x in zip(*waiting, strict=True))
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.ids"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(TokenFile.write(docs, counts, ids))
            waiting.clear()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": name, "n_ids": len(ids)}])

        for batch in slices(batches, size=MOST_BYTES):
            counts, ids = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            waiting.append((batch.column("doc_id").to_numpy(zero_copy_only=False), counts + 1, ids.astype(np.uint32)))
            if sum(len(w[2]) for w in waiting) >= FILE_IDS:
                yield flush()
                number += 1
        if waiting:
            yield flush()

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and write the ids to files in ``folder``.

    Documents stand in ascending order of ``doc_id`` over all files, each closed
    by ``end_id``; a null text has only that. ``doc_id`` must not be null.
    ``tokenizer`` is the path of a tokenizer file on every machine. Returns the
    table of files, which is also stored in ``folder``: ``part, number, name,
    n_ids, start`` (ids in all files before). A task that runs twice leaves files
    that the table does not name and no reader opens.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(
        _write_files(f"{folder}/ids", tokenizer, end_id), "part bigint, number bigint, name string, n_ids bigint"
    )
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    written = store(files, f"{folder}/written")
    return store(written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), f"{folder}/files")


def read_documents(folder: str, files: DataFrame) -> DataFrame:
    """Read every document of token files back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids in all documents before it, and ``ids_crc32``
    the checksum of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _folder(f"{folder}/ids")
        for row in (r for b in batches for r in b.to_pylist()):
            with system.open_input_file(f"{root}/{row['name']}") as data:
                tokens = TokenFile(data.read())
            ids = tokens.ids(0, int(tokens.starts[-1])).astype("<u4")
            sums = [zlib.crc32(ids[low:high]) for low, high in pairwise(tokens.starts.tolist())]
            columns = [tokens.doc_ids, tokens.starts[:-1] + row["start"], np.diff(tokens.starts), np.array(sums, np.int64)]
            names = ["doc_id", "start", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    spread = files.repartitionByRange(max(1, files.count()), "part", "number")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
