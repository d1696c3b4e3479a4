"""Best-fit packing of documents into sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyframe.llm.textarrays import mix, slices, text_bytes, words

#: Tokens of a sequence; a document counts its words and one end token.
CAPACITY = 2048
#: Documents, and bytes of text, that are packed together.
RUN_DOCS = 4096
RUN_BYTES = 64 << 20

SCHEMA = (
    "bin_id bigint, slot int, doc_id bigint, piece int, pieces int, n_tokens int, source string, text string"
)


def best_fit(sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int) -> list[int]:
    """The bin of each item; a bin never holds two items of one source or one cluster.

    Items are placed from the largest to the smallest. The open bins are kept in
    order of the room they have left. The search starts at the first bin with
    enough room and goes on to its successors until one has neither the item's
    source nor its cluster in its bitmaps: the tightest bin that is compatible.
    Without one, the item opens a bin. A null source conflicts with nothing, and
    neither does a cluster that only one item has.
    """
    repeated = [c for c, n in Counter(clusters).items() if n > 1]
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    placed = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    held: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        own = source_bit.get(sources[item], 0), cluster_bit.get(clusters[item], 0)
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held[room[at][1]][0] & own[0] or held[room[at][1]][1] & own[1]):
            at += 1
        if at < len(room):
            left, place = room.pop(at)
            held[place][0] |= own[0]
            held[place][1] |= own[1]
        else:
            left, place = capacity, len(held)
            held.append([*own])
        placed[item] = place
        if left > size:
            insort(room, (left - size, place))
    return placed


def _pieces(batch: pa.RecordBatch, capacity: int) -> Iterator[tuple]:
    """Cut each text after every ``capacity`` words; joined, the pieces are the text again."""
    texts = batch.column("text")
    found = words(texts)
    limits = found.limits
    data, edges = text_bytes(texts)
    spread = mix(np.arange(1, int(found.counts.max(initial=0)) + 1, dtype=np.uint64))
    for i, (doc, source) in enumerate(
        zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist(), strict=True)
    ):
        n = int(found.counts[i])
        cluster = int(np.add.reduce(mix(found.hashes[limits[i] : limits[i + 1]] + spread[:n]), dtype=np.uint64))
        pieces = n // capacity + 1
        cuts = found.starts[limits[i] + capacity : limits[i + 1] : capacity]
        cuts = [edges[i], *cuts, *[edges[i + 1]] * (pieces - len(cuts))]
        for k, (low, high) in enumerate(pairwise(cuts)):
            text = bytes(data[low:high]).decode("utf-8") if texts[i].is_valid else None
            size = min(capacity, n - k * capacity) + (k == pieces - 1)
            yield size, source, cluster if n else (doc, i), doc, k, pieces, text


def _runs(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[list[tuple]]:
    run, docs, size = [], 0, 0
    for batch in slices(iter(batches)):
        run += _pieces(batch, capacity)
        docs += batch.num_rows
        size += batch.nbytes
        if docs >= RUN_DOCS or size >= RUN_BYTES:
            yield run
            run, docs, size = [], 0, 0
    if run:
        yield run


def pack(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into bins of ``capacity`` tokens.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. A document has a token for each word and one for its end. Longer
    documents are cut into pieces of ``capacity`` words, with nothing left out.
    Returns one row per piece: ``bin_id, slot`` (place in the bin), ``doc_id,
    piece, pieces, n_tokens, source, text``. No bin holds two documents of the
    same source or two copies of a text (equal words, whatever the case and
    white space). Null and empty texts are pieces of one token.

    Rows are dealt out at random and each task packs runs of ``RUN_DOCS``
    documents, so a source or a group of copies of any size is spread evenly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for items in _runs(batches, capacity):
            sizes, sources, clusters, ids, piece, pieces, texts = zip(*items, strict=True)
            bins = np.array(best_fit(sizes, sources, clusters, capacity))
            order = np.argsort(bins, kind="stable")
            begun = np.searchsorted(bins[order], bins[order])
            table = pa.RecordBatch.from_arrays(
                [
                    pa.array(first + bins),
                    pa.array(ids, pa.int64()),
                    pa.array(piece, pa.int32()),
                    pa.array(pieces, pa.int32()),
                    pa.array(sizes, pa.int32()),
                    pa.array(sources, pa.string()),
                    pa.array(texts, pa.string()),
                ],
                ["bin_id", "doc_id", "piece", "pieces", "n_tokens", "source", "text"],
            ).take(pa.array(order))
            columns = dict(zip(table.schema.names, table.columns, strict=True))
            columns["slot"] = pa.array((np.arange(len(order)) - begun).astype(np.int32))
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)
            first += int(bins.max()) + 1

    plain = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(source as string) source", "text")
    return plain.hint("rebalance").mapInArrow(run, SCHEMA)
