"""Benchmark passages in training documents, found with suffix arrays.

Every task sorts the suffixes of its documents, a few megabytes of text at a
time, and looks up every suffix of the benchmark items by binary search. That
gives all places where a benchmark passage occurs and how far each match goes on.
Documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.llm.textarrays import MOST_BYTES, PUNCTUATION, slices, words
from tallyframe.plans.common import store
from tallyframe.session import run_dir

#: Consecutive words of an item that count as a leak.
WINDOW_WORDS = 10
#: Item words that are sent to the tasks at once, 8 bytes each. More items take more passes.
BLOCK_WORDS = 8 << 20

FOUND = (
    "n_words bigint, n_hit bigint, items array<string>, "
    "matches array<struct<first_word: bigint, words: bigint, item_id: string, item_word: bigint>>"
)


@dataclass
class Items:
    """Benchmark items as one run of symbols, with a 0 after each item."""

    vocabulary: np.ndarray  # sorted word hashes; a word's symbol is its place, from 1
    symbols: np.ndarray
    starts: np.ndarray  # where the suffixes start that may be matched
    least: np.ndarray  # words that such a suffix must share with a document
    owner: np.ndarray  # each symbol's item
    place: np.ndarray  # each symbol's position in its item, from 1
    names: list[str | None]


def pack_items(rows: list[tuple[str | None, str]], window: int) -> Items:
    """Prepare items (id, text) for the search; items without words are left out."""
    found = words(pa.array([text for _, text in rows], pa.large_string()), PUNCTUATION)
    vocabulary, symbols = np.unique(found.hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), found.counts)
    place = np.arange(len(owner)) - np.repeat(found.limits[:-1], found.counts)
    left = np.repeat(found.counts, found.counts) - place
    least = np.minimum(np.repeat(found.counts, found.counts), window)
    starts = np.flatnonzero(left >= least)
    gap = np.arange(len(owner)) + owner  # one 0 after each item
    spread = np.zeros(len(owner) + len(rows) + 1, np.int64)
    spread[gap] = symbols + 1
    owners, places = np.zeros_like(spread), np.zeros_like(spread)
    owners[gap], places[gap] = owner, place + 1
    return Items(vocabulary, spread, gap[starts], least[starts], owners, places, [name for name, _ in rows])


def suffix_array(symbols: np.ndarray, largest: int, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` symbols.

    0 ends a suffix; suffixes that start with it are left out. Symbols go up to
    ``largest``. The first sort takes as many symbols as fit 63 bits; after that, only
    suffixes that are still equal are sorted again, by twice as many symbols each time.
    """
    n = len(symbols)
    bits = max(int(largest).bit_length(), 1)
    known = 63 // bits
    padded = np.concatenate([symbols, np.zeros(known, np.int64)])
    key = padded[:n].copy()
    for i in range(1, known):
        key <<= bits
        key |= padded[i : n + i]
    order = np.flatnonzero(symbols)
    key = key[order]
    by_key = np.argsort(key, kind="stable")
    order, key = order[by_key], key[by_key]
    rank = np.zeros(n + 1, np.int64)
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.arange(len(order))
    first = np.maximum.accumulate(np.where(new, at, 0))
    rank[order] = first + 1
    open_ = at[~new | ~np.append(new[1:], True)]
    while known < depth and len(open_):
        start = order[open_]
        following = rank[np.minimum(start + known, n)]
        key = rank[start] * (n + 1) + following
        by_key = np.argsort(key, kind="stable")
        key, start, following = key[by_key], start[by_key], following[by_key]
        order[open_] = start
        new = np.ones(len(open_), bool)
        new[1:] = key[1:] != key[:-1]
        rank[start] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
        open_ = open_[(~new | ~np.append(new[1:], True)) & (following > 0)]
        known *= 2
    return order


def _bisect(symbols, order, low, high, depth, wanted, after: bool) -> np.ndarray:
    """For each range of the suffix array, where symbol ``wanted`` starts or, with ``after``, ends."""
    last = len(symbols) - 1
    while (open_ := low < high).any():
        middle = np.minimum((low + high) >> 1, len(order) - 1)
        here = symbols[np.minimum(order[middle] + depth, last)]
        right = open_ & ((here <= wanted) if after else (here < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``low`` to ``high``, and the range that each comes from."""
    size = high - low
    source = np.repeat(np.arange(len(low)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[source], source


def search(symbols: np.ndarray, order: np.ndarray, items: Items):
    """Look up all suffixes of the items in a suffix array.

    Returns, for each start of a match in ``symbols``, the length of the longest
    match and the item symbol where it starts, and the pairs of a place in
    ``symbols`` and an item suffix that share a whole window. Equal windows are
    paired once, with the first of their suffixes; ``same`` names the others.
    """
    reach = np.zeros(len(symbols), np.int64)
    source = np.zeros(len(symbols), np.int64)
    query = np.arange(len(items.starts))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
    places, first, same = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    depth = 0
    while len(query):
        wanted = items.symbols[items.starts[query] + depth]
        low, high = (_bisect(symbols, order, low, high, depth, wanted, after) for after in (False, True))
        alive = (low < high) & (wanted > 0)
        query, low, high = query[alive], low[alive], high[alive]
        depth += 1
        full = items.least[query] <= depth
        if not full.any():
            continue
        _, one, group = np.unique(low[full], return_index=True, return_inverse=True)
        at, owner = _spread(low[full][one], high[full][one])
        reach[order[at]] = depth
        source[order[at]] = items.starts[query[full][one]][owner]
        whole = items.least[query[full]] == depth
        if whole.any():
            same.append(np.stack([query[full][one][group[whole]], query[full][whole]], 1))
            wanted_ranges = np.unique(group[whole])
            at, owner = _spread(low[full][one][wanted_ranges], high[full][one][wanted_ranges])
            places.append(order[at])
            first.append(query[full][one][wanted_ranges][owner])
    return reach, source, np.concatenate(places), np.concatenate(first), np.concatenate(same)


def find_in_texts(texts: pa.Array, items: Items, depth: int) -> tuple[np.ndarray, list[list[str]], list[list[dict]]]:
    """For each text: its number of words, the items with a window in it, and its longest matches."""
    found = words(texts, PUNCTUATION)
    known = np.searchsorted(items.vocabulary, found.hashes)
    real = known < len(items.vocabulary)
    real[real] = items.vocabulary[known[real]] == found.hashes[real]
    symbol = np.where(real, known + 1, 0)
    owner = np.repeat(np.arange(len(texts)), found.counts)
    # A 0 after each text, so that no match goes on into the next one.
    symbols = np.zeros(len(symbol) + len(texts) + 1, np.int64)
    symbols[np.arange(len(symbol)) + owner] = symbol
    limits = found.limits + np.arange(len(texts) + 1)
    order = suffix_array(symbols, len(items.vocabulary), depth)
    reach, source, places, first, same = search(symbols, order, items)

    names: list[list[str]] = [[] for _ in range(len(texts))]
    pairs = np.unique(np.stack([np.searchsorted(limits, places, side="right") - 1, first], 1), axis=0)
    same = np.unique(same, axis=0)
    at, pair = _spread(np.searchsorted(same[:, 0], pairs[:, 1]), np.searchsorted(same[:, 0], pairs[:, 1], side="right"))
    held = np.stack([pairs[pair, 0], items.owner[items.starts[same[at, 1]]]], 1)
    for text, item in np.unique(held, axis=0):
        if items.names[item] is not None:
            names[text].append(items.names[item])

    matches: list[list[dict]] = [[] for _ in range(len(texts))]
    start = np.flatnonzero(reach)
    end = start + reach[start]
    # A match that lies within an earlier one says nothing new.
    start = start[end > np.concatenate([[0], np.maximum.accumulate(end)[:-1]])] if len(start) else start
    for place, text in zip(start, np.searchsorted(limits, start, side="right") - 1, strict=True):
        matches[text].append(
            {
                "first_word": place - limits[text] + 1,
                "words": reach[place],
                "item_id": items.names[items.owner[source[place]]],
                "item_word": items.place[source[place]],
            }
        )
    return found.counts, [sorted(set(found_names)) for found_names in names], matches


def words_covered(matches: list[dict]) -> int:
    """Words that lie in at least one of the matches."""
    covered = end = 0
    for match in sorted(matches, key=lambda m: m["first_word"]):
        last = match["first_word"] + match["words"]
        covered += max(0, last - max(end, match["first_word"]))
        end = max(end, last)
    return int(covered)


def _search_block(block, earlier: bool, keep_text: bool):
    """Add the matches with a block of items to those with earlier blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string())}
        match = {"first_word": pa.int64(), "words": pa.int64(), "item_id": pa.string(), "item_word": pa.int64()}
        types["matches"] = pa.list_(pa.struct(match))
        items: Items = block.value
        depth = int(np.diff(np.flatnonzero(items.symbols == 0), prepend=-1).max())
        for batch in slices(batches, size=MOST_BYTES):
            counts, names, matches = find_in_texts(batch.column("text"), items, depth)
            if earlier:
                names = [sorted({*a, *b}) for a, b in zip(names, batch.column("items").to_pylist(), strict=True)]
                matches = [
                    sorted(a + b, key=lambda m: (m["first_word"], -m["words"]))
                    for a, b in zip(matches, batch.column("matches").to_pylist(), strict=True)
                ]
            hit = [words_covered(own) for own in matches]
            values = dict(zip(types, (counts, hit, names, matches), strict=True))
            kept = {"row": batch.column("row")} | ({"text": batch.column("text")} if keep_text else {})
            yield pa.RecordBatch.from_pydict(kept | {k: pa.array(v, types[k]) for k, v in values.items()})

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """Items with words, in runs of about ``BLOCK_WORDS`` words."""
    rows, size = [], 0
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    stated = items.select(F.col("item_id").cast("string"), "text", n_words.alias("n")).where("n > 0")
    for name, text, n in stated.toLocalIterator():
        if rows and size + n > BLOCK_WORDS:
            yield rows
            rows, size = [], 0
        rows.append((name, text))
        size += n
    yield rows or [(None, "")]


def _search(docs: DataFrame, row: Column, items: DataFrame, window: int) -> DataFrame:
    """Add what ``FOUND`` lists to ``row``, a struct of columns. Text is stored only between blocks."""
    spark = docs.sparkSession
    found = docs.select(row.alias("row"), F.col("text").cast("string").alias("text"))
    kept = found.schema
    earlier = False
    blocks = _blocks(items)
    block = next(blocks)
    while block:
        following = next(blocks, None)
        sent = spark.sparkContext.broadcast(pack_items(block, window))
        more = following is not None
        schema = StructType((kept if more else kept[:1]).fields + StructType.fromDDL(FOUND).fields)
        found = found.mapInArrow(_search_block(sent, earlier, more), schema)
        if more:
            found = store(found, run_dir(spark, "benchmark-search"))
        block, earlier = following, True
    return found


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items, matches``: benchmark passages in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Words are runs of ASCII letters, digits and characters beyond
    ASCII; the case of A-Z does not matter. ``window`` consecutive words of an item, or all
    words of a shorter item, are a leak. ``n_hit`` counts the document's words that lie in
    one, ``items`` holds the ids (as text, sorted) of the items with a leak, and ``matches``
    the longest matches, none within another: where they start in the document and in the
    item, from 1, and their length.

    One row per row of ``docs``, repeated ids included. Null and blank texts have no words.
    Items without words match nothing; an item without an id counts for ``n_hit`` and
    ``matches`` only, and rows with the same id are one item.
    """
    found = _search(docs, F.struct("doc_id"), items, window)
    return found.select("row.doc_id", "n_words", "n_hit", "items", "matches")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns unchanged."""
    found = _search(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]), items, window)
    return found.where("n_hit = 0").select("row.*")
