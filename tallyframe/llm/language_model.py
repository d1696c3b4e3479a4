"""Log-likelihood of whole documents under a recurrent language model and a word-frequency base."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.gru import GatedModel
from tallyframe.llm.textarrays import MOST_BYTES, Words, mix, slices, words
from tallyframe.plans.common import store
from tallyframe.session import run_dir

#: Frequent words with a symbol of their own, and how many share a class.
MODEL_WORDS, CLASS_WORDS = 2048, 64
#: Classes of all other words, by their last two bytes.
ENDINGS = 32
#: Most frequent words whose counts every task has; the rest are joined.
COMMON_WORDS = 300_000
#: Rounds of training on large tables; between rounds the tasks' weights are averaged.
ROUNDS = 8
#: Words that a task should at least have in a round, text streams it trains side by side, and its learning rate.
ROUND_WORDS, ROUND_STREAMS, ROUND_RATE = 250_000, 512, 1e-2
#: Pieces in which weights are averaged.
WEIGHT_PARTS = 16
#: Words scored side by side in a task.
RUN_WORDS = 4_000_000
#: Stands for the end of a document.
END = np.uint64(0xE0D0_0000_0000_0001)


def _with_ends(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and ending classes with the end of each document, and documents' lengths."""
    at = found.limits[1:]
    endings = mix(found.last.astype(np.uint64)) % np.uint64(ENDINGS)
    return np.insert(found.hashes, at, END), np.insert(endings.astype(np.int32), at, 0), found.counts + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=MOST_BYTES):
        hashes, endings, _ = _with_ends(words(batch.column("text")))
        each, first, n = np.unique(hashes, return_index=True, return_counts=True)
        columns = [pa.array(each.view(np.int64)), pa.array(endings[first]), pa.array(n.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])


@dataclass
class LanguageModel:
    """Counts of all words, and a network over frequent words and word endings."""

    counts: DataFrame  # word, ending, n: every word of the training texts
    total: int
    distinct: int
    common: np.ndarray  # hashes of the most frequent words, sorted
    common_counts: np.ndarray
    symbols: np.ndarray  # network symbol of each common word, -1: by its ending
    ending_sums: np.ndarray  # counts (and a half for each word and for unknown ones) by ending
    network: GatedModel | None = None

    def encode(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, network symbols, counts (-1: not among the common words), endings, documents' lengths."""
        hashes, endings, lengths = _with_ends(found)
        at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        known = self.common[at] == hashes
        symbols = np.where(known, self.symbols[at], -1)
        symbols = np.where(symbols < 0, MODEL_WORDS + endings, symbols).astype(np.int32)
        return hashes, symbols, np.where(known, self.common_counts[at], -1), endings, lengths


def _least_common(counts: DataFrame) -> int:
    """The count from which on at most ``COMMON_WORDS`` words are as frequent."""
    words_with = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    least, held = 2**62, 0
    for n, size in words_with.orderBy(F.desc("n")).limit(COMMON_WORDS).collect():
        held += size
        if held > COMMON_WORDS:
            break
        least = n
    return least


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count all words of ``docs`` (``doc_id, text``) and train the network on all of them.

    The network has a fixed size and is trained in tasks; see ``_train``. Words
    are told apart by 64-bit hashes.
    """
    work = run_dir(docs.sparkSession, "language-model")
    counted = docs.select("text").mapInArrow(_count, "word bigint, ending int, n bigint")
    counts = store(counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), f"{work}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end = np.array([END]).view(np.int64)[0]
    top = counts.where((F.col("n") >= _least_common(counts)) | (F.col("word") == int(end))).toPandas()
    top = top.assign(first=top["word"] == end).sort_values(["first", "n", "word"], ascending=[False, False, True])
    n, endings = top["n"].to_numpy(np.int64), top["ending"].to_numpy(np.int64)
    sums = np.full(ENDINGS, 0.5)
    for ending, part in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5)).collect():
        sums[ending] += part
    np.subtract.at(sums, endings[:MODEL_WORDS], n[:MODEL_WORDS] + 0.5)
    symbols = np.where(np.arange(len(n)) < MODEL_WORDS, np.arange(len(n)), -1)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    if not len(hashes):
        hashes, n, symbols = np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64)
    order = np.argsort(hashes)
    model = LanguageModel(counts, total, distinct, hashes[order], n[order], symbols[order], sums)
    heads = np.zeros(MODEL_WORDS)
    heads[: min(len(n), MODEL_WORDS)] = n[:MODEL_WORDS]
    network = GatedModel(np.concatenate([heads, sums - 0.5]), MODEL_WORDS, CLASS_WORDS)

    model.network = _train(network, docs, model, f"{work}/symbols")
    return model


def _symbols(model: LanguageModel, rounds: int):
    """The symbols of whole documents, dealt out to the rounds in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in slices(batches, size=MOST_BYTES):
            _, symbols, _, _, lengths = model.encode(words(batch.column("text")))
            turn = (first + np.arange(len(lengths))) % rounds
            first += len(lengths)
            owner = np.repeat(turn, lengths)
            own = np.unique(turn)
            texts = [symbols[owner == r].astype(np.int16).tobytes() for r in own]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(texts)], ["round", "symbols"])

    return run


def _trained(network: GatedModel, **how):
    """Weights after training on a task's symbols, in parts, with the number of symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = np.frombuffer(b"".join(s.as_py() for b in batches for s in b.column("symbols")), np.int16)
        if len(text):
            network.train(text, **how)
            parts = [p.tobytes() for p in np.array_split(network.flat(), WEIGHT_PARTS)]
            columns = [pa.array(np.arange(WEIGHT_PARTS, dtype=np.int32)), pa.array([len(text)] * WEIGHT_PARTS), pa.array(parts)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "n", "weights"])

    return run


def _mean(group: pd.DataFrame) -> pd.DataFrame:
    rows = sum(np.frombuffer(w, np.float32) * float(n) for w, n in zip(group["weights"], group["n"], strict=True))
    mean = (rows / group["n"].sum()).astype(np.float32)
    return pd.DataFrame({"part": group["part"].iloc[:1], "n": [group["n"].sum()], "weights": [mean.tobytes()]})


def _train(network: GatedModel, docs: DataFrame, model: LanguageModel, path: str) -> GatedModel:
    """Train the network on every document of ``docs``.

    Each document belongs to one round. In a round every task trains a copy of
    the network on its documents of that round; the next round starts from the
    mean of the copies, weighted by their words. Only weights reach the driver.
    A table too small for several rounds is read by one task, more than once.
    """
    tasks = model.total // (ROUNDS * ROUND_WORDS)
    rounds = ROUNDS if tasks else 1
    encoded = docs.select("text").mapInArrow(_symbols(_portable(model), rounds), "round int, symbols binary")
    texts = store(encoded, path)
    schema = "part int, n bigint, weights binary"
    for r in range(rounds):
        how = {"begin": r / rounds, "end": (r + 1) / rounds, "passes": 1} if tasks else {}
        how |= {"width": ROUND_STREAMS, "rate": ROUND_RATE} if tasks else {}
        own = texts.where(F.col("round") == r).select("symbols")
        copies = own.coalesce(max(tasks, 1)).mapInArrow(_trained(network, **how), schema)
        means = copies.groupBy("part").applyInPandas(_mean, schema).collect()
        if means:
            network.set_flat(np.frombuffer(b"".join(bytes(m["weights"]) for m in sorted(means)), np.float32))
    return network


def _portable(model: LanguageModel) -> LanguageModel:
    """The model without its table, to send to tasks."""
    return LanguageModel(**{**vars(model), "counts": None})


def _score(model: LanguageModel):
    """Scores of documents, but for the counts of uncommon words, whose hashes are listed."""

    def finish(parts: list[tuple]) -> pa.RecordBatch:
        ids = pa.concat_arrays([p[0] for p in parts])
        hashes, symbols, counts, endings, lengths = (np.concatenate(x) for x in zip(*[p[1] for p in parts], strict=True))
        owner = np.repeat(np.arange(len(lengths)), lengths)
        score = model.network.score(symbols, lengths) / math.log(10)
        logs = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.5), 0.0)
        single = symbols < MODEL_WORDS
        score += np.bincount(owner, np.where(single, 0.0, logs - np.log10(model.ending_sums)[endings]), len(lengths))
        rare = np.flatnonzero(counts < 0)
        limits = np.searchsorted(owner[rare], np.arange(len(lengths) + 1)).astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(limits), pa.array(hashes[rare].view(np.int64)))
        known = np.bincount(owner, counts > 0, len(lengths)).astype(np.int64)
        values = [lengths, known, np.bincount(owner, logs, len(lengths)), score]
        names = ["doc_id", "n_tokens", "n_known", "logs", "score", "rare"]
        return pa.RecordBatch.from_arrays([ids, *(pa.array(v) for v in values), rare], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        parts, size = [], 0

        def numbered() -> pa.RecordBatch:
            nonlocal first
            done = finish(parts)
            rows = pa.array(np.arange(first, first + done.num_rows))
            first += done.num_rows
            return pa.RecordBatch.from_arrays([rows, *done.columns], ["row", *done.schema.names])

        for batch in slices(batches):
            parts.append((batch.column("doc_id"), model.encode(words(batch.column("text")))))
            size += len(parts[-1][1][0])
            if size >= RUN_WORDS:
                yield numbered()
                parts, size = [], 0
        if parts:
            yield numbered()

    return run


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score whole documents: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end. Both scores are log10 chances. The base takes each token's training
    count plus one half as its share, and one half for an unknown token. The
    model predicts frequent words one by one; other words it predicts by their
    ending, and shares an ending's chance among its words by the same counts.
    A null text is an empty one.
    """
    schema = (
        "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, logs double, score double, rare array<bigint>"
    )
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scored = store(plain.mapInArrow(_score(_portable(model)), schema), run_dir(docs.sparkSession, "scores"))
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("k"))
    count = F.coalesce("n", F.lit(0))
    added = (
        rare.join(model.counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.col("k") * F.log10(count + 0.5)).alias("more"), F.sum(F.when(count > 0, F.col("k"))).alias("more_known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    whole = math.log10(model.total + 0.5 * (model.distinct + 1))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
