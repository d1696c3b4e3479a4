"""Toxic passages: maximum-scoring segments of token log-odds with extreme-value significance."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.prefix import random_key
from tallyframe.llm.textarrays import PUNCTUATION, slices, words

#: Labelled documents of each label that a model is fitted on, at most.
SAMPLE_DOCS = 10_000
#: Words that a model holds, at most.
LEXICON_WORDS = 20_000
#: Weight of the Dirichlet priors, as a share of all words seen: a strong one to
#: choose significant words, a weak one for the scores of those chosen.
CHOICE_PRIOR = 0.1
SCORE_PRIOR = 0.001
#: Standard errors by which a word's log-odds must exceed zero.
LEAST_Z = 3.0
#: Evidence beyond this level (a chance of one in a million) does not raise a text's score.
FULL_EVIDENCE = 14.0
#: What each word outside the lexicon takes off the score of a passage.
GAP = 0.1

RESULT = "score double, evidence double, passages array<struct<first:int,last:int,score:double>>"


def maximal_segments(places: Sequence[int], weights: Sequence[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of tokens, in one pass over the tokens with a weight.

    ``places`` are the positions of tokens with positive weights; each token
    between them costs ``gap``. Returns first position, last position and score.
    Each candidate remembers the total before and after it, and the nearest
    earlier candidate that began at a lower total; candidates are merged when
    joining them beats both.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for place, weight in zip(places, weights, strict=True):
        total -= gap * (place - before - 1)
        before = place
        first, low, high = place, total, total + weight
        total = high
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            first, low = found[lower][0], found[lower][2]
            del found[lower:]
            lower = len(found) - 1
        found.append((first, place, low, high, lower))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def evidence(scores: Sequence[float], n_tokens: int, scale: float) -> float:
    """Minus the log of the chance that a clean text of this length has such segments.

    The best segment of a clean text follows an extreme-value law: it exceeds s
    with a chance of at most ``n_tokens * exp(-scale * s)``. For the r best
    segments together the sum of their normalised scores follows from it. The
    most telling r counts, with the choice among them charged for.
    """
    best, total = 0.0, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        total += scale * score - math.log(n_tokens)
        if total <= r:
            break
        chance = total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2)
        best = max(best, chance)
    return best


@dataclass
class ToxicityModel:
    """Word weights, the scale of the extreme-value law, and the calibration of scores."""

    hashes: np.ndarray  # sorted
    weights: np.ndarray
    scale: float = 1.0
    slope: float = 1.0
    offset: float = -5.0

    def segments(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
        """Evidence and segments of each text."""
        if not len(self.hashes):
            yield from ((0.0, []) for _ in range(len(texts)))
            return
        found = words(texts, PUNCTUATION)
        maybe = np.zeros(1 << 16, bool)
        maybe[self.hashes >> np.uint64(48)] = True
        at = np.flatnonzero(maybe[found.hashes >> np.uint64(48)])
        entry = np.minimum(np.searchsorted(self.hashes, found.hashes[at]), len(self.hashes) - 1)
        hit = self.hashes[entry] == found.hashes[at]
        at, entry = at[hit], entry[hit]
        limits = found.limits
        cuts = np.searchsorted(at, limits)
        for i in range(len(texts)):
            low, high = cuts[i], cuts[i + 1]
            if low == high:
                yield 0.0, []
                continue
            weights = self.weights[entry[low:high]].tolist()
            parts = maximal_segments((at[low:high] - limits[i]).tolist(), weights, GAP)
            yield evidence([s for *_, s in parts], int(found.counts[i]), self.scale), parts

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Chance that a text with this evidence is toxic."""
        return 1 / (1 + np.exp(-self.slope * np.minimum(evidence, FULL_EVIDENCE) - self.offset))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Column expression: ``score`` (0 to 1), ``evidence`` and the toxic ``passages`` of a text.

    Passages hold word positions, counted from 0, and a score. Only those that
    are significant in a text of that length are listed. A null or empty text
    has no evidence.
    """

    @F.arrow_udf(RESULT)
    def run(texts: pa.Array) -> pa.Array:
        out, levels = [], []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            for level, found in model.segments(part.column("text")):
                n = max((b for _, b, _ in found), default=0) + 1
                levels.append(level)
                out.append(
                    [{"first": a, "last": b, "score": s} for a, b, s in found if model.scale * s > math.log(n) + 3]
                )
        level = np.array(levels, np.float64)
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays(
            [pa.array(model.score(level)), pa.array(level), pa.array(out, kind)], ["score", "evidence", "passages"]
        )

    return run(F.col(text))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, how many toxic and how many clean texts have it."""
    for batch in slices(batches):
        found = words(batch.column("text"), PUNCTUATION)
        owner = np.repeat(np.arange(batch.num_rows, dtype=np.int64), found.counts)
        order = np.lexsort((owner, found.hashes))
        hashes, owner = found.hashes[order], owner[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, toxic = hashes[new], batch.column("toxic").to_numpy(zero_copy_only=False)[owner[new]]
        each, starts = np.unique(hashes, return_index=True)
        if len(each):
            yes = np.add.reduceat(toxic.astype(np.int64), starts)
            n = np.diff(np.append(starts, len(hashes)))
            columns = [pa.array(each.view(np.int64)), pa.array(yes), pa.array(n - yes)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "clean"])


def _scale(chances: np.ndarray, weights: np.ndarray) -> float:
    """The scale at which a clean text's expected exp(scale * token score) is 1."""

    def excess(scale: float) -> float:
        return float((chances * np.exp(scale * weights)).sum() + (1 - chances.sum()) * math.exp(-GAP * scale) - 1)

    low, high = 0.0, 1e-3
    while excess(high) < 0 and high < 50:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(high, 1e-3)


def _calibrate(level: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve; clean rows weigh so that toxic ones have their true share."""
    x = np.stack([np.minimum(level, FULL_EVIDENCE), np.ones(len(level))], axis=1)
    sampled = toxic.mean()
    weight = np.where(toxic == 1, share / sampled, (1 - share) / (1 - sampled))
    found, ridge = np.zeros(2), np.array([0.1, 0.01])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weight * (toxic - chance)) - ridge * found
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        found = found + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def _log_odds(share: float) -> tuple[Column, Column, Column]:
    """A word's log-odds in toxic against clean texts, their standard error, and its chance in clean ones."""
    prior = F.lit(share) * (F.col("toxic") + F.col("clean"))
    all_prior = F.lit(share) * (F.col("all_toxic") + F.col("all_clean"))
    yes, no = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(yes / (F.col("all_toxic") + all_prior - yes)) - F.log(no / (F.col("all_clean") + all_prior - no))
    return odds, F.sqrt(1 / yes + 1 / no), no / (F.col("all_clean") + all_prior)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit a model on documents that ``labels`` (``doc_id, toxic``: 0 or 1) marks.

    At most ``sample_docs`` documents of each label are used, chosen at random
    by their id, so the sample's ids can be broadcast and its scores gathered.
    A word's weight is the log-odds of toxic against clean documents, with a
    Dirichlet prior in proportion to the word's frequency; only words with
    significantly raised odds stay. Without documents of both labels the model
    finds nothing.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    parts = [known.where(F.col("toxic") == i).orderBy(random_key("doc_id"), "doc_id").limit(sample_docs) for i in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    counted = sample.mapInArrow(_count_words, "word bigint, toxic bigint, clean bigint")
    counts = counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sums = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    choice, choice_error, _ = _log_odds(CHOICE_PRIOR)
    weight, _, chance = _log_odds(SCORE_PRIOR)
    lexicon = (
        counts.crossJoin(F.broadcast(sums))
        .select("word", weight.alias("weight"), (choice / choice_error).alias("z"), chance.alias("chance"))
        .where((F.col("z") > LEAST_Z) & (F.col("weight") > 1))
        .orderBy(F.desc("z"), "word")
        .limit(LEXICON_WORDS)
        .toPandas()
    )
    hashes = lexicon["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    weights = lexicon["weight"].to_numpy(np.float64)
    model = ToxicityModel(hashes[order], weights[order])
    if len(order):
        model.scale = _scale(lexicon["chance"].to_numpy(np.float64), weights)
    seen = sample.select(toxicity(model)["evidence"].alias("level"), "toxic").toPandas()
    if seen["toxic"].nunique() == 2:
        share = totals[1] / (totals[0] + totals[1])
        model.slope, model.offset = _calibrate(seen["level"].to_numpy(), seen["toxic"].to_numpy(), share)
    return model


def held_out(doc_id: str = "doc_id", fold: int = 0) -> Column:
    """Whether a row belongs to the given one of five folds by its id, and so is not learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == fold, F.lit(False))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` and the toxic ``passages`` of every document."""
    return docs.select("doc_id", toxicity(model).alias("_found")).select(
        "doc_id",
        "_found.score",
        (F.col("_found.score") >= 0.5).cast("int").alias("predicted"),
        "_found.passages",
    )
