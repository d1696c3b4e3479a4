"""Near-duplicate vectors by spherical-cap filters with structured random product codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.spanning import spanning_links
from tallyframe.operators.components import connected_components
from tallyframe.plans.common import store
from tallyframe.session import run_dir

#: Vectors that a filter holds on average, and those compared at once.
FILTER_ROWS = 256
BLOCK = 2048
#: Directions of one part of the code, at most.
PART_CODES = 4096


def plan_filters(rows: int) -> tuple[int, int, int]:
    """Parts of the code, codes of each part, and the filters that each vector passes.

    Filters grow in number with the table and stay equally full. Their caps get
    narrower, so a vector passes a few more for each tenfold of rows.
    """
    passes = math.ceil(7 * math.log10(max(rows, 1000)))
    filters = max(4 * passes, rows * passes / FILTER_ROWS)
    parts = 2
    while filters ** (1 / parts) > PART_CODES:
        parts += 1
    return parts, math.ceil(filters ** (1 / parts)), passes


class CapFilters:
    """Filters for unit vectors of one length.

    A vector passes a filter if it lies in the cap around the filter's
    direction. A direction joins one random direction from each part of the
    coordinates, so few stored codes make many filters. Each vector has caps as
    wide as it takes to pass ``passes`` filters; vectors near each other then
    share many. They are decoded part by part: a filter among the best has its
    first parts among the best choices of first parts.
    """

    def __init__(self, dims: int, parts: int, codes: int, passes: int, seed: int = 7) -> None:
        make = np.random.default_rng([seed, dims])
        width = -(-dims // parts)
        spin, _ = np.linalg.qr(make.standard_normal((width * parts, width * parts)))
        self.spin = spin[:dims]
        drawn = make.standard_normal((parts, codes, width))
        self.codes = drawn / np.linalg.norm(drawn, axis=2, keepdims=True)
        self.passes = passes

    def passed(self, vectors: np.ndarray) -> np.ndarray:
        """The filters that each vector passes, a sorted row for each."""
        parts, codes, width = self.codes.shape
        turned = (vectors @ self.spin).reshape(len(vectors), parts, width)
        total, name = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
        for part in range(parts):
            scores, code = self._best(turned[:, part] @ self.codes[part].T, np.arange(codes)[None, :])
            total = (total[:, :, None] + scores[:, None, :]).reshape(len(vectors), -1)
            name = (name[:, :, None] * codes + code[:, None, :]).reshape(len(vectors), -1)
            total, name = self._best(total, name)
        return np.sort((name % (1 << 31)).astype(np.int32), axis=1)

    def _best(self, scores: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = np.broadcast_to(names, scores.shape)
        if scores.shape[1] <= self.passes:
            return scores, names
        best = np.argpartition(-scores, self.passes - 1, axis=1)[:, : self.passes]
        return np.take_along_axis(scores, best, 1), np.take_along_axis(names, best, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of one length as rows of length 1; scaled first, so that squares neither vanish nor overflow."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _find_filters(parts: int, codes: int, passes: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made: dict[int, CapFilters] = {}
        for whole in frames:
            for at in range(0, len(whole), 512):
                frame = whole.iloc[at : at + 512]
                lengths = frame["vector"].map(len).to_numpy()
                found = [None] * len(frame)
                for dims in np.unique(lengths):
                    own = np.flatnonzero(lengths == dims)
                    if dims not in made:
                        made[dims] = CapFilters(int(dims), parts, codes, passes)
                    names = made[dims].passed(_unit(frame["vector"].to_numpy()[own]))
                    for i, row in zip(own, names, strict=True):
                        found[i] = row
                yield frame.assign(dims=lengths, filters=found)

    return run


def _compare(similarity: float):
    """Link the vectors of one filter, each pair in the first filter that holds both.

    Returns how many vectors each one is linked with, and a few links (with a
    count of 0) that join the same groups as all of them.
    """

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        here = key[0]
        vectors = _unit(group["vector"].to_numpy())
        linked = vectors @ vectors.T >= similarity
        np.fill_diagonal(linked, False)
        if key[2] != key[3]:
            linked &= group["own"].to_numpy()[:, None] != group["own"].to_numpy()[None, :]
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return pd.DataFrame({"id": [], "other": [], "n": []}, dtype=np.int64)
        linked = linked[np.ix_(some, some)]
        ids, copies = group["id"].to_numpy()[some], group["copies"].to_numpy()[some]
        earlier = [f[f < here] for f in group["filters"].to_numpy()[some]]
        owner = np.repeat(np.arange(len(some)), [len(f) for f in earlier])
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        for at in range(0, len(names), 4096):
            member = np.zeros((len(some), min(4096, len(names) - at)), np.float32)
            mask = (column >= at) & (column < at + 4096)
            member[owner[mask], column[mask] - at] = 1
            linked &= member @ member.T == 0
        left, right = spanning_links(linked)
        n = linked @ copies
        return pd.DataFrame(
            {
                "id": np.concatenate([ids[n > 0], ids[left]]),
                "other": np.concatenate([ids[n > 0], ids[right]]),
                "n": np.concatenate([n[n > 0], np.zeros(len(left), np.int64)]),
            }
        )

    return run


def near_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity`` (between 0 and 1).

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``, an array of numbers;
    other columns are ignored. Returns one row per vector: ``vec_id, n_links``
    (other vectors linked directly), ``component_id`` (the smallest id that links
    reach, its own included) and ``kept`` (whether that is its own id). Null,
    empty and zero vectors and those with null or non-finite components are
    linked with nothing, and vectors only with others of the same length.

    Equal vectors are compared once. The rest meet in spherical-cap filters and
    are verified in double precision. No wrong link is made; a pair right at a
    cosine of 0.9 shares a dozen filters on average, and closer ones more. A filter
    with many vectors is compared in blocks, a task for each pair of blocks.
    """
    spark = vectors.sparkSession
    work = run_dir(spark, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    good = rows.where(usable & F.col("vec_id").isNotNull())
    classes = good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    kind = dict(rows.dtypes)["vector"]
    found = store(
        classes.select("id", "copies", "vector").mapInPandas(
            _find_filters(*plan_filters(rows.count())), f"id bigint, copies bigint, vector {kind}, dims int, filters array<int>"
        ),
        f"{work}/filters",
    )
    dealt = found.withColumn("filter", F.explode("filters"))
    sizes = (
        dealt.groupBy("filter", "dims")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select("filter", "dims", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    )
    blocks = (
        dealt.join(sizes, ["filter", "dims"])
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
        .drop("other", "blocks")
    )
    links = store(
        blocks.groupBy("filter", "dims", "i", "j").applyInPandas(_compare(similarity), "id bigint, other bigint, n bigint"),
        f"{work}/links",
    )
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links, "id", "other")
    named = (
        classes.join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    result = good.join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable | F.col("vec_id").isNull())
    return result.union(alone.select("vec_id", F.lit(0).cast("bigint"), "vec_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )
