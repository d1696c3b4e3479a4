"""A Merkle manifest of a dataset: hashes that prove each document unchanged.

Documents are leaves; a tree for each source leads to its root, and a tree over
those to the root of the dataset. A tree's leaves are dealt to aligned blocks.
Each block hashes its own part of the tree. After that, groups of blocks swap their
roots round by round, and every block hashes the nodes above it itself, so that each
one ends up with all hashes its documents' proofs need, and nothing is sent back
down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.plans.common import store
from tallyframe.session import run_dir

FANOUT = 16
#: Levels that one block hashes; it holds ``FANOUT`` ** ``BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 3

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: What stands before and after a node's own hash, from the leaf upwards.
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of values, each with its length in UTF-8 bytes, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    stated = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*stated), 256)


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _levels(leaves: list[str], height: int | None) -> list[list[str]]:
    """``height`` levels of nodes above a block's leaves, or all up to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _paths(levels: list[list[str]], above: tuple) -> list[tuple]:
    """For each leaf, what its siblings are at every level, those ``above`` the block included."""
    paths = [above]
    for nodes in reversed(levels[:-1]):
        below = []
        for i in range(len(nodes)):
            first = i - i % FANOUT
            siblings = "".join(nodes[first:i]), "".join(nodes[i + 1 : first + FANOUT])
            below.append((siblings, *paths[i // FANOUT]))
        paths = below
    return paths


def _block_paths(block: dict, above: list[dict]) -> list[tuple]:
    levels = _levels([leaf["leaf"] for leaf in block["leaves"]], block["height"])
    return _paths(levels, tuple((step["left"], step["right"]) for step in above))


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = zip(batch.column("leaves").to_pylist(), batch.column("height").to_pylist(), strict=True)
        roots = [_levels([leaf["leaf"] for leaf in leaves], height)[-1][0] for leaves, height in blocks]
        kept = {name: batch.column(name) for name in ("tree", "block", "blocks")}
        yield pa.RecordBatch.from_pydict(kept | {"node": pa.array(roots, pa.string())})


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each leaf: its path as a hash, and the root that the leaf found now leads to."""
    for batch in batches:
        key = batch.schema.field("leaves").type.value_type.field("key").type
        for block in batch.to_pylist():
            leaves = block["leaves"]
            proofs, roots = [], []
            for leaf, path in zip(leaves, _block_paths(block, block["path"] + block["tree_path"]), strict=True):
                proofs.append(_digest("".join([left + right for left, right in path])))
                node = leaf["found"]
                for left, right in path:
                    node = _digest(left + node + right)
                roots.append(node)
            columns = {
                "key": pa.array([leaf["key"] for leaf in leaves], key),
                "leaf": [leaf["leaf"] for leaf in leaves],
                "subroot": [block["node"]] * len(leaves),
                "root": [block["root"]] * len(leaves),
                "proof_sha256": proofs,
                "folded_root": roots,
            }
            yield pa.RecordBatch.from_pydict(columns)


def _tree_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each leaf with its whole path and the root."""
    step = pa.struct({"left": pa.string(), "right": pa.string()})
    for batch in batches:
        for block in batch.to_pylist():
            paths = [[{"left": a, "right": b} for a, b in path] for path in _block_paths(block, block["path"])]
            columns = {"tree": [leaf["key"] for leaf in block["leaves"]], "tree_path": pa.array(paths, pa.list_(step))}
            yield pa.RecordBatch.from_pydict(columns | {"root": [block["node"]] * len(paths)})


def _blocks(leaves: DataFrame, work: str) -> DataFrame:
    """Deal ``tree, key, leaf, found`` to blocks of consecutive leaves by ``key``, a row each.

    Rows are sorted by ranges of tree and key, and the rows of a tree in each
    range are counted; a row's place follows from the counts before it.
    """
    in_order = leaves.orderBy("tree", "key", "leaf", "found").withColumn("row", F.monotonically_increasing_id())
    in_order = store(in_order, f"{work}/sorted").withColumn("range", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        in_order.groupBy("tree", "range")
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
        .withColumn("blocks", F.ceil(F.sum("n").over(tree) / FANOUT**BLOCK_LEVELS))
        .select("tree", "range", "shift", "blocks")
    )
    place = F.col("row") + F.col("shift")
    dealt = (
        in_order.join(ranges, ["tree", "range"])
        .withColumn("place", place)
        .groupBy("tree", "blocks", F.expr(f"place div {FANOUT**BLOCK_LEVELS}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "key", "leaf", "found"))).alias("leaves"))
        .withColumn("height", F.when(F.col("blocks") > 1, BLOCK_LEVELS))
    )
    return store(dealt, f"{work}/blocks")


def _swap(state: DataFrame, stride: int) -> DataFrame:
    """One round between blocks that are ``stride`` times 1 to ``FANOUT`` - 1 apart in one group."""
    swaps = F.col("blocks") > stride
    digit = F.expr(f"block div {stride} % {FANOUT}")
    group = F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda d: F.col("block") + (d - digit) * stride)
    partners = F.when(swaps, F.filter(group, lambda to: to < F.col("room"))).otherwise(F.array("block"))
    sent = state.withColumn("to", F.explode(partners)).select(
        "tree",
        "blocks",
        "room",
        F.struct(digit.alias("digit"), "node").alias("part"),
        F.when(F.col("to") == F.col("block"), F.col("path")).alias("path"),
        F.col("to").alias("block"),
    )
    heard = sent.groupBy("tree", "blocks", "room", "block").agg(
        F.sort_array(F.collect_list("part")).alias("run"), F.first("path", ignorenulls=True).alias("path")
    )
    left = F.filter("run", lambda part: part["digit"] < digit)["node"]
    right = F.filter("run", lambda part: part["digit"] > digit)["node"]
    step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    parent = F.sha2(F.array_join("run.node", ""), 256)
    return heard.select(
        "tree",
        "blocks",
        "room",
        "block",
        F.when(swaps, parent).otherwise(F.col("run")[0]["node"]).alias("node"),
        F.when(swaps, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"),
    )


def _exchange(roots: DataFrame) -> DataFrame:
    """Add ``path`` to each block's root: the siblings of all nodes above it; ``node`` becomes the tree's root.

    In round r, the blocks whose numbers differ in digit r only, to the base
    ``FANOUT``, send each other the node that each has reached, and each hashes their
    parent. Where a tree's last groups are not full, nodes also go to the numbers
    that are missing there, up to the next full group of the highest level. So
    every block finds a partner in each other group that exists.
    """
    most = roots.agg(F.max("blocks")).first()[0] or 1
    strides = [1]
    while strides[-1] * FANOUT < most:
        strides.append(strides[-1] * FANOUT)
    group = F.greatest(F.lit(1), *[F.when(F.col("blocks") > n, F.lit(n)) for n in strides])
    state = roots.withColumn("room", F.ceil(F.col("blocks") / group) * group).withColumn("path", F.array().cast(PATH))
    for stride in strides:
        state = _swap(state, stride)
    return state.where("path is not null").drop("room", "blocks")


def _tree(leaves: DataFrame, work: str) -> DataFrame:
    """Blocks of ``tree, key, leaf, found`` with the root of their tree and the path from the block to it."""
    blocks = _blocks(leaves, work)
    roots = blocks.mapInArrow(_block_roots, "tree string, block bigint, blocks bigint, node string")
    tops = store(_exchange(store(roots, f"{work}/roots")), f"{work}/tops")
    return blocks.join(tops, ["tree", "block"])


def manifest(docs: DataFrame, found: str = "text") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` of each document.

    ``docs`` needs ``doc_id, source, lang, n_chars`` and ``text`` as they were recorded; other
    columns are ignored. ``found`` names the column with the text as it is now. ``leaf``
    is the hash of the recorded values. ``subroot`` is the root over the documents of the
    source in the order of ``doc_id``; ``root`` is that over all sources in byte order, the
    null source first. ``proof_sha256`` is the hash of the siblings that lead from the
    document to ``root``. ``folded_root`` follows from these siblings and the text found;
    the document is ``verified`` if that gives ``root``.

    One row per row of ``docs``. Any value may be null. Rows with the same ``doc_id`` are
    leaves of their own, in the order of their hashes. An empty table has no rows.
    """
    work = run_dir(docs.sparkSession, "manifest")
    recorded = leaf_hash(*[F.col(c) for c in FIELDS])
    now = recorded if found == "text" else leaf_hash(*[F.col(c) for c in FIELDS[:-1]], F.col(found))
    # The null source comes before the empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), recorded.alias("leaf"), now.alias("found"))
    trees = _tree(store(leaves, f"{work}/leaves"), f"{work}/documents")
    subroots = trees.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("node").alias("leaf"), F.col("node").alias("found")
    )
    above = _tree(subroots, f"{work}/sources").mapInArrow(_tree_paths, f"tree string, tree_path {PATH}, root string")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return (
        trees.join(store(above, f"{work}/paths"), "tree")
        .mapInArrow(_prove, f"key {kind}, {', '.join(f'{c} string' for c in texts)}")
        .select(F.col("key").alias("doc_id"), *texts, (F.col("folded_root") == F.col("root")).alias("verified"))
    )
