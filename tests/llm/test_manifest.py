"""Merkle manifests against trees built one node at a time."""

import random
from hashlib import sha256

import pytest

from tallyframe.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, found string, block int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of some nodes, and each node's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, at):
            path.append((runs[i // 16][: i % 16], runs[i // 16][i % 16 + 1 :]))
        nodes, at = [digest("".join(run)) for run in runs], [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf(r[:5]))) for s in sources}
    trees = [tree([leaf(r[:5]) for r in own[s]]) for s in sources]
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for s, (subroot, paths), upper in zip(sources, trees, above):
        for r, path in zip(own[s], paths):
            node = leaf(r[:4] + (r[5],))
            for left, right in path + upper:
                node = digest("".join([*left, node, *right]))
            proof = digest("".join("".join(left + right) for left, right in path + upper))
            out.append((r[0], leaf(r[:5]), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [0, 3])
def test_manifest_equals_trees_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rand = random.Random(levels)
    sizes = {"hot": 300, "b": 17, "é": 16, "": 1, None: 2, "z": 40} | {f"s{i}": 1 for i in range(20)}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rand.choice([None, "", "Ärger\n", "Same text"])
            rows.append((len(rows) * 7 % 1009, source, rand.choice(["en", None]), rand.choice([None, 4]), text, text, 1))
    rows = [r[:5] + ("changed", 1) if i % 9 == 0 else r for i, r in enumerate(rows)]
    rows += [rows[1], (None, "b", None, None, None, None, None)]
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA), "found").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_small_tables(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    one = (1, None, None, None, "x", "x", 0)
    assert [tuple(r) for r in manifest.manifest(spark.createDataFrame([one], SCHEMA)).collect()] == expected([one])
