import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import lines_df

from tallyframe.operators import graph
from tallyframe.sources.edges import edges_with_follower, parse_edge_lines, read_edges

# A small follower graph: a repeated edge, a self-loop, users who only follow,
# and a tie at each extreme.
GRAPH = ["9 1", "9 2", "9 3", "10 1", "10 1", "10 10", "2 9", "11 9", "5 1", "5 2"]


def test_degrees_and_summary(spark):
    edges = read_edges(lines_df(spark, GRAPH))
    counts = {r.user_id: r.followers for r in graph.follower_counts(edges).collect()}
    assert counts == {"10": 3, "11": 1, "2": 1, "5": 2, "9": 3}
    s = graph.graph_summary(graph.follower_counts(edges)).first()
    assert tuple(s) == (10, 5, 3, "10", 1, "11")


def test_empty_graph(spark):
    edges = read_edges(spark.createDataFrame([], "line_id bigint, file_name string, line_no int, line string"))
    s = graph.graph_summary(graph.follower_counts(edges)).first()
    assert tuple(s) == (0, 0, None, None, None, None)
    report = [r.line for r in graph.follower_report(graph.graph_summary(graph.follower_counts(edges))).orderBy("line_no").collect()]
    assert report[2] == "nb max de followers par utilisateur : 0 ; par exemple utilisateur : "
    assert report[3] == "nb min de followers par utilisateur : inf ; par exemple utilisateur : "


def test_report_lines(spark):
    edges = read_edges(lines_df(spark, GRAPH))
    report = graph.follower_report(graph.graph_summary(graph.follower_counts(edges)))
    assert [r.line for r in report.orderBy("line_no").collect()] == [
        "nb total de relations friend/follower : 10",
        "nb utilisateurs qui ont au moins un follower : 5",
        "nb max de followers par utilisateur : 3 ; par exemple utilisateur : 10",
        "nb min de followers par utilisateur : 1 ; par exemple utilisateur : 11",
    ]


def test_field_rules(spark):
    # Deliberately malformed edge lines, made up for the test.
    df = lines_df(spark, ["a\t b ", "a b c", "a", "   ", "0123 123\r"])
    got = [(r.friend, r.follower, r.problem) for r in parse_edge_lines(df).orderBy("line_id").collect()]
    assert got == [
        ("a", "b", None),
        ("a", "b", "extra_fields"),
        ("a", None, "one_field"),
        (None, None, "blank"),
        ("0123", "123", None),
    ]
    with pytest.raises(Exception):
        parse_edge_lines(lines_df(spark, ["a b c"]), strict=True).count()


def test_user_degrees_and_following(spark):
    edges = read_edges(lines_df(spark, GRAPH + ["7"]))
    deg = {r.user_id: (r.followers, r.following) for r in graph.user_degrees(edges).collect()}
    fin = Counter(line.split()[0] for line in GRAPH + ["7"])
    fout = Counter(line.split()[1] for line in GRAPH)
    assert deg == {u: (fin.get(u, 0), fout.get(u, 0)) for u in set(fin) | set(fout)}


def test_mutual_and_repeated(spark):
    edges = edges_with_follower(lines_df(spark, GRAPH))
    assert sorted(tuple(r) for r in graph.mutual_follows(edges).collect()) == [("2", "9")]
    assert [tuple(r) for r in graph.repeated_edges(edges).collect()] == [("10", "1", 2)]


def _edge_lines(n_users=40, n_edges=300, seed=1):
    rng = np.random.default_rng(seed)
    users = [str(u) for u in range(n_users)] + ["010"]
    hot = rng.random(n_edges) < 0.3
    friends = np.where(hot, "0", rng.choice(users, n_edges))
    followers = rng.choice(users, n_edges)
    return [f"{a} {b}" for a, b in zip(friends, followers)]


def test_walk_counts_against_brute_force(spark):
    lines = _edge_lines()
    edges = [(l.split()[1], l.split()[0]) for l in lines]  # (src follower, dst friend)
    walks = {}
    prev = Counter(dst for _, dst in edges)
    walks.update({(u, 1): c for u, c in prev.items()})
    for h in (2, 3):
        cur = defaultdict(int)
        for src, dst in edges:
            if prev.get(src):
                cur[dst] += prev[src]
        walks.update({(u, h): c for u, c in cur.items() if c})
        prev = cur
    got = {(r.user_id, r.hops): r.walks for r in graph.walk_counts(edges_with_follower(lines_df(spark, lines))).collect()}
    assert got == walks


def test_pagerank_against_dense_solution(spark):
    lines = _edge_lines(n_users=25, n_edges=120, seed=7)
    edges = [(l.split()[1], l.split()[0]) for l in lines]
    nodes = sorted({u for e in edges for u in e})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    P = np.zeros((n, n))
    out = Counter(s for s, _ in edges)
    for s, d in edges:
        P[idx[d], idx[s]] += 1 / out[s]
    dangling = np.array([out.get(u, 0) == 0 for u in nodes], dtype=float)
    # r = 0.15/n + 0.85 (P r + (dangling . r)/n), with sum(r) = 1
    A = np.eye(n) - 0.85 * (P + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(A, np.full(n, 0.15 / n))
    got = {r.user_id: r.rank for r in graph.pagerank(edges_with_follower(lines_df(spark, lines))).collect()}
    assert set(got) == set(nodes)
    for u in nodes:
        assert abs(got[u] - exact[idx[u]]) <= 1e-3 * exact[idx[u]]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_histogram_and_top(spark):
    edges = read_edges(lines_df(spark, GRAPH))
    counts = graph.follower_counts(edges)
    assert sorted(tuple(r) for r in graph.count_histogram(counts).collect()) == [(1, 2), (2, 1), (3, 2)]
    assert [tuple(r) for r in graph.top_users(counts, 2).collect()] == [(1, "10", 3), (2, "9", 3)]


def test_connected_groups_follow_chains(spark):
    lines = ["9 10", "10 2", "a b", "b b", "7", "c c", "2 9", "", "x1 a", "30 31 # note"]
    lines += [f"n{i:03d} n{i + 1:03d}" for i in range(40)]
    found = {r.user_id: (r.group_id, r.group_size) for r in graph.connected_groups(read_edges(lines_df(spark, lines))).collect()}
    want = {u: ("10", 3) for u in ("9", "10", "2")} | {u: ("a", 3) for u in ("a", "b", "x1")}
    want |= {"7": ("7", 1), "c": ("c", 1), "30": ("30", 2), "31": ("30", 2)} | {f"n{i:03d}": ("n000", 41) for i in range(41)}
    assert found == want


def test_suggestions_with_an_account_that_follows_and_is_followed_by_many(spark, monkeypatch):
    rand = random.Random(5)
    follows = {("hub", f"u{i}") for i in range(60)} | {(f"v{i}", "hub") for i in range(50)}
    follows |= {(f"{rand.choice('uv')}{rand.randrange(50)}", f"{rand.choice('uv')}{rand.randrange(50)}") for _ in range(400)}
    edges = spark.createDataFrame([*follows, ("hub", "u1"), ("hub", "hub"), ("é", None)], "friend string, follower string")
    theirs = {}
    for friend, follower in follows:
        if friend != follower:
            theirs.setdefault(follower, set()).add(friend)
    want = set()
    for user, followed in theirs.items():
        via = Counter(c for b in followed for c in theirs.get(b, ()) if c != user and c not in followed)
        best = sorted(via.items(), key=lambda x: (-x[1], x[0]))[:4]
        want |= {(user, rank, c, n) for rank, (c, n) in enumerate(best, 1)}
    monkeypatch.setattr(graph, "FOLLOWS_PER_GROUP", 100)
    monkeypatch.setattr(graph, "CANDIDATES", 70)
    found = graph.follow_suggestions(edges, 4)
    assert sorted(map(tuple, found.collect())) == sorted(want)
