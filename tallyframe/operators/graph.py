"""Follower-graph operators over edges ``friend, follower``.

The first field of an edge line is the followed user (``friend``). IDs are
text and compared exactly. A few accounts hold a large share of all edges, so
every count is a ``groupBy`` with map-side partial aggregation: the hot
accounts are combined inside each task before the shuffle, and no group is
ever collected into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.operators.lookup import HotLookup
from tallyframe.operators.ordering import with_positions
from tallyframe.plans.common import store
from tallyframe.session import checkpoint_root, run_dir

SUMMARY_COLUMNS = (
    "total_relationships",
    "total_users",
    "max_followers",
    "max_user",
    "min_followers",
    "min_user",
)

SUGGESTED = ["user", "rank", "suggested", "via"]
#: Follows of the users whose suggestions are found together, on average.
FOLLOWS_PER_GROUP = 1 << 18
#: Candidates that a task counts at once.
CANDIDATES = 1 << 22
#: Bits for a user's number beside the user's place in a group.
USER_BITS = 40
#: Core numbers are followed by their changes once fewer than one user in so many changes.
FEW_CHANGES = 20
#: With fewer users than this, a round over all links is quicker than following changes.
SMALL_GRAPH = 100_000


def follower_counts(edges: DataFrame) -> DataFrame:
    """``user_id, followers``: edges naming each user first (repeats count)."""
    return edges.groupBy(F.col("friend").alias("user_id")).agg(
        F.count(F.lit(1)).alias("followers")
    )


def following_counts(edges: DataFrame) -> DataFrame:
    """``user_id, following``: edges naming each user second (out-degree)."""
    return (
        edges.where(F.col("follower").isNotNull())
        .groupBy(F.col("follower").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("following"))
    )


def connected_groups(edges: DataFrame) -> DataFrame:
    """Each user with the smallest user of their group, by code point, and the group's size.

    A user without a link to another user is a group of one.
    """
    groups = connected_components(edges, "friend", "follower").checkpoint()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    named = groups.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size"
    )
    users = user_degrees(edges).select("user_id")
    alone = users.join(named, "user_id", "left_anti")
    return named.unionByName(alone.select("user_id", F.col("user_id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size")))


def user_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, followers, following`` for every user seen in either field.

    Both directions are unioned and aggregated once, instead of joining two
    aggregates.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("friend").alias("user_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("follower").alias("user_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("i").cast("bigint").alias("followers"),
            F.sum("o").cast("bigint").alias("following"),
        )
    )


def graph_summary(counts: DataFrame, user_col: str = "user_id", count_col: str = "followers") -> DataFrame:
    """One row: total count, entries, and the most and least followed entry.

    Ties at both extremes go to the smallest user text (code-point order):
    the minimum of ``(count, user)`` and of ``(-count, user)`` structs. An
    empty input gives zero totals and NULL extremes.
    """
    n = F.col(count_col).cast("bigint")
    u = F.col(user_col).cast("string")
    agg = counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_relationships"),
        F.count(F.lit(1)).alias("total_users"),
        F.min(F.struct((-n).alias("n"), u.alias("u"))).alias("_max"),
        F.min(F.struct(n.alias("n"), u.alias("u"))).alias("_min"),
    )
    return agg.select(
        "total_relationships",
        "total_users",
        (-F.col("_max.n")).alias("max_followers"),
        F.col("_max.u").alias("max_user"),
        F.col("_min.n").alias("min_followers"),
        F.col("_min.u").alias("min_user"),
    )


def follower_report(summary: DataFrame) -> DataFrame:
    """The summary as four labelled report lines ``line_no, line``.

    An empty graph prints the starting values of a running extreme: 0 for the
    maximum, ``inf`` for the minimum and empty user names.
    """
    def num(c: str, empty: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(empty))

    def name(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(""))

    lines = [
        F.concat(F.lit("nb total de relations friend/follower : "), num("total_relationships", "0")),
        F.concat(F.lit("nb utilisateurs qui ont au moins un follower : "), num("total_users", "0")),
        F.concat(
            F.lit("nb max de followers par utilisateur : "), num("max_followers", "0"),
            F.lit(" ; par exemple utilisateur : "), name("max_user"),
        ),
        F.concat(
            F.lit("nb min de followers par utilisateur : "), num("min_followers", "inf"),
            F.lit(" ; par exemple utilisateur : "), name("min_user"),
        ),
    ]
    return summary.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(i + 1).alias("line_no"), line.alias("line"))
                for i, line in enumerate(lines)
            ])
        )
    )


def top_users(counts: DataFrame, k: int = 100, count_col: str = "followers") -> DataFrame:
    """The first ``k`` users by count descending, ties by user text ascending."""
    order = (F.col(count_col).desc(), F.col("user_id").asc())
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", count_col
    )


def count_histogram(counts: DataFrame, count_col: str = "followers", out_col: str = "users") -> DataFrame:
    """For each count n: how many users have exactly n."""
    return counts.groupBy(count_col).agg(F.count(F.lit(1)).alias(out_col))


def repeated_edges(edges: DataFrame) -> DataFrame:
    """``friend, follower, copies`` of directed edges found on two or more lines."""
    return (
        edges.where(F.col("follower").isNotNull())
        .groupBy("friend", "follower")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """``user_a < user_b`` pairs that follow each other.

    No self-join: every edge is keyed by its unordered pair and flagged with
    its direction; a pair is mutual when both directions occur. This is one
    aggregation, combined map-side, so a popular account is not a hot join key.
    """
    e = edges.where(F.col("follower").isNotNull() & (F.col("friend") != F.col("follower")))
    a = F.least("friend", "follower")
    b = F.greatest("friend", "follower")
    forward = (F.col("follower") == a).cast("int")
    return (
        e.select(a.alias("user_a"), b.alias("user_b"), forward.alias("d"))
        .groupBy("user_a", "user_b")
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("user_a", "user_b")
    )


def _best_candidates(k: int):
    """For users and the accounts they follow (``own``), rank the accounts that those follow (``lists``)."""

    def run(own: pa.Table, lists: pa.Table) -> pa.Table:
        own, lists = own.sort_by([("user", "ascending"), ("followed", "ascending")]), lists.sort_by("account")
        user, followed = own["user"].to_numpy(), own["followed"].to_numpy()
        known, theirs = lists["account"].to_numpy(), pc.list_flatten(lists["theirs"]).to_numpy()
        lengths = pc.list_value_length(lists["theirs"]).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        # Accounts that follow nobody have no list.
        at = np.searchsorted(known, followed)
        listed = np.isin(followed, known)
        user_at = np.flatnonzero(np.diff(user, prepend=-1))
        sizes, begins = np.zeros(len(user), np.int64), np.zeros(len(user), np.int64)
        sizes[listed], begins[listed] = lengths[at[listed]], starts[at[listed]]
        before = np.concatenate([[0], np.cumsum(sizes)])
        limits, found = np.append(user_at, len(user)), []
        first = 0
        while first < len(user_at):
            # Whole users, as many as have up to CANDIDATES candidates together.
            last = max(first + 1, int(np.searchsorted(before[limits], before[limits[first]] + CANDIDATES, "right")) - 1)
            rows = slice(limits[first], limits[last])
            who = np.repeat(np.arange(last - first), np.diff(limits[first : last + 1])) << USER_BITS
            size = sizes[rows]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            pairs, via = np.unique(np.repeat(who, size) | theirs[np.repeat(begins[rows], size) + within], return_counts=True)
            taken = np.concatenate([who | followed[rows], who | user[rows]])
            places = np.searchsorted(pairs, taken)
            inside = places < len(pairs)
            places = places[inside]
            new = np.ones(len(pairs), bool)
            new[places[pairs[places] == taken[inside]]] = False
            pairs, via = pairs[new], via[new]
            # Of a user's candidates with one way to them, only the first k can be among the best.
            single = via == 1
            counted = np.cumsum(single)
            begin = np.flatnonzero(np.diff(pairs >> USER_BITS, prepend=-1))
            earlier = np.repeat(counted[begin] - single[begin], np.diff(np.append(begin, len(pairs))))
            possible = ~single | (counted - earlier <= k)
            pairs, via = pairs[possible], via[possible]
            # Pairs are in the order of their numbers, which a stable sort keeps for ties.
            best = np.lexsort((-via, pairs >> USER_BITS))
            pairs, via = pairs[best], via[best]
            owner = pairs >> USER_BITS
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner) + 1
            top = rank <= k
            number = user[user_at[first + owner[top]]]
            found.append(pa.table([number, rank[top].astype(np.int32), pairs[top] & ((1 << USER_BITS) - 1), via[top]], SUGGESTED))
            first = last
        return pa.concat_tables(found) if found else pa.table([pa.array([], t) for t in ("int64", "int32", "int64", "int64")], SUGGESTED)

    return run


def follow_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, suggested_id, via``: up to ``k`` accounts that followed users follow.

    ``via`` counts the users that ``user_id`` follows and who follow the suggested
    account; ties go to the smaller id. Accounts followed already are left out.

    Users are numbered in the order of their ids and dealt to groups. An account's list of
    follows is sent once to each group with followers of it, and candidates are counted
    there. So an account with very many followers and follows makes no row for each pair of them.
    """
    work = run_dir(edges.sparkSession, "suggestions")
    follows = store(edges.where(F.col("follower") != F.col("friend")).select("follower", "friend").distinct(), f"{work}/follows")
    users = follows.select(F.explode(F.array("follower", "friend")).alias("id")).distinct()
    users = store(with_positions(users, [F.col("id")], "number"), f"{work}/users")

    def named(number: str, name: str) -> DataFrame:
        return users.select(F.col("number").alias(number), F.col("id").alias(name))

    numbered = follows.join(named("user", "follower"), "follower").join(named("followed", "friend"), "friend")
    numbered = store(numbered.select("user", "followed"), f"{work}/numbered")
    groups = numbered.count() // FOLLOWS_PER_GROUP + 1
    own = numbered.withColumn("part", F.pmod(F.xxhash64("user"), F.lit(groups)))
    lists = numbered.groupBy(F.col("user").alias("followed")).agg(F.collect_list("followed").alias("theirs"))
    sent = own.select("part", "followed").distinct().join(lists, "followed")
    sent = sent.select(F.col("part").alias("to_part"), F.col("followed").alias("account"), "theirs")
    schema = "user bigint, rank int, suggested bigint, via bigint"
    best = own.groupBy("part").cogroup(sent.groupBy("to_part")).applyInArrow(_best_candidates(k), schema)
    best = store(best, f"{work}/best")
    return (
        best.join(named("user", "user_id"), "user")
        .join(named("suggested", "suggested_id"), "suggested")
        .select("user_id", "rank", "suggested_id", "via")
    )


def user_clustering(edges: DataFrame) -> DataFrame:
    """``user_id, contacts, triangles, clustering``: how many of a user's contacts are contacts themselves.

    Each link is kept by its end with fewer contacts. Then no user keeps more than
    the square root of twice the number of links, however popular, and a triangle
    is found once: at the link whose two ends both keep a link to the third user.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("follower") != F.col("friend"))
        .select(F.least("friend", "follower").alias("a"), F.greatest("friend", "follower").alias("b"))
        .distinct()
        .checkpoint()
    )
    contacts = (
        links.select(F.explode(F.array("a", "b")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("contacts"))
        .checkpoint()
    )
    low, high = (
        contacts.select(F.col("user_id").alias(end), F.struct("contacts", "user_id").alias(f"{end}_size"))
        for end in ("a", "b")
    )
    ends = links.join(low, "a").join(high, "b")
    kept = ends.select(
        F.least("a_size", "b_size")["user_id"].alias("keeper"), F.greatest("a_size", "b_size")["user_id"].alias("other")
    ).checkpoint()
    lists = kept.groupBy("keeper").agg(F.collect_list("other").alias("others"))
    triangles = (
        kept.join(lists, "keeper")
        .join(lists.select(F.col("keeper").alias("other"), F.col("others").alias("theirs")), "other")
        .select("keeper", "other", F.array_intersect("others", "theirs").alias("third"))
        .where(F.size("third") > 0)
    )
    found = triangles.select(
        F.inline(
            F.concat(
                F.array(*[F.struct(F.col(c).alias("user_id"), F.size("third").alias("n")) for c in ("keeper", "other")]),
                F.transform("third", lambda user: F.struct(user.alias("user_id"), F.lit(1).alias("n"))),
            )
        )
    )
    totals = found.groupBy("user_id").agg(F.sum("n").alias("triangles"))
    pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    return contacts.join(totals, "user_id", "left").select(
        "user_id",
        "contacts",
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
        F.when(F.col("contacts") > 1, F.coalesce("triangles", F.lit(0)) / pairs).alias("clustering"),
    )


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed edges ``src`` (follower) -> ``dst`` (friend) with multiplicity ``m``."""
    return (
        edges.where(F.col("follower").isNotNull())
        .groupBy(F.col("follower").alias("src"), F.col("friend").alias("dst"))
        .agg(F.count(F.lit(1)).alias("m"))
    )


def walk_counts(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """``user_id, hops, walks``: follow walks of 1..max_hops edges ending at a user.

    walks(u, 1) counts edges into u; walks(u, h+1) = sum over edges v->u of
    walks(v, h). Each hop is a join of the weighted edge list with the
    previous hop on the walk's last user, then a sum per new last user. The
    weighted edge list is checkpointed, so the input is parsed once; the
    hops themselves are small aggregates over it.
    """
    checkpoint_root(edges.sparkSession)
    w = weighted_edges(edges).checkpoint()
    hop = w.groupBy(F.col("dst").alias("user_id")).agg(F.sum("m").cast("bigint").alias("walks"))
    hops = [hop.select("user_id", F.lit(1).alias("hops"), "walks")]
    for h in range(2, max_hops + 1):
        hop = (
            w.join(hop, w["src"] == hop["user_id"])
            .groupBy(F.col("dst").alias("user_id"))
            .agg(F.sum(F.col("m") * F.col("walks")).cast("bigint").alias("walks"))
        )
        hops.append(hop.select("user_id", F.lit(h).alias("hops"), "walks"))
    out = hops[0]
    for extra in hops[1:]:
        out = out.unionByName(extra)
    return out.select("user_id", F.col("hops").cast("int"), "walks")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_iter: int = 300,
    steps_per_table: int = 8,
    work: str | None = None,
) -> DataFrame:
    """``user_id, rank``: the stationary PageRank of the follow graph.

    Edges run from follower to friend and repeated lines add weight; the mass
    of users who follow nobody is spread evenly over all users. With P the
    transition matrix (zero columns for those users) the ranks are the
    solution x of ``x = 1/N + d P x`` scaled to sum 1: the spread mass only
    adds the same amount to every user, so it changes the scale of x and not
    its shape. Power iteration on x needs no global value per step.

    A user nobody follows always has x = 1/N, so only followed users are
    iterated; what the others pass on is a constant, added once. A step is
    one join of the followed-to-followed edges with x and one sum per user,
    with no join against the full user list. The edges hold numbers instead of
    ids and are dealt and sorted once, so a step moves only x and what users
    receive. ``steps_per_table`` steps are chained in one plan (each refers to
    the previous x once, so nothing is recomputed), then x is written as a table below ``work`` (a fresh run
    folder by default) and read back, which cuts the lineage: a lost executor
    costs at most that many steps. Iteration stops when the largest relative
    change of x over one chain is below ``tol``; the remaining error is then
    about the same size, far below 0.1%. Every other chain, x jumps ahead
    along its last change (vector extrapolation), which about halves the
    number of steps.
    """
    spark = edges.sparkSession
    work = work or run_dir(spark, "pagerank")
    w = store(weighted_edges(edges), f"{work}/edges")
    ends = F.array(
        F.struct(F.col("src").alias("user_id"), F.col("m").alias("out"), F.lit(1).alias("follows"), F.lit(False).alias("followed")),
        F.struct(F.col("dst").alias("user_id"), F.lit(0).alias("out"), F.lit(0).alias("follows"), F.lit(True).alias("followed")),
    )
    users = w.select(F.inline(ends)).groupBy("user_id").agg(
        F.sum("out").alias("out"), F.sum("follows").alias("rows"), F.max("followed").alias("followed")
    )
    users = store(users.withColumn("user", F.monotonically_increasing_id()), f"{work}/users")
    n = users.count()
    if n == 0:
        return spark.createDataFrame([], "user_id string, rank double")
    b = 1.0 / n
    senders = users.select(F.col("user_id").alias("src"), F.col("user").alias("sender"), "out", F.col("followed").alias("src_followed"))
    receivers = users.select(F.col("user_id").alias("dst"), F.col("user").alias("receiver"))
    trans = w.join(senders, "src").join(receivers, "dst").select(
        "sender", "receiver", (F.lit(damping) * F.col("m") / F.col("out")).alias("p"), "src_followed"
    )
    trans = store(trans, f"{work}/numbered")
    followed = users.where("followed").select("user")
    core = HotLookup(
        trans.where("src_followed").drop("src_followed"), "sender", "receiver", f"{work}/core",
        users.where("followed").select(F.col("user").alias("sender"), "rows"),
    )
    # What never-followed users pass on each step, plus the 1/N every user gets.
    fixed = (
        trans.where("NOT src_followed")
        .select(F.col("receiver").alias("user"), (F.col("p") * F.lit(b)).alias("c"))
        .unionByName(followed.select("user", F.lit(b).alias("c")))
        .groupBy("user")
        .agg(F.sum("c").alias("c"))
    )
    fixed = store(fixed, f"{work}/fixed")

    def step(x: DataFrame) -> DataFrame:
        moved = core.look_up(x.withColumnRenamed("user", "sender")).select(
            F.col("receiver").alias("user"), (F.col("p") * F.col("x")).alias("c")
        )
        return fixed.unionByName(moved).groupBy("user").agg(F.sum("c").alias("x"))

    x = followed.select("user", F.lit(b).alias("x"))
    done, last_delta, extrapolated = 0, None, False
    while done < max_iter:
        chain = x
        for _ in range(min(steps_per_table, max_iter - done)):
            chain = step(chain)
            done += 1
        path = f"{work}/x-{done:05d}"
        chain.join(x.select("user", F.col("x").alias("prev")), "user").write.parquet(path)
        stored = spark.read.parquet(path)
        delta = stored.agg(F.max(F.abs(F.col("x") - F.col("prev")) / F.col("x"))).first()[0]
        x = stored.drop("prev")
        if delta is None or delta < tol:
            break
        # The change shrinks by a near-constant ratio r per chain; jumping
        # r / (1 - r) times the last change ahead removes most of the error
        # left in that direction. The stopping test above only ever sees real
        # power steps, so this changes the speed, not the answer.
        if last_delta is not None and not extrapolated and delta < last_delta:
            r = min(delta / last_delta, 0.95)
            jump = F.col("x") + (F.col("x") - F.col("prev")) * F.lit(r / (1 - r))
            stored.select("user", F.greatest(jump, F.lit(b)).alias("x")).write.parquet(f"{path}-jump")
            x = spark.read.parquet(f"{path}-jump")
            extrapolated, last_delta = True, None
            continue
        extrapolated, last_delta = False, delta
    else:
        raise RuntimeError(f"ranks still change by {delta:.1g} after {max_iter} steps")
    core.release()
    ranks = users.join(x, "user", "left").select("user_id", F.coalesce("x", F.lit(b)).alias("x"))
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("user_id", (F.col("x") / F.lit(total)).alias("rank"))


def _largest_supported(heard: DataFrame) -> DataFrame:
    """``user, core_number``: for each user the largest h for which h of the values heard are h or more."""
    by_value = Window.partitionBy("user").orderBy(F.desc("core_number"))
    reached = heard.groupBy("user", "core_number").count().withColumn("n", F.sum("count").over(by_value))
    return reached.groupBy("user").agg(F.max(F.least("core_number", "n")).alias("core_number"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``user_id, core_number``: the largest k for which a user is in the k-core of the contact graph.

    Every user starts with the number of contacts, and then takes, again and again, the
    largest h for which h contacts have a value of h or more. That ends at the core
    numbers. Users with one contact have core number 1 and take no part.

    In the first rounds all users hear the values of all contacts. Soon few values still
    change; then only users who have lost support for their value ask their contacts again.
    Links hold numbers instead of ids, and each round is stored.
    """
    work = run_dir(edges.sparkSession, "core-numbers")
    pairs = edges.where(F.col("follower") != F.col("friend")).select(
        F.least("friend", "follower").alias("a"), F.greatest("friend", "follower").alias("b")
    )
    pairs = store(pairs.distinct(), f"{work}/pairs")
    contacts = pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts"))
    users = store(contacts.withColumn("user", F.monotonically_increasing_id()), f"{work}/users")
    inside = users.where("contacts > 1")
    for end in ("a", "b"):
        pairs = pairs.join(inside.select(F.col("user_id").alias(end), F.col("user").alias(f"{end}_user")), end).drop(end)
    both = [F.struct(F.col(f"{x}_user").alias("user"), F.col(f"{y}_user").alias("contact")) for x, y in ("ab", "ba")]
    sizes = inside.select(F.col("user").alias("contact"), F.col("contacts").alias("rows"))
    links = HotLookup(pairs.select(F.inline(F.array(*both))), "contact", "user", f"{work}/links", sizes)
    crowded = links.copies.select(F.col("contact").alias("user"))

    def values_of_all(state: DataFrame) -> DataFrame:
        heard = links.look_up(state.withColumnRenamed("user", "contact")).select("user", "core_number")
        # Values are sent to their user at once; those for users with very many contacts are counted on the way.
        few = _largest_supported(heard.join(crowded, "user", "left_anti").repartition(links.parts, "user"))
        return few.unionByName(_largest_supported(heard.join(crowded, "user", "left_semi")))

    def values_of_unsupported(state: DataFrame, changed: DataFrame, path: str) -> DataFrame:
        told = links.look_up(changed.withColumnRenamed("user", "contact")).groupBy("user")
        told = store(told.agg(F.min("core_number").alias("low"), F.max("before").alias("high")), f"{path}-told")
        asking = state.join(told, "user").where("low < core_number AND core_number <= high")
        asked = links.look_up(asking.select(F.col("user").alias("contact")))
        asked = store(asked.select(F.col("contact").alias("asking"), "user"), f"{path}-asked")
        return _largest_supported(asked.join(state, "user").select(F.col("asking").alias("user"), "core_number"))

    state = inside.select("user", F.col("contacts").alias("core_number"))
    total, changed, rounds = state.count(), None, 0
    while True:
        rounds += 1
        path = f"{work}/round-{rounds}"
        if changed is None:
            found = values_of_all(state)
        else:
            found = store(values_of_unsupported(state, changed, path), f"{path}-found")
        before = state.withColumnRenamed("core_number", "before")
        # A user whose contacts all have one contact hears nothing.
        now = F.coalesce("core_number", F.lit(1) if changed is None else F.col("before"))
        state = store(before.join(found, "user", "left").select("user", now.alias("core_number"), "before"), path)
        changed, state = state.where("core_number < before"), state.select("user", "core_number")
        left = changed.count()
        if not left:
            break
        if left * FEW_CHANGES > total or total < SMALL_GRAPH:
            changed = None
    links.release()
    named = users.join(state, "user", "left")
    return named.select("user_id", F.coalesce("core_number", F.lit(1)).cast("bigint").alias("core_number"))
