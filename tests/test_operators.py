"""Operators checked against brute-force versions on small, odd inputs built here."""

from __future__ import annotations

import io
import random
from collections import Counter, defaultdict
from contextlib import redirect_stdout

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprep.operators.components import component_sizes, components
from lakeprep.operators.ordered import neighbour, running_max
from lakeprep.operators.range_join import BUCKET, CELL, in_cells, range_join

ranges_strategy = st.lists(
    st.tuples(st.integers(-200_000, 400_000), st.integers(0, 250_000)), min_size=0, max_size=12
)
points_strategy = st.lists(st.one_of(st.none(), st.integers(-250_000, 700_000)), min_size=0, max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ranges=ranges_strategy, points=points_strategy, inverted=st.booleans())
def test_range_join_equals_brute_force(spark, ranges, points, inverted):
    rows = [(i, lo, lo + span) for i, (lo, span) in enumerate(ranges)]
    if inverted:
        rows.append((len(rows), 500, 100))
    rdf = spark.createDataFrame(rows, "rid int, lo long, hi long")
    pdf = spark.createDataFrame(list(enumerate(points)), "pid int, v long")
    got = Counter((r.pid, r.rid) for r in range_join(pdf, rdf, "v", "lo", "hi", width=65536).collect())
    want = Counter((p, r) for p, v in enumerate(points) for r, lo, hi in rows if v is not None and lo <= v <= hi)
    assert got == want


def test_range_join_left_keeps_unmatched_points(spark):
    rdf = spark.createDataFrame([(0, 10, 20)], "rid int, lo long, hi long")
    pdf = spark.createDataFrame([(0, 15), (1, 99), (2, None)], "pid int, v long")
    got = sorted((r.pid, r.rid) for r in range_join(pdf, rdf, "v", "lo", "hi", how="left").collect())
    assert got == [(0, 0), (1, None), (2, None)]


def test_points_meet_few_ranges_however_dense_these_lie(spark):
    dense = [(i, i * 16, i * 16 + 15) for i in range(4096)]
    whole = [(4096 + i, 0, 65_535) for i in range(3)]
    rdf = spark.createDataFrame(dense + whole, "rid int, lo long, hi long")
    pdf = spark.createDataFrame([(i, i * 13) for i in range(5000)], "pid int, v long")
    points, ranges = in_cells(pdf, rdf, "v", "lo", "hi")
    assert ranges.count() <= 3 * 4099
    # Each point lies in four ranges.
    assert points.join(ranges, [BUCKET, CELL]).count() <= 5000 * 16
    assert range_join(pdf, rdf, "v", "lo", "hi").count() == 5000 * 4


def _events(hot_share: float = 0.4, n: int = 3000, seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < hot_share else rng.choice(["a", "b", "c", None])
        # Repeated order values on purpose: ties must not lose or duplicate rows.
        rows.append((key, rng.randint(0, 400), i))
    return rows


def test_neighbour_matches_sorted_pairs_with_a_hot_key(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t int, id int").repartition(6)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got_next = neighbour(df, ["k"], ["t", "id"], ["t", "id"]).collect()
        got_prev = neighbour(df, ["k"], ["t", "id"], ["id"], step=-1, prefix="prev_").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_key = defaultdict(list)
    for k, t, i in rows:
        by_key[k].append((t, i))
    want_next, want_prev = {}, {}
    for k, items in by_key.items():
        items.sort()
        for j, (t, i) in enumerate(items):
            want_next[i] = items[j + 1][1] if j + 1 < len(items) else None
            want_prev[i] = items[j - 1][1] if j > 0 else None
    assert len(got_next) == len(rows) and len(got_prev) == len(rows)
    assert {r.id: r.next_id for r in got_next} == want_next
    assert {r.id: r.prev_id for r in got_prev} == want_prev


def test_running_max_matches_prefix_maximum(spark):
    rows = _events(seed=11)
    df = spark.createDataFrame(rows, "k string, t int, id int")
    value = F.when(F.col("id") % 7 == 0, F.col("t"))
    got = {r.id: (r.incl, r.excl) for r in running_max(running_max(df, ["k"], ["t", "id"], value, "incl"), ["k"], ["t", "id"], value, "excl", exclusive=True).collect()}
    by_key = defaultdict(list)
    for k, t, i in rows:
        by_key[k].append((t, i))
    for items in by_key.values():
        items.sort()
        best = None
        for t, i in items:
            before = best
            if i % 7 == 0:
                best = t if best is None else max(best, t)
            assert got[i] == (best, before)


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # Made-up gamers and addresses: a long chain, a star on one hot address, loners and NULLs.
    links = [(f"g{i:03d}", f"ip{i}") for i in range(40)] + [(f"g{i + 1:03d}", f"ip{i}") for i in range(39)]
    links += [(f"s{i}", "hot") for i in range(30)] + [("g005", "hot")]
    links += [(f"lone{i}", f"solo{i}") for i in range(5)] + [(None, "ip1"), ("g001", None)]
    links += [(f"x{rng.randint(0, 20)}", f"r{rng.randint(0, 15)}") for _ in range(60)]
    df = spark.createDataFrame(links, "u string, a string")
    got = {r.u: (r.component, r.component_size) for r in component_sizes(components(df, "u", "a"), "u").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_addr = defaultdict(list)
    for u, a in links:
        if u is not None and a is not None:
            by_addr[a].append(u)
            find(u)
    for users in by_addr.values():
        for other in users[1:]:
            ra, rb = find(users[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for u in parent:
        groups[find(u)].add(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want
    shared = {r.u: (r.component, r.component_size) for r in component_sizes(components(df, "u", "a", shared_only=True), "u").collect()}
    assert shared == {u: v for u, v in want.items() if v[1] >= 2}


def test_range_join_without_broadcast_shuffles_on_the_bucket(spark):
    rows = [(i, i * 50_000, i * 50_000 + 120_000) for i in range(30)]
    rdf = spark.createDataFrame(rows, "rid int, lo long, hi long")
    pdf = spark.createDataFrame([(i, i * 37_001) for i in range(60)], "pid int, v long")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = range_join(pdf, rdf, "v", "lo", "hi")
        buf = io.StringIO()
        with redirect_stdout(buf):
            joined.explain()
        plan = buf.getvalue()
        got = Counter((r.pid, r.rid) for r in joined.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    want = Counter((p, r) for p in range(60) for r, lo, hi in rows if lo <= p * 37_001 <= hi)
    assert got == want
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_neighbour_with_one_order_column_and_ties(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, "k string, t int, id int")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = neighbour(df, ["k"], ["t"], ["t"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_key = defaultdict(list)
    for k, t, _ in rows:
        by_key[k].append(t)
    want = Counter()
    for k, ts in by_key.items():
        ts.sort()
        for j, t in enumerate(ts):
            want[(k, t, ts[j + 1] if j + 1 < len(ts) else None)] += 1
    assert Counter((r.k, r.t, r.next_t) for r in got) == want


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ranges=st.lists(st.tuples(st.integers(0, 60), st.integers(-5, 25)), min_size=0, max_size=14))
def test_range_issues_match_pairwise_check(spark, ranges):
    from lakeprep.plans.gamelogs import range_issues

    rows = [(i, lo, lo + span) for i, (lo, span) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "id int, start_ip_int long, end_ip_int long")
    got = {(r.id, r.issue) for r in range_issues(df).collect()}
    want = set()
    for i, lo, hi in rows:
        if lo > hi:
            want.add((i, "inverted"))
        elif any(j != i and a <= b and a <= hi and lo <= b for j, a, b in rows):
            want.add((i, "overlap"))
    assert got == want


def test_slices_agree_when_ranges_are_sampled_thinly(spark):
    """20,000 disjoint ranges with more columns than one branch needs, and samples of one row a partition."""
    from lakeprep.plans.gamelogs import range_issues

    settings_now = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    before = {k: spark.conf.get(k) for k in settings_now}
    try:
        for k, v in settings_now.items():
            spark.conf.set(k, v)
        n = 20_000
        ranges = spark.range(n).selectExpr("id * 10 AS start_ip_int", "id * 10 + 5 AS end_ip_int", "'c' AS city", "'x' AS country")
        assert range_issues(ranges).count() == 0
        followed = neighbour(ranges, ["country"], ["start_ip_int"], ["start_ip_int"])
        assert followed.where("next_start_ip_int = start_ip_int + 10").count() == n - 1
        highest = running_max(ranges, ["country"], ["start_ip_int"], F.col("end_ip_int"), "highest")
        assert highest.where("highest = end_ip_int").count() == n
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
