"""Graph traversal against brute force, and approximate jobs against their stated bounds."""

from __future__ import annotations

import math
import random
from collections import deque

from pyspark.sql import functions as F

from trackline.operators.graph import connected_components, hop_distances
from trackline.plans import punctuality
from trackline.plans.punctuality import latest_revision
from trackline.sources.tables import Tables


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(60))
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(30, 50)]
    e = spark.createDataFrame(edges, "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(e, n).collect()}
    assert got == brute_components(nodes, edges)


def test_hops_match_breadth_first_search(spark):
    rng = random.Random(9)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(90)]
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist, queue = {"n0": 0}, deque(["n0"])
    while queue:
        x = queue.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["hops"] for r in hop_distances(e, "n0").collect()}
    assert got == dist


def test_distinct_routes_estimate_within_five_percent(spark, sf001):
    lines = Tables(spark, sf001).punctuality
    labelled = F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull()
    exact = {
        r[0]: r[1]
        for r in lines.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count_distinct(F.when(labelled, F.struct("departure_station", "arrival_station", "service"))))
        .collect()
    }
    est = dict(punctuality.approx_distinct_routes_per_month(spark, sf001).collect())
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_quantiles_are_values_within_rank_bounds(spark, sf001):
    latest = latest_revision(Tables(spark, sf001).punctuality)
    v = F.col("mean_delay_all_arrivals_min")
    values = latest.where(v.isNotNull() & ~F.isnan(v)).groupBy("departure_station").agg(F.sort_array(F.collect_list(v)).alias("vs"))
    per_label = {r[0]: r[1] for r in values.collect()}
    for row in punctuality.approx_delay_quantiles(spark, sf001).collect():
        vs = per_label[row["departure_station"]]
        assert row["values"] == len(vs)
        slack = max(1, 0.01 * len(vs))
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, x in enumerate(vs) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_labels_bounds(spark, odd):
    lines = Tables(spark, odd).punctuality.where(F.col("departure_station").isNotNull())
    total = lines.count()
    exact = dict(lines.groupBy("departure_station").count().collect())
    out = dict(punctuality.approx_top_departure_labels(spark, odd).collect())
    assert len(out) <= 50
    assert {k for k, c in exact.items() if c >= 0.02 * total} <= set(out)
    assert all(exact[k] <= est <= exact[k] + 0.001 * total for k, est in out.items())
