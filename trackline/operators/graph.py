"""Graph traversal over edge tables: connected components and shortest hop counts.

Both algorithms iterate joins until nothing changes, to any depth. Each iteration's result
is checkpointed to the shared checkpoint folder, which keeps the plan short and lets a lost
executor be recovered from the last iteration.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.session import checkpoint_root


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges`` has columns ``src`` and ``dst`` (direction ignored); ``nodes`` has ``node``
    and may add isolated nodes. Returns ``node`` and ``component``.

    Alternates two steps that re-attach nodes to smaller ones without changing the
    components: every larger neighbour of a node moves to the smallest node around it, then
    every smaller neighbour does. Depth shrinks by a factor each time, so a chain of any
    length needs a number of rounds that grows only with its logarithm. It ends when all
    components are stars around their smallest node.
    """
    checkpoint_root(edges.sparkSession)
    present = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = _distinct_links(present.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))).checkpoint()
    before = None
    while (state := _digest(links)) != before:
        before = state
        links = _smaller_to_minimum(_larger_to_minimum(links))
    member_of = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = member_of.select(F.col("component").alias("node"), "component").distinct()
    labels = member_of.unionByName(roots)
    singles = present.select(F.col("src").alias("node")).unionByName(present.select(F.col("dst").alias("node")))
    if nodes is not None:
        singles = singles.unionByName(nodes.select("node"))
    singles = singles.where(F.col("node").isNotNull()).distinct()
    return singles.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("high") != F.col("low")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal states mean nothing changed."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _minima(links: DataFrame) -> DataFrame:
    """The smallest smaller neighbour of every node that has one."""
    return links.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least"))


def _larger_to_minimum(links: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest node among it and its neighbours."""
    minima = _minima(links)
    moved = links.join(minima, links.low == minima.centre, "left")
    return _distinct_links(moved.select("high", F.coalesce("least", "low").alias("low"))).checkpoint()


def _smaller_to_minimum(links: DataFrame) -> DataFrame:
    """Attach every node's smaller neighbours, and the node itself, to the smallest of them."""
    minima = _minima(links)
    moved = links.join(minima, links.high == minima.centre).select(F.col("low").alias("high"), F.col("least").alias("low"))
    own = minima.select(F.col("centre").alias("high"), F.col("least").alias("low"))
    return _distinct_links(moved.unionByName(own)).checkpoint()


def hop_distances(edges: DataFrame, source) -> DataFrame:
    """Breadth-first hop counts from ``source`` along directed ``src -> dst`` edges.

    Returns ``node`` and ``hops`` for every node reachable from ``source``, the source
    itself with 0. Each round expands the frontier by one hop, drops nodes already
    reached and checkpoints the new frontier; the reached nodes are the union of the
    checkpointed frontiers, so the plan stays flat. The search ends when no new node is reached.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    directed = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    directed = directed.checkpoint()
    frontier = spark.range(1).select(F.lit(source).alias("node"), F.lit(0).alias("hops")).checkpoint()
    visited = frontier
    for hops in itertools.count(1):
        reached = frontier.join(directed, frontier.node == directed.src).select(F.col("dst").alias("node")).distinct()
        frontier = reached.join(visited.select("node"), "node", "left_anti").select("node", F.lit(hops).alias("hops"))
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
