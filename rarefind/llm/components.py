"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.operators.joins import lookup_join
from rarefind.sources.workspace import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the representative node of its ``component``.

    Each iteration contracts every node into the highest-degree node among itself and its neighbours,
    breaking ties at random. A star collapses in one iteration; a chain shrinks by a constant factor.
    """
    bidirectional_edges = F.array(
        F.struct(F.col("one").alias("node"), F.col("other").alias("neighbour")),
        F.struct(F.col("other").alias("node"), F.col("one").alias("neighbour")),
    )
    edges = workspace.step(
        _drop_loops_and_duplicates(
            links.toDF("one", "other").select(F.inline(bidirectional_edges))
        )
    )
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(_elect_leaders(edges, len(leader_mappings), workspace))
        for _ in ("node", "neighbour"):
            relabelled = lookup_join(edges, leader_mappings[-1], ["node"], "neighbour")
            edges = relabelled.select("neighbour", "leader").toDF("node", "neighbour")
        edges = workspace.step(_drop_loops_and_duplicates(edges))

    components = leader_mappings.pop() if leader_mappings else edges
    for mapping in reversed(leader_mappings):
        resolved = lookup_join(
            mapping, components.toDF("leader", "final"), ["leader"], "node", "left"
        )
        leader = F.coalesce("final", "leader").alias("leader")
        components = workspace.step(resolved.select("node", leader))
    return components.toDF("node", "component")


def _drop_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _elect_leaders(edges: DataFrame, seed: int, workspace: Workspace) -> DataFrame:
    tie_breaker = F.xxhash64("node", F.lit(seed)).alias("lot")
    rank = F.struct(F.count("*").alias("degree"), tie_breaker, "node").alias("rank")
    ranks = workspace.step(edges.groupBy("node").agg(rank))
    neighbour_ranks = lookup_join(edges, ranks, ["node"], "neighbour").select(
        "neighbour", "rank"
    )
    leader = F.max("rank")["node"].alias("leader")
    return workspace.step(ranks.union(neighbour_ranks).groupBy("node").agg(leader))
