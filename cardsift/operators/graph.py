"""Connected components and unweighted shortest paths, implemented as iterative joins.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators.joins import lookup, semi_join
from cardsift.session import materialize, temporary_folder


def _shared_links(memberships: DataFrame, seed: int = 0) -> DataFrame:
    """Return distinct (node, link) rows for links with multiple nodes, with each link's lowest-hash node as ``leader``."""
    edges = memberships.select("node", "link").distinct()
    leader = F.min(F.struct(F.xxhash64("node", F.lit(seed)).alias("rank"), "node"))
    link_stats = edges.groupBy("link").agg(
        leader.alias("leader"), F.count("*").alias("size")
    )
    return lookup(
        edges, link_stats.where(F.col("size") > 1).drop("size"), "link", "inner"
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (node, component) for every node that shares a link, where ``component`` is a representative node.

    Each iteration merges every node into the lowest-hash leader within two hops. A high-degree link costs one row per
    node rather than one per pair. Reseeding the hash makes each iteration remove a constant fraction of the nodes on
    average, even on a path graph, so the number of iterations is logarithmic
    (Bögeholz, Brand and Todor 2020, randomised contraction).
    """
    with temporary_folder(memberships.sparkSession, "components") as temp_dir:
        remaining_edges, mappings = (
            materialize(_shared_links(memberships), temp_dir),
            [],
        )
        while not mappings or not remaining_edges.isEmpty():
            mappings.append(
                materialize(_find_two_hop_leaders(remaining_edges), temp_dir)
            )
            contracted_edges = lookup(remaining_edges, mappings[-1], "node").withColumn(
                "node", F.col("component")
            )
            remaining_edges = materialize(
                _shared_links(contracted_edges, seed=len(mappings)), temp_dir
            )
        return materialize(reduce(_compose_component_mappings, reversed(mappings)))


def _find_two_hop_leaders(edges: DataFrame) -> DataFrame:
    """Find each node's lowest-hash leader within two hops.

    The second hop lets all neighbours of a high-degree node merge in a single iteration.
    """

    def min_leader_by(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.min("leader").alias("leader"))

    propagated = edges
    for join_key in ("node", "link"):
        propagated = lookup(
            edges.drop("leader"), min_leader_by(propagated, join_key), join_key, "inner"
        )
    return min_leader_by(propagated, "node").select(
        "node", F.col("leader.node").alias("component")
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Remap an earlier iteration's nodes to the components they were merged into by later iterations."""
    joined = lookup(earlier, later.toDF("component", "final"), "component")
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def shortest_hops_from(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return (node, hops, source) for every node reachable through shared links, breaking ties by lowest source.

    Runs a multi-source breadth-first search over only the components that contain a source. Each link is traversed
    for all its nodes at once and then dropped, so high-degree links are never expanded into node pairs.
    """
    spark = sources.sparkSession
    with temporary_folder(spark, "levels") as levels_dir, ExitStack() as cleanup_stack:
        folder = cleanup_stack.enter_context(temporary_folder(spark, "hop"))
        frontier = materialize(
            sources.select("node", F.col("node").alias("source")).distinct(), folder
        )
        components = connected_components(memberships)
        reachable = semi_join(
            components,
            semi_join(components, frontier.select("node")).select("component"),
        )
        links = materialize(
            _shared_links(semi_join(memberships, reachable.select("node"))).drop(
                "leader"
            ),
            folder,
        )
        for hops in count():
            level = frontier.select("node", F.lit(hops).alias("hops"), "source")
            level.write.parquet(levels_dir, mode="append")
            if links.isEmpty():
                break
            with cleanup_stack.pop_all():
                frontier, links = _next_hop(
                    frontier,
                    links,
                    cleanup_stack.enter_context(temporary_folder(spark, "hop")),
                )
        return materialize(spark.read.schema(level.schema).parquet(levels_dir))


def _next_hop(
    frontier: DataFrame, links: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the next frontier and the untraversed links. Visited nodes have no such links, so are never revisited."""
    traversed_links = _min_source_by(lookup(links, frontier, "node", "inner"), "link")
    links_with_source = materialize(
        lookup(
            lookup(links, frontier.select("node"), "node", "left_anti"),
            traversed_links,
            "link",
        ),
        folder,
    )
    is_traversed = F.col("source").isNotNull()
    return _min_source_by(
        links_with_source.where(is_traversed), "node"
    ), links_with_source.where(~is_traversed).drop("source")


def _min_source_by(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("source").alias("source"))
