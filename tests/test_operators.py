"""Check join, deduplication and graph operators, including their handling of hot keys."""

from __future__ import annotations

from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsift.operators import graph
from cardsift.operators.graph import connected_components, shortest_hops_from
from cardsift.operators.joins import lookup
from cardsift.operators.versions import latest_per_key
from cardsift.session import configured
from tests.support.frames import collect_column_by_key, create_df, get_query_plan

MEMBERSHIP_SCHEMA = {"node": "string", "link": "string"}


def test_skew_join_applies_between_aggregations_on_the_join_key(spark):
    facts_df = spark.range(40_000, numPartitions=8).select(
        F.greatest(F.col("id") % 300 - 200, F.lit(0)).alias("key"), "id"
    )
    profiles_df = latest_per_key(
        spark.range(600).select(
            (F.col("id") % 300).alias("key"), F.col("id").alias("load_seq")
        ),
        "key",
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_settings):
        totals_df = (
            lookup(facts_df, profiles_df, "key")
            .groupBy("key")
            .agg(F.sum(F.col("id") + F.col("load_seq")), F.count("*"))
        )
        assert sum(row[2] for row in totals_df.collect()) == 40_000
        assert "skew=true" in get_query_plan(totals_df)


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_query_plan(
        latest_per_key(
            spark.range(10).select(
                (F.col("id") % 2).alias("key"), F.col("id").alias("load_seq")
            ),
            "key",
        )
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def build_chain_memberships(nodes):
    return [
        {"node": node, "link": f"{a}-{b}"}
        for a, b in zip(nodes, nodes[1:])
        for node in (a, b)
    ]


def test_connected_components_handles_long_chains_and_high_degree_links(spark):
    chain_nodes = [f"a{n:03d}" for n in range(150)]
    star_nodes = [f"b{n}" for n in range(300)]
    hub_memberships = [{"node": node, "link": "hub"} for node in star_nodes * 2]
    memberships = (
        build_chain_memberships(chain_nodes)
        + hub_memberships
        + [{"node": "alone", "link": "own"}] * 2
    )
    components = collect_column_by_key(
        connected_components(create_df(spark, MEMBERSHIP_SCHEMA, memberships)),
        "component",
        "node",
    )
    assert components.keys() == {*chain_nodes, *star_nodes}
    assert (
        len({components[node] for node in chain_nodes})
        == len({components[node] for node in star_nodes})
        == 1
    )
    assert components[chain_nodes[0]] != components[star_nodes[0]]


def test_shortest_hops_picks_nearest_source_and_breaks_ties_by_lowest_id(spark):
    memberships_df = create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        build_chain_memberships(["z", "m1", "m2", "m3", "a", "tail"])
        + build_chain_memberships(["far", "away"]),
    )
    sources_df = create_df(
        spark,
        {"node": "string"},
        [{"node": node} for node in ("z", "a", "a", "unlinked")],
    )
    reached = {
        row.node: (row.hops, row.source)
        for row in shortest_hops_from(sources_df, memberships_df).collect()
    }
    assert reached == {
        "z": (0, "z"),
        "a": (0, "a"),
        "unlinked": (0, "unlinked"),
        "m1": (1, "z"),
        "m2": (2, "a"),
        "m3": (1, "a"),
        "tail": (1, "a"),
    }


@pytest.mark.parametrize("length", [12, pytest.param(200, marks=pytest.mark.slow)])
def test_shortest_hops_traverses_full_chain_and_prunes_links_each_iteration(
    spark, monkeypatch, length
):
    chain_nodes = [f"n{n:03d}" for n in range(length + 1)]
    link_row_counts = []
    original_next_hop = graph._next_hop

    def spy_next_hop(frontier, links, folder):
        link_row_counts.append(
            sum(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in links.inputFiles()
            )
        )
        return original_next_hop(frontier, links, folder)

    monkeypatch.setattr(graph, "_next_hop", spy_next_hop)
    memberships_df = create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        build_chain_memberships(chain_nodes)
        + build_chain_memberships([f"unreachable {n}" for n in range(50)]),
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        reached_df = shortest_hops_from(
            create_df(spark, {"node": "string"}, [{"node": chain_nodes[0]}]),
            memberships_df,
        )
    assert collect_column_by_key(reached_df, "hops", "node") == {
        node: hops for hops, node in enumerate(chain_nodes)
    }
    assert link_row_counts[0] == 2 * length and all(
        after < before for before, after in pairwise(link_row_counts)
    )
