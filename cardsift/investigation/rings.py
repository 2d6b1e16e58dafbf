"""Detect rings of accounts linked by shared devices, phone numbers or email addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.graph import connected_components, shortest_hops_from
from cardsift.operators.joins import lookup, semi_join
from cardsift.operators.versions import latest_per_key
from cardsift.policy import NO_DEVICE
from cardsift.session import materialize


def build_account_links(transactions: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Pair every known customer (``node``) with each device, phone and email key (``link``, null if missing)."""

    def build_link_key(link_type: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f"{link_type}:"), value))

    device_link = build_link_key("device", F.nullif("device_id", F.lit(NO_DEVICE)))
    contact_links = F.array(
        build_link_key("phone", F.col("phone")),
        build_link_key("email", F.lower("email")),
    )
    device_edges = latest_per_key(transactions, "transaction_id").select(
        "customer_id", device_link
    )
    contact_edges = latest_per_key(cardholders, "customer_id").select(
        "customer_id", F.explode(contact_links)
    )
    return materialize(
        device_edges.union(contact_edges)
        .toDF("node", "link")
        .where(F.col("node").isNotNull())
        .distinct()
    )


def find_rings(links: DataFrame) -> DataFrame:
    """Return each linked customer with their ring's ID (its lowest customer ID) and size."""
    members = connected_components(links.dropna())
    ring_stats = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return lookup(members, ring_stats, "component").select(
        F.col("node").alias("customer_id"), "ring_id", "ring_size"
    )


def compute_fraud_exposure(links: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """For each customer, find the nearest customer with a confirmed fraud case and the distance in hops."""
    fraud_nodes = latest_per_key(fraud_cases, "case_id").select(
        F.col("customer_id").alias("node")
    )
    return shortest_hops_from(semi_join(links, fraud_nodes), links.dropna()).toDF(
        "customer_id", "hops", "source_customer_id"
    )
