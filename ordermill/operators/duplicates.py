"""Detect likely duplicate orders: the same purchase recorded under different order IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    xxhash64,
)

from ordermill.operators.joins import Lookup, lookup_join
from ordermill.operators.versions import find_duplicate_values
from ordermill.sources.scratch import materialize

_PURCHASE_KEYS = ("customer_id", "product_id", "order_date", "quantity", "unit_price")


def find_duplicate_clusters(orders: DataFrame) -> DataFrame:
    """Cluster order IDs that match on the purchase keys, directly or transitively.

    Each ID is linked only to the minimum ID of its purchase, so the edge count never exceeds the row count.
    """
    dated_orders = orders.filter(col("order_date").isNotNull()).select(
        "order_id", *_PURCHASE_KEYS
    )
    # Most purchases are unique. Counting hashes filters them out without sorting or shuffling full rows.
    hashed = dated_orders.withColumn("purchase_hash", xxhash64(*_PURCHASE_KEYS))
    candidates = lookup_join(
        hashed,
        find_duplicate_values(hashed, "purchase_hash"),
        ["purchase_hash"],
        "left_semi",
    )
    deduplicated = materialize(
        candidates.select("order_id", *_PURCHASE_KEYS).distinct()
    )
    purchases = deduplicated.groupBy(*_PURCHASE_KEYS).agg(
        F.min("order_id").alias("low"), F.max("order_id").alias("greatest")
    )
    duplicate_purchases = purchases.filter(col("low") != col("greatest")).drop(
        "greatest"
    )
    edges = lookup_join(deduplicated, duplicate_purchases, _PURCHASE_KEYS).select(
        "order_id", "low"
    )
    members = connected_components(edges).toDF("order_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["cluster_id"])


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``root``, ignoring self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. A path of n edges takes about
    log n iterations, the edge count never grows, and no node's adjacency list is collected in one place.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_node = col("least")
    edges = materialize(_canonicalize_edges(edge_list.toDF("node", "neighbour")))
    while True:
        symmetric_edges = edges.union(edges.select(neighbour, node))
        neighbourhoods = symmetric_edges.groupBy(node).agg(
            F.min(least(node, neighbour)).alias("least"), count("*").alias("degree")
        )
        # Convergence check: in a star, every non-root node has the root as its only neighbour.
        nodes = Lookup(
            neighbourhoods,
            ["node"],
            unsettled=count_if((min_node < node) & (col("degree") > 1)),
        )
        if not nodes.measures["unsettled"]:
            return nodes.table.select(node, min_node.alias("root"))
        large_star = nodes.join_onto(symmetric_edges.filter(neighbour > node)).select(
            neighbour, min_node
        )
        edges = materialize(_small_star(large_star.toDF("node", "neighbour")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    new_edges = lookup_join(edges, min_neighbours, ["node"]).select(
        explode(array("node", "neighbour")), "least"
    )
    return _canonicalize_edges(new_edges.toDF("node", "neighbour"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    without_self_loops = edges.filter(col("node") != col("neighbour"))
    oriented = without_self_loops.select(
        greatest("node", "neighbour"), least("node", "neighbour")
    )
    return oriented.toDF("node", "neighbour").distinct()
