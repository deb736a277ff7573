"""Identity resolution for grouping orders placed by the same guests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.graph import connected_components
from orderlog.operators.keyed import join_lookup
from orderlog.storage.scratch import ScratchSpace

# Sentinel IDs that POS terminals send for an unknown visit or customer. Never used to link orders.
PLACEHOLDER_VISIT = "00000000-0000-4000-8000-000000000000"
PLACEHOLDER_CUSTOMER = "ffffffff-0000-4000-8000-00000000c0de"


def guest_order_groups(
    orders: DataFrame, feedback: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each order with its guest group's ID, order count and revenue.

    Groups are connected components linked by shared visit IDs or feedback customer IDs. An order
    has at most one visit, so the nodes are visits and orders without a visit. Each of a customer's
    nodes is linked to that customer's minimum node, which requires only one edge per node.
    """
    visit_id = F.nullif(F.col("visit_id"), F.lit(PLACEHOLDER_VISIT))
    node_id = F.coalesce(
        F.concat(F.lit("v"), visit_id), F.concat(F.lit("o"), "order_id")
    )
    order_nodes = orders.select("order_id", "total", node_id.alias("node"))

    identified_feedback = feedback.filter(F.col("customer_id") != PLACEHOLDER_CUSTOMER)
    customer_nodes = scratch.stage(
        join_lookup(identified_feedback, order_nodes, "order_id").select(
            "customer_id", "node"
        )
    ).rows
    min_nodes = customer_nodes.groupBy("customer_id").agg(F.min("node").alias("b"))
    edges = join_lookup(customer_nodes, min_nodes, "customer_id").selectExpr(
        "node AS a", "b"
    )

    labelled = join_lookup(
        order_nodes, connected_components(edges, scratch), "node", "left"
    )
    members = scratch.stage(
        labelled.select(
            "order_id", "total", F.coalesce("component", "node").alias("component")
        )
    ).rows
    group_totals = members.groupBy("component").agg(
        F.min("order_id").alias("group_id"),
        F.count("*").alias("group_orders"),
        F.sum("total").alias("group_revenue"),
    )
    return join_lookup(members.drop("total"), group_totals, "component").drop(
        "component"
    )
