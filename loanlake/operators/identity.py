"""Identity resolution: customer ids that likely belong to one person.

Two ids are linked when rows of them carry the same well-formed SSN or the same
normalised name.  Links are kept as a bipartite graph of (customer, token)
edges, never as all pairs of a group, and its connected components are the
clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.cleaning import normalise_name, well_formed_ssn
from loanlake.operators.graph import connected_components
from loanlake.session import cut_lineage


def identity_edges(attributes: DataFrame) -> DataFrame:
    """(Customer_ID, token) edges for tokens carried by at least two customer ids."""
    ssn = attributes.select("Customer_ID", F.concat(F.lit("ssn:"), well_formed_ssn("SSN")).alias("token"))
    name = attributes.select("Customer_ID", F.concat(F.lit("name:"), normalise_name("Name")).alias("token"))
    edges = ssn.unionByName(name).where(F.col("token").isNotNull() & F.col("Customer_ID").isNotNull()).distinct()
    shared = edges.groupBy("token").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") >= 2)
    return edges.join(shared.select("token"), "token", "left_semi")


def cluster_labels(edges: DataFrame) -> DataFrame:
    """(Customer_ID, label) where label is the smallest customer id of its component."""
    # Customers sort before tokens, so a component's smallest node is a customer.
    customer = F.concat(F.lit("0"), F.col("Customer_ID"))
    edges = cut_lineage(edges.select("Customer_ID", "token"))
    found = connected_components(edges.select(customer.alias("a"), F.concat(F.lit("1"), F.col("token")).alias("b")))
    labels = found.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("Customer_ID"), F.expr("substring(component, 2)").alias("label"))
    return edges.select("Customer_ID").distinct().join(labels, "Customer_ID", "left").select(
        "Customer_ID", F.coalesce("label", "Customer_ID").alias("label"))


def identity_clusters(attributes: DataFrame) -> DataFrame:
    """Customer ids in clusters of two or more, with the cluster id and size."""
    labels = cluster_labels(identity_edges(attributes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").where(F.col("cluster_size") >= 2).select(
        "Customer_ID", F.col("label").alias("cluster_id"), "cluster_size"
    )
