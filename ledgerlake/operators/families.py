"""Families of extraction rows that describe the same business document.

Paths are linked when they share file content (document id) or when their
rows share document type, vendor and business number. Families are the
connected components of those links, followed through any number of steps.

Each key group is turned into a star (every path linked to the group's
smallest path) rather than all pairs, so a group holding a third of all
rows costs one edge per path. Components are found by min-label propagation
with pointer jumping; every round is checkpointed to cut the lineage, and
the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.reconcile import party_key
from ledgerlake.session import shuffled


def family_links(headers: DataFrame) -> DataFrame:
    """Undirected star edges (src, dst) between paths that share a key."""
    by_content = headers.select(F.col("document_id").alias("key"), "source_file_path")
    number = F.upper(F.col("business_document_number"))
    by_business = headers.where(
        F.col("document_type").isNotNull() & party_key(F.col("seller_name")).isNotNull()
        & number.isNotNull() & (F.trim(number) != "")).select(
        F.to_json(F.array(F.col("document_type"), party_key(F.col("seller_name")), number)).alias("key"),
        "source_file_path")
    keyed = (by_content.withColumn("kind", F.lit("content"))
             .unionByName(by_business.withColumn("kind", F.lit("business"))).distinct())
    hubs = keyed.groupBy("kind", "key").agg(F.min("source_file_path").alias("hub"))
    star = keyed.join(shuffled(hubs), ["kind", "key"]).where(F.col("source_file_path") != F.col("hub"))
    edges = star.select(F.col("source_file_path").alias("src"), F.col("hub").alias("dst"))
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component."""
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct()
    while True:
        from_neighbours = edges.join(shuffled(labels), edges["src"] == labels["node"]).select(
            edges["dst"].alias("node"), labels["label"])
        relaxed = labels.unionByName(from_neighbours).groupBy("node").agg(F.min("label").alias("label"))
        parent = relaxed.select(F.col("node").alias("p"), F.col("label").alias("p_label"))
        jumped = relaxed.join(shuffled(parent), relaxed["label"] == parent["p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("p_label"), F.col("label"))).alias("label"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(shuffled(labels.withColumnRenamed("label", "old")), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def document_families(headers: DataFrame) -> DataFrame:
    nodes = headers.select(F.col("source_file_path").alias("node")).distinct()
    labels = connected_components(nodes, family_links(headers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(shuffled(sizes), "label").select(
        F.col("node").alias("source_file_path"), F.col("label").alias("family_id"), "family_size")
