"""Connected components over an edge table, by minimum labels and label shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component, size)`` for every node of ``edges(src, dst)``; a component is
    named by its smallest node.

    Each round offers every neighbour's label to a node and to the node that the node's
    own label names, then replaces each label by its label's label. Chains shrink by a
    factor every round, so the number of rounds grows with the logarithm of the longest
    chain. Labels are checkpointed to the session's shared checkpoint folder each round:
    the plan stays short and a lost executor recomputes at most one round.
    """
    work_dir(edges.sparkSession)
    links = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = links.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct()
    changed = True
    while changed:
        own = labels.select(F.col("node").alias("src"), F.col("label").alias("own"))
        near = labels.select(F.col("node").alias("dst"), F.col("label").alias("offer"))
        offers = links.join(own, "src").join(near, "dst").where("offer < own")
        hooked = (
            labels.select("node", "label", F.col("label").alias("before"))
            .unionByName(
                offers.select(F.inline(F.array(
                    F.struct(F.col("src").alias("node"), F.col("offer").alias("label")),
                    F.struct(F.col("own").alias("node"), F.col("offer").alias("label")))))
                .withColumn("before", F.lit(None)))
            .groupBy("node").agg(F.min("label").alias("label"), F.min("before").alias("before"))
            .checkpoint()
        )
        roots = hooked.select(F.col("node").alias("label"), F.col("label").alias("root"))
        updated = hooked.join(roots, "label").select(
            "node", F.col("root").alias("label"), "before").checkpoint()
        changed = not updated.where("label <> before").isEmpty()
        labels = updated.drop("before")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component"), "size")
