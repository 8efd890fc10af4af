"""Clusters of a weighted, undirected graph given as edges ``(src, dst, weight)``, each once.

Labels are joined to edges by sort-merge joins: a broadcast in every round would pile up the labels on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import checkpoint_dir


def modularity(both_ways: DataFrame, labels: DataFrame) -> float:
    """Share of edge weight inside clusters, less what chance would put there. ``labels`` holds ``(id, cluster)``."""
    ends = (both_ways.join(labels.select(F.col("id").alias("src"), F.col("cluster").alias("a")).hint("merge"), "src")
            .join(labels.select(F.col("id").alias("dst"), F.col("cluster").alias("b")).hint("merge"), "dst"))
    per_cluster = ends.groupBy("a").agg(F.sum("weight").alias("all"), F.sum(F.when(F.col("a") == F.col("b"), F.col("weight"))
                                                                          .otherwise(0.0)).alias("inside"))
    inside, total, squares = per_cluster.agg(F.sum("inside"), F.sum("all"), F.sum(F.col("all") * F.col("all"))).first()
    return inside / total - squares / total**2 if total else 0.0


def clusters(edges: DataFrame, rounds: int = 6) -> DataFrame:
    """``(id, cluster)`` for every end of an edge.

    Starting from connected components, which are never worse than no clusters, vertices try to do better: in each round
    every vertex takes the label with the most edge weight around it, its own included. Of the two clusterings the one with
    the greater modularity is returned.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst", "weight").union(edges.select(F.col("dst"), F.col("src"), F.col("weight"))).checkpoint()
    ids = both.select(F.col("src").alias("id")).distinct().checkpoint()
    whole = connected_components(ids, edges).withColumnRenamed("component", "cluster").checkpoint()
    # A vertex backs its own label with its strongest edge, which keeps neighbours from swapping labels for ever.
    own = both.groupBy(F.col("src").alias("id")).agg(F.max("weight").alias("weight")).checkpoint()
    labels = ids.withColumn("cluster", F.col("id"))
    for _ in range(rounds):
        around = both.join(labels.withColumnRenamed("id", "dst").hint("merge"), "dst").select(F.col("src").alias("id"), "cluster", "weight")
        votes = around.union(own.join(labels.hint("merge"), "id").select("id", "cluster", "weight"))
        weight = votes.groupBy("id", "cluster").agg(F.sum("weight").alias("weight"))
        labels = weight.groupBy("id").agg(F.max_by("cluster", F.struct("weight", -F.col("cluster"))).alias("cluster")).checkpoint()
    return labels if modularity(both, labels) > modularity(both, whole) else whole
