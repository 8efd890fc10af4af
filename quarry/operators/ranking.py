"""Link-based ranks and suggestions over directed edges ``(src, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.topk import top_k_per_group
from quarry.session import checkpoint_dir


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
             rounds_per_step: int = 5, max_steps: int = 60) -> DataFrame:
    """``(id, rank)`` with ``rank(v) = 1 - damping + damping * sum(rank(u) / out(u))`` over the edges into v.

    Every edge counts, parallel ones and self-loops too; a vertex without outgoing edges passes nothing on. A round is one
    join and one grouped sum. Several rounds run between checkpoints, and the ranks are final once no vertex has changed by
    more than the share ``tolerance`` since the last checkpoint.
    """
    checkpoint_dir(vertices.sparkSession)
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weights = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).join(out, "src")
               .select("src", "dst", (damping * F.col("n") / F.col("out")).alias("weight")).checkpoint())
    base = vertices.select("id", F.lit(1 - damping).alias("rank")).checkpoint()
    ranks = vertices.select("id", F.lit(1.0).alias("rank")).checkpoint()
    for _ in range(max_steps):
        new = ranks
        for _ in range(rounds_per_step):
            passed = weights.join(new.withColumnRenamed("id", "src"), "src").select(
                F.col("dst").alias("id"), (F.col("weight") * F.col("rank")).alias("rank"))
            new = passed.union(base).groupBy("id").agg(F.sum("rank").alias("rank"))
        new = new.checkpoint()
        change = F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))
        largest = new.join(ranks.withColumnRenamed("rank", "before"), "id").agg(change).first()[0]
        ranks = new
        if largest is None or largest <= tolerance:
            return ranks
    raise RuntimeError(f"ranks still change by {largest:.1e} after {max_steps * rounds_per_step} rounds")


def follow_suggestions(edges: DataFrame, k: int = 5) -> DataFrame:
    """``(member_id, suggested_id, n_common, position)``: whom most of those that a member follows follow as well.

    Repeated edges count once and self-loops not at all. The join goes through the followed person, so its size is the sum
    over all people of followers times followed; a person with very many followers is split over tasks.
    """
    pairs = edges.where("src <> dst").select("src", "dst").distinct()
    steps = pairs.select(F.col("src").alias("member_id"), F.col("dst").alias("via")).join(
        pairs.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id")), "via")
    common = (steps.where("member_id <> suggested_id").groupBy("member_id", "suggested_id")
              .agg(F.count(F.lit(1)).alias("n_common")))
    known = pairs.select(F.col("src").alias("member_id"), F.col("dst").alias("suggested_id"))
    new = common.join(known, ["member_id", "suggested_id"], "left_anti")
    return top_k_per_group(new, ["member_id"], [F.desc("n_common"), F.asc("suggested_id")], k, "position")
