"""PageRank over a weighted edge list, as an iterative DataFrame job.

Each iteration joins the current ranks to the edges, sums the contributions
per target and adds the teleport and dangling mass.  Each iteration's ranks
refer to the previous ones once, and one small aggregate per iteration brings
back two numbers: the L1 change and the next dangling mass.  Every few
iterations the ranks are checkpointed (to the session's checkpoint folder),
which cuts the lineage, so a lost executor recomputes at most those
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import ensure_checkpoint_dir


def pagerank(
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of every node of ``edges(src, dst, weight)``; output (node, rank), ranks sum to 1.

    Weighted out-links; nodes without out-links spread their rank evenly over
    all nodes; teleport is uniform.  Iterates until the L1 change is below
    ``tol``; still changing after ``max_iter`` rounds is an error.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    nodes = (
        e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank")).where(F.lit(False))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    held = None
    dangling = 1.0 * nodes.where("dangling").count() / n
    for i in range(max_iter):
        contrib = (
            e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            .withColumnRenamed("dst", "node")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        # The new ranks refer to the previous ones once (through contrib), so
        # the plan grows by one step per iteration until the next checkpoint.
        new = nodes.join(contrib, "node", "left").select(
            "node", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")
        )
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.cache()
        # One job per iteration: the change since the last ranks and the next dangling mass.
        delta, dangling = (
            new.join(ranks.select("node", F.col("rank").alias("old")), "node")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("old"))),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
            )
            .collect()[0]
        )
        if held is not None:
            held.unpersist()
        held = ranks = new
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds; allow more or use a lower damping")
    return ranks.select("node", "rank")
