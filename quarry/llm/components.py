"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import materialize


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free checksum: equal for equal edge sets."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(mixed.bitwiseAND(F.lit((1 << 40) - 1))), F.bit_xor(mixed)).first())


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Map every node that has an edge to the smallest node it is connected with.

    ``edges`` has two bigint columns ``a`` and ``b``; order, repeats, loops and
    nulls do not matter.  Returns ``node, component``.

    Each round rewires neighbours to the smallest one seen, first the larger
    neighbours of every node (large star), then the smaller ones (small star).
    The number of edges never grows, a node's neighbours are only ever reduced
    by ``min``, and the graph ends as one star per component after about
    log(nodes) rounds.  Every round is written out, so lineage stays short.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = materialize(pairs, label)
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        rewired = large.join(smallest, "a").select(
            F.inline(
                F.array(
                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                    F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
                )
            )
        )
        current = materialize(rewired.where("a != b").distinct(), label)
        after = _state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
