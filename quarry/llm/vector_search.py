"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed in a leaf.  A
query walks the tree best bin first: a priority queue holds the branches passed
by, nearest centre first, and leaves are visited in the order in which they
come up.  How many leaves to visit is calibrated on sample queries against
their true neighbours in the whole table, widening until the wanted recall is
reached.

Vectors are grouped by value first.  Of equal vectors only the smallest ids can
be among a query's nearest, so a vector repeated any number of times is filed,
searched for and scored once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shared import materialize

# Numbers in the sample that the tree is fitted on; about 10 MB.
SAMPLE_VALUES = 2_500_000
CALIBRATION_QUERIES = 200
LEAF_SIZE = 400
BRANCHES = 8
# Vectors and queries of a leaf that are compared in one go.
CHUNK = 4096
QUERIES = 4096


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine of two equally long stacks of vectors, in double precision."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(1) - 2 * x @ centres.T, 1)


@dataclass
class Tree:
    """Centres and children of nodes; node 0 is the root, nodes without children are leaves."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_share: float, branches: int = BRANCHES, seed: int = 7) -> Tree:
        """Split by k-means until a node holds at most ``leaf_share`` of the sample's rows."""
        rng, centres, children = np.random.default_rng(seed), [sample.mean(0)], [[]]
        todo = [(0, np.arange(len(sample)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= max(leaf_share * len(sample), 2 * branches):
                continue
            x = sample[rows]
            middle = x[rng.choice(len(x), branches, replace=False)]
            for _ in range(10):
                part = _nearest(x, middle)
                filled = np.unique(part)
                middle = np.stack([x[part == p].mean(0) for p in filled])
            part = _nearest(x, middle)
            if len(np.unique(part)) < 2:
                continue
            for p in np.unique(part):
                children[node].append(len(centres))
                todo.append((len(centres), rows[part == p]))
                centres.append(middle[p])
                children.append([])
        return cls(np.stack(centres), children)

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed in."""
        at = np.zeros(len(x), np.int64)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                below = np.array(self.children[node])
                part = _nearest(x[rows], self.centres[below])
                todo += [(int(below[p]), rows[part == p]) for p in np.unique(part)]
        return at

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first leaves that a best-bin-first walk comes to."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                found.append(node)
                continue
            away = ((self.centres[below] - query) ** 2).sum(1)
            for distance, child in zip(away.tolist(), below):
                heapq.heappush(queue, (distance, child))
        return found


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _best(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best points of a chunk for each query, ties to the smaller id; none below the query's ``least``."""
    x, ids, found = _stack(points["vector"]), points["point"].to_numpy(), []
    unit = _unit(x)
    for start in range(0, len(queries), 512):
        part = queries.iloc[start : start + 512]
        y = _stack(part["vector"])
        rough = _unit(y) @ unit.T
        least = np.partition(rough, -min(k, len(x)), 1)[:, -min(k, len(x))] - 1e-9
        if "least" in part:
            least = np.maximum(least, part["least"].to_numpy())
        for row, query in enumerate(part["query"].to_numpy()):
            near = np.flatnonzero(rough[row] >= least[row])
            score = cosine(x[near], np.broadcast_to(y[row], (len(near), y.shape[1])))
            order = np.lexsort((ids[near], -score))[:k]
            found += [(query, ids[near[o]], score[o]) for o in order]
    return pd.DataFrame(found, columns=["query", "point", "score"])


def _top(scored: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    return scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank")


def _calibrate(points: DataFrame, sample: pd.DataFrame, tree: Tree, k: int, recall: float) -> int:
    """How many leaves find ``recall`` of the sample queries' true neighbours."""
    queries = sample.head(CALIBRATION_QUERIES).rename(columns={"point": "query"})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = _best(batch, queries, k + 1)
                leaves = dict(zip(batch["point"], batch["leaf"]))
                yield found.assign(leaf=found["point"].map(leaves))

    scored = points.select("point", "vector", "leaf").mapInPandas(scan, "query bigint, point bigint, score double, leaf bigint")
    true = _top(scored.where("query != point"), k).select("query", "leaf").toPandas()
    vectors = dict(zip(queries["query"], _unit(_stack(queries["vector"]))))
    order = {q: {leaf: i + 1 for i, leaf in enumerate(tree.visit(v, len(tree.children)))} for q, v in vectors.items()}
    needed = sorted(order[q][leaf] for q, leaf in true.itertuples(index=False))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest by cosine to each row for which ``is_query`` holds, itself excluded.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the
    smaller id; fewer rows where the table has fewer.  Rows without an id,
    and vectors that are null, zero, hold null or non-finite components or have
    another length than most, take no part.  A repeated id counts as one row
    per different vector.  ``recall`` is the share of true neighbours that
    calibration aims at.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), "_query"
    ).where(F.col("id").isNotNull() & _usable("vector"))
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if width is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == width["n"])

    # One point per different vector, with the ids that can matter: k and the query's own.
    first = Window.partitionBy("vector").orderBy("id")
    listed = rows.select("id", "vector").distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
    points = listed.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    points = materialize(points.select(F.monotonically_increasing_id().alias("point"), "vector", "ids"), "vectors")

    size = max(CALIBRATION_QUERIES, SAMPLE_VALUES // width["n"])
    sample = points.select("point", "vector").orderBy(F.xxhash64("vector"), "point").limit(size).toPandas()
    total = points.count()
    tree = Tree.fit(_unit(_stack(sample["vector"])), LEAF_SIZE / total)

    @F.pandas_udf("bigint")
    def file(vector: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(_unit(_stack(vector))) if len(vector) else [], dtype="int64")

    filed = materialize(points.withColumn("leaf", file("vector")), "vector-leaves")
    visits = _calibrate(filed, sample, tree, k, recall)
    # Leaves fuller than expected are searched in chunks.
    chunks = {r["leaf"]: -(-r["count"] // CHUNK) for r in filed.groupBy("leaf").count().collect()}
    asked = rows.where("_query").select("id", "vector").distinct()
    asked = materialize(asked.join(filed.select("vector", F.col("point").alias("query")), "vector"), "vector-queries")

    @F.pandas_udf("array<struct<leaf:bigint,chunk:int>>")
    def route(vector: pd.Series) -> pd.Series:
        if not len(vector):
            return pd.Series([], dtype=object)
        walks = (tree.visit(v, visits) for v in _unit(_stack(vector)))
        return pd.Series([[{"leaf": n, "chunk": c} for n in walk for c in range(chunks.get(n, 0))] for walk in walks], dtype=object)

    @F.pandas_udf("int")
    def chunk(leaf: pd.Series, point: pd.Series) -> pd.Series:
        return (point % leaf.map(chunks)).astype("int32")

    wanted = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    pairs = "query bigint, point bigint, score double"
    wanted = materialize(wanted.select("query", "vector", F.posexplode(route("vector")).alias("n", "at")).select("query", "vector", "n", "at.*"), "vector-routes")
    # So are leaves that many queries visit: each block of queries meets every chunk.
    blocks = {r["leaf"]: -(-r["count"] // QUERIES) for r in wanted.where("chunk = 0").groupBy("leaf").count().collect()}

    @F.pandas_udf("int")
    def asked_blocks(leaf: pd.Series) -> pd.Series:
        return leaf.map(blocks).fillna(0).astype("int32")

    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("query"), asked_blocks("leaf")).cast("int"))
    stored = filed.select("point", "vector", "leaf", chunk("leaf", "point").alias("chunk"), asked_blocks("leaf").alias("blocks")).where("blocks > 0")
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    part = ["leaf", "chunk", "block"]

    def search(stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        return _best(stored, wanted, k + 1) if len(stored) and len(wanted) else pd.DataFrame({"query": [], "point": [], "score": []})

    def scores(wanted: DataFrame) -> DataFrame:
        return stored.groupBy(*part).cogroup(wanted.groupBy(*part)).applyInPandas(search, pairs)

    # What is further off than enough hits of the first visit need not be sent on.
    known = materialize(scores(wanted.where("n = 0").withColumn("least", F.lit(-2.0))), "vector-known")
    bound = known.groupBy("query").agg(F.when(F.count("*") > k, F.min("score") - 1e-9).otherwise(-2.0).alias("least"))
    others = wanted.where("n > 0").join(bound, "query", "left").fillna(-2.0, ["least"])
    scored = scores(others).unionByName(known).groupBy("query", "point").agg(F.max("score").alias("score"))
    # Back from points to rows: every id of a point shares its score.
    each = scored.join(filed.select("point", "ids"), "point").select("query", F.explode("ids").alias("point"), "score")
    near = _top(each, k + 1).groupBy("query").agg(F.collect_list(F.struct((-F.col("score")).alias("away"), F.col("point").alias("id"))).alias("near"))
    others = asked.join(near, "query").select("id", F.slice(F.filter(F.sort_array("near"), lambda n: n["id"] != F.col("id")), 1, k).alias("near"))
    return others.select(F.col("id").alias("query_id"), F.posexplode("near").alias("n", "hit")).select(
        "query_id", (F.col("n") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.away")).alias("score")
    )
