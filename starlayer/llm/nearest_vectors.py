"""Nearest vectors by inner product, searched in a few projected dimensions with a statistical stop.

One more component makes all candidates equally long, so the largest inner product is the smallest
distance. Random normal projections of a difference have a squared length that follows a
chi-square distribution, scaled by the true distance. Each block of candidates keeps a kd-tree of
its projections. A query visits the tree's leaves by projected distance and verifies their vectors;
it stops once a neighbour nearer than the worst one held would hardly lie that far away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.llm.vectors import in_blocks, matrix, usable
from starlayer.operators.topk import top_k_per_group
from starlayer.sources.scratch import Scratch

NEIGHBOURS = 20
DIMENSIONS = 8  # even, for the closed form of the distribution
CONFIDENCE = 0.99
LEAF = 64
BLOCK_ROWS = 8192
QUERY_ROWS = 1024


def chi_square_limit(confidence: float, dimensions: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays under with ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        over = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if 1 - over < confidence else (low, x)
    return high


class ProjectedTree:
    """Leaves of a kd-tree over projected points: row numbers and bounding boxes."""

    def __init__(self, points: np.ndarray):
        self.leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            widest = np.argmax(np.ptp(points[rows], axis=0))
            order = rows[np.argsort(points[rows, widest], kind="stable")]
            stack += [order[: len(rows) // 2], order[len(rows) // 2:]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def by_distance(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves in the order of their squared distance to ``point``, and those distances."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        distance = (gap * gap).sum(axis=1)
        order = np.argsort(distance, kind="stable")
        return order, distance[order]


def _search(longest: float, neighbours: int, confidence: float, seed: int = 5):
    """Searches one block of candidates for each query of another; ``longest`` bounds the candidates' length."""
    limit = chi_square_limit(confidence, DIMENSIONS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, vectors = row["block"], matrix(row["data"], len(row["ids"])) / longest
                    axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
                    rest = np.sqrt(np.maximum(0, 1 - (vectors * vectors).sum(axis=1)))
                    tree = ProjectedTree(vectors @ axes[:-1] + rest[:, None] * axes[-1])
                queries = matrix(row["query_data"], len(row["query_ids"]))
                out = ([], [], [])
                for query_id, query in zip(row["query_ids"], queries):
                    # The length of the query doesn't change the order, so all distances are between unit vectors.
                    length = np.abs(query).max()
                    unit = query / length / np.sqrt(((query / length) ** 2).sum())
                    order, distance = tree.by_distance(unit @ axes[:-1])
                    rows, scores, worst = np.zeros(0, np.int64), np.zeros(0), np.inf
                    at, step = 0, 4
                    while at < len(order) and distance[at] <= limit * worst:
                        seen = np.concatenate([tree.leaves[i] for i in order[at: at + step]])
                        rows, scores = np.concatenate([rows, seen]), np.concatenate([scores, (vectors[seen] * unit).sum(axis=1)])
                        if len(rows) > neighbours:
                            # Keep ties with the last one: smaller ids decide between them.
                            last = np.partition(scores, -neighbours - 1)[-neighbours - 1]
                            near = scores >= last - 1e-12
                            rows, scores, worst = rows[near], scores[near], max(0.0, 2 - 2 * last)
                        at, step = at + step, min(2 * step, 32)
                    out[0].append(np.full(len(rows), query_id))
                    out[1].append(np.array(row["ids"], np.int64)[rows])
                    out[2].append((vectors[rows] * longest * query).sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["query_id", "least", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                    confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``neighbours`` rows found with the largest inner product.

    Both tables hold ``vec_id, embedding``; a query never finds its own id. Ties go to the smaller
    ``vec_id``; with fewer candidates, all are returned. Vectors that can't be compared (see
    ``usable``) take no part. Equal candidates are searched once, and only as many of their ids are
    kept as a result can hold. An empty table on either side gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    good = scratch.save(usable(vectors))
    ranked = top_k_per_group(good.distinct(), ["vector"], [F.col("vec_id")], neighbours + 1, "place", salt_cols=["vec_id"])
    groups = scratch.save(ranked.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("members")))
    size = groups.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))), F.count(F.lit(1))).first()
    longest, total = (size[0] or 1.0) * (1 + 1e-12), size[1]
    parts = max(1, -(-total // BLOCK_ROWS))
    blocks = in_blocks(groups.withColumn("copies", F.lit(1).cast("long")).repartition(parts), 2 * BLOCK_ROWS)
    blocks = scratch.save(blocks.drop("counts"))
    asked = usable(queries).distinct().withColumn("copies", F.lit(1).cast("long"))
    asked = in_blocks(asked.repartition(parts), QUERY_ROWS).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    # The stated queries meet every block of candidates: each block of queries is sent to each of them.
    numbers = [r["block"] for r in blocks.select("block").collect()]
    sent = asked.withColumn("block", F.explode(F.array(*[F.lit(n) for n in numbers]).cast("array<bigint>")))
    found = blocks.join(sent, "block").mapInArrow(
        _search(longest, neighbours, confidence), "query_id long, least long, score double")
    members = groups.select(F.col("vec_id").alias("least"), "members")
    rows = found.join(members, "least").select("query_id", "score", F.explode("members").alias("vec_id")).where("query_id != vec_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
