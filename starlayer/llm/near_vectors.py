"""Groups of embeddings with a cosine of at least a limit, by an epsilon grid order join.

Unit vectors are put on a grid whose cells are as wide as the limit's distance, along their leading
principal dimensions, and sorted by cell. Two vectors within the distance lie in equal or adjacent
cells, so most intervals of that order are provably too far apart from each other. Blocks of the
order are joined recursively: a pair of intervals is skipped as a whole if their boxes are too far
apart, else halved until single blocks are left, which are compared in double precision. Each task looks for
the near blocks of its own blocks.

Where the leading dimensions separate little, nearly all blocks are near each other. So the order is cut into
a few long groups, and a task compares two of them. The pairs of groups take turns: in each turn a group
meets one other, or a few on large clusters, and its copies go before the next turn. Disk grows with the table, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.llm.vectors import in_blocks, matrix, rows_of, usable
from starlayer.operators.graph import link_components
from starlayer.sources.scratch import Scratch

COSINE = 0.95
DIMENSIONS = 6
BLOCK_ROWS = 1024
#: Blocks grow with the table beyond this number of them, which bounds the table of their boxes.
MAX_BLOCKS = 65_536
#: A task holds one group of at most so many bytes of vectors, while the blocks of the other pass by.
GROUP_BYTES = 128 << 20
GROUP_BLOCKS = 8
#: Groups that a group meets in one turn: one for so many cores, and one at least.
CORES_A_MEETING = 16
FOREST_LINKS = 1_000_000


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64, copy=False)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Leading axes of all unit vectors; tasks send sums of products, whose size is fixed."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _units(rows_of(batch, "vector"))
            x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
            total = total + x.T @ x
        if not isinstance(total, int):
            flat = total.reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "value"])

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    flat = np.array([r["value"] for r in sums.orderBy("at").collect()])
    side = int(round(len(flat) ** 0.5))
    total = flat.reshape(side, side)
    mean = total[-1, :-1] / total[-1, -1]
    return np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))[1][:, ::-1][:, :dimensions]


def _intervals(boxes: np.ndarray) -> list[np.ndarray]:
    """The boxes ``(low, high)`` of single blocks, of pairs of them, and so on up to one of all."""
    levels = [boxes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        pairs = np.concatenate([last, last[-1:]]) if len(last) % 2 else last
        levels.append(np.stack([np.minimum(pairs[::2, 0], pairs[1::2, 0]), np.maximum(pairs[::2, 1], pairs[1::2, 1])], axis=1))
    return levels


def _near_blocks(levels: list[np.ndarray], i: int, reach: float, first: int | None = None) -> np.ndarray:
    """The blocks from ``first`` on (``i`` by default) whose boxes are within ``reach`` of that of ``i``, by halving intervals."""
    first = i if first is None else first
    low, high = levels[0][i]
    j = np.zeros(1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        if k < len(levels) - 1:
            j = np.concatenate([2 * j, 2 * j + 1])
        j = j[(j >= first >> k) & (j < len(levels[k]))]
        gap = np.maximum(0, np.maximum(low - levels[k][j, 1], levels[k][j, 0] - high))
        j = j[(gap * gap).sum(axis=1) <= reach * reach]
    return j


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes ``0..size`` as the pairs ``a, b`` do, at most one per node."""
    label = np.arange(size)
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        for at in (a, b, before[a], before[b]):
            np.minimum.at(label, at, low)
        label = label[label]
        if (label == before).all():
            nodes = np.flatnonzero(label != np.arange(size))
            return nodes, label[nodes]


def _meetings(own: int, others: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """When group ``own`` meets each of ``others``, which of the two opens the meeting, and its part there.

    In turn ``d`` each group opens a meeting with the one ``d`` places on, in a circle. The opener is held (0) while
    the blocks of the other pass by (2); in turn 0 each group meets itself (1).
    """
    ahead, behind = (others - own) % groups, (own - others) % groups
    opener = np.where(ahead == behind, np.minimum(own, others), np.where(ahead < behind, own, others))
    return np.minimum(ahead, behind), opener, np.where(others == own, 1, np.where(opener == own, 0, 2))


def _near_pairs(x: tuple, y: tuple, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of two blocks and a matrix of which are near. Single precision only finds the rows worth comparing in double."""
    likely = x[1] @ y[1].T >= cosine - (x[1].shape[1] + 8) * np.finfo(np.float32).eps
    rows = np.flatnonzero(likely.any(axis=1))
    columns = np.flatnonzero(likely[rows].any(axis=0))
    return rows, columns, _units(x[0][rows]) @ _units(y[0][columns]).T >= cosine


def _compare(boxes: Broadcast, cosine: float, reach: float, kind: type):
    """The links within the meeting of two groups: ``a, n`` counts those of a vector, ``a, b`` joins two."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, levels = boxes.value
        held, ids, links, size = [], [], [], 0
        one, other, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for role, block, own, copies, data in zip(*(batch.column(c) for c in ("role", "block", "ids", "counts", "data"))):
                at, role, own, copies = np.searchsorted(names, block.as_py()), role.as_py(), own.values.to_numpy(), copies.values.to_numpy()
                vectors = matrix(data.as_buffer(), len(own), kind)
                this = (vectors, _units(vectors).astype(np.float32)), at, size, copies, np.zeros(len(own), np.int64)
                ids.append(own)
                links.append(this[-1])
                size += len(own)
                if role < 2:
                    held.append(this)
                if role == 0:
                    continue
                low, high = np.swapaxes(levels[0][[h[1] for h in held]], 0, 1)
                gap = np.maximum(0, np.maximum(low - levels[0][at, 1], levels[0][at, 0] - high))
                for k in np.flatnonzero((gap * gap).sum(axis=1) <= reach * reach):
                    rows, columns, near = _near_pairs(held[k][0], this[0], cosine)
                    same = held[k] is this
                    if same:
                        near &= rows[:, None] != columns
                    held[k][-1][rows] += near @ copies[columns]
                    if not same:
                        this[-1][columns] += held[k][3][rows] @ near
                    i, j = np.nonzero(near)
                    one.append(rows[i] + held[k][2])
                    other.append(columns[j] + this[2])
                    waiting += len(i)
                    if waiting > FOREST_LINKS:
                        found = _forest(np.concatenate(one), np.concatenate(other), size)
                        one, other, waiting = [found[0]], [found[1]], 0
        if size:
            every, n = np.concatenate(ids), np.concatenate(links)
            one, other = _forest(np.concatenate(one), np.concatenate(other), size)
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([every[some], every[one]])),
                 pa.array([None] * len(some) + every[other].tolist(), pa.int64()),
                 pa.array(np.concatenate([n[some], np.zeros(len(one), np.int64)]))], names=["a", "b", "n"])
    return compare


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``; ``component_id`` is the
    least ``vec_id`` reachable by such links and ``kept`` marks it. Equal vectors are compared once
    and counted as often as they occur. Vectors that can't be compared (see ``usable``) link with
    nothing; a null ``vec_id`` keeps a null component and isn't kept. An empty table gives no rows.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "near-vectors")
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    number, kind = ("float", np.float32) if single else ("double", np.float64)
    good = usable(vectors).select("vec_id", F.col("vector").cast(f"array<{number}>").alias("vector"))
    distinct = scratch.save(good.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), free_shuffles=True)
    total = distinct.count()
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    if not total:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.col("vec_id").isNotNull().alias("kept"))
    axes, reach = _principal_axes(distinct, DIMENSIONS), float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_units(rows_of(batch, "vector")) @ axes / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells))], names=[*batch.schema.names, "cell"])

    on_grid = distinct.select("vec_id", "copies", "vector").mapInArrow(place, f"vec_id long, copies long, vector array<{number}>, cell array<int>")
    order = on_grid.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    blocks = scratch.save(in_blocks(order, max(BLOCK_ROWS, total // MAX_BLOCKS), kind), free_shuffles=True)
    # Two hashes stand for a vector, so that its copies are found again without moving vectors.
    hashes = F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")
    repeated = scratch.save(distinct.where("copies > 1").select(*hashes, F.col("vec_id").alias("least"), "copies"))
    scratch.drop(distinct)

    def box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = _units(matrix(row["data"], len(row["ids"]), kind)) @ axes
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([at.min(axis=0)]), pa.array([at.max(axis=0)]),
                                                  pa.array([len(row["data"])])], names=["block", "low", "high", "bytes"])

    boxes = sorted(blocks.mapInArrow(box, "block long, low array<double>, high array<double>, bytes long").collect())
    shared = spark.sparkContext.broadcast((np.array([r["block"] for r in boxes]), _intervals(np.array([[r["low"], r["high"]] for r in boxes]))))
    cores = spark.sparkContext.defaultParallelism
    groups = max(min(cores, -(-len(boxes) // GROUP_BLOCKS)), -(-sum(r["bytes"] for r in boxes) // GROUP_BYTES))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, levels = shared.value
        for batch in batches:
            for i in batch.column(0).to_pylist():
                near = np.unique(_near_blocks(levels, i, reach, 0) * groups // len(names))
                turn, opener, role = _meetings(i * groups // len(names), near, groups)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), names[i])), *map(pa.array, (turn, opener, role))],
                                                 names=["block", "turn", "opener", "role"])

    meetings = scratch.save(spark.range(len(boxes)).mapInArrow(meet, "block long, turn long, opener long, role long"))
    at_once, parts = max(1, cores // CORES_A_MEETING), []
    for first in range(0, groups // 2 + 1, at_once):
        now = meetings.where(F.col("turn").between(first, first + at_once - 1)).select(
            "block", "role", ((F.col("turn") - first) * groups + F.col("opener")).cast("int").alias("task"))
        met = blocks.join(F.broadcast(now), "block").repartitionById(groups * at_once, "task").sortWithinPartitions("role", "block")
        parts.append(scratch.save(met.mapInArrow(_compare(shared, cosine, reach, kind), "a long, b long, n long"), free_shuffles=True))
    found = reduce(DataFrame.union, parts)

    counts = found.where("b is null").groupBy(F.col("a").alias("least")).agg(F.sum("n").alias("n"))
    classes = good.select("vec_id", *hashes).join(repeated, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("least", "vec_id").alias("least"), F.coalesce("copies", F.lit(1)).alias("copies"))
    parts = link_components(found.where("b is not null").select("a", "b").union(
        classes.where("vec_id != least").select("vec_id", "least")))
    links = classes.join(counts, "least", "left").groupBy("vec_id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    part = F.coalesce("component", "vec_id")
    return ids.join(links, "vec_id", "left").join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), part.alias("component_id"),
        F.coalesce(F.col("vec_id") == part, F.lit(False)).alias("kept"))


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
