"""Embedding tables in blocks of numpy rows, for operators that compare vectors in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block long, ids array<long>, counts array<long>, data binary"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that can be compared.

    Left out: null ids, vectors that are null, empty or zero, that hold a null, NaN or infinite
    component, and those of another length than the most common one.
    """
    v = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = v.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    size = v.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return v.where(F.size("vector") == (size["size"] if size else 0))


def matrix(data: bytes, rows: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(rows, -1)


def rows_of(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    column = batch.column(batch.schema.names.index(name))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_blocks(vectors: DataFrame, rows: int, kind: type = np.float64) -> DataFrame:
    """The rows ``vec_id, copies, vector`` of each partition, in their order, as blocks of up to ``rows``; ``kind`` is their number type."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kept, held = TaskContext.get().partitionId() << 32, [], 0

        def block(parts: list[tuple]) -> pa.RecordBatch:
            ids, copies, data = (np.concatenate(x) for x in zip(*parts))
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([ids]), pa.array([copies]), pa.array([data.tobytes()])],
                                              names=["block", "ids", "counts", "data"])

        for batch in batches:
            part = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), rows_of(batch, "vector").astype(kind))
            while len(part[0]):
                taken = tuple(x[: rows - held] for x in part)
                part = tuple(x[rows - held:] for x in part)
                kept.append(taken)
                held += len(taken[0])
                if held == rows:
                    yield block(kept)
                    number, kept, held = number + 1, [], 0
        if kept:
            yield block(kept)

    return vectors.select("vec_id", "copies", "vector").mapInArrow(gather, BLOCK_SCHEMA)
