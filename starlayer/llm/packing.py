"""Pack tokenized documents into training sequences of a fixed length with little padding.

Sum-of-squares online packing: a level array counts the partly filled windows of each fill level,
and every piece goes to the level where the sum of the squared counts grows least, which keeps
many different gaps open for later pieces. Each task packs the documents of its own partition in
one pass, without a shuffle; the windows still open at its end are cut into full ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.tokens import tokenizer_file, word_encoder
from starlayer.sources.scratch import Scratch

SEQUENCE_TOKENS = 2048
END_ID = 1
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
_ID_BYTES = 4


class SumOfSquaresPacker:
    """Online packer of pieces ``(doc_id, start, ids, doc_tokens)``, shorter than ``size``, into windows of it."""

    def __init__(self, size: int):
        self.size = size
        self.level_count = np.zeros(size + 1, dtype=np.int64)  # [0] and [size] stay 0: no partly filled window
        self.open: dict[int, list[list[tuple]]] = {}

    def add(self, piece: tuple) -> list[tuple] | None:
        """Place a piece; returns the pieces of its window once that is full."""
        length = len(piece[2]) // _ID_BYTES
        before = self.level_count[: self.size - length + 1]
        after = self.level_count[length:]
        growth = (2 * after + 1) - (2 * before - 1)
        growth[-1] = 1 - 2 * before[-1]  # the window becomes full and leaves the array
        growth[0] = 2 * after[0] + 1  # a new window
        usable = before > 0
        usable[0] = True
        levels = np.flatnonzero(usable)
        level = int(levels[::-1][np.argmin(growth[levels][::-1])])  # ties: the fullest window
        window = self.open[level].pop() if level else []
        if level:
            self.level_count[level] -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        self.level_count[level + length] += 1
        self.open.setdefault(level + length, []).append(window)
        return None

    def close(self) -> Iterator[list[tuple]]:
        """The pieces still in open windows, cut into full windows and then windows of powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        left = sum(len(p[2]) for p in pieces) // _ID_BYTES
        window, room = [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            while ids:
                if not room:
                    room = min(self.size, 1 << (left.bit_length() - 1)) if left < self.size else self.size
                taken = ids[: room * _ID_BYTES]
                n = len(taken) // _ID_BYTES
                window.append((doc_id, start, taken, doc_tokens))
                start, ids, room, left = start + n, ids[len(taken):], room - n, left - n
                if not room:
                    yield window
                    window = []


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with the sequence and the offset where each was placed.

    Every document's ids, followed by ``end_id``, lie in exactly one piece each. Documents of
    ``size`` tokens or more fill whole sequences first; only their rest is packed. A null or empty
    text is just the end id. Repeated rows are packed once for each row, whatever their ids; extra
    columns are ignored, and an empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_file(tokenizer_path)), SumOfSquaresPacker(size)
        end, whole = end_id.to_bytes(_ID_BYTES, "little"), size * _ID_BYTES
        sequence = TaskContext.get().partitionId() << 40
        names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]

        def rows(windows):
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for doc_id, start, ids, doc_tokens in window:
                    n = len(ids) // _ID_BYTES
                    out.append((doc_id, start, n, zlib.crc32(ids), doc_tokens, sequence, offset))
                    offset += n
                sequence += 1
            columns = zip(*out) if out else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            full = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                tokens, cut = len(ids) // _ID_BYTES, len(ids) - len(ids) % whole
                full += [[(doc_id, at // _ID_BYTES, ids[at: at + whole], tokens)] for at in range(0, cut, whole)]
                if cut < len(ids) and (window := packer.add((doc_id, cut // _ID_BYTES, ids[cut:], tokens))):
                    full.append(window)
            yield rows(full)
        encoder.forget()
        yield rows(packer.close())

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)
    return Scratch(docs.sparkSession, "packing").save(pieces)  # small beside the texts, which are encoded once


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
