"""Language of whole texts by a small convolutional network over their bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows; the strongest answer
of each filter feeds a softmax over the languages. A first-layer filter over one-hot bytes is a
table lookup per byte, so training and prediction are plain numpy. The network is fitted on a
bounded sample of labelled windows and then applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.operators.joins import small_side

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_DOCUMENTS = 500
SAMPLE_WINDOWS = 4
UNKNOWN = "und"
_CHUNK = 256


def byte_windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``; the last row is padded with 0."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    rows.reshape(-1)[: len(data)] = data
    return rows


class ByteNetwork:
    """Byte filters of several widths, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        for table in self.filters:
            table[:, 0] = 0  # padding says nothing
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def _pool(self, rows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        pooled, places = [], []
        for table in self.filters:
            span = WINDOW - len(table) + 1
            answer = np.take(table[0], rows[:, :span], axis=0)
            for j in range(1, len(table)):
                answer += np.take(table[j], rows[:, j: j + span], axis=0)
            pooled.append(answer.max(axis=1))
            if where:
                places.append(answer.argmax(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1), 0), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out[:-1] + self.out[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return np.concatenate([self._softmax(self._pool(rows[i: i + _CHUNK])[0]) for i in range(0, len(rows), _CHUNK)])

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.05,
            seed: int = 11) -> None:
        """Adagrad on the cross-entropy, every language weighing the same."""
        rng, weight = np.random.default_rng(seed), 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)
        weight = (weight[labels] / weight[labels].mean()).astype(np.float32)
        seen = [np.full_like(p, 1e-3) for p in (*self.filters, self.out)]
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for i in range(0, len(order), batch):
                at = order[i: i + batch]
                pooled, places = self._pool(rows[at], where=True)
                slope = self._softmax(pooled)
                slope[np.arange(len(at)), labels[at]] -= 1
                slope *= weight[at, None] / len(at)
                back = (slope @ self.out[:-1].T) * (pooled > 0)
                grads = [np.zeros_like(table) for table in self.filters]
                for k, grad in enumerate(grads):
                    own, f = back[:, k * FILTERS: (k + 1) * FILTERS], np.arange(FILTERS)
                    for j in range(len(grad)):
                        np.add.at(grad[j], (np.take_along_axis(rows[at], places[k] + j, axis=1), f), own)
                    grad[:, 0] = 0
                grads.append(np.concatenate([pooled.T @ slope, slope.sum(axis=0, keepdims=True)]))
                for parameter, grad, total in zip((*self.filters, self.out), grads, seen):
                    total += grad * grad
                    parameter -= rate * grad / np.sqrt(total)


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, windows = [], []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = byte_windows(text)
            for i in np.unique(np.linspace(0, len(rows) - 1, SAMPLE_WINDOWS).astype(int)):
                langs.append(lang)
                windows.append(rows[i].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(windows, pa.binary())],
                                         names=["lang", "bytes"])


def train(labelled: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """A network fitted on about ``SAMPLE_WINDOWS`` windows of up to ``per_language`` documents of each language.

    ``labelled`` holds ``doc_id, text, lang``; rows without a label or a text teach nothing. None if nothing is left.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null and text != ''")
    counts = rows.groupBy(F.col("lang").alias("_lang")).count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    near = rows.join(small_side(counts), F.col("lang") == F.col("_lang")).withColumn("_draw", draw).where(
        F.col("_draw") * F.col("count") <= F.lit(float(1 << 30)) * (2 * per_language + 20))
    picked = near.withColumn("_n", F.row_number().over(Window.partitionBy("lang").orderBy("_draw"))).where(
        F.col("_n") <= per_language)
    sample = sorted(picked.select("lang", "text").mapInArrow(_sample_windows, "lang string, bytes binary").collect())
    if not sample:
        return None
    languages = sorted({r["lang"] for r in sample})
    network = ByteNetwork(languages)
    network.fit(np.frombuffer(b"".join(r["bytes"] for r in sample), np.uint8).reshape(-1, WINDOW),
                np.array([languages.index(r["lang"]) for r in sample]))
    return network


def detect(docs: DataFrame, network: ByteNetwork | None, by_window: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability over all windows of the text.

    With ``by_window``, ``score`` is the mean probability of each window's own likeliest language, which
    is high for a text in several languages too.
    A null text, one without a letter, or a missing network gives ``und`` with score 0. Every row
    gets its own answer; only ``text`` is looked at. Columns already named so are replaced. An empty
    table gives no rows.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    place = docs.columns.index("text")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for text in batch.column(place).to_pylist():
                if text is None or network is None or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                windows = network.predict(byte_windows(text))
                odds = windows.mean(axis=0)
                found.append(network.languages[int(odds.argmax())])
                scores.append(min(1.0, float(windows.max(axis=1).mean() if by_window else odds.max())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(answer, schema)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document lies in the fold of ``crc32(doc_id) mod folds`` kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is kept from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out(3, 1))
    network = train(docs.where("not held_out and doc_id is not null"))
    return detect(docs.select("doc_id", "held_out", "text"), network).drop("text")
