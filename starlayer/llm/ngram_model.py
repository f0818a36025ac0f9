"""Score texts with an n-gram language model kept as a sharded Elias-Fano trie.

The model predicts each word from the word before it, its context, with interpolated Kneser-Ney
smoothing. Words and contexts are told apart by 64-bit hashes, so every context has totals of its own.

1. Counting sends distinct (context, word) pairs to the shard of the context, where its total and its
   number of followers come out.
2. Each pair goes on with them to the shard of its word, whose trie is built there: the first level
   holds the words, the second the contexts in which each was seen, with quantised smoothed
   probabilities. Its levels are Elias-Fano lists, mapped into memory and searched for the successor
   of a key.
3. Scoring sends the occurrences of each text there too, where they stream past the trie. Those not
   seen in their context are joined with the weight that the context leaves to single words.
"""

from __future__ import annotations

import mmap
import pickle
import tempfile
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.language_id import held_out
from starlayer.llm.words import word_hashes
from starlayer.sources.scratch import Scratch

END, START = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
CHUNK_TOKENS = 1_000_000
SHARD_TOKENS = 4_000_000
PASSES = 2  # texts are scored in so many parts, which bounds the disk that their occurrences take at once
STEPS = 4096  # quantisation steps per unit of log10
_PIECE = "shard int, kind int, data binary"


class EliasFano:
    """A strictly rising list of 64-bit values: low bits as they are, high bits in unary."""

    def __init__(self, low_bits: int, low: np.ndarray, unary: np.ndarray):
        self.low_bits, self.low, self.unary = low_bits, low, unary

    @cached_property
    def starts(self) -> np.ndarray:
        """Where each value of the high bits begins."""
        zeros = np.flatnonzero(np.unpackbits(self.unary) == 0)
        zeros -= np.arange(len(zeros))
        return np.concatenate([[0], zeros]).astype(np.min_scalar_type(-len(self.low) - 1))

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        high = (values >> np.uint64(bits)).astype(np.int64)
        unary = np.zeros((top >> bits) + len(values) + 1, np.uint8)
        unary[high + np.arange(len(values))] = 1
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if bits <= 8 * np.dtype(t).itemsize)
        return cls(bits, (values & np.uint64((1 << bits) - 1)).astype(width), np.packbits(unary))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1: the successor within the run of its high bits is compared."""
        high = np.minimum(keys >> np.uint64(self.low_bits), np.uint64(len(self.starts) - 2)).astype(np.int64)
        inside = keys >> np.uint64(self.low_bits) == high.astype(np.uint64)
        at, end = self.starts[high].astype(np.int64), np.minimum(self.starts[high + 1], len(self.low)).astype(np.int64)
        low = keys & np.uint64((1 << self.low_bits) - 1)
        last, at, end = end, np.where(inside, at, end), end.copy()
        while len(open_ := np.flatnonzero(at < end)):  # halve each run until the successor is left
            middle = (at[open_] + end[open_]) // 2
            less = self.low[middle] < low[open_]
            at[open_] = np.where(less, middle + 1, at[open_])
            end[open_] = np.where(less, end[open_], middle)
        hit = np.flatnonzero(at < last)
        hit = hit[self.low[at[hit]] == low[hit]]
        found = np.full(len(keys), -1)
        found[hit] = at[hit]
        return found


class Trie:
    """Words with their counts, and for each word the contexts it was seen in, with log10 probabilities."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.count, self.lower, self.upper = parts["count"], parts["lower"], parts["upper"]
        self.words = EliasFano(int(parts["bits"][0]), parts["word_low"], parts["word_unary"])
        self.contexts = EliasFano(int(parts["bits"][1]), parts["context_low"], parts["context_unary"])
        self.pairs = EliasFano(int(parts["bits"][2]), parts["pair_low"], parts["pair_unary"])

    @staticmethod
    def pack(words: np.ndarray, count: np.ndarray, lower: np.ndarray, contexts: np.ndarray, pairs: np.ndarray,
             upper: np.ndarray) -> bytes:
        """``pairs``: the place of the word times the number of contexts, plus the place of the context."""
        w, c, p = EliasFano.of(words), EliasFano.of(contexts), EliasFano.of(pairs)
        quantised = [np.round(-x * STEPS).clip(0, 65535).astype(np.uint16) for x in (lower, upper)]
        parts = {"bits": np.array([w.low_bits, c.low_bits, p.low_bits]), "word_low": w.low, "word_unary": w.unary,
                 "context_low": c.low, "context_unary": c.unary, "pair_low": p.low, "pair_unary": p.unary, "count": count,
                 "lower": quantised[0], "upper": quantised[1]}
        head = pickle.dumps([(k, v.dtype.str, len(v)) for k, v in parts.items()])
        return len(head).to_bytes(4, "little") + head + b"".join(v.tobytes() for v in parts.values())

    @classmethod
    def map(cls, data: bytes) -> Trie:
        """Open a packed trie from a memory-mapped file that goes with it."""
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        at, parts = 4 + int.from_bytes(mapped[:4], "little"), {}
        for name, kind, n in pickle.loads(mapped[4:at]):
            parts[name] = np.frombuffer(mapped, kind, n, at)
            at += parts[name].nbytes
        return cls(parts)

    def find(self, at: np.ndarray, contexts: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The place of each pair of a word's place and one of ``contexts``, or -1."""
        context = self.contexts.find(contexts)[which]
        both, found = np.flatnonzero((at >= 0) & (context >= 0)), np.full(len(at), -1)
        found[both] = self.pairs.find((at[both] * len(self.contexts.low) + context[both]).astype(np.uint64))
        return found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Documents ``doc_id, text`` as arrays: see ``_tokens``."""
    ids, words = [], []
    size = 0
    for batch in batches:
        for doc_id, found in zip(batch.column(0).to_pylist(), word_hashes(t.as_py() for t in batch.column(1))):
            ids.append(doc_id)
            words.append(found)
            size += len(found) + 1
            if size >= CHUNK_TOKENS or len(ids) == 65_536:
                yield _tokens(ids, words)
                ids, words, size = [], [], 0
    if ids:
        yield _tokens(ids, words)


def _tokens(ids: list, words: list[np.ndarray]) -> tuple:
    """Ids, sizes, sorted distinct words, then the places there of every token and of the one before it."""
    sizes = np.array([len(w) + 1 for w in words])
    tokens = np.concatenate([[START], *(x for w in words for x in (w, [END]))]).astype(np.uint64, copy=False)
    words.clear()
    distinct, at = np.unique(tokens, return_inverse=True)
    at = at.astype(np.int32)
    before = at[:-1].copy()
    before[np.cumsum(sizes)[:-1]] = at[0]
    return ids, sizes, distinct, at[1:], before


def _shards(words: np.ndarray, at: np.ndarray, shard_bits: int) -> Iterator[tuple[int, slice, slice]]:
    """Each shard's part of sorted words and of sorted places in them; a shard holds the hashes with the same first bits."""
    firsts = np.arange(1, 1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits) if shard_bits else np.zeros(0, np.uint64)
    bounds = np.concatenate([[0], np.searchsorted(words, firsts), [len(words)]])
    places = np.searchsorted(at, bounds)
    for shard in np.flatnonzero(places[1:] > places[:-1]).tolist():
        yield shard, slice(bounds[shard], bounds[shard + 1]), slice(places[shard], places[shard + 1])


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and which of them stands where."""
    distinct, which = np.unique(values, return_inverse=True)
    return distinct, _small(which)


def _runs(at: np.ndarray, own: slice) -> np.ndarray:
    return _small(np.bincount(at - own.start, minlength=own.stop - own.start))


def _piece(shard: int, kind: int, *parts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([kind], pa.int32()),
                                       pa.array([pickle.dumps(parts, protocol=5)])], names=["shard", "kind", "data"])


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``shard, kind, data`` of each row, without a copy of the data."""
    for shard, kind, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
        yield shard, kind, data.as_buffer()


def _merge(parts: list[tuple]) -> tuple:
    """One table of pairs from several: sorted first hashes, their numbers of pairs, sorted second hashes, which one
    each pair has, and its summed count."""
    first, a = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    second, b = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
    starts = np.cumsum([0, *(len(p[2]) for p in parts)])
    keys = np.repeat(a, np.concatenate([p[1] for p in parts])) * len(second)
    keys += b[np.concatenate([p[3] + start for p, start in zip(parts, starts)])]
    order = np.argsort(keys)
    keys, n = keys[order], np.concatenate([p[4] for p in parts])[order]
    del order
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, n = keys[new], np.add.reduceat(n, new, dtype=np.int64)
    return first, _small(np.bincount(keys // len(second), minlength=len(first))), second, _small(keys % len(second)), _small(n)


def _count(shard_bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, at, before in _chunks(batches):
            keys, n = np.unique(before.astype(np.int64) * len(words) + at, return_counts=True)
            before, at = np.divmod(keys, len(words))
            for shard, own, pairs in _shards(words, before, shard_bits):
                followers, which = _coded(at[pairs])
                yield _piece(shard, 0, words[own], _runs(before[pairs], own), words[followers], which, _small(n[pairs]))
    return count


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One piece for each shard from rows sorted by shard; merged whenever the parts outgrow the whole."""
    shard, parts = None, []
    for batch in batches:
        for number, _, data in _pieces(batch):
            if number != shard and parts:
                yield _piece(shard, 0, *_merge(parts))
                parts = []
            shard = number
            parts.append(pickle.loads(data))
            if len(parts) > 1 and sum(len(p[3]) for p in parts[1:]) > max(len(parts[0][3]), CHUNK_TOKENS):
                parts = [_merge(parts)]
    if parts:
        yield _piece(shard, 0, *_merge(parts))


_TOTALS = ("tokens", "words", "pairs", "ones", "twos")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word but the end is a context too, and so is the start: there are as many contexts as words."""
    for batch in batches:
        for _, _, data in _pieces(batch):
            _, runs, _, _, n = pickle.loads(data)
            values = (n.sum(), np.count_nonzero(runs), len(n), (n == 1).sum(), (n == 2).sum())
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in values], names=_TOTALS)


def _after(runs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Tokens after each context."""
    return np.bincount(np.repeat(np.arange(len(runs)), runs), weights=n, minlength=len(runs)).astype(np.int64)


class NgramModel:
    """``pairs``: the counted (context, word) pairs, one piece for each shard of contexts; and totals over all."""

    def __init__(self, pairs: DataFrame, shard_bits: int):
        self.pairs, self.shard_bits = pairs, shard_bits
        totals = pairs.mapInArrow(_totals, ", ".join(f"{c} long" for c in _TOTALS)).agg(*[F.sum(c) for c in _TOTALS]).first()
        self.tokens, self.words, kinds, ones, twos = (x or 0 for x in totals)
        self.discount = ones / (ones + 2 * twos) if ones and twos else 0.75
        self.total = kinds + self.words + 1

    def context_weights(self) -> DataFrame:
        """``context, weight``: log10 of what each context leaves to single words."""
        discount = self.discount

        def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, data in _pieces(batch):
                    contexts, runs, _, _, n = pickle.loads(data)
                    some = runs > 0
                    weight = np.log10(discount * runs[some] / _after(runs, n)[some])
                    yield pa.RecordBatch.from_arrays([pa.array(contexts[some].view(np.int64)), pa.array(weight)], names=["context", "weight"])

        return self.pairs.mapInArrow(weights, "context long, weight double")


def train(docs: DataFrame) -> NgramModel:
    """Count all of ``docs`` (``doc_id, text``). No document leaves an empty model."""
    scratch, texts = Scratch(docs.sparkSession, "ngrams"), docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(0, int(np.ceil(np.log2(max(1, size / 6 / SHARD_TOKENS)))) + 1)
    counted = texts.mapInArrow(_count(shard_bits), _PIECE).repartition(1 << shard_bits, "shard").sortWithinPartitions("shard")
    return NgramModel(scratch.save(counted.mapInArrow(_merge_shards, _PIECE), free_shuffles=True), shard_bits)


def _by_word(shard_bits: int):
    """Pairs for the shards of their words, with the tokens after each context and its number of followers."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data in _pieces(batch):
                contexts, runs, words, at, n = pickle.loads(data)
                order, after = np.argsort(at, kind="stable"), _after(runs, n)
                context, at, n = np.repeat(np.arange(len(contexts)), runs)[order], at[order].astype(np.int64), n[order]
                for shard, own, pairs in _shards(words, at, shard_bits):
                    some, which = _coded(context[pairs])
                    yield _piece(shard, 0, words[own], _runs(at[pairs], own), contexts[some], which, _small(n[pairs]),
                                 _small(after[some]), _small(runs[some]))
    return send


def _build(parts: list[tuple], discount: float, total: int) -> Trie:
    """The trie of a shard; each context comes in one of the parts only."""
    words, runs, contexts, which, n = _merge(parts)
    order = np.argsort(np.concatenate([p[2] for p in parts]))
    after, kinds = (np.concatenate([p[i] for p in parts])[order] for i in (5, 6))
    lower = (runs.astype(np.int64) + 1) / total
    upper = (discount * kinds)[which]
    upper *= np.repeat(lower, runs)
    upper += n - discount
    upper /= after[which]
    np.log10(upper, out=upper)
    place = np.repeat(np.arange(len(words)), runs)
    count = np.bincount(place, weights=n).astype(np.int64)
    place *= len(contexts)
    place += which
    return Trie.map(Trie.pack(words, count, np.log10(lower), contexts, place, upper))


def _occurrences(shard_bits: int, part: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        row = task * PASSES + part << 36
        for number, (ids, sizes, words, at, before) in enumerate(_chunks(batches)):
            yield _piece((number + task) % (1 << shard_bits), 1, row, ids, sizes)
            order = np.argsort(at, kind="stable")
            at, before, owner = at[order], before[order], np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)[order]
            for shard, own, tokens in _shards(words, at, shard_bits):
                contexts, which = _coded(before[tokens])
                yield _piece(shard, 2, row, words[own], _runs(at[tokens], own), words[contexts], which, owner[tokens])
            row += len(ids)
    return send


_FOUND = "chunk long, data binary, row long, context long"


def _score(model: NgramModel):
    discount, total, tokens = model.discount, model.total, np.log10(model.tokens + model.words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums for each chunk of documents, and the rows and contexts of what was not seen in its context."""
        shard, parts, trie = None, [], None
        for batch in batches:
            for number, kind, data in _pieces(batch):
                if number != shard:
                    shard, parts, trie = number, [], None
                if kind == 0:
                    parts.append(pickle.loads(data))
                    continue
                if kind == 1:
                    yield _found(pickle.loads(data)[0], data.to_pybytes())
                    continue
                if parts:
                    trie, parts = _build(parts, discount, total), []
                chunk, words, runs, contexts, which, owner = pickle.loads(data)
                at = trie.words.find(words) if trie else np.full(len(words), -1)
                known = at >= 0
                count, lower = np.zeros(len(words), np.int64), np.full(len(words), -np.log10(total))
                if known.any():
                    count[known], lower[known] = trie.count[at[known]], trie.lower[at[known]] / -STEPS
                scores = np.repeat(lower, runs)
                pair = trie.find(np.repeat(at, runs), contexts, which) if trie else np.full(len(owner), -1)
                seen, unseen = np.flatnonzero(pair >= 0), np.flatnonzero(pair < 0)
                if len(seen):
                    scores[seen] = trie.upper[pair[seen]] / -STEPS
                docs, place = np.unique(owner, return_inverse=True)
                sums = [np.bincount(place, weights=x) for x in (np.repeat(known, runs), np.repeat(np.log10(count + 1) - tokens, runs), scores)]
                yield _found(chunk, pickle.dumps((docs, _small(sums[0]), sums[1], sums[2].astype(np.float32)), protocol=5),
                             chunk + owner[unseen].astype(np.int64), contexts[which[unseen]].view(np.int64))
    return score


_NONE = np.zeros(0, np.int64)


def _found(chunk: int, data: bytes, rows: np.ndarray = _NONE, contexts: np.ndarray = _NONE) -> pa.RecordBatch:
    """A row with the data of a chunk, then one for each of ``rows`` and ``contexts``."""
    columns = [(pa.array([chunk], pa.int64()), pa.nulls(len(rows), pa.int64())), (pa.array([data], pa.binary()), pa.nulls(len(rows), pa.binary())),
               *((pa.nulls(1, pa.int64()), pa.array(x)) for x in (rows, contexts))]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], names=["chunk", "data", "row", "context"])


_SUMS = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double"


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document from rows sorted by chunk."""
    chunk, ids, sizes, parts = None, None, None, []

    def rows() -> pa.RecordBatch:
        docs = np.concatenate([p[0] for p in parts])
        sums = [np.bincount(docs, weights=np.concatenate([p[i] for p in parts]), minlength=len(ids)) for i in (1, 2, 3)]
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk + np.arange(len(ids))), pa.array(ids, pa.int64()), pa.array(sizes), pa.array(sums[0].astype(np.int64)),
             *map(pa.array, sums[1:])], names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    for batch in batches:
        for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if number != chunk and parts:
                yield rows()
                parts = []
            chunk, part = number, pickle.loads(data)
            if len(part) == 3:
                _, ids, sizes = part
            else:
                parts.append(part)
    if parts:
        yield rows()


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    Tokens are the words, lower-casing A to Z, and one end, so a null or empty text has one token.
    ``n_known`` counts tokens seen in training, ``base_score`` is the log10 probability by single
    words with one added to each count, ``score`` the model's. Every row is scored by itself, repeated
    ones too; extra columns are ignored and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    scratch, bits, parts = Scratch(docs.sparkSession, "ngram-scores"), model.shard_bits, []
    for part in range(PASSES):
        own = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(PASSES)) == part).mapInArrow(_occurrences(bits, part), _PIECE)
        by_shard = own.union(model.pairs.mapInArrow(_by_word(bits), _PIECE)).repartition(1 << bits, "shard").sortWithinPartitions("shard", "kind")
        parts.append(scratch.save(by_shard.mapInArrow(_score(model), _FOUND), free_shuffles=True))
    found = reduce(DataFrame.union, parts)
    sums = found.where("data is not null").select("chunk", "data").repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_add_up, _SUMS)
    # A context never seen leaves all to single words.
    left = found.where("context is not null").select("row", "context").join(model.context_weights(), "context").groupBy("row").agg(
        F.sum("weight").alias("weight"))
    return sums.join(left, "row", "left").select(
        "doc_id", "n_tokens", "n_known", "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out(7, 2)))
    return score_texts(docs, model).select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
