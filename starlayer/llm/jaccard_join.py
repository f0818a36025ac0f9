"""Link documents whose sets of word runs are similar, by prefix filters under several token orders.

Two sets with a Jaccard similarity of ``t`` share a token among the first ``n - ceil(t n) + 1`` of
each, under any common order of all tokens; a longer prefix must hold more common tokens. The join
uses that three times, and no step loses a link:

1. Under plain hash order, a document stays only if enough tokens of its prefix occur in any other
   document. Most documents end here, with only a part of their tokens shuffled.
2. For the rest, frequent tokens go last, and two further orders (by two hashes) give short
   prefixes of rare tokens. Candidates must share a token in both prefixes, early enough for the
   common tokens that their sizes ask for.
3. Candidates are verified on their whole sets.

Documents with equal sets are one class from the start. Each class is first compared with the least
holder of its rare tokens, which settles large groups of near copies in proportion to their size;
only pairs that are still in different components are then compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.words import mix, shingle_sets
from starlayer.operators.graph import link_components
from starlayer.operators.joins import small_side
from starlayer.sources.scratch import Scratch

WIDTH = 5
PERCENT = 80
#: A document passes the first step if this share of its tokens (or one) is found elsewhere within the longer prefix.
EXTRA_SHARE = 0.05
#: A token held by more than 1 in FREQUENT documents (and MIN_FREQUENT) goes last in the later orders;
#: there are at most FREQUENT times the mean set size of them, whatever the corpus.
FREQUENT = 5000
MIN_FREQUENT = 20


def _prefix(n: np.ndarray | int, percent: int):
    """How many first tokens of a set of ``n`` must hold one that a similar set has."""
    return n - (n * percent + 99) // 100 + 1


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _read_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n, body`` (a hash of the set) and the first tokens of each set under hash order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, body, first = [], [], []
            for tokens in shingle_sets(batch.column(1).to_pylist(), width):
                n.append(len(tokens))
                body.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                first.append(tokens[: _prefix(len(tokens), percent) + max(1, int(EXTRA_SHARE * len(tokens))) - 1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(body, pa.binary()),
                                              _lists(first)], names=["doc_id", "n", "body", "first"])

    return docs.mapInArrow(read, "doc_id long, n long, body binary, first array<long>")


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token: how many tokens of each document have a neighbour with the same token.

    Rows at the edge of a batch count as shared, which only lets a few more documents pass.
    """
    for batch in batches:
        token, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        same = np.concatenate([[True], token[1:] == token[:-1], [True]])
        ids, found = np.unique(doc[same[1:] | same[:-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], names=["doc_id", "found"])


def _is_in(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which tokens the sorted array ``known`` holds; its length hardly matters, as each token is searched for."""
    if not len(known):
        return np.zeros(len(tokens), bool)
    return np.take(known, np.searchsorted(known, tokens), mode="clip") == tokens


def _rare_prefixes(sets: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """``doc_id, n`` and the prefixes under two orders, frequent tokens last in both."""
    shared = sets.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        for batch in batches:
            orders = [[], []]
            for tokens in batch.column(2):
                tokens = tokens.values.to_numpy().view(np.uint64)
                length = _prefix(len(tokens), percent)
                often = _is_in(tokens, last)
                for k, salt in enumerate((1, 2)):
                    order = np.lexsort((mix(tokens ^ np.uint64(salt)), often))
                    orders[k].append(tokens[order[:length]])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(_lists, orders)],
                                             names=["doc_id", "n", "one", "two"])

    return sets.mapInArrow(cut, "doc_id long, n long, one array<long>, two array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    left, right = sets.toDF("a", "na", "sa"), sets.toDF("b", "nb", "sb")
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= percent * (F.col("na") + F.col("nb") - both)).select("a", "b")


def jaccard_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A document's set holds its distinct runs of ``width`` words, lower-casing A to Z. Two documents
    link if their similarity is at least ``percent`` percent; ``component_id`` is the least ``doc_id``
    reachable by links. A text with fewer words is one run; a null text or one without words has an
    empty set and links with nothing. Rows with one ``doc_id`` are one node with the links of all of
    them; a null ``doc_id`` links nothing and keeps a null component. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_sets = scratch.save(_read_sets(texts, width, percent))
    known = all_sets.where("doc_id is not null and body is not null")
    classes = scratch.save(known.groupBy("body").agg(F.min("doc_id").alias("least")))
    copies = known.join(classes, "body").select("doc_id", "least").where("doc_id != least")

    tokens = known.join(classes, (known["doc_id"] == classes["least"]) & (known["body"] == classes["body"]), "left_semi")
    tokens = tokens.select(F.explode("first").alias("token"), "doc_id")
    sorted_tokens = tokens.repartitionByRange("token", "doc_id").sortWithinPartitions("token")
    found = sorted_tokens.mapInArrow(_shared_counts, "doc_id long, found long").groupBy("doc_id").agg(F.sum("found").alias("found"))
    stay = scratch.save(known.select("doc_id", "n").join(found, "doc_id").where(
        F.col("found") >= F.greatest(F.lit(1), F.floor(F.col("n") * EXTRA_SHARE))).select("doc_id").distinct())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1).to_pylist(), width))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                                             names=["doc_id", "n", "tokens"])

    sets = scratch.save(texts.join(small_side(stay), "doc_id", "left_semi").mapInArrow(
        whole, "doc_id long, n long, tokens array<long>"))
    limit = max(MIN_FREQUENT, sets.count() // FREQUENT)
    often = sets.select(F.explode("tokens").alias("token")).groupBy("token").count().where(F.col("count") > limit)
    frequent = np.sort(often.select("token").toArrow().column(0).to_numpy().view(np.uint64))
    rare = scratch.save(_rare_prefixes(sets, frequent, percent))

    one = rare.select(F.explode("one").alias("token"), F.col("doc_id").alias("b"), F.col("n").alias("nb"))
    near = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    firsts = one.groupBy("token").agg(F.min(F.struct("b", "nb")).alias("f"), F.count(F.lit(1)).alias("holders"))
    stars = one.join(firsts.where("holders > 1"), "token").select(F.col("f.b").alias("a"), F.col("f.nb").alias("na"), "b", "nb")
    likely = stars.where(near & (F.col("a") != F.col("b"))).groupBy("b", "a").count().groupBy("b").agg(
        F.max_by("a", "count").alias("a"))
    links = scratch.save(_verified(likely.select("a", "b"), sets, percent))

    parts = link_components(links)
    held = rare.join(parts, rare["doc_id"] == parts["id"], "left").select(
        "doc_id", "n", "one", "two", F.coalesce("component", "doc_id").alias("part"))
    held = scratch.save(held)
    # All common tokens of a similar pair lie at or after the first one, so that one leaves room for them in both sets.
    common = F.ceil((F.col("na") + F.col("nb")) * percent / (100 + percent) - 1e-6)
    room = (F.col("na") - F.col("ia") >= common) & (F.col("nb") - F.col("ib") >= common)
    pairs = None
    for order in ("one", "two"):
        side = held.select(F.posexplode(order).alias("at", "token"), "doc_id", "n", "part")
        found = side.toDF("ia", "token", "a", "na", "pa").join(side.toDF("ib", "token", "b", "nb", "pb"), "token").where(
            near & room & (F.col("a") < F.col("b")) & (F.col("pa") != F.col("pb"))).select("a", "b").distinct()
        pairs = found if pairs is None else pairs.join(found, ["a", "b"])
    more = scratch.save(_verified(pairs, sets, percent))
    parts = link_components(copies.toDF("a", "b").union(links).union(more))
    return all_sets.join(parts, all_sets["doc_id"] == parts["id"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Set sizes and components of all documents whose sets of four-word runs are at least 85 % alike."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
