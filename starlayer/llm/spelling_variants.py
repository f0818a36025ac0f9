"""Group rare spellings with the frequent word that they are one letter away from.

The vocabulary is scanned as a sorted list, where neighbours share long prefixes. The rows of the edit matrix between
a word and a prefix are the same for all words that start with it, so they are computed once for each distinct prefix:
the common prefix lengths of neighbours tell how far it reaches. Only the three cells around the diagonal can stay
within one edit, and a range of words is skipped as soon as their shared prefix exceeds it.

A single edit leaves the first or the last half of a word as it is. So the list is dealt to tasks by that half, once
sorted from the front and once from the back, and no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.sources.scratch import Scratch

MIN_LETTERS = 7
MIN_COUNT = 2
MIN_RATIO = 10
_BATCH_WORDS = 50_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NEAR = "word string, n_near bigint, form_n bigint, form string"


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: runs of at least ``MIN_LETTERS`` letters (A to Z and U+00C0 to U+00FF) that occur ``MIN_COUNT`` times or more.

    A to Z are lowered, other letters stay. Null and empty texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}"), F.lit(0))).alias("word"))
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word"))
    return runs.groupBy(lowered.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its unchanged halves, for partners of its own length, one letter less and one more.

    ``short`` is the length of the shorter word of a pair; ``rest`` is what may differ, read away from the shared half.
    """
    sized = words.withColumn("short", F.explode(F.array(F.length("word") - 1, F.length("word"))))
    half = F.expr("short div 2")
    front = F.struct(F.lit(False).alias("from_end"), F.expr("left(word, short div 2)").alias("shared"),
                     F.expr("substring(word, short div 2 + 1)").alias("rest"))
    back = F.struct(F.lit(True).alias("from_end"), F.expr("right(word, short - short div 2)").alias("shared"),
                    F.reverse(F.expr("left(word, length(word) - short + short div 2)")).alias("rest"))
    return sized.where(half > 0).select("short", "n", F.explode(F.array(front, back)).alias("part")).select(
        "part.from_end", "short", "part.shared", "part.rest", "n")


def _common_prefixes(letters: np.ndarray, at: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The common prefix length of each word with the one before; -1 at the start of a group."""
    common = np.where(np.concatenate([[False], group[1:] == group[:-1]]), 0, -1)
    open_, depth = np.flatnonzero(common == 0), 0
    while len(open_):
        open_ = open_[(sizes[open_] > depth) & (sizes[open_ - 1] > depth)]
        open_ = open_[letters[at[open_] + depth] == letters[at[open_ - 1] + depth]]
        depth += 1
        common[open_] = depth
    return common


def near_pairs(rests: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of strings in the same group that are exactly one edit apart, both ways round.

    ``rests`` is sorted within each group and has no repeats there.
    """
    sizes = np.array([len(r) for r in rests])
    letters = np.frombuffer(("".join(rests) + "\0").encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    common = _common_prefixes(letters, at, sizes, group)
    firsts = np.flatnonzero(common < 0)
    ends = np.append(firsts[1:], len(rests))
    low_of, high_of = np.repeat(firsts, ends - firsts), np.repeat(ends, ends - firsts)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for begin in range(0, len(rests), _BATCH_WORDS):
        word = np.arange(begin, min(begin + _BATCH_WORDS, len(rests)))
        word = word[high_of[word] - low_of[word] > 1]
        low, high, depth = low_of[word], high_of[word], 0
        # Edits between the prefix so far and the word's prefix of one letter less, as many and one more.
        less, same, more = np.full(len(word), 2, np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        while len(word):
            longer = sizes[word] - depth
            edits = np.select([longer == -1, longer == 0, longer == 1], [less, same, more], 2)
            hit = (sizes[low] == depth) & (edits == 1)
            found.append((word[hit], low[hit]))
            # Go on with each longer prefix in the range.
            depth += 1
            if (high - low > 1).any():
                edges = np.flatnonzero(common < depth)
                starts = edges[sizes[edges] >= depth]
                stops = np.append(edges, len(rests))[np.searchsorted(edges, starts) + 1]
                a, b = np.searchsorted(starts, low), np.searchsorted(starts, high)
                owner = np.repeat(np.arange(len(word)), b - a)
                child = np.arange(len(owner)) + np.repeat(a - np.cumsum(b - a) + b - a, b - a)
                low, high = starts[child], stops[child]
            else:
                owner = np.flatnonzero(sizes[low] >= depth)
                low, high = low[owner], high[owner]
            word, less, same, more = word[owner], less[owner], same[owner], more[owner]
            letter, place, size = letters[at[low] + depth - 1], at[word] + depth - 1, sizes[word]

            def differs(shift: int) -> np.ndarray:
                inside = (size >= depth + shift) & (depth + shift > 0)
                return ~inside | (letters[np.where(inside, place + shift, 0)] != letter)

            less = np.minimum(less + differs(-1), same + 1)
            same = np.minimum(np.minimum(same + differs(0), more + 1), less + 1)
            more = np.minimum(more + differs(1), same + 1)
            open_ = (np.minimum(np.minimum(less, same), more) <= 1) & ((high - low > 1) | (low != word))
            word, low, high = word[open_], low[open_], high[open_]
            less, same, more = (np.minimum(x[open_], 2).astype(np.int8) for x in (less, same, more))
    return tuple(np.concatenate(x) for x in zip(*found))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by group and rest: how many near words each word has there, and the most frequent one."""

    def answer(groups: list[tuple[tuple, list[str], list[int]]]) -> pa.RecordBatch:
        rests, n = sum((g[1] for g in groups), []), np.array(sum((g[2] for g in groups), []))
        group = np.repeat(np.arange(len(groups)), [len(g[1]) for g in groups])
        words = [r[::-1] + shared if from_end else shared + r for (from_end, _, shared), own, _ in groups for r in own]
        word, other = near_pairs(rests, group)
        # Two words of the greater length belong to another group. Where both halves stay, the front counts.
        long = np.array([len(w) for w in words]) > np.array([g[0][1] for g in groups])[group]
        known = {(g, r): i for i, (g, r) in enumerate(zip(group.tolist(), rests)) if groups[g][0][0] and not long[i]}
        inner = np.array([known.get((g, r[1:]), -1) if far else -1 for g, r, far in zip(group.tolist(), rests, long.tolist())], np.int64)
        own = ~(long[word] & long[other]) & (inner[word] != other) & (inner[other] != word)
        word, other = word[own], other[own]
        place = np.zeros(len(words), np.int64)
        named = np.unique(other).tolist()
        place[sorted(named, key=words.__getitem__)] = np.arange(len(named))
        order = np.lexsort((place[other], -n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])[: len(word)])
        best = other[first]
        return pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in word[first].tolist()], pa.string()), pa.array(np.diff(np.append(first, len(word)))),
             pa.array(n[best]), pa.array([words[i] for i in best.tolist()], pa.string())], names=["word", "n_near", "form_n", "form"])

    groups: list[tuple[tuple, list[str], list[int]]] = []
    size = 0
    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        rests, n = batch.column(3).to_pylist(), batch.column(4).to_pylist()
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)] if keys else []
        for a, b in zip(edges, edges[1:]):
            if groups and groups[-1][0] == keys[a]:
                groups[-1][1].extend(rests[a:b])
                groups[-1][2].extend(n[a:b])
            else:
                if size >= _BATCH_WORDS:
                    yield answer(groups)
                    groups, size = [], 0
                groups.append((keys[a], rests[a:b], n[a:b]))
            size += b - a
    if groups:
        yield answer(groups)


def _follow(forms: DataFrame, scratch: Scratch, steps: int) -> DataFrame:
    """``word, root``: the end of each chain of forms; every step doubles the part of it that is known."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = scratch.save(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every row of ``words`` (distinct ``word``, and how often it occurs, ``n``).

    Two words are near if one inserted, deleted or replaced code point turns one into the other; ``n_near`` counts them.
    ``form`` is the most frequent near word (of equals the first in code-point order) if it occurs at least ``MIN_RATIO``
    times as often, else null, and ``form_n`` its ``n``. ``root`` is where the forms lead from word to word; a word without
    a form is its own root. Words need two letters at least to be near others; an empty table gives no rows.
    """
    scratch = Scratch(words.sparkSession, "spelling-variants")
    words = scratch.save(words.select("word", "n"))
    halves = _halves(words)
    keys = halves.columns[:3]
    halves = halves.select(*keys, "rest", "n").repartition(*keys).sortWithinPartitions(*keys, "rest")
    near = halves.mapInArrow(_near_words, _NEAR)
    counted = near.union(words.select("word", F.lit(0), F.lit(None), F.lit(None))).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form"))).alias("best"))
    best = words.join(counted, "word").select("word", "n", "n_near", F.when(-F.col("best.col1") >= MIN_RATIO * F.col("n"), F.col("best")).alias("best"))
    found = scratch.save(best.select("word", "n", "n_near", "best.form", (-F.col("best.col1")).alias("form_n")))
    most, least = found.agg(F.max("n"), F.min("n")).first()
    chain = max(1, ceil(log((most or 1) / (least or 1), MIN_RATIO)))  # each form is so many times as frequent
    roots = _follow(found.where("form IS NOT NULL"), scratch, ceil(log2(chain)))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variant_report(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` with the frequent spelling it is a variant of."""
    return group_variants(count_words(docs)).select("word", "form", "root", "n", "n_near", "form_n")
