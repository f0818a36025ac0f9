"""Find stretches of text that repeat a few words over and over, and collapse them to one round.

A run repeats its period at least four times, so each of its words occurs at least four times in it.
Words that are rarer than that in a segment belong to no run there and split it; the pieces are judged
again by their own counts until nothing splits any more. Ordinary prose falls apart within a few
rounds. What survives is scanned for words that recur at a fixed lag. Long lags are not tried one by one:
the window at every ``B``-th word is compared with those ``B`` to ``2B`` words later, and a run
whose period lies between has such a window, which recurs after exactly one period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.words import mix

MIN_WORDS = 6
MIN_ROUNDS = 4
_SHORT_LAGS = 8
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values starts and stops."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """The segments of ``words`` (small whole numbers) in which every word is frequent enough for a run."""
    stable: list[tuple[int, int]] = []
    kinds = np.bincount(words)
    starts, stops = _stretches(kinds[words] >= MIN_ROUNDS)
    while (long := stops - starts >= MIN_WORDS).any():
        starts, sizes = starts[long], (stops - starts)[long]
        owner, ends = np.repeat(np.arange(len(starts)), sizes), np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        _, which, counts = np.unique(owner * len(kinds) + words[places], return_inverse=True, return_counts=True)
        frequent = counts[which] >= MIN_ROUNDS
        split = np.bincount(owner, weights=~frequent) > 0
        stable += zip(starts[~split].tolist(), (starts + sizes)[~split].tolist())
        stay = frequent & split[owner]
        together = stay[1:] & stay[:-1] & (owner[1:] == owner[:-1])
        starts = places[stay & ~np.concatenate([[False], together])]
        stops = places[stay & ~np.concatenate([together, [False]])] + 1
    return sorted(stable)


def _grow(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words recur ``lag`` words later, with those later words."""
    start, stop, step = at, at, 16
    while stop + lag < len(words):
        same = words[stop: stop + step][: len(words) - lag - stop] == words[stop + lag: stop + lag + step]
        if not same.all():
            stop += int(same.argmin())
            break
        stop, step = stop + len(same), 2 * step
    step = 16
    while start > 0:
        low = max(0, start - step)
        same = (words[low:start] == words[low + lag: start + lag])[::-1]
        if not same.all():
            start -= int(same.argmin())
            break
        start, step = low, 2 * step
    return start, stop + lag


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in ``words``, by start, then period."""
    found: list[tuple[int, int, int]] = []

    def keep(start: int, stop: int, lag: int) -> None:
        """A stretch counts under its least period, which divides every other one."""
        if stop - start >= max(MIN_WORDS, MIN_ROUNDS * lag) and not any(
                lag % p == 0 and np.array_equal(words[start: start + lag], words[start + p: start + p + lag])
                for p in range(1, lag // 2 + 1)):
            found.append((start, stop - start, lag))

    for lag in range(1, min(_SHORT_LAGS - 1, len(words) // MIN_ROUNDS) + 1):
        starts, stops = _stretches(words[:-lag] == words[lag:])
        long = stops - starts >= max(MIN_WORDS, MIN_ROUNDS * lag) - lag
        for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
            keep(start, stop + lag, lag)
    step, windows = 1, mix(words.astype(np.uint64) + np.uint64(1))
    while MIN_ROUNDS * step <= len(words):
        windows = mix(windows[:-step] * np.uint64(3) + windows[step:])  # hashes of 2 * step words
        if step >= _SHORT_LAGS:
            anchors = np.arange(0, len(windows) - step, step)
            later = np.lib.stride_tricks.sliding_window_view(np.concatenate([windows, np.zeros(step, np.uint64)]), step)
            again = later[anchors + step] == windows[anchors, None]
            hits = np.flatnonzero(again.any(axis=1))
            reach: dict[int, int] = {}
            for at, lag in zip(anchors[hits].tolist(), (again[hits].argmax(axis=1) + step).tolist()):
                if at + lag >= reach.get(lag, 0):
                    start, reach[lag] = _grow(words, at, lag)
                    keep(start, reach[lag], lag)
        step *= 2
    return sorted(set(found), key=lambda r: (r[0], r[2]))


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a list of words, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    known: dict = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words])
    runs = []
    for start, stop in surviving_segments(ids):
        runs += [(start + at, length, period) for at, length, period in scan_lags(ids[start:stop])]
    return runs


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_runs, kept = [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            words = (text or b"").split()  # splits bytes at the six ASCII blanks only
            runs = periodic_runs(words)
            if runs:
                stay = np.ones(len(words), bool)
                for start, length, period in runs:
                    stay[start + period: start + length] = False
                words = [words[i] for i in np.flatnonzero(stay).tolist()]
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(all_runs, pa.list_(_RUN)), pa.array(kept, pa.binary())],
                                         names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and least ``period`` in words of every
    longest stretch that repeats its period at least four times and has at least six words, by start, then
    period. ``collapsed`` holds the UTF-8 words joined by single spaces, without those that lie in a run after
    its first period. Words are separated by ASCII blanks.

    A null, empty or blank text has no words and no runs. Rows are judged one by one, so repeated rows and null
    ids don't matter; very long texts take time in proportion to n log n. Extra columns are ignored and an
    empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse, f"doc_id bigint, runs {_RUNS}, collapsed binary")


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of each document: their number, the one repeated most often, and digests of all runs and of the collapsed text.

    The first four columns after ``n_runs`` are null without a run. ``exponent_milli`` is a thousand times length by
    period, rounded down. Ties go to the smallest start, then period.
    """
    found = collapse_runs(docs)
    order = "CASE sign(b.length * a.period - a.length * b.period) WHEN 0 THEN {} ELSE sign(b.length * a.period - a.length * b.period) END"
    ties = "CASE WHEN a.start = b.start THEN sign(a.period - b.period) ELSE sign(a.start - b.start) END"
    found = found.withColumn("top", F.expr(f"get(array_sort(runs, (a, b) -> CAST({order.format(ties)} AS INT)), 0)"))
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
