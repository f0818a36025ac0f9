"""Remove passages that also occur elsewhere in the corpus, from sorted suffixes around shared anchors.

A passage of ``LENGTH`` bytes repeats only if the suffixes at its start agree that far. Sorting the
suffixes of every byte would take many times the corpus, so one anchor stands for many starts: of
the byte runs of ``GRAM`` inside a passage, the one with the least hash, which equal passages share.

1. Anchors whose run occurs once in the corpus are dropped; most texts end here.
2. For the others, each task sorts the suffixes that start there, writes them front-coded (the length
   of the common prefix, then the rest) and sends them to where equal runs meet.
3. There, a loser tree merges the sorted runs. It knows how much each contender has in common with
   the last winner, so it never compares a known prefix again, and the common prefixes of
   neighbours come out with the order. Those of the bytes before the anchors are found likewise.
   Together they say which passages around an anchor repeat, byte for byte.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.words import mix, powers
from starlayer.sources.scratch import Scratch

LENGTH = 200
GRAM = 100
RUN_SUFFIXES = 100_000
PART_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 20
_SPAN = "doc_id long, body long, start long, stop long"


def anchors(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the places of its anchors and the hashes of the ``gram`` bytes there."""
    at = 0
    while at < len(texts):
        sizes = list(accumulate(len(t) for t in texts[at: at + 512]))
        n = max(1, int(np.searchsorted(sizes, _CHUNK_BYTES)))
        part = texts[at: at + n]
        at += n
        data = np.frombuffer(b"".join(part), np.uint8)
        bounds = np.cumsum([0, *map(len, part)])
        if len(data) < length:
            yield from ((np.zeros(0, np.int64), np.zeros(0, np.uint64)) for _ in part)
            continue
        up, down = powers(1 << max(20, int(len(data)).bit_length()))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        hashes = mix((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
        # The place in the low bits makes the first of equal hashes the least.
        bits = np.uint64(int(len(data)).bit_length())
        least, width = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), 1
        window = length - gram + 1
        while width < window:
            step = min(width, window - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        for start, stop in zip(bounds, bounds[1:]):
            own = chosen[start: max(start, stop - length + 1)]
            own = own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
            yield own - start, hashes[own]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
        found = list(anchors([t or b"" for t in texts]))
        counts = [len(places) for places, _ in found]
        owner = pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), counts)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([h for _, h in found]).view(np.int64)), owner,
             pa.array(np.concatenate([p for p, _ in found]).astype(np.int32))], names=["gram", "doc_id", "place"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by gram: those with an equal neighbour, and those at the edge of a batch."""
    for batch in batches:
        gram = batch.column(0).to_numpy()
        same = np.concatenate([[True], gram[1:] == gram[:-1], [True]])
        yield batch.filter(pa.array(same[1:] | same[:-1])).select(["doc_id", "place"])


def _common(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    step = 16
    while a[known: known + step] == b[known: known + step]:
        known += step
    while a[known] == b[known]:
        known += 1
    return known


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted suffixes as common prefix lengths with the one before, and the rests."""
    common = [0, *(_common(a, b) for a, b in zip(suffixes, suffixes[1:]))][: len(suffixes)]
    return common, [s[n:] for s, n in zip(suffixes, common)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """``run, common, suffix`` of front-coded runs in sorted order; ``common`` is shared with the one before.

    Every contender carries its common prefix with the last winner. The longer one is the smaller
    suffix; only if they are equal are bytes compared, from there on.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    feeds = [zip(*run) for run in runs]
    held: list[bytes | None] = [None] * size
    common = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's common prefix is then the one with the winner."""
        if held[a] is None or held[b] is None:
            return (b, a) if held[a] is None else (a, b)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        x, y = held[a], held[b]
        n = _common(x, y, common[a])
        if n == len(x) or n < len(y) and x[n] < y[n]:
            common[b] = n
            return a, b
        common[a] = n
        return b, a

    for i, feed in enumerate(feeds):
        _, held[i] = next(feed, (0, None))
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while (suffix := held[best]) is not None:
        yield best, common[best], suffix
        shared, rest = next(feeds[best], (0, None))
        held[best], common[best] = None if rest is None else suffix[:shared] + rest, shared
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _send_suffixes(parts: int):
    """Front-coded sorted runs of the suffixes at shared anchors, for the part where equal runs meet."""

    def flush(held: dict) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list] = {}
        for (suffix, before), owners in held.items():
            place = int.from_bytes(hashlib.blake2b(suffix[:GRAM], digest_size=8).digest(), "little") % parts
            by_part.setdefault(place, []).append((suffix, before, owners))
        for place, rows in by_part.items():
            rows.sort(key=lambda r: r[0])
            common, rests = front_code([r[0] for r in rows])
            run = pickle.dumps((common, rests, [r[1] for r in rows], [r[2] for r in rows]), protocol=5)
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([run])], names=["part", "run"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes, bytes], list] = {}
        for batch in batches:
            columns = [batch.column(i) for i in range(4)]
            for doc_id, body, text, places in zip(columns[0].to_pylist(), columns[1].to_pylist(),
                                                  columns[2].cast(pa.binary()).to_pylist(), columns[3].to_pylist()):
                text = text or b""
                for place in places:
                    suffix = text[place: place + LENGTH]
                    if len(suffix) >= GRAM:  # a place of another text under the same id may lie at the end
                        before = text[max(0, place - LENGTH + GRAM): place][::-1]
                        held.setdefault((suffix, before), []).append((doc_id, body, place))
                if len(held) >= RUN_SUFFIXES:
                    yield from flush(held)
                    held = {}
        yield from flush(held)

    return send


def _neighbours(rows: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of short byte strings and the common prefix of each with the one before."""
    order = np.array(sorted(range(len(rows)), key=rows.__getitem__))
    table = np.frombuffer(b"".join(rows[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    differ = np.concatenate([table[1:] != table[:-1], np.ones((len(table) - 1, 1), bool)], axis=1)
    return order, np.concatenate([[0], differ.argmax(axis=1)])


def _repeated_spans(runs: list[tuple]) -> Iterator[tuple]:
    """``owners, before, after``: how far the repeated passages around each anchor reach."""
    positions = [0] * len(runs)
    befores, owners, common, sizes = [], [], [], []
    for run, shared, suffix in merge_runs([r[:2] for r in runs]):
        at = positions[run]
        positions[run] += 1
        befores.append(runs[run][2][at])
        owners.append(runs[run][3][at])
        common.append(shared)
        sizes.append(len(suffix))
    common, sizes, room = np.array(common), np.array(sizes), np.array([len(b) for b in befores])
    order, common_before = _neighbours(befores, LENGTH - GRAM)
    twice = np.array([len(o) > 1 for o in owners])
    first, last = np.full(len(owners), -1), np.full(len(owners), -1)
    for before in range(LENGTH - GRAM + 1):  # passages that start so many bytes before the anchor
        usable = np.flatnonzero((room >= before) & (sizes >= LENGTH - before))
        left = np.empty(len(owners), np.int64)
        left[order] = np.cumsum(common_before < before)
        key = np.cumsum(common < LENGTH - before)[usable] * (len(owners) + 1) + left[usable]
        rank = np.argsort(key, kind="stable")
        same = np.concatenate([[False], key[rank][1:] == key[rank][:-1], [False]])
        again = np.zeros(len(usable), bool)
        again[rank] = same[1:] | same[:-1]
        found = usable[again | twice[usable]]
        first[found] = np.where(first[found] < 0, before, first[found])
        last[found] = before
    for i in np.flatnonzero(last >= 0):
        yield owners[i], int(last[i]), LENGTH - int(first[i])


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spans(runs: list[tuple]) -> pa.RecordBatch:
        rows = [(doc_id, body, place - before, place + after)
                for owners, before, after in _repeated_spans(runs) for doc_id, body, place in owners]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                                          names=["doc_id", "body", "start", "stop"])

    part, runs = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part and runs:
                yield spans(runs)
                runs = []
            part = row["part"]
            runs.append(pickle.loads(row["run"]))
    if runs:
        yield spans(runs)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, starts, stops in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                               batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            text, kept, at, removed = text or b"", [], 0, []
            for start, stop in sorted(zip(starts or [], stops or [])):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], stop)
                else:
                    removed.append([start, stop])
            for start, stop in removed:
                kept.append(text[at:start])
                at = stop
            kept.append(text[at:])
            out.append((doc_id, len(text), sum(b - a for a, b in removed), len(removed), b"".join(kept)))
        columns = list(zip(*out)) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining UTF-8 bytes) for every row of ``docs``.

    A byte goes if a string of ``LENGTH`` bytes over it also starts anywhere else, in the same text or
    another; all texts are judged as they came. Null and empty texts have no bytes. Repeated rows
    are copies of each other, so both lose what they share; a null ``doc_id`` is one more id.
    Extra columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("body"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, size // PART_BYTES)
    found = texts.select("doc_id", "text").mapInArrow(_find_anchors, "gram long, doc_id long, place int")
    sorted_grams = found.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram")
    # Places and spans are written, so that the shuffle files before them needn't stay until the end.
    shared = scratch.save(sorted_grams.mapInArrow(_shared, "doc_id long, place int").groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set("place").alias("places")), free_shuffles=True)
    sent = texts.join(shared, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "body", "text", "places")
    runs = sent.mapInArrow(_send_suffixes(parts), "part int, run binary").repartition("part").sortWithinPartitions("part")
    spans = scratch.save(runs.mapInArrow(_merge_parts, _SPAN).groupBy(F.col("doc_id").alias("id"), F.col("body").alias("of")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")), free_shuffles=True)
    cut = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("body") == F.col("of")), "left")
    return cut.select("doc_id", "text", "starts", "stops").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of 200 bytes found elsewhere, and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
