"""Find test questions and answers in training texts with one Aho-Corasick automaton.

Texts and items are normalised alike: runs of digits, letters and characters beyond ASCII are words, with A to Z
lowered. Every distinct word of the items becomes one character, any other word a character that no item has. So a
text is scanned once, word by word, for all windows of all items, and the place of a match is the number of a word,
which leads back to its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, repeat
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.sources.scratch import Scratch

WINDOW = 10
AUTOMATON_BYTES = 1 << 20  # of item texts; takes about 100 MB in each worker
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_OTHER, _FIRST = "\0", 0x10000  # characters from 0x10000 on stand for words
_SPANS = "array<struct<start: bigint, stop: bigint>>"
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def normal_words(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemFinder:
    """The automaton over the windows of ``items`` (id, text)."""

    def __init__(self, items: tuple[tuple[str | None, str], ...]):
        self.codes: dict[bytes, str] = {}
        windows: dict[str, set] = {}
        for item_id, text in items:
            coded = "".join([self.codes.setdefault(w, chr(_FIRST + len(self.codes))) for w in normal_words(text)])
            for at in range(max(1, len(coded) - WINDOW + 1) if coded else 0):
                windows.setdefault(coded[at: at + WINDOW], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for window, ids in windows.items():
            self.automaton.add_word(window, (len(window), ids))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word numbers ``start, stop`` of every match, and the ids of the items found."""
        spans, ids = [], set()
        if self.codes:
            for last, (length, found) in self.automaton.iter("".join(map(self.codes.get, words, repeat(_OTHER)))):
                spans.append((last + 1 - length, last + 1))
                ids |= found
        return spans, ids


@lru_cache(maxsize=1)
def _finder(items: tuple) -> ItemFinder:
    """The finder of this worker process, kept from task to task."""
    return ItemFinder(items)


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _places(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of word numbers as places of characters in ``text``."""
    words, at, out = _WORD.finditer(text), 0, []
    for start, stop in spans:
        own = list(islice(words, start - at, stop - at))
        out.append((own[0].start(), own[-1].end()))
        at = stop
    return out


def _scan(items: tuple, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(items)
        for batch in batches:
            texts, rows = batch.column(1).to_pylist(), []
            for text, known, earlier in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = normal_words(text)
                spans, ids = finder.find(words)
                spans = _union(spans + [(s["start"], s["stop"]) for s in earlier])
                hit = sum(stop - start for start, stop in spans)
                if last and spans:
                    spans = _places(text, spans)
                rows.append((sorted({*known, *ids} - {None}), [{"start": a, "stop": b} for a, b in spans], len(words), hit))
            found, spans, sizes, hits = zip(*rows) if rows else ((), (), (), ())
            columns = [pa.array(found, pa.list_(pa.string())), pa.array(spans, _SPAN)]
            columns += [pa.array(sizes, pa.int64()), pa.array(hits, pa.int64())] if last else []
            names = ["items", "spans", "n_words", "n_hit"][: len(columns)]
            if not last:
                columns, names = [batch.column(1), *columns], ["text", *names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])
    return scan


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, items, spans, n_words, n_hit`` for every row of ``docs`` (``doc_id, text``).

    ``items`` (``item_id, text``) are searched by their windows of ``WINDOW`` consecutive words; one with fewer words is a
    single window, one without words is never found. ``items`` of the result lists the ids found, as sorted text;
    ``spans`` the places ``start, stop`` of the matches in characters of the original text, joined where they overlap or
    touch; ``n_hit`` counts the words inside them.

    A null or empty text has no words. Rows of ``docs`` are judged one by one, whatever their ids. Items that share an id
    are one item; one without an id marks its words but is not listed. Extra columns are ignored, and without documents
    there are no rows. Items beyond ``AUTOMATON_BYTES`` are dealt to several automata, each with a pass over the texts.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-overlap")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, ceil(size / AUTOMATON_BYTES))
    found = docs.select(F.col("doc_id").cast("long"), "text", F.expr("CAST(array() AS array<string>)").alias("items"),
                        F.expr(f"CAST(array() AS {_SPANS})").alias("spans"))
    def scan(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        last = part == parts - 1
        columns = f"items array<string>, spans {_SPANS}" + (", n_words bigint, n_hit bigint" if last else "")
        return found.mapInArrow(_scan(tuple(sorted(map(tuple, own), key=repr)), last), f"doc_id bigint, {'' if last else 'text string, '}{columns}")

    for part in range(parts - 1):
        found = scratch.save(scan(part))
    return scan(parts - 1)


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and which items those come from."""
    found = find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
