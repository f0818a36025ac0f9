"""Spelling variants, benchmark passages and periodic runs against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from starlayer.llm import benchmark_overlap, periodic_runs, spelling_variants

DOCS = "doc_id long, text string, word string, items string, runs string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS)


def _near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_near_pairs_within_groups():
    rnd = random.Random(3)
    for _ in range(200):
        groups = [sorted({"".join(rnd.choices("abc"[: rnd.randint(1, 3)], k=rnd.randint(0, 7))) for _ in range(20)}) for _ in range(3)]
        rests = sum(groups, [])
        group = np.repeat(np.arange(3), [len(g) for g in groups])
        found = sorted(zip(*(x.tolist() for x in spelling_variants.near_pairs(rests, group))))
        assert found == [(i, j) for i, a in enumerate(rests) for j, b in enumerate(rests) if group[i] == group[j] and _near(a, b)]


def test_variants_lead_to_the_frequent_spelling(spark):
    rnd = random.Random(8)
    counts = Counter({"".join(rnd.choices("abé", k=rnd.randint(7, 9))): int(rnd.paretovariate(0.4)) % 3000 for _ in range(400)})
    counts |= Counter({"running": 2000, "runnin": 5000, "runing": 9, "rúnning": 180, "rúnning" + "g": 3, "z" * 5000: 90, "z" * 5001: 2})
    counts = {w: n for w, n in counts.items() if n > 1}
    found = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    near = {w: [o for o in counts if _near(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    forms = {w: f for w, f in best.items() if counts[f] >= 10 * counts[w]}
    expected = []
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        expected.append((w, counts[w], len(near[w]), forms.get(w), counts.get(forms.get(w)), root))
    assert sorted(map(tuple, found)) == sorted(expected)
    assert forms["rúnningg"] == "rúnning" and forms["z" * 5001] == "z" * 5000


def test_words_of_odd_texts(spark):
    texts = [None, "", "Letters letters lettérs LETTÉRS LettÉrs short", "lettersĀlettérs1letters", "x" * 20_000, "x" * 20_000]
    found = {r["word"]: r["n"] for r in spelling_variants.count_words(_docs(spark, texts)).collect()}
    assert found == {"letters": 4, "lettérs": 2, "lettÉrs": 2, "x" * 20_000: 2}
    assert spelling_variants.variant_report(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(benchmark_overlap, "AUTOMATON_BYTES", automaton_bytes)
    rnd = random.Random(4)
    words = ["One", "two", "ñu", "4", "Ö", "six"]
    items = [(i % 25, " ".join(rnd.choices(words, k=rnd.choice([1, 3, 9, 10, 11, 14])))) for i in range(30)]
    items += [(90, None), (91, "?!"), (None, "only here"), items[0]]
    texts = ["".join(w + rnd.choice([" ", ", ", "-\n"]) for w in rnd.choices(words, k=rnd.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "¿?", "say ONLY, here.", " ".join(["one"] * 9), "filler " * 50_000 + items[5][1].upper()]
    low = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def split(text):
        return [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in low.findall(text or "")]

    windows = [(i, w[at: at + 10]) for i, t in items for w in [split(t)] for at in range(max(1, len(w) - 9) if w else 0)]
    items_table = spark.createDataFrame(items, "item_id long, text string")
    for r in benchmark_overlap.find_items(_docs(spark, texts), items_table).collect():
        text, found, hit = texts[r["doc_id"]], set(), set()
        own = split(text)
        for item, window in windows:
            for at in range(max(0, len(own) - 100), len(own) - len(window) + 1):
                if own[at: at + len(window)] == window:
                    found.add(item)
                    hit |= set(range(at, at + len(window)))
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(own), len(hit), sorted(str(i) for i in found - {None}))
        inside = [w for start, stop in r["spans"] for w in split(text[start:stop])]
        assert inside == [own[i] for i in sorted(hit)]
    assert benchmark_overlap.find_items(_docs(spark, []), items_table).count() == 0
    assert {r["n_hit"] for r in benchmark_overlap.find_items(_docs(spark, texts), items_table.limit(0)).collect()} == {0}


def _runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            stop = at
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            size = stop + period - at
            if stop > at and size >= max(6, 4 * period) and not any(
                    words[at: at + size - p] == words[at + p: at + size] for p in range(1, period)):
                found.append((at, size, period))
            at = stop + 1 if stop == at else stop
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rnd: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < 150:
        block = rnd.choices("abcd"[: rnd.randint(1, 4)], k=rnd.randint(1, 25))
        words += (block * 9)[: int(len(block) * rnd.choice([1, 1, 3.9, 4, 4.3, 7]))]
    return words


def test_periodic_runs_of_word_lists():
    rnd = random.Random(6)
    for _ in range(300):
        words = _repetitive(rnd)
        assert periodic_runs.periodic_runs(words) == _runs(words)


def test_collapsed_texts(spark):
    rnd = random.Random(7)
    texts = [rnd.choice([" ", "\n", "\x0b "]).join(_repetitive(rnd)) for _ in range(30)]
    texts += [None, "", " \t", "a a a a a", "a a a a a a", "one two " * 4, "x x x x", "no no " * 100_000, texts[0]]
    for r in periodic_runs.collapse_runs(_docs(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = [(0, 200_000, 1)] if len(words) == 200_000 else _runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert bytes(r["collapsed"]).decode() == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(_docs(spark, [])).count() == 0


def test_the_most_repeated_run_leads_the_report(spark):
    found = periodic_runs.run_report(_docs(spark, ["a b a b a b a b c c c c c c d d d d d d", "plain words", None])).orderBy("doc_id").collect()
    assert tuple(found[0])[:6] == (0, 3, 8, 6, 1, 6000)
    assert [tuple(r)[1:6] for r in found[1:]] == [(0, None, None, None, None)] * 2
