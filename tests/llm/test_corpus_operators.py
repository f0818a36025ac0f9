"""The corpus operators against brute-force versions on small tables. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from starlayer.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    near_vectors,
    nearest_vectors,
    ngram_model,
    packing,
    repeated_text,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, part string"


def _texts() -> list[str | None]:
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 9))) for _ in range(400)]
    passage = " ".join(rnd.choice(words) for _ in range(60))
    texts = ["\n".join(" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 25))) for _ in range(rnd.randint(1, 12)))
             for _ in range(60)]
    texts += [t + "\n" + passage for t in texts[:8]] + texts[:5] + [" ".join([*texts[9].split(" "), "end"])]
    return [*texts, None, "", " \n\t", "one", "x" * 3000, "Ab c\n" * 500, "." * 250, "12 34"]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "fr" if i % 2 else "en", None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, empty):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i: i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeated_text.remove_repeated_text(docs).collect():
        text = texts[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i: i + 200]] > 1:
                gone[i: i + 200] = True
        assert (r["n_bytes"], r["n_removed"]) == (len(text), gone.sum())
        assert bytes(r["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_repeated_passages_in_rows_without_an_id(spark):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=300))
    found = repeated_text.remove_repeated_text(spark.createDataFrame([(None, None), (None, passage), (1, passage)], "doc_id long, text string"))
    assert sorted((r["n_bytes"], r["n_removed"]) for r in found.collect()) == [(0, 0), (300, 300), (300, 300)]


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rnd = random.Random(2)
    runs = [sorted(bytes(rnd.choices(b"ab", k=rnd.randint(0, 6))) for _ in range(rnd.randint(0, 9))) for _ in range(5)]
    merged = list(repeated_text.merge_runs([repeated_text.front_code(r) for r in runs]))
    assert [m[2] for m in merged] == sorted(sum(runs, []))
    assert all(b[1] == repeated_text._common(a[2], b[2]) for a, b in zip(merged, merged[1:]))


def test_mixture_meets_targets(docs, rows, empty):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"], r["target"]] += r["taken"]
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.take_mixture(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_mixture_takes_whole_documents(docs, rows):
    taken = Counter((r["doc_id"], r["text"]) for r in mixing.take_mixture(docs).collect())
    assert taken and taken.keys() <= {(r[0], r[1]) for r in rows}
    for r in mixing.mix_sources(docs).where("size > 0").collect():
        assert 0 <= taken[r["doc_id"], rows[r["doc_id"]][1]] - r["copies"] <= (r["taken"] > r["copies"] * r["size"])


def test_packing_holds_every_id_once(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(packing.tokenizer_file()), packing.pack_documents(docs).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(rows[doc_id][1] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[p.start: p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert packing.pack_documents(empty).count() == 0


def test_line_dedup(docs, rows, empty):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    first: dict[str, int] = {}
    for r in rows:
        for line in (r[1] or "").split("\n"):
            first.setdefault(key(line), r[0])
    for r in line_dedup.dedup_lines(docs).collect():
        lines = (rows[r["doc_id"]][1] or "").split("\n")
        assert r["n_lines"] == len(lines)
        assert r["text"] == "\n".join(x for x in lines if len(key(x)) < 10 or first[key(x)] == r["doc_id"])
    assert line_dedup.dedup_lines(empty).count() == 0


def test_similar_documents(docs, rows, empty):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        n = min(4, len(words))
        return {tuple(w.lower() for w in words[i: i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = [shingles(r[1]) for r in rows]
    part = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    found = jaccard_join.jaccard_components(docs, width=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part))}
    assert jaccard_join.jaccard_components(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(5, text), (5, text), (None, text), (3, text), (None, text[::-1]), (None, text[::-1]), (7, "other"), (7, "words"), (8, None)]
    found = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(3, text), (None, text[::-1]), (7, "other"), (7, "words"), (8, None)]))


def test_language_of_held_out_texts(spark, empty):
    rnd = random.Random(1)
    words = {"en": ["the", "and", "with", "this"], "fr": ["été", "où", "çe", "les"]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=40)), lang) for i in range(200) for lang in [rnd.choice(["en", "fr"])]]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 ..", "en")], "doc_id long, text string, lang string")
    found = language_id.detect(table, language_id.train(table.where("doc_id < 150"))).where("doc_id >= 150").collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] >= 900 else r["lang"]) for r in found)
    assert language_id.train(empty) is None and language_id.detect(empty, None).count() == 0


def test_documents_in_several_languages_or_without_labels_stay(spark):
    rnd = random.Random(1)
    words = {"en": ["the", "and", "with"], "fr": ["été", "où", "çe"], "xx": ["zog", "kuk", "vim"], "yy": ["ŝĝ", "ĵĥ", "ŭĉ"]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=60)), lang) for i in range(400) for lang in [rnd.choice(list(words))]]
    parts = [" ".join(rnd.choices(w, k=2000)).encode()[:2560].decode("utf-8", "ignore") for w in words.values()]
    table = spark.createDataFrame([*rows, (900, " ".join(parts), None), (901, "12 ..", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_languages(spark, table, "").collect()} == {*range(400), 900}
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == 402


def test_length_totals(docs, empty):
    totals = token_counts.totals_by_limit(token_counts.length_histogram(docs)).collect()
    lengths = [r["tokens"] for r in totals for _ in range(r["documents"])]
    for r in totals:
        assert r["truncated_tokens"] == sum(min(n, r["tokens"]) for n in lengths)
        assert r["longer_documents"] == sum(n > r["tokens"] for n in lengths)
        assert r["share_within"] == pytest.approx(sum(n <= r["tokens"] for n in lengths) / len(lengths))
    frame = token_counts.totals_by_limit(token_counts.length_histogram(docs))
    for share in (0.01, 0.5, 1.0):
        quantile = sorted(lengths)[int(np.ceil(share * len(lengths))) - 1]
        assert token_counts.length_quantile(frame, share) == quantile == min(r["tokens"] for r in totals if r["share_within"] >= share)
    assert token_counts.length_histogram(empty).count() == 0


def test_ngram_scores(docs, rows, empty):
    model = ngram_model.train(docs.where("doc_id < 40"))
    counts = Counter(w for r in rows[:40] for w in [*re.findall("[^\x20\x09-\x0D]+", (r[1] or "").lower()), None])
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    for r in ngram_model.score_texts(docs, model).collect():
        words = [*re.findall("[^\x20\x09-\x0D]+", (rows[r["doc_id"]][1] or "").lower()), None]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r["score"] < 0
    assert ngram_model.score_texts(empty, model).count() == 0


def test_every_context_predicts_by_its_own_counts(spark):
    rnd = random.Random(8)
    texts = [[f"w{int(60_000 * rnd.random() ** 3)}" for _ in range(600)] for _ in range(200)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    pairs = Counter(p for t in texts[:150] for p in zip([0, *t], [*t, 1]))
    after, followers, before = Counter(), Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    for (a, _), n in pairs.items():
        after[a] += n
    ones, twos = (sum(n == k for n in pairs.values()) for k in (1, 2))
    discount = ones / (ones + 2 * twos)

    def score(a, b):
        lower = (before[b] + 1) / (len(pairs) + len(before) + 1)
        return np.log10((max(0, pairs[a, b] - discount) + discount * followers[a] * lower) / after[a] if after[a] else lower)

    found = ngram_model.score_texts(frame, ngram_model.train(frame.where("doc_id < 150"))).collect()
    assert len(followers) > 30_000 and len(found) == len(texts)
    for r in found:
        t = texts[r["doc_id"]]
        assert r["score"] == pytest.approx(sum(score(a, b) for a, b in zip([0, *t], [*t, 1])), abs=0.02)


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 2**63, 5000).astype(np.uint64) >> rng.integers(0, 60, 5000).astype(np.uint64))
    keys = np.concatenate([values, values + np.uint64(1)])
    found, place = ngram_model.EliasFano.of(values).find(keys), {int(v): i for i, v in enumerate(values)}
    assert found.tolist() == [place.get(int(k), -1) for k in keys]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(40, 16))
    table = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, np.repeat(base[:1], 30, axis=0), rng.normal(size=(200, 16))])
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [], 0)]
    return table, spark.createDataFrame([*((i, v.tolist(), 0) for i, v in enumerate(table)), *odd],
                                        "vec_id long, embedding array<double>, copies int")


def test_near_vectors(vectors):
    table, frame = vectors
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    part = np.arange(len(table))
    for _ in range(len(table)):
        part = np.where(near, part[None, :], len(table)).min(axis=1)
    for r in near_vectors.near_vector_groups(frame).collect():
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"]) == ((near[i].sum() - 1, part[i]) if i < 900 else (0, i))
    assert near_vectors.near_vector_groups(frame.limit(0)).count() == 0


def test_near_blocks_of_each_block():
    low = np.random.default_rng(6).uniform(0, 4, (37, 2))
    boxes = np.stack([low, low + 0.3], axis=1)
    levels = near_vectors._intervals(boxes)
    for i in range(len(boxes)):
        gap = np.maximum(0, np.abs(low - low[i]) - 0.3)
        near = np.flatnonzero((gap * gap).sum(axis=1) <= 0.25)
        assert sorted(near_vectors._near_blocks(levels, i, 0.5)) == near[near >= i].tolist()


def test_groups_of_vectors_meet_in_turns(spark, monkeypatch):
    for groups in (1, 2, 5, 6):
        met = []
        for own in range(groups):
            turn, opener, role = near_vectors._meetings(own, np.arange(groups), groups)
            assert all(np.bincount(turn) <= 2)  # so that a turn copies no group more than twice
            met += zip(turn.tolist(), opener.tolist(), role.tolist(), [own] * groups)
        tasks = {t[:2]: sorted(m[2:] for m in met if m[:2] == t[:2]) for t in met}
        pairs = sorted(tuple(sorted({g for _, g in held})) for held in tasks.values())
        assert pairs == sorted({tuple(sorted({a, b})) for a in range(groups) for b in range(groups)})
        assert all([role for role, _ in held] in ([1], [0, 2]) for held in tasks.values())

    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    monkeypatch.setattr(near_vectors, "GROUP_BLOCKS", 2)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 12))
    table = np.concatenate([base, *(base + rng.normal(size=base.shape) * 0.1 for _ in range(3)), base[:9]]).astype(np.float32)
    table[:9, 0], table[-9:, 0] = 0.0, -0.0
    unit = table / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    part = np.arange(len(table))
    for _ in range(len(table)):
        part = np.where(near, part[None, :], len(table)).min(axis=1)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vector_groups(frame).collect()}
    assert found == {i: (near[i].sum() - 1, part[i]) for i in range(len(table))}


def test_nearest_vectors(vectors):
    table, frame = vectors
    hits, found = 0, nearest_vectors.nearest_vectors(frame, frame.where("vec_id % 20 = 0")).toPandas()
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = (table * table[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len({*np.lexsort((np.arange(len(table)), -scores))[:20]} & {*own.vec_id})
        assert np.allclose(own.score, scores[own.vec_id]) and own["rank"].tolist() == list(range(1, 21))
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == -(-len(table) // 20)
