"""The stages of the corpus pipeline on tables with odd column names, and token lengths and letters. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from starlayer.llm import language_id, line_dedup, mixing, token_counts, tokens

NAMES = ["doc_id", "text", "lang", "source", "_row", "_id", "_body", "_drop", "_copies", "lang_pred", "score", "n_lines", "a.b", "doc id"]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    words = {lang: ["".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(300)] for lang, letters in (("en", "abcdefg"), ("es", "ñóíklmn"))}
    texts = [("en" if i % 2 else "es", "\n".join(" ".join(rnd.choices(words["en" if i % 2 else "es"], k=12)) for _ in range(4))) for i in range(80)]
    texts += texts[:6] + [("en", None), ("en", ""), (None, "12 ½ ² Ⅷ")]
    return [(i, text, lang, f"s{i % 2}", *[f"{name} of {i}" for name in NAMES[4:]]) for i, (lang, text) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in NAMES[4:])).cache()


def _passed_on(found, rows):
    """The columns that no stage looks at still belong to their documents."""
    kept = [found.columns.index(name) for name in NAMES[4:]]
    return all([r[i] for i in kept] == list(rows[r[0]][4:]) for r in found.collect())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, docs, rows, name, stage):
    found = stage(spark, docs, "")
    assert found.columns == NAMES and _passed_on(found, rows) and found.count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0


def test_operators_keep_columns_of_any_name(docs, rows):
    free = docs.drop("n_lines")
    assert line_dedup.dedup_lines(free).columns == [*free.columns, "n_lines", "n_dropped"]
    assert _passed_on(mixing.take_mixture(docs), rows)


def test_pipeline_packs_what_its_stages_keep(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert 80 >= found.doc_id.nunique() > 60 and not {80, 81, 82, 83, 84, 85, 86, 87, 88} & set(found.doc_id)  # copies and texts without letters
    assert found.groupby("sequence_id").length.sum().max() <= 2048
    (tmp_path / "empty").mkdir()
    docs.limit(0).select("doc_id", "text", "lang", "source").write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("text,letters", [("12 ½ ² Ⅷ _", False), ("٣", False), ("- ß", True), ("語", True), ("", False)])
def test_only_letters_have_a_language(spark, text, letters):
    network = language_id.ByteNetwork(["en", "es"])
    found = language_id.detect(spark.createDataFrame([(1, text)], "doc_id long, text string"), network).first()
    assert (found["lang_pred"] != "und") == letters


def test_lengths_are_those_of_the_tokenizer(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_FILE))
    texts = docs.select("text").union(spark.createDataFrame([("İ् İstanbul. É,é 3.5 <|x|>",), ("word " * 30_000,)], "text string"))
    expected = sorted(len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in texts.collect())
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    totals = token_counts.document_length_totals(spark, str(tmp_path)).collect()
    assert sorted(np.repeat([r["tokens"] for r in totals], [r["documents"] for r in totals]).tolist()) == expected
    assert texts.where(F.col("text").isNull()).count() == 1
