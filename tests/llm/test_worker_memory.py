"""What the worker processes keep in memory after their work on texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
from starlayer.llm import tokens, words


def test_hashing_short_texts_keeps_little():
    texts = [f"text {i} of some short words" for i in range(80_000)]
    words.powers.cache_clear()
    tracemalloc.start()
    try:
        count = sum(len(found) for found in words.word_hashes(texts))
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == 6 * len(texts)
    assert kept < 8 << 20 and most < 16 << 20


def test_hashes_do_not_depend_on_the_texts_around():
    long = "Ein langer Text " * 20_000
    texts = ["", None, "a", long, "Text a", *["b Text"] * 20_000]
    together = list(words.word_hashes(texts))
    assert len(together) == len(texts)
    for text, found in zip(texts[:6], together):
        np.testing.assert_array_equal(found, next(words.word_hashes([text])))


def test_an_encoder_forgets_rare_words_and_encodes_the_same(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 3)
    encoder = tokens.WordEncoder(tokens.tokenizer_file())
    text = "the cat and the dog, the bird and 12 fish"
    ids = encoder.encode(text)
    encoder.forget()
    assert len(encoder.known) == 3 and "" in encoder.known
    assert encoder.encode(text) == ids
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 5)
    assert encoder.encode(text) == ids == encoder.encode(text)
