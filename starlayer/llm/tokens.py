"""Token ids of whole texts, encoded word by word with a bounded memory of known words."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice

MEMORY_WORDS = 600_000
#: So many stay when the memory is full, and between tasks, when other steps need the room. Common words are among the first.
KEPT_WORDS = 100_000
LONG_WORD = 64
DEFAULT_FILE = "word_bpe_49k.json"
_MARKS = ".,"
# A mark beside another one, or beside a character that the tokenizer takes for one.
_MARK_RUNS = re.compile(r"[.,_](?:(?<=_)|[^\w\s]|[\x1c-\x1f]|(?<=[^\w\s].)|(?<=[\x1c-\x1f].))")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class WordEncoder:
    """Encodes texts with a lower-casing word-end BPE tokenizer that drops white space.

    Such a tokenizer encodes every word between blanks by itself, and letters apart from the
    punctuation after them. So the ids of up to ``MEMORY_WORDS`` words are remembered, and new
    plain words are encoded together: the word-end token closes each. Everything else, such as
    digits, marks inside a word or very long words, is encoded as it stands.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.word_ends = {i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")}
        self.known: dict[str, bytes] = {"": b""}

    def _raw(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        """Remember plain words (letters only)."""
        start, ids, ends, known = 0, self._raw(" ".join(words)), self.word_ends, self.known
        at = iter(words)
        for i, token in enumerate(ids, 1):
            if token in ends:
                known[next(at)] = array("I", ids[start:i]).tobytes()
                start = i

    def forget(self) -> None:
        """Remember only the ``KEPT_WORDS`` words met first."""
        if len(self.known) > KEPT_WORDS:
            self.known = dict(islice(self.known.items(), KEPT_WORDS))

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit values; nothing for a null or blank text."""
        # Special tokens are found before letters are lowered, and the marks after an İ depend on its form.
        if "<|" in (text or "") or "İ" in (text or ""):
            return array("I", self._raw(text)).tobytes()
        text = (text or "").replace("Σ", "σ").lower()  # else Python's form of it depends on the letters around
        text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        if not _MARK_RUNS.search(text):  # a run of marks is one piece
            for mark in _MARKS:
                text = text.replace(mark, f" {mark} ")
        words = text.split(" ")
        if len(self.known) > MEMORY_WORDS:
            self.forget()
        known = self.known
        ids = list(map(known.get, words))
        if None in ids:
            gaps = [i for i, found in enumerate(ids) if found is None]
            new = {words[i] for i in gaps}
            self._learn([w for w in new if w.isalpha() and len(w) <= LONG_WORD])
            once, rest = {}, [w for w in new if w not in known]
            for w, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
                (known if len(w) <= LONG_WORD else once)[w] = array("I", found.ids).tobytes()
            for i in gaps:
                ids[i] = known[words[i]] if words[i] in known else once[words[i]]
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its known words from task to task."""
    return WordEncoder(path)
