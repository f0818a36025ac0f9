"""64-bit hashes of the words of many texts, computed over many short texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: A worker process keeps two tables of powers as long as a chunk, so a larger one costs memory and saves no time.
_CHUNK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base, and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in (_BASE, inverse))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place and the hash of every word in ``data``: a polynomial of its bytes, wherever it stands."""
    blank = np.concatenate([[True], _BLANK[data], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(max(2 * _CHUNK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, a hash of each of its words ``[^\\x20\\x09-\\x0D]+`` in order, with A to Z lowered."""

    def chunk(parts: list[bytes]) -> Iterator[np.ndarray]:
        starts, words = _hashes(_LOWER[np.frombuffer(b"\n".join(parts), np.uint8)])
        bounds = np.cumsum([0, *(len(p) + 1 for p in parts)])
        at = np.searchsorted(starts, bounds)
        return (words[a:b] for a, b in zip(at, at[1:]))

    parts, size = [], 0
    for text in texts:
        parts.append((text or "").encode("utf-8", "replace"))
        size += len(parts[-1])
        if size >= _CHUNK_BYTES:
            yield from chunk(parts)
            parts, size = [], 0
    if parts:
        yield from chunk(parts)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A shorter text is one run; one without words has none.
    """
    for words in word_hashes(texts):
        span = min(width, len(words))
        runs = np.zeros(len(words) - span + 1 if span else 0, np.uint64)
        for i in range(span):
            runs = mix(runs + words[i: i + len(runs)] + np.uint64(span))
        yield np.unique(runs)
