"""Vectorised 64-bit hashes of words and word shingles, the same in every process."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

#: Texts are handled this many characters at a time, which bounds the memory of a task.
CHUNK_CHARS = 4_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers in which every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts in order, in UTF-8 with A-Z in lower case, in lists of about CHUNK_CHARS."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode().lower())
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' hashes, each place's index into them, and where each text's places end.

    Words are what ASCII white space separates.
    """
    words: list[bytes] = []
    ends = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        words += text.split()
        ends[i] = len(words)
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64), ends
    places, distinct = pd.factorize(np.array(words, dtype=object))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)), places, ends


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word hashes."""
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i]
    return mixed(total)
