"""Word hashes and word windows of whole texts, as numpy arrays inside Spark tasks.

A word is a maximal run of characters other than the six ASCII white-space characters, which is what
``bytes.split()`` yields on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, one after another, and where each text's words start (one more entry ends the last)."""
    parts, sizes = [np.empty(0, np.uint64)], [0]
    for text in texts:
        words = split_words(text)
        parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        sizes.append(len(words))
    return np.concatenate(parts), np.cumsum(sizes)


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position on, and whether they all lie in one text."""
    n = len(words)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        total[: n - k] += words[k:] * mix(np.uint64([k]))
    ends = np.repeat(starts[1:], np.diff(starts))
    return mix(total), np.arange(n) + size <= ends


def owners(starts: np.ndarray) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
