"""Licence texts inside documents, also when they were changed a little.

The word n-grams of every licence are winnowed: of each few in a row, the one with the smallest hash is kept. An inverted index
from those hashes to licence and place picks candidates in a document, and a banded alignment of the words around a candidate
says how much of the licence is there, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dualclock.llm.license_texts import TEMPLATES
from dualclock.llm.words import hash_words, window_hashes

_WORD = re.compile(r"[^\W_]+")
_MATCHES = "array<struct<license: string, coverage: double, start: int, end: int>>"
_ARROW = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def plain_words(text: str) -> str:
    """Lower-case words of letters and digits only, joined by spaces."""
    return " ".join(_WORD.findall(text)).lower()


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` in a row, the last one of equals; all texts that share so many share one."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - np.argmin(hashes[::-1])]) if len(hashes) else np.empty(0, int)
    rows = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(rows)) + window - 1 - rows.argmin(1))


def align(template: list[str], words: list[str], shift: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence whose places differ by ``shift`` to within ``band``: its length, and its first and last place in ``words``."""
    width = 2 * band + 1
    before = [(0, 0, -1)] * (width + 1)  # length, minus the first place, last place
    for i, word in enumerate(template):
        row = [(0, 0, -1)] * (width + 1)
        for d in range(width):
            j = i + shift + d - band
            best = max(before[d + 1], row[d - 1] if d else (0, 0, -1))
            if 0 <= j < len(words) and words[j] == word:
                length, first, _ = before[d]
                best = max(best, (length + 1, first if length else -j, j))
            row[d] = best
        before = row
    length, first, last = max(before)
    return length, -first, last


@dataclass(frozen=True)
class Scanner:
    """An index of the winnowed n-grams of licence templates."""

    names: list[str]
    words: list[list[str]]
    hashes: np.ndarray
    places: list[list[tuple[int, int]]]
    size: int
    band: int
    least: float

    @classmethod
    def build(cls, templates: dict[str, str], size: int = 3, window: int = 3, band: int = 8, least: float = 0.7) -> Scanner:
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        words = [plain_words(t).split() for t in templates.values()]
        for k, own in enumerate(words):
            hashes, whole = window_hashes(*hash_words([" ".join(own)]), min(size, len(own)))
            for place in winnow(hashes[whole], window).tolist():
                index[int(hashes[place])].append((k, place))
        ordered = sorted(index)
        return cls(list(templates), words, np.array(ordered, np.uint64), [index[h] for h in ordered], size, band, least)

    def scan(self, texts: list[str | None]) -> list[list[tuple[str, float, int, int]]]:
        """Licences in each text with the share of their words found and the span (code points, end exclusive), in text order.

        Where spans overlap, the one that matches most words stays.
        """
        hashes, starts = hash_words(plain_words(t) if t else None for t in texts)
        grams, whole = window_hashes(hashes, starts, self.size)
        at = np.minimum(np.searchsorted(self.hashes, grams), len(self.hashes) - 1)
        hits = np.flatnonzero(whole & (self.hashes[at] == grams))
        found: list[list[tuple[str, float, int, int]]] = [[] for _ in texts]
        text_of = np.searchsorted(starts, hits, "right") - 1
        for k in np.unique(text_of).tolist():
            own = hits[np.searchsorted(text_of, k) : np.searchsorted(text_of, k, "right")]
            found[k] = self._matches(texts[k], [(int(at[h]), int(h - starts[k])) for h in own.tolist()])
        return found

    def _matches(self, text: str, hits: list[tuple[int, int]]) -> list[tuple[str, float, int, int]]:
        places = list(_WORD.finditer(text))
        words = [m[0].lower() for m in places]
        shifts = sorted({(k, place - inside) for h, place in hits for k, inside in self.places[h]})
        matches, last = [], (-1, 0)
        for k, shift in shifts:
            if k == last[0] and shift - last[1] <= self.band // 2:
                continue  # the band of the candidate before covers this one
            last = (k, shift)
            length, first, end = align(self.words[k], words, shift, self.band)
            if length >= self.least * len(self.words[k]):
                matches.append((length, k, places[first].start(), places[end].end()))
        chosen: list[tuple[int, int, int, int]] = []
        taken = np.zeros(len(text), bool)
        for length, k, start, end in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if not taken[start:end].any():
                chosen.append((length, k, start, end))
                taken[start:end] = True
        return [(self.names[k], length / len(self.words[k]), start, end) for length, k, start, end in sorted(chosen, key=lambda m: m[2])]


def find_licenses(text: Column | str, templates: dict[str, str] | None = None) -> Column:
    """Licences in a text: an array of license, coverage (share of the template's words, 0.7 to 1), start and end.

    The templates (a few kilobytes) travel with the function. A null or empty text has none.
    """
    scanner = Scanner.build(TEMPLATES if templates is None else templates)

    @F.arrow_udf(_MATCHES)
    def licenses(texts: pa.Array) -> pa.Array:
        found = []
        for k in range(0, len(texts), 1000):
            found += scanner.scan(texts[k : k + 1000].to_pylist())
        return pa.array([[dict(zip(("license", "coverage", "start", "end"), m, strict=True)) for m in own] for own in found], _ARROW)

    return licenses(text)
