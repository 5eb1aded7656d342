"""Language of a text by cross-parsing: how few pieces of known text in each language does it take to write it?

A suffix automaton holds every substring of a language's sample. A text is read through it from left to right; when no
substring of the sample goes on with the next character, one phrase ends and the next begins. The language that needs
the fewest phrases, each weighed by the logarithm of its sample's length, wins.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The answer for texts without any letter.
UNKNOWN = "und"

#: Symbols: 0 is any run of characters that are not letters, 1 whatever no sample has, then what the samples have.
_GAP, _OTHER, _PAD = 0, 1, 255

#: The most frequent letters have a symbol each. All others are spelled by three digits of this base, so that no two letters of
#: any script are the same. Before the samples' own symbols are numbered, letters start at 2 and digits at ``_DIGITS``.
_BASE, _DIGITS, _SPELLED = 104, 150, 254
_POINTS = 0x110000

#: Texts are read side by side in pieces of this length; a phrase ends at a piece's end.
_PIECE = 1024

#: Characters read side by side at once.
_BLOCK = 4_000_000


class SuffixAutomaton:
    """All substrings of a sequence of symbols, as transitions between states; state 0 is the start."""

    def __init__(self, symbols: list[int]):
        self.next: list[dict[int, int]] = [{}]
        length, link, last = [0], [-1], 0
        for symbol in symbols:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = link[state]
            if state >= 0:
                target = self.next[state][symbol]
                if length[target] != length[state] + 1:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[state] + 1)
                    link.append(link[target])
                    link[target] = copy
                    while state >= 0 and self.next[state].get(symbol) == target:
                        self.next[state][symbol] = copy
                        state = link[state]
                    target = copy
                link[new] = target
            last = new


@dataclass(frozen=True)
class LanguageModel:
    """Transition tables of all languages in one array, with -1 for "no substring goes on like this"."""

    languages: list[str]
    alphabet: np.ndarray  # letter symbol of each code point, or that it is spelled
    used: np.ndarray  # number of each letter and digit that the samples have
    table: np.ndarray  # next state of state * symbols + symbol
    roots: np.ndarray
    weights: np.ndarray  # logarithm of each sample's length
    symbols: int

    @classmethod
    def fit(cls, samples: dict[str, list[str]], chars: int = 40_000) -> LanguageModel:
        """Build one automaton per language from about ``chars`` characters, shared evenly by its samples."""
        texts = {lang: " ".join(t[: max(1, chars // len(own))] for t in own) for lang, own in sorted(samples.items())}
        letters = Counter(c for t in texts.values() for c in t.lower() if c.isalpha())
        frequent = sorted(letters, key=lambda c: (-letters[c], c))[: _DIGITS - 2]
        alphabet = np.zeros(_POINTS, np.uint8)
        alphabet[[c for c in range(_POINTS) if chr(c).isalpha()]] = _SPELLED
        alphabet[[ord(c) for c in frequent]] = np.arange(len(frequent)) + 2
        spelled = [_spell(alphabet, text) for text in texts.values()]
        present = np.unique(np.concatenate([np.array([_GAP], np.uint8), *spelled]))[1:]
        used = np.full(256, _OTHER, np.uint8)
        used[_GAP], used[present] = _GAP, np.arange(len(present)) + 2
        width, tables, roots, size = len(present) + 2, [], [], 0
        for symbols in spelled:
            states = SuffixAutomaton(used[symbols].tolist()).next
            table = np.full((len(states), width), -1, np.int32)
            for state, moves in enumerate(states):
                table[state, list(moves)] = [size + target for target in moves.values()]
            tables.append(table)
            roots.append(size)
            size += len(states)
        weights = np.array([math.log2(2 + len(t)) for t in texts.values()])
        return cls(list(texts), alphabet, used, np.concatenate([np.empty((0, width), np.int32), *tables]), np.array(roots, np.int32), weights, width)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text takes in each language, and each text's number of symbols."""
        symbols = [self.used[_spell(self.alphabet, t)] for t in texts]
        sizes = np.array([len(s) for s in symbols])
        pieces = -(-sizes // _PIECE)
        first = np.cumsum(pieces) - pieces
        grid = np.full((int(pieces.sum()), _PIECE), _PAD, np.uint8)
        for s, at in zip(symbols, first.tolist(), strict=True):
            grid[at : at - (-len(s) // _PIECE)].reshape(-1)[: len(s)] = s
        order = np.argsort(-(grid != _PAD).sum(1), kind="stable")  # longest first, so that the read ones stay in front
        lengths = (grid != _PAD).sum(1)[order]
        columns = np.ascontiguousarray(grid[order].T)
        found = np.zeros((len(texts), len(self.languages)), np.int64)
        table, owner = self.table.reshape(-1), np.repeat(np.arange(len(texts)), pieces)[order]
        for lang, root in enumerate(self.roots.tolist()):
            state, count = np.full(len(order), root, np.int32), np.ones(len(order), np.int64)
            start = self.table[root]
            for k in range(int(lengths[0]) if len(lengths) else 0):
                n = int(np.searchsorted(-lengths, -k))  # pieces longer than k
                symbol = columns[k, :n]
                to = table[state[:n].astype(np.int64) * self.symbols + symbol]
                ends = to < 0
                count[:n] += ends
                again = start[symbol]
                state[:n] = np.where(ends, np.where(again < 0, root, again), to)
            np.add.at(found[:, lang], owner, count)
        return found, sizes

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and how far ahead it is of the next one, from 0 to 1."""
        names, scores, k = [], [], 0
        while k < len(texts):
            end, size = k, 0
            while end < len(texts) and (end == k or size + len(texts[end] or "") <= _BLOCK):
                size += len(texts[end] or "")
                end += 1
            block = [t or "" for t in texts[k:end]]
            count, _ = self.phrases(block)
            cost = count * self.weights
            best = np.argmin(cost, 1)
            ranked = np.sort(cost, 1)
            margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if cost.shape[1] > 1 else np.ones(len(block))
            known = [any(map(str.isalpha, t)) for t in block]
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), known, strict=True)]
            scores.append(np.where(known, np.clip(margin, 0, 1), 0.0))
            k = end
        return names, np.concatenate([np.empty(0), *scores])


def _spell(alphabet: np.ndarray, text: str) -> np.ndarray:
    """Letters and digits of a text; characters that are not letters count as one gap each run."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = alphabet[points]
    rare = symbols == _SPELLED
    if rare.any():
        sizes = np.where(rare, 3, 1)
        first = (np.cumsum(sizes) - sizes)[rare]
        symbols = np.repeat(symbols, sizes)
        for k in range(3):
            symbols[first + k] = _DIGITS + points[rare] // _BASE ** (2 - k) % _BASE
    return symbols[(symbols != _GAP) | np.append(True, symbols[:-1] != _GAP)[: len(symbols)]]


def language_samples(labelled: DataFrame, texts_per_language: int = 128, passage: int = 4000) -> dict[str, list[str]]:
    """A bounded sample of labelled texts: a passage of at most ``passage`` characters from each of at most ``texts_per_language``.

    ``labelled`` has doc_id, text and lang. Rows are dealt to that many bins by a hash of their id, and each bin keeps the
    text with the smallest second hash, so the sample repeats and no task gathers a language's rows.
    """
    key = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    letters = F.col("text").rlike(r"\p{L}")
    rows = (
        labelled.where(F.col("lang").isNotNull() & letters)
        .groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(texts_per_language)).alias("bin"))
        .agg(F.min_by(F.substring("text", 1, passage), F.struct(key, F.col("text"))).alias("text"))
        .orderBy("lang", "bin")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


class LanguageId:
    """Column function that names a text's language, learned from a bounded sample of labelled texts.

    ``labelled`` needs the columns doc_id, text and lang. The model learns from a passage of up to ``passage`` characters of up
    to ``texts_per_language`` texts, about ``chars`` characters of each language in all, and is broadcast; its size does not
    grow with the corpus. Texts to predict are read whole. A null text, or one without letters, is ``und`` with score 0.
    Without any labelled text every answer is ``und``.
    """

    def __init__(self, spark: SparkSession, labelled: DataFrame, texts_per_language: int = 128, passage: int = 4000, chars: int = 40_000):
        samples = language_samples(labelled, texts_per_language, passage)
        self.languages = sorted(samples)
        self._model: Broadcast[LanguageModel | None] = spark.sparkContext.broadcast(LanguageModel.fit(samples, chars) if samples else None)

    def predict(self, text: Column | str) -> Column:
        """A struct of ``lang`` and ``score``."""
        model = self._model

        @F.pandas_udf("lang string, score double")
        def language(texts: pd.Series) -> pd.DataFrame:
            if model.value is None:
                return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
            names, scores = model.value.predict([t if isinstance(t, str) else None for t in texts])
            return pd.DataFrame({"lang": names, "score": scores})

        return language(text)
