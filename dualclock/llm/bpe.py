"""Byte-level BPE: token ids of whole texts and back, by replaying the merges over a batch's whole vocabulary.

Instead of merging each word by itself, every distinct word of a batch is laid out once in one long array. An index
from merge rank to the positions whose pair it joins is then emptied in rank order: all places of the lowest rank merge
together, and only the pairs that touch a merged place are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's training text was split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(data: bytes) -> list[bytes]:
    """Tokens by rank from lines of base64 token and rank; the ranks must be 0, 1, 2, ..."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks must be consecutive from 0")
    return [ranks[i] for i in range(len(ranks))]


#: Texts are encoded together up to so many bytes, which bounds a task's memory.
_BYTES = 4_000_000


class Vocabulary:
    """Tokens with, for every two tokens that join to a third, the rank of that third."""

    def __init__(self, tokens: list[bytes]):
        rank = {token: i for i, token in enumerate(tokens)}
        self.size = len(tokens)
        self.byte_token = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            rank[token[:k]] * self.size + rank[token[k:]]: made
            for token, made in rank.items()
            for k in range(1, len(token))
            if token[:k] in rank and token[k:] in rank
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair joins to, or -1."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_rank[at], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and where each word's ids start (one more entry ends the last)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        token = self.byte_token[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        last = np.zeros(n + 1, bool)  # one spare place stands for "no neighbour"
        last[ends[sizes > 0] - 1] = True
        after = np.where(last[:n], n, np.arange(1, n + 1))
        after = np.append(after, n)
        before = np.append(np.where(np.append(True, last[: n - 1])[:n], n, np.arange(-1, n - 1)), n)
        token, alive, current = np.append(token, 0), np.ones(n + 1, bool), np.full(n + 1, -1, np.int32)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def look_up(places: np.ndarray) -> None:
            right = after[places]
            found = np.where(right < n, self.rank_of(token[places], token[right]), -1)
            current[places] = found
            places, found = places[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for rank, group in zip(found[np.append(0, cuts)].tolist() if len(found) else (), np.split(places, cuts), strict=False):
                if rank not in index:
                    heapq.heappush(waiting, rank)
                index[rank].append(group)

        if n:
            look_up(np.arange(n))
        while waiting:
            rank = heapq.heappop(waiting)
            places = index.pop(rank)
            places = np.sort(places[0] if len(places) == 1 else np.concatenate(places))
            places = places[alive[places] & (current[places] == rank) & np.append(True, places[1:] != places[:-1])]
            if len(places) > 1 and (after[places[:-1]] == places[1:]).any():
                # In a run such as "aaa" the places overlap: take every second one from the left.
                joined = np.append(False, after[places[:-1]] == places[1:])
                first = np.maximum.accumulate(np.where(joined, 0, np.arange(len(places))))
                places = places[(np.arange(len(places)) - first) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            token[places] = rank
            alive[gone] = False
            after[places] = after[gone]
            before[after[places]] = places
            before[n] = n
            left = before[places]
            look_up(np.concatenate([places, left[left < n]]))
        kept = np.flatnonzero(alive[:n])
        return token[kept], np.searchsorted(kept, np.append(0, ends))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _units(text: str) -> list[str]:
    """Pieces of a text that the split pattern treats alike wherever they stand.

    A space between two other characters always starts a new word, so a text can be cut before its spaces. Only a space
    that more white space follows needs its surroundings; a text with one is a single piece. The first piece, which no
    space precedes, is marked by a leading space; all others have lost theirs.
    """
    if _WIDE_GAP.search(text):
        return [" " + text]
    units = text.split(" ")
    units[0] = " " + units[0]
    return units


_WIDE_GAP = re.compile(r" \s")


def encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one after another, and where each text's ids start; null counts as empty."""
    numbers = _Numbers()
    parts, counts = [np.empty(0, np.int32)], [0]
    for text in texts:
        units = _units(text) if text else []
        parts.append(np.fromiter(map(numbers.__getitem__, units), np.int32, len(units)))
        counts.append(len(units))
    unit = np.concatenate(parts)
    split = regex.compile(SPLIT).findall
    words, ends = _Numbers(), [0]
    inside: list[int] = []
    for u in numbers:
        inside += map(words.__getitem__, split(u[1:] if u[:1] == " " else " " + u))
        ends.append(len(inside))
    ids, starts = vocabulary.encode_words([w.encode("utf-8", "surrogatepass") for w in words])
    ids, starts = _pick(ids, starts, np.array(inside, np.int64), np.array(ends))
    return _pick(ids, starts, unit, np.cumsum(counts))


def _pick(ids: np.ndarray, starts: np.ndarray, chosen: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the chosen ranges, one after another, and where each group of choices starts in them."""
    sizes = np.diff(starts)[chosen]
    return ids[spread(starts[chosen], sizes)], np.append(0, np.cumsum(sizes))[groups]


class ByteBpe:
    """Column functions that encode texts and decode ids.

    ``ranks_path`` is the vocabulary file on the machine of Spark's driver. Its tokens (a few hundred kilobytes, whatever
    the corpus) are broadcast. Texts are whole; a null text has no ids, and no ids decode to empty bytes.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as file:
            self._tokens = spark.sparkContext.broadcast(parse_ranks(file.read()))

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text, an array of int."""
        tokens = self._tokens

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            return _encoded(tokens, texts)

        return ids(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that token ids stand for."""
        tokens = self._tokens

        @F.arrow_udf("binary")
        def data(lists: pa.Array) -> pa.Array:
            return _decoded(tokens, lists)

        return data(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Token ids of a text and the bytes that they stand for, a struct of ids and data.

        Where both are wanted, this encodes each text once. Spark would encode it again for a ``decode`` of its ``encode``.
        """
        tokens = self._tokens

        @F.arrow_udf("struct<ids: array<int>, data: binary>")
        def ids_and_data(texts: pa.Array) -> pa.Array:
            ids = _encoded(tokens, texts)
            return pa.StructArray.from_arrays([ids, _decoded(tokens, ids)], ["ids", "data"])

        return ids_and_data(text)


def _encoded(tokens: Broadcast[list[bytes]], texts: pa.Array) -> pa.Array:
    """Token ids of each text of a batch."""
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(size // _BYTES)) + 1).tolist(), len(texts)]
    parts = [encode_texts(_vocabulary(tokens), texts[a:b].to_pylist()) for a, b in itertools.pairwise(cuts)]
    lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found, pa.int32())) for found, starts in parts]
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *lists])


def _decoded(tokens: Broadcast[list[bytes]], lists: pa.Array) -> pa.Array:
    """The bytes that each list of token ids stands for."""
    starts = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    parts = pa.array(tokens.value, pa.binary()).take(lists.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), parts), b"")


_BUILT: dict[int, Vocabulary] = {}


def _vocabulary(tokens: Broadcast[list[bytes]]) -> Vocabulary:
    """The vocabulary of a broadcast, built once in each Python worker."""
    key = id(tokens.value)
    if key not in _BUILT:
        _BUILT[key] = Vocabulary(tokens.value)
    return _BUILT[key]
