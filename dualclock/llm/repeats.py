"""Removal of word sequences that an earlier document already has.

Documents are dealt to chunks, and chunks talk to each other through hash buckets:

1. Every document is cut into fixed blocks of 7 words, the anchors. Any 13 words in a row hold one whole anchor.
2. Every rolling window of 7 words probes the anchors. What only one document has drops out here.
3. Around the hits, windows of 13 words are compared; touching windows join to the longest repeated stretch.

A chunk sends each distinct window once, so a passage that very many documents share stays small everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.llm.words import hash_words, owners, split_words, window_hashes

#: Bytes of text in a chunk.
CHUNK_BYTES = 12_000_000

_LAST = 2**63 - 1
_MESSAGE = "chunk long, bucket long, keys binary, extra binary"


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also start in a document with a smaller id.

    ``docs`` has doc_id (long) and text. Returns doc_id, n_words, n_removed and kept, the words that are left, joined by
    one space. All windows are judged on the texts as given. Rows with the same id do not remove each other's words; a null
    id counts as the largest; a null text has no words; texts shorter than a window stay whole.
    """
    block = (window + 1) // 2
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "text")
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil(volume / CHUNK_BYTES) or 1
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    def send_blocks(table: pa.Table) -> pa.Table:
        ids, words, starts = _read(table)
        hashes, whole = window_hashes(words, starts, block)
        owner = owners(starts)
        anchor = (np.arange(len(words)) - starts[owner]) % block == 0
        order, first = _groups(hashes, whole)
        if not len(first):
            return _messages([])
        is_anchor = np.logical_or.reduceat(anchor[order], first)
        documents = ids[owner[order]]
        shared = np.minimum.reduceat(documents, first) != np.maximum.reduceat(documents, first)
        return _post(table, hashes[order[first]], (is_anchor + 2 * shared).astype(np.uint8), chunks, short=True)

    def find_shared_blocks(table: pa.Table) -> pa.Table:
        keys, flags, sender = _open(table, np.uint32, np.uint8)
        order, first = _groups(keys, np.ones(len(keys), bool))
        if not len(first):
            return _messages([])
        flag = np.bitwise_or.reduceat(flags[order], first)
        hit = (flag & 1 > 0) & ((flag & 2 > 0) | (np.diff(np.append(first, len(order))) > 1))
        wanted = order[np.repeat(hit, np.diff(np.append(first, len(order))))]
        return _reply(table, keys[wanted], np.empty(0, np.uint8), sender[wanted])

    def send_windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        ids, words, starts = _read(table)
        keys, _, sender = _open(hits, np.uint32, np.uint8)
        known = np.sort(keys.astype(np.uint64) | hits["bucket"].to_numpy().astype(np.uint64)[sender] << np.uint64(32))
        hashes, whole = window_hashes(words, starts, block)
        at = whole & _found(known, (hashes & np.uint64(0xFFFFFFFF)) | _bucket(hashes, chunks) << np.uint64(32))
        so_far = np.append(0, np.cumsum(at))
        hashes, whole = window_hashes(words, starts, window)
        last = np.minimum(np.arange(len(words)) + window - block + 1, len(words))
        order, first = _groups(hashes, whole & (so_far[last] > so_far[:-1]))
        if not len(first):
            return _messages([])
        documents = ids[owners(starts)[order]]
        smallest, largest = np.minimum.reduceat(documents, first), np.maximum.reduceat(documents, first)
        # A largest id above the overall smallest one means that some document here must lose the window.
        return _post(table, hashes[order[first]], np.stack([smallest, largest], 1), chunks)

    def find_first_documents(table: pa.Table) -> pa.Table:
        keys, spans, sender = _open(table, np.uint64, np.int64)
        spans = spans.reshape(-1, 2)
        order, first = _groups(keys, np.ones(len(keys), bool))
        if not len(first):
            return _messages([])
        smallest = np.repeat(np.minimum.reduceat(spans[order, 0], first), np.diff(np.append(first, len(order))))
        wanted = smallest < spans[order, 1]
        return _reply(table, keys[order[wanted]], smallest[wanted], sender[order[wanted]])

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        ids, words, starts = _read(table)
        keys, smallest, _ = _open(repeated, np.uint64, np.int64)
        order = np.argsort(keys)
        keys, smallest = keys[order], smallest[order]
        hashes, whole = window_hashes(words, starts, window)
        at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
        begins = whole & _found(keys, hashes)
        begins[begins] = smallest[at[begins]] < ids[owners(starts)][begins]
        edge = np.zeros(len(words) + window + 1, np.int64)
        edge[: len(words)] += begins
        edge[window : window + len(words)] -= begins
        keep = np.cumsum(edge)[: len(words)] == 0
        sizes = np.diff(starts)
        kept = np.diff(np.append(0, np.cumsum(keep))[starts])
        left = [b" ".join(compress(split_words(t), keep[a:b].tolist())) for t, a, b in zip(_texts(table), starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
        return pa.table({"doc_id": ids, "n_words": sizes, "n_removed": sizes - kept, "kept": pa.array(left, pa.binary()).cast(pa.string())})

    by_chunk = dealt.groupBy("chunk")
    blocks = by_chunk.applyInArrow(send_blocks, _MESSAGE)
    hits = blocks.groupBy("bucket").applyInArrow(find_shared_blocks, _MESSAGE)
    windows = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(send_windows, _MESSAGE)
    repeated = windows.groupBy("bucket").applyInArrow(find_first_documents, _MESSAGE)
    result = by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))


def _texts(table: pa.Table) -> Iterator[str | None]:
    return (text.as_py() for column in table["text"].chunks for text in column)


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the documents, hashes of all their words, and where each document's words start."""
    return table["doc_id"].to_numpy(), *hash_words(_texts(table))


def _groups(keys: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the valid keys, equal keys together, and where each key's positions start."""
    chosen = np.flatnonzero(valid)
    order = chosen[np.argsort(keys[chosen], kind="stable")]
    ranked = keys[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])


def _found(ranked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is among the sorted ones."""
    if not len(ranked):
        return np.zeros(len(keys), bool)
    return ranked[np.minimum(np.searchsorted(ranked, keys), len(ranked) - 1)] == keys


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def _messages(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    chunk, bucket, keys, extra = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.table({"chunk": pa.array(chunk, pa.int64()), "bucket": pa.array(bucket, pa.int64()), "keys": pa.array(keys, pa.binary()), "extra": pa.array(extra, pa.binary())})


def _post(table: pa.Table, hashes: np.ndarray, extra: np.ndarray, buckets: int, short: bool = False) -> pa.Table:
    """One message from this chunk to each bucket with its hashes and what is known of them; short ones leave out the half that names the bucket."""
    bucket = _bucket(hashes, buckets)
    order = np.lexsort((extra[:, 0], bucket)) if extra.ndim > 1 else np.argsort(bucket, kind="stable")
    hashes, extra, bucket = hashes[order], extra[order], bucket[order]
    keys = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32) if short else hashes
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist()
    chunk = table["chunk"][0].as_py()
    return _messages([(chunk, int(bucket[a]), keys[a:b].tobytes(), extra[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)])


def _open(table: pa.Table, key: type, extra: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all messages, what is known of them, and the row that each key came in."""
    rows = [k.as_py() for k in table["keys"]]
    sizes = [len(k) // np.dtype(key).itemsize for k in rows]
    return np.frombuffer(b"".join(rows), key), np.frombuffer(b"".join(x.as_py() for x in table["extra"]), extra), np.repeat(np.arange(len(rows)), sizes)


def _reply(table: pa.Table, keys: np.ndarray, extra: np.ndarray, sender: np.ndarray) -> pa.Table:
    """Messages back to the chunks that sent the keys."""
    order = np.argsort(sender, kind="stable")
    keys, sender = keys[order], sender[order]
    extra = extra[order] if len(extra) else extra
    chunk, bucket = table["chunk"].to_numpy(), table["bucket"].to_numpy()
    cuts = np.flatnonzero(np.append(True, sender[1:] != sender[:-1])[: len(sender)]).tolist()
    return _messages([(int(chunk[sender[a]]), int(bucket[sender[a]]), keys[a:b].tobytes(), extra[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)])
