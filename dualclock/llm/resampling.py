"""Draw the documents whose words look most like those of a target collection.

Every feature (a run of words) falls into one of a fixed number of buckets. The gain of a bucket is how much more often the
target has it than the corpus; a document's weight is the mean gain of its features. Adding Gumbel noise that depends only on
the document's id and taking the highest scores draws without replacement in proportion to the weights, and draws the same
documents again on a rerun.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dualclock.session import materialize

#: Features that are interned at once.
_BLOCK = 400_000

#: Bytes in words: digits, letters (capitals become small) and everything beyond ASCII; all others separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def split_features(text: str | None, longest: int) -> Iterator[tuple[list[bytes], int]]:
    """The runs of 1 to ``longest`` words of a text in blocks, each with the number of words it brings."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []
    for start in range(0, len(words), _BLOCK):
        block = words[start : start + _BLOCK + longest - 1]
        own = min(_BLOCK, len(words) - start)
        runs = block[:own]
        for size in range(2, longest + 1):
            runs += [b" ".join(block[i : i + size]) for i in range(min(own, len(block) - size + 1))]
        yield runs, own


def intern(features: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of an open-addressed table: the slot of every feature, and which feature each slot holds (-1 for none).

    All features look at the slot that their hash names at the same time. An empty slot takes one of them; a feature whose
    bytes equal the slot's has found its place, and the others go on to the next slot.
    """
    keys = np.fromiter(map(xxh64_intdigest, features), np.uint64, len(features))
    mask = (1 << (2 * len(features)).bit_length()) - 1
    held = np.full(mask + 1, -1)
    slots = np.empty(len(features), np.int64)
    waiting, at = np.arange(len(features)), (keys & np.uint64(mask)).astype(np.int64)
    while len(waiting):
        free = held[at] < 0
        held[at[free]] = waiting[free]
        holder = held[at]
        same = keys[holder] == keys[waiting]
        pairs = (map(features.__getitem__, side[same].tolist()) for side in (holder, waiting))
        same[same] = np.fromiter(map(operator.eq, *pairs), bool, same.sum())
        slots[waiting[same]] = at[same]
        waiting, at = waiting[~same], (at[~same] + 1) & mask
    return slots, held


def _blocks(texts: pd.Series, longest: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Features of many texts together, the text that each comes from, and the words of each text."""
    features, owner, words, size = [], [], np.zeros(len(texts), np.int64), 0
    for i, text in enumerate(texts):
        for runs, own in split_features(text, longest):
            words[i] += own
            features.append(runs)
            owner.append(np.full(len(runs), i))
            size += len(runs)
            if size >= _BLOCK:
                yield [f for part in features for f in part], np.concatenate(owner), words
                features, owner, words, size = [], [], np.zeros(len(texts), np.int64), 0
    owner.append(np.empty(0, np.int64))
    yield [f for part in features for f in part], np.concatenate(owner), words


def _slot_buckets(features: list[bytes], held: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of the feature in every slot; each distinct feature is summed up once."""
    out = np.zeros(len(held), np.int64)
    used = np.flatnonzero(held >= 0)
    out[used] = np.fromiter((crc32(features[i]) % buckets for i in held[used].tolist()), np.int64, len(used))
    return out


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """How many features of all texts (column text) fall into each bucket: bucket, n; buckets without features are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features, _, _ in _blocks(batch["text"], longest):
                slots, held = intern(features)
                sizes = np.bincount(slots, minlength=len(held))
                np.add.at(total, _slot_buckets(features, held, buckets), sizes)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    return texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """Gain of every bucket in thousandths of a natural logarithm, with one feature added to each bucket of either side."""
    s, t = corpus.toDF("bucket", "s"), target.toDF("bucket", "t")
    both = corpus.sparkSession.range(buckets).toDF("bucket").join(s, "bucket", "left").join(t, "bucket", "left").fillna(0)
    total = both.agg(F.coalesce(F.sum("s"), F.lit(0)).alias("all_s"), F.coalesce(F.sum("t"), F.lit(0)).alias("all_t")).first()
    number = {c: F.col(c).cast("double") for c in ("s", "t")}
    ratio = (number["t"] + 1) * F.lit(float(total.all_s + buckets)) / ((number["s"] + 1) * F.lit(float(total.all_t + buckets)))
    return both.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the ``percent`` of documents that are drawn.

    ``docs`` has doc_id and text, ``target`` has text. Features are runs of 1 to ``longest`` words. Returns all rows of
    ``docs`` as doc_id, n_words, n_features, weight, score and rank; the rank counts from 1 and is null for what is not drawn.
    Only documents with ``min_words`` words are drawn from. A text that is null or has no words has weight 0. Ties go to the
    smaller id; rows that repeat an id have the same noise and are drawn each for itself. A null id counts as an empty one in
    the noise and comes before all others in a tie.

    The driver sees one number for each bucket, however large the corpus is.
    """
    counts = [materialize(bucket_counts(texts, buckets, longest)) for texts in (docs, target)]
    gains = np.zeros(buckets, np.int64)
    for row in bucket_gains(*counts, buckets).collect():
        gains[row.bucket] = row.gain

    @F.pandas_udf("n_words long, n_features long, gain long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        n_words, n_features, gain = (np.zeros(len(texts), np.int64) for _ in range(3))
        for features, owner, words in _blocks(texts, longest):
            slots, held = intern(features)
            n_words += words
            n_features += np.bincount(owner, minlength=len(texts))
            np.add.at(gain, owner, gains[_slot_buckets(features, held, buckets)][slots])
        return pd.DataFrame({"n_words": n_words, "n_features": n_features, "gain": gain})

    point = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((point.cast("double") + 0.5) / 4294967296.0)))
    weight = F.when(F.col("w.n_features") > 0, F.floor(F.col("w.gain") / F.col("w.n_features"))).otherwise(0)
    scored = docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.n_words", "w.n_features", weight.cast("long").alias("weight"))
    return rank_highest(materialize(scored.withColumn("score", F.col("weight") + noise)), percent, min_words)


def rank_highest(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add the rank of the rows with the highest scores.

    Scores are whole numbers within some ten thousands, so a table of how many rows have each one stays small. It says where
    the draw ends and how many rows come before a score; rows are then only sorted among those of equal score.
    """
    able = scored.where(F.col("n_words") >= min_words)
    drawn = F.floor(able.select(F.count("*")).scalar() * percent / 100)
    above = F.coalesce(F.sum("size").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = able.groupBy("score").agg(F.count("*").alias("size")).withColumn("above", above).where(F.col("above") < drawn)
    ties = Window.partitionBy("score").orderBy("doc_id", "n_features", "weight")
    able_score = F.when(F.col("n_words") >= min_words, F.col("score"))
    joined = scored.withColumn("key", able_score).join(F.broadcast(starts.select(F.col("score").alias("key"), "above")), "key", "left")
    ranked = joined.where("above is not null").withColumn("rank", F.col("above") + F.row_number().over(ties))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = [*scored.columns, "rank"]
    return ranked.select(columns).union(joined.where("above is null").withColumn("rank", F.lit(None).cast("long")).select(columns))
