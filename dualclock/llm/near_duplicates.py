"""Near-duplicate documents by the weighted Jaccard similarity of their five-word shingles.

A BagMinHash signature treats a document as a bag: every shingle owns Poisson processes over its discretised weight (its
count), and each lane of the signature keeps the earliest point that fell on it. Two bags agree on a lane exactly as often
as their weighted Jaccard similarity. Lanes are grouped in bands; documents that agree on a band are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from dualclock.llm.components import components
from dualclock.llm.words import hash_words, mix, owners, window_hashes
from dualclock.session import materialize

SHINGLE_WORDS = 5

#: At similarity 0.8 a pair agrees on at least one of 20 bands of 4 lanes in all but 3 of 100,000 cases.
BANDS, LANES = 20, 4

#: Shingles are counted in so many parts to rule out pairs without their texts.
_PARTS = 128

#: A document marks each of its shingles in so many 64-bit numbers; marks that only one of two documents has tell them apart.
_MARKS = 16

_SKETCH = StructType([StructField("bag", ArrayType(LongType())), StructField("bands", ArrayType(LongType())), StructField("counts", BinaryType()), StructField("size", LongType()), StructField("marks", ArrayType(LongType()))])

#: Where a band holds several classes, so many documents of the largest are compared with all others first.
_TRIALS = 8

#: Bytes of text whose signatures are drawn at once.
_BLOCK = 6_000_000


def shingle_bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and count of every distinct shingle of every text; a text of one to four words is one shingle."""
    words, starts = hash_words(texts)
    hashes, whole = window_hashes(words, starts, SHINGLE_WORDS)
    owner = owners(starts)
    for size in range(1, SHINGLE_WORDS):
        short = starts[:-1][np.diff(starts) == size]
        if len(short):
            hashes[short], whole[short] = window_hashes(words, starts, size)[0][short], True
    hashes, owner = hashes[whole], owner[whole]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)])
    return owner[first], hashes[first], np.diff(np.append(first, len(hashes)))


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, bags: int, lanes: int) -> np.ndarray:
    """BagMinHash signatures: for each bag and lane, the time of the earliest point within the bag's weights.

    The weight axis of an element is cut at 1, 2, 4, 8, ...; each part is a Poisson process with its length as rate. A point
    falls on a random unit of its part and counts if the element's weight reaches it. After its first point a part splits
    into halves that go on from there, so equal elements give equal points whatever their weights, and parts beyond a
    weight or later than all lanes are never drawn.
    """
    times = np.full((bags, lanes), np.inf)
    latest = np.full(bags, np.inf)
    low, length = np.zeros(len(owner), np.int64), np.ones(len(owner), np.int64)
    parts = [(np.arange(len(owner)), low, length)]
    edge = 1
    while len(over := np.flatnonzero(weights > edge)):
        parts.append((over, np.full(len(over), edge), np.full(len(over), edge)))
        edge *= 2
    element, low, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    bag, weight = owner[element], weights[element]
    state = mix(elements[element] ^ mix(low.astype(np.uint64) + np.uint64(1)))
    now = np.zeros(len(element))
    while len(bag):
        state = mix(state)
        now = now - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / length
        early = now <= latest[bag]
        bag, weight, low, length, state, now = (x[early] for x in (bag, weight, low, length, state, now))
        draw = mix(state ^ np.uint64(0x5851F42D4C957F2D))
        counts = low + ((draw >> np.uint64(32)) % length.astype(np.uint64)).astype(np.int64) < weight
        lane = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(lanes)
        np.minimum.at(times.reshape(-1), (bag * lanes + lane.astype(np.int64))[counts], now[counts])
        touched = np.unique(bag)
        latest[touched] = times[touched].max(1)
        wide = length > 1
        if wide.any():
            half = np.where(wide, length // 2, length)
            right = wide & (low + half < weight)
            state = np.where(wide, mix(state ^ np.uint64(1)), state)
            other = mix(state[right] ^ np.uint64(2))
            bag, weight, now = (np.concatenate([x, x[right]]) for x in (bag, weight, now))
            low, length, state = np.concatenate([low, (low + half)[right]]), np.concatenate([half, half[right]]), np.concatenate([state, other])
    return times


@F.pandas_udf(_SKETCH)
def _sketch(texts: pd.Series) -> pd.DataFrame:
    """A 128-bit digest of the whole bag, one hash for each band of the signature, the shingles in each part and in all, and their marks; null for texts without words."""
    values = [t if isinstance(t, str) else None for t in texts]
    step = max(1, len(values) * _BLOCK // max(1, sum(len(t or "") for t in values)))
    bags, bands, counts, sizes, marks = [], [], [], [], []
    for k in range(0, len(values), step):
        n = len(values[k : k + step])
        owner, elements, weights = shingle_bags(values[k : k + step])
        digest = np.zeros((2, n), np.uint64)
        marked = mix(elements + mix(weights.astype(np.uint64)))
        np.add.at(digest[0], owner, marked)
        np.add.at(digest[1], owner, mix(marked))
        lanes = signatures(owner, elements, weights, n, BANDS * LANES).view(np.uint64).reshape(n, BANDS, LANES)
        band = np.zeros((n, BANDS), np.uint64)
        for lane in range(LANES):
            band = mix(band ^ lanes[:, :, lane])
        filled = np.bincount(owner, minlength=n) > 0
        bags += [row if ok else None for row, ok in zip(digest.T.view(np.int64).tolist(), filled, strict=True)]
        bands += [row if ok else None for row, ok in zip(band.view(np.int64).tolist(), filled, strict=True)]
        parts = np.bincount(owner * _PARTS + (elements % np.uint64(_PARTS)).astype(np.int64), weights, n * _PARTS)
        counts += [row.tobytes() if ok else None for row, ok in zip(parts.astype(np.uint32).reshape(n, _PARTS), filled, strict=True)]
        sizes += parts.reshape(n, _PARTS).sum(1).astype(np.int64).tolist()
        bits = np.zeros(n * _MARKS, np.uint64)
        place = (elements >> np.uint64(32)) % np.uint64(64 * _MARKS)
        np.bitwise_or.at(bits, owner * _MARKS + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        marks += bits.view(np.int64).reshape(n, _MARKS).tolist()
    return pd.DataFrame({"bag": pd.Series(bags, dtype=object), "bands": pd.Series(bands, dtype=object), "counts": pd.Series(counts, dtype=object), "size": sizes, "marks": marks})


@F.pandas_udf(DoubleType())
def highest_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """What the similarity of two bags is at most: in no part can they share more shingles than the smaller count."""
    a, b = (np.frombuffer(b"".join(side), np.uint32).reshape(-1, _PARTS).astype(np.int64) for side in (left, right))
    shared = np.minimum(a, b).sum(1)
    return pd.Series(shared / np.maximum(a.sum(1) + b.sum(1) - shared, 1))


@F.pandas_udf(DoubleType())
def bag_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Exact weighted Jaccard similarity of the shingle bags of two texts; 0 if either has no words."""
    n = len(left)
    owner, elements, weights = shingle_bags([*left, *right])
    side = owner >= n
    pair = np.where(side, owner - n, owner)
    order = np.lexsort((side, elements, pair))
    pair, elements, weights = pair[order], elements[order], weights[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (elements[1:] == elements[:-1]))
    shared = np.bincount(pair[both], np.minimum(weights[both], weights[both + 1]), n)
    return pd.Series(shared / np.maximum(np.bincount(pair, weights, n) - shared, 1))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near copies that each document belongs to.

    ``docs`` has doc_id and text. Returns doc_id and class_id, the smallest id that a chain of links reaches; a link joins
    two documents whose bags of five-word shingles have a weighted Jaccard similarity of ``threshold`` or more. Documents
    with equal bags are one from the start. A document without words, or with a null id, is a class of its own (a null id
    has a null class). Rows that repeat an id are in one class.

    All documents that agree on a band are compared with one of them, their leader, which joins most groups of copies at once.
    Where a band still holds several classes, the others are compared with a few more documents of the largest, which joins nearly
    all copies of one text, and then documents of different classes with each other, each pair once. So no link between documents
    that share a band is lost, and no pairs are formed within a class. Marks of their shingles bound how similar two documents
    can be, which rules out most pairs of a large group of half-similar texts as they meet.
    """
    sketch = materialize(docs.where(F.col("doc_id").isNotNull()).select("doc_id", _sketch("text").alias("s")).select("doc_id", "s.*"))
    bags = materialize(sketch.where(F.col("bag").isNotNull()).groupBy("bag").agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands"), F.min("counts").alias("counts"), F.min("size").alias("size"), F.min("marks").alias("marks")))
    bands = bags.select("id", F.posexplode("bands").alias("band", "hash"))
    leaders = bands.groupBy("band", "hash").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    bands = materialize(bands.join(leaders, ["band", "hash"]))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(bands.select("id").distinct(), "id")
    texts = materialize(texts.groupBy("id").agg(F.min("text").alias("text")))

    links = materialize(_similar(bands.where("id != leader").select("leader", "id"), texts, threshold))
    members = _apart(_label(bands.where("size > 2").select("band", "hash", "id"), components(links)))
    drawn = F.array(*[F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(_TRIALS)])
    trials = members.where("class = main").groupBy("band", "hash", "class", "main").agg(drawn.alias("ids"))
    trials = trials.withColumn("id", F.explode(F.array_distinct("ids"))).drop("ids")
    links = materialize(links.union(_similar(_pairs_between_classes(members, bags, threshold, trials), texts, threshold)))
    members = _apart(_label(members.select("band", "hash", "id"), components(links)))
    pairs = _pairs_between_classes(members, bags, threshold)
    classes = components(links.union(_similar(pairs, texts, threshold, bags.select("id", "counts"))))
    of_bag = _label(bags.select("bag", "id"), classes).select("bag", "class")
    found = sketch.select("doc_id", "bag").join(of_bag, "bag", "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))
    return found.union(docs.where(F.col("doc_id").isNull()).select("doc_id", F.col("doc_id").alias("class_id")))


def _apart(members: DataFrame) -> DataFrame:
    """The members of bands that hold several classes, with the largest class of the band in ``main``."""
    classes = members.groupBy("band", "hash", "class").agg(F.count("*").alias("n")).groupBy("band", "hash")
    main = classes.agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("classes")).where("classes > 1")
    return materialize(members.join(main.drop("classes"), ["band", "hash"]))


def _pairs_between_classes(members: DataFrame, bags: DataFrame, threshold: float, partners: DataFrame | None = None) -> DataFrame:
    """Pairs of ids that share a band, are in different classes and may be similar enough, judging by their marks.

    Of two classes in a band, one at least isn't its largest; only the documents outside the largest look for partners. A mark
    that only one document has stands for a shingle, or more, that the other lacks. Two documents meet in the first band that
    they share. With ``partners``, some of the members, only those are met, in every band that lists them.
    """
    unmarked = F.col("size") - sum(F.bit_count(F.get("marks", F.lit(k))) for k in range(_MARKS))  # shingles that share a mark
    marks = bags.select("id", "size", "marks", unmarked.alias("unmarked"), "bands")
    names = ["id", "class", "size", "marks", "unmarked", "bands"]

    def side(rows: DataFrame, k: int) -> DataFrame:
        return rows.join(marks, "id").select("band", "hash", "main", *[F.col(c).alias(f"{c}_{k}") for c in names])

    both = sum(F.bit_count(F.get("marks_1", F.lit(k)).bitwiseAND(F.get("marks_2", F.lit(k)))) for k in range(_MARKS))
    overlap = (F.col("size_1") + F.col("size_2")) * threshold / (1 + threshold)
    able = both >= overlap - F.least("unmarked_1", "unmarked_2") - 1e-6
    once = (F.col("class_2") == F.col("main")) | (F.col("id_1") < F.col("id_2"))
    met = side(members.where("class != main"), 1).join(side(members if partners is None else partners, 2).drop("main"), ["band", "hash"])
    met = met.where((F.col("class_1") != F.col("class_2")) & once & able)
    if partners is None:
        earlier = [F.slice(f"bands_{k}", F.lit(1), F.col("band")) for k in (1, 2)]
        met = met.where(~F.arrays_overlap(*earlier))
    return met.select("id_1", "id_2")


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float, counts: DataFrame | None = None) -> DataFrame:
    """The pairs of ids whose texts are similar enough, each once, as columns a and b; ``counts`` rule out pairs beforehand."""
    pairs = pairs.toDF("x", "y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    if counts is not None:
        pairs = pairs.join(counts.toDF("a", "counts_a"), "a").join(counts.toDF("b", "counts_b"), "b")
        pairs = pairs.where(highest_similarity("counts_a", "counts_b") >= threshold).select("a", "b")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(bag_similarity("text_a", "text_b") >= threshold).select("a", "b")


def _label(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows with the class of their id; an id without links is its own class."""
    return rows.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
