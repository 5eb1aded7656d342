"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Shingles have one order for all documents, frequent ones last. Two similar documents must then share a shingle among the first
few of both, their prefixes; and they must share L of them when both prefixes are L - 1 longer. Every document takes the L for
which looking up its prefix and comparing the candidates costs least: one shared shingle where its shingles are rare, more
where many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dualclock.llm.components import components
from dualclock.llm.words import hash_words, mix, owners, window_hashes
from dualclock.session import materialize

#: Most shared shingles that a prefix can be made to ask for.
LONGEST = 8

#: Comparing two texts costs as much as looking up so many shingles.
_COMPARE = 20

#: So many of the most frequent shingles have places of their own at the end of the order; the rest are ordered by hash. Any
#: order gives the same result, so this bounds the table that every task holds and nothing else.
_FREQUENT = 500_000

#: Up to so many nodes, at 24 bytes each, are sent to all tasks to fetch their texts; more are joined by a shuffle.
_SENT_TO_ALL = 1_000_000

#: Bytes of text whose shingles are taken at once.
_BLOCK = 6_000_000


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every distinct shingle of every text, by owner and hash."""
    owner, hashes = all_shingles(texts, size)
    sort_each(hashes, owner)
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    return owner[first], hashes[first]


def all_shingles(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of the shingles of every text in order; a text of fewer words is one shingle."""
    words, starts = hash_words(t.translate(_SMALL) if t and not t.isascii() else t.lower() if t else t for t in texts)
    hashes, whole = window_hashes(words, starts, size)
    owner = owners(starts)
    for few in range(1, size):
        short = starts[:-1][np.diff(starts) == few]
        if len(short):
            hashes[short], whole[short] = window_hashes(words, starts, few)[0][short], True
    return owner[whole], hashes[whole]


def sort_each(values: np.ndarray, owner: np.ndarray) -> None:
    """Sort the values of every owner in place."""
    start = 0
    for end in np.cumsum(np.bincount(owner)).tolist():
        values[start:end].sort()
        start = end


#: Capital letters of the alphabet to small ones; other letters stay as they are.
_SMALL = {upper: upper + 32 for upper in range(65, 91)}


def _text_blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= _BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the most frequent shingles, from rare to frequent; tasks leave out what they saw only once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in _text_blocks(batch["text"]):
                hashes, n = np.unique(all_shingles(block, size)[1], return_counts=True)
                yield pd.DataFrame({"shingle": hashes[n > 1].view(np.int64), "n": n[n > 1]})

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    sizes = counts.groupBy("n").agg(F.count("*").alias("shingles"))  # few different counts, whatever the number of shingles
    kept = F.sum("shingles").over(Window.orderBy(F.desc("n")))
    least = sizes.withColumn("kept", kept).where(F.col("kept") <= _FREQUENT).agg(F.min("n")).first()[0]
    found = counts.where(F.col("n") >= least).toPandas() if least else pd.DataFrame({"shingle": [], "n": []})
    return found.sort_values(["n", "shingle"])["shingle"].to_numpy(np.int64).view(np.uint64)


def prefix_sketch(frequent: np.ndarray, size: int, percent: int):
    """A column function: digest and size of a text's shingle set, and its longest prefix in the common order."""
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]

    @F.pandas_udf("digest binary, size long, prefix array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        digests, sizes, prefixes = [], [], []
        for block in _text_blocks(texts):
            owner, hashes = shingle_sets(block, size)
            count = np.bincount(owner, minlength=len(block))
            sums = np.zeros((len(block), 2), np.uint64)
            np.add.at(sums[:, 0], owner, mix(hashes))
            np.add.at(sums[:, 1], owner, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
            place = hashes >> np.uint64(1)
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                place = np.where(known[at] == hashes, by_hash[at].astype(np.uint64) | np.uint64(1 << 63), place)
            sort_each(place, owner)
            place = place.view(np.int64)
            starts = np.cumsum(count) - count
            length = np.minimum(count, count - (count * percent + 99) // 100 + LONGEST)
            digests += [row.tobytes() if n else None for row, n in zip(sums, count, strict=True)]
            sizes += count.tolist()
            prefixes += [place[s : s + n] for s, n in zip(starts.tolist(), length.tolist(), strict=True)]
        return pd.DataFrame({"digest": digests, "size": sizes, "prefix": prefixes})

    return sketch


def similar_sets(size: int, percent: int):
    """A column function: whether the shingle sets of two texts overlap enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        n = len(left)
        out = np.zeros(n, bool)
        step = max(1, n * _BLOCK // max(1, int(left.str.len().sum() + right.str.len().sum())))
        for k in range(0, n, step):
            sides = [*left[k : k + step], *right[k : k + step]]
            pairs = len(sides) // 2
            owner, hashes = shingle_sets(sides, size)
            pair = owner % pairs
            order = np.lexsort((hashes, pair))
            pair, hashes = pair[order], hashes[order]
            shared = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])], minlength=pairs)
            out[k : k + pairs] = 100 * shared >= percent * (np.bincount(pair, minlength=pairs) - shared)
        return pd.Series(out)

    return similar


def linked_documents(docs: DataFrame, percent: int = 90, size: int = 3) -> DataFrame:
    """Group documents by links between sets of ``size``-word shingles whose Jaccard similarity is at least ``percent`` / 100.

    ``docs`` has doc_id and text. A to Z count as small letters. Returns one row for each row of ``docs``: doc_id, n_shingles
    (distinct shingles; a shorter text is one shingle) and component_id, the smallest id that a chain of links reaches. A text
    that is null or has no words has no shingles and no links, and neither has a row with a null id, whose component is null.
    Rows that repeat an id are documents of their own.

    Documents with equal sets are one from the start. Each is then compared with the one document that leads most shingles of its
    prefix, which joins most groups of copies at a cost in proportion to their size. After that only documents of different groups are
    compared, so no pairs are formed within a group of copies, and no link between groups is lost.
    """
    docs = docs.select("doc_id", "text")
    sketch = prefix_sketch(frequent_shingles(docs, size), size, percent)
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select("doc_id", "text_hash", "s.*")
    named = materialize(named)
    sets = named.where("doc_id is not null and size > 0").groupBy("digest", "size")
    sets = sets.agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("prefix").alias("prefix"))
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))

    lists = _prefix_lists(sets, percent)
    similar = similar_sets(size, percent)

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        texts = _texts_of(docs, sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node"))
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return materialize(both.where(similar("text_a", "text_b")).select("a", "b"))

    links = linked(_pairs_with_leaders(lists, percent))
    groups = _with_group(lists, components(links))
    links = links.union(linked(_pairs_between_groups(groups, percent)))

    of_set = _with_group(sets.select("digest", "size", "node", "first.doc_id"), components(links))
    smallest = of_set.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_set = of_set.join(smallest, "group").select("digest", "size", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return named.join(of_set, ["digest", "size"], "left").select("doc_id", F.col("size").alias("n_shingles"), component)


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text of every node. Where the nodes are few enough to send to all tasks, no other texts are moved."""
    nodes = materialize(nodes.select("node", "first.*"))
    few = nodes.count() <= _SENT_TO_ALL
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = hashed.join(F.broadcast(nodes) if few else nodes, ["doc_id", "text_hash"])
    return materialize(found.groupBy("node").agg(F.min("text").alias("text")))


def _with_group(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Rows with the group of their node; a node without links is its own group."""
    return rows.join(found.toDF("node", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))


def _prefix_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix shingles that several sets have: shingle, node, size, place and how many shared shingles the node asks for.

    Shingles that a node would need for more than it asks for are left out.
    """
    entries = sets.select("node", "size", F.posexplode("prefix").alias("place", "shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    least = F.ceil(F.col("size") * percent / 100).cast("long")
    entries = entries.join(shared, "shingle").withColumn("asks", F.greatest(F.lit(1), F.col("place") + 1 - (F.col("size") - least)))
    entries = materialize(entries.drop("sets"))
    # What is met is estimated for partners of the node's own size, whose prefixes are about half as long.
    near = F.greatest(F.lit(1), F.col("place") + 1 - (F.col("size") - F.ceil(2 * F.col("size") * percent / (100 + percent))))
    sets = [F.count_if(near <= k).alias(f"sets_{k}") for k in range(1, LONGEST + 1)]
    lists = entries.join(entries.groupBy("shingle").agg(*sets), "shingle")
    met = [F.sum(F.when(near <= k, F.col(f"sets_{k}") - 1).otherwise(0)) for k in range(1, LONGEST + 1)]
    # Of all documents met while looking up, at most one in k can be met k times.
    costs = F.array(*[F.struct((m * (1 + _COMPARE / k)).alias("cost"), F.lit(k).alias("asks")) for k, m in enumerate(met, 1)])
    able = F.filter(costs, lambda c: c["asks"] <= F.greatest(F.lit(1), F.max(least)))
    chosen = lists.groupBy("node").agg(F.array_min(able)["asks"].alias("shares"))
    return materialize(entries.join(chosen, "node").where("asks <= shares").select("shingle", "node", "size", "place", "shares"))


def _pairs_with_leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Every node with the node that most of its shingles lead to; a shingle leads to the one in whose prefix it comes first."""
    leaders = lists.groupBy("shingle").agg(F.min(F.struct("place", "node", "size")).alias("leader"))
    led = lists.join(leaders, "shingle").where("node != leader.node")
    overlap = F.ceil((F.col("size") + F.col("leader.size")) * percent / (100 + percent))
    led = led.where((F.col("place") <= F.col("size") - overlap) & (F.col("leader.place") <= F.col("leader.size") - overlap))
    led = led.groupBy("node", F.col("leader.node").alias("leader")).agg(F.count("*").alias("n"))
    most = led.groupBy("node").agg(F.max(F.struct("n", "leader"))["leader"].alias("leader"))
    return most.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _pairs_between_groups(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different groups that share as many prefix shingles as both ask for, each pair once.

    Of two nodes of different groups, one at least isn't in the group that has most nodes with a given shingle. So only the
    others look for partners, and shingles that a single group has drop out.
    """
    sizes = lists.groupBy("shingle", "group").agg(F.count("*").alias("n")).groupBy("shingle")
    main = sizes.agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    lists = lists.join(main.select("shingle", "main"), "shingle")
    names = ["node", "size", "place", "shares", "group"]
    one = lists.where("group != main").select("shingle", *[F.col(c).alias(f"{c}_1") for c in names])
    two = lists.select("shingle", "main", *[F.col(c).alias(f"{c}_2") for c in names])
    overlap = F.ceil((F.col("size_1") + F.col("size_2")) * percent / (100 + percent))
    shares = F.least("shares_1", "shares_2")

    def within(side: int) -> Column:
        return F.col(f"place_{side}") < F.col(f"size_{side}") - overlap + shares

    once = (F.col("group_2") == F.col("main")) | (F.col("node_1") < F.col("node_2"))
    met = one.join(two, "shingle").where((F.col("group_1") != F.col("group_2")) & once & within(1) & within(2))
    pair = met.groupBy(F.least("node_1", "node_2").alias("a"), F.greatest("node_1", "node_2").alias("b"))
    return pair.agg(F.count("*").alias("shared"), F.max(shares).alias("shares")).where("shared >= shares").select("a", "b")
