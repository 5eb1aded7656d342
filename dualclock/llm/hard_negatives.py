"""Hard negatives for contrastive training: vectors of another label that are almost as near to an anchor as its positives.

Vectors are compared by exact integer inner products. Several candidates' components, made positive by a bias, lie side by side
in the fields of one wide integer, so that one multiplication for each component of the anchor moves all their scores on at
once; taking the biases off again leaves the exact scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dualclock.session import materialize

#: Vectors and anchors that are compared at once.
_VECTORS, _ANCHORS = 8192, 2048

#: Whole numbers up to this many bits are exact in a double, which processors multiply and add fastest.
_WIDTH = 53


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two tables of whole numbers, as 64-bit integers.

    Components too large for even one field are multiplied as Python integers; products beyond 64 bits are held at the limit.
    """
    low, high = (int(max(abs(x).max(initial=0), 1)) for x in (anchors, vectors))
    dims, n = anchors.shape[1], len(vectors)
    bits = (4 * low * high * max(dims, 1)).bit_length()
    fields = _WIDTH // bits
    if not fields:
        exact = anchors.astype(object) @ vectors.astype(object).T
        return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)
    rows = -(-n // fields)
    biased = np.zeros((rows * fields, dims), np.int64)
    biased[:n] = vectors + high
    packed = sum(biased[k * rows : (k + 1) * rows] << (bits * k) for k in range(fields))
    wide = ((anchors + low).astype(np.float64) @ packed.astype(np.float64).T).astype(np.int64)
    scores = np.concatenate([(wide >> (bits * k)) & ((1 << bits) - 1) for k in range(fields)], axis=1)[:, :n]
    return scores - high * anchors.sum(1)[:, None] - low * vectors.sum(1)[None, :] - dims * low * high


def _whole_components(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors end in zeros."""
    rows = column.combine_chunks()
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(np.asarray(rows.flatten(), np.float64) * scale)
    small = np.abs(values).max(initial=0) < 2**52
    out = np.zeros((len(rows), sizes.max(initial=0)), np.int64 if small else object)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(rows)), sizes), place] = values.astype(np.int64) if small else [int(v) for v in values]
    return out


def _best(scale: int, pick: Callable, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compare one block of anchors with one block of vectors; ``pick`` names the rows to keep of each anchor's list."""

    def compare(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(anchors) or not len(vectors):
            return schema.empty_table()
        vectors = vectors.sort_by("vec_id")
        a, v = (_whole_components(t["embedding"], scale) for t in (anchors, vectors))
        dims = max(a.shape[1], v.shape[1])
        a, v = (np.pad(x, ((0, 0), (0, dims - x.shape[1]))) for x in (a, v))
        scores = packed_products(a, v)
        ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
        found = []
        for i, anchor in enumerate(anchors.drop_columns(["embedding"]).to_pylist()):
            order = np.argsort(-scores[i], kind="stable")  # equal scores stay in the order of their ids
            found += [(anchor["vec_id"], *row) for row in pick(anchor, ids[order], labels[order], scores[i][order])]
        columns = zip(*found, strict=True) if found else [[]] * len(schema)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)

    return compare


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a band of the positive's score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` says which rows are anchors. Components are multiplied by
    ``scale`` and rounded down. An anchor's positives are the ``positives`` other rows of its label with the highest scores.
    Returns up to ``negatives`` rows for each anchor and positive, those with the highest scores among the rows of another
    label that have at least ``low`` and at most ``high`` percent of the positive's score: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score. Ties go to the smaller id.

    Rows without an id, label or vector, or with a component that is null or no finite number, take no part. Of rows that
    repeat an id the one with the smallest label and vector counts. An anchor without positives or negatives has no rows.

    The anchors are compared with all vectors block by block, and every block passes on only its own best rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & finite).select("vec_id", F.struct("label", "embedding", is_anchor.alias("anchor")).alias("row"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    n, n_anchors = rows.select(F.count("*"), F.count_if("anchor")).first()
    blocks, anchor_blocks = max(1, -(-n // _VECTORS)), max(1, -(-n_anchors // _ANCHORS))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    sides = rows.select("vec_id", "label", "embedding", block(blocks).alias("block"), every(anchor_blocks).alias("part"))
    sides = sides.groupBy("part", "block")

    def compare(anchors: DataFrame, pick: Callable, schema: pa.Schema, spark_schema: str) -> DataFrame:
        anchors = anchors.withColumn("part", block(anchor_blocks)).withColumn("block", every(blocks))
        anchors = anchors.toDF(*anchors.columns).groupBy("part", "block")  # new columns, as both sides come from one table
        return anchors.cogroup(sides).applyInArrow(_best(scale, pick, schema), spark_schema)

    def pick_positives(anchor, ids, labels, scores):
        best = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))[:positives]
        return zip(ids[best].tolist(), scores[best].tolist(), strict=True)

    def pick_negatives(anchor, ids, labels, scores):
        other = np.flatnonzero(labels != anchor["label"])
        ids, scores = ids[other], scores[other]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            start = np.searchsorted(-scores, -(high * score // 100))
            for k in range(start, min(start + negatives, len(ids))):
                if low * score <= 100 * int(scores[k]) <= high * score:
                    yield positive["positive_id"], score, int(ids[k]), int(scores[k])

    wide = pa.int64()
    anchors = rows.where("anchor").select("vec_id", "label", "embedding")
    schema = pa.schema([("anchor_id", wide), ("positive_id", wide), ("positive_score", wide)])
    found = compare(anchors, pick_positives, schema, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = pa.schema([(c, wide) for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")])
    found = compare(anchors.join(found, "vec_id"), pick_negatives, schema, ", ".join(f"{c} long" for c in schema.names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
