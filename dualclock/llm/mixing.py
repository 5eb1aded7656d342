"""Mixing the sources of a corpus to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot i takes its source from the golden-ratio point frac(i * phi) on the sources' cumulative
targets, so every stretch of the mix is close to the weights. Each source's documents are shuffled into one stream of words
and cut into as many equal blocks as the source has slots; its k-th slot takes the k-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

_GOLDEN = 0.6180339887498949

#: Bins of a source's shuffled stream, and slots of the schedule, that are numbered by one task each.
_BINS, _RUN = 1024, 65536


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Give the sources, in the order of their names with null last, the weights of a cycle that starts over."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, number % len(cycle)))


def source_targets(sources: DataFrame, total_share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Words that each source gives to the mix.

    ``sources`` has one row for each source with source, source_size and weight. Together the targets are ``total_share`` of
    all words, in proportion to the weights; what would lift a source above ``most_repeats`` times its size goes to the
    others by weight, until none is above. The windows run over one row for each source.
    """
    limit = F.col("source_size") * most_repeats
    total = F.sum("source_size").over(Window.partitionBy()) * total_share
    full = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    onward = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    fits = F.when(level <= limit / F.col("weight"), level)
    # Sources are full in the order of limit over weight; the first one that is not sets the level for itself and the rest.
    levels = sources.withColumn("limit", limit).withColumn("level", fits)
    common = F.first("level", ignorenulls=True).over(full.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return levels.withColumn("target", F.least("limit", F.coalesce(common * F.col("weight"), "limit"))).drop("limit", "level")


def schedule(spark: SparkSession, targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: source, slot, and the slot's rank within its source (from 0), one row for each slot.

    Every source with a target has one opening slot; the others follow the golden-ratio points.
    """
    upto = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()))
    edges = targets.where("target >= 1").select("source", upto.alias("upto"))
    edges = edges.agg(F.array_sort(F.collect_list(F.struct("upto", "source"))).alias("edges"))
    # The list has one entry for each source.
    total = F.coalesce(F.element_at("edges", -1)["upto"], F.lit(0.0))
    runs = edges.select("edges", total.alias("total"), F.ceil(total / block_words).alias("slots"))
    runs = runs.select("*", F.explode(F.sequence(F.lit(0), F.floor(F.col("slots") / _RUN))).alias("run"))
    low, high = F.col("run") * _RUN, F.least((F.col("run") + 1) * _RUN, F.col("slots"))
    slots = runs.where(low < high).repartition("run").select("edges", "total", F.explode(F.sequence(low, high - 1)).alias("slot"))
    point = (F.col("slot") * _GOLDEN) % 1 * F.col("total")
    drawn = slots.withColumn("point", point).select(F.filter("edges", lambda e: e["upto"] > F.col("point"))[0]["source"].alias("source"), "slot")
    opening = targets.where("target >= 1").select("source", F.lit(-1).cast("long").alias("slot"))
    return _number(drawn.union(opening), F.floor(F.col("slot") / _RUN), ["slot"], F.lit(1), "rank")


def _number(rows: DataFrame, part: Column, order: list[str], size: Column, name: str) -> DataFrame:
    """Running sum of ``size`` before each row of a source, by part and order; a task sorts one part, never a whole source."""
    rows = rows.withColumn("part", part).withColumn("amount", size)
    own = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("amount").alias("amount"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("offset"))
    joined = rows.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    return joined.withColumn(name, F.col("offset") + F.coalesce(F.sum("amount").over(own), F.lit(0))).drop("part", "amount", "s", "p", "offset")


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, block_words: int = 4096) -> DataFrame:
    """The part of each document that each slot of the mix takes.

    ``docs`` has doc_id, text and source; null is a source like any other, and a null text has no words. Returns doc_id,
    size, source_size, target, slot, copy (0 or 1: the pass over the source), from_word and words. Documents that the mix
    leaves out have one row with null slot and no words. The shuffle is by a hash of the id, so reruns agree. Ids should be
    unique; rows that repeat one are taken as separate documents.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sources = cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), cycle)
    targets = source_targets(sources, total_share)
    slots = schedule(docs.sparkSession, targets, block_words)
    blocks = slots.groupBy("source").agg(F.count("*").alias("blocks"))
    plan = targets.join(blocks, targets["source"].eqNullSafe(blocks["source"]), "left").drop(blocks["source"])
    plan = plan.select(F.col("source").alias("s"), "source_size", "target", F.coalesce("blocks", F.lit(1)).alias("blocks"), F.round("target").cast("long").alias("goal"))

    shuffled = F.xxhash64(F.lit("shuffle"), "doc_id")
    stream = _number(sized.withColumn("h", shuffled), F.pmod("h", F.lit(_BINS)), ["h", "doc_id", "size"], F.col("size"), "start")
    stream = stream.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s", "h")
    # The first `longer` blocks have one word more than the others, `short`.
    short, longer = F.expr("goal div blocks"), F.expr("goal % blocks")
    stream = stream.withColumns({"short": short, "longer": longer})

    def block_of(word: Column) -> Column:
        head = F.col("longer") * (F.col("short") + 1)
        return F.when(word < head, F.floor(word / (F.col("short") + 1))).otherwise(F.col("longer") + F.floor((word - head) / F.greatest("short", F.lit(1))))

    def start_of(block: Column) -> Column:
        return block * F.col("short") + F.least(block, F.col("longer"))

    copies = F.filter(F.array(F.lit(0), F.lit(1)), lambda c: (F.col("size") > 0) & (F.col("start") + c * F.col("source_size") < F.col("goal")))
    taken = stream.withColumn("copy", F.explode_outer(copies)).withColumn("begin", F.col("start") + F.col("copy") * F.col("source_size"))
    taken = taken.withColumn("end", F.least(F.col("begin") + F.col("size"), "goal"))
    taken = taken.withColumn("rank", F.explode_outer(F.when(F.col("copy").isNotNull(), F.sequence(block_of(F.col("begin")), block_of(F.col("end") - 1)))))
    slots = slots.select(F.col("source").alias("s"), F.col("rank").alias("r"), "slot")
    placed = taken.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("rank") == F.col("r")), "left")
    first, last = F.greatest("begin", start_of(F.col("rank"))), F.least("end", start_of(F.col("rank") + 1))
    words = F.when(F.col("slot").isNotNull(), last - first).otherwise(0).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", "slot", "copy", (first - F.col("begin")).alias("from_word"), words.alias("words"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns: one row for each time that one is taken.

    A document at the end of its source's share is cut to the words taken, joined by one space. ``options`` are those of
    ``mix_sources``.
    """
    parts = mix_sources(docs, **options).where("words > 0")
    taken = parts.groupBy(F.col("doc_id").alias("mixed_id"), "copy", "size").agg(F.sum("words").alias("taken_words"))
    words = F.slice(F.regexp_extract_all("document.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("taken_words").cast("int"))
    # As one struct, the documents can have columns of any name.
    whole = docs.select(F.struct("*").alias("document"))
    joined = whole.join(taken, F.col("document.doc_id").eqNullSafe(F.col("mixed_id")))
    text = F.when(F.col("taken_words") < F.col("size"), F.array_join(words, " ")).otherwise(F.col("document.text"))
    return joined.select(*[text.alias("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])
