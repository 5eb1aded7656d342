"""Fingerprints of documents whose difference names the paragraphs that changed.

A fingerprint is an invertible Bloom lookup table. Every distinct paragraph of a text adds its digest to three cells of a
small table; a cell holds how many it got, and the digests and their check values combined by exclusive or. Subtracting the
tables of two versions cancels all that they share. A cell that one digest is left in gives it away, and taking that digest
out of its other cells opens more of them. If cells stay closed, the difference was too large for the table, and the
paragraphs are put into a larger one.

Tables are kept as arrays of their cells in use, sorted by number, so all work grows with the paragraphs, not with the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dualclock.session import DEFAULT_BROADCAST_ROWS

#: Cells of a stored fingerprint; it opens for differences of up to about 15 paragraphs.
CELLS = 24

#: Rounds of opening cells; each takes out all digests that lie open.
_ROUNDS = 12

#: Larger tables have this many cells for each paragraph of both texts.
_LARGER = (6, 24, 96)

_CELL = "struct<cell: bigint, n: int, key: bigint, check: bigint>"
_CHANGE = "struct<key: bigint, n: int>"

#: A paragraph is a line, or a piece of a longer one. Pieces end after 64 characters or more where a word ends in certain
#: letters, so that a change moves the borders near it only, and after 144 characters at the latest.
_PIECE = r"[^\n]{64,142}?[dgy.] |[^\n]{1,144}"

#: Documents in a range of ids, on average, and the number of quantiles at which ranges are cut first.
_RANGE_ROWS, _QUANTILES = 2000, 1000


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    """64-bit digests of the distinct paragraphs with more than white space; none for a null text."""
    pieces = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0)), lambda p: F.trim(p))
    return F.array_distinct(F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(F.lit("check"), digest)


def _cells(digest: Column, count: Column, size: Column) -> Column:
    """What a digest adds to its three cells, one in each third of the table."""
    third = F.floor(size / 3)
    return F.array(
        *[
            F.struct((k * third + F.pmod(F.xxhash64(F.lit(k), digest, size), third)).cast("long").alias("cell"), count.cast("int").alias("n"), digest.alias("key"), _check(digest).alias("check"))
            for k in range(3)
        ]
    )


def _combine(cells: Column) -> Column:
    """One entry for each cell, without empty ones. Sorting brings the parts of a cell together, so the work grows as n log n."""

    def run(ranked: Column, at: Column, end: Column) -> Column:
        first = F.get(ranked, at)
        return F.when(end == at + 1, first).otherwise(F.aggregate(F.slice(ranked, at + 2, end - at - 1), first, join))

    def join(a: Column, b: Column) -> Column:
        joined = F.struct(a["cell"].alias("cell"), (a["n"] + b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check"))
        return joined.cast(_CELL)

    def runs(ranked: Column) -> Column:
        places = F.array_compact(F.transform(ranked, lambda c, i: F.when((i == 0) | (c["cell"] != F.get(ranked, i - 1)["cell"]), i)))
        return _bind(places, lambda starts: F.transform(starts, lambda at, k: run(ranked, at, F.coalesce(F.get(starts, k + 1), F.size(ranked)))))

    return F.filter(_bind(F.sort_array(cells), runs), lambda c: (c["n"] != 0) | (c["key"] != 0))


def entries(digests: Column, count: int, size: Column) -> Column:
    """What the digests add to a table of ``size`` cells (count 1) or take out of it (-1)."""
    return F.flatten(F.transform(digests, lambda d: _cells(d, F.lit(count), size)))


def fingerprint(digests: Column) -> Column:
    """A struct of the digests and ``cells``, the cells in use of the table that holds them."""
    return F.struct(digests.alias("digests"), _combine(entries(digests, 1, F.lit(CELLS))).alias("cells"))


def subtract(left: Column, right: Column) -> Column:
    """The table of what two tables do not share: +1 for digests of the left one, -1 for those of the right one."""
    negative = F.transform(right, lambda c: c.withField("n", -c["n"]))
    return _combine(F.concat(left, negative))


def open_table(difference: Column, size: Column) -> Column:
    """The digests in a table as structs of key and n, or null if some cells do not open."""

    def step(state: Column, _: Column) -> Column:
        def take_out(lone: Column) -> Column:
            negative = F.flatten(F.transform(lone, lambda c: _cells(c["key"], -c["n"], size)))
            rest = F.when(F.size(lone) > 0, _combine(F.concat(state["rest"], negative))).otherwise(state["rest"])
            return F.struct(rest.alias("rest"), F.concat(state["found"], lone).alias("found"))

        pure = F.filter(state["rest"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"])))
        return _bind(pure, lambda cells: _bind(F.concat(once(cells, 1), once(cells, -1)), take_out))

    def once(cells: Column, n: int) -> Column:
        # Plain numbers are told apart by hashing, structs by comparing each with all others.
        keys = F.array_distinct(F.transform(F.filter(cells, lambda c: c["n"] == n), lambda c: c["key"]))
        return F.transform(keys, lambda k: F.struct(k.alias("key"), F.lit(n).alias("n")))

    nothing = F.array().cast(f"array<{_CHANGE}>")
    rounds = F.sequence(F.lit(1), F.lit(_ROUNDS))
    return F.aggregate(rounds, F.struct(difference.alias("rest"), nothing.alias("found")), step, lambda s: F.when(F.size(s["rest"]) == 0, s["found"]))


def differing_digests(left: Column, right: Column) -> Column:
    """Digests that only one of two texts has, as structs of key and n, which is 1 for the left one and -1 for the right.

    Both sides are structs of ``digests`` and ``cells``, their stored table. If the difference of the stored tables does not
    open, larger ones are made. Null only if the largest stays closed too, which takes digests that collide in all three cells.
    """
    paragraphs = F.size(left["digests"]) + F.size(right["digests"])

    def attempt(found: Column, size: Column) -> Column:
        larger = lambda: _combine(F.concat(entries(left["digests"], 1, size), entries(right["digests"], -1, size)))
        difference = F.when(size == CELLS, subtract(left["cells"], right["cells"])).otherwise(larger())
        return F.when(found.isNotNull(), found).otherwise(open_table(difference, size))

    sizes = F.array(F.lit(CELLS), *[paragraphs * share + CELLS for share in _LARGER])
    return F.aggregate(sizes, F.lit(None).cast(f"array<{_CHANGE}>"), attempt)


def likeness(left: Column, right: Column) -> Column:
    """Share of paragraphs that two texts have in common, from 0 to 1; two texts without any are alike."""
    total = F.size(left["digests"]) + F.size(right["digests"])
    exact = F.size(F.array_except(left["digests"], right["digests"])) + F.size(F.array_except(right["digests"], left["digests"]))
    differing = _bind(differing_digests(left, right), lambda f: F.when(f.isNotNull(), F.size(f)).otherwise(exact))
    return F.when(total == 0, F.lit(1.0)).otherwise(_bind(differing, lambda d: (total - d) / (total + d)))


def as_text(cells: Column) -> Column:
    """A fingerprint as text: cell, count, digests and check values of each cell in use."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", c["cell"], c["n"], F.hex(c["key"]), F.hex(c["check"]))), ",")


def id_ranges(docs: DataFrame) -> tuple[Column, int]:
    """Number of the range that a document's id lies in, growing with the id, and how many ranges there are at most.

    Ranges are cut at quantiles of the ids and then evenly, so they hold about ``_RANGE_ROWS`` documents however the ids are
    spread; at worst, one holds a thousandth of all. Null ids have the last range.
    """
    shares = F.array(*[F.lit(k / _QUANTILES) for k in range(1, _QUANTILES)])
    low, high, inner, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.percentile_approx("doc_id", shares), F.count("*")).first()
    borders = sorted({b for b in (low, high, *(inner or ())) if b is not None}) or [0]
    parts = -(-rows // (_QUANTILES * _RANGE_ROWS)) or 1
    edges = F.lit(borders)
    below = F.size(F.filter(edges, lambda b: b <= F.col("doc_id")))

    def inside(k: Column) -> Column:
        start, end = (F.get(edges, at).cast("double") for at in (k - 1, k))
        part = F.floor((F.col("doc_id").cast("double") - start) / F.greatest(end - start, F.lit(1.0)) * parts)
        return k * parts + F.coalesce(F.least(part, F.lit(parts - 1)), F.lit(0))

    last = (len(borders) + 1) * parts
    return F.when(F.col("doc_id").isNull(), last).otherwise(_bind(below, inside)).cast("long"), last


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, digests, next_text and next_digests, where next is the document with the next larger id.

    After the last document comes the first. Ids are cut into ranges, and the first document of each range also goes to the
    range before it, so no task sorts the whole table and every text moves once. A null id counts as the largest. Rows that
    repeat an id follow each other by a hash of their texts.
    """
    place, count = id_ranges(docs)
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("range"))
    firsts = placed.groupBy("range").agg(F.min("doc_id").alias("first"))
    # One row for each range of some thousand documents.
    ranges = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    firsts = firsts.select("first", F.coalesce(F.lag("range").over(ranges), last).alias("guest"))
    if count < DEFAULT_BROADCAST_ROWS:  # most ranges that there can be; beyond it, Spark joins by shuffle
        firsts = F.broadcast(firsts)
    rows = placed.join(firsts, placed["doc_id"].eqNullSafe(firsts["first"]), "left")
    places = F.array_compact(F.array(F.struct(F.col("range"), F.lit(0).alias("late")), F.when(F.col("guest").isNotNull(), F.struct(F.col("guest").alias("range"), F.lit(1).alias("late")))))
    rows = rows.select("doc_id", "text", paragraph_digests(F.col("text")).alias("digests"), F.explode(places).alias("place"))
    own = Window.partitionBy("place.range").orderBy("place.late", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    found = rows.select("doc_id", "text", "digests", "place", F.lead(F.struct("text", "digests")).over(own).alias("next"))
    return found.where("place.late = 0").select("doc_id", "text", "digests", F.col("next.text").alias("next_text"), F.col("next.digests").alias("next_digests"))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, with their likeness and that to the next document.

    ``docs`` has doc_id and text; a null text is empty. The edited version has its last quarter (rounded down) replaced by as
    many characters from the start of the next document. Returns doc_id, n_chars, edited (the text), fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    size, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_next_text(docs).withColumn("edited", edited)
    sides = F.array("digests", paragraph_digests(F.col("edited")), "next_digests")
    rows = rows.withColumn("sides", F.transform(sides, fingerprint))
    near = F.transform(F.slice("sides", 2, 2), lambda other: likeness(F.get("sides", F.lit(0)), other))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "edited", F.transform("sides", lambda s: as_text(s["cells"])).alias("texts"), near.alias("near"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited",
        F.get("texts", F.lit(0)).alias("fingerprint"),
        F.get("texts", F.lit(1)).alias("edited_fingerprint"),
        F.get("near", F.lit(0)).alias("near_edited"),
        F.get("near", F.lit(1)).alias("near_next"),
    )
