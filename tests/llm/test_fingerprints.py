import random

import pytest
from pyspark.sql import functions as F

from dualclock.llm import fingerprints as fp


def paragraphs(text):
    return {p.strip(" ") for p in (text or "").split("\n") if p.strip(" ")}


def alike(a, b):
    a, b = paragraphs(a), paragraphs(b)
    return len(a & b) / len(a | b) if a | b else 1


@pytest.mark.parametrize("range_rows", [2000, 3])
def test_edits_and_likeness_equal_the_literal_definition(spark, monkeypatch, range_rows):
    """Small and large differences, equal and empty texts, over one range of ids and over many."""
    monkeypatch.setattr(fp, "_RANGE_ROWS", range_rows)
    rng = random.Random(2)
    text = lambda n: "\n".join(rng.choice(["a b", "", " c ", "é💩", f"line {rng.random()}"]) for _ in range(n))
    rows = [(rng.randrange(10**9) - 10**6, text(n)) for n in (0, 1, 2, 3, 9, 30, 300, 3, 80, 2, 5)]
    rows += [(5 * 10**9, None), (5 * 10**9 + 1, rows[6][1]), (5 * 10**9 + 2, rows[6][1])]
    rows.sort()
    found = {r.doc_id: r for r in fp.edit_fingerprints(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert len(found) == len(rows)
    for (i, t), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        t, following = t or "", following or ""
        cut = len(t) // 4
        edited = t[: len(t) - cut] + following[:cut]
        assert (found[i].n_chars, found[i].edited) == (len(t), edited)
        assert found[i].near_edited == pytest.approx(alike(t, edited))
        assert found[i].near_next == pytest.approx(alike(t, following))
    assert found[5 * 10**9 + 1].fingerprint == found[5 * 10**9 + 2].fingerprint


def test_far_off_ids_do_not_gather_all_rows(spark):
    """The largest and smallest ids there are, a null one and a repeated one; ranges stay small."""
    ids = [*range(3000), 10**15, 2**63 - 1, -(2**63), None, 7]
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(ids)], "doc_id long, text string")
    place, _ = fp.id_ranges(docs)
    assert docs.groupBy(place).count().agg(F.max("count")).first()[0] < 50
    found = {r.text: r.next_text for r in fp.with_next_text(docs).collect()}
    order = ["text 3002", *[f"text {k}" for k in range(3000) if k != 7], "text 3000", "text 3001", "text 3003"]
    assert len(found) == len(ids) and sum(found[a] == b for a, b in zip(order, order[1:] + order[:1], strict=True)) >= len(order) - 1


def test_every_long_text_is_like_its_edited_version(spark):
    """Texts of one line, with and without spaces, share what comes before the edit; the texts are made up."""
    texts = ["word and " * 30, "x" * 200, "字" * 5000, "a b c d e f " * 20, " ".join(f"value{k}" for k in range(3000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert all(r.near_edited > r.near_next for r in fp.edit_fingerprints(docs).collect())


def test_opened_cells_name_the_changed_paragraphs(spark):
    row = spark.createDataFrame([("a\nb\nc\nd", "a\nx\nc\nd\ny")], "l string, r string")
    left, right = (fp.fingerprint(fp.paragraph_digests(F.col(c))) for c in "lr")
    found = row.select(left.alias("l"), right.alias("r")).select(fp.differing_digests(F.col("l"), F.col("r")).alias("f")).first().f
    digest = {p: spark.range(1).select(F.xxhash64(F.lit(p)).alias("h")).first().h for p in "bxy"}
    assert {(c.key, c.n) for c in found} == {(digest["b"], 1), (digest["x"], -1), (digest["y"], -1)}


def test_one_document_and_none(spark):
    one = fp.edit_fingerprints(spark.createDataFrame([(None, "abcd")], "doc_id long, text string")).first()
    assert (one.doc_id, one.edited) == (None, "abca")
    assert fp.edit_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
