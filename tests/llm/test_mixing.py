from collections import defaultdict

import pytest

from dualclock.llm.mixing import mix_sources, mixed_documents


def literal_targets(sizes, share=1.5, cycle=(3, 1, 2)):
    """Share by weight, cut at twice the size, and deal the rest out again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % 3] for i, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        rest = left - sum(2 * sizes[s] for s in full)
        for s in open_:
            target[s] = rest * weight[s] / sum(weight[x] for x in open_)
        above = {s for s in open_ if target[s] > 2 * sizes[s] + 1e-6}
        if not above:
            return target
        for s in above:
            target[s] = 2.0 * sizes[s]
        full |= above


def test_sources_meet_their_targets(spark):
    """Uneven sources, a null one, empty and null texts, one long document; a rerun gives the same mix."""
    rows = [(i, "w " * (i % 37), f"s{i % 5 if i % 3 else 0}") for i in range(400)] + [(900, "w " * 5000, "s1"), (901, None, "s2"), (902, "", "only empty"), (903, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    parts = mix_sources(docs, block_words=64)
    first, again = (sorted(map(tuple, p.collect()), key=str) for p in (parts, mix_sources(docs.repartition(5), block_words=64)))
    assert first == again
    source, size, taken, target = {i: s for i, _, s in rows}, defaultdict(int), defaultdict(int), {}
    for i, text, s in rows:
        size[s] += len((text or "").split())
    for r in parts.collect():
        taken[r.doc_id] += r.words
        target[source[r.doc_id]] = r.target
    assert set(taken) == set(source)
    assert target == pytest.approx(literal_targets(size))
    for s in size:
        assert sum(taken[i] for i in taken if source[i] == s) == pytest.approx(target[s], abs=1)
    assert all(taken[i] <= 2 * len((t or "").split()) for i, t, _ in rows)
    mixed = mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_documents_may_have_columns_of_any_name(spark):
    """Extra columns named like those that the mix works with keep their values."""
    extra = ["size", "copy", "mixed_id", "taken_words", "document", "slot", "a.b"]
    rows = [(i, "w " * (i % 9), f"s{i % 3}", *[f"{c}{i}" for c in extra]) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *extra])
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert found and all(tuple(r)[3:] == tuple(f"{c}{r.doc_id}" for c in extra) for r in found)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
