import random

import pytest

from dualclock.llm import repeats


def brute_force(rows, size=13):
    """Removed word positions by the literal definition: compare every window with every earlier document."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - size + 1):
            key = tuple(w[k : k + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("chunk_bytes", [12_000_000, 900])
def test_equals_the_literal_definition(spark, monkeypatch, chunk_bytes):
    """Shared passages at every offset, copies, short, empty, null and unusual texts, over one chunk and over many."""
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "x y", "💩"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [prose(n) for n in (12, 13, 14, 30)]
    rows = [(i, f"{prose(rng.randrange(20))} {rng.choice(shared)}\n{prose(rng.randrange(20))}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, rows[3][1]), (103, "a " * 40), (104, "a " * 41), (-5, shared[3]), (105, " \t\n")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
