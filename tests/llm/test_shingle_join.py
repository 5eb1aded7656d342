import random

import pytest

from dualclock.llm import shingle_join
from dualclock.llm.shingle_join import linked_documents

SCHEMA = "doc_id long, text string, size int, node string"


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows):
    """The definition, comparing all pairs in memory."""
    sets = [shingles(text) for _, text, *_ in rows]
    label = [i for i, *_ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and None not in (label[a], label[b])]
    links = [(a, b) for a, b in links if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted(((i, len(s), c) for (i, *_), s, c in zip(rows, sets, label)), key=str)


def found(spark, rows):
    return sorted((tuple(r) for r in linked_documents(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("frequent", [0, 500_000])
def test_equals_all_pairs(spark, monkeypatch, frequent):
    """Copies, near copies on both sides of the limit, chains, short and odd texts, repeated and null ids, clashing columns."""
    monkeypatch.setattr(shingle_join, "_FREQUENT", frequent)
    rng = random.Random(frequent + 1)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for length in (4, 12, 40, 150, 600):
        for changes in (0, 1, 2, 3):
            base = rng.choices(vocabulary, k=length)
            for _ in range(8):
                rows.append((len(rows) * 3, " ".join(edited(rng, base, rng.randint(0, changes * length // 100 + changes // 2))), 1, "n"))
    chain = rng.choices(vocabulary, k=200)
    for _ in range(12):
        chain = edited(rng, chain, 2)
        rows.append((len(rows) * 3, " ".join(chain), 1, "n"))
    rows += [(5000, None, 1, "n"), (5001, "", 1, "n"), (5002, " \t ", 1, "n"), (5003, "A b", 1, "n"), (5004, "a  B", 1, "n"), (5005, "b a", 1, "n"), (5006, "É é A", 1, "n"), (5007, "é é a", 1, "n")]
    rows += [(None, rows[0][1], 1, "n"), (6000, rows[40][1].upper(), 1, "n"), (6000, rows[40][1], 1, "n"), (6001, rows[90][1], 1, "n"), (6001, "other words here", 1, "n")]
    rng.shuffle(rows)
    assert found(spark, rows) == expected(rows)


def test_large_group_around_one_text(spark):
    """Many texts from one template, some pairs just similar enough and most not."""
    rng = random.Random(6)
    template = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(edited(rng, template, rng.choice([0, 1, 1, 2, 3, 4, 5]))), 1, "n") for i in range(500)]
    want = expected(rows)
    assert 50 < len({r[2] for r in want}) < 450
    assert found(spark, rows) == want


def test_empty_table(spark):
    assert found(spark, []) == []
