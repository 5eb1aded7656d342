import random
from collections import Counter

import numpy as np

from dualclock.llm import near_duplicates
from dualclock.llm.components import components
from dualclock.llm.near_duplicates import near_duplicate_classes, signatures


def similarity(a, b):
    bags = []
    for text in (a, b):
        w = (text or "").encode().split()
        bags.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter())
    union = (bags[0] | bags[1]).total()
    return (bags[0] & bags[1]).total() / union if union else 0


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_lanes_agree_as_often_as_the_bags_overlap():
    """Means over many lanes are near the weighted Jaccard similarity, also for large and uneven counts."""
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2**63, 60).astype(np.uint64)
    for high in (1, 3, 40):
        a, b = rng.integers(0, high + 1, 60), rng.integers(0, high + 1, 60)
        owner = np.concatenate([np.zeros((a > 0).sum(), int), np.ones((b > 0).sum(), int)])
        drawn = signatures(owner, np.concatenate([elements[a > 0], elements[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]), 2, 6000)
        assert abs((drawn[0] == drawn[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_classes_equal_those_of_all_pairs(spark):
    """Copies, near copies, chains of near copies, short and empty texts, against a comparison of all pairs."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows, n = [], 0
    for size in (1, 1, 2, 5, 40):
        words = rng.choices(vocabulary, k=200)
        for _ in range(size):
            words = list(words) if size == 5 else words  # a chain: each text changes the one before
            copy = words if size == 5 else list(words)
            for _ in range(3):
                copy[rng.randrange(200)] = rng.choice(vocabulary)
            rows.append((n, " ".join(copy)))
            n += 7
    rows += [(1001, rows[0][1]), (1002, rows[0][1]), (1003, None), (1004, ""), (1005, ""), (1006, "a b"), (1007, "a  b"), (1008, "b a")]
    links = [(a, b) for a, s in rows for b, t in rows if a < b and similarity(s, t) >= 0.8]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == smallest_reachable([i for i, _ in rows], links)


def test_pairs_inside_a_large_group_of_half_similar_texts(spark):
    """Texts from one template, in pairs just similar enough: each pair is a class, however far apart its band sorts it."""
    rng = random.Random(8)
    template, rows = [f"w{i}" for i in range(300)], []

    def changed(words, size):
        start = rng.randrange(len(words) - size)
        return [f"x{rng.random()}" if start <= i < start + size else w for i, w in enumerate(words)]

    for k in range(250):
        first = changed(template, 30)
        rows += [(2 * k, " ".join(first)), (2 * k + 1, " ".join(changed(first, 28)))]
    words = [text.split() for _, text in rows]
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]  # no text has one twice
    links = [(a, b) for a, s in enumerate(shingles) for b in range(a) if len(s & shingles[b]) >= 0.8 * len(s | shingles[b])]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == smallest_reachable([i for i, _ in rows], links)


def test_many_near_copies_of_a_text_need_few_comparisons(spark, monkeypatch):
    """Copies that differ from their text in other places each are about as alike as the threshold asks; most pairs of them never meet."""
    rng = random.Random(4)
    text, rows, compared = [f"w{i}" for i in range(400)], [], []
    for k in range(400):
        start, size = rng.randrange(360), rng.randrange(8, 30)
        rows.append((k, " ".join(f"x{k}y{i}" if start <= i < start + size else w for i, w in enumerate(text))))
    similar = near_duplicates._similar

    def counted(pairs, *args):
        compared.append(pairs.distinct().count())
        return similar(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and len(found) == 400
    assert sum(compared[1:]) < len(rows)  # after the comparisons with one leader for each band


def test_small_graphs_stay_in_few_partitions(spark):
    found = components(spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long"))
    assert found.rdd.getNumPartitions() == 1 and found.count() == 50


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 240)] + [(300, 300), (401, 400), (400, 401)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    ids = {i for link in links for i in link} - {300}
    assert {r["id"]: r["class"] for r in found.collect()} | {0: 0, 200: 200, 400: 400} == smallest_reachable(ids, [x for x in links if x[0] != x[1]])


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
