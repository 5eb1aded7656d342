import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dualclock.llm.hard_negatives import mine_hard_negatives, packed_products

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


def all_pairs(rows, is_anchor):
    """The definition, over all rows in memory."""
    kept = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept.setdefault(i, ([math.floor(256 * x) for x in vector], label))
    found = []
    for a, (u, label) in kept.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(u, v)), i, other) for i, (v, other) in kept.items() if i != a)
        for p_score, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(n, -s) for s, n, other in ranked if other != label and 50 * -p_score <= 100 * -s <= 95 * -p_score]
            found += [(a, p, k + 1, n, -p_score, s) for k, (n, s) in enumerate(near[:3])]
    return sorted(found)


@pytest.mark.parametrize("high", [1, 500, 2**20, 2**40])
def test_products_are_exact(high):
    rng = np.random.default_rng(high)
    a, v = rng.integers(-high, high + 1, (7, 33)), rng.integers(-high, high + 1, (20, 33))
    exact = a.astype(object) @ v.astype(object).T
    assert (packed_products(a, v) == np.clip(exact, -(2**63), 2**63 - 1)).all()


def test_equals_all_pairs(spark):
    """Ties, equal vectors, odd components and vectors, one label for a third of all rows."""
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(4)]
    rows = []
    for i in range(400):
        label = rng.choice([0, 0, 1, 2, 3])
        vector = [float(np.float32(x + rng.gauss(0, 0.25))) for x in centres[label]]
        rows.append((i, rows[-1][1] if i % 9 == 8 else vector, label, "x"))
    rows += [(400, None, 1, ""), (450, [0.5] * 16, None, ""), (500, [float("nan")] + [0.1] * 15, 1, ""), (550, [None] + [0.1] * 15, 1, "")]
    rows += [(None, [0.5] * 16, 1, ""), (600, [0.25] * 3, 1, ""), (650, [], 1, ""), (700, [float("inf")] * 16, 2, ""), (5, rows[5][1], rows[5][2], "again")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    want = all_pairs(rows, lambda i: i % 50 == 0)
    assert len(want) > 50
    assert sorted(tuple(r) for r in found.collect()) == want


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
