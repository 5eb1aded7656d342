import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from dualclock.llm import resampling
from dualclock.llm.resampling import intern, resample

DOCS = "doc_id long, text string, score int, rank string"


def features(text):
    small = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def expected(docs, target, percent=10, buckets=10_000):
    """The definition, over all rows in memory."""
    s = Counter(crc32(f) % buckets for _, text, *_ in docs for f in features(text))
    t = Counter(crc32(f) % buckets for (text,) in target for f in features(text))
    everything = s.total(), t.total()
    out = []
    for i, text, *_ in docs:
        found = [crc32(f) % buckets for f in features(text)]
        gains = [math.floor(1000 * math.log((t[b] + 1) * (everything[0] + buckets) / ((s[b] + 1) * (everything[1] + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(able[: percent * len(able) // 100]):
        row[4] = k + 1
    return sorted(map(tuple, out))


def found(spark, docs, target):
    result = resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(target, "text string"))
    return sorted(tuple(r) for r in result.select("doc_id", "n_features", "weight", "score", "rank").collect())


def test_equals_the_definition(spark, monkeypatch):
    """Capitals, punctuation, letters beyond ASCII, a long text in several blocks, null and empty texts, clashing columns."""
    monkeypatch.setattr(resampling, "_BLOCK", 500)
    rng = random.Random(2)
    words = ["Ab", "ab", "é", "É", "x9", "a-b", "naïve", "\x85", "1.5", "　", *(f"w{i}" for i in range(300))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 25, 60]))), 1, "r") for i in range(300)]
    docs += [(300, None, 1, "r"), (301, "", 1, "r"), (302, "... !", 1, "r"), (303, " ".join(rng.choices(words, k=3000)), 1, "r")]
    target = [(" ".join(rng.choices(words[:60], k=40)),) for _ in range(20)] + [(None,)]
    assert found(spark, docs, target) == expected(docs, target)


def test_empty_tables(spark):
    assert found(spark, [], []) == []
    docs = [(1, "a b c " * 20, 1, "r")]
    assert found(spark, docs, []) == expected(docs, [])


def test_features_with_equal_hashes_stay_apart(monkeypatch):
    """With one hash for all, only the bytes tell the features apart."""
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda feature: 7)
    features = [b"a", b"b", b"a", b"c", b"b", b"a"]
    slots, held = intern(features)
    assert [features[held[s]] for s in slots] == features and len(set(slots.tolist())) == 3


def test_runs_of_words(spark):
    rows = [(1, "a b a b c", 1, "r")]
    result = resample(spark.createDataFrame(rows, DOCS), spark.createDataFrame([("a b",)], "text string"), longest=2).first()
    assert (result.n_words, result.n_features) == (5, 9)
