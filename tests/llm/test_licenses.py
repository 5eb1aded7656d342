from dualclock.llm.license_texts import TEMPLATES
from dualclock.llm.licenses import find_licenses


def test_exact_changed_and_missing_licences(spark):
    """Every template is found whole and with words changed, at its place; prose and odd texts have none."""
    rows, wanted = [], {}
    for k, (name, text) in enumerate(TEMPLATES.items()):
        words = text.split()
        changed = [w for i, w in enumerate(words) if i % 9 != 8] if len(words) > 15 else words
        rows += [(2 * k, f"é some prose first. {text}. And more."), (2 * k + 1, "İ x " * 30 + " ".join(changed).upper())]
        wanted |= {2 * k: name, 2 * k + 1: name}
    rows += [(100, None), (101, ""), (102, "the licence of the tool is free " * 20), (103, "MIT")]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", "text", find_licenses("text").alias("l")).collect()
    for r in found:
        assert [m.license for m in r.l] == ([wanted[r.doc_id]] if r.doc_id in wanted else [])
        if r.l and r.doc_id % 2 == 0:
            span = r.text[r.l[0].start : r.l[0].end]
            assert r.l[0].coverage == 1 and TEMPLATES[wanted[r.doc_id]].startswith(span[:20]) and len(span) >= len(TEMPLATES[wanted[r.doc_id]]) - 3
