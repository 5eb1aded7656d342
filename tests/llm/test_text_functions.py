"""Tokens, language, personal data and page text against brute force, round trips and held-out labels."""

import hashlib
import os
import random
import re
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from dualclock.llm.bpe import SPLIT, ByteBpe, parse_ranks
from dualclock.llm.jobs import default_ranks_path, document_language_job, license_job, page_text_job, personal_data_job, token_ids_job
from dualclock.llm.language import LanguageId
from dualclock.llm.pages import extract_main_text
from dualclock.llm.personal_data import find_spans, mask_personal_data, personal_spans, trained_tagger

ODD = [None, "", " ", "a" * 5000, " \n\t  x  \n y ", "é💩　 z", "<|endoftext|> it's  12345!!\r\n", "tab\t\tend   "]


def with_ids(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_ids_equal_those_of_a_plain_encoder_and_decode_to_the_text(spark, data_root):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    with open(default_ranks_path(), "rb") as file:
        ranks = {token: i for i, token in enumerate(parse_ranks(file.read()))}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, default_ranks_path())
    found = with_ids(spark, texts).withColumn("ids", bpe.encode("text")).withColumn("data", bpe.decode("ids")).collect()
    for row in found:
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.data).decode() == (row.text or "")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_texts_are_encoded_once_for_their_ids_and_decoded_bytes(spark, data_root, capsys):
    token_ids_job(spark, f"{data_root}/sf0.001").explain()
    assert capsys.readouterr().out.count("(text#") == 1
    bpe = ByteBpe(spark, default_ranks_path())
    both = with_ids(spark, ODD).select("text", bpe.encode("text").alias("ids"), bpe.encode_and_decode("text").alias("both"))
    for row in both.collect():
        assert row.both.ids == row.ids
        assert bytes(row.both.data).decode() == (row.text or "")


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = document_language_job(spark, folder).join(labels, "doc_id").where("held_out and lang is not null")
    right, lowest, highest = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= lowest and highest <= 1


def test_languages_with_thousands_of_letters_are_told_apart(spark):
    """Two made-up languages write with different letters of one script, and a third with letters beyond the first plane."""
    rng = random.Random(4)
    firsts = {"low": 0x4E00, "high": 0x7000, "far": 0x20000}
    rows = [(i, "".join(chr(firsts[lang] + rng.randrange(5000)) for _ in range(200)), lang) for i, lang in enumerate(["low", "high", "far"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    guess = LanguageId(spark, docs.where("doc_id < 120")).predict("text")["lang"]
    assert docs.where("doc_id >= 120").where(guess != F.col("lang")).isEmpty()


def test_language_of_odd_texts_and_without_labels(spark):
    texts = with_ids(spark, [*ODD, "12 34 !?"])
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    language = LanguageId(spark, labelled)
    assert language.languages == ["de", "en"]
    found = texts.select("text", language.predict("text").alias("g")).collect()
    assert all((r.g.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in found)
    assert {r.g.lang for r in texts.select(LanguageId(spark, labelled.limit(0)).predict("text").alias("g")).collect()} == {"und"}


def test_personal_data_is_found_and_masked(spark):
    """All people, addresses and numbers here are made up."""
    texts = [
        "write to ana@example.com. or bo@mail.example.org@x.example",
        "host 192.0.2.1 and 300.1.1.1, card 4000 0012 3456 7899 not 4000001234567890",
        "call +1 (212) 555-0187 or tel. 212 555 0123",
        "Version 2.0 of 1999, pages 120-135.",
        *ODD,
    ]
    rows = with_ids(spark, texts).select("text", personal_spans("text").alias("s"), mask_personal_data("text").alias("m")).collect()
    found = {r.text: [(s.kind, r.text[s.start : s.end], s.base) for s in r.s] for r in rows}
    assert found[texts[0]] == [("email", "ana@example.com", True), ("email", "bo@mail.example.org", True)]
    assert found[texts[1]] == [("ip", "192.0.2.1", True), ("card", "4000 0012 3456 7899", True)]
    assert found[texts[2]] == [("phone", "+1 (212) 555-0187", True), ("phone", "212 555 0123", False)]
    assert not any(found[t] for t in texts[3:])
    masked = {r.text: r.m for r in rows}
    assert masked[texts[2]] == "call <PHONE> or tel. <PHONE>" and all(masked[t] == t for t in texts[3:])


def test_phone_numbers_in_one_or_two_groups():
    """All numbers here are made up; plain numbers of the same length are no phone numbers."""
    phones = ["07700 900123", "0171 5550199", "2125550187", "07700900188"]
    texts = [f"{cue} {phone} tomorrow." for phone in phones for cue in ("Please call", "My phone is", "Tel.")]
    plain = ["The id is 9876543210.", "It has 2097152 bytes.", "invoice 3345551 was sent", "a land of 83200000 people", "timestamp 1699999999 in a file"]
    found = find_spans(texts + plain, trained_tagger())
    assert [[(kind, t[a:b]) for kind, a, b, _ in own] for t, own in zip(texts, found)] == [[("phone", phone)] for phone in phones for _ in range(3)]
    assert not any(found[len(texts) :])


def test_numbers_of_long_lists_are_found_whole():
    """Made-up contact lists, shifted word by word, so that every place of a number meets every place of a long text."""
    entry = "call me at (212) 555-0187 or write. "
    texts = ["so " * shift + entry * 60 for shift in range(14)]
    for text, own in zip(texts, find_spans(texts, trained_tagger())):
        assert [text[a:b] for _, a, b, _ in own] == ["(212) 555-0187"] * 60


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_time_grows_with_the_length_of_odd_runs():
    """A million digits, address characters and numbers in a row take seconds; the texts are made up."""
    long = 1_000_000
    texts = ["1" * long, "a" * long + "@mail.example", "a" * long + "!" + "b" * 999 + "@mail.example", "1.2.3.4.5." * 20_000, "call 0171 555 0199 or " * 5_000]
    began = time.monotonic()
    found = find_spans(texts, trained_tagger())
    assert time.monotonic() - began < 60
    assert [s[:3] for s in found[1]] == [("email", 0, long + 13)] and found[2][0][:3] == ("email", long + 1, long + 1013)
    assert len(found[4]) == 5_000


def test_counts_and_digests_of_base_patterns_equal_plain_searches(spark, data_root):
    """Leftmost matches of each pattern over whole texts, without those that fail their check."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = personal_data_job(spark, folder).collect()
    assert len(found) == len(texts) and sum(r.n_phone for r in found) > 0
    for r in found:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (p, ok)) in enumerate(patterns.items()) for m in re.finditer(p, texts[r.doc_id]) if ok(m[0])]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(r.spans.split(","))


def test_other_jobs_give_each_row_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, pages = (spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("documents", "pages"))
    assert license_job(spark, folder).where("size(licenses) > 0").count() > 0
    assert license_job(spark, folder).count() == docs and page_text_job(spark, folder).where("n_chars > 0").count() == pages
    digests = token_ids_job(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert digests.where(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).count() == docs


def test_page_text_follows_the_container_that_a_host_agrees_on(spark):
    """Pages with menus, notices, comments and unclosed tags, a page of another make, and odd pages."""
    words = "Some words of the story, told at length, so that it counts. "
    page = lambda k, body: (
        f"<html><head><title>x</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies {words * 9}</div>"
        f"<div class='post post-{k}'><h2>Title {k}</h2>{body}</div><div id=comments><p>{words * 9}</p></div><aside>more</aside><script>var a='<p>no</p>'</script><footer>end</footer></body>"
    )
    pages = [(k, f"http://a.example/{k}", page(k, f"<p>{words * 3}<p>A &amp; <b>B</b>\n c<br>d</p>")) for k in range(4)]
    pages += [(10, "http://a.example/x", page(10, "<p>Short.")), (11, "http://b.example/", f"<article><p>{words}</p></article>"), (12, None, None), (13, "::", ""), (14, "http://a.example/y", "plain < text")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    story = lambda n: " ".join((words * n).split())
    assert all(found[k] == f"Title {k}\n{story(3)}\nA & B c d" for k in range(4))
    assert (found[10], found[11], found[12], found[13], found[14]) == ("Title 10\nShort.", story(1), "", "", "plain < text")
