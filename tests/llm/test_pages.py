"""Main text of pages that are built in unusual ways; all pages are made up."""

import time
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from dualclock.llm.pages import best_container, extract_main_text, read_page, text_below

BODY = "<h1>Tides</h1><p>The tide comes in twice a day.</p><p>It leaves again after some hours.</p>"
TEXT = "Tides\nThe tide comes in twice a day.\nIt leaves again after some hours."


def main_text(html):
    page = read_page(html)
    return text_below(page, None, best_container(page))


@pytest.mark.parametrize(
    "html",
    [
        f"<form>{BODY}</form>",
        f"<div class='has-sidebar'><nav>Menu</nav><div>{BODY}</div><div class='sidebar'><p>More to read, and more, and more.</p></div></div>",
        f"<div class='content-sidebar-wrap'><article>{BODY}</article><div class='comments'><p>{'What a fine text! ' * 90}</p></div></div>",
        f"<article>{BODY}</article><form><p>Give us your address, and we will write to you.</p></form>",
        f"<div class='sidebar'>{BODY.replace('h1', 'h2')}</div><footer>Imprint</footer>",
    ],
)
def test_containers_around_an_article_do_not_hide_it(html):
    assert main_text(html) == TEXT


def test_formulas_stay():
    assert main_text("<p>So <math><mi>a</mi><mo>+</mo><mi>b</mi><annotation>a+b</annotation></math> is even.</p>") == "So a+b is even."


def test_time_grows_with_the_length_of_odd_pages():
    """A megabyte of tags that never end, nest or close takes seconds."""
    began = time.monotonic()
    assert main_text("<div>" * 200_000 + "deep") == "deep"
    assert main_text("<div class=sidebar>" * 50_000 + "deep") == "deep"
    for part in ("<a ", '<div class="x', "<!", "<a '\"><a '\">", "<b><p>", "</p>"):
        main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - began < 60


def test_pages_follow_the_vote_of_their_host(spark, data_root):
    """The path that most pages of a host name, the last in order among equals, is read on all of them."""
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    rows = [(r.page_id, urlsplit(r.url or "").hostname or "", r.html) for r in pages.collect()]
    votes = defaultdict(Counter)
    for _, host, html in rows:
        if path := best_container(read_page(html or "")):
            votes[host][path] += 1
    winner = {host: max(own, key=lambda p: (own[p], p)) for host, own in votes.items()}
    wanted = []
    for page_id, host, html in rows:
        page = read_page(html or "")
        wanted.append((page_id, text_below(page, winner.get(host), best_container(page))))
    assert sorted((r.page_id, r.text) for r in extract_main_text(pages).collect()) == sorted(wanted)
