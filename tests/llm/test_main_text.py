"""Main texts of small pages, and the minimum cut against trying every labelling."""

import itertools
import random
import time

import pytest

from centroidal.llm import main_text

LONG = "Long sentences, with commas and more words than any menu entry would ever have in it."


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("<p", ""),
    ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
     f"<div class='ad'>{LONG}</div><article><h1>Title &amp; more</h1><p><b>One<br>two<br><p>Is.</p><p>{LONG}\n x</article>"
     "<footer>&copy; site &middot; cut", f"Title & more\nOne two\nIs.\n{LONG} x"),
    (f"<body><div id=sideBar><p>{LONG}</p></div><div><p>{LONG}</p><p>Yes.</p></div><div class='user-comments'><p>{LONG}</p></div>"
     f"<form><p>{LONG}</p></form><div class='cookie-notice'>{LONG}</div></body>", f"{LONG}\nYes."),
    (f"<main><header><a href=x>Menu</a></header><section><h2>A</h2><p>{LONG} <a href=x>link</a></p></section>"
     f"<aside>{LONG}</aside></main>", f"A\n{LONG} link"),
    (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{LONG}</p></article></body>", LONG),
    (f"<head><title>T</title><noscript><img src=x></noscript><link href=y><p>{LONG}</p>", LONG),
    (f"<head><title>T</title>\n{LONG * 2}", LONG * 2),
    (f"<div class='page has-sidebar'><div><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div>", LONG),
    (f"<h1>Site</h1><div class='page sidebar-right'><article><p>{LONG}</p><div class=share>{LONG}</div></article>"
     f"<div class=sidebar><p>{LONG}</p></div></div>", LONG),
    (f"<article><p>{LONG}</p></article><div class=related><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='wrap overflow-hidden'><article class='overflow-hidden'><p>{LONG}</p></article></div>", LONG),
    (f"<p>Short teaser of it.</p><article class='comment-status-open'><p>{LONG}</p></article>", LONG),
    (f"<form id=aspnetForm><div class=menu><a href=x>Home</a></div><div><p>{LONG}</p></div><div class=footer>{LONG}</div></form>", LONG),
    (f"<h1>Site</h1><div class='layout sidebar-right'><div><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div>", f"Site\n{LONG}"),
    ("<nav><a href=x>Home</a> <a href=y>More</a></nav><form>Name <input></form>", "")])
def test_main_text(html, want):
    assert main_text.main_text(html) == want


def test_the_cut_keeps_a_short_line_between_paragraphs():
    """By itself the line looks like boilerplate; where nothing around it is content, it is."""
    line = "<div>Three stars</div>"
    assert main_text.main_text(f"<section><p>{LONG}</p>{line}<p>{LONG}</p></section>") == f"{LONG}\nThree stars\n{LONG}"
    assert main_text.main_text(f"<section><p>{LONG}</p></section><section>{line}</section>") == LONG


@pytest.mark.parametrize("html", ["<div>x" * 30_000, "<b>x" * 30_000, "<div class=menu>x" * 30_000])
def test_deep_nesting_takes_linear_time(html):
    start = time.monotonic()
    main_text.main_text(html)
    assert time.monotonic() - start < 20


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(9)
    for _ in range(60):
        n = rng.randrange(1, 8)
        costs = [rng.randrange(-9, 10) + .5 for _ in range(n)]
        ties = [(*rng.sample(range(n), 2), rng.randrange(1, 5)) for _ in range(2 * n)] if n > 1 else []
        price = lambda side: (sum(abs(c) for c, s in zip(costs, side) if (c > 0) != s)
                              + sum(w for a, b, w in ties if side[a] != side[b]))
        best = min(map(price, itertools.product([False, True], repeat=n)))
        assert price(main_text.content_side(costs, ties)) == best


def test_rows_stay(spark, tables):
    rows = [(1, None, None), (1, "u", f"<article><p>{LONG}é</p></article>"), (None, "u", "plain text")]
    folder = tables(pages=spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = main_text.page_texts(spark, folder)
    assert {(r.page_id, r.url, r.text != "", r.n_chars == len(r.text)) for r in got.collect()} >= {(1, None, False, True), (1, "u", True, True)}
    assert got.where("false").count() == 0
