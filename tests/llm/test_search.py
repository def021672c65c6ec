import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from centroidal.llm import search as module
from centroidal.llm.search import SEARCH_SQL, documents_for_benchmark_items, search
from centroidal.llm.treap import K2Treap
from oracle import same_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, most):
    """Every query against every document, by the scoring rule."""
    counts = [(doc_id, Counter(_words(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_texts, n_words, held = sum(map(bool, sizes)), sum(sizes), Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(_words(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for (doc_id, c), n in zip(counts, sizes, strict=True):
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * n_texts // n_words))) for t in terms if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, s[2], -s[0]) for rank, s in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=repr)


@given(st.data())
@settings(max_examples=150, deadline=None)
def test_treap_finds_the_best_columns(data):
    n_rows, n_columns = data.draw(st.integers(1, 20)), data.draw(st.integers(1, 40))
    cells = data.draw(st.dictionaries(st.tuples(st.integers(0, n_rows - 1), st.integers(0, n_columns - 1)), st.integers(1, 9)))
    grid = np.zeros((n_rows, n_columns), np.int64)
    for cell, value in cells.items():
        grid[cell] = value
    rows = np.array(sorted(data.draw(st.sets(st.integers(0, n_rows - 1)))), np.int64)
    weights, most = rows % 3, data.draw(st.integers(0, 12))
    at = np.array(list(cells), np.int64).reshape(-1, 2)
    treap = K2Treap(at[:, 0], at[:, 1], np.array(list(cells.values()), np.int64), n_rows, n_columns)
    sums = weights @ grid[rows]
    want = [(i, sums[i]) for i in sorted(range(n_columns), key=lambda i: (-sums[i], i)) if sums[i] > 0][:most]
    assert list(zip(*treap.best_columns(rows, weights, most), strict=True)) == want


def made_up_texts():
    """Made-up texts with ties, copies, nulls, a repeated id and one long text."""
    docs = [(i * 7 % 101, " ".join(f"w{(i * j * j) % (5 + i % 9)}" for j in range(i % 23))) for i in range(101)]
    docs += [(1000 + i, "W1 rare-word w2") for i in range(40)]
    docs += [(5, "w1 w2"), (None, "w1 w2 w3"), (2000, None), (2001, ""), (2002, "w3 " * 60_000), (2003, "Ünï ünï")]
    queries = [("a", "w1, w2 w1"), ("b", "rare W3"), ("a", "w4"), ("a", "w4"), ("none", "absent"), ("null", None),
               (None, "ünï ünÏ w5"), ("", "w0 w1 w2 w3 w4 w5 w6 w7")]
    return docs, queries


@pytest.mark.parametrize("group_chars", [16_000_000, 20])
@pytest.mark.parametrize("block_rows", [1 << 15, 9])
def test_equals_scoring_every_document(spark, monkeypatch, block_rows, group_chars):
    monkeypatch.setattr(module, "GROUP_CHARS", group_chars)
    docs, queries = made_up_texts()
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, rank int, item_id string")
    asked = spark.createDataFrame([(i, t, 2) for i, t in queries], "item_id string, text string, score int")
    got = search(df, asked, 15, block_rows)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_search(docs, queries, 15)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "a"), (2, "b c")], "item_id int, text string")
    assert search(docs.limit(0), asked).collect() == [] == search(docs, asked.limit(0)).collect()
    assert [r["item_id"] for r in search(docs.union(spark.createDataFrame([(2, "c")], docs.schema)), asked).collect()].count(2) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got, want = same_rows(documents_for_benchmark_items(spark, data_dir), data_dir, SEARCH_SQL)
    assert len(got) > 1000 and got == want
