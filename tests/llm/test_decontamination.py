"""Benchmark overlap against a plain search for every window in every text."""

import hashlib
import random
import re

from centroidal.llm import decontamination


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_overlap(text, items):
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(mine), len(hit), sorted(found)


def test_overlap_equals_plain_search(spark, make_docs, tables):
    rng = random.Random(5)
    vocabulary = [f"v{i}" for i in range(40)] + ["é", "Ä9", "to"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 2, 4, 5, 12, 13, 14, 30, 60]))) for i in range(30)]
    items += [(100, items[8][1]), (101, None), (102, "?!"), (103, "the the the the the the the the the the the the the")]
    rows = [(0, None), (1, ""), (2, "the " * 40), (3, "... --"), (4, items[3][1])]
    for i in range(5, 60):
        parts = [text(rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            source = rng.choice(items)[1] or ""
            cut = source.split()[rng.randrange(3):]
            parts += [", ".join(cut).upper() if rng.random() < .3 else " ".join(cut), text(rng.randrange(20))]
        rows.append((i, "\n".join(parts)))
    folder = tables(documents=make_docs(rows), benchmark=spark.createDataFrame(items, "item_id bigint, text string"))
    got = {r.doc_id: r for r in decontamination.contaminated_documents(spark, folder).collect()}
    for i, text_ in rows:
        n, hit, found = plain_overlap(text_, items)
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found)), i
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_empty_tables_and_null_ids(spark, make_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    docs = make_docs([(None, "a b c"), (1, "a b c"), (1, "a b c")])
    assert {(r.n_hit, len(r["items"])) for r in decontamination.benchmark_overlap(docs, none).collect()} == {(0, 0)}
    nameless = spark.createDataFrame([(None, "a b"), (None, None)], "item_id string, text string")
    assert [(r.n_hit, r["items"]) for r in decontamination.benchmark_overlap(docs, nameless).collect()] == [(2, [])] * 3
    assert decontamination.benchmark_overlap(docs.where("false"), nameless).collect() == []
