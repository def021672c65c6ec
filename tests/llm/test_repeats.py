"""Repeat removal against a plain search for every window."""

import hashlib
import random
import re

import pytest

from centroidal.llm import repeats


def plain_removal(rows, span=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - span + 1):
            first.setdefault(tuple(words[i][k:k + span]), i)
    out = {}
    for i, mine in words.items():
        gone = {k + j for k in range(len(mine) - span + 1) if first[tuple(mine[k:k + span])] < i for j in range(span)}
        out[i] = len(mine), len(gone), " ".join(w for k, w in enumerate(mine) if k not in gone)
    return out


def texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"v{i}" for i in range(30)] + ["É", "the", "The"]
    passages = [rng.choices(vocabulary, k=n) for n in (12, 13, 14, 20, 55, 200)]
    rows = [None, "", "a", "the " * 30, "the " * 50, " \n".join(passages[5])] + [" ".join(passages[5])] * 2
    for _ in range(50):
        words = rng.choices(vocabulary, k=rng.randrange(30))
        for _ in range(rng.randrange(4)):
            source = rng.choice(passages)
            words += source[rng.randrange(5):] + rng.choices(vocabulary, k=rng.randrange(9))
        rows.append(rng.choice([" ", "\n", "\t "]).join(words))
    rng.shuffle(rows)
    return [(3 * i, t) for i, t in enumerate(rows)]


def test_removal_equals_plain_search(spark, make_docs, tables):
    rows = texts(1)
    want = plain_removal(rows)
    got = {r.doc_id: r for r in repeats.documents_without_repeats(spark, tables(documents=make_docs(rows))).collect()}
    assert {i: (r.n_words, r.n_removed) for i, r in got.items()} == {i: w[:2] for i, w in want.items()}
    assert all(got[i].kept_sha256 == hashlib.sha256(w[2].encode()).hexdigest() for i, w in want.items())


@pytest.mark.parametrize("span", [3, 50])
def test_other_lengths(spark, make_docs, span):
    rows = texts(span)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(make_docs(rows), span).collect()}
    assert got == plain_removal(rows, span)


def test_rows_without_ids_and_repeated_rows(spark, make_docs):
    line = " ".join(map(str, range(20)))
    docs = make_docs([(None, line), (4, line), (4, line), (7, line + " x"), (8, None)])
    got = sorted((tuple(r)[:3] for r in repeats.remove_repeats(docs).collect()), key=str)
    assert got == [(4, 20, 0), (4, 20, 0), (7, 21, 20), (8, 0, 0), (None, 20, 0)]
    assert repeats.remove_repeats(docs.where("false")).collect() == []


def test_two_texts_under_one_id(spark, make_docs):
    line, other = " ".join(map(str, range(20))), " ".join(map(str, range(100, 130)))
    got = repeats.remove_repeats(make_docs([(1, line), (4, line), (4, other), (4, None), (6, other)])).collect()
    assert sorted(tuple(r)[:3] for r in got) == [(1, 20, 0), (4, 0, 0), (4, 20, 20), (4, 30, 0), (6, 30, 30)]
