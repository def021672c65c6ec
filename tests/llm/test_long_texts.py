"""Texts of a megabyte without the usual gaps and words, through every operator that matches patterns in texts."""

import time

import pytest

from centroidal.llm import decontamination, fingerprints, language, licences, pseudonyms, resampling, search, simhash, toxicity

# Made-up texts, one for each way in which patterns are known to recurse or to search twice.
LONG = {"one character": "a" * 1_000_000, "spaces": " " * 1_000_000, "domains": "a@b" + ".c" * 500_000, "dots": "." * 1_000_000,
        "digits": "1" * 1_000_000, "at signs": "a@" * 500_000}


@pytest.fixture(scope="module")
def long_docs(spark):
    rows = [(i, text, "en") for i, text in enumerate(LONG.values())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(len(rows)).cache()


@pytest.mark.parametrize("name, run", [
    ("pseudonyms", lambda d: pseudonyms.pseudonymise(d, "k")),
    ("licences", lambda d: licences.licence_places(d)[0]),
    ("fingerprints", fingerprints.edited_fingerprints),
    ("overlap", lambda d: decontamination.benchmark_overlap(
        d, d.selectExpr("doc_id as item_id", "'the words of an item number ' || doc_id as text"))),
    ("simhash", simhash.near_duplicates),
    ("resampling", lambda d: resampling.resample(d, d)),
    ("search", lambda d: search.search(d, d.withColumnRenamed("doc_id", "item_id"))),
    ("toxicity", lambda d: toxicity.ToxicityModel(frozenset(["idiot"]), frozenset(), None, None).features(d)),
    ("language", lambda d: language.predict_languages(d, language.learn_languages(d))),
])
def test_ends_soon(long_docs, name, run):
    start = time.monotonic()
    run(long_docs).write.format("noop").mode("overwrite").save()
    assert time.monotonic() - start < 60


def test_few_labels(spark):
    docs = spark.createDataFrame([(i, f"you idiot {i}" if i % 2 else f"fine words {i}") for i in range(4)], "doc_id bigint, text string")
    for n in (1, 2, 3, 4):
        labels = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id bigint, toxic int")
        scored = toxicity.learn_toxicity(docs, labels).score(docs).collect()
        assert len(scored) == 4 and all(0 <= r["score"] <= 1 for r in scored)
