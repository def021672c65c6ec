"""Toxicity scores: accuracy on held-out documents of a made-up language."""

import random

from centroidal.llm import toxicity


def corpus(spark, n=1200):
    rng = random.Random(11)
    plain = [f"{a}{b}" for a in ("ba", "to", "mi", "re", "su") for b in ("lon", "kir", "tes", "vam", "dup", "na")]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.randrange(20, 200)), rng.random() < .2
        for _ in range(rng.randrange(1, 8) if toxic else 0):
            words[rng.randrange(len(words))] = "grobu" + rng.choice(["k", "la", "sti", ""])  # the made-up abuse
        rows.append((i, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, score string")


def test_held_out_documents_are_told_apart(spark, tables):
    docs = corpus(spark)
    folder = tables(documents=docs.drop("toxic"), labels=docs.select("doc_id", "toxic"))
    got = toxicity.document_toxicity(spark, folder).join(docs.select("doc_id", "toxic"), "doc_id").toPandas()
    held = got[got["held_out"]]
    assert len(got) == 1200 and 150 < len(held) < 330
    assert (held["predicted"] == held["toxic"]).mean() > 0.97
    assert got["score"].between(0, 1).all() and ((got["score"] >= .5) == (got["predicted"] == 1)).all()


def test_without_labels_of_both_kinds(spark, make_docs):
    docs = make_docs([(None, None), (1, ""), (1, "a b")])
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "doc_id bigint, toxic int")
    for known in (labels, labels.where("false")):
        assert [r.score for r in toxicity.learn_toxicity(docs, known).score(docs).collect()] == [0.0] * 3


def test_features_of_odd_texts():
    for text in (None, "", "\ud800", "!" * 10_000, "grobuk du"):
        assert len(toxicity.text_features(text, frozenset({"grob"}), frozenset())) == 8
