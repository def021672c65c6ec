"""Raked margins against their targets, and the sample against its probabilities."""

import random

from pyspark.sql import functions as F

from centroidal.llm import mixture


def corpus(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["word"] * rng.randrange(1, 20) + rng.choice([[], [], ["licence"], ["1234"]])),
             rng.choice(["en", "en", "de", None]), rng.choice(["big"] * 8 + ["a", "b", None]), None, "old") for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars long, topic string")


def test_margins_reach_their_targets(spark):
    cells = corpus(spark).select(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                                 mixture.topic().alias("topic"), mixture.n_tokens().alias("tokens")).groupBy(
        "source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    want = {("source", "big"): .4, ("source", "a"): .3, ("source", "b"): .2, ("source", ""): .1, ("lang", "en"): .5,
            ("lang", "de"): .5, ("topic", "prose"): .8, ("topic", "records"): .1, ("topic", "licensing"): .1, ("topic", "none"): 5.0}
    targets = spark.createDataFrame([(*k, v) for k, v in want.items()], "dimension string, value string, share double")
    fitted = mixture.rake(cells, targets).toPandas()
    for (dimension, value), share in want.items():
        got = fitted.loc[fitted[dimension] == value, "weight"].sum()
        assert abs(got - (0 if value == "none" else share)) < 1e-3, value
    assert fitted.loc[fitted["lang"] == "", "weight"].sum() == 0


def test_sample_follows_the_probabilities(spark):
    docs = corpus(spark)
    got = mixture.mix(docs).toPandas()
    assert got["doc_id"].is_unique and got["probability"].max() == 1 and 0 < got["probability"].min()
    tokens = got.groupby(got["source"].fillna(""))["n_tokens"].sum() / got["n_tokens"].sum()
    before = docs.withColumn("n", mixture.n_tokens()).toPandas()
    share = (before.groupby(before["source"].fillna(""))["n"].sum() / before["n"].sum()) ** mixture.TEMPERATURE
    assert ((tokens - share / share.sum()).abs() < 0.04).all()
    assert set(got["topic"]) <= {"prose", "records", "licensing"}


def test_a_tiny_source_does_not_thin_the_others(spark):
    rows = [(i, "word " * 50, "en", "big") for i in range(2000)] + [(-1, "word", "en", "tiny")]
    got = mixture.mix(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).toPandas()
    assert (got["source"] == "tiny").sum() == 1 and abs((got["source"] == "big").mean() * len(got) / 2000 - mixture.LEAST_KEPT) < 0.05


def test_probabilities_keep_the_wanted_share(spark):
    cells = [("a", "", "", 1000, .4), ("b", "", "", 500, .3), ("c", "", "", 10, .2), ("d", "", "", 1, .1), ("e", "", "", 70, .0)]
    fitted = spark.createDataFrame(cells, "source string, lang string, topic string, tokens bigint, weight double")
    for least in (0.001, 0.3, 0.6, 0.95, 1.0):
        got = {r.source: r for r in mixture.keep_probabilities(fitted, least).collect()}
        kept = sum(r.probability * r.tokens for r in got.values()) / 1511
        assert set(got) == set("abcd") and got["d"].probability == 1 and abs(kept - max(least, 10 / 1511)) < 1e-9
        free = [r.probability * r.tokens / r.weight for r in got.values() if r.probability < 1]
        assert not free or max(free) - min(free) < 1e-6


def test_null_texts_repeated_rows_and_no_rows(spark, make_docs):
    docs = make_docs([(None, None), (1, "a"), (1, "a"), (2, "")])
    assert {r.doc_id for r in mixture.mix(docs).collect()} <= {None, 1, 2}
    assert mixture.mix(docs.where("false")).collect() == []
