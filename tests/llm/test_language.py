import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from centroidal.llm import byte_network, language
from centroidal.llm.byte_network import WINDOW, ByteNetwork, cut, train


def test_windows_hold_every_byte():
    texts = [b"", b"a" * WINDOW, b"b" * (2 * WINDOW + 3), b"c"]
    windows, first = cut(texts)
    assert first.tolist() == [0, 0, 1, 4, 5]
    for i, text in enumerate(texts):
        assert windows[first[i]:first[i + 1]].tobytes().rstrip(b"\0") == text


def test_slopes_equal_differences():
    """Moving a weight a little changes the loss as its slope says."""
    rng = np.random.default_rng(3)
    windows, labels = rng.integers(1, 9, (6, WINDOW)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])
    small = train(windows, labels, ["a", "b", "c"], 1, 5)
    net = ByteNetwork(small.classes, *(w.astype(np.float64) for w in (
        small.vectors, small.filters, small.offsets, small.dense, small.bias)))

    def loss():
        part = net._columns(windows)
        held = np.maximum((part @ net.filters).max(axis=1) + net.offsets, 0)
        return -np.log(byte_network._softmax(held @ net.dense + net.bias)[np.arange(6), labels]).mean()

    slopes = byte_network._slopes(net, windows, labels)
    for weights, slope in zip((net.vectors, net.filters, net.offsets, net.dense, net.bias), slopes, strict=True):
        reached = np.where(weights == 0, 0, slope) if weights is net.filters else slope  # narrow filters end early
        for at in np.argsort(-np.abs(reached).ravel())[:4]:
            kept, change = weights.flat[at], 1e-6
            weights.flat[at] = kept + change
            above = loss()
            weights.flat[at] = kept - change
            below = loss()
            weights.flat[at] = kept
            assert abs((above - below) / (2 * change) - slope.flat[at]) < 1e-4


def made_up_labels():
    """Made-up texts of two invented languages."""
    rows = [(i, ("kata tiki kuta " if i % 2 else "srendl mropf grelt ") * (3 + i % 40), "k" if i % 2 else "s") for i in range(80)]
    return [*rows, (3, rows[3][1], "k"), (None, "kiku taka", None), (900, None, "k"), (901, "12 34", "s"), (902, "", None),
            (903, "TIKI! " * 60_000, None), (904, "grelt srendl", None), (905, "é", None)]


def test_odd_rows(spark):
    docs = spark.createDataFrame(made_up_labels(), "doc_id bigint, text string, lang string").withColumn("lang_pred", F.lit(1))
    network = language.learn_languages(docs)
    assert network.classes == ["k", "s"]
    rows = language.predict_languages(docs, network).collect()
    assert len(rows) == docs.count()
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in rows}
    assert got[900] == got[901] == got[902] == ("und", 0.0)
    assert got[903][0] == got[None][0] == "k" and got[904][0] == "s" and got[905][0] in ("k", "s")
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert all(got[i][0] == ("k" if i % 2 else "s") for i in range(80))


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id bigint, text string, lang string")
    assert language.learn_languages(docs) is None and language.learn_languages(docs.limit(0)) is None
    assert [r["lang_pred"] for r in language.predict_languages(docs, None).collect()] == ["und"]


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = language.document_languages(spark, data_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held = found.where("held_out").join(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.98


def test_learned_and_held_out_rows_by_checksum(spark, data_root):
    found = language.document_languages(spark, os.path.join(data_root, "odd"))
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    assert found.count() == docs.count()
    for r in found.limit(200).collect():
        assert r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
