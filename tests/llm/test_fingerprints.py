"""Fingerprints against exact edited texts and exact generalised Jaccard similarity."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from centroidal.llm import fingerprints


def edited(text, following):
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_edited_texts_and_order(spark, make_docs, tables, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", 7)
    rng = random.Random(4)
    rows = [(i * i, " ".join(rng.choices("aé b\n c dd 𝄞x".split(" "), k=rng.randrange(40)))) for i in range(50)]
    rows[3], rows[20], rows[49] = (9, None), (400, "xyz"), (49 * 49, "the last one has words")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, tables(documents=make_docs(rows))).collect()}
    assert len(got) == 50
    for (i, text), (j, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited(text, following).encode()).hexdigest(), i
        same = sum(got[i].fingerprint[k:k + 8] == got[j].fingerprint[k:k + 8] for k in range(0, 8 * fingerprints.SAMPLES, 8)) / fingerprints.SAMPLES
        assert got[i].near_next == same


def test_likeness_estimates_weighted_similarity(spark):
    rng = random.Random(8)
    a = Counter(rng.choices([f"w{i}" for i in range(50)], k=400))
    b = Counter({w: max(0, n + rng.randrange(-6, 7)) for w, n in a.items()}) + Counter({"new": 30})
    words = [(0, w, a[w], b[w]) for w in set(a) | set(b)]
    frame = spark.createDataFrame(words, "g int, w string, mine long, edits long").withColumn("h", F.xxhash64("w"))
    got = fingerprints.sampled(frame, ["g"], ["mine", "edits"], 2000).select(fingerprints.likeness("mine", "edits")).first()[0]
    want = sum((a & b).values()) / sum((a | b).values())
    assert abs(got - want) < 0.04


def test_error_of_a_fingerprint_of_the_usual_size(spark):
    # Pairs of 20 and 20 words that share 13 or 14, so about one half of all.
    words = [(g, f"{g} {w}", int(w < 20), int(w >= 20 - 13 - g % 2)) for g in range(400) for w in range(40 - 13 - g % 2)]
    frame = spark.createDataFrame(words, "g int, w string, mine long, edits long").withColumn("h", F.xxhash64("w"))
    got = fingerprints.sampled(frame, ["g"], ["mine", "edits"], fingerprints.SAMPLES).select(
        "g", fingerprints.likeness("mine", "edits").alias("near")).collect()
    error = sum((r.near - (13 + r.g % 2) / (27 - r.g % 2)) ** 2 for r in got) / len(got)
    assert len(got) == 400 and error ** 0.5 < 0.1


def test_equal_null_and_repeated_rows(spark, make_docs):
    docs = make_docs([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None), (None, None)])
    got = fingerprints.edited_fingerprints(docs).collect()
    assert len(got) == 5 and len({str(r.samples) for r in got if r.n_chars}) == 1
    assert [r.near_next for r in got if r.doc_id == 2] == [0.0]
    assert fingerprints.edited_fingerprints(docs.where("false")).collect() == []
    assert fingerprints.edited_fingerprints(docs.where("doc_id = 2")).first().near_next == 1.0
