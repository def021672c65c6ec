import hashlib
import math
import re
import zlib

import pytest

from centroidal.llm.resampling import bucket_gains, checksums, resample, text_features

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _features(text, shortest, longest):
    words = WORD.findall(_lower(text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, buckets, shortest=1, longest=1):
    """The rule written out, one document after the other."""
    def counts(texts):
        out = [0] * buckets
        for text in texts:
            for f in _features(text, shortest, longest)[1]:
                out[zlib.crc32(f.encode()) % buckets] += 1
        return out
    s, t = counts([text for _, text in docs]), counts(target)
    rows = []
    for doc_id, text in docs:
        words, features = _features(text, shortest, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets))))
                     for b in (zlib.crc32(f.encode()) % buckets for f in features))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(words), len(features), weight, score])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for place, row in enumerate(able[:percent * len(able) // 100], 1):
        row.append(place)
    return sorted((tuple(r if len(r) == 6 else [*r, None]) for r in rows), key=repr)


def test_checksums_equal_zlib():
    words = [b"", b"a", b"ab", b"a", "é€".encode(), b"x" * 255, b"x" * 256, b"y" * 257, bytes(range(256))]
    assert checksums(words).tolist() == [zlib.crc32(w) for w in words]
    assert checksums([]).tolist() == []


def test_features_keep_repeats_and_order_of_words():
    assert text_features("A-b b", 1, 2) == [b"a", b"b", b"b", b"a b", b"b b"]
    assert text_features("a b", 3, 3) == [] == text_features(None, 1, 1)


def made_up_documents():
    """Made-up texts: topics, repeats, odd characters, nulls, one very long word and one long text."""
    docs = [(i, " ".join(f"w{(i * j) % (7 + i % 5)}" for j in range(15 + i % 12))) for i in range(120)]
    return docs + [(500, None), (501, ""), (502, "Ünï-CODE KK " * 15), (3, docs[3][1]), (None, docs[4][1]),
                   (503, "z" * 300_000), (504, "w1 w2 " * 50_000), (505, "\x00\x7f ,.;")]


@pytest.mark.parametrize(("shortest", "longest"), [(1, 1), (1, 3), (2, 2)])
def test_equals_the_plain_rule(spark, shortest, longest):
    docs, target = made_up_documents(), ["w1 w2 w3 W3", None, "w5 other words"]
    df = spark.createDataFrame([(i, t, 9, "x") for i, t in docs], "doc_id bigint, text string, score int, rank string")
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), 25, 50, shortest, longest)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_resample(docs, target, 25, 50, shortest, longest)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id bigint, text string")
    assert resample(none, one).collect() == []
    assert [(r["n_features"], r["rank"]) for r in resample(one, none, percent=100).collect()] == [(30, 1)]


def test_gains_round_down():
    assert bucket_gains([3, 0], [0, 3]).tolist() == [math.floor(1000 * math.log(1 / 4)), math.floor(1000 * math.log(4))]
