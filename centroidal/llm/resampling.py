"""Drawing the documents that look most like a target text collection.

Every run of words is hashed into one of a fixed number of buckets.  A bucket's gain is the log ratio of
its share in the target and in the documents, a document weighs the sum of its features' gains, and
Gumbel noise turns the highest scores into a weighted draw without replacement.

Checksums are computed for whole groups of features at once: features of equal length form a matrix of
bytes, and each column updates the checksums of all its rows.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.words import batches, plain_words
from centroidal.operators.partitioning import spread
from centroidal.session import scratch_dir
from centroidal.sources.tables import table

BUCKETS = 10_000
SHORTEST, LONGEST = 1, 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Longer features are summed one by one: a matrix of few rows and many columns saves nothing.
MOST_COLUMNS = 256


def _crc_table() -> np.ndarray:
    """The checksum of every single byte, by the reflected polynomial of CRC-32."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1).astype(np.uint32)
    return crc


CRC_TABLE = _crc_table()


def checksums(features: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of every feature."""
    out = np.zeros(len(features), np.uint32)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        length, same = int(lengths[rows[0]]), [features[i] for i in rows.tolist()]
        if length > MOST_COLUMNS:
            out[rows] = [zlib.crc32(feature) for feature in same]
            continue
        columns = np.frombuffer(b"".join(same), np.uint8).reshape(len(rows), length).T.copy()
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def text_features(text: str | None, shortest: int, longest: int) -> list[bytes]:
    """All runs of ``shortest`` to ``longest`` consecutive words, joined by one space, repeats included."""
    words = plain_words(text)
    found = words[:] if shortest == 1 else []
    for size in range(max(2, shortest), longest + 1):
        found += [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    return found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, shortest: int = SHORTEST, longest: int = LONGEST) -> list[int]:
    """How many features of all ``texts`` fall into each bucket.

    A task sends one row for each bucket that it used, so the driver gets ``buckets`` rows at most.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            column = frame["text"].tolist()
            for part in batches(column):
                counts: Counter[bytes] = Counter()
                for text in column[part]:
                    counts.update(text_features(text, shortest, longest))
                np.add.at(total, checksums(list(counts)) % buckets, np.fromiter(counts.values(), np.int64, len(counts)))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = [0] * buckets
    for row in spread(texts.select("text")).mapInPandas(run, "bucket int, n bigint").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the documents."""
    size = len(documents)
    wide, narrow = float(sum(documents) + size), float(sum(target) + size)
    return np.array([math.floor(1000 * math.log((t + 1) * wide / ((s + 1) * narrow)))
                     for s, t in zip(documents, target, strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every row; a text without features weighs 0."""
    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in parts:
            column, rows = series.tolist(), []
            for part in batches(column):
                features = [text_features(text, shortest, longest) for text in column[part]]
                distinct = list(set().union(*features))
                gain = dict(zip(distinct, gains[checksums(distinct) % len(gains)].tolist(), strict=True))
                rows += [(len(plain_words(text)) if longest > 1 or shortest > 1 else len(found), len(found),
                          sum(map(gain.__getitem__, found))) for text, found in zip(column[part], features, strict=True)]
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return spread(docs.select("doc_id", "text")).select("doc_id", run.asNondeterministic()("text").alias("_w")).select(
        "doc_id", "_w.*")


def draw(weighted: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weighted`` with ``score`` and, for the drawn documents, ``rank`` from 1.

    Drawn are ``percent`` hundredths, rounded down, of the documents with at least ``least_words`` words: those
    with the highest scores, ties to the smaller doc_id.  The rows are dealt into ordered ranges and numbered
    there, so that no task sees more than its range.
    """
    spark, folder = weighted.sparkSession, scratch_dir(weighted.sparkSession, "resampling")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    weighted.withColumn("score", F.col("weight") + noise).withColumn(
        "_eligible", F.col("n_words") >= least_words).write.parquet(f"{folder}/scores")
    order = [F.desc("_eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    spark.read.parquet(f"{folder}/scores").repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    rows = spark.read.parquet(f"{folder}/ordered").withColumn("_range", F.shiftright("_at", 33))
    ranges = rows.groupBy("_range").agg(F.count("*").alias("rows"), F.count_if("_eligible").alias("eligible")).orderBy(
        "_range").collect()  # one row for each partition
    before, starts = 0, []
    for r in ranges:
        starts.append((r["_range"], before))
        before += r["rows"]
    drawn = percent * sum(r["eligible"] for r in ranges) // 100
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(spark.createDataFrame(starts, "_range bigint, _before bigint")), "_range").withColumn(
        "rank", F.when(place <= drawn, place)).drop("_range", "_before", "_at", "_eligible")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, buckets: int = BUCKETS,
             shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every row of ``docs``, drawn towards ``target``.

    Both tables need a column ``text``; other columns, clashing names included, are left aside.  Null and empty
    texts have no features, weigh 0 and are too short to be drawn.  Repeated rows count and are ranked each;
    documents without a doc_id share one draw and lose ties.  Texts of any length are read whole.  An empty target or
    an empty table of documents is allowed.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, shortest, longest), bucket_counts(target, buckets, shortest, longest))
    return draw(weigh(docs, gains, shortest, longest), percent)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn towards the benchmark's words, and every document's score."""
    found = resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
