"""Benchmark passages in training documents, found by winnowing.

Both sides keep the smallest k-gram hash of every window of consecutive
k-grams, so any shared span of ``span`` words shares a kept k-gram.  Equal
k-grams are joined and the match is extended word by word to both sides.
Items shorter than ``span`` words must occur whole; documents look them up at
their own length.  A bitmap of fixed size, built from the benchmark's hashes, drops most
document k-grams before the join without losing any that could match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.words import NOT_ALPHANUMERIC, WordBatch, batches, local_minima
from centroidal.operators.partitioning import spread
from centroidal.session import scratch_dir
from centroidal.sources.tables import table

SPAN = 13
GRAM = 5
BITMAP_BITS = 1 << 22
BITMAP_BLOCK = 1 << 15
GRAMS = "array<struct<hash bigint, size int, pos bigint, before array<bigint>, after array<bigint>>>"


def _grams(batch: WordBatch, at: np.ndarray, hashes: np.ndarray, size: int, context: int) -> list[list[dict]]:
    """The k-grams at word positions ``at`` with the word hashes around them, by text."""
    out: list[list[dict]] = [[] for _ in range(len(batch.first) - 1)]
    signed = batch.hashes.view(np.int64)
    for p in at.tolist():
        text = int(batch.text_of[p])
        low, high = int(batch.first[text]), int(batch.first[text + 1])
        out[text].append({
            "hash": int(hashes.view(np.int64)[p]), "size": size, "pos": p - low,
            "before": signed[max(low, p - context):p][::-1].tolist(),
            "after": signed[p + size:min(high, p + size + context)].tolist()})
    return out


def benchmark_grams(benchmark: DataFrame, span: int, gram: int) -> DataFrame:
    """``(item_id, hash, size, pos, before, after)``: what documents are compared with."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in batches(texts):
                batch = WordBatch(texts[part], NOT_ALPHANUMERIC, True)
                counts = np.diff(batch.first)
                hashes, _ = batch.windows(gram)
                long_item = (counts >= span)[batch.text_of]
                found = _grams(batch, np.flatnonzero(local_minima(hashes, span - gram + 1) & long_item),
                               hashes, gram, span - gram)
                for size in np.unique(counts[(counts > 0) & (counts < span)]).tolist():
                    whole = batch.first[:-1][counts == size]
                    for a, b in zip(found, _grams(batch, whole, batch.windows(size)[0], -size, 0), strict=True):
                        a += b
                yield pd.DataFrame({"item_id": frame["item_id"][part], "grams": found})

    rows = benchmark.select(F.col("item_id").cast("string"), "text").mapInPandas(run, f"item_id string, grams {GRAMS}")
    return rows.select("item_id", F.inline("grams"))


def hash_bitmap(grams: DataFrame) -> np.ndarray:
    """One bit for each hash slot in use: a few blocks of 4 KB, whatever the benchmark's size."""
    slot = F.col("hash").bitwiseAND(F.lit(BITMAP_BITS - 1))
    blocks = grams.groupBy(F.floor(slot / BITMAP_BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(slot % BITMAP_BLOCK).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_BITS // BITMAP_BLOCK, BITMAP_BLOCK), bool)
    for row in blocks:
        bitmap[row["block"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return np.packbits(bitmap.ravel())


def document_grams(docs: DataFrame, packed: np.ndarray, short: list[int], span: int, gram: int) -> DataFrame:
    """``(doc_id, n_words, grams)``: each document's kept k-grams that the bitmap lets through."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.unpackbits(packed).astype(bool)
        for frame in frames:
            texts = frame["text"].tolist()
            for part in batches(texts):
                batch = WordBatch(texts[part], NOT_ALPHANUMERIC, True)
                hashes, _ = batch.windows(gram)
                slots = lambda h: used[(h & np.uint64(BITMAP_BITS - 1)).astype(np.int64)]
                found = _grams(batch, np.flatnonzero(local_minima(hashes, span - gram + 1) & slots(hashes)),
                               hashes, gram, span - gram)
                for size in short:
                    h, whole = batch.windows(size)
                    for a, b in zip(found, _grams(batch, np.flatnonzero(whole & slots(h)), h, -size, 0), strict=True):
                        a += b
                yield pd.DataFrame({"doc_id": frame["doc_id"][part], "n_words": np.diff(batch.first), "grams": found})

    # As strings, ids next to nulls stay whole numbers in pandas.
    return spread(docs.select(F.col("doc_id").cast("string"), "text")).mapInPandas(
        run, f"doc_id string, n_words bigint, grams {GRAMS}").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def _agree(a: str, b: str) -> F.Column:
    """How many words two contexts share before they first differ."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of ``span`` consecutive
    words of an item, or of a whole shorter item; ``items`` lists those items as sorted
    strings.  Null and empty texts have no words and hit nothing, on either side; an item with a
    null item_id counts as hit words but is not listed.  Repeated rows each get a result.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "decontamination")
    benchmark_grams(benchmark, span, gram).write.parquet(f"{folder}/benchmark")
    known = spark.read.parquet(f"{folder}/benchmark")
    short = [-r["size"] for r in known.where("size < 0").select("size").distinct().collect()]  # below span
    document_grams(docs, hash_bitmap(known), short, span, gram).withColumn(
        "row_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    mine = rows.where(F.size("grams") > 0).select("row_id", F.inline("grams"))
    theirs = known.select("hash", "size", "item_id", F.col("before").alias("item_before"),
                          F.col("after").alias("item_after"))
    left, right = _agree("before", "item_before"), _agree("after", "item_after")
    matches = mine.join(theirs, ["hash", "size"]).select(
        "row_id", "item_id", (F.col("pos") - left).alias("low"),
        (F.col("pos") + F.abs("size") + right).alias("high"), "size").where(
        (F.col("size") < 0) | (F.col("high") - F.col("low") >= span))
    start = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("reach"))
    covered = F.aggregate(F.array_sort(F.collect_set(F.struct("low", "high"))), start, lambda s, r: F.struct(
        (s["hit"] + F.greatest(F.lit(0), r["high"] - F.greatest(r["low"], s["reach"]))).alias("hit"),
        F.greatest(s["reach"], r["high"]).alias("reach")))["hit"]
    hits = matches.groupBy("row_id").agg(covered.alias("n_hit"),
                                         F.array_sort(F.collect_set("item_id")).alias("items"))
    return rows.drop("grams").join(hits, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> F.Column:
    """A twentieth of the words or more lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
