"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``radius`` bits are found by meeting in the middle: every
fingerprint emits all variants within half the radius, and two fingerprints
within the radius share a variant.  A variant is met by no more fingerprints
than its own ball holds, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.components import connected_components
from centroidal.operators.partitioning import spread
from centroidal.session import scratch_dir
from centroidal.sources.tables import table

BITS = 64
SEED = 42


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Only A-Z are lower-cased; words are runs of anything but ASCII white space.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                          for i in range(count)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` of every row's whole text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fp": [
                text_fingerprint(t, shingle) for t in frame["text"]]})

    # As strings, ids next to nulls stay whole numbers in pandas.
    return spread(docs.select(F.col("doc_id").cast("string"), "text")).mapInPandas(
        run, "doc_id string, fp bigint").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def flips(bits: int) -> list[int]:
    """Signed masks that flip at most ``bits`` of the 64."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Verified links ``(a, b)`` that join all fingerprints within ``radius`` bits.

    Within a variant each fingerprint is linked to the smallest one; for an
    even radius those all lie within the radius of each other.  For an odd one the
    variants reach half a bit further, so every fingerprint of the (bounded) group
    is compared with every other.
    """
    masks = F.array(*[F.lit(m).cast("bigint") for m in flips((radius + 1) // 2)])
    variants = distinct.select("fp", F.explode(masks).alias("mask")).select(
        F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), "fp")
    if radius % 2:
        other = variants.withColumnRenamed("fp", "a")
        pairs = variants.withColumnRenamed("fp", "b").join(other, "variant").where("b < a")
    else:
        first = F.min("fp").over(Window.partitionBy("variant"))
        pairs = variants.select(F.col("fp").alias("a"), first.alias("b")).where("b < a")
    return pairs.select("a", "b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest doc_id reachable over links.  Null and empty
    texts share the fingerprint 0 and link like any other.  A row with a null
    doc_id stays, links too, but never names a component unless it has no
    other member (then null).  Repeated rows each get a result.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    nodes = connected_components(linked_fingerprints(distinct.select("fp"), radius))
    grouped = distinct.join(nodes.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "doc_id", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped.join(smallest, "component").select("fp", "component_id").write.parquet(f"{folder}/components")
    return marked.join(spark.read.parquet(f"{folder}/components"), "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group (3 words, 2 bits)."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
