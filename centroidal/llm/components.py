"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` ``(a, b)``.

    The component is its smallest node.  Every round links each node's larger
    neighbours, then its smaller ones, to the smallest of them, which shortens
    long chains geometrically; it ends when no edge changes.  Each round's
    edges are written to the shared checkpoint folder, so a lost executor
    costs one round at most, and nothing but a count reaches the driver.
    An empty edge list gives an empty table.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def fingerprint(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "0")
    before, seen, step = None, fingerprint(now), 0
    while seen != before:
        step += 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, f"{step}-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        now = stored(small, f"{step}-small")
        before, seen = seen, fingerprint(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
