"""Nearest centres in models too large to compare every point with every centre.

The first centres of a model, about the square root of their number, serve as pivots.  Every centre joins the group of its
nearest pivot, and a group's radius is the distance of its farthest member.  A point is compared with the pivots first.  By the
triangle inequality, a group whose pivot is farther away than its radius plus the distance of the nearest pivot cannot
hold the nearest centre.  The point meets only the other groups, in an equi-join on the group.

The result is exact.  How many groups are left out depends on the data: many where centres lie in
clusters, few where all distances are alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.functions.vectors import distance, nearest
from centroidal.operators.joins import join_small
from centroidal.session import scratch_dir

BLOCK_CENTRES = 1000
#: Room for rounding in sums of distances, as a share of them.
ROUNDING = 1e-9


@dataclass
class CentreIndex:
    """``pivots``: one row with the array ``pivots``.  ``blocks``: ``group_id`` and up to a block's number of centres, ``cs``."""

    pivots: DataFrame
    blocks: DataFrame


def index_centres(centres: DataFrame, block_centres: int = BLOCK_CENTRES) -> CentreIndex:
    """Index ``centre_id, opened_seq, centre`` rows, whose ids count from 1 in the order in which they opened."""
    spark = centres.sparkSession
    folder = scratch_dir(spark, "centre-index")
    centres.select("centre_id", "opened_seq", "centre").write.parquet(f"{folder}/centres")
    centres = spark.read.parquet(f"{folder}/centres")
    last = centres.agg(F.max("centre_id")).first()[0] or 0
    pivots = centres.where(F.col("centre_id") <= math.isqrt(last) + 1)
    row = pivots.agg(F.array_sort(F.collect_list(F.struct("centre_id", "centre"))).alias("ps"))
    (join_small(centres, row, [], nested_vector_columns=["ps"])
     .withColumn("pivot", nearest("centre", "ps"))
     .select("centre_id", "opened_seq", "centre", F.col("pivot.id").alias("group_id"), F.col("pivot.d2").alias("d2"))
     .write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    radii = members.groupBy(F.col("group_id").alias("centre_id")).agg(F.sqrt(F.max("d2")).alias("radius"))
    place = F.row_number().over(Window.partitionBy("group_id").orderBy("centre_id")) - 1
    return CentreIndex(
        pivots.join(radii, "centre_id", "left").agg(F.collect_list(
            F.struct("centre_id", "opened_seq", "centre", "radius")).alias("pivots")),
        members.withColumn("block", F.floor(place / block_centres)).groupBy("group_id", "block").agg(
            F.collect_list(F.struct("centre_id", "opened_seq", "centre")).alias("cs")).drop("block"))


def with_groups(points: DataFrame, index: CentreIndex, seq: str = "seq") -> DataFrame:
    """``points`` with ``group_ids``, the groups that can hold the nearest centre open at ``seq``."""
    def can_hold(p):
        gap = F.nanvl(p["d"] - p["radius"], F.lit(0.0))
        return p["radius"].isNotNull() & (gap <= F.col("closest") + ROUNDING * (p["d"] + p["radius"]))

    open_pivots = F.filter("pivots", lambda p: p["opened_seq"] <= F.col(seq))
    return (join_small(points, index.pivots, [], cache=True, nested_vector_columns=["pivots"])
            .withColumn("reach", F.transform(open_pivots, lambda p: F.struct(
                p["centre_id"].alias("id"), p["radius"].alias("radius"), distance(p["centre"], "features").alias("d"))))
            .withColumn("closest", F.array_min(F.transform("reach", lambda p: p["d"])))
            .withColumn("group_ids", F.transform(F.filter("reach", can_hold), lambda p: p["id"]))
            .drop("pivots", "reach", "closest"))


def nearest_open_centre(points: DataFrame, index: CentreIndex, seq: str = "seq") -> DataFrame:
    """One row per ``seq`` with ``centre_id`` and ``d2`` of the nearest centre opened at or before it.

    ``points`` has a unique ``seq`` and ``features``.  Of equally near centres the lowest id wins; a point before the
    first centre gets nulls.
    """
    near = nearest("features", "cs", keep=lambda c: c["opened_seq"] <= F.col(seq))
    met = with_groups(points.select(seq, "features"), index, seq).select(
        seq, "features", F.explode_outer("group_ids").alias("group_id"))
    return (join_small(met, index.blocks, ["group_id"], "left", cache=True, nested_vector_columns=["cs"])
            .select(seq, near.alias("nn")).groupBy(seq).agg(F.min("nn").alias("nn"))
            .select(seq, F.col("nn.id").alias("centre_id"), F.col("nn.d2").alias("d2")))
