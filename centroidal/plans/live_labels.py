"""Labelling points with the refined centres that were live when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.functions.vectors import nearest
from centroidal.operators.joins import join_small
from centroidal.operators.lloyd import refine_lists
from centroidal.operators.partitioning import spread
from centroidal.plans.snapshots import REFINED_K
from centroidal.session import scratch_dir
from centroidal.sources.points import typed_lines
from centroidal.sources.snapshot_log import parse_snapshot_lines
from centroidal.sources.tables import table

FEED = r"\.feed([0-9]+)"


def latest_before(rows: DataFrame, models: DataFrame, key: str, at: str, slot: str = "hour") -> DataFrame:
    """``rows`` with the ``entry_id`` of their key's latest model at or before ``at``; those without one go.

    ``models`` has the key, ``at`` and ``entry_id``; of equal times the larger id wins.  Time is cut into slots, so that
    a busy key is many groups, and each slot starts with the last model of the slots before it.
    """
    both = rows.withColumn("entry_id", F.lit(None).cast("bigint")).withColumn("is_row", F.lit(True)).unionByName(
        models.select(key, at, "entry_id").withColumn("is_row", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("slot", F.date_trunc(slot, at))
    before = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "slot").agg(F.max_by("entry_id", F.when(F.col("entry_id").isNotNull(), F.struct(
        at, "entry_id"))).alias("last")).select(key, "slot", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy(key, "slot").orderBy(at, "is_row", "entry_id")
    live = both.withColumn("entry_id", F.last("entry_id", ignorenulls=True).over(within)).where("is_row")
    return (live.join(carried, [key, "slot"]).withColumn("entry_id", F.coalesce("entry_id", "carried"))
            .where("entry_id is not null").drop("is_row", "slot", "carried"))


def label_lines(point_lines: DataFrame, log: DataFrame, k: int = REFINED_K) -> DataFrame:
    """Each valid line's nearest centre in its feed's latest refined snapshot at its arrival.

    Snapshots without a time or feed, or with fewer than ``k - 1`` centres, are passed over.  Only
    snapshots that some line uses are refined.  Parsed snapshots and lines are written under the checkpoint folder,
    so that each is parsed once.
    """
    spark, folder = point_lines.sparkSession, scratch_dir(point_lines.sparkSession, "live-labels")
    feed = F.regexp_extract("source", FEED, 1).try_cast("bigint")
    parse_snapshot_lines(log).select(feed.alias("feed_id"), F.col("ts").alias("arrived_at"), "entry_id", "centres").write.parquet(
        f"{folder}/models")
    typed_lines(point_lines).select("line_id", "feed_id", "arrived_at", "features").write.parquet(f"{folder}/points")
    models = spark.read.parquet(f"{folder}/models").dropna().where(F.size("centres") >= k - 1)
    points = spark.read.parquet(f"{folder}/points").dropna()
    live = latest_before(points, models, "feed_id", "arrived_at")
    used = models.join(live.select("entry_id").distinct(), "entry_id", "left_semi")
    refined = used.select("entry_id", refine_lists("centres", k).alias("refined")).select("entry_id", F.transform(
        "refined", lambda c, i: F.struct((i + 1).alias("centre_no"), c.alias("centre"))).alias("cs"))
    near = nearest("features", "cs", id_field="centre_no")
    return (join_small(live, refined, ["entry_id"], cache=True, nested_vector_columns=["cs"])
            .select("line_id", "feed_id", "entry_id", near.alias("near"))
            .select("line_id", "feed_id", "entry_id", F.col("near.id").cast("int").alias("centre_no"),
                    F.col("near.d2").alias("d2")))


def label_with_live_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point line under the refined centres that its feed had reported last."""
    return label_lines(table(spark, data_dir, "point_lines"), spread(table(spark, data_dir, "snapshot_log")))
