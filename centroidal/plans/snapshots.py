"""Jobs over the clustering reporter's log: snapshots and their refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators import neighbours
from centroidal.operators.partitioning import spread
from centroidal.operators.lloyd import DEFAULT_ROUNDS, prefix_positions, refine_lists
from centroidal.session import scratch_dir
from centroidal.sources import snapshot_log as S
from centroidal.sources.tables import table

REFINED_K = 30


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "snapshot_log"))


def read_snapshot_log(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """One row per snapshot line and centre, with counts where complete.

    Snapshot lines with a value that does not parse are written to ``report_dir``.
    """
    log = _log(spark, data_dir)
    S.unparsable_snapshot_lines(log).write.parquet(report_dir or scratch_dir(spark, "unparsable-snapshots"))
    return S.read_snapshot_log(log)


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot line: time, source, centres, dimension and total count."""
    return S.snapshot_summary(_log(spark, data_dir))


def _snapshot_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_snapshot_lines(_log(spark, data_dir)).filter(F.col("centres").isNotNull())


def min_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest distance between two centres of each snapshot, -1 below two."""
    lines = _snapshot_lists(spark, data_dir)
    pairs = neighbours.pairs_in_row("centres")
    return lines.select("entry_id", F.when(F.size("centres") >= 2, F.sqrt(
        F.element_at(pairs, 1)["d2"])).otherwise(F.lit(-1.0)).alias("min_distance"))


def closest_pairs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten closest centre pairs of each snapshot, ranked."""
    lines = _snapshot_lists(spark, data_dir)
    top = F.slice(neighbours.pairs_in_row("centres"), 1, n)
    return (lines.select("entry_id", F.posexplode(top).alias("i", "p"))
            .select("entry_id", (F.col("i") + 1).cast("int").alias("rank"),
                    F.col("p.pos_a").cast("int").alias("pos_a"),
                    F.col("p.pos_b").cast("int").alias("pos_b"), F.col("p.d2").alias("d2")))


def lloyd_seeds(spark: SparkSession, data_dir: str, k: int = REFINED_K) -> DataFrame:
    """Initial Lloyd centres of each snapshot at the prefix positions."""
    lines = S.parse_snapshot_lines(_log(spark, data_dir)).filter(
        F.col("centres").isNotNull() & (F.size("centres") >= k - 1))
    positions = F.array(*[F.lit(p + 1) for p in prefix_positions(k)])
    return (lines.select("entry_id", "centres", F.posexplode(positions).alias("i", "pos"))
            .select("entry_id", (F.col("i") + 1).cast("int").alias("centre_no"),
                    F.col("pos").cast("int"),
                    F.element_at("centres", F.col("pos")).alias("centre")))


def refine_log(log: DataFrame, k: int = REFINED_K, max_iter: int = DEFAULT_ROUNDS,
               report_path: str | None = None) -> DataFrame:
    """Refine every snapshot line of a log into ``k`` centres.

    Lines whose values do not parse or that hold fewer than ``k - 1``
    centres give no rows; with ``report_path`` they are written there with
    the reason.  Works on a batch or a streaming log alike.
    """
    lines = S.parse_snapshot_lines(log)
    if report_path:
        (lines.filter(F.col("centres").isNull() | (F.size("centres") < k - 1))
         .select("entry_id", "log_path", "line_no",
                 F.when(F.col("centres").isNull(), F.lit("unparsable value"))
                 .otherwise(F.lit("too few centres")).alias("reason"))
         .write.mode("overwrite").parquet(report_path))
    refined = (lines.filter(F.col("centres").isNotNull() & (F.size("centres") >= k - 1))
               .select("entry_id", "ts", refine_lists(F.col("centres"), k, max_iter)
                       .alias("refined")))
    return (refined.filter(F.col("refined").isNotNull())
            .select("entry_id", "ts", F.posexplode("refined").alias("i", "centre"))
            .select("entry_id", "ts", (F.col("i") + 1).cast("int").alias("centre_no"), "centre"))


def refine_snapshot_log(spark: SparkSession, data_dir: str, k: int = REFINED_K,
                        max_iter: int = DEFAULT_ROUNDS, report_path: str | None = None) -> DataFrame:
    """Lloyd's k-means (k = 30, 100 rounds) on the centres of every snapshot.

    Snapshot lines that cannot be refined are written to ``report_path``, or to a new folder beside the checkpoints.
    """
    return refine_log(_log(spark, data_dir), k, max_iter, report_path or scratch_dir(spark, "unrefined-snapshots"))


def refine_log_files(spark: SparkSession, log_root: str, k: int = REFINED_K,
                     max_iter: int = DEFAULT_ROUNDS, report_path: str | None = None) -> DataFrame:
    """The same refinement reading log files line by line from a folder."""
    log = S.read_log_files(spark, log_root).withColumn(
        "entry_id", F.xxhash64("log_path", "line_no"))
    return refine_log(log, k, max_iter, report_path)
