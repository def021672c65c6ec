"""Point lines: validation, typed points, point files and the ingest job.

A point line is a headerless comma-separated list of decimal numbers.
Validation is a column expression evaluated in the JVM, with no Python per
row:

* trailing empty fields (``1,2,,``) are dropped, but a trailing blank field
  (``1,2, ``) is not empty and makes the line malformed;
* each remaining field, trimmed of the characters U+0000 to U+0020 only,
  must be a finite decimal number: optional sign, digits with an optional
  point and fraction, optional exponent;
* at least one field must remain.

Empty and blank lines, inner empty fields, words, headers, ``NaN``,
``Infinity``, overflow such as ``1e999``, full-width digits and other
Unicode spaces are malformed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.partitioning import gathered
from centroidal.sources.files import numbered_lines

# A field after trimming: optional sign, digits with optional point and
# fraction (or a leading point), optional exponent.  Anchored with \A and \z
# because Java's $ also matches before a final line terminator.
DECIMAL_FIELD = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole line of such fields, blanks around them and empty fields at the end.  Possessive quantifiers never
# step back, so lines of any length are matched in one pass.
_FIELD = r"[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+"
POINT_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+,*+\z"


def parse_features(line) -> Column:
    """The point of a line as ``array<double>``, or null when malformed."""
    line = F.col(line) if isinstance(line, str) else line
    # The cast trims the same characters as POINT_LINE allows around a number.
    values = F.split(F.rtrim(line, F.lit(",")), ",", -1).try_cast("array<double>")
    largest = F.lit(float("inf"))
    finite = F.filter(F.array(values), lambda v: (F.array_max(v) < largest) & (F.array_min(v) > -largest))
    return F.when(line.rlike(POINT_LINE), F.get(finite, 0))


def read_points(point_lines: DataFrame) -> DataFrame:
    """One row per distinct ``line_id``: its features and a validity flag.

    Redelivered copies share a ``line_id`` and are whole-row copies, so
    duplicates are dropped on ``line_id`` (a hash aggregate with partial
    de-duplication before the shuffle).
    """
    parsed = (point_lines
              .select("line_id", "feed_id", "line")
              .dropDuplicates(["line_id"])
              .select("line_id", "feed_id", parse_features("line").alias("features")))
    return _once(parsed).withColumn("valid", F.col("features").isNotNull())


def _once(df: DataFrame) -> DataFrame:
    """Evaluate the parse once per row.

    Without the generator, filters on ``features`` are rewritten into copies
    of the whole parse below the projection, so each line is parsed again
    for every filter.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def typed_lines(point_lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct lines with all their columns plus parsed features; ``distinct`` lines have no copies to drop."""
    lines = point_lines if distinct else point_lines.dropDuplicates(["line_id"])
    return _once(lines.withColumn("features", parse_features("line")))


def valid_points(point_lines: DataFrame) -> DataFrame:
    """Valid distinct lines as ``feed_id, line_id, features``."""
    return (read_points(point_lines)
            .filter("valid")
            .select("feed_id", "line_id", "features"))


def ingested_columns(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("features").isNotNull()).select(
        "line_id", "feed_id", "path", "line_no", "arrived_at", "emitted_at",
        "features", F.size("features").alias("dims"))


def quarantined_columns(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("features").isNull()).select(
        "line_id", "feed_id", "path", "line_no", "line")


def ingest_point_lines(point_lines: DataFrame, points_path: str,
                       quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw lines; write typed points by feed and malformed lines aside.

    Both outputs are overwritten, so a rerun replaces rather than
    duplicates.  Points are written partitioned by ``feed_id`` and sorted by
    ``line_id`` inside each file, so later range filters on ``line_id`` skip
    row groups.  A feed's points lie in few files; a busy feed is split over tasks.
    """
    spark = point_lines.sparkSession
    typed = typed_lines(point_lines).persist(StorageLevel.MEMORY_AND_DISK)
    (gathered(ingested_columns(typed), "feed_id")
     .sortWithinPartitions("feed_id", "line_id")
     .write.mode("overwrite").partitionBy("feed_id").parquet(points_path))
    (quarantined_columns(typed)
     .write.mode("overwrite").parquet(quarantine_path))
    typed.unpersist()
    # A partition column's type is guessed from the folder names on reading.
    points = spark.read.parquet(points_path).select(
        "line_id", F.col("feed_id").cast("bigint").alias("feed_id"), "path", "line_no", "arrived_at", "emitted_at",
        "features", "dims")
    return points, spark.read.parquet(quarantine_path)


def feed_ingest_report(point_lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: rows, distinct lines, copies, malformed, valid, off-dimension."""
    rows = point_lines.groupBy("feed_id").agg(F.count(F.lit(1)).alias("rows"))
    parsed = read_points(point_lines).join(
        feeds.select("feed_id", "dims"), "feed_id", "left")
    per_line = parsed.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("valid"), 1).otherwise(0)).alias("valid"),
        F.sum(F.when(F.col("valid") & F.col("dims").isNotNull()
                     & (F.size("features") != F.col("dims")), 1)
              .otherwise(0)).alias("off_dims"))
    return (rows.join(per_line, "feed_id")
            .select("feed_id", "rows", "lines",
                    (F.col("rows") - F.col("lines")).alias("copies"),
                    F.col("malformed").cast("bigint"), F.col("valid").cast("bigint"),
                    F.col("off_dims").cast("bigint")))


def read_point_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of point files laid out as ``feed_id=<id>/dt=<day>/*.csv`` in ``root``.

    ``feed_id`` and ``dt`` come from the folder names, ``path`` is the file from the last part of
    ``root`` on, and ``line_no`` the 1-based line number.  A ``\\r`` before a line feed stays in the line.
    """
    return numbered_lines(spark, root).select(
        F.col("feed_id").cast("bigint").alias("feed_id"), F.col("dt").cast("date").alias("dt"),
        F.regexp_extract("file", r"[^/]+/feed_id=[^/]+/dt=[^/]+/[^/]+\z", 0).alias("path"), "line_no", "line")
