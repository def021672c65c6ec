"""The clustering reporter's log: snapshot lines and their centres.

A report line looks like::

    2026-03-10 07:51:23,310 INFO  metrics.LogReporter   - <source>.kms: [[x, y], ...] [c1, ...]

The snapshot is the text from the first ``[[`` to the next ``]]``; each
bracketed group in it is one centre.  About half the lines follow the list
with one space and the centres' counts.  Headers, gauges, warnings, stack
traces and lines cut off before ``]]`` hold no snapshot and give no rows.
Everything here is a column expression evaluated per line on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.sources.files import numbered_lines
from centroidal.sources.points import DECIMAL_FIELD

SNAPSHOT_LIST = r"(?s)\[\[.*?\]\]"
# Counts: one space after the list, then a complete bracketed list of integers.
COUNT_LIST = r"(?s)\A \[([0-9]+(?:,[ ]*[0-9]+)*)\]"
LINE_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})"
SOURCE = r"(?s) - (.*?): \[\["


def line_time(line) -> Column:
    """The leading ``yyyy-MM-dd HH:mm:ss,SSS`` read as UTC, else null."""
    stamp = F.regexp_extract(line, LINE_TIME, 1)
    return F.when(stamp != "", F.try_to_timestamp(
        F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss,SSSX")))


def parse_snapshot_lines(log: DataFrame) -> DataFrame:
    """One row per line holding a snapshot list.

    Columns: ``entry_id, log_path, line_no, ts, source, centres``
    (``array<array<double>>``, null when a value does not parse) and
    ``weights`` (``array<bigint>``, null unless the count list is complete
    and has one entry per centre).
    """
    line = F.col("line")
    listed = F.regexp_extract(line, SNAPSHOT_LIST, 0)
    # Inside the outer brackets, white space removed: "x,y],[x,y".
    inner = F.regexp_replace(
        F.expr("substring(listed_text, 3, length(listed_text) - 4)"), r"\s", "")
    fields = F.transform(F.split(inner, r"\],\[", -1), lambda g: F.split(g, ",", -1))
    centres = F.transform(F.col("fields"), lambda g: F.transform(
        g, lambda x: x.try_cast("double")))
    parses = F.forall(F.col("fields"), lambda g: F.forall(
        g, lambda x: x.rlike(DECIMAL_FIELD)))
    rest = F.expr("substring(line, instr(line, listed_text) + length(listed_text))")
    counts_text = F.regexp_extract(rest, COUNT_LIST, 1)
    counts = F.transform(F.split(counts_text, ",", -1),
                         lambda x: F.trim(x).try_cast("bigint"))
    src = F.regexp_extract(line, SOURCE, 1)
    parsed = (log
              .withColumn("listed_text", listed)
              .filter(F.col("listed_text") != "")
              .withColumn("fields", fields)
              .select(
                  "entry_id", "log_path", "line_no",
                  line_time(line).alias("ts"),
                  F.when(src != "", src).alias("source"),
                  F.when(parses, centres).alias("centres"),
                  F.when(counts_text != "", counts).alias("counts")))
    # The parse runs once per line: the generator keeps later filters on
    # its outputs from being rewritten into copies of the parse below it.
    once = parsed.select(F.inline(F.array(F.struct(*parsed.columns))))
    return (once.withColumn("weights", F.when(
                F.col("centres").isNotNull()
                & (F.size("counts") == F.size("centres"))
                & F.forall("counts", lambda c: c.isNotNull()), F.col("counts")))
            .drop("counts"))


def read_snapshot_log(log: DataFrame) -> DataFrame:
    """One row per snapshot line and centre, ``pos`` from 1 in list order."""
    return (parse_snapshot_lines(log)
            .filter(F.col("centres").isNotNull())
            .select("entry_id", "ts", "source",
                    F.posexplode("centres").alias("pos0", "centre"),
                    "weights")
            .select("entry_id", "ts", "source",
                    (F.col("pos0") + 1).cast("int").alias("pos"),
                    "centre",
                    F.when(F.col("weights").isNotNull(),
                           F.element_at("weights", F.col("pos0") + 1)).alias("weight")))


def unparsable_snapshot_lines(log: DataFrame) -> DataFrame:
    """Snapshot lines whose values do not all parse, for the error report."""
    return (parse_snapshot_lines(log)
            .filter(F.col("centres").isNull())
            .select("entry_id", "log_path", "line_no",
                    F.lit("unparsable value").alias("reason")))


def snapshot_summary(log: DataFrame) -> DataFrame:
    """Per snapshot line: time, source, centre count, dimension, total count."""
    return (parse_snapshot_lines(log)
            .filter(F.col("centres").isNotNull())
            .select("entry_id", "ts", "source",
                    F.size("centres").alias("centres"),
                    F.array_max(F.transform("centres", lambda c: F.size(c))).alias("dims"),
                    F.aggregate("weights", F.lit(0).cast("bigint"),
                                lambda acc, w: acc + w).alias("total_weight")))


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all log files in ``root`` as ``log_path, line_no, line``."""
    return numbered_lines(spark, root, any_folder=True).select(F.col("file").alias("log_path"), "line_no", "line")
