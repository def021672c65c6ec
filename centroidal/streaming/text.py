"""Streaming text jobs: landing lines, word counts and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centroidal.functions.text import tokenize
from centroidal.operators import words


def land_lines(lines: DataFrame, table_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Append every received line unchanged to a Parquet table, exactly once.

    The file sink records committed files in its own log, so a restart from
    the checkpoint neither loses nor repeats a micro-batch.
    """
    return (lines.writeStream.format("parquet").outputMode("append")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_word_counts(lines: DataFrame, out_root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep a count per word up to date as lines arrive.

    A streaming aggregation in update mode: the state store holds the
    counts, and each trigger writes the words whose counts changed to
    ``updates/batch=<n>`` (rewritten if the batch is replayed).  The current
    counts are the latest update of each word (:func:`current_counts`).
    """
    counts = words.word_count(tokenize(lines))

    def write(batch: DataFrame, batch_id: int):
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{out_root}/updates/batch={batch_id}"))

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest count of every word from the update partitions."""
    updates = spark.read.parquet(f"{out_root}/updates")
    return updates.groupBy("word").agg(
        F.max_by("count", "batch_id").cast("bigint").alias("count"))


def stream_running_counts(lines: DataFrame, out_root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Emit, for each word occurrence, the word's count so far.

    Lines arrive in ``line_id`` order.  Each micro-batch numbers its own
    occurrences per word in ``(line_id, pos)`` order and adds the word's
    total from all earlier batches, kept as versioned totals tables:
    batch ``n`` reads ``totals/v=<n-1>`` and writes ``totals/v=<n>`` and
    ``occurrences/batch=<n>``, so a replayed batch rewrites only its own
    output.
    """
    spark = lines.sparkSession

    def totals_path(v: int) -> str:
        return f"{out_root}/totals/v={v}"

    def exists(path: str) -> bool:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return p.getFileSystem(conf).exists(p)

    def write(batch: DataFrame, batch_id: int):
        toks = tokenize(batch).cache()
        local = words.running_word_count(toks)
        if batch_id > 0 and exists(totals_path(batch_id - 1)):
            before = spark.read.parquet(totals_path(batch_id - 1))
            out = (local.join(before.withColumnRenamed("count", "before"), "word", "left")
                   .withColumn("count", F.col("count") + F.coalesce("before", F.lit(0)))
                   .drop("before"))
            totals = (before.unionByName(words.word_count(toks))
                      .groupBy("word").agg(F.sum("count").cast("bigint").alias("count")))
        else:
            out = local
            totals = words.word_count(toks)
        out.select("line_id", "pos", "word", F.col("count").cast("bigint")) \
            .write.mode("overwrite").parquet(f"{out_root}/occurrences/batch={batch_id}")
        totals.write.mode("overwrite").parquet(totals_path(batch_id))
        toks.unpersist()

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())

