"""Streaming refinement of the reporter log and streaming point ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centroidal.operators.partitioning import gathered
from centroidal.plans.snapshots import REFINED_K, refine_log
from centroidal.sources import points as P
from centroidal.sources import snapshot_log as S
from centroidal.streaming.seen import SeenIds


def refine_log_stream(log: DataFrame, out_root: str, checkpoint: str, *, k: int = REFINED_K,
                      max_iter: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Refine every new snapshot line into ``k`` centres as the log grows.

    Each micro-batch writes ``refined/batch=<n>`` and the unusable snapshot
    lines of that batch to ``report/batch=<n>``; a replayed batch rewrites
    its own partitions only.
    """
    def write(batch: DataFrame, batch_id: int):
        lines = S.parse_snapshot_lines(batch)
        (lines.filter(F.col("centres").isNull() | (F.size("centres") < k - 1))
         .select("entry_id", "log_path", "line_no",
                 F.when(F.col("centres").isNull(), F.lit("unparsable value"))
                 .otherwise(F.lit("too few centres")).alias("reason"))
         .write.mode("overwrite").parquet(f"{out_root}/report/batch={batch_id}"))
        (refine_log(batch, k, max_iter).write.mode("overwrite")
         .parquet(f"{out_root}/refined/batch={batch_id}"))

    return (log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def ingest_stream(lines: DataFrame, out_root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Validate point lines as they land; append typed points and quarantine.

    Redelivered copies are dropped across batches by the ids kept under
    ``seen``.  Points go to ``points/batch=<n>/feed_id=<id>``
    and malformed lines to ``quarantine/batch=<n>``.
    """
    def write(batch: DataFrame, batch_id: int):
        typed = P.typed_lines(batch).cache()
        (gathered(P.ingested_columns(typed), "feed_id").write.mode("overwrite").partitionBy("feed_id")
         .parquet(f"{out_root}/points/batch={batch_id}"))
        (P.quarantined_columns(typed).write.mode("overwrite")
         .parquet(f"{out_root}/quarantine/batch={batch_id}"))
        typed.unpersist()

    seen = SeenIds(lines.sparkSession, f"{out_root}/seen", ["line_id"])
    return (lines.writeStream.foreachBatch(seen.once(write))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
