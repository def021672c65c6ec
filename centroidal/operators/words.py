"""Word counts: totals, per group, and running counts in arrival order.

Totals are hash aggregates with partial aggregation before the shuffle, so a
very frequent word costs no more than a rare one.  Running counts need an
ordered window per word, which would put all occurrences of a frequent word
into one task; instead occurrences are cut into arrival blocks, counted
within each (word, block) window, and offset by the word's totals in earlier
blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OCCURRENCES = 2_000_000


def word_count(tokens: DataFrame, group_cols=()) -> DataFrame:
    """Occurrences of each word (within each group)."""
    return tokens.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, order_cols=("line_id", "pos"),
                       block_occurrences: int = BLOCK_OCCURRENCES) -> DataFrame:
    """Each occurrence with the number of occurrences of its word so far.

    ``tokens`` has ``word`` and the ordering columns; the first ordering
    column is numeric and defines arrival blocks.
    """
    first = order_cols[0]
    stats = tokens.agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("lo"),
                       F.max(first).alias("hi")).first()
    if not stats["n"]:
        return tokens.withColumn("count", F.lit(0).cast("bigint"))
    blocks = max(1, math.ceil(stats["n"] / block_occurrences))
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    block = F.floor((F.col(first) - F.lit(int(stats["lo"]))).cast("double")
                    * F.lit(blocks) / F.lit(span)).cast("int")
    occ = tokens.withColumn("block", block)
    within = Window.partitionBy("word", "block").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = occ.withColumn("local", F.count(F.lit(1)).over(within))
    if blocks == 1:
        return local.withColumn("count", F.col("local").cast("bigint")).drop("local", "block")
    totals = occ.groupBy("word", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("word").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return (local.join(offsets.select("word", "block", "offset"), ["word", "block"])
            .withColumn("count", (F.col("local") + F.col("offset")).cast("bigint"))
            .drop("local", "offset", "block"))
