"""Spreading CPU-heavy row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cores when it arrives in too few partitions.

    A small input file is read by one task; work that is heavy per row
    (parsing report lines, refining a snapshot, pairing its centres) would
    then run on one core.  Inputs that already have enough partitions, as
    large tables do, are returned unchanged and pay no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key brought together, for a write into folders by ``keys``.

    Otherwise every task writes a file for every key, and the number of files grows with the square of the input.
    Adaptive execution splits the partitions of large keys over several tasks and joins small ones.
    """
    return df.hint("rebalance", *keys)
