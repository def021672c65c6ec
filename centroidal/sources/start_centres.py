"""Caller-supplied starting centres, kept as an append-only change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upload(stored: DataFrame, upload: DataFrame) -> DataFrame:
    """The stored latest change of each centre number, brought up to date by ``upload``.

    For each ``(feed_id, centre_no)`` the row with the latest ``supplied_at``
    wins, ties going to the larger ``start_id``.  Withdrawals (null centres) are
    kept, so an older upload that arrives later does not bring a centre back.
    """
    names = ["feed_id", "centre_no", "centre", "supplied_at", "start_id"]
    both = stored.select(names).unionByName(upload.select(names))
    latest = F.max_by(F.struct(names), F.struct("supplied_at", "start_id"))
    return both.groupBy("feed_id", "centre_no").agg(latest.alias("latest")).select("latest.*")


def current_start_centres(changes: DataFrame) -> DataFrame:
    """The centres in force after all ``changes``: a whole log or a table kept by :func:`merge_upload`."""
    return merge_upload(changes.limit(0), changes).filter(F.col("centre").isNotNull()).select(
        "feed_id", F.col("centre_no").cast("int"), F.col("centre").cast("array<double>"), "supplied_at", "start_id")
