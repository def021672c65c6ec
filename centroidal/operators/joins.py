"""Joins against small model tables, broadcast only behind a size check.

Model tables (centres per key, one state row per key) are small next to the
point tables they are joined with, but they grow with the number of keys.
They are broadcast only when a measured estimate of their size is under a
limit; beyond it the join is a plain shuffle join, where adaptive execution
splits skewed keys of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
DOUBLE_BYTES = 8


def estimated_bytes(small: DataFrame, vector_columns=(), nested_vector_columns=()) -> int:
    """Rows times a fixed overhead plus eight bytes per stored double.

    ``vector_columns`` hold ``array<double>``; ``nested_vector_columns`` hold
    ``array<struct<..., centre: array<double>>>`` model arrays.
    """
    parts = [F.count(F.lit(1)).cast("double").alias("rows")]
    for c in vector_columns:
        parts.append(F.coalesce(F.sum(F.size(c)), F.lit(0)).cast("double").alias(f"v_{c}"))
    for c in nested_vector_columns:
        total = F.aggregate(F.col(c), F.lit(0).cast("bigint"),
                            lambda acc, s: acc + F.size(s["centre"]))
        parts.append(F.coalesce(F.sum(total), F.lit(0)).cast("double").alias(f"n_{c}"))
        parts.append(F.coalesce(F.sum(F.size(c)), F.lit(0)).cast("double").alias(f"s_{c}"))
    row = small.agg(*parts).first()
    values = row.asDict()
    doubles = sum(v for k, v in values.items() if k.startswith(("v_", "n_")))
    structs = sum(v for k, v in values.items() if k.startswith("s_"))
    return int(values["rows"] * ROW_OVERHEAD_BYTES + structs * ROW_OVERHEAD_BYTES
               + doubles * DOUBLE_BYTES)


EXPANSION = 10
UNBOUNDED_OPERATORS = ("Generate", "Expand", "Python", "InPandas", "ArrowEval", "Join",
                       "Window", "Union")


def planned_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for ``df``, when it bounds the data.

    For scans with projections, filters and aggregates the estimate comes
    from the stored file sizes and is an upper bound on the stored size.
    Plans with operators that can multiply rows (generators, joins, unions,
    windows) or run Python give ``None``.  No job runs.
    """
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        text = plan.toString()
        # Row-multiplying or opaque operators make the estimate no bound.
        if any(op in text for op in UNBOUNDED_OPERATORS):
            return None
        return int(str(plan.stats().sizeInBytes()))
    except Exception:
        return None


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               size_bytes: int | None = None, limit: int = BROADCAST_LIMIT_BYTES,
               cache: bool = False, **estimate_kwargs) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it fits.

    The size is taken from the plan's statistics when they bound it well
    under the limit; otherwise the small side is measured with a job.  With
    ``cache`` a measured small side is kept, so an expensive small side is
    computed once for the measurement and the join.
    """
    if size_bytes is None:
        planned = planned_bytes(small)
        if planned is not None and planned * EXPANSION <= limit:
            # Stored size times a generous decompression factor is a bound.
            size_bytes = planned * EXPANSION
    if size_bytes is None:
        if cache:
            small = small.cache()
        size_bytes = estimated_bytes(small, **estimate_kwargs)
    side = F.broadcast(small) if size_bytes <= limit else small
    if not on:
        return big.crossJoin(side)
    return big.join(side, on, how)
