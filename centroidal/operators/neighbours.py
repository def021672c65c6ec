"""Nearest centres and pair distances.

* :func:`nearest_centre` labels points with the nearest centre of their key.
  A key's points are dealt into blocks of bounded size, and each block meets the
  centres once, with vectorised distances.
* :func:`pairs_within` and :func:`pairwise_distances` build every unordered pair inside a
  group.  The output is quadratic per group by definition; to spread a large group over
  many tasks its rows are hashed into buckets and each pair of buckets is
  its own join group.  The first suits many small groups; the second goes through
  the pairs of two buckets with vectorised distances.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import squared_distance
from centroidal.operators.joins import join_small
from centroidal.operators.point_block import PointBlock, vectors_by_length
from centroidal.session import scratch_dir

BLOCK_ROWS = 25_000
PAIR_BUCKET_ROWS = 1000
#: Pairs whose distances are computed at a time.
PAIRS_AT_ONCE = 1 << 15


def centre_arrays(centres: DataFrame, keys, id_col: str = "centre_id",
                  vector_col: str = "centre", extra=()) -> DataFrame:
    """One row per key with ``cs``: its centres sorted by id."""
    fields = [F.col(id_col).alias("id"), F.col(vector_col).alias("centre")]
    fields += [F.col(c) for c in extra]
    return centres.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("cs"))


def _make_nearest(id_col: str, vector_col: str, features_col: str, other_than: str | None):
    def label(points: pa.Table, centres: pa.Table) -> pa.Table:
        """The points of one block with the nearest of the centres."""
        block = PointBlock(points[features_col])
        taken = points[other_than].to_numpy() if other_than else None
        centres = centres.sort_by(id_col)
        for centre_id, centre in zip(centres[id_col].to_pylist(), centres[vector_col].to_pandas(), strict=True):
            block.offer(centre_id, centre, barred=None if taken is None else taken == centre_id)
        # Distances beyond the largest double are all alike: the lowest id wins, as on other ties.
        far = np.isinf(block.best)
        if far.any() and not other_than and centres.num_rows:
            block.nearest[far] = centres[id_col][0].as_py()
        none = far if other_than or not centres.num_rows else None
        return (points.drop_columns(["block"])
                .append_column("nearest_id", pa.array(block.nearest, mask=none).cast(centres.schema.field(id_col).type))
                .append_column("d2", pa.array(block.best, mask=none)))

    return label


def nearest_centre(points: DataFrame, centres: DataFrame, keys, *,
                   id_col: str = "centre_id", vector_col: str = "centre",
                   features_col: str = "features", other_than: str | None = None,
                   block_rows: int = BLOCK_ROWS, keep_all: bool = False) -> DataFrame:
    """Points with ``nearest_id`` and ``d2`` of the nearest centre of their key.

    Ties go to the lowest id.  Points whose key has no centre are dropped, or get null with ``keep_all``.  ``other_than`` names a column with the id of a
    centre that does not count for the point; without another one the result is null.  ``block_rows`` bounds the
    points in one task.
    """
    K, spark = list(keys), points.sparkSession
    folder = scratch_dir(spark, "nearest")
    centres.select(*K, id_col, vector_col).write.parquet(f"{folder}/centres")
    centres = spark.read.parquet(f"{folder}/centres")
    blocks = points.groupBy(*K).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    if not keep_all:
        blocks = blocks.join(centres.select(*K).distinct(), K, "left_semi")
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    dealt = join_small(points, blocks, K).withColumn(
        "block", F.pmod(F.xxhash64(*points.columns), F.col("blocks"))).select(*points.columns, "block")
    copies = join_small(centres, blocks, K).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("blocks")
    schema = T.StructType([*points.schema, T.StructField("nearest_id", centres.schema[id_col].dataType),
                           T.StructField("d2", T.DoubleType())])
    return (dealt.groupBy(*K, "block").cogroup(copies.groupBy(*K, "block"))
            .applyInArrow(_make_nearest(id_col, vector_col, features_col, other_than), schema))


def _bucket_pairs(rows: DataFrame, G: list[str], id_col: str, vector_col: str,
                  buckets: int | None) -> tuple[DataFrame, DataFrame]:
    """Both sides of every pair of buckets, ``low <= high``, of each group.

    Rows are hashed into ``buckets`` per group, by default as many as keep a
    bucket of the largest group near ``PAIR_BUCKET_ROWS`` rows.
    """
    if buckets is None:
        largest = rows.groupBy(*G).count().agg(F.max("count")).first()[0] or 0
        buckets = max(1, math.ceil(largest / PAIR_BUCKET_ROWS))
    own = F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int")
    rows = rows.select(*G, F.col(id_col).alias("id"), F.col(vector_col).alias("v"), own.alias("own"))
    return (rows.select(*G, F.col("id").alias("id_l"), F.col("v").alias("vl"), F.col("own").alias("low"),
                        F.explode(F.sequence("own", F.lit(buckets - 1))).alias("high")),
            rows.select(*G, F.col("id").alias("id_h"), F.col("v").alias("vh"), F.col("own").alias("high"),
                        F.explode(F.sequence(F.lit(0), "own")).alias("low")))


def pairs_within(rows: DataFrame, group_cols, id_col: str, vector_col: str,
                 buckets: int | None = None) -> DataFrame:
    """Every unordered pair of rows of a group, as ``id_a < id_b`` with ``d2``.

    Each pair of buckets is joined once, as its own join group.
    """
    G = list(group_cols)
    low, high = _bucket_pairs(rows, G, id_col, vector_col, buckets)
    return (low.join(high, G + ["low", "high"])
            .filter((F.col("low") < F.col("high")) | (F.col("id_l") < F.col("id_h")))
            .select(*G, F.least("id_l", "id_h").alias("id_a"), F.greatest("id_l", "id_h").alias("id_b"),
                    squared_distance("vl", "vh").alias("d2")))


def _make_distances(groups: list[str]):
    def distances(key, low: pa.Table, high: pa.Table) -> pa.Table:
        """The pairs between two buckets of a group, or those within one."""
        within = key[-2].as_py() == key[-1].as_py()
        a_ids, b_ids = low["id_l"].to_numpy(), high["id_h"].to_numpy()
        parts = [(a_ids[:0], a_ids[:0], np.zeros(0))]
        sides = [vectors_by_length(side) if len(side) else [] for side in (low["vl"], high["vh"])]
        for b_at, b_rows in sides[1]:
            b_columns, at_once = np.ascontiguousarray(b_rows.T), max(1, PAIRS_AT_ONCE // len(b_at))
            for a_at, a_rows in sides[0]:
                for some in (slice(i, i + at_once) for i in range(0, len(a_at), at_once)):
                    a_columns = a_rows[some].T
                    d2 = np.zeros((a_columns.shape[1], len(b_at)))
                    for i in range(max(len(a_columns), len(b_columns))):
                        apart = np.subtract.outer(a_columns[i] if i < len(a_columns) else np.zeros(len(d2)),
                                                  b_columns[i] if i < len(b_columns) else np.zeros(len(b_at)))
                        apart *= apart
                        d2 += apart
                    a, b = np.broadcast_arrays(a_ids[a_at[some], None], b_ids[b_at])
                    wanted = a < b if within else np.ones(a.shape, bool)
                    parts.append((a[wanted], b[wanted], np.sqrt(d2[wanted])))
        a, b, apart = map(np.concatenate, zip(*parts, strict=True))
        return pa.table({**{name: pa.repeat(value, len(a)) for name, value in zip(groups, key, strict=False)},
                         "id_a": np.minimum(a, b), "id_b": np.maximum(a, b), "distance": apart})

    return distances


def pairwise_distances(rows: DataFrame, group_cols, id_col: str, vector_col: str,
                       buckets: int | None = None) -> DataFrame:
    """Euclidean distance of every unordered pair within each group, as ``id_a < id_b``; ids are numbers."""
    G = list(group_cols)
    low, high = _bucket_pairs(rows.dropna(subset=G), G, id_col, vector_col, buckets)
    same = [*G, "low", "high"]
    schema = T.StructType([*(rows.schema[c] for c in G), *(T.StructField(c, rows.schema[id_col].dataType) for c in ("id_a", "id_b")),
                           T.StructField("distance", T.DoubleType())])
    return low.groupBy(*same).cogroup(high.groupBy(*same)).applyInArrow(_make_distances(G), schema)


def min_pair_distance(rows: DataFrame, group_cols, id_col: str, vector_col: str,
                      groups: DataFrame) -> DataFrame:
    """Smallest pair distance of each group in ``groups``; -1 below two rows."""
    G = list(group_cols)
    mins = pairs_within(rows, G, id_col, vector_col).groupBy(*G).agg(
        F.sqrt(F.min("d2")).alias("min_distance"))
    return (groups.select(*G).join(mins, G, "left")
            .select(*G, F.coalesce("min_distance", F.lit(-1.0)).alias("min_distance")))


def pairs_in_row(vectors) -> "F.Column":
    """Every pair of a row's own list of vectors, without leaving the row.

    For a list held in one row (a reported snapshot), pairs are built with
    array functions: ``array<struct<d2, pos_a, pos_b>>`` with positions from
    1 and ``pos_a < pos_b``, sorted by ``d2`` then positions.  No shuffle.
    """
    vs = F.col(vectors) if isinstance(vectors, str) else vectors
    n = F.size(vs)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(
            F.filter(F.sequence(i + 1, F.greatest(n, i + 1)), lambda j: j <= n),
            lambda j: F.struct(
                squared_distance(F.element_at(vs, i), F.element_at(vs, j)).alias("d2"),
                i.alias("pos_a"), j.alias("pos_b")))))
    return F.array_sort(F.when(n >= 2, pairs).otherwise(F.array().cast(
        "array<struct<d2:double,pos_a:int,pos_b:int>>")))
