"""The centre index finds what a comparison with every centre finds."""

import numpy as np
from pyspark.sql import functions as F

from centroidal.functions.vectors import nearest
from centroidal.operators.centre_index import index_centres, nearest_open_centre, with_groups

CENTRES = "centre_id bigint, opened_seq bigint, centre array<double>"
POINTS = "seq bigint, features array<double>"


def every_centre(points, centres):
    cs = centres.agg(F.collect_list(F.struct("centre_id", "opened_seq", "centre")).alias("cs"))
    near = nearest("features", "cs", keep=lambda c: c["opened_seq"] <= F.col("seq"))
    return points.crossJoin(cs).select("seq", near.alias("n")).select("seq", "n.id", "n.d2")


def test_equals_comparing_every_centre(spark):
    rng = np.random.default_rng(5)
    spots = rng.normal(0, 100, (12, 3))
    rows = []
    for i in range(300):  # a third of the centres lie around one spot; some repeat, some are shorter
        vector = np.round(spots[0 if i % 3 == 0 else rng.integers(12)] + rng.normal(0, 2, 3)).tolist()
        rows.append((i + 1, 10 + 2 * i, vector[:2] if i % 50 == 7 else rows[i // 2][2] if i % 20 == 3 else vector))
    centres = spark.createDataFrame(rows, CENTRES)
    vectors = [np.round(spots[rng.integers(12)] + rng.normal(0, 4, 3)).tolist() for _ in range(500)]
    vectors[20:24] = [[], [1e200, 0.0, 0.0], [0.5], [1.0, 2.0, 3.0, 4.0]]
    points = spark.createDataFrame(list(enumerate(vectors)), POINTS)
    index = index_centres(centres, block_centres=20)
    assert index.blocks.agg(F.max(F.size("cs"))).first()[0] == 20
    got = {r.seq: (r.centre_id, r.d2) for r in nearest_open_centre(points, index).collect()}
    assert got == {r.seq: (r.id, r.d2) for r in every_centre(points, centres).collect()}
    assert got[9] == (None, None) and got[10][0] == 1
    late = with_groups(points, index).where("seq > 300").agg(F.avg(F.size("group_ids"))).first()[0]
    assert late < 9  # of 18 groups


def test_empty_models_and_tables(spark):
    points = spark.createDataFrame([(1, [1.0])], POINTS)
    none = index_centres(spark.createDataFrame([], CENTRES))
    assert [tuple(r) for r in nearest_open_centre(points, none).collect()] == [(1, None, None)]
    one = index_centres(spark.createDataFrame([(1, 1, [4.0])], CENTRES))
    assert [tuple(r) for r in nearest_open_centre(points, one).collect()] == [(1, 1, 9.0)]
    assert nearest_open_centre(points.where("false"), one).collect() == []
