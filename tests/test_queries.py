"""Queries over the sf0.01 and odd tables, against DuckDB and worked figures."""

import pytest
from pyspark.sql import functions as F

from centroidal.plans import  feeds, snapshots, text
from centroidal.sources.tables import table
from oracle import same_rows

ORACLES = [
    ("tokenize", text.line_tokens, text.TOKENS_SQL),
    ("word_count_lines", text.word_count_lines, text.WORD_COUNT_LINES_SQL),
    ("running_word_count", text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    ("word_count_by_stream", text.word_count_by_stream, text.WORD_COUNT_BY_STREAM_SQL),
    ("word_count", text.document_word_count, text.DOCUMENT_WORD_COUNT_SQL),
    ("read_points", feeds.read_points, feeds.READ_POINTS_SQL),
    ("vector_scale", feeds.vector_scale, feeds.VECTOR_SCALE_SQL),
    ("vector_access", feeds.vector_access, feeds.VECTOR_ACCESS_SQL),
    ("quarantine_point_lines", feeds.quarantine_point_lines, feeds.QUARANTINE_SQL),
    ("feed_ingest_report", feeds.feed_ingest_report, feeds.FEED_INGEST_REPORT_SQL),
    ("current_start_centres", feeds.start_centres_current, feeds.CURRENT_START_CENTRES_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name, query, sql):
    import os
    data_dir = os.path.join(data_root, folder)
    got, want = same_rows(query(spark, data_dir), data_dir, sql)
    assert len(got) == len(want)
    assert got == want


def test_document_word_totals(spark, sf001):
    counts = text.document_word_count(spark, sf001)
    r = counts.agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).first()
    assert (r.words, r.tokens) == (54083, 401751)


def test_feed_clustering_properties(spark, odd):
    c = feeds.cluster_feeds(table(spark, odd, "point_lines"), table(spark, odd, "feeds"))
    a = c.assignments
    valid = feeds.valid_feed_points(table(spark, odd, "point_lines"))
    assert a.count() == valid.count() == a.select("line_id").distinct().count()
    w = c.centres.groupBy("feed_id").agg(F.sum("weight").alias("w"))
    n = a.groupBy("feed_id").count()
    assert w.join(n, "feed_id").filter("w <> count").count() == 0
    assert c.centres.filter("weight < 1").count() == 0


def test_cluster_and_refine_shapes(spark, sf001):
    final = feeds.cluster_and_refine(spark, sf001)
    ks = {r.feed_id: r.k or 30 for r in table(spark, sf001, "feeds").collect()}
    per_feed = {r.feed_id: r["count"] for r in final.groupBy("feed_id").count().collect()}
    assert per_feed and all(per_feed[f] == ks[f] for f in per_feed)


def test_refine_snapshot_rows(spark, sf001):
    out = snapshots.refine_snapshot_log(spark, sf001)
    counts = out.groupBy("entry_id").count().select("count").distinct().collect()
    assert [r["count"] for r in counts] == [30]
