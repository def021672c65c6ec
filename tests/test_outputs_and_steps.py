"""What the clustering jobs write, and each of their steps on built tables against the plain rule."""

import math

import pytest
from centroidal.plans import  feeds
from sequential import d2, draw, online
from test_feed_jobs import feed_tables, start_tables  # fixtures


@pytest.fixture(scope="module")
def event_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("event-tables")
    # Made-up events: ties, repeated rows, an ambiguous id and values that cannot be used.
    rows = [(i, ["view", "buy", None][i % 3], float((i * i * 37) % 211), f'{{"k": {i % 7}}}') for i in range(400)]
    points = [(i, [v, float(i % 7)]) for i, _, v, _ in rows]
    rows += [rows[5], (900, "view", None, '{"k": 1}'), (901, "view", 1.0, '{"k": "x"}'), (902, "a", 1.0, '{"k": 1}'), (902, "b", 2.0, '{"k": 1}')]
    spark.createDataFrame(rows, "event_id long, event_type string, value double, props string").write.parquet(str(folder / "events.parquet"))
    return str(folder), points


@pytest.fixture(scope="module")
def plain_events(event_tables):
    points = event_tables[1]
    return online(points, 30, {seq: draw(42, 0, [], seq) for seq, _ in points})


def test_seeds_and_first_costs(spark, feed_tables):
    folder, points = feed_tables
    seeds = {(r.feed_id, r.centre_id): (r.line_id, r.centre) for r in feeds.seed_centres(spark, folder).collect()}
    assert seeds == {(feed, n): row for feed, size in ((1, 26), (2, 40)) for n, row in enumerate(points[feed][:size], 1)}
    costs = {r.feed_id: (r.seeds, r.f) for r in feeds.feed_initial_cost(spark, folder).collect()}
    for feed, size in ((1, 26), (2, 40)):
        pairs = sorted(d2(a, b) for i, (_, a) in enumerate(points[feed][:size]) for _, b in points[feed][i + 1:size])
        assert costs[feed] == (size, pytest.approx(sum(pairs[:10]) / 2))


def test_feed_outputs(spark, feed_tables, tmp_path):
    folder, points = feed_tables
    labels = feeds.cluster_feed_files(spark, folder, str(tmp_path / "a")).collect()
    read = lambda path: spark.read.parquet(str(tmp_path / path))
    assert {(r.feed_id, r.line_id, r.centre_id) for r in read("a/assignments").collect()} == {
        (r.feed_id, r.line_id, r.centre_id) for r in labels}
    for feed, k in ((1, 16), (2, 30)):
        _, centres, f, q = online(points[feed], k, {s: draw(42, 0, [feed], s) for s, _ in points[feed]})
        state = read("a/state").filter(f"feed_id = {feed}").first()
        assert (state.f, state.q, state.centres) == (f, q, len(centres))
        assert read("a/centres").filter(f"feed_id = {feed}").count() == len(centres)
    every = spark.read.parquet(f"{folder}/point_lines.parquet").select("line_id").distinct().count()
    assert read("a/quarantine").select("line_id").distinct().count() == every - len(labels) > 0
    final = feeds.cluster_and_refine(spark, folder, str(tmp_path / "b"))
    assert sorted(read("b/final").collect()) == sorted(final.collect())
    assert read("b/labels").count() == sum(len(points[f]) for f in {r.feed_id for r in final.collect()})
    assert read("b/top").groupBy("feed_id").count().agg({"count": "max"}).first()[0] <= 50


def test_short_feeds_are_reported(spark, start_tables, tmp_path):
    spark.createDataFrame([(5, 20)], "feed_id long, k int").write.mode("overwrite").parquet(f"{start_tables}/feeds.parquet")
    assert feeds.lloyd_by_feed(spark, start_tables, str(tmp_path / "short")).collect() == []
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "short")).select("feed_id", "points", "k").collect()] == [(5, 5, 20)]
    refined = feeds.refine_feeds_from_start_centres(spark, start_tables, str(tmp_path / "refined"))
    assert spark.read.parquet(str(tmp_path / "refined")).count() == refined.count() == 3
