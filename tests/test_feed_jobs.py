"""Feed jobs end to end on small tables built here, against the plain rule."""

import random
from datetime import datetime, timedelta

import pytest
from centroidal.plans import feeds
from sequential import draw, online


@pytest.fixture(scope="module")
def feed_tables(spark, tmp_path_factory):
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("feed-tables")
    start = datetime(2026, 3, 2)
    rows, line_id = [], 1000
    expected_points = {1: [], 2: []}
    for n in range(700):
        feed = 1 if n % 3 else 2
        line_id += rng.randint(1, 5)
        kind = rng.random()
        # Made-up point lines, with malformed ones, copies and uneven lengths.
        if kind < 0.05:
            line = rng.choice(["x,y", "1,,2", "NaN,1", "", "n/a,n/a", "1,2, "])
            vec = None
        elif kind < 0.08:
            vec = [float(rng.randint(0, 300)) for _ in range(3)]
            line = ",".join(str(v) for v in vec) + ",,"
        else:
            vec = [float(rng.randint(0, 300)), round(rng.uniform(-5, 5), 3)]
            line = " " + ", ".join(repr(v) for v in vec) + "\r"
        row = (line_id, feed, f"feeds/feed_id={feed}/part.csv", n + 1,
               start + timedelta(seconds=n), None, line)
        rows.append(row)
        if rng.random() < 0.03:
            rows.append(row)
        if vec is not None:
            expected_points[feed].append((line_id, vec))
    spark.createDataFrame(rows, "line_id long, feed_id long, path string, line_no long, "
                                "arrived_at timestamp, emitted_at timestamp, line string") \
        .write.parquet(str(folder / "point_lines.parquet"))
    spark.createDataFrame([(1, "one", 2, 4, None, start, None), (2, "two", None, None, 500, start, None)],
                          "feed_id long, name string, dims int, k int, snapshot_ms int, "
                          "created_at timestamp, description string") \
        .write.parquet(str(folder / "feeds.parquet"))
    return str(folder), expected_points


def test_cluster_feed_files_matches_plain_rule(spark, feed_tables):
    folder, points = feed_tables
    got = {r.line_id: (r.feed_id, r.centre_id, r.role, r.d2)
           for r in feeds.cluster_feed_files(spark, folder).collect()}
    want = {}
    for feed, k in ((1, 16), (2, 30)):
        draws = {seq: draw(42, 0, [feed], seq) for seq, _ in points[feed]}
        labels, _, _, _ = online(points[feed], k, draws)
        for seq, (cid, role, d2) in labels.items():
            want[seq] = (feed, cid, role, d2)
    assert got == want


def test_format_results_text(spark, feed_tables):
    folder, points = feed_tables
    text = {r.line_id: r.text for r in feeds.format_results_text(spark, folder).collect()}
    labels = {r.line_id: r.centre_id for r in feeds.cluster_feed_files(spark, folder).collect()}
    seq, vec = points[1][0]
    assert text[seq] == f"({labels[seq]},[{', '.join(repr(v) for v in vec)}])"


@pytest.fixture(scope="module")
def start_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("start-tables")
    t0, t1 = datetime(2026, 3, 2), datetime(2026, 3, 3)
    # Made-up uploads: centre 2 is moved by a later upload, centre 4 withdrawn.
    spark.createDataFrame([
        (1, 5, 1, [0.0, 0.0], t0), (2, 5, 2, [9.0, 9.0], t0), (3, 5, 2, [10.0, 0.0], t1),
        (4, 5, 3, [50.0, 50.0], t0), (5, 5, 4, [1.0, 1.0], t0), (6, 5, 4, None, t1)],
        "start_id long, feed_id long, centre_no int, centre array<double>, supplied_at timestamp") \
        .write.parquet(str(folder / "start_centres.parquet"))
    lines = ["5,0", "1,0", "0,1", "10,1", "11", "x,y"]
    spark.createDataFrame(
        [(i + 1, 5, "p", i + 1, t0, None, line) for i, line in enumerate(lines)],
        "line_id long, feed_id long, path string, line_no long, arrived_at timestamp, "
        "emitted_at timestamp, line string").write.parquet(str(folder / "point_lines.parquet"))
    return str(folder)


def test_start_centre_jobs(spark, start_tables):
    near = {r.line_id: (r.centre_no, r.d2) for r in
            feeds.nearest_start_centre(spark, start_tables).collect()}
    # "5,0" is 25 from both centre 1 and centre 2: the lower number wins.
    assert near == {1: (1, 25.0), 2: (1, 1.0), 3: (1, 1.0), 4: (2, 1.0), 5: (2, 1.0)}
    means = {r.centre_no: (r.centre, r.size) for r in
             feeds.cluster_means(spark, start_tables).collect()}
    assert means[1] == ([2.0, 1.0 / 3.0], 3)
    assert means[2] == ([10.5, 0.5], 2)
    assert means[3] == ([50.0, 50.0], 0)
    shift = feeds.centre_shift(spark, start_tables).first().shift
    assert shift == pytest.approx((4 + 1 / 9) ** 0.5 + 0.5 ** 0.5)


def test_lines_are_parsed_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/point_lines.parquet")
    assert feeds.valid_feed_points(lines)._jdf.queryExecution().optimizedPlan().toString().lower().count("rlike") == 1
    # The seeds are kept, so the pairs of seeds do not read the lines again.
    assert "point_lines" not in feeds.feed_initial_cost(spark, sf001)._jdf.queryExecution().toString()
