import math



from centroidal.functions import vectors as V
from centroidal.functions.text import tokenize
from centroidal.sources.points import parse_features
from centroidal.sources import snapshot_log as S


def test_vector_hand_cases(spark):
    df = spark.createDataFrame([([1.0, 2.0, 2.0], [1.0])], "a array<double>, b array<double>")
    r = df.select(V.add("a", "b").alias("s"), V.subtract("a", "b").alias("d"),
                  V.distance("a", "b").alias("e"), V.scale("a", 0.5).alias("h"),
                  V.dims("a").alias("n"), V.coordinate("a", 0).alias("first"),
                  V.last_coordinate("a").alias("last")).first()
    assert r.s == [2.0, 2.0, 2.0] and r.d == [0.0, 2.0, 2.0]
    assert r.e == math.sqrt(8) and r.h == [0.5, 1.0, 1.0]
    assert (r.n, r.first, r.last) == (3, 1.0, 2.0)


def test_format_vector(spark):
    df = spark.createDataFrame([([10245.0, 2.5, -0.0, 1.0e7, 1.25e-4],)], "a array<double>")
    assert df.select(V.format_vector("a")).first()[0] == \
        "[10245.0, 2.5, -0.0, 1.0E7, 1.25E-4]"


def test_point_parsing(spark):
    cases = {
        "1, 2.5 ,3e2": [1.0, 2.5, 300.0],
        "1,2,,": [1.0, 2.0],
        " 1 , 2": [1.0, 2.0],
        "1.5e+03": [1500.0],
        "10245\r": [10245.0],
        "1,,2": None, "a,b": None, "": None, "   ": None, "NaN,1": None, "1e999": None,
        "x,y": None, "Infinity,2": None, "30751,55975, ": None,
        # Full-width digits, a no-break space, a zero-width space and a BOM are not numbers.
        "１２": None, "12 ": None, "12​": None, "﻿12,14": None,
        "1,2,\r": None, "5 ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", parse_features("line").alias("f")).collect()}
    assert got == cases


def test_snapshot_lines(spark):
    prefix = "2026-03-10 07:51:23,310 INFO  metrics.LogReporter    - h.taskmanager.x.feed7.Map.1.kms: "
    lines = [
        (1, prefix + "[[1.0, 2.0], [3.0, 4.0]]"),
        (2, prefix + "[[1.0, 2.0], [3.0, 4.0]] [7, 9]"),
        (3, prefix + "[[1.0, 2.0], [3.0, 4."),
        (4, "no brackets here"),
        (5, prefix + "[[1.0, 2.0], [3.0, 4.0]] [7]"),
        (6, prefix + "[[1.0, x], [3.0]]"),
    ]
    log = spark.createDataFrame([(i, "p", i, line) for i, line in lines],
                                "entry_id long, log_path string, line_no long, line string")
    rows = S.read_snapshot_log(log).orderBy("entry_id", "pos").collect()
    got = [(r.entry_id, r.pos, r.centre, r.weight) for r in rows]
    assert got == [(1, 1, [1.0, 2.0], None), (1, 2, [3.0, 4.0], None),
                   (2, 1, [1.0, 2.0], 7), (2, 2, [3.0, 4.0], 9),
                   (5, 1, [1.0, 2.0], None), (5, 2, [3.0, 4.0], None)]
    first = rows[0]
    assert first.source == "h.taskmanager.x.feed7.Map.1.kms"
    assert str(first.ts) .startswith("2026-03-10 07:51:23.31")
    bad = [r.entry_id for r in S.unparsable_snapshot_lines(log).collect()]
    assert bad == [6]


def test_tokenize(spark):
    df = spark.createDataFrame([(1, "Café déjà-vu_2"), (2, "ÉTÉ"), (3, "a b a"), (4, "  \r"),
                                (5, "")], "line_id long, text string")
    rows = tokenize(df).orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.pos, r.word) for r in rows] == [
        (1, 1, "caf"), (1, 2, "d"), (1, 3, "j"), (1, 4, "vu_2"), (2, 1, "t"),
        (3, 1, "a"), (3, 2, "b"), (3, 3, "a")]


def test_read_point_files(spark, tmp_path):
    from centroidal.sources.points import read_point_files
    folder = tmp_path / "feeds" / "feed_id=7" / "dt=2026-03-02"
    folder.mkdir(parents=True)
    # Made-up point file: a header, a trailing comma and a carriage return.
    (folder / "part-00000.csv").write_text("x,y\n1,2,\n3,4\r\n")
    other = tmp_path / "feeds" / "feed_id=12" / "dt=2026-03-03"
    other.mkdir(parents=True)
    (other / "part-00000.csv").write_text("5.5,6\n")
    rows = read_point_files(spark, str(tmp_path / "feeds")).withColumn(
        "f", parse_features("line")).orderBy("feed_id", "line_no").collect()
    got = [(r.feed_id, r.line_no, r.line, r.f) for r in rows]
    assert got == [(7, 1, "x,y", None), (7, 2, "1,2,", [1.0, 2.0]), (7, 3, "3,4\r", [3.0, 4.0]),
                   (12, 1, "5.5,6", [5.5, 6.0])]
    assert all(r.path.endswith("part-00000.csv") for r in rows)


def test_refine_log_files(spark, tmp_path):
    from centroidal.plans.snapshots import refine_log_files
    log = tmp_path / "logs" / "run-1"
    log.mkdir(parents=True)
    head = "2026-03-10 07:51:23,310 INFO  metrics.LogReporter - h.feed7.Map.1.kms: "
    # Made-up reporter log: two snapshots, a gauge line and a cut-off line.
    (log / "km.log").write_text(
        head + "[[0.0], [1.0], [10.0], [11.0]]\n"
        "2026-03-10 07:51:24,000 INFO  metrics.LogReporter - h.numRecordsIn: 5\n"
        + head + "[[0.0], [1.0], [10.0], [11.0]] [1, 1, 2, 2]\n"
        + head + "[[0.0], [1.\n")
    report = str(tmp_path / "report")
    out = refine_log_files(spark, str(tmp_path / "logs"), k=2, report_path=report)
    got = sorted((r.centre_no, r.centre) for r in out.collect())
    assert got == [(1, [10.5]), (1, [10.5]), (2, [0.5]), (2, [0.5])]
    assert spark.read.parquet(report).count() == 0


def _plain_parse(line):
    """The validity rule written out directly, to compare with the column expression."""
    import re
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if not fields:
        return None
    out = []
    for f in fields:
        t = f.strip("".join(chr(c) for c in range(0x21)))
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t, re.ASCII):
            return None
        v = float(t)
        if math.isinf(v):
            return None
        out.append(v)
    return out


def test_point_parsing_matches_plain_rule_on_random_lines(spark):
    import random
    rng = random.Random(5)
    # Made-up lines from an alphabet that mixes digits, signs, separators and odd spaces.
    alphabet = list("0123456789+-.eE,, ") + ["\t", "\r", "\x00", " ", "　", "１", "x"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    lines += ["9" * 400 + "e9", "1e308,1e309", "-0,+0.", ".5e-3,5."]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.f for r in df.select("line", parse_features("line").alias("f")).collect()}
    for line in lines:
        assert got[line] == _plain_parse(line), repr(line)
