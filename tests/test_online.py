import random

import pytest


from centroidal.functions.draws import uniform_draw_py
from centroidal.operators.online import online_kmeans, two_stage_phase_length
from sequential import draw, online


def _run(spark, rows, k, **kw):
    df = spark.createDataFrame(rows, "seq long, features array<double>, u double")
    run = online_kmeans(df, (), k, draws="u", **kw)
    labels = {r.seq: (r.centre_id, r.role, r.d2) for r in run.assignments.collect()}
    centres = {r.centre_id: (r.opened_seq, r.weight) for r in run.model.centres.collect()}
    state = run.model.state.first()
    return labels, centres, state


def hand_case_rows():
    rows = [(i, [float(i)], 0.5) for i in range(26)]
    rows += [(26, [25.0], 0.5), (27, [26.0], 0.5), (28, [27.0], 0.5), (29, [4.5], 0.5)]
    return rows


@pytest.mark.parametrize("bounds", [{}, {"head_rows": 5, "block_rows": 3, "max_survivors": 9}])
def test_hand_worked_case(spark, bounds):
    labels, centres, state = _run(spark, hand_case_rows(), 16, **bounds)
    assert state.f == 5.0
    assert labels[26] == (26, "assigned", 0.0)     # a duplicate never opens
    assert labels[27] == (26, "assigned", 1.0)     # u*f = 2.5 exceeds d2
    assert labels[28] == (27, "opened", 4.0)       # u*f <= d2
    assert labels[29] == (5, "assigned", 0.25)     # lowest id wins a tie
    weights = {cid: w for cid, (_, w) in centres.items()}
    assert weights[26] == 3 and weights[5] == 2 and weights[27] == 1
    assert sum(weights.values()) == 30


def test_phase_change(spark):
    rows = [(i, [float(i)], 0.9) for i in range(26)]
    rows += [(26 + j, [1000.0 * (j + 1)], 0.9) for j in range(16)]
    labels, centres, state = _run(spark, rows, 16)
    assert len(centres) == 42
    assert state.f == 50.0 and state.q == 0


def test_zero_cost_opens_first_positive(spark):
    rows = [(i, [1.0], 0.7) for i in range(26)] + [(26, [1.0], 0.7), (27, [3.0], 0.7),
                                                 (28, [3.5], 0.99)]
    labels, centres, state = _run(spark, rows, 16)
    assert labels[26][1] == "assigned"
    assert labels[27] == (27, "opened", 4.0)        # f was 0: opens and sets f
    assert labels[28][1] == "assigned"              # 0.99 * 4 > 0.25
    assert state.f == 4.0


def test_short_input_is_all_seeds(spark):
    rows = [(i, [float(i), 1.0], 0.5) for i in range(10)]
    labels, centres, state = _run(spark, rows, 16)
    assert all(role == "seed" for _, role, _ in labels.values())
    assert state.f is None and len(centres) == 10


def test_two_stage_sizing():
    assert [two_stage_phase_length(t) for t in (10, 16, 30, 50)] == [1, 1, 3, 7]


def _random_rows(seed, n, dims):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        d = rng.choice(dims)
        # Made-up points; a few repeats and different lengths on purpose.
        vec = [float(rng.randint(0, 40)) for _ in range(d)]
        out.append((i * 3 + 7, vec))
    return out


@pytest.mark.parametrize("case", range(3))
def test_matches_sequential_model_whatever_a_task_holds(spark, case):
    rows = _random_rows(case, 400, [1, 2, 3])
    draws = {seq: draw(42, 0, [], seq) for seq, _ in rows}
    expected, exp_centres, f, q = online(rows, 16, draws)
    df = spark.createDataFrame(rows, "seq long, features array<double>")
    for kw in ({}, {"head_rows": 30, "block_rows": 20, "max_survivors": 60}):
        run = online_kmeans(df, (), 16, **kw)
        got = {r.seq: (r.centre_id, r.role, r.d2) for r in run.assignments.collect()}
        assert got == expected
        st = run.model.state.first()
        assert (st.f, st.q, st.n_centres) == (f, q, len(exp_centres))


def test_keyed_equals_separate_runs(spark):
    rows = _random_rows(7, 300, [2])
    keyed = [("a" if i % 3 else "b", seq, v) for i, (seq, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "key string, seq long, features array<double>")
    run = online_kmeans(df, ["key"], 16, head_rows=40, block_rows=25)
    got = {(r.key, r.seq): (r.centre_id, r.role, r.d2) for r in run.assignments.collect()}
    for key in ("a", "b"):
        pts = [(s, v) for k_, s, v in keyed if k_ == key]
        draws = {s: draw(42, 0, [key], s) for s, _ in pts}
        exp, _, _, _ = online(pts, 16, draws)
        assert {s: got[(key, s)] for s, _ in pts} == exp


def test_continuing_from_a_model_equals_one_run(spark):
    rows = _random_rows(11, 300, [2])
    df = spark.createDataFrame(rows, "seq long, features array<double>")
    whole = online_kmeans(df, (), 16)
    first = online_kmeans(df.filter("seq < 400"), (), 16)
    second = online_kmeans(df.filter("seq >= 400"), (), 16, prior=first.model,
                           head_rows=20, block_rows=11)
    both = first.assignments.unionByName(second.assignments)
    assert sorted(both.collect()) == sorted(whole.assignments.collect())
    w1 = {r.centre_id: r.weight for r in whole.model.centres.collect()}
    w2 = {r.centre_id: r.weight for r in second.model.centres.collect()}
    assert w1 == w2


def test_draw_matches_python(spark):
    df = spark.createDataFrame([(5,), (123456789012,)], "seq long")
    from centroidal.functions.draws import uniform_draw
    got = [r.u for r in df.select(uniform_draw(42, 0, [], "seq").alias("u")).collect()]
    assert got == [uniform_draw_py(42, 0, [], 5), uniform_draw_py(42, 0, [], 123456789012)]
    assert got[0] == draw(42, 0, [], 5)


def test_gate_sqrt(spark):
    rows = _random_rows(3, 200, [2])
    draws = {seq: draw(42, 2, [], seq) for seq, _ in rows}
    expected, _, _, _ = online(rows, 7, draws, gate_power=2)
    df = spark.createDataFrame(rows, "seq long, features array<double>")
    run = online_kmeans(df, (), 7, stage=2, gate_power=2)
    got = {r.seq: (r.centre_id, r.role, r.d2) for r in run.assignments.collect()}
    assert got == expected


def test_no_label_refers_to_later_centre(spark):
    rows = _random_rows(5, 300, [2, 3])
    df = spark.createDataFrame(rows, "seq long, features array<double>")
    run = online_kmeans(df, (), 16)
    opened = {r.centre_id: r.opened_seq for r in run.model.centres.collect()}
    for r in run.assignments.collect():
        assert opened[r.centre_id] <= r.seq


def test_max_centres_fails_clearly(spark):
    rows = [(i, [float(i * i)]) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, features array<double>")
    with pytest.raises(Exception, match="exceeds 30 centres"):
        online_kmeans(df, (), 16, max_centres=30).assignments.collect()


def test_two_stage_matches_plain_rule(spark):
    from centroidal.operators.two_stage import two_stage_kmeans
    from sequential import two_stage
    rows = sorted(_random_rows(9, 400, [2]))
    ends = [rows[n - 1][0] for n in (17, 68, 272, len(rows))]
    bounds = list(zip([rows[0][0]] + [e + 1 for e in ends], ends))
    want = two_stage(rows, two_stage_phase_length(50), bounds)
    df = spark.createDataFrame(rows, "seq long, features array<double>")
    run = two_stage_kmeans(df, 50)
    got = run.assignments.collect()
    assert {r.seq: (r.centre_id, r.role, r.d2, r.stage) for r in got} == want and len(got) == len(rows)
    candidates = {r.seq for r in run.classified.where("role = 'candidate'").collect()}
    assert candidates == {s for s, label in want.items() if label[3] == 2} - {s for s, _ in rows[:17]}


def test_chunks_end_at_positions_over_many_ranges(spark):
    from centroidal.operators.two_stage import chunk_ends
    rows = [(n // 7, 3 * n) for n in range(50)]
    df = spark.createDataFrame(rows, "part int, seq long")
    assert chunk_ends(df, 3, 2) == [3 * (n - 1) for n in (3, 6, 12, 24, 48, 50)]


def test_points_are_written_once_and_not_cached(spark, tmp_path):
    df = spark.createDataFrame([(i, [float(i % 31)]) for i in range(60)], "seq long, features array<double>")
    run = online_kmeans(df, (), 16, work_dir=str(tmp_path))
    plan = run.points._jdf.queryExecution().toString()
    assert "InMemoryTableScan" not in plan and "LocalTableScan" not in plan
    assert sorted(tuple(r.features) for r in run.points.collect()) == sorted((float(i % 31),) for i in range(60))
    run.release()
