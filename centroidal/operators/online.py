"""One-pass online k-means, computed exactly and in parallel.

The rule (per key, in ``seq`` order):

1. The first ``k + 10`` points become centres 1, 2, ... (role ``seed``).
   The opening cost ``f`` is half the sum of the ten smallest squared
   distances between seed pairs.
2. Every later point finds ``d2``, the squared distance to the nearest
   centre opened so far (lowest id on ties), and its draw ``u``.
3. If ``d2 > 0`` and (``f = 0`` or ``u * f <= d2``) the point opens the next
   centre (role ``opened``; ``f`` becomes ``d2`` if it was 0) and the phase
   counter ``q`` rises; when ``q`` reaches ``k`` it resets and ``f`` grows
   tenfold.  Otherwise it is ``assigned`` to the nearest centre.

Centres never move, so the rule is sequential only through the decisions to
open.  Those are rare and monotone: centres are only added and ``f`` only
grows, so a point that fails the test against an older model fails it
against every newer one.  Keys of every size therefore go through the same
rounds:

* every key takes its next stretch of ``seq``: some thousand points first,
  then stretches that grow geometrically (bounded by approximate quantiles);
* the stretch is cut into blocks of bounded size, and the executors keep only
  the survivors, the points that pass the test against the key's model so far;
* each key's survivors, capped per round, are replayed in ``seq`` order
  by one small grouped task, which opens the real centres;
* after the last round the blocks of all points are labelled in parallel with
  the nearest centre opened before each point.

The result equals the plain sequential loop, but no task ever sees more
than one block, or one key's survivors of one round, and the driver sees only
per-round counts.  Each round's new centres are written to the checkpoint
folder, so a lost executor costs a part of one round.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.draws import uniform_draw
from centroidal.functions.vectors import squared_distance
from centroidal.operators.joins import join_small
from centroidal.operators.point_block import PointBlock
from centroidal.session import scratch_dir

SEED = "seed"
OPENED = "opened"
ASSIGNED = "assigned"
GLOBAL_KEY = "model_key"
SEED_EXTRA = 10
CLOSEST_PAIRS = 10
#: Points of a key in its first stretch, how much further each stretch reaches, and points in a block.
HEAD_ROWS, GROWTH, BLOCK_ROWS = 4096, 8, 25_000
STRETCHES = 12


def direct_phase_length(k: int | None) -> int:
    """Phase length of the direct clusterer: ``max(k, 16)``."""
    return max(30 if k is None else int(k), 16)


def direct_phase_length_col(k_col) -> "F.Column":
    return F.greatest(F.coalesce(k_col, F.lit(30)), F.lit(16)).cast("int")


def two_stage_phase_length(target: int) -> int:
    """Phase length of the two-stage clusterer: ``(max(target, 16) - 11) // 5``."""
    return (max(int(target), 16) - 11) // 5


@dataclass
class OnlineModel:
    """A clustering model per key.

    ``centres``: keys, ``centre_id, opened_seq, is_seed, centre, weight``.
    ``state``: keys, ``k_used, n_centres, f, q, lines, last_seq``.
    """

    keys: list[str]
    centres: DataFrame
    state: DataFrame

    def centre_table(self) -> DataFrame:
        return self.centres.select(*self.keys, "centre_id", "opened_seq", "centre", "weight")

    def state_table(self) -> DataFrame:
        return self.state.select(*self.keys, "k_used", "lines",
                                 F.col("n_centres").alias("centres"), "f", "q")


@dataclass
class OnlineRun:
    """Labels of one batch of points and the model after it."""

    assignments: DataFrame
    model: OnlineModel
    cached: list = field(default_factory=list)
    #: The points as they were clustered: keys, ``seq, features``.
    points: DataFrame | None = None

    def release(self):
        """Drop the run's cached intermediates once its outputs are written."""
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def _no_centres(spark, key_fields) -> DataFrame:
    """An empty table of centres; the limit lets the optimiser leave it out of unions."""
    return spark.createDataFrame([], T.StructType(list(key_fields) + [
        T.StructField("centre_id", T.LongType()),
        T.StructField("opened_seq", T.LongType()),
        T.StructField("is_seed", T.BooleanType()),
        T.StructField("centre", T.ArrayType(T.DoubleType())),
        T.StructField("weight", T.LongType()),
    ])).limit(0)


def _replay_schema(key_fields) -> T.StructType:
    return T.StructType(list(key_fields) + [
        T.StructField("kind", T.StringType()),
        T.StructField("centre_id", T.LongType()),
        T.StructField("opened_seq", T.LongType()),
        T.StructField("is_seed", T.BooleanType()),
        T.StructField("centre", T.ArrayType(T.DoubleType())),
        T.StructField("f", T.DoubleType()),
        T.StructField("q", T.LongType()),
        T.StructField("n_centres", T.LongType()),
        T.StructField("frontier", T.LongType()),
    ])


class ModelTooLarge(RuntimeError):
    """A key's model grew past the configured number of centres."""


def _check_size(n: int, max_centres: int | None, key) -> None:
    if max_centres is not None and n > max_centres:
        raise ModelTooLarge(f"model for key {key} exceeds {max_centres} centres")


def _gate_draw(u, gate_power: int):
    """The factor multiplying ``f`` in the opening test: ``u`` or ``u * u``."""
    return u if gate_power == 1 else u * u


def seeds_cost(seeds: list) -> float:
    """Half the sum of the ten smallest pair ``d2`` among the vectors, ascending."""
    pairs, block = [], PointBlock(seeds)
    for i in range(len(seeds) - 1):
        # The distances of seed i to all later seeds.
        block.best[:] = np.inf
        block.offer(0, seeds[i], i + 1)
        pairs.append(block.best[i + 1:].copy())
    smallest = np.sort(np.concatenate(pairs))[:CLOSEST_PAIRS]
    return float(np.cumsum(smallest)[-1]) / 2.0


def _with_keys(keys, key, columns: dict[str, pa.Array]) -> pa.Table:
    """A table of ``columns`` with the values of a group's keys in front."""
    rows = len(next(iter(columns.values())))
    return pa.table({**{name: pa.repeat(value, rows) for name, value in zip(keys, key, strict=False)}, **columns})


def _make_replay(keys: list[str], cap: int, max_centres: int | None = None):
    """The rule over one key's survivors: what they open, and the state after them.

    Each point knows its nearest centre.  The first one that passes the test opens a centre, which is then
    offered to the later ones.
    """
    def replay(key, points: pa.Table, centres: pa.Table) -> pa.Table:
        opened, states, f, q, n, capped = [], 0, None, 0, 0, None
        if points.num_rows:
            states = 1
            points, centres = points.sort_by("seq"), centres.sort_by("centre_id")
            k_used, n, q, f = (points[c][0].as_py() for c in ("k_used", "n_centres", "q", "f"))
            n_seeds = k_used + SEED_EXTRA
            seqs, draws = points["seq"].to_numpy(), points["u"].to_numpy()
            block, known = PointBlock(points["features"]), centres["centre"].to_pandas().tolist()
            for centre_id, centre in zip(centres["centre_id"].to_pylist(), known, strict=True):
                block.offer(centre_id, centre)
            capped = int(seqs[-1]) if len(seqs) >= cap else None

        def open_centre(at: int, is_seed: bool) -> None:
            centre = block.point(at)
            opened.append((n, int(seqs[at]), is_seed, centre))
            block.offer(n, centre, at + 1)

        i = 0
        while i < points.num_rows:
            if n < n_seeds:
                n += 1
                open_centre(i, True)
                i += 1
                if n == n_seeds:
                    f = seeds_cost([*known, *(centre for *_, centre in opened)][:n_seeds])
                continue
            best = block.best[i:]
            opens = (best > 0) & ((f == 0) | (draws[i:] * f <= best))
            at = int(np.argmax(opens))
            if not opens[at]:
                break
            n += 1
            _check_size(n, max_centres, key)
            f = f or float(best[at])
            open_centre(i + at, False)
            q += 1
            if q >= k_used:
                q, f = 0, f * 10
            i += at + 1
        ids, since, seeds, vectors = zip(*opened, strict=True) if opened else ((), (), (), ())
        none, end = [None] * len(opened), [None] * states
        return _with_keys(keys, key, {
            "kind": pa.array(["centre"] * len(opened) + ["state"] * states, pa.string()),
            "centre_id": pa.array([*ids, *end], pa.int64()), "opened_seq": pa.array([*since, *end], pa.int64()),
            "is_seed": pa.array([*seeds, *end], pa.bool_()), "centre": pa.array([*vectors, *end], pa.list_(pa.float64())),
            "f": pa.array([*none, f][:len(opened) + states], pa.float64()),
            **{name: pa.array([*none, value][:len(opened) + states], pa.int64())
               for name, value in (("q", q), ("n_centres", n), ("frontier", capped))}})

    return replay


def _survivors(points: pa.Table, centres: pa.Table) -> pa.Table:
    """The points of one block that may open a centre; all of them while the key has too few seeds."""
    f = points["f"][0].as_py() if points.num_rows else None
    if f is not None:
        block = PointBlock(points["features"])
        for centre_id, centre in zip(centres["centre_id"].to_pylist(), centres["centre"].to_pandas(), strict=True):
            block.offer(centre_id, centre)
        points = points.filter(pa.array((block.best > 0) & ((f == 0) | (points["u"].to_numpy() * f <= block.best))))
    return points.drop_columns(["block"])


def _make_labels(keys: list[str]):
    roles = pa.array([ASSIGNED, SEED, OPENED])

    def label(key, points: pa.Table, centres: pa.Table) -> pa.Table:
        """Each point's own centre, or the nearest of those opened before it."""
        seqs, own, role, nearest, best = (np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.float64))
        if points.num_rows:
            points, centres = points.sort_by("seq"), centres.sort_by("centre_id")
            seqs, block = points["seq"].to_numpy(), PointBlock(points["features"])
            own, role = np.zeros(len(seqs), np.int64), np.zeros(len(seqs), np.int64)
            for centre_id, since, is_seed, centre in zip(
                    centres["centre_id"].to_pylist(), centres["since"].to_pylist(), centres["is_seed"].to_pylist(),
                    centres["centre"].to_pandas(), strict=True):
                first = int(np.searchsorted(seqs, since, "right"))
                block.offer(centre_id, centre, first)
                if first and seqs[first - 1] == since:
                    own[first - 1], role[first - 1] = centre_id, 1 if is_seed else 2
            nearest, best = block.nearest, block.best
        return _with_keys(keys, key, {
            "seq": pa.array(seqs), "centre_id": pa.array(np.where(own > 0, own, nearest)), "role": pc.take(roles, pa.array(role)),
            "d2": pa.array(np.where(role == 1, 0.0, best))})

    return label


def _dealt(rows: DataFrame, blocks: DataFrame, K: list[str], copied: bool) -> DataFrame:
    """``rows`` with a ``block`` of their key: one by a hash of ``seq``, or a copy in each."""
    joined = join_small(rows, blocks, K)
    number = (F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if copied else
              F.pmod(F.xxhash64("seq"), F.col("blocks")))
    return joined.withColumn("block", number).drop("blocks")


def online_kmeans(points: DataFrame, keys=(), k=30, *, seed: int = 42, stage: int = 0,
                  prior: OnlineModel | None = None, work_dir: str | None = None,
                  head_rows: int = HEAD_ROWS, block_rows: int = BLOCK_ROWS,
                  max_survivors: int = 50_000, default_k: int = 30, gate_power: int = 1,
                  draws: str | None = None, max_centres: int | None = None) -> OnlineRun:
    """Cluster ``points`` (keys..., ``seq``, ``features``) one pass per key.

    ``k`` is the phase length: an int, or a DataFrame of keys and ``k_used``
    (keys missing from it use ``default_k``).  The first ``k + 10`` points of
    a key are its seeds.  ``seq`` must be unique within a key.  Draws are
    ``md5('<seed>:<stage>:<keys>:<seq>')``.  With ``prior``, the run continues
    that model: the points must come after everything it has seen.

    ``head_rows`` points of each key are replayed first; ``block_rows`` and
    ``max_survivors`` bound what one task holds.  None of them changes the answer.

    ``draws`` names a column of caller-supplied draws to use instead of the
    hashed ones.  ``gate_power`` 2 opens with probability
    ``sqrt(min(d2 / f, 1))`` (``u * u * f <= d2``), the second stage of the
    two-stage clusterer.  ``max_centres`` makes the job fail clearly when a
    key's model would grow past that many centres, instead of exhausting
    memory.

    Returns the labels of ``points`` (keys, ``seq, centre_id, role, d2``)
    and the model after them.
    """
    spark = points.sparkSession
    work = work_dir or scratch_dir(spark, "online")
    user_keys = list(keys)
    K = user_keys or [GLOBAL_KEY]
    src = points if user_keys else points.withColumn(GLOBAL_KEY, F.lit(0))

    pts = src.select(*K, F.col("seq").cast("bigint").alias("seq"),
                     F.col("features").cast("array<double>").alias("features"),
                     _gate_draw(F.col(draws).cast("double") if draws else
                                uniform_draw(seed, stage, user_keys, "seq"), gate_power)
                     .alias("u"))
    # The points feed the key sizes, the clustering and the labels, mostly a column or two: written once, they are
    # neither parsed again nor read as slowly as cached rows.
    pts.write.mode("overwrite").parquet(f"{work}/points")
    pts = spark.read.parquet(f"{work}/points")
    key_fields = [pts.schema[c] for c in K]
    shares = [float(GROWTH) ** -j for j in range(STRETCHES, 0, -1)]
    kinfo = pts.groupBy(*K).agg(F.count(F.lit(1)).alias("batch_lines"), F.max("seq").alias("max_seq")).persist()
    # Stretches end at these; the first one is the longest within ``head_rows``.  Most keys need no more than one.
    long_keys = kinfo.filter(F.col("batch_lines") > head_rows).select(*K)
    ends = join_small(pts.select(*K, "seq"), long_keys, K).groupBy(*K).agg(F.percentile_approx("seq", shares, 10000).alias("ends"))
    short = F.size(F.filter(F.array(*map(F.lit, [*shares, 1.0])), lambda s: s * F.col("batch_lines") <= head_rows))
    every = F.concat("ends", F.array("max_seq"))
    sizes, kinfo = kinfo, kinfo.join(ends, K, "left").withColumn("ends", F.coalesce(
        F.slice(every, F.greatest(short, F.lit(1)), F.size(every)), F.array("max_seq")))
    if isinstance(k, DataFrame):
        k_table = k.select(*K, F.col("k_used").cast("int"))
        kinfo = kinfo.join(k_table, K, "left").withColumn(
            "k_new", F.coalesce("k_used", F.lit(int(default_k)))).drop("k_used")
    else:
        kinfo = kinfo.withColumn("k_new", F.lit(int(k)))

    centre_cols = ["centre_id", "opened_seq", "is_seed", "centre", "weight"]
    if prior is None:
        st = kinfo.select(*K, F.col("k_new").alias("k_used"),
                          F.lit(0).cast("bigint").alias("n_centres"),
                          F.lit(None).cast("double").alias("f"),
                          F.lit(0).cast("bigint").alias("q"),
                          F.lit(0).cast("bigint").alias("lines"),
                          F.lit(None).cast("bigint").alias("last_seq"),
                          "batch_lines", "max_seq", "ends")
        prior_centres = _no_centres(spark, key_fields)
        carried = None
    else:
        if not user_keys:
            prior = OnlineModel(K, prior.centres.withColumn(GLOBAL_KEY, F.lit(0)),
                                prior.state.withColumn(GLOBAL_KEY, F.lit(0)))
        ps = prior.state.select(*K, "k_used", "n_centres", "f", "q", "lines", "last_seq")
        st = kinfo.join(ps, K, "left").select(
            *K, F.coalesce("k_used", "k_new").cast("int").alias("k_used"),
            F.coalesce("n_centres", F.lit(0)).cast("bigint").alias("n_centres"),
            "f", F.coalesce("q", F.lit(0)).cast("bigint").alias("q"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            "last_seq", "batch_lines", "max_seq", "ends")
        prior_centres = prior.centres.select(*K, *centre_cols)
        carried = ps.join(kinfo.select(*K), K, "left_anti")

    st = st.withColumn("frontier", F.lit(None).cast("bigint")).cache()
    cached = [sizes, st]
    new_centres, st = _run_rounds(work, K, key_fields, pts, st, prior_centres, prior is not None,
                                  block_rows, max_survivors, max_centres)
    assignments = _label_all(K, key_fields, pts, st, prior_centres, new_centres, block_rows).persist(
        StorageLevel.MEMORY_AND_DISK)
    cached.append(assignments)
    centres_final = prior_centres.unionByName(new_centres)
    counts = assignments.groupBy(*K, "centre_id").agg(F.count(F.lit(1)).alias("batch_weight")).persist()
    cached.append(counts)
    centres_out = (centres_final.join(counts, K + ["centre_id"], "left")
                   .withColumn("weight", F.col("weight") + F.coalesce("batch_weight", F.lit(0)))
                   .drop("batch_weight"))
    state_out = st.select(
        *K, "k_used", "n_centres", "f", "q",
        (F.col("lines") + F.col("batch_lines")).alias("lines"),
        F.greatest(F.coalesce("last_seq", "max_seq"), "max_seq").alias("last_seq"))
    if carried is not None:
        state_out = state_out.unionByName(carried)
    model = OnlineModel(K, centres_out, state_out)
    if not user_keys:
        assignments = assignments.drop(GLOBAL_KEY)
        model = OnlineModel([], model.centres.drop(GLOBAL_KEY), model.state.drop(GLOBAL_KEY))
    return OnlineRun(assignments, model, cached, pts.select(*user_keys, "seq", "features"))


def _run_rounds(work, K, key_fields, pts, st, prior_centres, continued, block_rows, max_survivors, max_centres):
    """Open the centres of all keys, stretch by stretch; returns the new centres and the state after them."""
    spark = pts.sparkSession
    schema = _replay_schema(key_fields)
    replay = _make_replay(K, max_survivors, max_centres)
    fields = ["seq", "features", "u", "f", "q", "k_used", "n_centres"]
    new_centres = _no_centres(spark, key_fields)
    turn = 0
    while True:
        later = F.filter("ends", lambda e: F.col("frontier").isNull() | (e > F.col("frontier")))
        st = st.withColumns({  # a finished key has no next end
            "hi": F.try_element_at(later, F.lit(1)),
            "blocks": F.ceil(F.col("batch_lines") * F.pow(F.lit(float(GROWTH)), 1 - F.size(later)) / block_rows)})
        reach = st.filter("hi is not null").agg(F.count("*").alias("n"), F.max("hi").alias("hi"), F.min(
            F.coalesce("frontier", F.lit(-(1 << 63)))).alias("lo")).first()
        if not reach["n"]:
            return new_centres, st
        if turn:  # plans stay as short as in the first round
            st.write.mode("overwrite").parquet(f"{work}/state_{turn}")
            st = spark.read.parquet(f"{work}/state_{turn}")
        active = st.filter("hi is not null")
        centres = prior_centres.unionByName(new_centres).select(*K, "centre_id", "centre")
        stretch = join_small(pts.filter(F.col("seq").between(reach["lo"], reach["hi"])), active.select(
            *K, "f", "q", "k_used", "n_centres", "frontier", "hi"), K).filter(
            (F.col("seq") <= F.col("hi")) & (F.col("frontier").isNull() | (F.col("seq") > F.col("frontier")))).select(*K, *fields)
        if turn or continued:
            blocks = active.select(*K, "blocks")
            kept = T.StructType([stretch.schema[c] for c in [*K, *fields]])
            stretch = (_dealt(stretch, blocks, K, False).groupBy(*K, "block")
                       .cogroup(_dealt(centres, blocks, K, True).groupBy(*K, "block")).applyInArrow(_survivors, kept))
        place = F.row_number().over(Window.partitionBy(*K).orderBy("seq"))
        survivors = stretch.withColumn("place", place).filter(F.col("place") <= max_survivors).drop("place")
        path = f"{work}/round_{turn}"
        (survivors.groupBy(*K).cogroup(join_small(centres, active.select(*K), K).groupBy(*K))
         .applyInArrow(replay, schema).write.mode("overwrite").parquet(path))
        out = spark.read.parquet(path)
        new_centres = new_centres.unionByName(out.filter("kind = 'centre'").select(
            *K, "centre_id", "opened_seq", "is_seed", "centre", F.lit(0).cast("bigint").alias("weight")))
        after = out.filter("kind = 'state'").select(*K, F.struct("f", "q", "n_centres", "frontier").alias("after"))
        # A key without survivors keeps its state and moves on.
        st = st.join(after, K, "left").select(
            *K, "k_used", *[F.coalesce(f"after.{c}", c).alias(c) for c in ("n_centres", "f", "q")], "lines", "last_seq",
            "batch_lines", "max_seq", "ends", F.coalesce("after.frontier", "hi", "frontier").alias("frontier"))
        turn += 1


def _label_all(K, key_fields, pts, st, prior_centres, new_centres, block_rows) -> DataFrame:
    """Every point's label.  Centres of earlier batches were open for all rows of this one, late arrivals included."""
    blocks = st.select(*K, F.ceil(F.col("batch_lines") / block_rows).alias("blocks"))
    open_ = prior_centres.withColumn("since", F.lit(-(1 << 63))).unionByName(
        new_centres.withColumn("since", F.col("opened_seq"))).select(*K, "centre_id", "since", "is_seed", "centre")
    schema = T.StructType([*key_fields, T.StructField("seq", T.LongType()), T.StructField("centre_id", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("d2", T.DoubleType())])
    return (_dealt(pts.select(*K, "seq", "features"), blocks, K, False).groupBy(*K, "block")
            .cogroup(_dealt(open_, blocks, K, True).groupBy(*K, "block")).applyInArrow(_make_labels(K), schema))


def seed_pairs(seed_centres: DataFrame, keys) -> DataFrame:
    """Every unordered pair of seeds of a key, by centre id, with ``d2``."""
    K = list(keys)
    a = seed_centres.select(*K, F.col("centre_id").alias("a"), F.col("centre").alias("ca"))
    b = seed_centres.select(*K, F.col("centre_id").alias("b"), F.col("centre").alias("cb"))
    return (a.join(b, K).filter(F.col("a") < F.col("b"))
            .select(*K, "a", "b", squared_distance("ca", "cb").alias("d2")))


def initial_cost(seed_centres: DataFrame, keys) -> DataFrame:
    """Half the sum of the ten smallest seed-pair ``d2`` per key, as ``f_init``.

    The ten values are added in ascending order.  Pairs are per key and a key
    has at most ``k + 10`` seeds, so each group is bounded.
    """
    K = list(keys)
    pairs = seed_pairs(seed_centres, K)
    w = Window.partitionBy(*K).orderBy("d2", "a", "b")
    smallest = pairs.withColumn("rn", F.row_number().over(w)).filter(
        F.col("rn") <= CLOSEST_PAIRS)
    return smallest.groupBy(*K).agg(
        (F.aggregate(F.array_sort(F.collect_list("d2")), F.lit(0.0),
                     lambda acc, x: acc + x) / F.lit(2.0)).alias("f_init"))
