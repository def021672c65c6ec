"""Two-stage online k-means: parallel classifiers and one generator.

Points are taken in chunks in ``seq`` order.  The first chunk ends with the
model's seeds and every later one reaches ``growth`` times as far as all before,
so a table needs few chunks however long it is.  For each chunk:

1. **Classifiers** (parallel, stage 1): every point is compared with its
   key's model as of the end of the previous chunk, joined to the points as
   a small table.  With ``d2`` to its nearest centre and draw ``u1`` it
   becomes a candidate when ``d2 > 0`` and ``u1^p * f <= d2`` (``p = 2`` for
   the square-root gate, ``p = 1`` for the linear one).  Before the model
   has its seeds, every point is a candidate.  Other points are labelled
   with that nearest centre (``stage = 1``).
2. **Generator** (sequential per model, stage 2): the candidates, in ``seq``
   order, run the online rule against the current model with draw ``u2`` and
   the same gate; they seed, open or are assigned (``stage = 2``).
3. The new centres and ``f`` are fed back: the next chunk's classifiers see
   them.

The phase length is ``(max(target, 16) - 11) // 5``.  Chunk boundaries are
part of the answer, since they fix how stale the classifiers' model is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.functions.draws import uniform_draw
from centroidal.operators.joins import join_small
from centroidal.operators.neighbours import nearest_centre
from centroidal.operators.online import (ASSIGNED, GLOBAL_KEY, SEED_EXTRA, OnlineModel,
                                         online_kmeans, two_stage_phase_length)
from centroidal.session import scratch_dir


CANDIDATE = "candidate"
#: Rows in the first chunk when every key has a model of its own.
FIRST_KEYED_CHUNK = 1000


@dataclass
class TwoStageRun:
    """What each stage said (keys, ``seq, centre_id, role, d2, stage``) and the model after it."""

    classified: DataFrame   # stage 1: every point compared with a model, candidates marked as such
    generated: DataFrame    # stage 2: the candidates' final labels
    model: OnlineModel

    @property
    def assignments(self) -> DataFrame:
        """Every point's label once, from the stage that decided it."""
        return self.classified.filter(F.col("role") == ASSIGNED).unionByName(self.generated)


def classify(points: DataFrame, keys, model: OnlineModel | None, *, seed: int = 42,
             gate_power: int = 2) -> DataFrame:
    """Stage 1: keys, ``seq, features, centre_id, d2, candidate``."""
    K = list(keys)
    u = uniform_draw(seed, 1, K, "seq")
    factor = u if gate_power == 1 else u * u
    if model is None:
        return points.select(*K, "seq", "features",
                             F.lit(None).cast("bigint").alias("centre_id"),
                             F.lit(None).cast("double").alias("d2"),
                             F.lit(True).alias("candidate"))
    JK = K or [GLOBAL_KEY]
    centres = model.centres if K else model.centres.withColumn(GLOBAL_KEY, F.lit(0))
    state = model.state if K else model.state.withColumn(GLOBAL_KEY, F.lit(0))
    pts = points if K else points.withColumn(GLOBAL_KEY, F.lit(0))
    cost = state.select(*JK, F.when(F.col("n_centres") >= F.col("k_used") + SEED_EXTRA, F.col("f")).alias("f"))
    near = nearest_centre(pts.select(*JK, "seq", "features"), centres, JK, keep_all=True)
    unsure = F.col("f").isNull() | F.col("d2").isNull() | ((F.col("d2") > 0) & (factor * F.col("f") <= F.col("d2")))
    return join_small(near, cost, JK, how="left").select(
        *K, "seq", "features", F.col("nearest_id").alias("centre_id"), "d2", unsure.alias("candidate"))


def two_stage_step(points: DataFrame, keys, k, model: OnlineModel | None, *,
                   seed: int = 42, gate: str = "sqrt", work_dir: str) -> TwoStageRun:
    """One chunk: classify against ``model``, then run the generator on candidates."""
    spark = points.sparkSession
    K = list(keys)
    gate_power = 2 if gate == "sqrt" else 1

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    gated = classify(points, K, model, seed=seed, gate_power=gate_power).cache()
    role = F.when(F.col("candidate"), CANDIDATE).otherwise(ASSIGNED)
    classified = stored(gated.filter(F.col("centre_id").isNotNull()).select(
        *K, "seq", "centre_id", role.alias("role"), "d2", F.lit(1).alias("stage")), "classified")
    run = online_kmeans(gated.filter("candidate").select(*K, "seq", "features"), K, k, seed=seed, stage=2,
                        prior=model, work_dir=f"{work_dir}/generator", gate_power=gate_power)
    generated = stored(run.assignments.select(
        *K, "seq", "centre_id", "role", "d2", F.lit(2).alias("stage")), "generated")
    after = OnlineModel(K, stored(run.model.centres, "centres"), stored(run.model.state, "state"))
    run.release()
    gated.unpersist()
    return TwoStageRun(classified, generated, after)


def chunk_ends(points: DataFrame, first: int, growth: int) -> list[int]:
    """The ``seq`` of the points at positions ``first``, ``first * growth``, ... and of the last one.

    ``points`` has ``part``, the number of its range of ``seq``.  The driver sees one count per range.
    """
    ranges = points.groupBy("part").agg(F.count("*").alias("n"), F.max("seq").alias("last")).orderBy("part").collect()
    if not ranges:
        raise ValueError("no points to cluster")
    at, before, wanted = first, 0, []
    for r in ranges:
        while at <= before + r["n"]:
            wanted.append((F.col("part") == r["part"]) & (F.col("place") == at - before))
            at *= growth
        before += r["n"]
    ends = {max(r["last"] for r in ranges)}
    if wanted:
        place = F.row_number().over(Window.partitionBy("part").orderBy("seq"))
        found = points.select("part", "seq", place.alias("place")).filter(reduce(lambda a, b: a | b, wanted))
        ends |= {r["seq"] for r in found.select("seq").collect()}
    return sorted(ends)


def two_stage_kmeans(points: DataFrame, target: int = 50, *, keys=(), k=None,
                     seed: int = 42, gate: str = "sqrt", first_chunk: int | None = None,
                     growth: int = 4, work_dir: str | None = None) -> TwoStageRun:
    """Cluster ``points`` (keys..., ``seq, features``) with the two-stage scheme.

    ``k`` overrides the phase length (an int or a DataFrame of keys and
    ``k_used``); by default it follows from ``target``.  Chunks end at the points
    at positions ``first_chunk``, ``first_chunk * growth`` and so on in ``seq`` order, the
    same for every key.  A single model's first chunk is its seeds, unless stated.
    """
    spark = points.sparkSession
    work = work_dir or scratch_dir(spark, "two-stage")
    K = list(keys)
    k = two_stage_phase_length(target) if k is None else k
    first = first_chunk or (FIRST_KEYED_CHUNK if K else k + SEED_EXTRA)
    (points.select(*K, F.col("seq").cast("bigint"), F.col("features").cast("array<double>"))
     .repartitionByRange("seq").sortWithinPartitions("seq").withColumn("part", F.spark_partition_id())
     .write.mode("overwrite").parquet(f"{work}/points"))
    pts = spark.read.parquet(f"{work}/points")
    model, steps, start = None, [], None
    for n, end in enumerate(chunk_ends(pts, first, growth)):
        chunk = pts.filter(F.col("seq") <= end)
        if start is not None:
            chunk = chunk.filter(F.col("seq") > start)
        steps.append(two_stage_step(chunk.drop("part"), K, k, model, seed=seed, gate=gate, work_dir=f"{work}/chunk_{n}"))
        model, start = steps[-1].model, end
    return TwoStageRun(reduce(DataFrame.unionByName, [s.classified for s in steps]),
                       reduce(DataFrame.unionByName, [s.generated for s in steps]), model)
