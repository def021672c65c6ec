"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic.  The cells' token weights are raked until every
margin has its target share; each document is then kept with a probability that follows its cell's weight.
Cells too scarce for their weight are kept whole, so that they do not thin the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.session import scratch_dir
from centroidal.sources.tables import table

DIMENSIONS = ["source", "lang", "topic"]
TEMPERATURE = 0.8
SEED = 20
#: The least share of all tokens that a mixture keeps.
LEAST_KEPT = 0.6
SWEEPS, MOST_ROUNDS, TOLERANCE = 4, 12, 1e-4
#: A text's topic is the first whose pattern it contains.
TOPICS = [("licensing", r"(?i)licen[sc]e|copyright|warranty"), ("contacts", r"[A-Za-z0-9]@[A-Za-z0-9]|\+[0-9]{1,3} ?\("),
          ("records", r"[0-9]{4}")]


def topic() -> Column:
    """The text's topic by its wording; ``prose`` without any sign, also for null."""
    return reduce(lambda rest, t: F.when(F.col("text").rlike(t[1]), t[0]).otherwise(rest), reversed(TOPICS), F.lit("prose"))


def n_tokens() -> Column:
    """Words between ASCII white space, one at least."""
    return F.size(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")).cast("bigint")


def tempered_targets(cells: DataFrame, temperature: float) -> DataFrame:
    """``(dimension, value, share)``: today's token shares, evened out by a power below 1."""
    long = cells.select("tokens", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])).alias("m"))
    return long.groupBy("m.dimension", "m.value").agg(F.pow(F.sum("tokens").cast("double"), F.lit(temperature)).alias("share"))


def rake(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``cells`` with a ``weight`` whose sums over each dimension's values have the target shares.

    Targets of values without tokens are left out and the others scaled to 1; cells with a value that
    has no target get weight 0.  Raking ends when every margin is within ``TOLERANCE`` of its
    share, or after ``MOST_ROUNDS`` rounds where the cells allow no full fit.
    """
    spark = cells.sparkSession
    folder = scratch_dir(spark, "mixture")
    for d in DIMENSIONS:
        share = targets.where(F.col("dimension") == d).groupBy(F.col("value").alias(d)).agg(
            F.sum("share").cast("double").alias(f"{d}_share"))
        there = share.join(cells.select(d).distinct(), d)
        total = there.agg(F.sum(f"{d}_share").alias("total"))
        cells = cells.join(there.crossJoin(F.broadcast(total)).select(d, (F.col(f"{d}_share") / F.col("total")).alias(
            f"{d}_share")), d, "left").na.fill(0.0, [f"{d}_share"])
    everything = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    wanted = reduce(lambda a, b: a & b, [F.col(f"{d}_share") > 0 for d in DIMENSIONS])
    cells = cells.withColumn("weight", F.when(wanted, F.col("tokens") / everything).otherwise(0.0))
    for step in range(MOST_ROUNDS):
        for _ in range(SWEEPS):
            for d in DIMENSIONS:
                margin = F.sum("weight").over(Window.partitionBy(d))
                cells = cells.withColumn("weight", F.when(margin > 0, F.col("weight") * F.col(f"{d}_share") / margin)
                                         .otherwise(0.0))
        cells.coalesce(1).write.parquet(f"{folder}/{step}")
        cells = spark.read.parquet(f"{folder}/{step}")
        off = [F.max(F.abs(F.col(f"{d}_sum") - F.col(f"{d}_share"))) for d in DIMENSIONS]
        sums = cells.where("weight > 0").select("*", *[F.sum("weight").over(Window.partitionBy(d)).alias(f"{d}_sum") for d in DIMENSIONS])
        if (sums.agg(F.greatest(*off)).first()[0] or 0) <= TOLERANCE:
            break
    return cells.select(*DIMENSIONS, "tokens", "weight")


def keep_probabilities(fitted: DataFrame, least_kept: float) -> DataFrame:
    """``fitted`` with each cell's ``probability``: a common factor times weight per token, 1 at most.

    The factor is the smallest that keeps a cell whole and ``least_kept`` of the tokens of all cells with a weight.
    """
    ratio = F.col("weight") / F.col("tokens")
    everything = Window.partitionBy(F.lit(0))
    up_to = everything.orderBy("ratio", *DIMENSIONS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = fitted.where("weight > 0").withColumn("ratio", ratio)
    # The factor if just the cells after this one were kept whole; it is largest where that is so.
    cells = cells.withColumn("factor", (F.sum("tokens").over(up_to) - (1 - least_kept) * F.sum("tokens").over(everything))
                             / F.sum("weight").over(up_to))
    factor = F.greatest(F.max("factor").over(everything), 1 / F.max("ratio").over(everything))
    return cells.select(*DIMENSIONS, "tokens", "weight", F.least(F.lit(1.0), factor * F.col("ratio")).alias("probability"))


def mix(docs: DataFrame, targets: DataFrame | None = None, temperature: float = TEMPERATURE, seed: int = SEED,
        least_kept: float = LEAST_KEPT) -> DataFrame:
    """The documents that are kept, with ``topic``, ``n_tokens`` and ``probability``.

    ``targets`` has ``(dimension, value, share)``; without it, today's shares are evened out by ``temperature``.
    About ``least_kept`` of the tokens stay, or more where the targets allow it; cells that are too scarce for their
    target are kept whole and the others make up for them.
    A null source or language counts as the empty string.  Whether a document
    stays is a hash of its id, text and the seed, so equal rows stay or go together.  Columns of ``docs`` named
    like the new ones are replaced.
    """
    marked = docs.drop("topic", "n_tokens", "probability").withColumns({"topic": topic(), "n_tokens": n_tokens()})
    keys = [F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"), "topic"]
    folder = scratch_dir(docs.sparkSession, "cells")
    marked.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")).coalesce(1).write.parquet(folder)
    cells = docs.sparkSession.read.parquet(folder)
    fitted = rake(cells, tempered_targets(cells, temperature) if targets is None else targets)
    kept = keep_probabilities(fitted, least_kept).select(*[F.col(d).alias(f"cell_{d}") for d in DIMENSIONS], "probability")
    kept.coalesce(1).write.parquet(f"{folder}-kept")
    kept = docs.sparkSession.read.parquet(f"{folder}-kept")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    on = [F.coalesce(F.col(d), F.lit("")) == F.col(f"cell_{d}") for d in DIMENSIONS]
    return marked.join(kept, on).where(draw < F.col("probability")).drop(*[f"cell_{d}" for d in DIMENSIONS])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture with evened-out sources, languages and topics."""
    return mix(table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "topic", "n_tokens", "probability")
