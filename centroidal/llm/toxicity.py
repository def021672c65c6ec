"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon, the trees and the isotonic calibration are learned from labelled documents.  The
features are the densities of learned abusive word stems, how often these stand near a second-person
pronoun, and the rates of capitals, punctuation and disguised words; nothing but the text enters a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.partitioning import spread
from centroidal.session import scratch_dir
from centroidal.sources.tables import table

#: Labelled documents that a model learns from, at most: those whose ids have the smallest hashes.
MOST_LABELLED = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
LEAST_DOCUMENTS = 6
STRONG_ODDS, WEAK_ODDS = 12.0, 3.0
NEAR = 5
TREES, DEPTH, SEED = 15, 3, 7
SECOND_PERSON = {"you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "euch", "tu", "toi", "te", "ton", "ta",
                 "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros"}
WORD = re.compile(r"\w+")
DISGUISED = re.compile(r"[^\W\d_][0-9@$!*]+[^\W\d_]")
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def text_features(text: str | None, strong: frozenset[str], weak: frozenset[str]) -> list[float]:
    """The dense features of one whole text; a null text is like an empty one."""
    text = text or ""
    raw, words = text.encode("utf-8", "surrogatepass"), WORD.findall(text.lower())
    a, b, c, d = STEM_LENGTHS
    def places(stems: frozenset[str]) -> list[int]:
        return [i for i, w in enumerate(words) if w[:a] in stems or w[:b] in stems or w[:c] in stems or w[:d] in stems]
    hits, hints = places(strong), places(weak)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    n, size = max(1, len(words)), max(1, len(raw))
    return [len(hits) / n, math.log1p(len(hits)), len(hints) / n, near / n,
            (len(raw) - len(raw.translate(None, UPPER))) / size, (len(raw) - len(raw.translate(None, MARKS))) / size,
            len(DISGUISED.findall(text)) / n, math.log1p(len(words))]


def abusive_stems(labelled: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Word stems much more frequent in toxic documents: strong and weak signs.

    ``labelled`` is the bounded learning set, so the stems found are bounded too.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}_]+")
    stems = F.array_distinct(F.flatten(F.transform(
        words, lambda w: F.array(*[F.substring(w, 1, k) for k in STEM_LENGTHS]))))
    total = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    odds = ((F.sum("toxic") + 0.1) / total["toxic"]) / ((F.sum(1 - F.col("toxic")) + 0.5) / total["clean"])
    found = (spread(labelled).select("toxic", F.explode(stems).alias("stem")).where(F.length("stem") >= STEM_LENGTHS[0])
             .groupBy("stem").agg(F.sum("toxic").alias("n"), odds.alias("odds"))
             .where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("odds") >= WEAK_ODDS)).select("stem", "odds").collect())
    return (frozenset(r["stem"] for r in found if r["odds"] >= STRONG_ODDS),
            frozenset(r["stem"] for r in found if r["odds"] < STRONG_ODDS))


@dataclass
class ToxicityModel:
    """A learned lexicon, its trees and their calibration."""

    strong: frozenset[str]
    weak: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def features(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a vector column ``_features``."""
        strong, weak = self.strong, self.weak

        @F.pandas_udf("array<double>")
        def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in texts:
                yield pd.Series([text_features(t, strong, weak) for t in part])

        return docs.withColumn("_features", array_to_vector(run.asNondeterministic()("text")))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score`` from 0 to 1; a model without both kinds of labels gives 0."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(0.0))
        raw = self.trees.transform(self.features(docs.drop("score"))).withColumn("_p", vector_to_array("_probability")[1])
        made = self.calibration.transform(raw)
        return made.withColumn("score", F.greatest(F.least("_score", F.lit(1.0)), F.lit(0.0))).drop(
            "_features", "_raw", "_probability", "_prediction", "_p", "_score")


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents, a fifth of which only calibrate the scores.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Null ids and labels are left out; of repeated
    ids the highest label counts.
    """
    folder = scratch_dir(docs.sparkSession, "toxicity")
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))  # ids and labels only, so small enough to broadcast
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(f"{folder}/labelled")
    labelled = docs.sparkSession.read.parquet(f"{folder}/labelled")
    if labelled.select("toxic").distinct().count() < 2:
        return ToxicityModel(frozenset(), frozenset(), None, None)
    model = ToxicityModel(*abusive_stems(labelled), None, None)
    model.features(spread(labelled)).select(
        "_features", F.col("toxic").cast("double").alias("toxic"),
        (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(5)) == 0).alias("calibrates")).coalesce(2).write.parquet(f"{folder}/features")
    rows = docs.sparkSession.read.parquet(f"{folder}/features")
    names = {"featuresCol": "_features", "labelCol": "toxic", "predictionCol": "_prediction"}
    learning = rows.where("not calibrates")
    if learning.select("toxic").distinct().count() < 2:  # few labels: the trees need both kinds
        learning = rows
    model.trees = GBTClassifier(**names, maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=SEED).fit(learning)
    model.trees.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    held = model.trees.transform(rows.where("calibrates")).withColumn("_p", vector_to_array("_probability")[1])
    if held.isEmpty():
        held = model.trees.transform(rows).withColumn("_p", vector_to_array("_probability")[1])
    model.calibration = IsotonicRegression(featuresCol="_p", labelCol="toxic", predictionCol="_score").fit(held)
    return model


def is_held_out():
    """A fifth of all ids, by checksum, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of four fifths of the ids."""
    docs = table(spark, data_dir, "documents")
    model = learn_toxicity(docs, table(spark, data_dir, "labels").where(~is_held_out()))
    return model.score(spread(docs.select("doc_id", "text"))).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
