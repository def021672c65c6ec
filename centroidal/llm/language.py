"""The language of every text, by a convolutional network over its bytes.

The network learns from windows of labelled texts and reads whole texts window by window; a text's language has the
highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.byte_network import WINDOW, ByteNetwork, cut, train
from centroidal.llm.words import batches
from centroidal.operators.partitioning import spread
from centroidal.sources.tables import table

#: A network learns from about so many labelled texts of each language, and knows the most frequent languages only.
MOST_OF_LANGUAGE, MOST_LANGUAGES = 600, 100
#: Windows that it sees of one text, at most, evenly spaced.
MOST_WINDOWS = 6
PASSES, SEED = 4, 11
UNDETERMINED = "und"


def learn_languages(docs: DataFrame) -> ByteNetwork | None:
    """A network for the values of ``lang``, from labelled rows of ``docs``; none without labels.

    Rows without a label or a letter are left out.  Spark's driver gets about ``MOST_OF_LANGUAGE`` texts of
    ``MOST_WINDOWS`` windows for each of ``MOST_LANGUAGES`` languages; repeated rows count once.
    """
    labelled = docs.where("lang is not null").where(has_letter()).select(
        "lang", "text", F.xxhash64("doc_id", "text", "lang").alias("key"))
    shares = labelled.groupBy("lang").agg((MOST_OF_LANGUAGE / F.count("*")).alias("share")).orderBy("share", "lang").limit(
        MOST_LANGUAGES)
    # Hashes are spread evenly, so the lowest ones are about as many as wanted, without sorting a language's rows.
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod("key", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    step = F.greatest(F.lit(WINDOW), F.ceil(F.length("text") / MOST_WINDOWS)).cast("int")
    starts = F.sequence(F.lit(1), F.length("text"), step)
    rows = chosen.select(
        "key", "lang", F.transform(starts, lambda at: F.substring("text", at, F.lit(WINDOW))).alias("parts")).dropDuplicates(
        ["key"]).orderBy("key").collect()
    if not rows:
        return None
    classes = sorted({r["lang"] for r in rows})
    parts = [(part.encode("utf-8", "surrogatepass").lower()[:WINDOW], classes.index(r["lang"])) for r in rows for part in r["parts"]]
    return train(cut([p for p, _ in parts])[0], np.array([label for _, label in parts]), classes, PASSES, SEED)


def has_letter():
    """Whether the text has a letter of any script; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its mean probability ``score``.

    Texts that are null or have no letter, and all texts without a network, are undetermined with a score of 0.
    Whole texts are read, however long.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.pandas_udf("lang string, score double")
    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in series:
            texts, means = column.tolist(), []
            for part in batches(texts):
                # A text without a byte gets one window all the same.
                raw = [(t or " ").encode("utf-8", "surrogatepass").lower() for t in texts[part]]
                windows, first = cut(raw)
                full = np.count_nonzero(windows, axis=1)[:, None] + 1e-6
                sums = np.add.reduceat(network.probabilities(windows) * full, first[:-1])
                means.append(sums / np.add.reduceat(full, first[:-1]))
            found = np.concatenate(means) if means else np.zeros((0, len(network.classes)))
            yield pd.DataFrame({"lang": np.array(network.classes, object)[found.argmax(axis=1)],
                                "score": np.clip(found.max(axis=1), 0, 1).astype(float)})

    told = docs.withColumn("_found", run.asNondeterministic()("text"))
    return told.withColumns({
        "lang_pred": F.when(has_letter(), F.col("_found.lang")).otherwise(UNDETERMINED),
        "score": F.when(has_letter(), F.col("_found.score")).otherwise(0.0)}).drop("_found")


def is_held_out():
    """A quarter of all ids, by checksum, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    network = learn_languages(docs.where(~is_held_out()))
    return predict_languages(spread(docs.select("doc_id", "text")), network).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
