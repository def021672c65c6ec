"""Removal of passages that an earlier document already has, by level-wise doubling.

Windows that several documents share at one length alone are extended to twice that length, up to
the length asked for; longer windows would cover no further words.  The first level looks only at
the windows with the smallest hash of their surroundings, of which every longer shared window holds one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.words import WHITE_SPACE, WordBatch, batches, local_minima
from centroidal.sources.tables import table

SPAN = 13
SHORTEST = 4
#: Hash bits that earlier levels leave out: a chance match there only makes a candidate for the next level.
SPARED_BITS = np.uint64(16)


def levels(span: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths from short to ``span``, each at most twice the one before."""
    lengths = [span]
    while lengths[0] > 2 * shortest - 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _keys(hashes: np.ndarray, last: bool) -> np.ndarray:
    """What a level's windows are compared by."""
    return (hashes if last else hashes >> SPARED_BITS).view(np.int64)


def _marked(batch: WordBatch, hashes: np.ndarray, marks: list[np.ndarray | None], last: bool = False) -> np.ndarray:
    """Which words start a window whose hash is among their own text's marks."""
    out, hashes = np.zeros(len(hashes), bool), _keys(hashes, last)
    for i, known in enumerate(marks):
        if known is not None and len(known):
            part = slice(batch.first[i], batch.first[i + 1])
            out[part] = np.isin(hashes[part], np.asarray(known, np.int64))
    return out


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each value and the ``span - 1`` after it."""
    padded = np.concatenate([values, np.full(span - 1, ~np.uint64(0))])
    out = padded[:len(values)].copy()
    for i in range(1, span):
        np.minimum(out, padded[i:i + len(values)], out=out)
    return out


def candidates(batch: WordBatch, marks: list[np.ndarray | None], lengths: list[int], level: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a level's windows, and which of them could still be shared."""
    hashes, whole = batch.windows(lengths[level])
    span = lengths[1] - lengths[0] + 1 if len(lengths) > 1 else 1
    if level == 0:
        return hashes, local_minima(hashes, span)
    shorter, _ = batch.windows(lengths[level - 1])
    if level == 1:
        return hashes, whole & _marked(batch, _smallest(shorter, span), marks)
    shared = _marked(batch, shorter, marks)
    step = lengths[level] - lengths[level - 1]
    return hashes, whole & shared & np.concatenate([shared[step:], np.zeros(min(step, len(shared)), bool)])


def by_batch(rows: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work(batch, frame)`` to small batches of whole texts."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in batches(texts):
                yield work(WordBatch(texts[part], WHITE_SPACE, False), frame.iloc[part])

    return rows.mapInPandas(run, schema)


def level_windows(rows: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """``(doc_id, hash)``: each document's distinct windows of a level that could be shared."""
    def work(batch: WordBatch, frame: pd.DataFrame) -> pd.DataFrame:
        hashes, chosen = candidates(batch, frame["marks"].tolist(), lengths, level)
        found = pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[batch.text_of[chosen]],
                              "hash": _keys(hashes[chosen], level == len(lengths) - 1)})
        return found.sort_values(["hash", "doc_id"]).drop_duplicates()  # in order, they compress better

    return by_batch(rows.where("copied is not true").select("doc_id", "text", "marks"), work,
                    "doc_id bigint, hash bigint")


def shared_windows(windows: DataFrame, last: bool) -> DataFrame:
    """``(doc_id, marks)``: windows that another document has, on the ``last`` level one with a smaller doc_id."""
    owners = windows.groupBy("hash")
    if last:
        shared = windows.join(owners.agg(F.min("doc_id").alias("low")), "hash").where("doc_id > low")
    else:
        several = owners.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        shared = windows.join(several.select("hash"), "hash")
    return shared.groupBy("doc_id").agg(F.collect_list("hash").alias("marks"))


def remove_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    A word goes when it lies in ``span`` consecutive words that also stand in a document with a smaller
    doc_id, as the texts came in.  ``kept`` joins the other words, unchanged, by one space.  Words are runs of
    anything but ASCII white space; null and empty texts have none.  A row without a doc_id stays whole and removes nothing; rows
    that share a doc_id remove nothing from each other.  Exact copies of an earlier text are settled by a digest of the whole text.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Every join below deals out the same rows by doc_id, so that Spark shuffles the texts once.
    nameless, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
    digests = docs.select("doc_id", digest.alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_copy"), F.max("doc_id").alias("last_copy")).where(
        "first_copy < last_copy")
    copies = digests.join(first, "digest").where("doc_id > first_copy").groupBy("doc_id").agg(F.collect_set("digest").alias("copies"))
    lengths, marks = levels(span), None
    whole = docs.join(copies, "doc_id", "left").select("doc_id", "text", F.when(
        F.col("copies").isNotNull(), F.array_contains("copies", digest)).otherwise(False).alias("copied"))
    for level in range(len(lengths)):
        rows = whole.withColumn("marks", F.lit(None).cast("array<bigint>")) if marks is None else whole.join(marks, "doc_id")
        marks = shared_windows(level_windows(rows, lengths, level), level == len(lengths) - 1)

    def cut(batch: WordBatch, frame: pd.DataFrame) -> pd.DataFrame:
        hashes, _ = batch.windows(span)
        starts = np.flatnonzero(_marked(batch, hashes, frame["marks"].tolist(), True))
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + span, -1)
        gone, rows = np.cumsum(change)[:-1] > 0, []
        for i, (low, high, text, copied) in enumerate(zip(
                batch.first[:-1], batch.first[1:], frame["text"], frame["copied"], strict=True)):
            words, out = (text or "").encode("utf-8", "surrogatepass").split(), gone[low:high]
            if copied and high - low >= span:
                out = np.ones(high - low, bool)
            kept = [w for w, x in zip(words, out.tolist(), strict=True) if not x] if out.any() else words
            rows.append((int(high - low), int(out.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
        made = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
        made.insert(0, "doc_id", frame["doc_id"].tolist())
        return made

    # As strings, ids next to nulls stay whole numbers in pandas.
    last = whole.join(marks, "doc_id", "left").select(
        F.col("doc_id").cast("string"), "text", F.coalesce("copied", F.lit(False)).alias("copied"), "marks")
    last = last.union(nameless.select(F.lit(None), "text", F.lit(False), F.lit(None)))
    return by_batch(last, cut, "doc_id string, n_words bigint, n_removed bigint, kept string").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are repeats, and a digest of the rest."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
