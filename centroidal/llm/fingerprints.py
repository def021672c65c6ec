"""Document fingerprints by consistent weighted sampling.

Every word of a text weighs as much as it occurs.  For each of the fingerprint's samples, a word's
gamma variates and offset come from hashes of the word alone, so two texts pick the same
(word, quantised weight) with a probability equal to their generalised Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.operators.partitioning import spread
from centroidal.sources.tables import table

#: The likeness of two texts has a standard error of at most 0.5 / sqrt(SAMPLES).
SAMPLES = 32
ROWS_PER_BUCKET = 1000
MOST_BUCKETS = 4096
UNIT = 1 << 21
BETWEEN = r"[\x20\x09-\x0D]+"


def _uniform(h: Column, part: int) -> Column:
    """One of three uniform numbers between 0 and 1 held in a 64-bit hash."""
    return (F.shiftrightunsigned(h, 21 * part).bitwiseAND(F.lit(UNIT - 1)) + 0.5) / UNIT


def sampled(words: DataFrame, keys: list[str], counts: list[str], samples: int) -> DataFrame:
    """For each group of ``keys``, the sampled 32-bit ``(word, weight)`` hashes of each weight column.

    ``words`` has a word hash ``h`` and a non-negative weight per column of ``counts``.  A group whose weights are all
    zero in a column gets zeros there; a group without rows gets no row.
    """
    drawn = words.select(*keys, *counts, F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("k"), "h")
    drawn = drawn.select(*keys, *counts, "k", F.xxhash64("h", "k").alias("one"))
    drawn = drawn.select(*keys, *counts, "k", "one", F.xxhash64("one").alias("two"))
    drawn = drawn.select(
        *keys, *counts, "k", "one", _uniform(F.col("one"), 2).alias("offset"),
        (-F.ln(_uniform(F.col("one"), 0) * _uniform(F.col("one"), 1))).alias("scale"),            # Gamma(2, 1)
        F.ln(-F.ln(_uniform(F.col("two"), 0) * _uniform(F.col("two"), 1))).alias("height"))       # log of Gamma(2, 1)
    drawn = drawn.select(*keys, *counts, "k", "one", "offset", "scale", "height", *[
        F.floor(F.ln(F.col(c).cast("double")) / F.col("scale") + F.col("offset")).alias(f"{c}_step") for c in counts])

    def packed(c: str) -> Column:
        # The rank above, the picked hash below: the smallest number carries both.
        rank = F.col("height") - F.col("scale") * (F.col(f"{c}_step") - F.col("offset") + 1)
        picked = F.shiftright(F.col("one"), 8) + F.col(f"{c}_step") * 0x9E3779B1
        return F.floor((rank + 64) * (1 << 24)) * (1 << 32) + picked.bitwiseAND(F.lit(0xFFFFFFFF))

    smallest = drawn.groupBy(*keys, "k").agg(*[F.min(F.when(F.col(c) > 0, packed(c))).alias(c) for c in counts])
    ordered = F.array_sort(F.collect_list(F.struct("k", *counts)))
    return smallest.groupBy(*keys).agg(ordered.alias("all")).select(*keys, *[
        F.transform(f"all.{c}", lambda x: F.coalesce(x.bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0).cast("bigint"))).alias(c)
        for c in counts])


def likeness(a: str, b: str) -> Column:
    """The share of samples on which two fingerprints agree."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda s, x: s + x) / F.size(a)


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of doc_id, each ending with a copy of the next range's first rows.

    Adds ``bucket``, ``turn`` (1 for the first document that follows the last one) and ``extra`` (true for the copies).
    Within a bucket, ``turn, doc_id`` is the order; documents without an id have a bucket of their own.
    """
    size = docs.agg(F.count("doc_id").alias("n"), F.min("doc_id").alias("low")).first()
    n = min(MOST_BUCKETS, size["n"] // ROWS_PER_BUCKET + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10 * MOST_BUCKETS)).first()[0] or []
    cuts = sorted({c for c in cuts if c > size["low"]}) if n > 1 else []
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda c: c <= F.col("doc_id")))
    place = lambda bucket, turn, extra: F.struct(
        F.lit(bucket).cast("int").alias("bucket") if isinstance(bucket, int) else bucket.cast("int").alias("bucket"),
        F.lit(turn).alias("turn"), F.lit(extra).alias("extra"))
    places = F.when(F.col("doc_id").isNull(), F.array(place(-1 - F.pmod(F.xxhash64("text"), F.lit(n)), 0, False))).otherwise(
        F.array_compact(F.array(
            place(own, 0, False), F.when(F.array_contains(bounds, F.col("doc_id")), place(own - 1, 0, True)),
            F.when(F.col("doc_id") == F.lit(size["low"]), place(len(cuts), 1, True)))))
    placed = docs.select("*", F.explode(places).alias("place")).select("*", "place.*").drop("place")
    return placed.where("bucket is not null")  # always so; said here, it lets joins on the bucket share one shuffle


def edited_fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of each text, of its edited text, and how alike they and the next text are.

    The edited text has its last quarter of code points replaced by the first as many, or
    all, of the next document by doc_id; the first follows the last.  Words are runs of anything but ASCII white space.
    A null text is empty; texts without words have a fingerprint of zeros and are alike.  Rows with equal doc_id
    follow each other in the order of their texts.  A row without a doc_id has no next document (an empty text).
    """
    docs = spread(docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("bucket").orderBy("turn", "doc_id", "text", "extra")
    after = F.when(F.col("doc_id").isNull(), "").otherwise(F.coalesce(F.lead("text").over(order), F.lit("")))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    rows = in_order(docs).select("*", F.row_number().over(order).alias("row"), after.alias("after"))
    rows = rows.select("bucket", "row", "doc_id", "extra", n.cast("bigint").alias("n_chars"), "text", F.concat(
        F.substring("text", F.lit(1), n - quarter), F.substring("after", F.lit(1), quarter)).alias("edited"))
    facts = rows.select("bucket", "row", "doc_id", "extra", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    # Groupings that start with the bucket need no further shuffle of the texts.
    body = rows.select("bucket", "row", F.explode(F.array(
        F.struct(F.lit(1).alias("mine"), F.lit(0).alias("edits"), F.col("text").alias("body")),
        F.struct(F.lit(0).alias("mine"), F.lit(1).alias("edits"), F.col("edited").alias("body")))).alias("v"))
    words = body.select("bucket", "row", "v.mine", "v.edits", F.explode(F.split("v.body", BETWEEN)).alias("word"))
    counts = words.where("word <> ''").groupBy("bucket", "row", F.xxhash64("word").alias("h")).agg(
        F.sum("mine").alias("mine"), F.sum("edits").alias("edits"))
    prints = sampled(counts, ["bucket", "row"], ["mine", "edits"], samples)
    empty = F.array_repeat(F.lit(0).cast("bigint"), samples)
    found = facts.join(prints, ["bucket", "row"], "left").withColumns({
        "mine": F.coalesce("mine", empty), "edits": F.coalesce("edits", empty)})
    following = F.when(F.col("doc_id").isNull(), empty).otherwise(
        F.coalesce(F.lead("mine").over(Window.partitionBy("bucket").orderBy("row")), empty))
    return found.withColumn("following", following).where(~F.col("extra")).select(
        "doc_id", "n_chars", "edited_sha256", F.col("mine").alias("samples"), F.col("edits").alias("edited_samples"),
        likeness("mine", "edits").alias("near_edited"), likeness("mine", "following").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, its edited text's, and their likeness."""
    found = edited_fingerprints(table(spark, data_dir, "documents"))
    text = lambda c: F.array_join(F.transform(c, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
    return found.select("doc_id", "n_chars", "edited_sha256", text("samples").alias("fingerprint"),
                        text("edited_samples").alias("edited_fingerprint"), "near_edited", "near_next")
