"""Licence statements in documents, found through a positional index of rare words.

Licence templates are indexed by word and position.  A document is looked up by
the templates' rarest words (highest inverse document frequency over all documents); a
hit fixes where the template would start, its other words are compared at the same
relative positions, and the mandatory key phrase must stand there in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.operators.partitioning import spread
from centroidal.session import scratch_dir
from centroidal.sources.tables import table

#: Label, template and its mandatory key phrase.  A template that equals its key phrase is a plain mention.
TEMPLATES = [
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("cc-by", "licensed under cc by", "cc by"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by", "creative commons attribution license", "creative commons attribution"),
    ("mpl-2.0", "mozilla public license version 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
]
MENTIONS = ["mit", "apache", "gpl"]
LEAST_COVER = 0.8
ANCHORS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: str) -> F.Column:
    """Runs of ASCII letters, digits and other characters beyond ASCII; an empty array for none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def mentions_any(words: list[str]) -> F.Column:
    return F.col("text").rlike("(?i)" + "|".join(sorted(words)))


def template_index(docs: DataFrame, templates: list[tuple[str, str, str]]) -> DataFrame:
    """Postings ``(word, at, template, ...)`` of each template's rarest words over all ``docs``."""
    spark = docs.sparkSession
    words = sorted({w for _, text, _ in templates for w in text.split()})
    lowered = F.translate("text", UPPER, LOWER)
    found = F.array_distinct(F.regexp_extract_all(lowered, F.lit(
        r"(?<![a-z0-9\x80-\x{10FFFF}])(" + "|".join(words) + r")(?![a-z0-9\x80-\x{10FFFF}])"), F.lit(1)))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count()
    rows = [(n, label, text.split(), key.split(), text.split().index(key.split()[0]) if f" {key} " not in f" {text} "
             else len(text[:f" {text} ".index(f" {key} ")].split())) for n, (label, text, key) in enumerate(templates)]
    frame = spark.createDataFrame(rows, "template int, label string, words array<string>, key array<string>, key_at int")
    weighted = frame.select("template", F.posexplode("words").alias("at", "word")).join(
        F.broadcast(counts), "word", "left").select(
        "template", "at", "word", (1 / F.log(F.coalesce("count", F.lit(0)) + 2.0)).alias("weight"))
    rank = F.row_number().over(Window.partitionBy("template").orderBy(F.desc("weight"), "at"))
    weights = F.transform(F.array_sort(F.collect_list(F.struct("at", "weight"))), lambda x: x["weight"])
    return (weighted.withColumn("rank", rank).where(F.col("rank") <= ANCHORS)
            .join(weighted.groupBy("template").agg(weights.alias("weights")), "template").join(frame, "template")
            .select("word", "at", "template", "label", "words", "key", "key_at", "weights"))


def licence_places(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES) -> tuple[DataFrame, DataFrame]:
    """``(row_id, doc_id, n_words)`` of every row, and ``(row_id, template, label, start, cover)`` of every place.

    ``start`` counts words from 0.  ``cover`` is the share of the template's word weights that
    stand at their relative positions.  Only A-Z are lower-cased.  A null text has no words; null and
    repeated doc_ids stay rows of their own.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "licences")
    docs = spread(docs.select("doc_id", "text"))
    template_index(docs, templates).coalesce(1).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    anchors = [r["word"] for r in index.select("word").distinct().collect()]  # two words a template
    reach = max(len(text.split()) for _, text, _ in templates)
    lowered = F.transform("words", lambda w: F.translate(w, UPPER, LOWER))
    hits = F.filter(F.transform("lowered", lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())
    context = lambda i: F.struct(
        i.alias("at_word"), F.slice("lowered", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach).alias("near"))
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                       F.coalesce(mentions_any(anchors), F.lit(False)).alias("may"), text_words("text").alias("words"))
    rows = rows.select("row_id", "doc_id", F.size("words").cast("bigint").alias("n_words"),
                       F.when(F.col("may"), lowered).alias("lowered"))
    rows.select("row_id", "doc_id", "n_words", F.transform(hits, context).alias("hits")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    first = F.greatest(F.col("at_word") - reach, F.lit(0))
    seen = rows.select("row_id", F.inline("hits")).withColumn("word", F.col("near")[F.col("at_word") - first])
    found = seen.join(index, "word").withColumn("start", F.col("at_word") - F.col("at")).withColumn(
        "from", F.col("start") - first)
    aligned = F.zip_with(F.transform("words", lambda w, i: F.get("near", F.col("from") + i) == w), "weights",
                         lambda same, weight: F.when(same, weight).otherwise(0.0))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    found = found.where((F.col("start") + F.col("key_at") >= 0) & (
        F.slice("near", F.greatest(F.col("from") + F.col("key_at"), F.lit(0)) + 1, F.size("key")) == F.col("key")))
    places = found.select("row_id", "template", "label", F.col("start").cast("bigint").alias("start"),
                          (total(aligned) / total("weights")).alias("cover")).where(F.col("cover") >= LEAST_COVER)
    return rows.drop("hits"), places.distinct()


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence mentions, all licence labels and the best template's score."""
    rows, places = licence_places(table(spark, data_dir, "documents"))
    base = F.col("template") < len(MENTIONS)
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = places.groupBy("row_id").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), labels(F.when(base, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"), F.least(F.max("cover"), F.lit(1.0)).alias("score"))
    return rows.join(found, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
