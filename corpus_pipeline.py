"""From raw documents to a training mixture, one stage after the other.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the
columns of ``documents``; the last one adds how it chose.  ``run`` writes every stage as a table in the shared
checkpoint folder, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm import decontamination, mixture, pseudonyms, simhash, toxicity
from centroidal.session import scratch_dir
from centroidal.sources.tables import table


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` as a table with a ``_row`` of its own for each row, since doc_ids may repeat or be null."""
    folder = scratch_dir(docs.sparkSession, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half; learned from the labels of these documents."""
    model = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels").where(~toxicity.is_held_out()))
    kept = model.score(docs.withColumnRenamed("score", "_own_score")).where("score < 0.5")
    return kept.drop("score").withColumnRenamed("_own_score", "score").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, or one without an id if none has any."""
    rows = with_row_ids(docs)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
             .groupBy("component_id").agg(F.min(order)["_row"].alias("_row")))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    rows = with_row_ids(docs)
    found = decontamination.benchmark_overlap(rows.select(F.col("_row").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return rows.join(found.where(decontamination.is_contaminated()).select(F.col("doc_id").alias("_row")), "_row",
                     "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data under pseudonyms and ``n_chars`` of the new text."""
    hidden = pseudonyms.pseudonymise(docs.withColumnRenamed("n_replaced", "_own_n_replaced"), pseudonyms.pseudonym_key(spark))
    hidden = hidden.drop("n_replaced").withColumnRenamed("_own_n_replaced", "n_replaced")
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with evened-out sources, languages and topics."""
    return mixture.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mixture made from the ``documents`` table of ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
