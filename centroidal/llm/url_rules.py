"""Allow and block rules for URLs, found by hashed host and path expressions.

A rule names a host and the start of a path.  Every distinct URL is expanded into its host
suffixes combined with its path prefixes, in the shapes that rules have.  Expressions and
rules meet on a short hash prefix, the full digests confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.sources.tables import table

PREFIX_DIGITS = 8
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_host() -> F.Column:
    """The part after ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract("url", r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path() -> F.Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract("url", r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host, path) -> F.Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _expressions(shapes) -> F.Column:
    """Digests of a URL's host suffixes with its path prefixes, one for each of ``shapes`` that it is long enough for."""
    if not shapes:
        return F.array().cast("array<string>")
    known = F.arrays_zip(F.lit([s["labels"] for s in shapes]).alias("labels"), F.lit([s["letters"] for s in shapes]).alias("letters"))
    fits = F.filter(known, lambda s: (F.size(F.split("host", "[.]")) >= s["labels"]) & (F.length("path") >= s["letters"]))
    return F.transform(fits, lambda s: _digest(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.substring("path", F.lit(1), s["letters"])))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_digits: int = PREFIX_DIGITS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, one row per input row.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's.  The longest fitting
    rule decides; of equally long ones the one with the longer host, then a block.  Without a
    fitting rule, ``rule`` is null and the verdict is ``default``; so it is for a null URL or one without
    ``://``, whose host and path are empty.  Rules without a host or verdict never fit; a null path fits
    every path.  ``prefix_digits`` hex digits of a digest form the hash prefix on which rules are looked up; any
    number gives the same verdicts.  Columns of ``pages`` with the names of the new ones are replaced.
    """
    rules = rules.where("host <> '' and verdict is not null").select(
        F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    # One row for each pair of label count and path length: bounded by the longest rule, not by their number.
    shapes = rules.select(F.size(F.split("rule_host", "[.]")).alias("labels"),
                          F.length("rule_path").alias("letters")).distinct().collect()
    known = (rules.select(
        _digest("rule_host", "rule_path").alias("digest"),
        F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("verdict") == "block",
                 F.concat("rule_host", "rule_path").alias("rule"), "verdict").alias("found"))
        .groupBy("digest").agg(F.max("found").alias("found"))
        .groupBy(F.substring("digest", 1, prefix_digits).alias("prefix"))
        .agg(F.collect_list(F.struct("digest", "found")).alias("candidates")))
    pages = pages.drop("host", "path", "rule", "verdict").select("*", url_host().alias("host"), url_path().alias("path"))
    judged = (pages.select("host", "path").where("host <> ''").distinct()
              .select("host", "path", F.explode(_expressions(shapes)).alias("digest"))
              .withColumn("prefix", F.substring("digest", 1, prefix_digits))
              .join(known, "prefix")
              .select("host", "path", F.explode(F.filter("candidates", lambda c: c["digest"] == F.col("digest"))).alias("hit"))
              .groupBy("host", "path").agg(F.max("hit.found").alias("found")))
    return pages.join(judged, ["host", "path"], "left").withColumns({
        "rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", F.lit(default))}).drop("found")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the crawl rules allow or block, and by which rule."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
