"""Jobs over text: tokens, word counts and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.text import tokenize
from centroidal.operators import words
from centroidal.operators.partitioning import spread
from centroidal.session import scratch_dir
from centroidal.sources.tables import table


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of the received text lines: ``line_id, pos, word``."""
    return tokenize(spread(table(spark, data_dir, "text_lines")))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all documents."""
    docs = spread(table(spark, data_dir, "documents").select("doc_id", "text"))
    return words.word_count(tokenize(docs, id_col="doc_id"))


def word_count_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of each word over all text lines; written as a table."""
    counts = words.word_count(line_tokens(spark, data_dir))
    out = out_dir or scratch_dir(spark, "word-count")
    counts.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def word_count_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per source stream."""
    toks = tokenize(table(spark, data_dir, "text_lines"), keep=("stream",))
    return words.word_count(toks, ["stream"])


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence in arrival order with its word's count so far."""
    return words.running_word_count(line_tokens(spark, data_dir)).select(
        "line_id", "pos", "word", F.col("count").cast("bigint"))


# DuckDB statements of the same results, over views named like the tables.
_TOKENS = """
    select line_id, generate_subscripts(words, 1) as pos, unnest(words) as word
    from (select line_id,
                 list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'),
                             lambda w: w <> '') as words
          from text_lines)
"""

TOKENS_SQL = f"select line_id, pos::integer as pos, word from ({_TOKENS})"

WORD_COUNT_LINES_SQL = f"select word, count(*)::bigint as count from ({_TOKENS}) group by word"

RUNNING_WORD_COUNT_SQL = f"""
    select line_id, pos::integer as pos, word,
           (count(*) over (partition by word order by line_id, pos
                           rows between unbounded preceding and current row))::bigint as count
    from ({_TOKENS})
"""

WORD_COUNT_BY_STREAM_SQL = """
    select stream, word, count(*)::bigint as count
    from (select stream, unnest(list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'),
                                            lambda w: w <> '')) as word
          from text_lines)
    group by stream, word
"""

DOCUMENT_WORD_COUNT_SQL = """
    select word, count(*)::bigint as count
    from (select unnest(list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'),
                                    lambda w: w <> '')) as word
          from documents)
    group by word
"""
