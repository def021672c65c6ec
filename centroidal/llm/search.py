"""Ranking all documents for each of a set of queries, by the words they share.

Documents are indexed in blocks where they lie: a block's term-document grid becomes a K2-treap of term
impacts, in which every query finds its best documents without scoring the others.  Only these travel on, to
be ranked across blocks.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.treap import K2Treap
from centroidal.llm.words import plain_words
from centroidal.operators.partitioning import spread
from centroidal.sources.tables import table

MOST = 50
#: How much a text's length counts, in hundredths.
LENGTH_SHARE = 50
#: A block ends with the document that brings it to so many grid cells or rows.
BLOCK_CELLS, BLOCK_ROWS = 2_000_000, 1 << 15
#: Queries are sent to the executors in groups of about so many characters.
GROUP_CHARS = 16_000_000

#: What ``documents_for_benchmark_items`` returns, by scoring every document that shares a term.
SEARCH_SQL = r"""
with terms as (
    select item_id, text, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') as words
    from benchmark
), asked as (
    select distinct item_id, unnest(words) as term from terms
), documents_words as (
    select row_number() over () as row_id, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') as words
    from documents
), sizes as (
    select row_id, doc_id, len(words)::bigint as n from documents_words where len(words) > 0
), totals as (
    select count(*) as texts, sum(n)::bigint as all_words from sizes
), found as (
    select row_id, term, count(*) as tf
    from (select row_id, unnest(words) as term from documents_words)
    where term in (select term from asked) group by all
), weights as (
    select term, floor(1000 * ln((2 * any_value(texts) + 2) / (2 * count(*) + 1)))::bigint as w
    from found, totals group by term
), scores as (
    select item_id, doc_id, row_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * texts) // all_words))))::bigint as score
    from asked join found using (term) join weights using (term) join sizes using (row_id), totals
    group by all
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id nulls last)::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 50
"""


def query_groups(queries: DataFrame, characters: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The queries' ids and distinct terms, one group after the other, so that the driver holds a single group."""
    rows = queries.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + size // characters
    for group in range(groups):
        terms: dict[str | None, set[bytes]] = {}
        mine = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group) if groups > 1 else rows
        for row in mine.toLocalIterator():
            terms.setdefault(row["item_id"], set()).update(plain_words(row["text"]))
        yield [(item, sorted(words)) for item, words in terms.items()]


def term_statistics(texts: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """How many texts have words, how many words they have, and how many texts hold each of ``terms``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, words_in_all = np.zeros(len(terms), np.int64), 0, 0
        for frame in frames:
            for text in frame["text"]:
                words = plain_words(text)
                size, words_in_all = size + bool(words), words_in_all + len(words)
                held[[terms[w] for w in set(filter(terms.__contains__, words))]] += 1
        used = np.flatnonzero(held)
        yield pd.DataFrame({"term": [-2, -1, *used], "n": [size, words_in_all, *held[used]]})

    counts = {r["term"]: r["n"] for r in texts.select("text").mapInPandas(run, "term int, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")).collect()}
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(terms))], np.int64)


def impact(occurrences: int, words: int, texts: int, words_in_all: int) -> int:
    """What a term that occurs so often in a text of so many words adds to its score, before its weight."""
    length = 100 - LENGTH_SHARE + LENGTH_SHARE * words * texts // words_in_all
    return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * length)


class Block:
    """The grid of at most ``rows`` documents, filled one after the other."""

    def __init__(self, rows: int):
        self.rows = rows
        self.ids: list[int | None] = []
        self.cells = array("q")  # term, column and value of each

    def add(self, doc_id: int | None, cells: list[tuple[int, int]]) -> None:
        for term, value in cells:
            self.cells.extend((term, len(self.ids), value))
        self.ids.append(doc_id)

    def is_full(self) -> bool:
        return len(self.cells) >= 3 * BLOCK_CELLS or len(self.ids) >= self.rows

    def answers(self, queries: list[np.ndarray], weights: np.ndarray, most: int) -> pd.DataFrame:
        """Each query's best documents; columns follow doc_id, so that ties go to the smaller one."""
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i] or 0))
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        rows, columns, values = np.frombuffer(self.cells, np.int64).reshape(-1, 3).T
        treap = K2Treap(rows, column[columns], values, len(weights), len(order))
        best = [treap.best_columns(terms, weights[terms], most) for terms in queries]
        return pd.DataFrame({
            "query": np.repeat(np.arange(len(queries)), [len(found) for found, _ in best]),
            "doc_id": pd.array([self.ids[order[c]] for found, _ in best for c in found.tolist()], "Int64"),
            "score": np.concatenate([np.zeros(0, np.int64), *[sums for _, sums in best]])})


def search(docs: DataFrame, queries: DataFrame, most: int = MOST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are left aside.
    Texts are read whole.  Null and empty texts have no terms: such documents are never found, such queries find
    nothing.  Rows that repeat an item_id are one query with all their terms; repeated documents are listed each.
    Equal scores go by ascending doc_id, nulls last.  Empty tables give an empty result.
    """
    docs, answers = spread(docs.select(F.col("doc_id").cast("bigint"), "text")), []
    for group in query_groups(queries, GROUP_CHARS):
        terms = {term: i for i, term in enumerate(sorted({t for _, found in group for t in found}))}
        texts, words_in_all, held = term_statistics(docs, terms)
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        answers.append(_answers(docs, group, terms, weights, texts, words_in_all, most, block_rows))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.col("item_id").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")


def _answers(docs: DataFrame, group: list, terms: dict[bytes, int], weights: np.ndarray, texts: int, words_in_all: int,
             most: int, block_rows: int) -> DataFrame:
    """Every block's best documents for each query of ``group``."""
    rows = [np.array([terms[t] for t in found], np.int64) for _, found in group]
    names = [item for item, _ in group]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def answers(block: Block) -> pd.DataFrame:
            out = block.answers(rows, weights, most)
            return out.assign(item_id=pd.Series([names[q] for q in out.pop("query")], dtype=object))[["item_id", "doc_id", "score"]]

        block = Block(block_rows)
        for frame in frames:
            # An id column with nulls arrives as floats, so ids come as text.
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                words = plain_words(text)
                counts = Counter(filter(terms.__contains__, words))
                if counts:
                    block.add(None if doc_id is None else int(doc_id), [
                        (terms[term], impact(n, len(words), texts, words_in_all)) for term, n in counts.items()])
                if block.is_full():
                    yield answers(block)
                    block = Block(block_rows)
        if block.ids:
            yield answers(block)

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "item_id string, doc_id bigint, score bigint")


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
