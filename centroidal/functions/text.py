"""Word tokens of text lines.

Text is lower-cased by language-neutral Unicode rules (Spark's ``lower``),
then cut at every run of characters other than the ASCII letters ``a-z``,
digits and underscore; empty pieces are dropped.  Accented letters,
apostrophes, hyphens, full-width forms and emoji therefore separate words:
``'Café déjà-vu_2'`` gives ``caf, d, j, vu_2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_WORD = r"[^a-z0-9_]+"


def word_array(text) -> Column:
    """The tokens of a text as ``array<string>``, empty pieces removed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(text), NON_WORD, -1), lambda w: w != F.lit(""))


def tokenize(lines: DataFrame, id_col: str = "line_id", text_col: str = "text",
             keep=()) -> DataFrame:
    """One row per token occurrence: ``id, pos`` (from 1) ``, word``."""
    return (lines.select(id_col, *keep, F.posexplode(word_array(text_col)).alias("p", "word"))
            .select(id_col, *keep, (F.col("p") + 1).cast("int").alias("pos"), "word"))
