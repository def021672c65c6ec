"""Reproducible uniform draws derived from a row's identity.

The online clusterers open a centre with a probability that depends on a
uniform draw ``u``.  Drawing it with ``rand()`` would make the result depend
on partitioning and on task retries.  Instead ``u`` is a pure function of
the seed, the decision stage, the row's keys and its sequence number:

    h = first 13 hex digits of md5('<seed>:<stage>:<key>...:<seq>')
    u = (h + 1) / 2^52

so ``0 < u <= 1`` and every recomputation gives the same value.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def draw_text(seed: int, stage: int, keys, seq) -> Column:
    parts = [F.lit(str(seed)), F.lit(str(stage))]
    parts += [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
              for k in keys]
    parts.append(F.col(seq).cast("string") if isinstance(seq, str) else seq.cast("string"))
    return F.concat_ws(":", *parts)


def uniform_draw(seed: int, stage: int, keys, seq) -> Column:
    """The draw ``u`` in (0, 1] for a row, as a Spark column."""
    digest = F.md5(draw_text(seed, stage, keys, seq))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return (h + F.lit(1)).cast("double") / F.lit(TWO_POW_52)


def uniform_draw_py(seed: int, stage: int, keys, seq) -> float:
    """The same draw computed in plain Python, for tests and small models."""
    text = ":".join([str(seed), str(stage)] + [str(k) for k in keys] + [str(seq)])
    h = int(hashlib.md5(text.encode()).hexdigest()[:13], 16)
    return (h + 1) / TWO_POW_52
