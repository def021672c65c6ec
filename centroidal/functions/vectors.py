"""Vector column expressions over ``array<double>`` columns.

Points may have different lengths; every binary operation reads a missing
coordinate as 0, so the shorter operand is zero-padded.  Sums of squares run
left to right in coordinate order, so the same pair always gives the same
double wherever it is computed (in a join, an aggregate or a replay).

All functions return Spark columns and run inside the JVM; none of them
calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add(a, b) -> Column:
    """Element-wise sum, zero-padded to the longer length."""
    return F.zip_with(_col(a), _col(b),
                      lambda x, y: F.coalesce(x, F.lit(0.0)) + F.coalesce(y, F.lit(0.0)))


def subtract(a, b) -> Column:
    """Element-wise difference ``a - b``, zero-padded to the longer length."""
    return F.zip_with(_col(a), _col(b),
                      lambda x, y: F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0)))


def scale(a, s) -> Column:
    """Every coordinate multiplied by the scalar ``s``."""
    factor = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(_col(a), lambda x: x * factor)


def squared_distance(a, b) -> Column:
    """Sum over coordinates of ``(a[i] - b[i])^2``, zero-padded, left to right."""
    return F.aggregate(subtract(a, b), F.lit(0.0), lambda acc, z: acc + z * z)


def distance(a, b) -> Column:
    """Euclidean distance, the root of :func:`squared_distance`."""
    return F.sqrt(squared_distance(a, b))


def dims(a) -> Column:
    """Number of coordinates."""
    return F.size(_col(a))


def coordinate(a, i: int) -> Column:
    """Zero-based coordinate ``i``; fails for an index out of range."""
    return _col(a).getItem(i)


def last_coordinate(a) -> Column:
    return F.element_at(_col(a), -1)


def nearest(point, centres, id_field: str = "centre_id",
            vector_field: str = "centre", keep=None) -> Column:
    """Nearest centre of an ``array<struct>`` of centres to ``point``.

    Returns ``struct(d2, id)`` of the smallest squared distance, the lowest
    id winning ties (``array_min`` orders structs field by field).  ``keep``
    optionally filters the centres first, e.g. to those open at the time.
    Null when no centre is left.
    """
    cs = _col(centres)
    if keep is not None:
        cs = F.filter(cs, keep)
    return F.array_min(F.transform(
        cs, lambda c: F.struct(
            squared_distance(c[vector_field], point).alias("d2"),
            c[id_field].alias("id"))))


def format_vector(a) -> Column:
    """``[1.0, 2.5]``: values joined by ``', '`` in shortest round-trip form."""
    return F.concat(F.lit("["), F.array_join(
        F.transform(_col(a), lambda x: format_double(x)), ", "), F.lit("]"))


def format_double(x) -> Column:
    """A double as the shortest decimal that reads back to it.

    Plain notation with at least one fractional digit for
    ``0.001 <= |v| < 1e7`` and zero, otherwise ``<mantissa>E<exponent>``.
    The cast to string has this form, but some Java versions write too many digits (1.9999999999999998E23 for
    2e23); numbers of 16 digits or more are therefore tried with fewer.
    """
    x = _col(x)
    text = x.cast("string")
    digits = F.length(F.regexp_replace(text, r"E.*|[^0-9]|\A-?0\.0*", ""))
    tries = F.array(*[F.format_string(f"%.{n}e", x) for n in range(17)])
    short = F.try_element_at(F.filter(tries, lambda t: t.try_cast("double") == x), F.lit(1))
    plain = F.regexp_replace(short.try_cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    mantissa = F.regexp_extract(short, r"\A[^e]+", 0)
    power = F.regexp_extract(short, r"e(.+)", 1).try_cast("int").cast("string")
    scientific = F.concat(mantissa, F.when(mantissa.contains("."), "").otherwise(".0"), F.lit("E"), power)
    shorter = F.when((F.abs(x) >= 0.001) & (F.abs(x) < 1e7), plain).otherwise(scientific)
    # A text of fewer than 17 characters has at most 15 digits: most numbers need no closer look.
    return F.when(F.length(text) < 17, text).when(digits < 16, text).otherwise(F.coalesce(shorter, text))
