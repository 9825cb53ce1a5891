"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so a comparison such as ``x >= 100`` cannot accept it
    (Spark orders NaN above every number)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def in_range(c: str | Column, lo: float, hi: float) -> Column:
    """True when the value is a number within ``[lo, hi]``; false for NULL and NaN."""
    c = col_of(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c >= lo) & (c <= hi), F.lit(False))


def clean_to_range(c: str | Column, lo: float, hi: float) -> Column:
    """The value when it is in range, else NULL."""
    c = col_of(c)
    return F.when(in_range(c, lo, hi), c).otherwise(F.lit(None).cast("double"))


def all_true(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out & c
    return F.lit(True) if out is None else out


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def recode(c: str | Column, mapping: Mapping, otherwise: Column | None = None) -> Column:
    """Map listed values; unlisted values take ``otherwise`` (by default, pass
    through unchanged)."""
    c = col_of(c)
    expr = None
    for k, v in mapping.items():
        expr = (F if expr is None else expr).when(c == F.lit(k), F.lit(v))
    fallback = c if otherwise is None else otherwise
    return fallback if expr is None else expr.otherwise(fallback)


def binarize(c: str | Column, threshold: float) -> Column:
    """1 when ``c >= threshold``, 0 below it, NULL for NULL or NaN."""
    c = nan_to_null(c)
    return F.when(c >= threshold, 1).when(c < threshold, 0).cast("int")


def uniform_hash(*parts: Column | str | int) -> Column:
    """A 64-bit hash of the given key parts, the source of every random draw.

    Draws derived from row keys rather than from a random stream give the same
    rows under any partitioning, any retry and any executor loss.
    """
    cols = [F.lit(p) if not isinstance(p, Column) else p for p in parts]
    return F.xxhash64(*cols)


def hash_unit(*parts: Column | str | int) -> Column:
    """A uniform double in ``[0, 1)`` from the top 53 bits of the hash."""
    return F.shiftrightunsigned(uniform_hash(*parts), 11).cast("double") * F.lit(2.0**-53)
