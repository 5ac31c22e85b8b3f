"""Scalar value rules shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into null; null stays null.

    Spark treats NaN as a value equal to itself and greater than every number,
    while the feed means "no price", so NaN becomes null before any comparison.
    """
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def as_price(c: str | Column = "price") -> Column:
    """Read a price as a double (text is cast leniently) with NaN as null."""
    return nan_to_null(col_of(c).try_cast("double"))


def is_positive_price(c: str | Column = "price") -> Column:
    """True for a number greater than zero; false for NaN, null, zero and negatives.

    ``NaN > 0`` is true in Spark, so NaN is excluded explicitly.
    """
    c = col_of(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def differs(a: str | Column, b: str | Column) -> Column:
    """Change test used by the publishers: different values, or a null on either side."""
    a, b = col_of(a), col_of(b)
    return F.coalesce(a != b, F.lit(True))
