"""Keeping one row per group by an order: first or last arrival.

``row_number() = 1`` over a window is planned by Spark with a
``WindowGroupLimit`` on both sides of the shuffle, so each map task already
reduces a hot group to one row before it is sent; a key that holds a large
share of all rows does not arrive whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(cols, descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_first())
    return out


def keep_first(df: DataFrame, keys: list, order: list) -> DataFrame:
    """One row per ``keys`` (nulls form their own group): the lowest by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_ordered(order, False))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys: list, order: list) -> DataFrame:
    """One row per ``keys`` (nulls form their own group): the greatest by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_ordered(order, True))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
