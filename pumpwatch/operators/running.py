"""Running values over keys whose history is too long for one task.

Each key's rows are cut by day of arrival.  A day is summarised in one row, the
summaries are carried forward, and every day is then finished on its own, so a
key that holds much of the data spreads over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_over_days(rows: DataFrame, keys: list[str], summary: Column, carry: Callable[[str], Column]) -> DataFrame:
    """``rows`` with ``day`` and ``carried``: the ``carry`` of the ``summary`` of all earlier days of the key.

    ``landed_at`` gives the day; rows without it come before all others.  Keys
    must not be null.  ``carried`` is null on a key's first day.
    """
    day = F.coalesce(F.floor(F.unix_seconds("landed_at") / 86400), F.lit(-(2**62)))
    daily = rows.withColumn("day", day)
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy(*keys, "day").agg(summary.alias("summary"))
    return daily.join(days.select(*keys, "day", carry("summary").over(earlier).alias("carried")), [*keys, "day"])
