"""Which landed polls a job reads.

A poll is *readable* when the request returned HTTP 200 and the body parsed.
It is *usable* when, in addition, it brought at least one station row and one
price row; a poll with an empty or missing array on either side is skipped and
leaves every state untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def readable_polls(polls: DataFrame) -> DataFrame:
    return polls.where((F.col("http_status") == 200) & F.col("body_error").isNull())


def polls_with_rows(prices: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct poll ids present in each element table (a partial aggregate keeps the shuffle small)."""
    return prices.select("poll_id").distinct(), stations.select("poll_id").distinct()


def usable_polls(polls: DataFrame, prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Readable polls with at least one station row and one price row."""
    with_prices, with_stations = polls_with_rows(prices, stations)
    return (
        readable_polls(polls)
        .join(with_prices, "poll_id", "left_semi")
        .join(with_stations, "poll_id", "left_semi")
    )


def element_counts(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Per poll, the number of distinct price and station positions."""
    p = prices.groupBy("poll_id").agg(F.countDistinct("seq").alias("n_prices"))
    s = stations.groupBy("poll_id").agg(F.countDistinct("seq").alias("n_stations"))
    return p.join(s, "poll_id", "full")


def classify_polls(polls: DataFrame, prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Every poll with its element counts and the first reason it cannot be used."""
    counts = element_counts(prices, stations)
    df = polls.join(counts, "poll_id", "left").fillna(0, ["n_prices", "n_stations"])
    ok200 = F.coalesce(F.col("http_status") == 200, F.lit(False))
    status = (
        F.when(~ok200, "http_error")
        .when(F.col("body_error").isNotNull(), "unreadable")
        .when(F.col("n_prices") == 0, "no_prices")
        .when(F.col("n_stations") == 0, "no_stations")
        .otherwise("ok")
    )
    return df.withColumn("status", status).withColumn("usable", F.col("status") == "ok")


def newest_full_polls(usable: DataFrame) -> DataFrame:
    """Per feed, the usable poll with mode 'full' and the greatest batch_id."""
    full = usable.where(F.col("mode") == "full")
    newest = full.groupBy("feed").agg(F.max("batch_id").alias("batch_id"))
    return full.join(newest, ["feed", "batch_id"], "left_semi")


def delta_polls_after(usable: DataFrame, cursor: int = -1) -> DataFrame:
    """Usable polls with mode 'new' and batch_id greater than the cursor."""
    return usable.where((F.col("mode") == "new") & (F.col("batch_id") > F.lit(cursor)))


def with_epoch(usable: DataFrame) -> DataFrame:
    """Tag each usable poll with the batch_id of the full poll that last reset its feed's state.

    A full poll replaces the state, so the state after any poll depends only on
    the polls since the most recent full poll: the *epoch*.  Polls before the
    first full poll get epoch -1 (they start from an empty state).
    """
    w = Window.partitionBy("feed").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    epoch = F.max(F.when(F.col("mode") == "full", F.col("batch_id"))).over(w)
    return usable.withColumn("epoch", F.coalesce(epoch, F.lit(-1).cast("long")))
