"""Watching feeds and stations: landing delays, stalled feeds, and changes of station details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .feed import Feed


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, microseconds as fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, how long responses take to land and how long ago the last usable poll landed.

    ``as_of`` is the latest time in the whole poll table, so the result does not
    depend on a clock.  A feed without usable polls keeps its row.
    """
    feed = Feed(spark, data_dir)
    as_of = feed.polls.agg(F.greatest(F.max("requested_at"), F.max("landed_at")).alias("as_of"))
    lag = seconds_between("requested_at", "landed_at")
    lags = feed.polls.groupBy("feed").agg(
        F.max(F.when(lag.isNotNull(), F.struct("requested_at", "poll_id", lag.alias("lag")))).getField("lag").alias("last_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )
    landings = feed.usable.where(F.col("landed_at").isNotNull()).select("feed", "landed_at")
    before = F.lag("landed_at").over(Window.partitionBy("feed").orderBy("landed_at"))
    usable = (
        landings.withColumn("gap", seconds_between(before, F.col("landed_at")))
        .groupBy("feed")
        .agg(F.max("landed_at").alias("last_usable_at"), F.max("gap").alias("max_gap_s"))
    )
    return (
        lags.join(usable, "feed", "left")
        .withColumn("as_of", as_of.scalar())
        .select(
            "feed", "as_of", "last_lag_s", "max_lag_s", "last_usable_at",
            seconds_between("last_usable_at", "as_of").alias("gap_s"), "max_gap_s",
        )
    )


def station_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station code, the successive runs of polls with the same brand, name and address.

    A missing value counts as the last known one, so a gap is no change.  Each
    poll sends one row per code into the window, however often it lists it.
    """
    feed = Feed(spark, data_dir)
    details = ["brand", "name", "address"]
    listed = (
        feed.stations.where(F.col("code").isNotNull())
        .groupBy("poll_id", "code")
        .agg(F.max(F.struct("seq", *details)).alias("last"))
        .select("poll_id", "code", "last.*")
        .join(feed.readable.select("poll_id", "landed_at"), "poll_id")
    )
    order = Window.partitionBy("code").orderBy("landed_at", "poll_id")
    known = listed.withColumns({c: F.last(c, ignorenulls=True).over(order) for c in details})
    values = F.struct(*details)
    runs = known.withColumn("starts", ~F.lag(values).over(order).eqNullSafe(values)).withColumn(
        "run_no", F.sum(F.col("starts").cast("long")).over(order)
    )
    poll = F.struct("landed_at", "poll_id")
    return (
        runs.groupBy("code", "run_no", *details)
        .agg(F.min(poll).alias("first"), F.max(poll).alias("last"), F.count("*").alias("n_polls"))
        .select(
            "code", "run_no", *details, F.col("first.poll_id").alias("first_poll_id"), F.col("last.poll_id").alias("last_poll_id"),
            F.col("first.landed_at").alias("starts_at"), "n_polls",
        )
    )
