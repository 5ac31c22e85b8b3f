"""Current-price jobs: latest record per key, station details, history and late arrivals.

"Late data wins": arrival order (``landed_at`` of the poll, then ``poll_id``,
``seq`` and ``station_seq``) decides, never ``lastupdated``.  Per-key
reductions use ``row_number() = 1``; Spark runs a partial ``WindowGroupLimit``
before the shuffle, so a hot key such as a station reported by every feed is
already reduced to one row per map task when it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import parse_lastupdated
from ..operators.cleaning import clean
from ..operators.latest import keep_last
from ..operators.running import carry_over_days
from ..schemas import KEY, OBSERVED_STATION, STATION_COLUMNS
from ..sinks import staged
from .feed import Feed
from .records import usable_records

ARRIVAL = ["landed_at", "poll_id", "seq", "station_seq"]


def clean_usable_records(feed: Feed, columns: list[str] = STATION_COLUMNS) -> DataFrame:
    """Cleaned inner-joined records of every usable poll (lastupdated stays text), with these station ``columns``."""
    return clean(usable_records(feed, "inner", columns=columns))


def current_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid price of each fuel at each station: the last-arrived cleaned record per key."""
    latest = keep_last(clean_usable_records(Feed(spark, data_dir), OBSERVED_STATION), KEY, ARRIVAL)
    return latest.select("stationcode", "fueltype", "brand", "address", "price", "lastupdated", "poll_id")


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived price row per (stationcode, fueltype) over all polls, whatever its values."""
    feed = Feed(spark, data_dir)
    rows = feed.prices.join(feed.polls.select("poll_id", "landed_at"), "poll_id")
    return keep_last(rows, KEY, ["landed_at", "poll_id", "seq"]).select(
        "stationcode", "fueltype", "poll_id", "seq", "price", "lastupdated"
    )


def station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current details of each station code: its last-arrived station row among readable polls."""
    feed = Feed(spark, data_dir)
    rows = feed.stations.join(feed.readable.select("poll_id", "landed_at"), "poll_id")
    return keep_last(rows, ["code"], ["landed_at", "poll_id", "seq"]).select(
        "code",
        "brandid",
        "stationid",
        "brand",
        "name",
        "address",
        F.col("location").getField("latitude").alias("latitude"),
        F.col("location").getField("longitude").alias("longitude"),
        "isAdBlueAvailable",
        "poll_id",
        "seq",
    )


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's surviving records ranked by their last arrival; an updated key moves to the end."""
    feed = Feed(spark, data_dir)
    rows = feed.prices.join(feed.readable.select("poll_id", "feed", "batch_id"), "poll_id")
    kept = keep_last(rows, ["feed", *KEY], ["batch_id", "seq"])
    rank = F.row_number().over(Window.partitionBy("feed").orderBy("batch_id", "seq"))
    return kept.select(
        "feed", "stationcode", "fueltype", rank.cast("long").alias("rank"), "batch_id", "seq", "price"
    )


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and fuel, the valid price changes in arrival order with the price each replaced."""
    last_price = F.max_by("price", F.struct(*ARRIVAL))
    recs = carry_over_days(clean_usable_records(Feed(spark, data_dir), OBSERVED_STATION), KEY, last_price, F.last)
    w = Window.partitionBy(*KEY, "day").orderBy(*ARRIVAL)
    return (
        recs.withColumn("prev_price", F.coalesce(F.lag("price").over(w), "carried"))
        .where(F.col("prev_price").isNull() | (F.col("price") != F.col("prev_price")))
        .select("stationcode", "fueltype", "poll_id", "seq", "station_seq", "price", "prev_price", "lastupdated")
    )


def price_spread_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fuel type and UTC day, the lowest, median and highest current valid price across stations.

    Each station's last price of a day holds until its next day with a record,
    so only one row per station, fuel and day is kept and carried forward.
    """
    records = clean_usable_records(Feed(spark, data_dir), OBSERVED_STATION).where(F.col("landed_at").isNotNull())
    daily = keep_last(records.withColumn("day", F.to_date("landed_at")), [*KEY, "day"], ARRIVAL).select(*KEY, "day", "price")
    daily = staged(daily, "price_spread")
    end = daily.agg(F.date_add(F.max("day"), 1).alias("end")).scalar()
    until = F.coalesce(F.lead("day").over(Window.partitionBy(*KEY).orderBy("day")), "end")
    return (
        daily.withColumn("end", end)
        .withColumn("until", until)
        .select("fueltype", "price", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
        .groupBy("day", "fueltype")
        .agg(
            F.count("*").alias("n_stations"), F.min("price").alias("min_price"),
            F.median("price").alias("median_price"), F.max("price").alias("max_price"),
        )
    )


def late_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows that arrive after a newer observation of the same station and fuel."""
    feed = Feed(spark, data_dir)
    rows = (
        feed.prices.where(F.col("stationcode").isNotNull() & F.col("fueltype").isNotNull())
        .join(feed.readable.select("poll_id", "landed_at"), "poll_id")
        .withColumn("ts", parse_lastupdated("lastupdated"))
    )
    w = Window.partitionBy(*KEY, "day").orderBy("landed_at", "poll_id", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        carry_over_days(rows, KEY, F.max("ts"), F.max)
        .withColumn("prev_max", F.greatest(F.max("ts").over(w), "carried"))
        .where(F.col("ts").isNotNull() & (F.col("ts") < F.col("prev_max")))
        .select("poll_id", "seq", "stationcode", "fueltype", "ts", "prev_max")
    )
