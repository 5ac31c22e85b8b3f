"""Record jobs: join each poll's prices to its stations and clean the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import parse_lastupdated
from ..functions.values import is_positive_price
from ..operators.cleaning import all_equal, clean, complete, dedup_first_observation, drop_incomplete
from ..operators.cleaning import drop_redundant_code as drop_code_if_redundant
from ..operators.enrich import join_records
from ..schemas import CLEAN_COLUMNS, OBSERVATION, OBSERVED_STATION, RECORD_COLUMNS, STATION_COLUMNS
from .feed import Feed

JOINED = ["poll_id", "seq", "station_seq", *RECORD_COLUMNS]
JOINED_ORDER = [
    "poll_id",
    "seq",
    "station_seq",
    "brandid",
    "stationid",
    "brand",
    "code",
    "name",
    "address",
    "latitude",
    "longitude",
    "isAdBlueAvailable",
    "stationcode",
    "fueltype",
    "price",
    "lastupdated",
]
CLEAN_OUTPUT = ["feed", "poll_id", "seq", *CLEAN_COLUMNS]


def usable_records(feed: Feed, how: str = "inner", chosen: DataFrame | None = None, columns: list[str] = STATION_COLUMNS) -> DataFrame:
    """Records of usable polls, tagged with feed, batch_id, mode and landed_at.

    ``chosen`` names a few of these polls; then only their rows are shuffled.
    ``columns`` are the station columns that are needed.
    """
    prices, stations = feed.landed_prices, feed.landed_stations
    if chosen is not None:
        prices, stations = (rows.join(chosen.select("poll_id"), "poll_id", "left_semi") for rows in (prices, stations))
    # The records lie by poll already, so the polls come to them.
    polls = feed.usable if chosen is None else chosen
    return join_records(prices, stations, how, columns).join(polls.select("poll_id", "feed", "batch_id", "mode", "landed_at"), "poll_id")


def join_prices_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of every poll's prices to that poll's stations on exact station code."""
    feed = Feed(spark, data_dir)
    return join_records(feed.landed_prices, feed.landed_stations, "inner").select(*JOINED_ORDER)


def join_keep_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join: every price survives, with null station fields when its code is not listed."""
    feed = Feed(spark, data_dir)
    return join_records(feed.landed_prices, feed.landed_stations, "left").select(*JOINED_ORDER)


def integrate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined price-and-station records of every usable poll, unmatched prices kept."""
    return usable_records(Feed(spark, data_dir), "left").select("feed", "batch_id", *JOINED_ORDER)


def drop_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-joined records without any missing value (empty strings are values)."""
    feed = Feed(spark, data_dir)
    return drop_incomplete(join_records(feed.landed_prices, feed.landed_stations, "left")).select(
        "poll_id", "seq", "station_seq", "code", "stationcode", "fueltype", "price", "lastupdated", "brand", "stationid", "address"
    )


def drop_redundant_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-joined records without ``code`` when it equals ``stationcode`` on every record."""
    feed = Feed(spark, data_dir)
    records, codes = (join_records(feed.landed_prices, feed.landed_stations, "inner", columns) for columns in (STATION_COLUMNS, ["code"]))
    return drop_code_if_redundant(records, codes)


def code_matches_stationcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable poll: does ``code`` equal ``stationcode`` on every left-joined record?"""
    feed = Feed(spark, data_dir)
    records = join_records(feed.landed_prices, feed.landed_stations, "left")
    per_poll = records.groupBy("poll_id").agg(all_equal("code", "stationcode").alias("all_equal"))
    return (
        feed.readable.select("poll_id")
        .join(per_poll, "poll_id", "left")
        .select("poll_id", F.coalesce("all_equal", F.lit(True)).alias("all_equal"))
    )


def dedup_first_observation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each poll, the first inner-joined record per (brand, stationid, address, fueltype, lastupdated)."""
    feed = Feed(spark, data_dir)
    return dedup_first_observation(join_records(feed.landed_prices, feed.landed_stations, "inner", OBSERVED_STATION)).select(
        "poll_id", "seq", "station_seq", "brand", "stationid", "address", "stationcode", "fueltype", "price", "lastupdated"
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records of every usable poll, lastupdated parsed as a timestamp."""
    return clean(usable_records(Feed(spark, data_dir)), parse_time=True).select(*CLEAN_OUTPUT)


def rejected_price_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every price row of a usable poll that cleaning removes, with the stage that removed it.

    Stages in order: ``no_station`` (no inner-join record), ``missing_value``,
    ``duplicate`` and ``not_positive``.  Each record is tagged with the stage
    it fails; a price row is rejected with the latest stage any of its records
    reached, which is the first stage after which none is left.
    """
    feed = Feed(spark, data_dir)
    records = usable_records(feed, "left", columns=OBSERVED_STATION)
    matched = F.col("station_seq").isNotNull()
    ok = complete(records, RECORD_COLUMNS)
    base = records.withColumn("_stage", F.when(~matched, 0).when(~ok, 1))
    # Only records that got this far are compared with each other.
    alike = Window.partitionBy("poll_id", *OBSERVATION, "_stage").orderBy("seq", "station_seq")
    staged = base.withColumn("_nth", F.row_number().over(alike)).withColumn(
        "_stage",
        F.when(F.col("_stage").isNotNull(), F.col("_stage"))
        .when(F.col("_nth") > 1, 2)
        .when(~is_positive_price("price"), 3)
        .otherwise(4),
    )
    reasons = F.element_at(F.array(*[F.lit(r) for r in ("no_station", "missing_value", "duplicate", "not_positive")]), F.col("_max") + 1)
    out = (
        staged.groupBy("feed", "poll_id", "seq", "stationcode", "fueltype")
        .agg(F.max("_stage").alias("_max"))
        .where(F.col("_max") < 4)
        .select("feed", "poll_id", "seq", "stationcode", "fueltype", reasons.alias("reason"))
    )
    if out_dir:
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed").parquet(out_dir)
    return out


def parse_times(df: DataFrame) -> DataFrame:
    return df.withColumn("lastupdated", parse_lastupdated("lastupdated"))
