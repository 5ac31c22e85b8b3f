"""Ingest jobs: classify polls, rebuild envelopes, split arrays, select polls.

These jobs sit at the front of every pipeline.  They touch each element row
once, with one shuffle per table (copies of a retried landing are removed by a
partial aggregate first), and keep the poll identity on every row so that later
joins and deduplications stay scoped to one poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import parse_lastupdated as strict_time
from ..functions.timeparse import parse_lastupdated_dayfirst as lenient_time
from ..functions.values import is_positive_price, nan_to_null
from ..operators.cleaning import clean
from ..operators.enrich import extract_coordinates as add_coordinates
from ..operators.enrich import join_records
from ..operators.flatten import flatten_nested
from ..operators.polls import classify_polls, delta_polls_after, newest_full_polls
from ..schemas import LANDED_ENVELOPE, STATION, TIMESTAMP_FORMAT
from ..session import scratch_path
from ..sources import tables
from .feed import Feed


def ingest_polls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every poll request and route its elements.

    Status is the first that applies: ``http_error``, ``unreadable``,
    ``no_prices``, ``no_stations``, else ``ok``.  Element rows of usable polls go
    to ``records/{prices,stations}`` partitioned by feed, unusable polls to
    ``quarantine``.  Writes replace the partitions they touch, so re-running on
    the same polls changes nothing.
    """
    feed = Feed(spark, data_dir)
    classified = classify_polls(feed.polls, feed.prices, feed.stations).select(
        "poll_id", "feed", "batch_id", "mode", "landed_at", "status", "n_stations", "n_prices", "usable"
    )
    out = out_dir or scratch_path(spark, "ingest_polls")
    usable = classified.where("usable").select("poll_id", "feed")
    for name, rows in (("prices", feed.prices), ("stations", feed.stations)):
        (
            rows.join(usable, "poll_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("feed")
            .parquet(f"{out}/records/{name}")
        )
    (
        classified.where(~F.col("usable"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed")
        .parquet(f"{out}/quarantine")
    )
    return classified


def envelopes(feed: Feed, few: Column | None = None) -> DataFrame:
    """One row per readable poll with its ``stations`` and ``prices`` arrays in source order.

    ``few`` is a condition that picks a small part of the polls; rows of other
    polls are then left out before anything is collected.

    An array is null when the body had no such key, else the poll's rows sorted
    by position (possibly empty).  Each array is one poll's response, so its
    size is bounded by what one feed lists.
    """
    station_fields = [f.name for f in STATION.fields]
    polls, stations, prices = feed.readable, feed.landed_stations, feed.landed_prices
    if few is not None:
        polls = polls.where(few)
        stations, prices = (rows.join(polls.select("poll_id"), "poll_id", "left_semi") for rows in (stations, prices))
    # Sets leave out the copies of a retried landing, so that rows are shuffled once.
    st = stations.groupBy("poll_id").agg(
        F.sort_array(F.collect_set(F.struct("seq", *station_fields))).alias("_st")
    )
    pr = prices.groupBy("poll_id").agg(
        F.sort_array(F.collect_set(F.struct("seq", "stationcode", "fueltype", "price", "lastupdated"))).alias("_pr")
    )
    strip_st = F.transform(F.col("_st"), lambda e: F.struct(*[e[n].alias(n) for n in station_fields]))
    strip_pr = F.transform(
        F.col("_pr"), lambda e: F.struct(*[e[n].alias(n) for n in ("stationcode", "fueltype", "price", "lastupdated")])
    )
    empty_st = F.array().cast(f"array<{STATION.simpleString()}>")
    empty_pr = F.array().cast("array<struct<stationcode:string,fueltype:string,price:double,lastupdated:string>>")
    return (
        polls.join(st, "poll_id", "left")
        .join(pr, "poll_id", "left")
        .select(
            "poll_id",
            "feed",
            "batch_id",
            "mode",
            "landed_at",
            F.when(F.col("has_stations") == F.lit(False), F.lit(None)).otherwise(F.coalesce(strip_st, empty_st)).alias("stations"),
            F.when(F.col("has_prices") == F.lit(False), F.lit(None)).otherwise(F.coalesce(strip_pr, empty_pr)).alias("prices"),
        )
    )


def build_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild each readable poll's nested response and land it as JSON.

    Files are written partitioned by ``feed`` and ``batch_id`` (the landing
    layout the streaming jobs read), and the landed files are read back.
    """
    out = out_dir or scratch_path(spark, "envelopes")
    land_envelopes(envelopes(Feed(spark, data_dir)), out)
    return read_envelopes(spark, out)


def land_envelopes(env: DataFrame, out: str) -> None:
    """Write envelopes as JSON files, one per poll, in the landing layout."""
    (
        env.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("feed", "batch_id")
        .json(out)
    )


def in_landing_order(env: DataFrame) -> DataFrame:
    """Envelopes dealt so that each feed's files are written one after the other by ``batch_id``.

    A stream that takes a few files at a time picks them by age, so polls that
    are landed together, in place of minute by minute, need this order.
    """
    return env.repartition("feed").sortWithinPartitions("feed", "batch_id")


#: Polls of one feed that a backlog keeps in a file, about 20 MB of responses.
POLLS_PER_FILE = 200


def land_backlog(env: DataFrame, out: str) -> None:
    """Add many envelopes to a landing folder at once, for streams that read them.

    Each feed's polls lie in landing order in files of up to ``POLLS_PER_FILE``,
    as a folder and a file for every single poll take longer than their content.
    """
    (
        in_landing_order(env)
        .write.mode("append")
        .option("maxRecordsPerFile", POLLS_PER_FILE)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("feed")
        .json(out)
    )


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed envelopes with the declared schema (nothing inferred)."""
    reader = spark.read.schema(LANDED_ENVELOPE).option("allowNonNumericNumbers", "true")
    df = reader.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return df.select("poll_id", "feed", "batch_id", "mode", "landed_at", "stations", "prices")


def split_stations_of(env: DataFrame) -> DataFrame:
    """One row per element of each envelope's station array, position as seq."""
    return add_coordinates(
        env.select("poll_id", "feed", "batch_id", F.posexplode("stations").alias("seq", "s")).select(
            "poll_id", "feed", "batch_id", "seq", "s.*"
        )
    ).select(
        "poll_id",
        "feed",
        "batch_id",
        "seq",
        "brandid",
        "stationid",
        "brand",
        "code",
        "name",
        "address",
        "location",
        "latitude",
        "longitude",
        "isAdBlueAvailable",
    )


def split_prices_of(env: DataFrame, *more: str) -> DataFrame:
    """One row per element of each envelope's price array, in array order, with ``more`` of its poll's columns."""
    poll = ["poll_id", "feed", "batch_id", "landed_at", *more]
    return env.select(*poll, F.posexplode("prices").alias("seq", "p")).select(*poll, "seq", "p.*")


def split_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each readable poll's station array into rows with flat coordinates."""
    return split_stations_of(envelopes(Feed(spark, data_dir)))


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations of landed responses with every nested field as a column, as ``location.latitude``."""
    out = scratch_path(spark, "flatten_stations")
    land_backlog(envelopes(Feed(spark, data_dir)), out)
    rows = read_envelopes(spark, out).select("poll_id", "feed", F.posexplode("stations").alias("seq", "station"))
    return flatten_nested(rows.select("poll_id", "feed", "seq", "station.*"))


def split_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each readable poll's price array into rows tagged with poll, feed and position."""
    return split_prices_of(envelopes(Feed(spark, data_dir)))


def skip_empty_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose response had both a non-empty station list and a non-empty price list."""
    return Feed(spark, data_dir).usable.select("poll_id", "feed", "batch_id", "mode")


def select_polls(spark: SparkSession, data_dir: str, mode: str = "full", cursor: int = -1) -> DataFrame:
    """The polls a run reads: each feed's newest usable full poll, or usable deltas after ``cursor``."""
    usable = Feed(spark, data_dir).usable
    chosen = newest_full_polls(usable) if mode == "full" else delta_polls_after(usable, cursor)
    return chosen.select("poll_id", "feed", "batch_id", "mode", "landed_at")


def select_new_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_polls(spark, data_dir, mode="new", cursor=-1)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable poll: stations and prices received, records joined, records that survive cleaning."""
    feed = Feed(spark, data_dir)
    polls = feed.readable.select("poll_id", "feed", "batch_id")
    st = feed.landed_stations.groupBy("poll_id").agg(F.count_distinct("seq").alias("stations"))
    pr = feed.landed_prices.groupBy("poll_id").agg(F.count_distinct("seq").alias("prices"))
    records = join_records(feed.landed_prices, feed.landed_stations, "inner")
    joined = records.groupBy("poll_id").agg(F.count(F.lit(1)).alias("joined"))
    cleaned = clean(records).groupBy("poll_id").agg(F.count(F.lit(1)).alias("clean"))
    out = polls
    for part in (st, pr, joined, cleaned):
        out = out.join(part, "poll_id", "left")
    return out.fillna(0, ["stations", "prices", "joined", "clean"]).select(
        "poll_id", "feed", "batch_id", "stations", "prices", "joined", "clean"
    )


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows with top-level latitude and longitude next to the nested location."""
    return add_coordinates(Feed(spark, data_dir).stations).select(
        "poll_id", "seq", "code", "location", "latitude", "longitude"
    )


def cast_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station codes of both tables, kept as exact text (leading zeros and spaces survive)."""
    p = tables.read_table(spark, data_dir, "price_records").select(
        F.lit("price").alias("side"), F.col("stationcode").cast("string").alias("code")
    )
    s = tables.read_table(spark, data_dir, "station_records").select(
        F.lit("station").alias("side"), F.col("code").cast("string").alias("code")
    )
    return p.unionByName(s).where(F.col("code").isNotNull()).distinct()


def cast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row's price as a double, NaN turned into null."""
    return Feed(spark, data_dir).prices.select(
        "poll_id", "seq", nan_to_null(F.col("price").cast("double")).alias("price_value")
    )


def parse_lastupdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of every price row's lastupdated (dd/MM/yyyy HH:mm:ss, UTC wall-clock)."""
    return Feed(spark, data_dir).prices.select("poll_id", "seq", "lastupdated", strict_time("lastupdated").alias("ts"))


def parse_lastupdated_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient day-first parse of every price row's lastupdated."""
    return Feed(spark, data_dir).prices.select("poll_id", "seq", "lastupdated", lenient_time("lastupdated").alias("ts"))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with both key parts present (empty text counts as present)."""
    return (
        Feed(spark, data_dir)
        .prices.where(F.col("stationcode").isNotNull() & F.col("fueltype").isNotNull())
        .select("poll_id", "seq", "stationcode", "fueltype", "price", "lastupdated")
    )


def keep_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows whose price is a number greater than zero."""
    return (
        Feed(spark, data_dir)
        .prices.where(is_positive_price("price"))
        .select("poll_id", "seq", "stationcode", "fueltype", "price", "lastupdated")
    )


def duplicate_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that list a station code more than once, with how many distinct variants."""
    st = Feed(spark, data_dir).stations
    variant = F.struct("brandid", "stationid", "brand", "name", "address", "location", "isAdBlueAvailable")
    return (
        st.groupBy("poll_id", "code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(variant).alias("n_variants"))
        .where(F.col("n_rows") > 1)
    )


def orphan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows of readable polls whose station code has no station in the same poll."""
    feed = Feed(spark, data_dir)
    # Dealt by the columns that the stations are looked up by, so that they are shuffled once.
    prices = (
        feed.landed_prices.where(F.col("stationcode").isNotNull())
        .select("poll_id", "seq", "stationcode", "fueltype")
        .repartition("poll_id", "stationcode")
        .distinct()
    )
    # Existence of a station code needs two columns; copies do not matter, so
    # read them from the raw table and let the scan prune everything else.
    codes = (
        tables.read_table(spark, data_dir, "station_records")
        .select(F.col("poll_id"), F.col("code").alias("stationcode"))
        .where(F.col("stationcode").isNotNull())
    )
    return (
        prices.join(codes, ["poll_id", "stationcode"], "left_anti")
        .join(feed.readable.select("poll_id", "feed"), "poll_id")
        .select("feed", "poll_id", "seq", "stationcode", "fueltype")
    )
