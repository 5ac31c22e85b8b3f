"""Joining a poll's prices to that poll's stations.

Each price row is matched to every station row of the *same poll* whose code
equals the price's station code exactly (text: case, spaces and leading zeros
matter; null matches nothing).  A code listed twice in a poll yields a record
per station; the station's position is kept as ``station_seq`` so every record
keeps a unique identity ``(poll_id, seq, station_seq)``.

Prices and stations are shuffled together, once and by poll.  A poll is one
response and fits in a task, so whatever is then joined, deduplicated or counted
within polls needs no further shuffle.  Tasks sort what they get, and records take
many times their shuffled size in memory, so they are dealt over more partitions
than usual, which adaptive execution does not merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import STATION_COLUMNS
from .cleaning import complete


#: Partitions of joined records for each one of ``spark.sql.shuffle.partitions``.
SPREAD = 4


def extract_coordinates(stations: DataFrame) -> DataFrame:
    """Add top-level latitude and longitude, keeping the nested location."""
    return stations.withColumns(
        {
            "latitude": F.col("location").getField("latitude"),
            "longitude": F.col("location").getField("longitude"),
        }
    )


def flat_stations(stations: DataFrame) -> DataFrame:
    """Station rows ready to join: poll, position as station_seq, flat coordinates."""
    return stations.select(
        F.col("poll_id").alias("_station_poll"),
        F.col("seq").alias("station_seq"),
        "brandid",
        "stationid",
        "brand",
        "code",
        "name",
        "address",
        F.col("location").getField("latitude").alias("latitude"),
        F.col("location").getField("longitude").alias("longitude"),
        "isAdBlueAvailable",
    )


def join_records(prices: DataFrame, stations: DataFrame, how: str = "inner", columns: list[str] = STATION_COLUMNS) -> DataFrame:
    """Join each poll's prices to its own stations on ``stationcode = code``.

    ``how`` is ``inner`` (orphans on both sides vanish) or ``left`` (every price
    survives; unmatched prices get null station fields and null station_seq).
    Price columns other than the price fields (poll metadata such as feed or
    batch_id) are carried through.  Copies of a row, which a retried landing
    leaves in both tables, count once.

    ``columns`` are the station columns that are needed, as texts of stations are
    most of what is shuffled.  If some are left out, ``whole_station`` tells whether
    the station has a value in every column, so that records can still be cleaned.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    extra = [c for c in prices.columns if c not in ("poll_id", "seq", "stationcode", "fueltype", "price", "lastupdated")]
    listed = flat_stations(stations).where(F.col("code").isNotNull())
    # The code is the price's station code, so it is not sent twice.
    details = ["station_seq", *(c for c in columns if c != "code")]
    if set(columns) != set(STATION_COLUMNS):
        listed = listed.withColumn("whole_station", complete(listed, STATION_COLUMNS))
        details.append("whole_station")
    listed = listed.select(F.col("_station_poll").alias("poll_id"), F.col("code").alias("stationcode"), F.struct(*details).alias("_station"))
    # Sent by station, as its rows of many polls side by side shrink to a fraction when they are compressed.
    listed = listed.sortWithinPartitions("stationcode")
    fields = {c: F.col("_station").getField(c) for c in details}
    if "code" in columns:
        fields["code"] = F.when(F.col("_station").isNotNull(), F.col("stationcode"))
    # A station reads much the same in every poll, so records that lie by station are stored in far less space.
    by_code = Window.partitionBy("stationcode", "poll_id").orderBy("seq")
    whole = by_code.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    partitions = SPREAD * int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched = (
        prices.unionByName(listed, allowMissingColumns=True)
        .repartition(partitions, "poll_id")
        .withColumns({"_stations": F.collect_set("_station").over(whole), "_before": F.lag("seq").over(by_code)})
        # Stations have no price position; the second copy of a price follows the first.
        .where(F.col("seq").isNotNull() & ~F.col("seq").eqNullSafe(F.col("_before")))
        .drop("_station")
    )
    each = F.explode if how == "inner" else F.explode_outer
    return matched.withColumn("_station", each(F.when(F.col("stationcode").isNotNull(), F.col("_stations")))).select(
        *extra,
        "poll_id",
        "seq",
        *(fields[c].alias(c) for c in dict.fromkeys(["station_seq", *columns, *details])),
        "stationcode",
        "fueltype",
        "price",
        "lastupdated",
    )


def first_station_per_code(stations: DataFrame) -> DataFrame:
    """Keep the first station row (lowest seq) per poll and code."""
    from .latest import keep_first

    return keep_first(stations, ["poll_id", "code"], ["seq"])


def prices_of(polls: DataFrame, prices: DataFrame, poll_columns: list[str]) -> DataFrame:
    """Price rows of the given polls, tagged with the chosen poll columns."""
    return prices.join(polls.select("poll_id", *poll_columns), "poll_id")


def stations_of(polls: DataFrame, stations: DataFrame) -> DataFrame:
    return stations.join(polls.select("poll_id"), "poll_id", "left_semi")
