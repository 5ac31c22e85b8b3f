"""Price analysis for drivers and dashboards: daily bars, cheapest stations nearby, map tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import col_of
from ..operators.latest import keep_first, keep_last
from ..schemas import KEY, OBSERVED_STATION
from ..sinks import staged
from .feed import Feed
from .prices import ARRIVAL, clean_usable_records

EARTH_KM = 6371.0


def _micros(time: str | Column) -> Column:
    return F.unix_micros(col_of(time).cast("timestamp"))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, fuel and UTC day: opening, highest, lowest, closing and time-weighted mean price.

    A price holds until the station's next one lands, over days without news
    too, and the last one to the end of the last day.  Records are first reduced
    within each day, so a station that every feed reports is spread over the
    days; only one row per day is carried from day to day.
    """
    records = clean_usable_records(Feed(spark, data_dir), OBSERVED_STATION).where("landed_at IS NOT NULL").select(*KEY, *ARRIVAL, "price")
    records = records.withColumn("day", F.to_date("landed_at")).repartition(*KEY, "day")
    records = keep_last(records, [*KEY, "day", "landed_at"], ["poll_id", "seq", "station_seq"])
    in_day = Window.partitionBy(*KEY, "day").orderBy("landed_at")
    until = F.coalesce(_micros(F.lead("landed_at").over(in_day)), _micros(F.date_add("day", 1)))
    days = (
        records.withColumn("held", until - _micros("landed_at"))
        .groupBy(*KEY, "day")
        .agg(
            F.min(F.struct("landed_at", "price")).alias("first"), F.max_by("price", "landed_at").alias("close_price"),
            F.max("price").alias("high"), F.min("price").alias("low"),
            F.sum(F.col("price") * F.col("held")).alias("weighted"), F.sum("held").alias("held"),
        )
    )
    days = staged(days, "price_bars")
    last_day = days.agg(F.max("day").alias("day")).scalar()
    by_day = Window.partitionBy(*KEY).orderBy("day")
    before = _micros("first.landed_at") - _micros("day")
    carried = F.when(before > 0, F.lag("close_price").over(by_day))
    days = days.withColumns({"carried": carried, "before": before, "next": F.lead("day").over(by_day), "last_day": last_day})
    held = F.col("held") + F.when(F.col("carried").isNotNull(), F.col("before")).otherwise(0)
    news = days.select(
        "day", *KEY, F.coalesce("carried", "first.price").alias("open_price"), F.greatest("high", "carried").alias("high_price"),
        F.least("low", "carried").alias("low_price"), "close_price",
        ((F.col("weighted") + F.coalesce(F.col("carried") * F.col("before"), F.lit(0))) / held).alias("mean_price"),
    )
    quiet_until = F.coalesce(F.date_sub("next", 1), "last_day")
    quiet = days.where(quiet_until > F.col("day")).withColumn("day", F.explode(F.sequence(F.date_add("day", 1), quiet_until)))
    same = [F.col("close_price").alias(name) for name in ("open_price", "high_price", "low_price", "close_price", "mean_price")]
    return news.unionByName(quiet.select("day", *KEY, *same))


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived cleaned record per station and fuel, with its position."""
    latest = keep_last(clean_usable_records(Feed(spark, data_dir), [*OBSERVED_STATION, "latitude", "longitude"]), KEY, ARRIVAL)
    return latest.select(*KEY, "price", "latitude", "longitude")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance on a sphere."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def _cells(radius_km: float) -> list[Column]:
    """The cube of a grid in space that a place on the sphere lies in; its edge is the straight line across the radius."""
    edge = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(c / edge).cast("long") for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def cheapest_near(current: DataFrame, radius_km: float) -> DataFrame:
    """For each row the cheapest one of the same fuel at most ``radius_km`` away, itself included.

    Places are put into cubes in space, so only neighbouring cubes are compared,
    and neither the poles nor the date line need a case of their own.  Of
    stations at one place only the cheapest is offered, and each task keeps the
    best offer per station before anything is shuffled.
    """
    place = ["x", "y", "z"]
    placed = current.withColumns(dict(zip(place, _cells(radius_km))))
    offers = keep_first(placed, ["fueltype", "latitude", "longitude"], ["price", "stationcode"]).select(
        "fueltype", *place, *(F.col(c).alias(f"other_{c}") for c in ("stationcode", "price", "latitude", "longitude"))
    )
    for axis in place:
        placed = placed.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    near = (
        placed.join(offers, ["fueltype", *place])
        .where("other_price <= price")
        .withColumn("distance_km", distance_km("latitude", "longitude", "other_latitude", "other_longitude"))
        .where(F.col("distance_km") <= radius_km)
    )
    best = near.groupBy(*KEY, "price").agg(F.min(F.struct("other_price", "distance_km", "other_stationcode")).alias("best"))
    return best.select(
        *KEY, "price", F.col("best.other_stationcode").alias("cheapest_code"), F.col("best.other_price").alias("cheapest_price"),
        "best.distance_km", (F.col("price") - F.col("best.other_price")).alias("saving"),
    )


def cheapest_nearby(spark: SparkSession, data_dir: str, radius_km: float = 25.0) -> DataFrame:
    """For every station and fuel, the cheapest current price within driving range and what switching saves."""
    return cheapest_near(current_records(spark, data_dir), radius_km)


def price_map(spark: SparkSession, data_dir: str, zooms: tuple[int, int] = (4, 12)) -> DataFrame:
    """Current prices per web map tile and fuel, for every zoom level from the first to the last of ``zooms``.

    Records are summed up on the finest level; each coarser tile adds up those sums.
    """
    first, last = zooms
    current = current_records(spark, data_dir).where("longitude >= -180 AND longitude < 180 AND abs(latitude) <= 85.05")
    x = (F.col("longitude") + 180) / 360
    y = (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2
    fine = (
        current.groupBy(F.floor(x * 2**last).alias("x"), F.floor(y * 2**last).alias("y"), "fueltype")
        .agg(F.count("*").alias("n"), F.sum("price").alias("total"), F.min(F.struct("price", "stationcode")).alias("cheapest"))
        .withColumn("zoom", F.explode(F.sequence(F.lit(first), F.lit(last))))
    )
    scale = F.pow(F.lit(2.0), last - F.col("zoom"))
    return (
        fine.groupBy("zoom", F.floor(F.col("x") / scale).alias("x"), F.floor(F.col("y") / scale).alias("y"), "fueltype")
        .agg(F.sum("n").alias("n_stations"), F.sum("total").alias("total"), F.min("cheapest").alias("cheapest"))
        .select(
            "zoom", "x", "y", "fueltype", "n_stations", (F.col("total") / F.col("n_stations")).alias("mean_price"),
            F.col("cheapest.price").alias("min_price"), F.col("cheapest.stationcode").alias("cheapest_code"),
        )
    )
