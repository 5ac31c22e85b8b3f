"""Cleaning order on a small hand-made poll: what survives and why."""

from __future__ import annotations

from pumpwatch.operators.cleaning import clean
from pumpwatch.operators.enrich import join_records
from pumpwatch.plans.feed import Feed
from pumpwatch.schemas import OBSERVED_STATION, STATION_COLUMNS

T1, T2 = "05/06/2025 07:00:00", "06/06/2025 07:00:00"
LOC = (-32.5, 151.25)

# Made-up stations: 1 and 2 share brand, address and an empty stationid; 3 has no address.
STATIONS = [
    (1, 0, "", "", "ACME", "1", "Acme One", "1 MAIN RD, TOWN", LOC, False),
    (1, 1, "", "", "ACME", "2", "Acme Two", "1 MAIN RD, TOWN", LOC, False),
    (1, 2, "", "S3", "ACME", "3", "Acme Three", None, LOC, True),
]
PRICES = [
    (1, 0, "1", "E10", 150.0, T1),  # kept: an empty string is a value
    (1, 1, "1", "E10", 151.0, T1),  # duplicate of 0
    (1, 2, "1", "DL", 0.0, T1),  # not positive
    (1, 3, "1", "DL", 160.0, T1),  # duplicate of 2, hidden although 2 is dropped later
    (1, 4, "2", "E10", 149.0, T1),  # same observation as 0 from another station
    (1, 5, "3", "E10", 140.0, T1),  # null address
    (1, 6, "9", "E10", 141.0, T1),  # no such station
    (1, 7, "1", "U91", float("nan"), T1),  # missing price
    (1, 8, "1", "E10", 152.0, T2),  # kept: a later time is a new observation
]


def test_cleaning_keeps_rows_0_and_8(spark):
    st = spark.createDataFrame(
        STATIONS,
        "poll_id long, seq int, brandid string, stationid string, brand string, code string, name string, "
        "address string, location struct<latitude: double, longitude: double>, isAdBlueAvailable boolean",
    )
    pr = spark.createDataFrame(PRICES, "poll_id long, seq int, stationcode string, fueltype string, price double, lastupdated string")
    out = clean(join_records(pr, st, "left"))
    assert "code" not in out.columns
    assert sorted(r["seq"] for r in out.collect()) == [0, 8]


def test_records_without_all_station_columns_are_cleaned_alike(spark, sf001):
    feed = Feed(spark, sf001)
    whole, narrow = (clean(join_records(feed.landed_prices, feed.landed_stations, "left", c)) for c in (STATION_COLUMNS, OBSERVED_STATION))
    assert "name" not in narrow.columns and "whole_station" not in narrow.columns
    assert narrow.count() > 0
    assert narrow.exceptAll(whole.select(*narrow.columns)).isEmpty() and whole.select(*narrow.columns).exceptAll(narrow).isEmpty()


def test_join_counts_copies_of_a_retried_landing_once(spark):
    prices = [(1, 0, "01", "DL", 2.0, "x"), (1, 1, None, "DL", 3.0, "x"), (1, 2, "9", "DL", 4.0, "x"), (2, 0, "01", "DL", 5.0, "x")]
    stations = [(1, n, "b", str(n), "B", code, "n", "a", (1.0, 2.0), True) for n, code in enumerate(["01", None, "01"])]
    pr = spark.createDataFrame(prices * 3, "poll_id long, seq int, stationcode string, fueltype string, price double, lastupdated string")
    st = spark.createDataFrame(
        stations * 2,
        "poll_id long, seq int, brandid string, stationid string, brand string, code string, name string, address string, "
        "location struct<latitude:double,longitude:double>, isAdBlueAvailable boolean",
    )
    rows = {how: sorted(join_records(pr, st, how).select("price", "stationid").collect(), key=str) for how in ("inner", "left")}
    assert [tuple(r) for r in rows["inner"]] == [(2.0, "0"), (2.0, "2")]
    assert [tuple(r) for r in rows["left"]] == [(2.0, "0"), (2.0, "2"), (3.0, None), (4.0, None), (5.0, None)]


def test_joined_records_stay_spread_over_small_partitions(spark, sf001):
    feed = Feed(spark, sf001)
    records = join_records(feed.landed_prices, feed.landed_stations)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert records.rdd.getNumPartitions() > usual
