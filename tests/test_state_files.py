"""Saved-state readers against Python's csv and json modules, on hand-made files and the datasets."""

from __future__ import annotations

import csv
import json
import math

import duckdb
import pytest

from pumpwatch.sinks import read_state_csv_dir, write_state_csv_per_feed

HEADER = "brandid,stationid,brand,name,address,location.latitude,location.longitude,isAdBlueAvailable,stationcode,fueltype,price,lastupdated"
# A made-up state file: quoted commas, a doubled quote, an embedded newline,
# an empty field, 'nan', a short line and a line that ends inside quotes.
CSV_TEXT = "\n".join(
    [
        HEADER,
        'B1,,Acme,"Acme ""North""","1 MAIN RD, TOWN",-32.5,151.25,False,007,E10,150.0,05/06/2025 07:00:00',
        'B1,S2,Acme,Acme South,"2 MAIN RD,\nTOWN",-32.6,151.3,True,008,DL,nan,05/06/2025 07:00:00',
        "B1,S3,Acme,short line",
        'B1,S4,Acme,Acme East,"3 MAIN RD, TOWN",-32.7,151.4,True,009,U91,151.0,05/06/2025 07:00:00',
        'B1,S5,Acme,Acme West,"unterminated',
    ]
)


def _python_csv(text):
    lines = text.split("\n")
    recs, cur = [], []
    for line in lines:
        cur.append(line)
        if sum(x.count('"') for x in cur) % 2 == 0:
            recs.append("\n".join(cur))
            cur = []
    header = next(csv.reader([recs[0]]))
    out = []
    for i, r in enumerate(recs[1:], start=1):
        row = next(csv.reader([r]))
        if len(row) == len(header):
            out.append((i, dict(zip(header, row))))
    return out


def test_csv_state_round_trip_is_exact(spark, scratch):
    """Spaces, quotes, the text \\N, empty strings and nulls come back as they were (made-up rows)."""
    columns = "feed string, brandid string, stationid string, brand string, name string, address string, latitude double, longitude double, isAdBlueAvailable boolean, stationcode string, fueltype string, price double, lastupdated string"
    rows = [
        ("f", "", "S1 ", "\\N", 'a "b", c', "1 MAIN RD\nTOWN", 1.5, None, True, " 07", " U91", 150.0, None),
        ("f", None, "", " ", "n", "", None, 2.5, None, "08", "E10 ", None, "05/06/2025 07:00:00"),
    ]
    for _ in range(2):  # a second call must find the same schema
        write_state_csv_per_feed(spark.createDataFrame(rows, columns), f"{scratch}/state")
        assert sorted(map(tuple, read_state_csv_dir(spark, f"{scratch}/state").collect()), key=repr) == sorted(rows, key=repr)


# Made-up subscriber state files for the test.
JSON_FILES = [
    ("a", "t/a", '[\n  {"stationcode": 7, "fueltype": "E10", "price": NaN},\n  {"stationcode": "8", "price": 1.5}\n]'),
    ("b", "t/b", '[{"stationcode": "1"'),
    ("c", "t/c", ""),
    ("d", "t/d", None),
    ("e", "t/e", '{"stationcode": "1"}'),
    ("f", "t/f", "[1, 2]"),
]
