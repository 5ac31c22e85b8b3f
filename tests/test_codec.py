"""Decoding and encoding of published records on small hand-made payloads."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from pumpwatch.functions import codec
from pumpwatch.functions.codec import json_shape, record_array, record_struct, to_json_all_fields

# Payloads below are made up for the test.
REC = '{"stationcode": "1", "fueltype": "E10", "price": 150.0, "lastupdated": "05/06/2025 07:00:00"}'
CASES = [
    (REC, "object"),
    ("[" + REC + ", " + REC.replace("150.0", "NaN") + "]", "array"),
    ("[]", "array"),
    ("{bad", None),
    ("[null]", None),
    ("[{}, 5]", None),
    ("7", None),
    ('"ok"', None),
    ("true", None),
    ("null", None),
    ("{'stationcode': '1'}", None),
    ('{"stationcode": "1"', None),
    ('{"price": 1.0}', "object"),
    ('{"stationcode": 40071, "fueltype": "DL", "extra": [1, 2]}', "object"),
    ('{"a": 1} xyz', None),
    ("[{]", None),
    ('{"a": 1} {"a": 2}', None),
    ('{"a": 1}, {"a": 2}', None),
    ("[{}] []", None),
    ("", None),
]


def test_json_shape(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    got = [r["s"] for r in df.select(json_shape("value").alias("s")).collect()]
    assert got == [s for _, s in CASES]


def test_texts_that_are_taken_apart_follow_the_same_rules(spark, monkeypatch):
    """What the parser gives up on is judged by ``from_json``, with the same outcome."""
    monkeypatch.setattr(codec, "_values", lambda text: F.lit(None).cast("array<variant>"))
    cases = [*CASES, ('{"a": {"b": 1,}}', None), ('{"a": Infinity}', None), ("[[{}]]", None), ('["{}"]', None), ('{"a": [{"b": None}]}', None), ('{"a": 01}', None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "value string")
    got = [r["s"] for r in df.select(json_shape("value").alias("s")).collect()]
    assert list(zip(cases, got)) == [(c, c[1]) for c in cases]


def test_repeated_fields_and_long_objects_are_records(spark):
    twice = '{"stationcode": "1", "stationcode": "2", "price": 3}'
    df = spark.createDataFrame([(0, twice), (1, f"[{twice}, {{}}]"), (2, twice + "}")], "n int, value string")
    long = F.concat(F.lit('{"stationcode": "3", "extra": "'), F.repeat(F.lit("x"), F.lit(17_000_000)), F.lit('"}'))
    df = df.unionByName(spark.range(1).select(F.lit(3).alias("n"), long.alias("value")))
    got = df.select("n", json_shape("value").alias("shape"), codec.is_json("value").alias("valid"), record_array("value")["stationcode"].alias("codes")).orderBy("n").collect()
    assert [tuple(r)[:3] for r in got] == [(0, "object", True), (1, "array", True), (2, None, False), (3, "object", True)]
    assert [r["codes"] for r in got][::3] == [["2"], ["3"]]


def test_encode_then_decode_round_trip(spark):
    rows = [
        ("", "S1", "ACME", "007", 'Quote "and" comma, here', "1 MAIN RD, TOWN", -32.5, 151.25, False, "007", "E10", float("nan"), "05/06/2025 07:00:00"),
        (None, None, None, None, None, None, None, None, None, "9", " dl", 12.5, None),
    ]
    cols = "brandid string, stationid string, brand string, code string, name string, address string, latitude double, longitude double, isAdBlueAvailable boolean, stationcode string, fueltype string, price double, lastupdated string"
    df = spark.createDataFrame(rows, cols)
    enc = df.select(to_json_all_fields(record_struct()).alias("value"))
    for r in enc.collect():
        obj = json.loads(r["value"])
        assert len(obj) == 13  # every field present, nulls written as null
    back = enc.select(F.inline(record_array("value"))).collect()
    assert back[0]["code"] == "007" and back[0]["name"] == 'Quote "and" comma, here'
    assert back[0]["price"] is None or math.isnan(back[0]["price"]) is False
    assert back[1]["brandid"] is None and back[1]["fueltype"] == " dl"
