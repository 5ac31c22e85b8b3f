"""Strict and lenient parsing of day-first update times."""

from __future__ import annotations

import datetime as dt

from pumpwatch.functions.timeparse import parse_lastupdated, parse_lastupdated_dayfirst

CASES = [
    ("05/06/2025 07:00:00", dt.datetime(2025, 6, 5, 7, 0, 0), dt.datetime(2025, 6, 5, 7, 0, 0)),
    ("28/05/2025 08: 12: 31", None, dt.datetime(2025, 5, 28, 8, 12, 31)),
    ("5/6/2025 8:12:31", None, dt.datetime(2025, 6, 5, 8, 12, 31)),
    ("31/02/2025 00:00:00", None, None),
    ("29/02/2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("05/06/2025 24:00:00", None, None),
    ("05/06/2025 07:00:00 ", None, None),
    ("05/06/2025 07:00:00\n", None, None),
    ("2025-06-05 07:00:00", None, None),
    (None, None, None),
]


def test_parsers(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in CASES], "s string")
    out = df.select(parse_lastupdated("s").alias("a"), parse_lastupdated_dayfirst("s").alias("b")).collect()
    assert [r["a"] for r in out] == [a for _, a, _ in CASES]
    assert [r["b"] for r in out] == [b for _, _, b in CASES]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("05/10/2025 02:30:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        epoch = df.select(parse_lastupdated("s").cast("long").alias("e")).first()["e"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert epoch == int(dt.datetime(2025, 10, 5, 2, 30, tzinfo=dt.timezone.utc).timestamp())
