"""Flattening nested records."""

from __future__ import annotations

import pytest

from pumpwatch.operators.flatten import flatten_nested
from pumpwatch.plans.ingest import flatten_stations

NESTED = "id int, a struct<b: struct<c: int, `d.e`: string>, list: array<struct<x: int>>>, `f.g` string"


def test_structs_of_any_depth_become_columns(spark):
    df = spark.createDataFrame([(1, ((2, "three"), [(4,)]), "five"), (6, (None, None), None), (7, None, "eight")], NESTED)
    flat = flatten_nested(df)
    assert flat.columns == ["id", "a.b.c", "a.b.d.e", "a.list", "f.g"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [(1, 2, "three", [(4,)], "five"), (6, None, None, None, None), (7, None, None, None, "eight")]
    assert flatten_nested(df, "_").columns == ["id", "a_b_c", "a_b_d.e", "a_list", "f.g"]
    assert flatten_nested(flat).columns == flat.columns


def test_clashing_names_are_an_error(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b: int>, `a.b` int")
    with pytest.raises(ValueError, match="a.b"):
        flatten_nested(df)
    assert flatten_nested(df, "/").columns == ["a/b", "a.b"]


def test_stations_of_landed_envelopes(spark, sf001):
    flat = flatten_stations(spark, sf001)
    assert {"location.latitude", "location.longitude"} <= set(flat.columns)
    raw = spark.read.parquet(f"{sf001}/station_records.parquet").distinct().selectExpr("poll_id", "seq", "location.latitude AS lat", "code")
    both = flat.selectExpr("poll_id", "seq", "`location.latitude` AS lat", "code")
    assert both.count() == raw.count() and both.exceptAll(raw).isEmpty()
