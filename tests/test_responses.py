"""The stream over raw responses, stopped and started between them.  The responses are made up for the test."""

from __future__ import annotations

import math

from pumpwatch.streaming.responses import RESPONSE, classify_responses, needed_of, read_output, run_response_stream

GOOD = '{"prices": [{"stationcode": "01", "fueltype": "DL", "price": NaN}, {"stationcode": "2", "price": 9.5}], "stations": [{"code": "01", "location": {"latitude": 1.5}}]}'
CASES = [
    (200, GOOD, "ok", 1, 2), (200, GOOD[:-1], "unreadable", None, None), (200, "", "unreadable", None, None), (200, None, "unreadable", None, None),
    (200, "[]", "unreadable", None, None), (200, '{"stations": [{"isAdBlueAvailable": False}]}', "unreadable", None, None),
    (500, GOOD, "http_error", None, None), (None, None, "http_error", None, None), (200, "{}", "no_prices", 0, 0),
    (200, '{"stations": [{"code": "1"}], "prices": []}', "no_prices", 1, 0), (200, '{"prices": [{"price": 1}]}', "no_stations", 0, 1),
]


def test_every_response_ends_in_one_place(spark, scratch):
    rows = [(i, "f", i, status, body) for i, (status, body, *_) in enumerate(CASES)]
    for part in (rows[:4], rows[4:], []):
        spark.createDataFrame(part, RESPONSE).write.mode("append").parquet(f"{scratch}/landing")
        run_response_stream(spark, f"{scratch}/landing", scratch, max_files=2)
    got = read_output(spark, scratch, "outcomes").orderBy("poll_id").collect()
    assert [(r["outcome"], r["n_stations"], r["n_prices"]) for r in got] == [tuple(c[2:]) for c in CASES]
    bad = {r["poll_id"]: (r["outcome"], r["body"]) for r in read_output(spark, scratch, "quarantine").collect()}
    assert bad == {i: (outcome, body) for i, (_, body, outcome, *_) in enumerate(CASES) if outcome != "ok"}
    prices = read_output(spark, scratch, "prices").orderBy("seq").collect()
    assert [(r["poll_id"], r["seq"], r["stationcode"]) for r in prices] == [(0, 0, "01"), (0, 1, "2")] and math.isnan(prices[0]["price"])
    assert [r["location"]["latitude"] for r in read_output(spark, scratch, "stations").collect()] == [1.5]


def test_no_response_is_held_as_text_and_as_rows(spark):
    # Made-up responses, one of them cut short on purpose.
    good = '{"stations":[{"code":"1"}],"prices":[{"stationcode":"1","fueltype":"E10","price":1.5}]}'
    landed = spark.createDataFrame([(1, "z", 0, 200, good), (2, "z", 1, 200, good[:20])], RESPONSE)
    held = needed_of(classify_responses(landed)).orderBy("poll_id").collect()
    assert [(r.outcome, r.body, r.read is None) for r in held] == [("ok", None, False), ("unreadable", good[:20], True)]
