"""Ingest, message, encoding and upsert jobs against the same rules written in plain Python."""

from __future__ import annotations

import json

import duckdb
import pytest

from pumpwatch.plans import ingest, records
from tests import bruteforce
from tests.bruteforce import  _none, _records
from tests.compare import _norm, diff, rows_of_spark


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def same(df, rows: list[dict]) -> None:
    want = sorted((tuple(_norm(_none(r.get(c))) for c in df.columns) for r in rows), key=repr)
    got = sorted((tuple(None if v == "NaN" else v for v in r) for r in rows_of_spark(df)), key=repr)
    assert got == want, diff(got, want)


def by_poll(folder: str):
    polls, prices, stations = bruteforce.load(folder)
    return list(polls.itertuples(index=False)), dict(tuple(prices.groupby("poll_id"))), dict(tuple(stations.groupby("poll_id")))


def outcome(poll, prices: dict, stations: dict) -> str:
    if poll.http_status != 200:
        return "http_error"
    if _none(poll.body_error) is not None:
        return "unreadable"
    return "no_prices" if poll.poll_id not in prices else "no_stations" if poll.poll_id not in stations else "ok"


def test_ingest_and_split(spark, folder):
    polls, prices, stations = by_poll(folder)
    rows = [dict(poll_id=p.poll_id, status=outcome(p, prices, stations), n_prices=len(prices.get(p.poll_id, ())), n_stations=len(stations.get(p.poll_id, ()))) for p in polls]
    same(ingest.ingest_polls(spark, folder).select("poll_id", "status", "n_prices", "n_stations"), rows)
    readable = {p.poll_id: p for p in polls if outcome(p, prices, stations) not in ("http_error", "unreadable")}
    split = [dict(r._asdict(), feed=readable[i].feed) for i, part in prices.items() if i in readable for r in part.itertuples(index=False)]
    same(ingest.split_prices(spark, folder).select("poll_id", "feed", "seq", "stationcode", "fueltype", "price", "lastupdated"), split)
    listed = [dict(r._asdict(), latitude=(r.location or {}).get("latitude")) for i, part in stations.items() if i in readable for r in part.itertuples(index=False)]
    same(ingest.split_stations(spark, folder).select("poll_id", "seq", "code", "brand", "name", "address", "latitude", "isAdBlueAvailable"), listed)


def decoded(value: str) -> list | None:
    """The records of a message, or None if it is rejected."""
    def refuse(constant):
        if constant != "NaN":
            raise ValueError(constant)

    try:
        found = json.loads(value, parse_constant=refuse)
    except ValueError:
        return None
    found = [found] if isinstance(found, dict) else found
    return found if isinstance(found, list) and all(isinstance(r, dict) for r in found) else None


def as_message(record: dict) -> dict:
    names = {"latitude": "location.latitude", "longitude": "location.longitude"}
    return {names.get(k, k): _none(record[k]) for k in bruteforce.VALUE_FIELDS}


def test_redundant_code_is_dropped(spark, sf001):
    found = records.drop_redundant_code(spark, sf001)
    assert "code" not in found.columns
    _, prices, stations = by_poll(sf001)
    rows = [dict(r, poll_id=i) for i in prices if i in stations for r in _records(prices[i], stations[i], inner=True)]
    same(found.select("poll_id", "seq", "station_seq", "stationcode", "fueltype", "price", "brand"), rows)
