"""A plain-Python, poll-by-poll model of the publishers, used to check the Spark jobs.

It reads the tables with pandas and applies each feed's usable polls in order,
exactly as the publishers are described: no windows, no epochs, just a dict of
state per feed.
"""

from __future__ import annotations

import math

import pandas as pd

STATION_FIELDS = ["brandid", "stationid", "brand", "code", "name", "address", "latitude", "longitude", "isAdBlueAvailable"]
VALUE_FIELDS = STATION_FIELDS + ["stationcode", "fueltype", "price", "lastupdated"]


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def load(data_dir: str):
    polls = pd.read_parquet(f"{data_dir}/fuel_polls.parquet")
    prices = pd.read_parquet(f"{data_dir}/price_records.parquet").drop_duplicates(["poll_id", "seq"])
    stations = pd.read_parquet(f"{data_dir}/station_records.parquet").drop_duplicates(["poll_id", "seq"])
    return polls, prices, stations


def _records(pr: pd.DataFrame, st: pd.DataFrame, inner: bool) -> list[dict]:
    by_code: dict = {}
    for s in st.sort_values("seq").itertuples(index=False):
        loc = s.location
        lat = None if loc is None else _none(loc.get("latitude"))
        lon = None if loc is None else _none(loc.get("longitude"))
        rec = dict(station_seq=int(s.seq), brandid=_none(s.brandid), stationid=_none(s.stationid), brand=_none(s.brand),
                   code=_none(s.code), name=_none(s.name), address=_none(s.address), latitude=lat, longitude=lon,
                   isAdBlueAvailable=_none(s.isAdBlueAvailable))
        if rec["code"] is not None:
            by_code.setdefault(rec["code"], []).append(rec)
    out = []
    for p in pr.sort_values("seq").itertuples(index=False):
        base = dict(seq=int(p.seq), stationcode=_none(p.stationcode), fueltype=_none(p.fueltype),
                    price=None if p.price is None else float(p.price), lastupdated=_none(p.lastupdated))
        matches = by_code.get(base["stationcode"], []) if base["stationcode"] is not None else []
        if matches:
            for m in matches:
                out.append({**m, **base})
        elif not inner:
            out.append({**{k: None for k in STATION_FIELDS}, "station_seq": None, **base})
    return out


def _complete(r: dict) -> bool:
    for k in VALUE_FIELDS:
        v = r[k]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return False
    return True


def clean(records: list[dict]) -> list[dict]:
    rows = [r for r in records if _complete(r)]
    rows.sort(key=lambda r: (r["seq"], r["station_seq"]))
    seen, kept = set(), []
    for r in rows:
        g = (r["brand"], r["stationid"], r["address"], r["fueltype"], r["lastupdated"])
        if g not in seen:
            seen.add(g)
            kept.append(r)
    return [r for r in kept if r["price"] > 0]


def _last_per_key(rows: list[dict]) -> dict:
    out = {}
    for r in sorted(rows, key=lambda r: (r["seq"], -1 if r["station_seq"] is None else r["station_seq"])):
        out[(r["stationcode"], r["fueltype"])] = r
    return out


def _differs(a, b) -> bool:
    a, b = _none(a), _none(b)
    return a is None or b is None or a != b


def run_publisher(data_dir: str, include_inserts: bool = False, clean_deltas: bool = False):
    """Return (published rows, state after every poll {(feed, batch_id): state})."""
    polls, prices, stations = load(data_dir)
    has_p, has_s = set(prices.poll_id), set(stations.poll_id)
    usable = polls[(polls.http_status == 200) & polls.body_error.isna() & polls.poll_id.isin(has_p) & polls.poll_id.isin(has_s)]
    pr_by, st_by = dict(tuple(prices.groupby("poll_id"))), dict(tuple(stations.groupby("poll_id")))
    published, states = [], {}
    for feed, fp in usable.groupby("feed"):
        state: dict = {}
        for poll in fp.sort_values("batch_id").itertuples(index=False):
            pr, st = pr_by[poll.poll_id], st_by[poll.poll_id]
            b = int(poll.batch_id)
            if clean_deltas:
                rows = clean(_records(pr, st, inner=True))
                if poll.mode == "full":
                    published += [dict(r, feed=feed, batch_id=b, kind="snapshot") for r in rows]
                    state = _last_per_key(rows)
                    for r in state.values():
                        r["batch_id"] = b
                else:
                    for key, r in _last_per_key(rows).items():
                        if key in state:
                            old = state[key]
                            if _differs(old["price"], r["price"]) or _differs(old["lastupdated"], r["lastupdated"]):
                                published.append(dict(r, feed=feed, batch_id=b, kind="change"))
                        state[key] = dict(r, batch_id=b)
            elif poll.mode == "full":
                rows = clean(_records(pr, st, inner=False))
                published += [dict(r, feed=feed, batch_id=b, kind="snapshot") for r in rows]
                state = {k: dict(r, batch_id=b) for k, r in _last_per_key(rows).items()}
            else:
                rows = [r for r in _records(pr, st, inner=False) if r["stationcode"] is not None and r["fueltype"] is not None]
                for r in rows:
                    r["price"] = _none(r["price"])
                for key, r in _last_per_key(rows).items():
                    if key in state:
                        old = state[key]
                        if _differs(old["price"], r["price"]) or _differs(old["lastupdated"], r["lastupdated"]):
                            published.append(dict(r, feed=feed, batch_id=b, kind="change"))
                    elif include_inserts:
                        published.append(dict(r, feed=feed, batch_id=b, kind="insert"))
                    state[key] = dict(r, batch_id=b)
            states[(feed, b)] = dict(state)
    return published, states


def rejected_rows(data_dir: str) -> list[dict]:
    """Price rows of usable polls that cleaning removes, with the first stage that left none of their records."""
    polls, prices, stations = load(data_dir)
    has_p, has_s = set(prices.poll_id), set(stations.poll_id)
    usable = polls[(polls.http_status == 200) & polls.body_error.isna() & polls.poll_id.isin(has_p) & polls.poll_id.isin(has_s)]
    pr_by, st_by = dict(tuple(prices.groupby("poll_id"))), dict(tuple(stations.groupby("poll_id")))
    out = []
    for poll in usable.itertuples(index=False):
        pr, st = pr_by[poll.poll_id], st_by[poll.poll_id]
        recs = _records(pr, st, inner=True)
        complete = sorted((r for r in recs if _complete(r)), key=lambda r: (r["seq"], r["station_seq"]))
        seen, kept = set(), []
        for r in complete:
            g = (r["brand"], r["stationid"], r["address"], r["fueltype"], r["lastupdated"])
            if g not in seen:
                seen.add(g)
                kept.append(r)
        stages = [
            ("no_station", {r["seq"] for r in recs}),
            ("missing_value", {r["seq"] for r in complete}),
            ("duplicate", {r["seq"] for r in kept}),
            ("not_positive", {r["seq"] for r in kept if r["price"] > 0}),
        ]
        for p in pr.itertuples(index=False):
            for reason, alive in stages:
                if int(p.seq) not in alive:
                    out.append(dict(feed=poll.feed, poll_id=int(poll.poll_id), seq=int(p.seq),
                                    stationcode=_none(p.stationcode), fueltype=_none(p.fueltype), reason=reason))
                    break
    return out
