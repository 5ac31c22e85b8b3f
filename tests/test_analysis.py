"""Cheapest stations nearby at places where longitudes jump or meet."""

from __future__ import annotations

import math
import random

from pumpwatch.plans.analysis import cheapest_near


def km(a: tuple, b: tuple) -> float:
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    cosine = math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def test_poles_date_line_and_shared_places(spark):
    picked = random.Random(4)
    centres = [(89.9, 0.0), (-90.0, 40.0), (-17.0, 179.95), (-17.0, -179.95), (-33.8, 151.2)]
    rows = []
    for i in range(150):
        lat, lon = picked.choice(centres)
        place = (max(-90.0, min(90.0, lat + picked.uniform(-0.3, 0.3))), lon + picked.uniform(-0.04, 0.04) * (50 if abs(lat) > 80 else 1))
        rows.append((f"s{i}", picked.choice(["DL", "E10"]), float(picked.randint(100, 130)), *(rows[-1][3:] if i % 5 == 4 else place)))
    found = cheapest_near(spark.createDataFrame(rows, "stationcode string, fueltype string, price double, latitude double, longitude double"), 25.0)
    got = {(r["stationcode"], r["fueltype"]): (r["cheapest_price"], round(r["distance_km"], 2), r["cheapest_code"]) for r in found.collect()}
    want = {}
    for code, fuel, _, *place in rows:
        offers = [(p, round(km(place, q), 2), c) for c, f, p, *q in rows if f == fuel and km(place, q) <= 25]
        want[code, fuel] = min(offers)
    assert got == want
