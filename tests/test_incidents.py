"""Incident grouping against a brute-force pairwise check with union-find."""

import datetime as dt
import math
import random

from landwise.operators.spatial import EARTH_RADIUS_M
from landwise.plans.requests import duplicate_request_incidents
from landwise.schemas import REQUEST_COLUMNS


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _brute(points):
    parent = {k: k for k, *_ in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (k1, g1, t1, la1, lo1) in enumerate(points):
        for k2, g2, t2, la2, lo2 in points[i + 1:]:
            if g1 == g2 and abs((t1 - t2).total_seconds()) <= 3600 and _hav((la1, lo1), (la2, lo2)) <= 100:
                parent[find(k1)] = find(k2)
    groups = {}
    for k, *_ in points:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for k in members:
                out[k] = (min(members), len(members))
    return out


def test_incidents_match_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    centres = [(41.48, -93.65), (64.1, -21.9), (-33.9, 151.2), (0.0005, 0.0005)]
    points = []
    for i in range(600):
        lat0, lon0 = rng.choice(centres)
        spread = rng.choice([0.0003, 0.001, 0.003])
        lat = lat0 + rng.uniform(-spread, spread)
        lon = lon0 + rng.uniform(-spread, spread) / max(0.2, math.cos(math.radians(lat0)))
        t = base + dt.timedelta(minutes=rng.choice([rng.uniform(0, 240), 30 * (i % 9)]))
        points.append((f"k{i:04d}", rng.choice(["Noise", "Pothole"]), t, lat, lon))
    # A crowd at one spot and a chain of links 90 m and 50 minutes apart
    # (made-up requests for the test).
    for i in range(40):
        points.append((f"crowd{i:03d}", "Noise", base + dt.timedelta(hours=10), 41.5, -93.6))
    for i in range(6):
        points.append((f"chain{i}", "Pothole", base + dt.timedelta(hours=20, minutes=50 * i),
                       41.6 + i * 90 / 111_195, -93.6))
    # One spot reported every 25 minutes for five hours, and a second spot
    # 60 m away reported twice.
    for i in range(12):
        points.append((f"spot{i:02d}", "Noise", base + dt.timedelta(hours=30, minutes=25 * i), 41.7, -93.7))
    for i in range(2):
        points.append((f"near{i}", "Noise", base + dt.timedelta(hours=34, minutes=10 * i),
                       41.7 + 60 / 111_195, -93.7))
    # Close pairs near a pole and on both sides of the 180th meridian.
    for k, lat, lon in (("pole0", 89.99, 0.0), ("pole1", 89.99, 3.0), ("pole2", 89.9999, -90.0), ("pole3", 89.9999, 90.0),
                        ("line0", 10.0, 179.9999), ("line1", 10.0, -179.9999)):
        points.append((k, "Noise", base + dt.timedelta(hours=50), lat, lon))
    rows = []
    for k, g, t, lat, lon in points:
        row = dict.fromkeys(REQUEST_COLUMNS)
        row.update(unique_key=k, complaint=g, status="Open", created_date=t, last_updat_date=t, lat=lat, long=lon)
        rows.append(tuple(row[c] for c in REQUEST_COLUMNS))
    schema = ("unique_key string, complaint string, source string, status string, status_change_date timestamp, "
              "created_date timestamp, last_updat_date timestamp, close_date timestamp, address string, "
              "street_num string, street_name string, city string, zip string, county string, x_coords double, "
              "y_coords double, lat double, long double, location string, council_district bigint, "
              "map_page string, map_tile string")
    df = spark.createDataFrame(rows, schema)
    got = {r.unique_key: (r.incident_key, r.incident_size)
           for r in duplicate_request_incidents(spark, df).collect()}
    want = _brute(points)
    assert got == want
    assert want["chain5"] == ("chain0", 6) and want["crowd039"] == ("crowd000", 40)
    assert want["spot11"] == ("near0", 14)
    assert want["pole1"] == ("pole0", 2) and want["pole3"] == ("pole2", 2) and want["line1"] == ("line0", 2)
