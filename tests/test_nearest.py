"""Nearest places against all pairs."""

import math
import os
import random

import duckdb
import pytest

from landwise.operators.nearest import nearest_places
from landwise.plans.requests import fill_missing_districts_report
from landwise.plans.requests_sql import NEAREST_DISTRICTS_SQL
from tests.conftest import data_root


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_anywhere_on_the_globe(spark):
    r = random.Random(5)
    # A dense town, places all over the world, and some at the poles and the 180th meridian.
    town = {(round(41 + r.random() / 100, 6), round(-93 + r.random() / 100, 6)) for _ in range(1500)}
    world = {(math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180)) for _ in range(60)}
    places = sorted(town | world | {(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (0.0, -179.9)})
    wanted = [(math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180)) for _ in range(60)]
    wanted += [(41 + r.random() / 100, -93 + r.random() / 100) for _ in range(60)]
    wanted += [places[0], (90.0, 77.0), (-89.9, 170.0), (10.0, -180.0), (0.0, 179.99), (0.0, 0.0), (42.0, -93.0)]
    got = nearest_places(spark.createDataFrame(wanted, "lat double, long double"),
                         spark.createDataFrame(places, "lat double, long double")).collect()
    assert len(got) == len(wanted)
    for row in got:
        here = (row.lat, row.long)
        best = min(metres(here, p) for p in places)
        assert abs(row.distance_m - best) < 0.001 and abs(metres(here, tuple(row.nearest)) - best) < 0.001


def test_no_places(spark):
    none = spark.createDataFrame([], "lat double, long double")
    some = spark.createDataFrame([(1.0, 2.0)], "lat double, long double")
    assert nearest_places(some, none).isEmpty() and nearest_places(none, some).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_districts_of_the_nearest_requests(spark, folder):
    path = os.path.join(data_root(), folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW service_requests AS SELECT * FROM read_parquet('{path}/service_requests.parquet')")
    want = {r[0]: r[1:] for r in con.sql(NEAREST_DISTRICTS_SQL).fetchall()}
    got = {r[0]: r[1:] for r in fill_missing_districts_report(spark, path).collect()}
    assert got.keys() == want.keys() and want
    for key, (nearest, district, distance) in got.items():
        assert distance == pytest.approx(want[key][2], abs=0.001)
        assert (nearest, district) == want[key][:2]
