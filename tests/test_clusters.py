"""k-means hot spots: every located request is assigned to its nearest centre."""

import math

from pyspark.sql import functions as F

from landwise.plans import requests
from landwise.sources.tables import service_requests


def test_each_request_gets_nearest_centre(spark, sf001):
    cur = requests.current_requests(service_requests(spark, sf001))
    out = requests.request_location_clusters(cur, k=5)
    rows = out.collect()
    located = cur.where(requests.has_location()).count()
    assert len(rows) == located
    centres = {r.cluster: (r.centre_lat, r.centre_long) for r in rows}
    assert 1 <= len(centres) <= 5

    def chord(a, b):
        va = [math.cos(math.radians(a[0])) * math.cos(math.radians(a[1])),
              math.cos(math.radians(a[0])) * math.sin(math.radians(a[1])), math.sin(math.radians(a[0]))]
        vb = [math.cos(math.radians(b[0])) * math.cos(math.radians(b[1])),
              math.cos(math.radians(b[0])) * math.sin(math.radians(b[1])), math.sin(math.radians(b[0]))]
        return sum((x - y) ** 2 for x, y in zip(va, vb))

    pos = {r.unique_key: (r.lat, r.long) for r in cur.where(requests.has_location()).select(
        "unique_key", "lat", "long").collect()}
    for r in rows[:500]:
        p = pos[r.unique_key]
        best = min(centres, key=lambda c: chord(p, centres[c]))
        assert math.isclose(chord(p, centres[best]), chord(p, centres[r.cluster]), rel_tol=1e-6, abs_tol=1e-15)
    assert out.where(F.col("distance_m") < 0).count() == 0
