"""Skew-safe operators against brute force on a hot group with many ties."""

import math
import random

import pytest

from landwise.operators.latest import latest_by_key
from landwise.operators.quantiles import exact_lower_quantile
from landwise.operators.ranking import rank_desc, top_k_with_ties


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rng.choice(["a", "b", "c", "d"])
        rows.append((g, f"k{i}", rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13, rng.randint(0, 100)])))
    return rows, spark.createDataFrame(rows, "g string, k string, v bigint")


def _ranks(rows):
    out = {}
    for g, k, v in rows:
        out[(g, k)] = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
    return out


def test_rank_desc_matches_brute_force(skewed):
    rows, df = skewed
    want = _ranks(rows)
    got = {(r.g, r.k): r.rank for r in rank_desc(df, ["g"], "v").collect()}
    assert got == want


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_k_with_ties(skewed, k):
    rows, df = skewed
    want = {key: r for key, r in _ranks(rows).items() if r <= k}
    got = {(r.g, r.k): r.rank for r in top_k_with_ties(df, ["g"], "v", k, salt_of="k", salt_buckets=8).collect()}
    assert got == want


def test_top_k_without_groups(skewed):
    rows, df = skewed
    order = sorted((v for _, _, v in rows), reverse=True)
    got = top_k_with_ties(df, [], "v", 5, salt_of="k").collect()
    assert all(r.rank == 1 + sum(1 for v in order if v > r.v) for r in got)
    assert len(got) == sum(1 for v in order if 1 + sum(1 for w in order if w > v) <= 5)


@pytest.mark.parametrize("q", [0.5, 0.9, 0.01, 1.0])
def test_exact_lower_quantile(spark, skewed, q):
    rows, df = skewed
    got = {r.g: r.out for r in exact_lower_quantile(df.selectExpr("g", "CAST(v AS DOUBLE) AS v"), ["g"], "v",
                                                     q, "out", accuracy=100).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for g2, _, v in rows if g2 == g)
        assert got[g] == vals[max(1, math.ceil(q * len(vals))) - 1]


def test_latest_by_key_picks_greatest(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 5, None), ("b", 5, None), ("c", 0, "w")]
    df = spark.createDataFrame(rows, "key string, ts int, payload string")
    got = {r.key: (r.ts, r.payload) for r in latest_by_key(df, ["key"], ["ts"]).collect()}
    assert got == {"a": (3, "y"), "b": (5, None), "c": (0, "w")}
