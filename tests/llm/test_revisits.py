import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from landwise.llm.revisits import CONTENT_HEADERS, canonical_url, resolve_revisits

SCHEMA = ("record_id bigint, url string, fetched_at timestamp, status int, "
          "headers array<struct<name:string,value:string>>, payload string, hour int, state string")


def test_canonical_url(spark):
    same = ["http://Example.com/a/b?x=1", "https://www.example.com:443/a/b/?x=1#top", "//user@EXAMPLE.com:80/a/b?x=1"]
    other = ["http://example.com/A/b?x=1", "http://example.com:8080/a/b?x=1", "no url", None,
             "http://www.com/a", "http://www.www.com/a", "http://com/a", "http://www.example.com:8080"]
    df = spark.createDataFrame([(u,) for u in same + other], "u string")
    got = [r[0] for r in df.select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.com/a/b?x=1"] * 3 + ["example.com/A/b?x=1", "example.com:8080/a/b?x=1", "no url", None,
                                                "www.com/a", "www.com/a", "com/a", "example.com:8080"]


def expected(rows):
    out = {}
    for rid, url, at, status, headers, payload, *_ in rows:
        names = lambda hs: {(n or "").lower(): v for n, v in reversed(hs or [])}
        if status not in (200, 304) or url is None or at is None:
            out[rid] = ("other", None, headers, None)
        elif status == 200:
            out[rid] = ("response", rid, headers, payload)
        else:
            earlier = [r for r in rows if r[1] == url and r[3] == 200 and r[2] is not None and r[2] < at]
            if not earlier:
                out[rid] = ("missing", None, headers, None)
                continue
            source = max(earlier, key=lambda r: (r[2], r[0]))
            mine, theirs = names(headers), names(source[4])
            key = next((k for k in ("etag", "last-modified") if mine.get(k) is not None and theirs.get(k) is not None), None)
            if key and mine[key].removeprefix("W/") != theirs[key].removeprefix("W/"):
                out[rid] = ("changed", None, headers, None)
            else:
                new = [h for h in headers or [] if h[0] is not None and h[0].lower() not in CONTENT_HEADERS]
                kept = [h for h in source[4] or [] if h[0] is None or h[0].lower() not in {n.lower() for n, _ in new}]
                out[rid] = ("resolved", source[0], kept + new, source[5])
    return out


def test_equals_brute_force(spark):
    dice = random.Random(2)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(700):
        headers = [(n, v) for n, v in (("ETag", dice.choice(["a", "W/a", "b"])), ("Last-Modified", dice.choice("xy")),
                                       ("Content-Type", f"t{i}"), ("Date", str(i)), (None, "?")) if dice.random() < 0.6]
        rows.append((i, dice.choice(["hot/1"] * 6 + ["b/2", "c/3", None]),
                     None if i % 97 == 0 else start + timedelta(minutes=dice.randrange(0, 900, 5)),
                     dice.choice([200, 304, 304, 304, 404, None]), None if i % 50 == 0 else headers, f"p{i}", 1, "x"))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.record_id: (r.state, r.source_id, None if r.headers is None else [tuple(h) for h in r.headers], r.payload)
           for r in resolve_revisits(df).collect()}
    assert got == expected(rows)
    assert {s for s, *_ in got.values()} == {"response", "resolved", "changed", "missing", "other"}
    assert resolve_revisits(df.limit(0)).collect() == []


def test_repeated_record_ids_stay_single_rows(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    full = (1, "a/b", at, 200, None, "page", 1, "x")
    rows = [full, full, (2, "a/b", at + timedelta(hours=3), 304, None, None, 1, "x")]
    got = [(r.record_id, r.state, r.payload) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got) == [(1, "response", "page"), (1, "response", "page"), (2, "resolved", "page")]
