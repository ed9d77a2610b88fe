"""Approximate reports within their error bounds, against exact answers."""

import bisect
import math

from landwise.plans import names, orders, orders_sql, requests, requests_sql


def _within(est, exact, rel=0.10, absolute=2):
    return abs(est - exact) <= max(rel * exact, absolute)


def test_distinct_names_per_year(spark, duck, sf001):
    exact = dict(duck.sql("SELECT year, count(DISTINCT name) FROM name_counts GROUP BY year").fetchall())
    got = {r.year: r.est_names for r in names.approx_distinct_names_per_year_report(spark, sf001).collect()}
    assert set(got) == set(exact) and all(_within(got[y], exact[y]) for y in exact)


def test_distinct_customers(spark, duck, sf001):
    exact = dict(duck.sql(f"SELECT restaurant, count(DISTINCT customer_id) FROM ({orders_sql.CLEAN_ORDER_RECORDS_SQL}) "
                          "GROUP BY 1").fetchall())
    got = {r.restaurant: r.est_customers for r in orders.approx_distinct_customers_report(spark, sf001).collect()}
    assert set(got) == set(exact) and all(_within(got[k], exact[k]) for k in exact)


def _rank_ok(values, v, q, slack_rel, slack_abs):
    """Some rank of v (1-based, any among equal values) lies within
    slack_rel * n + slack_abs of q * n."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target = q * n
    return lo - (slack_rel * n + slack_abs) <= target <= hi + (slack_rel * n + slack_abs)


def test_name_count_quantiles(spark, duck, sf001):
    rows = duck.sql("SELECT year, count FROM name_counts WHERE count IS NOT NULL").fetchall()
    by_year = {}
    for y, c in rows:
        by_year.setdefault(y, []).append(c)
    got = names.name_count_quantiles_report(spark, sf001).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        assert _rank_ok(by_year[r.year], r.p50, 0.5, 0.01, 1)
        assert _rank_ok(by_year[r.year], r.p90, 0.9, 0.01, 1)


def test_amount_quantiles(spark, duck, sf001):
    rows = duck.sql(f"SELECT restaurant, CAST(amount AS BIGINT) FROM ({orders_sql.CLEAN_ORDER_RECORDS_SQL}) "
                    "WHERE regexp_matches(amount, '^[0-9]+$')").fetchall()
    by = {}
    for k, a in rows:
        by.setdefault(k, []).append(a)
    for r in orders.approx_amount_quantiles_report(spark, sf001).collect():
        assert _rank_ok(by[r.restaurant], r.p50, 0.5, 0.01, 1)
        assert _rank_ok(by[r.restaurant], r.p95, 0.95, 0.01, 1)


def test_close_time_quantiles(spark, duck, sf001):
    rows = duck.sql(f"SELECT complaint, (epoch_us(close_date) - epoch_us(created_date)) / 3600000000.0 "
                    f"FROM ({requests_sql.CURRENT_REQUESTS_SQL}) WHERE created_date IS NOT NULL "
                    f"AND close_date IS NOT NULL").fetchall()
    by = {}
    for k, h in rows:
        by.setdefault(k, []).append(h)
    got = requests.approx_close_time_quantiles_report(spark, sf001).collect()
    assert {r.complaint for r in got} == set(by)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            close = min(by[r.complaint], key=lambda x: abs(x - v))
            assert math.isclose(close, v, rel_tol=1e-9, abs_tol=1e-9)
            assert _rank_ok(by[r.complaint], close, q, 0.01, 1)


def test_top_names_bounds(spark, duck, sf001):
    totals = dict(duck.sql("SELECT name, sum(count) FROM name_counts WHERE count IS NOT NULL GROUP BY 1").fetchall())
    n_total = sum(totals.values())
    twentieth = sorted(totals.values(), reverse=True)[min(19, len(totals) - 1)]
    got = names.approx_top_names_report(spark, sf001).collect()
    assert len(got) == min(20, len(totals)) and len({r.name for r in got}) == len(got)
    for r in got:
        assert abs(r.est_births - totals[r.name]) <= 0.001 * n_total
        assert totals[r.name] >= twentieth - 0.002 * n_total
