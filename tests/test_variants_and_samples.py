"""Spelling variants, weighted samples and stored customer summaries on small inputs."""

import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landwise.operators.sampling import weighted_sample
from landwise.operators.spelling import one_letter_variants
from landwise.plans.customers import add_orders, customers_shared
from landwise.session import new_run_dir


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    dice = random.Random(8)
    texts = {"".join(dice.choices("aabé😀", k=dice.randrange(6))) for _ in range(400)} | {"x" * 700, "x" * 701, "x" * 350 + "y" + "x" * 349}
    rows = [(t,) for t in texts] + [(None,), ("aa",), ("aa",)]
    got = [tuple(r) for r in one_letter_variants(spark.createDataFrame(rows, "id string"), "id").collect()]
    texts.add("aa")
    wanted = {(a, b) for a in texts for b in texts if a < b and one_apart(a, b)}
    assert len(got) == len(set(got)) and set(got) == wanted


def test_samples_follow_weights(spark):
    rows = [("a", "x", 1), ("a", "y", 2), ("a", "z", 5), ("b", None, 3), ("b", None, 3), ("b", "q", 0), ("b", "r", None)]
    df = spark.createDataFrame(rows, "g string, v string, w bigint")
    drawn = lambda seed, k=1, rows=df: sorted(map(tuple, weighted_sample(rows, ["g"], "w", k, seed).collect()), key=str)
    assert drawn(42, 2) == drawn(42, 2, df.orderBy(F.desc("w")).repartition(3)) and len(drawn(42, 2)) == 4
    assert drawn(1, 10) == sorted([r for r in rows if r[2]], key=str)
    # Many groups of the same three rows stand for many seeds.
    many = spark.range(6000).select(F.explode(F.array(*(F.struct(F.col("id").alias("g"), F.lit(w).alias("w")) for w in (1, 2, 5)))).alias("r")).select("r.*")
    first = Counter(r.w for r in weighted_sample(many, ["g"], "w", 1, 7).collect())
    second = Counter(r.w for r in weighted_sample(many, ["g"], "w", 2, 7).collect())
    assert [first[w] / 6000 for w in (1, 2, 5)] == pytest.approx([1 / 8, 2 / 8, 5 / 8], abs=0.03)
    # 1 comes first, or second after 2 or after 5.
    assert second[1] / 6000 == pytest.approx(1 / 8 + 2 / 8 * 1 / 6 + 5 / 8 * 1 / 3, abs=0.03)


def test_customer_summaries_grow_with_new_orders(spark):
    dice = random.Random(2)
    orders = [(f"c{dice.randrange(3000 * m)}" if dice.random() < 0.99 else "", f"0{dice.randrange(1, 9)}-0{m}-2020") for m in (1, 2, 3) for _ in range(9000)]
    orders += [("c1", "no date"), ("c2", None)]
    months = {}
    for customer, date in orders[:-2]:
        months.setdefault(date[3:5], set()).add(customer)
    table = f"customers_{uuid.uuid4().hex[:8]}"
    for part in (orders[:10_000], orders[10_000:], orders[:500]):
        add_orders(spark, spark.createDataFrame(part, "customer_id string, date string"), table, new_run_dir(spark, "customers"))
    got = {(r.month.strftime("%m"), r.other_month.strftime("%m")): r.est_shared for r in customers_shared(spark.table(table)).collect()}
    assert set(got) == {("01", "02"), ("01", "03"), ("02", "03")}
    for (a, b), found in got.items():
        assert abs(found - len(months[a] & months[b])) <= max(2, 0.05 * len(months[a] | months[b]))
    spark.sql(f"DROP TABLE {table}")
