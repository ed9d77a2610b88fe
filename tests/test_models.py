"""Held-out quality of the predictive reports."""

import math

from pyspark.sql import functions as F

from landwise.functions.dates import hours_between
from landwise.plans import models, orders, requests
from landwise.sources.tables import name_counts, service_requests


def test_delivery_model_ranks_and_calibrates(spark, sf01):
    recs = orders.clean_records(spark, sf01)
    scored = models.predict_delivery_status(recs)
    labels = recs.select("file_name", "line_no",
                         F.col("status").eqNullSafe("delivered").cast("double").alias("label"))
    j = scored.join(labels, ["file_name", "line_no"])
    assert j.where((F.col("p_delivered") < 0) | (F.col("p_delivered") > 1)).count() == 0
    stats = j.agg(F.count(F.lit(1)).alias("n"), F.avg("p_delivered").alias("p"), F.avg("label").alias("y")).first()
    assert stats.n >= 1000
    assert models.roc_auc(j, "p_delivered", "label") >= 0.58
    assert abs(stats.p - stats.y) <= 0.05


def test_close_hours_model_beats_mean(spark, sf001):
    cur = requests.current_requests(service_requests(spark, sf001))
    pred = models.predict_close_hours(cur)
    ok = cur.where(F.col("created_date").isNotNull() & F.col("close_date").isNotNull()
                   & (F.col("close_date") >= F.col("created_date")))
    truth = ok.select("unique_key", "created_date",
                      F.log(F.greatest(hours_between("created_date", "close_date"), F.lit(1 / 60))).alias("y"))
    base = truth.where(F.col("created_date") < F.lit(models.CLOSE_TRAIN_BEFORE).cast("timestamp")).agg(
        F.avg("y")).first()[0]
    r = pred.join(truth, "unique_key").agg(
        F.sqrt(F.avg((F.log("predicted_hours") - F.col("y")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(base) - F.col("y")) ** 2)).alias("base"), F.count(F.lit(1)).alias("n")).first()
    assert pred.where(F.col("predicted_hours") <= 0).count() == 0
    assert r.n > 0
    if r.n >= 1000:
        assert r.rmse <= 0.9 * r.base


def test_gender_model_quality(spark, sf001):
    names = name_counts(spark, sf001)
    g = models.predict_gender_from_name(names)
    assert g.count() == names.select("name").distinct().count()
    train = names.where(F.col("gender").isin("F", "M") & (F.col("count") > 0))
    per = train.groupBy("name").agg(F.sum(F.when(F.col("gender") == "F", F.col("count")).otherwise(0)).alias("f"),
                                    F.sum("count").alias("n"))
    acc = train.join(g, "name").agg(
        (F.sum(F.when(F.col("gender") == F.col("predicted"), F.col("count")).otherwise(0)) / F.sum("count"))).first()[0]
    majority = per.agg(F.sum(F.greatest("f", F.col("n") - F.col("f"))) / F.sum("n")).first()[0]
    assert acc >= 0.95 * majority
    mixed = per.where((F.col("f") > 0) & (F.col("f") < F.col("n"))).join(g, "name")
    mae = mixed.agg(F.sum(F.abs(F.col("p_female") - F.col("f") / F.col("n")) * F.col("n")) / F.sum("n")).first()[0]
    assert mae is None or mae <= 0.15


def test_gender_model_unseen_name_uses_suffix(spark):
    # Made-up name rows for the test.
    rows = [("Anna", "F", 10, 1900), ("Hanna", "F", 5, 1900), ("Bob", "M", 7, 1900), ("Zanna", None, 3, 1900)]
    df = spark.createDataFrame(rows, "name string, gender string, count bigint, year int")
    got = {r.name: (r.p_female, r.predicted) for r in models.predict_gender_from_name(df).collect()}
    assert got["Anna"] == (1.0, "F") and got["Bob"] == (0.0, "M")
    assert got["Zanna"][1] == "F" and 0.5 < got["Zanna"][0] < 1.0


def test_roc_auc_brute_force():
    import itertools
    import random
    from landwise.session import build_session
    spark = build_session()
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 5)), float(rng.random() < 0.4)) for _ in range(200)]
    df = spark.createDataFrame(rows, "s double, y double")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert math.isclose(models.roc_auc(df, "s", "y"), wins / (len(pos) * len(neg)), rel_tol=1e-9)
