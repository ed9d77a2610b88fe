"""Predictive reports: name gender, order delivery and request close time.

Models are fitted with aggregations or Spark ML on the executors; only
model parameters (per-category weights, never data rows) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landwise.functions.dates import hours_between, parse_order_date, utc_day
from landwise.functions.text import digits_bigint, fold_spaces_upper
from landwise.operators.orders import is_delivered
from landwise.plans.orders import clean_records
from landwise.plans.requests import current_requests
from landwise.sources.tables import name_counts, service_requests

# Category used for missing or empty feature values (ML attribute names
# must be non-empty).
MISSING = "(missing)"


def _category(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == ""), F.lit(MISSING)).otherwise(c)


def _indexer(cats: list[str]) -> StringIndexer:
    """One indexer for all categorical columns: their labels are counted in
    a single pass.  Categories unseen in training get their own index."""
    return StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")


def _fit_persisted(pipeline: Pipeline, train: DataFrame):
    """Fit with the training features persisted (memory, spilling to disk):
    every indexer and every optimizer pass reads them again, and without it
    each pass would re-read and re-clean the source."""
    from pyspark import StorageLevel

    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


# Name gender --------------------------------------------------------------------------------

SUFFIX_LENGTH = 2


def predict_gender_from_name(names: DataFrame, prior_weight: float = 1.0) -> DataFrame:
    """p_female per distinct name from count-weighted F and M births.

    A name with training births gets its own female share; a name without
    any gets the share of names sharing its last two letters (case-folded),
    and failing that the overall share.  These are grouped sums joined back
    by key, so the model scales with the data.
    """
    from landwise.session import ensure_checkpoint_dir

    train = names.where(F.col("gender").isin("F", "M") & (F.col("count") > 0))
    # One row per trained name, read by three branches below: computed once.
    ensure_checkpoint_dir(names.sparkSession)
    per_name = train.groupBy("name").agg(
        F.sum(F.when(F.col("gender") == "F", F.col("count")).otherwise(0)).alias("f"),
        F.sum("count").alias("n")).checkpoint()
    suffix = F.lower(F.substring(F.col("name"), -SUFFIX_LENGTH, SUFFIX_LENGTH))
    per_suffix = per_name.groupBy(suffix.alias("suffix")).agg(
        F.sum("f").alias("sf"), F.sum("n").alias("sn"))
    overall = per_name.agg((F.sum("f") / F.sum("n")).alias("prior"))
    scored = (names.select("name").distinct()
              .join(per_name, "name", "left")
              .join(per_suffix, suffix == F.col("suffix"), "left")
              .crossJoin(F.broadcast(overall)))
    suffix_share = (F.col("sf") + prior_weight * F.col("prior")) / (F.col("sn") + prior_weight)
    p = (F.when(F.col("n") > 0, F.col("f") / F.col("n"))
         .when(F.col("sn") > 0, suffix_share)
         .otherwise(F.coalesce(F.col("prior"), F.lit(0.5))))
    return scored.select("name", p.cast("double").alias("p_female")).select(
        "name", "p_female", F.when(F.col("p_female") >= 0.5, "F").otherwise("M").alias("predicted"))


# Order delivery -----------------------------------------------------------------------------

DELIVERY_TRAIN_BEFORE = "2021-07-01"


def _order_features(records: DataFrame) -> DataFrame:
    hour_txt = F.substring_index("timestamp", ":", 1)
    amount = digits_bigint("amount")
    return records.select(
        "file_name", "line_no",
        is_delivered("status").cast("double").alias("label"),
        parse_order_date("date").alias("order_date"),
        _category("restaurant").alias("restaurant"),
        _category("mode").alias("mode"),
        _category(hour_txt).alias("hour"),
        F.log1p(F.coalesce(amount, F.lit(0)).cast("double")).alias("log_amount"),
        amount.isNull().cast("double").alias("no_amount"),
        F.size(F.filter(F.split(F.col("items"), ":", -1), lambda x: x != "")).cast("double").alias("dishes"),
    )


def predict_delivery_status(records: DataFrame, train_before: str = DELIVERY_TRAIN_BEFORE) -> DataFrame:
    """Logistic regression on restaurant, payment mode, hour, amount and dish
    count; fitted on orders dated before ``train_before``, scoring the rest
    (unreadable dates included)."""
    feats = _order_features(records)
    is_train = F.coalesce(F.col("order_date") < F.lit(train_before).cast("date"), F.lit(False))
    train = feats.where(is_train)
    score = feats.where(~is_train)
    cats = ["restaurant", "mode", "hour"]
    stages = [_indexer(cats)]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["log_amount", "no_amount", "dishes"],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                                     elasticNetParam=0.0, maxIter=50))
    model = _fit_persisted(Pipeline(stages=stages), train)
    return model.transform(score).select(
        "file_name", "line_no", vector_to_array("probability")[1].alias("p_delivered"))


# Request close time -------------------------------------------------------------------------

CLOSE_TRAIN_BEFORE = "2021-01-01 00:00:00+00:00"
MIN_HOURS = 1.0 / 60.0


def _request_features(current: DataFrame) -> DataFrame:
    created = F.col("created_date")
    return current.select(
        "unique_key", "created_date", "close_date",
        _category("complaint").alias("complaint"),
        _category("source").alias("source"),
        _category(F.col("council_district").cast("string")).alias("district"),
        _category(fold_spaces_upper("city")).alias("city_key"),
        _category("zip").alias("zip"),
        (F.floor(F.unix_micros(created) / F.lit(3_600_000_000)) % 24).cast("string").alias("hour"),
        F.dayofweek(utc_day(created)).cast("string").alias("dow"),
    )


def predict_close_hours(current: DataFrame, train_before: str = CLOSE_TRAIN_BEFORE) -> DataFrame:
    """Linear model of ln(hours to close) on complaint, channel, district,
    city, zip, hour of day and weekday; fitted on requests created before
    ``train_before``, predicting the others."""
    rows = current.where(F.col("created_date").isNotNull() & F.col("close_date").isNotNull()
                         & (F.col("close_date") >= F.col("created_date")))
    feats = _request_features(rows).withColumn(
        "label", F.log(F.greatest(hours_between("created_date", "close_date"), F.lit(MIN_HOURS))))
    cutoff = F.lit(train_before).cast("timestamp")
    train = feats.where(F.col("created_date") < cutoff)
    score = feats.where(F.col("created_date") >= cutoff)
    cats = ["complaint", "source", "district", "city_key", "zip", "hour", "dow"]
    stages = [_indexer(cats)]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=0.05,
                                   elasticNetParam=0.0, maxIter=50))
    model = _fit_persisted(Pipeline(stages=stages), train)
    return model.transform(score).select("unique_key", F.exp("prediction").alias("predicted_hours"))


# Report entry points over a table folder --------------------------------------------------

def predict_gender_from_name_report(spark: SparkSession, root: str) -> DataFrame:
    return predict_gender_from_name(name_counts(spark, root))


def predict_delivery_status_report(spark: SparkSession, root: str) -> DataFrame:
    return predict_delivery_status(clean_records(spark, root))


def predict_close_hours_report(spark: SparkSession, root: str) -> DataFrame:
    return predict_close_hours(current_requests(
        service_requests(spark, root), "complaint", "source", "council_district", "city", "zip",
        "created_date", "close_date"))


def roc_auc(scored: DataFrame, score_col: str, label_col: str) -> float:
    """Area under the ROC curve from rank sums (ties get average ranks)."""
    from pyspark.sql import Window
    w = Window.orderBy(score_col)
    by_score = scored.groupBy(score_col).agg(F.count(F.lit(1)).alias("n"), F.sum(label_col).alias("pos"))
    ranked = by_score.withColumn("below", F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    r = ranked.agg(F.sum(F.col("pos") * (F.col("below") + (F.col("n") + 1) / 2)).alias("rank_sum"),
                   F.sum("pos").alias("p"), F.sum("n").alias("n")).first()
    p, n = float(r.p or 0), float(r.n or 0)
    if p == 0 or p == n:
        return math.nan
    return (r.rank_sum - p * (p + 1) / 2) / (p * (n - p))
