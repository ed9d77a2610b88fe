"""Customers shared between months, from a small stored summary per month.

A summary is a theta sketch: a bounded sample of hashed customer ids that Spark can
merge and intersect.  New orders are merged into it, so old ones aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landwise.functions.dates import parse_order_date
from landwise.plans.jobs import _run_space
from landwise.plans.orders import clean_records
from landwise.sinks import fs
from landwise.sinks.tables import replace_atomically

# 2 ** 14 ids a month; two months' common customers are then off by under 1% of all theirs as a rule.
SKETCH_BITS = 14


def month_sketches(records: DataFrame) -> DataFrame:
    """One summary of customers per month of order; unreadable dates are left out."""
    # A sketch ignores empty texts, which are customers here.
    customer = F.concat(F.lit("="), "customer_id")
    return (records.withColumn("month", F.trunc(parse_order_date("date"), "month")).where("month IS NOT NULL")
            .groupBy("month").agg(F.theta_sketch_agg(customer, SKETCH_BITS).alias("customers")))


def add_orders(spark: SparkSession, records: DataFrame, table: str, base_location: str) -> None:
    """Merge the customers of new orders into the summaries in ``table``.

    Orders that are added again change nothing.  The table is replaced in one step."""
    sketches = month_sketches(records)
    if spark.catalog.tableExists(table):
        sketches = (spark.table(table).unionByName(sketches).groupBy("month")
                    .agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers")))
    replace_atomically(spark, sketches, table, base_location)


def customers_shared(sketches: DataFrame) -> DataFrame:
    """For every two months, the estimated number of customers with orders in both."""
    later = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    pairs = (sketches.withColumn("others", F.collect_list("month").over(later))
             .select("month", F.col("customers").alias("mine"), F.explode("others").alias("other_month")))
    theirs = sketches.select(F.col("month").alias("other_month"), "customers")
    return pairs.join(theirs, "other_month").select(
        "month", "other_month", F.theta_sketch_estimate(F.theta_intersection("mine", "customers")).alias("est_shared"))


def customers_shared_between_months_run(spark: SparkSession, root: str) -> DataFrame:
    run_dir, db = _run_space(spark, "customer_months")
    add_orders(spark, clean_records(spark, root), f"{db}.customer_months", fs.join(run_dir, "customer_months"))
    return customers_shared(spark.table(f"{db}.customer_months"))
