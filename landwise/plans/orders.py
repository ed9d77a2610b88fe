"""Reports over cleaned food-order records.

Clean records come from the landed daily files: each file's first line is
its header; data lines with at least eleven comma-separated fields are
cleaned and named (see ``landwise.operators.orders``).  Repeated lines count
each time unless a report removes repeated orders explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landwise.functions.dates import business_date_from_file_name, parse_order_date
from landwise.functions.text import digits_bigint
from landwise.operators.latest import earliest_by_key
from landwise.operators.orders import (
    clean_order_records, is_delivered, route_with_quarantine, status_counts,
)
from landwise.operators.ranking import top_k_with_ties
from landwise.schemas import ORDER_COLUMNS
from landwise.session import new_run_dir
from landwise.sources.lines import data_lines
from landwise.sources.tables import food_order_lines, landing_files

RATING = r"^[1-5]\z"
HOUR = r"^[0-9]{1,2}\z"
TERM = r"[\p{L}\p{Nd}]+"


def order_data_lines(spark: SparkSession, root: str) -> DataFrame:
    return data_lines(food_order_lines(spark, root))


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    return clean_order_records(order_data_lines(spark, root))


def _delivered_count() -> F.Column:
    return F.count_if(is_delivered("status"))


def _amount_total() -> F.Column:
    return F.sum(digits_bigint("amount"))


def orders_by_restaurant(records: DataFrame) -> DataFrame:
    rating = F.when(F.col("ratings").rlike(RATING), F.col("ratings").cast("int"))
    return records.groupBy("restaurant").agg(
        F.count(F.lit(1)).alias("orders"),
        _delivered_count().alias("delivered"),
        _amount_total().alias("amount_total"),
        F.count(rating).alias("rated"),
        F.avg(rating).alias("avg_rating"),
    )


def orders_by_payment_mode(records: DataFrame) -> DataFrame:
    return records.groupBy("mode").agg(
        F.count(F.lit(1)).alias("orders"),
        _delivered_count().alias("delivered"),
        _amount_total().alias("amount_total"),
    )


def daily_order_counts(records: DataFrame) -> DataFrame:
    return records.groupBy(parse_order_date("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), _delivered_count().alias("delivered"))


def dedupe_orders(records: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """One record per order id: from the earliest-arrived file, then the
    smaller file name, then the smaller line number.

    ``columns`` limits the kept record to what a caller uses (all by
    default); the record is picked as a struct, which cannot be pruned
    afterwards, so the projection comes first.
    """
    cols = ["order_id", "file_name", "line_no"] + [
        c for c in ORDER_COLUMNS if c != "order_id" and (not columns or c in columns)]
    arrivals = files.select("file_name", "arrived_at")
    with_arrival = records.select(*cols).join(arrivals, "file_name", "left")
    first = earliest_by_key(with_arrival, ["order_id"], ["arrived_at", "file_name", "line_no"])
    return first.select(*cols)


def customer_order_summary(unique_orders: DataFrame) -> DataFrame:
    d = parse_order_date("date")
    return unique_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _delivered_count().alias("delivered"),
        _amount_total().alias("amount_total"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


def top_restaurants(records: DataFrame, k: int = 10) -> DataFrame:
    # Distinct (restaurant, order_id) pairs first: a two-level aggregation
    # that stays balanced when one restaurant dominates.
    per = (records.where(is_delivered("status"))
           .select("restaurant", "order_id").distinct()
           .groupBy("restaurant").agg(F.count(F.lit(1)).alias("delivered_orders")))
    return top_k_with_ties(per, [], "delivered_orders", k, salt_of="restaurant").select(
        "restaurant", "delivered_orders", "rank")


def approx_distinct_customers(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    return records.groupBy("restaurant").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("bigint").alias("est_customers"))


def approx_amount_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    amount = digits_bigint("amount")
    q = (records.where(amount.isNotNull())
         .groupBy("restaurant").agg(F.percentile_approx(amount, [0.5, 0.95], accuracy).alias("_q")))
    return q.select("restaurant", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def order_hour() -> F.Column:
    """Hour of day of an order's time, or null where it is unreadable."""
    text = F.substring_index(F.col("timestamp"), ":", 1)
    value = text.try_cast("int")
    return F.when(text.rlike(HOUR) & (value <= 23), value)


def hourly_order_profile(records: DataFrame) -> DataFrame:
    return records.groupBy(order_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), _delivered_count().alias("delivered"),
    ).withColumn("delivered_share", F.col("delivered") / F.col("orders"))


def _piece_frequency(records: DataFrame, pieces: F.Column, out: str, rec: str, occ: str) -> DataFrame:
    """Per distinct piece: records holding it and total occurrences.

    Each record emits its distinct pieces flagged (1, 0) and all its pieces
    flagged (0, 1); one aggregation with map-side combining sums both, linear
    in the number of pieces even for very long texts.
    """
    p = records.select(pieces.alias("_p"))
    flagged = F.concat(
        F.transform(F.array_distinct("_p"), lambda x: F.struct(x.alias("piece"), F.lit(1).alias("r"), F.lit(0).alias("o"))),
        F.transform("_p", lambda x: F.struct(x.alias("piece"), F.lit(0).alias("r"), F.lit(1).alias("o"))),
    )
    return (p.select(F.explode(flagged).alias("_e"))
            .groupBy(F.col("_e.piece").alias(out))
            .agg(F.sum("_e.r").cast("bigint").alias(rec), F.sum("_e.o").cast("bigint").alias(occ)))


def item_frequency(records: DataFrame) -> DataFrame:
    pieces = F.filter(F.split(F.col("items"), ":", -1), lambda x: x != "")
    return _piece_frequency(records, pieces, "item", "orders", "mentions")


def feedback_term_frequency(records: DataFrame) -> DataFrame:
    terms = F.regexp_extract_all(F.col("feedback"), F.lit(TERM), 0)
    return _piece_frequency(records, terms, "term", "records", "occurrences")


def late_order_profile(records: DataFrame) -> DataFrame:
    od = parse_order_date("date")
    fd = business_date_from_file_name("file_name")
    return (records.where(od.isNotNull())
            .groupBy(F.datediff(fd, od).alias("days_late"))
            .agg(F.count(F.lit(1)).alias("records")))


def restaurant_daily_revenue(unique_orders: DataFrame) -> DataFrame:
    od = parse_order_date("date")
    delivered = is_delivered("status")
    return (unique_orders.where(od.isNotNull())
            .groupBy("restaurant", od.alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(delivered).alias("delivered"),
                 F.coalesce(F.sum(F.when(delivered, digits_bigint("amount"))), F.lit(0))
                 .cast("bigint").alias("revenue")))


def customer_retention(unique_orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them order
    in each later month.  Orders without a readable date are left out."""
    month = F.trunc(parse_order_date("date"), "month")
    active = (unique_orders.select("customer_id", month.alias("month")).where("month is not null")
              .groupBy("customer_id").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    counts = active.groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"),
        size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("retention"))


def dishes_ordered_together(unique_orders: DataFrame) -> DataFrame:
    """For every two dishes that occur in one order: how often, and how much more
    often than chance (``lift``).

    One aggregation, combined before its shuffle, counts orders per pair, per dish
    and in all; its result is stored, so the joins below know their sizes.
    """
    spark = unique_orders.sparkSession
    dishes = F.array_distinct(F.filter(F.split("items", ":", -1), lambda x: x != ""))

    def counted(item: Column, other: Column) -> Column:
        return F.struct(item.alias("item"), other.alias("other_item"))

    none = F.lit(None).cast("string")
    pairs = F.flatten(F.transform("dishes", lambda x: F.transform(
        F.filter("dishes", lambda y: y != x), lambda y: counted(x, y))))
    path = new_run_dir(spark, "dish-counts")
    (unique_orders.select(dishes.alias("dishes")).where(F.size("dishes") > 0)
     .select(F.inline(F.concat(F.array(counted(none, none)), F.transform("dishes", lambda x: counted(x, none)), pairs)))
     .groupBy("item", "other_item").agg(F.count("*").alias("orders")).write.parquet(path))
    counts = spark.read.parquet(path)
    single = counts.where("item is not null and other_item is null")
    return (counts.where("other_item is not null").withColumnRenamed("orders", "together")
            .join(single.select("item", F.col("orders").alias("item_orders")), "item")
            .join(single.select(F.col("item").alias("other_item"), F.col("orders").alias("other_orders")), "other_item")
            .crossJoin(F.broadcast(counts.where("item is null").select(F.col("orders").alias("all_orders"))))
            .withColumn("confidence", F.col("together") / F.col("item_orders"))
            .select("item", "other_item", "item_orders", "together", "confidence",
                    (F.col("confidence") / (F.col("other_orders") / F.col("all_orders"))).alias("lift")))


# Report entry points over a table folder --------------------------------------------------

def clean_order_records_report(spark: SparkSession, root: str) -> DataFrame:
    return clean_records(spark, root)


def delivered_orders_report(spark: SparkSession, root: str) -> DataFrame:
    return clean_records(spark, root).where(is_delivered("status"))


def other_orders_report(spark: SparkSession, root: str) -> DataFrame:
    return clean_records(spark, root).where(~is_delivered("status"))


def order_status_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return status_counts(clean_records(spark, root))


def orders_by_restaurant_report(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_restaurant(clean_records(spark, root))


def orders_by_payment_mode_report(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_payment_mode(clean_records(spark, root))


def daily_order_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_order_counts(clean_records(spark, root))


def dedupe_orders_report(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_orders(clean_records(spark, root), landing_files(spark, root))


def customer_order_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_summary(dedupe_orders(clean_records(spark, root), landing_files(spark, root),
                                                "customer_id", "status", "amount", "date"))


def top_restaurants_report(spark: SparkSession, root: str) -> DataFrame:
    return top_restaurants(clean_records(spark, root))


def approx_distinct_customers_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers(clean_records(spark, root))


def approx_amount_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(clean_records(spark, root))


def hourly_order_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return hourly_order_profile(clean_records(spark, root))


def item_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    return item_frequency(clean_records(spark, root))


def feedback_term_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    return feedback_term_frequency(clean_records(spark, root))


def late_order_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return late_order_profile(clean_records(spark, root))


def restaurant_daily_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return restaurant_daily_revenue(dedupe_orders(clean_records(spark, root), landing_files(spark, root),
                                                  "restaurant", "status", "amount", "date"))


def customer_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(dedupe_orders(clean_records(spark, root), landing_files(spark, root), "customer_id", "date"))


def dishes_ordered_together_report(spark: SparkSession, root: str) -> DataFrame:
    return dishes_ordered_together(dedupe_orders(clean_records(spark, root), landing_files(spark, root), "items"))


def route_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """All data lines routed delivered / other / quarantine (no sinks)."""
    return route_with_quarantine(order_data_lines(spark, root))
