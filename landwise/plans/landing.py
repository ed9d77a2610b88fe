"""Reports over landed files: header-skipping scans, validation, inventory,
re-delivery detection and per-file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landwise.functions.dates import year_from_file_name
from landwise.functions.text import field_count
from landwise.operators import content
from landwise.operators.names import accepted_rows, rejected_rows
from landwise.sources.lines import data_lines, lines_of_kind
from landwise.sources.tables import food_order_lines, landing_files, name_file_lines

NAMES_KIND = "names"
ORDERS_KIND = "food_orders"


def all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Both line tables with their file kind."""
    return lines_of_kind({NAMES_KIND: name_file_lines(spark, root),
                          ORDERS_KIND: food_order_lines(spark, root)})


def text_scan(lines: DataFrame) -> DataFrame:
    return data_lines(lines).select("file_name", "line_no", "value")


def landing_file_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed file with line count, data lines and byte size.
    Bytes are UTF-8 lengths plus one line end per line."""
    per_file = lines.groupBy("kind", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"))
    out = files.join(per_file, ["kind", "file_name"], "left")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name", "kind", "arrived_at", n.alias("lines"),
        F.greatest(n - 1, F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def order_field_count_profile(lines: DataFrame) -> DataFrame:
    return (data_lines(lines)
            .groupBy("file_name", field_count("value").cast("int").alias("fields"))
            .agg(F.count(F.lit(1)).alias("lines")))


def first_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of files that are not re-deliveries of earlier content."""
    copies = content.redelivered_files(lines, files)
    return lines.join(copies.select("file_name"), "file_name", "left_anti")


def file_birth_totals_by_year(name_lines: DataFrame, files: DataFrame) -> DataFrame:
    lines = name_lines.select("file_name", "line_no", "value", F.lit(NAMES_KIND).alias("kind"))
    kept = first_deliveries(lines, files.where(F.col("kind") == NAMES_KIND))
    rows = accepted_rows(data_lines(kept))
    return rows.groupBy(year_from_file_name("file_name").alias("year"), "gender").agg(
        F.sum("count").alias("births"), F.count(F.lit(1)).alias("lines"))


# Report entry points over a table folder --------------------------------------------------

def name_file_text_scan_report(spark: SparkSession, root: str) -> DataFrame:
    return text_scan(name_file_lines(spark, root))


def order_text_scan_report(spark: SparkSession, root: str) -> DataFrame:
    return text_scan(food_order_lines(spark, root))


def accepted_name_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return accepted_rows(data_lines(name_file_lines(spark, root)))


def rejected_name_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return rejected_rows(data_lines(name_file_lines(spark, root)))


def landing_file_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    return landing_file_inventory(landing_files(spark, root), all_lines(spark, root))


def redelivered_files_report(spark: SparkSession, root: str) -> DataFrame:
    return content.redelivered_files(all_lines(spark, root), landing_files(spark, root))


def order_field_count_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return order_field_count_profile(food_order_lines(spark, root))


def file_birth_totals_by_year_report(spark: SparkSession, root: str) -> DataFrame:
    return file_birth_totals_by_year(name_file_lines(spark, root), landing_files(spark, root))


def name_reject_reasons(name_lines: DataFrame) -> DataFrame:
    """Rejected name-file data lines per file and reason: where an ingest's
    quarantine comes from."""
    return (rejected_rows(data_lines(name_lines))
            .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines")))


def name_reject_reasons_report(spark: SparkSession, root: str) -> DataFrame:
    return name_reject_reasons(name_file_lines(spark, root))
