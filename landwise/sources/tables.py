"""Table readers.  A project folder holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landwise import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def name_file_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "name_file_lines")


def food_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_order_lines")


def name_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "name_counts")


def service_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_requests").select(*schemas.REQUEST_COLUMNS)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")
