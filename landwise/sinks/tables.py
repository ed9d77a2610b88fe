"""Catalog table sinks: namespaces, typed tables, appends and atomic replaces."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


def ensure_namespace(spark: SparkSession, database: str, location: str | None = None,
                     region: str = "US") -> None:
    """Create the database if it is missing (the region is a recorded property)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc} "
              f"WITH DBPROPERTIES ('region' = '{region}')")


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty Parquet table with ``schema`` unless it exists."""
    cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast to ``schema`` by column name (ANSI casts fail loudly)."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, table: str, schema: T.StructType | None = None) -> None:
    """Create the table if needed and append; columns match by name."""
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("append").format("parquet").saveAsTable(table)


def replace_atomically(spark: SparkSession, df: DataFrame, table: str, base_location: str) -> str:
    """Replace a table's content in one metadata commit.

    The new content is written to a fresh folder first; only then is the
    table pointed at it with ``ALTER TABLE ... SET LOCATION``, so readers
    see either the old or the new snapshot and a failed write changes
    nothing.  Old snapshots stay in place for readers still using them.
    Returns the new location.
    """
    location = f"{base_location.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return location
