"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed name table: births per name and gender (and year, where known).
NAMES = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("gender", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
])

NAME_TOTALS = T.StructType([
    T.StructField("gender", T.StringType(), True),
    T.StructField("total_count", T.LongType(), True),
])

# The twelve string columns of a cleaned food order, in file order.
ORDER_COLUMNS = (
    "customer_id", "date", "timestamp", "order_id", "items", "amount", "mode",
    "restaurant", "status", "ratings", "feedback", "new_col",
)
ORDERS = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS])

# Header of a daily food-order file, as it lands.
ORDER_FILE_HEADER = "customer_id,date,timestamp,order_id,items,amount,mode,restaurant,status,ratings,feedback"

AUDIT = T.StructType([
    T.StructField("filename", T.StringType(), True),
    T.StructField("inserts", T.LongType(), True),
    T.StructField("rejects", T.LongType(), True),
    T.StructField("total", T.LongType(), True),
    T.StructField("date_inserted", T.TimestampType(), True),
])

LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), True),
])

# The 22 columns of the city service-request feed, in table order.
REQUEST_COLUMNS = (
    "unique_key", "complaint", "source", "status", "status_change_date",
    "created_date", "last_updat_date", "close_date", "address", "street_num",
    "street_name", "city", "zip", "county", "x_coords", "y_coords", "lat",
    "long", "location", "council_district", "map_page", "map_tile",
)

_REQUEST_TYPES = {
    "status_change_date": T.TimestampType(), "created_date": T.TimestampType(), "last_updat_date": T.TimestampType(),
    "close_date": T.TimestampType(), "x_coords": T.DoubleType(), "y_coords": T.DoubleType(), "lat": T.DoubleType(),
    "long": T.DoubleType(), "council_district": T.LongType(),
}
REQUESTS = T.StructType([T.StructField(c, _REQUEST_TYPES.get(c, T.StringType()), True) for c in REQUEST_COLUMNS])

# Quarantined raw lines.
LINES_RAW = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("raw", T.StringType(), True),
])
