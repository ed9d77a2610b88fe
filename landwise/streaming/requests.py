"""Streaming hourly counts over the service-request feed.

Feed rows are deduplicated on (unique_key, last_updat_date) in the state
store with no watermark: a repeated delivery counts once however late it
comes, and no row is dropped for lateness.  Each micro-batch's first-seen
rows are written per batch id; hourly counts aggregate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landwise.functions.dates import utc_hour_start
from landwise.sinks import fs


def start_hourly_requests(spark: SparkSession, feed_dir: str, schema, out_dir: str, checkpoint: str,
                          files_per_trigger: int = 1) -> StreamingQuery:
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .option("maxFileAge", "36500d").parquet(feed_dir)
              .select("unique_key", "last_updat_date")
              .dropDuplicates(["unique_key", "last_updat_date"]))

    def save(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("window_start", utc_hour_start("last_updat_date"))
         .write.mode("overwrite").parquet(fs.join(out_dir, f"batch_id={batch_id}")))

    return (stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hourly_request_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(out_dir)
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.countDistinct("unique_key").alias("requests"))
