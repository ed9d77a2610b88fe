"""Warnings of service requests that are about to miss their deadline.

The feed's own clock, its latest update time, decides when a warning is due.  The
latest row of every request is kept beside the checkpoint.  Each micro-batch merges its
rows into these and compares all of them with the clock, so a warning is raised in time
whether or not its request gets another row.  If a later row contradicts a warning, a
correction follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landwise.sinks import fs

HOUR = 3_600_000_000
LIMIT_HOURS, WARNING_HOURS = 48, 12
_ROW = ("complaint", "created_date", "close_date")


def _later(column: str, hours: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(column) + hours * HOUR)


def follow_requests(known: DataFrame | None, rows: DataFrame, notice_hours: int) -> DataFrame:
    """Merge feed rows into the ``known`` requests and tell whose warning starts, changes or ends.

    Returns a row per request: its latest complaint, dates and update time; ``raised``,
    whether a warning stands; ``changes``, how often that changed; and ``changed``,
    whether it did just now.
    """
    rows = rows.select("unique_key", "last_updat_date", *_ROW)
    clock = rows.agg(F.max("last_updat_date").alias("clock"))
    told = F.struct("changes", "raised", "complaint", "created_date")
    if known is None:
        merged = rows.withColumn("told", F.lit(None).cast("struct<changes:bigint,raised:boolean,complaint:string,created_date:timestamp>"))
    else:
        clock = clock.unionByName(known.agg(F.max("last_updat_date").alias("clock"))).agg(F.max("clock").alias("clock"))
        merged = known.select(*rows.columns, told.alias("told")).unionByName(rows.withColumn("told", F.lit(None)))
    latest = (merged.groupBy("unique_key")
              .agg(F.max("last_updat_date").alias("last_updat_date"), F.max_by(F.struct(*_ROW), "last_updat_date").alias("row"),
                   F.max("told").alias("told"))
              .select("unique_key", "last_updat_date", "row.*", "told"))
    warn_at = _later("created_date", notice_hours)
    still_open = F.col("close_date").isNull() | (F.col("close_date") > warn_at)
    raised = F.coalesce((warn_at <= F.col("clock")) & still_open, F.lit(False))
    was_raised = F.coalesce("told.raised", F.lit(False))
    same_text = F.col("complaint").eqNullSafe(F.col("told.complaint")) & F.col("created_date").eqNullSafe(F.col("told.created_date"))
    return (latest.crossJoin(F.broadcast(clock)).withColumn("raised", raised)
            .withColumn("changed", (F.col("raised") != was_raised) | (F.col("raised") & ~same_text))
            .withColumn("changes", F.coalesce("told.changes", F.lit(0)) + F.col("changed").cast("bigint"))
            .drop("told", "clock"))


def start_deadline_alerts(spark: SparkSession, feed_dir: str, schema, out_dir: str, checkpoint: str, files_per_trigger: int = 1,
                          limit_hours: int = LIMIT_HOURS, warning_hours: int = WARNING_HOURS) -> StreamingQuery:
    """Follow the feed under ``feed_dir`` and write warnings under ``out_dir``.

    A request is due ``limit_hours`` after its creation.  It is warned of
    ``warning_hours`` earlier, unless it is closed by then.  Of rows of a request the
    one updated last counts, however late it comes; its repeats and older ones change
    nothing.  Each micro-batch writes a folder of its own, which a repeated batch
    replaces.  It also writes all requests anew, so let it take many rows at once.
    """
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", "36500d")
            .parquet(feed_dir).select("unique_key", "last_updat_date", *_ROW))
    requests_after = lambda batch_id: fs.join(checkpoint, "requests", f"batch_id={batch_id}")
    written = []

    def save(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = session.read.parquet(requests_after(batch_id - 1)) if batch_id else None
        follow_requests(known, batch, limit_hours - warning_hours).write.mode("overwrite").parquet(requests_after(batch_id))
        (session.read.parquet(requests_after(batch_id)).where("changed")
         .select("unique_key", "complaint", _later("created_date", limit_hours - warning_hours).alias("warn_at"),
                 _later("created_date", limit_hours).alias("due_at"), "raised", "changes")
         .write.mode("overwrite").parquet(fs.join(out_dir, f"batch_id={batch_id}")))
        # This batch may run again after a stop, and then needs the requests of the one before.
        written.append(requests_after(batch_id))
        if len(written) > 2:
            fs.delete_folder(written.pop(0))

    return (rows.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def deadline_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The warnings that stand: the last change of each request, unless it withdrew the warning."""
    changes = spark.read.parquet(out_dir)
    last = changes.groupBy("unique_key").agg(F.max_by(F.struct("complaint", "warn_at", "due_at", "raised"), "changes").alias("last"))
    return last.where("last.raised").select("unique_key", "last.complaint", "last.warn_at", "last.due_at")
