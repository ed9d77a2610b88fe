"""Reports over the city service-request feed (one row per status change).

Most reports start from the current state of each request: its most
recently written row (greatest ``last_updat_date``), found with one
map-side-combined aggregation per request id.  Times are UTC instants and
every calendar bucket is computed in UTC regardless of the session zone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landwise.functions.dates import hours_between, utc_day, utc_month
from landwise.functions.text import fold_spaces_upper, is_blank
from landwise.operators.latest import latest_by_key
from landwise.operators.nearest import nearest_places
from landwise.operators.quantiles import exact_lower_quantile
from landwise.operators.ranking import top_k_with_ties
from landwise.schemas import REQUEST_COLUMNS
from landwise.sources.tables import service_requests

CLOSED_STATUSES = ("Closed", "Duplicate (closed)")
SLA_HOURS = 48


def current_requests(feed: DataFrame, *columns: str) -> DataFrame:
    """Per request id, its row with the greatest last_updat_date, unchanged.

    ``columns`` limits the row to what a report uses (all 22 by default).
    The latest row is picked with a struct of the row, which the optimizer
    cannot prune afterwards, so the projection must come first: it keeps
    the scan and the shuffle to the needed columns.
    """
    keep = (list(dict.fromkeys(["unique_key", "last_updat_date", *columns])) if columns
            else list(REQUEST_COLUMNS))
    return latest_by_key(feed.select(*keep), ["unique_key"], ["last_updat_date"])


def requests_by_complaint(current: DataFrame) -> DataFrame:
    return current.groupBy("complaint", "status").agg(F.count(F.lit(1)).alias("requests"))


def monthly_request_volume(feed: DataFrame) -> DataFrame:
    per = feed.groupBy("unique_key").agg(
        F.min("created_date").alias("created"),
        F.max_by("complaint", "last_updat_date").alias("complaint"),
    )
    return (per.where(F.col("created").isNotNull())
            .groupBy(utc_month("created").alias("month"), "complaint")
            .agg(F.count(F.lit(1)).alias("requests")))


def _closed_hours(current: DataFrame) -> DataFrame:
    return (current.where(F.col("created_date").isNotNull() & F.col("close_date").isNotNull())
            .select("unique_key", "complaint", hours_between("created_date", "close_date").alias("hours")))


def time_to_close_stats(current: DataFrame) -> DataFrame:
    hours = _closed_hours(current)
    stats = hours.groupBy("complaint").agg(
        F.count(F.lit(1)).alias("closed"), F.avg("hours").alias("avg_hours"))
    median = exact_lower_quantile(hours, ["complaint"], "hours", 0.5, "median_hours")
    return stats.join(median, "complaint").select("complaint", "closed", "avg_hours", "median_hours")


def approx_close_time_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = _closed_hours(current).groupBy("complaint").agg(
        F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("complaint", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def is_open():
    return F.col("close_date").isNull() & ~F.col("status").isin(*CLOSED_STATUSES)


def open_backlog_by_district(current: DataFrame) -> DataFrame:
    return current.where(is_open()).groupBy("council_district").agg(
        F.count(F.lit(1)).alias("open_requests"), F.min("created_date").alias("oldest_created"))


def has_location():
    return (F.col("lat").isNotNull() & F.col("long").isNotNull()
            & ~((F.col("lat") == 0) & (F.col("long") == 0)))


def request_grid_counts(current: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    return current.where(has_location()).groupBy(
        F.floor(F.col("lat") * cells_per_degree).cast("bigint").alias("lat_cell"),
        F.floor(F.col("long") * cells_per_degree).cast("bigint").alias("long_cell"),
        "complaint",
    ).agg(F.count(F.lit(1)).alias("requests"))


def top_zips_per_complaint(current: DataFrame, k: int = 3) -> DataFrame:
    per = (current.where(F.col("zip").isNotNull() & (F.col("zip") != "0"))
           .groupBy("complaint", "zip").agg(F.count(F.lit(1)).alias("requests")))
    return top_k_with_ties(per, ["complaint"], "requests", k, salt_of="zip").select(
        "complaint", "zip", "requests", "rank")


def request_status_transitions(feed: DataFrame) -> DataFrame:
    # Rows equal in (unique_key, last_updat_date) are one row; a request's
    # window holds only its own few rows.
    rows = feed.select("unique_key", "last_updat_date", "status").dropDuplicates(
        ["unique_key", "last_updat_date"])
    w = Window.partitionBy("unique_key").orderBy("last_updat_date")
    pairs = rows.select(F.lag("status").over(w).alias("from_status"),
                        F.col("status").alias("to_status"),
                        F.row_number().over(w).alias("_pos"))
    return (pairs.where(F.col("_pos") > 1)
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


def quarantine_reason():
    lat, lon = F.col("lat"), F.col("long")
    bad_coords = ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | ((lat == 0) & (lon == 0)))
    return (F.when(F.col("created_date").isNull(), F.lit("no_created_date"))
            .when(F.col("close_date") < F.col("created_date"), F.lit("closed_before_created"))
            .when(F.coalesce(bad_coords, F.lit(False)), F.lit("bad_coordinates")))


def invalid_requests(feed: DataFrame) -> DataFrame:
    reason = quarantine_reason()
    return feed.where(reason.isNotNull()).select("unique_key", "last_updat_date", reason.alias("reason"))


def valid_requests(feed: DataFrame) -> DataFrame:
    return feed.where(quarantine_reason().isNull()).select(*REQUEST_COLUMNS)


def request_null_profile(feed: DataFrame) -> DataFrame:
    """Null and blank counts of every column in one pass, unpivoted to one
    row per column."""
    types = dict(feed.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in REQUEST_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        blank = F.count_if(is_blank(c)) if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b__{c}"))
    wide = feed.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n__{c}").alias("nulls"), F.col(f"b__{c}").alias("blanks"))
        for c in REQUEST_COLUMNS])
    return wide.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        "column", "rows", "nulls", "blanks")


def daily_open_backlog(current: DataFrame) -> DataFrame:
    """Open requests at the end of each UTC day, from per-day event counts.

    open_at_end(d) = created up to d - done up to d, where a request is done
    on day max(created day, close day): closed before the next midnight and
    created before it.  Only one row per day is windowed.
    """
    rows = current.where(F.col("created_date").isNotNull())
    cday = utc_day("created_date")
    close_day = utc_day("close_date")
    events = rows.select(
        F.explode(F.array(
            F.struct(cday.alias("day"), F.lit(1).alias("created"), F.lit(0).alias("closed"), F.lit(0).alias("done")),
            F.struct(close_day.alias("day"), F.lit(0).alias("created"),
                     F.when(close_day.isNotNull(), 1).otherwise(0).alias("closed"), F.lit(0).alias("done")),
            F.struct(F.greatest(cday, close_day).alias("day"), F.lit(0).alias("created"), F.lit(0).alias("closed"),
                     F.when(close_day.isNotNull(), 1).otherwise(0).alias("done")),
        )).alias("e")).select("e.*").where(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(
        F.sum("created").alias("created"), F.sum("closed").alias("closed"), F.sum("done").alias("done"))
    span = rows.agg(F.min(cday).alias("lo"), F.max(cday).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Events before the first day cannot exist (nothing is done before it is
    # created), so running sums over the day series are complete.
    joined = days.join(per_day, "day", "left").na.fill(0, ["created", "closed", "done"])
    return joined.select(
        "day",
        (F.sum("created").over(w) - F.sum("done").over(w)).cast("bigint").alias("open_at_end"),
        F.col("created").cast("bigint").alias("created"),
        F.col("closed").cast("bigint").alias("closed"),
    )


def requests_by_city(current: DataFrame) -> DataFrame:
    return current.groupBy(fold_spaces_upper("city").alias("city_key")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("city").alias("spellings"))


def close_within_sla(current: DataFrame, hours: int = SLA_HOURS) -> DataFrame:
    rows = current.where(F.col("created_date").isNotNull())
    on_time = F.coalesce(hours_between("created_date", "close_date") <= hours, F.lit(False))
    return rows.groupBy("complaint", utc_month("created_date").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(on_time).alias("on_time"),
    ).withColumn("on_time_share", F.col("on_time") / F.col("requests"))


# Report entry points over a table folder --------------------------------------------------

def _current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return current_requests(service_requests(spark, root), *columns)


def latest_request_state_report(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root)


def requests_by_complaint_report(spark: SparkSession, root: str) -> DataFrame:
    return requests_by_complaint(_current(spark, root, "complaint", "status"))


def monthly_request_volume_report(spark: SparkSession, root: str) -> DataFrame:
    return monthly_request_volume(service_requests(spark, root))


def time_to_close_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close_stats(_current(spark, root, "complaint", "created_date", "close_date"))


def approx_close_time_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_close_time_quantiles(_current(spark, root, "complaint", "created_date", "close_date"))


def open_backlog_by_district_report(spark: SparkSession, root: str) -> DataFrame:
    return open_backlog_by_district(_current(spark, root, "council_district", "close_date", "status", "created_date"))


def request_grid_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return request_grid_counts(_current(spark, root, "lat", "long", "complaint"))


def top_zips_per_complaint_report(spark: SparkSession, root: str) -> DataFrame:
    return top_zips_per_complaint(_current(spark, root, "complaint", "zip"))


def request_status_transitions_report(spark: SparkSession, root: str) -> DataFrame:
    return request_status_transitions(service_requests(spark, root))


def request_null_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return request_null_profile(service_requests(spark, root))


def daily_open_backlog_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_open_backlog(_current(spark, root, "created_date", "close_date"))


def requests_by_city_report(spark: SparkSession, root: str) -> DataFrame:
    return requests_by_city(_current(spark, root, "city"))


def close_within_sla_report(spark: SparkSession, root: str) -> DataFrame:
    return close_within_sla(_current(spark, root, "complaint", "created_date", "close_date"))


# Duplicate incidents ----------------------------------------------------------------------

INCIDENT_SECONDS = 3600.0
INCIDENT_METRES = 100.0


def duplicate_request_incidents(spark: SparkSession, current: DataFrame,
                                max_seconds: float = INCIDENT_SECONDS,
                                max_metres: float = INCIDENT_METRES) -> DataFrame:
    """Requests of the same complaint within ``max_seconds`` and
    ``max_metres`` of each other are linked; incidents are the connected
    groups of two or more requests, keyed by their smallest unique_key.

    Links come from a space-time grid join (see ``proximity_pairs``).
    Requests that share complaint, exact position and time bucket are
    collapsed into one spot first, and spots in one fine cell are linked to
    a node for the cell instead of to each other, so a crowd of reports at
    one place costs one edge per report, not one per pair.
    """
    from landwise.operators.components import connected_components
    from landwise.operators.spatial import fine_cell, fine_cell_degrees, proximity_pairs

    from landwise.session import ensure_checkpoint_dir

    bucket_us = int(max_seconds * 1_000_000)
    # Located requests feed several branches below; materialize them once so
    # the feed is read and reduced to current state a single time.
    ensure_checkpoint_dir(spark)
    pts = (current.where(F.col("created_date").isNotNull() & has_location())
           .select("unique_key", "complaint", F.unix_micros("created_date").alias("t"), "lat", "long")
           ).checkpoint()
    # Requests with one complaint at one exact position in one time bucket
    # are all linked: collapse them into one spot carrying its first and
    # last time.  A crowd of reports at one address becomes one spot.
    spot_key = ["complaint", "lat", "long", F.floor(F.col("t") / bucket_us).alias("tb")]
    spots = pts.groupBy(*spot_key).agg(
        F.min("unique_key").alias("spot"), F.min("t").alias("t"), F.max("t").alias("t_last"),
        F.count(F.lit(1)).alias("n"))
    pairs = proximity_pairs(spots, "spot", "complaint", "t", "lat", "long", max_seconds, max_metres,
                            t_last_us="t_last")
    in_spot = (pts.withColumn("tb", F.floor(F.col("t") / bucket_us))
               .join(spots.where(F.col("n") > 1).select("complaint", "lat", "long", "tb", "spot"),
                     ["complaint", "lat", "long", "tb"])
               .where(F.col("unique_key") != F.col("spot"))
               .select("unique_key", "spot"))
    # Spots in one fine cell are all linked too: tie them through a cell node.
    fine_deg = fine_cell_degrees(max_metres)
    cells = spots.select("spot", fine_cell(F.col("complaint"), F.col("tb"), F.col("lat"), F.col("long"),
                                           fine_deg).alias("cell"))
    crowded = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
    cell_members = cells.join(crowded.select("cell"), "cell")

    def node(kind: int, key) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"))

    edges = (pairs.select(node(0, F.col("a")).alias("src"), node(0, F.col("b")).alias("dst"))
             .unionByName(in_spot.select(node(0, F.col("unique_key")).alias("src"),
                                         node(0, F.col("spot")).alias("dst")))
             .unionByName(cell_members.select(node(0, F.col("spot")).alias("src"),
                                              node(1, F.col("cell")).alias("dst"))))
    labels = connected_components(spark, edges)
    reqs = labels.where(F.col("node.kind") == 0).select(
        F.col("node.key").alias("unique_key"), F.col("label.key").alias("incident_key"))
    sizes = reqs.groupBy("incident_key").agg(F.count(F.lit(1)).alias("incident_size"))
    return (reqs.join(sizes, "incident_key").where(F.col("incident_size") >= 2)
            .select("unique_key", "incident_key", "incident_size"))


def duplicate_request_incidents_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_request_incidents(spark, _current(spark, root, "complaint", "created_date", "lat", "long"))


# Location hot spots -------------------------------------------------------------------------

def request_location_clusters(current: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k hot spots by k-means (Spark ML, k-means|| initialisation, Lloyd
    iterations on the executors) over the requests' positions as points on
    the unit sphere, so distances do not shrink towards the poles.  Each
    request gets its nearest centre, the centre's latitude and longitude,
    and its great-circle distance to it in metres."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from landwise.operators.spatial import haversine_m

    lat, lon = F.radians("lat"), F.radians("long")
    pts = current.where(has_location()).select(
        "unique_key", "complaint", "lat", "long",
        array_to_vector(F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(pts)
    centres = [(i, math.degrees(math.atan2(c[2], math.hypot(c[0], c[1]))), math.degrees(math.atan2(c[1], c[0])))
               for i, c in enumerate(model.clusterCenters())]
    spark = current.sparkSession
    centre_df = spark.createDataFrame(centres, "cluster int, centre_lat double, centre_long double")
    assigned = model.transform(pts).select("unique_key", "complaint", "lat", "long", "cluster")
    # k rows: a broadcast of a size bounded by the parameter k.
    return assigned.join(F.broadcast(centre_df), "cluster").select(
        "unique_key", "complaint", "cluster", "centre_lat", "centre_long",
        haversine_m(F.col("lat"), F.col("long"), F.col("centre_lat"), F.col("centre_long")).alias("distance_m"))


def request_location_clusters_report(spark: SparkSession, root: str) -> DataFrame:
    return request_location_clusters(_current(spark, root, "complaint", "lat", "long"))


def requests_by_channel(current: DataFrame) -> DataFrame:
    """Current requests per intake channel (source, null its own group) and
    status, with the share of the channel's requests in each status."""
    per = current.groupBy("source", "status").agg(F.count(F.lit(1)).alias("requests")).alias("p")
    totals = per.groupBy(F.col("source").alias("_source")).agg(F.sum("requests").alias("_total"))
    return per.join(totals, F.col("p.source").eqNullSafe(F.col("_source"))).select(
        F.col("p.source").alias("source"), "status", "requests",
        (F.col("requests") / F.col("_total")).alias("share"))


def requests_by_channel_report(spark: SparkSession, root: str) -> DataFrame:
    return requests_by_channel(_current(spark, root, "source", "status"))


def fill_missing_districts(current: DataFrame) -> DataFrame:
    """For each located request without a district, that of the nearest request that has one.

    Of the requests at one place, the one with the smallest unique_key counts."""
    located = current.where("lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT (lat = 0 AND long = 0)")
    missing, known = located.where("council_district IS NULL"), located.where("council_district IS NOT NULL")
    places = (known.groupBy("lat", "long").agg(F.min(F.struct("unique_key", "council_district")).alias("request"))
              .select("lat", "long", "request.*"))
    nearest = nearest_places(missing.select("lat", "long").distinct(), places)
    return missing.select("unique_key", "lat", "long").join(nearest, ["lat", "long"]).select(
        "unique_key", F.col("nearest.unique_key").alias("nearest_key"), "nearest.council_district", "distance_m")


def fill_missing_districts_report(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing_districts(_current(spark, root, "lat", "long", "council_district"))
