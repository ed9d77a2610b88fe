"""Web captures that the server answered with "not modified".

Such a revisit has no content of its own.  It stands for the latest full
response to the same canonical URL before it, provided that the validators
(entity tag, date of last change) agree.  Its own headers update the response's,
except for those that describe the content.

Captures of a URL are cut into hours.  The latest response of each hour is
carried into the later ones, so a URL with very many captures is not ordered
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
FULL, NOT_MODIFIED = 200, 304
# Headers that describe the content, which a "not modified" answer can't change.
CONTENT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
HEADERS = "array<struct<name:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """One form for URLs that lead to the same page: no scheme, user, "www." before
    a whole domain, default port, fragment or final slash, and a host in lower case."""
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r":(80|443)?\z", "")
    host = F.regexp_replace(host, r"^www\.(?=[^.]+\.)", "")
    rest = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+(?=\?|\z)", "")
    return F.when(url.rlike(parts), F.concat(host, rest)).otherwise(url)


def header(headers: Column, name: str) -> Column:
    """Value of the first header of that name, in any case; null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """Headers of a stored response after a "not modified" answer."""
    fixed = list(CONTENT_HEADERS)
    new = F.filter(F.coalesce(update, F.array().cast(HEADERS)), lambda h: ~F.coalesce(F.lower(h["name"]).isin(fixed), F.lit(True)))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    kept = F.filter(F.coalesce(stored, F.array().cast(HEADERS)),
                    lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False)))
    return F.concat(kept, new)


def _agree(source: Column, revisit: Column) -> Column:
    """Entity tags decide where both sides have one, else the dates of last change, else nothing speaks against it."""
    def same(name: str) -> Column:
        strip = lambda v: F.regexp_replace(F.trim(v), r"^[Ww]/", "")
        return strip(header(source, name)) == strip(header(revisit, name))

    return F.coalesce(same("etag"), same("last-modified"), F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find the response that each capture stands for.

    ``captures`` has ``record_id``, ``url``, ``fetched_at`` (timestamp),
    ``status``, ``headers`` (array of name and value) and ``payload``.  Of several
    earlier responses at the same time, the one of the largest record id counts.
    Rows that repeat a record id all stay, with the greatest of its payloads.

    Returns one row per capture: ``record_id``, ``url_key``, ``fetched_at``,
    ``state``, ``source_id``, ``headers`` and ``payload``.  States:

    - ``response``: a full response; it is its own source;
    - ``resolved``: a revisit with the merged headers and payload of its source;
    - ``changed``: a revisit whose validators differ from the latest response's;
    - ``missing``: a revisit without an earlier response;
    - ``other``: another status, or no status, URL or time.

    The last three have no source and no payload, and keep their own headers.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at", "status", F.col("headers").cast(HEADERS),
        F.unix_micros("fetched_at").alias("micros"))
    rows = rows.withColumn("hour", F.floor(F.col("micros") / HOUR)).withColumn("latest", F.when(
        (F.col("status") == FULL) & F.col("url_key").isNotNull() & F.col("micros").isNotNull(),
        F.struct("micros", "record_id", "headers")))
    hours = rows.where(F.col("url_key").isNotNull() & F.col("hour").isNotNull()).groupBy("url_key", "hour").agg(F.max("latest").alias("latest"))
    earlier = Window.partitionBy("url_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("url_key", "hour", F.max("latest").over(earlier).alias("carried"))
    within = Window.partitionBy("url_key", "hour").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("source", F.max("latest").over(within)).join(hours, ["url_key", "hour"], "left")
             .withColumn("source", F.coalesce("source", "carried")))

    revisit = (F.col("status") == NOT_MODIFIED) & F.col("url_key").isNotNull() & F.col("micros").isNotNull()
    state = (F.when(F.col("latest").isNotNull(), "response").when(~F.coalesce(revisit, F.lit(False)), "other")
             .when(F.col("source").isNull(), "missing")
             .when(_agree(F.col("source.headers"), F.col("headers")), "resolved").otherwise("changed"))
    found = found.withColumn("state", state).select(
        "record_id", "url_key", "fetched_at", "state",
        F.when(F.col("state") == "response", F.col("record_id"))
        .when(F.col("state") == "resolved", F.col("source.record_id")).alias("source_id"),
        F.when(F.col("state") == "resolved", merged_headers(F.col("source.headers"), F.col("headers")))
        .otherwise(F.col("headers")).alias("headers"))
    payloads = captures.where(F.col("status") == FULL).groupBy(F.col("record_id").alias("source_id")).agg(F.max("payload").alias("payload"))
    return found.join(payloads, "source_id", "left").select(
        "record_id", "url_key", "fetched_at", "state", "source_id", "headers", "payload")
