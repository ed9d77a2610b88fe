"""Service requests: landed CSV lines, status periods and changes since a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landwise.functions.text import SIGNED_INTEGER
from landwise.schemas import REQUEST_COLUMNS, REQUESTS

# A field with the comma behind it: text in double quotes, in which a doubled
# quote stands for one, or text without quotes and commas.  Possessive, so very
# long fields need no stack.
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
REQUIRED = ("unique_key", "complaint", "status", "last_updat_date")
# What a value looks like before it is converted; the conversion rejects the
# rest, such as the date February 30.
FORMATS = {
    T.TimestampType(): r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z",
    T.DoubleType(): r"^[+-]?[0-9]*\.?[0-9]+\z",
    T.LongType(): SIGNED_INTEGER,
}


def _unquoted(text: Column) -> Column:
    """The value of a CSV field; an empty one is null, in quotes or not."""
    inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(F.startswith(text, F.lit('"')), inner).otherwise(text), F.lit(""))


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """The typed columns of every data line that isn't empty, and whether it is ``valid``.

    A valid line has exactly one field per column, no null in a required column,
    and only values that fit their type.  A value that doesn't fit is null.
    """
    fields = F.regexp_extract_all(F.concat("value", F.lit(",")), F.lit(CSV_FIELD), 1)
    # Behind a generator, later projections can't split the line once per column.
    split = (lines.where("value != ''").select("file_name", "line_no", "value", fields.alias("fields"))
             .select(F.inline(F.array(F.struct("file_name", "line_no", "value", "fields")))))
    texts = split.select("file_name", "line_no", *[
        _unquoted(F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(REQUEST_COLUMNS)],
        ((F.size("fields") == len(REQUEST_COLUMNS)) & (F.array_join("fields", ",") == F.col("value"))).alias("_whole"))
    typed, valid = [], F.col("_whole")
    for f in REQUESTS.fields:
        text = F.col(f.name)
        value = F.when(text.rlike(FORMATS[f.dataType]), text.try_cast(f.dataType)) if f.dataType in FORMATS else text
        typed.append(value.alias(f.name))
        if f.name in REQUIRED:
            valid = valid & value.isNotNull()
        elif f.dataType in FORMATS:
            valid = valid & (text.isNull() | value.isNotNull())
    return texts.select("file_name", "line_no", *typed, valid.alias("valid"))


def request_status_history(feed: DataFrame) -> DataFrame:
    """One row per period in which a request kept one status.

    A period lasts from its first row to the first row of the next one.  Rows
    equal in request and update time count once.  A window holds one request's
    own rows, and all of them share one shuffle.
    """
    rows = feed.select("unique_key", "last_updat_date", "status").dropDuplicates(["unique_key", "last_updat_date"])
    request = Window.partitionBy("unique_key")
    in_order = request.orderBy("last_updat_date")
    numbered = rows.select(
        "unique_key", "status", "last_updat_date", F.row_number().over(in_order).alias("_row"),
        F.count("*").over(request).alias("_rows"), F.lag("status").over(in_order).alias("_before"))
    starts = numbered.where((F.col("_row") == 1) | ~F.col("status").eqNullSafe(F.col("_before")))
    following = F.lead("_row").over(in_order)
    return starts.select(
        "unique_key", "status", F.col("last_updat_date").alias("valid_from"),
        F.lead("last_updat_date").over(in_order).alias("valid_to"),
        (F.coalesce(following, F.col("_rows") + 1) - F.col("_row")).cast("bigint").alias("updates"),
        following.isNull().alias("is_current"))


def changed_requests(feed: DataFrame, since: Column) -> DataFrame:
    """Current state of every request written at or after ``since``, with what changed.

    ``op`` is 'insert' for a request without rows before ``since``, else 'update';
    ``changed`` names the columns that differ from its state just before then.
    """
    row, written = F.struct(*REQUEST_COLUMNS), F.col("last_updat_date")
    states = feed.groupBy("unique_key").agg(
        F.max_by(row, written).alias("new"),
        F.max_by(row, F.when(written < since, written)).alias("old")).where(F.col("new.last_updat_date") >= since)
    known = F.col("old.unique_key").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(known & ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in REQUEST_COLUMNS]))
    return states.select(F.when(known, F.lit("update")).otherwise(F.lit("insert")).alias("op"),
                         differing.alias("changed"), "new.*")
