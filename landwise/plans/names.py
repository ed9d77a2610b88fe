"""Reports over the typed name table (name, gender, count, year).

Names and genders always compare exactly: case, outer spaces and Unicode
matter.  Repeated rows count each time unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landwise.functions.text import strip_ascii_spaces
from landwise.operators.ranking import rank_desc, top_k_with_ties
from landwise.operators.sampling import weighted_sample
from landwise.operators.spelling import one_letter_variants
from landwise.sources.tables import name_counts

KEY = ("name", "gender", "year")


def births_per_key(names: DataFrame) -> DataFrame:
    """Sum of non-null counts per (name, gender, year) for rows with a gender;
    keys whose counts are all null are left out.

    Counts are summed before anything is shuffled by name, so a name that
    holds very many rows is one row per year by then.
    """
    rows = names.where(F.col("gender").isNotNull() & F.col("count").isNotNull())
    return rows.groupBy(*KEY).agg(F.sum("count").alias("births"))


def yearly_birth_totals(names: DataFrame) -> DataFrame:
    return names.groupBy("year", "gender").agg(
        F.sum("count").alias("births"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("name").alias("names"),
    )


def name_rank_by_year(names: DataFrame) -> DataFrame:
    births = births_per_key(names)
    return rank_desc(births, ["year", "gender"], "births").select(
        "year", "gender", "name", "births", "rank")


def top_names_per_year(names: DataFrame, k: int = 10) -> DataFrame:
    births = births_per_key(names)
    return top_k_with_ties(births, ["year", "gender"], "births", k, salt_of="name").select(
        "year", "gender", "name", "births", "rank")


def name_year_over_year(names: DataFrame) -> DataFrame:
    births = births_per_key(names)
    w = Window.partitionBy("name", "gender").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.lag("births").over(w)
    out = births.select(
        "name", "gender", "year", "births",
        F.when(prev_year == F.col("year") - 1, prev).alias("prev_births"))
    return out.withColumn("change", F.col("births") - F.col("prev_births"))


def gender_neutral_names(names: DataFrame) -> DataFrame:
    sums = names.groupBy("year", "name").agg(
        F.sum(F.when(F.col("gender") == "F", F.col("count"))).alias("f_births"),
        F.sum(F.when(F.col("gender") == "M", F.col("count"))).alias("m_births"),
    )
    return (sums.where((F.col("f_births") > 0) & (F.col("m_births") > 0))
            .withColumn("female_share",
                        F.col("f_births") / (F.col("f_births") + F.col("m_births")))
            .select("year", "name", "f_births", "m_births", "female_share"))


def approx_distinct_names_per_year(names: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ sketch per year: one pass, no shuffle of distinct names,
    about 1% relative standard error, deterministic for a given input."""
    return names.groupBy("year").agg(
        F.approx_count_distinct("name", rsd=rsd).cast("bigint").alias("est_names"))


def name_lifespan(names: DataFrame) -> DataFrame:
    births = births_per_key(names)
    # Largest births, then earliest year: max over (births, -year).
    return births.groupBy("name", "gender").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(F.struct(F.col("births"), (-F.col("year")).alias("neg_year"))).alias("_peak"),
        F.sum("births").alias("total_births"),
    ).select("name", "gender", "first_year", "last_year",
             (-F.col("_peak.neg_year")).cast("int").alias("peak_year"),
             F.col("_peak.births").alias("peak_births"), "total_births")


def name_share_of_year(names: DataFrame) -> DataFrame:
    births = births_per_key(names)
    # One row per (year, gender): adaptive execution broadcasts it once its
    # real size is known, so a hot (year, gender) never meets a skewed join.
    totals = births.groupBy("year", "gender").agg(F.sum("births").alias("_total"))
    return births.join(totals, ["year", "gender"]).select(
        "year", "gender", "name", "births",
        F.when(F.col("_total") != 0, F.col("births") / F.col("_total")).alias("share"))


def cumulative_name_counts(names: DataFrame) -> DataFrame:
    births = births_per_key(names)
    w = (Window.partitionBy("name", "gender").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return births.select("name", "gender", "year", "births",
                         F.sum("births").over(w).alias("cumulative_births"))


def dedupe_name_counts(names: DataFrame) -> DataFrame:
    """Distinct rows; nulls compare equal, every column counts."""
    return names.select("name", "gender", "count", "year").distinct()


def approx_top_names(names: DataFrame, k: int = 20) -> DataFrame:
    """The k names with the most births of all time.

    Totals are combined map-side, so only one partial row per name and task
    crosses the shuffle, and the final top-k is a bounded ``takeOrdered``.
    The totals are exact, which is within any error bound.
    """
    totals = (names.where(F.col("count").isNotNull())
              .groupBy("name").agg(F.sum("count").alias("est_births")))
    return totals.orderBy(F.col("est_births").desc(), F.col("name")).limit(k)


def name_count_quantiles(names: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of count per year from a Greenwald-Khanna
    summary (rank error at most n / accuracy); each is a value of the data."""
    q = names.where(F.col("count").isNotNull()).groupBy("year").agg(
        F.percentile_approx("count", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("year", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"))


# Report entry points over a table folder --------------------------------------------------

def yearly_birth_totals_report(spark: SparkSession, root: str) -> DataFrame:
    return yearly_birth_totals(name_counts(spark, root))


def name_rank_by_year_report(spark: SparkSession, root: str) -> DataFrame:
    return name_rank_by_year(name_counts(spark, root))


def top_names_per_year_report(spark: SparkSession, root: str) -> DataFrame:
    return top_names_per_year(name_counts(spark, root))


def name_year_over_year_report(spark: SparkSession, root: str) -> DataFrame:
    return name_year_over_year(name_counts(spark, root))


def gender_neutral_names_report(spark: SparkSession, root: str) -> DataFrame:
    return gender_neutral_names(name_counts(spark, root))


def approx_distinct_names_per_year_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_names_per_year(name_counts(spark, root))


def name_lifespan_report(spark: SparkSession, root: str) -> DataFrame:
    return name_lifespan(name_counts(spark, root))


def name_share_of_year_report(spark: SparkSession, root: str) -> DataFrame:
    return name_share_of_year(name_counts(spark, root))


def cumulative_name_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_name_counts(name_counts(spark, root))


def dedupe_name_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_name_counts(name_counts(spark, root))


def approx_top_names_report(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_names(name_counts(spark, root))


def name_count_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return name_count_quantiles(name_counts(spark, root))


def name_spelling_variants(names: DataFrame) -> DataFrame:
    """Pairs of spellings that differ by one letter, the one with more births first.

    A spelling is a name without outer spaces in lower case."""
    spelling = F.lower(strip_ascii_spaces("name"))
    births = (names.groupBy(spelling.alias("spelling")).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("births"))
              .where("spelling <> ''"))
    named = lambda side: births.select(F.col("spelling").alias(side), F.col("births").alias(f"{side}_births"))
    pairs = one_letter_variants(births, "spelling").join(named("first"), "first").join(named("second"), "second")
    swap = F.col("second_births") > F.col("first_births")
    pick = lambda a, b: F.when(swap, F.col(b)).otherwise(F.col(a))
    return pairs.select(pick("first", "second").alias("name"), pick("second", "first").alias("variant"),
                        F.greatest("first_births", "second_births").alias("births"),
                        F.least("first_births", "second_births").alias("variant_births"))


def birth_subtotals(names: DataFrame) -> DataFrame:
    """Births and rows by decade, gender and initial, with subtotals.

    ``level`` names the last column that a row is broken down by, and so tells a
    subtotal from a group whose gender is missing.  Subtotals add up the lowest
    level, not the rows."""
    lowest = names.groupBy(
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), "gender",
        F.upper(F.substring(strip_ascii_spaces("name"), 1, 1)).alias("initial")).agg(
        F.sum("count").alias("births"), F.count("*").alias("rows"))
    level = F.element_at(F.create_map(*(F.lit(x) for x in (0, "initial", 1, "gender", 3, "decade", 7, "all"))), F.grouping_id().cast("int"))
    return (lowest.rollup("decade", "gender", "initial")
            .agg(level.alias("level"), F.sum("births").alias("births"), F.sum("rows").alias("rows"))
            .select("level", "decade", "gender", "initial", "births", "rows"))


def name_spelling_variants_report(spark: SparkSession, root: str) -> DataFrame:
    return name_spelling_variants(name_counts(spark, root))


def birth_subtotals_report(spark: SparkSession, root: str) -> DataFrame:
    return birth_subtotals(name_counts(spark, root))


def weighted_name_preview_report(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Ten names of each year, drawn as often as they were given."""
    return weighted_sample(name_counts(spark, root), ["year"], "count", 10, seed)
