"""Removal of lines that repeat across documents.

Line hashes are range-partitioned and sorted by hash, document and position,
so the first occurrence of a line leads its run and is streamed over the rest.
A line that very many documents share spreads over several partitions; as it
then ends all of them but the last, one row per partition tells them all which
document holds it first.  The result is a compressed bitmap of kept lines per
document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landwise.llm.arrays import let
from landwise.session import new_run_dir

MIN_KEY_CHARS = 10
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """Lines of a text, split at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no outer ASCII white space, A-Z as a-z."""
    line = F.btrim(line, F.lit(_SPACE))
    # Lower-casing is quicker than translating, but folds other letters as well.
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, _UPPER, _UPPER.lower()))


def keep_runs(dropped: Column) -> Column:
    """Run lengths of a bitmap from the sorted positions that it drops: so many
    lines kept, so many dropped, and so on; lines after the last run are kept."""
    first = F.filter(dropped, lambda x, i: F.coalesce(F.get(dropped, i - 1) != x - 1, F.lit(True)))
    last = F.filter(dropped, lambda x, i: F.coalesce(F.get(dropped, i + 1) != x + 1, F.lit(True)))
    return let(last, lambda ends: F.flatten(F.transform(first, lambda s, k: F.array(
        s - F.coalesce(F.get(ends, k - 1) + 1, F.lit(0)), F.get(ends, k) - s + 1))))


def kept_text(text: Column, runs: Column) -> Column:
    """The kept lines of a text, joined by line feeds; null runs keep all."""
    flags = F.flatten(F.transform(runs, lambda n, i: F.array_repeat(i % 2 == 0, n)))
    return F.when(runs.isNull(), F.coalesce(text, F.lit(""))).otherwise(let(flags, lambda keep: F.array_join(
        F.filter(text_lines(text), lambda _, i: F.coalesce(F.get(keep, i), F.lit(True))), "\n")))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Find the lines that a document with a smaller id holds as well.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters are
    left alone, and so are all lines of the first document that holds a key.
    Ids are whole numbers.  Rows with a null id are neither judged nor compared
    with.  Rows that repeat an id are told apart by their text.

    Returns one row per document that loses lines: the id, ``text_hash``
    (``xxhash64`` of its text), ``n_dropped`` and ``keep_runs`` (see there).
    """
    spark = docs.sparkSession
    lines = (docs.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                     F.posexplode(text_lines(F.col(text_column))).alias("line", "value"))
             .where(F.length(F.btrim("value", F.lit(_SPACE))) >= min_chars).withColumn("key", line_key(F.col("value")))
             .select(F.xxhash64("key").alias("hash"), F.crc32("key").alias("check"), "id", "line", "text_hash"))
    order = ["hash", "check", "id", "line"]
    path = new_run_dir(spark, "lines")
    lines.write.parquet(f"{path}/hashed")  # choosing the ranges takes a pass of its own, so texts are hashed first
    (spark.read.parquet(f"{path}/hashed").repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/sorted"))
    lines = spark.read.parquet(f"{path}/sorted")

    # One row per partition: its last key, and the first document there that holds it.
    last = lines.groupBy("part").agg(F.max(F.struct("hash", "check", (-F.col("id")).alias("id"))).alias("last"))
    shared = last.groupBy("last.hash", "last.check").agg((-F.max("last.id")).alias("shared_first"))
    run = Window.partitionBy("part", "hash", "check").orderBy("id", "line")
    first = F.first("id").over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (lines.withColumn("first", first).join(F.broadcast(shared), ["hash", "check"], "left")
            .where(F.col("id") > F.coalesce("shared_first", "first"))
            .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
            .select(F.col("id").alias(id_column), "text_hash", F.size("dropped").cast("bigint").alias("n_dropped"),
                    keep_runs(F.col("dropped")).alias("keep_runs")))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Apply ``repeated_lines``: the id, ``n_lines`` before, ``n_dropped``, and the ``text`` that is left."""
    found = repeated_lines(docs, id_column, text_column, min_chars)
    texts = docs.select(F.col(id_column), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    return texts.join(found, [id_column, "text_hash"], "left").select(
        id_column, F.size(text_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("bigint")).alias("n_dropped"),
        kept_text(F.col("text"), F.col("keep_runs")).alias("text"))
