"""From raw documents to a training-ready token dataset.

Stages run in this order, each on what the one before it kept:

1. quality: documents that break a quality rule go;
2. near_duplicates: one document of each group of near copies stays;
3. decontamination: documents with benchmark passages go;
4. mix: documents are repeated or left out to meet their source's share, and
   put in training order;
5. tokens: what is left is encoded, written as a token dataset in that order, and
   read back as one row per document.

``run`` applies them to the documents of a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landwise.llm.columns import unused_name
from landwise.llm.curriculum import cycling_weights, in_training_order, plan
from landwise.llm.decontamination import drop_contaminated
from landwise.llm.near_duplicates import drop_near_duplicates
from landwise.llm.quality import judge
from landwise.llm.queries import END_ID, MIX_SHARE, TOKENIZER
from landwise.llm.token_files import read_tokens, write_tokens
from landwise.session import new_run_dir
from landwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    quality = unused_name(docs, "_quality")
    return judge(docs, into=quality).where(F.size(f"{quality}.failed") == 0).drop(quality)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_training_order(docs, plan(docs, cycling_weights(), share=MIX_SHARE))


def write_token_dataset(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = new_run_dir(spark, "training-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_tokens(_with_stored_order(docs), path, tokenizer, END_ID, order_column="_order")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def _with_stored_order(docs: DataFrame) -> DataFrame:
    """Number the rows of a stored table by file and row; other rows in the order they come.

    Spark numbers its files; names alone would sort wrongly beyond 100,000 of them."""
    try:
        name = F.col("_metadata.file_name")
        number = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("bigint")
        return docs.withColumn("_order", F.struct(number, name, "_metadata.row_index"))
    except AnalysisException:
        return docs.withColumn("_order", F.monotonically_increasing_id())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", keep_clean),
    ("mix", mix_sources),
    ("tokens", write_token_dataset),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, storing what each one returns."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
