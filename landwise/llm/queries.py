"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landwise.llm.curriculum import cycling_weights, plan
from landwise.llm.decontamination import benchmark_hits, contaminated
from landwise.llm.language_id import identify, train
from landwise.llm.line_dedup import drop_repeated_lines
from landwise.llm.near_duplicates import near_duplicates
from landwise.llm.passages import drop_repeated_passages
from landwise.llm.quality import judge
from landwise.llm.secrets import scan_secrets, span_list
from landwise.llm.token_files import read_tokens, write_tokens
from landwise.llm.whitening import fit, whiten
from landwise.session import new_run_dir
from landwise.sources.tables import read_table

# Sources share this many times the words of all documents.
MIX_SHARE = 1.5
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group near copies among all documents: 3-word shingles, 85 % similarity."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=3, percent=85)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the pattern matches."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    patterns = F.filter(spans, lambda s: s["kind"] != "entropy")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(span_list(patterns), 256).alias("base_sha256"),
                        span_list(spans).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping.

    Documents under 20 words, or with over 30 % of their words in repeated
    passages, fail outright; the other rules of the table judge the rest.
    """
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    return judge(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *(q[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & (F.size(q["failed"]) == 0)).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines and of dropped lines of every document, and a digest of what is left."""
    left = drop_repeated_lines(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether they are 5 % of it or more."""
    hits = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times all words, and when.

    Documents come in the order of their first training position, those left out last."""
    return plan(read_table(spark, root, "documents"), cycling_weights(), share=MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def token_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token dataset by id and read it back: place, length and checksum of each."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model trained without a fifth of them (``held_out``)."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = train(docs.where(fold != 0))
    return identify(docs, model).select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                                        F.col("language").alias("lang_pred"), "score")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them repeat passages of earlier ones, and a digest of the rest."""
    left = drop_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All complete embeddings on the four strongest components, one row for each of these.

    ``deviation`` is null where it doesn't fit 64 bits."""
    vectors = read_table(spark, root, "embeddings")
    model = fit(vectors, components=4)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(vectors, model)
            .select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
