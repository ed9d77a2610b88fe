"""Which part of a delimited line belongs to which field, where commas don't tell.

A comma inside a field shifts all later ones to the right, a missing field shifts
them to the left.  Every field has words of its own, though.  How often each word
occurs in each field is learned from the lines themselves.  For every line, dynamic
programming then finds the most likely way to lay its parts over the fields in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landwise.functions.text import split_fields
from landwise.session import new_run_dir

MAX_WORDS = 20_000
# Log-likelihood of one comma inside a field, and of a missing optional field.
COMMA_INSIDE = FIELD_MISSING = float(np.log(0.01))
_WORD_BREAK = r"[\s:]+"
_DROPPED = r"[^\p{L}\p{N}\s:./-]"


@dataclass(frozen=True)
class FieldWords:
    """Log-likelihood of known words, and of the shapes of others, in each field."""

    fields: tuple[str, ...]
    optional: tuple[str, ...]
    words: tuple[str, ...]
    scores: np.ndarray


def _shape(word: Column) -> Column:
    return F.concat(F.lit("\0"), F.substring(F.regexp_replace(F.regexp_replace(word, r"\p{N}+", "9"), r"\p{L}+", "a"), 1, 3))


def learn_field_words(lines: DataFrame, fields: Sequence[str], optional: Sequence[str] = (), trusted: Column | None = None,
                      value_column: str = "value", max_words: int = MAX_WORDS) -> FieldWords:
    """Count the words of each field over all lines with as many parts as fields.

    ``trusted`` can leave out lines that are known to be shifted all the same; it may
    refer to the array of parts as ``parts``.  Headers inside files always count.  The ``max_words`` most frequent words
    are known by themselves, others by their shape, so that the result has a bounded size.
    """
    spark = lines.sparkSession
    parts = lines.select(split_fields(F.col(value_column)).alias("parts")).where(F.size("parts") == len(fields))
    if trusted is not None:
        parts = parts.where(trusted | (F.col("parts") == F.array(*map(F.lit, fields))))
    words = (parts.select(F.posexplode("parts").alias("field", "part"))
             .select("field", F.explode(F.split(F.trim(F.regexp_replace(F.lower("part"), _DROPPED, "")), _WORD_BREAK)).alias("word")))
    path = new_run_dir(spark, "field-words")
    words.groupBy("field", "word").agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    known = counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "word").limit(max_words).select("word")
    rows = (counts.join(known, "word", "left_semi").select("field", "word", "n")
            .unionByName(counts.groupBy("field", _shape(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))).collect())
    place = {word: i for i, word in enumerate(sorted({r["word"] for r in rows}))}
    table = np.zeros((len(place) + 1, len(fields)))
    for r in rows:
        table[place[r["word"]], r["field"]] = r["n"]
    seen = np.array([not w.startswith("\0") for w in place] + [False])
    total = np.maximum(table[seen].sum(axis=0), 1)
    scores = np.log((table + 0.01) / (total + 0.01 * len(table)))
    if "" in place:  # an optional field may be empty as well as missing
        some = [fields.index(f) for f in optional]
        scores[place[""], some] = np.maximum(scores[place[""], some], FIELD_MISSING)
    return FieldWords(tuple(fields), tuple(optional), tuple(place), scores)


def _part_scores(parts: pa.Array, model: FieldWords, known: pa.Array) -> np.ndarray:
    """Log-likelihood of every part in every field."""
    text = pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(parts), _DROPPED, ""))
    words = pc.split_pattern_regex(text, _WORD_BREAK)
    each = words.flatten().dictionary_encode()
    distinct = each.dictionary
    shapes = pc.replace_substring_regex(pc.replace_substring_regex(distinct, r"\p{N}+", "9"), r"\p{L}+", "a")
    shapes = pc.binary_join_element_wise(pa.scalar("\0"), pc.utf8_slice_codeunits(shapes, 0, 3), "")
    at = pc.coalesce(pc.index_in(distinct, known), pc.index_in(shapes, known), pa.scalar(len(known), pa.int32())).to_numpy()
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    sums = np.concatenate([np.zeros((1, len(model.fields))), np.cumsum(model.scores[at][each.indices.to_numpy()], axis=0)])
    return sums[ends] - sums[np.concatenate([[0], ends[:-1]])]


def lay_out(scores: np.ndarray, optional: np.ndarray) -> np.ndarray:
    """The most likely field of each part, for lines with equally many parts.

    ``scores`` has a row per line and part, with a number per field.  Fields follow
    each other; only ``optional`` ones may have no part.  Lines with too few parts
    fill the fields from the left."""
    lines, parts, fields = scores.shape
    best = np.full((lines, fields), -np.inf)
    best[:, 0] = scores[:, 0, 0]
    came = np.zeros((parts, lines, fields), dtype=np.int64)
    for k in range(1, parts):
        options = np.full((3, lines, fields), -np.inf)
        options[0] = best + COMMA_INSIDE
        options[1, :, 1:] = best[:, :-1]
        options[2, :, 2:] = np.where(optional[1:-1], best[:, :-2] + FIELD_MISSING, -np.inf)
        came[k] = options.argmax(axis=0)
        best = options.max(axis=0) + scores[:, k]
    rows, out = np.arange(lines), np.empty((lines, parts), dtype=np.int64)
    at = np.full(lines, fields - 1)
    if optional[-1]:
        at -= best[:, -2] + FIELD_MISSING > best[:, -1]
    fits = np.isfinite(best[rows, at])
    for k in reversed(range(parts)):
        out[:, k] = at
        at = at - came[k][rows, at]
    return np.where(fits[:, None], out, np.arange(parts))


def align_fields(lines: DataFrame, model: FieldWords, keep: Sequence[str] = ("file_name", "line_no"),
                 value_column: str = "value") -> DataFrame:
    """The fields of every line, each with its own text, commas inside it included.

    A missing field is null.  Nothing is trimmed or cleaned.  A null line has only
    null fields.  ``keep`` names other columns to return."""
    rows = lines.select(*keep, F.col(value_column).alias("_line"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    optional = np.array([f in model.optional for f in model.fields])
    n = len(model.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(model.words, pa.string())
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = pc.split_pattern(batch.column("_line"), ",")
            size = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = parts.flatten()
            scores = _part_scores(flat, model, known)
            start, field = np.cumsum(size) - size, np.zeros(len(flat), dtype=np.int64)
            for m in np.unique(size[size > 0]):
                at = start[size == m][:, None] + np.arange(m)
                field[at] = lay_out(scores[at], optional)
            cells = np.bincount(np.repeat(np.arange(len(size)) * n, size) + field, minlength=len(size) * n)
            ends = pa.array(np.concatenate([[0], np.cumsum(cells)]), pa.int32())
            joined = pc.if_else(pa.array(cells > 0), pc.binary_join(pa.ListArray.from_arrays(ends, flat), ","), pa.scalar(None, pa.string()))
            columns = [joined.take(pa.array(np.arange(f, len(cells), n))) for f in range(n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], [*keep, *model.fields])

    return rows.mapInArrow(run, ", ".join(filter(None, [kept, *(f"`{f}` string" for f in model.fields)])))
