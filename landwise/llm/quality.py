"""Quality rules for documents: a table of thresholds compiled into one projection.

A rule bounds a measure of the text, or the ratio of two measures.  Adding or
moving a bound is a change of the table; the plan stays one scan and one
projection, without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landwise.llm.arrays import ascii_words, let, total

REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_echo_words", "n_lines", "n_dup_lines",
            "n_repeat_words")

# Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish, Swedish and Turkish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "as", "by", "on", "are", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "dans", "pour", "est", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "auf", "nicht", "sich", "dem",
    "el", "los", "las", "y", "a", "se", "del", "por", "con", "una", "su", "para", "no", "es", "al",
    "il", "di", "che", "e", "per", "non", "sono", "della", "i", "gli",
    "o", "os", "do", "da", "em", "um", "uma", "não", "com", "na", "no",
    "het", "een", "van", "en", "dat", "niet", "op", "te", "zijn", "voor", "met",
    "w", "z", "nie", "się", "że", "to", "jest", "od", "po", "przez",
    "och", "att", "det", "som", "av", "är", "inte", "på", "för", "till",
    "ve", "bir", "bu", "için", "ile", "da", "çok", "olarak", "daha",
)
# Texts with more bytes beyond one per character than this part of their letters use another script.
OTHER_SCRIPT = 0.3


class Threshold(NamedTuple):
    """``least <= measure / per <= most``; without ``per`` the measure itself is bounded."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("too few words", "n_words", least=20),
    Threshold("repeated passages", "n_repeat_words", "n_words", most=0.3),
    Threshold("word length", "word_chars", "n_words", least=2, most=15),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("few stop words", "n_stop_words", "n_words", least=0.05),
    Threshold("repeated lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("stuttering", "n_echo_words", "n_words", most=0.3),
)


def _paired(runs: Column, distance: int) -> Column:
    """A code for every entry together with the one ``distance`` later."""
    return let(runs, lambda codes: F.transform(codes, lambda x, i: F.xxhash64(x, F.get(codes, i + distance))))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of REPEAT_WINDOW words that the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda runs: F.sort_array(F.transform(
            F.filter(runs, lambda x, k: F.coalesce(x["h"] == F.get(runs, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(runs, k + 1)["h"], F.lit(False))), lambda x: x["i"])))
        return let(starts, lambda at: total(F.transform(at, lambda p, k: F.coalesce(
            F.least(F.get(at, k + 1) - p, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))))

    # Codes of runs of 2, 4 and 8 words, each from two codes of half the length.
    runs = words
    half = 1
    while half < REPEAT_WINDOW:
        runs = _paired(runs, half)
        half *= 2
    runs = F.slice(runs, 1, F.size(words) - (REPEAT_WINDOW - 1))
    repeats = let(runs, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes))
                  .otherwise(F.lit(0).cast("bigint")))
    return F.when(F.size(words) > REPEAT_WINDOW, repeats).otherwise(F.lit(0).cast("bigint"))


def measures(text: Column) -> Column:
    """A struct of all measures of a text; a null text counts as empty.

    ``n_stop_words`` is null for other scripts than Latin, which the list doesn't
    cover, so rules on it don't apply there."""
    text = F.coalesce(text, F.lit(""))
    stop_words = sorted({form for w in STOP_WORDS for form in (w, w.capitalize())})

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        latin = F.octet_length(text) - F.length(text) <= OTHER_SCRIPT * F.length(text)
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_stop_words": F.when(latin, F.size(F.filter(words, lambda w: w.isin(stop_words)))),
            "n_echo_words": F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))),
            "n_lines": F.size(lines),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(*(values[k].cast("bigint").alias(k) for k in MEASURES))

    return let(ascii_words(text), of)


def broken(measured: Column, rule: Threshold) -> Column:
    """Whether a rule is broken; a ratio without anything to divide by is not."""
    value = measured[rule.measure]
    if rule.per:
        value = F.try_divide(value, measured[rule.per])
    low = F.lit(False) if rule.least is None else value < rule.least
    high = F.lit(False) if rule.most is None else value > rule.most
    return F.coalesce(low | high, F.lit(False))


def judge(docs: DataFrame, text_column: str = "text", thresholds: Sequence[Threshold] = THRESHOLDS,
          into: str = "quality") -> DataFrame:
    """Add the struct ``into`` to every document: its measures and ``failed``, the
    names of the rules that it breaks (empty for a document worth keeping).

    A word is a run without ASCII white space.  A null or empty text has no
    words and so breaks the rule on their number.  All columns of ``docs`` stay;
    one that is called like ``into`` is replaced.
    """
    def verdict(m: Column) -> Column:
        failed = F.filter(F.array(*(F.when(broken(m, r), F.lit(r.name)) for r in thresholds)), lambda x: x.isNotNull())
        return F.struct(*(m[k].alias(k) for k in MEASURES), failed.alias("failed"))

    return docs.withColumn(into, let(measures(F.col(text_column)), verdict))
