"""Secrets in texts: fixed patterns, and strings that look random.

All of it is one projection of built-in functions.  A pattern's matches and
the gaps between them give the position of every match.  Candidate strings are
then measured by the Shannon entropy of a sliding window, whose character
counts are updated for the one character that enters and the one that leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landwise.llm.arrays import let, running_sum

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# What stands between the equals signs of a candidate; they belong to it only as padding at the end.
VALUE = r"[A-Za-z0-9+/_-]{20,}(?:={1,2}\z)?"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


class CharacterClass(NamedTuple):
    """Candidates made of certain characters, and the bits per character from which they look random."""

    pattern: str
    bits: float


# The first class that a candidate fits counts.
CLASSES = (
    CharacterClass(r"^[0-9a-fA-F]+={0,2}\z", 3.0),
    CharacterClass(r"^[A-Za-z0-9]+\z", 3.7),
    CharacterClass(r"^[A-Za-z0-9+/_=-]+\z", 3.9),
)

# Candidates that are no secrets: words and joined words, numbers, placeholders,
# paths, and universally unique identifiers.
ALLOWED = (
    r"^[A-Za-z/_=-]+\z",
    r"^[0-9+/_=-]+\z",
    r"(?i)(example|sample|placeholder|dummy|changeme)",
    r"^[a-z0-9_-]*(/[a-z0-9_-]+){2,}/?\z",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z",
)

SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right, as structs of value, start and end (in characters)."""
    def place(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        ends = let(gaps, lambda g: running_sum(F.transform(
            values, lambda v, i: (F.length(F.get(g, i)) + F.length(v)).cast("bigint"))))
        return let(ends, lambda e: F.transform(values, lambda v, i: F.struct(
            v.alias("value"), (F.get(e, i) - F.length(v)).alias("start"), F.get(e, i).alias("end"))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda values: F.when(F.size(values) > 0, place(values)).otherwise(
                   F.array().cast("array<struct<value:string,start:bigint,end:bigint>>")))


def random_window(value: Column, bits: Column, window: int = WINDOW) -> Column:
    """(from, to) of the part of a string that windows of at least ``bits`` entropy
    cover, as a struct; ``from`` is null if there is no such window."""
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(state: Column, codes: Column, i: Column) -> Column:
        enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(-1))
        counts = state["counts"]
        # The window's sum of n * log2(n) changes for two characters only.
        less = F.when((leaves >= 0) & (leaves != enters),
                      weight(F.get(counts, leaves)) - weight(F.get(counts, leaves) - 1)).otherwise(F.lit(0.0))
        more = F.when(leaves != enters, weight(F.get(counts, enters) + 1) - weight(F.get(counts, enters))
                      ).otherwise(F.lit(0.0))
        return let(state["load"] - less + more, lambda load: let(
            (i >= window - 1) & (F.log2(F.lit(float(window))) - load / window >= bits), lambda hit: F.struct(
                F.transform(counts, lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")).alias("counts"),
                load.alias("load"),
                F.coalesce(state["from"], F.when(hit, i - (window - 1))).alias("from"),
                F.when(hit, i + 1).otherwise(state["to"]).alias("to"))))

    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("load"),
                     F.lit(None).cast("int").alias("from"), F.lit(None).cast("int").alias("to"))
    return let(codes, lambda c: F.aggregate(F.sequence(F.lit(0), F.size(c) - 1), start, lambda s, i: step(s, c, i)))


def _entropy_spans(text: Column, classes: Sequence[CharacterClass], allowed: Sequence[str]) -> Column:
    def suspicious(x: Column) -> Column:
        out = F.lit(True)
        for pattern in allowed:
            out = out & ~x["value"].rlike(pattern)
        return out

    def bits(x: Column) -> Column:
        return F.coalesce(*(F.when(x["value"].rlike(c.pattern), F.lit(c.bits)) for c in classes), F.lit(99.0))

    def random_parts(strings: Column) -> Column:
        found = F.transform(F.filter(strings, suspicious), lambda x: let(
            random_window(x["value"], bits(x)), lambda w: F.struct(
                F.lit("entropy").alias("kind"), (x["start"] + w["from"]).alias("start"), (x["start"] + w["to"]).alias("end"))))
        return F.filter(found, lambda s: s["start"].isNotNull())

    def judged(x: Column) -> Column:
        # A value is judged without its name.  One too short for that is judged with it.
        values = F.transform(located(x["value"], VALUE), lambda v: F.struct(
            v["value"].alias("value"), (x["start"] + v["start"]).alias("start"), (x["start"] + v["end"]).alias("end")))
        whole = F.filter(F.array(x), lambda w: w["value"].contains("="))
        return let(random_parts(values), lambda alone: F.concat(alone, F.filter(
            random_parts(whole), lambda w: ~F.exists(alone, lambda v: (v["end"] >= w["end"]) & (v["start"] < w["end"])))))

    return F.flatten(F.transform(located(text, CANDIDATE), judged))


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def scan_secrets(docs: DataFrame, text_column: str = "text", into: str = "secrets",
                 classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add the array ``into`` to every document: the kind, start and end (exclusive,
    in characters) of each secret, by start and then in this order of kinds:

    - ``assign``: a value of MIN_ASSIGNED characters or more given to a password, token or key;
    - ``access``: an access key id;
    - ``hex``: a long run of lower-case hexadecimal digits;
    - ``entropy``: the random-looking part of a long string that ``allowed`` doesn't excuse.

    Spans of different kinds may overlap.  A null or empty text has none.  All
    columns stay; one that is called like ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    assigned = let(located(text, ASSIGNMENT), lambda spans: F.when(F.size(spans) > 0, let(values, lambda v: F.filter(
        spans, lambda s, i: F.length(F.get(v, i)) >= MIN_ASSIGNED))).otherwise(spans))
    kinds = F.concat(_named("assign", assigned), _named("access", located(text, ACCESS_KEY)),
                     _named("hex", located(text, HEX_STRING)), _entropy_spans(text, classes, allowed)).cast(SPAN)
    ranked = F.transform(kinds, lambda s, i: F.struct(s["start"].alias("start"), i.alias("rank"), s.alias("span")))
    return docs.withColumn(into, F.transform(F.sort_array(ranked), lambda x: x["span"]))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
