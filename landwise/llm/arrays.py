"""Column expressions over arrays, used by the operators that run without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body and the functions inside it refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_words(text: Column) -> Column:
    """The runs without ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def total(values: Column) -> Column:
    """Sum of an array of whole numbers; an empty array gives 0."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_sum(values: Column) -> Column:
    """Sums of the first 1, 2, ... values of an array<bigint>.

    Doubles the summed reach in every step, so an array of n values costs
    n log n, where appending sums one by one would copy n * n values.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(steps, values, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0).cast("bigint"))))
