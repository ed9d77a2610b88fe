"""Field splitting, strict number parsing and text folding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns use \z (absolute end) rather than $, which in Java regular
# expressions also matches before a final line terminator.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
ASCII_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on every separator, keeping empty and trailing fields; quotes are
    not special.  A blank line gives one empty field."""
    return F.split(_col(c), sep, -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i`` or null when the line is shorter (never raises)."""
    return F.get(fields, i)


def field_count(c: Column | str, sep: str = ",") -> Column:
    """One more than the number of separators."""
    return F.size(split_fields(c, sep))


def strip_ascii_spaces(c: Column | str) -> Column:
    """Remove outer ASCII spaces (U+0020) only; tabs and other white space stay."""
    return F.btrim(_col(c), F.lit(" "))


def is_strict_bigint(c: Column | str) -> Column:
    """True when the text, after removing outer ASCII spaces, is an optional
    sign and ASCII digits within the signed 64-bit range.  Never null."""
    s = strip_ascii_spaces(c)
    return F.coalesce(s.rlike(SIGNED_INTEGER) & s.try_cast("bigint").isNotNull(), F.lit(False))


def strict_bigint(c: Column | str) -> Column:
    """The 64-bit value of a strict integer (see ``is_strict_bigint``), else null."""
    s = strip_ascii_spaces(c)
    return F.when(s.rlike(SIGNED_INTEGER), s.try_cast("bigint"))


def digits_bigint(c: Column | str) -> Column:
    """Value of a field made of one or more ASCII digits only, else null."""
    c = _col(c)
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast("bigint"))


def fold_spaces_upper(c: Column | str) -> Column:
    """Trim outer Unicode white space, collapse inner runs to one space and
    upper-case; null stays null."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")
    return F.upper(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def is_blank(c: Column | str) -> Column:
    """Non-null and empty or only Unicode white space."""
    return _col(c).rlike(r"(?U)^\s*\z")
