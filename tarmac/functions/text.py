"""Text cleansing as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column, upper: bool = False) -> Column:
    """Trim spaces (only the space character) at both ends, optionally upper-casing."""
    out = F.trim(c)
    return F.upper(out) if upper else out


def fit_width(c: Column, n: int) -> Column:
    """Cut text to its first ``n`` characters, as a fixed-width text column stores it."""
    return F.substring(c, 1, n)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces, ...)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def ensure_prefix(c: Column, prefix: str) -> Column:
    """Prefix ``c`` unless it already starts with ``prefix``; NULL stays NULL."""
    return F.when(c.startswith(prefix), c).otherwise(F.concat(F.lit(prefix), c))


def clean_tail_number(c: Column) -> Column:
    """Normalise a flown tail number: first 30 characters, trimmed, upper-cased, ``N``-prefixed.

    NULL stays NULL, a blank value becomes ``N`` and hyphens are kept.
    """
    return ensure_prefix(F.upper(F.trim(fit_width(c, 30))), "N")


def registration_key(c: Column) -> Column:
    """Registration key of the open aircraft database: hyphens removed, upper-cased, trailing
    spaces removed (leading ones are kept)."""
    return F.rtrim(F.upper(F.regexp_replace(c, "-", "")))
