"""Rule-based decoding: code lists, IN-list classes, ordered ranges and source priority."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_codes(c: Column, mapping: Mapping, default: str, null_label: str | None = None) -> Column:
    """Map each code to its label; unlisted codes get ``default`` and NULL gets ``null_label``
    (``default`` when not given). Codes compare exactly."""
    out = F.when(c.isNull(), F.lit(null_label if null_label is not None else default))
    for code, label in mapping.items():
        out = out.when(c == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(default))


def classify_by_sets(c: Column, groups: Sequence[tuple[str, Iterable]], default: str) -> Column:
    """Label by the first group whose members contain ``c``; else ``default``."""
    out = None
    for label, members in groups:
        cond = c.isin(list(members))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def band_ranges(c: Column, bands: Sequence[tuple[float, str]], default: str,
                null_label: str | None = None, unknown_values: Iterable = ()) -> Column:
    """Label by the first band whose upper bound ``c`` does not exceed (``c <= bound``).

    ``bands`` are ``(bound, label)`` in ascending order; values above every bound get
    ``default``. NULL and any of ``unknown_values`` get ``null_label``.
    """
    unknown = c.isNull()
    for v in unknown_values:
        unknown = unknown | (c == F.lit(v))
    out = F.when(unknown, F.lit(null_label if null_label is not None else default))
    for bound, label in bands:
        out = out.when(c <= F.lit(bound), F.lit(label))
    return out.otherwise(F.lit(default))


def band_lower(c: Column, bands: Sequence[tuple[float, str]], default: str,
               null_label: str | None = None) -> Column:
    """Like :func:`band_ranges` but the first band is strict (``c < bound``); later bands are
    inclusive. Used for build-year classes, whose first class is "before 1970"."""
    out = F.when(c.isNull(), F.lit(null_label if null_label is not None else default))
    for i, (bound, label) in enumerate(bands):
        cond = (c < F.lit(bound)) if i == 0 else (c <= F.lit(bound))
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def survive(*cols: Column, default=None) -> Column:
    """First non-NULL value in source-priority order, then ``default``."""
    parts = list(cols)
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)
