"""Manufacturer-name rules: keyword labels, legal-suffix stripping, token-sort ratio."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substrings that mark the merged maker, checked before any keyword.
MERGED_MAKER_MARKERS = ("MCDONNELL", "MDD")
MERGED_MAKER_LABEL = "MCDONNELL DOUGLAS"

# Maker keywords in priority order: large manufacturers, then kit and light-aircraft families.
MAKER_KEYWORDS = (
    "BOEING", "AIRBUS", "EMBRAER", "BOMBARDIER", "ATR", "SAAB",
    "CESSNA", "PIPER", "BEECH", "HAWKER", "GULFSTREAM", "DASSAULT", "LEARJET",
    "CIRRUS", "MOONEY", "GRUMMAN", "TEXTRON", "LOCKHEED",
    "BELL", "ROBINSON", "SIKORSKY", "EUROCOPTER", "AGUSTA",
    "BABY ACE", "VANS", "ZENITH", "PITTS", "GLASAIR", "LANCAIR",
    "RUTAN", "SONEX", "KITFOX", "THORP", "PIETENPOL", "CUBCRAFTERS",
    "AERONCA", "TAYLORCRAFT", "STINSON", "LUSCOMBE", "CHAMPION",
)

# Keywords whose label is another maker name.
KEYWORD_LABELS = {"HAWKER": "BEECH"}

# Legal and filler words removed as whole words from company names.
LEGAL_WORDS = (
    "INC", "INCORPORATED", "CORP", "CORPORATION", "CO", "LLC", "LTD", "LIMITED", "COMPANY",
    "THE", "SA", "SAS", "GMBH", "PLC", "GROUP", "INDUSTRIE", "INDUSTRIES", "DIVISION", "DIV",
    "PHILADELPHIA",
)

# Suffixes removed from the end of a name even when glued to the word before them.
GLUED_SUFFIXES = ("LLC", "INC", "CORP")


def _java_quote(s: str) -> str:
    return "\\Q" + s + "\\E"


def match_keywords(c: Column, keywords: Sequence[str] = MAKER_KEYWORDS,
                   labels: dict | None = None,
                   markers: Sequence[str] = MERGED_MAKER_MARKERS,
                   marker_label: str = MERGED_MAKER_LABEL) -> Column:
    """Label of the first rule that matches an upper-cased name, or NULL.

    ``markers`` anywhere in the name give ``marker_label``; otherwise the first keyword, in list
    order, that occurs as a whole word (Unicode word boundaries) or that the name starts with.
    List order beats position in the name.
    """
    labels = KEYWORD_LABELS if labels is None else labels
    marked = None
    for m in markers:
        cond = c.contains(m)
        marked = cond if marked is None else (marked | cond)
    out = F.when(marked, F.lit(marker_label)) if marked is not None else None
    for k in keywords:
        cond = c.rlike(r"(?U)\b" + _java_quote(k) + r"\b") | c.startswith(k)
        label = F.lit(labels.get(k, k))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(F.lit(None).cast("string"))


def strip_company_suffixes(c: Column, words: Sequence[str] = LEGAL_WORDS,
                           glued: Sequence[str] = GLUED_SUFFIXES) -> Column:
    """Base name of a company: legal words and glued suffixes removed, punctuation deleted,
    whitespace collapsed. NULL becomes the empty string.

    'THE ACME CO., INC.' -> 'ACME'; 'ACMELLC' -> 'ACME'; 'ACME-AERO' -> 'ACMEAERO'.
    """
    x = F.coalesce(c, F.lit(""))
    x = F.regexp_replace(x, r"(?U)\b(" + "|".join(words) + r")\b", "")
    x = F.regexp_replace(x, "(" + "|".join(glued) + ")$", "")
    x = F.regexp_replace(x, r"(?U)[^\w\s]", "")
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    return F.trim(x)


def token_sort(c: Column) -> Column:
    """Words of ``c`` sorted in code-point order and joined by single spaces."""
    words = F.filter(F.split(c, r"(?U)\s+"), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def lcs_length(a: str, b: str) -> int:
    """Length of a longest common subsequence, by the bit-parallel method (one big-integer
    step per character of ``a``)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    s = full
    for ch in a:
        u = s & masks.get(ch, 0)
        s = ((s + u) | (s - u)) & full
    return len(b) - bin(s).count("1")


# Ship this module's functions to Python workers by value, so executors need not have the
# package installed for the one Arrow-batched helper below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.IntegerType())
def lcs_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched LCS length of two text columns."""
    return pd.Series([lcs_length(x or "", y or "") for x, y in zip(a, b)], dtype="int32")


def token_sort_lcs(a: Column, b: Column) -> Column:
    """LCS length of the token-sorted forms of two names."""
    return lcs_udf(token_sort(a), token_sort(b))
