"""Column-level helpers; all but the LCS of name pairs are native Spark expressions."""

from tarmac.functions.calendar import (
    calendar_attributes,
    date_from_parts,
    date_key,
    date_of_key,
    is_weekend,
    iso_weekday,
    lenient_date,
    safe_year,
    time_key,
)
from tarmac.functions.keys import business_key, guid, guid_text, surrogate_key, two_digits
from tarmac.functions.names import (
    lcs_length,
    match_keywords,
    strip_company_suffixes,
    token_sort,
    token_sort_lcs,
)
from tarmac.functions.numbers import null_if_sentinel, split_hhmm, to_decimal, to_flag
from tarmac.functions.rules import band_lower, band_ranges, classify_by_sets, decode_codes, survive
from tarmac.functions.text import (
    clean_tail_number,
    clean_text,
    ensure_prefix,
    fit_width,
    registration_key,
    strip_whitespace,
)

__all__ = [
    "band_lower",
    "band_ranges",
    "business_key",
    "calendar_attributes",
    "classify_by_sets",
    "clean_tail_number",
    "clean_text",
    "date_from_parts",
    "date_key",
    "date_of_key",
    "decode_codes",
    "ensure_prefix",
    "fit_width",
    "guid",
    "guid_text",
    "is_weekend",
    "iso_weekday",
    "lcs_length",
    "lenient_date",
    "match_keywords",
    "null_if_sentinel",
    "registration_key",
    "safe_year",
    "split_hhmm",
    "strip_company_suffixes",
    "strip_whitespace",
    "surrogate_key",
    "survive",
    "time_key",
    "to_decimal",
    "to_flag",
    "token_sort",
    "token_sort_lcs",
    "two_digits",
]
