"""Column functions against known vectors."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions import (
    clean_tail_number,
    guid,
    guid_text,
    lcs_length,
    match_keywords,
    safe_year,
    split_hhmm,
    strip_company_suffixes,
)
from tarmac.operators.similarity import char_ngrams
from tarmac.sources.readers import NA_TOKENS, null_tokens


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_guid_vectors(spark):
    vectors = {
        "UNKNOWN": "10036B69-E773-F24B-CB98-E5EF201D4AA3",
        "NOT_CANCELLED": "09C9AB1C-6042-BF16-A194-F569DF3705F9",
        "AA": "DFE2983B-6CFC-6AB0-89DC-B0D5C60A0206",
        "ATL": "F8665CC2-4FAC-90C3-70AA-A75C4C58C91A",
    }
    got = one_col(spark, list(vectors), guid)
    assert got == list(vectors.values())
    assert [guid_text(k) for k in vectors] == list(vectors.values())


def test_missing_value_tokens(spark):
    values = list(NA_TOKENS) + ["na", " NA", "0", "x"]
    got = one_col(spark, values, null_tokens)
    assert got[: len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert got[len(NA_TOKENS):] == ["na", " NA", "0", "x"]


def test_clean_tail_number(spark):
    got = one_col(spark, [" n12ab ", "3kuaa", "N-1", " ", None], clean_tail_number)
    assert got == ["N12AB", "N3KUAA", "N-1", "N", None]


def test_split_hhmm(spark):
    df = spark.createDataFrame([(5,), (1259,), (2400,), (12345,)], "n int")
    h, m = split_hhmm(F.col("n"))
    assert [tuple(r) for r in df.select(h, m).collect()] == [(0, 5), (12, 59), (24, 0), (23, 45)]


def test_safe_year(spark):
    values = ["1900-01-01", "1899-12-31", "0001-01-01", "1998-02-30", "junk", "19990415", "4/5/2001", " 2003-07-01 ", None, ""]
    assert one_col(spark, values, safe_year) == [1900, None, None, None, None, 1999, 2001, 2003, None, None]


def test_keyword_rules(spark):
    values = ["BOEING MCDONNELL", "BELL TEXTRON", "BELLANCA", "RAYTHEON HAWKER", "CAMPBELL", "BABY ACE AVIATION", "XMDD"]
    assert one_col(spark, values, match_keywords) == [
        "MCDONNELL DOUGLAS", "TEXTRON", "BELL", "BEECH", None, "BABY ACE", "MCDONNELL DOUGLAS"]


def test_suffix_stripping(spark):
    values = ["THE ACME CO., INC.", "ACMELLC", "ZINC", "ACME S.A.", "ACME-AERO", "INC", None, "ÉCOLE  AÉRO   GMBH"]
    assert one_col(spark, [v.upper() if v else v for v in values], strip_company_suffixes) == [
        "ACME", "ACME", "Z", "ACME SA", "ACMEAERO", "", "", "ÉCOLE AÉRO"]


def test_char_ngrams(spark):
    got = one_col(spark, ["A", "AB", "", "a  b"], lambda c: F.array_sort(char_ngrams(c)))
    assert got[0] == sorted([" a", "a ", " a "])
    assert got[1] == sorted([" a", "ab", "b ", " ab", "ab ", " ab "])
    assert got[2] == []
    assert got[3] == sorted([" a", "a ", " a ", " b", "b ", " b "])


def lcs_table(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if x == y else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABC D", max_size=90), st.text(alphabet="ABC D", max_size=90))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_table(a, b)


def test_lcs_on_names():
    assert lcs_length("AERO KESTREL", "AERO KESTREL") == 12
    rnd = random.Random(7)
    for _ in range(200):
        a = "".join(rnd.choice("ABCDEFGH ") for _ in range(rnd.randint(0, 150)))
        b = "".join(rnd.choice("ABCDEFGH ") for _ in range(rnd.randint(0, 150)))
        assert lcs_length(a, b) == lcs_table(a, b)


@pytest.mark.parametrize("text,tokens", [("KESTREL AERO", "AERO KESTREL"), ("B A  C", "A B C")])
def test_token_sort(spark, text, tokens):
    from tarmac.functions import token_sort

    assert one_col(spark, [text], token_sort) == [tokens]
