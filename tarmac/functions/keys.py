"""Surrogate and business keys as native Column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def guid_text(text: str) -> str:
    """The GUID of a literal text, as :func:`guid` computes it for a column."""
    h = hashlib.md5(text.encode("utf-8")).hexdigest().upper()
    return f"{h[6:8]}{h[4:6]}{h[2:4]}{h[0:2]}-{h[10:12]}{h[8:10]}-{h[14:16]}{h[12:14]}-{h[16:20]}-{h[20:32]}"


def guid(c: Column) -> Column:
    """Deterministic GUID text of ``c``: the MD5 of its UTF-8 bytes b0..b15 written as
    upper-case hex ``b3b2b1b0-b5b4-b7b6-b8b9-b10..b15`` (the byte order of a GUID made from a
    16-byte hash). NULL stays NULL."""
    h = F.upper(F.md5(c))

    def byte(i: int) -> Column:
        return F.substring(h, 2 * i + 1, 2)

    return F.concat(
        byte(3), byte(2), byte(1), byte(0), F.lit("-"),
        byte(5), byte(4), F.lit("-"),
        byte(7), byte(6), F.lit("-"),
        F.substring(h, 17, 4), F.lit("-"),
        F.substring(h, 21, 12),
    )


def surrogate_key(c: Column, null_token: str | None = None) -> Column:
    """GUID of a natural key; a NULL key is first replaced by ``null_token`` when given."""
    return guid(F.coalesce(c, F.lit(null_token)) if null_token is not None else c)


def two_digits(c: Column) -> Column:
    """Zero-padded two-digit text of a small integer."""
    return F.lpad(c.cast("string"), 2, "0")


def business_key(date_sk: Column, hour: Column, minute: Column, airline: Column, flight: Column,
                 origin: Column, dest: Column) -> Column:
    """``yyyymmdd_HHMM_airline_flight_origin_dest``; NULL when any part is NULL."""
    return F.concat(
        date_sk.cast("string"), F.lit("_"), two_digits(hour), two_digits(minute), F.lit("_"),
        airline, F.lit("_"), flight, F.lit("_"), origin, F.lit("_"), dest,
    )
