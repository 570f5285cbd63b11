"""Numeric typing and clock-time splitting as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(10,2)"


def to_decimal(c: Column, type_name: str = MEASURE_TYPE) -> Column:
    """Round a number to a fixed-point decimal (strict: an overflow fails the job)."""
    return c.cast(type_name)


def to_flag(c: Column) -> Column:
    """A 0/1 indicator as boolean: any non-zero number is true, NULL stays NULL."""
    return c.cast("double") != 0


def split_hhmm(c: Column) -> tuple[Column, Column]:
    """Hour and minute of an HHMM clock integer: 5 -> (0, 5), 1259 -> (12, 59), 2400 -> (24, 0).

    Only the last four digits count, so 12345 -> (23, 45).
    """
    hour = F.floor((c % 10000) / 100).cast("int")
    minute = (c % 100).cast("int")
    return hour, minute


def null_if_sentinel(c: Column, value) -> Column:
    """NULL where ``c`` equals a placeholder value (0 seats for unknown, ...)."""
    return F.nullif(c, F.lit(value))
