"""Calendar keys and attributes as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(y: Column, m: Column, d: Column) -> Column:
    """Integer date key yyyymmdd (NULL if a part is NULL)."""
    return (y * 10000 + m * 100 + d).cast("int")


def time_key(h: Column, m: Column) -> Column:
    """Integer time key hhmm (NULL if a part is NULL)."""
    return (h * 100 + m).cast("int")


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """A date from its parts; an impossible date fails the job (strict ``make_date``)."""
    return F.make_date(y, m, d)


def date_of_key(k: Column) -> Column:
    """The calendar date of a yyyymmdd key."""
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday = 1 to Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    """1 for Saturday or Sunday, else 0."""
    return F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0)


def calendar_attributes(d: Column) -> dict[str, Column]:
    """Full English month and weekday names, quarter and weekend flag of a date."""
    return {
        "Month_Name": F.date_format(d, "MMMM"),
        "Quarter": F.quarter(d),
        "Day_Name": F.date_format(d, "EEEE"),
        "Is_Weekend": is_weekend(d),
    }


# Date layouts accepted for a build date, with the regular expression that admits each.
BUILD_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)


def lenient_date(c: Column) -> Column:
    """Parse trimmed text written YYYY-MM-DD, YYYYMMDD or M/D/YYYY; NULL if none fits or the
    date does not exist."""
    t = F.trim(c)
    out = None
    for pattern, fmt in BUILD_DATE_FORMATS:
        parsed = F.try_to_date(t, fmt)
        out = F.when(t.rlike(pattern), parsed) if out is None else out.when(t.rlike(pattern), parsed)
    return out


def safe_year(c: Column, min_year: int = 1900) -> Column:
    """Year of a leniently parsed date; NULL if unparsable, the placeholder 0001-01-01, or
    before ``min_year``."""
    y = F.year(lenient_date(c))
    return F.when(y >= min_year, y).cast("int")
