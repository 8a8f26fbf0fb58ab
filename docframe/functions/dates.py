"""Date helpers for ``yyyyMMdd`` sale-day text.

Sale days are stored as text. The month of the year is read by position
(characters 5 and 6), exactly as the monthly reports have always done, so it
ignores the year and needs no parsing. Validity checks are strict: eight ASCII
digits forming a real Gregorian day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of_date(date) -> Column:
    """Characters 5 and 6 (1-based) of the text; fewer if shorter; NULL for NULL."""
    return F.substring(as_col(date), 5, 2)


def is_eight_digits(date) -> Column:
    d = as_col(date)
    return (F.length(d) == 8) & d.rlike("^[0-9]{8}$")


def valid_day(date) -> Column:
    """The parsed day of a valid ``yyyyMMdd`` text, else NULL (never raises)."""
    d = as_col(date)
    return F.when(is_eight_digits(d) & (F.substring(d, 1, 4) != "0000"),
                  F.try_to_date(d, "yyyyMMdd"))


def is_valid_day(date) -> Column:
    return valid_day(date).isNotNull()


def date_fault(date) -> Column:
    """Class of a sale-day text: ok, null, empty, bad_day or bad_format."""
    d = as_col(date)
    return (F.when(d.isNull(), F.lit("null"))
            .when(d == "", F.lit("empty"))
            .when(is_valid_day(d), F.lit("ok"))
            .when(is_eight_digits(d), F.lit("bad_day"))
            .otherwise(F.lit("bad_format")))


def wrap_int32(total) -> Column:
    """Narrow a 64-bit value to 32 bits by wrap-around (low 32 bits, two's complement).

    Spark's ANSI cast would raise on overflow; this keeps the older
    wrap-around narrowing that reports cast to int relied on.
    """
    t = as_col(total).cast("long")
    return (F.pmod(t + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")
