"""Cleaning expressions for dirty warehouse values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, digits with an optional point, and an
#: optional exponent. Words such as ``nan``, ``inf`` or ``1d`` that Spark's
#: cast would accept do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value, or null when it is NaN or infinite."""
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(text: Column | str) -> Column:
    """Text to double when it is a plain number (after trimming), else null."""
    t = F.trim(col_(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_decimal_comma(text: Column | str) -> Column:
    """Read a number written with spaces and a decimal comma.

    White space is removed and the comma becomes a point: ``'1 500,5'`` gives
    1500.5, while ``'0,8 %'`` or ``'n/a'`` give null.
    """
    t = F.regexp_replace(col_(text), r"\s", "")
    t = F.translate(t, ",", ".")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def integral_key(text: Column | str) -> Column:
    """A key stored as text or float, as a long when it is an integral number.

    ``' 123 '`` and ``'123.0'`` give 123; ``'12.5'``, ``''`` and ``'x'`` give null.
    """
    d = parse_number(F.trim(col_(text).cast("string")))
    return F.when(d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < 9.2e18), d.cast("long"))


def first_of_month(year: Column | str, month: Column | str) -> Column:
    """The first day of a year and month, null when either is null or invalid."""
    return make_date_safe(year, month, F.lit(1))


def make_date_safe(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """A date from its parts, null when the parts do not form a valid date."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(col_(year), col_(month), col_(day), zero, zero, zero).cast("date")


def clip(c: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``min(max(c, lo), hi)`` keeping null as null."""
    c = col_(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, col_(lo)), col_(hi)))


def blank_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(F.trim(c) != "", c)
