"""Parsing of text fields into typed values.

Raw sources hold numbers and dates as text, with three spellings of missing:
NULL, the empty string and markers such as ``'s'``. Every parser here turns
anything it cannot read into NULL instead of failing, so a bad record drops
out of an aggregate rather than stopping the job. ``source_parse_audit``
counts what each parser rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text decimal number: optional sign, digits with an optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Whole-text integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# US dates: one- or two-digit month and day, four-digit year.
US_DATE_FORMAT = "M/d/yyyy"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL or empty text, else the value unchanged (no trimming)."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_number(c) -> Column:
    """Double from text that is entirely a decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_integer(c) -> Column:
    """Int from text that is entirely an integer, else NULL (``'2006 Aug'`` fails)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_us_date(c) -> Column:
    """Date from month/day/four-digit-year text; impossible dates become NULL."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, US_DATE_FORMAT))


def area_key(c) -> Column:
    """Join key for an area name: lower-cased, not trimmed; blank becomes NULL."""
    return blank_to_null(F.lower(_col(c)))


def relative_year(year, anchor: int) -> Column:
    """Year as an offset from ``anchor``, so sources covering different periods line up."""
    return (_col(year) - F.lit(anchor)).cast("int")


def year_label(year, category) -> Column:
    """Label ``'<year> - <category>'``; NULL when the category is missing."""
    return F.concat(_col(year).cast("string"), F.lit(" - "), blank_to_null(category))
