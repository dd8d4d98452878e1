"""Strict parsing of CSV field text into typed values.

Spark's casts are lenient: they trim, accept hexadecimal floats and Java
suffixes such as ``1.5d``, and take year 0000 as a date.  The raw feed's rules
are stricter, so every parse is gated by a regular expression (evaluated in the
JVM, no UDF) and only then cast with ``try_cast``, which turns impossible dates,
hours and overflows into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or T, HH:mm:ss, optional fraction of up to six digits; no year 0000.
TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Decimal text with optional exponent, or NaN; white space around it is ignored.
NUMBER_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn])\s*$"
# Whole numbers, white space around them ignored.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# Empty or only white space.
BLANK_PATTERN = r"^\s*$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: str | Column) -> Column:
    """Text to ``timestamp_ntz``; NULL unless it is a real date and time in the strict layout."""
    c = _c(text)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_number(text: str | Column) -> Column:
    """Decimal text to double; NaN allowed, anything else unparsable is NULL."""
    c = _c(text)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_integer(text: str | Column) -> Column:
    """Whole-number text to int; NULL when unparsable or out of range."""
    c = _c(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def is_blank(text: str | Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _c(text)
    return c.isNull() | c.rlike(BLANK_PATTERN)
