"""Lenient parsers for text fields exported by upstream systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  Anything else ("4GB", "n/a", "NaN", "") is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Text to DOUBLE: surrounding white space removed, null unless a plain number."""
    text = trim_space(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def os_version_code(c: str | Column, default: float = 5.0) -> Column:
    """The first ASCII digit anywhere in an OS string, as a double.

    ``Android 4.4.2`` gives 4.0 and ``iOS 10.3`` gives 1.0 (the first digit,
    not the major version); no digit, empty or null give ``default``.
    """
    digit = F.regexp_extract(_col(c), "[0-9]", 0)
    return F.coalesce(F.when(digit != "", digit.cast("double")), F.lit(float(default)))
