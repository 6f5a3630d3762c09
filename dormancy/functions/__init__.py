"""Column expressions shared by the operators."""

from dormancy.functions.dates import as_date, date_literal, epoch_ms_to_date
from dormancy.functions.hashing import unit_hash
from dormancy.functions.parsing import os_version_code, parse_decimal, trim_space

__all__ = [
    "as_date",
    "date_literal",
    "epoch_ms_to_date",
    "os_version_code",
    "parse_decimal",
    "trim_space",
    "unit_hash",
]
