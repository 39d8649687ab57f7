"""Typed values from spreadsheet cells that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus, digits, and optionally a decimal point followed by zeros.
INTEGER_TEXT = r"^(-?[0-9]+)(\.0+)?$"


def trimmed(col: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def integer_cell(col: Column | str) -> Column:
    """64-bit integer typed as text (``'123'``, ``' 123 '``, ``'123.0'``).

    Null for null, empty or non-numeric text, for decimals with a non-zero
    fraction and for values outside the 64-bit range.
    """
    text = trimmed(col)
    digits = F.when(text.rlike(INTEGER_TEXT), F.regexp_extract(text, INTEGER_TEXT, 1))
    return digits.try_cast("bigint")
